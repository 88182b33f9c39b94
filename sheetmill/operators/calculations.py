"""Derived columns: a configured list of formulas and window calculations, applied in order."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions import expand_month_name, parse_number, quoted, strip_marker
from sheetmill.operators import measures
from sheetmill.operators.column_types import convert_value
from sheetmill.operators.formulas import (
    Formula,
    formula_to_column,
    evaluate_formula,
    is_udf,
    extract_operands,
    parse_totals_formula,
    summarize_failures_by_table,
)
from sheetmill.operators.hot_keys import lookup_join
from sheetmill.operators.measures import Measure
from sheetmill.operators.ordering import RowOrder
from sheetmill.runtime import checkpoint_df, clone_non_ansi_session, rebind_to_session

_TEXT_TYPES = {"month_name": expand_month_name, "strip_marker": strip_marker}
_ROLLING_TYPES = {
    "rolling_average": measures.rolling_average,
    "rolling_sum": measures.rolling_sum,
}
_NUMBER_TYPES = {
    "cumulative_average": measures.running_average,
    "cumulative_sum": measures.running_sum,
    "cumulative_max": measures.running_max,
    "cumulative_min": measures.running_min,
    "percent_of_total": measures.percent_of_total,
    "percent_change": measures.percent_change,
}
_PLACEMENTS = {"first_row": measures.on_first_row, "last_row": measures.on_last_row}

CALCULATION_TYPES = frozenset(
    [
        "formula",
        "run_stamp",
        "position",
        "cumulative_count",
        *_TEXT_TYPES,
        *_ROLLING_TYPES,
        *_NUMBER_TYPES,
    ]
)


@dataclass(frozen=True)
class Calculation:
    """Configuration for one column to add or replace.

    Attributes:
        name: The output column.
        type: One of ``CALCULATION_TYPES``.
        source: The input column of a cumulative, rolling, percentage or text calculation.
        formula: Spark SQL, a Column or a function over the table's columns; see :mod:`sheetmill.operators.formulas`.
        order_by: A column to sort by first, if the table has it. Later calculations keep that order.
        window: The number of rows in a rolling window.
        condition: A comparison such as ``> 1.0``; ``cumulative_count`` counts its matches instead of non-null values.
        format: The ``strftime`` format of a ``run_stamp``.
        placement: ``first_row`` or ``last_row`` sets the ``run_stamp`` on that row only; anything else on all rows.
        cast: A Spark type for the result; a value that cannot be cast becomes null.
    """

    name: str
    type: str = "formula"
    source: str | None = None
    formula: Formula | None = None
    order_by: str | None = None
    window: int = 7
    condition: str | None = None
    format: str = "%Y-%m-%d"
    placement: str = "all_rows"
    cast: str | None = None

    @property
    def has_formula(self) -> bool:
        return self.type == "formula" and self.formula is not None


class SkippedCalculation(NamedTuple):
    """A calculation that could not be applied."""

    name: str
    reason: str

    def __str__(self) -> str:
        return f"{self.name}: {self.reason}"


class CalculationResult(NamedTuple):
    """The output DataFrame, plus any skipped or failed calculations.

    Attributes:
        rows: The input rows with their derived columns.
        skipped: Calculations that are invalid regardless of the data and were skipped for all tables.
        failures: One DataFrame per calculation that failed for some tables: group keys, ``name`` and ``reason``.
    """

    rows: DataFrame
    skipped: Sequence[SkippedCalculation] = ()
    failures: Sequence[DataFrame] = ()


def apply_formulas(df: DataFrame, formulas: Mapping[str, Formula]) -> DataFrame:
    """Add or replace columns using row-level formulas, which may read earlier results. An invalid formula raises."""
    for name, formula in formulas.items():
        df = df.withColumn(name, formula_to_column(formula))
    return df


def apply_calculations(
    df: DataFrame,
    calculations: Sequence[Calculation],
    order: RowOrder,
    run_time: datetime,
) -> CalculationResult:
    """Apply calculations in sequence to each table (a group of ``order``), skipping invalid ones.

    Division by zero and invalid casts return null, regardless of the session's ANSI setting. A formula that raises on
    any row is skipped for that row's table only. In that table, an existing output column keeps its values, while a
    new one is null and the calculations that depend on it are skipped too.
    """
    if not any(
        calculation.has_formula or calculation.condition for calculation in calculations
    ):
        return _apply_calculations(df, calculations, order, run_time)
    spark = df.sparkSession
    result_df, skipped, failures = _apply_calculations(
        rebind_to_session(clone_non_ansi_session(spark), df),
        calculations,
        order,
        run_time,
    )
    return CalculationResult(
        rebind_to_session(spark, result_df),
        skipped,
        [rebind_to_session(spark, failure_df) for failure_df in failures],
    )


def _apply_calculations(
    df: DataFrame,
    calculations: Sequence[Calculation],
    order: RowOrder,
    run_time: datetime,
) -> CalculationResult:
    skipped = []
    state = _CalculationState(df, order)
    pending_batches = deque(_batch_independent_calculations(calculations))
    while pending_batches:
        batch = pending_batches.popleft()
        if batch[0].order_by or not batch[0].has_formula:
            state = _resolve_deferred_columns(state)
        try:
            ordered_state = _with_sort_key(state, batch[0].order_by)
            state = (
                _apply_formula(ordered_state, batch[0])
                if batch[0].has_formula
                else _apply_measures(ordered_state, batch, run_time)
            )
        except (AnalysisException, ValueError) as error:
            if len(batch) > 1:
                pending_batches.extendleft(
                    [calculation] for calculation in reversed(batch)
                )
            else:
                skipped.append(
                    SkippedCalculation(
                        batch[0].name, str(error).strip().splitlines()[0]
                    )
                )
    state = _resolve_deferred_columns(state, is_last=True)
    return CalculationResult(
        state.rows.drop(*(name for name in state.order.by if name not in order.by)),
        skipped,
        state.failures,
    )


class _DeferredColumn(NamedTuple):
    """A new column deferred until its table's aggregates are computed. A null placeholder preserves column order."""

    name: str
    reads: set[str]
    value: Column
    totals: list[Column]


class _CalculationState(NamedTuple):
    """Intermediate state. ``lacking`` maps a lowercase column name to the tables where it could not be added.

    The ``postponed`` formulas share one aggregation and one join. ``overtaken`` is set when a UDF runs before them.
    """

    rows: DataFrame
    order: RowOrder
    has_split_window: bool = False
    failures: tuple[DataFrame, ...] = ()
    lacking: Mapping[str, DataFrame] = {}
    postponed: tuple[_DeferredColumn, ...] = ()
    overtaken: bool = False


def _batch_independent_calculations(
    calculations: Sequence[Calculation],
) -> list[list[Calculation]]:
    """Batch consecutive independent calculations with the same row order so they can share one window."""
    batches: list[list[Calculation]] = []
    for calculation in calculations:
        output_names = {previous.name for previous in batches[-1]} if batches else set()
        starts_new_batch = (
            not batches
            or batches[-1][0].has_formula
            or calculation.has_formula
            or calculation.order_by
        )
        if starts_new_batch or output_names & {calculation.name, calculation.source}:
            batches.append([])
        batches[-1].append(calculation)
    return batches


def _with_sort_key(state: _CalculationState, column: str | None) -> _CalculationState:
    if column is None or column not in state.rows.columns:
        return state
    # Sort on a copy so the order is preserved if the column is overwritten later.
    sort_key = f"_sort{len(state.order.by)}"
    df = state.rows.withColumn(sort_key, F.col(quoted(column)))
    return state._replace(rows=df, order=state.order.led_by(sort_key))


def _apply_formula(
    state: _CalculationState, calculation: Calculation
) -> _CalculationState:
    name = calculation.name.lower()
    formula = calculation.formula
    input_cols = extract_operands(state.rows.sparkSession, formula).names
    if any(
        deferred.name.lower() in {name, *input_cols} or name in deferred.reads
        for deferred in state.postponed
    ):
        state = _resolve_deferred_columns(state)
    can_defer = not calculation.cast and name not in map(str.lower, state.rows.columns)
    if can_defer and (
        totals_formula := parse_totals_formula(
            state.rows, formula, state.order, f"_total{len(state.postponed)}_"
        )
    ):
        deferred_cols = (
            *state.postponed,
            _DeferredColumn(calculation.name, input_cols, *totals_formula),
        )
        return state._replace(
            rows=state.rows.withColumn(calculation.name, F.lit(None)),
            postponed=deferred_cols,
        )

    state = (
        state._replace(overtaken=bool(state.postponed))
        if is_udf(formula)
        else _resolve_deferred_columns(state)
    )
    df, value, failed_rows_df = evaluate_formula(state.rows, formula, state.order)
    value = value.try_cast(calculation.cast) if calculation.cast else value
    df = df.select(*map(quoted, state.rows.columns), value.alias("_new"))
    return _assign_result_column(
        state._replace(rows=df), calculation.name, "_new", input_cols, failed_rows_df
    )


def _resolve_deferred_columns(
    state: _CalculationState, is_last: bool = False
) -> _CalculationState:
    """Compute all deferred columns with a single join to the per-table aggregates."""
    if not state.postponed:
        return state
    df = state.rows
    order = state.order
    deferred_cols = state.postponed
    totals_df = checkpoint_df(
        df.groupBy(*order.group).agg(
            *(total for deferred in deferred_cols for total in deferred.totals)
        )
    )
    joined_df = lookup_join(
        df, totals_df, order.group, F.struct(*map(quoted, order.by))
    )
    for deferred in deferred_cols:
        joined_df = joined_df.drop(deferred.name).withColumn("_new", deferred.value)
        state = _assign_result_column(
            state._replace(rows=joined_df), deferred.name, "_new", deferred.reads
        )
        joined_df = state.rows
    df = joined_df.select(*map(quoted, df.columns))
    # Rows materialized by a UDF step don't include this join, so checkpoint to avoid repeating it in every later step.
    df = checkpoint_df(df) if state.overtaken and not is_last else df
    return state._replace(rows=df, postponed=(), overtaken=False)


def _apply_measures(
    state: _CalculationState, batch: list[Calculation], run_time: datetime
) -> _CalculationState:
    df, dtypes = state.rows, dict(state.rows.dtypes)
    measures_by_col = {
        f"_new{i}": _cast_measure(
            _build_measure(calculation, dtypes, run_time), calculation.cast
        )
        for i, calculation in enumerate(batch)
    }
    if any(measure.folds for measure in measures_by_col.values()):
        if state.has_split_window:
            # A split window reads its input twice, so checkpoint to avoid doubling the work with each chained window.
            df = checkpoint_df(df)
        order = state.order.fit(df)
        # A condition is a SQL fragment with no left operand, so the numeric operand needs a named column.
        operand_cols = {
            f"_tested_{calculation.source}": _as_number(
                F.col(quoted(calculation.source)), dtypes[calculation.source]
            )
            for calculation in batch
            if calculation.condition and calculation.type == "cumulative_count"
        }
        df = order.measure(df.withColumns(operand_cols), measures_by_col).drop(
            *operand_cols
        )
        state = state._replace(
            rows=df, order=order, has_split_window=order.blocks is not None
        )
    else:
        state = state._replace(
            rows=df.withColumns(
                {name: measure.finish() for name, measure in measures_by_col.items()}
            )
        )
    for result_col, calculation in zip(measures_by_col, batch):
        state = _assign_result_column(
            state,
            calculation.name,
            result_col,
            {calculation.source.lower()} if calculation.source else set(),
        )
    return state


def _assign_result_column(
    state: _CalculationState,
    name: str,
    result_col: str,
    input_cols: set[str],
    failed_rows_df: DataFrame | None = None,
) -> _CalculationState:
    """Assign ``result_col`` to ``name``, except in tables where the calculation failed or an input was skipped."""
    df = state.rows
    order = state.order
    value = F.col(result_col)
    existing_type = dict(state.rows.dtypes).get(name)
    failure_dfs = [] if failed_rows_df is None else [failed_rows_df]
    for input_col in sorted(input_cols & state.lacking.keys()):
        failure_dfs.append(
            state.lacking[input_col].select(
                *order.group, F.lit(f"column {input_col} was skipped").alias("reason")
            )
        )
    tables_by_missing_col = {
        column: tables_df
        for column, tables_df in state.lacking.items()
        if column != name.lower()
    }
    failed_tables_df = summarize_failures_by_table(failure_dfs, order)
    if failed_tables_df is None:
        return state._replace(
            rows=df.withColumn(name, value).drop(result_col),
            lacking=tables_by_missing_col,
        )

    fallback = F.lit(None)
    if existing_type is None or name.lower() in input_cols & state.lacking.keys():
        tables_by_missing_col[name.lower()] = (
            failed_tables_df if existing_type is None else state.lacking[name.lower()]
        )
    if existing_type is not None:
        fallback = convert_value(
            F.col(quoted(name)), existing_type, dict(df.dtypes)[result_col]
        )
    reasons_df = failed_tables_df.withColumnRenamed("reason", "_reason")
    df = lookup_join(df, reasons_df, order.group, F.struct(*map(quoted, order.by)))
    df = df.withColumn(
        name, F.when(F.col("_reason").isNull(), value).otherwise(fallback)
    ).drop(result_col, "_reason")
    failures = (
        *state.failures,
        failed_tables_df.select(*order.group, F.lit(name).alias("name"), "reason"),
    )
    return state._replace(rows=df, failures=failures, lacking=tables_by_missing_col)


def _build_measure(
    calculation: Calculation, dtypes: Mapping[str, str], run_time: datetime
) -> Measure:
    calculation_type = calculation.type
    if calculation_type not in CALCULATION_TYPES:
        raise ValueError(f"unknown calculation type {calculation_type!r}")
    if calculation_type == "formula":
        raise ValueError("no formula is given")
    if calculation_type == "run_stamp":
        return _PLACEMENTS.get(calculation.placement, _per_row_measure)(
            F.lit(run_time.strftime(calculation.format))
        )
    if calculation_type == "position":
        return measures.position()
    if calculation.source not in dtypes:
        raise ValueError(f"source column {calculation.source!r} does not exist")
    source = F.col(quoted(calculation.source))
    numeric_source = _as_number(source, dtypes[calculation.source])
    if calculation_type in _TEXT_TYPES:
        return _per_row_measure(_TEXT_TYPES[calculation_type](source))
    if calculation_type in _ROLLING_TYPES:
        return _ROLLING_TYPES[calculation_type](numeric_source, calculation.window)
    if calculation_type in _NUMBER_TYPES:
        return _NUMBER_TYPES[calculation_type](numeric_source)
    if calculation.condition:
        predicate = F.expr(
            f"{quoted('_tested_' + calculation.source)} {calculation.condition}"
        )
        # Nulls match only "not equal" comparisons, since a null does differ from the right operand.
        count_nulls = re.match(r"\s*(!=|<>)", calculation.condition) is not None
        return measures.running_count_if(F.coalesce(predicate, F.lit(count_nulls)))
    return measures.running_count(source)


def _as_number(column: Column, data_type: str) -> Column:
    if data_type == "string":
        return parse_number(column)
    return F.nanvl(column, F.lit(None)) if data_type in ("double", "float") else column


def _per_row_measure(value: Column) -> Measure:
    return Measure((), lambda: value)


def _cast_measure(measure: Measure, data_type: str | None) -> Measure:
    if data_type is None:
        return measure
    return Measure(
        measure.folds, lambda *results: measure.finish(*results).try_cast(data_type)
    )
