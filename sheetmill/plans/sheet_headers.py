"""Schema inference for tables without catalog columns: names come from sheet headers and types from the values.

These tables are processed in long format, one row per cell, because columns can differ between files. A column's
``name`` is its lowercased header, with spaces and hyphens replaced by underscores.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions import (
    to_cell,
    cast_cell,
    cell_date,
    parse_cell_number,
    column_name,
    dash_to_null,
    quoted,
    strip,
)
from sheetmill.operators.calculations import (
    Calculation,
    CalculationResult,
    apply_calculations,
)
from sheetmill.operators.cleaning import (
    convert_date_cells,
    fill_missing,
    infer_column_types,
)
from sheetmill.operators.column_types import UNTYPED
from sheetmill.operators.columns import RESERVED_NAMES
from sheetmill.operators.cutting import row_stripe, explode_table_cells
from sheetmill.operators.formulas import Operands, extract_operands
from sheetmill.operators.hot_keys import lookup_join
from sheetmill.operators.ordering import RowOrder
from sheetmill.operators.upsert import SUPPLIED_COL, WRITTEN_COL, has_key
from sheetmill.plans.catalog import Part, TableSpec
from sheetmill.plans.extraction import FILE_COLUMNS
from sheetmill.runtime import ScratchSpace

# Maximum number of columns in a worksheet.
MAX_COLUMNS = 16_384
RENAMED_PREFIX = "sheet "

_ROW_COLUMNS = [*FILE_COLUMNS, "pos", "_place", "_row_idx"]
# Starting column positions for keys and calculations, above the worksheet column limit.
_FIRST_KEY = 1_000_000
_FIRST_CALCULATION = 2_000_000


class InferredColumn(NamedTuple):
    """A column inferred from sheet headers, with the database type and narrowest Spark type that fit all its values."""

    name: str
    sql_type: str
    spark_type: str

    @property
    def stored_name(self) -> str:
        """The column name in the target, prefixed if it is reserved for internal use."""
        return (
            RENAMED_PREFIX + self.name
            if self.name in RESERVED_NAMES or self.name.startswith("_")
            else self.name
        )


def clean_and_enrich_cells(
    rows_df: DataFrame,
    table: TableSpec,
    order: RowOrder,
    run_time: datetime,
    scratch: ScratchSpace,
) -> CalculationResult:
    """Fill missing values, parse dates and null out dashes per file, then add keys and calculations as cells."""
    cleaned_df = _clean_cells(rows_df, table.parts[0], order.fitted, scratch)
    result = CalculationResult(
        _add_derived_cells(
            cleaned_df,
            rows_df,
            {key.name: F.lit(True) for key in table.keys},
            _FIRST_KEY,
        )
    )
    if table.calculations:
        result = _apply_calculations(
            scratch.save(result.rows), table.calculations, order, run_time, scratch
        )
    is_helper = F.col("name").isin(
        [name for name in table.column_names if name.startswith("_")]
    )
    return result._replace(
        rows=result.rows.filter((F.col("col_pos") < _FIRST_KEY) | ~is_helper)
    )


def group_cells_by_row(cells_df: DataFrame) -> DataFrame:
    """Return one row per sheet row, with a ``_cells`` map from column name to cell, deduplicated by name."""
    sorted_entries = F.sort_array(
        F.collect_list(F.when(F.isnotnull("name"), F.struct("name", "cell")))
    )
    unique_entries = F.filter(
        "_cells",
        lambda entry, idx: ~entry["name"].eqNullSafe(F.get("_cells", idx + 1)["name"]),
    )
    return (
        cells_df.groupBy(*_ROW_COLUMNS)
        .agg(sorted_entries.alias("_cells"))
        .withColumn("_cells", F.map_from_entries(unique_entries))
    )


def infer_columns(
    rows_df: DataFrame, required_columns: Sequence[str] = ()
) -> list[InferredColumn]:
    """Return the columns of all files, inferring types only from rows with no nulls in ``required_columns``.

    The columns must be collected to the driver because they are used to build a schema.
    """
    is_complete = reduce(
        lambda acc, name: acc & F.col("_cells")[name].isNotNull(),
        required_columns,
        F.lit(True),
    )
    cells_df = rows_df.select(
        is_complete.alias("counts"), F.explode("_cells").alias("name", "cell")
    )
    cells_df = cells_df.withColumn("cell", F.when(F.col("counts"), F.col("cell")))
    cell = F.col("cell")
    non_null_count = F.count("cell")
    is_number = cell["kind"] == "number"
    spark_type = (
        F.when(non_null_count == 0, UNTYPED)
        .when(
            F.count(F.when(is_number, parse_cell_number(cell, "bigint")))
            == non_null_count,
            "bigint",
        )
        .when(F.count_if(is_number) == non_null_count, "double")
        .when(F.count_if(cell["kind"] == "bool") == non_null_count, "boolean")
        .when(F.count(F.when(~is_number, cell_date(cell))) == non_null_count, "date")
        .otherwise("string")
    )
    inferred_df = infer_column_types(cells_df, ["name"], spark_type.alias("spark_type"))
    columns = (
        inferred_df.select(*InferredColumn._fields).limit(MAX_COLUMNS + 1).collect()
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"the sheets name over {MAX_COLUMNS} different columns; is the header row the right one?"
        )
    return sorted(InferredColumn(*column) for column in columns)


def to_typed_rows(
    rows_df: DataFrame,
    columns: Sequence[InferredColumn],
    types: Mapping[str, str],
    keys: Sequence[str],
) -> DataFrame:
    """Cast cells to the target columns in ``types`` and record which columns each row's file supplies.

    Rows without a key also retain their original text, because their values may not fit the types.
    """
    cells = F.col("_cells")
    source_names = {column.stored_name: column.name for column in columns}

    def to_stored_name(name: Column) -> Column:
        rename_exprs = (
            F.when(name == source, stored)
            for stored, source in source_names.items()
            if stored != source
        )
        return F.coalesce(*rename_exprs, name)

    value_exprs = (
        _value(cells[source_names.get(name, name)], data_type).alias(name)
        for name, data_type in types.items()
    )
    texts_json = F.to_json(F.transform_values(cells, lambda _, cell: cell["text"]))
    typed_df = rows_df.select(*FILE_COLUMNS, "pos", "_row_idx", cells, *value_exprs)
    metadata_columns = {
        SUPPLIED_COL: F.transform(F.map_keys(cells), to_stored_name),
        WRITTEN_COL: F.when(~has_key(keys), texts_json),
    }
    return typed_df.withColumns(metadata_columns).drop("_cells")


def to_text_rows(cells_df: DataFrame) -> DataFrame:
    """Group cells into rows with the file columns, ``pos`` in processing order, and ``header`` and ``texts`` arrays."""
    sorted_cells = F.sort_array(
        F.collect_list(F.struct("col_pos", "header", F.col("cell.text").alias("texts")))
    )
    rows_df = cells_df.groupBy(*FILE_COLUMNS, "_place").agg(sorted_cells.alias("row"))
    return rows_df.select(
        *FILE_COLUMNS,
        F.col("_place").cast("int").alias("pos"),
        "row.header",
        "row.texts",
    )


def _clean_cells(
    rows_df: DataFrame, part: Part, all_short: bool, scratch: ScratchSpace
) -> DataFrame:
    cell = F.col("cell")
    cells_df = explode_table_cells(rows_df).withColumns(
        {"name": column_name(strip(F.col("header"))), "_written": cell}
    )
    if part.fill:
        number_cell = to_cell(F.col("num"), "double")
        text_cell = to_cell(F.col("filled_text"), "string")
        filled_cell = F.when(F.col("is_numeric"), number_cell).otherwise(text_cell)
        cells_df = scratch.save(fill_missing(cells_df).withColumn("cell", filled_cell))
    if part.lossless:
        cells_df = cells_df.withColumn(
            "cell", F.coalesce(to_cell(cell_date(cell), "date"), cell)
        )
    else:
        cells_df = convert_date_cells(cells_df, all_short)
    cleaned_cell, raw_cell = (
        F.when(dash_to_null(col["text"]).isNotNull(), col)
        for col in (cell, F.col("_written"))
    )
    for name, data_type in part.types.items():
        cleaned_cell = F.when(
            F.col("name") == name, to_cell(cast_cell(raw_cell, data_type), data_type)
        ).otherwise(cleaned_cell)
    return cells_df.select(
        *_ROW_COLUMNS, "col_pos", "header", "name", cleaned_cell.alias("cell")
    )


def _apply_calculations(
    cells_df: DataFrame,
    calculations: Sequence[Calculation],
    order: RowOrder,
    run_time: datetime,
    scratch: ScratchSpace,
) -> CalculationResult:
    """Apply each calculation to the files that have all its operands and on which it evaluates without error."""
    operands = [
        _parse_operands(cells_df.sparkSession, calculation)
        for calculation in calculations
    ]
    rows_df, skipped, failure_dfs = apply_calculations(
        _build_operand_rows(cells_df, calculations, operands),
        calculations,
        order,
        run_time,
    )
    rows_df = rows_df.withColumn("_failed", F.array().cast("array<string>"))
    if failure_dfs:
        failed_df = (
            reduce(DataFrame.union, failure_dfs)
            .groupBy("file_id")
            .agg(F.collect_set("name").alias("_failed"))
        )
        rows_df = lookup_join(
            rows_df.drop("_failed"), failed_df, ["file_id"], row_stripe(F.col("pos"))
        )
    rows_df = scratch.save(rows_df)

    columns = {
        name.lower(): name for name in rows_df.columns if name not in _ROW_COLUMNS
    }
    dependencies: dict[str, set[str]] = {}
    for calculation, inputs in zip(calculations, operands):
        if calculation.name not in dict(skipped):
            input_names = (columns[name] for name in inputs.names & columns.keys())
            dependencies[calculation.name] = set().union(
                *(dependencies.get(name, {name}) for name in input_names)
            )
    conditions, missing_column_dfs = {}, []
    for name, required_columns in dependencies.items():
        missing_columns = F.array_except(F.lit(sorted(required_columns)), "_names")
        has_failed = (
            F.array_contains("_failed", name).eqNullSafe(True)
            & F.col(quoted(name)).isNull()
        )
        conditions[name] = (F.size(missing_columns) == 0) & ~has_failed
        reason = F.concat(
            F.lit("no column "), F.array_join(missing_columns, ", ")
        ).alias("reason")
        affected_files_df = rows_df.filter(
            (F.col("pos") == 0) & (F.size(missing_columns) > 0)
        )
        missing_column_dfs.append(
            affected_files_df.select("file_id", F.lit(name).alias("name"), reason)
        )
    return CalculationResult(
        _add_derived_cells(cells_df, rows_df, conditions, _FIRST_CALCULATION),
        skipped,
        [*failure_dfs, *missing_column_dfs],
    )


def _parse_operands(spark: SparkSession, calculation: Calculation) -> Operands:
    """Return a calculation's operands. A malformed formula has none; its error is reported when it is applied."""
    if not calculation.has_formula:
        return Operands(
            {calculation.source.lower()} if calculation.source else set(), set()
        )
    try:
        return extract_operands(spark, calculation.formula)
    except AnalysisException:
        return Operands(set(), set())


def _build_operand_rows(
    cells_df: DataFrame,
    calculations: Sequence[Calculation],
    operands: Sequence[Operands],
) -> DataFrame:
    """Pivot cells into rows with the calculations' input columns, listing all of the file's columns in ``_names``.

    Arithmetic uses only numeric cells and yields null for text, regardless of that column's values in other files.
    """
    numeric_names = set().union(*(inputs.numbers for inputs in operands))
    input_names = set().union(
        *(inputs.names for inputs in operands),
        (calc.order_by for calc in calculations if calc.order_by),
    )
    cell = F.col("cell")
    non_null_count = F.count("cell.text")
    all_dates = (non_null_count > 0) & (
        F.count(cast_cell(cell, "date")) == non_null_count
    )
    inferred_type = (
        F.when(F.bool_or(cell["kind"] == "number"), "double")
        .when(all_dates, "date")
        .otherwise("string")
    )
    value_exprs = []
    for name, data_type in (
        cells_df.filter(F.lower("name").isin(sorted(input_names)))
        .groupBy("name")
        .agg(inferred_type)
        .collect()
    ):
        operand_cell = F.col("_cells")[name]
        if name.lower() in numeric_names and data_type != "date":
            operand_cell = F.when(operand_cell["kind"] == "number", operand_cell)
            data_type = "double"
        if name not in _ROW_COLUMNS:
            value_exprs.append(cast_cell(operand_cell, data_type).alias(name))
    return group_cells_by_row(cells_df).select(
        *_ROW_COLUMNS, *value_exprs, F.map_keys("_cells").alias("_names")
    )


def _add_derived_cells(
    cells_df: DataFrame,
    rows_df: DataFrame,
    conditions: Mapping[str, Column],
    start_pos: int,
) -> DataFrame:
    """Add columns of ``rows_df`` as cells where their conditions hold, replacing existing cells of the same name."""
    if not conditions:
        return cells_df
    entries, types = [], dict(rows_df.dtypes)
    for col_pos, (name, condition) in enumerate(conditions.items(), start_pos):
        cell = to_cell(F.col(quoted(name)), types[name]).alias("cell")
        entries.append(
            F.when(
                condition,
                F.struct(
                    F.lit(col_pos).alias("col_pos"), F.lit(name).alias("name"), cell
                ),
            )
        )
    derived_df = rows_df.select(
        *_ROW_COLUMNS, F.inline(F.array_compact(F.array(*entries)))
    )
    unchanged_df = cells_df.join(derived_df, ["file_id", "pos", "name"], "anti")
    return unchanged_df.unionByName(
        derived_df.withColumn("header", F.col("name")), allowMissingColumns=True
    )


def _value(cell: Column, data_type: str) -> Column:
    return F.lit(None) if data_type == UNTYPED else cast_cell(cell, data_type)
