"""Load extracted data into a warehouse. This is the final stage of all batch and streaming jobs.

Loads are idempotent and order-independent: targets end up as if every file had been loaded once, in upload order.
No value is dropped silently: either the target schema evolves to hold it, or an issue is recorded for the file.
"""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.functions import quoted
from sheetmill.operators.calculations import SkippedCalculation
from sheetmill.operators.cleaning import clear_null_markers
from sheetmill.operators.column_types import (
    UNTYPED,
    cast_untyped_to_string,
    wider,
    merge_schemas,
    cast_columns,
)
from sheetmill.operators.upsert import (
    SUPPLIED_COL,
    WRITTEN_COL,
    to_quarantine_rows,
    split_null_keys,
)
from sheetmill.plans import sheet_headers
from sheetmill.plans.extraction import Extraction
from sheetmill.plans.results import (
    build_calculation_issues,
    build_file_results,
    explode_issues,
    build_data_loss_issues,
)
from sheetmill.plans.sheet_headers import InferredColumn
from sheetmill.plans.tables import (
    build_table,
    build_text_table,
    extract_rows_with_headers,
    get_row_order,
)
from sheetmill.plans.warehouse import SCHEMA_CHANGES_SCHEMA, Warehouse
from sheetmill.runtime import (
    ScratchSpace,
    checkpoint_df,
    run_concurrently,
    create_local_df,
)
from sheetmill.sinks.csv import export_changes, export_csv, export_with_per_file_headers

_VERSION_ORDER = ("modified_at", "file_id", "_table", "pos")
# Targets are loaded concurrently but write to the same schema changes table.
_RECORD_LOCK = threading.Lock()


class Load(NamedTuple):
    """The output of a load. The DataFrames are backed by the load's scratch storage.

    Attributes:
        results: The result for each file.
        offered: The rows staged for loading, keyed by source table name.
        found_columns: The columns inferred from sheet headers, for each keyed table without declared columns.
    """

    results: DataFrame
    offered: dict[str, DataFrame]
    found_columns: dict[str, Sequence[InferredColumn]]


class _BuildResult(NamedTuple):
    rows: DataFrame
    skipped: Sequence[SkippedCalculation]
    failures: Sequence[DataFrame]
    found_columns: Sequence[InferredColumn] | None = None


def load(
    extraction: Extraction,
    warehouse: Warehouse,
    run_time: datetime,
    scratch: ScratchSpace,
) -> Load:
    """Write extracted rows to their targets, quarantine rejected rows, and record issues."""
    catalog, scratch = warehouse.catalog, scratch.with_small_tasks(extraction.parts)
    targets = _targets_to_write(extraction, warehouse)
    tables = [name for name, table in catalog.tables.items() if table.target in targets]
    results, *built = run_concurrently(
        warehouse.spark,
        lambda: scratch.save(build_file_results(extraction, catalog, run_time)),
        *(
            partial(_build_table, extraction, warehouse, name, run_time, scratch)
            for name in tables
        ),
    )
    staged = {name: table.rows for name, table in zip(tables, built)}
    skipped = {name: table.skipped for name, table in zip(tables, built)}
    issues = [explode_issues(results, skipped)]
    for name, table in zip(tables, built):
        issues += build_calculation_issues(
            table.failures, extraction.files, name
        ) + _find_data_loss_issues(warehouse, name, table.rows)
    inferred = {
        name: table.found_columns
        for name, table in zip(tables, built)
        if table.found_columns is not None
    }
    # Defer a target with an inferred schema until a sheet provides its columns.
    deferred = {
        catalog.tables[name].target for name, columns in inferred.items() if not columns
    }
    ready = [name for name in targets if name not in deferred]
    run_concurrently(
        warehouse.spark,
        *(
            partial(_upsert_target, warehouse, name, staged, run_time)
            for name in ready
            if catalog.targets[name].key
        ),
        *(
            partial(_export_target, warehouse, name, staged)
            for name in ready
            if not catalog.targets[name].key
        ),
        partial(_quarantine_rejected_rows, warehouse, staged),
        lambda: warehouse.issues.add(reduce(DataFrame.unionByName, issues)),
    )
    return Load(results, staged, inferred)


def select_export_rows(
    warehouse: Warehouse, target: str, offered: dict[str, DataFrame]
) -> DataFrame:
    """Return the staged rows of a CSV-only target that belong to each carrier's latest recorded table."""
    latest = (
        warehouse.targets[target]
        .read()
        .select("carrier_id", "newest.file_id", "newest._table")
    )
    return _union_target_sources(warehouse, target, offered).join(
        latest, ["carrier_id", "file_id", "_table"], "semi"
    )


def _targets_to_write(extraction: Extraction, warehouse: Warehouse) -> list[str]:
    """Return only targets that are new or fed by the current files, so a single-file load runs just a few jobs."""
    catalog = warehouse.catalog
    selected = {
        name for name, table in warehouse.targets.items() if not table.is_written()
    }
    if selected != set(catalog.targets):
        routed = extraction.files.filter(
            F.col("report").isin(list(catalog.sheets_by_report()))
        )
        (reports,) = routed.agg(F.collect_set("report")).first()
        selected |= {
            table.target for table in catalog.tables.values() if table.report in reports
        }
    return [name for name in catalog.targets if name in selected]


def _build_table(
    extraction: Extraction,
    warehouse: Warehouse,
    name: str,
    run_time: datetime,
    scratch: ScratchSpace,
) -> _BuildResult:
    catalog = warehouse.catalog
    table = catalog.tables[name]
    key = catalog.key_of(name)
    if not table.is_named and (
        key or table.calculations or table.parts[0].fill or table.parts[0].types
    ):
        return _build_table_from_headers(extraction, warehouse, name, run_time, scratch)
    df, skipped, failures = (build_table if key else build_text_table)(
        extraction, catalog, name, run_time
    )
    return _BuildResult(
        scratch.save(clear_null_markers(df) if key else df), skipped, failures
    )


def _build_table_from_headers(
    extraction: Extraction,
    warehouse: Warehouse,
    name: str,
    run_time: datetime,
    scratch: ScratchSpace,
) -> _BuildResult:
    table = warehouse.catalog.tables[name]
    key = warehouse.catalog.key_of(name)
    df = extract_rows_with_headers(extraction, name, table)
    order = get_row_order(extraction)
    cells, skipped, failures = sheet_headers.clean_and_enrich_cells(
        df, table, order, run_time, scratch
    )
    if not key:
        return _BuildResult(
            scratch.save(sheet_headers.to_text_rows(cells)), skipped, failures
        )
    grouped = scratch.save(sheet_headers.group_cells_by_row(cells))
    stored_types = warehouse.targets[table.target].types()
    inferred = sheet_headers.infer_columns(
        grouped, key if table.parts[0].lossless else ()
    )
    types = dict.fromkeys(key, UNTYPED)
    for column in inferred:
        # Preserve the original cell text for string columns, even if this load contains only numbers for them.
        is_string = (
            wider(stored_types.get(column.stored_name, UNTYPED), column.spark_type)
            == "string"
        )
        types[column.stored_name] = "string" if is_string else column.spark_type
    typed_df = sheet_headers.to_typed_rows(
        grouped, inferred, types | table.parts[0].types, key
    )
    return _BuildResult(scratch.save(typed_df), skipped, failures, inferred)


def _get_value_column_types(df: DataFrame) -> dict[str, str]:
    """Return the types of the columns to load, by name, excluding internal metadata columns."""
    return {
        name: dtype
        for name, dtype in df.dtypes
        if name not in (*_VERSION_ORDER, "_row_idx", SUPPLIED_COL, WRITTEN_COL)
    }


def _find_data_loss_issues(
    warehouse: Warehouse, table: str, df: DataFrame
) -> list[DataFrame]:
    """Return issues for values that do not fit the schema of the target or of its database copy."""
    catalog = warehouse.catalog
    source_types = _get_value_column_types(df)
    target = catalog.tables[table].target
    sink_schemas = {}
    if catalog.key_of(table) and not catalog.evolves(target):
        sink_schemas[f"target {target}"] = warehouse.targets[target].types()
    if catalog.key_of(table) and warehouse.database:
        sink_schemas[f"database table {target}"] = warehouse.database.types(target)
    return [
        build_data_loss_issues(
            split_null_keys(df, catalog.key_of(table)).accepted,
            source_types,
            stored_types,
            table,
            sink,
        )
        for sink, stored_types in sink_schemas.items()
        if stored_types and not source_types.items() <= stored_types.items()
    ]


def _union_target_sources(
    warehouse: Warehouse, target: str, offered: dict[str, DataFrame]
) -> DataFrame:
    """Union all source tables of a target. Within a file, ``_table`` gives later tables precedence over earlier ones.

    If the tables have different columns, each row lists those it supplies so the upsert does not overwrite the others.
    """
    source_dfs = [
        offered[name].drop("_row_idx", WRITTEN_COL)
        for name in warehouse.catalog.tables_of(target)
    ]
    if len({frozenset(df.columns) for df in source_dfs}) > 1:
        source_dfs = [
            df.withColumn(SUPPLIED_COL, F.lit(df.columns)) for df in source_dfs
        ]
    indexed_dfs = (
        df.withColumn("_table", F.lit(index)) for index, df in enumerate(source_dfs)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), indexed_dfs)


def _upsert_target(
    warehouse: Warehouse, name: str, offered: dict[str, DataFrame], run_time: datetime
) -> None:
    target = warehouse.catalog.targets[name]
    table = warehouse.targets[name]
    valid_df = split_null_keys(
        _union_target_sources(warehouse, name, offered), table.keys
    ).accepted
    evolve_schema = warehouse.catalog.evolves(name)
    if evolve_schema:
        _record_schema_changes(
            warehouse, name, _get_value_column_types(valid_df), run_time
        )
    table.upsert(valid_df, _VERSION_ORDER, target.mode, evolve_schema)
    if target.csv:
        export_csv(cast_untyped_to_string(table.read()), warehouse.exports, name)
    if not target.csv_changes and not warehouse.database:
        return
    affected_df = table.lookup(valid_df, table.keys)
    if target.csv_changes:
        affected_df = checkpoint_df(affected_df) if warehouse.database else affected_df
        reordered_df = affected_df.select(*map(quoted, table.types()))
        export_changes(
            cast_untyped_to_string(reordered_df),
            warehouse.changes_folder(name),
            table.last_load(),
        )
    if warehouse.database:
        projected_df = affected_df.drop(
            *(
                column
                for column in affected_df.columns
                if column not in valid_df.columns
            )
        )
        cast_df = cast_untyped_to_string(
            cast_columns(projected_df, warehouse.database.types(name))
        )
        warehouse.database.upsert(name, cast_df, table.keys, mode=target.mode)


def _record_schema_changes(
    warehouse: Warehouse, target: str, offered: Mapping[str, str], run_time: datetime
) -> None:
    """Record the columns a load will add or widen. Runs before the upsert so a crash cannot leave a change unlogged."""
    stored_types = warehouse.targets[target].types()
    changes = [
        {
            "target": target,
            "column_name": name,
            "old_type": stored_types.get(name),
            "new_type": dtype,
            "changed_at": run_time,
        }
        for name, dtype in merge_schemas([stored_types, offered]).items()
        if dtype != stored_types.get(name)
    ]
    if changes:
        with _RECORD_LOCK:
            warehouse.schema_changes.add(
                create_local_df(
                    warehouse.spark, changes, SCHEMA_CHANGES_SCHEMA
                ).coalesce(1)
            )


def _export_target(
    warehouse: Warehouse, name: str, offered: dict[str, DataFrame]
) -> None:
    """Export each carrier's latest table, tracked in a keyed table so late-arriving older files cannot replace it."""
    first_rows = _union_target_sources(warehouse, name, offered).filter(
        F.col("pos") == 0
    )
    versions = first_rows.select(
        "carrier_id", F.struct("file_id", "_table").alias("newest"), *_VERSION_ORDER
    )
    warehouse.targets[name].upsert(versions, _VERSION_ORDER)
    export_with_per_file_headers(
        select_export_rows(warehouse, name, offered),
        f"{warehouse.exports}/{name}",
        "carrier_id",
    )


def _quarantine_rejected_rows(
    warehouse: Warehouse, offered: dict[str, DataFrame]
) -> None:
    rejected = []
    for name, df in offered.items():
        table, key = warehouse.catalog.tables[name], warehouse.catalog.key_of(name)
        sheet, *other_sheets = {part.sheet for part in table.parts}
        if key:
            null_key_df = split_null_keys(df, key).rejected
            rejected.append(
                to_quarantine_rows(
                    null_key_df,
                    name,
                    table.target,
                    key,
                    None if other_sheets else sheet,
                )
            )
    if rejected:
        warehouse.quarantine.add(reduce(DataFrame.unionByName, rejected))
