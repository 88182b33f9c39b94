"""End-to-end jobs that load workbooks into the transit catalog's target tables."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions import quoted
from sheetmill.operators.column_types import UNTYPED, convert_value
from sheetmill.operators.cutting import DecodedWorkbooks
from sheetmill.plans import batch
from sheetmill.plans.catalog import Catalog, bundled_catalog, read_catalog
from sheetmill.plans.extraction import extract_workbooks
from sheetmill.plans.loading import select_export_rows, load
from sheetmill.plans.partners import merge_partners
from sheetmill.plans.sheet_headers import RENAMED_PREFIX
from sheetmill.plans.warehouse import Warehouse
from sheetmill.queries import RUN_TIME
from sheetmill.runtime import (
    ScratchSpace,
    broadcast_config_if_small,
    checkpoint_df,
    create_local_df,
    new_temp_path,
    ensure_min_partitions,
)
from sheetmill.sinks.csv import read_changes
from sheetmill.sources.objects import list_batch_inputs
from sheetmill.sources.tables import DOUBLE_COLUMNS, SCHEMAS

HOURS_TOLERANCE = 0.005

_OUTCOME = ["status", "reason", "table_count"]


def create_warehouse(
    spark: SparkSession,
    data_dir: str,
    job: str,
    catalog: Catalog | None = None,
    earlier_attempts: DataFrame | None = None,
) -> Warehouse:
    """Create a warehouse for all or part of the transit catalog, seeded with the stored tables in ``data_dir``."""
    speeds_df = spark.read.schema(SCHEMAS["speed_store"]).parquet(
        f"{data_dir}/speed_store.parquet"
    )
    speeds_df = speeds_df.replace(math.nan, None, DOUBLE_COLUMNS["speed_store"])
    mileage_df = spark.read.schema(SCHEMAS["mileage_store"]).parquet(
        f"{data_dir}/mileage_store.parquet"
    )
    mileage_df = mileage_df.replace(math.nan, None, DOUBLE_COLUMNS["mileage_store"])
    seed_tables = {"line_speed": speeds_df, "daily_mileage": mileage_df}
    return Warehouse(
        spark,
        new_temp_path(spark, job),
        catalog or bundled_catalog(),
        seed_tables,
        earlier_attempts,
    )


def load_targets(spark: SparkSession, data_dir: str, *targets: str) -> list[DataFrame]:
    """Load the given targets, decoding only their source sheets, and return the written tables."""
    workbooks_df = spark.read.schema(SCHEMAS["workbooks"]).parquet(
        f"{data_dir}/workbooks.parquet"
    )
    warehouse = create_warehouse(
        spark, data_dir, f"load_{targets[0]}", bundled_catalog().only(targets)
    )
    with ScratchSpace(spark) as scratch:
        batch.load_workbooks(
            list_batch_inputs(ensure_min_partitions(workbooks_df)),
            warehouse,
            RUN_TIME,
            scratch,
        )
    return [warehouse.targets[target_name].read() for target_name in targets]


def ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending workbooks into all targets and return each file's outcome."""
    workbooks_df = spark.read.schema(SCHEMAS["workbooks"]).parquet(
        f"{data_dir}/workbooks.parquet"
    )
    warehouse = create_warehouse(spark, data_dir, "ingest_reports")
    outcomes_df = batch.ingest(workbooks_df, warehouse, RUN_TIME)
    return outcomes_df.select("file_id", "carrier_id", "report", *_OUTCOME)


def tracked_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and merge all pending workbooks and return the attempts this run records in the ledger."""
    workbooks_df = spark.read.schema(SCHEMAS["workbooks"]).parquet(
        f"{data_dir}/workbooks.parquet"
    )
    ledger_df = spark.read.schema(SCHEMAS["file_ledger"]).parquet(
        f"{data_dir}/file_ledger.parquet"
    )
    warehouse = create_warehouse(
        spark, data_dir, "tracked_batch_run", earlier_attempts=ledger_df
    )
    outcomes_df = batch.ingest(workbooks_df, warehouse, RUN_TIME)
    attempts_df = warehouse.ledger.read().join(
        outcomes_df.select("attempt_id", "reason", "merged_rows"), "attempt_id"
    )
    upload_columns = ["carrier_id", "object_key", "file_name", "file_size_bytes"]
    result_columns = [
        "status",
        "reason",
        "error_message",
        "archive_path",
        "merged_rows",
    ]
    return attempts_df.select("file_id", "attempt_id", *upload_columns, *result_columns)


def ingest_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending workbooks and return every ingestion issue, from unreadable files to quarantined rows."""
    workbooks_df = spark.read.schema(SCHEMAS["workbooks"]).parquet(
        f"{data_dir}/workbooks.parquet"
    )
    warehouse = Warehouse(
        spark, new_temp_path(spark, "ingest_issues"), bundled_catalog()
    )
    with ScratchSpace(spark) as scratch:
        batch.load_workbooks(
            list_batch_inputs(ensure_min_partitions(workbooks_df)),
            warehouse,
            RUN_TIME,
            scratch,
        )
    tables = warehouse.catalog.tables
    target_by_table = F.map_from_arrays(
        F.lit(list(tables)), F.lit([table.target for table in tables.values()])
    )
    file_issues_df = (
        warehouse.issues.read()
        .replace(
            {"unreadable": "unreadable_file", "malformed_sheet": "missing_sheet"},
            subset="kind",
        )
        .withColumn("target", target_by_table[F.col("table_name")])
    )
    row_issues_df = warehouse.quarantine.read().withColumns(
        {"kind": F.lit("null_key"), "item": F.col("null_key")}
    )
    issues_df = file_issues_df.unionByName(row_issues_df, allowMissingColumns=True)
    return issues_df.select(
        "file_id", "carrier_id", "kind", "target", "sheet", "item", "row_idx"
    )


def load_by_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rush-hour speeds using sheet headers as column names. Return one row per day and column, with its type."""
    workbooks_df = spark.read.schema(SCHEMAS["workbooks"]).parquet(
        f"{data_dir}/workbooks.parquet"
    )
    target_name = "rush_hour_history"
    warehouse = Warehouse(
        spark,
        new_temp_path(spark, "load_by_sheet_headers"),
        bundled_catalog(target_name),
    )
    with ScratchSpace(spark) as scratch:
        inferred_columns = batch.load_workbooks(
            list_batch_inputs(ensure_min_partitions(workbooks_df)),
            warehouse,
            RUN_TIME,
            scratch,
        ).found_columns[target_name]
    unpivot_structs = []
    for column in inferred_columns:
        if column.name != "date":
            value = F.col(quoted(column.stored_name))
            is_numeric = column.spark_type in ("bigint", "double")
            unpivot_structs.append(
                F.struct(
                    F.lit(column.name).alias("column_name"),
                    F.lit(column.sql_type).alias("sql_type"),
                    (value if is_numeric else F.lit(None)).cast("double").alias("num"),
                    convert_value(
                        value, UNTYPED if is_numeric else column.spark_type, "string"
                    ).alias("value"),
                )
            )
    if not unpivot_structs:
        schema = "carrier_id bigint, date date, column_name string, sql_type string, num double, value string"
        return create_local_df(spark, [], schema)
    return (
        warehouse.targets[target_name]
        .read()
        .select("carrier_id", "date", F.inline(F.array(*unpivot_structs)))
    )


def evolve_target_schema(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-03-01"
) -> DataFrame:
    """Build the absence history in three loads and return each value with its column's type history.

    An initial load ingests the first valid sheet, a backfill ingests the other uploads before ``cutoff``, and a final
    load ingests the rest. Each load adds columns and widens types as its sheets require, so no values are lost.
    """
    workbooks_df = spark.read.schema(SCHEMAS["workbooks"]).parquet(
        f"{data_dir}/workbooks.parquet"
    )
    target_name = "absence_history"
    warehouse = Warehouse(
        spark,
        new_temp_path(spark, "evolve_target_schema"),
        bundled_catalog(target_name),
    )
    with ScratchSpace(spark) as scratch:
        extraction = extract_workbooks(
            list_batch_inputs(ensure_min_partitions(workbooks_df)),
            warehouse.catalog,
            scratch,
        )
        valid_df = extraction.heads.filter(F.isnull("rejection"))
        (first_file_id,) = valid_df.agg(
            F.min(F.struct("modified_at", "file_id"))["file_id"]
        ).first()
        is_before_cutoff = F.col("modified_at") < F.lit(cutoff).cast("timestamp_ntz")
        assigned_load = (
            F.when(F.col("file_id") == first_file_id, 1)
            .when(is_before_cutoff, 2)
            .otherwise(3)
        )
        for load_number in 1, 2, 3:
            load(
                extraction.of_files(assigned_load == load_number),
                warehouse,
                RUN_TIME + timedelta(days=load_number),
                scratch,
            )

    target = warehouse.targets[target_name]
    unpivot_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            convert_value(F.col(quoted(column)), data_type, "string").alias("value"),
        )
        for column, data_type in target.types().items()
        if column not in target.keys
    ]
    values_df = create_local_df(
        spark,
        [],
        "carrier_id bigint, date date, id string, column_name string, value string",
    )
    if unpivot_structs:
        values_df = target.read().select(
            *target.keys, F.inline(F.array(*unpivot_structs))
        )
    new_type = F.nullif(F.col("new_type"), F.lit(UNTYPED))
    type_history_df = (
        warehouse.schema_changes.read()
        .groupBy("column_name")
        .agg(
            F.date_diff(F.min("changed_at"), F.lit(RUN_TIME.date())).alias(
                "first_load"
            ),
            F.min_by(new_type, "changed_at").alias("first_type"),
            F.max_by(new_type, "changed_at").alias("final_type"),
        )
    )
    original_name = F.regexp_replace("column_name", f"^{RENAMED_PREFIX}", "").alias(
        "column_name"
    )
    joined_df = values_df.join(
        broadcast_config_if_small(type_history_df), "column_name"
    )
    return joined_df.select(
        *target.keys, original_name, "first_load", "first_type", "final_type", "value"
    )


def resume_unfinished_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the workbooks with no successful attempt in the ledger and return their outcomes."""
    workbooks_df = spark.read.schema(SCHEMAS["workbooks"]).parquet(
        f"{data_dir}/workbooks.parquet"
    )
    ledger_df = spark.read.schema(SCHEMAS["file_ledger"]).parquet(
        f"{data_dir}/file_ledger.parquet"
    )
    warehouse = create_warehouse(
        spark, data_dir, "resume_unfinished_files", earlier_attempts=ledger_df
    )
    outcomes_df = batch.resume(list_batch_inputs(workbooks_df), warehouse, RUN_TIME)
    return outcomes_df.select(
        "file_id", "carrier_id", "earlier_attempts", "earlier_status", *_OUTCOME
    )


def rebuild_from_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all targets from decoded sheets in a new warehouse and return row counts for each target."""
    files_df = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows_df = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    warehouse = Warehouse(
        spark, new_temp_path(spark, "rebuild_from_grids"), bundled_catalog()
    )
    return batch.rebuild(DecodedWorkbooks(files_df, rows_df), warehouse, RUN_TIME)


def ingest_user_spec(
    spark: SparkSession, data_dir: str, catalog_path: str | None = None
) -> DataFrame:
    """Load workbooks using a custom catalog file and return the union of its keyed targets, tagged by ``target``.

    Defaults to the bundled example catalog, which loads the trip summary and a ride trend from the mileage sheet.
    """
    workbooks_df = spark.read.schema(SCHEMAS["workbooks"]).parquet(
        f"{data_dir}/workbooks.parquet"
    )
    catalog = (
        read_catalog(catalog_path) if catalog_path else bundled_catalog("trip_summary")
    )
    warehouse = Warehouse(spark, new_temp_path(spark, "ingest_user_spec"), catalog)
    batch.ingest(workbooks_df, warehouse, RUN_TIME)
    keyed_targets = (
        name
        for name, target in catalog.targets.items()
        if target.key and warehouse.targets[name].is_readable()
    )
    target_dfs = (
        warehouse.targets[name].read().select(F.lit(name).alias("target"), "*")
        for name in keyed_targets
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), target_dfs)


def merge_partner_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each carrier's latest "today" and "tomorrow" task reports by zone."""
    workbooks_df = spark.read.schema(SCHEMAS["workbooks"]).parquet(
        f"{data_dir}/workbooks.parquet"
    )
    warehouse = Warehouse(
        spark, new_temp_path(spark, "merge_partner_reports"), bundled_catalog()
    )
    return merge_partners(
        list_batch_inputs(ensure_min_partitions(workbooks_df)),
        warehouse,
        "task_status",
        RUN_TIME,
    ).drop("pairing")


def export_rush_hour_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each carrier's latest rush-hour table as CSV with its original headers and return one row per cell."""
    workbooks_df = spark.read.schema(SCHEMAS["workbooks"]).parquet(
        f"{data_dir}/workbooks.parquet"
    )
    target_name = "rush_hour_speed"
    warehouse = create_warehouse(
        spark, data_dir, "export_rush_hour_speed", bundled_catalog().only([target_name])
    )
    with ScratchSpace(spark) as scratch:
        staged = batch.load_workbooks(
            list_batch_inputs(ensure_min_partitions(workbooks_df)),
            warehouse,
            RUN_TIME,
            scratch,
        ).offered
        export_df = checkpoint_df(select_export_rows(warehouse, target_name, staged))
    cells_df = export_df.select(
        "*", F.posexplode(F.arrays_zip("header", "texts")).alias("col_pos", "cell")
    )
    return cells_df.select(
        "carrier_id",
        "file_id",
        "pos",
        "col_pos",
        "cell.header",
        F.col("cell.texts").alias("value"),
    )


def export_line_speed_changes(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-03-01"
) -> DataFrame:
    """Write one incremental CSV export of line speeds per load and read the exports back with their ``load_no``.

    The first load ingests uploads before ``cutoff`` and the second ingests the rest. Each export contains the rows
    upserted by its load, including review notes, so downstream consumers never need to refetch the full table.
    """
    workbooks_df = spark.read.schema(SCHEMAS["workbooks"]).parquet(
        f"{data_dir}/workbooks.parquet"
    )
    target_name = "line_speed"
    catalog = bundled_catalog().only([target_name])
    catalog = replace(
        catalog,
        targets={target_name: replace(catalog.targets[target_name], csv_changes=True)},
    )
    warehouse = create_warehouse(spark, data_dir, "export_line_speed_changes", catalog)
    is_before_cutoff = F.col("modified_at") < F.lit(cutoff).cast("timestamp_ntz")
    with ScratchSpace(spark) as scratch:
        extraction = extract_workbooks(
            list_batch_inputs(ensure_min_partitions(workbooks_df)), catalog, scratch
        )
        for file_filter in is_before_cutoff, ~is_before_cutoff:
            load(extraction.of_files(file_filter), warehouse, RUN_TIME, scratch)
    return read_changes(
        spark,
        warehouse.changes_folder(target_name),
        warehouse.targets[target_name].read().schema,
    )


def hours_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sum of each bus driver's weekday, Friday and Saturday hours against the monthly summary."""
    summary_df, details_df = load_targets(
        spark, data_dir, "hours_summary", "hours_by_day_type"
    )
    group_keys = ["carrier_id", "work_month", "id_num", "personal_id"]
    hours = F.col("billable_hours")
    summary_hours_df = summary_df.select(
        *group_keys, hours.alias("total"), F.lit(False).alias("is_detail")
    )
    detail_hours_df = details_df.select(
        *group_keys, hours.alias("detail"), F.lit(True).alias("is_detail")
    )
    verdict = (
        F.when(F.bool_and("is_detail"), "no_summary")
        .when(F.count_if("is_detail") == 0, "no_detail")
        .when(F.count("total") + F.count("detail") < F.count("*"), "incomplete")
        .when(F.abs(F.max("total") - F.sum("detail")) < HOURS_TOLERANCE, "match")
        .otherwise("mismatch")
    )
    return (
        summary_hours_df.unionByName(detail_hours_df, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.max("total").alias("summary_hours"),
            F.sum("detail").alias("detail_hours"),
            F.count_if("is_detail").cast("int").alias("detail_rows"),
            verdict.alias("verdict"),
        )
    )


def load_daily_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily mileage history, preserving a day's main metrics when they are null in later reports."""
    return load_targets(spark, data_dir, "daily_mileage")[0]


def load_daily_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily counts of late, early and missed trips from the latest report for each day."""
    return load_targets(spark, data_dir, "daily_exceptions")[0]


def load_fine_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each report's fine totals, taking the report date from another sheet in the same workbook."""
    return load_targets(spark, data_dir, "fine_totals")[0]


def load_fines_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fines, rides and kilometres for the six areas as one wide row per report date."""
    return load_targets(spark, data_dir, "fines_by_area")[0]


def load_task_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tasks per zone and day from both the "today" report and the previous day's "tomorrow" report."""
    return load_targets(spark, data_dir, "task_status")[0]


def load_agreed_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily network speed with its running average within each report."""
    return load_targets(spark, data_dir, "agreed_speed")[0]


def load_line_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert line speeds from the workbooks, preserving manually entered review notes."""
    return load_targets(spark, data_dir, "line_speed")[0]


def load_hours_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly paid and driving hours per bus driver."""
    return load_targets(spark, data_dir, "hours_summary")[0]


def load_hours_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weekday, Friday and Saturday hours sheets into one table, tagged by day type."""
    return load_targets(spark, data_dir, "hours_by_day_type")[0]


def load_driver_absence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily absence records with full names, stripping footnote markers."""
    return load_targets(spark, data_dir, "driver_absence")[0]


def load_validations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly ticket validations from two tables on one sheet, joined by row position, with a running total."""
    return load_targets(spark, data_dir, "validations")[0]


def load_distance_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load six monthly distance and energy tables joined by month, in whole units and with the year added."""
    return load_targets(spark, data_dir, "distance_energy")[0]
