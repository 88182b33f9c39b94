"""Join each carrier's latest tables from two partner reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.operators.calculations import (
    Calculation,
    CalculationResult,
    SkippedCalculation,
    apply_calculations,
)
from sheetmill.operators.cleaning import clear_null_markers
from sheetmill.operators.ordering import RowOrder
from sheetmill.operators.reshaping import merge_outer
from sheetmill.plans.catalog import MergeSpec, TableSpec
from sheetmill.plans.extraction import FILE_COLUMNS, Extraction, extract_workbooks
from sheetmill.plans.results import build_calculation_issues, build_issue
from sheetmill.plans.tables import extract_table_rows
from sheetmill.plans.warehouse import Warehouse
from sheetmill.runtime import ScratchSpace, checkpoint_df, escape_glob
from sheetmill.sinks.csv import sanitize_name


class MergeResult(NamedTuple):
    """The output of a merge: the written rows, the ``merged_rows`` count per selected ``file_id``, and any issues."""

    rows: DataFrame
    files: DataFrame
    issues: DataFrame


def merge_partners(
    objects: DataFrame,
    warehouse: Warehouse,
    name: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run a single catalog merge on the objects, write the result to a run folder, and return it."""
    run_time = run_time or datetime.now()
    catalog = warehouse.catalog
    with ScratchSpace(warehouse.spark) as scratch:
        merge_catalog = catalog.only(
            [catalog.tables[side].target for side in catalog.merges[name].tables]
        )
        extraction = extract_workbooks(objects, merge_catalog, scratch)
        merged = merge_extracted(
            extraction,
            warehouse,
            name,
            run_time,
            warehouse.new_run_folder(run_time),
            scratch,
        )
        warehouse.issues.add(merged.issues)
    return merged.rows


def merge_extracted(
    extraction: Extraction,
    warehouse: Warehouse,
    name: str,
    run_time: datetime,
    folder: str,
    scratch: ScratchSpace,
) -> MergeResult:
    """Run a catalog merge on extracted data and write the result to a folder.

    Columns present in both tables are suffixed with the last word of their report name, and ``pairing`` is the row
    number within each carrier. A carrier with only one of the two tables produces an issue instead of rows. If the
    warehouse has a database, each carrier's rows there replace those from earlier runs.
    """
    spark = warehouse.spark
    merge = warehouse.catalog.merges[name]
    tables = {side: warehouse.catalog.tables[side] for side in merge.tables}
    suffixes = _get_merge_suffixes(spark, tables)
    title = sanitize_name(spark, f"merged {merge.title} {' '.join(suffixes)}")
    source_dfs = [
        clear_null_markers(extract_table_rows(extraction, side, table))
        for side, table in tables.items()
    ]
    left, right = (
        df.select(*FILE_COLUMNS, F.lit(index).alias("side"))
        for index, df in enumerate(source_dfs)
    )
    version = F.struct("modified_at", "file_id")
    latest_files = scratch.save(
        left.union(right)
        .groupBy("carrier_id")
        .agg(
            F.array(
                *(
                    F.max(F.when(F.col("side") == side, version))["file_id"]
                    for side in (0, 1)
                )
            ).alias("file_ids")
        )
        .withColumn("has_both", F.size(F.array_compact("file_ids")) == 2)
    )
    merged, skipped, failures = _merge_latest_tables(
        source_dfs, latest_files, merge, suffixes, run_time
    )
    merged.write.parquet(f"{folder}/{title}")
    output_df = spark.read.schema(merged.schema).parquet(
        escape_glob(f"{folder}/{title}")
    )
    if warehouse.database:
        warehouse.database.upsert(
            title, output_df, ["carrier_id", "pairing"], replacing="carrier_id"
        )
    files = latest_files.join(
        output_df.groupBy("carrier_id").count(), "carrier_id", "left"
    ).select(
        F.explode(F.array_compact("file_ids")).alias("file_id"),
        F.coalesce("count", F.lit(0)).alias("merged_rows"),
    )
    left_files = latest_files.select(
        F.col("file_ids")[0].alias("file_id"), "carrier_id"
    )
    issues = [
        _build_merge_issues(latest_files, title, tables, skipped),
        *build_calculation_issues(failures, left_files, title, on="carrier_id"),
    ]
    return MergeResult(output_df, files, reduce(DataFrame.unionByName, issues))


def _get_merge_suffixes(
    spark: SparkSession, tables: dict[str, TableSpec]
) -> tuple[str, ...]:
    """Return the last word of each report name, falling back to the table names if the words are equal."""
    words = tuple(
        sanitize_name(spark, table.report.split()[-1]) for table in tables.values()
    )
    return words if len(set(words)) == 2 else tuple(tables)


def _merge_latest_tables(
    source_dfs: list[DataFrame],
    latest_files: DataFrame,
    merge: MergeSpec,
    suffixes: tuple[str, ...],
    run_time: datetime,
) -> CalculationResult:
    join_inputs = []
    for index, df in enumerate(source_dfs):
        files = latest_files.filter(F.col("has_both")).select(
            F.col("file_ids")[index].alias("file_id")
        )
        latest_df = df.join(files, "file_id", "semi")
        join_inputs.append(
            latest_df.drop("file_id", "modified_at", "pos", "_row_count", "_row_idx")
        )
    position_cols = [f"_place_{suffix}" for suffix in suffixes]
    joined = checkpoint_df(
        merge_outer(*join_inputs, ["carrier_id", merge.on], suffixes)
    )
    calculations = [Calculation("pairing", "position"), *merge.calculations]
    result = apply_calculations(
        joined,
        calculations,
        RowOrder(["carrier_id"], [merge.on, *position_cols]),
        run_time,
    )
    return result._replace(rows=result.rows.drop(*position_cols))


def _build_merge_issues(
    latest_files: DataFrame,
    title: str,
    tables: dict[str, TableSpec],
    skipped: Sequence[SkippedCalculation],
) -> DataFrame:
    left_msg, right_msg = (
        f"no usable partner report {table.report}" for table in tables.values()
    )
    missing_partner = build_issue(
        "missing_partner",
        F.when(F.col("file_ids")[0].isNull(), left_msg).otherwise(right_msg),
        table=title,
    )
    skipped_issues = [
        build_issue("skipped_calculation", str(item), table=title)
        for item in set(skipped)
    ]
    issues = F.when(F.col("has_both"), F.array(*skipped_issues)).otherwise(
        F.array(missing_partner)
    )
    return latest_files.select(
        F.array_compact("file_ids")[0].alias("file_id"), "carrier_id", F.inline(issues)
    )
