"""Dry runs for catalog authors and maintainers: preview a catalog's output for a set of files without loading them."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions import cast_cell, dash_to_null, has_content
from sheetmill.operators.cleaning import clear_null_markers, draft_columns
from sheetmill.operators.columns import SKIPPED_COLUMN
from sheetmill.operators.cutting import DecodedWorkbooks, explode_table_cells
from sheetmill.plans.catalog import Catalog, bundled_catalog
from sheetmill.plans.extraction import (
    Extraction,
    extract_grids,
    extract_workbooks,
    part_id,
)
from sheetmill.plans.results import (
    build_calculation_issues,
    build_file_results,
    explode_issues,
)
from sheetmill.plans.tables import build_table, key_cell
from sheetmill.queries import RUN_TIME
from sheetmill.runtime import (
    ScratchSpace,
    checkpoint_df,
    run_concurrently,
    escape_glob,
    new_temp_path,
    create_config_df,
)
from sheetmill.sources.tables import SCHEMAS


def share_report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's fine totals with the report date from another sheet. Undated files are reported as issues."""
    files_df = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows_df = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    folder = new_temp_path(spark, "trial_fine_totals")
    return offered_rows(
        DecodedWorkbooks(files_df, rows_df),
        bundled_catalog(),
        "fine_totals",
        RUN_TIME,
        folder,
    )


def zip_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each file's two validation tables by row position, skipping the second table's leading total row."""
    files_df = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows_df = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    folder = new_temp_path(spark, "trial_validations")
    return offered_rows(
        DecodedWorkbooks(files_df, rows_df),
        bundled_catalog(),
        "validations",
        RUN_TIME,
        folder,
    )


def multi_sheet_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each file's six distance and energy blocks on month, taking the year from its validations table."""
    files_df = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows_df = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    folder = new_temp_path(spark, "trial_distance_energy")
    return offered_rows(
        DecodedWorkbooks(files_df, rows_df),
        bundled_catalog(),
        "distance_energy",
        RUN_TIME,
        folder,
    )


def union_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rows of the "today" and "tomorrow" reports for their shared target, with lineage columns."""
    files_df = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows_df = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    folder = new_temp_path(spark, "trial_task_status")
    return offered_rows(
        DecodedWorkbooks(files_df, rows_df),
        bundled_catalog(),
        "task_status",
        RUN_TIME,
        folder,
    )


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per target column, the non-empty cells that would load as null because they cannot be cast to its type."""
    files_df = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows_df = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    return count_cast_failures(DecodedWorkbooks(files_df, rows_df), bundled_catalog())


def offered_rows(
    grids: DecodedWorkbooks,
    catalog: Catalog,
    target: str,
    run_time: datetime,
    folder: str,
) -> DataFrame:
    """Return each file's candidate rows for a keyed target, before null-key filtering and deduplication.

    ``file_id``, ``table_name`` and ``pos`` identify each row's source. The result is written to ``rows`` under the new
    ``folder``, alongside ``issues`` that explain why a file produced no rows.
    """
    catalog, spark = catalog.only([target]), grids.rows.sparkSession
    with ScratchSpace(spark) as scratch:
        extraction = extract_grids(grids, catalog, scratch)
        tables = {
            name: build_table(extraction, catalog, name, run_time)
            for name in catalog.tables_of(target)
        }
        tagged_dfs = (
            table.rows.select(F.lit(name).alias("table_name"), "*")
            for name, table in tables.items()
        )
        rows_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
        )
        skipped_by_table = {name: table.skipped for name, table in tables.items()}
        issue_dfs = [
            explode_issues(
                build_file_results(extraction, catalog, run_time), skipped_by_table
            )
        ]
        for name, table in tables.items():
            issue_dfs += build_calculation_issues(
                table.failures, extraction.files, name
            )
        run_concurrently(
            spark,
            lambda: clear_null_markers(rows_df.drop("_row_idx")).write.parquet(
                f"{folder}/rows"
            ),
            lambda: reduce(DataFrame.unionByName, issue_dfs).write.parquet(
                f"{folder}/issues"
            ),
        )
    return spark.read.parquet(escape_glob(f"{folder}/rows"))


def propose_columns(objects_df: DataFrame, catalog: Catalog) -> dict[str, list[str]]:
    """Infer a ``columns`` setting from workbook headers and values for each table that lacks one."""
    unnamed_tables = {
        part_id(name, 0): name
        for name, table in catalog.tables.items()
        if not table.is_named
    }
    column_spec = F.coalesce(
        F.concat("column_name", F.lit(" "), "column_type"), F.lit(SKIPPED_COLUMN)
    )
    ordered_specs = F.sort_array(
        F.collect_list(F.struct("col_pos", column_spec.alias("text")))
    )["text"]
    with ScratchSpace(objects_df.sparkSession) as scratch:
        parts_df = extract_workbooks(objects_df, catalog, scratch).parts.filter(
            F.col("table_id").isin(list(unnamed_tables))
        )
        drafts = (
            draft_columns(explode_table_cells(parts_df))
            .groupBy("table_id")
            .agg(ordered_specs)
            .collect()
        )
    return {unnamed_tables[table_id]: columns for table_id, columns in sorted(drafts)}


def count_cast_failures(grids: DecodedWorkbooks, catalog: Catalog) -> DataFrame:
    """Count values that would load as null because they cannot be cast, such as ``1,204`` or ``tbd``.

    Returns one row per ``table_name`` and ``column_name`` with failures: the ``value_count`` of cells that are neither
    empty nor a dash, the ``unreadable_count`` among them, and an ``example`` with its ``example_file_id``. A key cell
    is counted once per file that contains the table. Skipped rows are excluded.
    """
    data_types = {column.type for part in catalog.parts() for column in part.columns}
    data_types |= {key.type for table in catalog.tables.values() for key in table.keys}
    cell, cast_failed = F.col("cell"), F.lit(False)
    for data_type in sorted(data_types):
        cast_failed |= (F.col("type") == data_type) & cast_cell(
            cell, data_type
        ).isNull()
    with ScratchSpace(grids.rows.sparkSession) as scratch:
        return checkpoint_df(
            _get_typed_cells(extract_grids(grids, catalog, scratch), catalog)
            .filter(has_content(dash_to_null(cell["text"])))
            .withColumn(
                "lost",
                F.when(cast_failed, F.struct(cell["text"].alias("text"), "file_id")),
            )
            .groupBy("table_name", "column_name")
            .agg(
                F.count("*").alias("value_count"),
                F.count("lost").alias("unreadable_count"),
                F.min("lost")["text"].alias("example"),
                F.min("lost")["file_id"].alias("example_file_id"),
            )
            .filter(F.col("unreadable_count") > 0)
        )


def _get_typed_cells(extraction: Extraction, catalog: Catalog) -> DataFrame:
    """Return the table cells and key cells to cast, with their target ``type``, ``table_name`` and ``column_name``."""
    column_specs = [
        {
            "table_id": part_id(name, part_index),
            "col_pos": col_pos,
            "skip_rows": part.skip_rows,
        }
        | {"table_name": name, "column_name": column, "type": data_type}
        for name, table in catalog.tables.items()
        for part_index, part in enumerate(table.parts)
        for col_pos, (column, data_type) in enumerate(part.columns)
        if column != SKIPPED_COLUMN and data_type != "string"
    ]
    schema = "table_id string, col_pos int, skip_rows int, table_name string, column_name string, type string"
    cells_df = (
        extraction.parts.select(
            "file_id", "table_id", "pos", F.posexplode("cells").alias("col_pos", "cell")
        )
        .join(
            create_config_df(extraction.parts.sparkSession, column_specs, schema),
            ["table_id", "col_pos"],
        )
        .filter(F.col("pos") >= F.col("skip_rows"))
    )
    for name, table in catalog.tables.items():
        if keys := [key for key in table.keys if not key.format]:
            is_part = F.col("table_id").isin(
                [part_id(name, part_index) for part_index in range(len(table.parts))]
            )
            files_df = extraction.keys.join(
                extraction.heads.filter(is_part & F.isnull("rejection")),
                "file_id",
                "semi",
            )
            key_structs = [
                F.struct(F.lit(key.name), F.lit(key.type), key_cell(key).alias("cell"))
                for key in keys
            ]
            key_cells_df = files_df.select(
                "file_id", F.lit(name), F.inline(F.array(*key_structs))
            )
            key_cells_df = key_cells_df.toDF(
                "file_id", "table_name", "column_name", "type", "cell"
            )
            cells_df = cells_df.unionByName(key_cells_df, allowMissingColumns=True)
    return cells_df
