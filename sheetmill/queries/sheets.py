"""Queries over decoded sheets, configured by the ``table_specs`` and ``key_specs`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetmill.functions import HEBREW_MONTH_WORD, cell_date, column_name, table_name
from sheetmill.operators import cleaning, columns, keys, reshaping
from sheetmill.operators.cutting import (
    TABLE_KEYS,
    DecodedWorkbooks,
    extract_table_bodies,
    extract_tables,
    locate_tables,
    contains_phrase,
    filter_layout_sheets,
    row_stripe,
    explode_table_cells,
    select_cell_text,
    find_title_column,
)
from sheetmill.operators.hot_keys import salted_join
from sheetmill.queries import RUN_TIME
from sheetmill.runtime import (
    broadcast_config_if_small,
    checkpoint_df,
    escape_glob,
    new_temp_path,
)
from sheetmill.sources.tables import SCHEMAS

_ROW_KEY = [*TABLE_KEYS, "pos"]
_CELL_KEY = [*_ROW_KEY, "col_pos"]


def key_cell_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw value of every configured key cell in each file."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["key_specs"]).parquet(f"{data_dir}/key_specs.parquet")
    )
    return keys.lookup_keys(DecodedWorkbooks(files, rows), specs).select(
        "file_id",
        "spec_id",
        "sheet",
        "key_name",
        "cell.kind",
        F.col("cell.text").alias("cell_text"),
        F.nanvl("cell.num", F.lit(None)).alias("num"),
        "cell.ts",
    )


def key_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format day and year keys after applying the configured date offset. Unparseable values keep their text."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["key_specs"]).parquet(f"{data_dir}/key_specs.parquet")
    )
    key_cells = keys.lookup_keys(
        DecodedWorkbooks(files, rows),
        specs.filter(F.col("out_format").isin("day", "year")),
    )
    is_parsed = F.col("key_date").isNotNull()
    return keys.format_keys(key_cells).select(
        "file_id", "spec_id", "key_name", "value", is_parsed.alias("parsed")
    )


def key_month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert month keys, given as Hebrew labels or dates, to the first day of the month."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["key_specs"]).parquet(f"{data_dir}/key_specs.parquet")
    )
    key_cells = keys.lookup_keys(
        DecodedWorkbooks(files, rows), specs.filter(F.col("out_format") == "month")
    )
    return keys.format_keys(key_cells).select(
        "file_id", "spec_id", F.col("key_date").alias("month_start"), "value"
    )


def file_key_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key values in scope for each sheet, accumulated across the workbook in sheet order.

    A later sheet overwrites a key of the same name, even with a blank value. Sheets missing from the file neither
    inherit nor contribute keys.
    """
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["key_specs"]).parquet(f"{data_dir}/key_specs.parquet")
    )
    sheet_order = F.min("sheet_ord").over(Window.partitionBy("file_id", "sheet"))
    sheet_sort_key = F.struct(sheet_order.alias("ord"), F.col("sheet").alias("name"))
    return (
        keys.lookup_keys(DecodedWorkbooks(files, select_cell_text(rows)), specs)
        .join(rows.select("file_id", "sheet").distinct(), ["file_id", "sheet"])
        # Partitioning by file is safe because the number of keys per file is bounded by the specs.
        .repartition("file_id")
        .select(
            "file_id",
            "key_name",
            "spec_id",
            F.col("cell.text").alias("value"),
            sheet_sort_key.alias("turn"),
        )
        .withColumn("turns", F.collect_set("turn").over(Window.partitionBy("file_id")))
        .withColumn(
            "sheet",
            F.explode(
                F.filter("turns", lambda sort_key: sort_key >= F.col("turn"))["name"]
            ),
        )
        .groupBy("file_id", "sheet", "key_name")
        .agg(
            F.max("turn")["name"].alias("source_sheet"),
            F.max_by("value", F.struct("turn", "spec_id")).alias("value"),
        )
    )


def title_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title position and header row of each title-anchored table in each file."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    layouts = specs.filter(F.col("anchor") == "title")
    # Join rows to layouts on sheet name alone, so the join with files shuffles only the matches, not every row.
    first_matches = (
        rows.select("file_id", "sheet", "row_idx", F.col("cells.text").alias("texts"))
        .join(layouts.select("table_id", "sheet", "title"), "sheet")
        .withColumn("col", find_title_column(F.col("texts"), F.col("title")))
        .filter(F.col("col").isNotNull())
        .groupBy(*TABLE_KEYS)
        .agg(
            F.min("row_idx").alias("title_row"),
            F.min_by("col", "row_idx").alias("title_col"),
        )
    )
    anchors = files.join(layouts, "report").join(first_matches, TABLE_KEYS)
    return anchors.select(
        *TABLE_KEYS,
        "title_row",
        "title_col",
        (F.col("title_row") + 1).alias("header_row"),
    )


def text_search_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first row containing each search phrase: ignoring years, ignoring years from row 20 on, and verbatim."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    layouts = specs.filter(F.col("anchor") == "search")
    row_idx = F.col("row_idx")
    matches_any_year = contains_phrase(
        F.col("texts"), F.col("title"), ignore_years=True
    )
    matches_exactly = contains_phrase(
        F.col("texts"), F.col("title"), ignore_years=False
    )
    first_matches = (
        rows.select("file_id", "sheet", row_idx, F.col("cells.text").alias("texts"))
        .join(layouts.select("table_id", "sheet", "title"), "sheet")
        .filter((row_idx >= 0) & (matches_any_year | matches_exactly))
        .groupBy(*TABLE_KEYS)
        .agg(
            F.min(F.when(matches_any_year, row_idx)).alias("found_row"),
            F.min(F.when((row_idx >= 20) & matches_any_year, row_idx)).alias(
                "found_from_20"
            ),
            F.min(F.when(matches_exactly, row_idx)).alias("exact_row"),
        )
    )
    return (
        files.join(layouts, "report")
        .select(*TABLE_KEYS)
        .join(first_matches, TABLE_KEYS, "left")
    )


def titled_table_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells of title-anchored tables with no configured width.

    Blank columns are dropped, and those that have a header are recorded in an issues table.
    """
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    layouts = specs.filter((F.col("anchor") == "title") & F.col("col_count").isNull())
    table_meta = checkpoint_df(locate_tables(DecodedWorkbooks(files, rows), layouts))
    dropped_headers = table_meta.select(
        *TABLE_KEYS, "sheet", F.explode("dropped_headers").alias("dropped_header")
    )
    dropped_headers.write.parquet(f"{new_temp_path(spark, 'titled_table_auto')}/issues")
    tables = extract_table_bodies(
        filter_layout_sheets(select_cell_text(rows), layouts), table_meta
    )
    return explode_table_cells(tables).select(
        *_CELL_KEY, "header", F.col("cell.text").alias("value")
    )


def titled_table_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells of fixed-width, title-anchored tables, which may appear side by side."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    layouts = specs.filter(
        (F.col("anchor") == "title")
        & F.col("col_count").isNotNull()
        & ~F.col("from_end")
    )
    tables = extract_tables(DecodedWorkbooks(files, select_cell_text(rows)), layouts)
    return explode_table_cells(tables).select(
        *_CELL_KEY, "header", F.col("cell.text").alias("value")
    )


def titled_table_from_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells in the trailing columns of title-anchored tables whose leading columns vary."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    layouts = specs.filter(
        (F.col("anchor") == "title")
        & F.col("col_count").isNotNull()
        & F.col("from_end")
    )
    tables = extract_tables(DecodedWorkbooks(files, select_cell_text(rows)), layouts)
    return explode_table_cells(tables).select(
        *_CELL_KEY, "header", F.col("cell.text").alias("value")
    )


def offset_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells of tables with a configured header row, detecting the table bounds per file."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    tables = extract_tables(
        DecodedWorkbooks(files, select_cell_text(rows)),
        specs.filter(F.col("anchor") == "offset"),
    )
    return explode_table_cells(tables).select(
        *_CELL_KEY, "header", F.col("cell.text").alias("value")
    )


def table_body_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table body's row range, the reason it ends, and the number of populated rows excluded after a gap."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    last_row = F.col("first_row") + (F.col("row_count") - 1)
    return locate_tables(DecodedWorkbooks(files, rows), specs).select(
        *TABLE_KEYS,
        "sheet",
        "first_row",
        last_row.alias("last_row"),
        "row_count",
        "ended_by",
        "rows_left_out",
    )


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title-anchored table's remaining column count and the headers of its dropped blank columns."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    return locate_tables(
        DecodedWorkbooks(files, rows), specs.filter(F.col("anchor") == "title")
    ).select(
        *TABLE_KEYS,
        F.size("cells").alias("kept_columns"),
        F.array_join("dropped_headers", "|").alias("dropped_headers"),
    )


def exclude_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells of the driver absence tables, excluding the technical columns ``Run time`` and ``Counter``.

    Tables missing either column are rejected and recorded in an issues table.
    """
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    layouts = specs.filter(
        (F.col("anchor") == "offset") & (F.col("table_id") == "driver_absence")
    )
    table_meta = locate_tables(DecodedWorkbooks(files, rows), layouts)
    table_meta = checkpoint_df(
        columns.exclude_columns(table_meta, F.lit(["Run time", "Counter"]))
    )
    rejected = table_meta.filter(F.col("rejection").isNotNull()).select(
        *TABLE_KEYS, "sheet", "rejection"
    )
    rejected.write.parquet(f"{new_temp_path(spark, 'exclude_columns')}/issues")
    tables = extract_table_bodies(
        filter_layout_sheets(select_cell_text(rows), layouts),
        table_meta.filter(F.col("rejection").isNull()),
    )
    return explode_table_cells(tables).select(
        *_CELL_KEY, "header", F.col("cell.text").alias("value")
    )


def apply_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells of offset-anchored tables and apply the configured column names.

    Tables with more columns than configured names are rejected and recorded in an issues table.
    """
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    layouts = specs.filter(
        (F.col("anchor") == "offset") & (F.array_size("column_names") > 0)
    )
    table_meta = checkpoint_df(
        columns.reject_wider_than(
            locate_tables(DecodedWorkbooks(files, rows), layouts),
            F.size("column_names"),
        )
    )
    rejected = table_meta.filter(F.col("rejection").isNotNull()).select(
        *TABLE_KEYS, "sheet", "rejection"
    )
    rejected.write.parquet(f"{new_temp_path(spark, 'apply_headers')}/issues")
    tables = extract_table_bodies(
        filter_layout_sheets(select_cell_text(rows), layouts),
        table_meta.filter(F.col("rejection").isNull()),
    )
    cells = explode_table_cells(
        columns.rename_by_position(tables, F.col("column_names"))
    )
    return cells.select(
        *_CELL_KEY,
        F.col("header").alias("column_name"),
        F.col("cell.text").alias("value"),
    )


def missing_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an issues table of the configured sheets and tables missing from each file."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    sheets = rows.select("file_id", "sheet", F.lit(True).alias("has_sheet")).distinct()
    has_sheet = F.col("has_sheet")
    issues = (
        files.join(specs, "report")
        .join(
            locate_tables(DecodedWorkbooks(files, rows), specs).select(*TABLE_KEYS),
            TABLE_KEYS,
            "anti",
        )
        .join(sheets, ["file_id", "sheet"], "left")
        .select(
            "file_id",
            F.when(has_sheet, "warning").otherwise("error").alias("level"),
            F.when(has_sheet, F.col("table_id"))
            .otherwise(F.col("sheet"))
            .alias("item"),
            "sheet",
        )
        .distinct()
    )
    path = f"{new_temp_path(spark, 'missing_parts')}/issues"
    issues.write.parquet(path)
    return spark.read.parquet(escape_glob(path))


def export_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export target and write mode for each file's tables, or the reason a table is rejected."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    to_database = F.col("to_database")
    is_exportable = F.col("error").isNull()
    has_no_primary_keys = F.coalesce(F.array_size("primary_keys"), F.lit(0)) == 0
    configured_target = F.when(
        to_database & (F.col("target_name") != ""), F.col("target_name")
    )
    mode = (
        F.when(~to_database, "csv")
        .when(F.col("keep_existing"), "keep_existing")
        .otherwise("overwrite")
    )
    return (
        files.join(specs, "report")
        .join(
            locate_tables(DecodedWorkbooks(files, rows), specs).select(
                *TABLE_KEYS, "row_count"
            ),
            TABLE_KEYS,
            "left",
        )
        .withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("long"))
        .withColumn(
            "error",
            F.when(F.col("row_count") == 0, "empty").when(
                to_database & has_no_primary_keys, "no_keys"
            ),
        )
        .select(
            *TABLE_KEYS,
            "row_count",
            F.when(
                is_exportable, configured_target.otherwise(table_name(F.col("title")))
            ).alias("target"),
            F.when(is_exportable, mode).alias("mode"),
            "error",
        )
    )


def attach_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sheet's key values to the first, last or all rows of that sheet's tables."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    layouts = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    key_specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["key_specs"]).parquet(f"{data_dir}/key_specs.parquet")
    )
    workbooks = DecodedWorkbooks(files, select_cell_text(rows))
    key_values = keys.lookup_keys(
        workbooks,
        keys.merge_duplicate_key_specs(key_specs).filter(F.col("add_to_table")),
    ).select(
        "file_id", "sheet", "key_name", F.col("cell.text").alias("value"), "placement"
    )
    row_label = F.get("cells", 0)["text"]
    tables = extract_tables(workbooks, layouts).select(
        *_ROW_KEY, "sheet", "row_count", row_label.alias("row_label")
    )
    return (
        salted_join(
            tables, key_values, ["file_id", "sheet"], row_stripe(F.col("pos")), "inner"
        )
        .filter(
            keys.matches_placement(F.col("placement"), F.col("pos"), F.col("row_count"))
        )
        .select(*_ROW_KEY, "key_name", "value", "row_label")
    )


def key_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the ``Speed`` and ``work_month`` formulas to a sheet key, falling back to a column of the same name."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    layouts = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    key_specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["key_specs"]).parquet(f"{data_dir}/key_specs.parquet")
    )
    workbooks = DecodedWorkbooks(files, select_cell_text(rows))
    formulas = ["Speed", "work_month"]
    formula = F.col("formula")
    key_struct = F.struct(
        F.lit("key").alias("source"), F.col("cell.text").alias("value")
    )
    key_values = (
        keys.lookup_keys(workbooks, keys.merge_duplicate_key_specs(key_specs))
        .filter(F.col("key_name").isin(formulas))
        .select(
            "file_id",
            "sheet",
            F.col("key_name").alias("formula"),
            key_struct.alias("by_key"),
        )
    )
    cell_text = F.get("cells", F.array_position("header", formula).cast("int") - 1)[
        "text"
    ]
    column_struct = F.struct(F.lit("column").alias("source"), cell_text.alias("value"))
    column_values = (
        extract_tables(workbooks, layouts.filter(F.col("anchor") == "offset"))
        .withColumn("formula", F.explode(F.lit(formulas)))
        .select(
            *_ROW_KEY,
            "sheet",
            formula,
            F.when(F.array_contains("header", formula), column_struct).alias(
                "by_column"
            ),
        )
    )
    return (
        salted_join(
            column_values,
            key_values,
            ["file_id", "sheet", "formula"],
            row_stripe(F.col("pos")),
        )
        .withColumn("found", F.coalesce("by_key", "by_column"))
        .filter(F.col("found").isNotNull())
        .select(*_ROW_KEY, formula, "found.*")
    )


def flatten_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each area and zone table to name-value pairs for the report month, falling back to the run month."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    should_flatten = F.col("table_id").isin(
        "fines_by_area", "tasks_today", "tasks_tomorrow"
    )
    tables = extract_tables(
        DecodedWorkbooks(files, select_cell_text(rows)),
        specs.filter((F.col("anchor") == "offset") & should_flatten),
    )
    date_rows = rows.filter((F.col("sheet") == "Mileage") & (F.col("row_idx") == 3))
    report_dates = date_rows.select(
        "file_id", cell_date(F.get("cells", 2)).alias("report_date")
    )
    period = F.date_format(F.coalesce("report_date", F.lit(RUN_TIME.date())), "yyyy-MM")
    flattened = reshaping.flatten_to_long(tables).join(report_dates, "file_id", "left")
    return flattened.select(
        *TABLE_KEYS, "flat_name", "flat_pos", period.alias("period"), "value"
    )


def select_and_rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the speed, zone, date and task columns by header, regardless of layout, and standardize their names."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    tables = extract_tables(
        DecodedWorkbooks(files, select_cell_text(rows)),
        specs.filter(F.col("anchor") == "offset"),
    )
    selected = columns.select_columns(tables, F.lit(["Speed", "Zone", "Date", "Tasks"]))
    rename_map = {
        "Date": "service_date",
        "Zone": "zone_name",
        "Depot": "depot_name",
        HEBREW_MONTH_WORD: "month_name",
    }
    cells = explode_table_cells(columns.rename_by_map(selected, rename_map))
    return cells.select(
        *_CELL_KEY,
        F.col("header").alias("column_name"),
        F.col("cell.text").alias("value"),
    )


def rename_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells of all tables and apply the configured column names by position, regardless of table width."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    tables = extract_tables(DecodedWorkbooks(files, select_cell_text(rows)), specs)
    cells = explode_table_cells(
        columns.rename_by_position(tables, F.col("column_names"))
    )
    return cells.select(
        *_CELL_KEY,
        F.col("header").alias("column_name"),
        F.col("cell.text").alias("value"),
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values with 0 in numeric columns and an empty string otherwise, inferring column types per file."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    tables = extract_tables(
        DecodedWorkbooks(files, rows), specs.filter(F.col("anchor") == "offset")
    )
    return cleaning.fill_missing(explode_table_cells(tables)).select(
        *_CELL_KEY, "is_numeric", "num", "filled_text"
    )


def auto_date_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's position after sorting tables with a leading date column by that date."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    tables = extract_tables(
        DecodedWorkbooks(files, rows), specs.filter(F.col("anchor") == "offset")
    )
    sorted_rows = cleaning.sort_by_first_date(
        tables.select(*_ROW_KEY, "row_count", F.slice("cells", 1, 1).alias("cells"))
    )
    return sorted_rows.select(*_ROW_KEY, "new_pos", "first_date", "was_sorted")


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every table title and column header in use to a database-safe name."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    run_results = spark.read.schema(SCHEMAS["run_results"]).parquet(
        f"{data_dir}/run_results.parquet"
    )
    table_meta = locate_tables(
        DecodedWorkbooks(files, rows), specs.filter(F.col("anchor") == "offset")
    )
    original = F.col("original")
    normalized = F.when(F.col("kind") == "table", table_name(original)).otherwise(
        column_name(original)
    )
    return (
        run_results.select(
            F.lit("table").alias("kind"), F.explode("steps.title").alias("original")
        )
        .union(specs.select(F.lit("table"), "title"))
        .union(table_meta.select(F.lit("column"), F.explode("header")))
        .filter(original.isNotNull())
        .distinct()
        .withColumn("normalized", normalized)
    )


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a SQL type for each column of each file's tables."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    tables = extract_tables(
        DecodedWorkbooks(files, rows), specs.filter(F.col("anchor") == "offset")
    )
    return cleaning.infer_column_types(
        explode_table_cells(tables), [*TABLE_KEYS, "col_pos"]
    )


def draft_catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a name and type for each table column as a starting point for a catalog entry."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    return cleaning.draft_columns(
        explode_table_cells(extract_tables(DecodedWorkbooks(files, rows), specs))
    )


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each table's header layouts so that schema drift can be reviewed before columns are mislabelled."""
    files = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    specs = broadcast_config_if_small(
        spark.read.schema(SCHEMAS["table_specs"]).parquet(
            f"{data_dir}/table_specs.parquet"
        )
    )
    signatures = checkpoint_df(
        locate_tables(
            DecodedWorkbooks(files, rows), specs.filter(F.col("anchor") == "offset")
        )
        .groupBy("table_id", F.array_join("header", "|", "").alias("signature"))
        .agg(
            F.count("*").alias("file_count"),
            F.count_distinct("carrier_id").alias("carrier_count"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )
    most_common_signature = F.min(F.struct(-F.col("file_count"), "signature"))[
        "signature"
    ]
    baselines = broadcast_config_if_small(
        signatures.groupBy("table_id").agg(most_common_signature.alias("usual"))
    )
    return (
        signatures.join(baselines, "table_id")
        .withColumn("is_usual", F.col("signature") == F.col("usual"))
        .drop("usual")
    )
