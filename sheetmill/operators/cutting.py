"""Extract rectangular tables from sheets, for all files and layouts in a single query plan.

A *layout* row defines a table's location in the workbooks of a ``report``:

==================  =====================================================================================
``table_id``        The layout's name.
``sheet``           The exact sheet name.
``anchor``          ``title``: below the cell that equals ``title``. ``search``: below the first row that
                    contains ``title``. ``offset``: with its header in row ``header_row``.
``col_count``       For a title-anchored table, its width from the title column. Null selects all columns.
``from_end``        Select the last ``col_count`` columns instead of the first.
==================  =====================================================================================

``LAYOUT_DEFAULTS`` lists additional optional columns. Each table is first *located*: its sheet is aggregated into one
*table metadata* row with the table's row bounds and columns. Joining the metadata to the sheet then produces the
*extracted table*: one row per body row, with the metadata columns, a zero-based ``pos`` and the row's ``cells``.
Columns are stored in arrays because the schema can vary by file. ``cells`` may be shorter than ``header``, in which
case the missing cells are blank.

Sheets are partitioned into fixed-size row ranges (*stripes*), so even a single large sheet is processed in parallel.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions import has_content, strip, strip_years
from sheetmill.runtime import MAX_SETTINGS_ROWS, ScratchSpace, checkpoint_df

LAYOUT_DEFAULTS = {
    "header_offset": 1,
    "start_row": 0,
    "ignore_years": True,
    "min_filled": 2,
    "keep_blank_columns": False,
}
STRIPE_ROWS = 4096
TABLE_KEYS = ["file_id", "table_id"]

_STRIPE_KEYS = ["file_id", "sheet", "_stripe"]
# Layout columns that are still needed after a table's first row has been resolved.
_SHAPE_COLUMNS = {
    "table_id",
    "sheet",
    "anchor",
    "col_count",
    "from_end",
    "min_filled",
    "keep_blank_columns",
}


class DecodedWorkbooks(NamedTuple):
    """File metadata and sheet rows of decoded workbooks.

    Attributes:
        files: One row per file, with ``file_id`` and ``report``. Other columns are passed through to results.
        rows: ``file_id, sheet, row_idx, cells``. A cell's index in ``cells`` is its column index. Missing rows
            are treated as blank.
    """

    files: DataFrame
    rows: DataFrame


def select_cell_text(sheet_rows: DataFrame) -> DataFrame:
    """Prune each cell to its text field, so that scans and shuffles skip the other fields."""
    text_rows = sheet_rows.select(
        "file_id", "sheet", "row_idx", F.col("cells.text").alias("text")
    )
    return text_rows.withColumn("cells", F.arrays_zip("text")).drop("text")


def filter_layout_sheets(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Filter to the sheets referenced by the layouts, with predicate pushdown unless there are too many layouts."""
    layout_rows = layouts.select("sheet").take(MAX_SETTINGS_ROWS + 1)
    if len(layout_rows) > MAX_SETTINGS_ROWS:
        return sheet_rows.join(layouts, "sheet", "semi")
    return sheet_rows.filter(
        F.col("sheet").isin(sorted({layout.sheet for layout in layout_rows} - {None}))
    )


def drop_rows_above_tables(
    sheet_rows: DataFrame, table_metadata: DataFrame
) -> DataFrame:
    """Keep only sheets with a table, from their earliest body row onward. Broadcasts one row per sheet name."""
    start_rows = table_metadata.groupBy(F.col("sheet").alias("_sheet")).agg(
        F.min("first_row").alias("_start")
    )
    join_condition = (F.col("sheet") == F.col("_sheet")) & (
        F.col("row_idx") >= F.col("_start")
    )
    return sheet_rows.join(F.broadcast(start_rows), join_condition, "semi")


def row_stripe(row_number: Column) -> Column:
    """Return the stripe index for a row of a sheet or extracted table."""
    return F.floor(row_number / STRIPE_ROWS)


def find_title_column(texts: Column, title: Column) -> Column:
    """Return the index of the first column whose stripped text equals the title, or null if none does."""
    return F.array_min(
        F.transform(
            texts,
            lambda text, col: F.when(
                text.contains(title) & (strip(text) == title), col
            ),
        )
    )


def contains_phrase(texts: Column, phrase: Column, ignore_years: bool) -> Column:
    """Return whether any of the texts contains the phrase."""
    if ignore_years:
        return F.exists(
            texts, lambda text: strip_years(text).contains(strip_years(phrase))
        )
    return F.exists(texts, lambda text: strip(text).contains(phrase))


def extract_tables(workbooks: DecodedWorkbooks, layouts: DataFrame) -> DataFrame:
    """Extract each layout's table from every file that contains it."""
    return extract_table_bodies(
        filter_layout_sheets(workbooks.rows, layouts),
        checkpoint_df(locate_tables(workbooks, layouts)),
    )


def locate_tables(
    workbooks: DecodedWorkbooks, layouts: DataFrame, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Return one metadata row per table found in each file, with the file and layout columns plus:

    ====================  ===================================================================================
    ``first_row``         The sheet row index where the body starts.
    ``row_count``         The number of body rows. The body ends before the first row with too few filled cells.
    ``ended_by``          ``sparse_row`` (such as a footnote), ``blank_row``, or ``end_of_data``.
    ``rows_left_out``     The number of rows after the body with enough filled cells in the table's columns.
    ``cells``             The sheet column index of each table column.
    ``header``            The header text of each table column.
    ``dropped_headers``   The headers of blank columns dropped from a title-anchored table.
    ====================  ===================================================================================

    By default, sheets are scanned once and all steps reuse one shuffle of the cell text. For many persisted sheets and
    few layouts, pass ``scratch``: titles are then matched during the scan, and each later step rescans the sheets and
    shuffles only the data it needs.
    """
    missing_defaults = {
        name: F.lit(value)
        for name, value in LAYOUT_DEFAULTS.items()
        if name not in layouts.columns
    }
    layouts = layouts.withColumns(missing_defaults)
    rows = filter_layout_sheets(workbooks.rows, layouts)
    text_rows = rows.select(
        "file_id", "sheet", "row_idx", F.col("cells.text").alias("_texts")
    )
    striped_rows = _with_stripe(text_rows)
    tables = workbooks.files.join(layouts, "report")
    if layouts.filter(F.col("anchor") != "offset").isEmpty():
        tables_with_top_rows = tables.join(
            _locate_fixed_headers(striped_rows, layouts), TABLE_KEYS
        )
    elif scratch is None:
        tables_with_top_rows = _with_top_rows(
            striped_rows,
            _with_first_rows(
                tables.join(_find_anchors(striped_rows, layouts), TABLE_KEYS)
            ),
        )
    else:
        return _locate_by_scans(text_rows, tables, layouts, scratch)
    return _with_headers(
        _with_body_extents(striped_rows, _with_column_spans(tables_with_top_rows))
    )


def extract_table_bodies(sheet_rows: DataFrame, table_metadata: DataFrame) -> DataFrame:
    """Return the body rows of located tables, each with its ``row_idx``, ``pos`` and ``cells``."""
    col_indices = F.col("_columns")
    first_row = F.col("first_row")
    offsets = F.transform(col_indices, lambda col, i: col - i)
    is_contiguous = F.forall(offsets, lambda offset: offset == col_indices[0]) & (
        F.size(col_indices) > 0
    )
    table_metadata = table_metadata.withColumnRenamed("cells", "_columns").withColumn(
        "_adjacent", is_contiguous
    )
    cells_by_index = F.transform(col_indices, lambda col: F.get("_row", col))
    cells = F.when(
        F.col("_adjacent"), F.slice("_row", col_indices[0] + 1, F.size(col_indices))
    ).otherwise(cells_by_index)
    return (
        _join_rows_in_range(
            _with_stripe(sheet_rows),
            table_metadata,
            first_row,
            first_row.cast("long") - 1 + F.col("row_count"),
        )
        .withColumnRenamed("cells", "_row")
        .withColumns({"pos": F.col("row_idx") - first_row, "cells": cells})
        .drop("_row", "_columns", "_adjacent", "_stripe")
    )


def explode_table_cells(tables: DataFrame) -> DataFrame:
    """Explode extracted tables to one row per cell, including blanks, with ``col_pos``, ``header`` and ``cell``."""
    exploded = tables.select(
        "*", F.posexplode(F.arrays_zip("header", "cells")).alias("col_pos", "_pair")
    )
    cell_columns = {"header": F.col("_pair.header"), "cell": F.col("_pair.cells")}
    return exploded.drop("header", "cells").withColumns(cell_columns).drop("_pair")


def _locate_by_scans(
    text_rows: DataFrame, tables: DataFrame, layouts: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Compute table metadata, shuffling only candidate header rows, non-null cell flags and table shape columns."""
    deferred_columns = [name for name in layouts.columns if name not in _SHAPE_COLUMNS]
    table_starts = scratch.save(
        _with_first_rows(
            tables.join(_find_anchors(text_rows, layouts), TABLE_KEYS)
        ).drop(*deferred_columns)
    )
    tables_with_top_rows = _with_top_rows(
        _with_stripe(_filter_top_rows(text_rows, table_starts)), table_starts
    )
    non_null_mask = F.transform("_texts", lambda text: F.when(text.isNotNull(), True))
    mask_rows = _with_stripe(
        drop_rows_above_tables(text_rows, table_starts).withColumn(
            "_texts", non_null_mask
        )
    )
    table_metadata = _with_headers(
        _with_body_extents(mask_rows, _with_column_spans(tables_with_top_rows))
    )
    return table_metadata.join(
        layouts.select("table_id", *deferred_columns), "table_id"
    )


def _with_stripe(sheet_rows: DataFrame) -> DataFrame:
    # Apply the joins' not-null filters up front, so their input plans match and Spark reuses one shuffle.
    return (
        sheet_rows.filter(
            F.col("file_id").isNotNull()
            & F.col("sheet").isNotNull()
            & F.col("row_idx").isNotNull()
        )
        .withColumn("_stripe", F.coalesce(row_stripe(F.col("row_idx")), F.lit(0)))
        .repartition(*_STRIPE_KEYS)
    )


def _join_rows_in_range(
    striped_rows: DataFrame, tables: DataFrame, first_row: Column, last_row: Column
) -> DataFrame:
    """Range-join each table to its sheet rows, replicating the table row to every stripe that the range overlaps."""
    table_stripes = tables.withColumn(
        "_stripe", F.explode(F.sequence(row_stripe(first_row), row_stripe(last_row)))
    )
    return striped_rows.join(table_stripes.hint("shuffle_hash"), _STRIPE_KEYS).filter(
        F.col("row_idx").between(first_row, last_row)
    )


def _find_anchors(text_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Find the first title match (``_title_row, _title_col``) and the sheet's ``_last_row`` per file and layout."""
    row_texts, title, anchor, row_idx = map(
        F.col, ["_texts", "title", "anchor", "row_idx"]
    )
    contains_title = F.when(
        F.col("ignore_years"), contains_phrase(row_texts, title, True)
    ).otherwise(contains_phrase(row_texts, title, False))
    match_col = (
        F.when(row_idx < F.col("start_row"), None)
        .when(anchor == "title", find_title_column(row_texts, title))
        .when((anchor == "search") & contains_title, 0)
    )
    match_row = F.when(F.col("_hit").isNotNull(), row_idx)
    return (
        text_rows.join(layouts, "sheet")
        .select(*TABLE_KEYS, row_idx, match_col.alias("_hit"))
        .groupBy(*TABLE_KEYS)
        .agg(
            F.min(match_row).alias("_title_row"),
            F.min_by("_hit", match_row).alias("_title_col"),
            F.max(row_idx).alias("_last_row"),
        )
    )


def _with_first_rows(anchored_tables: DataFrame) -> DataFrame:
    """Add ``first_row`` and drop tables that start outside their sheet's bounds."""
    first_row = F.col("first_row")
    title_header_row = F.col("_title_row").cast("long") + F.col("header_offset")
    header_row = F.when(F.col("anchor") == "offset", F.col("header_row")).otherwise(
        title_header_row
    )
    return (
        anchored_tables.withColumn("first_row", (header_row + 1).try_cast("int"))
        .drop("_title_row")
        .filter((first_row > 0) & (first_row <= F.col("_last_row")))
    )


def _filter_top_rows(text_rows: DataFrame, table_starts: DataFrame) -> DataFrame:
    """Keep rows at a header or first-row position in any file, or all rows if there are too many such positions."""
    first_row = F.col("first_row")
    positions = table_starts.select(
        "sheet", F.explode(F.array(first_row - 1, first_row)).alias("row_idx")
    ).distinct()
    if positions.count() > MAX_SETTINGS_ROWS:
        return text_rows
    return text_rows.join(F.broadcast(positions), ["sheet", "row_idx"], "semi")


def _with_top_rows(text_rows: DataFrame, table_starts: DataFrame) -> DataFrame:
    """Add the cell text of each table's header row (``_above``) and first body row (``_below``)."""
    first_row = F.col("first_row")
    tables = table_starts.select(
        *TABLE_KEYS, "sheet", first_row, F.struct("*").alias("_table")
    )
    return (
        _join_rows_in_range(text_rows, tables, first_row - 1, first_row)
        .groupBy(*TABLE_KEYS)
        .agg(F.first("_table").alias("_table"), *_top_row_aggregates())
        .select("_table.*", "_above", "_below")
    )


def _locate_fixed_headers(text_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Combine :func:`_find_anchors` and :func:`_with_top_rows` in one pass when all layouts have a fixed header row."""
    first_row = F.col("first_row")
    row_idx = F.col("row_idx")
    body_start = (F.col("header_row").cast("long") + 1).try_cast("int")
    table_starts = layouts.select(
        "table_id", "sheet", body_start.alias("first_row")
    ).filter(first_row > 0)
    # Null out the text of all other rows here, because the aggregation sorts its input.
    top_row_texts = F.when(row_idx.between(first_row - 1, first_row), F.col("_texts"))
    return (
        text_rows.join(table_starts, "sheet")
        .select(*TABLE_KEYS, first_row, row_idx, top_row_texts.alias("_texts"))
        .groupBy(*TABLE_KEYS)
        .agg(
            F.lit(None).cast("int").alias("_title_col"),
            F.max(row_idx).alias("_last_row"),
            F.max(first_row).alias("first_row"),
            *_top_row_aggregates(),
        )
        .filter(first_row <= F.col("_last_row"))
    )


def _top_row_aggregates() -> list[Column]:
    """Build aggregates that select a table's header row and first body row. Other rows must have null ``_texts``."""
    first_row, row_idx, row_texts = map(F.col, ["first_row", "row_idx", "_texts"])
    return [
        F.coalesce(F.max(F.when(row_idx < first_row, row_texts)), F.array()).alias(
            "_above"
        ),
        F.max(F.when(row_idx == first_row, row_texts)).alias("_below"),
    ]


def _with_column_spans(tables_with_top_rows: DataFrame) -> DataFrame:
    """Derive each table's column ``_span`` from its header row and first body row.

    A span either has a fixed width or covers all columns except spacers (columns with a whitespace-only header).
    """
    anchor = F.col("anchor")
    col_count = F.col("col_count")
    header_texts, header_mask, left, title_col = map(
        F.col, ["_above", "_headed", "_left", "_title_col"]
    )
    used_mask = F.zip_with(
        header_mask, "_below", lambda has_header, text: has_header | has_content(text)
    )
    first_column = (
        F.when(anchor != "title", F.array_position(used_mask, True) - 1)
        .when(col_count.isNull(), 0)
        .when(
            F.col("from_end"),
            title_col.cast("long")
            + F.array_size(F.array_remove(header_mask, False))
            - col_count,
        )
        .otherwise(title_col)
    )
    width_to_gap = F.array_position(
        F.array_append(F.slice(header_mask, left + 2, F.size(header_texts)), False),
        False,
    )
    width = F.when(anchor == "title", col_count).otherwise(width_to_gap.cast("int"))
    spacers = F.array_compact(
        F.transform(
            header_mask,
            lambda has_header, col: F.when(
                ~has_header & header_texts[col].isNotNull(), col
            ),
        )
    )
    spacers = F.when(width.isNull(), spacers).otherwise(F.array())
    span = F.when(
        left >= 0,
        F.struct(left.alias("left"), width.alias("width"), spacers.alias("spacers")),
    )
    return (
        tables_with_top_rows.withColumn(
            "_headed", F.transform(header_texts, has_content)
        )
        .withColumn("_left", first_column.try_cast("int"))
        # The explode prevents Spark from inlining the whole expression into the filter below.
        .withColumn("_span", F.explode(F.array(span)))
        .drop("_title_col", "_below", "_headed", "_left")
        .filter(F.col("_span").isNotNull())
    )


def _with_body_extents(text_rows: DataFrame, tables_with_spans: DataFrame) -> DataFrame:
    """Add ``row_count`` and, for title-anchored tables, ``_used`` columns, from each stripe's first contiguous run."""
    first_row = F.col("first_row")
    row_idx = F.col("row_idx")
    row_texts = F.col("_texts")
    left = F.col("_span.left")
    width = F.col("_span.width")
    spacers = F.col("_span.spacers")
    span_texts = (
        F.when(
            width.isNotNull(), F.slice(row_texts, left + 1, F.greatest(width, F.lit(0)))
        )
        .when(F.size(spacers) == 0, row_texts)
        .otherwise(
            F.transform(
                row_texts,
                lambda text, col: F.when(~F.array_contains(spacers, col), text),
            )
        )
    )
    filled_indices = F.array_compact(
        F.transform(span_texts, lambda text, col: F.when(text.isNotNull(), left + col))
    )
    required_columns = [
        "sheet",
        "anchor",
        "first_row",
        "_last_row",
        "_span",
        "min_filled",
    ]
    tables = tables_with_spans.select(
        *TABLE_KEYS, *required_columns, F.struct("*").alias("_table")
    )
    rows = _join_rows_in_range(
        text_rows, tables, first_row, F.col("_last_row")
    ).withColumns(
        {
            "pos": row_idx - first_row,
            "filled_count": F.size(F.array_compact(span_texts)),
            "filled": F.when(F.col("anchor") == "title", filled_indices).otherwise(
                F.array()
            ),
            "_table": F.when(row_idx == first_row, F.col("_table")),
        }
    )

    pos = F.col("pos")
    full_rows = F.col("full_rows")
    contiguous_rows = F.col("unbroken")
    is_non_empty = F.col("filled_count") > 0
    meets_min_filled = F.col("filled_count") >= F.col("min_filled")
    stripe_stats = (
        rows.groupBy(*_STRIPE_KEYS, "table_id")
        .agg(
            F.first("_table", ignorenulls=True).alias("_table"),
            F.sort_array(
                F.collect_list(F.when(meets_min_filled, F.struct(pos, "filled")))
            ).alias("full_rows"),
            F.min(F.when(is_non_empty & ~meets_min_filled, pos)).alias("first_sparse"),
            F.max(F.when(is_non_empty, pos)).alias("last_filled"),
        )
        .withColumn(
            "unbroken",
            F.filter(full_rows, lambda row, i: row["pos"] - i == full_rows[0]["pos"]),
        )
    )

    def add_contiguous_run(acc: Column, run: Column) -> Column:
        return F.when(run["start"] == acc, acc + run["size"]).otherwise(acc)

    row_count = F.col("row_count")
    first_run = F.struct(
        F.get(contiguous_rows, 0)["pos"].alias("start"),
        F.size(contiguous_rows).alias("size"),
        F.array_distinct(F.flatten("unbroken.filled")).alias("used"),
    )
    body_runs = F.filter("runs", lambda run: run["start"] < row_count)
    return (
        stripe_stats.groupBy(*TABLE_KEYS)
        .agg(
            F.first("_table", ignorenulls=True).alias("_table"),
            F.sort_array(F.collect_list(first_run)).alias("runs"),
            F.sum(F.size(full_rows)).alias("full_count"),
            F.min("first_sparse").alias("first_sparse"),
            F.max("last_filled").alias("last_filled"),
        )
        .withColumn("row_count", F.aggregate("runs", F.lit(0), add_contiguous_run))
        .filter(row_count > 0)
        .select(
            "_table.*",
            row_count,
            F.when(F.col("first_sparse") == row_count, "sparse_row")
            .when(F.col("last_filled") > row_count, "blank_row")
            .otherwise("end_of_data")
            .alias("ended_by"),
            (F.col("full_count") - row_count).cast("int").alias("rows_left_out"),
            F.array_distinct(F.flatten(body_runs["used"])).alias("_used"),
        )
    )


def _with_headers(tables: DataFrame) -> DataFrame:
    """Determine which sheet columns each table keeps, and add their headers."""
    header_texts, left, width, keep_blank = map(
        F.col, ["_above", "_span.left", "_span.width", "keep_blank_columns"]
    )
    is_title_anchored = F.col("anchor") == "title"
    data_width = F.greatest(F.size(header_texts), F.array_max("_used") + 1) - left
    width = F.greatest(
        F.when(keep_blank, F.coalesce(width, data_width)).otherwise(
            F.least(width, data_width)
        ),
        F.lit(1),
    )

    def get_header(col: Column) -> Column:
        text = F.get(header_texts, col)
        return F.when(is_title_anchored, text).when(strip(text) != "", strip(text))

    dropped_headers = F.transform(
        F.array_except("_spanned", "cells"), lambda col: F.get(header_texts, col)
    )
    return (
        tables.withColumn(
            "_spanned",
            F.array_except(F.sequence(left, left + width - 1), "_span.spacers"),
        )
        .withColumn(
            "cells",
            F.when(is_title_anchored & ~keep_blank, F.sort_array("_used")).otherwise(
                F.col("_spanned")
            ),
        )
        .withColumns(
            {
                "header": F.transform("cells", get_header),
                "dropped_headers": F.filter(dropped_headers, has_content),
            }
        )
        .drop("_last_row", "_above", "_span", "_used", "_spanned")
    )
