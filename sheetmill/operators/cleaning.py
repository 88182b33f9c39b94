"""Data-driven column cleaning: missing values, null markers, date detection and type inference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.functions import (
    DMY_SLASH_PADDED,
    WHITESPACE_PATTERN,
    to_cell,
    cast_cell,
    cell_date,
    parse_cell_number,
    column_name,
    dash_to_null,
    has_content,
    parse_date,
    quoted,
)
from sheetmill.operators import measures
from sheetmill.operators.columns import RESERVED_NAMES
from sheetmill.operators.cutting import TABLE_KEYS, row_stripe
from sheetmill.operators.hot_keys import salted_join, with_group_totals
from sheetmill.operators.measures import WindowFrame
from sheetmill.operators.ordering import RowOrder
from sheetmill.runtime import checkpoint_df

# A single matching value, even just "-" or ".", marks a column of unknown type as numeric.
NUMBER_LIKE_PATTERN = r"^-?\d*\.?\d*\z"
DATE_SAMPLE_SIZE = 10
# VARCHAR width is the max length plus headroom, clamped to these bounds; empty columns get a default width.
TEXT_HEADROOM = 100
MIN_TEXT_WIDTH = 200
MAX_TEXT_WIDTH = 1000
UNKNOWN_TEXT_WIDTH = 500

# Value type bitmasks. A column's bitwise OR equals one of these only if that type covers all of its values.
_WHOLE = 0b1
_DECIMAL = 0b11
_BOOLEAN = 0b100
_DATE = 0b1000
_TEXT = 0b10000
_DRAFT_AGREEMENT_THRESHOLD = 0.9


def clear_null_markers(df: DataFrame) -> DataFrame:
    """Replace lone dashes in string columns and NaN in floating-point columns with null."""
    cleaned_cols = {}
    for name, data_type in df.dtypes:
        if data_type == "string":
            cleaned_cols[name] = dash_to_null(F.col(quoted(name)))
        elif data_type in ("double", "float"):
            cleaned_cols[name] = F.nanvl(quoted(name), F.lit(None))
    return df.withColumns(cleaned_cols)


def fill_missing(cells_df: DataFrame) -> DataFrame:
    """Fill missing values in table cells whose column types are unknown.

    A column ``is_numeric`` if it is entirely blank or any value looks like a number. Its cells get ``num``, with 0
    for non-numeric values. Cells in other columns get ``filled_text``, with an empty string for blanks.
    """
    cell = F.col("cell")
    is_numeric = F.col("is_numeric")
    is_numeric_agg = F.coalesce(
        F.bool_or(cell["text"].rlike(NUMBER_LIKE_PATTERN)), F.lit(True)
    ).alias("is_numeric")
    return with_group_totals(
        cells_df, [*TABLE_KEYS, "col_pos"], [is_numeric_agg], row_stripe(F.col("pos"))
    ).withColumns(
        {
            "num": F.when(is_numeric, F.coalesce(parse_cell_number(cell), F.lit(0.0))),
            "filled_text": F.when(~is_numeric, F.coalesce(cell["text"], F.lit(""))),
        }
    )


def sort_by_first_date(tables_df: DataFrame, all_small: bool = False) -> DataFrame:
    """Order each extracted table by its first column if that column is mostly dates, with undated rows last.

    Adds ``was_sorted``, ``first_date`` (null for every row of an unsorted table) and ``new_pos``. Large tables are
    detected and split into blocks unless ``all_small`` is set.
    """
    parsed_df = tables_df.withColumn("_date", cell_date(F.get("cells", 0)))
    date_count_measures = {
        "_dates": measures.group_total(F.col("_date").isNotNull().cast("int"))
    }
    counted_df = RowOrder(TABLE_KEYS, ["pos"], all_small).measure(
        parsed_df if all_small else checkpoint_df(parsed_df), date_count_measures
    )
    mostly_dates = 2 * F.col("_dates") > F.col("row_count")
    keyed_df = counted_df.withColumns(
        {"was_sorted": mostly_dates, "first_date": F.when(mostly_dates, F.col("_date"))}
    )
    keyed_df = keyed_df.drop("_date", "_dates")
    date_order = RowOrder(TABLE_KEYS, ["first_date", "pos"], all_small)
    ranked_df = date_order.measure(
        keyed_df if all_small else checkpoint_df(keyed_df),
        {"new_pos": measures.position()},
    )
    return ranked_df.withColumn("new_pos", F.col("new_pos").cast("int"))


def convert_date_cells(cells_df: DataFrame, all_small: bool = False) -> DataFrame:
    """Convert table cells like :func:`convert_date_columns`, detecting dates per table and column."""
    cell = F.col("cell")
    order = RowOrder([*TABLE_KEYS, "col_pos"], ["pos"], all_small).fit(cells_df)
    counted_df = order.measure(
        cells_df, {"_seen": measures.running_count(cell["text"])}
    )
    scored_df = order.measure(
        counted_df,
        {"_votes": measures.group_total(_date_vote(cell["text"], F.col("_seen")))},
    )
    converted_cell = F.when(
        F.col("_votes") > 0, to_cell(cell_date(cell), "date")
    ).otherwise(cell)
    return scored_df.withColumn("cell", converted_cell).drop("_seen", "_votes")


def convert_date_columns(
    df: DataFrame, columns: Sequence[str], order: RowOrder
) -> DataFrame:
    """Detect day-first date columns in each group and convert them to ISO date strings.

    A column qualifies when most of its first ten non-null values are ``dd/MM/yyyy`` dates. Its unparseable values
    then become null. ``converted_columns`` counts such columns in the row's group.

    Detection and conversion run in the task that sorts the group, so its rows are shuffled once. Only groups too large
    for one task are counted in blocks and then joined to their detection results.
    """
    order = order.fit(df)
    running_window, group_window = (
        order.window().rowsBetween(*frame.value)
        for frame in (WindowFrame.SO_FAR, WindowFrame.GROUP)
    )
    window_counts = {}
    block_counts = {}
    flag_aggs = []
    window_flags = {}
    converted_cols = {}
    converted_count = F.lit(0)
    for i, name in enumerate(columns):
        text = F.col(quoted(name))
        count_col = f"_seen{i}"
        is_date_col = f"_is_date{i}"
        date_score = F.sum(_date_vote(text, F.col(count_col)))
        window_counts[count_col], block_counts[count_col] = F.count(text).over(
            running_window
        ), measures.running_count(text)
        window_flags[is_date_col] = date_score.over(group_window) > 0
        flag_aggs.append((date_score > 0).alias(is_date_col))
        converted_cols[name] = F.when(
            F.col(is_date_col), parse_date(text).cast("string")
        ).otherwise(text)
        converted_count += F.when(F.col(is_date_col), 1).otherwise(0)
    small_groups_df, large_groups_df = _split_by_group_size(df, order)
    date_flags_df = (
        order.measure(large_groups_df, block_counts)
        .groupBy(*order.group)
        .agg(*flag_aggs)
    )
    flagged_df = (
        small_groups_df.withColumns(window_counts)
        .withColumns(window_flags)
        .drop(*window_counts)
    )
    flagged_df = flagged_df.unionByName(
        salted_join(large_groups_df, date_flags_df, order.group, F.struct(*order.by))
    )
    return flagged_df.withColumns(converted_cols).select(
        *map(quoted, df.columns), converted_count.alias("converted_columns")
    )


def _split_by_group_size(
    df: DataFrame, fitted_order: RowOrder
) -> tuple[DataFrame, DataFrame]:
    """Split rows into small groups that fit in one task and large groups that ``fitted_order`` divides into blocks."""
    if fitted_order.blocks is None:
        return df, df.limit(0)
    with_blocks_df = fitted_order.blocks.assign(df)
    is_small_group = F.col("_block").isNull()
    return with_blocks_df.filter(is_small_group).drop("_block"), with_blocks_df.filter(
        ~is_small_group
    ).drop("_block")


def _date_vote(text: Column, running_count: Column) -> Column:
    is_outside_sample = text.isNull() | (running_count > DATE_SAMPLE_SIZE)
    return (
        F.when(is_outside_sample, 0)
        .when(parse_date(text, [DMY_SLASH_PADDED]).isNull(), -1)
        .otherwise(1)
    )


def infer_column_types(
    cells_df: DataFrame, column_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Infer a SQL type for each column, identified by ``column_keys``, from all of its cells.

    Returns ``value_count``, ``null_count`` (blanks and dashes), ``max_length``, ``sql_type`` and any ``extra_aggs``.
    """
    cell = F.col("cell")
    text = F.col("text")
    column_type_mask = F.col("natures")
    cell_type_mask = (
        F.when(text.isNull(), None)
        .when(
            cell["kind"] == "number",
            F.when(cell["num"] % 1 == 0, _WHOLE).otherwise(_DECIMAL),
        )
        .when(cell["kind"] == "bool", _BOOLEAN)
        .when(cell_date(cell).isNotNull(), _DATE)
        .otherwise(_TEXT)
    )
    width = F.least(
        F.greatest(F.col("max_length") + TEXT_HEADROOM, F.lit(MIN_TEXT_WIDTH)),
        F.lit(MAX_TEXT_WIDTH),
    )
    sql_type = (
        F.when(column_type_mask.isNull(), f"VARCHAR({UNKNOWN_TEXT_WIDTH})")
        .when(column_type_mask == _WHOLE, "INTEGER")
        .when(column_type_mask == _DECIMAL, "DECIMAL(10,2)")
        .when(column_type_mask == _BOOLEAN, "BOOLEAN")
        .when(column_type_mask == _DATE, "DATE")
        .otherwise(F.format_string("VARCHAR(%d)", width))
    )
    return (
        cells_df.withColumn("text", dash_to_null(cell["text"]))
        .groupBy(*column_keys)
        .agg(
            F.count(text).alias("value_count"),
            F.count_if(text.isNull()).alias("null_count"),
            F.max(F.length(text)).alias("max_length"),
            F.bit_or(cell_type_mask).alias("natures"),
            *extra_aggs,
        )
        .withColumn("sql_type", sql_type)
        .drop("natures")
    )


def draft_columns(cells_df: DataFrame) -> DataFrame:
    """Infer a draft of each layout's catalog ``columns`` from the cells of all files.

    Returns, per ``table_id`` and ``col_pos``: the most common header as ``column_name``, the narrowest ``column_type``
    that fits at least 90% of values, and the ``file_count`` of tables with a column at that position. Duplicate or
    reserved names, which a catalog would reject, are suffixed with their ``col_pos``.
    """
    cell = F.col("cell")
    header = F.col("header")
    name = F.col("column_name")
    header_stats_df = cells_df.groupBy("table_id", "col_pos", "header").agg(
        F.count_if(F.col("pos") == 0).alias("files"),
        F.count_if(has_content(dash_to_null(cell["text"]))).alias("filled"),
        *(
            F.count(cast_cell(cell, data_type)).alias(f"as_{data_type}")
            for data_type in ("bigint", "double", "date")
        ),
    )
    value_count, integer_count, numeric_count, date_count = map(
        F.sum, ["filled", "as_bigint", "as_double", "as_date"]
    )
    column_type = (
        F.when(
            F.try_divide(date_count, value_count) >= _DRAFT_AGREEMENT_THRESHOLD, "date"
        )
        # Use bigint only if every number is an integer; it would drop any fractional values.
        .when(
            F.try_divide(numeric_count, value_count) >= _DRAFT_AGREEMENT_THRESHOLD,
            F.when(integer_count == numeric_count, "bigint").otherwise("double"),
        ).otherwise("string")
    )
    most_common_header = F.min_by(
        header, F.when(header.isNotNull(), F.struct(-F.col("files"), header))
    )
    normalized_name = F.btrim(
        F.regexp_replace(column_name(most_common_header), WHITESPACE_PATTERN, "_"),
        F.lit("_"),
    )
    draft_df = header_stats_df.groupBy("table_id", "col_pos").agg(
        F.when(normalized_name != "", normalized_name).alias("column_name"),
        column_type.alias("column_type"),
        F.sum("files").alias("file_count"),
    )
    suffixed_name = F.concat(name, F.lit("_"), "col_pos")
    has_name_conflict = (
        name.isin(sorted(RESERVED_NAMES))
        | (
            F.col("col_pos")
            > F.min("col_pos").over(Window.partitionBy("table_id", name))
        )
        | F.array_contains(
            F.collect_list(suffixed_name).over(Window.partitionBy("table_id")), name
        )
    )
    return draft_df.withColumn(
        "column_name", F.when(has_name_conflict, suffixed_name).otherwise(name)
    )
