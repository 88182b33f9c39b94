"""Read and format key cells: named scalar values at fixed positions, such as a report date or a headline total.

A key spec row has ``spec_id, report, sheet, key_name, row_idx, col_idx``. Some steps also
read ``out_format``, ``add_days``, ``add_to_table`` and ``placement``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmill.functions import DATE_ONLY_FORMATS, cell_date, cell_month
from sheetmill.operators.cutting import DecodedWorkbooks


def read_key_cells(sheet_rows: DataFrame, key_specs: DataFrame) -> DataFrame:
    """Return ``file_id, spec_id, cell`` wherever a spec's row exists. Shuffles only these cells, never whole sheets."""
    positions = key_specs.select("spec_id", "sheet", "row_idx", "col_idx").filter(
        F.col("row_idx") >= 0
    )
    cell = F.get("cells", F.col("col_idx"))
    return sheet_rows.join(positions, ["sheet", "row_idx"]).select(
        "file_id", "spec_id", F.when(cell["text"].isNotNull(), cell).alias("cell")
    )


def lookup_keys(workbooks: DecodedWorkbooks, key_specs: DataFrame) -> DataFrame:
    """Join each file to its report's key specs and add each spec's ``cell``, or null if blank or out of range."""
    key_cells = read_key_cells(workbooks.rows, key_specs)
    return workbooks.files.join(key_specs, "report").join(
        key_cells, ["file_id", "spec_id"], "left"
    )


def format_keys(keys: DataFrame) -> DataFrame:
    """Add ``key_date`` and a string ``value`` according to each key's ``out_format``.

    Months resolve to their first day; other dates are offset by ``add_days``. Non-date values keep their original text.
    """
    cell = F.col("cell")
    out_format = F.col("out_format")
    shifted_date = F.date_add(
        cell_date(cell, DATE_ONLY_FORMATS), F.coalesce("add_days", F.lit(0))
    )
    key_date = F.when(out_format == "month", cell_month(cell)).when(
        out_format.isin("day", "year"), shifted_date
    )
    formatted_date = (
        F.when(out_format == "day", F.date_format("key_date", "dd/MM/yyyy"))
        .when(out_format == "month", F.date_format("key_date", "yyyy-MM-dd"))
        .when(out_format == "year", F.date_format("key_date", "yyyy"))
    )
    return keys.withColumn("key_date", key_date).withColumn(
        "value", F.coalesce(formatted_date, cell["text"])
    )


def matches_placement(placement: Column, pos: Column, row_count: Column) -> Column:
    """Return whether a key applies to a row of an extracted table.

    Any placement other than ``all_rows`` or ``first_row`` selects the last row.
    """
    is_first, is_last = pos == 0, pos == row_count - 1
    return (
        F.when(placement == "all_rows", True)
        .when(placement == "first_row", is_first)
        .otherwise(is_last)
    )


def merge_duplicate_key_specs(key_specs: DataFrame) -> DataFrame:
    """Deduplicate specs by report, sheet and key name.

    Keep the last spec, including its cell position, but take ``add_to_table`` and ``placement`` from the first.
    """
    key_window = Window.partitionBy("report", "sheet", "key_name")
    first_settings = {
        name: F.first(name).over(key_window.orderBy("spec_id"))
        for name in ("add_to_table", "placement")
    }
    merged_specs = key_specs.withColumns(
        {**first_settings, "_latest": F.max("spec_id").over(key_window)}
    )
    return merged_specs.filter(F.col("spec_id") == F.col("_latest")).drop("_latest")
