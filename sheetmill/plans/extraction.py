"""Extraction stages shared by all catalog tables: route files, decode workbooks, extract tables and read key cells.

Each stage runs once, regardless of the number of reports and tables, and is materialized to scratch storage. Losing
an executor then only requires a task retry rather than decoding again, and each table reads only its own partition.
"""

from __future__ import annotations

from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions import extract_report_name
from sheetmill.operators import columns
from sheetmill.operators.cutting import (
    DecodedWorkbooks,
    extract_table_bodies,
    drop_rows_above_tables,
    locate_tables,
)
from sheetmill.operators.keys import read_key_cells
from sheetmill.operators.ordering import block_rows
from sheetmill.plans.catalog import Catalog, KeyCell
from sheetmill.runtime import ScratchSpace, run_concurrently, create_config_df
from sheetmill.sources.objects import decode_workbooks

FILE_COLUMNS = ["file_id", "carrier_id", "modified_at"]

_BODY_COLUMNS = [*FILE_COLUMNS, "table_id", "sheet", "first_row", "row_count", "cells"]
_MAX_FILES_PER_TASK = 2
# Locating tables shuffles very few bytes per row, so a normal-sized partition would hold several times as many rows.
_LOCATE_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 << 20}
_LAYOUT_SCHEMA = """
    table_id string, report string, sheet string, anchor string, title string, header_row int, col_count int,
    from_end boolean, header_offset int, start_row int, ignore_years boolean, min_filled int,
    keep_blank_columns boolean, excluded array<string>, selected array<string>, first_header string, max_width int,
    key_names array<string>"""


class Extraction(NamedTuple):
    """The data extracted from a set of files.

    Attributes:
        files: One row per file. ``report`` is null if the file matches no report in the catalog.
        sheets: ``file_id, sheet, error`` for each sheet encountered. A null sheet indicates an unreadable workbook.
        heads: One metadata row per located part, with a ``rejection`` reason if it failed validation.
        parts: The extracted rows of each valid part. ``header`` is set only if the catalog declares no columns.
        keys: ``file_id`` and ``_keys``, a map from cell addresses to cells. None if the catalog has no key cells.
        all_short: Whether every extracted table is small enough to process in a single task.
    """

    files: DataFrame
    sheets: DataFrame
    heads: DataFrame
    parts: DataFrame
    keys: DataFrame | None
    all_short: bool

    def of_files(self, condition: Column) -> Extraction:
        """Filter the extraction to files matching a condition on ``file_id``, ``carrier_id`` and ``modified_at``."""
        files, heads, parts = (
            df.filter(condition) for df in (self.files, self.heads, self.parts)
        )
        keys = None if self.keys is None else self.keys.join(files, "file_id", "semi")
        return Extraction(
            files,
            self.sheets.join(files, "file_id", "semi"),
            heads,
            parts,
            keys,
            self.all_short,
        )


def part_id(table_name: str, part_index: int) -> str:
    """Return the ``table_id`` that identifies one part of a table during extraction."""
    return f"{table_name}.{part_index}"


def extract_workbooks(
    objects: DataFrame, catalog: Catalog, scratch: ScratchSpace
) -> Extraction:
    """Route objects to reports by file name and extract the matches. Only sheets used by the catalog are decoded."""
    sheets = catalog.sheets_by_report()
    reports = F.lit(list(sheets))
    report = F.col("report")
    matched_report = F.map_from_arrays(reports, reports)[
        extract_report_name(F.col("file_name"))
    ]
    required_sheets = F.map_from_arrays(
        reports, F.lit(list(map(list, sheets.values())))
    )[report]
    routed = objects.withColumn("file_name", F.substring_index("object_key", "/", -1))
    # The explode prevents Spark from re-evaluating the file name normalization in the filter.
    routed = routed.withColumn("report", F.explode(F.array(matched_report)))
    decoded, files = run_concurrently(
        scratch.spark,
        lambda: scratch.save(
            decode_workbooks(routed.filter(report.isNotNull()), required_sheets)
        ),
        lambda: scratch.save(routed.drop("content")),
    )
    sheet_rows = decoded.filter(F.col("row_idx").isNotNull()).drop("error")
    statuses = decoded.filter(F.col("row_idx").isNull()).select(
        "file_id", "sheet", "error"
    )
    return extract_grids(
        DecodedWorkbooks(files, sheet_rows), catalog, scratch
    )._replace(sheets=statuses)


def extract_grids(
    workbooks: DecodedWorkbooks,
    catalog: Catalog,
    scratch: ScratchSpace,
    in_bulk: bool = False,
) -> Extraction:
    """Extract tables and key cells from workbooks that are already routed and decoded.

    ``in_bulk`` reduces shuffle volume at the cost of two extra scans and a few more jobs, which pays off for backfills.
    """
    scratch = scratch.with_small_tasks(workbooks.rows)
    locate_scratch = (
        scratch.with_small_tasks(limits=_LOCATE_PARTITION_CONF) if in_bulk else None
    )
    key_specs = [key for table in catalog.tables.values() for key in table.keys]
    heads, keys = run_concurrently(
        scratch.spark,
        lambda: (locate_scratch or scratch).save(
            _locate_parts(workbooks, catalog, locate_scratch)
        ),
        lambda: (
            scratch.save(_extract_key_cells(workbooks, key_specs))
            if key_specs
            else None
        ),
    )
    bodies = (
        workbooks._replace(rows=drop_rows_above_tables(workbooks.rows, heads))
        if in_bulk
        else workbooks
    )
    parts, all_fit_single_task = run_concurrently(
        scratch.spark,
        lambda: scratch.save(
            _extract_parts(bodies, heads, catalog), partition_by=["table_id"]
        ),
        lambda: heads.filter(F.col("row_count") > block_rows(scratch.spark)).count()
        == 0,
    )
    sheets = (
        workbooks.rows.select("file_id", "sheet")
        .distinct()
        .withColumn("error", F.lit(None).cast("string"))
    )
    return Extraction(workbooks.files, sheets, heads, parts, keys, all_fit_single_task)


def _locate_parts(
    workbooks: DecodedWorkbooks, catalog: Catalog, scratch: ScratchSpace | None
) -> DataFrame:
    """Locate each catalog part, apply its column selection, validate its layout, and return its metadata."""
    heads = locate_tables(
        workbooks, _build_layouts_df(workbooks.rows.sparkSession, catalog), scratch
    )
    heads = columns.require_first_header(heads, F.col("first_header"))
    if any(part.exclude for part in catalog.parts()):
        heads = columns.exclude_columns(heads, F.col("excluded"))
    if any(part.select for part in catalog.parts()):
        heads = columns.select_columns(heads, F.col("selected"))
    for name, table in catalog.tables.items():
        heads = columns.rename_by_map(
            heads, table.parts[0].rename, F.col("table_id") == part_id(name, 0)
        )
    if any(
        catalog.key_of(name) and not table.is_named
        for name, table in catalog.tables.items()
    ):
        heads = columns.require_valid_headers(heads, F.col("key_names"))
    heads = columns.reject_wider_than(heads, F.col("max_width"))
    return heads.select(*_BODY_COLUMNS, "header", "dropped_headers", "rejection")


def _extract_parts(
    workbooks: DecodedWorkbooks, heads: DataFrame, catalog: Catalog
) -> DataFrame:
    inferred_part_ids = [
        part_id(name, 0) for name, table in catalog.tables.items() if not table.is_named
    ]
    header = F.when(F.col("table_id").isin(inferred_part_ids), F.col("header"))
    valid_heads = heads.filter(F.col("rejection").isNull()).select(
        *_BODY_COLUMNS, header.alias("header")
    )
    rows = workbooks.rows.filter(
        F.col("sheet").isin(sorted({part.sheet for part in catalog.parts()}))
    )
    parts = extract_table_bodies(rows, valid_heads).drop("sheet", "first_row")
    # With many parts, rebalance by table_id to write full-sized files instead of one small file per task and part.
    return (
        parts.hint("rebalance", "table_id")
        if len(catalog.parts()) > _MAX_FILES_PER_TASK
        else parts
    )


def _build_layouts_df(spark: SparkSession, catalog: Catalog) -> DataFrame:
    records = [
        asdict(part)
        | {
            "table_id": part_id(name, part_index),
            "report": table.report,
            "anchor": part.anchor,
            "title": part.search if part.title is None else part.title,
            "keep_blank_columns": part.fill,
            "excluded": part.exclude,
            "selected": part.select,
            "max_width": len(part.columns) if part.reject_wider else None,
            "key_names": None if table.is_named else catalog.key_of(name) or None,
        }
        for name, table in catalog.tables.items()
        for part_index, part in enumerate(table.parts)
    ]
    return create_config_df(spark, records, _LAYOUT_SCHEMA)


def _extract_key_cells(
    workbooks: DecodedWorkbooks, key_specs: list[KeyCell]
) -> DataFrame:
    locations = {
        key.address: {
            "spec_id": key.address,
            "sheet": key.sheet,
            "row_idx": key.cell[0],
            "col_idx": key.cell[1],
        }
        for key in key_specs
    }
    schema = "spec_id string, sheet string, row_idx int, col_idx int"
    cells = read_key_cells(
        workbooks.rows,
        create_config_df(workbooks.rows.sparkSession, list(locations.values()), schema),
    )
    return cells.groupBy("file_id").agg(
        F.map_from_entries(F.collect_list(F.struct("spec_id", "cell"))).alias("_keys")
    )
