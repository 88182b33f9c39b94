"""Tests that a backfill extracts the same tables as a regular load while shuffling less sheet data."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sheetmill.operators.cutting import STRIPE_ROWS, DecodedWorkbooks
from sheetmill.plans.batch import rebuild
from sheetmill.plans.catalog import parse_catalog
from sheetmill.plans.extraction import extract_grids
from sheetmill.plans.warehouse import Warehouse
from sheetmill.runtime import MAX_SETTINGS_ROWS, ScratchSpace
from tests.support.compare import collect_sorted_tuples
from tests.support.running import measure_shuffle_bytes
from tests.support.workbooks import make_grids

CATALOG = parse_catalog("""
[tables.titled]
report = "R"
sheet = "S"
title = "T"
columns = ["a", "b"]

[targets.titled]
key = ["a"]

[tables.stated]
report = "R"
sheet = "Other"
header_row = 1
columns = ["a", "b"]

[targets.stated]
key = ["a"]
""")
TABLE = [["T"], ["a", "b"], [1, 2], [3, " "]]


def collect_extraction(spark, workbooks, in_bulk):
    with ScratchSpace(spark) as scratch:
        extraction = extract_grids(workbooks, CATALOG, scratch, in_bulk)
        return collect_sorted_tuples(extraction.heads), collect_sorted_tuples(
            extraction.parts
        )


def test_rows_above_tables_are_not_shuffled(spark, tmp_path):
    # Use hashes as filler so the notes do not compress.
    notes = [[sha256(str(row).encode()).hexdigest()] for row in range(5000)]
    workbooks = make_grids(spark, {"S": [*notes, *TABLE]})
    warehouse = Warehouse(spark, str(tmp_path), CATALOG)
    assert (
        measure_shuffle_bytes(spark, lambda: rebuild(workbooks, warehouse))
        < 64 * len(notes) / 10
    )
    assert collect_sorted_tuples(warehouse.targets["titled"].read(), "a", "b") == [
        ("1", "2"),
        ("3", " "),
    ]


@pytest.mark.parametrize("most_places", [MAX_SETTINGS_ROWS, 2])
def test_bulk_extraction_matches_regular_extraction_on_edge_cases(
    spark, monkeypatch, most_places
):
    monkeypatch.setattr("sheetmill.operators.cutting.MAX_SETTINGS_ROWS", most_places)
    files_df, rows_df = make_grids(
        spark,
        {"S": TABLE, "Other": TABLE},
        {"S": [["note"], None, *TABLE, ["footnote"], [5, 6]], "Other": TABLE[:2]},
        {"S": [*[None] * (STRIPE_ROWS - 2), *TABLE, [], [7, 8]]},
        {
            "S": [["T"], None, [1, 2]],
            "Other": [[], [None, "a", "b"], [None, 1, 2], [None, None]],
        },
        {"S": TABLE, "Other": [[]]},
        {},
    )
    dirty_df = rows_df.filter("file_id = 5 OR row_idx = 3")
    for name in rows_df.columns:
        dirty_df = dirty_df.union(
            rows_df.filter("file_id = 1 AND row_idx != 1").withColumn(name, F.lit(None))
        )
    workbooks = DecodedWorkbooks(
        files_df.union(files_df.filter("file_id = 2")), rows_df.union(dirty_df)
    )
    heads, parts = collect_extraction(spark, workbooks, in_bulk=True)
    assert len(heads) >= 6 and (heads, parts) == collect_extraction(
        spark, workbooks, in_bulk=False
    )


def test_bulk_extraction_is_empty_for_sheets_without_tables(spark):
    assert collect_extraction(
        spark, make_grids(spark, {"S": [["note"]]}), in_bulk=True
    ) == ([], [])
