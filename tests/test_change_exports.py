"""Tests for targets that write an incremental CSV export for each load."""

import csv

import pytest

from sheetmill.plans.catalog import CatalogError
from sheetmill.plans.warehouse import Warehouse
from sheetmill.sinks.csv import read_changes
from tests.support.compare import collect_sorted_tuples
from tests.support.loads import load_sheets, make_single_table_catalog

CHANGE_EXPORT_CONFIG = 'key = ["a"]\ncsv_changes = true'


def read_export(root, load_no):
    """Read a load's export as an external consumer would, dropping ``carrier_id``."""
    rows = []
    for path in root.glob(f"exports/t.changes/load_no={load_no}/part-*"):
        assert path.read_bytes().startswith(b"\xef\xbb\xbf")
        with path.open(encoding="utf-8-sig", newline="") as file:
            rows += (
                {name: row[name] for name in row if name != "carrier_id"}
                for row in csv.DictReader(file)
            )
    return sorted(rows, key=lambda row: row["a"])


def test_each_load_exports_only_its_keys_with_post_upsert_values(spark, tmp_path):
    existing_df = spark.range(10_000).selectExpr(
        "1L AS carrier_id", "concat('k', id) AS a", "0 AS n", "'by hand' AS note"
    )
    warehouse = Warehouse(
        spark,
        str(tmp_path),
        make_single_table_catalog('columns = ["a", "n int"]', CHANGE_EXPORT_CONFIG),
        {"t": existing_df},
    )
    load_sheets(
        warehouse, {2: [["A", "N"], ["k7", 1], ["k7", 2], ['קו "8",\nב', 3], ["-", 4]]}
    )
    # This older upload arrives late, so it inserts a new key but does not overwrite the newer value.
    target_df = load_sheets(warehouse, {1: [["A", "N"], ["k7", 9], ["new", 5]]})

    assert read_export(tmp_path, 1) == [
        {"a": "k7", "n": "2", "note": "by hand"},
        {"a": 'קו "8",\nב', "n": "3", "note": ""},
    ]
    assert read_export(tmp_path, 2) == [
        {"a": "k7", "n": "2", "note": "by hand"},
        {"a": "new", "n": "5", "note": ""},
    ]
    changes_df = read_changes(spark, warehouse.changes_folder("t"), target_df.schema)
    replica = {
        row[0]: row for row in collect_sorted_tuples(existing_df, "a", "n", "note")
    }
    replica |= {
        row[1]: row[1:]
        for row in collect_sorted_tuples(changes_df, "load_no", "a", "n", "note")
    }
    assert set(replica.values()) == set(
        collect_sorted_tuples(target_df, "a", "n", "note")
    )


def test_export_uses_target_schema_at_load_time(spark, tmp_path):
    warehouse = Warehouse(
        spark,
        str(tmp_path),
        make_single_table_catalog("lossless = true", CHANGE_EXPORT_CONFIG),
    )
    load_sheets(warehouse, {1: [["A", "Code"], ["p", 7], ["q", 8]]})
    load_sheets(warehouse, {2: [["A", "Depot"], ["q", "North"]]})
    assert read_export(tmp_path, 1) == [
        {"a": "p", "code": "7"},
        {"a": "q", "code": "8"},
    ]
    assert read_export(tmp_path, 2) == [{"a": "q", "code": "8", "depot": "North"}]


def test_change_export_requires_key():
    with pytest.raises(CatalogError, match="csv_changes needs a key"):
        make_single_table_catalog("", "csv_changes = true")
