"""Tests for batch job outputs with a user-defined catalog."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from sheetmill.__main__ import main
from sheetmill.plans.batch import ingest, resume
from sheetmill.plans.catalog import bundled_catalog
from sheetmill.plans.partners import merge_partners
from sheetmill.plans.warehouse import Warehouse
from sheetmill.sinks.database import in_memory_database
from tests.support import garage
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.support.workbooks import table, upload, xlsx

RUN_TIME = datetime(2024, 6, 15, 6)
MARCH_1 = date(2024, 3, 1)
UPLOADS = [
    upload(
        1,
        "Garage stock.xlsx",
        garage.report(["bolt", 1], ["nut", 2], ["-", 3], note="old"),
    ),
    upload(
        2,
        "Garage stock 2.xlsx",
        garage.report(["bolt", "-"], note="new, better"),
        day=2,
    ),
    upload(
        3, "Garage stock.xlsx", garage.report(["bolt", 9], day="soon"), carrier_id=2
    ),
    upload(4, "Garage stock.xls", b"not a workbook"),
    upload(
        5,
        "Garage stock.xlsx",
        {"Cover": "<row", "Stock": [[], ["a", "b", "c"], [1, 2, 3]]},
        day=3,
    ),
    upload(
        6,
        "Garage stock.xlsx",
        {"Cover": [["Notes"], ["a", "gone", "c"], [1, None, 3]]},
        carrier_id=3,
    ),
    upload(7, "Holiday plans.xlsx", garage.report(["bolt", 7])),
    upload(8, "Garage stock.csv", garage.report(["bolt", 8])),
    upload(9, "Garage stock.xlsx", {"Cover": [], "Stock": []}, carrier_id=4),
]
EXPECTED_STOCK = [(1, MARCH_1, "bolt", None), (1, MARCH_1, "nut", 2)]


@pytest.fixture(scope="module")
def ingested(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("warehouse")
    warehouse = Warehouse(spark, str(root), garage.CATALOG)
    return (
        root,
        warehouse,
        ingest(table(spark, "workbooks", UPLOADS), warehouse, RUN_TIME),
    )


def test_ingest_reports_outcome_per_file(ingested):
    assert collect_sorted_tuples(
        ingested[2], "file_id", "status", "reason", "table_count"
    ) == [
        (1, "success", None, 2),
        (2, "success", None, 2),
        (3, "failed", "export_error", 2),
        (4, "failed", "unreadable", 0),
        (5, "failed", "no_tables", 0),
        (6, "success", None, 1),
        (7, "skipped", "unrouted", 0),
        (9, "failed", "no_tables", 0),
    ]
    assert collect_sorted_tuples(
        ingested[2].filter("file_id = 3"), "error_message"
    ) == [("Database errors: stock: no day",)]


def test_targets_and_exports(ingested):
    root, warehouse, _ = ingested
    assert collect_sorted_tuples(warehouse.targets["stock"].read()) == EXPECTED_STOCK
    assert garage.read_exported_notes(root) == {
        "carrier_id=1": 'author,What\nAda,"new, better"\n',
        "carrier_id=2": "author,What\nAda,fine\n",
        "carrier_id=3": "a,c\n1,3\n",
    }


def test_issues_and_quarantine(ingested):
    _, warehouse, _ = ingested
    assert collect_sorted_tuples(
        warehouse.issues.read(), "file_id", "kind", "sheet", "table_name"
    ) == [
        (3, "export_error", "Stock", "stock"),
        (4, "unreadable", None, None),
        (5, "malformed_sheet", "Cover", None),
        (5, "rejected_table", "Stock", "stock"),
        (6, "dropped_column", "Cover", "notes"),
        (6, "missing_sheet", "Stock", None),
        (9, "missing_table", "Cover", "notes"),
        (9, "missing_table", "Stock", "stock"),
    ]
    assert collect_sorted_tuples(
        warehouse.quarantine.read(), "target", "file_id", "pos", "row"
    ) == [("stock", 1, 2, '{"part":null,"amount":3,"day":"2024-03-01"}')]


def test_manifest_and_counters(spark, ingested):
    run_dir = min((ingested[0] / "runs").iterdir())
    assert collect_sorted_tuples(
        spark.read.parquet(str(run_dir / "manifest")), "file_id", "batch_path"
    ) == [
        (1, "15062024/Garage stock_15062024.xlsx"),
        (2, "15062024/Garage stock 2_15062024.xlsx"),
        (6, "15062024/Garage stock_15062024.xlsx"),
    ]
    file_counters = {
        "files_scanned": 8,
        "files_valid": 7,
        "files_invalid": 1,
        "files_processed": 6,
    }
    processing_counters = {
        "tables_extracted": 7,
        "rows_processed": 9,
        "errors": 4,
        "succeeded": False,
    }
    assert collect_rows(spark.read.parquet(str(run_dir / "counters"))) == [
        file_counters | processing_counters
    ]


def test_ingest_is_idempotent_and_cleans_up_scratch(spark, ingested):
    root, first_warehouse, _ = ingested

    def collect_state(warehouse):
        output_tables = (
            warehouse.targets["stock"],
            warehouse.issues,
            warehouse.quarantine,
        )
        return [
            collect_sorted_tuples(output.read()) for output in output_tables
        ], garage.read_exported_notes(root)

    initial_state = collect_state(first_warehouse)
    second_warehouse = Warehouse(spark, str(root), garage.CATALOG)
    ingest(table(spark, "workbooks", UPLOADS), second_warehouse, datetime(2024, 6, 16))
    assert collect_state(second_warehouse) == initial_state
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("scratch-*"))


def test_late_arriving_file_does_not_overwrite_newer_database_rows(spark, tmp_path):
    with in_memory_database(spark) as database:
        warehouse = Warehouse(
            spark, str(tmp_path), garage.CATALOG.only(["stock"]), database=database
        )
        for record in UPLOADS[1], UPLOADS[0]:
            ingest(table(spark, "workbooks", [record]), warehouse, RUN_TIME)
        assert (
            collect_sorted_tuples(
                database.read("stock", "carrier_id"),
                "carrier_id",
                "day",
                "part",
                "amount",
            )
            == EXPECTED_STOCK
        )


def test_resume_skips_files_that_already_succeeded(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), garage.CATALOG.only(["stock"]))
    same_key_uploads_df = table(spark, "workbooks", [UPLOADS[0], UPLOADS[4]])
    history_columns = ["file_id", "earlier_attempts", "earlier_status", "status"]
    first_run_df = resume(same_key_uploads_df, warehouse, RUN_TIME)
    assert collect_sorted_tuples(first_run_df, *history_columns) == [
        (1, 0, None, "success"),
        (5, 0, None, "failed"),
    ]
    assert collect_sorted_tuples(
        resume(same_key_uploads_df, warehouse, RUN_TIME), *history_columns
    ) == [(5, 1, "failed", "failed")]
    attempts = collect_sorted_tuples(
        warehouse.ledger.read(), "file_id", "status", "ended_at"
    )
    assert attempts == [
        (1, "success", RUN_TIME),
        (5, "failed", RUN_TIME),
        (5, "failed", RUN_TIME),
    ]


def test_cli_accepts_directory_or_single_file(spark, tmp_path, capsys):
    files = {
        "carrier_id=7/deep/Garage stock 1-3-2024 08:15:00.xlsx": garage.report(
            ["bolt", 1]
        ),
        "Garage stock_.XLSX": garage.report(["nut", 2]),
        "Garage stock.xlsx": garage.report(["nut", 3]),
        "Draft [1] 100%.xlsx": garage.report(["nut", 4]),
    }
    for index, (name, sheets) in enumerate(files.items()):
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(xlsx(sheets))
        os.utime(path, (1_700_000_000 + index,) * 2)
    (tmp_path / "garage.toml").write_text(garage.CATALOG_TEXT)
    cli_args = [
        str(tmp_path / "out"),
        "--catalog",
        str(tmp_path / "garage.toml"),
        "--carrier",
        "5",
    ]

    assert main(["ingest", str(tmp_path / "in"), *cli_args]) == 0
    assert (
        main(["ingest", str(tmp_path / "in" / "Draft [1] 100%.xlsx"), *cli_args]) == 1
    )
    assert main(["watch", str(tmp_path / "in"), *cli_args]) == 0

    assert capsys.readouterr().out.splitlines() == ["1 skipped, 3 success", "1 failed"]
    warehouse = Warehouse(spark, cli_args[0], garage.CATALOG)
    assert collect_sorted_tuples(warehouse.targets["stock"].read()) == [
        (5, MARCH_1, "nut", 3),
        (7, MARCH_1, "bolt", 1),
    ]
    assert (
        collect_sorted_tuples(warehouse.ledger.read(), "status")
        == [("failed",)] * 2 + [("success",)] * 3
    )

    assert main(["compact", *cli_args[:3]]) == 0
    (ledger_path,) = (
        folder
        for folder in capsys.readouterr().out.splitlines()
        if "/ledger/snapshots/" in folder
    )
    assert collect_sorted_tuples(
        spark.read.parquet(ledger_path), "status"
    ) == collect_sorted_tuples(warehouse.ledger.read(), "status")


def test_attempts_have_processing_status_during_load(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path), garage.CATALOG.only(["stock"]))
    monkeypatch.setattr("sheetmill.plans.batch.load", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        ingest(table(spark, "workbooks", UPLOADS[:1]), warehouse, RUN_TIME)
    assert collect_sorted_tuples(
        warehouse.ledger.read(), "file_id", "status", "job_name"
    ) == [(1, "processing", "ingest")]


def test_draft_infers_schema_for_table_without_declared_columns(
    spark, tmp_path, capsys
):
    (tmp_path / "garage.toml").write_text(garage.CATALOG_TEXT)
    notes = [
        ["Notes"],
        [None, "Seen-On", "Who", "Bus count", "Km"],
        [1, "5.3.24", "Ada", "-", 1],
        [2, None, 7, 3, 2.5],
    ]
    (tmp_path / "Garage stock.xlsx").write_bytes(xlsx({"Cover": notes}))
    assert (
        main(["draft", str(tmp_path), "--catalog", str(tmp_path / "garage.toml")]) == 0
    )
    expected_columns = (
        '["_", "seen_on date", "author string", "bus_count bigint", "km double"]'
    )
    assert capsys.readouterr().out == f"[tables.notes]\ncolumns = {expected_columns}\n"


def test_missing_partner_report_logs_issue_for_carrier(spark, tmp_path):
    sheets = {"Sheet1": [[]] * 6 + [["Zone", "Tasks"], ["North", 5]]}
    uploads = [
        upload(1, "Task status today.xlsx", sheets),
        upload(2, "Task status tomorrow.xlsx", sheets),
        upload(3, "Task status today.xlsx", sheets, carrier_id=2),
    ]
    with in_memory_database(spark) as database:
        warehouse = Warehouse(
            spark, str(tmp_path), bundled_catalog(), database=database
        )
        merged_df = merge_partners(
            table(spark, "workbooks", uploads), warehouse, "task_status", RUN_TIME
        )
        assert_same_rows(
            database.read("merged_task_status_today_tomorrow", "carrier_id"),
            collect_rows(merged_df),
        )
    assert collect_sorted_tuples(
        merged_df, "carrier_id", "open_count_today", "open_count_tomorrow"
    ) == [(1, None, 0)]
    assert [path.name for path in tmp_path.glob("runs/*/*")] == [
        "merged_task_status_today_tomorrow"
    ]
    assert collect_sorted_tuples(warehouse.issues.read(), "carrier_id", "message") == [
        (2, "no usable partner report Task status tomorrow")
    ]


def test_database_holds_all_joined_rows_from_latest_merge_per_carrier(spark, tmp_path):
    def run_merge(*zones, carrier_id=1):
        sheets = {
            "Sheet1": [[]] * 6
            + [["Zone", "Tasks", "Open"], *([zone, 1, 2] for zone in zones)]
        }
        days = enumerate(["today", "tomorrow"])
        uploads = [
            upload(file_id, f"Task status {day}.xlsx", sheets, carrier_id=carrier_id)
            for file_id, day in days
        ]
        return collect_rows(
            merge_partners(
                table(spark, "workbooks", uploads), warehouse, "task_status", RUN_TIME
            )
        )

    with in_memory_database(spark) as database:
        warehouse = Warehouse(
            spark, str(tmp_path), bundled_catalog(), database=database
        )
        run_merge(*"abcdefg")
        latest_rows = run_merge("North", carrier_id=2) + run_merge(
            "North", "North", None
        )
        assert len(latest_rows) == 7
        assert_same_rows(
            database.read("merged_task_status_today_tomorrow", "carrier_id"),
            latest_rows,
        )
