"""Check that jobs reading workbooks match a file-by-file, row-by-row reference model."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import product
from os.path import splitext

import pytest

from sheetmill.plans.warehouse import Warehouse
from sheetmill.queries import files, reports, streams, tracking, trials
from sheetmill.queries.tracking_sql import TIMESTAMPED_EVENTS
from tests.support import model
from tests.support.compare import assert_same_rows, run_sql, collect_sorted_tuples
from tests.support.running import run_checks_concurrently
from tests.support.workbooks import cell, text_of


@pytest.fixture
def written(monkeypatch):
    """Return a function that checks all twelve target tables in the warehouse created by the job under test."""
    warehouses, original_init = [], Warehouse.__init__
    monkeypatch.setattr(
        Warehouse,
        "__init__",
        lambda self, *args: warehouses.append(self) or original_init(self, *args),
    )

    def assert_targets_match(loaded_files, data_dir=None):
        (warehouse,) = warehouses
        for target in model.TARGET_KEYS:
            assert_same_rows(
                warehouse.targets[target].read(),
                model.compute_target_rows(loaded_files, target, data_dir),
            )
        return warehouse

    return assert_targets_match


def test_workbook_scan(spark, data_dir):
    expected = [
        dict(zip(["kind", "cell_text", "num", "ts"], cell(value).values()))
        | {"file_id": file.id, "sheet": sheet, "row_idx": row, "col_idx": col}
        for file in model.all_files(data_dir)
        for sheet, cells in file.sheets.items()
        for (row, col), value in cells.items()
    ]
    assert_same_rows(files.workbook_scan(spark, data_dir), expected)


@pytest.fixture(scope="module")
def single_loads(request, spark, messy_dir):
    uploads = model.list_input_files(messy_dir)

    def check_load(target):
        assert model.get_candidate_rows(uploads, target)
        loaded_df = getattr(reports, f"load_{target}")(spark, messy_dir)
        assert_same_rows(
            loaded_df, model.compute_target_rows(uploads, target, messy_dir)
        )

    return run_checks_concurrently(request, check_load)


@pytest.mark.parametrize("name", model.TARGET_KEYS)
def test_load(single_loads, name):
    single_loads[name].result()


@pytest.mark.parametrize("target", ["agreed_speed", "distance_energy"])
def test_load_is_unchanged_when_long_tables_are_split(
    spark, messy_dir, tiny_blocks, target
):
    loaded_df = getattr(reports, f"load_{target}")(spark, messy_dir)
    assert_same_rows(
        loaded_df, model.compute_target_rows(model.list_input_files(messy_dir), target)
    )


def test_ingest_reports(spark, data_dir, written):
    expected = [
        {"file_id": file.id, "carrier_id": file.carrier, "report": file.report}
        | file.outcome()
        | ({} if file.report else {"status": "skipped"})
        for file in model.list_input_files(data_dir)
    ]
    assert_same_rows(reports.ingest_reports(spark, data_dir), expected)
    written(model.list_input_files(data_dir), data_dir)


def test_export_rush_hour_speed(spark, data_dir):
    expected = [
        {
            "carrier_id": carrier,
            "file_id": file.id,
            "pos": pos,
            "col_pos": col,
            "header": header,
            "value": value,
        }
        for carrier, (file, rows) in model.get_latest_rush_hour_tables(
            model.list_input_files(data_dir)
        ).items()
        for pos, row in enumerate(rows)
        for col, (header, value) in enumerate(row)
    ]
    assert_same_rows(reports.export_rush_hour_speed(spark, data_dir), expected)


def test_export_line_speed_changes(spark, data_dir):
    target = "line_speed"
    uploads = model.list_input_files(data_dir)
    expected = []
    modified_times = {
        record["file_id"]: record["modified_at"]
        for record in model.records(data_dir, "workbooks")
    }
    first_batch = [
        file for file in uploads if modified_times[file.id] < datetime(2024, 3, 1)
    ]
    for load_no, (batch, cumulative_files) in enumerate(
        [(first_batch, first_batch), (uploads[len(first_batch) :], uploads)], 1
    ):
        upserted_keys = {
            model.key_of(target, row)
            for row in model.compute_target_rows(batch, target)
        }
        rows = (
            row
            for row in model.compute_target_rows(cumulative_files, target, data_dir)
            if model.key_of(target, row) in upserted_keys
        )
        expected += (
            {"load_no": load_no}
            | {key: None if row[key] == "" else row[key] for key in row}
            for row in rows
        )
    assert expected
    assert_same_rows(reports.export_line_speed_changes(spark, data_dir), expected)


def get_expected_merged_tasks(data_dir):
    latest_rows = {}
    for file, day in product(model.list_input_files(data_dir), ("today", "tomorrow")):
        if file.report == f"Task status {day}" and file.tables:
            rows = model.parse_task_rows(file.sheets, day == "tomorrow")
            latest_rows[file.carrier, day] = [
                (row.pop("zone_name"), {f"{name}_{day}": row[name] for name in row})
                for row in rows
            ]
    expected = []
    for carrier in {
        carrier
        for carrier, day in latest_rows
        if (carrier, "today") in latest_rows and day == "tomorrow"
    }:
        join_sides = latest_rows[carrier, "today"], latest_rows[carrier, "tomorrow"]
        for zone in {zone for side in join_sides for zone, _ in side}:
            matches = (
                [row for name, row in side if name == zone]
                or [dict.fromkeys(side[0][1])]
                for side in join_sides
            )
            common_fields = {
                "carrier_id": carrier,
                "zone_name": zone,
                "last_updated": model.RUN_TIME,
            }
            expected += [
                common_fields | today | tomorrow
                for today, tomorrow in product(*matches)
            ]
    assert expected
    return expected


def test_merge_partner_reports(spark, data_dir):
    assert_same_rows(
        reports.merge_partner_reports(spark, data_dir),
        get_expected_merged_tasks(data_dir),
    )


def test_tracked_batch_run(spark, messy_dir, written, outputs):
    uploads = model.list_input_files(messy_dir)
    merged_counts = Counter(
        row["carrier_id"] for row in get_expected_merged_tasks(messy_dir)
    )
    partner_files = {
        (file.carrier, file.report): file
        for file in uploads
        if "Task" in str(file.report) and file.tables
    }
    expected = []
    for file in uploads:
        key = file.record["object_key"]
        status = file.outcome()["status"]
        stem, extension = splitext(key.rpartition("/")[2])
        path = f"archive/20240615/{status}/{stem}_20240615_060000{extension}"
        row_count = (
            merged_counts[file.carrier] if file in partner_files.values() else None
        )
        expected.append(
            (
                file.id,
                key,
                stem + extension,
                file.record["size_bytes"],
                status,
                file.reason,
                path,
                row_count,
            )
        )
    attempts_df = reports.tracked_batch_run(spark, messy_dir)
    assert collect_sorted_tuples(
        attempts_df.drop("attempt_id", "carrier_id", "error_message")
    ) == sorted(expected)
    assert (
        attempts_df.filter("(error_message IS NULL) != (status = 'success')").count()
        == 0
    )

    warehouse = written(uploads, messy_dir)
    prior_attempts_df = (
        warehouse.ledger.read()
        .join(attempts_df, "attempt_id", "anti")
        .drop("event_id", "file_id")
    )
    assert_same_rows(prior_attempts_df, model.records(messy_dir, "file_ledger"))
    assert_same_rows(
        outputs("tracked_batch_run", "runs/*/merged_*").drop("pairing"),
        get_expected_merged_tasks(messy_dir),
    )
    unpaired_carriers = sorted(
        {(carrier,) for carrier, _ in partner_files if not merged_counts[carrier]}
    )
    assert (
        collect_sorted_tuples(
            warehouse.issues.read().filter("kind = 'missing_partner'"), "carrier_id"
        )
        == unpaired_carriers
    )


def test_ingest_issues_reports_all_unreadable_files_and_null_keys(spark, data_dir):
    uploads = model.list_input_files(data_dir)
    expected = [
        (file.id, "unreadable_file", None, None)
        for file in uploads
        if file.reason == "unreadable"
    ]
    expected += [
        (file.id, "export_error", "fine_totals", None)
        for file in uploads
        if file.reason == "export_error"
    ]
    for target, key_columns in model.TARGET_KEYS.items():
        for file, row in model.get_candidate_rows(uploads, target):
            expected += [
                (file.id, "null_key", target, name)
                for name in key_columns.split()
                if row[name] is None
            ][:1]
    issues_df = reports.ingest_issues(spark, data_dir).filter(
        "kind IN ('unreadable_file', 'export_error', 'null_key')"
    )
    assert Counter(
        collect_sorted_tuples(issues_df, "file_id", "kind", "target", "item")
    ) == Counter(expected)


def test_load_by_sheet_headers(spark, sample_dir):
    tables = [
        (file, model.get_rush_hour_columns(file))
        for file in model.list_input_files(sample_dir)
    ]
    column_values = defaultdict(list)
    rows_by_key = defaultdict(dict)
    for file, columns in tables:
        for name, column in columns.items():
            column_values[name] += [value for value in column if value is not None]
            for day, value in zip(columns["date"], column):
                rows_by_key[file.carrier, day][name] = value
    expected = []
    for ((carrier, day), row), name in product(
        rows_by_key.items(), set(column_values) - {"date"}
    ):
        sql_type, value = model.sql_type(column_values[name]), row.get(name)
        if sql_type in ("INTEGER", "DECIMAL(10,2)"):
            value_fields = value, None
        else:
            value_fields = None, (
                str(model.as_date(value))
                if value and sql_type == "DATE"
                else text_of(value)
            )
        expected += [(carrier, day, name, sql_type, *value_fields)] * (day is not None)
    result_df = reports.load_by_sheet_headers(spark, sample_dir)
    assert expected
    assert_same_rows(result_df, [dict(zip(result_df.columns, row)) for row in expected])


def infer_narrowest_type(values):
    type_checks = {
        "bigint": lambda value: type(value) is float
        and value.is_integer()
        and -(2**63) <= value < 2**63,
        "double": lambda value: type(value) is float,
        "boolean": lambda value: type(value) is bool,
        "date": model.as_date,
        "string": lambda value: True,
    }
    return next(
        (
            dtype
            for dtype, predicate in type_checks.items()
            if values and all(map(predicate, values))
        ),
        None,
    )


def test_evolve_target_schema(spark, sample_dir):
    column_values, first_load, target_rows = defaultdict(list), {}, defaultdict(dict)
    for file in (
        file
        for file in model.list_input_files(sample_dir)
        if file.report == "Driver absence"
    ):
        header, rows = model.extract_at_row(file.sheets["Drivers"], 6)
        names = [name and re.sub("[ -]", "_", name.lower()) for name in header]
        if (
            rows
            and all(names)
            and len(set(names)) == len(names)
            and {"date", "id"} <= set(names)
        ):
            load_no = 2 + (file.order[0] >= datetime(2024, 3, 1)) if first_load else 1
            first_load = (
                dict.fromkeys(set(names) - {"date", "id"}, load_no) | first_load
            )
            for row in rows:
                cells = {
                    name: None if model.as_string(value) is None else value
                    for name, value in zip(names, row)
                }
                if None not in (
                    key := (
                        file.carrier,
                        model.as_date(cells.pop("date")),
                        text_of(cells.pop("id")),
                    )
                ):
                    target_rows[key] |= cells
                    for name, value in cells.items():
                        column_values[name] += [(load_no, value)] * (value is not None)
    column_types = {
        name: [
            infer_narrowest_type(
                [value for load_no, value in column_values[name] if load_no <= last]
            )
            for last in (first, 3)
        ]
        for name, first in first_load.items()
    }
    expected = [
        (
            *key,
            name,
            first_load[name],
            *column_types[name],
            str(day) if (day := model.as_date(value)) else text_of(value),
        )
        for (key, cells), name in product(target_rows.items(), first_load)
        for value in [cells.get(name)]
    ]
    result_df = reports.evolve_target_schema(spark, sample_dir)
    assert len(set(first_load.values())) > 1
    assert_same_rows(result_df, [dict(zip(result_df.columns, row)) for row in expected])


def test_hours_reconciliation(spark, data_dir):
    hours_by_key = {}
    for side, target in enumerate(["hours_summary", "hours_by_day_type"]):
        for row in model.compute_target_rows(model.list_input_files(data_dir), target):
            hours_by_key.setdefault(model.key_of("hours_summary", row), ([], []))[
                side
            ].append(row["billable_hours"])
    expected = []
    for key, (summary, details) in hours_by_key.items():
        non_null = [value for value in details if value is not None]
        if not summary or not details:
            status = "no_detail" if summary else "no_summary"
        elif None in summary + details:
            status = "incomplete"
        else:
            status = "match" if abs(summary[0] - sum(non_null)) < 0.005 else "mismatch"
        expected.append(
            (
                *key,
                summary[0] if summary else None,
                sum(non_null) if non_null else None,
                len(details),
                status,
            )
        )
    result_df = reports.hours_reconciliation(spark, data_dir)
    assert_same_rows(result_df, [dict(zip(result_df.columns, row)) for row in expected])


def test_rebuild_from_grids(spark, data_dir, written):
    expected = []
    for target in model.TARGET_KEYS:
        candidate_rows = model.get_candidate_rows(model.grid_files(data_dir), target)
        for carrier in {file.carrier for file, _ in candidate_rows}:
            carrier_rows = [
                (file.id, model.key_of(target, row))
                for file, row in candidate_rows
                if file.carrier == carrier
            ]
            expected.append(
                {
                    "target": target,
                    "carrier_id": carrier,
                    "file_count": len({file_id for file_id, _ in carrier_rows}),
                    "offered_rows": len(carrier_rows),
                    "quarantined_rows": sum(None in key for _, key in carrier_rows),
                    "final_rows": len(
                        {key for _, key in carrier_rows if None not in key}
                    ),
                }
            )
    assert_same_rows(reports.rebuild_from_grids(spark, data_dir), expected)
    written(model.grid_files(data_dir))


@pytest.mark.parametrize(
    ("job", "target"),
    [
        (trials.share_report_date, "fine_totals"),
        (trials.zip_tables, "validations"),
        (trials.multi_sheet_join, "distance_energy"),
        (trials.union_to_target, "task_status"),
    ],
)
def test_candidate_rows(spark, messy_dir, job, target):
    candidate_rows = model.get_candidate_rows(model.grid_files(messy_dir), target)
    expected = [
        row | {"file_id": file.id, "modified_at": file.record["modified_at"]}
        for file, row in candidate_rows
    ]
    assert_same_rows(job(spark, messy_dir).drop("table_name", "pos"), expected)


def test_resume_unfinished_files(spark, data_dir, written):
    candidates = model.list_input_files(data_dir)
    statuses = {file: [] for file in candidates}
    for attempt in sorted(
        model.records(data_dir, "file_ledger"),
        key=lambda row: (row["created_at"], row["attempt_id"]),
    ):
        if file := model.get_version_as_of(
            candidates,
            attempt["carrier_id"],
            attempt["object_key"],
            attempt["started_at"],
        ):
            statuses[file].append(attempt["status"])
    expected = [
        {"file_id": file.id, "carrier_id": file.carrier}
        | {
            "earlier_attempts": len(prior_statuses),
            "earlier_status": prior_statuses[-1] if prior_statuses else None,
        }
        | file.outcome()
        for file, prior_statuses in statuses.items()
        if "success" not in prior_statuses
    ]
    assert_same_rows(reports.resume_unfinished_files(spark, data_dir), expected)
    written([file for file in candidates if "success" not in statuses[file]], data_dir)


def test_incremental_ingest(spark, data_dir, written):
    row_counts = Counter(
        (target, row["carrier_id"])
        for target in model.TARGET_KEYS
        for row in model.compute_target_rows(
            model.list_input_files(data_dir), target, data_dir
        )
    )
    assert collect_sorted_tuples(streams.incremental_ingest(spark, data_dir)) == sorted(
        (*key, count) for key, count in row_counts.items()
    )
    written(model.list_input_files(data_dir), data_dir)


def match_notices_to_files(data_dir):
    for event in run_sql(TIMESTAMPED_EVENTS, data_dir).to_pylist():
        versions = model.all_files(data_dir)
        yield event, model.get_version_as_of(
            versions, event["carrier_id"], event["object_key"], event["event_time"]
        )


def test_ingest_arrivals(spark, data_dir, written):
    expected = []
    for event, file in match_notices_to_files(data_dir):
        row = {name: event[name] for name in ("event_id", "carrier_id", "object_key")}
        if file:
            (stem, extension), time, outcome = (
                splitext(event["file_name"]),
                event["event_time"],
                file.outcome(),
            )
            path = f"archive/{time:%Y%m%d}/{outcome['status']}/{stem}_{time:%Y%m%d_%H%M%S}{extension}"
            expected.append(row | outcome | {"file_id": file.id, "archive_path": path})
        else:
            reason = "not_found" if event["object_key"] else "no_key"
            expected.append(
                row
                | {
                    "file_id": None,
                    "status": "failed",
                    "reason": reason,
                    "table_count": 0,
                    "archive_path": None,
                }
            )
    assert_same_rows(streams.ingest_arrivals(spark, data_dir), expected)
    matched_files = {file for _, file in match_notices_to_files(data_dir)}
    written(
        [file for file in model.all_files(data_dir) if file in matched_files], data_dir
    )


def test_ingest_waiting_notices(spark, messy_dir, written):
    expected, loaded_files = [], set()
    for event, current_version in match_notices_to_files(messy_dir):
        key = event["carrier_id"], event["object_key"]
        versions = [
            file
            for file in model.all_files(messy_dir)
            if (file.carrier, file.record["object_key"]) == key
        ]
        row = {name: event[name] for name in ("event_id", "carrier_id", "object_key")}
        if file := current_version or min(
            versions, key=lambda file: (file.order[0], -file.id), default=None
        ):
            wait_seconds = max(
                (file.order[0] - event["event_time"]).total_seconds(), 0.0
            )
            expected.append(
                row
                | file.outcome()
                | {"file_id": file.id, "wait_seconds": wait_seconds}
            )
            loaded_files.add(file)
        else:
            outcome = (
                {"status": "pending", "reason": None}
                if key[1]
                else {"status": "failed", "reason": "no_key"}
            )
            expected.append(
                row
                | outcome
                | {"file_id": None, "wait_seconds": None, "table_count": 0}
            )
    assert any(row["wait_seconds"] for row in expected)
    assert_same_rows(streams.ingest_waiting_notices(spark, messy_dir), expected)
    written(
        [file for file in model.all_files(messy_dir) if file in loaded_files], messy_dir
    )


def test_ledger_open(spark, data_dir):
    expected = [
        {
            name: event[name]
            for name in (
                "event_id",
                "carrier_id",
                "file_name",
                "object_key",
                "job_name",
            )
        }
        | {
            "status": "processing",
            "job_run": event["job_run_id"],
            "started_at": event["event_time"],
        }
        | {"file_size_bytes": file.record["size_bytes"] if file else 0}
        for event, file in match_notices_to_files(data_dir)
        if event["object_key"]
    ]
    attempts_df = tracking.ledger_open(spark, data_dir)
    assert_same_rows(attempts_df.drop("attempt_id"), expected)
    ids = {
        attempt_id for (attempt_id,) in collect_sorted_tuples(attempts_df, "attempt_id")
    }
    assert len(
        ids
        - {None}
        - {row["attempt_id"] for row in model.records(data_dir, "file_ledger")}
    ) == len(expected)
