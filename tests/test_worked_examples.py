"""Test jobs on small inputs against hand-computed results, including all side outputs."""

import base64
from datetime import date, datetime, timedelta

import pytest

from sheetmill.queries import (
    files,
    reports,
    series,
    sheets,
    staging,
    suggestions,
    tracking,
    trials,
)
from sheetmill.sources.tables import SCHEMAS
from tests.support.compare import collect_sorted_tuples
from tests.support.messy_data import write_table
from tests.support.tables import read_table
from tests.support.workbooks import UPLOAD_TIME, make_sheet_records, upload

DAY = date(2024, 3, 1)
SPEED_KEY = {"carrier_id": 1, "line_no": "7", "alternative": "a", "slot": "am"}
STORED_SPEED = SPEED_KEY | {
    "service_date": DAY,
    "direction": "הלוך",
    "speed": 20.0,
    "review_note": "checked",
}


@pytest.fixture
def given(tmp_path):
    """Return a function that writes the given records to a data directory, leaving all other tables empty."""

    def write_tables(**tables):
        (tmp_path / "data").mkdir()
        for name in SCHEMAS:
            write_table(
                tmp_path / "data" / f"{name}.parquet", name, tables.get(name, [])
            )
        return str(tmp_path / "data")

    return write_tables


def at(minute):
    return UPLOAD_TIME + timedelta(minutes=minute)


def decoded(*workbooks, report="R", **spec_overrides):
    """Build the input tables for decoded workbooks, with one table spec for sheet ``S``."""
    indexed_workbooks = list(enumerate(workbooks, 1))
    default_spec = {
        "table_id": "t",
        "report": report,
        "sheet": "S",
        "anchor": "offset",
        "header_row": 0,
        "from_end": False,
    }
    return {
        "grid_files": [
            {"file_id": n, "carrier_id": 1, "report": report, "modified_at": at(n)}
            for n, _ in indexed_workbooks
        ],
        "sheet_rows": [
            row
            for n, workbook in indexed_workbooks
            for row in make_sheet_records(n, workbook)
        ],
        "table_specs": [default_spec | spec_overrides],
    }


def make_key_spec(spec_id, sheet, key_name, col_idx, **overrides):
    location = {
        "sheet": sheet,
        "sheet_ord": "STU".index(sheet),
        "row_idx": 0,
        "col_idx": col_idx,
    }
    return (
        {"spec_id": spec_id, "report": "R", "key_name": key_name} | location | overrides
    )


def make_staged_rows(*rows):
    """Build staged rows, one per file, with increasing modification times."""
    return [
        {"file_id": n, "pos": 0, "carrier_id": 1, "modified_at": at(n)} | row
        for n, row in enumerate(rows, 1)
    ]


def speed(speed_text, day="01/03/2024"):
    return SPEED_KEY | {"date_text": day, "direction": "1", "speed": speed_text}


def make_attempt(attempt_id, status, minute, **overrides):
    timestamps = dict.fromkeys(["started_at", "created_at", "updated_at"], at(minute))
    return (
        {
            "attempt_id": attempt_id,
            "carrier_id": 1,
            "file_name": "f.xlsx",
            "status": status,
        }
        | timestamps
        | overrides
    )


def test_arrival_event_uses_first_source_with_object_key(spark, given):
    payload = base64.b64encode(b'{"key": "in/data.xlsx"}').decode()
    sources = [
        {"subject": "in/subject.xlsx", "data_b64": payload},
        {"subject": "", "data_b64": payload, "body": "in/body.xlsx"},
        {"data_b64": "!!", "body": '{"key": "in/json.xlsx"}'},
        {"body": "plain.xlsx"},
        {"body": "{broken"},
    ]
    events = [
        {"event_id": n, "carrier_id": 1, "event_time": at(0)} | source
        for n, source in enumerate(sources)
    ]
    actual = collect_sorted_tuples(
        files.arrival_event_decode(spark, given(arrival_events=events * 2)),
        "event_id",
        "file_name",
    )
    assert actual == list(
        enumerate(["subject.xlsx", "data.xlsx", "json.xlsx", "plain.xlsx", None])
    )


def test_records_unreadable_and_unrouted_files(spark, given, outputs):
    uploads = [
        upload(1, "R.xlsx", {"Good": [[1]], "Bad": "<row"}),
        upload(2, "Other 3.xlsx", b"no workbook"),
    ]
    data_dir = given(workbooks=uploads, **decoded())
    assert collect_sorted_tuples(files.workbook_scan(spark, data_dir), "sheet") == [
        ("Good",)
    ]
    assert collect_sorted_tuples(
        outputs("workbook_scan", "issues"), "file_id", "sheet"
    ) == [(1, "Bad"), (2, None)]
    assert collect_sorted_tuples(
        files.route_files(spark, data_dir), "file_id", "routed"
    ) == [(1, True), (2, False)]
    assert collect_sorted_tuples(
        outputs("route_files", "rejects"), "file_id", "clean_name"
    ) == [(2, "Other")]


def test_key_context_includes_current_and_preceding_sheets(spark, given):
    specs = [
        make_key_spec(1, "S", "a", 0),
        make_key_spec(2, "S", "b", 1),
        make_key_spec(3, "T", "a", 5),
        make_key_spec(4, "U", "b", 0),
    ]
    data_dir = given(key_specs=specs, **decoded({"S": [["one", "two"]], "T": [["x"]]}))
    assert collect_sorted_tuples(
        sheets.file_key_context(spark, data_dir),
        "sheet",
        "key_name",
        "source_sheet",
        "value",
    ) == [
        ("S", "a", "S", "one"),
        ("S", "b", "S", "two"),
        ("T", "a", "T", None),
        ("T", "b", "S", "two"),
    ]


def test_duplicate_key_uses_last_cell_and_first_placement(spark, given):
    specs = [
        make_key_spec(1, "S", "k", 0, add_to_table=True, placement="first_row"),
        make_key_spec(2, "S", "k", 1),
    ]
    specs += [
        make_key_spec(3, "S", "left out", 0, add_to_table=False),
        make_key_spec(4, "S", "left out", 1, add_to_table=True),
    ]
    data_dir = given(key_specs=specs, **decoded({"S": [["a", "b"], [1, 2], [3, 4]]}))
    assert collect_sorted_tuples(sheets.attach_keys(spark, data_dir)) == [
        (1, "t", 0, "k", "b", "1")
    ]


def test_fills_missing_values_and_infers_types_per_column(spark, given):
    rows = [
        list("abcde"),
        ["-", " - ", None, 1, "1.3.24"],
        ["word", None, None, 2.5, datetime(2024, 3, 2)],
    ]
    data_dir = given(**decoded({"S": rows}))
    filled = collect_sorted_tuples(
        sheets.fill_missing(spark, data_dir).filter("pos = 1"),
        "col_pos",
        "num",
        "filled_text",
    )
    assert filled == [
        (0, 0.0, None),
        (1, None, ""),
        (2, 0.0, None),
        (3, 2.5, None),
        (4, None, "2024-03-02 00:00:00"),
    ]
    assert collect_sorted_tuples(
        sheets.profile_schema(spark, data_dir), "col_pos", "value_count", "sql_type"
    ) == [
        (0, 1, "VARCHAR(200)"),
        (1, 0, "VARCHAR(500)"),
        (2, 0, "VARCHAR(500)"),
        (3, 2, "DECIMAL(10,2)"),
        (4, 2, "DATE"),
    ]


def test_records_dropped_headers(spark, given, outputs):
    rows = [["T"], ["a", "gone", None, "b"], [1, None, None, 2]]
    sheets.titled_table_auto(
        spark, given(**decoded({"S": rows}, anchor="title", title="T"))
    )
    assert collect_sorted_tuples(outputs("titled_table_auto", "issues")) == [
        (1, "t", "S", "gone")
    ]


def test_records_rejected_tables(spark, given, outputs):
    workbooks = {"S": [["Run time", "a", "Counter"], [1, 2, 3]]}, {
        "S": [["Run time", "a"], [4, 5]]
    }
    data_dir = given(
        **decoded(*workbooks, table_id="driver_absence", column_names=["x", "y"])
    )
    assert collect_sorted_tuples(sheets.exclude_columns(spark, data_dir), "value") == [
        ("2",)
    ]
    assert collect_sorted_tuples(
        outputs("exclude_columns", "issues"), "file_id", "rejection"
    ) == [(2, "no column headed Counter")]
    assert collect_sorted_tuples(
        sheets.apply_headers(spark, data_dir), "column_name", "value"
    ) == [("x", "4"), ("y", "5")]
    assert collect_sorted_tuples(outputs("apply_headers", "issues"), "rejection") == [
        ("3 columns where 2 are expected",)
    ]


def test_records_export_error_for_undated_fine_totals(spark, given, outputs):
    fines = {
        "Fines": [["Fine totals"], list("abcd"), [1, 2, 3, 4]],
        "Mileage": [["no date"]],
    }
    assert (
        collect_sorted_tuples(
            trials.share_report_date(
                spark, given(**decoded(fines, report="Fines and mileage"))
            )
        )
        == []
    )
    assert collect_sorted_tuples(
        outputs("trial_fine_totals", "issues"), "kind", "message"
    ) == [("export_error", "no report_date")]


def test_records_suggestion_accuracy(spark, given, outputs):
    suggestions.suggest_report_type(
        spark, given(**decoded({"S": [["a"]]}, {"S": [["a"]]}))
    )
    assert collect_sorted_tuples(outputs("suggest_report_type", "accuracy")) == [
        ("R", 2, 2, 1.0)
    ]


def test_records_skipped_calculations(spark, given, outputs):
    series.derive_columns(spark, given())
    assert collect_sorted_tuples(outputs("derive_columns", "issues"), "name") == [
        ("fuel_sum",),
        ("gap",),
        ("gap_median",),
    ]


def test_converts_column_when_most_leading_values_are_zero_padded_dates(spark, given):
    texts = [("01/03/2024", "01/03/2024"), (" 02/03/2024", "1/3/2024")]
    texts += [("03/03/2024", None), ("4.3.24", None), ("x", None)]
    rows = [
        {"file_id": 1, "pos": pos, "date_text": day, "remark": remark}
        for pos, (day, remark) in enumerate(texts)
    ]
    converted = collect_sorted_tuples(
        staging.date_column_detect(spark, given(speed_rows=rows)),
        "pos",
        "date_text",
        "remark",
    )
    expected_dates = ["2024-03-01", "2024-03-02", "2024-03-03", "2024-03-04", None]
    assert converted == [
        (pos, day, texts[pos][1]) for pos, day in enumerate(expected_dates)
    ]


def test_upsert_overwrite_writes_only_target_and_quarantine(
    spark, given, outputs, tmp_path
):
    rows = make_staged_rows(
        speed("20"), speed("-"), speed("31", day="2.3.24"), speed("9", day="soon")
    )
    data_dir = given(speed_store=[STORED_SPEED], speed_rows=rows)
    assert collect_sorted_tuples(
        staging.upsert_overwrite(spark, data_dir), "action"
    ) == [("inserted",), ("updated",)]
    target_df = outputs("upsert_overwrite", "target")
    assert target_df.dtypes == read_table(spark, data_dir, "speed_store").dtypes
    assert collect_sorted_tuples(
        target_df, "day(service_date)", "speed", "review_note"
    ) == [(1, None, "checked"), (2, 31.0, None)]
    assert collect_sorted_tuples(
        outputs("upsert_overwrite", "quarantine"), "file_id", "date_text"
    ) == [(4, "soon")]
    assert sorted(path.parent.name for path in tmp_path.glob("shared/**/_SUCCESS")) == [
        "quarantine",
        "target",
    ]

    staging.insert_if_absent(spark, data_dir)
    assert collect_sorted_tuples(outputs("insert_if_absent", "target")) == [
        (1, DAY, "7"),
        (1, date(2024, 3, 2), "7"),
    ]
    assert collect_sorted_tuples(
        outputs("insert_if_absent", "quarantine"), "file_id"
    ) == [(4,)]
    audit_columns = [
        "file_id",
        "rejected_rows",
        "inserted_rows",
        "changed_rows",
        "unchanged_rows",
        "erased_speeds",
    ]
    audit_rows = collect_sorted_tuples(
        staging.upsert_change_audit(spark, data_dir), *audit_columns
    )
    assert audit_rows == [
        (1, 0, 0, 0, 1, 0),
        (2, 0, 0, 1, 0, 1),
        (3, 0, 1, 0, 0, 0),
        (4, 1, 0, 0, 0, 0),
    ]


def test_mileage_loads_and_value_history(spark, given, outputs):
    rows = make_staged_rows(
        *(
            {"service_date": DAY, "total_km": km}
            for km in (5.0, 0.0, float("nan"), 5.0, None)
        ),
        {},
    )
    data_dir = given(
        mileage_store=[{"carrier_id": 1, "service_date": DAY, "total_km": 5.0}],
        mileage_rows=rows,
    )
    history_df = series.value_history(spark, data_dir)
    assert collect_sorted_tuples(
        history_df, "version", "value", "source_file_id", "valid_from", "valid_to"
    ) == [
        (1, 5.0, None, None, at(2)),
        (2, 0.0, 2, at(2), at(4)),
        (3, 5.0, 4, at(4), None),
    ]
    for job in staging.upsert_keep_existing, staging.database_load:
        job(spark, data_dir)
        assert collect_sorted_tuples(
            outputs(job.__name__, "quarantine"), "file_id"
        ) == [(6,)]
    assert collect_sorted_tuples(
        outputs("upsert_keep_existing", "target"), "service_date", "total_km"
    ) == [(DAY, 5.0)]


def test_each_result_closes_latest_open_attempt(spark, given, outputs):
    ledger = [
        make_attempt(1, "processing", 2),
        make_attempt(2, "processing", 1),
        make_attempt(3, "success", 3),
    ]
    base_result = {
        "run_id": 1,
        "carrier_id": 1,
        "file_name": "f.xlsx",
        "recognized": True,
    }
    results = [
        base_result | {"result_id": n, "finished_at": at(20 - n)} for n in (7, 8, 9, 9)
    ]
    closed_df = tracking.ledger_close(
        spark, given(file_ledger=ledger, run_results=results)
    )
    for df in closed_df, outputs("ledger_close", "ledger"):
        actual = collect_sorted_tuples(df, "attempt_id", "closed_by", "ended_at")
        assert actual == [(1, 9, at(11)), (2, 8, at(12)), (3, None, None)]
    assert collect_sorted_tuples(
        outputs("ledger_close", "unmatched_results"), "result_id"
    ) == [(7,)]


def test_ledger_health_reports_daily_metrics(spark, given):
    ledger = [
        make_attempt(1, "processing", 0),
        make_attempt(
            2, "failed", 1, error_message="b", ended_at=at(1) + timedelta(seconds=1.5)
        ),
        make_attempt(3, "failed", 2, error_message="a", ended_at=at(1)),
        make_attempt(4, "success", 3, error_message="b", ended_at=at(4)),
        make_attempt(5, "processing", 24 * 60),
    ]
    assert collect_sorted_tuples(
        tracking.ledger_health(spark, given(file_ledger=ledger))
    ) == [
        (1, DAY, 4, 1, 2, 1, 3, 1, 30.75, 60.0, "a"),
        (1, date(2024, 3, 2), 1, 0, 0, 1, 0, 0, None, None, None),
    ]


def test_ingest_issues_include_kind_and_location(spark, given):
    validations = [[]] * 5 + [
        ["Month", "Change"],
        ["Total", 0],
        ["x", 1],
        ["y", 2],
        [],
        ["Validations 2024 by type"],
    ]
    validations += [["Year", "Month"], [2024, "-"]]
    distance = [[]] * 6 + [
        ["Month", "Km"],
        ["x", 1],
        [],
        ["Depot share"],
        ["חודש", "Share"],
        ["-", 1],
    ]
    exceptions = [
        ["Daily exceptions"],
        ["Date", " Late", " Late", "Day"],
        ["1.3.24", None, None, "Friday"],
    ]
    uploads = [
        upload(
            1,
            "Inputs and outputs.xlsx",
            {"Validations": validations, "Distance": distance, "Energy": "<row"},
        ),
        upload(2, "Fines and mileage.xlsx", {"Exceptions": exceptions}),
        upload(3, "Inputs and outputs.xlsx", {"Validations": validations[:8]}),
        upload(4, "Rush hour speed.xlsx", None),
    ]
    assert collect_sorted_tuples(
        reports.ingest_issues(spark, given(workbooks=uploads)).drop("carrier_id")
    ) == [
        (1, "missing_sheet", None, "Energy", None, None),
        (1, "missing_table", "distance_energy", "Distance", "2", None),
        (1, "missing_table", "distance_energy", "Distance", "3", None),
        (1, "null_key", "distance_energy", None, "month_name", None),
        (1, "null_key", "validations", "Validations", "month_name", 12),
        (1, "null_key", "validations", "Validations", "report_year", 8),
        (1, "rejected_table", "distance_energy", "Distance", "1", None),
        *[(2, "dropped_column", "daily_exceptions", "Exceptions", "Late", None)] * 2,
        (2, "missing_sheet", None, "Fines", None, None),
        (2, "missing_sheet", None, "Mileage", None, None),
        (3, "missing_sheet", None, "Distance", None, None),
        (3, "missing_sheet", None, "Energy", None, None),
        (3, "missing_table", "validations", "Validations", "main", None),
        (4, "unreadable_file", None, None, None, None),
    ]


def test_duplicate_flattened_name_keeps_first_position_and_last_value(spark, given):
    areas = [["Area", "Fine", "Km"], ["North", 1, 2], [None, 3, 4], ["North", 5, None]]
    dated_workbook = {"S": areas, "Mileage": [[], [], [], [None, None, "5.3.24"]]}
    data_dir = given(
        **decoded(
            dated_workbook,
            {"S": [["Area", "Fine"], [" East", 7]]},
            table_id="fines_by_area",
        )
    )
    assert collect_sorted_tuples(
        sheets.flatten_table(spark, data_dir),
        "file_id",
        "flat_pos",
        "flat_name",
        "period",
        "value",
    ) == [
        (1, 1, "Fine_North", "2024-03", "5"),
        (1, 2, "Km_North", "2024-03", None),
        (1, 3, "Fine_nan", "2024-03", "3"),
        (1, 4, "Km_nan", "2024-03", "4"),
        (2, 1, "Fine_ East", "2024-06", "7"),
    ]


def test_reference_resolves_to_same_sheet_key_before_column(spark, given):
    workbook = {
        "S": [["March"], ["Speed", "work_month", "Speed"], [18, "April", 19]],
        "T": [["fast"]],
    }
    specs = [
        make_key_spec(1, "S", "work_month", 0, add_to_table=False),
        make_key_spec(2, "T", "Speed", 0, add_to_table=True),
    ]
    resolved_df = sheets.key_reference(
        spark, given(**decoded(workbook, header_row=1), key_specs=specs)
    )
    assert collect_sorted_tuples(resolved_df, "formula", "source", "value") == [
        ("Speed", "column", "18"),
        ("work_month", "key", "March"),
    ]


def test_reports_missing_parts_rejected_exports_and_layout_drift(spark, given):
    baseline = [["B", "C"], [1, 2]]
    shifted = [[None, " B", "C"], [None, 1, 2]]
    drifted = [["A", "C"], [1, 2], [3, 4]]
    workbooks = (
        {"S": baseline},
        {"S": shifted},
        {"S": drifted},
        {"S": baseline[:1]},
        {"S ": baseline},
    )
    spec = {
        "title": "2 Lines!",
        "to_database": True,
        "keep_existing": True,
        "primary_keys": ["b"],
        "target_name": "",
    }
    data_dir = given(**decoded(*workbooks, **spec))
    assert collect_sorted_tuples(sheets.missing_parts(spark, data_dir)) == [
        (4, "warning", "t", "S"),
        (5, "error", "S", "S"),
    ]
    accepted = ("table_2_lines", "keep_existing", None)
    rejected = (None, None, "empty")
    routes = collect_sorted_tuples(
        sheets.export_routing(spark, data_dir).drop("table_id")
    )
    assert routes == [
        (1, 1, *accepted),
        (2, 1, *accepted),
        (3, 2, *accepted),
        (4, 0, *rejected),
        (5, 0, *rejected),
    ]
    assert collect_sorted_tuples(sheets.layout_drift(spark, data_dir)) == [
        ("t", "A|C", 1, 1, at(3), at(3), False),
        ("t", "B|C", 2, 1, at(1), at(2), True),
    ]


def test_mileage_date_gaps_and_trends(spark, given):
    km_by_date = {
        date(2024, 2, 27): 10.0,
        date(2024, 3, 1): 30.0,
        date(2024, 3, 2): None,
    }
    stored_rows = [
        {"carrier_id": 1, "service_date": day, "total_km": km}
        for day, km in km_by_date.items()
    ]
    staged_row = {
        "file_id": 1,
        "pos": 0,
        "carrier_id": 1,
        "modified_at": at(0),
        "service_date": date(2024, 3, 4),
    }
    data_dir = given(
        mileage_store=stored_rows, mileage_rows=[staged_row | {"total_km": 90.0}]
    )
    assert collect_sorted_tuples(series.missing_report_days(spark, data_dir)) == [
        (1, date(2024, 2, 28), date(2024, 2, 29), 2),
        (1, date(2024, 3, 3), date(2024, 3, 3), 1),
    ]
    assert [
        row[2:] for row in collect_sorted_tuples(series.mileage_trend(spark, data_dir))
    ] == [
        (10, 10, 100, None, None),
        (30, 30, 25, None, 200),
        (None, 30, None, None, 0),
        (90, 120, 75, None, 200),
    ]


def test_latest_attempt_per_file_name_and_state_per_object(spark, given):
    attempts = [
        (1, "a", "success", 5),
        (2, "a", "failed", 5),
        (3, "b", "failed", 1),
        (4, "b", "success", -1),
    ]
    ledger = [
        {
            "attempt_id": attempt_id,
            "carrier_id": 1,
            "file_name": name,
            "object_key": f"input/{name}",
            "status": status,
        }
        | {
            "started_at": at(minute),
            "created_at": at(minute),
            "updated_at": at(9 - attempt_id),
        }
        for attempt_id, name, status, minute in attempts
    ]
    events = [
        {
            "event_id": event_id,
            "carrier_id": 1,
            "event_time": at(minute),
            "subject": f"input/{name}",
        }
        for event_id, name, minute in [
            (1, "c", 0),
            (1, "c", 0),
            (2, "d", -1),
            (3, "e", 0),
        ]
    ]
    uploads = [upload(file_id, name, b"") for file_id, name in enumerate("abcd")]
    data_dir = given(file_ledger=ledger, arrival_events=events, workbooks=uploads)
    assert collect_sorted_tuples(
        tracking.latest_file_status(spark, data_dir), "file_name", "attempt_id"
    ) == [("a", 2), ("b", 3)]
    states_df = tracking.arrival_reconciliation(spark, data_dir)
    assert collect_sorted_tuples(
        states_df,
        "right(object_key, 1)",
        "version_count",
        "event_count",
        "attempt_count",
        "state",
    ) == [
        ("a", 1, 0, 2, "done"),
        ("b", 1, 0, 2, "unfinished"),
        ("c", 1, 1, 0, "waiting"),
        ("d", 1, 1, 0, "unannounced"),
        ("e", 0, 1, 0, "no_object"),
    ]


def test_run_statistics_deduplicates_results_and_counts_only_processed_file_steps(
    spark, given
):
    row_counts = {"loaded": 5, "export_failed": None, "not_found": 9, "sheet_failed": 9}
    base_result = {
        "run_id": 1,
        "recognized": True,
        "steps": [
            {"outcome": outcome, "row_count": n} for outcome, n in row_counts.items()
        ],
    }
    variants = [
        {},
        {"exception_text": "broken"},
        {"recognized": False},
        {"run_id": 2, "steps": None},
    ]
    results = [
        base_result | {"result_id": result_id} | overrides
        for result_id, overrides in enumerate(variants)
    ]
    assert collect_sorted_tuples(
        tracking.run_statistics(spark, given(run_results=results * 2))
    ) == [
        (1, 3, 2, 1, 1, 2, 5, 3, False),
        (2, 1, 1, 0, 1, 0, 0, 0, True),
    ]
