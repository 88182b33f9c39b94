"""Opening and closing load attempts in the file ledger."""

from datetime import datetime

from sheetmill.operators.attempts import with_version_as_of
from sheetmill.runtime import create_local_df
from sheetmill.sinks.ledger import Ledger
from tests.support import model
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.tables import read_table


def make_arrivals_df(spark, *event_ids):
    records = [
        {"event_id": event_id, "file_name": "-", "started_at": datetime(2024, 3, 1)}
        for event_id in event_ids
    ]
    return create_local_df(
        spark, records, "event_id bigint, file_name string, started_at timestamp_ntz"
    )


def test_replay_is_idempotent_and_returns_open_attempts(spark, tmp_path, messy_dir):
    history_df = read_table(spark, messy_dir, "file_ledger")
    ledger = Ledger(spark, str(tmp_path), history_df)
    opened_df = ledger.open(make_arrivals_df(spark, -(2**63), 1, 2**63 - 1), "event_id")
    completed_df = make_arrivals_df(spark, 1).selectExpr(
        "event_id",
        "'success' AS status",
        "string(NULL) AS error_message",
        "'a' AS archive_path",
        "started_at AS ended_at",
    )
    ledger.close(opened_df, completed_df, "event_id")

    restarted_ledger = Ledger(spark, str(tmp_path))
    pending_df = restarted_ledger.open(
        make_arrivals_df(spark, 1, 2**63 - 1, 7), "event_id"
    )
    assert collect_sorted_tuples(pending_df, "event_id") == [(7,), (2**63 - 1,)]
    final_df = restarted_ledger.read()
    assert collect_sorted_tuples(
        final_df.filter("event_id IS NULL"), *history_df.columns
    ) == collect_sorted_tuples(history_df)
    assert collect_sorted_tuples(
        final_df.filter("event_id = 1"), "file_name", "status", "archive_path"
    ) == [("-", "success", "a")]
    assert final_df.count() == history_df.count() + 4


def test_as_of_version_lookup_handles_skewed_object_key(spark, messy_dir, tiny_blocks):
    files = model.all_files(messy_dir)
    expected = [
        {"attempt_id": row["attempt_id"], "file_id": file and file.id}
        for row in model.records(messy_dir, "file_ledger")
        for file in [
            model.get_version_as_of(
                files, row["carrier_id"], row["object_key"], row["started_at"]
            )
        ]
    ]
    ledger_df, workbooks_df = (
        read_table(spark, messy_dir, name) for name in ("file_ledger", "workbooks")
    )
    assert_same_rows(
        with_version_as_of(ledger_df, workbooks_df, "started_at", "attempt_id").select(
            "attempt_id", "file_id"
        ),
        expected,
    )
