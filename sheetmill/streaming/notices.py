"""Streaming ingestion of objects referenced by arrival notices.

A notice refers to the object version that was current at its event time. :func:`watch_arrivals` resolves each notice
immediately against the objects available at processing time. :func:`watch_waiting_notices` also consumes the upload
stream, so a notice can remain pending until its object becomes visible.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetmill.functions import archive_path
from sheetmill.operators.attempts import (
    OBJECT_KEYS,
    notices_to_attempts,
    build_attempts_from_notices,
    with_version_as_of,
)
from sheetmill.operators.hot_keys import salted_join
from sheetmill.plans.batch import load_on_record
from sheetmill.plans.warehouse import Warehouse
from sheetmill.runtime import ScratchSpace, run_concurrently, build_pushdown_filter
from sheetmill.sinks.keyed_table import KeyedTable
from sheetmill.sources.objects import decode_events, fetch_objects

_NOT_FOUND_MESSAGE = "The announced object does not exist"
_RESULT_SCHEMA = "status string, reason string, table_count int, archive_path string"
_OUTCOME_SCHEMA = f"event_id bigint, carrier_id bigint, object_key string, file_id bigint, {_RESULT_SCHEMA}"
_NOTICE_COLUMNS = [
    "event_id",
    *OBJECT_KEYS,
    "event_time",
    "file_name",
    "job_run_id",
    "job_name",
]
_NOTICE_SCHEMA = f"""event_id bigint, carrier_id bigint, object_key string, event_time timestamp_ntz, file_name string,
    job_run_id string, job_name string, file_id bigint, wait_seconds double, {_RESULT_SCHEMA}"""
_UPLOAD_COLUMNS = ["file_id", *OBJECT_KEYS, "modified_at", "size_bytes"]
_UPLOAD_SCHEMA = "file_id bigint, carrier_id bigint, object_key string, modified_at timestamp_ntz, size_bytes bigint"


def event_outcomes(warehouse: Warehouse) -> KeyedTable:
    """Return the table of per-event outcomes written by :func:`watch_arrivals`."""
    return warehouse.record("event_outcomes", _OUTCOME_SCHEMA)


def notice_states(warehouse: Warehouse) -> KeyedTable:
    """Return the state table of :func:`watch_waiting_notices`, with each notice's file, wait time and outcome.

    Notices that are still waiting for a file have ``status`` set to ``pending``.
    """
    return warehouse.record("notices", _NOTICE_SCHEMA)


def rejected_events(warehouse: Warehouse) -> KeyedTable:
    """Return the dead-letter table of raw events that have no object key."""
    return warehouse.record("rejected_events")


def watch_arrivals(
    events: DataFrame,
    get_objects: Callable[[], DataFrame],
    warehouse: Warehouse,
    clock: Callable[[], datetime] = datetime.now,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Process a stream of arrival notices. ``get_objects`` returns the current objects table for each micro-batch.

    An event whose object does not exist fails as ``not_found`` and is retried on redelivery. Any other redelivered
    event is skipped because its attempt is already closed.
    """
    return (
        events.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/streams/arrivals")
        .trigger(
            processingTime=trigger_interval,
            availableNow=None if trigger_interval else True,
        )
        .foreachBatch(
            lambda batch, _: process_event_batch(
                batch, get_objects(), warehouse, clock()
            )
        )
        .start()
    )


def process_event_batch(
    events: DataFrame, objects: DataFrame, warehouse: Warehouse, run_time: datetime
) -> None:
    """Process one :func:`watch_arrivals` micro-batch. Attempts are closed last so that interrupted work is retried."""
    with ScratchSpace(warehouse.spark) as scratch:
        notices = scratch.save(decode_events(events).distinct())
        null_key_notices = notices.filter(F.col("object_key").isNull())
        referenced_objects = objects.filter(
            build_pushdown_filter(notices, OBJECT_KEYS)
        ).join(notices, OBJECT_KEYS, "semi")
        candidate_attempts = scratch.save(
            build_attempts_from_notices(notices, referenced_objects)
        )
        attempts, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.ledger.open(
                candidate_attempts, once_per="event_id", again=F.col("file_id").isNull()
            ),
            lambda: _write_rejected_events(events, null_key_notices, warehouse),
        )
        file_outcomes = load_on_record(
            fetch_objects(objects, attempts), warehouse, run_time, scratch
        )
        attempted_notices = attempts.select(
            "event_id",
            *OBJECT_KEYS,
            F.col("started_at").alias("event_time"),
            "file_name",
            "file_id",
        )
        outcomes = _with_outcomes(
            attempted_notices.unionByName(null_key_notices, allowMissingColumns=True),
            file_outcomes,
            run_time,
            may_wait=False,
        )
        table = event_outcomes(warehouse)
        table.add(outcomes.select(*table.types()))
        warehouse.ledger.close(attempts, outcomes, "event_id")


def watch_waiting_notices(
    events: DataFrame,
    uploads: DataFrame,
    get_objects: Callable[[], DataFrame],
    warehouse: Warehouse,
    clock: Callable[[], datetime] = datetime.now,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load objects by matching a stream of notices to a stream of ``uploads``. Either stream may lag the other.

    A notice that predates all versions of its object matches the first version, however late it arrives. Until then
    the notice is pending and its attempt stays open. If a late-arriving upload is the correct version for a notice,
    the notice is rematched to it, so :func:`notice_states` converges to the same result regardless of arrival order.

    File content is not read from ``uploads``. Each file is fetched from the current objects table returned by
    ``get_objects`` and loaded once, no matter how many notices reference it.
    """
    notices = events.select(F.struct("*").alias("event"))
    versions = uploads.select(F.struct(*_UPLOAD_COLUMNS).alias("upload"))
    state_store = _NoticeStateStore(warehouse)
    return (
        notices.unionByName(versions, allowMissingColumns=True)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/streams/waiting_notices")
        .trigger(
            processingTime=trigger_interval,
            availableNow=None if trigger_interval else True,
        )
        .foreachBatch(lambda batch, _: state_store.handle(batch, get_objects, clock()))
        .start()
    )


class _NoticeStateStore:
    """Stores all notices and object versions seen by :func:`watch_waiting_notices` in keyed tables.

    A stream-stream join would produce the cross product of an object's notices and versions, and keyed stream state
    would hold them all in one row. Instead, each micro-batch looks up only the affected objects and runs an as-of join.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._notices = notice_states(warehouse)
        self._uploads = warehouse.record("uploads", _UPLOAD_SCHEMA)

    def handle(
        self, batch: DataFrame, get_objects: Callable[[], DataFrame], run_time: datetime
    ) -> None:
        """Process one micro-batch. Notice states are written last so that interrupted work is retried."""
        warehouse = self._warehouse
        has_key = F.col("object_key").isNotNull()
        has_file = F.col("file_id").isNotNull()
        with ScratchSpace(warehouse.spark) as scratch:
            staged_batch = scratch.save(batch)
            events, uploads = (
                staged_batch.filter(F.isnotnull(struct_col)).select(f"{struct_col}.*")
                for struct_col in ("event", "upload")
            )
            notices, _ = run_concurrently(
                warehouse.spark,
                lambda: scratch.save(
                    decode_events(events).select(*_NOTICE_COLUMNS).distinct()
                ),
                lambda: self._uploads.add(uploads.distinct()),
            )
            changed_notices = scratch.save(self._new_matches(notices, uploads, scratch))
            attempts, file_outcomes, _ = run_concurrently(
                warehouse.spark,
                lambda: warehouse.ledger.open(
                    notices_to_attempts(changed_notices.filter(has_key)),
                    "event_id",
                    again=F.lit(True),
                ),
                lambda: self._load_once(
                    changed_notices.filter(has_file), get_objects, run_time, scratch
                ),
                lambda: _write_rejected_events(
                    events, notices.filter(~has_key), warehouse
                ),
            )
            outcomes = scratch.save(
                _with_outcomes(changed_notices, file_outcomes, run_time, may_wait=True)
            )
            warehouse.ledger.close(attempts, outcomes.filter(has_file), "event_id")
            self._notices.add(outcomes.select(*self._notices.types()))

    def _new_matches(
        self, notices: DataFrame, uploads: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Return new notices and existing notices rematched by an upload, each with its matched file."""
        new_notices = notices.join(
            self._notices.lookup(notices, ["event_id"]), "event_id", "anti"
        )
        existing_notices = self._notices.lookup(uploads, OBJECT_KEYS).select(
            *_NOTICE_COLUMNS, F.struct("file_id").alias("_before")
        )
        candidates = scratch.save(
            existing_notices.unionByName(new_notices, allowMissingColumns=True)
        )
        matched = with_version_as_of(
            candidates,
            self._uploads.lookup(candidates, OBJECT_KEYS),
            "event_time",
            "event_id",
            or_first=True,
        )
        wait_seconds = (
            (F.col("uploaded_at") - F.least("event_time", "uploaded_at"))
            .cast("decimal(24, 6)")
            .cast("double")
        )
        has_changed = ~F.col("_before").eqNullSafe(F.struct("file_id"))
        return matched.filter(has_changed).select(
            *_NOTICE_COLUMNS,
            "file_id",
            "size_bytes",
            wait_seconds.alias("wait_seconds"),
        )

    def _load_once(
        self,
        matched: DataFrame,
        get_objects: Callable[[], DataFrame],
        run_time: datetime,
        scratch: ScratchSpace,
    ) -> DataFrame:
        """Load matched files that have no recorded outcome, then return the outcomes of all matched files."""
        file_ids = scratch.save(matched.select("file_id").distinct())
        outcomes = self._warehouse.file_outcomes
        unloaded_ids = scratch.save(
            file_ids.join(outcomes.lookup(file_ids, ["file_id"]), "file_id", "anti")
        )
        if not unloaded_ids.isEmpty():
            load_on_record(
                fetch_objects(get_objects(), unloaded_ids),
                self._warehouse,
                run_time,
                scratch,
            )
        return outcomes.lookup(file_ids, ["file_id"])


def _write_rejected_events(
    events: DataFrame, null_key_notices: DataFrame, warehouse: Warehouse
) -> None:
    rejected_events(warehouse).add(
        events.join(null_key_notices, "event_id", "semi").distinct()
    )


def _with_outcomes(
    notices: DataFrame, file_outcomes: DataFrame, run_time: datetime, may_wait: bool
) -> DataFrame:
    """Join notices to file outcomes on ``file_id``. Notices whose file could not be fetched fail as ``not_found``."""
    has_key = F.col("object_key").isNotNull()
    was_fetched = F.col("status").isNotNull()
    is_pending = has_key & F.col("file_id").isNull() & F.lit(may_wait)
    fallback_reason = F.when(~has_key, "no_key").when(~is_pending, "not_found")
    outcomes = file_outcomes.select(
        "file_id", "status", "reason", "table_count", "error_message"
    )
    return salted_join(notices, outcomes, ["file_id"], "event_id").withColumns(
        {
            "status": F.coalesce(
                "status", F.when(is_pending, "pending").otherwise("failed")
            ),
            "reason": F.when(was_fetched, F.col("reason")).otherwise(fallback_reason),
            "table_count": F.coalesce("table_count", F.lit(0)),
            "archive_path": archive_path(
                F.col("file_name"), F.col("status"), F.col("event_time")
            ),
            "error_message": F.when(was_fetched, F.col("error_message")).otherwise(
                _NOT_FOUND_MESSAGE
            ),
            "ended_at": F.greatest(
                "event_time", F.lit(run_time.isoformat()).cast("timestamp_ntz")
            ),
        }
    )
