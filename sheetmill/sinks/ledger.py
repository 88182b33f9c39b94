"""The persistent ledger of file processing attempts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetmill.runtime import checkpoint_df, create_local_df
from sheetmill.sinks.keyed_table import KeyedTable
from sheetmill.sources.tables import SCHEMAS

LEDGER_SCHEMA = f"{SCHEMAS['file_ledger']}, event_id bigint, file_id bigint"

_NUM_ID_BUCKETS = 4096
_FILE_COLUMNS = ["file_id", "file_size_bytes"]


class Ledger:
    """Processing attempts keyed by ``attempt_id``, each with its source ``event_id`` and ``file_id``, if known."""

    def __init__(
        self, spark: SparkSession, path: str, initial_df: DataFrame | None = None
    ):
        self._blank = create_local_df(spark, [], LEDGER_SCHEMA)
        seed_df = (
            self._blank
            if initial_df is None
            else self._blank.unionByName(initial_df, allowMissingColumns=True)
        )
        self.table = KeyedTable(
            spark, path, ["attempt_id"], seed_df, looked_up_by=["event_id", "file_id"]
        )
        self._last_id = 0
        self._last_seen_load: int | None = None

    def read(self) -> DataFrame:
        """Return the current state of all attempts."""
        return self.table.read()

    def closed_files(self) -> DataFrame:
        """Return the non-null ``file_id`` values of closed attempts."""
        return (
            self.read()
            .filter((F.col("status") != "processing") & F.isnotnull("file_id"))
            .select("file_id")
        )

    def open(
        self, arrivals_df: DataFrame, once_per: str, again: Column | None = None
    ) -> DataFrame:
        """Open an attempt for each new arrival, and return all open attempts for the given arrivals.

        ``arrivals_df`` contains ledger columns, including ``started_at``. The ``once_per`` column is the idempotency
        key, so a replay appends nothing and returns exactly the attempts that an interrupted run left unfinished.

        If ``again`` is given, closed attempts matching that condition are also returned for reprocessing, and existing
        attempts take their file columns from the current arrival.
        """
        existing_df = checkpoint_df(self.table.lookup(arrivals_df, [once_per]))
        is_open = F.col("status") == "processing"
        new_df = arrivals_df.join(existing_df, once_per, "anti").withColumn(
            "status", F.lit("processing")
        )
        pending_df = existing_df.filter(is_open)
        if again is not None:
            pending_df = (
                existing_df.filter(is_open | again)
                .drop(*_FILE_COLUMNS)
                .join(arrivals_df.select(once_per, *_FILE_COLUMNS), once_per)
            )
        return pending_df.unionByName(self.append(new_df), allowMissingColumns=True)

    def close(self, attempts_df: DataFrame, outcomes_df: DataFrame, on: str) -> None:
        """Close attempts with their outcomes' ``status``, ``error_message``, ``archive_path`` and ``ended_at``."""
        outcome_cols = ["status", "error_message", "archive_path", "ended_at"]
        updates_df = outcomes_df.select(
            on, *outcome_cols, F.col("ended_at").alias("updated_at")
        )
        self._store(attempts_df.drop(*outcome_cols, "updated_at").join(updates_df, on))

    def append(self, attempts_df: DataFrame) -> DataFrame:
        """Store and return new attempts with unique IDs. The cached max ID is refreshed only if another job wrote."""
        if self._last_seen_load != (last_load := self.table.last_load()):
            self._last_id, self._last_seen_load = (
                self.table.greatest("attempt_id") or 0,
                last_load,
            )
        # Interleave IDs across hash buckets to keep them compact without a single-partition window.
        bucket = F.pmod(F.xxhash64("event_id", "file_id"), F.lit(_NUM_ID_BUCKETS))
        index_in_bucket = (
            F.row_number()
            .over(Window.partitionBy(bucket).orderBy("event_id", "file_id"))
            .cast("long")
            - 1
        )
        numbered_df = checkpoint_df(
            self._blank.unionByName(attempts_df, allowMissingColumns=True)
            .withColumn(
                "attempt_id",
                self._last_id + 1 + index_in_bucket * _NUM_ID_BUCKETS + bucket,
            )
            .withColumns(
                {
                    "created_at": F.col("started_at"),
                    "updated_at": F.coalesce("ended_at", "started_at"),
                }
            )
            .select(self._blank.columns)
        )
        (last_id,) = numbered_df.agg(
            F.coalesce(F.max("attempt_id"), F.lit(self._last_id))
        ).first()
        if last_id != self._last_id or not self.table.is_written():
            self._last_id = last_id
            self._store(numbered_df)
        return numbered_df

    def _store(self, attempts_df: DataFrame) -> None:
        self.table.upsert(
            attempts_df.withColumn("closed", F.col("status") != "processing"),
            order=["closed"],
        )
        if self._last_seen_load is not None:
            self._last_seen_load += 1
