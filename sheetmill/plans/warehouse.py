"""Storage layout for the outputs of a catalog's jobs."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.operators.upsert import QUARANTINE_KEY
from sheetmill.plans.catalog import Catalog
from sheetmill.plans.results import ISSUE_COLUMNS
from sheetmill.runtime import run_concurrently, create_local_df
from sheetmill.sinks.database import Database
from sheetmill.sinks.keyed_table import KeyedTable
from sheetmill.sinks.ledger import Ledger

SCHEMA_CHANGES_SCHEMA = "target string, column_name string, old_type string, new_type string, changed_at timestamp_ntz"

_FILE_OUTCOMES_SCHEMA = """file_id bigint, carrier_id bigint, object_key string, modified_at timestamp_ntz, report string,
    status string, reason string, table_count int, error_message string, archive_path string,
    finished_at timestamp_ntz"""
# Audit tables stored alongside the targets and ledger: name -> (key columns, lookup columns used by streaming jobs).
_AUDIT_TABLES = {
    "issues": (ISSUE_COLUMNS, ()),
    "quarantine": (QUARANTINE_KEY, ()),
    "schema_changes": (["target", "column_name", "new_type"], ()),
    "file_outcomes": (["file_id"], ["file_id"]),
    "event_outcomes": (["event_id"], ()),
    "rejected_events": (["event_id"], ()),
    "notices": (["event_id"], ["event_id", "object_key"]),
    "uploads": (["file_id"], ["object_key"]),
}


class Warehouse:
    """A catalog's outputs under ``root``, which must be accessible from all executors.

    ===================  ==========================================================================
    ``targets/<name>``   Keyed target tables, optionally seeded from ``initial``.
    ``exports/<name>``   CSV exports.
    ``issues``           Unreadable files, missing sheets, missing and rejected tables, lost values.
    ``quarantine``       Rows that could not be loaded because their key is incomplete.
    ``schema_changes``   Schema evolution log of the targets: added columns and widened types.
    ``file_outcomes``    The outcome of each file loaded by a streaming job.
    ``ledger``           Processing attempts, seeded from ``earlier_attempts``.
    ``runs/<run>``       The outcomes, archive manifest, counters and merged tables of a batch run.
    ``streams/<name>``   The progress of streaming jobs.
    ===================  ==========================================================================

    If ``database`` is set, each load also upserts the affected rows into the database table named after the target.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog: Catalog,
        initial: Mapping[str, DataFrame] | None = None,
        earlier_attempts: DataFrame | None = None,
        database: Database | None = None,
    ):
        self.spark = spark
        self.root = root
        self.catalog = catalog
        self.database = database
        self.exports = f"{root}/exports"
        self.issues = self.record("issues")
        self.quarantine = self.record("quarantine")
        self.targets = {
            name: KeyedTable(
                spark,
                f"{root}/targets/{name}",
                ["carrier_id", *target.key],
                (initial or {}).get(name),
            )
            for name, target in catalog.targets.items()
        }
        self._earlier_attempts = earlier_attempts

    @cached_property
    def ledger(self) -> Ledger:
        return Ledger(self.spark, f"{self.root}/ledger", self._earlier_attempts)

    @cached_property
    def schema_changes(self) -> KeyedTable:
        """The schema evolution log. ``old_type`` is null for added columns; columns with no values yet are ``void``."""
        return self.record("schema_changes", SCHEMA_CHANGES_SCHEMA)

    @cached_property
    def file_outcomes(self) -> KeyedTable:
        return self.record("file_outcomes", _FILE_OUTCOMES_SCHEMA)

    def record(self, name: str, schema: str | None = None) -> KeyedTable:
        """Return an audit table by name. Pass a ``schema`` to make it readable before its first write."""
        keys, lookup_columns = _AUDIT_TABLES[name]
        empty_df = create_local_df(self.spark, [], schema) if schema else None
        return KeyedTable(
            self.spark, f"{self.root}/{name}", keys, empty_df, lookup_columns
        )

    def compact(self) -> list[str]:
        """Write a snapshot of each table that has changed, and return the paths of all current snapshots.

        Run this periodically, e.g. nightly: every read of a table merges all loads since its last snapshot.
        """
        tables = [
            *self.targets.values(),
            *map(self.record, _AUDIT_TABLES),
            self.ledger.table,
        ]
        return run_concurrently(
            self.spark, *(table.snapshot for table in tables if table.is_written())
        )

    def changes_folder(self, target: str) -> str:
        """Return the path of the per-load change exports for a target with ``csv_changes``.

        Rows are exported in their post-load state. Upserting the exports by key in load order therefore keeps a
        replica in sync with the target, even when files arrive late or are loaded twice.
        """
        return f"{self.exports}/{target}.changes"

    def progress_folder(self, job: str, source: str) -> str:
        """Return the path where a streaming job stores its progress for the given source."""
        return f"{self.root}/streams/{job}-{uuid.uuid5(uuid.NAMESPACE_URL, source.rstrip('/')).hex[:12]}"

    def new_run_folder(self, run_time: datetime) -> str:
        """Return a unique path for a run's reports."""
        return f"{self.root}/runs/{run_time:%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"

    def target_sizes(self) -> DataFrame:
        """Count the rows of each keyed target by carrier, returning ``target, carrier_id, row_count``."""
        df = create_local_df(self.spark, [], "target string, carrier_id bigint")
        for name, table in self.targets.items():
            if self.catalog.targets[name].key and table.is_readable():
                df = df.union(table.read().select(F.lit(name), "carrier_id"))
        return df.groupBy("target", "carrier_id").agg(F.count("*").alias("row_count"))
