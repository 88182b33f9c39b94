"""Tables maintained by streaming upserts: a target for staged rows, arrival counts and file statuses."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetmill.operators.attempts import with_file_status
from sheetmill.plans.staged import StagedTarget
from sheetmill.runtime import create_local_df
from sheetmill.sinks.keyed_table import KeyedTable
from sheetmill.sources.objects import decode_events

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StagedStream(StagedTarget):
    """A :class:`StagedTarget` that consumes a stream. A file's rows may span multiple micro-batches."""

    def watch(
        self, staged_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that applies each micro-batch of staged rows to the target."""
        return (
            staged_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(
                processingTime=trigger_interval,
                availableNow=None if trigger_interval else True,
            )
            .foreachBatch(lambda batch_df, _: self.apply(batch_df))
            .start()
        )


class StreamingTable(NamedTuple):
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: KeyedTable


def start_arrival_counts_stream(
    events_df: DataFrame, root: str, trigger_interval: str | None = None
) -> StreamingTable:
    """Count all events and those without an object key per carrier and day, deduplicating on ``event_id``."""
    counts_df = (
        decode_events(events_df)
        .select(
            "event_id",
            "carrier_id",
            "event_time",
            F.col("object_key").isNull().alias("keyless"),
        )
        .withColumn("event_day", F.col("event_time").cast("date"))
        .dropDuplicates(["event_id"])
        .groupBy("carrier_id", "event_day")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if("keyless").alias("keyless_count"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )
    return _start_upsert_stream(
        counts_df, ["carrier_id", "event_day"], "event_count", root, trigger_interval
    )


def start_file_status_stream(
    results_df: DataFrame, root: str, trigger_interval: str | None = None
) -> StreamingTable:
    """Track the result count, failure count and latest result per carrier and file name."""
    latest_result = F.max(F.struct("finished_at", "result_id", "status"))
    statuses_df = (
        with_file_status(results_df)
        .select("carrier_id", "file_name", "result_id", "finished_at", "status")
        .dropDuplicates(["result_id"])
        .groupBy("carrier_id", "file_name")
        .agg(
            F.count("*").alias("result_count"),
            F.count_if(F.col("status") == "failed").alias("failure_count"),
            latest_result["result_id"].alias("last_result_id"),
            latest_result["status"].alias("last_status"),
            latest_result["finished_at"].alias("last_finished_at"),
        )
    )
    return _start_upsert_stream(
        statuses_df, ["carrier_id", "file_name"], "result_count", root, trigger_interval
    )


def _start_upsert_stream(
    agg_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    root: str,
    trigger_interval: str | None,
) -> StreamingTable:
    """Upsert each micro-batch's updated aggregates, using the monotonically increasing ``count_col`` as the version.

    Without a watermark, state is never evicted and would outgrow the default on-heap state store. RocksDB is used
    instead, unless the session already configures a state store provider.
    """
    spark = agg_df.sparkSession
    table = KeyedTable(
        spark,
        f"{root}/board",
        keys,
        create_local_df(spark, [], agg_df.schema.toNullable().toDDL()),
    )
    writer = (
        agg_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/progress")
        .trigger(
            processingTime=trigger_interval,
            availableNow=None if trigger_interval else True,
        )
        .foreachBatch(
            lambda batch_df, _: table.upsert(
                batch_df.withColumn("_seen", F.col(count_col)), order=["_seen"]
            )
        )
    )
    if spark.conf.get(_STATE_STORE_PROVIDER_CONF, None):
        return StreamingTable(writer.start(), table)
    spark.conf.set(_STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER)
    try:
        return StreamingTable(writer.start(), table)
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_CONF)
