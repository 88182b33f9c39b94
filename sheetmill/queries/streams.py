"""Streaming jobs that run until all available input in the data directory has been processed.

The file stream source rejects a path to a single file. The braces in the paths below turn them into glob patterns,
which match either a file or a directory.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.plans.staged import DAILY_MILEAGE, LINE_SPEEDS
from sheetmill.queries import RUN_TIME
from sheetmill.queries.reports import create_warehouse
from sheetmill.queries.staging import MILEAGE_OVERVIEW_COLUMNS
from sheetmill.runtime import new_temp_path
from sheetmill.sources.objects import list_batch_inputs
from sheetmill.sources.tables import DOUBLE_COLUMNS, SCHEMAS, STREAM_OPTIONS
from sheetmill.streaming.boards import (
    StagedStream,
    start_arrival_counts_stream,
    start_file_status_stream,
)
from sheetmill.streaming.notices import (
    event_outcomes,
    notice_states,
    watch_arrivals,
    watch_waiting_notices,
)
from sheetmill.streaming.workbooks import watch_workbooks


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load a stream of workbooks into all target tables and return their sizes per carrier."""
    reader = spark.readStream.schema(SCHEMAS["workbooks"]).options(**STREAM_OPTIONS)
    objects_df = reader.parquet(data_dir + "/{workbooks.parquet}")
    warehouse = create_warehouse(spark, data_dir, "incremental_ingest")
    watch_workbooks(
        list_batch_inputs(objects_df), warehouse, lambda: RUN_TIME
    ).awaitTermination()
    return warehouse.target_sizes()


def ingest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and load the workbook for each arrival event and return each event's outcome."""

    def read_current_objects() -> DataFrame:
        return spark.read.schema(SCHEMAS["workbooks"]).parquet(
            f"{data_dir}/workbooks.parquet"
        )

    reader = spark.readStream.schema(SCHEMAS["arrival_events"]).options(
        **STREAM_OPTIONS
    )
    events_df = reader.parquet(data_dir + "/{arrival_events.parquet}")
    warehouse = create_warehouse(spark, data_dir, "ingest_arrivals")
    watch_arrivals(
        events_df, read_current_objects, warehouse, lambda: RUN_TIME
    ).awaitTermination()
    return event_outcomes(warehouse).read()


def ingest_waiting_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each arrival event's workbook, whichever of the two arrives first, and return each event's state.

    An event that precedes its workbook reports its wait time. An event whose workbook has not arrived is pending.
    """

    def read_current_objects() -> DataFrame:
        return spark.read.schema(SCHEMAS["workbooks"]).parquet(
            f"{data_dir}/workbooks.parquet"
        )

    events_df, uploads_df = (
        spark.readStream.schema(SCHEMAS[name])
        .options(**STREAM_OPTIONS)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
        for name in ("arrival_events", "workbooks")
    )
    warehouse = create_warehouse(spark, data_dir, "ingest_waiting_notices")
    watch_waiting_notices(
        events_df, uploads_df, read_current_objects, warehouse, lambda: RUN_TIME
    ).awaitTermination()
    outcome_columns = ["file_id", "wait_seconds", "status", "reason", "table_count"]
    return (
        notice_states(warehouse)
        .read()
        .select("event_id", "carrier_id", "object_key", *outcome_columns)
    )


def stream_line_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of staged rows into the line-speed table and return it with each row's source file ID."""
    target_df = spark.read.schema(SCHEMAS["speed_store"]).parquet(
        f"{data_dir}/speed_store.parquet"
    )
    target_df = target_df.replace(math.nan, None, DOUBLE_COLUMNS["speed_store"])
    reader = spark.readStream.schema(SCHEMAS["speed_rows"]).options(**STREAM_OPTIONS)
    staged_df = reader.parquet(data_dir + "/{speed_rows.parquet}")
    load_plan = replace(
        LINE_SPEEDS, formulas={**LINE_SPEEDS.formulas, "source_file_id": "file_id"}
    )
    initial_df = target_df.withColumn("source_file_id", F.lit(None).cast("long"))
    job = StagedStream(
        load_plan, new_temp_path(spark, "stream_line_speeds"), initial_df
    )
    job.watch(staged_df).awaitTermination()
    return job.target.read()


def stream_mileage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of staged rows into the daily mileage history, keeping each column's latest non-null value."""
    target_df = spark.read.schema(SCHEMAS["mileage_store"]).parquet(
        f"{data_dir}/mileage_store.parquet"
    )
    target_df = target_df.replace(math.nan, None, DOUBLE_COLUMNS["mileage_store"])
    reader = spark.readStream.schema(SCHEMAS["mileage_rows"]).options(**STREAM_OPTIONS)
    staged_df = reader.parquet(data_dir + "/{mileage_rows.parquet}").replace(
        math.nan, None, DOUBLE_COLUMNS["mileage_rows"]
    )
    job = StagedStream(
        DAILY_MILEAGE, new_temp_path(spark, "stream_mileage_history"), target_df
    )
    job.watch(staged_df).awaitTermination()
    return job.target.read().select(*MILEAGE_OVERVIEW_COLUMNS)


def stream_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of all arrival events and of those without an object key, per carrier and day."""
    reader = spark.readStream.schema(SCHEMAS["arrival_events"]).options(
        **STREAM_OPTIONS
    )
    events_df = reader.parquet(data_dir + "/{arrival_events.parquet}")
    job = start_arrival_counts_stream(
        events_df, new_temp_path(spark, "stream_arrival_counts")
    )
    job.query.awaitTermination()
    return job.table.read()


def stream_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a status summary per file name from the stream of worker results."""
    reader = spark.readStream.schema(SCHEMAS["run_results"]).options(**STREAM_OPTIONS)
    results_df = reader.parquet(data_dir + "/{run_results.parquet}")
    job = start_file_status_stream(
        results_df, new_temp_path(spark, "stream_file_status")
    )
    job.query.awaitTermination()
    return job.table.read()
