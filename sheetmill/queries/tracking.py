"""Jobs that track file processing: the ledger, file outcomes, run counters and the archive manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.operators import measures
from sheetmill.operators.attempts import (
    CREATION_ORDER,
    FILE_NAME_KEYS,
    OBJECT_KEYS,
    build_attempts_from_notices,
    summarize_runs,
    with_file_status,
    with_archive_paths,
)
from sheetmill.operators.ordering import RowOrder
from sheetmill.runtime import (
    checkpoint_df,
    run_concurrently,
    escape_glob,
    new_temp_path,
)
from sheetmill.sinks.ledger import Ledger
from sheetmill.sources.objects import decode_events
from sheetmill.sources.tables import SCHEMAS

_RESULT_COLUMNS = ["result_id", "carrier_id", "file_name", "status"]


def ledger_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an open attempt to the ledger for each arrival event and return the added rows."""
    events_df = spark.read.schema(SCHEMAS["arrival_events"]).parquet(
        f"{data_dir}/arrival_events.parquet"
    )
    objects_df = spark.read.schema(SCHEMAS["workbooks"]).parquet(
        f"{data_dir}/workbooks.parquet"
    )
    existing_attempts_df = spark.read.schema(SCHEMAS["file_ledger"]).parquet(
        f"{data_dir}/file_ledger.parquet"
    )
    decoded_events_df = checkpoint_df(decode_events(events_df).distinct())
    ledger = Ledger(
        spark, f"{new_temp_path(spark, 'ledger_open')}/ledger", existing_attempts_df
    )
    return ledger.open(
        checkpoint_df(build_attempts_from_notices(decoded_events_df, objects_df)),
        once_per="event_id",
    ).select(
        "event_id",
        "attempt_id",
        *FILE_NAME_KEYS,
        "object_key",
        "status",
        "job_run",
        "job_name",
        "file_size_bytes",
        "started_at",
    )


def ledger_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger updated with worker results, and separately write the results that match no open attempt.

    Results are applied in completion order, each closing the latest open attempt for its file name. The n-th result
    for a name therefore matches its n-th latest open attempt, so the whole sequence reduces to one equi-join.
    """
    ledger_df = spark.read.schema(SCHEMAS["file_ledger"]).parquet(
        f"{data_dir}/file_ledger.parquet"
    )
    results_df = spark.read.schema(SCHEMAS["run_results"]).parquet(
        f"{data_dir}/run_results.parquet"
    )
    outcome_columns = [
        "result_id",
        "finished_at",
        "status",
        "error_message",
        "archive_path",
    ]
    outcomes_df = (
        with_archive_paths(with_file_status(results_df))
        .select(*FILE_NAME_KEYS, *outcome_columns)
        .distinct()
    )
    completion_order = RowOrder(FILE_NAME_KEYS, ["finished_at", "result_id"]).fit(
        results_df
    )
    ranked_results_df = completion_order.measure(
        outcomes_df, {"turn": measures.position()}
    )
    open_attempts_df = ledger_df.filter(F.col("status") == "processing").select(
        *FILE_NAME_KEYS, *CREATION_ORDER
    )
    ranked_attempts_df = RowOrder(FILE_NAME_KEYS, CREATION_ORDER).measure(
        open_attempts_df, {"turn": measures.position_from_end()}
    )
    joined_df = checkpoint_df(
        ranked_results_df.join(
            ranked_attempts_df, [*FILE_NAME_KEYS, "turn"], "left"
        ).drop("turn", "created_at")
    )

    matched_df = joined_df.filter(F.col("attempt_id").isNotNull()).select(
        "attempt_id", F.struct(*outcome_columns).alias("result")
    )
    column_mapping = {
        name: name for name in ("status", "error_message", "archive_path")
    }
    column_mapping |= {"ended_at": "finished_at", "updated_at": "finished_at"}
    result = F.col("result")
    update_exprs = {
        name: F.when(result.isNull(), F.col(name)).otherwise(result[field])
        for name, field in column_mapping.items()
    }
    updated_df = ledger_df.join(matched_df, "attempt_id", "left").withColumns(
        {**update_exprs, "closed_by": result["result_id"]}
    )
    output_dir = new_temp_path(spark, "ledger_close")
    run_concurrently(
        spark,
        lambda: updated_df.drop("result").write.parquet(f"{output_dir}/ledger"),
        lambda: joined_df.filter(F.isnull("attempt_id"))
        .drop("attempt_id")
        .write.parquet(f"{output_dir}/unmatched_results"),
    )
    written_df = spark.read.parquet(escape_glob(f"{output_dir}/ledger"))
    return written_df.select("attempt_id", *FILE_NAME_KEYS, *update_exprs, "closed_by")


def latest_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest attempt for each file name in the ledger."""
    ledger_df = spark.read.schema(SCHEMAS["file_ledger"]).parquet(
        f"{data_dir}/file_ledger.parquet"
    )
    output_columns = [
        "attempt_id",
        "object_key",
        "status",
        "error_message",
        "job_run",
        "archive_path",
    ]
    latest_attempt = F.max_by(
        F.struct(*output_columns, "started_at", "ended_at", "created_at"),
        F.struct(*CREATION_ORDER),
    )
    return (
        ledger_df.groupBy(*FILE_NAME_KEYS)
        .agg(latest_attempt.alias("newest"))
        .select(*FILE_NAME_KEYS, "newest.*")
    )


def ledger_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outcomes, retries, processing times and the most frequent error per carrier and day.

    A retry is an attempt that directly follows an unsuccessful one for the same file name. An attempt is abandoned if
    it is still open when a later one exists. Duration is null if an attempt has not ended or ended before it started.
    """
    ledger_df = spark.read.schema(SCHEMAS["file_ledger"]).parquet(
        f"{data_dir}/file_ledger.parquet"
    )
    status, started_at, ended_at, error = map(
        F.col, ["status", "started_at", "ended_at", "error"]
    )
    attempts_df = ledger_df.select(
        *FILE_NAME_KEYS,
        *CREATION_ORDER,
        status,
        started_at.cast("date").alias("start_day"),
        F.when(status == "failed", F.col("error_message")).alias("error"),
        F.when(
            ended_at >= started_at,
            (ended_at - started_at).cast("decimal(20, 6)").cast("double"),
        ).alias("seconds"),
    )
    window_measures = {
        "before": measures.previous_value(status),
        "later": measures.position_from_end(),
    }
    count_exprs = {
        "attempt_count": F.count("*"),
        "success_count": F.count_if(status == "success"),
        "failed_count": F.count_if(status == "failed"),
        "open_count": F.count_if(status == "processing"),
        "retry_count": F.count_if(F.col("before") != "success"),
        "abandoned_count": F.count_if((status == "processing") & (F.col("later") > 0)),
    }
    return (
        RowOrder(FILE_NAME_KEYS, CREATION_ORDER)
        .measure(attempts_df, window_measures)
        .groupBy("carrier_id", "start_day", error)
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.count("seconds").alias("timed"),
            F.sum("seconds").alias("total_seconds"),
            F.max("seconds").alias("longest"),
        )
        .groupBy("carrier_id", "start_day")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.try_divide(F.sum("total_seconds"), F.sum("timed")).alias("mean_seconds"),
            F.max("longest").alias("max_seconds"),
            F.min(F.when(error.isNotNull(), F.struct(-F.col("failed_count"), error)))[
                "error"
            ].alias("top_error"),
        )
    )


def file_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each processed file, with a single error message for each failure."""
    results_df = spark.read.schema(SCHEMAS["run_results"]).parquet(
        f"{data_dir}/run_results.parquet"
    )
    return (
        with_file_status(results_df)
        .select(*_RESULT_COLUMNS, "table_count", "error_message")
        .distinct()
    )


def run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file, table, row and error counts and a success flag for each batch run."""
    results_df = spark.read.schema(SCHEMAS["run_results"]).parquet(
        f"{data_dir}/run_results.parquet"
    )
    return summarize_runs(results_df, ["run_id"], "result_id")


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest with the dated archive path of each processed file. No files are moved."""
    results_df = spark.read.schema(SCHEMAS["run_results"]).parquet(
        f"{data_dir}/run_results.parquet"
    )
    manifest_df = (
        with_archive_paths(with_file_status(results_df))
        .select(*_RESULT_COLUMNS, "archive_path", "batch_path")
        .distinct()
    )
    path = f"{new_temp_path(spark, 'archive_manifest')}/manifest"
    manifest_df.write.parquet(path)
    return spark.read.parquet(escape_glob(path))


def arrival_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile uploaded objects, arrival events and ledger attempts to identify unprocessed objects.

    The ``state`` of each object's latest version is ``no_object``, ``unannounced``, ``waiting``, ``unfinished`` or
    ``done``.
    """
    objects_df = spark.read.schema(SCHEMAS["workbooks"]).parquet(
        f"{data_dir}/workbooks.parquet"
    )
    events_df = spark.read.schema(SCHEMAS["arrival_events"]).parquet(
        f"{data_dir}/arrival_events.parquet"
    )
    ledger_df = spark.read.schema(SCHEMAS["file_ledger"]).parquet(
        f"{data_dir}/file_ledger.parquet"
    )
    decoded_events_df = (
        decode_events(events_df)
        .select(*OBJECT_KEYS, "event_id", "event_time")
        .distinct()
    )
    last_modified = F.max("modified_at")
    state = (
        F.when(last_modified.isNull(), "no_object")
        .when(
            F.max(F.when(F.col("status") == "success", F.col("started_at")))
            >= last_modified,
            "done",
        )
        .when(F.max("started_at") >= last_modified, "unfinished")
        .when(F.max("event_time") >= last_modified, "waiting")
        .otherwise("unannounced")
    )
    return (
        objects_df.select(*OBJECT_KEYS, "modified_at")
        .unionByName(decoded_events_df, allowMissingColumns=True)
        .unionByName(
            ledger_df.select(*OBJECT_KEYS, "started_at", "status"),
            allowMissingColumns=True,
        )
        .groupBy(*OBJECT_KEYS)
        .agg(
            F.count("modified_at").alias("version_count"),
            F.count(F.when(F.col("object_key").isNotNull(), F.col("event_time"))).alias(
                "event_count"
            ),
            F.count("started_at").alias("attempt_count"),
            last_modified.alias("last_modified"),
            state.alias("state"),
        )
        .filter(F.col("version_count") + F.col("event_count") > 0)
    )
