"""Create file processing attempts and evaluate their results per file and per run.

The ledger has one row per attempt, created at the start and updated with the outcome. A *result* row describes one
processed file: ``file_name``, ``finished_at``, whether its name was ``recognized``, an ``exception_text`` if it could
not be processed at all, and its ``steps`` in execution order. A step's outcome is ``loaded``, ``export_failed`` or
``not_found`` for a table, or ``sheet_failed``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions import archive_path, batch_archive_path
from sheetmill.operators import measures
from sheetmill.operators.ordering import RowOrder
from sheetmill.runtime import checkpoint_df

OBJECT_KEYS = ["carrier_id", "object_key"]
FILE_NAME_KEYS = ["carrier_id", "file_name"]
CREATION_ORDER = ["created_at", "attempt_id"]


def with_version_as_of(
    lookups: DataFrame,
    objects: DataFrame,
    time_col: str,
    id_col: str,
    or_first: bool = False,
) -> DataFrame:
    """Add the ``file_id``, ``size_bytes`` and ``uploaded_at`` of the version that was current at each lookup's time.

    With ``or_first``, a lookup that predates all versions of its object falls back to the first to become current.

    This is an as-of join. Versions and lookups are unioned into one timeline per object and the latest version is
    forward-filled, which avoids a many-to-many join for objects that are uploaded and looked up very often.
    """
    upload = F.struct(
        "file_id", "size_bytes", F.col("modified_at").alias("uploaded_at")
    )
    versions = objects.select(
        *OBJECT_KEYS, upload.alias("_upload"), F.col("modified_at").alias("_time")
    )
    if or_first:
        first_upload = F.min_by(
            upload, F.struct("modified_at", F.bitwise_not("file_id"))
        ).alias("_upload")
        min_timestamp = (
            F.lit(datetime.min.isoformat()).cast("timestamp_ntz").alias("_time")
        )
        versions = versions.union(
            objects.groupBy(*OBJECT_KEYS).agg(first_upload, min_timestamp)
        )
    versions = versions.withColumns(
        {"_asks": F.lit(False), "_id": F.col("_upload.file_id")}
    )
    lookup_events = lookups.withColumns(
        {"_time": F.col(time_col), "_asks": F.lit(True), "_id": F.col(id_col)}
    )
    timeline = checkpoint_df(
        lookup_events.unionByName(versions, allowMissingColumns=True)
    )
    latest_upload = {"_upload": measures.latest_value(F.col("_upload"))}
    forward_filled = RowOrder(OBJECT_KEYS, ["_time", "_asks", "_id"]).measure(
        timeline, latest_upload
    )
    return forward_filled.filter(F.col("_asks")).select(*lookups.columns, "_upload.*")


def build_attempts_from_notices(notices: DataFrame, objects: DataFrame) -> DataFrame:
    """Build an attempt for each decoded notice with an ``object_key``, using the version as of its event time."""
    return notices_to_attempts(
        with_version_as_of(
            notices.filter(F.isnotnull("object_key")), objects, "event_time", "event_id"
        )
    )


def notices_to_attempts(notices: DataFrame) -> DataFrame:
    """Convert notices that already have their version's ``file_id`` and ``size_bytes`` into attempt rows."""
    return notices.select(
        "event_id",
        "file_id",
        *OBJECT_KEYS,
        "file_name",
        F.col("job_run_id").alias("job_run"),
        "job_name",
        F.coalesce("size_bytes", F.lit(0)).alias("file_size_bytes"),
        F.col("event_time").alias("started_at"),
    )


def build_attempts_from_objects(
    objects: DataFrame, started_at: datetime, job_name: str, job_run: str | None = None
) -> DataFrame:
    """Build an attempt for each object that a job processes directly, without a notice."""
    return objects.select(
        "file_id",
        *OBJECT_KEYS,
        F.substring_index("object_key", "/", -1).alias("file_name"),
        F.lit("processing").alias("status"),
        F.lit(job_run).cast("string").alias("job_run"),
        F.lit(job_name).alias("job_name"),
        F.col("size_bytes").alias("file_size_bytes"),
        F.lit(started_at.isoformat()).cast("timestamp_ntz").alias("started_at"),
    )


def find_unfinished_files(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return objects with no successful attempt, with their ``earlier_attempts`` count and latest ``earlier_status``.

    An attempt without a ``file_id`` is attributed to the version that was current when it started.
    """
    explicit_file_id = (
        F.col("file_id") if "file_id" in ledger.columns else F.lit(None).cast("long")
    )
    attempts = ledger.select(
        *OBJECT_KEYS,
        *CREATION_ORDER,
        "started_at",
        "status",
        explicit_file_id.alias("_named"),
    )
    attempt_stats = (
        with_version_as_of(attempts, objects, "started_at", "attempt_id")
        .groupBy(F.coalesce("_named", "file_id").alias("file_id"))
        .agg(
            F.count("*").alias("earlier_attempts"),
            F.max_by("status", F.struct(*CREATION_ORDER)).alias("earlier_status"),
            F.bool_or(F.col("status") == "success").alias("_finished"),
        )
    )
    pending = objects.join(attempt_stats, "file_id", "left").filter(
        ~F.col("_finished").eqNullSafe(True)
    )
    return pending.drop("_finished").fillna({"earlier_attempts": 0})


def with_file_status(results: DataFrame) -> DataFrame:
    """Add ``table_count``, ``status`` and ``error_message``. Supports batch and streaming DataFrames.

    A file fails if it raised an exception, any export failed, or it has no tables. Failed sheets alone do not fail it.
    """

    def format_error(prefix: Column, step: Column) -> Column:
        return F.concat(
            prefix, F.lit(": "), F.coalesce(step["message"], F.lit("Unknown error"))
        )

    def format_export_error(step: Column) -> Column:
        return format_error(F.coalesce(step["title"], F.lit("")), step)

    def format_sheet_error(step: Column) -> Column:
        return format_error(
            F.concat(
                F.lit("Sheet '"), F.coalesce(step["sheet"], F.lit("")), F.lit("'")
            ),
            step,
        )

    table_count = F.size(_filter_steps("loaded", "export_failed"))
    export_errors = F.transform(_filter_steps("export_failed"), format_export_error)
    sheet_errors = F.transform(_filter_steps("sheet_failed"), format_sheet_error)
    suffix = F.when(
        F.size(sheet_errors) > 0,
        F.concat(F.lit(". Failed sheets: "), F.array_join(sheet_errors, "; ")),
    ).otherwise("")
    error_message = (
        F.when(
            F.col("exception_text").isNotNull(),
            F.concat(F.lit("Excel processing failed: "), "exception_text"),
        )
        .when(
            F.size(export_errors) > 0,
            F.concat(F.lit("Database errors: "), F.array_join(export_errors, ", ")),
        )
        .when(
            table_count == 0,
            F.concat(F.lit("No tables processed from file "), "file_name", suffix),
        )
    )
    with_errors = results.withColumns(
        {"table_count": table_count, "error_message": error_message}
    )
    return with_errors.withColumn(
        "status", F.when(F.col("error_message").isNull(), "success").otherwise("failed")
    )


def with_archive_paths(results: DataFrame) -> DataFrame:
    """Add each file's ``archive_path`` and, for successful files, its ``batch_path``. No files are moved."""
    file_name = F.col("file_name")
    status = F.col("status")
    finished_at = F.col("finished_at")
    return results.withColumns(
        {
            "archive_path": archive_path(file_name, status, finished_at),
            "batch_path": F.when(
                status == "success", batch_archive_path(file_name, finished_at)
            ),
        }
    )


def summarize_runs(
    results: DataFrame, run_keys: Sequence[str], id_col: str
) -> DataFrame:
    """Aggregate file, table, row and error counts per run. A run is marked ``succeeded`` if it has no errors.

    Duplicate results with the same ``id_col`` count once. Unrecognized files count only as scanned and invalid.
    """
    recognized = F.col("recognized")
    zero = F.lit(0).cast("long")
    processed = recognized & F.col("exception_text").isNull()
    tables = _filter_steps("loaded", "export_failed")
    failures = _filter_steps("sheet_failed", "export_failed")
    row_count = F.aggregate(
        tables, zero, lambda total, step: total + F.coalesce(step["row_count"], zero)
    )
    return (
        results.select(
            *run_keys,
            id_col,
            recognized,
            processed.alias("processed"),
            F.when(processed, F.size(tables)).otherwise(0).alias("tables"),
            F.when(processed, row_count).otherwise(0).alias("rows"),
            F.when(processed, F.size(failures))
            .otherwise(recognized.cast("int"))
            .alias("errors"),
        )
        .distinct()
        .groupBy(*run_keys)
        .agg(
            F.count("*").alias("files_scanned"),
            F.count_if(recognized).alias("files_valid"),
            F.count_if(~recognized).alias("files_invalid"),
            F.count_if("processed").alias("files_processed"),
            F.coalesce(F.sum("tables"), zero).alias("tables_extracted"),
            F.coalesce(F.sum("rows"), zero).alias("rows_processed"),
            F.coalesce(F.sum("errors"), zero).alias("errors"),
        )
        .withColumn("succeeded", F.col("errors") == 0)
    )


def _filter_steps(*outcomes: str) -> Column:
    return F.filter(
        F.coalesce("steps", F.array()), lambda step: step["outcome"].isin(*outcomes)
    )
