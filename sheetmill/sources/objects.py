"""Find uploaded objects in a table or from an arrival event, then fetch and decode them.

An objects table has one row per uploaded version:
``file_id, carrier_id, object_key, modified_at, size_bytes, content_type, content``.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions import strip
from sheetmill.operators.hot_keys import prefiltered_join
from sheetmill.runtime import build_pushdown_filter, ensure_min_partitions
from sheetmill.sources import xlsx
from sheetmill.sources.tables import SCHEMAS

INPUT_PREFIX = "input/"

_SPREADSHEET_EXTENSION_PATTERN = r"(?i)(?<=\.)xls[xmb]?\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def list_spreadsheets(objects_df: DataFrame, prefix: str = INPUT_PREFIX) -> DataFrame:
    """Return the objects under ``prefix`` that have a spreadsheet file extension.

    Adds ``file_name``, ``extension`` and ``batch_eligible``, which flags the formats that batch jobs accept.
    """
    return (
        objects_df.filter(F.col("object_key").startswith(prefix))
        .withColumn("file_name", F.substring_index("object_key", "/", -1))
        .withColumn(
            "extension",
            F.lower(
                F.regexp_substr("object_key", F.lit(_SPREADSHEET_EXTENSION_PATTERN))
            ),
        )
        .filter(F.col("extension").isNotNull())
        .withColumn("batch_eligible", F.col("extension").isin("xlsx", "xls"))
    )


def list_batch_inputs(objects_df: DataFrame, prefix: str = INPUT_PREFIX) -> DataFrame:
    """Return the objects eligible for batch processing."""
    return (
        list_spreadsheets(objects_df, prefix)
        .filter(F.col("batch_eligible"))
        .select(*objects_df.columns)
    )


def fetch_objects(objects_df: DataFrame, requested_df: DataFrame) -> DataFrame:
    """Return the objects with a requested ``file_id``. Other objects' content is skipped, or at least not shuffled."""
    candidates_df = ensure_min_partitions(
        objects_df.filter(build_pushdown_filter(requested_df, ["file_id"]))
    )
    return prefiltered_join(
        candidates_df, requested_df.select("file_id"), "file_id", "semi"
    )


def decode_workbooks(objects_df: DataFrame, sheets: Column | None = None) -> DataFrame:
    """Decode each object's ``content`` within its partition, without a shuffle.

    ``sheets`` is the array of sheet names to read from an object; null reads all. The result contains both sheet rows
    and status rows, which have a null ``row_idx``. Each sheet gets one status row, with ``error`` set if it is
    malformed; an unreadable workbook gets one with a null sheet. Write the result out before splitting it, so that no
    workbook is decoded twice.
    """
    input_df = objects_df.select(
        "file_id", "content", F.lit(sheets).cast("array<string>").alias("sheets")
    )
    return input_df.mapInArrow(
        xlsx.decode_batches, f"{SCHEMAS['sheet_rows']}, error string"
    )


def decode_events(events_df: DataFrame) -> DataFrame:
    """Extract each event's ``object_key``, the ``key_source`` it came from, and its ``file_name``.

    The sources are tried in order: the subject, the base64 data, a JSON body, a plain-text body. A source that
    cannot be decoded falls through to the next. Supports batch and streaming input; does not deduplicate.
    """
    body = strip(F.col("body"))
    decoded_data = F.try_validate_utf8(
        F.try_to_binary(strip(F.col("data_b64")), F.lit("base64")).cast("string")
    )
    body_is_json = _parse_json_with_checksum(body, "string")["seal"].eqNullSafe(
        F.md5(body)
    )
    key_sources = {
        "subject": F.col("subject"),
        "data": _extract_json_key(decoded_data),
        "body_json": _extract_json_key(body),
        "body_text": F.when(~(body.startswith("{") | body_is_json), body),
    }
    # Filter a single-element array to validate each key without decoding it twice.
    candidates = (
        F.array(F.struct(F.lit(name).alias("source"), key.alias("key")))
        for name, key in key_sources.items()
    )
    first_valid = F.coalesce(
        *(
            F.get(F.filter(candidate, lambda x: x["key"] != ""), 0)
            for candidate in candidates
        )
    )
    return events_df.withColumn("found", first_valid).select(
        "event_id",
        "carrier_id",
        "event_time",
        F.col("found.key").alias("object_key"),
        F.col("found.source").alias("key_source"),
        F.substring_index("found.key", "/", -1).alias("file_name"),
        F.coalesce("job_run_id", F.lit("unknown")).alias("job_run_id"),
        F.coalesce("job_name", F.lit("unknown")).alias("job_name"),
    )


def _parse_json_with_checksum(text: Column, value_type: str) -> Column:
    """Parse ``text`` into ``struct<value, seal>``. ``seal`` equals the text's MD5 only if it is exactly one JSON value.

    Spark's JSON parsers stop after the first value, so on their own they would accept ``2024 report.xlsx``. To detect
    this, the text is embedded as both an object member and an array element, followed by its checksum. Only a single
    complete value is valid in both positions and lets the parser reach the checksum.
    """
    json_prefix = F.concat(F.lit('{"value":'), text, F.lit(',"again":['), text)
    wrapped_json = F.concat(json_prefix, F.lit('],"seal":"'), F.md5(text), F.lit('"}'))
    return F.from_json(
        wrapped_json, f"value {value_type}, seal string", _STRICT_JSON_OPTIONS
    )


def _extract_json_key(text: Column) -> Column:
    """Return the top-level ``key`` field of a JSON object if it is a string, otherwise null."""

    def is_valid(parsed: Column) -> Column:
        return (parsed["seal"] == F.md5(text)) & (
            F.schema_of_variant(parsed["value"]["key"]) == "STRING"
        )

    return F.get(
        F.filter(
            F.array(_parse_json_with_checksum(text, "struct<key variant>")), is_valid
        ),
        0,
    )["value"]["key"].cast("string")
