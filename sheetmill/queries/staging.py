"""Jobs that clean and profile staged rows and load them into tables, a database or CSV."""

from __future__ import annotations

import math
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions import parse_number
from sheetmill.operators import measures
from sheetmill.operators.cleaning import clear_null_markers, convert_date_columns
from sheetmill.operators.ordering import RowOrder
from sheetmill.operators.upsert import LOAD_ORDER, has_key
from sheetmill.plans.staged import (
    DAILY_MILEAGE,
    LINE_DAYS,
    LINE_SPEEDS,
    StagedLoad,
    StagedTarget,
)
from sheetmill.runtime import checkpoint_df, escape_glob, new_temp_path
from sheetmill.sinks.csv import export_csv, read_csv
from sheetmill.sinks.database import Database, in_memory_database
from sheetmill.sources.tables import DOUBLE_COLUMNS, SCHEMAS

DATABASE_URL_CONF = "spark.sheetmill.databaseUrl"

SPEED_TEXT_COLUMNS = [
    "date_text",
    "day_name",
    "line_no",
    "direction",
    "alternative",
    "slot",
    "speed",
    "remark",
]
MILEAGE_OVERVIEW_COLUMNS = [
    *DAILY_MILEAGE.keys,
    "day_name",
    "planned_rides",
    "made_rides",
    "missed_rides",
    "missed_rate",
    "total_km",
    "made_km_to_date",
    "extra_km_to_date",
    "extra_rides",
]

_SKETCH_LOG_SIZE = 14
_QUANTILE_ACCURACY = 1000


def null_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace dash placeholders in the staged speed rows with nulls."""
    staged_df = spark.read.schema(SCHEMAS["speed_rows"]).parquet(
        f"{data_dir}/speed_rows.parquet"
    )
    modified_on = F.col("modified_at").cast("date")
    return clear_null_markers(staged_df).select(
        "file_id", "pos", modified_on.alias("modified_on"), *SPEED_TEXT_COLUMNS
    )


def date_column_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's day-first date columns in the staged speed rows and convert them to ISO dates."""
    staged_df = spark.read.schema(SCHEMAS["speed_rows"]).parquet(
        f"{data_dir}/speed_rows.parquet"
    )
    text_df = staged_df.select("file_id", "pos", *SPEED_TEXT_COLUMNS)
    return convert_date_columns(
        text_df, SPEED_TEXT_COLUMNS, RowOrder(["file_id"], ["pos"])
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each staged speed column and of the candidate key in a single pass.

    The key is null where any of its columns is. The estimate's standard error is 0.8 percent.
    """
    staged_df = spark.read.schema(SCHEMAS["speed_rows"]).parquet(
        f"{data_dir}/speed_rows.parquet"
    )
    column_sets = {name: [name] for name in SPEED_TEXT_COLUMNS}
    column_sets["candidate_key"] = [
        "carrier_id",
        "date_text",
        "line_no",
        "direction",
        "alternative",
        "slot",
    ]
    profiles = []
    for name, columns in column_sets.items():
        is_not_null = has_key(columns)
        sketch = F.hll_sketch_agg(
            F.when(is_not_null, F.xxhash64(*columns)), _SKETCH_LOG_SIZE
        )
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(is_not_null).alias("value_count"),
                F.count_if(~is_not_null).alias("null_count"),
                F.hll_sketch_estimate(sketch).alias("approx_distinct"),
            )
        )
    return staged_df.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's 5th, 50th and 95th speed percentiles, with a rank error of at most 0.1 percent."""
    staged_df = spark.read.schema(SCHEMAS["speed_rows"]).parquet(
        f"{data_dir}/speed_rows.parquet"
    )
    percentiles = F.percentile_approx("speed", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY)
    return (
        staged_df.select("carrier_id", parse_number(F.col("speed")).alias("speed"))
        .groupBy("carrier_id")
        .agg(
            F.count("speed").alias("speed_count"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(["p05", "p50", "p95"])
            ),
        )
        .filter(F.col("speed_count") > 0)
    )


def conform_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the staged speed rows to the line-speed table's schema, dropping extra data columns."""
    target_df = spark.read.schema(SCHEMAS["speed_store"]).parquet(
        f"{data_dir}/speed_store.parquet"
    )
    staged_df = spark.read.schema(SCHEMAS["speed_rows"]).parquet(
        f"{data_dir}/speed_rows.parquet"
    )
    return LINE_SPEEDS.typed(staged_df, target_df, keep=["file_id", "pos"])


def upsert_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged speeds into the line-speed table, overwriting matches, and return it with each row's action."""
    target_df = spark.read.schema(SCHEMAS["speed_store"]).parquet(
        f"{data_dir}/speed_store.parquet"
    )
    target_df = target_df.replace(math.nan, None, DOUBLE_COLUMNS["speed_store"])
    staged_df = spark.read.schema(SCHEMAS["speed_rows"]).parquet(
        f"{data_dir}/speed_rows.parquet"
    )
    return LINE_SPEEDS.run(
        staged_df, target_df, new_temp_path(spark, "upsert_overwrite")
    )


def upsert_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each file's staged speed rows atomically and return the status and row counts per file.

    An unparseable date or speed fails the whole file, whereas :func:`upsert_overwrite` would store a null.
    """
    target_df = spark.read.schema(SCHEMAS["speed_store"]).parquet(
        f"{data_dir}/speed_store.parquet"
    )
    target_df = target_df.replace(math.nan, None, DOUBLE_COLUMNS["speed_store"])
    staged_df = spark.read.schema(SCHEMAS["speed_rows"]).parquet(
        f"{data_dir}/speed_rows.parquet"
    )
    speed_table = StagedTarget(
        LINE_SPEEDS, new_temp_path(spark, "upsert_all_or_nothing"), target_df
    )
    file_results_df = speed_table.commit_files(staged_df)
    return file_results_df.join(speed_table.rows_by_file(), "file_id", "left").fillna(
        {"final_rows": 0}
    )


def upsert_keep_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged rows into the daily mileage history without overwriting existing values with nulls."""
    target_df = spark.read.schema(SCHEMAS["mileage_store"]).parquet(
        f"{data_dir}/mileage_store.parquet"
    )
    target_df = target_df.replace(math.nan, None, DOUBLE_COLUMNS["mileage_store"])
    staged_df = spark.read.schema(SCHEMAS["mileage_rows"]).parquet(
        f"{data_dir}/mileage_rows.parquet"
    )
    staged_df = staged_df.replace(math.nan, None, DOUBLE_COLUMNS["mileage_rows"])
    return DAILY_MILEAGE.run(
        staged_df, target_df, new_temp_path(spark, "upsert_keep_existing")
    ).select(*MILEAGE_OVERVIEW_COLUMNS)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new staged keys into the table of service days per line and return the merged table."""
    target_df = spark.read.schema(SCHEMAS["speed_store"]).parquet(
        f"{data_dir}/speed_store.parquet"
    )
    staged_df = spark.read.schema(SCHEMAS["speed_rows"]).parquet(
        f"{data_dir}/speed_rows.parquet"
    )
    existing_keys_df = checkpoint_df(target_df.select(*LINE_DAYS.keys).distinct())
    merged_df = LINE_DAYS.run(
        staged_df, existing_keys_df, new_temp_path(spark, "insert_if_absent")
    )
    return merged_df.select(
        *LINE_DAYS.keys, (F.col("action") == "inserted").alias("is_new")
    )


def upsert_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's inserted, changed, unchanged and rejected rows for an upsert into the line-speed table.

    Rows are classified as if they overwrote the table one by one in load order. A row that replaces a speed with null
    is also counted in ``erased_speeds``.
    """
    target_df = spark.read.schema(SCHEMAS["speed_store"]).parquet(
        f"{data_dir}/speed_store.parquet"
    )
    target_df = target_df.replace(math.nan, None, DOUBLE_COLUMNS["speed_store"])
    staged_df = spark.read.schema(SCHEMAS["speed_rows"]).parquet(
        f"{data_dir}/speed_rows.parquet"
    )
    keys = LINE_SPEEDS.keys
    typed_df = LINE_SPEEDS.typed(staged_df, target_df)
    values = F.struct(
        *(name for name in typed_df.columns if name not in [*keys, *LOAD_ORDER])
    ).alias("now")
    existing_df = target_df.select(*keys, values, F.lit(False).alias("incoming"))
    incoming_df = typed_df.select(
        *keys, values, F.lit(True).alias("incoming"), *LOAD_ORDER
    )
    history_df = checkpoint_df(
        existing_df.unionByName(incoming_df, allowMissingColumns=True)
    )
    has_valid_key = has_key(keys)
    old_values = F.col("before")
    new_values = F.col("now")
    return (
        RowOrder(keys, ["incoming", *LOAD_ORDER])
        .measure(history_df, {"before": measures.previous_value(new_values)})
        .filter(F.col("incoming"))
        .groupBy("file_id")
        .agg(
            F.count_if(~has_valid_key).alias("rejected_rows"),
            F.count_if(has_valid_key & old_values.isNull()).alias("inserted_rows"),
            F.count_if(has_valid_key & (old_values != new_values)).alias(
                "changed_rows"
            ),
            F.count_if(has_valid_key & (old_values == new_values)).alias(
                "unchanged_rows"
            ),
            F.count_if(
                has_valid_key
                & old_values["speed"].isNotNull()
                & new_values["speed"].isNull()
            ).alias("erased_speeds"),
        )
    )


def database_load(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Upsert the existing and then the staged mileage into the database table ``daily_mileage`` and read it back.

    The JDBC URL is ``url``, falling back to the ``spark.sheetmill.databaseUrl`` setting. If neither is set, a local
    session uses a temporary in-memory database.
    """
    target_df = spark.read.schema(SCHEMAS["mileage_store"]).parquet(
        f"{data_dir}/mileage_store.parquet"
    )
    target_df = target_df.replace(math.nan, None, DOUBLE_COLUMNS["mileage_store"])
    staged_df = spark.read.schema(SCHEMAS["mileage_rows"]).parquet(
        f"{data_dir}/mileage_rows.parquet"
    )
    staged_df = staged_df.replace(math.nan, None, DOUBLE_COLUMNS["mileage_rows"])
    output_dir = new_temp_path(spark, "database_load")
    keys = DAILY_MILEAGE.keys
    url = url or spark.conf.get(DATABASE_URL_CONF, None)
    existing_df = target_df.select(*keys, "day_name", "made_rides", "total_km")
    valid_df, rejected_df = StagedLoad(keys).check(staged_df, existing_df)
    rejected_df.write.parquet(f"{output_dir}/quarantine")
    with (
        nullcontext(Database(spark, url)) if url else in_memory_database(spark)
    ) as database:
        database.upsert("daily_mileage", existing_df, keys)
        database.upsert("daily_mileage", valid_df, keys, LOAD_ORDER)
        database.read("daily_mileage", split_on="service_date").write.parquet(
            f"{output_dir}/read_back"
        )
    return spark.read.parquet(escape_glob(f"{output_dir}/read_back"))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw staged speed rows to CSV and read the export back."""
    staged_df = (
        spark.read.schema(SCHEMAS["speed_rows"])
        .parquet(f"{data_dir}/speed_rows.parquet")
        .drop("modified_at")
    )
    return read_csv(
        spark,
        export_csv(
            staged_df, new_temp_path(spark, "csv_export"), "Speed by line (raw)"
        ),
        staged_df.schema,
    )
