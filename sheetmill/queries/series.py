"""Cumulative, rolling and formula-based calculations over staged rows and history tables."""

from __future__ import annotations

import math
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetmill.functions import parse_number
from sheetmill.operators import measures, reshaping
from sheetmill.operators.calculations import (
    Calculation,
    CalculationResult,
    apply_formulas,
    apply_calculations,
)
from sheetmill.operators.cutting import row_stripe
from sheetmill.operators.hot_keys import lookup_join, salted_join
from sheetmill.operators.ordering import RowOrder
from sheetmill.operators.upsert import LOAD_ORDER, has_key, upsert
from sheetmill.plans.staged import DAILY_MILEAGE, LINE_SPEEDS
from sheetmill.queries import RUN_TIME
from sheetmill.runtime import checkpoint_df, create_local_df, new_temp_path
from sheetmill.sources.tables import DOUBLE_COLUMNS, SCHEMAS

FILE_ORDER = RowOrder(["file_id"], ["pos"])

_UPLOAD_HISTORY_ORDER = RowOrder(["carrier_id"], LOAD_ORDER)
_UPLOAD_COLUMNS = ["carrier_id", "modified_at", "file_id"]
_ROW_KEY = ["file_id", "pos"]
_RIDE_COUNT_COLUMNS = ["planned_rides", "made_rides", "missed_rides"]


def cumulative_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running average of reported speed over each carrier's full upload history."""
    df = spark.read.schema(SCHEMAS["speed_rows"]).parquet(
        f"{data_dir}/speed_rows.parquet"
    )
    speeds_df = df.withColumn("speed_value", parse_number(F.col("speed")))
    metrics = {"running_average": measures.running_average(F.col("speed_value"))}
    return _UPLOAD_HISTORY_ORDER.measure(speeds_df, metrics).select(
        *_ROW_KEY, "carrier_id", "speed_value", *metrics
    )


def cumulative_count_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts of moving, slow, zero and non-zero (or null) speeds over each carrier's upload history."""
    df = spark.read.schema(SCHEMAS["speed_rows"]).parquet(
        f"{data_dir}/speed_rows.parquet"
    )
    speeds_df = df.withColumn("speed_value", parse_number(F.col("speed")))
    speed = F.col("speed_value")
    metrics = {
        "moving_count": measures.running_count_if(speed > 1.0),
        "slow_count": measures.running_count_if(speed <= 15),
        "zero_count": measures.running_count_if(speed == 0),
        "not_zero_count": measures.running_count_if(~speed.eqNullSafe(0)),
    }
    return _UPLOAD_HISTORY_ORDER.measure(speeds_df, metrics).select(
        *_ROW_KEY, "carrier_id", *metrics
    )


def cumulative_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of kilometres and rides within each mileage report."""
    df = spark.read.schema(SCHEMAS["mileage_rows"]).parquet(
        f"{data_dir}/mileage_rows.parquet"
    )
    df = df.replace(math.nan, None, DOUBLE_COLUMNS["mileage_rows"])
    metrics = {
        "running_km": measures.running_sum(F.col("total_km")),
        "running_rides": measures.running_sum(F.col("made_rides")),
    }
    return FILE_ORDER.measure(df, metrics).select(*_ROW_KEY, *metrics)


def cumulative_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts of non-null speeds and remarks within each file."""
    df = spark.read.schema(SCHEMAS["speed_rows"]).parquet(
        f"{data_dir}/speed_rows.parquet"
    )
    metrics = {
        "speeds_so_far": measures.running_count(F.col("speed")),
        "remarks_so_far": measures.running_count(F.col("remark")),
    }
    return FILE_ORDER.measure(df, metrics).select(*_ROW_KEY, *metrics)


def cumulative_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running maximum missed-ride rate for each carrier, ordered by service date."""
    df = spark.read.schema(SCHEMAS["mileage_rows"]).parquet(
        f"{data_dir}/mileage_rows.parquet"
    )
    df = df.replace(math.nan, None, DOUBLE_COLUMNS["mileage_rows"])
    order = RowOrder(["carrier_id"], ["service_date", *LOAD_ORDER])
    metrics = {"worst_rate": measures.running_max(F.col("missed_rate"))}
    return order.measure(df, metrics).select(*_ROW_KEY, "carrier_id", *metrics)


def cumulative_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running minimum of the stored speeds for each line."""
    stored_df = spark.read.schema(SCHEMAS["speed_store"]).parquet(
        f"{data_dir}/speed_store.parquet"
    )
    stored_df = stored_df.replace(math.nan, None, DOUBLE_COLUMNS["speed_store"])
    order = RowOrder(
        ["carrier_id", "line_no"], ["service_date", "slot", "direction", "alternative"]
    )
    metrics = {"lowest_speed": measures.running_min(F.col("speed"))}
    return order.measure(stored_df, metrics).select(*LINE_SPEEDS.keys, *metrics)


def rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-row rolling average of stored speeds per line, direction, alternative and time slot."""
    stored_df = spark.read.schema(SCHEMAS["speed_store"]).parquet(
        f"{data_dir}/speed_store.parquet"
    )
    stored_df = stored_df.replace(math.nan, None, DOUBLE_COLUMNS["speed_store"])
    # The table's key guarantees at most one row per day in each window partition.
    order = RowOrder(
        [key for key in LINE_SPEEDS.keys if key != "service_date"],
        ["service_date"],
        fitted=True,
    )
    metrics = {"rolling_speed": measures.rolling_average(F.col("speed"), 7)}
    return order.measure(stored_df, metrics).select(*LINE_SPEEDS.keys, *metrics)


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven-row rolling sums of missed rides and kilometres within each mileage report."""
    df = spark.read.schema(SCHEMAS["mileage_rows"]).parquet(
        f"{data_dir}/mileage_rows.parquet"
    )
    df = df.replace(math.nan, None, DOUBLE_COLUMNS["mileage_rows"])
    metrics = {
        "rolling_missed": measures.rolling_sum(F.col("missed_rides"), 7),
        "rolling_km": measures.rolling_sum(F.col("total_km"), 7),
    }
    return FILE_ORDER.measure(df, metrics).select(*_ROW_KEY, *metrics)


def percent_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's missed rides as a percentage of the report total."""
    df = spark.read.schema(SCHEMAS["mileage_rows"]).parquet(
        f"{data_dir}/mileage_rows.parquet"
    )
    missed_rides = F.col("missed_rides")
    with_totals_df = FILE_ORDER.measure(
        df, {"file_total": measures.group_total(missed_rides)}
    )
    return with_totals_df.select(
        *_ROW_KEY,
        "file_total",
        F.try_divide(100.0 * missed_rides, "file_total").alias("percent"),
    )


def percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row-over-row percentage change in forward-filled kilometres within each mileage report."""
    df = spark.read.schema(SCHEMAS["mileage_rows"]).parquet(
        f"{data_dir}/mileage_rows.parquet"
    )
    df = df.replace(math.nan, None, DOUBLE_COLUMNS["mileage_rows"])
    total_km = F.col("total_km")
    metrics = {
        "filled_km": measures.latest_value(total_km),
        "percent": measures.percent_change(total_km),
    }
    return FILE_ORDER.measure(df, metrics).select(*_ROW_KEY, *metrics)


def order_for_calculation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running metrics per file, sorted by ``date_text``. Later calculations inherit the first one's order."""
    df = spark.read.schema(SCHEMAS["speed_rows"]).parquet(
        f"{data_dir}/speed_rows.parquet"
    )
    calculations = [
        Calculation(
            "running_max", "cumulative_max", "speed_value", order_by="date_text"
        ),
        Calculation("running_count", "cumulative_count", "speed_value"),
        Calculation("new_pos", "position", cast="int"),
    ]
    speeds_df = df.select(
        *_ROW_KEY, "date_text", parse_number(F.col("speed")).alias("speed_value")
    )
    result = apply_calculations(speeds_df, calculations, FILE_ORDER, RUN_TIME)
    return result.rows.select(*_ROW_KEY, "new_pos", "running_max", "running_count")


def custom_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply common formula types to mileage rows: sum, scaling, safe division, mapping, literal and concatenation."""
    df = spark.read.schema(SCHEMAS["mileage_rows"]).parquet(
        f"{data_dir}/mileage_rows.parquet"
    )
    df = df.replace(math.nan, None, DOUBLE_COLUMNS["mileage_rows"])
    # Formulas are configuration, so they are written as Spark SQL strings, as they would be in a catalog.
    formulas = {
        "total_km_to_date": "made_km_to_date + extra_km_to_date",
        "missed_rate": "missed_rate * 1000",
        "made_share": "coalesce(try_divide(made_rides, planned_rides), 0)",
        "day_kind": "CASE day_name WHEN 'Fri' THEN 'eve' WHEN 'Sat' THEN 'rest' END",
        "origin": "'mileage'",
        "label": "concat(day_name, ' ', day_kind)",
    }
    return apply_formulas(df, formulas).select(*_ROW_KEY, *formulas)


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a list of calculations, skipping its three invalid entries and recording them as issues."""
    staged_df = spark.read.schema(SCHEMAS["mileage_rows"]).parquet(
        f"{data_dir}/mileage_rows.parquet"
    )
    calculations = [
        Calculation("gap", formula="planned_rides - made_rides"),
        Calculation("gap_sum", "cumulative_sum", "gap", order_by="service_date"),
        Calculation("fuel_sum", "cumulative_sum", "fuel"),
        Calculation("gap_median", "median", "gap"),
        Calculation("gap", formula="gap +"),
        Calculation("gap_peak", "cumulative_max", "gap"),
        Calculation("run_day", "run_stamp"),
        Calculation("opened", "run_stamp", format="%d/%m/%Y", placement="first_row"),
        Calculation(
            "closed", "run_stamp", format="%Y-%m-%d %H:%M:%S", placement="last_row"
        ),
    ]
    rides_df = staged_df.select(
        *_ROW_KEY, "service_date", "planned_rides", "made_rides"
    )
    result = apply_calculations(rides_df, calculations, FILE_ORDER, RUN_TIME)
    _get_skipped_calculations(result).write.parquet(
        f"{new_temp_path(spark, 'derive_columns')}/issues"
    )
    return result.rows.drop("service_date", "planned_rides", "made_rides")


def table_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply SQL, Column and pandas UDF formulas to each file's speeds, some using file-level aggregates.

    The strict cast fails if ``line_no`` is not a plain integer. The cast and its dependent formula are then skipped
    for that file and recorded as two issues. Other files and formulas are unaffected.
    """

    @F.pandas_udf("double")
    def minutes_per_km(kmh: pd.Series) -> pd.Series:
        return 60 / kmh.where(kmh > 0)

    staged_df = spark.read.schema(SCHEMAS["speed_rows"]).parquet(
        f"{data_dir}/speed_rows.parquet"
    )
    strict_cast_sql = r"IF(line_no NOT RLIKE r'^[0-9]{1,9}\z', raise_error('no line number'), bigint(line_no))"
    calculations = [
        Calculation("kmh", formula=parse_number(F.col("speed"))),
        Calculation("line_number", formula=strict_cast_sql),
        Calculation("line_code", formula="coalesce(line_number, 0)"),
        Calculation("share", formula="kmh / sum(kmh)"),
        Calculation("pace", formula=minutes_per_km),
        Calculation("pace_index", formula="pace / avg(pace)"),
    ]
    result = apply_calculations(
        staged_df.select(*_ROW_KEY, "line_no", "speed"),
        calculations,
        FILE_ORDER,
        RUN_TIME,
    )
    issues_df = _get_skipped_calculations(result)
    issues_df.write.parquet(f"{new_temp_path(spark, 'table_formulas')}/issues")
    skipped_counts_df = issues_df.groupBy("file_id").agg(
        F.count("*").cast("int").alias("skipped_count")
    )
    joined_df = lookup_join(
        result.rows, skipped_counts_df, ["file_id"], row_stripe(F.col("pos"))
    )
    return joined_df.drop("line_no", "speed").fillna({"skipped_count": 0})


def _get_skipped_calculations(result: CalculationResult) -> DataFrame:
    """Return ``file_id, name, reason`` for each skipped calculation. ``file_id`` is null if skipped for all files."""
    skipped_records = [item._asdict() for item in result.skipped]
    global_issues_df = create_local_df(
        result.rows.sparkSession,
        skipped_records,
        "file_id bigint, name string, reason string",
    )
    return reduce(DataFrame.union, result.failures, global_issues_df)


def mileage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merged daily mileage with its month-to-date total, monthly share, seven-row average and percent change."""
    stored_df = spark.read.schema(SCHEMAS["mileage_store"]).parquet(
        f"{data_dir}/mileage_store.parquet"
    )
    stored_df = stored_df.replace(math.nan, None, DOUBLE_COLUMNS["mileage_store"])
    staged_df = spark.read.schema(SCHEMAS["mileage_rows"]).parquet(
        f"{data_dir}/mileage_rows.parquet"
    )
    staged_df = staged_df.replace(math.nan, None, DOUBLE_COLUMNS["mileage_rows"])
    total_km = F.col("total_km")
    history_df = upsert(
        stored_df.select(*DAILY_MILEAGE.keys, total_km),
        staged_df,
        DAILY_MILEAGE.keys,
        DAILY_MILEAGE.mode,
    )
    history_metrics = {
        "rolling_km": measures.rolling_average(total_km, 7),
        "change_percent": measures.percent_change(total_km),
    }
    monthly_metrics = {
        "month_to_date_km": measures.running_sum(total_km),
        "month_percent": measures.percent_of_total(total_km),
    }
    # The upsert guarantees at most one row per carrier and day.
    daily_df = history_df.withColumn("month", F.trunc("service_date", "month"))
    daily_df = RowOrder(["carrier_id"], ["service_date"], fitted=True).measure(
        daily_df, history_metrics
    )
    daily_df = RowOrder(["carrier_id", "month"], ["service_date"], fitted=True).measure(
        daily_df, monthly_metrics
    )
    return daily_df.select(
        *DAILY_MILEAGE.keys, total_km, *monthly_metrics, *history_metrics
    )


def merge_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join each mileage upload with the carrier's previous upload on service date."""
    df = spark.read.schema(SCHEMAS["mileage_rows"]).parquet(
        f"{data_dir}/mileage_rows.parquet"
    )
    df = df.replace(math.nan, None, DOUBLE_COLUMNS["mileage_rows"])
    upload_key = F.struct("modified_at", "file_id")
    sides = ("old", "new")
    uploads_df = checkpoint_df(df.select(*_UPLOAD_COLUMNS).distinct())
    lagged_df = RowOrder(_UPLOAD_COLUMNS[:1], _UPLOAD_COLUMNS[1:]).measure(
        uploads_df, {"old": measures.previous_value(upload_key)}
    )
    pairs_df = checkpoint_df(
        lagged_df.where(F.col("old").isNotNull()).select(
            "carrier_id", "old", upload_key.alias("new")
        )
    )

    # An upload is the new side of one pair and the old side of the next.
    old_uploads_df, new_uploads_df = (
        pairs_df.select(
            "carrier_id",
            f"{side}.*",
            F.col("old.file_id").alias("file_id_old"),
            F.col("new.file_id").alias("file_id_new"),
            F.col("new.modified_at").alias("paired_at"),
            F.lit(side).alias("role"),
        )
        for side in sides
    )
    join_keys = [
        "carrier_id",
        "file_id_old",
        "file_id_new",
        "paired_at",
        "service_date",
    ]
    value_columns = ["pos", "made_rides", "total_km"]
    tagged_df = salted_join(
        df,
        old_uploads_df.union(new_uploads_df),
        _UPLOAD_COLUMNS,
        row_stripe(F.col("pos")),
        "inner",
    )
    tagged_df = checkpoint_df(tagged_df.select(*join_keys, *value_columns, "role"))
    old_df, new_df = (
        tagged_df.where(F.col("role") == side).drop("role") for side in sides
    )
    merged_df = reshaping.merge_outer(old_df, new_df, join_keys, sides)
    return merged_df.select(
        *join_keys, *(f"{name}_{side}" for name in value_columns for side in sides)
    ).drop("paired_at")


def value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each daily mileage metric, with each version's validity range and source upload.

    Previously stored values have a null source and ``valid_from``; the current version has a null ``valid_to``. Nulls
    and consecutive duplicates are ignored, but reverting to an earlier value creates a new version.
    """
    stored_df = spark.read.schema(SCHEMAS["mileage_store"]).parquet(
        f"{data_dir}/mileage_store.parquet"
    )
    stored_df = stored_df.replace(math.nan, None, DOUBLE_COLUMNS["mileage_store"])
    staged_df = spark.read.schema(SCHEMAS["mileage_rows"]).parquet(
        f"{data_dir}/mileage_rows.parquet"
    )
    staged_df = staged_df.replace(math.nan, None, DOUBLE_COLUMNS["mileage_rows"])
    unpivot_structs = []
    for name in [*_RIDE_COUNT_COLUMNS, *DOUBLE_COLUMNS["mileage_rows"]]:
        # Large integers can lose precision when cast to double, so compare the original values too.
        exact_value = (
            F.col(name) if name in _RIDE_COUNT_COLUMNS else F.lit(0).cast("long")
        )
        value_struct = F.struct(
            F.col(name).cast("double").alias("value"), exact_value.alias("exact")
        )
        unpivot_structs.append(
            F.struct(F.lit(name).alias("column_name"), value_struct.alias("held"))
        )
    metric_keys = [*DAILY_MILEAGE.keys, "column_name"]
    metric_value = F.col("held")
    version_index = F.col("earlier")
    unpivoted_df = (
        stored_df.withColumn("incoming", F.lit(False))
        .unionByName(
            staged_df.withColumn("incoming", F.lit(True)), allowMissingColumns=True
        )
        .where(has_key(DAILY_MILEAGE.keys))
        .select(
            *DAILY_MILEAGE.keys,
            "incoming",
            *LOAD_ORDER,
            F.inline(F.array(*unpivot_structs)),
        )
        .where(metric_value["value"].isNotNull())
    )
    order = RowOrder(metric_keys, ["incoming", *LOAD_ORDER]).fit(unpivoted_df)
    changes_df = order.measure(
        unpivoted_df, {"before": measures.previous_value(metric_value)}
    ).where(~metric_value.eqNullSafe(F.col("before")))
    versions_df = checkpoint_df(
        order.measure(changes_df.drop("before"), {"earlier": measures.position()})
    )
    next_versions_df = versions_df.where(version_index > 0).select(
        *metric_keys,
        (version_index - 1).alias("earlier"),
        F.col("modified_at").alias("valid_to"),
    )
    return versions_df.join(next_versions_df, [*metric_keys, "earlier"], "left").select(
        *metric_keys,
        (version_index + 1).cast("int").alias("version"),
        "held.value",
        F.col("file_id").alias("source_file_id"),
        F.col("pos").alias("source_pos"),
        F.col("modified_at").alias("valid_from"),
        "valid_to",
    )


def missing_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date gaps in each carrier's mileage reports."""
    stored_df = spark.read.schema(SCHEMAS["mileage_store"]).parquet(
        f"{data_dir}/mileage_store.parquet"
    )
    staged_df = spark.read.schema(SCHEMAS["mileage_rows"]).parquet(
        f"{data_dir}/mileage_rows.parquet"
    )
    service_date = F.col("service_date")
    previous_date = F.col("day_before")
    return (
        stored_df.select("carrier_id", service_date)
        .union(staged_df.select("carrier_id", service_date))
        .where(service_date.isNotNull())
        # Deduplicating limits each carrier's window partition to one row per date, regardless of input size.
        .distinct()
        .withColumn(
            "day_before",
            F.lag(service_date).over(
                Window.partitionBy("carrier_id").orderBy(service_date)
            ),
        )
        .where(F.datediff(service_date, previous_date) > 1)
        .select(
            "carrier_id",
            F.date_add(previous_date, 1).alias("gap_start"),
            F.date_sub(service_date, 1).alias("gap_end"),
            (F.datediff(service_date, previous_date) - 1).alias("missing_days"),
        )
    )
