"""Predict a workbook's report type from the content and layout of its sheets.

Each file is represented as a set of features: sheet names, cell text and populated cell positions. A feature's vote
for a report type is weighted by its frequency in that type's files and, much more heavily, by how specific it is to
them. This separates reports that differ in a single text cell, which their shared features outweigh in naive Bayes.

The model consists only of counts, so subtracting a file's own counts gives exactly the model trained without that
file. Every labelled file is scored this way, so the reported accuracy is a leave-one-out cross-validation estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions import strip
from sheetmill.operators.cutting import DecodedWorkbooks
from sheetmill.operators.hot_keys import salted_join
from sheetmill.runtime import (
    ScratchSpace,
    broadcast_if_few_rows,
    checkpoint_df,
    new_temp_path,
)
from sheetmill.sources.tables import SCHEMAS

_EXACT_ROWS = 16
# Sum votes as integers so that suggestions do not depend on summation order.
_VOTE_SCALE = 10**9


def suggest_report_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest each decoded file's report type, training on files routed by name, and write leave-one-out accuracy."""
    files_df = spark.read.schema(SCHEMAS["grid_files"]).parquet(
        f"{data_dir}/grid_files.parquet"
    )
    sheet_rows_df = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{data_dir}/sheet_rows.parquet"
    )
    suggestions_df = suggest_reports(DecodedWorkbooks(files_df, sheet_rows_df))
    accuracy_by_report(suggestions_df).write.parquet(
        f"{new_temp_path(spark, 'suggest_report_type')}/accuracy"
    )
    return suggestions_df


def suggest_reports(workbooks: DecodedWorkbooks) -> DataFrame:
    """Return ``file_id, known_report, suggested_report, confidence`` for every file that has sheets.

    The suggestion is null when no other file has a known report type.
    """
    with ScratchSpace(workbooks.rows.sparkSession) as scratch:
        labels_df = workbooks.files.select(
            "file_id", F.col("report").alias("known_report")
        )
        features_df = scratch.save(
            _extract_features(workbooks.rows).join(labels_df, "file_id")
        )
        files_df = features_df.select("file_id", "known_report").distinct()
        labelled_df = files_df.filter(F.col("known_report").isNotNull())
        class_counts_df = scratch.save(
            labelled_df.groupBy("known_report").agg(F.count("*").alias("size"))
        )
        feature_votes_df = scratch.save(
            _compute_feature_votes(features_df, broadcast_if_few_rows(class_counts_df))
        )
        top_candidate = F.max(
            F.when(F.col("files") > 0, F.struct("votes", "files", "report"))
        )
        return checkpoint_df(
            salted_join(
                features_df,
                feature_votes_df,
                ["feature", "known_report"],
                "file_id",
                "inner",
            )
            .unionByName(
                _compute_prior_votes(files_df, class_counts_df),
                allowMissingColumns=True,
            )
            .select("file_id", "known_report", F.inline("votes"))
            .groupBy("file_id", "known_report", "report", "files")
            .agg(F.sum("weight").alias("votes"))
            .groupBy("file_id", "known_report")
            .agg(
                top_candidate["report"].alias("suggested_report"),
                (top_candidate["votes"] / F.greatest(F.sum("votes"), F.lit(1))).alias(
                    "confidence"
                ),
            )
        )


def accuracy_by_report(suggestions_df: DataFrame) -> DataFrame:
    """Return the file count, number of correct suggestions and accuracy for each known report type."""
    known_report = F.col("known_report")
    return (
        suggestions_df.filter(known_report.isNotNull())
        .groupBy(known_report)
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.col("suggested_report") == known_report).alias("correct"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("files"))
    )


def _extract_features(sheet_rows_df: DataFrame) -> DataFrame:
    """Return each file's distinct hashed features. Row indexes are exact near the top and log-bucketed after that."""
    row_idx = F.col("row_idx")
    text = F.col("cell.text")
    row_bucket = F.when(row_idx < _EXACT_ROWS, row_idx).otherwise(
        _EXACT_ROWS + F.log2(row_idx).cast("int")
    )
    features = F.array(
        F.when(F.col("col") > 0, None).otherwise(F.xxhash64(F.lit("sheet"), "sheet")),
        F.when(text.isNotNull(), F.xxhash64(F.lit("place"), "band", "col")),
        F.when(
            F.col("cell.kind") == "text",
            F.xxhash64(F.lit("wording"), F.regexp_replace(strip(text), r"\d+", "0")),
        ),
    )
    return (
        sheet_rows_df.select(
            "file_id",
            "sheet",
            row_bucket.alias("band"),
            F.posexplode_outer("cells").alias("col", "cell"),
        )
        .select("file_id", F.explode(features).alias("feature"))
        .filter(F.col("feature").isNotNull())
        .distinct()
    )


def _compute_feature_votes(
    features_df: DataFrame, class_counts_df: DataFrame
) -> DataFrame:
    """Compute each feature's ``votes`` for the report types that contain it, once per held-out label."""

    def compute_held_out_rate(class_stats: Column) -> Column:
        held_out_count = (
            class_stats["report"].eqNullSafe(F.col("known_report")).cast("int")
        )
        file_count = class_stats["size"] - held_out_count
        feature_count = class_stats["seen"] - held_out_count
        return F.struct(
            class_stats["report"].alias("report"),
            file_count.alias("files"),
            (feature_count / (file_count + 1)).alias("rate"),
        )

    def compute_vote(class_rate: Column) -> Column:
        weight = (
            class_rate["rate"] ** 2
            * (class_rate["rate"] / F.col("all_rates")) ** 4
            * _VOTE_SCALE
        ).cast("long")
        return F.struct(
            class_rate["report"].alias("report"),
            class_rate["files"].alias("files"),
            weight.alias("weight"),
        )

    class_stats = F.struct(F.col("known_report").alias("report"), "seen", "size")
    rate_sum = F.aggregate("rates.rate", F.lit(0.0), lambda acc, rate: acc + rate)
    return (
        features_df.groupBy("feature", "known_report")
        .agg(F.count("*").alias("seen"))
        .join(class_counts_df, "known_report", "left")
        .groupBy("feature")
        .agg(F.sort_array(F.collect_list(class_stats)).alias("counts"))
        .withColumn("known_report", F.explode("counts.report"))
        .withColumn(
            "rates",
            F.filter(
                F.transform("counts", compute_held_out_rate),
                lambda class_rate: class_rate["rate"] > 0,
            ),
        )
        # The explode makes Spark sum the rates once rather than for each vote.
        .withColumn("all_rates", F.explode(F.array(rate_sum)))
        .select(
            "feature", "known_report", F.transform("rates", compute_vote).alias("votes")
        )
    )


def _compute_prior_votes(files_df: DataFrame, class_counts_df: DataFrame) -> DataFrame:
    """Add zero-weight votes so that files with no matching features fall back to the most frequent report type.

    Only the top two types are needed, since holding out one file can at most promote the second most frequent.
    """
    votes = []
    for report_name, file_count in class_counts_df.orderBy(
        "size", "known_report", ascending=False
    ).limit(2).collect() or [(None, 0)]:
        report = F.lit(report_name).cast("string")
        other_file_count = file_count - F.col("known_report").eqNullSafe(report).cast(
            "long"
        )
        votes.append(
            F.struct(
                report.alias("report"),
                other_file_count.alias("files"),
                F.lit(0).cast("long").alias("weight"),
            )
        )
    return files_df.withColumn("votes", F.array(*votes))
