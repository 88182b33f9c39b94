"""Check that Spark task sizes stay bounded regardless of the number of sheet rows."""

from sheetmill.plans.batch import load_workbooks
from sheetmill.runtime import ScratchSpace
from tests.support.running import setting

SHUFFLED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SCANNED = "spark.sql.files.maxPartitionBytes"


def get_partition_size_settings(spark):
    return tuple(
        int(spark.conf.get(key).removesuffix("b")) for key in (SHUFFLED, SCANNED)
    )


def test_rebalance_splits_large_table_across_tasks(spark):
    with setting(
        spark, "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
    ), ScratchSpace(spark) as scratch:
        df = spark.range(0, 600_000, 1, 20).selectExpr(
            "'one' AS table_id", "sha2(string(id), 256) AS text"
        )
        saved_df = scratch.with_small_tasks().save(
            df.hint("rebalance", "table_id"), partition_by=["table_id"]
        )
        assert saved_df.count() == 600_000 and len(saved_df.inputFiles()) >= 4


def test_window_task_count_scales_with_input_size(spark):
    def get_max_rows_per_task(row_count):
        df = scratch.save(
            spark.range(0, row_count, 1, 8).selectExpr("sha2(string(id), 256) AS text")
        )
        windowed_df = df.selectExpr(
            "text", "count(*) OVER (PARTITION BY text) AS copies"
        )
        saved_df = scratch.with_small_tasks(df).save(windowed_df)
        return (
            saved_df.groupBy("_metadata.file_path")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )

    with setting(spark, "spark.sql.shuffle.partitions", "2"), ScratchSpace(
        spark
    ) as scratch:
        assert (
            get_max_rows_per_task(100_000) < 150_000
            and get_max_rows_per_task(600_000) < 150_000
        )


def test_unknown_input_size_preserves_caller_shuffle_partitions(spark):
    df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "text string")
    with ScratchSpace(spark) as scratch:
        assert (
            scratch.with_small_tasks(df).spark.conf.get("spark.sql.shuffle.partitions")
            == "8"
        )


def test_preserves_smaller_partition_size_set_by_caller(spark):
    with setting(spark, SHUFFLED, "1m"), ScratchSpace(spark) as scratch:
        assert get_partition_size_settings(scratch.with_small_tasks().spark) == (
            1 << 20,
            16 << 20,
        )
