"""Spark session setup, shared scratch directories and common job utilities."""

from __future__ import annotations

import math
import operator
import re
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetmill.functions import quoted

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 16
MAX_SETTINGS_ROWS = 10_000
MAX_CONFIG_BROADCAST_BYTES = 8 << 20
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
# For longer IN lists, Spark pushes only the min/max range down to Parquet.
MAX_PUSHDOWN_VALUES = 10

# Spark sizes partitions by compressed bytes, but sheet rows are at least ten times larger in memory.
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    "spark.sql.files.maxPartitionBytes": 16 << 20,
}
# Sheet rows are about four times larger in a shuffle than in Parquet.
STORED_BYTES_PER_TASK = 2 << 20

_SHUFFLE_PARTITION_CONF_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sheet rows compress well but are CPU-intensive to process, so even a small shuffle benefits from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A load runs many short queries, and streaming repeats them. These settings keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Jobs also run on any user-supplied session."""
    builder = SparkSession.builder.appName("sheetmill").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sheetmill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that it is computed once and survives executor loss.

    With ``spark.cleaner.referenceTracking.cleanCheckpoints``, Spark deletes the files once they are unreferenced.
    """
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class ScratchSpace:
    """Temporary directory for a job's intermediate tables, deleted when the context exits."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_temp_path(spark, "scratch")
        self._has_small_tasks = False

    def with_small_tasks(
        self, *inputs: DataFrame, limits: Mapping[str, int] = SMALL_PARTITION_CONF
    ) -> ScratchSpace:
        """Return a copy that shares this directory but uses small partitions, for highly compressible data.

        More data then means more tasks rather than larger ones, in jobs that write or read its tables. Spark coalesces
        small shuffle partitions but never splits them for an aggregate or a window, so the shuffle partition count is
        scaled to the size of ``inputs``.
        """
        scratch = copy(self)
        scratch.spark, scratch._has_small_tasks = (
            clone_session_with_limits(self.spark, limits),
            True,
        )
        min_partitions = math.ceil(
            sum(map(stored_bytes, inputs)) / STORED_BYTES_PER_TASK
        )
        for key in _SHUFFLE_PARTITION_CONF_KEYS:
            if configured := scratch.spark.conf.get(key):
                scratch.spark.conf.set(key, max(int(configured), min_partitions))
        return scratch

    def save(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize a DataFrame as Parquet, so it survives executor loss and the planner has size statistics."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        output_df = (
            rebind_to_session(self.spark, rows) if self._has_small_tasks else rows
        )
        output_df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(escape_glob(path))

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, folder = resolve_hadoop_path(self.spark, self._folder)
        file_system.delete(folder, True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage on this cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def stored_bytes(rows: DataFrame) -> int:
    """Estimate the size of a DataFrame's sources from plan statistics, ignoring unknown sizes. No job is run."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    unknown_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return sum(size for size in sizes if size != unknown_size)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions. Larger inputs are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from records via Arrow, so Spark knows its size and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )


def create_config_df(
    spark: SparkSession, records: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from configuration records, with a broadcast hint if it is small enough."""
    df = create_local_df(spark, records, schema)
    return F.broadcast(df) if len(records) <= MAX_SETTINGS_ROWS else df


def broadcast_config_if_small(config_df: DataFrame) -> DataFrame:
    """Mark a configuration table for broadcast if it is small enough. Larger tables fall back to a shuffle join."""
    arrow_table = config_df.limit(MAX_SETTINGS_ROWS + 1).toArrow()
    if (
        arrow_table.num_rows > MAX_SETTINGS_ROWS
        or arrow_table.nbytes > MAX_CONFIG_BROADCAST_BYTES
    ):
        return config_df
    return F.broadcast(
        config_df.sparkSession.createDataFrame(arrow_table, config_df.schema)
    )


def broadcast_if_few_rows(narrow_df: DataFrame) -> DataFrame:
    """Mark a DataFrame of narrow rows for broadcast if its row count is low. Otherwise fall back to a shuffle join."""
    is_small = narrow_df.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    return F.broadcast(narrow_df) if is_small else narrow_df


def build_pushdown_filter(keys_df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a predicate that keeps rows matching ``keys_df``, for Parquet data skipping by statistics and Bloom filters.

    Integer and string columns use an IN list if there are few values, and a min/max range otherwise. The predicate
    allows false positives, so an exact join must follow.
    """
    filter_cols = [
        quoted(name)
        for name, dtype in keys_df.dtypes
        if name in columns and dtype in ("int", "bigint", "string")
    ]
    key_rows = keys_df.select(*filter_cols).limit(MAX_PUSHDOWN_VALUES + 1).collect()
    if len(key_rows) <= MAX_PUSHDOWN_VALUES:
        predicates = [
            F.col(name).isin(list({row[i] for row in key_rows} - {None}))
            for i, name in enumerate(filter_cols)
        ]
    else:
        ranges = keys_df.select(
            *(F.array(F.min(name), F.max(name)) for name in filter_cols)
        ).first()
        predicates = [
            F.col(name).between(low, high)
            for name, (low, high) in zip(filter_cols, ranges)
        ]
    return reduce(operator.and_, predicates, F.lit(True))


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone the session with configuration overrides, leaving the original session unchanged."""
    clone = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        clone.conf.set(key, value)
    return clone


def clone_session_with_limits(
    spark: SparkSession, limits: Mapping[str, int]
) -> SparkSession:
    """Clone the session with size and count settings capped at ``limits``. Lower values are preserved."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    return clone_session(
        spark,
        {
            key: min(parse_bytes(spark.conf.get(key)), limit)
            for key, limit in limits.items()
        },
    )


def clone_non_ansi_session(spark: SparkSession) -> SparkSession:
    """Clone the session with ANSI mode off, so division by zero and invalid casts return null instead of failing."""
    return clone_session(spark, {"spark.sql.ansi.enabled": False})


def rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind a DataFrame to another session. Existing expressions keep the semantics of their original session."""
    view = f"sheetmill_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)
