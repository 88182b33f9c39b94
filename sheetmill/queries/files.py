"""Jobs that list, fetch, decode, route and group uploaded objects."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetmill.functions import extract_report_name
from sheetmill.operators.hot_keys import with_group_totals
from sheetmill.runtime import (
    ScratchSpace,
    broadcast_config_if_small,
    checkpoint_df,
    escape_glob,
    new_temp_path,
    ensure_min_partitions,
)
from sheetmill.sources.objects import decode_events, decode_workbooks, list_spreadsheets
from sheetmill.sources.tables import SCHEMAS

_NUM_SALT_BUCKETS = 4096


def file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending spreadsheets under each carrier's input prefix without reading their content."""
    objects_df = spark.read.schema(SCHEMAS["workbooks"]).parquet(
        f"{data_dir}/workbooks.parquet"
    )
    return list_spreadsheets(objects_df).select(
        "file_id",
        "carrier_id",
        "object_key",
        "file_name",
        "extension",
        "batch_eligible",
        "size_bytes",
        "modified_at",
    )


def file_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's MD5 fingerprint and download status."""
    objects_df = spark.read.schema(SCHEMAS["workbooks"]).parquet(
        f"{data_dir}/workbooks.parquet"
    )
    fetched_bytes = F.octet_length("content").cast("long")
    return objects_df.select(
        "file_id",
        "size_bytes",
        "modified_at",
        F.coalesce("content_type", F.lit("unknown")).alias("content_type"),
        fetched_bytes.alias("fetched_bytes"),
        F.md5("content").alias("fingerprint"),
        F.when(F.col("content").isNull(), "failed")
        .when(fetched_bytes != F.col("size_bytes"), "incomplete")
        .otherwise("ok")
        .alias("status"),
    )


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-empty workbook cells. Unreadable workbooks and malformed sheets are written as issues."""
    objects_df = spark.read.schema(SCHEMAS["workbooks"]).parquet(
        f"{data_dir}/workbooks.parquet"
    )
    output_dir = new_temp_path(spark, "workbook_scan")
    decoded_df = decode_workbooks(ensure_min_partitions(objects_df))
    decoded_df.write.parquet(f"{output_dir}/decoded")
    decoded_df = spark.read.schema(decoded_df.schema).parquet(
        escape_glob(f"{output_dir}/decoded")
    )
    decoded_df.filter(F.col("error").isNotNull()).select(
        "file_id", "sheet", "error"
    ).write.parquet(f"{output_dir}/issues")
    return (
        decoded_df.filter(F.col("row_idx").isNotNull())
        .select(
            "file_id",
            "sheet",
            "row_idx",
            F.posexplode("cells").alias("col_idx", "cell"),
        )
        .filter(F.col("cell.text").isNotNull())
        .select("file_id", "sheet", "row_idx", "col_idx", "cell.*")
        .withColumnRenamed("text", "cell_text")
    )


def normalize_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each upload's file name to its report name."""
    objects_df = spark.read.schema(SCHEMAS["workbooks"]).parquet(
        f"{data_dir}/workbooks.parquet"
    )
    file_name = F.substring_index("object_key", "/", -1)
    return objects_df.select(
        "file_id",
        file_name.alias("file_name"),
        extract_report_name(file_name).alias("clean_name"),
    )


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each upload to its configured report. Unmatched uploads are also written to a reject list."""
    objects_df = spark.read.schema(SCHEMAS["workbooks"]).parquet(
        f"{data_dir}/workbooks.parquet"
    )
    table_specs_df = spark.read.schema(SCHEMAS["table_specs"]).parquet(
        f"{data_dir}/table_specs.parquet"
    )
    reports_df = table_specs_df.groupBy("report").agg(
        F.size(F.collect_set("sheet")).alias("sheet_count"),
        F.count("*").cast("int").alias("spec_count"),
    )
    routed_df = (
        objects_df.withColumn(
            "clean_name", extract_report_name(F.substring_index("object_key", "/", -1))
        )
        .join(
            broadcast_config_if_small(reports_df),
            F.col("clean_name") == F.col("report"),
            "left",
        )
        .withColumn("routed", F.col("report").isNotNull())
        .fillna({"sheet_count": 0, "spec_count": 0})
    )
    rejects_df = routed_df.filter(~F.col("routed")).select(
        "file_id", "carrier_id", "object_key", "clean_name"
    )
    rejects_df.write.parquet(f"{new_temp_path(spark, 'route_files')}/rejects")
    return routed_df.select(
        "file_id", "carrier_id", "report", "routed", "sheet_count", "spec_count"
    )


def arrival_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the object referenced by each arrival event, deduplicating repeated events."""
    events_df = spark.read.schema(SCHEMAS["arrival_events"]).parquet(
        f"{data_dir}/arrival_events.parquet"
    )
    return decode_events(events_df).drop("event_time").distinct()


def reupload_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group uploads with their other versions and renamed copies, and identify the latest in each group."""
    objects_df = spark.read.schema(SCHEMAS["workbooks"]).parquet(
        f"{data_dir}/workbooks.parquet"
    )
    return group_related_uploads(objects_df)


def group_related_uploads(objects_df: DataFrame) -> DataFrame:
    """Return ``file_id, carrier_id, family_id, family_size, current_file_id`` for every object.

    Two uploads from the same carrier are linked if they share an object key or identical, non-empty content. A
    family is a connected component of this graph. Its id is its smallest file id, and its latest upload is current.
    """
    with ScratchSpace(objects_df.sparkSession) as scratch:
        # All versions of an object key map to the same node, so edges are only needed for shared content.
        uploads_df = scratch.save(
            objects_df.select(
                "file_id",
                "carrier_id",
                "modified_at",
                F.concat("carrier_id", F.lit("/"), "object_key").alias("node"),
                F.when(
                    F.octet_length("content") > 0, F.unhex(F.sha2("content", 256))
                ).alias("digest"),
            )
        )
        # Link nodes with the same digest as a salted two-level star to avoid generating all pairs.
        digest_window = Window.partitionBy("carrier_id", "digest")
        salted_window = Window.partitionBy(
            "carrier_id", "digest", F.pmod(F.xxhash64("a"), F.lit(_NUM_SALT_BUCKETS))
        )
        bucket_edges_df = (
            uploads_df.filter(F.col("digest").isNotNull())
            .select("carrier_id", "digest", F.col("node").alias("a"))
            .distinct()
            .withColumn("b", F.min("a").over(salted_window))
        )
        hub_edges_df = bucket_edges_df.filter(F.col("a") == F.col("b")).select(
            "a", F.min("a").over(digest_window).alias("b")
        )
        components_df = connected_components(
            bucket_edges_df.select("a", "b").union(hub_edges_df), scratch
        )
        members_df = checkpoint_df(
            uploads_df.join(components_df, "node", "left").select(
                "file_id",
                "carrier_id",
                "modified_at",
                F.coalesce("component", "node").alias("component"),
            )
        )
    agg_exprs = [
        F.min("file_id").alias("family_id"),
        F.count("*").alias("family_size"),
        F.max(F.struct("modified_at", "file_id"))["file_id"].alias("current_file_id"),
    ]
    return with_group_totals(members_df, ["component"], agg_exprs, "file_id").drop(
        "modified_at", "component"
    )


def connected_components(edges_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``node, component`` for nodes linked to another by edges ``a, b``. The result is backed by ``scratch``.

    Each iteration contracts every node into its lowest-ranked neighbour and keeps only the remaining edges. With
    random ranks, any graph shrinks by a constant factor, so even a long chain converges in a logarithmic number of
    iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The first two
    iterations rank by node id, which is enough for the common case of stars centred on their smallest node.
    """
    a, b, mapping_dfs = F.col("a"), F.col("b"), []
    edges_df = scratch.save(edges_df.filter(a != b))
    for iteration in count():
        if edges_df.isEmpty():
            break
        rank = (
            F.xxhash64("other", F.lit(iteration)) if iteration >= 2 else F.col("other")
        )
        adjacency_df = edges_df.select(
            F.stack(F.lit(4), a, a, a, b, b, a, b, b).alias("node", "other")
        )
        mapping_df = scratch.save(
            adjacency_df.groupBy("node").agg(F.min_by("other", rank).alias("component"))
        )
        mapping_dfs.append(mapping_df)
        edges_df = scratch.save(
            edges_df.join(mapping_df.toDF("a", "to_a"), "a")
            .join(mapping_df.toDF("b", "to_b"), "b")
            .filter(F.col("to_a") != F.col("to_b"))
            .select(
                F.least("to_a", "to_b").alias("a"),
                F.greatest("to_a", "to_b").alias("b"),
            )
            .distinct()
        )
    if not mapping_dfs:
        return edges_df.toDF("node", "component")
    components_df = mapping_dfs.pop()
    for mapping_df in reversed(mapping_dfs):
        resolved_df = mapping_df.join(
            components_df.toDF("component", "final"), "component", "left"
        )
        components_df = resolved_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components_df
