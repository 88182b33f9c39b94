"""Near-duplicate detection by cosine similarity, with an int8 prefilter and float64 verification.

Identical vectors are deduplicated, then each label is partitioned into tiles of bounded size. Each unit vector ``u``
is quantised as ``scale * codes`` and stored with the norm ``e`` of its quantisation error. By the Cauchy-Schwarz
inequality, the true cosine of two vectors exceeds their quantised dot product by at most ``e1 + e2 + e1 * e2``, so a
pair can be safely pruned if its dot product plus that bound is below the threshold. The result is exact; the cost is
quadratic in the number of distinct vectors per label and is distributed evenly across tile pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.llm.arrays import union_edges
from sheetmill.llm.components import with_component_ids
from sheetmill.llm.text import repartition_small_file
from sheetmill.operators.hot_keys import salted_join, with_group_totals
from sheetmill.runtime import ScratchSpace, checkpoint_df, task_count

_TILE_SCHEMA = """family bigint, number bigint, tiles bigint, tile struct<nodes binary, copies binary, vectors binary,
    codes binary, scales binary, errors binary>"""
_LINKS_SCHEMA = "node bigint, root bigint, links bigint"
_MAX_INT8_CODE = 127
# Allows for float32 rounding error when evaluating the upper bound.
_TOLERANCE = 1e-5
_VALUES_PER_BATCH = 1 << 20


class Tile(NamedTuple):
    """A block of distinct vectors with their node ids, source row counts and quantised representation."""

    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def embedding_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group near-duplicate embeddings within each label at a cosine similarity of at least 0.93.

    Returns each vector's link count, component id and ``kept`` flag, and writes them to ``output`` if provided.
    """
    groups = group_by_cosine(
        repartition_small_file(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    )
    if output:
        groups.write.parquet(output)
    return groups


def group_by_cosine(
    embeddings: DataFrame, threshold: float = 0.93, tile_size: int = 4096
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each input row of ``vec_id, label, embedding``.

    Two rows are linked if they share a label and dimension and their cosine similarity is at least ``threshold``.
    ``n_links`` counts a row's direct links, ``component_id`` is the minimum id in its connected component, and
    ``kept`` flags the row with that id. A row has no links if its label is null or its vector is null, empty, all
    zeros or contains a null or non-finite value. Duplicate rows link to each other, null ids are skipped when taking
    the minimum, empty input produces empty output, and extra columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must lie between -1 and 1")
    dedup_key = F.unhex(F.md5(F.to_json(F.struct("label", "embedding"))))
    keyed = embeddings.select(
        "vec_id", "label", "embedding", dedup_key.alias("identity")
    )
    deduplicated = (
        keyed.filter(F.col("label").isNotNull())
        .filter(F.exists("embedding", lambda value: value != 0))
        .filter(
            F.forall(
                "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
            )
        )
        .groupBy("identity")
        .agg(
            F.first("label").alias("label"),
            F.first("embedding").alias("embedding"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    with ScratchSpace(embeddings.sparkSession) as scratch:
        deduplicated = scratch.save(deduplicated)
        tiles = scratch.save(_build_tiles(deduplicated, tile_size))
        matches = scratch.save(
            _build_tile_pairs(tiles).mapInArrow(
                partial(_search_tile_pairs, threshold=threshold), _LINKS_SCHEMA
            )
        )
        edges = matches.select(F.col("node").alias("a"), F.col("root").alias("b"))
        groups = checkpoint_df(
            with_component_ids(deduplicated.drop("label", "embedding"), edges)
            .join(
                matches.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .select(
                "identity",
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                "component_id",
            )
        )
    joined = salted_join(
        checkpoint_df(keyed.select("vec_id", "identity")),
        groups,
        ["identity"],
        "vec_id",
    ).select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    return joined.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """L2-normalise and quantise each vector, returning its int8 codes, scale and quantisation error norm."""
    scaled = _to_scaled_float64(vectors)
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / _MAX_INT8_CODE
    codes = np.rint(unit_vectors / scales).astype(np.int8)
    return codes, scales.ravel(), np.linalg.norm(unit_vectors - scales * codes, axis=1)


def find_candidate_pairs(
    left: Tile, right: Tile, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in bounded batches, the indices of pairs whose quantised cosine upper bound meets the threshold."""
    # BLAS routines need floats. Choose a dtype that represents every int8 dot product exactly.
    dtype = (
        np.float32 if left.codes.shape[1] * _MAX_INT8_CODE**2 < 2**24 else np.float64
    )
    right_codes = right.codes.astype(dtype).T
    right_scales = right.scales.astype(dtype)
    right_margins = (1 + right.errors).astype(dtype)
    batch_size = max(1, _VALUES_PER_BATCH // len(right.nodes))
    for start in range(0, len(left.nodes), batch_size):
        chunk = slice(start, start + batch_size)
        upper_bounds = left.codes[chunk].astype(dtype) @ right_codes
        upper_bounds *= np.outer(left.scales[chunk].astype(dtype), right_scales)
        upper_bounds += np.outer((1 + left.errors[chunk]).astype(dtype), right_margins)
        left_idx, right_idx = np.divmod(
            np.flatnonzero(upper_bounds >= 1 + threshold - _TOLERANCE), len(right.nodes)
        )
        yield start + left_idx, right_idx


def find_similar_pairs(
    left: Tile, right: Tile, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs whose float64 cosine meets the threshold. Pairs within one tile are yielded only once."""
    left_vectors = _to_scaled_float64(left.vectors)
    right_vectors = _to_scaled_float64(right.vectors)
    left_norms = np.linalg.norm(left_vectors, axis=1)
    right_norms = np.linalg.norm(right_vectors, axis=1)
    batch_size = max(1, _VALUES_PER_BATCH // left_vectors.shape[1])
    for candidates in find_candidate_pairs(left, right, threshold):
        pairs = np.column_stack(candidates)
        pairs = pairs[pairs[:, 0] < pairs[:, 1]] if left is right else pairs
        for start in range(0, len(pairs), batch_size):
            left_idx, right_idx = pairs[start : start + batch_size].T
            dot_products = np.einsum(
                "ij,ij->i", left_vectors[left_idx], right_vectors[right_idx]
            )
            is_similar = (
                dot_products / (left_norms[left_idx] * right_norms[right_idx])
                >= threshold
            )
            yield left_idx[is_similar], right_idx[is_similar]


def _to_scaled_float64(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two, keeping squares in range without changing cosines."""
    vectors_f64 = vectors.astype(np.float64)
    return np.ldexp(
        vectors_f64, -np.frexp(np.abs(vectors_f64).max(axis=1, keepdims=True))[1]
    )


def _build_tiles(deduplicated: DataFrame, tile_size: int) -> DataFrame:
    """Return one row per tile. ``family`` identifies a (label, dimension) group and ``tiles`` is its tile count."""
    with_width = deduplicated.select(
        "node", "copies", "label", "embedding", F.size("embedding").alias("width")
    )
    aggregates = [
        F.min("node").alias("family"),
        F.ceil(F.count("*") / tile_size).alias("tiles"),
    ]
    return (
        with_group_totals(with_width, ["label", "width"], aggregates, "node")
        .select(
            "family",
            F.pmod(F.xxhash64("node"), "tiles").alias("number"),
            "tiles",
            "node",
            "copies",
            "embedding",
        )
        .groupBy("family", "number")
        .applyInArrow(_pack_tile, _TILE_SCHEMA)
    )


def _pack_tile(members: pa.Table) -> pa.Table:
    vectors = members["embedding"].combine_chunks().flatten()
    vectors = (
        vectors
        if pa.types.is_floating(vectors.type)
        else vectors.cast(pa.float64(), safe=False)
    )
    vectors = vectors.to_numpy().reshape(members.num_rows, -1)
    tile = Tile(
        members["node"].to_numpy(),
        members["copies"].to_numpy(),
        vectors,
        *quantise(vectors),
    )
    packed = pa.StructArray.from_arrays(
        [[values.tobytes()] for values in tile], Tile._fields
    )
    return (
        members.select(["family", "number", "tiles"])
        .slice(0, 1)
        .append_column("tile", packed)
    )


def _unpack_tile(packed: dict[str, bytes]) -> Tile:
    nodes, copies = (
        np.frombuffer(packed[name], np.int64) for name in ("nodes", "copies")
    )
    codes = np.frombuffer(packed["codes"], np.int8).reshape(len(nodes), -1)
    vectors = np.frombuffer(
        packed["vectors"], f"f{len(packed['vectors']) // codes.size}"
    ).reshape(codes.shape)
    return Tile(
        nodes,
        copies,
        vectors,
        codes,
        np.frombuffer(packed["scales"]),
        np.frombuffer(packed["errors"]),
    )


def _build_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Return each tile pair in a family once, joining every tile to itself and the next half of the tiles in a ring."""
    num_tiles = F.col("tiles")
    tile_idx = F.col("number")
    offset = F.col("step")
    return (
        tiles.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.floor(num_tiles / 2)))
        )
        .filter((2 * offset < num_tiles) | (tile_idx < offset))
        .select(
            "family",
            ((tile_idx + offset) % num_tiles).alias("number"),
            (offset == 0).alias("same"),
            "tile",
        )
        .withColumnRenamed("tile", "visitor")
        # Rows are few but expensive to process, so the partition count must not depend on data size.
        .repartition(task_count(tiles.sparkSession), "family", "number")
        .join(tiles.hint("merge"), ["family", "number"])
        .select("same", "visitor", "tile")
    )


def _search_tile_pairs(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each tile pair, yield one row per linked vector with its link count and union-find root within that pair."""
    for batch in batches:
        for is_self_pair, packed_left, packed_right in zip(*batch.columns):
            left = _unpack_tile(packed_left.as_py())
            right = left if is_self_pair.as_py() else _unpack_tile(packed_right.as_py())
            nodes = np.concatenate([left.nodes, right.nodes])
            right_offset = 0 if right is left else len(left.nodes)
            roots = np.arange(len(nodes))
            link_counts = np.zeros(len(nodes), np.int64)
            for left_idx, right_idx in find_similar_pairs(left, right, threshold):
                np.add.at(link_counts, left_idx, right.copies[right_idx])
                np.add.at(link_counts, right_offset + right_idx, left.copies[left_idx])
                union_edges(roots, left_idx, right_offset + right_idx)
            linked = np.flatnonzero(link_counts)
            yield pa.record_batch(
                {
                    "node": nodes[linked],
                    "root": nodes[roots[linked]],
                    "links": link_counts[linked],
                }
            )
