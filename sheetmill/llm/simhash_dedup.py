"""Find near-duplicate documents using SimHash and a hierarchical index in Gray code order.

Fingerprints that are adjacent in Gray order share many bits. Each index node covers a contiguous range of them and
stores their common bits as a mask and a pattern. A child's common bits include its parent's, so the Hamming distance
between two nodes never decreases during descent, and the pair can be pruned once it exceeds the threshold (Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

Fingerprints are indexed under ``max_distance + 1`` bit rotations, each with a different prefix. Any matching pair has
identical prefixes in at least one rotation, so the index requires an exact match on the prefix.

Spark sorts the distinct fingerprints by rotation and Gray rank and range-partitions them into equal-sized blocks. The
upper levels of the index are small tables summarizing the common bits of blocks and ranges of blocks. Joining them from
the root down yields the candidate block pairs, typically each block with itself and with the next. Tasks then search
each pair with a :class:`GrayTree`. The search is exact, and duplicate fingerprints are indexed only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.llm.arrays import union_edges
from sheetmill.llm.components import with_component_ids
from sheetmill.llm.text import (
    ascii_lower,
    to_signed_int64,
    simhash,
    split_on_whitespace,
    repartition_small_file,
)
from sheetmill.operators.hot_keys import salted_join
from sheetmill.runtime import ScratchSpace, checkpoint_df

GRAY_SHIFTS = (1, 2, 4, 8, 16, 32)

_BLOCK_SCHEMA = "block bigint, rotation bigint, first bigint, last bigint, ones bigint, zeros bigint, members binary"
# Each upper-level node has 2 ** _LEVEL_BITS children.
_LEVEL_BITS = 4
_LEAF_SIZE = 8
_PAIRS_PER_BATCH = 1 << 14


def simhash_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its group, also writing to ``output`` if set."""
    docs = repartition_small_file(spark.read.parquet(f"{data_dir}/documents.parquet"))
    groups = group_by_simhash(docs).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
    if output:
        groups.write.parquet(output)
    return groups


def simhash_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id, fingerprint``, with the bits set in more than half of the XXH64 hashes of a text's shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words is
    a single shingle. A null text or one without words has fingerprint 0.
    """
    words = F.col("words")

    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(
            F.concat_ws(
                " ", *(F.get(words, start + offset) for offset in range(shingle_words))
            )
        )

    lower_text = ascii_lower(F.col("text"))
    words_df = docs.select(
        "doc_id",
        F.hash("text").alias("version"),
        split_on_whitespace(lower_text).alias("words"),
    )
    num_shingles = F.greatest(
        F.size(words) - (shingle_words - 1), F.least(F.size(words), F.lit(1))
    )
    exploded_fingerprint = F.explode(
        F.array_repeat("fingerprint", F.col("copies").cast("int"))
    )
    fingerprints = simhash(words_df, ["doc_id", "version"], num_shingles, hash_shingle)
    return fingerprints.select("doc_id", exploded_fingerprint.alias("fingerprint"))


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 1 << 20,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id, fingerprint, component_id`` for each ``doc_id, text`` row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and ``component_id`` is
    the smallest id in the connected component. Null and empty texts are matched like any others. Duplicate rows get the
    same result, null ids are ignored when taking the minimum, empty input yields no rows, and other columns are
    ignored. A task holds two blocks of about ``block_size`` fingerprints at a time.
    """
    return group_fingerprints(
        checkpoint_df(simhash_documents(docs, shingle_words)), max_distance, block_size
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, block_size: int = 1 << 20
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id, fingerprint``."""
    with ScratchSpace(fingerprints.sparkSession) as scratch:
        distinct_df = fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id")
        )
        distinct_df = scratch.save(distinct_df)
        blocks = scratch.save(build_gray_blocks(distinct_df, max_distance, block_size))
        pairs = find_candidate_block_pairs(blocks, max_distance)
        for side in "ab":
            members = blocks.select("block", "rotation", "members").toDF(
                side, f"{side}_rotation", f"{side}_members"
            )
            pairs = pairs.join(members.hint("merge"), side)
        edges = pairs.mapInArrow(
            partial(_search_block_pairs, max_distance=max_distance),
            "a bigint, b bigint",
        )
        groups = with_component_ids(distinct_df, edges).select(
            F.col("node").alias("fingerprint"), "component_id"
        )
        groups = checkpoint_df(groups)
    return salted_join(fingerprints, groups, ["fingerprint"], "doc_id")


def build_gray_blocks(
    distinct_df: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Partition all rotations of the fingerprints in ``node`` into blocks, returning one row per block.

    Each row has the ``rotation``, the rotated ``members`` in Gray order, masks of their common ``ones`` and ``zeros``,
    and the ``first`` and ``last`` prefix keys, which are ordered by rotation and then Gray rank.
    """
    lead = _prefix_bits(max_distance)
    node = F.col("node")
    rotation = F.col("rotation")
    rank = F.col("rank")
    rotations = [i * lead for i in range(max_distance + 1)] if lead else [0]
    wrapped_bits = F.call_function("shiftrightunsigned", node, -rotation)
    rotated = F.call_function("shiftleft", node, rotation).bitwiseOR(wrapped_bits)
    ranked_df = distinct_df.select(node, F.explode(F.lit(rotations)).alias("rotation"))
    ranked_df = ranked_df.withColumns({"node": rotated, "rank": rotated})
    for shift in GRAY_SHIFTS:
        ranked_df = ranked_df.withColumn(
            "rank", rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
        )
    sort_keys = rotation, rank.bitwiseXOR(to_signed_int64(1 << 63))
    parallelism = distinct_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(len(rotations) * distinct_df.count() / block_size), parallelism
    )
    return (
        ranked_df.repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(F.spark_partition_id().alias("range"), rotation, node)
        .mapInArrow(partial(_pack_blocks, lead=lead), _BLOCK_SCHEMA)
    )


def find_candidate_block_pairs(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return block pairs ``a, b`` that share a prefix and whose common bits are within ``max_distance``."""
    last_block = blocks.agg(F.max("block")).first()[0] or 0
    diff_bits = (
        F.col("a_ones")
        .bitwiseAND(F.col("b_zeros"))
        .bitwiseOR(F.col("a_zeros").bitwiseAND(F.col("b_ones")))
    )
    prefixes_overlap = (F.col("a") <= F.col("b")) & (
        F.col("b_first") <= F.col("a_last")
    )
    aggregations = {
        "ones": F.bit_and,
        "zeros": F.bit_and,
        "first": F.min,
        "last": F.max,
    }
    pairs = blocks.sparkSession.range(1, numPartitions=1).select(
        F.col("id").alias("a"), F.col("id").alias("b")
    )
    for shift in reversed(range(0, last_block.bit_length(), _LEVEL_BITS)):
        nodes = (
            blocks.groupBy(F.shiftright("block", shift).alias("node"))
            .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()))
            .select(F.shiftright("node", _LEVEL_BITS), "node", *aggregations)
        )
        for side in "ab":
            children = nodes.toDF(
                "parent", side, *(f"{side}_{name}" for name in aggregations)
            )
            pairs = (
                pairs.withColumnRenamed(side, "parent")
                .join(children, "parent")
                .drop("parent")
            )
        pairs = pairs.filter(
            prefixes_overlap & (F.bit_count(diff_bits) <= max_distance)
        ).select("a", "b")
    return pairs


def _prefix_bits(max_distance: int) -> int:
    return min(64 // (max_distance + 1), 32)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], lead: int
) -> Iterator[pa.RecordBatch]:
    """Pack a range partition into one block per rotation. ``lead`` is the prefix length in bits."""
    if non_empty_batches := [batch for batch in batches if batch.num_rows]:
        partition_ids, rotations, nodes = (
            col.to_numpy() for col in pa.Table.from_batches(non_empty_batches).columns
        )
        for rotation in np.unique(rotations).tolist():
            members = nodes[rotations == rotation]
            block = {
                "block": int(partition_ids[0]) + rotation // max(lead, 1),
                "rotation": rotation,
            }
            for field, rank in zip(
                ["first", "last"], gray_ranks(members[[0, -1]].view(np.uint64)).tolist()
            ):
                block[field] = rotation << 32 | rank >> 64 - lead
            block |= {
                "ones": np.bitwise_and.reduce(members),
                "zeros": np.bitwise_and.reduce(~members),
            }
            yield pa.RecordBatch.from_pylist([block | {"members": members.tobytes()}])


def _search_block_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each block pair's matches, which preserves connectivity with fewer edges."""
    for pair in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        is_same_block = pair["a"] == pair["b"]
        rotation = pair["a_rotation"]
        left = GrayTree(np.frombuffer(pair["a_members"], np.uint64))
        right = (
            left
            if is_same_block
            else GrayTree(np.frombuffer(pair["b_members"], np.uint64))
        )
        rotated = np.concatenate([left.fingerprints, right.fingerprints])
        nodes = (rotated >> rotation | rotated << -rotation % 64).view(np.int64)
        roots = np.arange(len(nodes))
        right_offset = 0 if is_same_block else len(left.fingerprints)
        for left_idx, right_idx in left.near_pairs(
            right, max_distance, _prefix_bits(max_distance)
        ):
            union_edges(roots, left_idx, right_offset + right_idx)
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def gray_ranks(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned fingerprint in reflected Gray code order."""
    ranks = fingerprints.copy()
    for shift in GRAY_SHIFTS:
        ranks ^= ranks >> shift
    return ranks


class GrayTree:
    """A tree index over distinct unsigned fingerprints that are already sorted by Gray rank. Node 0 is the root."""

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints
        levels = list(_iter_tree_levels(gray_ranks(fingerprints)))
        self.starts, self.ends = map(np.concatenate, zip(*levels))
        self.is_leaf = self.ends - self.starts <= _LEAF_SIZE
        # A leaf is its own only child, so traversal stays on it while descending the other tree.
        self.children = np.column_stack(
            [np.arange(len(self.starts)), np.full(len(self.starts), -1)]
        )
        self.children[~self.is_leaf] = np.arange(1, len(self.starts)).reshape(-1, 2)
        padded = np.append(fingerprints, fingerprints[-1])
        ranges = [np.column_stack(level).ravel() for level in levels]
        self.patterns = np.concatenate(
            [np.bitwise_and.reduceat(padded, bounds)[::2] for bounds in ranges]
        )
        self.masks = self.patterns | ~np.concatenate(
            [np.bitwise_or.reduceat(padded, bounds)[::2] for bounds in ranges]
        )
        self.members = fingerprints[
            np.minimum(
                self.starts[:, None] + np.arange(_LEAF_SIZE), self.ends[:, None] - 1
            )
        ]

    def near_pairs(
        self, other: GrayTree, max_distance: int, lead: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of indices into both trees for all fingerprint pairs within ``max_distance``.

        A pair may be yielded more than once. In a self-join, each pair appears in at least one of its two orders.
        Pairs that differ in their first ``lead`` bits may be omitted.
        """
        stack = [(np.zeros(1, np.intp), np.zeros(1, np.intp))]
        while stack:
            left, right = stack.pop()
            diff_bits = (
                (self.patterns[left] ^ other.patterns[right])
                & self.masks[left]
                & other.masks[right]
            )
            is_candidate = (np.bitwise_count(diff_bits) <= max_distance) & (
                diff_bits <= 2 ** (64 - lead) - 1
            )
            left = left[is_candidate]
            right = right[is_candidate]
            is_leaf_pair = self.is_leaf[left] & other.is_leaf[right]
            yield self._compare_leaves(
                other, left[is_leaf_pair], right[is_leaf_pair], max_distance
            )
            left = np.repeat(self.children[left[~is_leaf_pair]], 2)
            right = np.tile(other.children[right[~is_leaf_pair]], 2).ravel()
            keep_mask = (left >= 0) & (right >= 0)
            if other is self:
                keep_mask &= self.starts[left] <= self.starts[right]
            left, right = left[keep_mask], right[keep_mask]
            for start in range(0, len(left), _PAIRS_PER_BATCH):
                stack.append(
                    (
                        left[start : start + _PAIRS_PER_BATCH],
                        right[start : start + _PAIRS_PER_BATCH],
                    )
                )

    def _compare_leaves(
        self, other: GrayTree, left: np.ndarray, right: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        is_match = (
            np.bitwise_count(
                self.members[left][:, :, None] ^ other.members[right][:, None, :]
            )
            <= max_distance
        )
        pair_idx, left_offsets, right_offsets = np.unravel_index(
            np.flatnonzero(is_match), is_match.shape
        )
        return self._index(left[pair_idx], left_offsets), other._index(
            right[pair_idx], right_offsets
        )

    def _index(self, leaves: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.minimum(self.starts[leaves] + offsets, self.ends[leaves] - 1)


def _iter_tree_levels(ranks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node start and end offsets level by level. A node splits on the highest bit where its ranks differ."""
    starts = np.array([0])
    ends = np.array([len(ranks)])
    while len(starts):
        yield starts, ends
        is_internal = ends - starts > _LEAF_SIZE
        starts = starts[is_internal]
        ends = ends[is_internal]
        diff_bits = ranks[starts] ^ ranks[ends - 1]
        for shift in GRAY_SHIFTS:
            diff_bits |= diff_bits >> shift
        split_points = np.searchsorted(ranks, ranks[ends - 1] & ~(diff_bits >> 1))
        starts = np.column_stack([starts, split_points]).ravel()
        ends = np.column_stack([split_points, ends]).ravel()
