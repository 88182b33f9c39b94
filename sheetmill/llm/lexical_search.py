"""Batch BM25 search that scans the corpus instead of building an index.

The terms of all queries (*items*) are compiled into one broadcast Aho-Corasick automaton. Each term is padded with a
space on both sides so that only whole terms match. The first pass collects term and document counts for the IDF
weights. The second pass scores each document against the items that contain its matched terms, and only each task's
top-k documents per item are shuffled. Scores use integer arithmetic, so they do not depend on summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetmill.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    segment_ids,
    run_starts,
    iter_slices,
)
from sheetmill.llm.text import ascii_lower, hash_stripe, repartition_small_file
from sheetmill.operators.hot_keys import with_exclusive_prefix_sums
from sheetmill.runtime import checkpoint_df, task_count

TOP_DOCUMENTS = 50
BLOCK_BYTES = 4 << 20

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Byte-level equivalent of the tokenisation rule: lowercase A-Z and map non-alphanumeric ASCII to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_SLICE_BYTES = 1 << 20
_SCORES_PER_BATCH = 1 << 18
# Task memory used by each of an item's top-k hits.
_BYTES_PER_HIT = 24
# Reserved indices in the term counts array for the document count and the total token count.
_DOCUMENTS, _ALL_TERMS = -2, -1


class Bm25Params(NamedTuple):
    """BM25 parameters for term frequency saturation (k1) and document length normalisation (b)."""

    k1_tenths: int = 20
    b_percent: int = 50


def find_benchmark_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top documents per benchmark item to surface contamination, writing to ``output`` if provided."""
    docs = repartition_small_file(spark.read.parquet(f"{data_dir}/documents.parquet"))
    ranked = rank_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    if output:
        ranked.write.parquet(output)
    return ranked


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = TOP_DOCUMENTS,
    bm25: Bm25Params = Bm25Params(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``item_id, rank, doc_id, score`` for each item's ``top`` documents by BM25 score.

    ``docs`` has columns ``doc_id, text`` and ``items`` has ``item_id, text``. Terms are runs of ASCII alphanumeric or
    non-ASCII characters, with A-Z lowercased, and are deduplicated per item. Only positive scores are returned; ties
    are broken by ``doc_id``, nulls last.

    Null and empty texts have no terms, so they never match or affect corpus statistics. If either input is empty, so
    is the result. Texts may be any length. Each row of ``docs`` is a separate document, including duplicates, whereas
    rows of ``items`` with the same id (including null) are merged into one item. Extra columns are ignored.

    Items are broadcast in blocks of about ``block_bytes``, and the corpus is scanned twice per block.
    """
    if top < 1:
        raise ValueError("at least one document must be asked for")
    corpus = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    item_blocks = checkpoint_df(_assign_blocks(items, top, block_bytes))
    block_ids = sorted(
        row.block for row in item_blocks.select("block").distinct().collect()
    ) or [0]
    ranked = (
        _rank_block(corpus, item_blocks.filter(F.col("block") == block_id), top, bm25)
        for block_id in block_ids
    )
    return reduce(DataFrame.union, ranked)


def _assign_blocks(items: DataFrame, top: int, block_bytes: int) -> DataFrame:
    """Return ``item_id, terms, block`` for each item. A block exceeds ``block_bytes`` by at most one item."""
    terms = F.regexp_extract_all(
        ascii_lower(F.make_valid_utf8("text")), F.lit(_TERM_PATTERN), 0
    )
    item_terms = (
        items.select("item_id", F.explode(terms).alias("term"))
        .groupBy("item_id")
        .agg(F.collect_set("term").alias("terms"))
        .withColumn("hash", F.xxhash64("item_id"))
    )
    item_bytes = (
        F.octet_length(F.array_join("terms", " ")).cast("long") + top * _BYTES_PER_HIT
    )
    stripe = hash_stripe(items.sparkSession, F.col("hash"))
    with_offsets = with_exclusive_prefix_sums(
        item_terms, [], ["hash", "item_id"], stripe, {"before": item_bytes}
    )
    return with_offsets.select(
        "item_id", "terms", F.floor(F.col("before") / block_bytes).alias("block")
    )


def _rank_block(
    corpus: DataFrame, items: DataFrame, top: int, bm25: Bm25Params
) -> DataFrame:
    spark = corpus.sparkSession
    block = items.toArrow()
    term_lists = block["terms"].combine_chunks()
    terms = term_lists.flatten().dictionary_encode()
    automaton = spark.sparkContext.broadcast(
        build_automaton(terms.dictionary.to_pylist())
    )

    counts = np.zeros(len(terms.dictionary) + 2, np.int64)
    partial_counts = corpus.select("text").mapInArrow(
        partial(_count_terms, automaton), "term int, count bigint"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("count").alias("count")).toArrow()
    counts[totals["term"].to_numpy()] = totals["count"].to_numpy()

    scoring = {
        "item_ids": block["item_id"].combine_chunks(),
        "item_of": pc.list_parent_indices(term_lists).to_numpy(),
        "term_of": terms.indices.to_numpy(),
        "counts": counts,
    }
    scoring = spark.sparkContext.broadcast(scoring)
    schema = (
        items.select("item_id")
        .schema.add(corpus.schema["doc_id"])
        .add("score", "long")
        .toNullable()
    )
    hits = corpus.mapInArrow(
        partial(_select_top_documents, automaton, scoring, top, bm25), schema
    )
    # Every task emits hits for every item, so take a salted partial top-k before one task ranks the item's remainder.
    salted_hits = hits.withColumn("lane", F.spark_partition_id() % task_count(spark))
    ranked = checkpoint_df(
        _first(_first(salted_hits, ["item_id", "lane"], top), ["item_id"], top)
    )
    automaton.destroy()
    scoring.destroy()
    return ranked.select("item_id", "rank", "doc_id", "score")


def _first(hits: DataFrame, partition_cols: list[str], top: int) -> DataFrame:
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top
    )


def build_automaton(terms: list[str]) -> ahocorasick.Automaton:
    """Build an automaton that matches space-delimited terms in UTF-8 bytes and reports their indices."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for term_idx, term in enumerate(terms):
        automaton.add_word(f" {term} ".encode().decode("latin-1"), term_idx)
    automaton.make_automaton()
    return automaton


class TermFrequencies(NamedTuple):
    """Token counts per text, plus the frequency (``times``) of each matched ``(text, term)`` pair, sorted by text."""

    lengths: np.ndarray
    text: np.ndarray
    term: np.ndarray
    times: np.ndarray


def scan_term_frequencies(
    automaton: ahocorasick.Automaton, texts: pa.Array
) -> TermFrequencies:
    """Count term frequencies in a single automaton pass. Adjacent terms share their delimiting space."""
    data, offsets = to_byte_buffer(texts)
    normalized = (
        np.insert(data, offsets, ord(" ")).tobytes().translate(_NORMALIZATION_TABLE)
    )
    offsets = offsets + np.arange(len(offsets))
    is_space = np.frombuffer(normalized, np.uint8) == ord(" ")
    lengths = np.diff(
        np.searchsorted(np.flatnonzero(is_space[:-1] & ~is_space[1:]), offsets)
    )
    matches = automaton.iter(normalized.decode("latin-1")) if len(automaton) else ()
    ends, term_idx = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )
    pairs, counts = np.unique(
        segment_ids(np.searchsorted(ends, offsets, "right")) << 32 | term_idx,
        return_counts=True,
    )
    return TermFrequencies(lengths, pairs >> 32, pairs & 0xFFFFFFFF, counts)


def _count_terms(
    automaton: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies, number of documents with any terms, and total token count."""
    counts = np.zeros(len(automaton.value) + 2, np.int64)
    for batch in batches:
        for chunk in iter_slices(batch["text"], _SLICE_BYTES):
            freqs = scan_term_frequencies(automaton.value, batch["text"][chunk])
            np.add.at(counts, freqs.term, 1)
            counts[[_DOCUMENTS, _ALL_TERMS]] += (
                np.count_nonzero(freqs.lengths),
                freqs.lengths.sum(),
            )
    nonzero_idx = np.flatnonzero(counts)
    yield pa.record_batch(
        {"term": nonzero_idx.astype(np.int32), "count": counts[nonzero_idx]}
    )


class _Scorer:
    """BM25 scorer for a block of items, where item ``item_of[n]`` contains term ``term_of[n]``."""

    def __init__(
        self,
        bm25: Bm25Params,
        item_ids: pa.Array,
        item_of: np.ndarray,
        term_of: np.ndarray,
        counts: np.ndarray,
    ):
        self.item_ids, self._bm25 = item_ids, bm25
        *doc_freqs, self._documents, self._all_terms = counts.tolist()
        idf_weights = (
            math.floor(1000 * math.log((2 * self._documents + 2) / (2 * freq + 1)))
            for freq in doc_freqs
        )
        self._weights = np.fromiter(idf_weights, np.int64)
        self._items = item_of[np.argsort(term_of)]
        self._item_bounds = lengths_to_offsets(
            np.bincount(term_of, minlength=len(doc_freqs))
        )

    def tiles(self, freqs: TermFrequencies) -> Iterator[tuple[int, np.ndarray]]:
        """Yield document-by-item score matrices of bounded size and cost, each with its starting document index."""
        k1, b = self._bm25
        rel_lengths = [
            b * length * self._documents // max(self._all_terms, 1)
            for length in freqs.lengths.tolist()
        ]
        norms = k1 * (100 - b + np.array(rel_lengths, np.int64))
        term_scores = self._weights[freqs.term] * (
            10**9 * freqs.times // (1000 * freqs.times + norms[freqs.text])
        )

        num_items = len(self.item_ids)
        item_starts = self._item_bounds[freqs.term]
        fan_out = self._item_bounds[freqs.term + 1] - item_starts
        doc_offsets = np.searchsorted(freqs.text, np.arange(len(freqs.lengths) + 1))
        cumulative_costs = lengths_to_offsets(fan_out)[
            doc_offsets[:-1]
        ] + num_items * np.arange(len(freqs.lengths))
        tile_bounds = [
            *run_starts(cumulative_costs // _SCORES_PER_BATCH).tolist(),
            len(freqs.lengths),
        ]
        for start, end in zip(tile_bounds, tile_bounds[1:]):
            chunk = slice(doc_offsets[start], doc_offsets[end])
            repeats = fan_out[chunk]
            offsets = lengths_to_offsets(fan_out[chunk])
            item_idx = self._items[
                np.repeat(item_starts[chunk] - offsets[:-1], repeats)
                + np.arange(offsets[-1])
            ]
            scores = np.zeros((end - start) * num_items, np.int64)
            np.add.at(
                scores,
                ((freqs.text[chunk] - start) * num_items).repeat(repeats) + item_idx,
                term_scores[chunk].repeat(repeats),
            )
            yield start, scores.reshape(end - start, num_items)


def _select_top_documents(
    automaton: Broadcast,
    scoring: Broadcast,
    top: int,
    bm25: Bm25Params,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's ``top`` documents per item. Once an item has that many, their lowest score is its cutoff."""
    scorer = _Scorer(bm25, **scoring.value)
    min_scores = np.ones(len(scorer.item_ids), np.int64)
    candidates = []
    num_pending = 0
    for batch in batches:
        for chunk in iter_slices(batch["text"], _SLICE_BYTES):
            for start, scores in scorer.tiles(
                scan_term_frequencies(automaton.value, batch["text"][chunk])
            ):
                doc_idx, item_idx = np.nonzero(scores >= min_scores)
                doc_ids = batch["doc_id"].take(chunk.start + start + doc_idx)
                candidates.append(
                    pa.table(
                        {
                            "item": item_idx,
                            "doc_id": doc_ids,
                            "score": scores[doc_idx, item_idx],
                        }
                    )
                )
                if (num_pending := num_pending + len(item_idx)) > top * len(min_scores):
                    candidates = [_prune_hits(candidates, top, min_scores)]
                    num_pending = 0
    if candidates:
        top_hits = _prune_hits(candidates, top, min_scores)
        yield from top_hits.set_column(
            0, "item_id", scorer.item_ids.take(top_hits["item"])
        ).to_batches()


def _prune_hits(
    candidates: list[pa.Table], top: int, min_scores: np.ndarray
) -> pa.Table:
    """Return the ``top`` hits per item, updating ``min_scores`` in place for items with at least that many."""
    hits = pa.concat_tables(candidates).sort_by(
        [("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")]
    )
    item_idx = hits["item"].to_numpy()
    rank = np.arange(1, len(item_idx) + 1) - np.searchsorted(item_idx, item_idx)
    min_scores[item_idx[rank == top]] = hits["score"].to_numpy()[rank == top]
    return hits.filter(rank <= top)
