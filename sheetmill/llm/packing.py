"""Pack documents into training sequences without splitting any document that fits in one sequence.

Uses best-fit decreasing over the whole corpus (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
Pieces of equal length are interchangeable, as are bins with equal remaining capacity. One step can therefore fill a
whole range of bins, so the size of the packing plan is bounded by the capacity, regardless of the number of pieces.

Spark counts the pieces of each length, :func:`plan_best_fit` builds the plan from those counts, and each piece is
joined to the plan on its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sheetmill.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    to_binary_array,
    segment_ids,
    iter_slices,
)
from sheetmill.llm.text import hash_stripe, repartition_small_file
from sheetmill.operators.hot_keys import with_exclusive_prefix_sums
from sheetmill.runtime import checkpoint_df, create_local_df

VOCABULARY_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = "piece int, start bigint, length bigint, token_ids binary"
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_BYTES = 64
_WORDS_PER_CALL = 128
_BYTES_PER_BATCH = 1 << 13
# In UTF-8, every whitespace character starts with a byte up to 0x20 or with one of these four.
_IS_NON_SPACE_START_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_ASCII_LETTER = np.array([byte < 128 and chr(byte).isalpha() for byte in range(256)])


def best_fit_packing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return the position of each document piece in 2048-token sequences, with a checksum of its token ids.

    If ``output`` is set, the assembled sequences are written there. The vocabulary is loaded from ``tokenizer_dir``,
    which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    docs = repartition_small_file(spark.read.parquet(f"{data_dir}/documents.parquet"))
    pieces = tokenize_and_split(
        docs,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids"))
    # Token ids make up most of the data, so only shuffle them if they will be written.
    packed_df = pack_pieces(pieces if output else pieces.drop("token_ids"))
    if output:
        assemble_sequences(packed_df).write.parquet(output)
    return packed_df.drop("token_ids")


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_id: int = 0,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split documents longer than ``capacity`` into pieces.

    Returns the integer ``keys`` columns and ``piece, start, length, token_ids``, with ids encoded as little-endian
    uint32. Every piece of a document except the first is full. Null or empty text yields only the EOS token, duplicate
    rows yield duplicate pieces, and empty input yields no rows. Null keys are preserved and other columns are ignored.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = WordEncoder(broadcast_tokenizer.value)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _build_pieces_batch(
                    batch.select(list(keys))[row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    capacity,
                )

    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    input_df = docs.select(
        *(F.col(key).cast("long").alias(key) for key in keys), text.alias("text")
    )
    return input_df.mapInArrow(
        tokenize_partition,
        ", ".join([*(f"{key} bigint" for key in keys), _PIECES_SCHEMA]),
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Bin-pack pieces by ``length``, adding or replacing the ``sequence_id`` and ``offset`` columns.

    Sequences are numbered from 0, and each is filled from offset 0 without gaps. Pieces of equal length are placed in
    pseudorandom order, which also spreads out duplicate rows. Both columns are null if the length is null or not
    between 1 and ``capacity``. Empty input yields no rows.
    """
    spark = pieces.sparkSession
    length = F.col("length")
    rank = F.col("rank")
    df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"),
        F.when(length.between(1, capacity), length).otherwise(0).alias("length"),
        F.xxhash64(F.monotonically_increasing_id()).alias("draw"),
    )
    df = checkpoint_df(df)
    # Safe to collect: the sizes of the counts and the plan are bounded by the capacity, regardless of corpus size.
    counts = dict(df.filter(length > 0).groupBy(length).count().collect())
    placements = [placement._asdict() for placement in plan_best_fit(counts, capacity)]
    plan_df = create_local_df(
        spark, placements, ", ".join(f"{name} bigint" for name in Placement._fields)
    )

    join_condition = (
        (length == F.col("planned_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    relative_rank = rank - F.col("first_rank")
    per_bin = F.col("per_bin")
    return (
        with_exclusive_prefix_sums(
            df,
            ["length"],
            ["draw"],
            hash_stripe(spark, F.col("draw")),
            {"rank": F.lit(1)},
        )
        .join(
            F.broadcast(plan_df.withColumnRenamed("length", "planned_length")),
            join_condition,
            "left",
        )
        .select(
            "piece.*",
            (F.col("first_bin") + F.floor(relative_rank / per_bin)).alias(
                "sequence_id"
            ),
            (F.col("first_offset") + relative_rank % per_bin * length).alias("offset"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id, token_ids``, plus ``doc_ids`` and ``lengths`` for attention masks."""
    return (
        packed_df.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
            ).alias("pieces")
        )
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


class Placement(NamedTuple):
    """An assignment of equal-length items with ranks in ``[first_rank, end_rank)`` to consecutive bins, in order."""

    length: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    first_offset: int


class OpenBins:
    """Ranges of bins, indexed by remaining capacity in a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop a best-fit range of bins for ``length``, as ``(free_space, bins)``. A bin that fits must exist."""
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        bins = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, bins

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute best-fit decreasing placements from the number of items of each length.

    Each length splits at most two ranges of bins, and a bin holds fewer than ``sqrt(2 * capacity)`` distinct lengths.
    There are therefore fewer than ``(2 * capacity) ** 1.5`` placements, and typically about ``3 * capacity``.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    open_bins = OpenBins(capacity)
    open_bins.add(capacity, range(sum(counts.values())))
    plan = []
    for length in sorted(counts, reverse=True):
        num_placed = 0
        while num_remaining := counts[length] - num_placed:
            free_space, bins = open_bins.take_tightest(length)
            # Once a bin receives an item, it remains the best fit until no more items of this length fit.
            per_bin = min(free_space // length, num_remaining)
            filled_bins = bins[: num_remaining // per_bin]
            end_rank = num_placed + per_bin * len(filled_bins)
            plan.append(
                Placement(
                    length,
                    num_placed,
                    end_rank,
                    filled_bins.start,
                    per_bin,
                    capacity - free_space,
                )
            )
            open_bins.add(free_space - per_bin * length, filled_bins)
            open_bins.add(free_space, bins[len(filled_bins) :])
            num_placed = end_rank
    return plan


class WordEncoder:
    """A caching encoder with the same ids as ``tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Byte-level BPE never merges across the start of a word, so texts are split there and repeated words are read from a
    cache. Texts are passed to the tokenizer whole if they contain special tokens or the tokenizer is of another kind.
    """

    def __init__(self, tokenizer: Tokenizer):
        pre_tokenizer = tokenizer.pre_tokenizer
        self._tokenizer = tokenizer
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(" " in token for token in self._special)
        )
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = self._word_bounds(texts, data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _word_bounds(
        self, texts: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        prev_bytes, next_bytes = data[:-1], data[1:]
        space_indices = np.flatnonzero(
            (prev_bytes == ord(" ")) | (prev_bytes == ord("\n"))
        )
        is_boundary[
            space_indices[_IS_NON_SPACE_START_BYTE[next_bytes[space_indices]]]
        ] = True
        # Don't split a text's trailing whitespace just because the next text starts with a word.
        is_boundary[text_offsets[1:] - 1] = False
        punct_indices = np.flatnonzero(
            (next_bytes == ord(".")) | (next_bytes == ord(","))
        )
        is_boundary[punct_indices[_IS_ASCII_LETTER[prev_bytes[punct_indices]]] + 1] = (
            True
        )
        for row in np.flatnonzero(~self._divisible(texts)):
            is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _divisible(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the texts that can be encoded word by word without changing their token ids."""
        is_splittable = np.full(len(texts), self._by_word)
        for token in self._special:
            is_splittable[pc.indices_nonzero(pc.match_substring(texts, token))] = False
        return is_splittable

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as one binary value, encoding only the cache misses."""
        ids = pa.array(
            list(map(self._known.get, words.to_numpy(zero_copy_only=False))),
            pa.large_binary(),
        )
        new_words = words.filter(ids.is_null())
        can_concat = pc.match_substring_regex(
            new_words.cast(pa.large_string()), r"^ [\pL\pN]"
        )
        can_concat = pc.and_(can_concat, self._divisible(new_words))
        new_ids = pa.nulls(len(new_words), pa.large_binary())
        for mask, encode_fn in (
            (can_concat, self._ask_together),
            (pc.invert(can_concat), self._ask),
        ):
            new_ids = pc.replace_with_mask(
                new_ids, mask, encode_fn(new_words.filter(mask))
            )
        can_cache = pc.less_equal(pc.binary_length(new_words), _MAX_CACHED_WORD_BYTES)
        entries = zip(
            *(
                values.filter(can_cache).to_numpy(zero_copy_only=False)
                for values in (new_words, new_ids)
            )
        )
        self._known.update(islice(entries, _MAX_CACHED_WORDS - len(self._known)))
        return pc.replace_with_mask(ids, ids.is_null(), new_ids)

    def _ask_together(self, words: pa.Array) -> pa.Array:
        """Concatenate and encode space-prefixed words, then split the ids per word using token byte lengths."""
        data, offsets = to_byte_buffer(words)
        concatenated_words = to_binary_array(
            data, np.append(offsets[:-1:_WORDS_PER_CALL], offsets[-1])
        )
        ids = to_byte_buffer(self._ask(concatenated_words))[0].view(ID_TYPE)
        return to_binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            * ID_TYPE.itemsize,
        )

    def _ask(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.large_binary())]
        for row_slice in iter_slices(texts, _BYTES_PER_BATCH):
            strings = texts[row_slice].cast(pa.large_string()).to_pylist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            flat_ids = np.fromiter(chain.from_iterable(ids), ID_TYPE)
            chunks.append(
                to_binary_array(
                    flat_ids, lengths_to_offsets(list(map(len, ids))) * ID_TYPE.itemsize
                )
            )
        return pa.concat_arrays(chunks)


def _build_pieces_batch(
    keys: pa.RecordBatch, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    num_full_pieces = (doc_lengths - 1) // capacity
    piece_offsets = lengths_to_offsets(num_full_pieces + 1)
    doc_idx = segment_ids(piece_offsets)
    piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    ends = doc_lengths[doc_idx] - (num_full_pieces[doc_idx] - piece_idx) * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            **dict(zip(keys.column_names, keys.take(doc_idx).columns)),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "token_ids": to_binary_array(
                ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize
            ).cast(pa.binary()),
        }
    )
