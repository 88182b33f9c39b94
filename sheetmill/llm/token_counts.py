"""Exact token counts for a SentencePiece BPE vocabulary, using vectorized merges.

The distinct pre-tokens of a batch are concatenated into one symbol array. Each iteration merges the lowest-ranked pair
of every pre-token at once. A pre-token with no mergeable pair is removed, and its remaining length is its token count.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sheetmill.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    to_binary_array,
    segment_sums,
    iter_slices,
)
from sheetmill.llm.text import repartition_small_file

VOCABULARY_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

# SentencePiece encodes a space as this character.
_SPACE_MARKER = "▁"
_NO_MERGE = np.iinfo(np.int32).max
_NUM_CODE_POINTS = 0x110000
# Each merge takes one iteration, so a longer pre-token would stall its whole batch.
_MAX_VECTORIZED_LENGTH = 256


def token_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte count, token count and over-limit flag, writing them to ``output`` if given.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    docs = repartition_small_file(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = count_tokens(
        docs,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
    if output:
        counts.write.parquet(output)
    return counts


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count of each full ``text``, excluding BOS and EOS tokens.

    Null and empty texts have zero tokens, and special token strings are treated as plain text. Rows are counted
    independently, including duplicates, without a shuffle. Empty input yields empty output. Other columns are
    preserved; an existing ``n_tokens`` is overwritten.
    """
    processor = SentencePieceProcessor(model_file=model_file)
    tables = build_merge_tables(processor)
    TokenCounter(processor, **tables).check_vocabulary()
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast((processor, tables))

    @F.arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocab_broadcast.value[0], **vocab_broadcast.value[1])
        for texts in batches:
            for text_slice in iter_slices(texts):
                yield pa.array(counter.count(texts[text_slice].to_pylist()))

    return docs.withColumn(
        "n_tokens", count_tokens_udf(F.make_valid_utf8(F.coalesce("text", F.lit(""))))
    )


def build_merge_tables(processor: SentencePieceProcessor) -> dict[str, np.ndarray]:
    """Convert the vocabulary into the lookup arrays for a :class:`TokenCounter`."""
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    regular_ids = (
        i
        for i in range(processor.vocab_size())
        if not any(check(i) for check in special_checks)
    )
    piece_ids = {processor.id_to_piece(piece_id): piece_id for piece_id in regular_ids}
    merges = [
        (piece_ids[piece[:split]], piece_ids[piece[split:]], piece_id)
        for piece, piece_id in piece_ids.items()
        for split in range(1, len(piece))
        if piece[:split] in piece_ids and piece[split:] in piece_ids
    ]
    left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
    bigrams = {
        (ord(first), ord(second))
        for piece in piece_ids
        for first, second in zip(piece, piece[1:])
    }
    return {
        "characters": np.array(
            [
                (ord(piece), piece_id)
                for piece, piece_id in piece_ids.items()
                if len(piece) == 1
            ]
        ),
        "neighbours": _pack_pair_keys(
            *np.array(sorted(bigrams), np.int64).reshape(-1, 2).T
        ),
        "pairs": _pack_pair_keys(left, right),
        "ranks": np.unique(
            [-processor.get_score(piece_id) for piece_id in merged.tolist()],
            return_inverse=True,
        )[1],
        "merged": merged,
    }


class TokenCounter:
    """Counts tokens for a BPE vocabulary that uses byte fallback and never merges across word boundaries."""

    def __init__(
        self,
        processor: SentencePieceProcessor,
        characters: np.ndarray,
        neighbours: np.ndarray,
        pairs: np.ndarray,
        ranks: np.ndarray,
        merged: np.ndarray,
    ):
        self._processor = processor
        self._symbols = np.full(_NUM_CODE_POINTS, -1, np.int32)
        self._symbols[characters[:, 0]] = characters[:, 1]
        self._neighbours = pd.Index(neighbours)
        self._pairs = pd.Index(pairs)
        # A missing pair has index -1, which selects the sentinel rank appended here.
        self._ranks = np.append(ranks, _NO_MERGE).astype(np.int32)
        self._merged = merged.astype(np.int32)
        self._merges = dict(zip(pairs.tolist(), zip(ranks.tolist(), merged.tolist())))

    def check_vocabulary(self) -> None:
        """Reject an unsupported vocabulary by comparing counts with SentencePiece on texts built from its pieces."""
        pieces = self._processor.id_to_piece(list(range(self._processor.vocab_size())))
        texts = [
            "".join(pieces[start::97]).replace(_SPACE_MARKER, " ") + "\U0010fffd"
            for start in range(97)
        ]
        if self.count(texts).tolist() != list(
            map(len, self._processor.encode(texts, num_threads=1))
        ):
            raise ValueError(
                "the vocabulary must be BPE with byte fallback and without user-defined symbols"
            )

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text."""
        data, text_offsets = to_byte_buffer(
            pa.array(map(self._processor.normalize, texts), pa.large_string())
        )
        word_offsets = _word_bounds(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        counts = self._count_words(words.dictionary.cast(pa.large_string()))
        return segment_sums(
            counts[words.indices.to_numpy()],
            np.searchsorted(word_offsets, text_offsets),
        )

    def _count_words(self, words: pa.Array) -> np.ndarray:
        """Count tokens per word, splitting into pre-tokens at character bigrams that occur in no vocabulary piece."""
        code_points = np.frombuffer(
            to_byte_buffer(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            self._neighbours.get_indexer(
                _pack_pair_keys(code_points[:-1], code_points[1:])
            )
            < 0
        )
        is_boundary[word_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        symbols = self._symbols[code_points]
        lengths = np.diff(offsets)
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        counts = np.empty(len(lengths), np.int64)
        counts[is_short] = self._merge_in_step(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        for i in np.flatnonzero(~is_short):
            counts[i] = self._merge_alone(symbols[offsets[i] : offsets[i + 1]].tolist())
        unknown_idx = np.flatnonzero(symbols[offsets[:-1]] < 0)
        counts[unknown_idx] = 1 + np.searchsorted(
            [0x7F, 0x7FF, 0xFFFF], code_points[offsets[unknown_idx]]
        )
        return segment_sums(counts, np.searchsorted(offsets, word_offsets))

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply vectorized BPE merges to a ragged array and return the token count of each sequence."""
        counts = np.empty(len(lengths), np.int64)
        seq_ids = np.arange(len(lengths))
        # ranks[i] is the rank of the pair starting at symbol i.
        ranks = self._ranks[self._find(symbols, np.roll(symbols, -1))]
        ranks[np.cumsum(lengths) - 1] = _NO_MERGE
        while len(seq_ids):
            offsets = lengths_to_offsets(lengths)
            best = np.minimum.reduceat(
                _pack_pair_keys(ranks, np.arange(len(ranks))), offsets[:-1]
            )
            active = best >> 32 != _NO_MERGE
            counts[seq_ids[~active]] = lengths[~active]
            pos = best[active] & 0xFFFFFFFF
            symbols[pos] = self._merged[self._find(symbols[pos], symbols[pos + 1])]
            ranks[pos] = _NO_MERGE
            pos_with_next = pos[pos + 2 < offsets[1:][active]]
            pos_with_prev = pos[pos > offsets[:-1][active]]
            ranks[pos_with_next] = self._ranks[
                self._find(symbols[pos_with_next], symbols[pos_with_next + 2])
            ]
            ranks[pos_with_prev - 1] = self._ranks[
                self._find(symbols[pos_with_prev - 1], symbols[pos_with_prev])
            ]
            keep = np.repeat(active, lengths)
            keep[pos + 1] = False
            symbols = symbols[keep]
            ranks = ranks[keep]
            seq_ids = seq_ids[active]
            lengths = lengths[active] - 1
        return counts

    def _merge_alone(self, symbols: list[int]) -> int:
        """Count the tokens of one long sequence using a min-heap, in the same merge order as the vectorized path."""
        size = len(symbols)
        symbols.append(-1)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap: list[tuple[int, int, int, int]] = []

        def get_pair_key(pos: int) -> int:
            return symbols[pos] << 32 | symbols[next_pos[pos]]

        def push_candidate(pos: int) -> None:
            if merge := self._merges.get(pair := get_pair_key(pos)):
                heapq.heappush(heap, (merge[0], pos, pair, merge[1]))

        for pos in range(size):
            push_candidate(pos)
        while heap:
            _, pos, pair, merged = heapq.heappop(heap)
            if pair == get_pair_key(pos):
                symbols[pos], symbols[next_pos[pos]] = merged, -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                size -= 1
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return size

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(_pack_pair_keys(left, right))


def _pack_pair_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return word byte offsets. A word begins at the start of each text and of each run of space markers."""
    first, second, third = _SPACE_MARKER.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_offsets] = True
    is_boundary[marker_offsets + 3] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
