"""Detect and collapse consecutive word-for-word repetition in text, such as generation loops and spam.

A *run* is a maximal span of words that repeats with a smallest period q. Every run contains enough pairs of equal words
q apart to intersect a grid whose step grows with q, so a text of n words needs about n log n probes. Each probe is one
longest common extension (LCE) query, answered in constant time using a difference cover (Burkhardt and Kärkkäinen,
"Fast Lightweight Suffix Array Construction and Checking", 2003).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    to_binary_array,
    segment_ids,
    run_starts,
    iter_slices,
)

MIN_LENGTH, MIN_REPEATS = 24, 3
# A perfect difference set: every residue modulo 57 is the difference of two of its members.
MODULUS, COVER = 57, (0, 1, 3, 13, 32, 36, 43, 52)

_SLICE_BYTES = 1 << 20
_PROBES_PER_BATCH = 1 << 18
_IS_WORD_BYTE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
_RESULT_SCHEMA = "n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"


def collapse_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add ``n_words`` (total word count), ``runs`` and ``collapsed`` columns computed from each row's ``text``.

    Words are split on ASCII whitespace and indexed from 0. A run has at least ``min_length`` words and
    ``min_repeats`` full periods. Runs may overlap; they are listed as ``start, length, period``, sorted by start and
    then period. ``collapsed`` drops the words after the first period of each run and joins the rest with single spaces.

    Null or empty text has no words, no runs and an empty collapsed text. Empty input yields no rows. Rows, including
    duplicates, are processed independently without a shuffle. Memory use is proportional to the length of a text.
    Other columns are preserved; existing columns with the three output names are replaced.
    """
    if min_repeats < 2:
        raise ValueError("a run has at least two periods")

    @F.arrow_udf(_RESULT_SCHEMA)
    def find_runs_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts, _SLICE_BYTES):
                yield find_periodic_runs(texts[row_slice], min_length, min_repeats)

    result_col = F.col("runs")
    result_df = docs.withColumn("runs", find_runs_udf(F.make_valid_utf8("text")))
    return result_df.withColumns(
        {name: result_col[name] for name in ("n_words", "runs", "collapsed")}
    )


def find_periodic_runs(
    texts: pa.Array, min_length: int, min_repeats: int
) -> pa.StructArray:
    """Return a struct of ``n_words, runs, collapsed`` for each text."""
    words, word_offsets = _split_words(texts)
    # End each text with a unique sentinel so that comparisons never cross a text boundary.
    text_ids = np.arange(len(texts))
    symbols = np.insert(
        words.indices.to_numpy(), word_offsets[1:], len(words.dictionary) + text_ids
    )
    offsets = lengths_to_offsets(np.diff(word_offsets) + 1)
    start, end, period = _runs(
        LceIndex(symbols, offsets), offsets, min_length, min_repeats
    )

    text_idx = np.searchsorted(offsets, start, "right") - 1
    runs = pa.StructArray.from_arrays(
        [start - offsets[text_idx], end - start, period], ["start", "length", "period"]
    )
    start_counts, end_counts = (
        np.bincount(pos - text_idx, minlength=len(words) + 1)
        for pos in (start + period, end)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    retained_words = pa.LargeListArray.from_arrays(
        lengths_to_offsets(keep_mask)[word_offsets],
        words.filter(keep_mask).dictionary_decode(),
    )
    fields = {
        "n_words": np.diff(word_offsets),
        "runs": pa.ListArray.from_arrays(
            np.searchsorted(start, offsets).astype(np.int32), runs
        ),
        "collapsed": pc.binary_join(
            retained_words, pa.scalar(b" ", pa.large_binary())
        ).cast(pa.string()),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class LceIndex:
    """An index for longest common extension queries between two distinct positions in the same text.

    Only suffixes whose start position modulo ``MODULUS`` is in ``COVER`` are sampled and sorted. Any two positions
    reach a pair of samples after a common shift smaller than the modulus. The rest of their LCE is a range minimum over
    the longest common prefix (LCP) array of the sorted samples, looked up in a sparse table.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        self.symbols = symbols
        self._member = np.full(MODULUS, -1)
        self._member[list(COVER)] = range(len(COVER))
        residue_by_difference = {
            (second - first) % MODULUS: first for first in COVER for second in COVER
        }
        self._meeting = np.array(
            [residue_by_difference[difference] for difference in range(MODULUS)]
        )

        positions = (np.arange(0, len(symbols), MODULUS)[:, None] + COVER).ravel()
        positions = positions[positions < len(symbols)]
        self._rank, levels = self._sort_samples(positions, offsets)
        suffix_array = np.empty_like(positions)
        suffix_array[self._rank] = positions
        self._minima = _build_sparse_table(
            self._agreement_by_levels(suffix_array[:-1], suffix_array[1:], levels)
        )

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of positions."""
        shifts = (self._meeting[(right - left) % MODULUS] - left) % MODULUS
        lce = self._compare(left, right, shifts)
        matched = np.flatnonzero(lce == shifts)
        left_rank, right_rank = (
            self._rank[self._sample_at(side[matched] + shifts[matched])]
            for side in (left, right)
        )
        low = np.minimum(left_rank, right_rank)
        high = np.maximum(left_rank, right_rank)
        level = np.frexp(high - low)[1] - 1
        lce[matched] += np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )
        return lce

    def _sample_at(self, positions: np.ndarray) -> np.ndarray:
        return positions // MODULUS * len(COVER) + self._member[positions % MODULUS]

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute each pair's LCE, capped at its limit, by comparing one symbol at a time."""
        lce = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limits)
        depth = 0
        while len(active):
            active = active[
                self.symbols[left[active] + depth]
                == self.symbols[right[active] + depth]
            ]
            lce[active] = depth = depth + 1
            active = active[limits[active] > depth]
        return lce

    def _sort_samples(
        self, positions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Return sample ranks by text and suffix, plus the ranks for prefix lengths of ``MODULUS`` times 1, 2, 4, etc.

        Ties are broken one symbol at a time up to the modulus, then by prefix doubling: a position a multiple of the
        modulus past a sample is also a sample, so its rank can break the tie.
        """
        rank = np.searchsorted(positions, offsets)[
            np.searchsorted(offsets, positions, "right") - 1
        ]
        tied = np.arange(len(positions))
        depth = 0
        levels = {}
        while len(tied):
            next_positions = positions[tied] + depth
            if depth < MODULUS:
                tiebreaker = self.symbols[next_positions]
                depth = depth + 1
            else:
                levels[depth] = rank.astype(np.int32)
                tiebreaker = rank[self._sample_at(next_positions)]
                depth = 2 * depth
            keys = rank[tied] << 32 | tiebreaker
            order = np.argsort(keys)
            tied, keys = tied[order], keys[order]
            old_groups, new_groups = (
                np.append(run_starts(values), len(keys))
                for values in (keys >> 32, keys)
            )
            sizes = np.diff(new_groups)
            rank[tied] += np.repeat(new_groups[:-1], sizes) - np.repeat(
                old_groups[:-1], np.diff(old_groups)
            )
            tied = tied[np.repeat(sizes > 1, sizes)]
        return rank, levels

    def _agreement_by_levels(
        self, left: np.ndarray, right: np.ndarray, levels: dict[int, np.ndarray]
    ) -> np.ndarray:
        lce = np.zeros(len(left), np.int64)
        for depth, rank in reversed(levels.items()):
            lce += depth * (
                rank[self._sample_at(left + lce)] == rank[self._sample_at(right + lce)]
            )
        return lce + self._compare(left + lce, right + lce, np.full(len(left), MODULUS))


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range-minimum table in which row k holds the minimum of the 2^k values starting at each index."""
    table = np.empty((max(len(values).bit_length(), 1), len(values)), np.int32)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        table[level, :-half] = np.minimum(
            table[level - 1, :-half], table[level - 1, half:]
        )
    return table


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts in order and each text's offsets into them."""
    data, offsets = to_byte_buffer(texts)
    in_word = _IS_WORD_BYTE[data]
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[:-1] & in_word[1:]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~is_continuation[1:])
    return to_binary_array(
        data[in_word], lengths_to_offsets(inclusive_ends - starts + 1)
    ).dictionary_encode(), np.searchsorted(starts, offsets)


def _runs(
    lce_index: LceIndex, offsets: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return the starts, ends and smallest periods of all runs, sorted by start and then period."""
    run_batches = [np.zeros((3, 0), np.int64)]
    for pos, period, step in _iter_candidate_probes(
        lce_index.symbols, offsets, min_length, min_repeats
    ):
        match_end = pos + lce_index.between(pos, pos + period)
        # Only a run's first grid point emits it, so the match must start less than a step back and span a full step.
        lower_bound = pos - step
        start = np.minimum(pos, match_end - step)
        has_prev = lower_bound >= offsets[np.searchsorted(offsets, pos, "right") - 1]
        mask = _is_periodic_until(lce_index, start, period, match_end)
        mask &= ~(
            has_prev
            & _is_periodic_until(
                lce_index, np.where(has_prev, lower_bound, pos), period, match_end
            )
        )
        lower_bound = lower_bound[mask]
        start = start[mask]
        period = period[mask]
        match_end = match_end[mask]
        while (start - lower_bound > 1).any():
            mid = (lower_bound + start + 1) // 2
            is_periodic = _is_periodic_until(lce_index, mid, period, match_end)
            lower_bound = np.where(is_periodic, lower_bound, mid)
            start = np.where(is_periodic, mid, start)
        run_batches.append(np.stack([start, match_end + period, period]))

    # Multiples of a run's period find the same span, so deduplicate by span and keep the smallest period.
    runs = np.concatenate(run_batches, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, run_starts(runs[0] << 32 | runs[1])]
    return runs[:, np.lexsort(runs[[2, 0]])]


def _is_periodic_until(
    lce_index: LceIndex, start: np.ndarray, period: np.ndarray, end: np.ndarray
) -> np.ndarray:
    return start + lce_index.between(start, start + period) >= end


def _iter_candidate_probes(
    symbols: np.ndarray, offsets: np.ndarray, min_length: int, min_repeats: int
) -> Iterator[np.ndarray]:
    """Yield bounded batches of ``position, period, step`` for the grid points whose word recurs one period later.

    The grid step for a period is the minimum number of consecutive such positions in a run with that period.
    """
    lengths = np.diff(offsets) - 1
    period_offsets = lengths_to_offsets(
        np.where(lengths >= min_length, lengths // min_repeats, 0)
    )
    text_idx = segment_ids(period_offsets)
    periods = np.arange(len(text_idx)) - period_offsets[text_idx] + 1
    steps = np.maximum(min_length, min_repeats * periods) - periods
    probe_offsets = lengths_to_offsets((lengths[text_idx] - periods) // steps)
    origins = offsets[text_idx] + (1 - probe_offsets[:-1]) * steps - 1
    for batch_start in range(0, probe_offsets[-1], _PROBES_PER_BATCH):
        grid_idx = segment_ids(
            np.clip(probe_offsets, batch_start, batch_start + _PROBES_PER_BATCH)
        )
        pos = (
            origins[grid_idx]
            + np.arange(batch_start, batch_start + len(grid_idx)) * steps[grid_idx]
        )
        is_match = symbols[pos] == symbols[pos + periods[grid_idx]]
        yield np.stack(
            [pos[is_match], periods[grid_idx[is_match]], steps[grid_idx[is_match]]]
        )
