"""Vectorised steps on texts, ragged arrays and small graphs, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


class TokenizedWords(NamedTuple):
    """The words of some texts: where each starts among their joined bytes, and its index into distinct ``terms``."""

    starts: np.ndarray
    indices: np.ndarray
    terms: pa.Array


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of strings or binaries, and the bounds of each value in them. A null is empty."""
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes between each two neighbouring bounds as binary values, without copying them."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about ``size`` bytes, which bound the memory that a task works in."""
    starts = to_byte_buffer(texts)[1][:-1]
    for first, end in pairwise([*run_starts(starts // size).tolist(), len(texts)]):
        yield slice(first, end)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The first index of each run of equal values."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the whole numbers in each run; 0 for an empty one."""
    return np.diff(lengths_to_offsets(counts)[bounds])


def tokenize_words(data: np.ndarray, bounds: np.ndarray) -> TokenizedWords:
    """Words in lower case, parted by ASCII spaces and punctuation, with nothing in them but letters and digits."""
    inside = _IS_WORD_BYTE[data]
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = inside[:-1] & inside[1:]
    continues[bounds] = False
    starts = np.flatnonzero(inside & ~continues[:-1])
    lasts = np.flatnonzero(inside & ~continues[1:])
    written = to_binary_array(
        data[inside], lengths_to_offsets(lasts - starts + 1)
    ).dictionary_encode()
    lowered = pc.utf8_lower(written.dictionary.cast(pa.large_string()))
    unclean = pc.invert(pc.utf8_is_alnum(lowered))
    cleaned = pc.replace_substring_regex(lowered.filter(unclean), r"[^\pL\pM\pN]", "")
    terms = pc.replace_with_mask(lowered, unclean, cleaned).dictionary_encode()
    indices = terms.indices.to_numpy()[written.indices.to_numpy()]
    filled = indices != terms.dictionary.index("").as_py()
    return TokenizedWords(starts[filled], indices[filled], terms.dictionary)


def hash_terms(terms: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each string that is the same on every machine."""
    encoded = terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(term, seed) for term in encoded),
        np.uint64,
        len(encoded),
    )


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add links to a forest in which every element points straight to the smallest index of its tree."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(higher := roots[roots], roots):
            roots[:] = higher
