"""Document fingerprinting with consistent weighted sampling (weighted MinHash).

Each sample selects a term from the document and a level below that term's weight. Two documents produce the same
sample with probability equal to their generalised Jaccard similarity, ``sum(min(weights)) / sum(max(weights))`` (Ioffe,
"Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetmill.llm.arrays import (
    to_byte_buffer,
    to_binary_array,
    hash_terms,
    segment_ids,
    run_starts,
    iter_slices,
    tokenize_words,
)

_SAMPLE_TYPE = np.dtype(">u2")
_SLICE_BYTES = 8 << 20
# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def fingerprint(text: Column | str, num_samples: int = 64, seed: int = 0) -> Column:
    """Return the weighted MinHash signature of the full text as a binary column with one 16-bit hash per sample.

    Terms are lowercased words without punctuation; a term that occurs n times has weight ``1 + ln(n)``. The signature
    depends only on the text, so duplicate rows get the same signature and other columns have no effect. Null, empty
    and wordless texts get an all-zero signature. Ties between terms are broken by the smaller hash. Empty input
    produces empty output.
    """

    @F.arrow_udf("binary")
    def weighted_samples(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_slices(texts, _SLICE_BYTES):
                rows = compute_signatures(texts[chunk], num_samples, seed)
                yield to_binary_array(
                    rows.ravel(), np.arange(len(rows) + 1) * rows[0].nbytes
                ).cast(pa.binary())

    return weighted_samples(F.make_valid_utf8(text))


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two signatures."""
    width = _SAMPLE_TYPE.itemsize
    starts = F.sequence(F.lit(1), F.length(left), F.lit(width))
    matches = F.filter(
        starts,
        lambda start: F.substring(left, start, width)
        == F.substring(right, start, width),
    )
    return F.size(matches) * width / F.length(left)


def compute_signatures(texts: pa.Array, num_samples: int, seed: int) -> np.ndarray:
    """Return a matrix with one row of sample hashes per text."""
    data, offsets = to_byte_buffer(texts)
    words = tokenize_words(data, offsets)
    word_to_doc = segment_ids(np.searchsorted(words.starts, offsets))
    postings, term_freqs = np.unique(
        word_to_doc << 32 | words.indices, return_counts=True
    )
    # Most (term, frequency) pairs repeat across texts, so dictionary-encode them and sample each once per batch.
    encoded = pa.array(term_freqs << 32 | postings & 0xFFFFFFFF).dictionary_encode()
    entries = encoded.dictionary.to_numpy()
    posting_to_entry = encoded.indices.to_numpy().astype(np.intp)
    hashes = hash_terms(words.terms, seed)[entries & 0xFFFFFFFF]
    log_weights = np.log1p(np.log(entries >> 32)).astype(np.float32)
    doc_starts = run_starts(postings >> 32)
    nonempty_docs = postings[doc_starts] >> 32
    signatures = np.zeros((len(texts), num_samples), _SAMPLE_TYPE)
    for sample_idx in range(num_samples):
        keys = _weighted_minhash_keys(hashes, log_weights, sample_idx)
        signatures[nonempty_docs, sample_idx] = (
            np.minimum.reduceat(keys[posting_to_entry], doc_starts) & 0xFFFF
        )
    return signatures


def _weighted_minhash_keys(
    hashes: np.ndarray, log_weights: np.ndarray, sample_idx: int
) -> np.ndarray:
    """Return a key per weighted term: the value to minimise in the high 32 bits, the (term, level) hash in the low 32.

    The random values depend only on the term and the sample index, so they are consistent across texts.
    """
    bits1, bits2, bits3 = (
        _mix_bits(hashes + np.uint64((3 * sample_idx + i) * _INCREMENT % 2**64))
        for i in (1, 2, 3)
    )
    step = _sample_gamma(bits1)
    scale = _sample_gamma(bits2)
    shift = _sample_uniform(bits3)
    level = np.floor(log_weights / step + shift)
    sort_key = scale * np.exp(step * (shift - level - 1))
    sample_hash = (bits3 + level.astype(np.uint64)) * np.uint64(_FIRST_MULTIPLIER) >> 32
    # Positive floats sort in the same order as their bit patterns.
    return sort_key.view(np.uint32).astype(np.uint64) << 32 | sample_hash


def _mix_bits(state: np.ndarray) -> np.ndarray:
    state = (state ^ state >> 30) * np.uint64(_FIRST_MULTIPLIER)
    state = (state ^ state >> 27) * np.uint64(_SECOND_MULTIPLIER)
    return state ^ state >> 31


def _sample_uniform(bits: np.ndarray) -> np.ndarray:
    """Convert the low 32 random bits to uniform samples in the open interval (0, 1)."""
    return ((bits.astype(np.uint32) >> 9).astype(np.float32) + 0.5) * np.float32(2**-23)


def _sample_gamma(bits: np.ndarray) -> np.ndarray:
    """Sample Gamma(2, 1) as the sum of two exponential variates."""
    return -np.log(_sample_uniform(bits) * _sample_uniform(bits >> 32))
