"""Toxicity scoring with multiple-instance learning: sentence scores are learned from document-level labels.

A logistic model scores each sentence from its words and their stems. A document is toxic if any of its sentences is,
so its score is their noisy-OR, ``1 - product(1 - sentence scores)``. Training maximises the likelihood of the
document labels under that formula; the sentence scores then locate the toxic spans.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sheetmill.llm.arrays import (
    to_byte_buffer,
    hash_terms,
    segment_ids,
    run_starts,
    iter_slices,
    tokenize_words,
)
from sheetmill.llm.text import repartition_small_file
from sheetmill.runtime import checkpoint_df, create_local_df

_LOG = logging.getLogger(__name__)
_RESULT_SCHEMA = "struct<score double, offending array<struct<start bigint, end bigint, score double>>>"
_STEM_LENGTHS = (4, 5, 6)
_RESERVED_FRACTION = 0.05
_PRIOR_LOGIT = -6.0
_MIN_ODDS_RATIO = 3
_SPARSITY_PENALTY = 0.1
_STEPS, _STEP_SIZE = 100, 0.1
_TRAINING_SLICE_BYTES = 1 << 20


class Sentences(NamedTuple):
    """Sentence boundaries and term occurrences for a batch of texts.

    ``bounds`` holds sentence offsets into the concatenated bytes, and ``of_text`` text offsets into the sentences.
    Sentence ``sentence[i]`` contains term ``term[i]``, whose feature hashes are ``features[term[i]]``.
    """

    bounds: np.ndarray
    of_text: np.ndarray
    sentence: np.ndarray
    term: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the predictive words and stems in the training sample, with their positive weights."""

    features: np.ndarray
    weights: np.ndarray

    def hazards(self, sentences: Sentences) -> np.ndarray:
        """Return each sentence's hazard, ``-ln(1 - score)``. Sentence hazards sum to the document hazard."""
        feature_ids = (
            pc.index_in(sentences.features.ravel(), pa.array(self.features))
            .fill_null(-1)
            .to_numpy()
        )
        term_weights = (
            np.append(self.weights, 0)[feature_ids]
            .reshape(sentences.features.shape)
            .sum(axis=1)
        )
        return _hazard(
            np.bincount(
                sentences.sentence,
                term_weights[sentences.term],
                len(sentences.bounds) - 1,
            )
        )


def toxicity_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each document's toxicity score, its toxic sentences, and whether its label was held out of training.

    The scores are written to ``output`` if given.
    """
    docs = repartition_small_file(spark.read.parquet(f"{data_dir}/documents.parquet"))
    scores = score_toxicity(docs, build_toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        "predicted",
        "offending",
    )
    if output:
        scores.write.parquet(output)
    return scores


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on the labelled documents in ``data_dir``, excluding the holdout set."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return fit_toxicity(docs, labels.filter(~is_held_out(F.col("doc_id"))))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set used for evaluation."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id, text``) and 0/1 ``labels`` (``doc_id, toxic``).

    Training uses a pseudorandom sample of deduplicated, untruncated texts, capped at ``max_documents`` and
    ``max_bytes`` in total. Each class, however rare, is reserved 5% of both limits, and texts that do not fit are
    skipped. Null ids and labels are ignored, and a text with conflicting labels counts as toxic. If either class is
    missing, a warning is logged and the model scores everything 0.
    """
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    texts = docs.select(
        "doc_id", text.alias("text"), F.xxhash64("text").alias("digest")
    )
    toxic = F.col("toxic")
    doc_labels = (
        labels.filter(toxic.isNotNull())
        .groupBy("doc_id")
        .agg(F.max(toxic.cast("int")).alias("toxic"))
    )
    labelled = checkpoint_df(
        texts.select("doc_id", "digest", F.octet_length("text").alias("size"))
        .filter(F.col("size") <= max_bytes)
        .join(doc_labels, "doc_id")
        .groupBy("digest", "size")
        .agg(F.max((toxic > 0).cast("int")).alias("toxic"))
    )
    candidates = [
        labelled.filter(toxic == label).orderBy("digest").limit(max_documents).collect()
        for label in (1, 0)
    ]
    selected = [
        example.asDict()
        for example in _limit_training_sample(candidates, max_documents, max_bytes)
    ]
    sample_labels = F.broadcast(
        create_local_df(docs.sparkSession, selected, "digest bigint, toxic int")
    )
    sample = (
        texts.drop("doc_id")
        .join(sample_labels, "digest")
        .distinct()
        .toArrow()
        .sort_by("digest")
    )
    return train(sample["text"].combine_chunks(), sample["toxic"].to_numpy() > 0)


def _limit_training_sample(
    rows_by_label: list[list[Row]], max_documents: int, max_bytes: int
) -> list[Row]:
    """Fill each label's reserved quota, then fill the remaining budget from all examples in digest order."""
    selected, total_bytes = {}, 0
    passes = [
        *((rows, _RESERVED_FRACTION) for rows in rows_by_label),
        (sorted(sum(rows_by_label, [])), 1.0),
    ]
    for rows, fraction in passes:
        doc_limit = min(len(selected) + int(fraction * max_documents), max_documents)
        byte_limit = min(total_bytes + fraction * max_bytes, max_bytes)
        for row in rows:
            if (
                row.digest not in selected
                and len(selected) < doc_limit
                and total_bytes + row.size <= byte_limit
            ):
                selected[row.digest], total_bytes = row, total_bytes + row.size
    return list(selected.values())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= threshold) and the ``offending`` sentences of each ``text``.

    Each sentence scoring at or above the threshold is listed with its score and zero-based ``start`` and ``end`` code
    point offsets. Null and empty texts score 0, as do texts of any length that contain no model features. Rows are
    scored independently, including duplicates, without a shuffle. Empty input yields empty output. Other columns are
    preserved; these three are overwritten.
    """

    @F.arrow_udf(_RESULT_SCHEMA)
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_slices(texts):
                yield score_texts(texts[text_slice], model, threshold)

    result = score_udf(F.make_valid_utf8(F.coalesce("text", F.lit(""))))
    predicted = (result["score"] >= threshold).cast("int")
    return docs.withColumns(
        {
            "score": result["score"],
            "predicted": predicted,
            "offending": result["offending"],
        }
    )


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences, ending at the end of a text, a newline, or the space after ``.``, ``!`` or ``?``."""
    data, text_offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data == ord("\n")
    terminators = np.flatnonzero(
        (data[:-1] == ord(".")) | (data[:-1] == ord("!")) | (data[:-1] == ord("?"))
    )
    is_boundary[terminators[data[terminators + 1] == ord(" ")] + 2] = True
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    words = tokenize_words(data, text_offsets)
    pair_keys = _sorted_unique(
        segment_ids(np.searchsorted(words.starts, offsets)) << 32 | words.indices
    )
    features = np.column_stack(
        [
            hash_terms(words.terms),
            *(_hash_stems(words.terms, size) for size in _STEM_LENGTHS),
        ]
    )
    return Sentences(
        offsets,
        np.searchsorted(offsets, text_offsets),
        pair_keys >> 32,
        pair_keys & 0xFFFFFFFF,
        features,
    )


def score_texts(
    texts: pa.Array, model: ToxicityModel, threshold: float
) -> pa.StructArray:
    """Return the ``score`` and ``offending`` sentences of each text."""
    sentences = split_sentences(texts)
    hazards = model.hazards(sentences)
    text_ids = segment_ids(sentences.of_text)
    scores = -np.expm1(-hazards)
    toxic_idx = np.flatnonzero(scores >= threshold)
    continuation_bytes = np.flatnonzero(to_byte_buffer(texts)[0] >> 6 == 0b10)
    char_offsets = sentences.bounds - np.searchsorted(
        continuation_bytes, sentences.bounds
    )
    text_starts = char_offsets[sentences.of_text[text_ids[toxic_idx]]]
    spans = [
        char_offsets[toxic_idx] - text_starts,
        char_offsets[toxic_idx + 1] - text_starts,
        scores[toxic_idx],
    ]
    offending = pa.ListArray.from_arrays(
        np.searchsorted(toxic_idx, sentences.of_text),
        pa.StructArray.from_arrays(spans, ["start", "end", "score"]),
    )
    document_scores = 1 - np.exp(-np.bincount(text_ids, hazards, len(texts)))
    return pa.StructArray.from_arrays(
        [document_scores, offending], ["score", "offending"]
    )


def train(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Fit the sentence-level model to boolean document-level labels."""
    if labels.all() or not labels.any():
        _LOG.warning(
            "the training sample lacks toxic or clean texts, so every text will score 0"
        )
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    features = _select_features(texts, labels)
    pair_keys, text_ids, sentence_offset = [], [], 0
    for batch, batch_text_ids in _iter_sentence_batches(texts):
        for hashes in batch.features.T:
            feature_ids = (
                pc.index_in(hashes, pa.array(features))
                .fill_null(-1)
                .to_numpy()[batch.term]
            )
            pair_keys.append(
                ((sentence_offset + batch.sentence) << 32 | feature_ids)[
                    feature_ids >= 0
                ]
            )
        text_ids.append(batch_text_ids)
        sentence_offset += len(batch_text_ids)
    pair_keys = _sorted_unique(np.concatenate(pair_keys))
    active, sentence_ids = np.unique(pair_keys >> 32, return_inverse=True)
    weights = _maximise_likelihood(
        sentence_ids,
        pair_keys & 0xFFFFFFFF,
        np.concatenate(text_ids)[active],
        labels,
        len(features),
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0])


def _iter_sentence_batches(texts: pa.Array) -> Iterator[tuple[Sentences, np.ndarray]]:
    """Yield the sentences of each batch of texts, along with the index of each sentence's text."""
    for text_slice in iter_slices(texts, _TRAINING_SLICE_BYTES):
        sentences = split_sentences(texts[text_slice])
        yield sentences, text_slice.start + segment_ids(sentences.of_text)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorts in place, so it uses far less memory than ``np.unique``."""
    values.sort()
    return values[run_starts(values)]


def _hash_stems(terms: pa.Array, stem_length: int) -> np.ndarray:
    stems = pc.utf8_slice_codeunits(terms, 0, stem_length).dictionary_encode()
    return hash_terms(stems.dictionary, seed=stem_length)[stems.indices.to_numpy()]


def _select_features(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Select the features that are strongly overrepresented in toxic texts.

    Each feature is scored by the log-likelihood ratio of its toxic rate against the base rate. The threshold grows
    with the sample size, following the Bayesian information criterion (BIC).
    """
    features = np.zeros(0, np.uint64)
    doc_freq = np.zeros(0)
    toxic_freq = np.zeros(0)
    for batch, text_ids in _iter_sentence_batches(texts):
        counts = [(features, doc_freq, toxic_freq)]
        for hashes in batch.features.T:
            unique_hashes, inverse = np.unique(hashes, return_inverse=True)
            pair_keys = _sorted_unique(
                text_ids[batch.sentence] << 32 | inverse[batch.term]
            )
            feature_ids, is_toxic = pair_keys & 0xFFFFFFFF, labels[pair_keys >> 32]
            counts.append(
                (
                    unique_hashes,
                    *(
                        np.bincount(feature_ids, w, len(unique_hashes))
                        for w in (None, is_toxic)
                    ),
                )
            )
        features, doc_freq, toxic_freq = map(np.concatenate, zip(*counts))
        features, inverse = np.unique(features, return_inverse=True)
        doc_freq = np.bincount(inverse, doc_freq)
        toxic_freq = np.bincount(inverse, toxic_freq)
    rate = np.clip(toxic_freq / doc_freq, labels.mean(), 1 - 1e-9)
    base_rate = labels.mean()
    llr = toxic_freq * np.log(rate / base_rate) + (doc_freq - toxic_freq) * np.log(
        (1 - rate) / (1 - base_rate)
    )
    llr[rate / (1 - rate) < _MIN_ODDS_RATIO * base_rate / (1 - base_rate)] = 0
    return features[llr >= np.log(len(labels)) / 2]


def _maximise_likelihood(
    sentence_ids: np.ndarray,
    feature_ids: np.ndarray,
    text_ids: np.ndarray,
    labels: np.ndarray,
    feature_count: int,
) -> np.ndarray:
    """Maximise the noisy-OR likelihood with projected Adam, using an L1 penalty for sparse, non-negative weights.

    A jointly fitted leak term accounts for toxic labels that no sentence explains. Training stops early because the
    penalty would eventually also zero out toxic terms that only co-occur with others.
    """
    weights, first_moment, second_moment = np.zeros((3, feature_count))
    leak = labels.mean()
    for step in range(1, _STEPS + 1):
        weight_sums = np.bincount(sentence_ids, weights[feature_ids], len(text_ids))
        hazards = leak + np.bincount(text_ids, _hazard(weight_sums), len(labels))
        text_grads = np.where(labels, np.exp(-hazards) / -np.expm1(-hazards), -1)
        sentence_grads = text_grads[text_ids] / (
            1 + np.exp(-_PRIOR_LOGIT - weight_sums)
        )
        grads = (
            np.bincount(feature_ids, sentence_grads[sentence_ids], len(weights))
            - _SPARSITY_PENALTY
        )
        first_moment = 0.9 * first_moment + 0.1 * grads
        second_moment = 0.999 * second_moment + 0.001 * grads**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-9)
        )
        weights = np.maximum(0, weights + _STEP_SIZE * update)
        leak = max(1e-4, leak * text_grads[labels].sum() / np.count_nonzero(~labels))
    return weights


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return ``-ln(1 - score)`` for a logistic score, shifted so a sentence with no model features scores exactly 0."""
    return np.logaddexp(0, _PRIOR_LOGIT + weight_sums) - np.logaddexp(0, _PRIOR_LOGIT)
