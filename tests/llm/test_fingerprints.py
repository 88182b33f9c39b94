import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from sheetmill.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    compute_signatures,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_tuples


def generalised_jaccard(*texts):
    left, right = (
        Counter({term: 1 + math.log(n) for term, n in Counter(text.split()).items()})
        for text in texts
    )
    return (left & right).total() / (left | right).total()


def generate_small_vocab_text(seed, num_words):
    return " ".join(random.Random(seed).choices(generate_words(0, 60), k=num_words))


@pytest.mark.parametrize(
    "left, right",
    [
        ("a", "a " * 20),
        ("a a a a a a b", "a b b b b b b"),
        (generate_small_vocab_text(1, 40), generate_small_vocab_text(2, 40)),
        (generate_small_vocab_text(3, 100), generate_small_vocab_text(4, 2000)),
        (generate_text(5, 50), generate_text(6, 50)),
    ],
    ids=range(5),
)
def test_collision_rate_approximates_generalised_jaccard_similarity(left, right):
    left_signature, right_signature = compute_signatures(
        pa.array([left, right]), 8000, seed=0
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        generalised_jaccard(left, right), abs=0.02
    )


def test_signature_depends_only_on_text(spark):
    rows = [*enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000)]), (4, "one")]
    fingerprints = (
        with_conflicting_columns(create_df(spark, rows), "fingerprint")
        .repartition(3)
        .select("doc_id", fingerprint("text"))
    )
    expected = [
        (doc_id, compute_signatures(pa.array([text], pa.string()), 64, 0).tobytes())
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(fingerprints) == sorted(expected)


def test_similarity_ignores_case_and_punctuation_and_uses_full_text(spark):
    prefix = generate_text(1, 5000)
    pairs = [
        ("Hello, «World»!", "hello world"),
        (None, "..."),
        ("", "word"),
        (prefix, f"{prefix} {generate_text(2, 5000)}"),
    ]
    texts = create_df(
        spark,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "id int, a string, b string",
    )
    fingerprints = texts.select(
        "id", fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    actual = [
        similarity
        for _, similarity in collect_sorted_tuples(
            fingerprints.select("id", estimate_similarity("a", "b"))
        )
    ]
    assert actual == [1, 1, 0, pytest.approx(0.5, abs=0.2)]


def test_empty_input_returns_no_signatures(spark):
    assert collect_sorted_tuples(create_df(spark, []).select(fingerprint("text"))) == []
