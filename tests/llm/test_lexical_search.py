import math
import random
import re
from collections import Counter, defaultdict

import pytest

from sheetmill.llm.lexical_search import find_benchmark_matches, rank_documents
from sheetmill.llm.lexical_search_sql import BENCHMARK_MATCHES_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, run_sql, collect_sorted_tuples

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_ranking(docs, items, top_k=50):
    """Score every document against every item with BM25 and return the ``top_k`` hits per item."""
    doc_term_freqs = [
        (doc_id, Counter(terms)) for doc_id, text in docs if (terms := tokenize(text))
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(doc_term_freqs) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    query_terms = defaultdict(set)
    ranked = []
    length_norms = [
        20 * (50 + 50 * term_freqs.total() * len(doc_term_freqs) // total_terms)
        for _, term_freqs in doc_term_freqs
    ]
    for item_id, text in items:
        query_terms[item_id].update(tokenize(text))
    for item_id, terms in query_terms.items():
        hits = []
        for (doc_id, term_freqs), length_norm in zip(doc_term_freqs, length_norms):
            matched_terms = terms & term_freqs.keys()
            score = sum(
                idf[term]
                * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + length_norm))
                for term in matched_terms
            )
            hits += [{"item_id": item_id, "doc_id": doc_id, "score": score}] * (
                score > 0
            )
        hits.sort(key=lambda hit: (-hit["score"], hit["doc_id"] is None, hit["doc_id"]))
        ranked += [hit | {"rank": rank} for rank, hit in enumerate(hits[:top_k], 1)]
    return ranked


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_ranking_with_ties_matches_reference_across_block_sizes(spark, block_bytes):
    rng = random.Random(1)
    words = ["a", "ab", "AB", "b", "aba", "É", "é", "a1", "梦"]
    texts = [
        "".join(word + rng.choice(" -_\n") for word in rng.choices(words, k=n % 5))
        for n in range(400)
    ]
    docs = list(enumerate(texts))
    items = list(enumerate(texts[:10]))
    shuffled = create_df(spark, docs[::-1]).repartition(3)
    actual = rank_documents(
        shuffled, create_df(spark, items, ITEM_SCHEMA), top=7, block_bytes=block_bytes
    )
    assert_same_rows(actual, reference_ranking(docs, items, 7))


def test_matches_whole_terms_only(spark):
    docs = create_df(
        spark,
        [
            (1, "concatenate cats"),
            (2, "CAT"),
            (3, "cat,cat cat"),
            (4, "ca"),
            (5, "t caté"),
        ],
    )
    assert collect_sorted_tuples(
        rank_documents(docs, create_df(spark, [(0, "cat cat")], ITEM_SCHEMA)),
        "rank",
        "doc_id",
    ) == [(1, 3), (2, 2)]


def test_handles_edge_case_long_and_duplicate_rows(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (None, "one"),
        (20, generate_text(1, 300_000)),
        (21, "z" * 300_000),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "two"),
        (None, "one"),
        (20, generate_text(1, 5000)),
        (21, "z" * 300_000),
    ]
    column_names = "score rank item term terms block hash lane"
    actual = rank_documents(
        with_conflicting_columns(create_df(spark, docs), column_names),
        with_conflicting_columns(create_df(spark, items, ITEM_SCHEMA), column_names),
    )
    assert_same_rows(actual, reference_ranking(docs, items))


@pytest.mark.parametrize(
    "docs, items",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, "..")], [(1, "a"), (2, None)])],
)
def test_returns_no_rows_when_nothing_matches(spark, docs, items):
    assert (
        collect_sorted_tuples(
            rank_documents(create_df(spark, docs), create_df(spark, items, ITEM_SCHEMA))
        )
        == []
    )


def test_sample_documents_match_reference_ranking(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(sample_dir, "benchmark")
    ]
    assert_same_rows(
        find_benchmark_matches(spark, sample_dir), reference_ranking(docs, items)
    )


def test_sample_documents_match_sql_ranking(spark, sample_dir):
    assert_same_rows(
        find_benchmark_matches(spark, sample_dir),
        run_sql(BENCHMARK_MATCHES_SQL, sample_dir).to_pylist(),
    )
