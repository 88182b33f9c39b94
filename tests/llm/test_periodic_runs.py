"""Tests for detecting and collapsing periodic runs. All repetitive texts are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetmill.llm.periodic_runs import (
    COVER,
    MODULUS,
    LceIndex,
    collapse_runs,
    find_periodic_runs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows, collect_sorted_tuples

PHRASES = st.recursive(
    st.lists(st.sampled_from("abé"), min_size=1, max_size=5),
    lambda children: st.builds(
        lambda prefix, pattern, repeats: prefix + pattern * repeats,
        children,
        children,
        st.integers(1, 9),
    ),
    max_leaves=4,
).filter(lambda words: len(words) < 500)


def reference_periodic_runs(text, min_length=24, min_repeats=3):
    """Find and collapse periodic runs by brute force, checking every period at every word position."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = "".join(
            "01"[left == right] for left, right in zip(words, words[period:])
        )
        for start, end in (match.span() for match in re.finditer("1+", match_mask)):
            if end - start + period >= max(min_length, min_repeats * period):
                runs.setdefault((start, end - start + period), period)
    dropped_positions = {
        pos
        for (start, length), period in runs.items()
        for pos in range(start + period, start + length)
    }
    run_records = [
        {"start": start, "length": length, "period": period}
        for (start, length), period in runs.items()
    ]
    return {
        "n_words": len(words),
        "runs": sorted(run_records, key=lambda run: (run["start"], run["period"])),
        "collapsed": " ".join(
            word for pos, word in enumerate(words) if pos not in dropped_positions
        ),
    }


def test_difference_cover_generates_all_residues():
    assert {(second - first) % MODULUS for first in COVER for second in COVER} == set(
        range(MODULUS)
    )


@pytest.mark.parametrize("rare", [0.0, 0.003, 0.5])
def test_longest_common_extensions_match_brute_force(rare):
    rng = np.random.default_rng(1)
    symbols = np.append(rng.random(3000) < rare, 2)
    left, right = np.array([rng.choice(3000, 2, replace=False) for _ in range(2000)]).T
    max_lengths = len(symbols) - np.maximum(left, right)
    expected = [
        np.argmax(symbols[a : a + length] != symbols[b : b + length])
        for a, b, length in zip(left, right, max_lengths)
    ]
    assert (
        LceIndex(symbols, np.array([0, len(symbols)])).between(left, right).tolist()
        == expected
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(PHRASES.map(" ".join), min_size=1, max_size=4),
    st.sampled_from([(24, 3), (2, 2), (7, 4)]),
)
def test_runs_match_brute_force(texts, thresholds):
    assert find_periodic_runs(pa.array(texts), *thresholds).to_pylist() == [
        reference_periodic_runs(text, *thresholds) for text in texts
    ]


def test_run_requires_min_length_and_min_repeats():
    texts = [
        "a " * 23,
        "a " * 24,
        f"{generate_text(1, 9)} " * 3,
        " ".join((generate_text(1, 9).split() * 3)[:-1]),
    ]
    assert [
        len(result["runs"])
        for result in find_periodic_runs(pa.array(texts), 24, 3).to_pylist()
    ] == [0, 1, 1, 0]


def test_handles_edge_case_and_duplicate_rows_without_shuffle(spark):
    rng = random.Random(1)
    periodic_texts = [
        f"{generate_text(n, n)}\n"
        + f"{generate_text(-n, rng.randint(1, 30))}\t" * rng.randint(1, 30)
        for n in range(40)
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + periodic_texts),
        (None, "x y " * 20),
        (None, "x y " * 20),
    ]
    collapsed_df = collapse_runs(
        with_conflicting_columns(create_df(spark, rows), "runs collapsed n_words start")
    )
    results = collect_rows(collapsed_df)
    assert len(results) == len(rows) and "Exchange" not in get_executed_plan(
        collapsed_df
    )
    for row in results:
        assert (
            row.items()
            >= (reference_periodic_runs(row["text"]) | {"start": "unrelated"}).items()
        )


def test_collapses_runs_in_very_long_texts(spark):
    passage = generate_text(2, 30_000)
    rows = [(1, "ha " * 300_000), (2, f"intro {passage} {passage} {passage} end")]
    assert collect_sorted_tuples(
        collapse_runs(create_df(spark, rows)), "doc_id", "inline(runs)", "collapsed"
    ) == [
        (1, 0, 300_000, 1, "ha"),
        (2, 1, 90_000, 30_000, f"intro {passage} end"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(collapse_runs(create_df(spark, []))) == []
