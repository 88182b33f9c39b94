import random
import string
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from contextlib import redirect_stdout
from functools import partial
from io import StringIO
from multiprocessing import get_context

import numpy as np
import pytest
import regex

from sheetmill.llm import line_dedup
from sheetmill.llm.line_dedup import fuzzy_line_dedup, remove_repeated_lines
from sheetmill.runtime import ScratchSpace
from tests.llm.corpus import (
    create_df,
    generate_words,
    generate_text,
    read_sample_rows,
    find_connected_components,
    with_conflicting_columns,
    apply_random_edits,
)
from tests.support.compare import collect_sorted_tuples


def edit_distance(left, right):
    """Return the Levenshtein distance using Myers' algorithm, which stores the DP column deltas as bit vectors."""
    char_masks, full_mask = {}, (1 << len(left)) - 1
    for pos, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << pos
    vert_pos, vert_neg = full_mask, 0
    for char in right:
        match_mask = char_masks.get(char, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def is_within_edit_distance(max_edits, longer, shorter):
    """Return whether the edit distance is at most `max_edits`.

    Trimming equal-length suffixes never increases the distance, so a prefix check rejects most pairs early.
    """
    length_diff = len(longer) - len(shorter)
    prefix_length = min(len(shorter), (max_edits - length_diff) * 3 // 2 + 8)
    return (
        edit_distance(shorter[:prefix_length], longer[: prefix_length + length_diff])
        <= max_edits
        and edit_distance(longer, shorter) <= max_edits
    )


def find_similar_pairs(texts, shares=8):
    """Return all pairs with an edit similarity of at least 0.8."""
    with ProcessPoolExecutor(shares, get_context("spawn")) as pool:
        partition_results = pool.map(
            partial(share_of_similar_pairs, sorted(texts, key=len), shares),
            range(shares),
        )
        return [pair for pairs in partition_results for pair in pairs]


def share_of_similar_pairs(texts, shares, share):
    """Return the similar pairs whose longer text is in partition `share` of `shares`.

    Candidates are pruned by n-gram counts, since one edit changes at most n of the n-grams.
    """
    lengths = np.array(list(map(len, texts)))
    trigrams = np.zeros((len(texts), 2039), np.int16)
    for counts, text in zip(trigrams, texts):
        codes = np.array(list(map(ord, text)))
        np.add.at(
            counts, (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) % len(counts), 1
        )
    fourgram_counts = (
        Counter(text[pos : pos + 4] for pos in range(len(text) - 3)) for text in texts
    )
    fourgrams = [
        {
            f"{gram}{occurrence}"
            for gram, count in counts.items()
            for occurrence in range(count)
        }
        for counts in fourgram_counts
    ]
    pairs = []
    for index, text in list(enumerate(texts))[share::shares]:
        max_edits = len(text) // 5
        start = np.searchsorted(lengths, len(text) - max_edits)
        candidates = start + np.flatnonzero(
            np.abs(trigrams[start:index] - trigrams[index]).sum(axis=1) <= 6 * max_edits
        )
        candidates = (
            other
            for other in candidates
            if len(fourgrams[index] & fourgrams[other])
            >= len(fourgrams[index]) - 4 * max_edits
        )
        pairs += (
            (text, texts[other])
            for other in candidates
            if is_within_edit_distance(max_edits, text, texts[other])
        )
    return pairs


def reference_dedup(texts):
    """Deduplicate by comparing all pairs of normalised lines."""
    lines = {
        (doc_id, line_no): line
        for doc_id in sorted(texts)
        for line_no, line in enumerate(texts[doc_id].split("\n"))
    }
    normalised = {
        key: " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))
        for key, line in lines.items()
    }
    first_occurrences = {
        text: key for key, text in reversed(normalised.items()) if text
    }
    edges = [
        (first_occurrences[a], first_occurrences[b])
        for a, b in find_similar_pairs(first_occurrences)
    ]
    retained_keys = set(
        find_connected_components(first_occurrences.values(), edges).values()
    )
    retained_lines = {doc_id: [] for doc_id in sorted(texts)}
    for key, line in lines.items():
        if key in retained_keys or not normalised[key]:
            retained_lines[key[0]].append(line)
    return [
        (doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in retained_lines.items()
    ]


def test_reference_prefix_filter_matches_full_edit_distance():
    rng = random.Random(0)
    for _ in range(500):
        shorter, longer = sorted(
            ("".join(rng.choices("aab", k=rng.randrange(1, 90))) for _ in range(2)),
            key=len,
        )
        distance = edit_distance(longer, shorter)
        for max_edits in range(len(longer) - len(shorter), distance + 2):
            assert is_within_edit_distance(max_edits, longer, shorter) == (
                distance <= max_edits
            )


def test_prefix_and_suffix_filters_match_full_edit_distance(spark):
    # The texts and typos are synthetic.
    rng, cases = random.Random(2), []
    for _ in range(400):
        left = "".join(rng.choices("aabé𝔘 ", k=rng.randrange(1, 150)))
        right = (
            "".join(rng.choice([char] * 12 + ["", "b", f"{char}é"]) for char in left)
            or "a"
        )
        distance = edit_distance(left, right)
        cases += [
            (left, right, max_edits, distance <= max_edits)
            for max_edits in {0, distance // 2, abs(distance - 1), distance}
        ]
    pairs_df = create_df(
        spark, cases, "one string, other string, edits int, expected boolean"
    )
    matched_df = pairs_df.filter(
        line_dedup._is_within_edit_distance(
            pairs_df["one"], pairs_df["other"], pairs_df["edits"]
        )
    )
    assert collect_sorted_tuples(matched_df) == collect_sorted_tuples(
        pairs_df.filter("expected")
    )
    matched_df = pairs_df.filter(
        line_dedup._is_within_edit_distance(
            pairs_df["one"], pairs_df["other"], pairs_df["edits"], endings_first=True
        )
    )
    assert collect_sorted_tuples(matched_df) == collect_sorted_tuples(
        pairs_df.filter("expected")
    )


def test_pair_comparison_codegen_stays_within_jit_method_size_limit(spark, monkeypatch):
    method_sizes = []
    original_compare = line_dedup._links_across_groups

    def record_method_sizes(batch_df, min_similarity):
        edges_df = original_compare(batch_df, min_similarity)
        edges_df.collect()
        with redirect_stdout(StringIO()) as codegen_output:
            edges_df.explain("codegen")
        method_sizes.extend(
            map(
                int,
                regex.findall(r"maxMethodCodeSize:(\d+)", codegen_output.getvalue()),
            )
        )
        return edges_df

    monkeypatch.setattr(line_dedup, "_links_across_groups", record_method_sizes)
    # The lines are synthetic. Typos in the suffixes leave the prefix as the only span the near-duplicates share.
    prefix, *suffixes = (
        generate_text(f"method {seed}", 60)[:99] + "x" for seed in range(13)
    )
    edited_suffixes = [
        "".join("0" if pos % 8 == 0 else char for pos, char in enumerate(suffix))
        for suffix in suffixes
    ]
    remove_repeated_lines(
        create_df(
            spark,
            list(
                enumerate(f"{prefix} {suffix}" for suffix in suffixes + edited_suffixes)
            ),
        )
    )
    assert max(method_sizes) <= 8000


def test_removes_near_duplicate_lines_of_varying_lengths(spark):
    # The lines and typos are synthetic.
    originals = [
        generate_text(seed, n_words)
        for seed, n_words in enumerate([12, 20, 35, 50, 200] * 8)
    ]
    pairs = [
        (line, apply_random_edits(line, seed)) for seed, line in enumerate(originals)
    ]
    for length in 4, 9, 14, 24, 64, 256:
        unspaced = "".join(generate_words(f"unspaced {length}", length))[:length]
        pairs.append((unspaced, f"{unspaced}s"))
    ideographs = "".join(map(chr, range(0x4E00, 0x4E50)))
    pairs += [
        ("newsletter", "nevsletler"),
        (ideographs, ideographs.replace("七", "梦")),
        ("a" * 400, "a" * 401),
    ]
    original_text, edited_text = map("\n".join, zip(*pairs))
    deduped_df = remove_repeated_lines(
        create_df(spark, [(1, original_text), (2, edited_text)])
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (1, original_text),
        (2, ""),
    ]


@pytest.mark.parametrize("tile_size", [256, 3])
def test_near_duplicate_clusters_match_all_pairs_reference(spark, tile_size):
    rng = random.Random(1)
    lines = [
        apply_random_edits(generate_text(seed % 4, 40), seed, seed % 3)
        for seed in range(150)
    ]
    # Permutations of the same words share many n-grams but form several clusters by edit distance.
    permutations = [" ".join(rng.sample(generate_words(9, 12), 12)) for _ in range(6)]
    lines += [
        f"{line} {rng.choice(generate_words(9, 12))}" for line in permutations * 5
    ]
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::40]) for doc_id in range(40)}
    rows = list(texts.items())
    expected = reference_dedup(texts)
    deduped_df = remove_repeated_lines(
        create_df(spark, rows + rows[::3]), tile_size=tile_size
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == sorted(
        expected + expected[::3]
    )


@pytest.mark.parametrize("tile_size", [256, 2])
def test_finds_near_duplicates_among_dissimilar_lines_with_shared_prefix(
    spark, tile_size
):
    # The lines are synthetic. Typos in the suffixes leave the prefix as the only span the near-duplicates share.
    def generate_segment(seed):
        return generate_text(seed, 60)[:99] + "x"

    prefix = generate_segment("passage")
    suffixes = [generate_segment(f"ending {seed}") for seed in range(12)]
    edited_suffixes = [
        "".join("0" if pos % 8 == 0 else char for pos, char in enumerate(suffix))
        for suffix in suffixes
    ]
    rows = [
        (doc_id, f"{prefix} {suffix}")
        for doc_id, suffix in enumerate(suffixes + edited_suffixes)
    ]
    deduped_df = remove_repeated_lines(create_df(spark, rows), tile_size=tile_size)
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == rows[:12] + [
        (doc_id, "") for doc_id in range(12, 24)
    ]


def test_finds_near_duplicates_with_scattered_typos_at_varying_lengths(spark):
    # The lines and typos are synthetic.
    rng, lengths, rows = random.Random(0), [12, 20, 40, 100, 300, 1000], []
    for doc_id, length in enumerate(lengths):
        originals = [
            generate_text(f"{length} {seed}", length)[: length - 1] + "x"
            for seed in range(200)
        ]
        copies = list(map(list, originals))
        for chars in copies:
            for pos in rng.sample(
                [pos for pos, char in enumerate(chars) if char != " "], length // 10
            ):
                chars[pos] = rng.choice(string.ascii_lowercase.replace(chars[pos], ""))
        rows += [
            (doc_id, "\n".join(originals)),
            (100 + doc_id, "\n".join(map("".join, copies))),
        ]
    removed_counts = [
        count
        for _, count in collect_sorted_tuples(
            remove_repeated_lines(create_df(spark, rows)), "doc_id", "n_removed"
        )
    ]
    assert (
        max(removed_counts[: len(lengths)]) == 0
        and min(removed_counts[len(lengths) :]) >= 180
    )


def test_keeps_dissimilar_lines_with_shared_prefix_without_comparing_all_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = line_dedup._verified
    monkeypatch.setattr(
        line_dedup,
        "_verified",
        lambda *args: pair_counts.append(args[0].count()) or original_verify(*args),
    )
    rows = [
        (doc_id, f"{generate_text(0, 20)} {generate_text(doc_id, 20)}")
        for doc_id in range(1, 1001)
    ]
    assert (
        collect_sorted_tuples(
            remove_repeated_lines(create_df(spark, rows)), "doc_id", "text"
        )
        == rows
    )
    assert pair_counts[0] < 5 * len(rows)


def test_dissimilar_pairs_with_shared_prefix_are_not_materialised(spark, monkeypatch):
    row_counts, original_save = [], ScratchSpace.save

    def save_and_count(scratch, df):
        saved_df = original_save(scratch, df)
        row_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(ScratchSpace, "save", save_and_count)
    rows = [
        (doc_id, f"{generate_text(0, 20)} {generate_text(doc_id, 20)}")
        for doc_id in range(1, 301)
    ]
    assert (
        collect_sorted_tuples(
            remove_repeated_lines(create_df(spark, rows)), "doc_id", "text"
        )
        == rows
    )
    assert max(row_counts) < 60 * len(rows)


def test_lines_with_many_anchors_are_shuffled_in_small_batches_without_losing_matches(
    spark, monkeypatch
):
    batch_sizes = []
    shuffle_counts = []
    original_compare = line_dedup._links_across_groups

    def record_batch_metrics(batch_df, min_similarity):
        edges_df = original_compare(batch_df, min_similarity)
        edges_df.collect()
        batch_sizes.append(batch_df.selectExpr("sum(line.length)").first()[0])
        plan = (
            edges_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )
        shuffle_counts.append(plan.count("+- Exchange hashpartitioning(anchor"))
        return edges_df

    monkeypatch.setattr(line_dedup, "_links_across_groups", record_batch_metrics)
    monkeypatch.setattr(line_dedup, "_SMALLEST_WAVE", 1)
    # The lines are synthetic. Typos in the suffixes leave the prefix as the only span the near-duplicates share.
    prefix, *suffixes = (
        generate_text(f"wave {seed}", 60)[:99] + "x" for seed in range(13)
    )
    edited_suffixes = [
        "".join("0" if pos % 8 == 0 else char for pos, char in enumerate(suffix))
        for suffix in suffixes
    ]
    rows = [
        (doc_id, f"{prefix} {suffix}")
        for doc_id, suffix in enumerate(suffixes + edited_suffixes)
    ]
    deduped_df = remove_repeated_lines(create_df(spark, rows), anchors=8, tile_size=12)
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == rows[:12] + [
        (doc_id, "") for doc_id in range(12, 24)
    ]
    shuffled_size = sum(filter(None, batch_sizes))
    input_size = sum(len(text) for _, text in rows)
    assert (
        shuffled_size > 4 * input_size
        and max(filter(None, batch_sizes)) < shuffled_size / 2
    )
    assert max(shuffle_counts) == 1


def test_varying_length_lines_with_shared_prefix_are_compared_once_per_pair(
    spark, monkeypatch
):
    compared_pairs = []
    original_similar = line_dedup._similar

    def record_compared_pairs(pairs_df, left, right, max_edits, should_compare, *args):
        if "one" in pairs_df.columns:
            compared_pairs.extend(
                collect_sorted_tuples(
                    pairs_df.filter(should_compare).select(
                        left.alias("one"), right.alias("other")
                    )
                )
            )
        return original_similar(pairs_df, left, right, max_edits, should_compare, *args)

    monkeypatch.setattr(line_dedup, "_similar", record_compared_pairs)
    rows = [
        (
            doc_id,
            f"{generate_text(0, 60)[:199]}x {generate_text(doc_id, 90)[: 200 + 2 * doc_id]}x",
        )
        for doc_id in range(1, 41)
    ]
    assert (
        collect_sorted_tuples(
            remove_repeated_lines(create_df(spark, rows), anchors=60), "doc_id", "text"
        )
        == rows
    )
    assert (
        len(compared_pairs) == len(set(map(frozenset, compared_pairs))) == 40 * 39 // 2
    )


def test_handles_edge_case_long_and_duplicate_documents(spark):
    long_line = generate_text(1, 70_000)
    many_lines = "\n".join(generate_text(seed, 5) for seed in range(2, 5002))
    cases = [
        (None, "Subscribe now!", ("Subscribe now!", 1, 0)),
        (1, None, (None, 0, 0)),
        (2, "", ("", 1, 0)),
        (
            3,
            "Título\r\n\n---\nSUBSCRIBE, now\ntítulo\n---\n",
            ("Título\r\n\n---\n---\n", 7, 2),
        ),
        (4, "subscribe   now", ("", 1, 1)),
        (5, "same row", ("same row", 1, 0)),
        (5, "same row", ("same row", 1, 0)),
        (6, long_line, (long_line, 1, 0)),
        (7, f"{apply_random_edits(long_line, 1, 5)}\nown words", ("own words", 2, 1)),
        (8, f"{many_lines}\n{many_lines}", (many_lines, 10_000, 5000)),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [case[:2] for case in cases]),
        "doc kept lines line no place given n_removed",
    )
    deduped_df = remove_repeated_lines(docs_df)
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "text", "n_lines", "n_removed"
    ) == [(case[0], *case[2]) for case in cases]
    assert set(collect_sorted_tuples(deduped_df, "doc", "kept", "`odd.name`")) == {
        ("unrelated",) * 3
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(remove_repeated_lines(create_df(spark, []))) == []


def test_sample_documents_match_all_pairs_reference(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_dir, "documents")
    }
    assert collect_sorted_tuples(
        fuzzy_line_dedup(spark, sample_dir), "doc_id", "text"
    ) == reference_dedup(texts)
