import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sheetmill.llm.mixing import (
    measure,
    permute_index,
    plan_mix,
    build_source_mix,
    plan_weighted_mix,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows, collect_sorted_tuples
from tests.support.running import setting

SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS = "source string, weight double"


def make_numbered_text(doc_id, n_words):
    return " ".join(f"{doc_id}:{pos}" for pos in range(n_words))


def reference_targets(source_sizes):
    """Allocate word targets by weight, cap each source at three times its size, and redistribute the excess."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        words_per_weight = (
            sum(source_sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        sources_over_cap = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_meets_targets(usage_df, rows):
    docs = {
        doc_id: (source, len((text or "").encode().split()))
        for doc_id, source, text in rows
    }
    source_sizes = Counter()
    sampled_counts = Counter()
    for source, size in docs.values():
        source_sizes[source] += size
    targets = reference_targets(source_sizes)
    usage_rows = collect_rows(usage_df)
    assert len(usage_rows) == len(docs)
    for row in usage_rows:
        source, size = docs[row["doc_id"]]
        assert (row["size"], row["source_size"], row["target"]) == (
            size,
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        epochs = round(targets[source]) // max(source_sizes[source], 1)
        assert epochs * size <= row["taken"] <= min(3, epochs + 1) * size
        sampled_counts[source] += row["taken"]
    assert sampled_counts == pytest.approx(targets, abs=0.501)


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (
            doc_id,
            "big" if doc_id % 5 else "small",
            make_numbered_text(doc_id, doc_id % 37),
        )
        for doc_id in range(2000)
    ]
    return create_df(spark, rows, SCHEMA)


def plan_small_block_mix(corpus):
    weights_df = create_df(
        corpus.sparkSession,
        [("big", 1.0), ("small", 0.5), ("small", 0.5), ("absent", 9.0)],
        WEIGHTS,
    )
    return plan_mix(measure(corpus), weights_df, block_words=4, shard_blocks=50)


@pytest.fixture(scope="module")
def mix(corpus):
    return plan_small_block_mix(corpus)


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permute_index_is_a_key_dependent_bijection(spark, size):
    permuted_columns = (
        permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2)
    )
    first, second = zip(*spark.range(size).select(*permuted_columns).collect())
    assert sorted(first) == sorted(second) == list(range(size))
    assert sum(a == b for a, b in zip(first, second)) < 8


def test_edge_case_long_and_duplicate_documents_meet_targets(spark):
    rows = [(doc_id, "Zoo", text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (4, "Zoo", "one"),
        (None, "b", "no id"),
    ]
    rows += [
        (20, "", None),
        (21, None, make_numbered_text(21, 9000)),
        (22, "é", make_numbered_text(22, 100_000)),
    ]
    rows += [
        (doc_id, "ab"[doc_id % 2], make_numbered_text(doc_id, 300))
        for doc_id in range(30, 130)
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, SCHEMA), "doc size target taken weight"
    )
    assert_meets_targets(plan_weighted_mix(docs_df).usage(), rows)


def test_source_counts_per_shard_follow_multinomial_distribution(mix):
    slots_df = (
        mix.spans.select("shard", "slot", "source").distinct().filter("shard < 160")
    )
    counts = collect_sorted_tuples(
        slots_df.filter("source = 'small'").groupBy("shard").count(), "count"
    )
    assert collect_sorted_tuples(slots_df, "shard", "slot") == [
        (shard, slot) for shard in range(160) for slot in range(50)
    ]
    assert statistics.mean(count for count, in counts) == pytest.approx(25, abs=1)
    assert statistics.variance(count for count, in counts) == pytest.approx(
        50 * 0.5 * 0.5, rel=0.35
    )


def test_block_word_counts_match_reported_usage(corpus, mix):
    blocks = [words for words, in collect_sorted_tuples(mix.blocks(corpus), "words")]
    sampled_counts = Counter(
        int(word.split(":")[0]) for words in blocks for word in words
    )
    assert sampled_counts == Counter(
        dict(collect_sorted_tuples(mix.usage(), "doc_id", "taken"))
    )
    assert sum(len(words) != 4 for words in blocks) <= 4


def test_whole_documents_approximate_source_targets(corpus, mix):
    rows = collect_sorted_tuples(mix.whole_documents(corpus.union(corpus)))
    word_counts = Counter(source for _, source, text in rows for _ in text.split())
    assert (
        set(rows) <= set(collect_sorted_tuples(corpus))
        and max(Counter(rows).values()) == 3
    )
    assert word_counts == pytest.approx(
        dict(collect_sorted_tuples(mix.sources, "source", "target")), rel=0.06
    )


def test_mix_is_deterministic_regardless_of_partitioning(spark, corpus, mix):
    with setting(spark, "spark.sql.shuffle.partitions", "37"):
        rerun_spans = collect_sorted_tuples(
            plan_small_block_mix(corpus.repartition(5)).spans
        )
    assert rerun_spans == collect_sorted_tuples(mix.spans)


def test_many_sources_are_planned_in_blocks(spark, tiny_blocks):
    rows = [
        (
            doc_id,
            f"s{doc_id}" if doc_id else None,
            make_numbered_text(doc_id, doc_id % 9 * 4),
        )
        for doc_id in range(200)
    ]
    assert_meets_targets(
        plan_weighted_mix(create_df(spark, rows, SCHEMA)).usage(), rows
    )


def test_source_assignment_matches_reference_weighted_sampling(spark, mix):
    slots = collect_sorted_tuples(
        mix.spans.select("shard", "slot", "source").distinct(), "shard", "source"
    )
    quotas = Counter(source for _, source in slots)
    weighted_sources = sorted(quotas.elements())
    expected = Counter()
    for slot, slot_hash in collect_sorted_tuples(
        spark.range(len(weighted_sources)), "id", "xxhash64(0, id)"
    ):
        if quotas[source := weighted_sources[slot_hash % len(weighted_sources)]]:
            quotas[source] -= 1
            expected[slot // 50, source] += 1
    assert (
        Counter(slot for slot in slots if slot[0] * 50 < len(weighted_sources))
        == expected
    )


def test_excludes_sources_without_weight_and_caps_the_rest(spark):
    docs_df = create_df(
        spark, [(1, "a", "x y"), (2, "b", "x " * 50), (3, "c", "x")], SCHEMA
    )
    usage_df = plan_mix(
        measure(docs_df), create_df(spark, [("a", 1.0), ("b", 0.0)], WEIGHTS)
    ).usage()
    assert collect_sorted_tuples(usage_df, "doc_id", "taken") == [
        (1, 6),
        (2, 0),
        (3, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]])
def test_input_without_words_has_zero_usage(spark, rows):
    empty_mix = plan_weighted_mix(create_df(spark, rows, SCHEMA))
    assert collect_sorted_tuples(empty_mix.usage()) == [(1, 0, 0, 0.0, 0)] * len(rows)


def test_sample_documents_meet_targets(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["source"], doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    assert_meets_targets(build_source_mix(spark, sample_dir), rows)
