"""Skew-resistant joins and aggregations match their plain join and window equivalents."""

import pytest
from pyspark.sql import functions as F

from sheetmill.operators import hot_keys
from sheetmill.operators.hot_keys import (
    lookup_join,
    salted_join,
    prefiltered_join,
    with_group_totals,
    with_exclusive_prefix_sums,
)
from tests.support.compare import collect_sorted_tuples
from tests.support.running import measure_shuffle_rows


@pytest.fixture
def rows(spark):
    return spark.range(300).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 10 END AS k"
    )


def test_salted_join_handles_null_and_duplicate_keys(spark, rows):
    lookup_df = spark.sql(
        "VALUES (7L, 'a'), (7L, 'b'), (NULL, 'c'), (99L, 'd') AS t(k, v)"
    )
    expected_df = rows.join(lookup_df, rows.k.eqNullSafe(lookup_df.k), "left")
    assert collect_sorted_tuples(
        salted_join(rows, lookup_df, ["k"], "id"), "id", "v"
    ) == collect_sorted_tuples(expected_df, "id", "v")


def test_salted_join_never_broadcasts_replicated_side(spark, rows, capsys):
    salted_join(
        rows, spark.range(10).selectExpr("id AS k", "-id AS v"), ["k"], "id"
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("crowded_rows", [20, 1000])
def test_large_lookup_join_replicates_only_hot_keys(
    spark, rows, monkeypatch, crowded_rows
):
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(hot_keys, "CROWDED_ROWS", crowded_rows, raising=False)
    lookup_df = spark.sql(
        "VALUES (7L, 'a'), (2L, 'b'), (NULL, 'c'), (99L, 'd') AS t(k, v)"
    )
    actual_df = lookup_join(rows, lookup_df, ["k"], "id")
    expected_df = rows.join(lookup_df, rows.k.eqNullSafe(lookup_df.k), "left")
    assert actual_df.columns == ["id", "k", "v"] and collect_sorted_tuples(
        actual_df, "id", "v"
    ) == collect_sorted_tuples(expected_df, "id", "v")
    # Key 7 has 110 rows and the null key has 100, so at 20 rows per salt bucket they need 6 and 5 buckets.
    assert measure_shuffle_rows(actual_df) == 300 + (
        6 + 5 + 2 if crowded_rows == 20 else 4
    )


def test_group_totals_match_window_function(rows):
    totals_df = with_group_totals(rows, ["k"], [F.sum("id").alias("total")], "id")
    assert collect_sorted_tuples(totals_df, "id", "total") == collect_sorted_tuples(
        rows, "id", "sum(id) OVER (PARTITION BY k)"
    )


def test_exclusive_prefix_sums_match_window_function(rows):
    sums_df = with_exclusive_prefix_sums(
        rows,
        ["k"],
        ["id"],
        F.floor(F.col("id") / 16),
        {"before": F.col("id"), "rank": F.lit(1)},
    )
    window = "OVER (PARTITION BY k ORDER BY id)"
    expected = collect_sorted_tuples(
        rows, "id", f"sum(id) {window} - id", f"row_number() {window} - 1"
    )
    assert collect_sorted_tuples(sums_df, "id", "before", "rank") == expected


def test_prefiltered_join_is_exact(spark, rows):
    keys_df = spark.range(-7, 1000, 7)
    assert collect_sorted_tuples(
        prefiltered_join(rows, keys_df, "id")
    ) == collect_sorted_tuples(rows.filter("id % 7 = 0"))
