"""Tests that date columns are detected per group with a single shuffle."""

import pytest

from sheetmill.operators.cleaning import convert_date_columns
from sheetmill.operators.ordering import MIN_BLOCK_ROWS_CONF, RowOrder
from sheetmill.runtime import create_local_df
from tests.support.compare import collect_sorted_tuples
from tests.support.running import setting, measure_shuffle_rows

ORDER = RowOrder(["g"], ["pos"])
DAY, ISO = "02/03/2024", "2024-03-02"


def table(spark, records):
    columns = ["g", "pos", "a", "b"]
    return create_local_df(
        spark,
        [dict(zip(columns, row)) for row in records],
        "g int, pos int, a string, b string",
    )


def test_small_groups_are_shuffled_once(spark):
    df = spark.range(1000).selectExpr("id % 50 AS g", "id AS pos", f"'{DAY}' AS a")
    assert measure_shuffle_rows(convert_date_columns(df, ["a"], ORDER)) == 1000


@pytest.mark.parametrize("block_rows", ["1", "30000"], ids=["split", "whole"])
@pytest.mark.parametrize("large, small", [(1, None), (None, 1)])
def test_detection_handles_null_keys_null_values_and_duplicate_rows(
    spark, block_rows, large, small
):
    # In the large group, column a has leading nulls and six dates in its first ten non-null values; b has only five.
    value_pairs = zip([None] * 150 + [DAY] * 6 + ["x"] * 44, ["x"] * 5 + [DAY] * 195)
    large_group_rows = [(large, pos, a, b) for pos, (a, b) in enumerate(value_pairs)]
    small_group_rows = [
        (small, None, "x", DAY),
        (small, 0, DAY, "x"),
        (small, 0, DAY, "x"),
        (2, 0, None, None),
    ]
    df = table(spark, large_group_rows + small_group_rows)
    expected = [
        (g, pos, ISO if a == DAY else None, b, 1)
        for g, pos, a, b in large_group_rows + small_group_rows[:3]
    ] + [(*small_group_rows[3], 0)]
    with setting(spark, MIN_BLOCK_ROWS_CONF, block_rows):
        assert (ORDER.fit(df).blocks is not None) == (block_rows == "1")
        actual = collect_sorted_tuples(convert_date_columns(df, ["a", "b"], ORDER))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_empty_output(spark):
    converted_df = convert_date_columns(table(spark, []), ["a"], ORDER)
    assert (
        converted_df.columns == ["g", "pos", "a", "b", "converted_columns"]
        and collect_sorted_tuples(converted_df) == []
    )
