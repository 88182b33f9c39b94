"""Window measures over ordered rows, and splitting large groups into blocks."""

import pytest
from pyspark.sql import functions as F

from sheetmill.operators import measures
from sheetmill.operators.ordering import RowOrder
from sheetmill.runtime import create_local_df
from tests.support.compare import assert_same_rows, collect_rows

VALUES = [None, 10, 20, None, 30, 15]


@pytest.fixture
def cases(spark):
    x = F.col("x")
    return {
        "average": (measures.running_average(x), [None, 10, 15, 15, 20, 18.75]),
        "sum": (measures.running_sum(x), [0, 10, 30, 30, 60, 75]),
        "count": (measures.running_count(x), [0, 1, 2, 2, 3, 4]),
        "above": (measures.running_count_if(x > 15), [0, 0, 1, 1, 2, 2]),
        "other": (measures.running_count_if(~x.eqNullSafe(10)), [1, 1, 2, 3, 4, 5]),
        "max": (measures.running_max(x), [None, 10, 20, 20, 30, 30]),
        "min": (measures.running_min(x), [None, 10, 10, 10, 10, 10]),
        "mean_of_2": (
            measures.rolling_average(x, 2),
            [None, None, 15, None, None, 22.5],
        ),
        "sum_of_2": (measures.rolling_sum(x, 2), [None, None, 30, None, None, 45]),
        "sum_of_1": (measures.rolling_sum(x, 1), VALUES),
        "share": (measures.percent_of_total(x), [None, 40 / 3, 80 / 3, None, 40, 20]),
        "change": (measures.percent_change(x), [None, None, 100, 0, 50, -50]),
        "previous": (measures.previous_value(x), [None, None, 10, 20, 20, 30]),
        "from_end": (measures.position_from_end(), [5, 4, 3, 2, 1, 0]),
        "first": (measures.on_first_row(F.lit(1)), [1, None, None, None, None, None]),
        "last": (measures.on_last_row(F.lit(1)), [None, None, None, None, None, 1]),
    }


@pytest.fixture
def all_measures(cases):
    return {name: measure for name, (measure, _) in cases.items()}


def test_measures_return_expected_values(spark, cases, all_measures):
    df = create_local_df(
        spark,
        [{"g": 1, "pos": pos, "x": x} for pos, x in enumerate(VALUES)],
        "g int, pos int, x int",
    )
    result = collect_rows(
        RowOrder(["g"], ["pos"]).measure(df, all_measures).orderBy("pos")
    )
    for name, (_, expected) in cases.items():
        assert [row[name] for row in result] == pytest.approx(expected), name


def make_skewed_df(spark, num_rows):
    """Build a DataFrame with a third of its rows in one group, a third in the null group, and null and tied sort keys."""
    return spark.range(num_rows).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'it\\'s \"hot\"' WHEN 1 THEN string(id % 97) END AS g",
        "IF(id % 11 = 0, NULL, TIMESTAMP_NTZ '2024-03-01' + INTERVAL 1 MICROSECOND * (hash(id) % 400)) AS t",
        "IF(id % 89 = 0 OR id BETWEEN 100 AND 300, NULL, hash(id, 1) % 40) AS x",
    )


@pytest.mark.parametrize(("group", "by"), [(["g"], ["t", "id"]), ([], ["id"])])
def test_split_groups_match_unsplit_results(
    spark, tiny_blocks, all_measures, group, by
):
    df = make_skewed_df(spark, 900)
    measures_by_name = all_measures | {
        "longer_than_a_block": measures.rolling_sum(F.col("id"), 70)
    }
    split_order = RowOrder(group, by).fit(df)
    assert split_order.blocks is not None
    assert_same_rows(
        split_order.measure(df, measures_by_name),
        collect_rows(RowOrder(group, by, fitted=True).measure(df, measures_by_name)),
    )


def test_skewed_groups_are_split_into_small_blocks(spark, tiny_blocks):
    df = make_skewed_df(spark, 60_000)
    block_sizes_df = (
        RowOrder(["g"], ["t", "id"])
        .fit(df)
        .blocks.assign(df)
        .groupBy("g", "_block")
        .count()
    )
    assert block_sizes_df.selectExpr("max(count)").first()[0] < 60_000 / 12


def test_small_groups_are_not_split(spark):
    assert (
        RowOrder(["g"], ["id"])
        .fit(spark.range(300_000).selectExpr("id", "id % 1000 AS g"))
        .blocks
        is None
    )


@pytest.mark.parametrize("fitted", [True, False])
def test_running_sum_is_null_only_on_overflow(spark, tiny_blocks, fitted):
    df = spark.range(200).selectExpr(
        "id", f"IF(id IN (10, 50), 1, IF(id = 120, -1, 0)) * {2**62} AS x"
    )
    sums_df = RowOrder([], ["id"], fitted).measure(
        df, {"total": measures.running_sum(F.col("x"))}
    )
    totals = {row["id"]: row["total"] for row in collect_rows(sums_df)}
    assert totals == {
        n: 0 if n < 10 else None if 50 <= n < 120 else 2**62 for n in range(200)
    }
