"""Tests for applying a sequence of calculations."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from sheetmill.operators.calculations import (
    Calculation,
    apply_formulas,
    apply_calculations,
)
from sheetmill.operators.ordering import RowOrder
from sheetmill.runtime import create_local_df
from tests.support.compare import collect_sorted_tuples


@pytest.fixture
def rows(spark):
    records = [
        {"g": 1, "pos": pos, "day": day, "x": x}
        for pos, (day, x) in enumerate([("c", "1"), ("a", "-"), ("b", "4")])
    ]
    return create_local_df(spark, records, "g int, pos int, day string, x string")


def run(df, *calculations):
    return apply_calculations(
        df, calculations, RowOrder(["g"], ["pos"]), datetime(2024, 6, 15, 6)
    )


def test_calculations_can_reference_earlier_results(rows):
    result = run(
        rows,
        Calculation("total", "cumulative_sum", "x"),
        Calculation("total", "cumulative_sum", "total", cast="int"),
        Calculation("twice", formula="total * 2"),
        Calculation("big", "cumulative_count", "twice", condition=">= 4"),
    )
    assert result.skipped == []
    assert collect_sorted_tuples(result.rows, "pos", "total", "twice", "big") == [
        (0, 1, 2, 0),
        (1, 2, 4, 1),
        (2, 7, 14, 2),
    ]


def test_missing_value_matches_only_not_equal_condition(rows):
    result = run(
        rows,
        Calculation("other", "cumulative_count", "x", condition="!= 1"),
        Calculation("small", "cumulative_count", "x", condition="BETWEEN 0 AND 4"),
    )
    assert result.rows.columns == [*rows.columns, "other", "small"]
    assert collect_sorted_tuples(result.rows, "pos", "other", "small") == [
        (0, 0, 1),
        (1, 1, 1),
        (2, 2, 2),
    ]


def test_ordering_persists_after_sort_column_is_overwritten(rows):
    result = run(
        rows,
        Calculation("day", formula="'same'", order_by="day"),
        Calculation("place", "position", order_by="absent"),
        Calculation("closed", "run_stamp", placement="last_row", cast="date"),
    )
    assert result.rows.columns == [*rows.columns, "place", "closed"]
    assert collect_sorted_tuples(result.rows, "pos", "place", "closed") == [
        (0, 2, date(2024, 6, 15)),
        (1, 0, None),
        (2, 1, None),
    ]


def test_invalid_calculations_are_skipped(rows):
    result = run(
        rows,
        Calculation("a", "cumulative_sum", "absent", order_by="day"),
        Calculation("b", "median", "x"),
        Calculation("c", "cumulative_count", "x", condition=">"),
        Calculation("d", "rolling_sum", "x", window=0),
        Calculation("place", "position"),
        Calculation("x", formula="x +"),
        Calculation("e", formula="unknown_column"),
        Calculation("f"),
    )
    assert [calculation.name for calculation in result.skipped] == [
        "a",
        "b",
        "c",
        "d",
        "x",
        "e",
        "f",
    ]
    assert collect_sorted_tuples(result.rows) == collect_sorted_tuples(
        rows, "*", "pos AS place"
    )


def test_apply_formulas_raises_on_invalid_formula(rows):
    with pytest.raises(AnalysisException):
        apply_formulas(rows, {"y": "x +"})
