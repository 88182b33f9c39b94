"""Formulas are scoped to their own table, and a failure affects only that table."""

from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sheetmill.operators import hot_keys
from sheetmill.operators.calculations import Calculation, apply_calculations
from sheetmill.operators.ordering import RowOrder
from sheetmill.plans.warehouse import Warehouse
from sheetmill.runtime import create_local_df
from tests.support.compare import collect_sorted_tuples
from tests.support.loads import load_sheets, make_single_table_catalog
from tests.support.running import measure_shuffle_bytes, measure_shuffle_rows

ROWS = [
    (1, 0, 1, "10"),
    (1, 1, 3, "20"),
    (2, 0, 6, "tbd"),
    (2, 1, None, "5"),
    (None, 0, 0, "7"),
]


def run(spark, **formulas):
    records = [dict(zip(["g", "pos", "n", "code"], row)) for row in ROWS]
    df = create_local_df(spark, records, "g int, pos int, n int, code string").coalesce(
        1
    )
    calculations = [
        Calculation(name, formula=formula) for name, formula in formulas.items()
    ]
    return apply_calculations(
        df, calculations, RowOrder(["g"], ["pos"]), datetime(2024, 6, 15)
    )


def values(result, *columns):
    """Collect the given columns as tuples, in the same row order as ``ROWS``."""
    return [
        row[2:]
        for row in collect_sorted_tuples(result.rows, "coalesce(g, 3)", "pos", *columns)
    ]


def failures(result):
    return [
        row
        for failures_df in result.failures
        for row in collect_sorted_tuples(failures_df, "g", "name")
    ]


def test_aggregates_and_windows_are_table_scoped_in_every_syntax(spark):
    result = run(
        spark,
        plain="n / sum(n)",
        named="n / sum(n) OVER own_table",
        blank="n / sum(n) OVER ()",
        column=F.col("n") / F.sum("n"),
        function=lambda n: n / F.sum(n),
        before="lag(n) OVER in_order",
    )
    shares = [0.25, 0.75, 1.0, None, None]
    assert values(result, "plain", "named", "blank", "column", "function") == [
        (share,) * 5 for share in shares
    ]
    assert values(result, "before") == [(None,), (1,), (None,), (6,), (None,)]
    assert not result.skipped and not result.failures


def test_rejects_windows_that_could_span_tables(spark):
    result = run(
        spark,
        across="sum(n) OVER (PARTITION BY pos)",
        along="sum(n) OVER (ORDER BY n)",
        fine="n + 1",
    )
    assert [
        (name, "within its table" in reason) for name, reason in result.skipped
    ] == [("across", 1), ("along", 1)]
    assert result.rows.columns == ["g", "pos", "n", "code", "fine"]


def test_failure_skips_formula_and_dependents_only_in_affected_table(spark):
    result = run(
        spark,
        number="int(to_number(code, '99'))",
        filled="coalesce(number, -1)",
        total="int(sum(to_number(code, '99')))",
        n="n + int(to_number(code, '99'))",
        other="length(code)",
    )
    assert values(result, "number", "filled", "total", "n", "other") == [
        (10, 10, 30, 11, 2),
        (20, 20, 30, 23, 2),
        (None, None, None, 6, 3),
        (None, None, None, None, 1),
        (7, 7, 7, 7, 1),
    ]
    assert failures(result) == [(2, "number"), (2, "filled"), (2, "total"), (2, "n")]


def test_pandas_udf_runs_between_sql_formulas_and_fails_per_table(spark):
    @F.pandas_udf("bigint")
    def parse_int_strict(padded: pd.Series) -> pd.Series:
        return padded.astype("int64")

    result = run(
        spark,
        padded="code || '0'",
        number=parse_int_strict,
        rest="sum(number) - number",
    )
    assert values(result, "number", "rest") == [
        (100, 200),
        (200, 100),
        (None, None),
        (None, None),
        (70, 0),
    ]
    assert failures(result) == [(2, "number"), (2, "rest")]
    assert "tbd0" in collect_sorted_tuples(result.failures[0], "reason")[0][0]


def test_aggregates_avoid_window_to_parallelize_large_tables(spark, capsys):
    run(spark, share="n / sum(n) OVER own_table").rows.explain()
    assert "Window" not in capsys.readouterr().out


@pytest.fixture
def many_tables(monkeypatch):
    """Force a shuffle join, as if there were too many tables to broadcast their aggregates."""
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_ROWS", 0)


def test_independent_aggregate_formulas_shuffle_rows_once(spark, many_tables):
    @F.pandas_udf("double")
    def compute_pace(n: pd.Series) -> pd.Series:
        return 60 / n

    df = spark.range(20_000).selectExpr(
        "id % 5 AS g", "id AS pos", "double(id + 1) AS n"
    )
    formulas = {
        "share": "n / sum(n)",
        "pace": compute_pace,
        "index": "pace / avg(pace)",
    }
    calculations = [
        Calculation(name, formula=formula) for name, formula in formulas.items()
    ]
    results = []

    def build_result():
        results.append(
            apply_calculations(
                df, calculations, RowOrder(["g"], ["pos"]), datetime(2024, 6, 15)
            ).rows
        )

    assert measure_shuffle_bytes(spark, build_result) < 20_000
    assert (
        results[0].columns == ["g", "pos", "n", *formulas]
        and measure_shuffle_rows(results[0]) == 20_000 + 5
    )


def test_aggregate_formulas_respect_declaration_order(spark, many_tables):
    @F.pandas_udf("bigint")
    def parse_int_strict(code: pd.Series) -> pd.Series:
        return code.astype("int64")

    result = run(
        spark,
        share="n / sum(n)",
        number=parse_int_strict,
        rest="sum(number) - number",
        n=parse_int_strict,
        top="max(share) * n",
    )
    assert values(result, "share", "number", "rest", "n", "top") == [
        (0.25, 10, 20, 10, 7.5),
        (0.75, 20, 10, 20, 15.0),
        (1.0, None, None, 6, 6.0),
        (None, None, None, None, None),
        (None, 7, 0, 7, None),
    ]
    assert failures(result) == [(2, "number"), (2, "rest"), (2, "n")]


@pytest.mark.parametrize("copies", [0, 2])
def test_aggregates_count_duplicates_and_handle_empty_input(spark, copies):
    records = [{"g": None, "pos": 0, "n": n} for n in (2, None)] * copies
    df = create_local_df(spark, records, "g int, pos int, n int")
    calculations = [
        Calculation("share", formula="n / sum(n)"),
        Calculation("size", formula="count(*)"),
    ]
    result = apply_calculations(
        df, calculations, RowOrder(["g"], ["pos"]), datetime(2024, 6, 15)
    )
    assert (
        collect_sorted_tuples(result.rows, "share", "size")
        == [(None, 4)] * copies + [(0.5, 4)] * copies
    )


def test_reports_invalid_and_failing_aggregate_formulas(spark):
    result = run(
        spark,
        share="n / sum(n)",
        wrong="absent / sum(n)",
        time="INTERVAL 1 DAY / sum(n)",
    )
    assert [item.name for item in result.skipped] == ["wrong"] and failures(result) == [
        (None, "time")
    ]


@pytest.mark.parametrize(
    "columns", ['columns = ["a", "n int", "code"]', ""], ids=["declared", "by_headers"]
)
def test_all_files_load_when_catalog_formula_fails(spark, tmp_path, columns):
    formulas = """calculations = [
        { name = "share", formula = "n / sum(n)" },
        { name = "number", formula = "to_number(code, '99')", cast = "int" },
    ]"""
    warehouse = Warehouse(
        spark, str(tmp_path), make_single_table_catalog(f"{columns}\n{formulas}")
    )
    header = ["A", "N", "Code"]
    target_df = load_sheets(
        warehouse, {1: [header, ["p", 1, "12"]], 2: [header, ["q", 3, "tbd"]]}
    )
    assert collect_sorted_tuples(target_df, "a", "share", "number") == [
        ("p", 1, 12),
        ("q", 1, None),
    ]
    assert collect_sorted_tuples(
        warehouse.issues.read(), "file_id", "kind", "item"
    ) == [(2, "skipped_calculation", "number")]


def test_arithmetic_on_inferred_columns_is_null_for_text_regardless_of_other_files(
    spark, tmp_path
):
    warehouse = Warehouse(
        spark,
        str(tmp_path),
        make_single_table_catalog(
            'calculations = [{ name = "ratio", formula = "x / y" }]'
        ),
    )
    target_df = load_sheets(
        warehouse, {1: [list("AXY"), ["p", 6, 4]], 2: [list("AXY"), ["q", " 12 ", 4]]}
    )
    assert collect_sorted_tuples(target_df, "a", "ratio") == [("p", 1.5), ("q", None)]
