"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import math
from pathlib import Path

import duckdb


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_rows(selected_df)), key=_sort_key
    )


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(df, expected):
    """Assert that the rows match the expected dicts, with a float tolerance to allow for summation order."""
    columns = df.columns
    assert all(set(row) == set(columns) for row in expected), (
        columns,
        list(expected[0]),
    )
    actual_rows = collect_sorted_tuples(df)
    expected_rows = sorted(
        (tuple(row[name] for name in columns) for row in expected), key=_sort_key
    )
    for got, want in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, got, want)
        ), f"\ncolumns  {columns}\ngot      {got}\nexpected {want}"
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:3],
        expected_rows[len(actual_rows) :][:3],
    )


def _values_match(got, want):
    if isinstance(got, float) and isinstance(want, (int, float)):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-7)
    return got == want


def _sort_key(row):
    exact_key = [
        (value is not None, 0 if isinstance(value, float) else _to_sortable(value))
        for value in row
    ]
    return exact_key, [round(value, 5) for value in row if isinstance(value, float)]


def _to_sortable(value):
    return (
        repr(value)
        if isinstance(value, (list, dict))
        else 0 if value is None else value
    )
