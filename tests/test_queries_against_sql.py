"""Each job with a SQL equivalent must return the same rows and column types as DuckDB."""

from functools import partial
from importlib import import_module

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from sheetmill.operators.ordering import MIN_BLOCK_ROWS_CONF
from tests.support.compare import assert_same_rows, run_sql
from tests.support.running import setting, run_checks_concurrently

MODULES = ["files", "sheets", "series", "staging", "tracking", "streams"]
SQL_TEST_CASES = {
    name: (job, getattr(import_module(f"sheetmill.queries.{module}_sql"), name.upper()))
    for module in MODULES
    for name, job in vars(import_module(f"sheetmill.queries.{module}")).items()
    if callable(job)
    and hasattr(import_module(f"sheetmill.queries.{module}_sql"), name.upper())
}
ORDERED_QUERIES = [
    "auto_date_sort",
    "cumulative_average",
    "cumulative_count",
    "cumulative_count_if",
    "cumulative_max",
    "cumulative_min",
    "cumulative_sum",
    "date_column_detect",
    "derive_columns",
    "ledger_close",
    "ledger_health",
    "merge_outer",
    "order_for_calculation",
    "percent_change",
    "percent_of_total",
    "rolling_sum",
    "upsert_change_audit",
    "value_history",
]


def check(spark, data_dir, name):
    job, sql = SQL_TEST_CASES[name]
    actual_df = job(spark, data_dir)
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert (
        actual_df.dtypes
        == spark.createDataFrame(
            expected.slice(0, 0), from_arrow_schema(expected.schema, True)
        ).dtypes
    )
    assert_same_rows(actual_df, expected.to_pylist())


@pytest.fixture(scope="module")
def checks(request, spark, data_dir):
    return run_checks_concurrently(request, partial(check, spark, data_dir))


@pytest.fixture(scope="module")
def split_checks(request, spark, messy_dir):
    with setting(spark, MIN_BLOCK_ROWS_CONF, "1"):
        return run_checks_concurrently(request, partial(check, spark, messy_dir))


@pytest.mark.parametrize("name", SQL_TEST_CASES)
def test_job_matches_reference_sql(checks, name):
    checks[name].result()


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_job_matches_reference_sql_when_large_groups_are_split(split_checks, name):
    split_checks[name].result()
