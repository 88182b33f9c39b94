"""Edge cases for the column expression builders."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetmill import functions
from sheetmill.runtime import create_local_df
from sheetmill.sources.tables import CELL_TYPE
from tests.support import model
from tests.support.running import setting
from tests.support.workbooks import cell


def evaluate(spark, column, inputs, input_type="string"):
    df = create_local_df(spark, [{"x": value} for value in inputs], f"x {input_type}")
    return [row[0] for row in df.select(column).collect()]


def check(spark, column, expected):
    assert dict(zip(expected, evaluate(spark, column, expected))) == expected


def test_quoted_names_support_special_characters(spark):
    special_names = [
        "it's",
        "back\\slash\\n",
        "${env:HOME}",
        '"quoted" `ticked`',
        "%_",
        "שלום\n𝔘",
        "a.`b` c",
    ]
    df = spark.range(1).select(*(F.lit(name).alias(name) for name in special_names))
    assert (
        list(df.select(*map(functions.quoted, special_names)).first()) == special_names
    )


def test_dash_to_null_matches_only_standalone_dash(spark):
    unchanged = ["", " ", "--", "–", "-5", "north-east"]
    check(
        spark,
        functions.dash_to_null(F.col("x")),
        {"-": None, " -\xa0": None, "\t-\n": None, None: None}
        | {x: x for x in unchanged},
    )


def test_strip_marker_removes_one_trailing_footnote_marker(spark):
    expected = {"Sick *": "Sick", "a**": "a*", "*": "", "a* ": "a* ", "a*\n": "a*\n"}
    check(spark, functions.strip_marker(F.col("x")), expected)


def test_table_name_normalizes_titles(spark):
    expected = {
        "Real-Time Status – A": "real_time_status_a",
        "2024 km": "table_2024_km",
        "!!": "unnamed_table",
    }
    check(
        spark,
        functions.table_name(F.col("x")),
        expected | {"_שעות (Côte)_": "שעות_côte"},
    )


def test_parse_number_accepts_only_plain_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["7d", "nan", "1,204", "1e3", "+4", ".5", "5.", "", "٣"]
    )
    check(
        spark,
        functions.parse_number(F.col("x")),
        {" 12.5\xa0": 12.5, "-007": -7.0} | invalid_cases,
    )


def test_parsed_integers_are_exact_and_in_range(spark):
    expected = {"2024.0": 2024, "9007199254740993": 2**53 + 1, "2.5": None}
    check(spark, functions.parse_number(F.col("x"), "bigint"), expected)
    check(
        spark,
        functions.parse_number(F.col("x"), "int"),
        {"2147483647": 2**31 - 1, "2147483648": None},
    )


def test_parse_date(spark):
    expected = {
        "5/3/2021": date(2021, 3, 5),
        "13/07/2025 23:01:19": date(2025, 7, 13),
        " 2024-3-8\t": date(2024, 3, 8),
        "07-03-2024": date(2024, 3, 7),
        "5.3.68": date(2068, 3, 5),
        "5.3.69": date(1969, 3, 5),
    }
    invalid_dates = [
        "31/02/2025",
        "1/3/24",
        "07-03-2024 01:02:03",
        "01/03/2024 24:00:00",
        "2024",
        "2024-03",
        "1.3/2024",
    ]
    check(
        spark, functions.parse_date(F.col("x")), expected | dict.fromkeys(invalid_dates)
    )


DATE_LIKE = st.from_regex(
    r" ?[0-3]?[0-9]{1,3}[-./][01]?[0-9][-./](19|20)?[0-9]{1,2}( [0-2]?[0-9]:[0-6][0-9]:[0-9])?",
    fullmatch=True,
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(DATE_LIKE, min_size=20, max_size=40))
def test_parse_date_matches_strptime(spark, texts):
    assert evaluate(spark, functions.parse_date(F.col("x")), texts) == [
        model.as_date(value) for value in texts
    ]


def test_parse_month_label(spark):
    june_cases = dict.fromkeys(
        ["2025-יונ", "יונ-2025", "2025 יוני", " 2025 - יוני "], date(2025, 6, 1)
    )
    expected = june_cases | dict.fromkeys(
        ["25-יונ", "2025  יוני", "2025-יו", "2025-06"]
    )
    check(spark, functions.parse_month_label(F.col("x")), expected)


def test_expands_abbreviated_month_names(spark):
    expected = {" ינו": "ינואר", "מאי": "מאי", " other ": "other", None: None}
    check(spark, functions.expand_month_name(F.col("x")), expected)


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        ("string", ["2024", "2.5", "2024-03-09 08:00:00", "True", "-", None]),
        ("double", [2024.0, 2.5, None, None, None, None]),
        ("int", [2024, None, None, None, None, None]),
        ("boolean", [None, None, None, True, None, None]),
        ("date", [None, None, date(2024, 3, 9), None, None, None]),
        ("month", [None, None, date(2024, 3, 1), None, None, None]),
        ("year", [2024, None, 2024, None, None, None]),
        ("timestamp", [None, None, datetime(2024, 3, 9, 8), None, None, None]),
    ],
)
def test_cast_cell(spark, data_type, expected):
    cells = map(cell, [2024, 2.5, datetime(2024, 3, 9, 8), True, "-", None])
    assert (
        evaluate(spark, functions.cast_cell(F.col("x"), data_type), cells, CELL_TYPE)
        == expected
    )


def test_extract_report_name(spark):
    file_names = [
        "sales_20240301_081500.xlsx",
        "sales 13.7.xlsx",
        "sales 2024.XLSX",
        "sales01-03-2024 08-15-00.xlsx",
        "sales 1-3-2024 8:15:00.xls",
        "sales01-03-20240.xlsx",
        "sales01-03-2024-7.xlsx",
        "sales חודש מאי.xlsx",
        "sales_-2.xlsx",
    ]
    check(
        spark,
        functions.extract_report_name(F.col("x")),
        dict.fromkeys(file_names, "sales") | {"sales.xlsm": "sales.xlsm"},
    )


def test_archive_path_is_time_zone_independent(spark):
    dst_gap_timestamp = F.lit("2024-03-29 02:30:05").cast("timestamp_ntz")
    path_col = functions.archive_path(F.col("x"), F.lit("failed"), dst_gap_timestamp)
    with setting(spark, "spark.sql.session.timeZone", "Asia/Jerusalem"):
        paths = evaluate(spark, path_col, ["a.b.xlsx", ".hidden"])
    assert paths == [
        "archive/20240329/failed/a.b_20240329_023005.xlsx",
        "archive/20240329/failed/.hidden_20240329_023005",
    ]
