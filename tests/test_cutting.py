"""Tests for table extraction layout rules, using small example sheets."""

import pytest
from pyspark.sql import functions as F

from sheetmill.operators import columns, reshaping
from sheetmill.operators.cutting import STRIPE_ROWS, extract_tables, locate_tables
from sheetmill.runtime import create_local_df
from tests.support.compare import collect_rows, collect_sorted_tuples
from tests.support.running import setting
from tests.support.workbooks import make_grids, table


def extract_from_sheets(spark, *sheets, options=None, **layout):
    layouts_df = table(
        spark,
        "table_specs",
        [{"table_id": "t", "report": "R", "sheet": "S", "from_end": False} | layout],
    )
    layouts_df = layouts_df.withColumns(
        {name: F.lit(value) for name, value in (options or {}).items()}
    )
    return extract_tables(
        make_grids(spark, *({"S": rows} for rows in sheets)), layouts_df
    )


def texts(tables_df):
    """Return the header followed by each row's cell text, keyed by file ID."""
    rows_by_file = {}
    for row in sorted(
        collect_rows(tables_df.selectExpr("file_id", "pos", "header", "cells.text")),
        key=lambda row: row["pos"],
    ):
        rows_by_file.setdefault(row["file_id"], [row["header"]]).append(row["text"])
    return rows_by_file


def test_untitled_table_columns_start_at_first_value_and_stop_at_gap(spark):
    sheet = [[None, None, " a", "b", None, "c"], [None, "x", 1, 2, None, 3]]
    assert texts(extract_from_sheets(spark, sheet, anchor="offset", header_row=0)) == {
        1: [[None, "a", "b"], ["x", "1", "2"]]
    }


def test_table_body_ends_at_sparse_or_missing_row(spark):
    table_rows = [["a", "b", "c"], [1, 2, 3], ["-", " ", None]]
    actual = texts(
        extract_from_sheets(
            spark,
            [*table_rows, ["note"], [7, 8, 9]],
            [*table_rows, None, [7, 8, 9]],
            table_rows[:1],
            anchor="offset",
            header_row=0,
        )
    )
    assert actual == dict.fromkeys(
        [1, 2], [["a", "b", "c"], ["1", "2", "3"], ["-", " ", None]]
    )


def test_titled_table_drops_spacer_and_blank_columns(spark):
    sheet = [
        [None, " T "],
        ["a", " ", "empty", None],
        [1, "spacer", None, 2],
        [3, None, None, None, 4],
        [],
        ["T"],
        ["z", "z"],
        [0, 0],
    ]
    tables_df = extract_from_sheets(spark, sheet, anchor="title", title="T")
    assert texts(tables_df) == {
        1: [["a", None, None], ["1", "2", None], ["3", None, "4"]]
    }
    assert collect_sorted_tuples(tables_df, "dropped_headers") == [(["empty"],)] * 2


def test_trailing_columns_are_counted_from_title(spark):
    sheet = [[None, "T"], [None, *"abcdef"], list(range(7))]
    narrow_sheet = [["T"], ["a", "b"], [1, 2]]
    actual = texts(
        extract_from_sheets(
            spark,
            sheet,
            narrow_sheet,
            anchor="title",
            title="T",
            col_count=4,
            from_end=True,
        )
    )
    assert actual == {1: [list("cdef"), list("3456")]}


def test_search_options(spark):
    sheet = [
        ["Sales 2025 by month", "b"],
        [1, 2],
        [],
        ["Sales 2024"],
        [],
        ["c", "d"],
        [3, 4],
        [5],
    ]

    def search(**options):
        return texts(
            extract_from_sheets(
                spark, sheet, anchor="search", title="Sales 2024", options=options
            )
        )[1]

    assert search(header_offset=0) == [["Sales 2025 by month", "b"], ["1", "2"]]
    assert search(header_offset=2, ignore_years=False) == [["c", "d"], ["3", "4"]]
    assert search(header_offset=2, start_row=1, min_filled=1) == [
        ["c", "d"],
        ["3", "4"],
        ["5"],
    ]


def test_reports_table_end_reason_and_excluded_row_count(spark):
    table_rows = [["a", "b"], [1, 2]]
    sheets = (
        [*table_rows, ["note"], [3, 4]],
        [*table_rows, None, [3, 4], [5, 6]],
        [*table_rows, [], [None, None, "beside"]],
    )
    assert collect_sorted_tuples(
        extract_from_sheets(spark, *sheets, anchor="offset", header_row=0),
        "file_id",
        "ended_by",
        "rows_left_out",
    ) == [
        (1, "sparse_row", 1),
        (2, "blank_row", 2),
        (3, "end_of_data", 0),
    ]


@pytest.mark.parametrize(
    "gap_row", [3 * STRIPE_ROWS - 1, 3 * STRIPE_ROWS, 3 * STRIPE_ROWS + 5]
)
def test_long_table_is_extracted_across_multiple_tasks(spark, gap_row):
    sheet = [None] * (STRIPE_ROWS - 2) + [["T"], ["a", "late", "too late", "b"]]
    sheet += [[row, None, None, "x"] for row in range(STRIPE_ROWS, 5 * STRIPE_ROWS)]
    sheet[gap_row - 1][1], sheet[gap_row], sheet[gap_row + 1][2] = (
        "used",
        None,
        "below the gap",
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        rows = collect_rows(
            extract_from_sheets(spark, sheet, anchor="title", title="T").selectExpr(
                "*", "spark_partition_id() AS task"
            )
        )
    indexed_values = sorted((row["pos"], row["cells"][0]["num"]) for row in rows)
    assert indexed_values == list(enumerate(range(STRIPE_ROWS, gap_row)))
    assert (rows[0]["header"], rows[0]["dropped_headers"]) == (
        ["a", "late", "b"],
        ["too late"],
    )
    assert len({row["task"] for row in rows}) > 1


def test_explicit_header_row_metadata_is_unaffected_by_titled_layout(
    spark, monkeypatch
):
    rows = [["a", "b", None, "c"], [1, 2], [3, None, 4], [5, 6]]
    workbooks = make_grids(
        spark,
        {"S": rows},
        {"S": [None, *rows]},
        {"S": [None] * (STRIPE_ROWS - 1) + rows},
        {"Other": rows},
    )
    header_rows = [None, -1, 0, 1, 3, STRIPE_ROWS - 1, 2**31 - 1]
    offset_layouts = [
        {"table_id": str(row), "anchor": "offset", "header_row": row}
        for row in header_rows
    ]

    def collect_table_metadata(layouts):
        specs_df = table(
            spark,
            "table_specs",
            [{"report": "R", "sheet": "S"} | layout for layout in layouts],
        )
        return sorted(
            collect_rows(locate_tables(workbooks, specs_df)),
            key=lambda meta: (meta["file_id"], meta["table_id"]),
        )

    baseline = collect_table_metadata(offset_layouts)
    assert [
        (meta["file_id"], meta["first_row"], meta["header"], meta["row_count"])
        for meta in baseline
    ] == [
        (1, 1, ["a", "b"], 1),
        (2, 2, ["a", "b"], 1),
        (3, STRIPE_ROWS, ["a", "b"], 1),
    ]
    monkeypatch.setattr("sheetmill.operators.cutting.MAX_SETTINGS_ROWS", 1)
    assert (
        collect_table_metadata(
            [
                *offset_layouts,
                {"table_id": "titled", "anchor": "title", "title": "absent"},
            ]
        )
        == baseline
    )


def test_empty_layouts_return_no_tables(spark):
    assert (
        collect_rows(
            extract_tables(
                make_grids(spark, {"S": [["a", "b"], [1, 2]]}),
                table(spark, "table_specs", []),
            )
        )
        == []
    )


def test_first_rejection_reason_is_preserved(spark):
    tables_df = extract_from_sheets(
        spark,
        [["a", "x", "b"], [1, 2, 3]],
        [["a", "b", "c"], [1, 2, 3]],
        anchor="offset",
        header_row=0,
    )
    validated_df = columns.reject_wider_than(
        columns.exclude_columns(tables_df, F.lit(["x"])), F.lit(2)
    )
    assert collect_sorted_tuples(validated_df, "file_id", "header", "rejection") == [
        (1, ["a", "b"], None),
        (2, ["a", "b", "c"], "no column headed x"),
    ]


def side(spark, *rows):
    return create_local_df(
        spark,
        [dict(zip(["file_id", "pos", "k", "v"], row)) for row in rows],
        "file_id int, pos int, k int, v string",
    )


def test_zip_pads_shorter_table_and_requires_both_sides(spark):
    left_df = side(
        spark, (1, 0, 1, "a"), (1, 1, 2, "b"), (2, 0, 1, "alone"), (3, 0, 1, "c")
    ).drop("k")
    right_df = side(
        spark,
        (1, 0, 0, "total"),
        (1, 1, 0, "p"),
        (1, 2, 0, "q"),
        (1, 3, 0, "r"),
        (3, 0, 0, "total"),
    ).drop("k")
    zipped_df = reshaping.zip_tables(
        [reshaping.JoinSide(left_df), reshaping.JoinSide(right_df, skip_rows=1)],
        ["file_id"],
    )
    assert collect_sorted_tuples(zipped_df, "file_id", "pos", "v", "v_table2") == [
        (1, 0, "a", "p"),
        (1, 1, "b", "q"),
        (1, 2, None, "r"),
        (3, 0, "c", None),
    ]


def test_join_is_null_safe_and_keeps_last_row_per_key(spark):
    left_df = side(
        spark, (1, 0, 2, "old"), (1, 1, 1, "a"), (1, 2, 2, None), (1, 3, None, "n")
    )
    right_df = side(
        spark,
        (1, 0, 2, "b"),
        (1, 1, 3, "c"),
        (1, 2, None, "m"),
        (2, 0, 1, "other file"),
    )
    joined_df = reshaping.join_tables([left_df, right_df], ["file_id"], "k")
    assert collect_sorted_tuples(joined_df, "file_id", "pos", "k", "v", "v_table2") == [
        (1, 0, 1, "a", None),
        (1, 1, 2, None, "b"),
        (1, 2, 3, None, "c"),
        (1, 3, None, "n", "m"),
        (2, 0, 1, None, "other file"),
    ]


def test_merge_with_skewed_keys_matches_full_outer_join(spark, tiny_blocks):
    left_df = side(
        spark,
        *[(1, n, None, "l") for n in range(9)],
        *[(1, 0, 1, "same")] * 7,
        *[(1, 0, 2, "alone")] * 5
    )
    right_df = side(
        spark, *[(1, n, key, "r") for n in range(6) for key in (None, 1, 3)]
    )
    merged_df = reshaping.merge_outer(left_df, right_df, ["file_id", "k"], ("a", "b"))
    expected_df = left_df.alias("a").join(
        right_df.alias("b"), left_df.k.eqNullSafe(right_df.k), "full"
    )
    assert collect_sorted_tuples(
        merged_df, "k", "pos_a", "pos_b"
    ) == collect_sorted_tuples(expected_df, "nvl(a.k, b.k)", "a.pos AS x", "b.pos AS y")
