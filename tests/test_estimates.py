"""Tests for approximate results: compare sketches with exact values and suggestions with held-out labels."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from sheetmill.operators.cutting import DecodedWorkbooks
from sheetmill.queries import staging
from sheetmill.queries.suggestions import (
    accuracy_by_report,
    suggest_report_type,
    suggest_reports,
)
from tests.support import model
from tests.support.compare import collect_rows, collect_sorted_tuples
from tests.support.tables import read_table
from tests.support.workbooks import make_grids


def test_approx_cardinalities_are_within_tolerance(spark, data_dir):
    rows = model.records(data_dir, "speed_rows")
    column_sets = {name: [name] for name in staging.SPEED_TEXT_COLUMNS}
    column_sets["candidate_key"] = [
        "carrier_id",
        "date_text",
        "line_no",
        "direction",
        "alternative",
        "slot",
    ]
    profile = collect_sorted_tuples(staging.approx_column_cardinality(spark, data_dir))
    assert [name for name, *_ in profile] == sorted(column_sets)
    for name, value_count, null_count, estimate in profile:
        values = [
            value
            for row in rows
            if None not in (value := tuple(row[column] for column in column_sets[name]))
        ]
        assert (value_count, null_count) == (len(values), len(rows) - len(values))
        assert abs(estimate - len(set(values))) <= max(2, 0.05 * len(set(values)))


def test_approx_percentiles_are_within_tolerance(spark, data_dir):
    speeds = defaultdict(list)
    for row in model.records(data_dir, "speed_rows"):
        if (speed := model.as_double(row["speed"])) is not None:
            speeds[row["carrier_id"]].append(speed)
    estimates = collect_sorted_tuples(staging.approx_speed_percentiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (carrier, len(values)) for carrier, values in speeds.items()
    )
    for carrier, count, *quantiles in estimates:
        sorted_speeds = sorted(speeds[carrier])
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            ranks = range(
                bisect_left(sorted_speeds, value) + 1,
                bisect_right(sorted_speeds, value) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_held_out_accuracy(spark, data_dir):
    suggestions_df = suggest_report_type(spark, data_dir)
    rows = collect_rows(suggestions_df)
    assert sorted(row["file_id"] for row in rows) == sorted(
        {row["file_id"] for row in model.records(data_dir, "sheet_rows")}
    )
    assert all(row["suggested_report"] and 0 <= row["confidence"] <= 1 for row in rows)
    scores = collect_rows(accuracy_by_report(suggestions_df))
    assert (
        sum(score["correct"] for score in scores)
        >= 0.9 * sum(score["files"] for score in scores)
        > 90
    )


def test_file_label_does_not_leak_into_its_own_suggestion(spark, messy_dir):
    workbooks = DecodedWorkbooks(
        read_table(spark, messy_dir, "grid_files"),
        read_table(spark, messy_dir, "sheet_rows"),
    )
    file_id = model.records(messy_dir, "sheet_rows")[0]["file_id"]

    def suggest_with_label(label_expr):
        files_df = workbooks.files.withColumn(
            "report", F.expr(f"IF(file_id = {file_id}, {label_expr}, report)")
        )
        return collect_sorted_tuples(
            suggest_reports(workbooks._replace(files=files_df))
            .filter(f"file_id = {file_id}")
            .drop("known_report")
        )

    assert (
        suggest_with_label("NULL")
        == suggest_with_label("report")
        == suggest_with_label("'A type of its own'")
    )


def test_no_suggestion_without_training_data(spark):
    workbooks = make_grids(spark, {"S": [["a"]]}, {"S": [[]]})

    def suggest_with_label(label_expr):
        labelled = workbooks._replace(
            files=workbooks.files.withColumn("report", F.expr(label_expr))
        )
        return collect_sorted_tuples(
            suggest_reports(labelled), "file_id", "suggested_report", "confidence"
        )

    assert suggest_with_label("string(NULL)") == [(1, None, None), (2, None, None)]
    assert suggest_with_label("IF(file_id = 1, 'R', NULL)") == [
        (1, None, None),
        (2, "R", 1.0),
    ]


def test_classifies_hundreds_of_report_types(spark):
    workbooks = make_grids(
        spark, *({f"Sheet of type {index // 2}": [["shared"]]} for index in range(600))
    )
    labelled = workbooks._replace(
        files=workbooks.files.withColumn(
            "report", F.expr("concat('R', (file_id - 1) DIV 2)")
        )
    )
    assert (
        collect_sorted_tuples(
            suggest_reports(labelled), "suggested_report = known_report"
        )
        == [(True,)] * 600
    )
