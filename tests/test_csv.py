"""Round-trip tests for CSV exports, using both Spark and Python's csv module."""

import csv
from pathlib import Path

import pytest

from sheetmill.runtime import create_local_df
from sheetmill.sinks.csv import export_csv, export_with_per_file_headers, read_csv
from tests.support.compare import collect_sorted_tuples

EDGE_CASE_TEXTS = [
    "a\rb",
    "a\r\nb",
    "\n",
    " a ",
    '"',
    '""',
    "\\",
    'a\\"b',
    "a,b",
    "#",
    "-",
    "שלום",
    "\ufeffx",
    "\x00",
]


def parse(path):
    assert path.read_bytes().startswith(b"\xef\xbb\xbf")
    with path.open(encoding="utf-8-sig", newline="") as file:
        return list(csv.reader(file))


def make_edge_case_df(spark):
    records = [
        {"file_id": pos % 2, "pos": pos, "text": text}
        for pos, text in enumerate([*EDGE_CASE_TEXTS, None])
    ]
    return create_local_df(spark, records, "file_id int, pos int, text string")


def test_values_round_trip_and_every_file_has_bom_and_header(spark, tmp_path):
    df = make_edge_case_df(spark).repartition(3)
    path = export_csv(df, str(tmp_path), "Speed by line (raw)")
    parsed_files = [
        parse(file) for file in (tmp_path / "speed_by_line_raw").glob("*.csv")
    ]
    assert [lines[0] for lines in parsed_files] == [df.columns] * 3
    assert sorted(line[2] for lines in parsed_files for line in lines[1:]) == sorted(
        [*EDGE_CASE_TEXTS, ""]
    )
    assert collect_sorted_tuples(
        read_csv(spark, path, df.schema)
    ) == collect_sorted_tuples(df)


def test_export_overwrites_previous_export(spark, tmp_path):
    df = make_edge_case_df(spark)
    export_csv(df, str(tmp_path), "T")
    assert (
        read_csv(
            spark, export_csv(df.filter("pos = 3"), str(tmp_path), "T"), df.schema
        ).count()
        == 1
    )


def test_export_refuses_to_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "thesis.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        export_csv(make_edge_case_df(spark), str(tmp_path), "T")
    assert (tmp_path / "t" / "thesis.txt").read_text() == "mine"


def test_export_partitions_by_source_file(spark, tmp_path):
    df = make_edge_case_df(spark)
    path = export_csv(df, str(tmp_path), "T", per="file_id", order=["pos"])
    (file,) = Path(path).glob("file_id=1/*.csv")
    assert parse(file) == [
        ["pos", "text"],
        *([str(pos), text] for pos, text in enumerate(EDGE_CASE_TEXTS) if pos % 2),
    ]
    assert collect_sorted_tuples(
        read_csv(spark, path, df.schema), *df.columns
    ) == collect_sorted_tuples(df)


def test_export_with_per_file_headers_overwrites_only_affected_partitions(
    spark, tmp_path
):
    def export(*tables):
        records = [
            {"owner": owner, "pos": pos, "header": header, "texts": texts}
            for owner, header, lines in tables
            for pos, texts in reversed(list(enumerate(lines)))
        ]
        df = create_local_df(
            spark,
            records,
            "owner int, pos int, header array<string>, texts array<string>",
        )
        export_with_per_file_headers(df, str(tmp_path / "export"), "owner")

    export((1, ["old"], [["x"]]), (2, ["kept", None], [["y", None]]))
    export((1, ["a,b", "n"], [[text, "1"] for text in EDGE_CASE_TEXTS]))
    assert {
        file.parent.name: parse(file) for file in tmp_path.glob("export/*/part-*")
    } == {
        "owner=1": [["a,b", "n"], *([text, "1"] for text in EDGE_CASE_TEXTS)],
        "owner=2": [["kept", ""], ["y", ""]],
    }
