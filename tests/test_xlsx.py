"""Test decoding of individual workbooks. All corrupt content is synthetic test data."""

import random
from datetime import datetime

import pyarrow as pa
import pytest

from sheetmill.sources.xlsx import decode_batches
from tests.support.workbooks import build_xlsx_package, xlsx


def decode(content, sheets=None):
    columns = {
        "file_id": [1],
        "content": pa.array([content], pa.binary()),
        "sheets": pa.array([sheets], pa.list_(pa.string())),
    }
    return [
        row
        for batch in decode_batches([pa.record_batch(columns)])
        for row in batch.to_pylist()
    ]


def first_row(cells_xml, **parts):
    _, row = decode(build_xlsx_package({"S": f"<row>{cells_xml}</row>"}, **parts))
    return [cell and (cell["kind"], cell["text"]) for cell in row["cells"]]


def errors(rows):
    return {row["sheet"] for row in rows if row["error"]}


def test_decodes_shared_inline_and_formula_strings():
    shared_strings = "<si><t>plain</t></si><si><r><t>ri</t></r><r><t> ch</t></r><rPh><t>hint</t></rPh></si>"
    cells = (
        '<c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="inlineStr"><is><t> a_x000D_ </t></is></c>'
        '<c t="str"><f>A1</f><v>result</v></c><c t="str"><v>_x005F_x000D_</v></c>'
    )
    assert [text for _, text in first_row(cells, shared=shared_strings)] == [
        "plain",
        "ri ch",
        " a\r ",
        "result",
        "_x000D_",
    ]


def test_error_cells_and_missing_value_markers_decode_to_null():
    cells = '<c t="e"><v>#DIV/0!</v></c><c t="str"><v>N/A</v></c><c s="1"/><c t="inlineStr"/><c t="str"><v> N/A</v></c>'
    assert first_row(cells) == [None, None, None, None, ("text", " N/A")]


def test_formats_numbers_in_shortest_decimal_notation():
    numbers = ["16037.0", "0.1", "1E-7", "1.5e21", "-0.0", "12345678"]
    texts = [
        text
        for _, text in first_row(
            "".join(f"<c><v>{number}</v></c>" for number in numbers)
        )
    ]
    assert texts == [
        "16037",
        "0.1",
        "0.0000001",
        "1500000000000000000000",
        "0",
        "12345678",
    ]


def test_sparse_cell_references_preserve_column_positions():
    assert first_row('<c r="B1" t="b"><v>1</v></c><c t="b"><v>0</v></c>') == [
        None,
        ("bool", "True"),
        ("bool", "False"),
    ]
    assert len(first_row('<c r="AB1"><v>1</v></c>')) == 28


@pytest.mark.parametrize(
    ("serial", "properties", "expected"),
    [
        ("45352.999999", "", ("datetime", "2024-03-02 00:00:00")),
        ("0.34375", "", ("text", "08:15:00")),
        ("0", '<workbookPr date1904="1"/>', ("text", "00:00:00")),
        ("59", "", ("datetime", "1900-02-28 00:00:00")),
        ("61", "", ("datetime", "1900-03-01 00:00:00")),
        ("43890.5", '<workbookPr date1904="1"/>', ("datetime", "2024-03-01 12:00:00")),
        ("99999999", "", ("number", "99999999")),
    ],
)
def test_date_systems(serial, properties, expected):
    assert first_row(f'<c s="1"><v>{serial}</v></c>', properties=properties) == [
        expected
    ]


@pytest.mark.parametrize(
    ("code", "kind"),
    [
        ("dd/mm/yyyy", "datetime"),
        ("[$-40D]mmmm", "datetime"),
        ("0.0 &quot;days&quot;", "number"),
        ("[Red]0.00", "number"),
        ("0\\k\\m", "number"),
        ("[h]:mm", "text"),
        ("h:mm AM/PM", "datetime"),
        ("General", "number"),
    ],
)
def test_custom_formats(code, kind):
    styles = f'<numFmts><numFmt numFmtId="164" formatCode="{code}"/></numFmts><cellXfs><xf numFmtId="164"/></cellXfs>'
    assert first_row("<c><v>45352</v></c>", styles=styles)[0][0] == kind


def test_reads_only_requested_sheets():
    rows = decode(
        xlsx({"A": [[1]], "a": [[2]], "Broken": "<row"}), sheets=["A", "Absent"]
    )
    assert {row["sheet"] for row in rows} == {"A"}


@pytest.fixture(params=[1 << 30, 1000], ids=["held", "read_twice"])
def any_sheet_size(request, monkeypatch):
    monkeypatch.setattr("sheetmill.sources.xlsx._HELD_BYTES", request.param)


def test_reads_entire_large_shared_string_table():
    shared_strings = "".join(f"<si><t>text {n}</t></si>" for n in range(50_000))
    assert first_row('<c t="s"><v>49999</v></c>', shared=shared_strings) == [
        ("text", "text 49999")
    ]


def test_reads_all_rows_of_large_sheet(any_sheet_size):
    rows = decode(
        xlsx({"S": [[n, f"row {n}", datetime(2024, 3, 1)] for n in range(20_000)]})
    )[1:]
    assert [(row["row_idx"], row["cells"][0]["num"]) for row in rows] == [
        (n, n) for n in range(20_000)
    ]


@pytest.mark.parametrize(
    "ending",
    [
        "<row><c>",
        '<row><c t="s"><v>9</v></c></row>',
        '<row r="1"/>',
        '<row><c r="ZZZZ9"/></row>',
    ],
)
def test_skips_malformed_sheet_without_affecting_other_sheets(any_sheet_size, ending):
    rows = decode(
        xlsx({"Bad": "<row><c><v>1</v></c></row>" * 20_000 + ending, "Good": [[1]]})
    )
    assert errors(rows) == {"Bad"}
    assert [row["sheet"] for row in rows if row["cells"]] == ["Good"]


@pytest.mark.parametrize(
    "content",
    [None, b"", b"zone,tasks", xlsx({"S": [[1]]})[:300], b"PK\x05\x06" + bytes(18)],
)
def test_invalid_xlsx_yields_single_error_row(content):
    (row,) = decode(content)
    assert row["sheet"] is None and row["error"]


def test_random_corruption_does_not_raise():
    content = xlsx({"S": [["a", 1, True]], "T": [[2.5]]})
    rng = random.Random(0)
    for _ in range(3000):
        corrupted = bytearray(content)
        for _ in range(rng.randint(1, 4)):
            corrupted[rng.randrange(len(corrupted))] = rng.randrange(256)
        assert decode(bytes(corrupted))
