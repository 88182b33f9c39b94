"""Build xlsx files and decoded grids from nested lists of Python values."""

import io
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import escape, quoteattr

from sheetmill.operators.cutting import DecodedWorkbooks
from sheetmill.runtime import create_local_df
from sheetmill.sources.tables import SCHEMAS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)
STYLES_XML = '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs>'
UPLOAD_TIME = datetime(2024, 3, 1)


def build_xlsx_package(sheet_xml, shared="", styles=STYLES_XML, properties=""):
    """Build xlsx bytes from the raw XML inside each sheet's ``sheetData``."""

    def build_relationships_xml(*targets):
        relationships = (
            f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
            for n, (kind, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{"".join(relationships)}</Relationships>'

    sheet_elements = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n + 1}" r:id="r{n}"/>'
        for n, name in enumerate(sheet_xml)
    )
    sheet_targets = [
        ("worksheet", f"worksheets/s{n}.xml") for n in range(len(sheet_xml))
    ]
    workbook_body = f"{properties}<sheets>{sheet_elements}</sheets>"
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{workbook_body}</workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            *sheet_targets,
            ("styles", "styles.xml"),
            ("sharedStrings", "/xl/sharedStrings.xml"),
        ),
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared}</sst>',
    }
    for (_, path), rows in zip(sheet_targets, sheet_xml.values()):
        parts[f"xl/{path}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(path), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def xlsx(sheets):
    """Build xlsx bytes from ``{sheet: rows}``. A sheet given as a string is treated as raw XML."""
    return build_xlsx_package(
        {
            name: rows if isinstance(rows, str) else _rows_xml(rows)
            for name, rows in sheets.items()
        }
    )


def _rows_xml(rows):
    return "".join(
        f'<row r="{r + 1}">{"".join(_cell_xml(r, c, value) for c, value in enumerate(row) if value is not None)}</row>'
        for r, row in enumerate(rows)
        if row
    )


def _cell_xml(row, col, value):
    ref_attr = (
        f'r="{chr(64 + col // 26) if col >= 26 else ""}{chr(65 + col % 26)}{row + 1}"'
    )
    if isinstance(value, bool):
        return f'<c {ref_attr} t="b"><v>{int(value)}</v></c>'
    if isinstance(value, datetime):
        return f'<c {ref_attr} s="1"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)!r}</v></c>'
    if isinstance(value, str):
        text = escape(value, {"\r": "&#13;"})
        return f'<c {ref_attr} t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
    return f"<c {ref_attr}><v>{value!r}</v></c>"


def text_of(value):
    """Return the text representation of a cell value."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, (bool, datetime)):
        return str(value)
    return format(Decimal(repr(float(value))).normalize() + 0, "f")


def cell(value):
    """Convert a Python value to a decoded cell."""
    if value is None:
        return None
    kind = {str: "text", bool: "bool", datetime: "datetime"}.get(type(value), "number")
    number = float(value) if kind == "number" else None
    timestamp = value if kind == "datetime" else None
    return {"kind": kind, "text": text_of(value), "num": number, "ts": timestamp}


def make_sheet_records(file_id, sheets):
    """Build ``sheet_rows`` records from ``{sheet: rows}``, omitting rows that are None."""
    return [
        {
            "file_id": file_id,
            "sheet": name,
            "row_idx": index,
            "cells": [cell(value) for value in row],
        }
        for name, rows in sheets.items()
        for index, row in enumerate(rows)
        if row is not None
    ]


def table(spark, name, records):
    """Create a DataFrame with the named input table's schema. Missing fields default to null."""
    return create_local_df(spark, records, SCHEMAS[name])


def make_grids(spark, *workbooks):
    """Build decoded workbooks for report ``R``, with file IDs starting at 1."""
    files = [
        {"file_id": n, "carrier_id": 1, "report": "R", "modified_at": UPLOAD_TIME}
        for n in range(1, len(workbooks) + 1)
    ]
    rows = [
        record
        for n, sheets in enumerate(workbooks, 1)
        for record in make_sheet_records(n, sheets)
    ]
    return DecodedWorkbooks(
        table(spark, "grid_files", files), table(spark, "sheet_rows", rows)
    )


def upload(file_id, name, sheets, day=1, carrier_id=1):
    """Build a ``workbooks`` record under ``input/``. ``sheets`` may also be bytes, or None for a failed download."""
    content = xlsx(sheets) if isinstance(sheets, dict) else sheets
    return {
        "file_id": file_id,
        "carrier_id": carrier_id,
        "object_key": f"input/{name}",
        "modified_at": UPLOAD_TIME + timedelta(days=day - 1),
        "size_bytes": len(content or b""),
        "content": content,
    }
