"""Decode the bytes of each xlsx file into Arrow record batches of sheet rows.

This module is pickled by value for the executors, so it imports nothing from the rest of the package.
"""

from __future__ import annotations

import io
import lzma
import math
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import batched, chain
from typing import IO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

# Strings that represent missing values in exported sheets.
MISSING_VALUE_TEXTS = frozenset(
    [
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
    ]
    + ["<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]
)
# Built-in number format IDs for dates, times and durations, and the sheet size limits (ECMA-376).
BUILT_IN_MOMENT_FORMATS = [
    "14",
    "15",
    "16",
    "17",
    "18",
    "19",
    "20",
    "21",
    "22",
    "45",
    "47",
]
BUILT_IN_DURATION_FORMAT = "46"
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# Exceptions raised by corrupt archives, XML and values. MemoryError is excluded so that it fails the task.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
)
_DAMAGE = (
    *_ARCHIVE_ERRORS,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    OverflowError,
)

# Quoted or escaped text, colours and locales in a number format do not affect the value's type.
_FORMAT_DECORATION = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]')
_MOMENT_PLACEHOLDER = re.compile(r"[dmyhs]")
_DURATION_PLACEHOLDER = re.compile(r"\[[hms]+\]")

_CHUNK_BYTES = 1 << 18
_BATCH_ROWS = 4096
_HELD_BYTES = 32 << 20
_DAY_SECONDS = 86_400
_CELL = pa.struct(
    {
        "kind": pa.string(),
        "text": pa.string(),
        "num": pa.float64(),
        "ts": pa.timestamp("us"),
    }
)
_ROW = pa.struct(
    {
        "file_id": pa.int64(),
        "sheet": pa.string(),
        "row_idx": pa.int32(),
        "cells": pa.list_(_CELL),
        "error": pa.string(),
    }
)

Cell = tuple[str, str, float | None, datetime | None]


def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode batches of ``(file_id, content, sheets)``. A null ``sheets`` value selects all sheets."""
    for batch in batches:
        for file_id, content, sheets in zip(*batch.columns):
            yield from _decode_workbook(
                file_id.as_py(), content.as_py(), sheets.as_py()
            )


def _decode_workbook(
    file_id: int, content: bytes | None, requested_sheets: list[str] | None
) -> Iterator[pa.RecordBatch]:
    try:
        if content is None:
            raise ValueError("the download failed")
        workbook = _Workbook(content)
    except _DAMAGE as error:
        yield from _to_batches(
            [(file_id, None, None, None, f"not a readable xlsx file: {error}")]
        )
        return
    for sheet in workbook.sheets:
        if requested_sheets is None or sheet in requested_sheets:
            yield from _decode_sheet(file_id, workbook, sheet)


def _decode_sheet(
    file_id: int, workbook: _Workbook, sheet: str
) -> Iterable[pa.RecordBatch]:
    """Decode a sheet, buffering it if small and parsing it twice if large, so a malformed sheet emits no data rows."""

    def read_batches() -> Iterator[pa.RecordBatch]:
        rows = (
            (file_id, sheet, row_idx, cells, None)
            for row_idx, cells in workbook.rows(sheet)
        )
        return _to_batches(chain([(file_id, sheet, None, None, None)], rows))

    buffer, total_bytes = [], 0
    try:
        for batch in read_batches():
            total_bytes += batch.nbytes
            buffer = [*buffer, batch] if total_bytes <= _HELD_BYTES else []
    except _DAMAGE as error:
        return _to_batches([(file_id, sheet, None, None, f"malformed sheet: {error}")])
    return buffer or read_batches()


def _to_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_struct_array(pa.array(chunk, _ROW))
        for chunk in batched(rows, _BATCH_ROWS)
    )


class _Workbook:
    """A reader for the parts of an xlsx package needed to decode cell values."""

    def __init__(self, content: bytes):
        self._package = zipfile.ZipFile(io.BytesIO(content))
        main_part = dict(self._links("").values())["officeDocument"]
        root = self._xml(main_part)
        self._ns = root.tag.removesuffix("workbook")
        if self._ns == root.tag:
            raise ValueError("the package holds no workbook")
        self._value, self._inline, self._run, self._text = (
            self._ns + tag for tag in ("v", "is", "r", "t")
        )
        self._parts = self._links(main_part)
        self.sheets = {
            sheet.attrib["name"]: next(
                (value for name, value in sheet.items() if name.endswith("}id")), None
            )
            for sheet in root.iter(f"{self._ns}sheet")
        }
        self._from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in root.iter(f"{self._ns}workbookPr")
        )
        parts_by_type = dict(self._parts.values())
        shared_strings, styles = (
            self._optional(parts_by_type.get(name))
            for name in ("sharedStrings", "styles")
        )
        self._shared = [
            self._string_cell(item) for item in _stream_children(shared_strings, "*")
        ]
        self._time_styles = _time_styles(ElementTree.parse(styles).getroot())

    def rows(self, sheet: str) -> Iterator[tuple[int, list[Cell | None]]]:
        """Yield the zero-based index and cells of each non-empty row in the sheet."""
        row_number = 0
        for row in _stream_children(
            self._package.open(self._parts[self.sheets[sheet]][1]), "*/{*}sheetData"
        ):
            prev_row_number = row_number
            row_number = int(row.get("r", row_number + 1))
            if not prev_row_number < row_number <= MAX_ROWS:
                raise ValueError(f"row {row_number} is out of place")
            if cells := self._cells(row):
                yield row_number - 1, cells

    def _cells(self, row: Element) -> list[Cell | None]:
        cells, col_idx = [], -1
        for element in row:
            cell_ref = element.get("r")
            cell_type = element.get("t", "n")
            value = element.findtext(self._value)
            col_idx = (
                _COLUMNS[cell_ref.rstrip("0123456789")] if cell_ref else col_idx + 1
            )
            if cell_type == "inlineStr":
                cell = self._string_cell(element.find(self._inline))
            elif not value or cell_type == "e":
                continue
            elif cell_type == "s":
                cell = self._shared[int(value)]
            elif cell_type == "n":
                format_type = self._time_styles.get(element.get("s", "0"))
                cell = (
                    format_type and self._time_cell(float(value), format_type)
                ) or _number_cell(float(value))
            elif cell_type == "b":
                cell = "bool", str(value in ("1", "true")), None, None
            else:
                cell = (
                    _datetime_cell(datetime.fromisoformat(value))
                    if cell_type == "d"
                    else _text_cell(value)
                )
            if cell and col_idx == len(cells):
                cells.append(cell)
            elif cell:
                cells += [None] * (col_idx + 1 - len(cells))
                cells[col_idx] = cell
        return cells

    def _time_cell(self, days: float, format_type: str) -> Cell | None:
        """Convert an Excel serial date to a datetime cell, a text cell (duration or time of day), or None if invalid."""
        try:
            total_seconds = math.floor(days * _DAY_SECONDS + 0.5)
            if format_type == "duration" or 0 <= total_seconds < _DAY_SECONDS:
                minutes, seconds = divmod(abs(total_seconds), 60)
                return _text_cell(
                    f"{'-' * (total_seconds < 0)}{minutes // 60:02}:{minutes % 60:02}:{seconds:02}"
                )
            # Excel's 1900 date system incorrectly treats 1900 as a leap year.
            is_before_leap_day = 0 < total_seconds < 60 * _DAY_SECONDS
            epoch = (
                datetime(1904, 1, 1)
                if self._from_1904
                else datetime(1899, 12, 31 if is_before_leap_day else 30)
            )
            return _datetime_cell(epoch + timedelta(seconds=total_seconds))
        except (OverflowError, ValueError):
            return None

    def _string_cell(self, item: Element | None) -> Cell | None:
        """Parse a string item, concatenating its rich text runs and ignoring phonetic hints."""
        if item is None:
            return None
        text = item.findtext(self._text, "")
        for run in item.findall(self._run):
            text += run.findtext(self._text, "")
        return _text_cell(text)

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the type and target path of each relationship of ``part``, keyed by relationship ID."""
        folder, name = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels"))
        }

    def _xml(self, part: str) -> Element:
        return ElementTree.fromstring(self._package.read(part))

    def _optional(self, part: str | None) -> IO[bytes]:
        return (
            self._package.open(part)
            if part in self._package.namelist()
            else io.BytesIO(b"<absent/>")
        )


def _stream_children(xml_file: IO[bytes], parent_path: str) -> Iterator[Element]:
    """Yield the children of the element at ``parent_path``, parsing one chunk at a time to limit memory use."""
    builder = ElementTree.TreeBuilder()
    synthetic_root = builder.start("holder", {})
    parser = ElementTree.XMLParser(target=builder)
    parent = None
    while chunk := xml_file.read(_CHUNK_BYTES):
        parser.feed(chunk)
        parent = synthetic_root.find(parent_path)
        if parent is not None:
            yield from parent[:-1]
            del parent[:-1]
    parser.close()
    if parent is not None:
        yield from parent


def _time_styles(styles: Element) -> dict[str, str | None]:
    """Map each cell style index to its format type: ``moment`` (date or time), ``duration``, or None."""
    format_types: dict[str, str | None] = dict.fromkeys(
        BUILT_IN_MOMENT_FORMATS, "moment"
    )
    format_types[BUILT_IN_DURATION_FORMAT] = "duration"
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_DECORATION.sub(
            "", custom_format.get("formatCode", "").lower()
        )
        fallback_type = "moment" if _MOMENT_PLACEHOLDER.search(format_code) else None
        format_types[custom_format.get("numFmtId")] = (
            "duration" if _DURATION_PLACEHOLDER.search(format_code) else fallback_type
        )
    cell_formats = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(index): format_types.get(style.get("numFmtId"))
        for index, style in enumerate(cell_formats)
    }


class _ColumnIndexCache(dict):
    """A memoized mapping of column letters to zero-based indexes."""

    def __missing__(self, letters: str) -> int:
        index = (
            sum(
                (int(letter, 36) - 9) * 26**position
                for position, letter in enumerate(reversed(letters))
            )
            - 1
        )
        if not 0 <= index < MAX_COLUMNS:
            raise ValueError(f"column {letters} is out of range")
        return self.setdefault(letters, index)


_COLUMNS = _ColumnIndexCache()


def _text_cell(text: str) -> Cell | None:
    if "_x" in text:
        text = re.sub(
            r"_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text
        )
    return None if text in MISSING_VALUE_TEXTS else ("text", text, None, None)


def _number_cell(number: float) -> Cell | None:
    if not math.isfinite(number):
        return None
    text = repr(number + 0.0)
    return (
        "number",
        format(Decimal(text), "f") if "e" in text else text.removesuffix(".0"),
        number,
        None,
    )


def _datetime_cell(timestamp: datetime) -> Cell:
    timestamp = (timestamp + timedelta(milliseconds=500)).replace(
        microsecond=0, tzinfo=None
    )
    return "datetime", timestamp.isoformat(" "), None, timestamp
