"""Column expressions for cleaning and parsing text, numbers, dates and cells from spreadsheets and file names.

All expressions use only built-in functions and return null for invalid values instead of failing the job. A cell is a
``struct<kind, text, num, ts>`` and is considered blank if the struct or its text is null.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, as characters and as a regex class. Spark's trim() only removes U+0020.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Hebrew month names in order from January, and the word for "month". Abbreviations use the first three letters.
HEBREW_MONTHS = (
    "ינואר",
    "פברואר",
    "מרץ",
    "אפריל",
    "מאי",
    "יוני",
    "יולי",
    "אוגוסט",
    "ספטמבר",
    "אוקטובר",
    "נובמבר",
    "דצמבר",
)
HEBREW_MONTH_WORD = "חודש"

_SHORT_MONTHS = [name[:3] for name in HEBREW_MONTHS]

# Patterns end in \z because $ would also match before a trailing newline.
_NUMBER_PATTERN = rf"^{WHITESPACE_PATTERN}*(-?\d+(?:\.\d+)?){WHITESPACE_PATTERN}*\z"
_INTEGER_PATTERN = rf"^{WHITESPACE_PATTERN}*(-?\d+)(?:\.0+)?{WHITESPACE_PATTERN}*\z"
_INTEGER_TYPES = ("int", "bigint")
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 40

_DAY_OR_MONTH_PATTERN = r"(\d{1,2})"
_YEAR_PATTERN = r"((?!0000)\d{4})"
_OPTIONAL_TIME_PATTERN = r"(?: (?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)?"

# Suffixes that uploaders and export tools append to report names, in the order they are removed.
_DATE_SUFFIX_PATTERNS = (
    r"(?i:\.xlsx?)",
    r"_\d{8}_\d{6}",
    WHITESPACE_PATTERN
    + r"*\d{1,2}-\d{1,2}-\d{4}"
    + WHITESPACE_PATTERN
    + r"+\d{1,2}-\d{1,2}-\d{1,2}",
    WHITESPACE_PATTERN
    + r"*\d{1,2}-\d{1,2}-\d{4}"
    + WHITESPACE_PATTERN
    + r"+\d{1,2}:\d{1,2}:\d{1,2}",
    WHITESPACE_PATTERN + r"*\d{1,2}[./-]\d{1,2}[./-]\d{2,}",
    WHITESPACE_PATTERN + r"*\d{1,2}[./-]\d{1,2}[./-]\d{2,4}-\d+",
    WHITESPACE_PATTERN + r"+\d{1,4}[./-]?\d{0,2}[./-]?\d{0,4}",
)
_COUNTER_SUFFIX_PATTERNS = (r"-\d+", r"\d+", r"[-_]+")
# The extension starts at the last dot, unless only dots precede it.
_EXTENSION_PATTERN = r"(?s)^\.*[^.].*(\.[^.]*)\z"


class DateFormat(NamedTuple):
    """A date regex, the order of its day, month and year capture groups, and a century prefix for two-digit years."""

    pattern: str
    groups: str = "dmy"
    century: str = ""

    def with_optional_time(self) -> DateFormat:
        return self._replace(pattern=self.pattern + _OPTIONAL_TIME_PATTERN)


DMY_SLASH = DateFormat(
    f"{_DAY_OR_MONTH_PATTERN}/{_DAY_OR_MONTH_PATTERN}/{_YEAR_PATTERN}"
)
DMY_SLASH_PADDED = DateFormat(rf"(\d\d)/(\d\d)/{_YEAR_PATTERN}")
YMD_DASH = DateFormat(
    f"{_YEAR_PATTERN}-{_DAY_OR_MONTH_PATTERN}-{_DAY_OR_MONTH_PATTERN}", groups="ymd"
)
DMY_DOT = DateFormat(
    rf"{_DAY_OR_MONTH_PATTERN}\.{_DAY_OR_MONTH_PATTERN}\.{_YEAR_PATTERN}"
)
DMY_DASH = DateFormat(
    f"{_DAY_OR_MONTH_PATTERN}-{_DAY_OR_MONTH_PATTERN}-{_YEAR_PATTERN}"
)
DMY_DOT_20YY = DateFormat(
    rf"{_DAY_OR_MONTH_PATTERN}\.{_DAY_OR_MONTH_PATTERN}\.([0-5]\d|6[0-8])", century="20"
)
DMY_DOT_19YY = DateFormat(
    rf"{_DAY_OR_MONTH_PATTERN}\.{_DAY_OR_MONTH_PATTERN}\.(69|[7-9]\d)", century="19"
)

DATE_ONLY_FORMATS = (DMY_SLASH, YMD_DASH, DMY_DOT, DMY_DASH, DMY_DOT_20YY, DMY_DOT_19YY)
OPTIONAL_TIME_FORMATS = tuple(
    fmt.with_optional_time() for fmt in (DMY_SLASH, YMD_DASH, DMY_DOT)
)
ALL_DATE_FORMATS = (*OPTIONAL_TIME_FORMATS, DMY_DASH, DMY_DOT_20YY, DMY_DOT_19YY)


def quoted(name: str) -> str:
    """Quote a column name for Spark, since sheet headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def has_content(text: Column) -> Column:
    """Check whether the text contains any non-whitespace character. Never returns null."""
    return F.coalesce(strip(text) != "", F.lit(False))


def dash_to_null(text: Column) -> Column:
    """Replace a lone dash (a missing-value placeholder) with null, leaving other text unchanged."""
    return F.when(text.contains("-") & (strip(text) == "-"), None).otherwise(text)


def strip_marker(text: Column) -> Column:
    """Remove one trailing footnote asterisk and the whitespace before it."""
    return F.regexp_replace(text, rf"{WHITESPACE_PATTERN}*\*\z", "")


def strip_years(text: Column) -> Column:
    """Remove four-digit sequences and trim the text, so that captions from different years compare equal."""
    return strip(F.regexp_replace(text, r"\d{4}", ""))


def column_name(header: Column) -> Column:
    """Normalize a sheet header to a lowercase column name, replacing spaces and hyphens with underscores."""
    return F.translate(F.lower(header), " -", "__")


def table_name(title: Column) -> Column:
    """Normalize a title in any script to a snake_case table name that starts with a letter."""
    normalized = F.lower(
        F.btrim(F.regexp_replace(title, r"[^\p{L}\p{N}]+", "_"), F.lit("_"))
    )
    prefixed = F.regexp_replace(normalized, r"^(\p{N})", "table_$1")
    return F.when(prefixed != "", prefixed).otherwise("unnamed_table")


def parse_number(text: Column, data_type: str = "double") -> Column:
    """Parse a plain decimal number, returning null if it is invalid or does not fit ``data_type``.

    A direct cast is too lenient: it parses ``7d`` as 7 and ``nan`` as NaN.
    """
    return F.regexp_extract(
        text, _INTEGER_PATTERN if data_type in _INTEGER_TYPES else _NUMBER_PATTERN, 1
    ).try_cast(data_type)


def parse_date(text: Column, forms: Sequence[DateFormat] = ALL_DATE_FORMATS) -> Column:
    """Parse a date in any of the given formats, returning null if none matches or the date is invalid.

    A single regex rewrites all formats with a four-digit year to an ISO string, which is then cast. Calling
    ``try_to_timestamp`` once per format would incur a JVM exception for every mismatch.
    """
    candidates = []
    for century in dict.fromkeys(fmt.century for fmt in forms):
        century_formats = [fmt for fmt in forms if fmt.century == century]
        # Capture groups of non-matching formats are empty, so text that matches no format is reduced to hyphens.
        groups = list(
            enumerate("".join(fmt.groups for fmt in century_formats), start=1)
        )
        year, month, day = (
            "".join(f"${index}" for index, group_part in groups if group_part == part)
            for part in "ymd"
        )
        pattern = rf"^(?:{WHITESPACE_PATTERN}*(?:{'|'.join(fmt.pattern for fmt in century_formats)}){WHITESPACE_PATTERN}*|(?s:.*))\z"
        candidates.append(
            F.regexp_replace(text, pattern, f"{century}{year}-{month}-{day}").try_cast(
                "date"
            )
        )
    return F.coalesce(*candidates)


def parse_month_label(text: Column) -> Column:
    """Parse a four-digit year and a Hebrew month name, in either order, to the first day of that month."""
    month_pattern = (
        "(?:" + "|".join(dict.fromkeys([*HEBREW_MONTHS, *_SHORT_MONTHS])) + ")"
    )
    non_space_whitespace = f"[{WHITESPACE_PATTERN}&&[^ ]]*"
    separator = f"(?:{WHITESPACE_PATTERN}*-{WHITESPACE_PATTERN}*|{non_space_whitespace} {non_space_whitespace})"
    is_label = text.rlike(
        rf"^{WHITESPACE_PATTERN}*(?:{_YEAR_PATTERN}{separator}{month_pattern}|{month_pattern}{separator}{_YEAR_PATTERN}){WHITESPACE_PATTERN}*\z"
    )
    year = F.regexp_substr(text, F.lit("[0-9]+")).cast("int")
    month = F.array_position(
        F.lit(_SHORT_MONTHS), F.regexp_substr(text, F.lit(month_pattern)).substr(1, 3)
    ).cast("int")
    return F.when(is_label, F.make_date(year, month, F.lit(1)))


def expand_month_name(text: Column) -> Column:
    """Trim the text and expand it if it is an abbreviated Hebrew month name."""
    full_names = F.map_from_arrays(F.lit(_SHORT_MONTHS), F.lit(list(HEBREW_MONTHS)))
    return F.coalesce(F.try_element_at(full_names, strip(text)), strip(text))


def is_numeric_type(data_type: str) -> bool:
    """Check whether ``data_type`` is a supported numeric type."""
    return (
        re.fullmatch(r"int|bigint|double|decimal\(\d+, ?\d+\)", data_type) is not None
    )


def parse_cell_number(cell: Column, data_type: str = "double") -> Column:
    """Parse a numeric or text cell as a number. NaN becomes null, as do fractional values for integer types."""
    text, number = cell["text"], cell["num"]
    typed_value = F.nanvl(number, F.lit(None)).try_cast(data_type)
    if data_type in _INTEGER_TYPES:
        typed_value = F.when(number == F.rint(number), typed_value)
    return (
        F.when(text.isNull(), None)
        .when(cell["kind"] == "number", typed_value)
        .otherwise(parse_number(text, data_type))
    )


def cell_date(cell: Column, forms: Sequence[DateFormat] = ALL_DATE_FORMATS) -> Column:
    """Extract the date from a datetime cell or from text in any given format. Numbers are never treated as dates."""
    text = cell["text"]
    typed_value = cell["ts"].cast("date")
    return (
        F.when(text.isNull(), None)
        .when(cell["kind"] == "datetime", typed_value)
        .otherwise(parse_date(text, forms))
    )


def cell_month(cell: Column) -> Column:
    """Return the first day of the month for a cell with a Hebrew month label or a date with a four-digit year."""
    return F.coalesce(
        parse_month_label(cell["text"]),
        F.trunc(cell_date(cell, OPTIONAL_TIME_FORMATS), "month"),
    )


_CELL_READERS = {
    "string": lambda cell: cell["text"],
    "boolean": lambda cell: cell["text"].try_cast("boolean"),
    "date": cell_date,
    "month": cell_month,
    "year": lambda cell: F.coalesce(
        F.year(cell_date(cell)), parse_cell_number(cell, "int")
    ),
    "timestamp": lambda cell: F.coalesce(
        cell["ts"], cell_date(cell).cast("timestamp_ntz")
    ),
}


def validate_cell_type(data_type: str) -> None:
    """Raise ``ValueError`` if cells cannot be cast to ``data_type``."""
    if not is_numeric_type(data_type) and data_type not in _CELL_READERS:
        raise ValueError(f"a cell cannot be read as {data_type!r}")


def cast_cell(cell: Column, data_type: str) -> Column:
    """Cast a cell to a catalog type. Casting to string returns the raw text, including placeholder dashes."""
    validate_cell_type(data_type)
    return (
        parse_cell_number(cell, data_type)
        if is_numeric_type(data_type)
        else _CELL_READERS[data_type](cell)
    )


def to_cell(value: Column, data_type: str) -> Column:
    """Convert a value of a catalog type or Spark type to a cell struct, preserving nulls."""
    kind = "text"
    text = value.cast("string")
    number = F.lit(None)
    timestamp = F.lit(None)
    if is_numeric_type(data_type) or data_type == "year":
        kind = "number"
        text = F.call_function("format_number", value + 0, F.lit(_PLAIN_DECIMAL_FORMAT))
        number = value
    elif data_type in ("date", "month", "timestamp", "timestamp_ntz"):
        kind, timestamp = "datetime", value
    elif data_type == "boolean":
        kind, text = "bool", F.initcap(text)
    cell = F.struct(
        F.lit(kind).alias("kind"),
        text.alias("text"),
        number.cast("double").alias("num"),
        timestamp.cast("timestamp_ntz").alias("ts"),
    )
    return F.when(value.isNotNull(), cell)


def extract_report_name(file_name: Column) -> Column:
    """Strip the extension, dates, times, Hebrew month names and copy counters from a file name."""
    name = file_name
    for suffix_pattern in _DATE_SUFFIX_PATTERNS:
        name = F.regexp_replace(name, rf"{suffix_pattern}\z", "")
    for word in (*HEBREW_MONTHS, HEBREW_MONTH_WORD):
        name = F.regexp_replace(
            name, f"{WHITESPACE_PATTERN}*{word}{WHITESPACE_PATTERN}*", " "
        )
    for suffix_pattern in _COUNTER_SUFFIX_PATTERNS:
        name = F.regexp_replace(name, rf"{suffix_pattern}\z", "")
    return strip(name)


def archive_path(file_name: Column, status: Column, finished_at: Column) -> Column:
    """Build the archive path ``archive/<day>/<status>/<stem>_<day>_<time><extension>``."""
    day = F.date_format(finished_at.cast("date"), "yyyyMMdd")
    # date_format would shift a timezone-naive timestamp that falls in a daylight-saving gap.
    hhmmss = (
        F.hour(finished_at) * 10000
        + F.minute(finished_at) * 100
        + F.second(finished_at)
    )
    timestamp = F.concat(day, F.lit("_"), F.lpad(hhmmss.cast("string"), 6, "0"))
    return F.concat(
        F.lit("archive/"),
        day,
        F.lit("/"),
        status,
        F.lit("/"),
        _append_timestamp(file_name, timestamp),
    )


def batch_archive_path(file_name: Column, finished_at: Column) -> Column:
    """Build the archive path used by folder batch loads: ``<day>/<stem>_<day><extension>``."""
    day = F.date_format(finished_at.cast("date"), "ddMMyyyy")
    return F.concat(day, F.lit("/"), _append_timestamp(file_name, day))


def _append_timestamp(file_name: Column, timestamp: Column) -> Column:
    extension = F.regexp_extract(file_name, _EXTENSION_PATTERN, 1)
    return F.concat(
        F.left(file_name, F.length(file_name) - F.length(extension)),
        F.lit("_"),
        timestamp,
        extension,
    )
