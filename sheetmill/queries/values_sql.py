"""DuckDB expressions for parsing manually entered values, shared by the ``*_sql`` modules."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
MONTH_NAMES = (
    "ינואר פברואר מרץ אפריל מאי יוני יולי אוגוסט ספטמבר אוקטובר נובמבר דצמבר".split()
)

_TIME_PATTERN = r"( ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)?"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def dash_to_null(text: str) -> str:
    return f"CASE WHEN {strip(text)} <> '-' THEN {text} END"


def nan_to_null(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def number(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({strip(text)}, '-?\d+(\.\d+)?') THEN {strip(text)}::DOUBLE END"


def day(text: str, time: bool = True, loose: bool = True) -> str:
    """Build SQL to parse a date. ``time`` allows a time suffix; ``loose`` allows ``d-M-yyyy`` and two-digit years."""
    suffix = _TIME_PATTERN if time else ""
    date_formats = {
        rf"\d\d?/\d\d?/\d{{4}}{suffix}": "%d/%m/%Y",
        rf"\d\d?\.\d\d?\.\d{{4}}{suffix}": "%d.%m.%Y",
        rf"\d{{4}}-\d\d?-\d\d?{suffix}": "%Y-%m-%d",
    }
    if loose:
        date_formats |= {
            r"\d\d?-\d\d?-\d{4}": "%d-%m-%Y",
            r"\d\d?\.\d\d?\.\d\d": "%d.%m.%y",
        }
    date_part = f"split_part({strip(text)}, ' ', 1)"
    branches = " ".join(
        f"WHEN regexp_full_match({strip(text)}, '{pattern}') THEN try_strptime({date_part}, '{date_format}')"
        for pattern, date_format in date_formats.items()
    )
    return f"(CASE WHEN contains({text}, '0000') THEN NULL {branches} END)::DATE"


def cell_day(cell: str, **options: bool) -> str:
    stored = f"{cell}.ts::DATE"
    parsed = day(f"{cell}.text", **options)
    return f"CASE WHEN {cell}.text IS NULL THEN NULL WHEN {cell}.kind = 'datetime' THEN {stored} ELSE {parsed} END"


def cell_number(cell: str) -> str:
    stored = nan_to_null(f"{cell}.num")
    parsed = number(f"{cell}.text")
    return f"CASE WHEN {cell}.text IS NULL THEN NULL WHEN {cell}.kind = 'number' THEN {stored} ELSE {parsed} END"


def table_name(title: str) -> str:
    slug = rf"lower(trim(regexp_replace({title}, '[^\p{{L}}\p{{N}}]+', '_', 'g'), '_'))"
    return rf"""CASE WHEN {slug} = '' THEN 'unnamed_table'
                     WHEN regexp_matches({slug}, '^\p{{L}}') THEN {slug} ELSE 'table_' || {slug} END"""
