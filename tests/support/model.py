"""Pure-Python reference implementation of the transit report load, processing one file and one row at a time.

The logic is implemented independently of the library and its catalog so that it can serve as a test oracle.
A sheet is a dict mapping (row, column) to a Python value.
"""

import io
import math
import re
import zipfile
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import cache
from typing import NamedTuple
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

from sheetmill.queries.files_sql import NORMALIZE_FILE_NAME
from tests.support.compare import run_sql
from tests.support.messy_data import REPORTS
from tests.support.workbooks import text_of

RUN_TIME = datetime(2024, 6, 15, 6)
MONTHS = (
    "ינואר פברואר מרץ אפריל מאי יוני יולי אוגוסט ספטמבר אוקטובר נובמבר דצמבר".split()
)
NULL_STRINGS = {
    "",
    "#N/A N/A",
    *"#N/A #NA -1.#IND -1.#QNAN -NaN -nan 1.#IND 1.#QNAN <NA> N/A NA NULL NaN None n/a nan null".split(),
}
SUMMARY_METRIC_CELLS = {
    "planned_rides": (19, 1),
    "planned_km": (19, 4),
    "made_rides": (19, 5),
    "made_km": (19, 10),
    "extra_km": (24, 10),
    "missed_rides": (24, 1),
    "missed_km": (24, 2),
    "missed_rate": (8, 0),
    "dispatch_rate": (8, 4),
    "missed_km_rate": (8, 8),
    "audit_rate": (8, 12),
    "service_rate": (8, 16),
    "extra_rides": (24, 5),
    "both_ends": (19, 7),
    "departure_only": (19, 8),
    "arrival_only": (19, 9),
}
TARGET_KEYS = {
    "daily_mileage": "service_date",
    "daily_exceptions": "service_date",
    "fine_totals": "report_date",
    "fines_by_area": "report_date",
    "task_status": "service_date zone_name",
    "agreed_speed": "service_date",
    "line_speed": "service_date line_no direction alternative slot",
    "hours_summary": "work_month id_num personal_id",
    "hours_by_day_type": "work_month id_num personal_id day_type",
    "driver_absence": "service_date id_num",
    "validations": "report_year month_name",
    "distance_energy": "report_year month_name",
}


@cache
def records(data_dir, name):
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return [
        {key: None if value != value else value for key, value in row.items()}
        for row in rows
    ]


def read_xlsx(content):
    """Parse a workbook into ``{sheet: cells}``, mapping malformed sheets to None. Return None if it is not a ZIP."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag):
        return "".join(
            node.data
            for match in element.getElementsByTagName(tag)
            for node in match.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    format_ids = [
        style.getAttribute("numFmtId")
        for style in find_elements("xl/styles.xml", "cellXfs")[0].childNodes
    ]
    format_codes = {
        item.getAttribute("numFmtId"): item.getAttribute("formatCode")
        for item in find_elements("xl/styles.xml", "numFmt")
    }
    uses_1904_epoch = any(
        item.getAttribute("date1904") == "1"
        for item in find_elements("xl/workbook.xml", "workbookPr")
    )
    relationships = {
        rel.getAttribute("Id"): rel.getAttribute("Target").removeprefix("/xl/")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }

    def parse_value(cell):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type in ("inlineStr", "s", "str"):
            text = (
                get_text(cell, "t")
                if cell_type == "inlineStr"
                else shared_strings[int(raw_value)] if cell_type == "s" else raw_value
            )
            return None if text in NULL_STRINGS else text
        if cell_type == "e" or not raw_value:
            return None
        format_id = format_ids[int(cell.getAttribute("s") or 0)]
        if cell_type != "b" and (
            format_id in ("14", "22") or "yy" in format_codes.get(format_id, "")
        ):
            epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
            return epoch + timedelta(seconds=round(float(raw_value) * 86400))
        return raw_value == "1" if cell_type == "b" else float(raw_value)

    def parse_position(cell):
        letters, row = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        return int(row) - 1, ord(letters[-1]) - 65 + (
            26 * (ord(letters[0]) - 64) if len(letters) == 2 else 0
        )

    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        try:
            cells = {
                parse_position(cell): parse_value(cell)
                for cell in find_elements(
                    f"xl/{relationships[sheet.getAttribute('r:id')]}", "c"
                )
            }
            sheets[sheet.getAttribute("name")] = {
                position: value
                for position, value in cells.items()
                if value is not None
            }
        except ExpatError:
            sheets[sheet.getAttribute("name")] = None
    return sheets


def to_stripped_text(value):
    return (text_of(value) or "").strip()


def as_string(value):
    return None if to_stripped_text(value) == "-" else text_of(value)


def as_double(value):
    return (
        float(to_stripped_text(value))
        if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", to_stripped_text(value))
        else None
    )


def as_whole(value, bits=64):
    number = as_double(value)
    return (
        int(number)
        if number is not None and number.is_integer() and abs(number) < 2 ** (bits - 1)
        else None
    )


def as_date(value, loose=True):
    formats = [
        date_fmt + time_fmt
        for date_fmt in ("%d/%m/%Y", "%d.%m.%Y", "%Y-%m-%d")
        for time_fmt in ("", " %H:%M:%S")
    ]
    for fmt in formats + ["%d-%m-%Y", "%d.%m.%y"] * loose:
        try:
            return datetime.strptime(to_stripped_text(value), fmt).date()
        except ValueError:
            continue
    return None


def expand_month_name(text):
    return (
        text
        if text is None
        else {name[:3]: name for name in MONTHS}.get(text.strip(), text.strip())
    )


def as_month(value):
    text = to_stripped_text(value)
    parts = sorted(part.strip() for part in text.split("-" if "-" in text else " "))
    if (
        len(parts) == 2
        and re.fullmatch("[0-9]{4}", parts[0])
        and expand_month_name(parts[1]) in MONTHS
    ):
        return date(int(parts[0]), MONTHS.index(expand_month_name(parts[1])) + 1, 1)
    day = as_date(value, loose=False)
    return day and day.replace(day=1)


class ExtractedTable(NamedTuple):
    header: list
    rows: list


def _extract_data_rows(sheet, header_row, columns):
    rows = []
    while sum((header_row + 1 + len(rows), col) in sheet for col in columns) >= 2:
        rows.append([sheet.get((header_row + 1 + len(rows), col)) for col in columns])
    return rows


def extract_at_row(sheet, header_row):
    populated_cols = [
        col
        for (row, col), value in sheet.items()
        if row - header_row in (0, 1) and to_stripped_text(value)
    ]
    columns = [min(populated_cols)] if populated_cols else []
    while columns and to_stripped_text(sheet.get((header_row, columns[-1] + 1))):
        columns.append(columns[-1] + 1)
    return ExtractedTable(
        [to_stripped_text(sheet.get((header_row, col))) or None for col in columns],
        _extract_data_rows(sheet, header_row, columns),
    )


def extract_below_phrase(sheet, phrase):
    def strip_years(value):
        return re.sub("[0-9]{4}", "", text_of(value)).strip()

    matching_rows = [
        row
        for (row, _), value in sheet.items()
        if strip_years(phrase) in strip_years(value)
    ]
    return (
        extract_at_row(sheet, min(matching_rows) + 1)
        if matching_rows
        else ExtractedTable([], [])
    )


def extract_below_title(sheet, title, last=None):
    title_positions = [
        position
        for position, value in sheet.items()
        if to_stripped_text(value) == title
    ]
    if not title_positions:
        return []
    row, col = min(title_positions)
    header = {
        c: to_stripped_text(value) for (r, c), value in sheet.items() if r == row + 1
    }
    end = col + sum(map(bool, header.values()))
    if last:
        columns = range(end - last, end) if end >= last else []
    else:
        columns = [
            c for c in range(max(c for _, c in sheet) + 1) if header.get(c) != ""
        ]
    data_rows = _extract_data_rows(sheet, row + 1, columns)
    return [
        list(values)
        for values in zip(
            *(
                column
                for column in zip(*data_rows)
                if any(v is not None for v in column)
            )
        )
    ]


def extract_fixed_width_below_title(sheet, title, width):
    """Return the data rows of a fixed-width table, preserving blank columns."""
    row, col = min(
        (
            position
            for position, value in sheet.items()
            if to_stripped_text(value) == title
        ),
        default=(None, None),
    )
    return (
        []
        if row is None
        else _extract_data_rows(sheet, row + 1, range(col, col + width))
    )


def get_rows_if_within_width(table, max_width):
    return table.rows if len(table.header) <= max_width else []


def named(rows, schema):
    """Convert rows to dicts of typed values using a schema string such as ``"day:d name count:i km:f"``."""
    parsers = {
        "": as_string,
        "d": as_date,
        "i": as_whole,
        "y": lambda value: as_whole(value, 32),
        "f": as_double,
    }
    specs = [column.partition(":") for column in schema.split()]
    return [
        {
            name: parsers[type_code](value)
            for (name, _, type_code), value in zip(specs, row + [None] * len(specs))
        }
        for row in rows
    ]


def argsort_by_date(rows):
    """Return row indices sorted by the date in the first column, or None unless most of its values are dates."""
    dates = [as_date(row[0]) for row in rows]
    if 2 * sum(day is not None for day in dates) > len(rows):
        return sorted(range(len(rows)), key=lambda index: dates[index] or date.max)
    return None


def _parse_fines_and_mileage(sheets):
    mileage = sheets["Mileage"]
    fines = sheets["Fines"]
    daily_rows = named(
        extract_below_title(mileage, "Daily mileage"),
        """service_date:d day_name planned_rides:i made_rides:i missed_rides:i missed_rate:f dispatch_missed:i
           dispatch_rate:f extra_rides:i total_km:f""",
    )
    for daily_row in daily_rows:
        daily_row.update(
            {
                f"{name}_to_date": (
                    as_double(mileage.get(position))
                    if daily_row is daily_rows[-1]
                    else None
                )
                for name, position in SUMMARY_METRIC_CELLS.items()
            }
        )
        parts = daily_row["made_km_to_date"], daily_row["extra_km_to_date"]
        daily_row["total_km_to_date"] = None if None in parts else sum(parts)
    yield "daily_mileage", daily_rows
    count_columns = """late_11_20:i early_2_10:i missed_next_trip:i late_20_59:i early_over_10:i missed:i arrival_only:i
        total_missed:i"""
    yield "daily_exceptions", named(
        extract_below_title(sheets["Exceptions"], "Daily exceptions"),
        f"service_date:d day_name {count_columns}",
    )
    report_date = as_date(mileage.get((3, 2)))
    totals = named(
        extract_below_title(fines, "Fine totals", last=4),
        "missed_fines:f late_fines:f early_fines:f total_fines:f",
    )
    yield "fine_totals", [row | {"report_date": report_date} for row in totals]
    if rows_by_area := {
        to_stripped_text(row["area"]): row
        for row in named(extract_at_row(fines, 14).rows, "area fines:f rides:i km:f")
    }:
        pivoted_row = {
            f"{metric}_{area.lower().replace('-', '_')}": rows_by_area.get(
                area, {}
            ).get(metric)
            for area in ("Harbor", "Hills", "Old-Town", "Airport", "Lakeside", "Valley")
            for metric in ("fines", "rides", "km")
        }
        yield "fines_by_area", [
            pivoted_row | {"report_date": report_date or RUN_TIME.date()}
        ]


def parse_task_rows(sheets, tomorrow):
    raw_rows = get_rows_if_within_width(extract_at_row(sheets["Sheet1"], 6), 8)
    count_columns = "task_count:i open_count:i canceled_count:i missed_count:i"
    rows = named(
        raw_rows,
        f"zone_name {count_columns} missed_share:f garage_missed_count:i garage_missed_share:f",
    )
    for row, cells in zip(rows, raw_rows if tomorrow else []):
        row.update(
            {name: value or 0 for name, value in row.items()},
            zone_name="" if cells[0] is None else row["zone_name"],
        )
    return rows


def _parse_task_status(sheets, tomorrow):
    day = as_date(sheets["Sheet1"].get((1, 4 if tomorrow else 6)))
    extra_fields = {
        "service_date": day and day + timedelta(days=tomorrow),
        "last_updated": RUN_TIME,
    }
    rows = parse_task_rows(sheets, tomorrow)
    for row in rows:
        row.update(
            extra_fields,
            open_share=(
                row["open_count"] / row["task_count"]
                if row["open_count"] and row["task_count"]
                else 0
            ),
        )
    yield "task_status", rows


def _parse_rush_hour_speed(sheets):
    header, rows = extract_at_row(sheets["Sheet1"], 9)
    if sorted_indices := argsort_by_date(rows):
        rows = [
            [(day := as_date(rows[index][0])) and day.isoformat(), *rows[index][1:]]
            for index in sorted_indices
        ]
    period_metrics = [sheets["Sheet1"].get((5, col)) for col in (0, 3, 6)]
    header += ["period_km", "period_hours", "period_speed"]
    padded_rows = [
        row + (period_metrics if row is rows[-1] else [None] * 3) for row in rows
    ]
    yield "rush_hour_speed", [
        list(zip(header, map(text_of, row))) for row in padded_rows
    ]


def _parse_agreed_speed(sheets):
    raw_rows = get_rows_if_within_width(extract_at_row(sheets["Network"], 9), 2)
    daily_rows = named(raw_rows, "service_date:d speed:f")
    speeds = []
    for index in argsort_by_date(raw_rows) or range(len(raw_rows)):
        speeds += [daily_rows[index]["speed"]] * (
            daily_rows[index]["speed"] is not None
        )
        daily_rows[index].update(
            average_to_date=math.fsum(speeds) / len(speeds) if speeds else None,
            last_updated=RUN_TIME.date(),
        )
    yield "agreed_speed", daily_rows
    line_rows = named(
        get_rows_if_within_width(extract_at_row(sheets["By line"], 5), 7),
        "service_date:d day_name line_no direction alternative slot speed:f",
    )
    yield "line_speed", [
        row | {"direction": {"1": "הלוך", "2": "חזור"}.get(row["direction"])}
        for row in line_rows
    ]


def _parse_working_hours(sheets):
    hours_columns = "billable_hours:f billable_daily:f net_hours:f net_daily:f working_days:i gross_net_ratio:f"
    for name, day_type in {
        "Summary": None,
        "Weekdays": "חול",
        "Fridays": "שישי",
        "Saturdays": "שבת",
    }.items():
        rows = named(
            get_rows_if_within_width(extract_at_row(sheets[name], 15), 10),
            f"id_num personal_id full_name zone_name {hours_columns}",
        )
        extra_fields = {
            "work_month": as_month(sheets[name].get((1, 9))),
            "last_updated": RUN_TIME.date(),
        }
        if day_type:
            yield "hours_by_day_type", [
                row | extra_fields | {"day_type": day_type} for row in rows
            ]
        else:
            yield "hours_summary", [row | extra_fields for row in rows]


def _parse_driver_absence(sheets):
    header, rows = extract_at_row(sheets["Drivers"], 6)
    selected_cols = [
        col for col, name in enumerate(header) if name not in ("Run time", "Counter")
    ]
    if {"Run time", "Counter"} <= set(header) and len(selected_cols) <= 19:
        rows = [
            [text_of(row[col]) for col in selected_cols]
            + [None] * (19 - len(selected_cols))
            for row in rows
        ]
        for row in rows:
            row[11] = (
                row[11][:-1].rstrip() if row[11] and row[11].endswith("*") else row[11]
            )
            row.append(None if None in row[3:5] else " ".join(row[3:5]))
        schema = """service_date:d id_num personal_id first_name last_name sector_type sector zone_id zone_name
            driver_type status_type status absence_type working_today remark assigned uncovered hours_limited
            significant full_name"""
        yield "driver_absence", [
            row | {"last_updated": RUN_TIME.date()} for row in named(rows, schema)
        ]


def _parse_validations(sheet):
    main_table = extract_below_phrase(sheet, "Validations 2023 by type")
    change_table = extract_at_row(sheet, 5)
    if not (main_table.rows and change_table.rows):
        return []
    col = (
        change_table.header.index("Cumulative change")
        if "Cumulative change" in change_table.header
        else 0
    )
    changes = [as_double(row[col]) for row in change_table.rows[1:]]
    padded_rows = main_table.rows + [[]] * (len(changes) - len(main_table.rows))
    rows = named(
        padded_rows,
        "report_year:y month_name card_count:i app_count:i total_count:i card_share:f app_share:f",
    )
    running_total = 0
    for row, change in zip(rows, changes + [None] * len(rows)):
        running_total += row["total_count"] or 0
        row.update(
            month_name=expand_month_name(row["month_name"]),
            cumulative_change=change,
            total_cumulative=running_total,
        )
    return rows


def _parse_inputs_and_outputs(sheets):
    validations = _parse_validations(sheets["Validations"])
    distance = sheets["Distance"]
    energy = sheets["Energy"]
    yield "validations", validations
    blocks = [
        (
            extract_at_row(distance, 6),
            1000,
            {"planned_km": 1, "actual_km": 3, "km_diff": 5},
        ),
        (
            extract_below_phrase(distance, "Service distance"),
            1000,
            {"service_planned_km": 1, "service_actual_km": 3, "service_diff": 5},
        ),
        (
            extract_below_phrase(distance, "Depot distance"),
            1000,
            {"depot_planned_km": 1, "depot_actual_km": 3, "depot_diff": 5},
        ),
        (
            extract_below_phrase(distance, "Depot share"),
            1,
            {"depot_share_planned": 1, "depot_share_actual": 3, "depot_share_diff": 5},
        ),
        (
            extract_at_row(energy, 7),
            1,
            {"electric_km": 1, "charge_capacity": 3, "ev_count": 5},
        ),
        (extract_below_phrase(energy, "Diesel use"), 1, {"fuel": 1, "fuel_total": 4}),
    ]
    metrics_by_month = defaultdict(
        lambda: {name: None for _, _, metric_cols in blocks for name in metric_cols}
    )
    for (header, rows), scale, metric_cols in blocks:
        for row in rows if header[:1] == ["חודש"] else []:
            metrics = {
                name: as_double(row[col]) if col < len(row) else None
                for name, col in metric_cols.items()
            }
            metrics_by_month[text_of(row[0])].update(
                {name: value and value * scale for name, value in metrics.items()}
            )
    year = validations[0]["report_year"] if validations else None
    if not 1000 <= (year or 0) <= 9999:
        day = as_date(distance.get((1, 7)))
        year = day.year if day else as_whole(distance.get((1, 7)), 32)
    sorted_months = sorted(metrics_by_month, key=lambda text: text or "")
    yield "distance_energy", [
        metrics_by_month[text]
        | {"report_year": year, "month_name": expand_month_name(as_string(text))}
        for text in sorted_months
    ]


REPORT_PARSERS = dict(
    zip(
        REPORTS,
        [
            _parse_fines_and_mileage,
            lambda sheets: _parse_task_status(sheets, tomorrow=False),
            lambda sheets: _parse_task_status(sheets, tomorrow=True),
            _parse_rush_hour_speed,
            _parse_agreed_speed,
            _parse_working_hours,
            _parse_driver_absence,
            _parse_inputs_and_outputs,
        ],
    )
)


class UploadedFile:
    """An uploaded file with its extracted (target, rows) tables and its load outcome."""

    def __init__(self, record, report, sheets):
        self.record = record
        self.id = record["file_id"]
        self.carrier = record["carrier_id"]
        self.order = record["modified_at"], self.id
        self.report = report if report in REPORT_PARSERS else None
        self.decoded = sheets
        self.sheets = defaultdict(
            dict, {name: cells for name, cells in (sheets or {}).items() if cells}
        )
        extracted_tables = (
            [
                (target, rows)
                for target, rows in REPORT_PARSERS[report](self.sheets)
                if rows
            ]
            if self.report
            else []
        )
        self.tables = [
            (target, rows)
            for target, rows in extracted_tables
            if target != "fine_totals" or rows[0]["report_date"]
        ]
        self.table_count = len(extracted_tables)
        failure_checks = {
            "unrouted": not self.report,
            "unreadable": sheets is None,
            "export_error": self.tables != extracted_tables,
            "no_tables": not extracted_tables,
        }
        self.reason = next(
            (reason for reason, failed in failure_checks.items() if failed), None
        )

    def outcome(self):
        return {
            "status": "failed" if self.reason else "success",
            "reason": self.reason,
            "table_count": self.table_count,
        }


@cache
def all_files(data_dir):
    names_by_id = {
        row["file_id"]: row["clean_name"]
        for row in run_sql(NORMALIZE_FILE_NAME, data_dir).to_pylist()
    }
    files = [
        UploadedFile(row, names_by_id[row["file_id"]], read_xlsx(row["content"]))
        for row in records(data_dir, "workbooks")
    ]
    return sorted(files, key=lambda file: file.order)


def list_input_files(data_dir):
    files_with_keys = (
        (file, file.record["object_key"]) for file in all_files(data_dir)
    )
    return [
        file
        for file, key in files_with_keys
        if key.startswith("input/") and key.lower().endswith((".xlsx", ".xls"))
    ]


@cache
def grid_files(data_dir):
    sheets = defaultdict(lambda: defaultdict(dict))
    for row in records(data_dir, "sheet_rows"):
        for col, cell in enumerate(row["cells"]):
            if cell and cell["text"] is not None:
                sheets[row["file_id"]][row["sheet"]][row["row_idx"], col] = cell["text"]
    files = [
        UploadedFile(row, row["report"], sheets[row["file_id"]])
        for row in records(data_dir, "grid_files")
    ]
    return sorted(files, key=lambda file: file.order)


def get_version_as_of(files, carrier_id, object_key, timestamp):
    versions = [
        file
        for file in files
        if (file.carrier, file.record["object_key"]) == (carrier_id, object_key)
    ]
    return next(
        (
            file
            for file in reversed(versions)
            if file.record["modified_at"] <= timestamp
        ),
        None,
    )


def key_of(target, row):
    return tuple(row[name] for name in ["carrier_id", *TARGET_KEYS[target].split()])


def get_candidate_rows(files, target):
    """Return the target's (file, row) pairs in load order, before null keys are filtered out."""
    tables = (
        (file, rows) for file in files for name, rows in file.tables if name == target
    )
    return [
        (file, row | {"carrier_id": file.carrier})
        for file, rows in tables
        for row in rows
    ]


def compute_target_rows(files, target, data_dir=None):
    """Return the target's rows after upserting the files, starting from its stored rows in ``data_dir``, if any."""
    store_name = data_dir and {
        "daily_mileage": "mileage_store",
        "line_speed": "speed_store",
    }.get(target)
    rows_by_key = {
        key_of(target, row): dict(row)
        for row in (records(data_dir, store_name) if store_name else [])
    }
    for _, row in get_candidate_rows(files, target):
        if None not in key_of(target, row):
            null_row = dict.fromkeys(
                [*row, "review_note"] if store_name == "speed_store" else row
            )
            if target == "daily_mileage":
                row = {
                    name: value
                    for name, value in row.items()
                    if value is not None and str(value).strip()
                }
            rows_by_key.setdefault(key_of(target, row), null_row).update(row)
    return list(rows_by_key.values())


def get_latest_rush_hour_tables(files):
    """Return the latest rush-hour table for each carrier as (file, rows)."""
    return {
        file.carrier: (file, rows)
        for file in files
        for target, rows in file.tables
        if target == "rush_hour_speed"
    }


def get_rush_hour_columns(file):
    """Return a file's parsed rush-hour columns by normalised header, or an empty dict if there is no valid table."""
    header, rows = (
        extract_at_row(file.sheets["Sheet1"], 9)
        if file.report == "Rush hour speed"
        else ([], [])
    )
    names = [name and re.sub("[ -]", "_", name.lower()) for name in header]
    if not rows or None in names or len(set(names)) < len(names) or "date" not in names:
        return {}
    columns = {name: _finished(name, cells) for name, cells in zip(names, zip(*rows))}
    if {"morning_peak", "all_day"} <= set(names):
        operands = zip(columns["morning_peak"], columns["all_day"])
        columns["peak_ratio"] = [
            a / b if {type(a), type(b)} == {float} and b else None for a, b in operands
        ]
    return columns


def _finished(name, cells):
    if name == "date":
        return list(map(as_date, cells))
    texts = [text_of(value) or "" for value in cells]
    if not any(texts) or any(
        text and re.fullmatch(r"-?[0-9]*\.?[0-9]*", text) for text in texts
    ):
        return [as_double(value) or 0.0 for value in cells]
    date_matches = [
        bool(re.fullmatch(r"\d\d/\d\d/\d{4}", text.strip()) and as_date(text))
        for text in texts[:10]
    ]
    if 2 * sum(date_matches) > len(date_matches):
        return [as_date(text) and as_date(text).isoformat() for text in texts]
    return list(map(as_string, texts))


def sql_type(values):
    if values and all(isinstance(value, float) for value in values):
        return (
            "INTEGER"
            if all(value.is_integer() for value in values)
            else "DECIMAL(10,2)"
        )
    if values and all(map(as_date, values)):
        return "DATE"
    return f"VARCHAR({min(1000, max(200, max((len(text_of(value)) + 100 for value in values), default=500)))})"
