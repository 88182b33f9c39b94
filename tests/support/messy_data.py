"""Generate a complete data directory of malformed and edge-case input. All test data is synthetic."""

import base64
import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetmill.sources.tables import SCHEMAS
from tests.support.workbooks import make_sheet_records, xlsx

NAN = float("nan")
EDGE_CASE_TEXTS = [
    "-",
    " - ",
    "-\xa0",
    "--",
    "–",
    " ",
    "\t",
    "\u2003",
    ".",
    "7d",
    "1,204",
    "x\n",
    'a "b", c',
    "a\r\nb",
    "\\",
]
EDGE_CASE_TEXTS += [
    "Sick *",
    "* ",
    "- *",
    "a**",
    "שלום",
    "é",
    "𝔘",
    "\uffee",
    "${x}",
    "it's",
    "5\n",
    "٣",
    "1e3",
    "+4",
    "5.",
]
NUMBER_TEXTS = [
    "7",
    "007",
    " 12.5\xa0",
    "-3",
    "0",
    "2.0",
    "15",
    "1",
    "2",
    "99999999999",
]
DATE_TEXTS = [
    "01/03/2024",
    "02/03/2024",
    " 03/03/2024\t",
    "4/3/2024",
    "5.3.24",
    "5.3.70",
    "6.3.2024",
    "07-03-2024",
]
DATE_TEXTS += [
    "2024-3-8",
    "2024-03-09 10:11:12",
    "10/03/2024 1:2:3",
    "11-03-2024 01:02:03",
    "12.3.24 01:02:03",
]
DATE_TEXTS += [
    "31/02/2024",
    "29/02/2024",
    "01/03/2024 25:00:00",
    "01/03/0000",
    "1/3/24",
    "01/03/2024\n",
    "1.3/2024",
]
MONTH_TEXTS = [
    "2024-מרץ",
    "ינו-2024",
    " 2024 - פברואר",
    "2024 ינואר",
    "2024  ינואר",
    "24-ינו",
    "2024\xa0ינו",
    "Q1",
]
MONTHS = ["ינו", "פבר", "ינואר", " ינו", "מרץ", "-", " ", None]
CARRIERS = [1, 1, 1, 2, 3]
FILE_NAME_SUFFIXES = [
    "",
    "",
    "_20240301_081500",
    " 13.7",
    "01-03-2024 08-15-00",
    " 1-3-2024 8:15:00",
    "01-03-20240",
    "-2",
    "_",
]
FILE_NAME_SUFFIXES += [
    "01-03-2024-7",
    " חודש מאי",
    "\xa0מרץ 2024",
    " ינואר פברואר x",
    "7",
]


class MessyDataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def maybe(self, value, probability=0.85):
        return value if self.random() < probability else None

    def moment(self):
        return datetime(2024, 3, 1) + timedelta(
            hours=self.randrange(12) * 7, microseconds=self.pick(0, 0, 0, 1)
        )

    def day(self):
        return date(2024, 2, 20) + timedelta(days=self.pick(*range(22), 30, 45))

    def number(self):
        return self.pick(
            self.randrange(50),
            self.randrange(500) / 8,
            0,
            -2,
            self.choice(NUMBER_TEXTS),
        )

    def date_value(self):
        return self.pick(
            self.choice(DATE_TEXTS),
            self.choice(DATE_TEXTS[:10]),
            datetime(2024, 3, self.randint(1, 9), 8),
        )

    def spoiled(self, value):
        corrupt_value = self.pick(
            None,
            None,
            None,
            True,
            0.5,
            3e9,
            self.choice(EDGE_CASE_TEXTS),
            self.choice(EDGE_CASE_TEXTS),
            self.date_value(),
        )
        return corrupt_value if self.random() < 0.15 else value

    def block(
        self,
        sheet,
        header_row,
        header,
        make_leading_values,
        title=None,
        col=None,
        rows=6,
    ):
        """Write a random table to a sheet at ``header_row``. Each data row starts with ``make_leading_values()``."""
        col = self.pick(0, 0, 1, 2) if col is None else col
        header = self.pick(
            *[header] * 6,
            header[:-2],
            [*header, "Speed"],
            [None, *header[1:]],
            [" ", *header],
        )
        blank_column = self.maybe(self.randrange(len(header) + 1), 0.2)
        if title:
            sheet[header_row - 1, col] = self.pick(
                *[title] * 6, f" {title}\xa0", title.lower(), f"{title} 2023"
            )
        for offset, name in enumerate(header if self.random() < 0.97 else []):
            sheet[header_row, col + offset] = self.pick(
                *[name] * 60, f"{name} ", None, " "
            )
        for row_idx in range(
            header_row + 1,
            header_row + 1 + self.pick(0, 1, *[rows] * 4, self.randint(1, rows)),
        ):
            values = [*make_leading_values(), *(self.number() for _ in header)][
                : len(header) + self.pick(*[0] * 9, 1)
            ]
            for offset, value in enumerate(
                values if self.random() < 0.96 else values[:1]
            ):
                sheet[row_idx, col + offset] = (
                    None if offset == blank_column else self.spoiled(value)
                )

    def report(self, name):
        sheets = {}

        def add_sheet(title, *cells):
            sheets[title] = {position: self.spoiled(value) for position, value in cells}
            return sheets[title]

        def make_date_cells():
            return [self.date_value(), self.pick("Fri", "Sat", " ")]

        def make_month_cells():
            return [self.choice(MONTHS)]

        if name == "Fines and mileage":
            summary_cells = [
                ((row, col), self.number()) for row in (8, 19, 24) for col in range(17)
            ]
            mileage = add_sheet(
                "Mileage",
                ((3, 2), self.date_value()),
                ((1, 19), self.date_value()),
                *summary_cells,
            )
            self.block(
                mileage,
                18,
                ["Rides", "Km", "Lines", "All"],
                list,
                "Planned trips",
                col=1,
                rows=2,
            )
            self.block(mileage, 18, list("abcdef"), list, "Trips made", col=5, rows=3)
            self.block(
                mileage,
                28,
                ["Date", "Day", *"abcdefgh"],
                make_date_cells,
                "Daily mileage",
            )
            self.block(
                mileage, 40, ["Date", "Day", "Copy"], make_date_cells, "Daily mileage"
            )
            self.block(
                add_sheet("Exceptions"),
                self.randint(1, 5),
                ["Date", "Day", *"abcdefgh"],
                make_date_cells,
                "Daily exceptions",
            )
            fines = add_sheet("Fines", ((1, 19), self.date_value()))
            self.block(
                fines,
                4,
                ["Period", "Missed", "Late", "Early", "All"],
                list,
                "Fine totals",
                rows=2,
            )
            areas = ["Harbor", " Hills ", "Old-Town", "harbor", "Valley", "Moon", None]
            self.block(
                fines,
                14,
                ["Area", "Fines", "Rides", "Km"],
                lambda: [self.choice(areas)],
            )
        elif name.startswith("Task status"):
            zones = ["North", "South", "North ", "-", 7, None]
            tasks = add_sheet(
                "Sheet1", ((1, 6 if name.endswith("today") else 4), self.date_value())
            )
            self.block(
                tasks,
                6,
                ["Zone", "Tasks", *"abcde", "Zone"],
                lambda: [self.choice(zones)],
            )
        elif name == "Rush hour speed":
            speeds = add_sheet(
                "Sheet1", *(((5, col), self.number()) for col in (0, 3, 6))
            )
            self.block(
                speeds,
                9,
                ["Date", self.pick("Speed", 'Km, "all"'), "Speed", "Top-Speed É"],
                make_date_cells,
            )
        elif name == "Agreed speed":
            self.block(
                add_sheet("Network", ((3, 1), 18)),
                9,
                ["Date", "Speed"],
                lambda: [self.date_value()],
            )
            header = ["Date", "Day", "Line", "Way", "Route", "Slot", "Speed"]
            self.block(
                add_sheet("By line"),
                5,
                header,
                lambda: [
                    *make_date_cells(),
                    self.pick(7, "007"),
                    self.pick(1, "2", 3),
                    "#",
                    "am",
                ],
            )
        elif name == "Working hours":
            for title in ("Summary", "Weekdays", "Fridays", "Saturdays"):
                hours = add_sheet(
                    title,
                    (
                        (1, 9),
                        self.pick(
                            self.choice(MONTH_TEXTS), self.date_value(), "2024-מרץ"
                        ),
                    ),
                )
                self.block(
                    hours,
                    15,
                    list("abcdefghij"),
                    lambda: [
                        self.pick(1, "1", "01", 2),
                        9,
                        "Ada",
                        "North",
                        self.pick(1, 2),
                    ],
                )
        elif name == "Driver absence":
            header = ["Date", "Id", *"abcdefghijklmnopq"]
            header.insert(self.randint(12, 19), "Run time")
            header.insert(self.randint(12, 20), self.pick(*["Counter"] * 8, "Run time"))
            texts = ["Ada", "Lee", "-", " ", "Sick *", "Sick\xa0*", "- *", "*", "Off**"]
            self.block(
                add_sheet("Drivers"),
                6,
                header,
                lambda: [
                    self.date_value(),
                    self.randrange(3),
                    *self.choices(texts, k=10),
                ],
            )
        else:
            validations = add_sheet("Validations")
            distance = add_sheet("Distance")
            energy = add_sheet("Energy")
            self.block(
                validations,
                5,
                ["חודש", "Now", self.pick("Cumulative change", "Other")],
                make_month_cells,
                rows=self.randint(1, 5),
            )
            years = [2024, 2024, "2023", 24, None]
            header = ["Year", "חודש", *"abcde"]
            self.block(
                validations,
                22,
                header,
                lambda: [self.choice(years), *make_month_cells()],
                "2. Validations 2024 by type:",
                rows=3,
            )
            distance[1, 7] = self.pick(2022, "2021", 20.5, self.date_value(), None)
            captions = [
                None,
                "Service distance",
                "Depot distance 2024",
                "Depot 1999share",
            ]
            for index, caption in enumerate(captions):
                self.block(
                    distance,
                    6 + 8 * index,
                    ["חודש", *"abcdef"],
                    make_month_cells,
                    caption,
                    rows=4,
                )
            for index, caption in enumerate([None, "Diesel use"]):
                self.block(
                    energy,
                    7 + 8 * index,
                    ["חודש", *"abcdef"],
                    make_month_cells,
                    caption,
                    rows=4,
                )
        return {
            self.pick(*[title] * 14, f"{title} "): _cells_to_rows(cells)
            for title, cells in sheets.items()
        }


def _cells_to_rows(cells):
    rows = [[] for _ in range(max((row for row, _ in cells), default=0) + 1)]
    for (row, col), value in sorted(cells.items()):
        rows[row] += [None] * (col - len(rows[row])) + [value]
    return rows


REPORTS = [
    "Fines and mileage",
    "Task status today",
    "Task status tomorrow",
    "Rush hour speed",
    "Agreed speed",
]
REPORTS += ["Working hours", "Driver absence", "Inputs and outputs"]


def _generate_workbooks(rng):
    records = []
    for file_id in rng.sample(range(1, 500), 180):
        report = rng.choice(REPORTS)
        sheets = rng.report(report)
        if rng.random() < 0.1:
            sheets[rng.choice(list(sheets))] = (
                '<row r="1"><c r="A1"><v>1</v></c></row><row><c>'
            )
        content = xlsx(sheets)
        duplicate_content = rng.choice(records)["content"] if records else b""
        content = rng.pick(
            *[content] * 25,
            None,
            b"",
            content[:200],
            b"zone,tasks",
            duplicate_content,
            duplicate_content,
        )
        name = rng.pick(*[report] * 15, report.lower(), "~$Notes") + rng.choice(
            FILE_NAME_SUFFIXES
        )
        folder = rng.pick(*["input/"] * 12, "input/a/b/", "Input/", "")
        records.append(
            {
                "file_id": file_id,
                "carrier_id": rng.pick(*CARRIERS, *CARRIERS, 4, 5),
                "object_key": folder
                + name
                + rng.pick(*[".xlsx"] * 12, ".XLS", ".xlsm", ".xlsx\n", ""),
                "modified_at": rng.moment(),
                "size_bytes": len(content or b"") + rng.pick(*[0] * 9, 1),
                "content_type": rng.maybe("application/zip"),
                "content": content,
            }
        )
    return records


def _generate_grids(rng):
    files, rows = [], []
    for file_id in range(1, 130):
        report = rng.choice(REPORTS)
        label = rng.pick(*[report] * 20, None, "Unknown report")
        files.append(
            {
                "file_id": file_id,
                "carrier_id": rng.choice(CARRIERS),
                "report": label,
                "modified_at": rng.moment(),
            }
        )
        for record in make_sheet_records(
            file_id, rng.report(report) if rng.random() < 0.95 else {}
        ):
            for cell in filter(None, record["cells"]):
                cell["text"] = rng.maybe(cell["text"], 0.995)
            if record["cells"] or rng.random() < 0.5:
                rows.append(record)
    return files, rows


def _build_table_specs():
    def make_spec(table_id, report_idx, sheet, anchor, title="Untitled", **overrides):
        defaults = {
            "from_end": False,
            "to_database": True,
            "keep_existing": False,
            "primary_keys": ["key"],
        }
        return (
            {
                "table_id": table_id,
                "report": REPORTS[report_idx],
                "sheet": sheet,
                "anchor": anchor,
                "title": title,
            }
            | defaults
            | overrides
        )

    return [
        make_spec(
            "daily_mileage",
            0,
            "Mileage",
            "title",
            "Daily mileage",
            keep_existing=True,
            target_name="store",
        ),
        make_spec(
            "auto_from_end",
            0,
            "Exceptions",
            "title",
            "Daily exceptions",
            from_end=True,
            column_names=["a", None, "c"],
        ),
        make_spec(
            "planned",
            0,
            "Mileage",
            "title",
            "Planned trips",
            col_count=4,
            header_row=2,
            primary_keys=[],
        ),
        make_spec(
            "made",
            0,
            "Mileage",
            "title",
            "Trips made",
            col_count=40,
            to_database=False,
            target_name="unused",
        ),
        make_spec("no_width", 0, "Mileage", "title", "Trips made", col_count=0),
        make_spec(
            "negative_width",
            0,
            "Mileage",
            "title",
            "Trips made",
            col_count=-2,
            from_end=True,
        ),
        make_spec(
            "fine_totals",
            0,
            "Fines",
            "title",
            "Fine totals",
            col_count=4,
            from_end=True,
            column_names=list("uvwxyz"),
        ),
        make_spec(
            "fines_by_area",
            0,
            "Fines",
            "offset",
            "!!",
            header_row=14,
            col_count=2,
            target_name="",
        ),
        make_spec(
            "tasks_today",
            1,
            "Sheet1",
            "offset",
            "Task – Status",
            header_row=6,
            column_names=[],
        ),
        make_spec(
            "tasks_tomorrow",
            2,
            "Sheet1",
            "offset",
            "2024 km",
            header_row=6,
            column_names=list("abcdefgh"),
        ),
        make_spec(
            "rush_hour_speed",
            3,
            "Sheet1",
            "offset",
            "_מהירות É_",
            header_row=9,
            primary_keys=None,
        ),
        make_spec("no_header_row", 3, "Sheet1", "offset"),
        make_spec("above_the_sheet", 3, "Sheet1", "offset", header_row=-1),
        make_spec("unknown_anchor", 3, "Sheet1", "magic", "Date", header_row=9),
        make_spec("agreed_speed", 4, "Network", "offset", header_row=9),
        make_spec("line_speed", 4, "By line", "offset", header_row=5),
        make_spec("hours_summary", 5, "Summary", "offset", header_row=15),
        make_spec("hours_fridays", 5, "Fridays", "offset", header_row=15),
        make_spec("driver_absence", 6, "Drivers", "offset", header_row=6),
        make_spec(
            "validation_types",
            7,
            "Validations",
            "search",
            "Validations 2023 by type",
            header_row=1,
        ),
        make_spec("block_1", 7, "Distance", "offset", header_row=6),
        make_spec("block_3", 7, "Distance", "search", "Depot distance 2024"),
        make_spec("block_4", 7, "Distance", "search", "Depot share"),
        make_spec("only_a_year", 7, "Energy", "search", "2024"),
    ]


def _build_key_specs():
    columns = [
        "report",
        "sheet",
        "sheet_ord",
        "key_name",
        "row_idx",
        "col_idx",
        "out_format",
        "add_days",
        "placement",
    ]
    specs = [
        (REPORTS[0], "Mileage", 0, "report_date", 3, 2, "day", None, None),
        (REPORTS[0], "Mileage", 5, "printed_on", 1, 19, "year", 300, "first_row"),
        (REPORTS[0], "Exceptions", 2, "nowhere", None, None, "day", 1, "footer"),
        (REPORTS[0], "Fines", 2, "printed_on", 1, 19, "day", -1, "all_rows"),
        (REPORTS[1], "Sheet1", 0, "service_date", 1, 6, "day", None, "all_rows"),
        (REPORTS[2], "Sheet1", 0, "service_date", 1, 4, "month", 1, "all_rows"),
        (REPORTS[3], "Sheet1", 0, "period", 5, 0, None, None, "first_row"),
        (REPORTS[3], "Sheet1", 0, "period", 5, 3, "week", None, "last_row"),
        (REPORTS[3], "Sheet1", 0, "negative", 5, -1, None, None, "last_row"),
        (REPORTS[4], "Network", 0, "Speed", 3, 1, None, None, None),
        (REPORTS[4], "By line", 1, "far_off", 400, 60, None, None, None),
        (REPORTS[5], "Summary", 0, "work_month", 1, 9, "month", None, "all_rows"),
        (REPORTS[5], "Weekdays", 1, "work_month", 1, 9, "month", 40, "all_rows"),
        (REPORTS[7], "Distance", 1, "report_year", 1, 7, "year", None, "all_rows"),
    ]
    return [
        dict(zip(columns, spec), spec_id=n, add_to_table=n not in (0, 9))
        for n, spec in enumerate(specs)
    ]


def _staged(rng, make_row):
    """Generate staged rows with non-contiguous positions, skewed so the first file holds about a third of them."""
    records = []
    for file_id, row_count in enumerate(
        [400, *(rng.randint(1, 40) for _ in range(40))], 1
    ):
        upload = {
            "file_id": file_id,
            "carrier_id": rng.choice(CARRIERS),
            "modified_at": rng.moment(),
        }
        valid_rate = rng.pick(0.3, 0.6, 0.98)
        records += [
            upload | {"pos": pos} | make_row(valid_rate)
            for pos in rng.sample(range(row_count + 3), row_count)
        ]
    return records


def _generate_speeds(rng):
    def make_row(valid_rate):
        valid_row = {
            "date_text": rng.choice(DATE_TEXTS[:3]),
            "day_name": rng.pick("Fri", "Sat"),
            "line_no": rng.pick("7", "007"),
            "direction": rng.pick("1", "2"),
            "alternative": "#",
            "slot": "am",
            "speed": rng.choice(NUMBER_TEXTS[:-1]),
            "remark": rng.maybe(rng.choice(DATE_TEXTS[:4]), 0.2),
        }
        edge_cases = [None, None, "", "nan", *EDGE_CASE_TEXTS, *DATE_TEXTS]
        return {
            name: value if rng.random() < valid_rate else rng.choice(edge_cases)
            for name, value in valid_row.items()
        }

    keys = {
        (
            rng.choice(CARRIERS),
            rng.day(),
            rng.pick("7", "7", "𝔘"),
            rng.pick("הלוך", "חזור"),
            "#",
            rng.pick("am", "\uffee", "𝔘"),
        )
        for _ in range(500)
    }
    key_columns = [
        "carrier_id",
        "service_date",
        "line_no",
        "direction",
        "alternative",
        "slot",
    ]
    stored_rows = [
        dict(
            zip(key_columns, key),
            day_name=rng.pick("Fri", "-", None),
            review_note=rng.maybe("seen", 0.3),
        )
        | {
            "speed": rng.pick(
                *(rng.randrange(400) / 8 for _ in range(30)), 7.0, 0.0, None, NAN
            )
        }
        for key in sorted(keys)
    ]
    return _staged(rng, make_row), stored_rows


def _generate_mileage(rng):
    def make_row(valid_rate):
        def make_metric(*edge_cases):
            return (
                rng.randrange(1, 90)
                if rng.random() < valid_rate
                else rng.pick(None, 0, -5, *edge_cases)
            )

        counts = {
            name: make_metric()
            for name in ("planned_rides", "made_rides", "missed_rides")
        }
        float_metrics = {
            name: make_metric(NAN, 0.5)
            for name in (
                "missed_rate",
                "total_km",
                "made_km_to_date",
                "extra_km_to_date",
            )
        }
        day_name = rng.pick("Fri", "Sat", " Fri", "", "\xa0", " - ", None)
        return (
            {"service_date": rng.maybe(rng.day(), 0.95), "day_name": day_name}
            | counts
            | float_metrics
        )

    keys = sorted(
        {
            (rng.pick(*CARRIERS, 9), rng.day() - timedelta(days=rng.pick(0, 0, 40)))
            for _ in range(60)
        }
    )
    stored_rows = [
        make_row(0.7)
        | {
            "carrier_id": carrier,
            "service_date": day,
            "extra_rides": rng.maybe(3),
            "audit_rate_to_date": rng.pick(0.5, NAN),
        }
        for carrier, day in keys
    ]
    return _staged(rng, make_row), stored_rows


def _generate_events(rng, workbooks):
    records = []
    for event_id in range(1, 260):
        workbook = rng.choice(workbooks)
        key = rng.pick(*[workbook["object_key"]] * 8, "input/absent.xlsx", "input/")
        payloads = [json.dumps({"a": {"key": "inner"}, "key": key})] * 5
        payloads += [
            '{"key": ""}',
            '{"key": 5}',
            '{"key": null}',
            '{"key": {"key": "x"}}',
            '{"KEY": "x"}',
            "{'key': 'x'}",
        ]
        payloads += [
            '{"key": "x"} y',
            '{"key": "x"',
            '[{"key": "x"}]',
            '"x"',
            "12",
            "null",
            "2024 x.xlsx",
            "true x",
            '1,"a":2',
        ]
        encoded_payload = base64.b64encode(
            rng.pick(rng.choice(payloads).encode(), b'{"key": "\xff"}')
        ).decode()
        record = {
            "event_id": event_id,
            "carrier_id": workbook["carrier_id"],
            "event_time": rng.pick(workbook["modified_at"], rng.moment()),
            "subject": rng.pick(None, None, None, "", " ", key),
            "data_b64": rng.pick(None, "", "%%%?", encoded_payload, encoded_payload),
            "body": rng.pick(
                None,
                " \n",
                f"\xa0{key}\n",
                rng.choice(payloads),
                f"\xa0{rng.choice(payloads)} ",
            ),
            "job_run_id": rng.maybe("run-1"),
            "job_name": rng.pick(None, "", "loader"),
        }
        records += [record] * rng.pick(1, 1, 1, 3)
    return records


def _generate_ledger(rng, workbooks):
    records = []
    for attempt_id in rng.sample(range(1, 2000), 400):
        workbook = rng.pick(workbooks[0], rng.choice(workbooks), rng.choice(workbooks))
        timestamps = {
            name: rng.moment() for name in ("started_at", "created_at", "updated_at")
        }
        records.append(
            timestamps
            | {
                "attempt_id": attempt_id,
                "carrier_id": workbook["carrier_id"],
                "object_key": rng.pick(
                    *[workbook["object_key"]] * 5, "input/gone.xlsx"
                ),
                "file_name": workbook["object_key"].rpartition("/")[2],
                "status": rng.pick(
                    "processing",
                    "processing",
                    "processing",
                    "failed",
                    "success",
                    "archived",
                ),
                "error_message": rng.maybe("boom", 0.3),
                "ended_at": rng.maybe(rng.moment(), 0.5),
                "archive_path": rng.maybe("archive/x", 0.3),
            }
        )
    return records


def _generate_results(rng, workbooks):
    def make_step():
        outcome = rng.pick(
            "loaded", "loaded", "not_found", "sheet_failed", "export_failed", None
        )
        titles = [
            "Fines",
            "2024 km",
            "!!",
            "",
            "Real-Time Status – A",
            "_a__b_",
            "Côte",
            "שעות (חודשי)",
            None,
        ]
        values = {
            "sheet": rng.maybe("S"),
            "title": rng.choice(titles),
            "outcome": outcome,
        }
        return rng.maybe(
            values
            | {
                "row_count": rng.maybe(rng.randrange(9)),
                "message": rng.maybe("it's bad"),
            },
            0.97,
        )

    records = []
    for result_id in rng.sample(range(1, 900), 260):
        workbook = rng.pick(workbooks[0], rng.choice(workbooks), rng.choice(workbooks))
        edge_case_name = rng.pick(
            "plain", ".hidden", "..x", "a.b.c", "a.", ".a.b", "a\n.b", "", "..."
        )
        record = {
            "result_id": result_id,
            "run_id": rng.randrange(60),
            "carrier_id": workbook["carrier_id"],
            "file_name": rng.pick(
                *[workbook["object_key"].rpartition("/")[2]] * 4, edge_case_name
            ),
            "finished_at": rng.moment(),
            "recognized": rng.random() < 0.8,
            "exception_text": rng.maybe(rng.pick("", "broken"), 0.15),
            "steps": rng.maybe([make_step() for _ in range(rng.randrange(4))]),
        }
        records += [record] * rng.pick(1, 1, 1, 2)
    return records


def write_table(path, name, records):
    """Write records as one Parquet file with the schema of the named input table. Requires an active SparkSession."""
    pq.write_table(
        pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        ),
        path,
    )


def write_messy_tables(folder, seed):
    rng = MessyDataGenerator(seed)
    tables = {
        "workbooks": _generate_workbooks(rng),
        "table_specs": _build_table_specs(),
        "key_specs": _build_key_specs(),
    }
    tables["grid_files"], tables["sheet_rows"] = _generate_grids(rng)
    tables["speed_rows"], tables["speed_store"] = _generate_speeds(rng)
    tables["mileage_rows"], tables["mileage_store"] = _generate_mileage(rng)
    tables["arrival_events"] = _generate_events(rng, tables["workbooks"])
    tables["file_ledger"] = _generate_ledger(rng, tables["workbooks"])
    tables["run_results"] = _generate_results(rng, tables["workbooks"])
    for name, records in tables.items():
        write_table(folder / f"{name}.parquet", name, rng.sample(records, len(records)))
    return str(folder)
