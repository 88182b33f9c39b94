"""Helpers for loading test sheets using a catalog with a single table ``t`` on sheet ``S`` of report ``R``."""

from datetime import datetime

from sheetmill.plans.batch import load_workbooks
from sheetmill.plans.catalog import parse_catalog
from sheetmill.runtime import ScratchSpace
from tests.support.workbooks import table, upload


def make_single_table_catalog(table_config, target_config='key = ["a"]'):
    return parse_catalog(
        f'[targets.t]\n{target_config}\n[tables.t]\nreport = "R"\nsheet = "S"\nheader_row = 0\n{table_config}'
    )


def load_sheets(warehouse, rows_by_day):
    """Load ``{day: rows}`` as one batch. Each upload day is also the file ID, and the latest day is the run date."""
    uploads = [
        upload(day, "R.xlsx", {"S": rows}, day=day) for day, rows in rows_by_day.items()
    ]
    with ScratchSpace(warehouse.spark) as scratch:
        load_workbooks(
            table(warehouse.spark, "workbooks", uploads),
            warehouse,
            datetime(2024, 3, max(rows_by_day)),
            scratch,
        )
    return warehouse.targets["t"].read()
