"""Turn large collections of hand-formatted spreadsheet reports into clean, keyed tables with Spark."""

from sheetmill.plans.batch import ingest, rebuild, resume
from sheetmill.plans.catalog import (
    Catalog,
    CatalogError,
    bundled_catalog,
    parse_catalog,
    read_catalog,
)
from sheetmill.plans.partners import merge_partners
from sheetmill.plans.warehouse import Warehouse
from sheetmill.runtime import build_session
from sheetmill.sinks.database import Database
from sheetmill.streaming.notices import watch_arrivals, watch_waiting_notices

__all__ = [
    "Catalog",
    "CatalogError",
    "Database",
    "Warehouse",
    "build_session",
    "bundled_catalog",
    "ingest",
    "merge_partners",
    "parse_catalog",
    "read_catalog",
    "rebuild",
    "resume",
    "watch_arrivals",
    "watch_waiting_notices",
]
