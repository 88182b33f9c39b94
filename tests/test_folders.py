"""Ingesting upload folders through the Spark session's Hadoop file systems."""

import os
import time
import uuid

import pytest

from sheetmill.plans.batch import ingest
from sheetmill.plans.warehouse import Warehouse
from tests.support import garage
from tests.support.compare import collect_sorted_tuples
from tests.support.workbooks import xlsx

STOCK_ONLY_CATALOG = garage.CATALOG.only(["stock"])


def write(folder, files, mtime=1_700_000_000):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
        os.utime(folder / name, (mtime, mtime))


def stock(part, amount):
    return xlsx(garage.report([part, amount]))


@pytest.fixture
def remote(spark, tmp_path):
    """Return a ViewFS URI for the ``in`` folder, which only Hadoop can open."""
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./uploads", (tmp_path / "in").as_uri()
    )
    return f"viewfs://{mount_table}/uploads"


def test_ingests_folder_from_remote_file_system(spark, tmp_path, remote):
    files = {
        "carrier_id=7/Garage stock.xlsx": stock("nut", 2),
        "Garage stock.xlsx": b"",
        "_x.xls": b"?",
    }
    write(tmp_path / "in", files)
    warehouse = Warehouse(spark, str(tmp_path / "out"), STOCK_ONLY_CATALOG)
    assert collect_sorted_tuples(
        ingest(remote, warehouse), "object_key", "carrier_id", "reason"
    ) == [
        (f"{remote}/Garage stock.xlsx", 0, "unreadable"),
        (f"{remote}/_x.xls", 0, "unrouted"),
        (f"{remote}/carrier_id=7/Garage stock.xlsx", 7, None),
    ]
    assert collect_sorted_tuples(
        warehouse.targets["stock"].read(), "carrier_id", "part", "amount"
    ) == [(7, "nut", 2)]
