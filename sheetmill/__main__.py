"""Command-line interface. Run ``python -m sheetmill --help`` for usage."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from sheetmill.plans.batch import ingest, resume
from sheetmill.plans.catalog import Catalog, bundled_catalog, read_catalog
from sheetmill.plans.warehouse import Warehouse
from sheetmill.queries.trials import propose_columns
from sheetmill.runtime import build_session
from sheetmill.sinks.database import Database
from sheetmill.sources.folders import UploadFolder
from sheetmill.streaming.workbooks import SWEEP_SECONDS, watch_folder


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code. Batch loads return 1 if any file failed."""
    options = _build_parser().parse_args(argv)
    return options.run(
        options, read_catalog(options.catalog) if options.catalog else bundled_catalog()
    )


def _build_parser() -> argparse.ArgumentParser:
    catalog_parser = argparse.ArgumentParser(add_help=False)
    catalog_parser.add_argument(
        "--catalog", help="a TOML catalog (default: the bundled transit reports)"
    )
    source_parser = argparse.ArgumentParser(add_help=False, parents=[catalog_parser])
    source_parser.add_argument(
        "source",
        help="a folder of workbooks, or one workbook, on any Hadoop file system",
    )
    source_parser.add_argument(
        "--carrier",
        type=int,
        default=0,
        help="the carrier of files outside carrier_id=<n> folders",
    )
    load_parser = argparse.ArgumentParser(add_help=False, parents=[source_parser])
    load_parser.add_argument(
        "warehouse", help="the folder that receives the targets and reports"
    )
    load_parser.add_argument(
        "--database", help="a JDBC address that also receives the keyed targets"
    )

    parser = argparse.ArgumentParser(
        prog="sheetmill", description="Load spreadsheet reports into keyed tables."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser(
        "ingest", parents=[load_parser], help="load every workbook"
    ).set_defaults(run=_run_ingest)
    subparsers.add_parser(
        "resume", parents=[load_parser], help="load those that have not succeeded"
    ).set_defaults(run=_run_resume)
    subparsers.add_parser(
        "draft", parents=[source_parser], help="propose missing column lists"
    ).set_defaults(run=_run_draft)
    watch_parser = subparsers.add_parser(
        "watch", parents=[load_parser], help="load new workbooks as a stream"
    )
    watch_parser.add_argument(
        "--every",
        help="keep watching at this interval, such as '1 minute' (default: stop when done)",
    )
    watch_parser.add_argument(
        "--sweep",
        type=float,
        default=SWEEP_SECONDS,
        help="seconds between looks for replaced files",
    )
    watch_parser.set_defaults(run=_run_watch)
    compact_parser = subparsers.add_parser(
        "compact", parents=[catalog_parser], help="write a snapshot of every table"
    )
    compact_parser.add_argument(
        "warehouse", help="the folder that holds the targets and reports"
    )
    compact_parser.set_defaults(run=_run_compact)
    return parser


def _run_ingest(options: argparse.Namespace, catalog: Catalog) -> int:
    return _report_outcomes(ingest(_folder(options), _warehouse(options, catalog)))


def _run_resume(options: argparse.Namespace, catalog: Catalog) -> int:
    return _report_outcomes(
        resume(_folder(options).workbooks(), _warehouse(options, catalog))
    )


def _run_watch(options: argparse.Namespace, catalog: Catalog) -> int:
    warehouse = _warehouse(options, catalog)
    watch_folder(
        _folder(options), warehouse, every=options.every, sweep_seconds=options.sweep
    ).awaitTermination()
    return 0


def _run_compact(options: argparse.Namespace, catalog: Catalog) -> int:
    print(*Warehouse(build_session(), options.warehouse, catalog).compact(), sep="\n")
    return 0


def _run_draft(options: argparse.Namespace, catalog: Catalog) -> int:
    for table, columns in propose_columns(
        _folder(options).workbooks(), catalog
    ).items():
        print(f"[tables.{table}]\ncolumns = {json.dumps(columns, ensure_ascii=False)}")
    return 0


def _folder(options: argparse.Namespace) -> UploadFolder:
    return UploadFolder(build_session(), options.source, options.carrier)


def _warehouse(options: argparse.Namespace, catalog: Catalog) -> Warehouse:
    spark = build_session()
    database = Database(spark, options.database) if options.database else None
    return Warehouse(spark, options.warehouse, catalog, database=database)


def _report_outcomes(outcomes_df: DataFrame) -> int:
    status_counts = dict(outcomes_df.groupBy("status").count().collect())
    print(
        ", ".join(
            f"{count} {status}" for status, count in sorted(status_counts.items())
        )
        or "no files"
    )
    return int("failed" in status_counts)


if __name__ == "__main__":
    sys.exit(main())
