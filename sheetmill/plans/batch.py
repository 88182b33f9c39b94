"""Batch jobs: ingest workbooks, resume an interrupted run, and rebuild from decoded sheets."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.operators.attempts import (
    OBJECT_KEYS,
    build_attempts_from_objects,
    summarize_runs,
    find_unfinished_files,
    with_archive_paths,
)
from sheetmill.operators.cutting import DecodedWorkbooks
from sheetmill.operators.upsert import has_key
from sheetmill.plans.extraction import extract_grids, extract_workbooks
from sheetmill.plans.loading import Load, load
from sheetmill.plans.partners import merge_extracted
from sheetmill.plans.results import file_outcomes
from sheetmill.plans.warehouse import Warehouse
from sheetmill.runtime import (
    ScratchSpace,
    run_concurrently,
    escape_glob,
    create_local_df,
    ensure_min_partitions,
)
from sheetmill.sources.folders import UploadFolder
from sheetmill.sources.objects import list_batch_inputs, fetch_objects


def load_workbooks(
    objects_df: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    scratch: ScratchSpace,
) -> Load:
    """Route, decode, extract, transform and load all objects. Failures are isolated to the bad file, sheet or row."""
    return load(
        extract_workbooks(objects_df, warehouse.catalog, scratch),
        warehouse,
        run_time,
        scratch,
    )


def load_on_record(
    objects_df: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    scratch: ScratchSpace,
) -> DataFrame:
    """Load the objects, record their outcomes in the warehouse's ``file_outcomes``, and return those outcomes."""
    results_df = load_workbooks(objects_df, warehouse, run_time, scratch).results
    outcomes_df = with_archive_paths(file_outcomes(results_df)).select(
        *warehouse.file_outcomes.types()
    )
    warehouse.file_outcomes.add(outcomes_df)
    return outcomes_df


def ingest(
    source: DataFrame | UploadFolder | str,
    warehouse: Warehouse,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load the xlsx and xls files from a source and return each file's outcome.

    The source is an objects table (only keys under ``input/`` are read), a folder, or a single file. A file
    whose name matches no report is marked ``skipped``, or ``failed`` if it was explicitly requested.

    Every file gets a ledger attempt, opened before loading starts and closed at the end. The ledger records skipped
    files as failed. The catalog's merged tables, the ``outcomes``, an archive ``manifest`` of the
    successful files, and the run's ``counters`` are written to the run folder.
    """
    spark, run_time = warehouse.spark, run_time or datetime.now()
    if isinstance(source, DataFrame):
        objects_df, unrouted_status = (
            list_batch_inputs(ensure_min_partitions(source)),
            "skipped",
        )
    else:
        folder = UploadFolder(spark, source) if isinstance(source, str) else source
        objects_df, unrouted_status = folder.workbooks(), (
            "failed" if folder.is_file() else "skipped"
        )
    run_folder = warehouse.new_run_folder(run_time)
    with ScratchSpace(spark) as scratch:
        attempts_df, extraction = run_concurrently(
            spark,
            lambda: warehouse.ledger.append(
                build_attempts_from_objects(
                    objects_df, run_time, "ingest", run_folder.rpartition("/")[2]
                )
            ),
            lambda: extract_workbooks(objects_df, warehouse.catalog, scratch),
        )
        run_merge = partial(
            merge_extracted,
            extraction,
            warehouse,
            run_time=run_time,
            folder=run_folder,
            scratch=scratch,
        )
        results_df, *merge_results = run_concurrently(
            spark,
            lambda: load(extraction, warehouse, run_time, scratch).results,
            *(partial(run_merge, name) for name in warehouse.catalog.merges),
        )
        file_status_df = with_archive_paths(file_outcomes(results_df))
        empty_counts_df = create_local_df(
            spark, [], "file_id bigint, merged_rows bigint"
        )
        merge_counts_df = reduce(
            DataFrame.union, (result.files for result in merge_results), empty_counts_df
        )
        merge_issue_dfs = [result.issues for result in merge_results]
        outcomes_df = (
            file_status_df.withColumn(
                "status",
                F.when(F.col("recognized"), F.col("status")).otherwise(unrouted_status),
            )
            .join(
                merge_counts_df.groupBy("file_id").agg(
                    F.sum("merged_rows").alias("merged_rows")
                ),
                "file_id",
                "left",
            )
            .join(attempts_df.select("file_id", "attempt_id"), "file_id")
        )
        manifest_df = file_status_df.filter(F.col("status") == "success").select(
            "file_id", *OBJECT_KEYS, "archive_path", "batch_path"
        )
        run_concurrently(
            spark,
            lambda: outcomes_df.write.parquet(f"{run_folder}/outcomes"),
            lambda: manifest_df.write.parquet(f"{run_folder}/manifest"),
            lambda: summarize_runs(results_df, [], "file_id").write.parquet(
                f"{run_folder}/counters"
            ),
            lambda: (
                warehouse.issues.add(reduce(DataFrame.unionByName, merge_issue_dfs))
                if merge_results
                else None
            ),
            lambda: warehouse.ledger.close(
                attempts_df,
                file_status_df.withColumnRenamed("finished_at", "ended_at"),
                "file_id",
            ),
        )
    return spark.read.schema(outcomes_df.schema).parquet(
        escape_glob(f"{run_folder}/outcomes")
    )


def resume(
    objects_df: DataFrame, warehouse: Warehouse, run_time: datetime | None = None
) -> DataFrame:
    """Load only the objects that have no successful attempt in the warehouse's ledger.

    Records one new, closed attempt per object. Returns their outcomes, with ``earlier_attempts`` and ``earlier_status``.
    """
    run_time = run_time or datetime.now()
    run_folder = warehouse.new_run_folder(run_time)
    with ScratchSpace(warehouse.spark) as scratch:
        unfinished_df = find_unfinished_files(
            objects_df.drop("content"), warehouse.ledger.read()
        )
        pending_df = scratch.save(
            unfinished_df.select("file_id", "earlier_attempts", "earlier_status")
        )
        results_df = load_workbooks(
            fetch_objects(objects_df, pending_df), warehouse, run_time, scratch
        ).results
        with_archive_paths(file_outcomes(results_df)).join(
            pending_df, "file_id"
        ).write.parquet(f"{run_folder}/outcomes")
    outcomes_df = warehouse.spark.read.parquet(escape_glob(f"{run_folder}/outcomes"))
    attempts_df = outcomes_df.withColumnsRenamed(
        {"size_bytes": "file_size_bytes", "finished_at": "ended_at"}
    ).withColumns(
        {
            "started_at": F.col("ended_at"),
            "job_run": F.lit(run_folder.rpartition("/")[2]),
            "job_name": F.lit("resume"),
        }
    )
    warehouse.ledger.append(attempts_df)
    return outcomes_df


def rebuild(
    workbooks: DecodedWorkbooks, warehouse: Warehouse, run_time: datetime | None = None
) -> DataFrame:
    """Load already decoded files into a new warehouse and return row counts for reconciliation.

    For each keyed ``target`` and ``carrier_id``, the result reports the number of source files, input rows
    and quarantined rows, and the target's final row count.
    """
    catalog = warehouse.catalog
    run_time = run_time or datetime.now()
    if not any(target.key for target in catalog.targets.values()):
        raise ValueError("the catalog has no keyed target to rebuild")
    if any(table.is_written() for table in warehouse.targets.values()):
        raise FileExistsError(
            f"a rebuild needs a new warehouse, but {warehouse.root} has targets already"
        )
    path = f"{warehouse.new_run_folder(run_time)}/accounts"
    with ScratchSpace(warehouse.spark) as scratch:
        inputs_by_table = load(
            extract_grids(workbooks, catalog, scratch, in_bulk=True),
            warehouse,
            run_time,
            scratch,
        ).offered
        key_check_dfs = [
            df.select(
                F.lit(catalog.tables[name].target).alias("target"),
                "carrier_id",
                "file_id",
                has_key(catalog.key_of(name)).alias("has_key"),
            )
            for name, df in inputs_by_table.items()
            if catalog.key_of(name)
        ]
        reconciliation_df = (
            reduce(DataFrame.union, key_check_dfs)
            .groupBy("target", "carrier_id")
            .agg(
                F.count_distinct("file_id").alias("file_count"),
                F.count("*").alias("offered_rows"),
                F.count_if(~F.col("has_key")).alias("quarantined_rows"),
            )
            .join(warehouse.target_sizes(), ["target", "carrier_id"], "left")
            .withColumnRenamed("row_count", "final_rows")
            .fillna({"final_rows": 0})
        )
        reconciliation_df.write.parquet(path)
    return warehouse.spark.read.parquet(escape_glob(path))
