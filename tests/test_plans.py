"""Physical plan properties that determine how the jobs scale."""

import io
import re
from contextlib import redirect_stdout
from types import SimpleNamespace

import pytest

from sheetmill.operators.cutting import DecodedWorkbooks, locate_tables
from sheetmill.operators.upsert import upsert
from sheetmill.queries import files, series, sheets
from sheetmill.runtime import (
    broadcast_config_if_small,
    new_temp_path,
    ensure_min_partitions,
)
from tests.support.running import setting
from tests.support.tables import read_table


def get_explain_output(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def steps(plan, operator_name):
    """Return the detail section of each matching operator in a formatted plan."""
    return re.findall(rf"^\(\d+\) {operator_name}\b.*?\n\n", plan, re.M | re.S)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate large inputs."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.mark.parametrize(
    "job", [files.file_discovery, files.route_files, files.normalize_file_name]
)
def test_file_name_jobs_prune_content_column(spark, sample_dir, job):
    assert "content:binary" not in get_explain_output(job(spark, sample_dir))


def test_input_prefix_filter_is_pushed_down(spark, sample_dir):
    assert "StringStartsWith(object_key,input/)" in get_explain_output(
        files.file_discovery(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "job", [sheets.offset_table, sheets.rename_by_position, sheets.profile_schema]
)
def test_table_extraction_shuffles_cells_once_by_stripe(
    spark, sample_dir, no_broadcasts, job
):
    plan = get_explain_output(job(spark, sample_dir))
    assert sum("cells:array" in scan for scan in steps(plan, "Scan parquet")) == 1
    (shuffle,) = (node for node in steps(plan, "Exchange") if "cells#" in node)
    assert re.search(
        r"hashpartitioning\(file_id#\w+, sheet#\w+, _stripe#\w+, \d+\)", shuffle
    )
    assert not steps(plan, "Window") and "Python" not in plan and "Arrow" not in plan


def test_locating_tables_scans_sheets_once_without_window(
    spark, sample_dir, no_broadcasts
):
    final_plan = get_final_plan(sheets.table_body_cut(spark, sample_dir))
    assert len(re.findall(r"FileScan parquet \[[^]]*cells#", final_plan)) == 1
    assert "Window" not in final_plan


def test_explicit_header_rows_skip_title_search(spark, sample_dir, no_broadcasts):
    *workbook_dfs, specs_df = (
        read_table(spark, sample_dir, name)
        for name in ("grid_files", "sheet_rows", "table_specs")
    )
    final_plan = get_final_plan(
        locate_tables(
            DecodedWorkbooks(*workbook_dfs),
            broadcast_config_if_small(specs_df).filter("anchor = 'offset'"),
        )
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*cells#", final_plan)) == 1
    assert final_plan.count("ReusedExchange") == 1 and "_title_row" not in final_plan


def test_sheet_name_filter_is_pushed_down(spark, sample_dir):
    assert re.search(
        r"PushedFilters: .*In\(sheet, ",
        get_explain_output(sheets.offset_table(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "job", [sheets.title_anchor, sheets.text_search_anchor, sheets.key_cell_lookup]
)
def test_lookups_do_not_shuffle_sheets(spark, sample_dir, no_broadcasts, job):
    shuffles = "".join(steps(get_explain_output(job(spark, sample_dir)), "Exchange"))
    assert "cells#" not in shuffles and "texts#" not in shuffles


def test_text_jobs_prune_cell_struct_to_text_field(spark, sample_dir):
    assert "cells:array<struct<text:string>>" in get_explain_output(
        sheets.offset_table(spark, sample_dir)
    )


def test_large_carrier_windows_are_partitioned_by_block(spark, sample_dir, tiny_blocks):
    windows = [
        node
        for node in steps(
            get_explain_output(series.cumulative_average(spark, sample_dir)), "Window"
        )
        if "pos#" in node
    ]
    assert windows and all(
        re.search(r"windowspecdefinition\(carrier_id#\w+, _block#", window)
        for window in windows
    )


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert not steps(
        get_explain_output(
            ensure_min_partitions(spark.range(0, 100, numPartitions=parallelism))
        ),
        "Exchange",
    )
    assert (
        ensure_min_partitions(
            spark.range(0, 100, numPartitions=1)
        ).rdd.getNumPartitions()
        == parallelism
    )


def test_temp_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(SimpleNamespace(conf={}, sparkContext=spark_context), "job")
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://shared/work/"}, sparkContext=spark_context
    )
    assert new_temp_path(configured_session, "job").startswith(
        "hdfs://shared/work/job-"
    )
