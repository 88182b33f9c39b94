import os
from pathlib import Path

import pytest

from sheetmill.operators.ordering import MIN_BLOCK_ROWS_CONF
from sheetmill.runtime import build_session
from tests.support.messy_data import write_messy_tables
from tests.support.running import setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of jobs that are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables with realistic, moderately dirty data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    """Generate small tables with mostly edge-case values and frequent key collisions."""
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session", params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def outputs(spark, tmp_path):
    """Set a per-test checkpoint directory and yield a function that reads a job's output table from it."""
    with setting(spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"):
        with setting(spark, "spark.checkpoint.dir", str(tmp_path / "shared")):
            yield lambda job, table_name: spark.read.parquet(
                f"{tmp_path}/shared/{job}-*/{table_name}"
            )


@pytest.fixture
def tiny_blocks(spark):
    """Lower the minimum block size so that ordered computations split even small test groups."""
    with setting(spark, MIN_BLOCK_ROWS_CONF, "1"):
        yield
