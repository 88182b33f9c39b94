"""Helpers for running and measuring the jobs under test."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager


def run_checks_concurrently(request, check):
    """Run ``check(name)`` for all selected tests that use the requesting fixture, and return the futures by name.

    Small jobs spend most of their time in planning and single-task stages, so running them concurrently is much faster.
    """
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check, name)
            for name in {item.callspec.params["name"] for item in dependent_tests}
        }


def measure_shuffle_rows(df):
    """Return the number of shuffle records written while computing a DataFrame."""
    stages = _run_and_get_stages(
        df.sparkSession, df.write.format("noop").mode("overwrite").save
    )
    return sum(stage.shuffleWriteRecords() for stage in stages)


def measure_shuffle_bytes(spark, action):
    """Return the number of shuffle bytes written while running ``action``."""
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )


def _run_and_get_stages(spark, action):
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    action()
    sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


@contextmanager
def setting(spark, name, value):
    """Temporarily override a Spark session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
