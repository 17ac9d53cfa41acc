"""Tests that jobs which number rows, iterate or write tables stay correct under stage retries."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from standpipe.cli import find_jobs
from tests.support import (
    MANY_PARTITIONS,
    assert_rows,
    collect_rows,
    run_all,
    sql_rows,
    start_spark,
    get_reference_sql,
)

JOBS = find_jobs()
JOB_NAMES = [
    "project_backlog_merge",
    "project_status_history",
    "repair_priority_coverage",
    "running_queue_average",
    "source_id_lineage",
    "source_priority",
    "stream_audit_mismatches",
    "stream_visit_ingest",
]
N_EXECUTOR_LOSSES = 12


@pytest.fixture(scope="module")
def troubled_runs(odd_dir, tmp_path_factory):
    """Run the jobs while repeatedly dropping all shuffle output; return futures and event log."""
    base_dir = tmp_path_factory.mktemp("loss")
    extra_conf = {
        "spark.stage.maxConsecutiveAttempts": str(10 * N_EXECUTOR_LOSSES),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.dir": str(base_dir),
    }
    start_spark(base_dir).stop()
    spark = start_spark(base_dir, MANY_PARTITIONS | extra_conf)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    try:
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(
                run_all,
                JOB_NAMES,
                lambda name: collect_rows(JOBS[name](spark, odd_dir)),
            )
            # A fetch only fails if output is lost just before it is read, so repeat until one does.
            event_log = next(base_dir.glob("local-*"))
            while (
                not future.done()
                and b'"Reason":"FetchFailed"' not in event_log.read_bytes()
            ):
                wait([future], timeout=0.2)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
            for _ in range(N_EXECUTOR_LOSSES):
                wait([future], timeout=1.5)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
    finally:
        spark.stop()
    return future.result(), next(base_dir.glob("local-*")).read_text()


def test_fetch_failures_occurred(troubled_runs):
    assert troubled_runs[1].count('"Reason":"FetchFailed"') > 0


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_recovers_from_lost_shuffle_output(troubled_runs, odd_dir, name):
    assert_rows(
        troubled_runs[0][name].result(),
        sql_rows(odd_dir, get_reference_sql(JOBS[name])),
    )
