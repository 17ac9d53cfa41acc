"""Test that scratch tables are deleted after each step so long-running jobs don't fill the disk."""

from datetime import datetime
from functools import partial
from threading import Barrier

import pytest

from standpipe.cli import find_jobs
from standpipe.parallel import run_in_parallel
from standpipe.sources.files import SharedPath
from standpipe.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    get_checkpoint_folder,
    working_tables,
)
from standpipe.streaming.register import tracker_register_sync
from tests.support import Stopped, assert_rows, run_all, write_tables


@pytest.fixture
def n_left(spark):
    """Return a function that counts scratch tables created during the test that still exist."""
    checkpoint_dir = SharedPath(spark, get_checkpoint_folder(spark))

    def list_scratch_tables() -> set[str]:
        return {name for name in checkpoint_dir.names() if "scratch" in name}

    initial_tables = list_scratch_tables()
    return lambda: len(list_scratch_tables() - initial_tables)


def test_context_cleans_up_parallel_step_tables_on_failure(spark, n_left):
    outer_df = materialize(spark.range(3))
    with pytest.raises(Stopped), working_tables():
        run_in_parallel(spark, *[partial(materialize, outer_df)] * 2)
        assert n_left() == 3
        raise Stopped
    assert (n_left(), outer_df.count()) == (1, 3)


def test_result_survives_intermediate_cleanup_until_outer_context_exits(spark, n_left):
    with working_tables():
        result_df = materialize_with_cleanup(lambda: materialize(spark.range(3)))
        assert (n_left(), result_df.count()) == (1, 3)
    assert n_left() == 0


def test_parallel_steps_have_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def run_step(name: str) -> str:
        sc.setLocalProperty("step", name)
        barrier.wait()
        return sc.getLocalProperty("step")

    assert run_in_parallel(spark, partial(run_step, "a"), partial(run_step, "b")) == [
        "a",
        "b",
    ]


def test_register_sync_cleans_up_scratch_tables(spark, tmp_path, n_left):
    event_time = datetime(2024, 7, 1)
    tables = {
        "water_source": [("A", None, 1)],
        "project_progress": [(1, "A")],
        "source_changes": [
            (1, event_time, "rename", "A", "B"),
            (2, event_time, "rename", "B", "C"),
        ],
        "project_updates": [(1, 1, event_time, "Complete")],
    }
    synced_df = tracker_register_sync(
        spark, write_tables(tmp_path / "in", tables), tmp_path / "out"
    )
    assert n_left() == 0
    assert_rows(synced_df, [("A", "C", 1, 1, None, "Complete")])


def test_survey_and_tracker_jobs_clean_up_scratch_tables(spark, odd_dir, n_left):
    job_names = (
        "survey_full_run",
        "project_backlog_merge",
        "project_intake",
        "cascade_source_changes",
    )
    jobs = find_jobs()
    futures = run_all(job_names, lambda name: jobs[name](spark, odd_dir))
    assert n_left() == 0
    assert all(future.result().count() for future in futures.values())
