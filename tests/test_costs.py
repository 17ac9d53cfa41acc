"""What must stay cheap as tables grow, by the rows that Spark's event log says were read."""

import json
from collections import defaultdict
from datetime import datetime
from functools import partial
from typing import NamedTuple
from unittest.mock import patch

import pytest

from standpipe.cli import find_jobs
from standpipe.operators import estimates, profiling
from standpipe.sources.footers import check_files
from standpipe.sources.outputs import Outputs
from standpipe.streaming.sinks import UpsertSink
from tests.support import MANY_PARTITIONS, run_all, settings, start_spark, write_tables

JOBS = find_jobs()
ROWS, TASKS = 60_000, 60
STORED_ROWS = 2_000_000
BATCH_SIZES = (500, 513, 2000)
AUDIT_LISTING_JOBS = (
    "incorrect_records",
    "audit_score_comparison",
    "audit_source_comparison",
)
STREAMING_JOBS = (
    "stream_audit_mismatches",
    "stream_project_status",
    "stream_repair_requests",
    "stream_source_latest_visit",
)
EVENT_LOG_SETTINGS = {
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}


class Task(NamedTuple):
    """The rows that a task read from files and from shuffles, and wrote to each."""

    scanned: int
    shuffled: int
    stored: int
    sent: int


def make_batch(number, sites):
    """First visits and reports for the sites, and scores for their visits of the first delivery."""
    first_id = number * ROWS
    day = datetime(2024, 1, 1 + number)
    return {
        "visits": [(first_id + n, f"L{n}", f"S{n}", day, 1, 40, n) for n in sites],
        "water_quality": [(n, 10) for n in sites if number],
        "project_updates": [(first_id + n, n, day, "Complete") for n in sites],
    }


@pytest.fixture(scope="module")
def task_reads(tmp_path_factory):
    """The tasks of each labelled piece of work."""
    folder = tmp_path_factory.mktemp("costs")
    everywhere = range(ROWS)
    standing = {
        "water_source": [(f"S{n}", "well") for n in everywhere],
        "well_pollution": [(f"S{n}", None, 5.0, "Clean") for n in everywhere],
        "auditor_report": [(f"L{n}", None, 3) for n in everywhere],
        "employee": [(n, f"E{n}") for n in everywhere],
        "project_progress": [(n,) for n in everywhere],
    }
    data_dir = write_tables(folder / "in", standing)
    start_spark(folder).stop()
    spark = start_spark(
        folder, {**EVENT_LOG_SETTINGS, "spark.eventLog.dir": str(folder)}
    )

    def labelled(label, run):
        spark.sparkContext.setLocalProperty("label", label)
        run()
        spark.sparkContext.setLocalProperty("label", None)

    try:
        for number, sites in enumerate(
            [everywhere, everywhere[::6000], everywhere[77::6000]]
        ):
            write_tables(folder / "in", make_batch(number, sites))

            def take_in(name, number=number):
                labelled(
                    f"{name} {number}",
                    lambda: JOBS[name](spark, data_dir, folder / name),
                )

            for run in run_all(STREAMING_JOBS, take_in).values():
                run.result()
        tests = [f"{data_dir}/well_pollution.parquet"]
        labelled("footers", lambda: check_files(spark, "well_pollution", tests))
        ids = spark.range(ROWS, numPartitions=TASKS).selectExpr(
            "id % 1000 AS source_id"
        )
        with settings(spark, MANY_PARTITIONS):
            labelled("frequent", estimates.most_visited_sources_approx(ids).collect)
        with patch.object(profiling, "MERGE_GROUPS", 4):
            labelled("profile", profiling.column_profile({"ids": ids}).collect)
        for work in (
            look_up_scattered_ids,
            sync_small_batches,
            hold_against_a_small_audit,
        ):
            labelled(
                None, lambda work=work: work(spark, folder / work.__name__, labelled)
            )
    finally:
        spark.stop()
    return read_event_log(next(folder.glob("local-*")))


def look_up_scattered_ids(spark, folder, labelled):
    sink = UpsertSink(
        Outputs(spark, folder).table("large"), "id bigint, n bigint", ["id"]
    )
    sink.upsert(spark.range(STORED_ROWS).selectExpr("id", "id * 7 AS n"), "all")
    for size in BATCH_SIZES:
        ids = spark.range(size).selectExpr(f"id * {STORED_ROWS // size} AS id")
        found = sink.look_up(ids).filter("n = id * 7")
        labelled(f"{size} ids", found.collect)
        assert found.count() == size


def sync_small_batches(spark, folder, labelled):
    day, sites = datetime(2024, 7, 2), range(ROWS)
    deliveries = {
        "start": {
            "water_source": [(f"S{n}",) for n in sites],
            "project_progress": [(n, f"S{n}") for n in sites],
            "source_changes": [(n, day, "rename", f"S{n}", f"T{n}") for n in sites],
        },
        "one report": {"project_updates": [(1, 4321, day, "Complete")]},
        "one late rename": {"source_changes": [(-1, day, "rename", "S4321", "S77")]},
    }
    for label, tables in deliveries.items():
        tables = {"source_changes": [], "project_updates": []} | tables
        job = partial(
            JOBS["tracker_register_sync"], spark, write_tables(folder / label, tables)
        )
        labelled(label, partial(job, folder / "out"))


def hold_against_a_small_audit(spark, folder, labelled):
    tables = make_batch(0, range(ROWS)) | {
        "water_quality": [(n, 10) for n in range(ROWS)],
        "auditor_report": [(f"L{n}", None, 3) for n in range(ROWS) if n % 20 < 3],
        "employee": [(0, "E0")],
        "water_source": [("S0", "well")],
    }
    data_dir = write_tables(folder, tables)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for name in AUDIT_LISTING_JOBS:
            labelled(name, JOBS[name](spark, data_dir).collect)


def read_event_log(event_log):
    label_of, reads = {}, defaultdict(list)
    for event in map(json.loads, event_log.read_bytes().splitlines()):
        if event["Event"] == "SparkListenerStageSubmitted":
            label_of[event["Stage Info"]["Stage ID"]] = event["Properties"].get("label")
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            metrics = event["Task Metrics"]
            scanned = metrics["Input Metrics"]["Records Read"]
            shuffled = metrics["Shuffle Read Metrics"]["Total Records Read"]
            stored = metrics["Output Metrics"]["Records Written"]
            sent = metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            reads[label_of[event["Stage ID"]]].append(
                Task(scanned, shuffled, stored, sent)
            )
    return reads


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_ten_scattered_keys_read_a_small_part_of_the_tables(task_reads, name):
    assert 0 < sum(task.scanned for task in task_reads[f"{name} 2"]) < ROWS / 10


@pytest.mark.parametrize("size", BATCH_SIZES)
def test_the_rows_read_grow_with_the_batch_and_not_with_the_table(task_reads, size):
    assert size <= sum(task.scanned for task in task_reads[f"{size} ids"]) <= 140 * size


@pytest.mark.parametrize("batch", ["one report", "one late rename"])
def test_a_small_batch_reads_and_writes_little_of_the_register_and_tracker(
    task_reads, batch
):
    assert 0 < sum(task.scanned for task in task_reads[batch]) < ROWS / 20
    assert 0 < sum(task.stored for task in task_reads[batch]) < 50


@pytest.mark.parametrize("name", AUDIT_LISTING_JOBS)
def test_an_audit_of_15_percent_shuffles_few_more_visits_and_scores(task_reads, name):
    whole_scans = [task for task in task_reads[name] if task.scanned == ROWS]
    assert len(whole_scans) == 3
    assert all(0 < task.sent < 0.25 * ROWS for task in whole_scans)


def test_checking_sound_files_reads_none_of_their_rows(task_reads):
    assert {task.scanned for task in task_reads["footers"]} == {0}


def test_the_last_merge_of_a_profile_takes_one_row_per_group(task_reads):
    assert 0 < task_reads["profile"][-1].shuffled <= 4 + 1


def test_no_task_merges_a_summary_from_every_scan_of_the_visits(task_reads):
    assert 0 < max(task.shuffled for task in task_reads["frequent"]) < ROWS / 4
