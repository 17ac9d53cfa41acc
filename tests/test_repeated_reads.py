"""Jobs of many steps don't read the same rows over and over, by Spark's event log."""

from datetime import datetime
from functools import partial

import pytest

from standpipe.plans.study import survey_full_run
from standpipe.sources.outputs import Outputs
from standpipe.sources.schemas import FIELD_TABLES
from standpipe.streaming.register import Delivery, SyncedTables, tracker_register_sync
from tests.support import make_df, start_spark, write_tables
from tests.test_costs import EVENT_LOG_SETTINGS, read_event_log

N_ROWS = 20_000
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def reads(tmp_path_factory):
    """For each labelled piece of work, the rows that each of its tasks read from files."""
    folder = tmp_path_factory.mktemp("reads")
    start_spark(folder).stop()
    spark = start_spark(
        folder,
        {
            **LARGE_TABLE_SETTINGS,
            **EVENT_LOG_SETTINGS,
            "spark.eventLog.dir": str(folder),
        },
    )

    def labelled(label, run):
        spark.sparkContext.setLocalProperty("label", label)
        result = run()
        spark.sparkContext.setLocalProperty("label", None)
        return result

    try:
        for work in (list_the_register, run_the_study):
            work(spark, folder / work.__name__, labelled)
    finally:
        spark.stop()
    tasks = read_event_log(next(folder.glob("local-*")))
    return {label: [task.scanned for task in own] for label, own in tasks.items()}


def list_the_register(spark, folder, labelled):
    day = datetime(2024, 7, 1)
    tables = {
        "water_source": [(f"S{n}",) for n in range(N_ROWS)],
        "project_progress": [(n, f"S{n}") for n in range(0, N_ROWS, 10)],
        "source_changes": [(1, day, "rename", "S1", "T1")],
        "project_updates": [(1, 10, day, "Complete")],
    }
    overview = tracker_register_sync(
        spark, write_tables(folder / "in", tables), folder / "out"
    )
    assert len(labelled("overview", overview.collect)) == N_ROWS

    def deletions(first):
        changes = [(n, day, "delete", f"S{n}") for n in range(first, N_ROWS, 38)]
        return Delivery(
            make_df(spark, "source_changes", *changes),
            make_df(spark, "project_updates"),
        )

    synced = SyncedTables(Outputs(spark, folder / "out"))
    labelled(
        "backlog",
        partial(synced.catch_up, {f"day-{n}": deletions(n) for n in (2, 3, 4)}),
    )
    assert synced.register().count() == N_ROWS - 3 * 527


def run_the_study(spark, folder, labelled):
    """Each input is one small file, so a task that reads `ROWS` rows has read all the visits."""
    day = datetime(2024, 7, 1)
    tables = dict.fromkeys(FIELD_TABLES, []) | {
        "visits": [(n, f"L{n}", "S", day, 1, 40, 1) for n in range(N_ROWS)],
        "water_quality": [(n, 10) for n in range(N_ROWS // 2)],
        "water_source": [("S", "well", 5)],
        "locations": [(f"L{n}",) for n in range(N_ROWS // 4)],
        "auditor_report": [(f"L{n}", None, 3) for n in range(0, N_ROWS, 20)],
        "employee": [(1, "E1")],
    }
    job = partial(
        survey_full_run, spark, write_tables(folder / "in", tables), folder / "out"
    )
    counts = dict(labelled("row counts", labelled("study", job).collect))
    assert counts["well_pollution"] == 0
    assert (counts["incorrect_records"], counts["improvement_plan"]) == (
        N_ROWS // 40,
        N_ROWS // 4,
    )
    labelled("finished study", job)


def test_the_overview_reads_the_sources_once(reads):
    assert N_ROWS < sum(reads["overview"]) < 1.5 * N_ROWS


def test_a_backlog_of_large_deliveries_scans_the_register_once(reads):
    assert len([n for n in reads["backlog"] if n > N_ROWS / 2]) == 1


def test_the_study_reads_the_visits_once_for_each_use(reads):
    uses = ("file check", "audit", "plan", "queues and duration", "workload")
    assert reads["study"].count(N_ROWS) == len(uses)


def test_a_finished_study_only_checks_the_visits(reads):
    assert sum(reads["finished study"]) < 1.1 * N_ROWS


def test_the_study_counts_its_stored_rows_without_reading_them(reads):
    assert sum(reads["row counts"]) < 100
