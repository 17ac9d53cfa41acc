"""No task is left with a hot key, by the task sizes in Spark's event log.

The session is a large cluster in miniature: nothing is small enough to be broadcast unless a job
asks for it, and a partition counts as large from a few kilobytes.
"""

import json
import re
from collections import defaultdict
from unittest.mock import patch

import pytest

from standpipe.cli import find_jobs
from standpipe.streaming import batches
from tests.made_up import generate_tables
from tests.support import MANY_PARTITIONS, run_all, start_spark, write_tables

JOBS = find_jobs()
N_SOURCES = 12_000
N_PARTITIONS = 24
CLUSTER_SETTINGS = {
    **MANY_PARTITIONS,
    "spark.sql.shuffle.partitions": str(N_PARTITIONS),
    "spark.sql.files.minPartitionNum": "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Spark's default, so that the jobs hold up in a session that they didn't configure.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.shuffle.compress": "false",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.includeTaskMetricsAccumulators": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.sql.maxPlanStringLength": "1000",
}
# What a third of each table's rows share. The keys differ, or listings would grow quadratically.
HOT_KEYS = {
    "visits": {
        "source_id": "S11000",
        "location_id": "L11000",
        "assigned_employee_id": 900,
    },
    "water_quality": {"subjective_quality_score": 10},
    "water_source": {
        "type_of_water_source": "tap_in_home_broken",
        "number_of_people_served": 9,
    },
    "locations": {
        "province_name": "North",
        "town_name": "Ford",
        "address": "1 Mill Road",
    },
    "employee": {"employee_name": "Obi Moyo"},
    "well_pollution": {"source_id": "S11001"},
    "auditor_report": {"location_id": "L11002", "statements": "They wanted cash."},
    "project_progress": {"project_id": 5000, "source_id": "S11003"},
    "project_updates": {"project_id": 5001},
    "source_changes": {"change_type": "rename", "new_source_id": "S11003"},
    "follow_up_visits": {"source_id": "S11000"},
}
KEYED_TABLES = (
    "visits",
    "water_quality",
    "water_source",
    "project_updates",
    "source_changes",
    "follow_up_visits",
)


def with_hot_keys(table, rows):
    def is_hot(place, row):
        key = (
            str(next(iter(row.values()))).lstrip("S")
            if table in KEYED_TABLES
            else place
        )
        return int(key) % 3 == 0

    return [
        row | HOT_KEYS[table] if is_hot(n, row) else row for n, row in enumerate(rows)
    ]


def with_hot_copies(table, rows):
    if table in ("locations", "employee"):
        return rows
    complete = next(row for row in rows if None not in row.values()) | HOT_KEYS[table]
    originals = {
        "visits": [
            {"record_id": -n, "visit_count": n, "time_in_queue": 501} for n in (1, 2)
        ],
        "water_quality": [{"record_id": 1}],
        "water_source": [{"source_id": f"S{N_SOURCES}"}],
        "project_updates": [{"update_id": -1, "source_status": "Complete"}],
        "source_changes": [{"change_id": -1}],
        "follow_up_visits": [{"follow_up_id": -1, "time_in_queue": 10}],
    }.get(table, [{}])
    return rows + [complete | row for row in originals for _ in range(len(rows) // 2)]


@pytest.fixture(scope="module", params=[with_hot_keys, with_hot_copies])
def observed(request, tmp_path_factory):
    """Every job's run, and what the event log says about them."""
    folder = tmp_path_factory.mktemp("skew")
    tables = generate_tables(N_SOURCES)
    tables |= {table: request.param(table, tables[table]) for table in HOT_KEYS}
    for source in tables["water_source"]:
        if source["source_id"] == HOT_KEYS["visits"]["source_id"]:
            source["type_of_water_source"] = "shared_tap"
    tables["auditor_report"].append(
        (HOT_KEYS["visits"]["location_id"], None, 3, "cash")
    )
    tables["water_quality"].append((-1, 10))
    data_dir = write_tables(folder / "in", tables, files=12)

    start_spark(folder).stop()
    spark = start_spark(folder, {**CLUSTER_SETTINGS, "spark.eventLog.dir": str(folder)})

    def run(name):
        spark.sparkContext.setLocalProperty("job", name)
        JOBS[name](spark, data_dir).write.format("noop").mode("append").save()

    try:
        with patch.multiple(
            batches, may_broadcast=lambda *size: False, MAX_LISTED_IDS=0
        ):
            runs = run_all(JOBS, run)
    finally:
        spark.stop()
    return runs, *read_event_log(next(folder.glob("local-*")))


def read_event_log(event_log):
    """The shuffled rows that each task read, by job and stage, and all planned operators."""
    job_of = {}
    sizes = defaultdict(lambda: defaultdict(list))
    operators = set()
    with event_log.open() as lines:
        for line in lines:
            event = json.loads(line)
            operators.update(re.findall(r'"nodeName":"(\w+)', line))
            if event["Event"] == "SparkListenerStageSubmitted":
                job_of[event["Stage Info"]["Stage ID"]] = event["Properties"].get("job")
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                rows = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                sizes[job_of[event["Stage ID"]]][event["Stage ID"]].append(rows)
    return sizes, operators


@pytest.mark.parametrize("name", JOBS)
def test_no_task_reads_much_more_than_its_share(observed, name):
    runs, sizes, _ = observed
    runs[name].result()
    assert sizes[name]
    for tasks in sizes[name].values():
        assert max(tasks) <= max(1000, 3 * sum(tasks) / N_PARTITIONS)


def test_no_job_pairs_all_rows_or_hands_rows_to_python(observed):
    _, _, operators = observed
    assert "HashAggregate" in operators
    assert not [
        name
        for name in operators
        if re.search("Cartesian|NestedLoop|Python|Pandas", name)
    ]
