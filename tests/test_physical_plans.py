"""Check physical plans for Parquet pushdown, column pruning and shuffle counts."""

import re

import pytest

from standpipe.cli import find_jobs
from standpipe.operators.skew import skew_join
from tests.support import settings

JOBS = find_jobs()
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
    # Disable AQE so that exchange reuse shows in the plan without running the job.
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain_job(name: str) -> str:
        with settings(spark, LARGE_TABLE_SETTINGS):
            JOBS[name](spark, odd_dir).explain()
        return capsys.readouterr().out

    return explain_job


def find_table_scans(plan, table):
    return [line for line in plan.splitlines() if f"/{table}.parquet]" in line]


def columns_read(scan):
    return set(re.findall(r"(\w+):", scan.split("ReadSchema: ")[1]))


@pytest.mark.parametrize(
    ("name", "table", "pushed"),
    [
        ("long_queue_visits", "visits", "GreaterThan(time_in_queue,500)"),
        ("mislabelled_clean_wells", "well_pollution", "GreaterThan(biological,0.01)"),
        ("top_quality_taps", "water_quality", "EqualTo(subjective_quality_score,10)"),
        ("combined_analysis", "visits", "EqualTo(visit_count,1)"),
        ("incorrect_records", "visits", "EqualTo(visit_count,1)"),
        ("tanker_schedule", "visits", "GreaterThan(time_in_queue,0)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, table, pushed):
    table_scans = find_table_scans(plan_of(name), table)
    assert table_scans and all(pushed in scan for scan in table_scans)


@pytest.mark.parametrize(
    ("name", "table", "columns"),
    [
        ("queue_report", "visits", {"time_of_record", "time_in_queue"}),
        (
            "location_report",
            "locations",
            {"province_name", "town_name", "location_type"},
        ),
        ("improvement_plan", "visits", {"location_id", "source_id", "time_in_queue"}),
        ("improvement_plan", "water_source", {"source_id", "type_of_water_source"}),
        ("river_drilling_priority", "locations", {"location_id", "province_name"}),
    ],
)
def test_table_is_scanned_once_with_column_pruning(plan_of, name, table, columns):
    (scan,) = find_table_scans(plan_of(name), table)
    assert columns_read(scan) == columns


def test_audit_scores_are_scanned_once_and_filter_scans_read_only_location_id(plan_of):
    columns_per_scan = map(
        columns_read,
        find_table_scans(plan_of("audit_score_comparison"), "auditor_report"),
    )
    non_key_scans = [
        columns for columns in columns_per_scan if columns != {"location_id"}
    ]
    assert non_key_scans == [{"location_id", "true_water_source_score"}]


def test_inventory_pushes_counts_down_to_parquet_footers(plan_of):
    assert plan_of("table_inventory").count("PushedAggregation: [COUNT(*)]") == 8


def test_skew_join_on_hashed_key_does_not_reuse_aggregate_shuffle(spark, capsys):
    df = spark.range(10).selectExpr("xxhash64(id) AS key", "id")
    with settings(spark, LARGE_TABLE_SETTINGS):
        skew_join(df, df.groupBy("key").count(), "key").explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize("name", ["publish_view", "visit_date_labels", "preview_table"])
def test_narrow_jobs_and_previews_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)
