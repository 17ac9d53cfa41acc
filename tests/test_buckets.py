"""Tests that bucketed sources and well tests join without a shuffle and hot keys are still split."""

import inspect

import pytest

from standpipe.plans import repairs, tables, updates, wells
from standpipe.sources.buckets import BucketSpec
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import Outputs
from tests.made_up import generate_tables
from tests.support import (
    assert_rows,
    make_df,
    collect_rows,
    run_all,
    settings,
    sql_rows,
    start_spark,
    get_reference_sql,
    write_tables,
)
from tests.test_skew import (
    CLUSTER_SETTINGS,
    JOBS,
    N_PARTITIONS,
    N_SOURCES,
    read_event_log,
    with_hot_keys,
)

SITE_JOBS = [
    name for name, job in JOBS.items() if "site_tables" in inspect.getsource(job)
]
LISTING_JOBS = ("combined_analysis", "source_site_details", "improvement_plan")
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_catalog_sql_joins_bucketed_tables_without_shuffle(
    spark, odd_dir, tmp_path, capsys
):
    tables.survey_load(spark, odd_dir, tmp_path / "out put", "paired", buckets=5)
    query = (
        "SELECT * FROM {0}water_source LEFT JOIN {0}well_pollution USING (source_id)"
    )
    with settings(spark, NO_BROADCASTS):
        joined = spark.sql(query.format("paired."))
        assert "Exchange" not in get_query_plan(joined, capsys)
        assert_rows(joined, sql_rows(odd_dir, query.format("")))
    assert not spark.catalog.listTables("default", "standpipe*")


def test_bucketing_survives_updates_but_not_appends_or_key_changes(
    spark, odd_dir, tmp_path
):
    tables.survey_load(spark, odd_dir, tmp_path, "corrected", buckets=3)
    wells.well_pollution_cleanup(spark, tmp_path, tmp_path)
    assignments = ["number_of_people_served = 7"]
    updates.update_stored_table(spark, tmp_path, tmp_path, "water_source", assignments)
    new_session = spark.newSession()
    assert Inputs(new_session, tmp_path).are_paired
    expected = sql_rows(odd_dir, repairs.IMPROVEMENT_PLAN_SQL)
    assert_rows(repairs.improvement_plan(new_session, tmp_path), expected)

    sources, well_tests = map(
        Outputs(spark, tmp_path).table, ("water_source", "well_pollution")
    )
    well_tests.append(make_df(spark, "well_pollution", ("unvisited",)))
    assert (sources.layout().buckets, well_tests.layout().buckets) == (
        BucketSpec("source_id", 3),
        None,
    )
    assert_rows(repairs.improvement_plan(new_session, tmp_path), expected)
    updates.update_stored_table(
        spark, tmp_path, tmp_path, "water_source", ["source_id = 'S'"]
    )
    assert sources.layout().buckets is None


def test_table_with_hot_key_is_not_bucketed(spark, tmp_path):
    test_data = generate_tables(3000)
    test_data["well_pollution"] = with_hot_keys(
        "well_pollution", test_data["well_pollution"]
    )
    tables.survey_load(
        spark, write_tables(tmp_path / "in", test_data), tmp_path / "out", "hot", 24
    )
    outputs = Outputs(spark, tmp_path / "out")
    assert outputs.table("water_source").layout().buckets == BucketSpec("source_id", 24)
    assert outputs.table("well_pollution").layout().buckets is None
    assert not Inputs(spark, outputs.folder).are_paired


@pytest.fixture(scope="module")
def observed(tmp_path_factory):
    """Return skewed input, plus job results and task sizes for raw files and loaded tables."""
    base_dir = tmp_path_factory.mktemp("buckets")
    test_data = generate_tables(N_SOURCES)
    test_data["visits"] = with_hot_keys("visits", test_data["visits"])
    data_dirs = {
        "files": write_tables(base_dir / "in", test_data, files=12),
        "loaded": base_dir / "db",
    }
    start_spark(base_dir).stop()
    spark = start_spark(
        base_dir, {**CLUSTER_SETTINGS, "spark.eventLog.dir": str(base_dir)}
    )

    def run_job(label):
        spark.sparkContext.setLocalProperty("job", label)
        input_type, name = label.split()
        return collect_rows(JOBS[name](spark, data_dirs[input_type]))

    try:
        tables.survey_load(spark, data_dirs["files"], data_dirs["loaded"])
        write_tables(
            data_dirs["loaded"], {"project_progress": test_data["project_progress"]}
        )
        labels = [f"loaded {name}" for name in SITE_JOBS] + [
            f"files {name}" for name in LISTING_JOBS
        ]
        futures = run_all(labels, run_job)
    finally:
        spark.stop()
    return (
        test_data,
        data_dirs["files"],
        futures,
        read_event_log(next(base_dir.glob("local-*")))[0],
    )


@pytest.mark.parametrize("name", SITE_JOBS)
def test_jobs_on_loaded_tables_match_reference_sql_without_task_skew(observed, name):
    _, data_dir, futures, task_sizes = observed
    if reference_sql := get_reference_sql(JOBS[name]):
        assert_rows(
            futures[f"loaded {name}"].result(), sql_rows(data_dir, reference_sql)
        )
    for rows_per_task in task_sizes[f"loaded {name}"].values():
        assert max(rows_per_task) <= max(1000, 3 * sum(rows_per_task) / N_PARTITIONS)


@pytest.mark.parametrize("name", LISTING_JOBS)
def test_bucketing_saves_a_shuffle_of_sources_and_well_tests(observed, name):
    test_data, _, _, task_sizes = observed
    shuffled_rows = {
        label: sum(map(sum, stages.values())) for label, stages in task_sizes.items()
    }
    rows_saved = shuffled_rows[f"files {name}"] - shuffled_rows[f"loaded {name}"]
    assert rows_saved >= len(test_data["water_source"]) + len(
        test_data["well_pollution"]
    )
