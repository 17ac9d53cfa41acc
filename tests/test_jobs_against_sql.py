"""Compare each job with its reference SQL on the sample, edge-case and empty datasets."""

from typing import NamedTuple

import pytest

from standpipe.cli import find_jobs
from tests.support import (
    MANY_PARTITIONS,
    assert_rows,
    collect_rows,
    run_all,
    run_sql,
    settings,
    get_reference_sql,
)

JOBS = find_jobs()
# These jobs use sketches, random sampling or trained models, and are tested separately.
WITHOUT_SQL = {
    "audit_mismatch_risk",
    "audit_sample",
    "queue_percentiles_approx",
    "queue_time_forecast",
    "source_segments",
    "statement_themes",
    "survey_column_profile",
    "survey_coverage_approx",
    "surveyor_bias_fit",
    "untested_well_risk",
}
ORDERED_JOBS = {
    "first_employee_visit_counts",
    "locations_per_province",
    "locations_per_province_town",
    "locations_per_town",
    "locations_per_type",
    "people_share_per_type",
    "preview_table",
    "province_access_pivot",
    "queue_by_hour",
    "queue_by_weekday",
    "queue_pivot",
    "queue_report",
    "rural_access_change",
    "source_id_counts",
    "source_priority",
    "sources_per_type",
    "top_surveyors",
    "town_access_pivot",
    "visits_per_employee",
}
SESSION_SETTINGS = {
    "sample_dir": {},
    "odd_dir": {**MANY_PARTITIONS, "spark.sql.session.timeZone": "America/New_York"},
    "empty_dir": {},
}


class Result(NamedTuple):
    columns: list[str]
    rows: list[tuple]


@pytest.fixture(scope="module", params=SESSION_SETTINGS)
def data_dir_and_results(request, spark):
    data_dir = request.getfixturevalue(request.param)

    def run_job(name: str) -> Result:
        result_df = JOBS[name](spark, data_dir)
        return Result(result_df.columns, collect_rows(result_df))

    with settings(spark, SESSION_SETTINGS[request.param]):
        return data_dir, run_all(JOBS, run_job)


@pytest.mark.parametrize("name", sorted(set(JOBS) - WITHOUT_SQL))
def test_job_matches_reference_sql(data_dir_and_results, name):
    data_dir, results = data_dir_and_results
    actual = results[name].result()
    expected = Result(*run_sql(data_dir, get_reference_sql(JOBS[name])))
    assert actual.columns == expected.columns
    assert_rows(actual.rows, expected.rows, ordered=name in ORDERED_JOBS)


def test_all_jobs_run_and_return_rows_for_non_empty_input(
    data_dir_and_results, empty_dir
):
    data_dir, results = data_dir_and_results
    jobs_without_rows = [
        name for name, result in results.items() if not result.result().rows
    ]
    assert data_dir == empty_dir or jobs_without_rows == []


def test_only_approximate_jobs_lack_reference_sql():
    assert {
        name for name, job in JOBS.items() if not get_reference_sql(job)
    } == WITHOUT_SQL
