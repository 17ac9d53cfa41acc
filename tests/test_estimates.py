"""Tests that compare sketch-based estimates with exact results."""

import pytest

from standpipe.operators import estimates
from standpipe.plans import queues, tables
from standpipe.sources.schemas import FIELD_TABLES, SCHEMAS
from tests.support import assert_rows, make_df, collect_rows, sql_rows

DATED_VISITS = (
    "visits JOIN locations USING (location_id) WHERE time_of_record IS NOT NULL"
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def roughly(count):
    return pytest.approx(count, abs=max(2, count * 0.05))


def test_column_profile(spark, data_dir):
    profile = {
        row[:2]: row[2:]
        for row in collect_rows(tables.survey_column_profile(spark, data_dir))
    }
    assert set(profile) == {
        (table, c) for table in FIELD_TABLES for c in SCHEMAS[table].names
    }
    for (table, column), actual in profile.items():
        is_measure = SCHEMAS[table][column].dataType.simpleString() in ("int", "double")
        numeric_expr = "v" if is_measure else "NULL"
        ((n_rows, n_null, n_distinct, *statistics),) = sql_rows(
            data_dir,
            f"""SELECT count(*), count(*) - count(v), count(DISTINCT v), min(x), max(x), avg(x)
                FROM (SELECT "{column}" AS v, {numeric_expr} AS x FROM {table})""",
        )
        assert actual == (
            n_rows,
            n_null,
            roughly(n_distinct),
            *map(pytest.approx, statistics),
        )


def test_approx_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    queue_times = sql_rows(
        data_dir,
        f"""SELECT province_name, dayname(time_of_record), list(time_in_queue)
            FROM {DATED_VISITS} AND time_in_queue > 0 GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(queues.queue_percentiles_approx(spark, data_dir))
    }
    assert len(actual) == len(queue_times)
    for province, day, values in queue_times:
        n_visits, *percentiles = actual[province, day]
        assert n_visits == len(values) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert value in values
            assert sum(v < value for v in values) <= (quantile + 0.005) * n_visits + 1
            assert sum(v <= value for v in values) >= (quantile - 0.005) * n_visits - 1


def test_approx_coverage_is_close_to_exact_counts(spark, data_dir):
    monthly_rows = sql_rows(
        data_dir,
        f"""SELECT province_name, date_trunc('month', time_of_record)::DATE,
                   list(source_id), count(DISTINCT assigned_employee_id)
            FROM {DATED_VISITS} GROUP BY ALL ORDER BY 2""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(queues.survey_coverage_approx(spark, data_dir))
    }
    assert len(actual) == len(monthly_rows)
    cumulative_sources = {}
    for province, month, visited_ids, n_surveyors in monthly_rows:
        sources = set(visited_ids) - {None}
        cumulative_sources[province] = cumulative_sources.get(province, set()) | sources
        exact_counts = len(sources), n_surveyors, len(cumulative_sources[province])
        assert actual[province, month] == (
            len(visited_ids),
            *map(roughly, exact_counts),
        )


def test_finds_heavy_hitter_among_many_rare_sources(spark):
    ids = [f"rare{n}" for n in range(39_921)] + ["just short"] * 39 + [None] * 500
    for i in range(40):
        ids.insert(i * 1000, "just enough")
    visits = make_df(spark, "visits", *({"source_id": source} for source in ids))
    assert_rows(
        estimates.most_visited_sources_approx(visits), [("just enough", 40, 40_000)]
    )
