"""Tests that Bloom prefiltering of a join input has no false negatives and few false positives."""

import pytest

from standpipe.cli import find_jobs
from standpipe.operators import skew
from standpipe.operators.bloom import bloom_prefilter
from tests.support import (
    assert_rows,
    collect_rows,
    run_all,
    settings,
    sql_rows,
    get_reference_sql,
    collect_column,
)

JOBS = find_jobs()
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
AUDIT_JOBS = (
    "incorrect_records",
    "audit_score_comparison",
    "audit_source_comparison",
    "mistakes_per_employee",
    "surveyor_scorecard",
)


@pytest.mark.parametrize("form", ["id", "concat('L', id)", "CAST(id AS int)"])
def test_keeps_all_matches_with_few_false_positives(spark, form):
    probe_df = spark.range(200_000).selectExpr(f"{form} AS key", "id")
    build_df = spark.range(-7, 200_000, 7).selectExpr("nullif(id, -7) AS id")
    build_df = build_df.selectExpr(f"{form.replace('int', 'long')} AS key")
    with settings(spark, NO_BROADCASTS):
        filtered_ids = collect_column(bloom_prefilter(probe_df, build_df, "key"), "id")
        assert bloom_prefilter(probe_df, build_df.filter("rand() > 2"), "key").isEmpty()
    matching_ids = set(range(0, 200_000, 7))
    assert matching_ids <= set(filtered_ids) and len(filtered_ids) < 1.02 * len(
        matching_ids
    )


def test_size_capped_filter_keeps_all_matches(spark, monkeypatch):
    probe_df = spark.range(100_000)
    build_df = spark.range(0, 100_000, 5)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10_000)
    with settings(spark, NO_BROADCASTS):
        filtered_ids = collect_column(bloom_prefilter(probe_df, build_df, "id"), "id")
        assert (
            set(range(0, 100_000, 5)) <= set(filtered_ids)
            and 25_000 < len(filtered_ids) < 40_000
        )
        assert bloom_prefilter(probe_df, probe_df, "id") is probe_df


def test_skips_filter_when_join_needs_no_shuffle(spark):
    probe_df = spark.range(100)
    assert bloom_prefilter(probe_df, spark.range(5), "id") is probe_df


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_prefiltered_audit_jobs_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with settings(spark, NO_BROADCASTS):
        futures = run_all(
            AUDIT_JOBS, lambda name: collect_rows(JOBS[name](spark, data_dir))
        )
    for name, future in futures.items():
        assert_rows(future.result(), sql_rows(data_dir, get_reference_sql(JOBS[name])))
