"""Tests for the audit operators. All names and statements are fictional."""

import math
from collections import Counter, defaultdict

import pytest

from standpipe.operators import audit
from standpipe.sources.inputs import Inputs
from tests.support import (
    MANY_PARTITIONS,
    assert_rows,
    make_df,
    collect_rows,
    settings,
    collect_column,
)


@pytest.fixture
def tables(spark):
    """Return audit inputs with mistake counts Ada 1, Bo 2, Cy 3 (across two employees) and Di 0."""
    surveyor_ids = [1, 2, 2, 3, 3, 4, 5]
    statements = [
        "No cash here",
        None,
        "",
        "CASH changed hands",
        "Fine",
        None,
        "The cashier",
    ]
    findings = [(f"L{n}", "well", 3, text) for n, text in enumerate(statements)]
    visits = [
        (n, f"L{n}", f"S{n}", None, 1, 0, emp_id)
        for n, emp_id in enumerate(surveyor_ids)
    ]
    revisit = (7, "L6", "S6", None, 2, 0, 5)
    unscored = (8, "L6", "S6", None, 1, 0, 5)
    unaudited = (9, "elsewhere", "S9", None, 1, 0, 4)
    scores = [*((n, 10) for n in range(6)), (6, 3), (7, 10), (8, None)]
    return (
        make_df(spark, "auditor_report", *findings),
        make_df(spark, "visits", *visits, revisit, unscored, unaudited, unaudited),
        make_df(spark, "water_quality", *scores),
        make_df(
            spark, "employee", (1, "Ada"), (2, "Bo"), (3, "Cy"), (4, "Cy"), (5, "Di")
        ),
    )


def compute_mistake_tally(*tables):
    return audit.count_mistakes(audit.get_distinct_mistakes(*tables))


def test_suspects_exceed_mean_count_of_employees_with_mistakes(tables):
    mistake_counts = compute_mistake_tally(*tables)
    assert_rows(
        audit.mistakes_per_employee(mistake_counts), [("Ada", 1), ("Bo", 2), ("Cy", 3)]
    )
    assert collect_rows(audit.build_suspect_report(mistake_counts)) == [
        ("Cy", 3, 2.0, 1)
    ]


def test_suspect_statements_cash_check_and_recheck_list(tables):
    findings, visits, _, employees = tables
    mistake_counts = compute_mistake_tally(*tables)
    suspects = audit.suspect_list(mistake_counts)
    assert_rows(
        audit.suspect_statements(audit.incorrect_records(*tables), suspects),
        [("Cy", "L3", "CASH changed hands")],
    )
    non_suspects = audit.cash_statement_check(
        findings, visits, employees, mistake_counts
    )
    assert_rows(non_suspects, [("Ada", 1, 1), ("Di", 0, 2)])
    assert_rows(
        audit.suspect_recheck_list(*tables, suspects),
        [(9, "elsewhere", "S9", "Cy", None)],
    )


def test_source_comparison_joins_on_id_not_type(spark, tables):
    sources = make_df(
        spark, "water_source", ("S0", "river"), ("X", "well"), ("Y", "well")
    )
    assert collect_rows(audit.audit_source_comparison(*tables[:3], sources)) == [
        ("L0", "well", "river", 0, 3, 10)
    ]


def test_duplicate_counts_are_multiplied_without_join_fan_out(spark):
    copies = 5000
    mistake_counts = compute_mistake_tally(
        make_df(spark, "auditor_report", *[("L", "well", 3, "cash")] * copies),
        make_df(spark, "visits", *[(1, "L", "S", None, 1, 0, 1)] * copies),
        make_df(spark, "water_quality", *[(1, 10)] * copies),
        make_df(spark, "employee", (1, "Ada")),
    )
    assert collect_rows(mistake_counts) == [("Ada", copies**3, copies**3)]


@pytest.mark.parametrize("copies", [1, 4, 5, 11])
def test_keyword_records_have_one_row_per_join_match(spark, copies):
    findings = make_df(
        spark, "auditor_report", *[("L", None, 3, "cash")] * 2, ("L", None, 3, "Fine")
    )
    mistakes = audit.get_distinct_mistakes(
        findings,
        make_df(spark, "visits", *[(1, "L", "S", None, 1, 0, 1)] * copies),
        make_df(spark, "water_quality", (1, 10)),
        make_df(spark, "employee", (1, "Ada")),
    )
    records = audit.get_keyword_records(findings, mistakes)
    assert (
        collect_rows(records, "employee_name", "statements")
        == [("Ada", "cash")] * 2 * copies
    )


def test_row_level_mistake_counts_match_weighted_counts(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    tables = inputs.auditor_report, inputs.visits, inputs.water_quality, inputs.employee
    row_level_counts = audit.count_mistakes_from_records(
        audit.incorrect_records(*tables)
    )
    assert_rows(row_level_counts, collect_rows(compute_mistake_tally(*tables)))


def test_sample_meets_quota_for_every_stratum(spark, odd_dir, odd_tables):
    audited_ids = {finding["location_id"] for finding in odd_tables["auditor_report"]}
    candidates = defaultdict(set)
    for row in odd_tables["locations"]:
        if row["location_id"] not in audited_ids:
            candidates[row["province_name"], row["location_type"]].add(
                row["location_id"]
            )
    inputs = Inputs(spark, odd_dir)
    draws = collect_rows(audit.audit_sample(inputs.locations, inputs.auditor_report))
    assert_rows(
        [
            (province, loc_type, draw_no, size)
            for province, loc_type, draw_no, _, size in draws
        ],
        [
            (*stratum, index + 1, len(ids))
            for stratum, ids in candidates.items()
            for index in range(math.ceil(len(ids) / 20))
        ],
    )
    assert all(draw[3] in candidates[draw[:2]] for draw in draws)
    assert len({draw[3] for draw in draws}) == len(draws)


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    ids = [(f"{n:05d}",) for n in range(10_000)]
    no_audit = make_df(spark, "auditor_report", (None,))

    def sample_ids(locations, seed):
        sample = audit.audit_sample(locations, no_audit, share=0.07, seed=seed)
        return collect_column(sample.orderBy("draw_no"), "location_id")

    baseline = sample_ids(make_df(spark, "locations", *ids), seed=1)
    assert len(baseline) == 700
    assert all(
        40 <= n <= 100 for n in Counter(int(n) // 1000 for n in baseline).values()
    )
    with settings(spark, MANY_PARTITIONS):
        assert (
            sample_ids(
                make_df(spark, "locations", *reversed(ids)).repartition(5), seed=1
            )
            == baseline
        )
    assert (
        len(set(baseline) & set(sample_ids(make_df(spark, "locations", *ids), seed=2)))
        < 100
    )
