"""Tests for repair planning and prioritisation."""

import random

import pytest

from standpipe.operators import repairs
from tests.support import assert_rows, make_df


def make_site_tables(spark, *sources):
    """Build source, visit and location DataFrames, with one first visit per source.

    Each source is a (type, queue time, people served, address) tuple.
    """
    padded_rows = [
        (str(n), *source, None, None, None) for n, source in enumerate(sources)
    ]
    return (
        make_df(spark, "water_source", *((s[0], s[1], s[3]) for s in padded_rows)),
        make_df(
            spark,
            "visits",
            *((int(s[0]), s[0], s[0], None, 1, s[2]) for s in padded_rows),
        ),
        make_df(spark, "locations", *((s[0], s[4]) for s in padded_rows)),
    )


def test_improvement_plan_applies_each_rule(spark):
    shared_taps = [("shared_tap", queue_time) for queue_time in (29, 30, 59, 60, None)]
    other_sources = [
        ("RIVER", 90),
        ("tap_in_home", 90),
        ("tap_in_home_broken",),
        *[("well",)] * 4,
    ]
    pollution_df = make_df(
        spark,
        "well_pollution",
        ("6", None, 0.0, "Contaminated: Chemical"),
        ("8", None, 0.0, "Contaminated: Chemical"),
        ("9", None, 0.02, "Clean"),
        ("10", None, 0.01, "Clean"),
    )
    expected = [
        None,
        "Install 1 taps nearby",
        "Install 1 taps nearby",
        "Install 2 taps nearby",
        None,
        "Drill well",
        None,
        "Diagnose local infrastructure",
        "Install RO filter",
        "Install UV and RO filter",
        None,
        None,
    ]
    plan_df = repairs.improvement_plan(
        *make_site_tables(spark, *shared_taps, *other_sources), pollution_df
    )
    assert_rows(
        plan_df.select("source_id", "improvements"),
        [(str(n), improvement) for n, improvement in enumerate(expected)],
    )


def test_improvement_plan_can_exclude_revisits(spark):
    sources_df, visits_df, locations_df = make_site_tables(spark, ("shared_tap", 30))
    visits_df = visits_df.union(make_df(spark, "visits", (9, "0", "0", None, 2, 90)))
    tables = sources_df, visits_df, locations_df, make_df(spark, "well_pollution")
    assert repairs.improvement_plan(*tables).count() == 2
    first_visit_plan_df = repairs.improvement_plan(
        *tables, long_queue=10, first_visit_only=True
    )
    assert_rows(
        first_visit_plan_df.select("improvements"), [("Install 3 taps nearby",)]
    )


def test_coverage_accumulates_people_served_in_priority_order(spark):
    sources_df, visits_df, _ = make_site_tables(
        spark,
        ("river", 0, 10),
        ("shared_tap", 29, 500),
        ("shared_tap", 30, 30),
        ("river", 0, None),
    )
    assert_rows(
        repairs.repair_priority_coverage(
            sources_df, visits_df, make_df(spark, "well_pollution")
        ),
        [("2", 30, 1, 30, 75.0), ("0", 10, 2, 40, 100.0), ("3", 0, 3, 40, 100.0)],
    )


def brute_force_components(numbers, max_gap):
    """Find connected components by pairwise comparison, linking numbers at most `max_gap` apart."""
    components = []
    for number in numbers:
        adjacent = [
            component
            for component in components
            if any(abs(number - n) <= max_gap for n in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ]
        components.append([number, *(n for component in adjacent for n in component)])
    return components


@pytest.mark.parametrize(
    ("max_gap", "min_sources"), [(10, 3), (0, 1), (3, 1), (40_000, 2)]
)
def test_clusters_match_connected_components(spark, max_gap, min_sources):
    rng = random.Random(max_gap)
    # Concentrate house numbers near the boundaries of the ranges used to partition each street.
    numbers_by_street = {
        street: [
            rng.choice([1, 2, 3, 9]) * 2**15 + rng.randint(-60, 60) for _ in range(70)
        ]
        for street in ("mill road", "öd lane")
    }
    numbers_by_street["exact gap"] = [
        2**15 - 1,
        2**15 - 1 + max_gap,
        2**20 - max_gap,
        2**20,
    ] * 2
    broken_taps = [
        ("tap_in_home_broken", 0, 2, f"{number} {street.title()}")
        for street, numbers in numbers_by_street.items()
        for number in numbers
    ]
    assert_rows(
        repairs.broken_tap_clusters(
            *make_site_tables(spark, *broken_taps), max_gap, min_sources
        ),
        [
            (
                None,
                None,
                street,
                min(component),
                max(component),
                len(component),
                2 * len(component),
            )
            for street, numbers in numbers_by_street.items()
            for component in brute_force_components(numbers, max_gap)
            if len(component) >= min_sources
        ],
    )


def test_work_packages_are_ordered_by_street_and_split_by_repair_type(spark):
    addresses = [
        "by the bridge",
        "10 Mill Road",
        "9 MILL ROAD",
        "70 Ash Lane",
        "8 Mill Road",
    ]
    source_types = ["river"] * 4 + ["tap_in_home_broken"]
    tables = (
        make_df(
            spark,
            "water_source",
            *((str(n), source_type) for n, source_type in enumerate(source_types)),
        ),
        make_df(spark, "visits", *((n, str(n), str(n), None, 1) for n in range(5))),
        make_df(
            spark,
            "locations",
            *((str(n), address) for n, address in enumerate(addresses)),
        ),
        make_df(spark, "well_pollution"),
    )
    assert_rows(
        repairs.repair_work_packages(*tables, stops=3).select(
            "package_no", "stop_no", "address"
        ),
        [
            (1, 1, "70 Ash Lane"),
            (1, 2, "9 MILL ROAD"),
            (1, 3, "10 Mill Road"),
            (2, 1, "by the bridge"),
            (1, 1, "8 Mill Road"),
        ],
    )
    with pytest.raises(ValueError, match="at least one stop"):
        repairs.repair_work_packages(*tables, stops=0)
