"""Tests for the register, access and country operators, with hand-computed expected values."""

from standpipe.operators import access, countries, register
from standpipe.sources.inputs import Inputs
from tests.support import assert_rows, make_df, collect_rows, collect_column


def test_tied_source_types_share_a_rank_and_leave_a_gap(spark):
    sources = make_df(
        spark, "water_source", ("1", "a", 9), ("2", "b", 9), ("3", "c", 5), ("4", "d")
    )
    assert_rows(
        register.rank_source_types(sources),
        [("a", 9, 1), ("b", 9, 1), ("c", 5, 3), ("d", None, 4)],
    )


def test_people_share_uses_given_population_or_surveyed_total(spark):
    sources = make_df(spark, "water_source", ("1", "river", 29), ("2", "well", 71))
    share_col = "percentage_people_per_source"
    assert collect_column(register.people_share_per_type(sources, 200), share_col) == [
        36,
        15,
    ]
    assert collect_column(register.people_share_per_type(sources, None), share_col) == [
        71,
        29,
    ]


def test_priority_breaks_ties_by_id_and_sorts_null_people_counts_last(spark):
    sources = [
        ("A", "well", None),
        ("b", "well", 5),
        ("C", "well", 5),
        ("C", "well", 5),
        ("D",),
    ]
    ranked = register.source_priority(make_df(spark, "water_source", *sources))
    expected = [("D", 1), ("C", 1), ("C", 2), ("b", 3), ("A", 4)]
    assert collect_rows(ranked, "source_id", "priority_rank") == expected


def test_source_location_comes_only_from_first_visit_with_lowest_record_id(spark):
    sources = make_df(
        spark, "water_source", ("kept",), ("kept",), ("astray",), ("revisited",)
    )
    visits = make_df(
        spark,
        "visits",
        (2, "L2", "kept", None, 1),
        (1, "L1", "kept", None, 1),
        (3, None, "astray", None, 1),
        (4, "L1", "astray", None, 1),
        (5, "L1", "revisited", None, 2),
    )
    enriched = register.enrich_sources(
        sources, visits, make_df(spark, "locations", ("L1",), ("L2",))
    )
    assert collect_rows(enriched, "source_id", "location_id") == [("kept", "L1")]


def test_share_is_zero_for_missing_type_and_null_for_zero_population(spark):
    people = spark.createDataFrame(
        [
            ("N", "Ford", "RIVER", 1),
            ("N", "Ford", "pond", 7),
            ("N", None, "well", None),
            (None, "Ford", "well", 5),
        ],
        "province_name string, town_name string, type_of_water_source string, "
        "number_of_people_served int",
    )
    assert_rows(
        access.regional_access_report(people),
        [
            ("province", "N", None, 8, 13, 0, 0, 0, 0, None),
            ("town", "N", "Ford", 8, 13, 0, 0, 0, 0, None),
            ("town", "N", None, 0, *[None] * 6),
        ],
    )


def test_broken_tap_share(spark):
    towns = spark.createDataFrame(
        [("N", "Ford", 29, 171), ("N", "Hill", 0, 0)],
        ["province_name", "town_name", "tap_in_home_broken", "tap_in_home"],
    )
    assert collect_column(access.broken_tap_share(towns), "pct_broken_taps") == [
        15,
        None,
    ]


def test_report_is_the_same_for_preaggregated_and_joined_rows(spark, odd_dir):
    tables = Inputs(spark, odd_dir).site_tables()
    assert_rows(
        access.regional_access_report(access.sum_people_by_town_and_type(*tables)),
        collect_rows(access.regional_access_report(access.combined_analysis(*tables))),
    )


def test_rural_access_change_and_country_population(spark):
    yearly_rows = [
        (2020, 2.25, 60.0),
        (2015, 1.5, 50.0),
        (2021, None, None),
        (2022, None, 70.0),
    ]
    access_df = make_df(
        spark, "global_water_access", *(("Aland", *row) for row in yearly_rows)
    )
    assert collect_column(countries.rural_access_change(access_df), "arc") == [
        None,
        10,
        None,
        None,
    ]
    assert collect_rows(countries.country_population(access_df, "ALAND")) == [
        ("Aland", 3750)
    ]
    assert collect_rows(countries.country_population(access_df, "Aland", 2015)) == [
        ("Aland", 1500)
    ]


def test_town_contaminant_rate_is_compared_with_national_rate(spark):
    ids = [str(n) for n in range(9)]
    well_tests = [
        *[("0", "Bacteria: E. coli", 9.0, "Contaminated: Biological")] * 2,
        *((n, "Clean bacteria: e. coli ", 9.0, "Clean") for n in "123"),
        *((n, "Clean, slight sediment", 0.0, "Clean") for n in "456"),
        ("7", "Clean", 9.0, "Clean"),
        ("8", "Bacteria: E. coli", None, "pending"),
    ]
    result = access.contaminants_by_town(
        make_df(spark, "water_source", *((n, "well") for n in ids)),
        make_df(spark, "visits", *((int(n), n, n, None, 1) for n in ids)),
        make_df(
            spark,
            "locations",
            *((n, None, None, "Ford" if n < "4" else "Hill") for n in ids)
        ),
        make_df(spark, "well_pollution", *well_tests),
    )
    assert_rows(result, [(None, "Ford", "bacteria: e. coli", 4, 4, 2, 2)])
