"""Water access metrics by province and town."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    when,
)

from standpipe.functions.ratios import percentage, rounded_percentage
from standpipe.functions.water import (
    BIOLOGICAL,
    BROKEN_HOME_TAP,
    CHEMICAL,
    CLEAN,
    HOME_TAP,
    LONG_QUEUE_MINUTES,
    RURAL,
    SHARED_TAP,
    SOURCE_TYPES,
    URBAN,
    WELL,
    is_first_visit,
    is_location_type,
    is_source_type,
    people_served,
)
from standpipe.operators.register import enrich_sources, join_visit_details
from standpipe.operators.shaping import count_by
from standpipe.operators.skew import null_safe_join, skew_join
from standpipe.operators.wells import get_well_contaminants
from standpipe.sources.scratch import materialize


def combined_analysis(
    sources: DataFrame,
    visits: DataFrame,
    locations: DataFrame,
    tests: DataFrame,
    paired: bool = False,
) -> DataFrame:
    """Join each first visit to its location, its source and any corrected test results."""
    return combined_analysis_from_details(
        join_visit_details(sources, visits, locations, tests, paired)
    )


def combined_analysis_from_details(details: DataFrame) -> DataFrame:
    """Build `combined_analysis` from the output of `join_visit_details`."""
    return details.filter(is_first_visit()).select(
        "type_of_water_source",
        "town_name",
        "province_name",
        "location_type",
        "number_of_people_served",
        "time_in_queue",
        "results",
    )


def sum_people_by_town_and_type(
    sources: DataFrame, visits: DataFrame, locations: DataFrame, tests: DataFrame
) -> DataFrame:
    """Sum the people served in `combined_analysis` by province, town and source type.

    Duplicate source rows and retests multiply the people served instead of fanning out the join.
    The pivots below return the same result for this table as for `combined_analysis`.
    """
    source_totals = sources.groupBy("source_id").agg(
        any_value("type_of_water_source").alias("type_of_water_source"),
        F.sum("number_of_people_served").alias("people"),
    )
    weighted = source_totals.join(
        count_by(tests, "n_tests", "source_id"), "source_id", "left"
    ).select(
        "source_id",
        "type_of_water_source",
        (col("people") * coalesce("n_tests", lit(1))).alias("people"),
    )
    first_visits = visits.filter(is_first_visit()).select("source_id", "location_id")
    return (
        skew_join(first_visits, weighted, "source_id")
        .join(
            locations.select("location_id", "province_name", "town_name"), "location_id"
        )
        .groupBy("province_name", "town_name", "type_of_water_source")
        .agg(F.sum("people").alias("number_of_people_served"))
    )


def _drop_null_provinces(df: DataFrame) -> DataFrame:
    return df.filter(col("province_name").isNotNull())


def _source_type_share_columns() -> list[Column]:
    return [
        rounded_percentage(
            people_served(is_source_type(source_type)), people_served()
        ).alias(source_type)
        for source_type in SOURCE_TYPES
    ]


def _pct_broken_taps() -> Column:
    broken = col(BROKEN_HOME_TAP)
    return rounded_percentage(broken, broken + col(HOME_TAP)).alias("pct_broken_taps")


def province_access_pivot(people: DataFrame) -> DataFrame:
    """Return the rounded percentage of people served by each source type, per province."""
    provinces = _drop_null_provinces(people).groupBy("province_name")
    return provinces.agg(*_source_type_share_columns()).orderBy("province_name")


def town_access_pivot(people: DataFrame) -> DataFrame:
    """Return the rounded percentage of people served by each source type, per province and town."""
    towns = _drop_null_provinces(people).groupBy("province_name", "town_name")
    return towns.agg(*_source_type_share_columns()).orderBy(
        "province_name", "town_name"
    )


def broken_tap_share(town_access: DataFrame) -> DataFrame:
    """Return broken home taps as a percentage of all home taps, per `town_access_pivot` row."""
    return town_access.select("province_name", "town_name", _pct_broken_taps())


def regional_access_report(people: DataFrame) -> DataFrame:
    """Combine the province and town pivots, adding people served and the broken home tap share."""
    group_cols = ["province_name", "town_name"]
    level = when(grouping("town_name") == 1, "province").otherwise("town")
    return (
        _drop_null_provinces(people)
        .groupingSets([group_cols, group_cols[:1]], *group_cols)
        .agg(
            level.alias("level"),
            people_served().alias("people_served"),
            *_source_type_share_columns(),
        )
        .select(
            "level", *group_cols, "people_served", *SOURCE_TYPES, _pct_broken_taps()
        )
    )


def urban_rural_access_gap(
    sources: DataFrame,
    visits: DataFrame,
    locations: DataFrame,
    tests: DataFrame,
    long_queue: int = LONG_QUEUE_MINUTES,
) -> DataFrame:
    """Return each province's rural and urban populations and the percentage with adequate water.

    Adequate sources are working home taps, shared taps with a short queue and wells whose tests
    were all clean.
    """
    is_adequate = (
        is_source_type(HOME_TAP)
        | (is_source_type(SHARED_TAP) & col("time_in_queue").between(0, long_queue - 1))
        | (is_source_type(WELL) & col("all_clean"))
    )
    is_rural = is_location_type(RURAL)
    is_urban = is_location_type(URBAN)

    def pct_adequate(in_area: Column) -> Column:
        return percentage(people_served(in_area & is_adequate), people_served(in_area))

    return (
        enrich_sources(sources, visits, locations, tests)
        .groupBy("province_name")
        .agg(
            people_served(is_rural).alias("rural_people"),
            people_served(is_urban).alias("urban_people"),
            pct_adequate(is_rural).alias("pct_rural_adequate"),
            pct_adequate(is_urban).alias("pct_urban_adequate"),
        )
    )


def well_contamination_by_region(
    sources: DataFrame, visits: DataFrame, locations: DataFrame, tests: DataFrame
) -> DataFrame:
    """Count each town's wells by worst test result, and the people served by unsafe wells."""
    verdict = col("verdict")
    return (
        enrich_sources(sources.filter(is_source_type(WELL)), visits, locations, tests)
        .groupBy("province_name", "town_name")
        .agg(
            count_if(verdict == BIOLOGICAL).alias("n_biological"),
            count_if(verdict == CHEMICAL).alias("n_chemical"),
            count_if(verdict == CLEAN).alias("n_clean"),
            count_if(verdict.isNull()).alias("n_unknown"),
            people_served(verdict != CLEAN).alias("people_at_risk"),
            percentage(count_if(verdict == CLEAN), count(verdict)).alias("pct_clean"),
        )
    )


def contaminants_by_town(
    sources: DataFrame, visits: DataFrame, locations: DataFrame, tests: DataFrame
) -> DataFrame:
    """Count affected wells per town and finding, and compare the count with the national rate.

    `expected_wells` is the national share of tested wells with the finding times the town's
    `n_tested`. `z_score` is the excess in standard deviations; above 3 it is rarely due to chance.
    """
    town_keys = ["province_name", "town_name"]
    wells = enrich_sources(
        sources.filter(is_source_type(WELL)), visits, locations, tests
    )
    tested_wells = materialize(
        wells.filter(isnotnull("verdict")).select("source_id", *town_keys)
    )
    findings = skew_join(tested_wells, get_well_contaminants(tests), "source_id")
    # Both windows run on aggregated data, with one row per town in each window partition.
    finding_counts = count_by(findings, "n_wells", *town_keys, "finding").withColumn(
        "all_wells", F.sum("n_wells").over(Window.partitionBy("finding"))
    )
    tested_counts = count_by(tested_wells, "n_tested", *town_keys).withColumn(
        "all_tested", F.sum("n_tested").over(Window.partitionBy())
    )
    rate = col("all_wells") / col("all_tested")
    expected = col("n_tested") * rate
    return null_safe_join(finding_counts, tested_counts, town_keys).select(
        *town_keys,
        "finding",
        "n_wells",
        "n_tested",
        expected.alias("expected_wells"),
        try_divide(col("n_wells") - expected, sqrt(expected * (1 - rate))).alias(
            "z_score"
        ),
    )
