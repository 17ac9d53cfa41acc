"""Determine the repairs each water source needs and prioritize the work."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    grouping,
    isnotnull,
    lag,
    lit,
    rank,
    regexp_replace,
    replace,
    when,
    zeroifnull,
)

from standpipe.functions.addresses import extract_house_number, extract_street_name
from standpipe.functions.ratios import percentage, sum_or_zero
from standpipe.functions.text import is_one_of, canonicalize_label
from standpipe.functions.water import (
    BIOLOGICAL,
    BROKEN_HOME_TAP,
    CHEMICAL,
    LONG_QUEUE_MINUTES,
    RIVER,
    SHARED_TAP,
    SOURCE_TYPES,
    WELL,
    is_first_visit,
    is_source_type,
    people_served,
)
from standpipe.operators.register import (
    deduplicate_sources,
    enrich_sources,
    join_visit_details,
)
from standpipe.operators.skew import skew_join
from standpipe.operators.wells import fix_pollution_results, get_worst_well_results
from standpipe.operators.windows import SortedSlices, group_sum, running_sum
from standpipe.sources.schemas import select_declared_columns

# Supported improvement types.
DRILL_WELL = "Drill well"
INSTALL_RO_FILTER = "Install RO filter"
INSTALL_UV_AND_RO_FILTER = "Install UV and RO filter"
INSTALL_N_TAPS = "Install N taps nearby"
INSTALL_TAPS = "Install taps nearby"
DIAGNOSE_INFRASTRUCTURE = "Diagnose local infrastructure"

_SITE_COLUMNS = (
    "address",
    "town_name",
    "province_name",
    "source_id",
    "type_of_water_source",
    "results",
)
_STREET_KEY_COLUMNS = ("province_name", "town_name", "street")
# Streets are clustered in sections of this many house numbers, then merged across sections.
_SECTION_LENGTH = 2**15


def taps_needed(long_queue: int = LONG_QUEUE_MINUTES) -> Column:
    """Return one new tap per full `long_queue` minutes of queue time, or null for shorter queues."""
    queue_time = col("time_in_queue")
    return when(queue_time >= long_queue, floor(queue_time / long_queue))


def improvement(
    result_col: str, long_queue: int = LONG_QUEUE_MINUTES, count_taps: bool = True
) -> Column:
    """Derive a source's improvement from its type, queue time and test result in `result_col`."""
    n_taps = taps_needed(long_queue)
    install_n_taps = replace(lit(INSTALL_N_TAPS), lit("N"), n_taps.cast("string"))
    install_filter = when(is_one_of(result_col, CHEMICAL), INSTALL_RO_FILTER).when(
        is_one_of(result_col, BIOLOGICAL), INSTALL_UV_AND_RO_FILTER
    )
    repair_by_type = {
        RIVER: DRILL_WELL,
        SHARED_TAP: when(
            n_taps.isNotNull(), install_n_taps if count_taps else INSTALL_TAPS
        ),
        BROKEN_HOME_TAP: DIAGNOSE_INFRASTRUCTURE,
        WELL: install_filter,
    }
    return coalesce(
        *(
            when(is_source_type(source_type), repair)
            for source_type, repair in repair_by_type.items()
        )
    )


def parse_improvement_type(improvement_col: str) -> Column:
    """Parse text into an `improvement` label without the tap count, or null if unrecognized."""
    without_tap_count = regexp_replace(improvement_col, r"(?i) [0-9]+ taps? ", " taps ")
    labels = (DRILL_WELL, INSTALL_RO_FILTER, INSTALL_UV_AND_RO_FILTER, INSTALL_TAPS)
    return canonicalize_label(without_tap_count, (*labels, DIAGNOSE_INFRASTRUCTURE))


def _join_site_details(
    sources: DataFrame,
    visits: DataFrame,
    locations: DataFrame,
    well_tests: DataFrame,
    first_visit_only: bool,
    co_bucketed: bool,
) -> DataFrame:
    selected_visits = visits.filter(is_first_visit()) if first_visit_only else visits
    return join_visit_details(
        sources, selected_visits, locations, well_tests, co_bucketed
    )


def source_site_details(
    sources: DataFrame,
    visits: DataFrame,
    locations: DataFrame,
    well_tests: DataFrame,
    first_visit_only: bool = False,
    co_bucketed: bool = False,
) -> DataFrame:
    """Return each source's address and corrected test result, with one row per visit and test."""
    sites = _join_site_details(
        sources, visits, locations, well_tests, first_visit_only, co_bucketed
    )
    return sites.select(*_SITE_COLUMNS)


def improvement_plan(
    sources: DataFrame,
    visits: DataFrame,
    locations: DataFrame,
    well_tests: DataFrame,
    long_queue: int = LONG_QUEUE_MINUTES,
    first_visit_only: bool = False,
    co_bucketed: bool = False,
) -> DataFrame:
    """Return `source_site_details` with each row's required improvement, or null if none."""
    sites = _join_site_details(
        sources, visits, locations, well_tests, first_visit_only, co_bucketed
    )
    return improvement_plan_from_details(sites, long_queue)


def improvement_plan_from_details(
    details: DataFrame, long_queue: int = LONG_QUEUE_MINUTES
) -> DataFrame:
    """Build the `improvement_plan` from the output of `join_visit_details`."""
    return details.select(
        *_SITE_COLUMNS, improvement("results", long_queue).alias("improvements")
    )


def _get_repairable_sources(sources: DataFrame) -> DataFrame:
    """Return the deduplicated sources whose type has an `improvement` defined."""
    return deduplicate_sources(
        sources.filter(is_source_type(RIVER, SHARED_TAP, BROKEN_HOME_TAP, WELL))
    )


def get_visits_requiring_repair(
    sources: DataFrame,
    visits: DataFrame,
    well_tests: DataFrame,
    long_queue: int = LONG_QUEUE_MINUTES,
) -> DataFrame:
    """Return the first visits that require a repair, with the source type and `improvement`.

    A visit appears once per contamination type found, regardless of duplicate source rows or
    repeated tests.
    """
    detected = [
        bool_or(is_one_of("results", result)) for result in (CHEMICAL, BIOLOGICAL)
    ]
    contaminations = (
        fix_pollution_results(well_tests)
        .groupBy("source_id")
        .agg(
            array(when(detected[0], CHEMICAL), when(detected[1], BIOLOGICAL)).alias(
                "found"
            )
        )
        .select("source_id", explode(array_compact("found")).alias("results"))
    )
    source_results = (
        _get_repairable_sources(sources)
        .select("source_id", "type_of_water_source")
        .join(contaminations, "source_id", "left")
    )
    return (
        skew_join(visits.filter(is_first_visit()), source_results, "source_id")
        .withColumn("improvement", improvement("results", long_queue))
        .filter(col("improvement").isNotNull())
        .drop("results")
    )


def assess_source_needs(
    sources: DataFrame,
    visits: DataFrame,
    well_tests: DataFrame,
    long_queue: int = LONG_QUEUE_MINUTES,
) -> DataFrame:
    """Return each source with its required improvement types (`needs`) and an `is_assessed` flag.

    A source is assessed if it has a first visit and a known type. Shared taps also require a valid
    queue time, and wells require a valid test.
    """
    needs = collect_set(parse_improvement_type("improvement")).alias("needs")
    source_needs = (
        get_visits_requiring_repair(sources, visits, well_tests, long_queue)
        .groupBy("source_id")
        .agg(needs)
    )
    has_queue_time = count_if(col("time_in_queue") >= 0) > 0
    visited = (
        visits.filter(is_first_visit())
        .groupBy("source_id")
        .agg(has_queue_time.alias("was_timed"))
    )
    has_required_data = (
        when(is_source_type(SHARED_TAP), col("was_timed"))
        .when(is_source_type(WELL), isnotnull("verdict"))
        .otherwise(is_source_type(*SOURCE_TYPES))
    )
    return (
        deduplicate_sources(sources)
        .join(visited, "source_id", "left")
        .join(get_worst_well_results(well_tests), "source_id", "left")
        .join(source_needs, "source_id", "left")
        .select(
            "source_id",
            coalesce("needs", array()).alias("needs"),
            (isnotnull("was_timed") & has_required_data)
            .eqNullSafe(True)
            .alias("is_assessed"),
        )
    )


def get_required_repairs(
    sources: DataFrame,
    visits: DataFrame,
    locations: DataFrame,
    well_tests: DataFrame,
    long_queue: int = LONG_QUEUE_MINUTES,
) -> DataFrame:
    """Return the distinct repairs identified on first visits, using the tracker's column names."""
    return (
        get_visits_requiring_repair(
            sources, select_declared_columns(visits, "visits"), well_tests, long_queue
        )
        .join(select_declared_columns(locations, "locations"), "location_id")
        .select(
            "source_id",
            "address",
            col("town_name").alias("town"),
            col("province_name").alias("province"),
            col("type_of_water_source").alias("source_type"),
            "improvement",
        )
        .distinct()
    )


def _get_sources_with_improvements(
    sources: DataFrame,
    visits: DataFrame,
    locations: DataFrame,
    well_tests: DataFrame,
    long_queue: int,
) -> DataFrame:
    """Return the `enrich_sources` rows that need repair, each with a single `improvement` type."""
    return (
        enrich_sources(sources, visits, locations, well_tests)
        .withColumn("improvement", improvement("verdict", long_queue, count_taps=False))
        .filter(col("improvement").isNotNull())
    )


def improvement_totals(
    sources: DataFrame,
    visits: DataFrame,
    locations: DataFrame,
    well_tests: DataFrame,
    long_queue: int = LONG_QUEUE_MINUTES,
) -> DataFrame:
    """Roll up sources, units and people served per improvement by town, province and country."""
    repairs = _get_sources_with_improvements(
        sources, visits, locations, well_tests, long_queue
    )
    units = when(is_source_type(SHARED_TAP), taps_needed(long_queue)).otherwise(1)
    town_totals = repairs.groupBy("province_name", "town_name", "improvement").agg(
        count("*").alias("n_sources"),
        F.sum(units).alias("n_units"),
        people_served().alias("people_served"),
    )
    level = (
        when(grouping("province_name") == 1, "country")
        .when(grouping("town_name") == 1, "province")
        .otherwise("town")
    )
    keys = ["improvement", "province_name", "town_name"]
    metric_cols = ("n_sources", "n_units", "people_served")
    return (
        town_totals.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in metric_cols))
        .select("level", "province_name", "town_name", "improvement", *metric_cols)
    )


def repair_work_packages(
    sources: DataFrame,
    visits: DataFrame,
    locations: DataFrame,
    well_tests: DataFrame,
    stops: int = 20,
    long_queue: int = LONG_QUEUE_MINUTES,
) -> DataFrame:
    """Batch the sources that need repair into work packages by town and improvement type.

    Each package holds up to `stops` sources, ordered by street and house number. Addresses that
    contain only directions sort last.
    """
    if stops < 1:
        raise ValueError(f"a package needs at least one stop, not {stops}")
    group_keys = ["province_name", "town_name", "improvement"]
    repairs = _get_sources_with_improvements(
        sources, visits, locations, well_tests, long_queue
    ).select(
        *group_keys,
        "source_id",
        "address",
        extract_street_name("address").alias("street"),
        extract_house_number("address").alias("house"),
    )
    sorted_repairs = SortedSlices(
        repairs, *group_keys, asc_nulls_last("street"), "house", "source_id"
    )
    row_index = col("number") - 1
    return sorted_repairs.numbered(group_keys, "number").select(
        *group_keys,
        (floor(row_index / stops) + 1).alias("package_no"),
        (row_index % stops + 1).alias("stop_no"),
        "source_id",
        "address",
    )


def repair_priority_coverage(
    sources: DataFrame,
    visits: DataFrame,
    well_tests: DataFrame,
    long_queue: int = LONG_QUEUE_MINUTES,
) -> DataFrame:
    """Rank the sources that need repair by people served, descending, with cumulative coverage."""
    max_queue_times = (
        visits.filter(is_first_visit() & (col("time_in_queue") >= long_queue))
        .groupBy("source_id")
        .agg(F.max("time_in_queue").alias("time_in_queue"))
    )
    sources_to_repair = (
        _get_repairable_sources(sources)
        .join(max_queue_times, "source_id", "left")
        .join(get_worst_well_results(well_tests), "source_id", "left")
        .filter(improvement("verdict", long_queue, count_taps=False).isNotNull())
        .select(
            "source_id",
            zeroifnull("number_of_people_served").cast("long").alias("people"),
        )
    )
    people = col("people")
    coverage = SortedSlices(sources_to_repair, people.desc(), "source_id").window(
        [],
        repair_order=running_sum(lit(1)),
        cumulative_people=running_sum(people),
        everyone=group_sum(people),
    )
    return coverage.select(
        "source_id",
        people.alias("people_served"),
        "repair_order",
        "cumulative_people",
        percentage(col("cumulative_people"), col("everyone")).alias("cumulative_pct"),
    )


def _priority_rank(people_col: str) -> Column:
    """Rank by `people_col`, descending. Unpartitioned, so meant for one row per province or town."""
    return rank().over(Window.orderBy(desc(people_col))).cast("long")


def river_drilling_priority(
    sources: DataFrame, visits: DataFrame, locations: DataFrame
) -> DataFrame:
    """Rank provinces by the number of people served by rivers."""
    river_people = people_served(is_source_type(RIVER))
    return (
        enrich_sources(sources, visits, locations)
        .groupBy("province_name")
        .agg(
            count_if(is_source_type(RIVER)).alias("n_rivers"),
            river_people.alias("river_people"),
            people_served().alias("total_people"),
            percentage(river_people, people_served()).alias("pct_river"),
        )
        .withColumn("priority_rank", _priority_rank("river_people"))
    )


def shared_tap_town_priority(
    sources: DataFrame,
    visits: DataFrame,
    locations: DataFrame,
    long_queue: int = LONG_QUEUE_MINUTES,
) -> DataFrame:
    """Rank towns by people served by shared taps, and count the new taps each town needs."""
    n_new_taps = taps_needed(long_queue)
    return (
        enrich_sources(sources.filter(is_source_type(SHARED_TAP)), visits, locations)
        .groupBy("province_name", "town_name")
        .agg(
            count("*").alias("n_taps"),
            people_served().alias("people_served"),
            count(n_new_taps).alias("n_long_queue"),
            sum_or_zero(n_new_taps).alias("taps_to_install"),
        )
        .withColumn("priority_rank", _priority_rank("people_served"))
    )


def broken_tap_clusters(
    sources: DataFrame,
    visits: DataFrame,
    locations: DataFrame,
    max_gap: int = 10,
    min_sources: int = 3,
) -> DataFrame:
    """Cluster broken home taps that are on the same street and at most `max_gap` house numbers apart.

    To avoid processing a whole street in one task, each section is clustered independently. Only
    the ranges near a section's boundaries, at most two, are then merged across sections.
    """
    first_number = col("first_number")
    houses = (
        enrich_sources(
            sources.filter(is_source_type(BROKEN_HOME_TAP)), visits, locations
        )
        .withColumns(
            {
                "street": extract_street_name("address"),
                "first_number": extract_house_number("address"),
            }
        )
        .filter(first_number.isNotNull())
        .groupBy(*_STREET_KEY_COLUMNS, "first_number")
        .agg(count("*").alias("n_sources"), people_served().alias("people_served"))
        .withColumns(
            {
                "last_number": first_number,
                "section": floor(first_number / _SECTION_LENGTH),
            }
        )
    )
    section_start = col("section") * _SECTION_LENGTH
    is_interior = (first_number - section_start >= max_gap) & (
        section_start + _SECTION_LENGTH - col("last_number") > max_gap
    )
    ranges = _merge_adjacent_ranges(houses, max_gap).withColumn(
        "section", when(is_interior, col("section"))
    )
    clusters = _merge_adjacent_ranges(ranges, max_gap).drop("section")
    return clusters.filter(col("n_sources") >= min_sources)


def _merge_adjacent_ranges(ranges: DataFrame, max_gap: int) -> DataFrame:
    """Merge house number ranges in the same street and section that are at most `max_gap` apart."""
    section_window = Window.partitionBy(*_STREET_KEY_COLUMNS, "section").orderBy(
        "first_number"
    )
    gap = col("first_number") - lag("last_number").over(section_window)
    return (
        ranges.withColumn("cluster", count_if(gap > max_gap).over(section_window))
        .groupBy(*_STREET_KEY_COLUMNS, "section", "cluster")
        .agg(
            F.min("first_number").alias("first_number"),
            F.max("last_number").alias("last_number"),
            F.sum("n_sources").alias("n_sources"),
            F.sum("people_served").alias("people_served"),
        )
        .drop("cluster")
    )
