"""Queries on the water source register: source types, people served and locations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    isnotnull,
    lit,
    min_by,
    rank,
    zeroifnull,
)

from standpipe.functions.ratios import rounded_percentage
from standpipe.functions.text import starts_with
from standpipe.functions.water import MAX_QUALITY_SCORE, is_first_visit, queue_minutes
from standpipe.operators.shaping import count_by
from standpipe.operators.skew import deduplicate_by_key, skew_join, skew_left_join
from standpipe.operators.wells import fix_pollution_results, get_worst_well_results
from standpipe.operators.windows import SortedSlices
from standpipe.sources.schemas import select_declared_columns

# The population of the surveyed country.
POPULATION = 27_000_000

SOURCE_COLUMNS = ("source_id", "type_of_water_source", "number_of_people_served")


def source_types(sources: DataFrame) -> DataFrame:
    """Return the distinct source types, including spelling variants."""
    return sources.select("type_of_water_source").distinct()


def source_id_counts(sources: DataFrame) -> DataFrame:
    """Count rows per source id, sorted by descending count."""
    # Nearly every count is 1, so also sort by id to spread the ties across partitions.
    return count_by(sources, "num", "source_id").orderBy(desc("num"), "source_id")


def total_people_served(sources: DataFrame) -> DataFrame:
    """Return a single row with the total number of people served by all sources."""
    return sources.agg(F.sum("number_of_people_served").alias("people_served"))


def source_type_report(sources: DataFrame, population: int = POPULATION) -> DataFrame:
    """Report source count, people served, population and survey shares, and rank per type."""
    people = col("people_served")
    total_surveyed = col("total_people_served")
    return (
        sources.groupBy("type_of_water_source")
        .agg(
            count("*").alias("count_of_sources"),
            F.sum("number_of_people_served").alias("people_served"),
            avg("number_of_people_served").alias("average_people_served"),
        )
        # Unpartitioned windows are safe here because there is only one row per type.
        .withColumn("total_people_served", F.sum(people).over(Window.partitionBy()))
        .withColumns(
            {
                "percentage_people_per_source": rounded_percentage(
                    people, lit(population)
                ),
                "pct_of_surveyed": rounded_percentage(people, total_surveyed),
                "rank_by_population": rank()
                .over(Window.orderBy(people.desc()))
                .cast("long"),
            }
        )
    )


def sources_per_type(sources: DataFrame) -> DataFrame:
    """Count sources per type, sorted by descending count."""
    counts = count_by(sources, "count_of_sources", "type_of_water_source")
    return counts.orderBy(desc("count_of_sources"), "type_of_water_source")


def avg_people_per_type(sources: DataFrame) -> DataFrame:
    """Return the average number of people served per source for each type."""
    return source_type_report(sources).select(
        "type_of_water_source", "average_people_served"
    )


def people_share_per_type(
    sources: DataFrame, population: int | None = POPULATION
) -> DataFrame:
    """Return the people served per type and their rounded percentage of `population`.

    If `population` is None, the surveyed total is used as the denominator.
    """
    if population is None:
        report = source_type_report(sources)
        share = col("pct_of_surveyed")
    else:
        report = source_type_report(sources, population)
        share = col("percentage_people_per_source")
    return report.select(
        "type_of_water_source",
        "people_served",
        share.alias("percentage_people_per_source"),
    ).orderBy(desc("percentage_people_per_source"), "type_of_water_source")


def rank_source_types(sources: DataFrame) -> DataFrame:
    """Rank source types by people served. Ties share a rank."""
    return source_type_report(sources).select(
        "type_of_water_source",
        col("people_served").alias("total_population_served"),
        "rank_by_population",
    )


def source_priority(sources: DataFrame) -> DataFrame:
    """Rank sources within each type by people served, descending, breaking ties by id."""
    sorted_sources = SortedSlices(
        sources.select(*SOURCE_COLUMNS),
        "type_of_water_source",
        desc("number_of_people_served"),
        "source_id",
    )
    ranked = sorted_sources.numbered(["type_of_water_source"], "priority_rank")
    return ranked.orderBy("type_of_water_source", "priority_rank")


def top_quality_taps(
    visits: DataFrame,
    scores: DataFrame,
    sources: DataFrame,
    score: int = MAX_QUALITY_SCORE,
) -> DataFrame:
    """Return home taps, working or broken, with one row per visit that rated them `score`."""
    taps = sources.filter(starts_with("type_of_water_source", "tap"))
    top_scores = scores.select("record_id", "subjective_quality_score").filter(
        col("subjective_quality_score") == score
    )
    return (
        visits.select("record_id", "source_id")
        .join(top_scores, "record_id")
        .join(taps, "source_id")
        .select(*sources.columns, "subjective_quality_score")
    )


def revisited_top_scores(
    scores: DataFrame, min_visit_count: int = 2, score: int = MAX_QUALITY_SCORE
) -> DataFrame:
    """Return top scores from revisits, which are suspect because only shared taps are revisited."""
    return scores.filter(
        (col("visit_count") >= min_visit_count)
        & (col("subjective_quality_score") == score)
    )


def join_visit_details(
    sources: DataFrame,
    visits: DataFrame,
    locations: DataFrame,
    well_tests: DataFrame,
    co_bucketed: bool = False,
) -> DataFrame:
    """Join visits to their source, location and well tests, giving one row per visit and test.

    `results` holds the corrected test result, or null for a source without tests.
    Set `co_bucketed` if sources and tests have matching, evenly sized buckets, so that they can be
    joined without a shuffle.
    """
    results = fix_pollution_results(well_tests).select("source_id", "results")
    # Drop null ids so both branches of the left join read the same rows and reuse one shuffle.
    valid_sources = sources.select(*SOURCE_COLUMNS).filter(isnotnull("source_id"))
    if co_bucketed:
        source_results = valid_sources.join(results, "source_id", "left")
    else:
        source_results = skew_left_join(valid_sources, results, "source_id")
    # Join locations last so that addresses are shuffled only once.
    return skew_join(
        select_declared_columns(visits, "visits"), source_results, "source_id"
    ).join(select_declared_columns(locations, "locations"), "location_id")


def deduplicate_sources(sources: DataFrame) -> DataFrame:
    """Return one row per source id."""
    return deduplicate_by_key(sources.select(*SOURCE_COLUMNS), "source_id")


def enrich_sources(
    sources: DataFrame,
    visits: DataFrame,
    locations: DataFrame,
    well_tests: DataFrame | None = None,
) -> DataFrame:
    """Join deduplicated sources to their first visit, its location and their worst well result.

    Only visits link a source to a location. If a source has several first visits, the one with the
    lowest record id is used. Sources with no first visit or an unknown location are dropped.
    The columns from `get_worst_well_results` are added only if `well_tests` is given.
    """
    first_visit_aggs = [
        min_by(name, "record_id").alias(name)
        for name in ("location_id", "time_of_record", "time_in_queue")
    ]
    first_visits = (
        visits.filter(is_first_visit()).groupBy("source_id").agg(*first_visit_aggs)
    )
    enriched = deduplicate_sources(sources).join(first_visits, "source_id")
    if well_tests is not None:
        enriched = enriched.join(
            get_worst_well_results(well_tests), "source_id", "left"
        )
    return enriched.join(select_declared_columns(locations, "locations"), "location_id")


def source_dossier(
    sources: DataFrame,
    visits: DataFrame,
    scores: DataFrame,
    locations: DataFrame,
    well_tests: DataFrame,
) -> DataFrame:
    """Build one summary row per source, visited or not. Duplicate rows in any input count once."""
    scored_visits = deduplicate_by_key(
        select_declared_columns(visits, "visits"), "record_id"
    ).join(
        deduplicate_by_key(
            scores.select("record_id", "subjective_quality_score"), "record_id"
        ),
        "record_id",
        "left",
    )
    visit_stats = scored_visits.groupBy("source_id").agg(
        count("*").alias("n_visits"),
        F.min("time_of_record").alias("first_seen"),
        F.max("time_of_record").alias("last_seen"),
        avg(queue_minutes()).alias("avg_queue_time"),
        avg("subjective_quality_score").alias("avg_score"),
    )
    # Look up locations separately so the join on location shuffles only id pairs, not full rows.
    source_locations = (
        visits.filter(is_first_visit())
        .groupBy("source_id")
        .agg(min_by("location_id", "record_id").alias("location_id"))
        .join(select_declared_columns(locations, "locations"), "location_id", "left")
    )
    return (
        deduplicate_sources(sources)
        .join(visit_stats, "source_id", "left")
        .join(get_worst_well_results(well_tests), "source_id", "left")
        .join(source_locations, "source_id", "left")
        .select(
            *SOURCE_COLUMNS,
            "location_id",
            "province_name",
            "town_name",
            zeroifnull("n_visits").alias("n_visits"),
            "first_seen",
            "last_seen",
            "avg_queue_time",
            "avg_score",
            "max_biological",
        )
    )
