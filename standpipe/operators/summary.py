"""Summary metrics for the final report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, min_by, struct, when

from standpipe.functions.dates import weekday_name
from standpipe.functions.ratios import percentage
from standpipe.functions.text import is_one_of
from standpipe.functions.water import (
    BROKEN_HOME_TAP,
    CLEAN,
    HOME_TAP,
    SHARED_TAP,
    WELL,
    is_source_type,
    people_served,
)
from standpipe.operators.places import rural_share
from standpipe.operators.queues import extract_queue_slots
from standpipe.operators.shaping import combine_single_rows
from standpipe.operators.wells import fix_pollution_results


def survey_summary(
    sources: DataFrame, visits: DataFrame, locations: DataFrame, well_tests: DataFrame
) -> DataFrame:
    """Summarize the rural share, access by source type, clean wells and queue times in one row."""
    # Treat each queue as an hourly aggregate of one, so visits are grouped only once, by weekday.
    queues = extract_queue_slots(visits.filter(col("time_in_queue") != 0)).withColumn(
        "queues", lit(1)
    )
    return survey_summary_from_hourly(sources, queues, locations, well_tests)


def survey_summary_from_hourly(
    sources: DataFrame,
    hourly_queues: DataFrame,
    locations: DataFrame,
    well_tests: DataFrame,
    location_weight_col: str | None = None,
) -> DataFrame:
    """Build the `survey_summary` from the output of `aggregate_hourly_queues` instead of visits.

    If `locations` is pre-aggregated by type, pass its count column as `location_weight_col`.
    """
    rural = rural_share(locations, location_weight_col)
    return combine_single_rows(
        rural,
        _summarise_access(sources),
        _summarise_clean_wells(well_tests),
        _summarise_queues(hourly_queues),
    )


def _summarise_access(sources: DataFrame) -> DataFrame:
    total_people = people_served()
    home_tap_people = people_served(is_source_type(HOME_TAP, BROKEN_HOME_TAP))
    people_per_shared_tap = when(
        is_source_type(SHARED_TAP), col("number_of_people_served")
    )
    return sources.agg(
        percentage(people_served(is_source_type(SHARED_TAP)), total_people).alias(
            "pct_shared_tap"
        ),
        percentage(home_tap_people, total_people).alias("pct_home_tap"),
        percentage(people_served(is_source_type(WELL)), total_people).alias("pct_well"),
        percentage(
            people_served(is_source_type(BROKEN_HOME_TAP)), home_tap_people
        ).alias("pct_home_broken"),
        avg(people_per_shared_tap).alias("people_per_shared_tap"),
    )


def _summarise_clean_wells(well_tests: DataFrame) -> DataFrame:
    n_clean = count_if(is_one_of("results", CLEAN))
    pct_clean = percentage(n_clean, count("*"))
    return fix_pollution_results(well_tests).agg(pct_clean.alias("pct_wells_clean"))


def _summarise_queues(hourly_queues: DataFrame) -> DataFrame:
    weekday_totals = (
        hourly_queues.filter(col("queues") > 0)
        .groupBy("weekday")
        .agg(F.sum("minutes").alias("minutes"), F.sum("queues").alias("queues"))
    )
    avg_queue_time = col("minutes") / col("queues")

    def min_weekday_by(metric: Column) -> Column:
        sort_key = when(col("weekday").isNotNull(), struct(metric, "weekday"))
        return weekday_name(min_by("weekday", sort_key))

    return weekday_totals.agg(
        (F.sum("minutes") / F.sum("queues")).alias("avg_queue_time"),
        min_weekday_by(-avg_queue_time).alias("longest_queue_day"),
        min_weekday_by(avg_queue_time).alias("shortest_queue_day"),
    )
