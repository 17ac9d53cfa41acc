"""Approximate visit metrics, using sketches that are far cheaper than an exact count or sort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from standpipe.functions.dates import month_start, weekday_name, weekday_number
from standpipe.functions.sketches import hll_sketch_agg
from standpipe.operators.shaping import count_by
from standpipe.sources.schemas import select_declared_columns

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _join_dated_visits_to_provinces(
    visits: DataFrame, locations: DataFrame
) -> DataFrame:
    provinces = locations.select("location_id", "province_name")
    dated_visits = select_declared_columns(visits, "visits").filter(
        col("time_of_record").isNotNull()
    )
    return dated_visits.join(provinces, "location_id")


def queue_percentiles_approx(
    visits: DataFrame, locations: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate queue time percentiles per province and weekday, within `1 / accuracy` in rank."""
    estimates = percentile_approx(
        "time_in_queue", list(_PERCENTILES.values()), accuracy
    )
    return (
        _join_dated_visits_to_provinces(
            visits.filter(col("time_in_queue") > 0), locations
        )
        .groupBy("province_name", weekday_number("time_of_record").alias("weekday"))
        .agg(count("*").alias("n_visits"), estimates.alias("estimates"))
        .select(
            "province_name",
            weekday_name("weekday").alias("day_of_week"),
            "n_visits",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )


def survey_coverage_approx(visits: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimate distinct sources, surveyors and cumulative sources per province and month."""
    monthly_sketches = (
        _join_dated_visits_to_provinces(visits, locations)
        .groupBy("province_name", month_start("time_of_record").alias("month"))
        .agg(
            count("*").alias("n_visits"),
            hll_sketch_agg("source_id").alias("sources"),
            hll_sketch_agg("assigned_employee_id").alias("surveyors"),
        )
    )
    cumulative_sketch = hll_union_agg("sources").over(
        Window.partitionBy("province_name").orderBy("month")
    )
    return monthly_sketches.select(
        "province_name",
        "month",
        "n_visits",
        hll_sketch_estimate("sources").alias("approx_sources"),
        hll_sketch_estimate("surveyors").alias("approx_surveyors"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_sources_to_date"),
    )


def most_visited_sources_approx(visits: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the sources that account for at least `1 / one_in` of all visits.

    The counts are exact. Partial aggregation reduces a hot key to one row per task, and no single
    task has to merge the summaries of all the others.
    """
    counts = count_by(visits.select("source_id").dropna(), "approx_visits", "source_id")
    with_total = counts.withColumn(
        "total_visits", counts.agg(F.sum("approx_visits")).scalar()
    )
    return with_total.filter(col("approx_visits") * one_in >= col("total_visits"))
