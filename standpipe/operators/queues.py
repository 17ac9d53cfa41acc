"""Visit and queue analysis: wait times, peak periods and tanker scheduling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    hour,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    months_between,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from standpipe.functions.dates import (
    WEEKDAYS,
    date_label,
    hour_label,
    month_start,
    weekday_name,
    weekday_number,
)
from standpipe.functions.ratios import rounded_mean, rounded_ratio, sum_or_zero
from standpipe.functions.water import (
    LONG_QUEUE_MINUTES,
    SHARED_TAP,
    is_source_type,
    valid_queue_minutes,
    queue_minutes,
)
from standpipe.operators.register import deduplicate_sources, enrich_sources
from standpipe.operators.shaping import union_by_name
from standpipe.operators.skew import salted_sort
from standpipe.operators.windows import SortedSlices, find_state_runs
from standpipe.sources.scratch import materialize

# Queue time, in minutes, above which a queue is considered extreme.
EXTREME_QUEUE_MINUTES = 500


def long_queue_visits(
    visits: DataFrame, minutes: int = EXTREME_QUEUE_MINUTES
) -> DataFrame:
    """Return the visits with a queue time greater than `minutes`."""
    return visits.filter(col("time_in_queue") > minutes)


def visit_date_labels(visits: DataFrame) -> DataFrame:
    """Return each visit's id and formatted date."""
    return visits.select("record_id", date_label("time_of_record").alias("date_label"))


def survey_duration(visits: DataFrame) -> DataFrame:
    """Return one row with the first and last timestamps and the calendar days between them."""
    start = F.min("time_of_record")
    end = F.max("time_of_record")
    return visits.agg(
        start.alias("start_date"),
        end.alias("end_date"),
        datediff(end, start).alias("survey_duration_in_days"),
    )


def extract_queue_slots(visits: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each visit's `weekday` number, `hour` and queue `minutes` (null for no queue)."""
    return visits.select(
        weekday_number("time_of_record").alias("weekday"),
        hour("time_of_record").alias("hour"),
        queue_minutes().alias("minutes"),
        *extra_cols,
    )


def avg_queue_time(visits: DataFrame) -> DataFrame:
    """Return one row with the mean queue time over visits that had a queue."""
    return visits.agg(avg(queue_minutes()).alias("average_queue_time"))


def _average_queue_time_by(
    visits: DataFrame, group_col: str, label: Column
) -> DataFrame:
    means = (
        extract_queue_slots(visits)
        .groupBy(group_col)
        .agg(rounded_mean("minutes").alias("mean"))
    )
    return means.orderBy(group_col).select(
        label, col("mean").alias("average_queue_time")
    )


def queue_by_weekday(visits: DataFrame) -> DataFrame:
    """Return the rounded mean queue time per weekday, from Monday to Sunday."""
    return _average_queue_time_by(
        visits, "weekday", weekday_name("weekday").alias("day_of_week")
    )


def queue_by_hour(visits: DataFrame) -> DataFrame:
    """Return the rounded mean queue time per hour of the day; null for an hour without queues."""
    return _average_queue_time_by(
        visits, "hour", hour_label(col("hour")).alias("hour_of_day")
    )


def aggregate_hourly_queues(visits: DataFrame) -> DataFrame:
    """Aggregate `visits`, visits with `queues` and total queue `minutes` per `weekday` and `hour`.

    All weekday and hourly queue reports can be derived from these 168 buckets, and the survey
    duration from their `earliest` and `latest` timestamps.
    """
    return (
        extract_queue_slots(visits, "time_of_record")
        .groupBy("weekday", "hour")
        .agg(
            count("*").alias("visits"),
            count("minutes").alias("queues"),
            F.sum("minutes").alias("minutes"),
            F.min("time_of_record").alias("earliest"),
            F.max("time_of_record").alias("latest"),
        )
    )


def record_times_from_hourly(hourly_stats: DataFrame) -> DataFrame:
    """Return each hourly bucket's first and last `time_of_record`, for `survey_duration`."""
    return hourly_stats.select(
        explode(array("earliest", "latest")).alias("time_of_record")
    )


def queue_report(visits: DataFrame) -> DataFrame:
    """Report visit count and mean queue time overall, then by weekday and by hour, in one scan."""
    return queue_report_from_hourly(aggregate_hourly_queues(visits))


def queue_report_from_hourly(hourly_stats: DataFrame) -> DataFrame:
    """Build `queue_report` from the output of `aggregate_hourly_queues`."""
    total_minutes = F.sum("minutes")
    n_queues = F.sum("queues")

    def aggregate_level(
        name: str, keys: list[str], bucket: Column, mean: Column
    ) -> DataFrame:
        return hourly_stats.groupBy(keys).agg(
            lit(name).alias("level"),
            bucket.alias("bucket"),
            sum_or_zero("visits").alias("n_visits"),
            mean.cast("double").alias("average_queue_time"),
        )

    report = union_by_name(
        aggregate_level("overall", [], lit("all"), try_divide(total_minutes, n_queues)),
        aggregate_level(
            "weekday",
            ["weekday"],
            weekday_name("weekday"),
            rounded_ratio(total_minutes, n_queues),
        ),
        aggregate_level(
            "hour",
            ["hour"],
            hour_label(col("hour")),
            rounded_ratio(total_minutes, n_queues),
        ),
    )
    level_order = array_position(lit(["overall", "weekday", "hour"]), col("level"))
    return report.orderBy(level_order, "weekday", "hour").drop("weekday", "hour")


def queue_pivot(visits: DataFrame) -> DataFrame:
    """Pivot the rounded mean queue time to a row per hour with queues and a column per weekday."""
    return queue_pivot_from_hourly(
        aggregate_hourly_queues(visits.filter(col("time_in_queue") != 0))
    )


def queue_pivot_from_hourly(hourly_stats: DataFrame) -> DataFrame:
    """Build `queue_pivot` from the output of `aggregate_hourly_queues`."""
    sunday_first = [WEEKDAYS[-1], *WEEKDAYS[:-1]]
    mean = rounded_ratio(col("minutes"), col("queues"))
    weekday_means = [
        F.max(when(col("weekday") == WEEKDAYS.index(day), mean)).alias(day.lower())
        for day in sunday_first
    ]
    pivoted = hourly_stats.filter(col("queues") > 0).groupBy("hour").agg(*weekday_means)
    return pivoted.orderBy("hour").select(
        hour_label(col("hour")).alias("hour_of_day"),
        *(day.lower() for day in sunday_first),
    )


def running_queue_average(visits: DataFrame) -> DataFrame:
    """Return each revisit with its location's running mean queue time, ordered by `visit_count`.

    Only revisits are averaged. Ties on `visit_count` share one mean, and zero waits are included.
    """
    revisits = visits.filter(col("visit_count") > 1).select(
        "record_id", "location_id", "time_of_record", "visit_count", "time_in_queue"
    )
    queue_time = col("time_in_queue")
    running_totals = SortedSlices(revisits, "location_id", "visit_count").sums_up_to(
        ["location_id"],
        "visit_count",
        minutes=queue_time,
        readings=queue_time.isNotNull().cast("int"),
    )
    mean = try_divide("minutes", "readings").alias("total_avg_queue_time")
    averaged = running_totals.select(
        "record_id", "location_id", "time_of_record", queue_time, mean
    )
    return salted_sort(averaged, "location_id", "time_of_record").drop("time_of_record")


def long_queue_spells(
    visits: DataFrame, long_queue: int = LONG_QUEUE_MINUTES, min_visits: int = 3
) -> DataFrame:
    """Find runs of at least `min_visits` consecutive visits with a long queue at a source.

    `ended` is the time of the next visit with a short queue, if any. Visits without a timestamp or
    a valid queue time are skipped, and duplicates count once.
    """
    is_long = (valid_queue_minutes() >= long_queue).alias("is_long")
    readings = visits.select(
        "source_id", "time_of_record", "record_id", is_long
    ).dropna()
    return (
        find_state_runs(
            readings.distinct(), "source_id", "time_of_record", "record_id", "is_long"
        )
        .filter(col("is_long") & (col("n_rows") >= min_visits))
        .select("source_id", "started", "ended", col("n_rows").alias("n_visits"))
    )


def queue_standard_progress(
    sources: DataFrame,
    visits: DataFrame,
    locations: DataFrame,
    follow_ups: DataFrame,
    long_queue: int = LONG_QUEUE_MINUTES,
) -> DataFrame:
    """Count shared taps and people served per town and month, in total and within the queue target.

    A tap is counted from its first reading, and its last mean is forward-filled through months
    without readings. Only deltas are summed, which avoids cross joining taps with months.
    """
    town_keys = ["province_name", "town_name"]
    taps = enrich_sources(
        sources.filter(is_source_type(SHARED_TAP)), visits, locations
    ).select(
        "source_id",
        *town_keys,
        zeroifnull("number_of_people_served").cast("long").alias("people"),
    )
    # Both windows have only one row per month in each partition.
    prev_within = lag("within").over(Window.partitionBy("source_id").orderBy("month"))
    town_window = Window.partitionBy(*town_keys).orderBy("month")
    tap_delta = prev_within.isNull().cast("int")
    within_delta = col("within") - zeroifnull(prev_within)
    people_deltas = {
        "people_served": tap_delta * col("people"),
        "people_within": within_delta * col("people"),
    }
    deltas = {"n_taps": tap_delta, "n_within": within_delta, **people_deltas}
    monthly_deltas = materialize(
        _compute_monthly_compliance(visits, follow_ups, long_queue)
        .join(taps, "source_id")
        .withColumns(deltas)
        .groupBy(*town_keys, "month")
        .agg(
            count("*").alias("n_measured"),
            *(F.sum(name).alias(name) for name in deltas),
        )
    )
    end_month = add_months(monthly_deltas.agg(F.max("month")).scalar(), 1)
    months_to_next = months_between(
        coalesce(lead("month").over(town_window), end_month), "month"
    ).cast("int")
    return (
        monthly_deltas.withColumns(
            {name: F.sum(name).over(town_window) for name in deltas}
        )
        .withColumn("lasts", months_to_next)
        .withColumn("later", explode(sequence(lit(0), col("lasts") - 1)))
        .withColumn("month", add_months("month", col("later")))
        .withColumn(
            "n_measured", when(col("later") == 0, col("n_measured")).otherwise(0)
        )
        .select(*town_keys, "month", "n_taps", "n_measured", "n_within", *people_deltas)
    )


def _compute_monthly_compliance(
    visits: DataFrame, follow_ups: DataFrame, long_queue: int
) -> DataFrame:
    """Set `within` per source and month with readings: 1 if the mean is below `long_queue`, else 0."""

    def extract_readings(df: DataFrame, key: str) -> DataFrame:
        valid_df = df.filter(isnotnull("time_of_record") & (col("time_in_queue") >= 0))
        month = month_start("time_of_record").alias("month")
        return (
            valid_df.select(key, "source_id", month, "time_in_queue")
            .distinct()
            .drop(key)
        )

    is_within_target = F.sum("time_in_queue") < long_queue * count("*")
    return (
        union_by_name(
            extract_readings(visits, "record_id"),
            extract_readings(follow_ups, "follow_up_id"),
        )
        .groupBy("source_id", "month")
        .agg(is_within_target.cast("int").alias("within"))
    )


def tanker_schedule(
    visits: DataFrame,
    sources: DataFrame,
    locations: DataFrame,
    stops: int = 10,
    long_queue: int = LONG_QUEUE_MINUTES,
) -> DataFrame:
    """Per town and weekday, return the top shared taps by mean queue time, with their peak hour."""
    queued_visits = (
        visits.filter(col("time_of_record").isNotNull() & (col("time_in_queue") > 0))
        .select(
            "record_id",
            "source_id",
            "location_id",
            "time_in_queue",
            weekday_number("time_of_record").alias("weekday"),
            hour("time_of_record").alias("hour"),
        )
        .distinct()
    )
    route_keys = ["province_name", "town_name", "weekday"]
    hourly_stats = (
        queued_visits.join(
            locations.select("location_id", "province_name", "town_name"), "location_id"
        )
        .groupBy("source_id", *route_keys, "hour")
        .agg(F.sum("time_in_queue").alias("minutes"), count("*").alias("visits"))
        # At most 168 rows per source and town remain, so this join and the next sum share a shuffle.
        .join(
            deduplicate_sources(sources.filter(is_source_type(SHARED_TAP))),
            "source_id",
            "left_semi",
        )
    )
    busiest_then_earliest = struct(col("minutes") / col("visits"), -col("hour"))
    tap_stats = hourly_stats.groupBy("source_id", *route_keys).agg(
        (F.sum("minutes") / F.sum("visits")).alias("avg_queue_time"),
        F.sum("visits").alias("n_visits"),
        max_by("hour", busiest_then_earliest).alias("peak_hour"),
    )
    # Spark keeps only `stops` rows per route in each task before it shuffles for this window.
    rank_window = Window.partitionBy(route_keys).orderBy(
        desc("avg_queue_time"), "source_id"
    )
    return (
        tap_stats.filter(col("avg_queue_time") >= long_queue)
        .withColumn("stop_rank", row_number().over(rank_window))
        .filter(col("stop_rank") <= stops)
        .select(
            "province_name",
            "town_name",
            weekday_name("weekday").alias("day_of_week"),
            "stop_rank",
            "source_id",
            "avg_queue_time",
            "n_visits",
            "peak_hour",
        )
    )
