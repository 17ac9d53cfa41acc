"""Jobs that analyze visits and queue times."""

from pyspark.sql import DataFrame, SparkSession

from standpipe.functions.water import LONG_QUEUE_MINUTES
from standpipe.operators import estimates, queues
from standpipe.operators.queues import EXTREME_QUEUE_MINUTES
from standpipe.plans.common_sql import ENRICHED_SOURCES_CTE
from standpipe.sources.inputs import Inputs

_AVG_QUEUE_TIME_EXPR = "avg(time_in_queue) FILTER (time_in_queue <> 0)"


def queue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average queue time overall, by day of week (Monday to Sunday) and by hour."""
    return queues.queue_report(Inputs(spark, data_dir).visits)


QUEUE_REPORT_SQL = f"""
SELECT * EXCLUDE (place) FROM (
    SELECT 'overall' AS level, 'all' AS bucket, count(*) AS n_visits,
           {_AVG_QUEUE_TIME_EXPR} AS average_queue_time, 0 AS place
    FROM visits
    UNION ALL
    SELECT 'weekday', dayname(time_of_record), count(*), round({_AVG_QUEUE_TIME_EXPR}),
           100 + coalesce(isodow(time_of_record), -1)
    FROM visits GROUP BY ALL
    UNION ALL
    SELECT 'hour', strftime(time_of_record, '%H:00'), count(*), round({_AVG_QUEUE_TIME_EXPR}),
           200 + coalesce(hour(time_of_record), -1)
    FROM visits GROUP BY ALL
) ORDER BY place
"""


def avg_queue_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average queue time, excluding visits with a queue time of zero."""
    return queues.avg_queue_time(Inputs(spark, data_dir).visits)


AVG_QUEUE_TIME_SQL = f"SELECT {_AVG_QUEUE_TIME_EXPR} AS average_queue_time FROM visits"


def queue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average queue time by day of week, sorted from Monday to Sunday."""
    return queues.queue_by_weekday(Inputs(spark, data_dir).visits)


QUEUE_BY_WEEKDAY_SQL = f"""
SELECT dayname(time_of_record) AS day_of_week, round({_AVG_QUEUE_TIME_EXPR})::BIGINT AS average_queue_time
FROM visits GROUP BY 1 ORDER BY min(isodow(time_of_record)) NULLS FIRST
"""


def queue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average queue time by hour of day."""
    return queues.queue_by_hour(Inputs(spark, data_dir).visits)


QUEUE_BY_HOUR_SQL = f"""
SELECT strftime(time_of_record, '%H:00') AS hour_of_day,
       round({_AVG_QUEUE_TIME_EXPR})::BIGINT AS average_queue_time
FROM visits GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def queue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the average queue time by hour and day of week, to show when tankers are needed."""
    return queues.queue_pivot(Inputs(spark, data_dir).visits)


QUEUE_PIVOT_SQL = """
PIVOT (
    SELECT strftime(time_of_record, '%H:00') AS hour_of_day,
           lower(dayname(time_of_record)) AS weekday, round(avg(time_in_queue))::BIGINT AS wait
    FROM visits WHERE time_in_queue <> 0 GROUP BY ALL
)
ON weekday IN ('sunday', 'monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday')
USING max(wait) ORDER BY hour_of_day NULLS FIRST
"""


def long_queue_visits(
    spark: SparkSession, data_dir: str, minutes: int = EXTREME_QUEUE_MINUTES
) -> DataFrame:
    """Return visits whose queue time exceeds `minutes`."""
    return queues.long_queue_visits(Inputs(spark, data_dir).visits, minutes)


LONG_QUEUE_VISITS_SQL = "FROM visits WHERE time_in_queue > 500"


def survey_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survey's start date, end date and duration in days."""
    return queues.survey_duration(Inputs(spark, data_dir).visits)


SURVEY_DURATION_SQL = """
SELECT min(time_of_record) AS start_date, max(time_of_record) AS end_date,
       (end_date::DATE - start_date::DATE)::INT AS survey_duration_in_days
FROM visits
"""


def visit_date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each visit's date as a readable label, such as '3 March 2024'."""
    return queues.visit_date_labels(Inputs(spark, data_dir).visits)


VISIT_DATE_LABELS_SQL = """
SELECT record_id, strftime(time_of_record, '%-d %B %Y') AS date_label FROM visits
"""


def running_queue_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running average queue time over each location's repeat visits."""
    return queues.running_queue_average(Inputs(spark, data_dir).visits)


RUNNING_QUEUE_AVERAGE_SQL = """
SELECT record_id, location_id, time_in_queue, avg(time_in_queue) OVER so_far AS total_avg_queue_time
FROM visits WHERE visit_count > 1
WINDOW so_far AS (PARTITION BY location_id ORDER BY visit_count RANGE UNBOUNDED PRECEDING)
"""


def long_queue_spells(
    spark: SparkSession,
    data_dir: str,
    long_queue: int = LONG_QUEUE_MINUTES,
    min_visits: int = 3,
) -> DataFrame:
    """Find runs of consecutive long-queue visits, to separate lasting shortages from spikes."""
    return queues.long_queue_spells(
        Inputs(spark, data_dir).visits, long_queue, min_visits
    )


LONG_QUEUE_SPELLS_SQL = """
WITH readings AS (
    SELECT *, time_in_queue >= 30 AS is_long,
           count(*) FILTER (NOT is_long) OVER backwards AS short_ones_to_come
    FROM (SELECT DISTINCT * FROM visits)
    WHERE source_id IS NOT NULL AND time_of_record IS NOT NULL AND time_in_queue BETWEEN 0 AND 1440
    WINDOW backwards AS (PARTITION BY source_id ORDER BY time_of_record DESC, record_id DESC)
)
SELECT source_id, min(time_of_record) AS started, min(time_of_record) FILTER (NOT is_long) AS ended,
       count(*) FILTER (is_long) AS n_visits
FROM readings GROUP BY source_id, short_ones_to_come HAVING n_visits >= 3
"""


def queue_standard_progress(
    spark: SparkSession, data_dir: str, long_queue: int = LONG_QUEUE_MINUTES
) -> DataFrame:
    """Count shared taps with queue times below `long_queue`, and their users, by town and month."""
    tables = ("water_source", "visits", "locations", "follow_up_visits")
    return queues.queue_standard_progress(
        *Inputs(spark, data_dir).tables(*tables), long_queue
    )


QUEUE_STANDARD_PROGRESS_SQL = f"""
WITH {ENRICHED_SOURCES_CTE},
taps AS (SELECT source_id, province_name, town_name, people FROM placed WHERE kind = 'shared_tap'),
means AS (
    SELECT source_id, date_trunc('month', time_of_record)::DATE AS read_in,
           avg(time_in_queue) AS wait
    FROM (SELECT DISTINCT record_id, source_id, time_of_record, time_in_queue FROM visits
          UNION ALL
          SELECT DISTINCT follow_up_id, source_id, time_of_record, time_in_queue
          FROM follow_up_visits)
    SEMI JOIN taps USING (source_id)
    WHERE time_of_record IS NOT NULL AND time_in_queue >= 0 GROUP BY ALL
),
months AS (
    SELECT source_id, unnest(generate_series(
        min(read_in), (SELECT max(read_in) FROM means), INTERVAL 1 MONTH))::DATE AS month
    FROM means GROUP BY source_id
)
SELECT province_name, town_name, month, count(*) AS n_taps,
       count(*) FILTER (read_in = month) AS n_measured, count(*) FILTER (wait < 30) AS n_within,
       sum(people)::BIGINT AS people_served, sum(if(wait < 30, people, 0))::BIGINT AS people_within
FROM months ASOF JOIN means ON months.source_id = means.source_id AND month >= read_in
JOIN taps ON taps.source_id = months.source_id
GROUP BY ALL
"""


def tanker_schedule(
    spark: SparkSession,
    data_dir: str,
    stops: int = 10,
    long_queue: int = LONG_QUEUE_MINUTES,
) -> DataFrame:
    """Schedule tanker stops at the busiest shared taps per town and day of week, at peak hour."""
    inputs = Inputs(spark, data_dir)
    return queues.tanker_schedule(
        inputs.visits, inputs.water_source, inputs.locations, stops, long_queue
    )


TANKER_SCHEDULE_SQL = """
WITH queued AS (
    SELECT DISTINCT record_id, province_name, town_name, dayname(time_of_record) AS day_of_week,
           source_id, hour(time_of_record)::INT AS hour, time_in_queue
    FROM visits JOIN water_source USING (source_id) JOIN locations USING (location_id)
    WHERE lower(type_of_water_source) = 'shared_tap'
      AND time_of_record IS NOT NULL AND time_in_queue > 0
),
taps AS (
    SELECT province_name, town_name, day_of_week, source_id, avg(time_in_queue) AS avg_queue_time,
           count(*) AS n_visits, first(hour ORDER BY hour_mean DESC, hour) AS peak_hour
    FROM (
        SELECT *, avg(time_in_queue) OVER (
            PARTITION BY province_name, town_name, day_of_week, source_id, hour
        ) AS hour_mean
        FROM queued
    )
    GROUP BY ALL HAVING avg_queue_time >= 30
)
SELECT province_name, town_name, day_of_week,
       row_number() OVER (
           PARTITION BY province_name, town_name, day_of_week
           ORDER BY avg_queue_time DESC, source_id
       )::INT AS stop_rank,
       source_id, avg_queue_time, n_visits, peak_hour
FROM taps QUALIFY stop_rank <= 10
"""


def queue_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate queue time percentiles by province and day of week, as averages hide the tail."""
    inputs = Inputs(spark, data_dir)
    return estimates.queue_percentiles_approx(inputs.visits, inputs.locations)


def survey_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sources, surveyors and cumulative sources by province and month."""
    inputs = Inputs(spark, data_dir)
    return estimates.survey_coverage_approx(inputs.visits, inputs.locations)


def most_visited_sources_approx(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters: sources with at least 1/`one_in` of visits, which skew queue averages."""
    return estimates.most_visited_sources_approx(Inputs(spark, data_dir).visits, one_in)


MOST_VISITED_SOURCES_APPROX_SQL = """
SELECT source_id, count(*) AS approx_visits, (SELECT count(source_id) FROM visits) AS total_visits
FROM visits WHERE source_id IS NOT NULL
GROUP BY source_id HAVING 1000 * count(*) >= (SELECT count(source_id) FROM visits)
"""
