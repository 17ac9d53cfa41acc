"""Incremental queue metrics, aggregated by hour, by town and day, and by month."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, to_date, try_divide

from standpipe.functions.dates import hour_label, month_start, weekday_name
from standpipe.functions.ratios import rounded_mean
from standpipe.functions.water import LONG_QUEUE_MINUTES, is_first_visit, queue_minutes
from standpipe.operators.queues import extract_queue_slots
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import TableLayout, Outputs
from standpipe.streaming.batches import BatchKeys, StaticLookupTable, run_stream
from standpipe.streaming.sinks import UpsertSink

# Both tables store the count and sum so that the mean can be updated for late-arriving visits.
_DAILY_TOWN_QUEUES_SCHEMA = """visit_date date, province_name string, town_name string, n_visits bigint,
    n_first_visits bigint, n_long_queues bigint, avg_queue_time double,
    n_queued bigint, queued_minutes bigint"""
_MONTHLY_QUEUE_TOTALS_SCHEMA = """location_id string, month date, n_visits bigint, n_queued bigint,
    avg_queue_time double, max_queue_time int, queued_minutes bigint"""


def stream_queue_pivot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the count, mean and max of queue times per weekday and hour in `live_queue_pivot`.

    There are at most 168 groups (hours in a week), so Spark's state store stays bounded.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    table = Outputs(spark, output_dir).table("live_queue_pivot")
    hourly_metrics = (
        extract_queue_slots(inputs.stream("visits", table))
        .dropna()
        .groupBy("weekday", "hour")
        .agg(
            weekday_name("weekday").alias("day_of_week"),
            hour_label(col("hour")).alias("hour_of_day"),
            count("*").alias("n_visits"),
            rounded_mean("minutes").alias("average_queue_time"),
            F.max("minutes").alias("max_queue_time"),
        )
        .drop("weekday", "hour")
    )
    table.create(TableLayout(hourly_metrics.schema))

    def write_batch(metrics: DataFrame, _batch_id: str) -> None:
        # Rewrite replayed micro-batches too, because Spark only saves state when the batch executes.
        table.replace(metrics.repartition(1))

    return run_stream(
        inputs, hourly_metrics, table, write_batch, every, output_mode="complete"
    )


STREAM_QUEUE_PIVOT_SQL = """
SELECT dayname(time_of_record) AS day_of_week, strftime(time_of_record, '%H:00') AS hour_of_day,
       count(*) AS n_visits, round(avg(time_in_queue))::BIGINT AS average_queue_time,
       max(time_in_queue) AS max_queue_time
FROM visits WHERE time_of_record IS NOT NULL AND time_in_queue <> 0 GROUP BY ALL
"""


def _queue_aggregates() -> list[Column]:
    return [
        count("*").alias("n_visits"),
        count(queue_minutes()).alias("n_queued"),
        F.sum(queue_minutes()).alias("queued_minutes"),
    ]


def _sum_queue_totals(
    totals: DataFrame, key: Sequence[str], more: Sequence[Column]
) -> DataFrame:
    """Sum partial `_queue_aggregates` results by key and recompute the mean queue time."""
    return totals.groupBy(*key).agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_visits", "n_queued", "queued_minutes")
        ),
        try_divide(F.sum("queued_minutes"), F.sum("n_queued")).alias("avg_queue_time"),
        *more,
    )


def stream_daily_town_queues(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    long_queue: int = LONG_QUEUE_MINUTES,
) -> DataFrame:
    """Maintain visit and long-queue metrics per town and day in `daily_town_queues`.

    Late-arriving visits are always included.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    outputs = Outputs(spark, output_dir)
    table = outputs.table("daily_town_queues")
    visits_stream = inputs.stream("visits", table)
    locations_lookup = StaticLookupTable(inputs, "locations", "location_id", table)
    key = ["visit_date", "province_name", "town_name"]
    sink = UpsertSink(table, _DAILY_TOWN_QUEUES_SCHEMA, key)
    count_aggregates = [
        F.sum(name).alias(name) for name in ("n_first_visits", "n_long_queues")
    ]

    def write_batch(visits: DataFrame, batch_id: str) -> None:
        daily_totals = (
            visits.join(
                locations_lookup.narrow(BatchKeys(visits, ["location_id"])),
                "location_id",
            )
            .groupBy(key)
            .agg(
                *_queue_aggregates(),
                avg(queue_minutes()).alias("avg_queue_time"),
                count_if(is_first_visit()).alias("n_first_visits"),
                count_if(col("time_in_queue") >= long_queue).alias("n_long_queues"),
            )
        )
        sink.merge(
            daily_totals,
            partial(_sum_queue_totals, key=key, more=count_aggregates),
            batch_id,
        )

    dated_visits = (
        visits_stream.filter(col("time_of_record").isNotNull())
        .withColumn("visit_date", to_date("time_of_record"))
        .select("visit_date", "location_id", "visit_count", "time_in_queue")
    )
    return run_stream(inputs, dated_visits, sink.table, write_batch, every).drop(
        "n_queued", "queued_minutes"
    )


STREAM_DAILY_TOWN_QUEUES_SQL = """
SELECT time_of_record::DATE AS visit_date, province_name, town_name, count(*) AS n_visits,
       count(*) FILTER (visit_count = 1) AS n_first_visits,
       count(*) FILTER (time_in_queue >= 30) AS n_long_queues,
       avg(time_in_queue) FILTER (time_in_queue <> 0) AS avg_queue_time
FROM visits JOIN locations USING (location_id) WHERE time_of_record IS NOT NULL GROUP BY ALL
"""


def merge_queue_totals(visits: DataFrame, outputs: Outputs, batch: str) -> DataFrame:
    """Merge a batch of visits into `monthly_queue_totals`, skipping it if already committed.

    Reads only the month partitions present in the batch. Returns the updated table.
    """
    key = ["location_id", "month"]
    sink = UpsertSink(
        outputs.table("monthly_queue_totals"),
        _MONTHLY_QUEUE_TOTALS_SCHEMA,
        key,
        ["month"],
    )
    monthly_totals = visits.groupBy(
        "location_id", month_start("time_of_record").alias("month")
    ).agg(
        *_queue_aggregates(),
        avg(queue_minutes()).alias("avg_queue_time"),
        F.max(queue_minutes()).alias("max_queue_time"),
    )
    max_queue_time = F.max("max_queue_time").alias("max_queue_time")
    sink.merge(
        monthly_totals,
        partial(_sum_queue_totals, key=key, more=[max_queue_time]),
        batch,
    )
    return sink.table.read().drop("queued_minutes")


def queue_totals_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Merge one batch of visits into the stored monthly queue metrics per location.

    `data_dir` must contain only that batch. The batch ID is `batch`, or a fingerprint of the input
    files by default, so resubmitting a batch is idempotent.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    return merge_queue_totals(
        inputs.visits, Outputs(spark, output_dir), batch or inputs.fingerprint("visits")
    )


QUEUE_TOTALS_REFRESH_SQL = """
SELECT location_id, date_trunc('month', time_of_record)::DATE AS month, count(*) AS n_visits,
       count(wait) AS n_queued, avg(wait) AS avg_queue_time, max(wait) AS max_queue_time
FROM (SELECT *, nullif(time_in_queue, 0) AS wait FROM visits) GROUP BY ALL
"""
