"""Streaming jobs for visits: ingestion, long-queue alerts and the latest queue time per source."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    inline,
    isnull,
    lead,
    row_number,
    struct,
    when,
)

from standpipe.functions.dates import month_start
from standpipe.operators.queues import EXTREME_QUEUE_MINUTES, long_queue_visits
from standpipe.operators.register import deduplicate_sources
from standpipe.operators.skew import skew_join
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import TableLayout, Outputs
from standpipe.streaming.batches import BatchKeys, StaticLookupTable, cached, run_stream
from standpipe.streaming.sinks import InsertOnceSink, UpsertSink, append_batch

_REQUIRED_COLUMNS = (
    "location_id",
    "source_id",
    "time_of_record",
    "assigned_employee_id",
    "visit_count",
)
_ALERT_SCHEMA = """record_id bigint, source_id string, time_of_record timestamp_ntz, time_in_queue int,
    address string, town_name string, province_name string, number_of_people_served int"""
_READING_COLUMNS = ("record_id", "time_of_record", "time_in_queue")
_LATEST_VISIT_SCHEMA = """source_id string, record_id bigint, time_of_record timestamp_ntz,
    time_in_queue int, queue_change bigint,
    previous struct<record_id bigint, time_of_record timestamp_ntz, time_in_queue int>"""


def visit_rejection_reason() -> Column:
    """Return the first validation failure for a visit, or null if it is valid."""
    return coalesce(
        *(when(isnull(name), f"missing_{name}") for name in _REQUIRED_COLUMNS),
        when(col("visit_count") < 1, "visit_count_below_one"),
        when(col("time_in_queue") < 0, "negative_time_in_queue"),
    )


def stream_visit_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest field uploads: deduplicate valid visits, partition by month and quarantine the rest.

    Writes `ingested_visits` and `rejected_visits`. A duplicate falls in the same month as its
    original, so deduplication only reads IDs from the partitions present in the batch.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    outputs = Outputs(spark, output_dir)
    table = outputs.table("ingested_visits")
    visits_stream = inputs.stream("visits", table)
    flagged_visits = visits_stream.withColumn("reason", visit_rejection_reason())
    schema = f"{visits_stream.schema.toDDL()}, visit_month date"
    sink = InsertOnceSink(table, schema, ["record_id"], ["visit_month"])
    quarantine = outputs.table("rejected_visits").create(
        TableLayout(flagged_visits.schema)
    )

    def write_batch(visits: DataFrame, batch_id: str) -> None:
        append_batch(quarantine, visits.filter(col("reason").isNotNull()), batch_id)
        valid_visits = visits.filter(col("reason").isNull()).drop("reason").distinct()
        sink.insert(
            valid_visits.withColumn("visit_month", month_start("time_of_record")),
            batch_id,
        )

    return run_stream(inputs, flagged_visits, sink.table, write_batch, every)


STREAM_VISIT_INGEST_SQL = """
SELECT DISTINCT *, date_trunc('month', time_of_record)::DATE AS visit_month
FROM visits
WHERE COLUMNS(['location_id', 'source_id', 'time_of_record', 'assigned_employee_id']) IS NOT NULL
  AND visit_count >= 1 AND coalesce(time_in_queue, 0) >= 0
"""


def stream_long_queue_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    minutes: int = EXTREME_QUEUE_MINUTES,
) -> DataFrame:
    """Write one alert per extreme queue to `long_queue_alerts`, with location and source details."""
    inputs = Inputs(spark, data_dir, check_every_file=True)
    outputs = Outputs(spark, output_dir)
    table = outputs.table("long_queue_alerts")
    visits_stream = inputs.stream("visits", table).select(
        "source_id", "location_id", *_READING_COLUMNS
    )
    sources_lookup = StaticLookupTable(inputs, "water_source", "source_id", table)
    locations_lookup = StaticLookupTable(inputs, "locations", "location_id", table)
    sink = InsertOnceSink(table, _ALERT_SCHEMA, ["record_id"])

    def write_batch(visits: DataFrame, batch_id: str) -> None:
        with cached(visits.distinct()) as alerts:
            sources = deduplicate_sources(
                sources_lookup.narrow(BatchKeys(alerts, ["source_id"]))
            )
            locations = locations_lookup.narrow(BatchKeys(alerts, ["location_id"]))
            enriched_alerts = skew_join(alerts, sources, "source_id", "left")
            sink.insert(
                enriched_alerts.join(locations, "location_id", "left"), batch_id
            )

    return run_stream(
        inputs,
        long_queue_visits(visits_stream, minutes),
        sink.table,
        write_batch,
        every,
    )


STREAM_LONG_QUEUE_ALERTS_SQL = """
SELECT DISTINCT record_id, source_id, time_of_record, time_in_queue,
       address, town_name, province_name, number_of_people_served
FROM visits LEFT JOIN locations USING (location_id) LEFT JOIN water_source USING (source_id)
WHERE time_in_queue > 500
"""


def get_latest_visits(readings: DataFrame) -> DataFrame:
    """Return each source's latest reading, the `previous` one and the change in queue time."""
    recency_window = Window.partitionBy("source_id").orderBy(
        desc("time_of_record"), desc("record_id")
    )
    # Spark keeps only two rows per source in each task before it shuffles for this window.
    latest_two = (
        readings.distinct()
        .withColumn("recency", row_number().over(recency_window))
        .filter(col("recency") <= 2)
    )
    queue_change = col("time_in_queue").cast("long") - col("previous.time_in_queue")
    return (
        latest_two.withColumn(
            "previous", lead(struct(*_READING_COLUMNS)).over(recency_window)
        )
        .filter(col("recency") == 1)
        .select(
            "source_id",
            *_READING_COLUMNS,
            queue_change.alias("queue_change"),
            "previous",
        )
    )


def _combine_latest_visits(rows: DataFrame) -> DataFrame:
    readings = array_compact(array(struct(*_READING_COLUMNS), "previous"))
    return get_latest_visits(rows.select("source_id", inline(readings)))


def stream_source_latest_visit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each source's latest queue time and its change into `source_latest_visit`.

    The table also stores the previous reading, which a late-arriving visit may replace.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    outputs = Outputs(spark, output_dir)
    table = outputs.table("source_latest_visit")
    visits_stream = (
        inputs.stream("visits", table).select("source_id", *_READING_COLUMNS).dropna()
    )
    sink = UpsertSink(table, _LATEST_VISIT_SCHEMA, ["source_id"])

    def write_batch(readings: DataFrame, batch_id: str) -> None:
        sink.merge(get_latest_visits(readings), _combine_latest_visits, batch_id)

    return run_stream(inputs, visits_stream, sink.table, write_batch, every).drop(
        "previous"
    )


STREAM_SOURCE_LATEST_VISIT_SQL = """
SELECT source_id, record_id, time_of_record, time_in_queue,
       time_in_queue::BIGINT - lag(time_in_queue) OVER timeline AS queue_change
FROM (SELECT DISTINCT * FROM visits)
WHERE COLUMNS(['source_id', 'time_of_record', 'time_in_queue']) IS NOT NULL
WINDOW timeline AS (PARTITION BY source_id ORDER BY time_of_record, record_id)
QUALIFY lead(record_id) OVER timeline IS NULL
"""
