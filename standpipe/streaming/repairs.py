"""Streaming jobs that create repair requests and track project status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, max_by, struct

from standpipe.functions.water import LONG_QUEUE_MINUTES, is_first_visit
from standpipe.operators.repairs import get_visits_requiring_repair
from standpipe.operators.skew import skew_semi_join
from standpipe.operators.tracker import (
    rejected_updates,
    update_sort_key,
    normalised_status,
)
from standpipe.plans.common_sql import NORMALISED_STATUS_EXPR, VISIT_DETAILS_CTE
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import TableLayout, Outputs
from standpipe.streaming.batches import BatchKeys, StaticLookupTable, run_stream
from standpipe.streaming.sinks import UpsertSink, append_batch

_REQUEST_SCHEMA = "source_id string, improvement string, first_reported timestamp_ntz"
_STATUS_SCHEMA = """project_id bigint, update_id bigint, updated_at timestamp_ntz, source_status string,
    date_of_completion date"""


def _get_earliest_requests(requests: DataFrame) -> DataFrame:
    first_reported = F.min("first_reported").alias("first_reported")
    return requests.groupBy("source_id", "improvement").agg(first_reported)


def stream_repair_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    long_queue: int = LONG_QUEUE_MINUTES,
) -> DataFrame:
    """Upsert one row per source and required repair into `repair_requests`, from first visits."""
    inputs = Inputs(spark, data_dir, check_every_file=True)
    table = Outputs(spark, output_dir).table("repair_requests")
    visits_stream = inputs.stream("visits", table)
    sources_lookup = StaticLookupTable(inputs, "water_source", "source_id", table)
    well_tests_lookup = StaticLookupTable(inputs, "well_pollution", "source_id", table)
    sink = UpsertSink(table, _REQUEST_SCHEMA, ["source_id", "improvement"])

    def write_batch(visits: DataFrame, batch_id: str) -> None:
        source_keys = BatchKeys(visits, ["source_id"])
        repair_visits = get_visits_requiring_repair(
            sources_lookup.narrow(source_keys),
            visits,
            well_tests_lookup.narrow(source_keys),
            long_queue,
        )
        requests = _get_earliest_requests(
            repair_visits.withColumnRenamed("time_of_record", "first_reported")
        )
        sink.merge(requests, _get_earliest_requests, batch_id)

    first_visits = visits_stream.filter(is_first_visit()).select(
        "source_id", "visit_count", "time_of_record", "time_in_queue"
    )
    return run_stream(inputs, first_visits, sink.table, write_batch, every)


STREAM_REPAIR_REQUESTS_SQL = f"""
WITH {VISIT_DETAILS_CTE}
SELECT source_id, improvement, min(time_of_record) AS first_reported
FROM sourced_visits WHERE visit_count = 1 AND improvement IS NOT NULL GROUP BY ALL
"""


def _get_latest_reports(updates: DataFrame) -> DataFrame:
    report = struct("update_id", "updated_at", "source_status", "date_of_completion")
    latest_reports = updates.groupBy("project_id").agg(
        max_by(report, update_sort_key()).alias("report")
    )
    return latest_reports.select("project_id", "report.*")


def stream_project_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each project's latest status into `project_status`, handling late and duplicate reports.

    Invalid reports are quarantined in `rejected_status_reports` with a rejection reason.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    outputs = Outputs(spark, output_dir)
    table = outputs.table("project_status")
    updates_stream = inputs.stream("project_updates", table)
    projects_lookup = StaticLookupTable(inputs, "project_progress", "project_id", table)
    sink = UpsertSink(table, _STATUS_SCHEMA, ["project_id"])
    quarantine = outputs.table("rejected_status_reports")
    quarantine.create(TableLayout(updates_stream.withColumn("reason", lit("")).schema))

    def write_batch(updates: DataFrame, batch_id: str) -> None:
        projects = projects_lookup.narrow(BatchKeys(updates, ["project_id"]))
        append_batch(quarantine, rejected_updates(updates, projects), batch_id)
        normalised_updates = updates.withColumn("source_status", normalised_status())
        latest_reports = _get_latest_reports(
            normalised_updates.filter(isnotnull("source_status"))
        )
        matched_reports = skew_semi_join(latest_reports, projects, "project_id")
        sink.merge(matched_reports, _get_latest_reports, batch_id)

    return run_stream(inputs, updates_stream, sink.table, write_batch, every)


STREAM_PROJECT_STATUS_SQL = f"""
SELECT project_id, update_id, updated_at, status AS source_status, date_of_completion
FROM (SELECT *, {NORMALISED_STATUS_EXPR} AS status FROM project_updates)
SEMI JOIN project_progress USING (project_id)
WHERE status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY updated_at DESC, update_id DESC) = 1
"""
