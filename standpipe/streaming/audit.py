"""Streaming join of visits and quality scores, with the results compared against the audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from standpipe.functions.water import is_first_visit
from standpipe.operators.shaping import union_by_name
from standpipe.operators.skew import skew_join
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import Outputs
from standpipe.streaming.batches import BatchKeys, StaticLookupTable, cached, run_stream
from standpipe.streaming.sinks import InsertOnceSink, UpsertSink

_MISMATCH_SCHEMA = """record_id bigint, location_id string, employee_name string, auditor_score int,
    surveyor_score int"""
_RECORD_SCHEMA = """record_id bigint, location_id string, assigned_employee_id bigint, surveyor_score int,
    is_settled boolean"""
_DETAIL_COLUMNS = ("location_id", "assigned_employee_id", "surveyor_score")


def stream_audit_mismatches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Write first visits whose score differs from the auditor's to `audit_mismatches`.

    An unmatched first visit or score is buffered in `waiting_records` with no timeout. A record is
    settled, and leaves that table, once it is matched or can never produce a mismatch. Only its ID
    is kept on disk, as a tombstone, so that a late duplicate isn't buffered again.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    outputs = Outputs(spark, output_dir)
    table = outputs.table("audit_mismatches")
    stream_df = _union_partial_records(
        inputs.stream("visits", table), inputs.stream("water_quality", table)
    )
    audit = StaticLookupTable(inputs, "auditor_report", "location_id", table)
    employees = StaticLookupTable(inputs, "employee", "assigned_employee_id", table)
    mismatch_sink = InsertOnceSink(
        table, _MISMATCH_SCHEMA, ["record_id", "auditor_score"]
    )
    pending_sink = UpsertSink(
        outputs.table("waiting_records"),
        _RECORD_SCHEMA,
        ["record_id"],
        hidden_if="is_settled",
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(
            _merge_partial_records(
                union_by_name(batch_df, pending_sink.look_up(batch_df))
            )
        ) as records:
            matched = records.filter(~col("is_settled")).dropna(subset=_DETAIL_COLUMNS)
            # Write mismatches first: their records must stay pending until they are committed.
            mismatch_sink.insert(_find_mismatches(matched, audit, employees), batch_id)
            pending_sink.upsert(_settle_complete_records(records), batch_id)

    return run_stream(inputs, stream_df, table, write_batch, trigger_interval)


STREAM_AUDIT_MISMATCHES_SQL = """
SELECT DISTINCT record_id, location_id, employee_name,
       true_water_source_score AS auditor_score, subjective_quality_score AS surveyor_score
FROM visits
JOIN water_quality USING (record_id)
JOIN auditor_report USING (location_id)
JOIN employee USING (assigned_employee_id)
WHERE visits.visit_count = 1 AND auditor_score <> surveyor_score
"""


def _union_partial_records(visits: DataFrame, scores: DataFrame) -> DataFrame:
    """Union visits and scores under one schema, marking rows that can't mismatch as settled."""
    has_null_id = isnull("location_id") | isnull("assigned_employee_id")
    score = col("subjective_quality_score")
    partial_records = union_by_name(
        visits.withColumn(
            "is_settled", has_null_id | ~is_first_visit().eqNullSafe(True)
        ),
        scores.withColumns({"surveyor_score": score, "is_settled": score.isNull()}),
    )
    return partial_records.select("record_id", *_DETAIL_COLUMNS, "is_settled")


def _merge_partial_records(partial_records: DataFrame) -> DataFrame:
    """Merge partial records into one row per `record_id`. Duplicates have no effect."""
    agg_exprs = [
        F.max(name).alias(name)
        for name in partial_records.columns
        if name != "record_id"
    ]
    return partial_records.groupBy("record_id").agg(*agg_exprs)


def _settle_complete_records(records: DataFrame) -> DataFrame:
    """Settle records that have both a visit and a score, and null out settled records' details."""
    is_settled = col("is_settled") | (
        isnotnull("location_id") & isnotnull("surveyor_score")
    )
    details = {name: when(~is_settled, col(name)) for name in _DETAIL_COLUMNS}
    return records.withColumns({**details, "is_settled": is_settled})


def _find_mismatches(
    scored_visits: DataFrame, audit: StaticLookupTable, employees: StaticLookupTable
) -> DataFrame:
    auditor_scores = (
        audit.narrow(BatchKeys(scored_visits, ["location_id"]))
        .select("location_id", col("true_water_source_score").alias("auditor_score"))
        .distinct()
    )
    surveyors = employees.narrow(BatchKeys(scored_visits, ["assigned_employee_id"]))
    return (
        skew_join(scored_visits, auditor_scores, "location_id")
        .filter(col("auditor_score") != col("surveyor_score"))
        .join(
            surveyors.select("assigned_employee_id", "employee_name"),
            "assigned_employee_id",
        )
    )
