"""Predict queue times, well contamination and audit mismatches.

Each model is trained on rows recorded before `cutoff`, an ISO date. Later rows are held out for
evaluation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, hour, log, lower, when

from standpipe.functions.addresses import extract_street_name
from standpipe.functions.dates import on_or_after, weekday_number
from standpipe.functions.text import normalize_text
from standpipe.functions.water import (
    CLEAN,
    MAX_QUEUE_MINUTES,
    SHARED_TAP,
    WELL,
    is_first_visit,
    is_source_type,
    valid_quality_score,
)
from standpipe.models.effects import LINEAR, LOGISTIC, fit_predict, log_bucket
from standpipe.operators.register import deduplicate_sources, enrich_sources
from standpipe.operators.skew import deduplicate_by_key, skew_join
from standpipe.sources.schemas import select_declared_columns

CUTOFF_DATE = "2025-01-01"


def queue_time_forecast(
    visits: DataFrame, sources: DataFrame, cutoff: str = CUTOFF_DATE
) -> DataFrame:
    """Return `predicted_queue` for each held-out shared tap visit with a valid queue time.

    The model has multiplicative effects for weekday, hour, people served and the individual tap.
    It is fitted on log queue times, so it predicts the median wait, which minimizes absolute error.
    """
    record_time = col("time_of_record")
    valid_visits = select_declared_columns(visits, "visits").filter(
        record_time.isNotNull() & col("time_in_queue").between(1, MAX_QUEUE_MINUTES)
    )
    taps = deduplicate_sources(sources.filter(is_source_type(SHARED_TAP)))
    tap_visits = skew_join(
        deduplicate_by_key(valid_visits, "record_id"), taps, "source_id"
    )
    predictions = fit_predict(
        tap_visits.withColumn("held_out", on_or_after(record_time, cutoff)),
        LINEAR,
        target=when(~col("held_out"), log("time_in_queue")),
        factors={
            "weekday": [weekday_number(record_time)],
            "hour": [hour(record_time)],
            "size": [log_bucket("number_of_people_served", per_doubling=4)],
        },
        group=["source_id"],
        shrinkage=1.0,
        keep=["record_id", "source_id", "time_in_queue", "held_out"],
    )
    return predictions.filter("held_out").select(
        "record_id",
        "source_id",
        "time_in_queue",
        exp("prediction").alias("predicted_queue"),
    )


def untested_well_risk(
    sources: DataFrame,
    visits: DataFrame,
    locations: DataFrame,
    tests: DataFrame,
    cutoff: str = CUTOFF_DATE,
) -> DataFrame:
    """Predict each located well's contamination `risk` from its location and people served."""
    wells = enrich_sources(
        sources.filter(is_source_type(WELL)), visits, locations, tests
    ).withColumns(
        {
            "contaminated": col("verdict") != CLEAN,
            "held_out": on_or_after("time_of_record", cutoff),
        }
    )
    town_key = ["province_name", "town_name"]
    return fit_predict(
        wells,
        LOGISTIC,
        target=when(~col("held_out"), col("contaminated")),
        factors={
            "province": [lower("province_name")],
            "town": town_key,
            "area": [lower("location_type")],
            "size": [log_bucket("number_of_people_served", per_doubling=2)],
        },
        group=[*town_key, extract_street_name("address")],
        shrinkage=8.0,
        keep=["source_id", "contaminated", "held_out"],
    ).withColumnRenamed("prediction", "risk")


def audit_mismatch_risk(
    audit: DataFrame,
    visits: DataFrame,
    scores: DataFrame,
    sources: DataFrame,
    cutoff: str = CUTOFF_DATE,
) -> DataFrame:
    """For each scored first visit, predict the `risk` that an audit would disagree with its score.

    The model learns which scores are implausible for each source type, and which surveyors have
    more mismatches than their scores alone would predict.
    """
    score = col("subjective_quality_score")
    scored_visits = deduplicate_by_key(
        select_declared_columns(visits, "visits").filter(is_first_visit()), "record_id"
    ).join(
        deduplicate_by_key(scores.select("record_id", score).dropna(), "record_id"),
        "record_id",
    )
    audit_score_ranges = audit.groupBy("location_id").agg(
        F.min("true_water_source_score").alias("lowest"),
        F.max("true_water_source_score").alias("highest"),
    )
    enriched_visits = skew_join(
        scored_visits, deduplicate_sources(sources), "source_id"
    )
    labelled_visits = skew_join(
        enriched_visits, audit_score_ranges, "location_id", "left"
    ).withColumns(
        {
            "mismatch": (col("lowest") != score) | (col("highest") != score),
            "held_out": on_or_after("time_of_record", cutoff),
        }
    )
    return fit_predict(
        labelled_visits,
        LOGISTIC,
        target=when(~col("held_out"), col("mismatch")),
        factors={
            "score": [valid_quality_score()],
            "score_for_type": [
                valid_quality_score(),
                normalize_text("type_of_water_source"),
            ],
        },
        group=["assigned_employee_id"],
        shrinkage=2.0,
        keep=["record_id", "mismatch", "held_out"],
    ).withColumnRenamed("prediction", "risk")
