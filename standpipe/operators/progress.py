"""Repair project reporting: status history, cycle times, burndown and impact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lag,
    max_by,
    size,
    to_date,
    when,
)

from standpipe.functions.dates import days_between, month_start
from standpipe.functions.ratios import percentage, sum_or_zero
from standpipe.functions.text import is_one_of
from standpipe.functions.water import (
    people_served,
    valid_queue_minutes,
    valid_quality_score,
)
from standpipe.operators.register import deduplicate_sources
from standpipe.operators.repairs import parse_improvement_type
from standpipe.operators.shaping import count_by, union_by_name
from standpipe.operators.skew import deduplicate_by_key, skew_join
from standpipe.operators.tracker import (
    BACKLOG,
    COMPLETE,
    IN_PROGRESS,
    project_status_merge,
    update_sort_key,
    normalised_status,
)
from standpipe.operators.windows import find_state_runs

_STATUS_COUNT_COLUMNS = {
    "n_backlog": BACKLOG,
    "n_in_progress": IN_PROGRESS,
    "n_complete": COMPLETE,
}


def _get_valid_status_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that have a project id and a valid `status`."""
    return updates.select(
        "project_id", "updated_at", "update_id", normalised_status().alias("status")
    ).dropna(subset=["project_id", "status"])


def project_status_history(updates: DataFrame) -> DataFrame:
    """Return each project's status periods with their start, end and update count."""
    valid_updates = _get_valid_status_updates(updates).distinct()
    return find_state_runs(
        valid_updates, "project_id", "updated_at", "update_id", "status"
    ).withColumnsRenamed(
        {
            "run_no": "period_no",
            "status": "source_status",
            "started": "valid_from",
            "ended": "valid_to",
            "n_rows": "n_updates",
        }
    )


def project_cycle_times(projects: DataFrame, history: DataFrame) -> DataFrame:
    """Return the count and duration of status periods per improvement type and open status.

    Each tracker row starts in its own status and then follows the periods for its id in
    `project_status_history`, so `n_ongoing` counts exactly the rows currently in that status.
    The tracker doesn't record when an initial status began: those periods are also counted in
    `n_unknown_start`, and are excluded from the durations.
    """
    initial_statuses = projects.select(
        "project_id", "improvement", normalised_status().alias("opening")
    )
    project_counts = count_by(initial_statuses, "n", *initial_statuses.columns)
    is_first = col("period_no") == 1
    continues_initial = is_first & col("source_status").eqNullSafe(col("opening"))
    reported_periods = skew_join(history, project_counts, "project_id").withColumn(
        "valid_from", when(~continues_initial, col("valid_from"))
    )
    initial_periods = (
        skew_join(project_counts, history.filter(is_first), "project_id", "left")
        .filter(~continues_initial.eqNullSafe(True))
        .select("improvement", "n", "opening", "valid_from")
        .withColumnsRenamed({"opening": "source_status", "valid_from": "valid_to"})
    )
    n = col("n")
    days = days_between("valid_from", "valid_to")
    return (
        union_by_name(reported_periods, initial_periods)
        .filter(col("source_status") != COMPLETE)
        .groupBy("improvement", "source_status")
        .agg(
            sum_or_zero(when(isnotnull("valid_to"), n)).alias("n_ended"),
            sum_or_zero(when(isnull("valid_to"), n)).alias("n_ongoing"),
            sum_or_zero(when(isnull("valid_from"), n)).alias("n_unknown_start"),
            (F.sum(n * days) / F.sum(when(days.isNotNull(), n))).alias("mean_days"),
            F.max(days).alias("longest_days"),
        )
    )


def unsupported_projects(projects: DataFrame, needs: DataFrame) -> DataFrame:
    """Return open projects not supported by `assess_source_needs`, with a verdict and reason.

    The verdict is `contradicted` if the survey found `other_work_needed` or `no_need` at the source.
    It is `cannot_judge` for an `unknown_source`, `work_without_rule` in the repair plan, or a source
    that was `not_assessed`. Improvements match case-insensitively, ignoring the number of new taps.
    """
    improvement_type = parse_improvement_type("improvement")
    reason = (
        when(isnull("needs"), "unknown_source")
        .when(improvement_type.isNull(), "work_without_rule")
        .when(array_contains("needs", improvement_type), None)
        .when(size("needs") > 0, "other_work_needed")
        .when(col("is_assessed"), "no_need")
        .otherwise("not_assessed")
    )
    is_contradicted = col("reason").isin("other_work_needed", "no_need")
    verdict = when(is_contradicted, "contradicted").otherwise("cannot_judge")
    columns = ("project_id", "source_id", "improvement", "source_status")
    open_projects = projects.filter(
        is_one_of("source_status", BACKLOG, IN_PROGRESS)
    ).select(*columns)
    return (
        skew_join(open_projects, needs, "source_id", "left")
        .withColumn("reason", reason)
        .filter(isnotnull("reason"))
        .select(*columns, verdict.alias("verdict"), "reason")
    )


def project_progress_report(
    projects: DataFrame, updates: DataFrame, sources: DataFrame
) -> DataFrame:
    """Per town, count projects by current status and people served by repaired sources."""
    status = col("status")
    counts = {
        "n_projects": F.count("*"),
        **{
            name: count_if(status == value)
            for name, value in _STATUS_COUNT_COLUMNS.items()
        },
        "n_other": count_if(status.isNull()),
    }
    # Keep the source id only for completed projects, so each repaired source yields one row.
    repaired_source_id = when(status == COMPLETE, col("source_id")).alias("source_id")
    per_source = (
        project_status_merge(projects, updates)
        .withColumn("status", normalised_status())
        .groupBy("province", "town", repaired_source_id)
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return (
        skew_join(per_source, deduplicate_sources(sources), "source_id", "left")
        .groupBy("province", "town")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            percentage(F.sum("n_complete"), F.sum("n_projects")).alias("pct_complete"),
            people_served().alias("people_helped"),
        )
    )


def project_burndown(projects: DataFrame, updates: DataFrame) -> DataFrame:
    """Count each province's projects by status at the end of every month in which it had an update.

    The row with a null month is the tracker's state before any update. Only status transitions
    are summed, which avoids cross joining projects with months.
    """
    month_end_statuses = (
        _get_valid_status_updates(updates)
        .groupBy("project_id", month_start("updated_at").alias("month"))
        .agg(max_by("status", update_sort_key()).alias("entered"))
    )
    # Both windows have only one row per month in each partition.
    previous_status = lag("entered").over(
        Window.partitionBy("project_id").orderBy("month")
    )
    cumulative_window = Window.partitionBy("province").orderBy("month")
    project_counts = count_by(
        projects.withColumn("opening", normalised_status()),
        "n",
        "project_id",
        "province",
        "opening",
    )
    transitions = union_by_name(
        project_counts.withColumnRenamed("opening", "entered"),
        skew_join(
            month_end_statuses.withColumn("previous", previous_status),
            project_counts,
            "project_id",
        ),
    )

    def net_change(status: str) -> Column:
        entered = col("entered").eqNullSafe(status).cast("int")
        exited = coalesce("previous", "opening").eqNullSafe(status).cast("int")
        return F.sum(col("n") * (entered - exited))

    return (
        transitions.groupBy("province", "month")
        .agg(
            *(
                net_change(status).alias(name)
                for name, status in _STATUS_COUNT_COLUMNS.items()
            )
        )
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in _STATUS_COUNT_COLUMNS
            }
        )
    )


def repair_impact(projects: DataFrame, follow_ups: DataFrame) -> DataFrame:
    """Compare each repaired source's follow-up visits, queue time and score before and after repair.

    "Before" ends the day before the first completion, and "after" starts the day after the last.
    Visits are deduplicated. A visit with no queue counts as a zero wait, since that is the goal.
    """
    repaired_sources = (
        projects.filter(
            is_one_of("source_status", COMPLETE) & isnotnull("date_of_completion")
        )
        .groupBy("source_id")
        .agg(
            F.min("date_of_completion").alias("first_completed"),
            F.max("date_of_completion").alias("last_completed"),
        )
    )
    readings = follow_ups.select(
        "follow_up_id",
        "source_id",
        to_date("time_of_record").alias("day"),
        valid_queue_minutes().alias("queue"),
        valid_quality_score().alias("score"),
    )
    matched_readings = deduplicate_by_key(
        skew_join(readings, repaired_sources, "source_id"), "follow_up_id"
    )

    def period_metrics(period: str, in_period: Column) -> list[Column]:
        return [
            count_if(in_period).alias(f"visits_{period}"),
            avg(when(in_period, col("queue"))).alias(f"queue_{period}"),
            avg(when(in_period, col("score"))).alias(f"score_{period}"),
        ]

    return matched_readings.groupBy(repaired_sources.columns).agg(
        *period_metrics("before", col("day") < col("first_completed")),
        *period_metrics("after", col("day") > col("last_completed")),
    )
