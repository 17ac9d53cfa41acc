"""Jobs that report on the progress of repair projects.

The project tracker is read from `tracker_dir` if given, otherwise from the input directory.
"""

from pyspark.sql import DataFrame, SparkSession

from standpipe.operators import progress, repairs, tracker
from standpipe.plans.common_sql import NORMALISED_STATUS_EXPR, VISIT_DETAILS_CTE
from standpipe.plans.stored_tracker import (
    ordered_projects,
    load_current_projects,
    remap_source_ids,
)
from standpipe.plans.tracker import PROJECT_STATUS_MERGE_SQL
from standpipe.sources.inputs import Inputs


def project_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 status history from project updates, to measure time in each status."""
    return progress.project_status_history(Inputs(spark, data_dir).project_updates)


PROJECT_STATUS_HISTORY_SQL = f"""
WITH reports AS (
    SELECT DISTINCT project_id, updated_at, update_id, {NORMALISED_STATUS_EXPR} AS status
    FROM project_updates WHERE project_id IS NOT NULL AND status IS NOT NULL
),
marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER timeline AS is_change
    FROM reports WINDOW timeline AS (PARTITION BY project_id ORDER BY updated_at, update_id)
),
numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER timeline AS period_no
    FROM marked WINDOW timeline AS (PARTITION BY project_id ORDER BY updated_at, update_id)
)
SELECT project_id, period_no, status AS source_status, min(updated_at) AS valid_from,
       lead(min(updated_at)) OVER (PARTITION BY project_id ORDER BY period_no) AS valid_to,
       count(*) AS n_updates
FROM numbered GROUP BY project_id, period_no, status
"""


def project_progress_report(
    spark: SparkSession, data_dir: str, tracker_dir: str | None = None
) -> DataFrame:
    """Report each town's project counts by status and the people served by completed repairs."""
    inputs = Inputs(spark, data_dir)
    water_source = remap_source_ids(inputs.water_source, tracker_dir)
    return progress.project_progress_report(
        load_current_projects(inputs, tracker_dir), inputs.project_updates, water_source
    )


PROJECT_PROGRESS_REPORT_SQL = f"""
WITH projects AS (
    SELECT *, lower(source_status) AS status,
           row_number() OVER (PARTITION BY province, town, source_id, status) AS repeat
    FROM ({PROJECT_STATUS_MERGE_SQL})
    LEFT JOIN (SELECT DISTINCT * FROM water_source) USING (source_id)
)
SELECT province, town, count(*) AS n_projects,
       count(*) FILTER (status = 'backlog') AS n_backlog,
       count(*) FILTER (status = 'in progress') AS n_in_progress,
       count(*) FILTER (status = 'complete') AS n_complete,
       n_projects - n_backlog - n_in_progress - n_complete AS n_other,
       100 * n_complete / n_projects AS pct_complete,
       coalesce(sum(number_of_people_served) FILTER (status = 'complete' AND repeat = 1), 0)::BIGINT
           AS people_helped
FROM projects GROUP BY province, town
"""


def project_cycle_times(
    spark: SparkSession, data_dir: str, tracker_dir: str | None = None
) -> DataFrame:
    """Compute the days spent in the backlog and in progress for each improvement type."""
    inputs = Inputs(spark, data_dir)
    history = progress.project_status_history(inputs.project_updates)
    return progress.project_cycle_times(ordered_projects(inputs, tracker_dir), history)


PROJECT_CYCLE_TIMES_SQL = f"""
WITH tracked AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM project_progress),
events AS (
    SELECT row_no, improvement, 0 AS period_no, {NORMALISED_STATUS_EXPR} AS status,
           NULL::TIMESTAMP AS valid_from
    FROM tracked
    UNION ALL
    SELECT row_no, improvement, period_no, history.source_status, valid_from
    FROM tracked JOIN ({PROJECT_STATUS_HISTORY_SQL}) AS history USING (project_id)
),
changes AS (
    FROM events
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY row_no ORDER BY period_no)
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY row_no ORDER BY period_no) AS valid_to,
           date_sub('second', valid_from, valid_to) / 86400 AS days
    FROM changes
)
SELECT improvement, status AS source_status, count(valid_to) AS n_ended,
       count(*) - count(valid_to) AS n_ongoing, count(*) - count(valid_from) AS n_unknown_start,
       avg(days) AS mean_days, max(days) AS longest_days
FROM periods WHERE status <> 'Complete' GROUP BY ALL
"""


def unsupported_projects(
    spark: SparkSession, data_dir: str, tracker_dir: str | None = None
) -> DataFrame:
    """Return open projects that conflict with the survey data or cannot be validated against it."""
    inputs = Inputs(spark, data_dir)
    projects = load_current_projects(inputs, tracker_dir)
    survey_tables = inputs.tables("water_source", "visits", "well_pollution")
    return progress.unsupported_projects(
        tracker.project_status_merge(projects, inputs.project_updates),
        repairs.assess_source_needs(
            *(remap_source_ids(df, tracker_dir) for df in survey_tables)
        ),
    )


UNSUPPORTED_PROJECTS_SQL = f"""
WITH {VISIT_DETAILS_CTE},
assessed AS (
    SELECT source_id,
           list(regexp_replace(lower(improvement), '[0-9]+ ', '')) FILTER (improvement IS NOT NULL)
               AS needs,
           bool_or(CASE lower(type_of_water_source)
               WHEN 'shared_tap' THEN time_in_queue >= 0
               WHEN 'well' THEN lower(results) = 'clean'
               WHEN 'tap_in_home' THEN true
           END) AS is_sound
    FROM sourced_visits WHERE visit_count = 1 GROUP BY ALL
),
judged AS (
    SELECT *, regexp_replace(lower(improvement), ' [0-9]+ taps? ', ' taps ') AS work,
           CASE
               WHEN source_id IS NULL OR source_id NOT IN (SELECT source_id FROM water_source)
                   THEN 'unknown_source'
               WHEN work IS NULL OR work NOT IN (
                   'drill well', 'install ro filter', 'install uv and ro filter',
                   'install taps nearby', 'diagnose local infrastructure') THEN 'work_without_rule'
               WHEN list_contains(needs, work) THEN NULL
               WHEN len(needs) > 0 THEN 'other_work_needed'
               WHEN is_sound THEN 'no_need'
               ELSE 'not_assessed'
           END AS reason
    FROM ({PROJECT_STATUS_MERGE_SQL}) LEFT JOIN assessed USING (source_id)
    WHERE lower(source_status) IN ('backlog', 'in progress')
)
SELECT project_id, source_id, improvement, source_status,
       if(reason IN ('other_work_needed', 'no_need'), 'contradicted', 'cannot_judge') AS verdict,
       reason
FROM judged WHERE reason IS NOT NULL
"""


def project_burndown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly burndown per province by applying project updates to the input tracker."""
    inputs = Inputs(spark, data_dir)
    return progress.project_burndown(inputs.project_progress, inputs.project_updates)


PROJECT_BURNDOWN_SQL = f"""
WITH reports AS (
    SELECT *, {NORMALISED_STATUS_EXPR} AS status, date_trunc('month', updated_at)::DATE AS month
    FROM project_updates WHERE status IS NOT NULL
),
months AS (
    SELECT province, month FROM project_progress JOIN reports USING (project_id)
    UNION SELECT province, NULL FROM project_progress
),
month_ends AS (
    SELECT months.*, coalesce(
        (SELECT status FROM reports
         WHERE reports.project_id = project.project_id AND reports.month <= months.month
         ORDER BY updated_at DESC, update_id DESC LIMIT 1),
        {NORMALISED_STATUS_EXPR}
    ) AS status
    FROM months
    JOIN project_progress AS project ON project.province IS NOT DISTINCT FROM months.province
)
SELECT province, month, count(*) FILTER (status = 'Backlog') AS n_backlog,
       count(*) FILTER (status = 'In progress') AS n_in_progress,
       count(*) FILTER (status = 'Complete') AS n_complete
FROM month_ends GROUP BY ALL
"""


def repair_impact(
    spark: SparkSession, data_dir: str, tracker_dir: str | None = None
) -> DataFrame:
    """Compare each repaired source's queue times and quality scores before and after repair."""
    inputs = Inputs(spark, data_dir)
    projects = load_current_projects(inputs, tracker_dir)
    return progress.repair_impact(
        tracker.project_status_merge(projects, inputs.project_updates),
        remap_source_ids(inputs.follow_up_visits, tracker_dir),
    )


REPAIR_IMPACT_SQL = f"""
WITH repaired AS (
    SELECT source_id, min(date_of_completion) AS first_completed,
           max(date_of_completion) AS last_completed
    FROM ({PROJECT_STATUS_MERGE_SQL})
    WHERE lower(source_status) = 'complete' AND date_of_completion IS NOT NULL GROUP BY ALL
),
readings AS (
    SELECT DISTINCT repaired.*, follow_up_id,
           time_of_record::DATE < first_completed AS early,
           time_of_record::DATE > last_completed AS late,
           if(time_in_queue BETWEEN 0 AND 1440, time_in_queue, NULL) AS queue,
           if(subjective_quality_score BETWEEN 0 AND 10, subjective_quality_score, NULL) AS score
    FROM repaired JOIN follow_up_visits USING (source_id)
)
SELECT source_id, first_completed, last_completed, count(*) FILTER (early) AS visits_before,
       avg(queue) FILTER (early) AS queue_before, avg(score) FILTER (early) AS score_before,
       count(*) FILTER (late) AS visits_after,
       avg(queue) FILTER (late) AS queue_after, avg(score) FILTER (late) AS score_after
FROM readings GROUP BY ALL
"""
