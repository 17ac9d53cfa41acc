"""Jobs that maintain the repair tracker.

The tracker is the `project_progress` table in the output folder. Each job builds on the state
written by the previous one, falling back to the input folder's `project_progress` if there is none.
Read-only jobs take that output folder as `tracker_dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from standpipe.operators import lineage, repairs, tracker
from standpipe.parallel import run_in_parallel
from standpipe.plans.common_sql import (
    RESOLVED_IDS_CTE,
    NORMALISED_STATUS_EXPR,
    VISIT_DETAILS_CTE,
)
from standpipe.plans.stored_tracker import (
    StoredTracker,
    load_current_projects,
    remap_source_ids,
)
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import Outputs
from standpipe.sources.scratch import working_tables


@working_tables()
def _add_repair_projects(stored: StoredTracker, needed: DataFrame) -> DataFrame:
    accepted_df, rejected_df = tracker.project_backlog(needed, stored.known_work())
    run_in_parallel(
        needed.sparkSession,
        lambda: stored.outputs.table("rejected_projects").replace(rejected_df),
        lambda: stored.add_projects(accepted_df),
    )
    return stored.publish()


def project_backlog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialise an empty tracker and add one backlog project per required repair.

    Repairs that violate a constraint are written to `rejected_projects`. Reruns are idempotent.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    repairs_df = repairs.get_required_repairs(*inputs.site_tables())
    stored_tracker = StoredTracker(inputs, output_dir)
    stored_tracker.start_empty()
    return _add_repair_projects(stored_tracker, repairs_df)


_NEEDED_REPAIRS_CTE = f"""{VISIT_DETAILS_CTE},
needed AS (
    SELECT DISTINCT source_id, address, town_name AS town, province_name AS province,
           type_of_water_source AS source_type, improvement, 'Backlog' AS source_status,
           NULL::DATE AS date_of_completion, NULL::TEXT AS comments
    FROM details
    WHERE visit_count = 1 AND improvement IS NOT NULL
      AND greatest(length(source_id) - 20, length(address) - 50, length(town_name) - 30,
                   length(province_name) - 30, length(improvement) - 50) <= 0
)"""
_PROJECT_ID_EXPR = """row_number() OVER (
    ORDER BY source_id, address NULLS FIRST, town NULLS FIRST, province NULLS FIRST, improvement
)"""
PROJECT_BACKLOG_SQL = f"""
WITH {_NEEDED_REPAIRS_CTE} SELECT {_PROJECT_ID_EXPR} AS project_id, * FROM needed
"""


def project_backlog_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge newly required repairs into the existing tracker without creating duplicate projects.

    Existing projects are unchanged, and repairs that violate a constraint are written to
    `rejected_projects`. Projects are not recreated for renamed or deleted sources.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    repairs_df = repairs.get_required_repairs(*inputs.site_tables())
    stored_tracker = StoredTracker(inputs, output_dir)
    stored_tracker.start_from_input(insist=True)
    return _add_repair_projects(stored_tracker, repairs_df)


PROJECT_BACKLOG_MERGE_SQL = f"""
WITH {_NEEDED_REPAIRS_CTE}
FROM project_progress
UNION ALL
SELECT {_PROJECT_ID_EXPR} + (SELECT greatest(max(project_id), 0) FROM project_progress), *
FROM needed ANTI JOIN project_progress USING (source_id, improvement)
"""


def project_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the manually entered `project_progress` input and load it into the tracker.

    Missing ids and statuses are filled in. Rows that violate a constraint are written to
    `refused_projects` with the reasons. Reruns add no duplicates and preserve existing ids.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    projects_df, sources_df = inputs.tables("project_progress", "water_source")
    stored_tracker = StoredTracker(inputs, output_dir)
    stored_tracker.start_empty()
    stored_tracker.take_in(projects_df, sources_df)
    return stored_tracker.publish()


PROJECT_INTAKE_SQL = f"""
WITH accepted AS (
    SELECT * REPLACE (coalesce(source_status, 'Backlog') AS source_status)
    FROM (SELECT DISTINCT * FROM project_progress) SEMI JOIN water_source USING (source_id)
    WHERE greatest(length(source_id) - 20, length(town) - 30, length(province) - 30,
                   length(address) - 50, length(source_type) - 50, length(improvement) - 50) <= 0
      AND (source_status IS NULL OR {NORMALISED_STATUS_EXPR} IS NOT NULL)
    QUALIFY count(project_id) OVER (PARTITION BY project_id) <= 1
)
FROM accepted WHERE project_id IS NOT NULL
UNION ALL
SELECT (SELECT greatest(max(project_id), 0) FROM project_progress) + row_number() OVER (
    ORDER BY source_id, address NULLS FIRST, town NULLS FIRST, province NULLS FIRST,
             source_type NULLS FIRST, improvement NULLS FIRST, source_status,
             date_of_completion NULLS FIRST, comments NULLS FIRST
), * EXCLUDE (project_id)
FROM accepted WHERE project_id IS NULL
"""


def project_status_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge engineers' status updates into the tracker, writing invalid ones to `rejected_updates`.

    The input may be full or incremental. A late-arriving update never overwrites a newer one.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    updates_df = inputs.project_updates
    stored_tracker = StoredTracker(inputs, output_dir)
    stored_tracker.add_reports(updates_df)
    return stored_tracker.publish()


PROJECT_STATUS_MERGE_SQL = f"""
WITH news AS (
    SELECT project_id,
           any_value(source_status ORDER BY updated_at DESC, update_id DESC) AS status,
           any_value(date_of_completion ORDER BY updated_at DESC, update_id DESC) AS completed,
           any_value(comments ORDER BY updated_at DESC, update_id DESC) AS remark
    FROM project_updates
    WHERE source_status IS NULL OR {NORMALISED_STATUS_EXPR} IS NOT NULL
    GROUP BY project_id
)
SELECT project_progress.* REPLACE (
    coalesce(status, source_status) AS source_status,
    coalesce(completed, date_of_completion) AS date_of_completion,
    coalesce(remark, comments) AS comments
)
FROM project_progress LEFT JOIN news USING (project_id)
"""


def cascade_source_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cascade source renames and deletions to the tracker's projects.

    The input may be full or incremental. Each change is applied once, in event-time order, so a
    late-arriving change can restore a project that an earlier run deleted. Only the rename chains
    affected by new changes are recomputed.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    changes_df = inputs.source_changes
    stored_tracker = StoredTracker(inputs, output_dir)
    run_in_parallel(
        spark,
        stored_tracker.start_from_input,
        lambda: stored_tracker.add_changes(changes_df),
    )
    return stored_tracker.publish()


CASCADE_SOURCE_CHANGES_SQL = f"""
WITH RECURSIVE {RESOLVED_IDS_CTE}
SELECT project_progress.* REPLACE (coalesce(current_id, source_id) AS source_id)
FROM project_progress LEFT JOIN outcomes USING (source_id)
WHERE step IS NULL OR current_id IS NOT NULL
"""


def source_id_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each water source's rename chain to its current id or its deletion.

    Writes the sources with their current ids, excluding deleted ones, to `current_water_source`.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    resolved_ids_df = lineage.resolve_source_ids(inputs.source_changes)
    sources_df = lineage.cascade_source_changes(inputs.water_source, resolved_ids_df)
    Outputs(spark, output_dir).table("current_water_source").replace(sources_df)
    return lineage.source_id_lineage(inputs.water_source, resolved_ids_df)


SOURCE_ID_LINEAGE_SQL = f"""
WITH RECURSIVE {RESOLVED_IDS_CTE}
SELECT DISTINCT source_id, if(step IS NULL, source_id, current_id) AS current_id,
       coalesce(n_renames, 0) AS n_renames, last_changed_at
FROM water_source LEFT JOIN outcomes USING (source_id)
"""


def project_violations(
    spark: SparkSession, data_dir: str, tracker_dir: str | None = None
) -> DataFrame:
    """List all violations of the tracker's primary key, foreign key, length and status constraints.

    The renames and deletions applied to the tracker in `tracker_dir` also apply to `water_source`.
    """
    inputs = Inputs(spark, data_dir)
    sources_df = remap_source_ids(inputs.water_source, tracker_dir)
    return tracker.project_violations(
        load_current_projects(inputs, tracker_dir), sources_df
    )


PROJECT_VIOLATIONS_SQL = """
WITH checked AS (
    SELECT project_id,
           project_id IS NULL AS "project_id not_null",
           count(project_id) OVER (PARTITION BY project_id) > 1 AS "project_id duplicate",
           source_id IS NULL AS "source_id not_null",
           source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM water_source)
               AS "source_id unknown_source",
           length(source_id) > 20 AS "source_id too_long",
           length(address) > 50 AS "address too_long",
           length(town) > 30 AS "town too_long",
           length(province) > 30 AS "province too_long",
           length(source_type) > 50 AS "source_type too_long",
           length(improvement) > 50 AS "improvement too_long",
           length(source_status) > 50 AS "source_status too_long",
           lower(source_status) NOT IN ('backlog', 'in progress', 'complete')
               AS "source_status bad_status"
    FROM project_progress
)
SELECT project_id, split_part(breach, ' ', 1) AS column_name, split_part(breach, ' ', 2) AS rule
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (project_id)) INTO NAME breach VALUE is_broken)
WHERE is_broken
"""
