"""Common table expressions (CTEs) and SQL fragments shared by multiple jobs."""

CORRECTED_TESTS_CTE = """
corrected AS (
    SELECT source_id,
           CASE lower(description)
               WHEN 'clean bacteria: e. coli' THEN 'Bacteria: E. coli'
               WHEN 'clean bacteria: giardia lamblia' THEN 'Bacteria: Giardia Lamblia'
               ELSE description
           END AS description,
           biological,
           if(lower(results) = 'clean' AND biological > 0.01, 'Contaminated: Biological', results)
               AS results
    FROM well_pollution
)"""

ENRICHED_SOURCES_CTE = f"""{CORRECTED_TESTS_CTE},
findings AS (
    SELECT source_id,
           bool_or(lower(results) = 'contaminated: biological') AS any_biological,
           bool_or(lower(results) = 'contaminated: chemical') AS any_chemical,
           bool_or(lower(results) = 'clean') AS any_clean,
           bool_and(lower(results) IS NOT DISTINCT FROM 'clean') AS all_clean
    FROM corrected GROUP BY source_id
),
first_visits AS (
    FROM visits WHERE visit_count = 1
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY record_id) = 1
),
placed AS (
    SELECT *, lower(type_of_water_source) AS kind, coalesce(number_of_people_served, 0) AS people
    FROM (SELECT DISTINCT * FROM water_source)
    JOIN first_visits USING (source_id)
    JOIN locations USING (location_id)
    LEFT JOIN findings USING (source_id)
)"""

VISIT_DETAILS_CTE = f"""{CORRECTED_TESTS_CTE},
sourced_visits AS (
    SELECT *, time_in_queue // 30 AS taps,
           CASE lower(type_of_water_source)
               WHEN 'river' THEN 'Drill well'
               WHEN 'shared_tap' THEN if(taps >= 1, printf('Install %d taps nearby', taps), NULL)
               WHEN 'tap_in_home_broken' THEN 'Diagnose local infrastructure'
               WHEN 'well' THEN
                   CASE lower(results)
                       WHEN 'contaminated: chemical' THEN 'Install RO filter'
                       WHEN 'contaminated: biological' THEN 'Install UV and RO filter'
                   END
           END AS improvement
    FROM visits JOIN water_source USING (source_id) LEFT JOIN corrected USING (source_id)
),
details AS (FROM sourced_visits JOIN locations USING (location_id))"""

NORMALISED_STATUS_EXPR = """
CASE lower(source_status)
    WHEN 'backlog' THEN 'Backlog'
    WHEN 'in progress' THEN 'In progress'
    WHEN 'complete' THEN 'Complete'
END"""

RESOLVED_IDS_CTE = """
steps AS (
    SELECT *, row_number() OVER (ORDER BY changed_at, change_id) AS step
    FROM (
        SELECT DISTINCT change_id, changed_at, source_id AS old_id,
               if(lower(change_type) = 'rename', new_source_id, NULL) AS new_id
        FROM source_changes WHERE lower(change_type) = 'delete' OR new_id IS NOT NULL
    )
),
walk AS (
    SELECT DISTINCT old_id AS source_id, old_id AS current_id, 0::BIGINT AS step,
           0::BIGINT AS n_renames, NULL::TIMESTAMP AS last_changed_at
    FROM steps
    UNION ALL
    SELECT source_id, new_id, steps.step, n_renames + (new_id IS NOT NULL)::INT, changed_at
    FROM walk JOIN steps ON old_id = current_id AND steps.step > walk.step
    QUALIFY steps.step = min(steps.step) OVER (PARTITION BY source_id)
),
outcomes AS (FROM walk QUALIFY step = max(step) OVER (PARTITION BY source_id))"""
