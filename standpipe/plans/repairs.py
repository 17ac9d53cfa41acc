"""Jobs that identify and prioritize repairs."""

from pyspark.sql import DataFrame, SparkSession

from standpipe.functions.water import LONG_QUEUE_MINUTES
from standpipe.operators import repairs
from standpipe.plans.common_sql import ENRICHED_SOURCES_CTE, VISIT_DETAILS_CTE
from standpipe.sources.inputs import Inputs


def improvement_plan(
    spark: SparkSession,
    data_dir: str,
    long_queue: int = LONG_QUEUE_MINUTES,
    first_visit_only: bool = False,
) -> DataFrame:
    """Derive the repair for each visit from source type, corrected test result and queue time."""
    inputs = Inputs(spark, data_dir)
    tables = inputs.site_tables()
    return repairs.improvement_plan(
        *tables, long_queue, first_visit_only, inputs.are_paired
    )


IMPROVEMENT_PLAN_SQL = f"""
WITH {VISIT_DETAILS_CTE}
SELECT address, town_name, province_name, source_id, type_of_water_source, results,
       improvement AS improvements
FROM details
"""


def source_site_details(
    spark: SparkSession, data_dir: str, first_visit_only: bool = False
) -> DataFrame:
    """List each visited source with its address and corrected test result."""
    inputs = Inputs(spark, data_dir)
    return repairs.source_site_details(
        *inputs.site_tables(), first_visit_only, inputs.are_paired
    )


SOURCE_SITE_DETAILS_SQL = (
    f"SELECT * EXCLUDE (improvements) FROM ({IMPROVEMENT_PLAN_SQL})"
)


def improvement_totals(
    spark: SparkSession, data_dir: str, long_queue: int = LONG_QUEUE_MINUTES
) -> DataFrame:
    """Roll up repairs and people served by town, province and country for crew planning."""
    return repairs.improvement_totals(
        *Inputs(spark, data_dir).site_tables(), long_queue
    )


_SOURCE_IMPROVEMENTS_CTE = f"""{ENRICHED_SOURCES_CTE},
jobs AS (
    SELECT *, if(kind = 'shared_tap', time_in_queue // 30, 1) AS units,
           CASE kind
               WHEN 'river' THEN 'Drill well'
               WHEN 'shared_tap' THEN if(time_in_queue >= 30, 'Install taps nearby', NULL)
               WHEN 'tap_in_home_broken' THEN 'Diagnose local infrastructure'
               WHEN 'well' THEN CASE WHEN any_biological THEN 'Install UV and RO filter'
                                     WHEN any_chemical THEN 'Install RO filter' END
           END AS improvement
    FROM placed
)"""
IMPROVEMENT_TOTALS_SQL = f"""
WITH {_SOURCE_IMPROVEMENTS_CTE}
SELECT CASE grouping(province_name, town_name) WHEN 0 THEN 'town' WHEN 1 THEN 'province'
            ELSE 'country' END AS level,
       province_name, town_name, improvement, count(*) AS n_sources,
       sum(units)::BIGINT AS n_units, sum(people)::BIGINT AS people_served
FROM jobs WHERE improvement IS NOT NULL
GROUP BY improvement, ROLLUP (province_name, town_name)
"""


def repair_work_packages(
    spark: SparkSession,
    data_dir: str,
    stops: int = 20,
    long_queue: int = LONG_QUEUE_MINUTES,
) -> DataFrame:
    """Split repairs into crew work packages by town and improvement type, ordered by address."""
    return repairs.repair_work_packages(
        *Inputs(spark, data_dir).site_tables(), stops, long_queue
    )


REPAIR_WORK_PACKAGES_SQL = f"""
WITH {_SOURCE_IMPROVEMENTS_CTE},
parsed AS (
    SELECT *, regexp_extract(trim(address, ' '), '(?s)^([0-9]{{1,9}}) (.+)$', ['house', 'street'])
                  AS part
    FROM jobs WHERE improvement IS NOT NULL
)
SELECT province_name, town_name, improvement, (row_number() OVER route + 19) // 20 AS package_no,
       row_number() OVER route - 20 * (package_no - 1) AS stop_no, source_id, address
FROM parsed
WINDOW route AS (
    PARTITION BY province_name, town_name, improvement
    ORDER BY nullif(lower(part.street), '') NULLS LAST, try_cast(part.house AS INT), source_id
)
"""


def repair_priority_coverage(
    spark: SparkSession, data_dir: str, long_queue: int = LONG_QUEUE_MINUTES
) -> DataFrame:
    """Rank all repairs by people served and compute the cumulative coverage at each rank."""
    inputs = Inputs(spark, data_dir)
    return repairs.repair_priority_coverage(
        inputs.water_source, inputs.visits, inputs.well_pollution, long_queue
    )


REPAIR_PRIORITY_COVERAGE_SQL = f"""
WITH {ENRICHED_SOURCES_CTE},
in_need AS (
    SELECT DISTINCT source_id, coalesce(number_of_people_served, 0)::BIGINT AS people_served
    FROM water_source LEFT JOIN findings USING (source_id)
    WHERE CASE lower(type_of_water_source)
        WHEN 'river' THEN true
        WHEN 'shared_tap' THEN source_id IN (
            SELECT source_id FROM visits WHERE visit_count = 1 AND time_in_queue >= 30
        )
        WHEN 'tap_in_home_broken' THEN true
        WHEN 'well' THEN any_biological OR any_chemical
    END
)
SELECT *, row_number() OVER queue AS repair_order,
       (sum(people_served) OVER queue)::BIGINT AS cumulative_people,
       100 * cumulative_people / nullif(sum(people_served) OVER (), 0) AS cumulative_pct
FROM in_need WINDOW queue AS (ORDER BY people_served DESC, source_id)
"""


def river_drilling_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces by people served by rivers to allocate trucks and drilling crews."""
    inputs = Inputs(spark, data_dir)
    return repairs.river_drilling_priority(
        inputs.water_source, inputs.visits, inputs.locations
    )


RIVER_DRILLING_PRIORITY_SQL = f"""
WITH {ENRICHED_SOURCES_CTE}
SELECT province_name, count(*) FILTER (kind = 'river') AS n_rivers,
       sum(if(kind = 'river', people, 0))::BIGINT AS river_people,
       sum(people)::BIGINT AS total_people,
       100 * river_people / nullif(total_people, 0) AS pct_river,
       rank() OVER (ORDER BY river_people DESC) AS priority_rank
FROM placed GROUP BY province_name
"""


def shared_tap_town_priority(
    spark: SparkSession, data_dir: str, long_queue: int = LONG_QUEUE_MINUTES
) -> DataFrame:
    """Rank towns by people served by shared taps and compute how many new taps each needs."""
    inputs = Inputs(spark, data_dir)
    return repairs.shared_tap_town_priority(
        inputs.water_source, inputs.visits, inputs.locations, long_queue
    )


SHARED_TAP_TOWN_PRIORITY_SQL = f"""
WITH {ENRICHED_SOURCES_CTE}
SELECT province_name, town_name, count(*) AS n_taps, sum(people)::BIGINT AS people_served,
       count(*) FILTER (time_in_queue >= 30) AS n_long_queue,
       sum(if(time_in_queue >= 30, time_in_queue // 30, 0))::BIGINT AS taps_to_install,
       rank() OVER (ORDER BY people_served DESC) AS priority_rank
FROM placed WHERE kind = 'shared_tap' GROUP BY province_name, town_name
"""


def broken_tap_clusters(
    spark: SparkSession, data_dir: str, max_gap: int = 10, min_sources: int = 3
) -> DataFrame:
    """Find clusters of broken home taps on a street, which may indicate a shared broken pipe."""
    inputs = Inputs(spark, data_dir)
    return repairs.broken_tap_clusters(
        inputs.water_source, inputs.visits, inputs.locations, max_gap, min_sources
    )


BROKEN_TAP_CLUSTERS_SQL = f"""
WITH {ENRICHED_SOURCES_CTE},
taps AS (
    SELECT province_name, town_name, people, split_part(site, ' ', 1)::INT AS house,
           lower(site[instr(site, ' ') + 1:]) AS street
    FROM (SELECT *, trim(address, ' ') AS site FROM placed)
    WHERE kind = 'tap_in_home_broken' AND regexp_full_match(site, '(?s)[0-9]{{1,9}} .+')
),
gaps AS (
    SELECT *, house - lag(house) OVER (PARTITION BY province_name, town_name, street ORDER BY house)
                  AS gap
    FROM taps
),
clustered AS (
    SELECT *, count(*) FILTER (gap > 10) OVER (
        PARTITION BY province_name, town_name, street ORDER BY house
    ) AS stretch
    FROM gaps
)
SELECT province_name, town_name, street, min(house) AS first_number, max(house) AS last_number,
       count(*) AS n_sources, sum(people)::BIGINT AS people_served
FROM clustered GROUP BY province_name, town_name, street, stretch HAVING n_sources >= 3
"""
