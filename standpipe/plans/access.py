"""Jobs that report water access by region and the survey's summary metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from standpipe.functions.water import LONG_QUEUE_MINUTES, SOURCE_TYPES
from standpipe.operators import access, summary
from standpipe.plans.common_sql import (
    CORRECTED_TESTS_CTE,
    ENRICHED_SOURCES_CTE,
    VISIT_DETAILS_CTE,
)
from standpipe.plans.places import RURAL_SHARE_SQL
from standpipe.plans.queues import AVG_QUEUE_TIME_SQL
from standpipe.sources.catalog import publish_view
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import Outputs

_TYPE_COLUMNS = ", ".join(SOURCE_TYPES)
_TYPE_SHARE_EXPRS = ", ".join(
    f"""round(100 * sum(if(lower(type_of_water_source) = '{source_type}', people, 0))
              / nullif(sum(people), 0))::BIGINT AS {source_type}"""
    for source_type in SOURCE_TYPES
)


def combined_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish `combined_analysis_table`: first visits with location, source and corrected result."""
    inputs = Inputs(spark, data_dir)
    combined_df = access.combined_analysis(*inputs.site_tables(), inputs.are_paired)
    return publish_view(combined_df, "combined_analysis_table")


COMBINED_ANALYSIS_SQL = f"""
WITH {VISIT_DETAILS_CTE}
SELECT type_of_water_source, town_name, province_name, location_type, number_of_people_served,
       time_in_queue, results
FROM details WHERE visit_count = 1
"""


def write_regional_access(
    people_served: DataFrame, outputs: Outputs, batch_id: str = ""
) -> DataFrame:
    """Write the regional report and its town-level rows, and return the stored report."""
    report = outputs.table("regional_access").replace(
        access.regional_access_report(people_served), batch_id
    )
    towns = report.filter(col("level") == "town").drop("level")
    outputs.table("town_aggregated_water_access").replace(towns, batch_id)
    return report


def regional_access_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report access by source type and the share of broken home taps per province and town.

    Publishes the `combined_analysis_table` view, and writes the report to `regional_access` and
    its town-level rows to `town_aggregated_water_access`.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    tables = inputs.site_tables()
    publish_view(access.combined_analysis(*tables), "combined_analysis_table")
    people_served = access.sum_people_by_town_and_type(*tables)
    return write_regional_access(people_served, Outputs(spark, output_dir))


REGIONAL_ACCESS_REPORT_SQL = f"""
SELECT *, round(100 * tap_in_home_broken / nullif(tap_in_home_broken + tap_in_home, 0))::BIGINT
              AS pct_broken_taps
FROM (
    SELECT if(grouping(town_name) = 1, 'province', 'town') AS level, province_name, town_name,
           sum(people)::BIGINT AS people_served, {_TYPE_SHARE_EXPRS}
    FROM (SELECT *, coalesce(number_of_people_served, 0) AS people FROM ({COMBINED_ANALYSIS_SQL}))
    WHERE province_name IS NOT NULL
    GROUP BY province_name, ROLLUP (town_name)
)
"""


def _load_people_by_town_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.sum_people_by_town_and_type(*Inputs(spark, data_dir).site_tables())


def province_access_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the percentage of people served in each province by source type."""
    return access.province_access_pivot(_load_people_by_town_and_type(spark, data_dir))


PROVINCE_ACCESS_PIVOT_SQL = f"""
SELECT province_name, {_TYPE_COLUMNS} FROM ({REGIONAL_ACCESS_REPORT_SQL})
WHERE level = 'province' ORDER BY 1
"""


def town_access_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the percentage of people served in each town by source type."""
    return access.town_access_pivot(_load_people_by_town_and_type(spark, data_dir))


TOWN_ACCESS_PIVOT_SQL = f"""
SELECT province_name, town_name, {_TYPE_COLUMNS} FROM ({REGIONAL_ACCESS_REPORT_SQL})
WHERE level = 'town' ORDER BY 1, 2 NULLS FIRST
"""


def broken_tap_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of home tap users whose tap is broken, per town."""
    return access.broken_tap_share(
        access.town_access_pivot(_load_people_by_town_and_type(spark, data_dir))
    )


BROKEN_TAP_SHARE_SQL = f"""
SELECT province_name, town_name, pct_broken_taps FROM ({REGIONAL_ACCESS_REPORT_SQL})
WHERE level = 'town'
"""


def urban_rural_access_gap(
    spark: SparkSession, data_dir: str, long_queue_minutes: int = LONG_QUEUE_MINUTES
) -> DataFrame:
    """Compare rural and urban access to adequate water in each province."""
    return access.urban_rural_access_gap(
        *Inputs(spark, data_dir).site_tables(), long_queue_minutes
    )


URBAN_RURAL_ACCESS_GAP_SQL = f"""
WITH {ENRICHED_SOURCES_CTE},
judged AS (
    SELECT province_name,
           if(lower(location_type) = 'rural', people, 0) AS rural,
           if(lower(location_type) = 'urban', people, 0) AS urban,
           CASE kind
               WHEN 'tap_in_home' THEN true
               WHEN 'shared_tap' THEN time_in_queue BETWEEN 0 AND 29
               WHEN 'well' THEN all_clean
           END AS adequate
    FROM placed
)
SELECT province_name, sum(rural)::BIGINT AS rural_people, sum(urban)::BIGINT AS urban_people,
       100 * sum(if(adequate, rural, 0)) / nullif(rural_people, 0) AS pct_rural_adequate,
       100 * sum(if(adequate, urban, 0)) / nullif(urban_people, 0) AS pct_urban_adequate
FROM judged GROUP BY province_name
"""


def well_contamination_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each town's clean and contaminated wells, and the people served by unsafe ones."""
    return access.well_contamination_by_region(*Inputs(spark, data_dir).site_tables())


WELL_CONTAMINATION_BY_REGION_SQL = f"""
WITH {ENRICHED_SOURCES_CTE},
wells AS (
    SELECT *, CASE WHEN any_biological THEN 'biological' WHEN any_chemical THEN 'chemical'
                   WHEN any_clean THEN 'clean' ELSE 'unknown' END AS state
    FROM placed WHERE kind = 'well'
)
SELECT province_name, town_name,
       count(*) FILTER (state = 'biological') AS n_biological,
       count(*) FILTER (state = 'chemical') AS n_chemical,
       count(*) FILTER (state = 'clean') AS n_clean,
       count(*) FILTER (state = 'unknown') AS n_unknown,
       sum(if(state IN ('biological', 'chemical'), people, 0))::BIGINT AS people_at_risk,
       100 * n_clean / nullif(count(*) - n_unknown, 0) AS pct_clean
FROM wells GROUP BY province_name, town_name
"""


def contaminants_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each contaminant's rate per town with the national rate to help trace its cause."""
    return access.contaminants_by_town(*Inputs(spark, data_dir).site_tables())


CONTAMINANTS_BY_TOWN_SQL = f"""
WITH {ENRICHED_SOURCES_CTE},
tested AS (
    SELECT source_id, province_name, town_name, count(*) OVER () AS all_tested,
           count(*) OVER (PARTITION BY province_name, town_name) AS n_tested
    FROM placed WHERE kind = 'well' AND (any_biological OR any_chemical OR any_clean)
),
found AS (
    SELECT province_name, town_name,
           regexp_replace(lower(trim(description, ' ')), '^clean( |$)', '') AS finding,
           count(DISTINCT source_id) AS n_wells, n_tested, all_tested
    FROM tested JOIN corrected USING (source_id)
    WHERE lower(results) IN ('contaminated: chemical', 'contaminated: biological') AND finding <> ''
    GROUP BY ALL
)
SELECT * EXCLUDE (all_tested, rate), n_tested * rate AS expected_wells,
       (n_wells - expected_wells) / nullif(sqrt(expected_wells * (1 - rate)), 0) AS z_score
FROM (SELECT *, sum(n_wells) OVER (PARTITION BY finding) / all_tested AS rate FROM found)
"""


def survey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics: rural share, access by source type, clean wells and queue times."""
    return summary.survey_summary(*Inputs(spark, data_dir).site_tables())


SURVEY_SUMMARY_SQL = f"""
WITH {CORRECTED_TESTS_CTE},
days AS (
    SELECT dayname(time_of_record) AS name, isodow(time_of_record) AS day,
           avg(time_in_queue) AS wait
    FROM visits WHERE time_in_queue <> 0 AND time_of_record IS NOT NULL GROUP BY ALL
),
served AS (
    SELECT lower(type_of_water_source) AS kind, number_of_people_served AS people,
           if(kind IN ('tap_in_home', 'tap_in_home_broken'), people, 0) AS at_home
    FROM water_source
)
SELECT ({RURAL_SHARE_SQL}) AS pct_rural,
       100 * coalesce(sum(people) FILTER (kind = 'shared_tap'), 0) / nullif(sum(people), 0)
           AS pct_shared_tap,
       100 * sum(at_home) / nullif(sum(people), 0) AS pct_home_tap,
       100 * coalesce(sum(people) FILTER (kind = 'well'), 0) / nullif(sum(people), 0) AS pct_well,
       100 * coalesce(sum(people) FILTER (kind = 'tap_in_home_broken'), 0)
           / nullif(sum(at_home), 0) AS pct_home_broken,
       avg(people) FILTER (kind = 'shared_tap') AS people_per_shared_tap,
       (SELECT avg(if(lower(results) = 'clean', 100, 0)) FROM corrected) AS pct_wells_clean,
       ({AVG_QUEUE_TIME_SQL}) AS avg_queue_time,
       (SELECT name FROM days ORDER BY wait DESC, day LIMIT 1) AS longest_queue_day,
       (SELECT name FROM days ORDER BY wait, day LIMIT 1) AS shortest_queue_day
FROM served
"""
