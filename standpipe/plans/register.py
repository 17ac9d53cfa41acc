"""Jobs that report on registered water sources and their quality scores."""

from pyspark.sql import DataFrame, SparkSession

from standpipe.functions.water import MAX_QUALITY_SCORE
from standpipe.operators import register
from standpipe.operators.register import POPULATION
from standpipe.sources.inputs import Inputs


def source_type_report(
    spark: SparkSession, data_dir: str, population: int = POPULATION
) -> DataFrame:
    """Report the source count, people served, population share and rank per source type."""
    return register.source_type_report(Inputs(spark, data_dir).water_source, population)


SOURCE_TYPE_REPORT_SQL = """
SELECT *,
       round(100 * people_served / 27000000)::BIGINT AS percentage_people_per_source,
       round(100 * people_served / nullif(total_people_served, 0))::BIGINT AS pct_of_surveyed,
       rank() OVER (ORDER BY people_served DESC NULLS LAST) AS rank_by_population
FROM (
    SELECT type_of_water_source, count(*) AS count_of_sources,
           sum(number_of_people_served)::BIGINT AS people_served,
           avg(number_of_people_served) AS average_people_served,
           (SELECT sum(number_of_people_served) FROM water_source)::BIGINT AS total_people_served
    FROM water_source GROUP BY 1
)
"""


def source_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct source types in `water_source`, including spelling variants."""
    return register.source_types(Inputs(spark, data_dir).water_source)


SOURCE_TYPES_SQL = f"SELECT type_of_water_source FROM ({SOURCE_TYPE_REPORT_SQL})"


def sources_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sources of each type, sorted by count descending."""
    return register.sources_per_type(Inputs(spark, data_dir).water_source)


SOURCES_PER_TYPE_SQL = f"""
SELECT type_of_water_source, count_of_sources FROM ({SOURCE_TYPE_REPORT_SQL})
ORDER BY 2 DESC, 1 NULLS FIRST
"""


def avg_people_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of people served per source, by source type."""
    return register.avg_people_per_type(Inputs(spark, data_dir).water_source)


AVG_PEOPLE_PER_TYPE_SQL = f"""
SELECT type_of_water_source, average_people_served FROM ({SOURCE_TYPE_REPORT_SQL})
"""


def people_share_per_type(
    spark: SparkSession, data_dir: str, population: int | None = None
) -> DataFrame:
    """Compute each source type's share of the people surveyed, or of `population` if given."""
    return register.people_share_per_type(
        Inputs(spark, data_dir).water_source, population
    )


PEOPLE_SHARE_PER_TYPE_SQL = f"""
SELECT type_of_water_source, people_served, pct_of_surveyed AS percentage_people_per_source
FROM ({SOURCE_TYPE_REPORT_SQL}) ORDER BY 3 DESC NULLS LAST, 1 NULLS FIRST
"""


def rank_source_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank source types by people served to prioritize improvements."""
    return register.rank_source_types(Inputs(spark, data_dir).water_source)


RANK_SOURCE_TYPES_SQL = f"""
SELECT type_of_water_source, people_served AS total_population_served, rank_by_population
FROM ({SOURCE_TYPE_REPORT_SQL})
"""


def total_people_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the number of people served across all registered sources."""
    return register.total_people_served(Inputs(spark, data_dir).water_source)


TOTAL_PEOPLE_SERVED_SQL = """
SELECT sum(number_of_people_served)::BIGINT AS people_served FROM water_source
"""


def source_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count `water_source` rows per source ID, sorted by count descending, to find duplicates."""
    return register.source_id_counts(Inputs(spark, data_dir).water_source)


SOURCE_ID_COUNTS_SQL = """
SELECT source_id, count(*) AS num FROM water_source GROUP BY ALL ORDER BY 2 DESC, 1
"""


def source_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources within each type by people served to prioritize high-impact repairs."""
    return register.source_priority(Inputs(spark, data_dir).water_source)


SOURCE_PRIORITY_SQL = """
SELECT *, row_number() OVER most_people_first AS priority_rank
FROM water_source
WINDOW most_people_first AS (
    PARTITION BY type_of_water_source ORDER BY number_of_people_served DESC NULLS LAST, source_id
)
ORDER BY type_of_water_source NULLS FIRST, priority_rank
"""


def top_quality_taps(
    spark: SparkSession, data_dir: str, score: int = MAX_QUALITY_SCORE
) -> DataFrame:
    """List home taps with the given quality score (default: the maximum), one row per visit."""
    inputs = Inputs(spark, data_dir)
    return register.top_quality_taps(
        inputs.visits, inputs.water_quality, inputs.water_source, score
    )


TOP_QUALITY_TAPS_SQL = """
SELECT water_source.*, subjective_quality_score
FROM water_source JOIN visits USING (source_id) JOIN water_quality USING (record_id)
WHERE subjective_quality_score = 10 AND starts_with(lower(type_of_water_source), 'tap')
"""


def revisited_top_scores(
    spark: SparkSession,
    data_dir: str,
    min_visit: int = 2,
    score: int = MAX_QUALITY_SCORE,
) -> DataFrame:
    """Find top quality scores recorded on repeat visits, which suggest data entry errors."""
    return register.revisited_top_scores(
        Inputs(spark, data_dir).water_quality, min_visit, score
    )


REVISITED_TOP_SCORES_SQL = """
FROM water_quality WHERE visit_count >= 2 AND subjective_quality_score = 10
"""


def source_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each source's location, visits, queue time, score and max biological reading."""
    inputs = Inputs(spark, data_dir)
    return register.source_dossier(
        inputs.water_source,
        inputs.visits,
        inputs.water_quality,
        inputs.locations,
        inputs.well_pollution,
    )


SOURCE_DOSSIER_SQL = """
WITH histories AS (
    SELECT source_id,
           first(location_id ORDER BY record_id) FILTER (visit.visit_count = 1) AS location_id,
           count(*) AS visits, min(time_of_record) AS first_seen, max(time_of_record) AS last_seen,
           avg(time_in_queue) FILTER (time_in_queue <> 0) AS avg_queue_time,
           avg(subjective_quality_score) AS avg_score
    FROM (SELECT DISTINCT * FROM visits) AS visit
    LEFT JOIN (SELECT DISTINCT * FROM water_quality) USING (record_id)
    GROUP BY source_id
),
readings AS (SELECT source_id, max(biological) AS max_biological FROM well_pollution GROUP BY ALL)
SELECT source.*, location_id, province_name, town_name, coalesce(visits, 0) AS n_visits,
       first_seen, last_seen, avg_queue_time, avg_score, max_biological
FROM (SELECT DISTINCT * FROM water_source) AS source
LEFT JOIN histories USING (source_id)
LEFT JOIN readings USING (source_id)
LEFT JOIN locations USING (location_id)
"""
