"""Jobs that load, profile and validate the survey tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from standpipe.operators import linkage, profiling
from standpipe.parallel import run_in_parallel
from standpipe.plans.views import NameResolver, validate_name
from standpipe.session import clone_session
from standpipe.sources.buckets import BucketSpec, get_buckets_if_balanced
from standpipe.sources.catalog import create_database, publish_table
from standpipe.sources.inputs import PAIRED_TABLES, Inputs
from standpipe.sources.outputs import FolderInUseError, TableLayout, Outputs
from standpipe.sources.schemas import FIELD_TABLES, SCHEMAS, SURVEY_KEYS

# Left join of visits to their scores, written as the union of an inner join and an anti join so
# that Spark can split a skewed key in either table across tasks.
SCORED_VISITS = """
WITH visit AS (
    SELECT record_id, location_id, source_id, time_of_record, visit_count, time_in_queue,
           assigned_employee_id
    FROM visits
)
SELECT visit.*, subjective_quality_score
FROM visit JOIN water_quality AS score ON visit.record_id = score.record_id
UNION ALL
SELECT *, NULL
FROM visit ANTI JOIN (SELECT DISTINCT record_id AS scored FROM water_quality)
    ON record_id = scored + 0
"""

# Only the DataSource V2 Parquet reader can push counts down to the file footers.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "csv",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def survey_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "water_survey",
    buckets: int | None = None,
) -> DataFrame:
    """Load the eight survey tables into a catalog database and return their row and key counts.

    All schemas are validated before any write. Reloading the same files writes nothing.
    `water_source` and `well_pollution` are bucketed and sorted by `source_id` so that downstream
    jobs can join them without a shuffle. `buckets` defaults to the number of shuffle partitions.
    Bucketing is skipped if `buckets` is 0, and for any table with a skewed `source_id`.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    outputs = Outputs(spark, output_dir)
    tables = inputs.read_all(*SURVEY_KEYS)
    batch_id = inputs.fingerprint(*tables)
    n_buckets = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        if buckets is None
        else buckets
    )

    def write_table(name: str, df: DataFrame) -> None:
        table = outputs.table(name)
        bucket_spec = (
            BucketSpec("source_id", n_buckets)
            if n_buckets and name in PAIRED_TABLES
            else None
        )
        if not table.holds(batch_id):
            table.replace(
                df,
                batch_id,
                layout=TableLayout(
                    df.schema, buckets=get_buckets_if_balanced(df, bucket_spec)
                ),
            )

    run_in_parallel(
        spark, *(partial(write_table, name, df) for name, df in tables.items())
    )
    create_database(outputs, database)
    published = {
        name: publish_table(outputs.table(name), f"{database}.{name}")
        for name in tables
    }
    return profiling.key_inventory(published, SURVEY_KEYS)


SURVEY_LOAD_SQL = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) - count(key) AS n_null_keys,
       count(DISTINCT key) AS n_keys
FROM (SELECT {" || '/' || ".join(key)} AS key FROM {table})
""" for table, key in SURVEY_KEYS.items())


def store_query_result(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "scored_visits",
    source: str = SCORED_VISITS,
    replace: bool = False,
) -> DataFrame:
    """Write a table copy or query result as the table `name` and read it back.

    `source` is a table name or a Spark SQL query, and defaults to visits joined to their scores.
    Names resolve to the output folder's tables and views first, then to the input tables. Raises
    `FolderInUseError` if `name` is an existing view, or an existing table and `replace` is not set.
    The input is never modified: the output table shadows it in later queries.
    """
    outputs = Outputs(spark, output_dir)
    normalized_name = validate_name(name).lower()
    resolver = NameResolver(clone_session(spark), [data_dir, outputs.folder])
    if normalized_name in resolver.tables:
        if not replace or Inputs(spark, outputs.folder).has_files(normalized_name):
            raise FolderInUseError(
                f"the input or output has a table named {name} already"
            )
    elif normalized_name in resolver.views:
        raise FolderInUseError(f"there is a view named {name} already")
    query = f"SELECT * FROM {source}" if source.strip().isidentifier() else source
    table_name = outputs.namesake(name) or (
        normalized_name if normalized_name in SCHEMAS else name
    )
    return outputs.table(table_name).replace(resolver.query(query))


STORE_QUERY_RESULT_SQL = """
SELECT visits.*, subjective_quality_score FROM visits LEFT JOIN water_quality USING (record_id)
"""


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the survey tables with their row counts, read from the Parquet footers."""
    inputs = Inputs(clone_session(spark, AGGREGATE_PUSHDOWN_SETTINGS), data_dir)
    return profiling.table_inventory(inputs.read_all(*SURVEY_KEYS))


TABLE_INVENTORY_SQL = f"SELECT table_name, n_rows FROM ({SURVEY_LOAD_SQL})"


def scan_table(
    spark: SparkSession, data_dir: str, table: str = "locations"
) -> DataFrame:
    """Read a full table after validating the schema of every file."""
    return Inputs(spark, data_dir, check_every_file=True).read(table)


SCAN_TABLE_SQL = "FROM locations"


def preview_table(
    spark: SparkSession, data_dir: str, table: str = "visits", n: int = 10
) -> DataFrame:
    """Return a deterministic preview of a table: the first `n` rows in key order."""
    return profiling.preview_table(
        Inputs(spark, data_dir).read(table), n, SCHEMAS[table].names
    )


PREVIEW_TABLE_SQL = "FROM visits ORDER BY record_id LIMIT 10"


def survey_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the field tables: nulls, approximate distinct count and range."""
    return profiling.column_profile(Inputs(spark, data_dir).read_all(*FIELD_TABLES))


def survey_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that violate referential integrity or an assumption of the analysis."""
    return profiling.survey_integrity_check(
        *Inputs(spark, data_dir).tables(*FIELD_TABLES)
    )


SURVEY_INTEGRITY_CHECK_SQL = """
WITH firsts AS (
    SELECT source_id, count(DISTINCT record_id) AS n FROM visits WHERE visit_count = 1 GROUP BY ALL
)
SELECT 'visit_without_location' AS check_name, count(*) AS n_rows
FROM visits ANTI JOIN locations USING (location_id)
UNION ALL SELECT 'visit_without_source', count(*)
FROM visits ANTI JOIN water_source USING (source_id)
UNION ALL SELECT 'visit_without_employee', count(*)
FROM visits ANTI JOIN employee USING (assigned_employee_id)
UNION ALL SELECT 'visit_without_score', count(*)
FROM visits ANTI JOIN water_quality USING (record_id)
UNION ALL SELECT 'score_without_visit', count(*)
FROM water_quality ANTI JOIN visits USING (record_id)
UNION ALL SELECT 'audit_without_location', count(*)
FROM auditor_report ANTI JOIN locations USING (location_id)
UNION ALL SELECT 'test_without_well', count(*)
FROM well_pollution
ANTI JOIN (FROM water_source WHERE lower(type_of_water_source) = 'well') USING (source_id)
UNION ALL SELECT 'revisit_not_shared_tap', count(*)
FROM visits JOIN (SELECT DISTINCT * FROM water_source) USING (source_id)
WHERE visit_count > 1 AND lower(type_of_water_source) IS DISTINCT FROM 'shared_tap'
UNION ALL SELECT 'ordinal_disagrees', count(*)
FROM water_quality AS score JOIN (SELECT DISTINCT * FROM visits) AS visit USING (record_id)
WHERE score.visit_count <> visit.visit_count
UNION ALL SELECT 'no_first_visit', count(*)
FROM water_source ANTI JOIN firsts USING (source_id)
UNION ALL SELECT 'several_first_visits', count(*)
FROM water_source JOIN firsts USING (source_id) WHERE n > 1
"""


def visit_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for visits with null or unmatched source or location IDs."""
    inputs = Inputs(spark, data_dir)
    return linkage.find_visit_id_corrections(
        inputs.visits, inputs.water_source, inputs.locations
    )


_SUGGESTED_IDS = ", ".join(
    f"""coalesce(
        (SELECT min({key}) FROM {ref_table} WHERE {key} = link.{key}),
        (SELECT min({key}) FROM {ref_table}
         WHERE lower(trim({key}, ' ')) = lower(trim(link.{key}, ' '))
         HAVING count(DISTINCT {key}) = 1),
        (SELECT min({key}) FROM sound WHERE {other_key} = link.{other_key} HAVING count(*) = 1)
    ) AS suggested_{key}"""
    for ref_table, key, other_key in (
        ("water_source", "source_id", "location_id"),
        ("locations", "location_id", "source_id"),
    )
)
VISIT_ID_REPAIRS_SQL = f"""
WITH links AS (SELECT source_id, location_id, count(*) AS n_visits FROM visits GROUP BY ALL),
sound AS (
    FROM links SEMI JOIN water_source USING (source_id) SEMI JOIN locations USING (location_id)
)
SELECT *, {_SUGGESTED_IDS} FROM (FROM links EXCEPT FROM sound) AS link
"""
