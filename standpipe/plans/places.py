"""Jobs that count and clean the surveyed locations.

Names are matched exactly unless a job is given a `collation` such as UNICODE_CI_AI.
"""

from pyspark.sql import DataFrame, SparkSession

from standpipe.operators import places
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import Outputs

_PCT_RURAL_EXPR = (
    "100 * count(*) FILTER (lower(location_type) = 'rural') / nullif(count(*), 0)"
)


def location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute location counts and rural percentages overall and by province, town and type."""
    return places.location_report(Inputs(spark, data_dir).locations)


LOCATION_REPORT_SQL = f"""
SELECT CASE grouping(province_name, town_name, location_type)
           WHEN 1 THEN 'province_town' WHEN 3 THEN 'province' WHEN 5 THEN 'town'
           WHEN 6 THEN 'type' ELSE 'total'
       END AS level,
       province_name, town_name, location_type, count(*) AS n_locations, {_PCT_RURAL_EXPR} AS pct_rural
FROM locations
GROUP BY GROUPING SETS (CUBE (province_name, town_name), (location_type))
"""


def locations_per_town(
    spark: SparkSession, data_dir: str, collation: str | None = None
) -> DataFrame:
    """Count locations by town name, sorted by descending count."""
    return places.locations_per_town(Inputs(spark, data_dir).locations, collation)


LOCATIONS_PER_TOWN_SQL = """
SELECT count(*) AS records_per_town, town_name FROM locations
GROUP BY ALL ORDER BY 1 DESC, 2 NULLS FIRST
"""


def locations_per_province(
    spark: SparkSession, data_dir: str, collation: str | None = None
) -> DataFrame:
    """Count locations by province, sorted by descending count."""
    return places.locations_per_province(Inputs(spark, data_dir).locations, collation)


LOCATIONS_PER_PROVINCE_SQL = """
SELECT count(*) AS records_per_province, province_name FROM locations
GROUP BY ALL ORDER BY 1 DESC, 2 NULLS FIRST
"""


def locations_per_province_town(
    spark: SparkSession, data_dir: str, collation: str | None = None
) -> DataFrame:
    """Count locations by province and town, sorted by province and then descending count."""
    return places.locations_per_province_town(
        Inputs(spark, data_dir).locations, collation
    )


LOCATIONS_PER_PROVINCE_TOWN_SQL = """
SELECT province_name, town_name, count(*) AS records_per_town FROM locations
GROUP BY ALL ORDER BY 1 NULLS FIRST, 3 DESC, 2 NULLS FIRST
"""


def locations_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count locations by type, sorted by ascending count."""
    return places.locations_per_type(Inputs(spark, data_dir).locations)


LOCATIONS_PER_TYPE_SQL = """
SELECT count(*) AS num_sources, location_type FROM locations
GROUP BY ALL ORDER BY 1, 2 NULLS FIRST
"""


def rural_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of locations that are rural."""
    return places.rural_share(Inputs(spark, data_dir).locations)


RURAL_SHARE_SQL = f"SELECT {_PCT_RURAL_EXPR} AS pct_rural FROM locations"


def location_cleanup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize province, town and location type spellings and write the `locations` table.

    The replacements are written to the `location_spellings` table for review.
    """
    inputs = Inputs(spark, data_dir, check_every_file=True)
    locations = inputs.locations
    outputs = Outputs(spark, output_dir)
    fixes = outputs.table("location_spellings").replace(
        places.find_spelling_fixes(locations)
    )
    return outputs.table("locations").replace(
        places.apply_spelling_fixes(locations, fixes)
    )


_STANDARD_SPELLING_EXPRS = ", ".join(
    f"""(SELECT trim({name}, ' ') FROM locations
         WHERE lower(trim({name}, ' ')) = lower(trim(place.{name}, ' '))
         GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1) AS {name}"""
    for name in ("province_name", "town_name", "location_type")
)
LOCATION_CLEANUP_SQL = (
    f"SELECT * REPLACE ({_STANDARD_SPELLING_EXPRS}) FROM locations AS place"
)
