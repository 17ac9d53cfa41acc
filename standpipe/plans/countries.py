"""Jobs that compute country-level statistics as context for the survey."""

from pyspark.sql import DataFrame, SparkSession

from standpipe.operators import countries
from standpipe.sources.inputs import Inputs

SURVEYED_COUNTRY = "Orvandeth"


def country_population(
    spark: SparkSession,
    data_dir: str,
    country: str = SURVEYED_COUNTRY,
    year: int | None = None,
) -> DataFrame:
    """Return a country's population for `year`, or the sum over all reported years if omitted."""
    return countries.country_population(
        Inputs(spark, data_dir).global_water_access, country, year
    )


COUNTRY_POPULATION_SQL = f"""
SELECT name, round(1000 * sum(pop_n), 2) AS total_population
FROM global_water_access WHERE name ILIKE '{SURVEYED_COUNTRY}' GROUP BY ALL
"""


def rural_access_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's change in basic rural access between consecutive reported years."""
    return countries.rural_access_change(Inputs(spark, data_dir).global_water_access)


RURAL_ACCESS_CHANGE_SQL = """
SELECT later.name, later.year, later.wat_bas_r - earlier.wat_bas_r AS arc
FROM global_water_access AS later
ASOF LEFT JOIN global_water_access AS earlier
    ON later.name = earlier.name AND later.year > earlier.year
ORDER BY 1, 2
"""
