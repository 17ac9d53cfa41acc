"""Country-level statistics that put the survey in context."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from standpipe.functions.text import is_one_of


def country_population(
    access: DataFrame, country: str, year: int | None = None
) -> DataFrame:
    """Sum a country's population for `year`, or over all years, converting from thousands."""
    country_rows = access.filter(is_one_of("name", country))
    if year is not None:
        country_rows = country_rows.filter(col("year") == year)
    return country_rows.groupBy("name").agg(
        F.round(F.sum("pop_n") * 1000, 2).alias("total_population")
    )


def rural_access_change(access: DataFrame) -> DataFrame:
    """Compute `arc`, the change in basic rural access since a country's previous reported year."""
    # Each country has one row per year, so a plain window is safe.
    previous = lag("wat_bas_r").over(Window.partitionBy("name").orderBy("year"))
    changes = access.select("name", "year", (col("wat_bas_r") - previous).alias("arc"))
    return changes.orderBy("name", "year")
