"""Distribution of surveyed locations by province, town and location type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    first,
    inline,
    lit,
    struct,
    trim,
    when,
)

from standpipe.functions.ratios import percentage, sum_or_zero
from standpipe.functions.text import normalize_text
from standpipe.functions.water import RURAL, is_location_type
from standpipe.operators.shaping import count_by, union_by_name
from standpipe.operators.skew import skew_join
from standpipe.operators.spellings import count_by_collated_names

_PLACE_COLUMNS = ("province_name", "town_name", "location_type")
_REPORT_LEVELS = {
    "province": ("province_name",),
    "town": ("town_name",),
    "province_town": ("province_name", "town_name"),
    "type": ("location_type",),
}


def locations_per_town(locations: DataFrame, collation: str | None = None) -> DataFrame:
    """Count locations per town name, descending. Same-named towns are merged across provinces."""
    counts = count_by_collated_names(
        locations, "records_per_town", "town_name", collation=collation
    )
    return counts.select("records_per_town", "town_name").orderBy(
        desc("records_per_town"), "town_name"
    )


def locations_per_province(
    locations: DataFrame, collation: str | None = None
) -> DataFrame:
    """Count locations per province, sorted by descending count."""
    counts = count_by_collated_names(
        locations, "records_per_province", "province_name", collation=collation
    )
    return counts.select("records_per_province", "province_name").orderBy(
        desc("records_per_province"), "province_name"
    )


def locations_per_province_town(
    locations: DataFrame, collation: str | None = None
) -> DataFrame:
    """Count locations per province and town, sorted by province and then descending count."""
    group_cols = ("province_name", "town_name")
    counts = count_by_collated_names(
        locations, "records_per_town", *group_cols, collation=collation
    )
    return counts.orderBy("province_name", desc("records_per_town"), "town_name")


def locations_per_type(locations: DataFrame) -> DataFrame:
    """Count locations per location type, sorted by ascending count."""
    counts = count_by(locations, "num_sources", "location_type")
    return counts.select("num_sources", "location_type").orderBy(
        "num_sources", "location_type"
    )


def rural_share(locations: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row with the percentage of rural locations, optionally weighted by `weight`."""
    row_weight = col(weight) if weight else lit(1)
    n_rural = sum_or_zero(when(is_location_type(RURAL), row_weight))
    return locations.agg(percentage(n_rural, F.sum(row_weight)).alias("pct_rural"))


def location_report(locations: DataFrame) -> DataFrame:
    """Return location counts and rural share overall and by province, town, both, and type.

    The table is scanned once; every level is rolled up from the counts at the finest grain.
    """
    base_counts = count_by(locations, "n", *_PLACE_COLUMNS).withColumn(
        "n_rural", when(is_location_type(RURAL), col("n"))
    )
    metrics = (
        sum_or_zero("n").alias("n_locations"),
        percentage(sum_or_zero("n_rural"), F.sum("n")).alias("pct_rural"),
    )
    grouping_sets = [
        struct(
            lit(level).alias("level"),
            *(
                when(lit(name in keys), col(name)).alias(name)
                for name in _PLACE_COLUMNS
            ),
        )
        for level, keys in _REPORT_LEVELS.items()
    ]
    level_counts = base_counts.select(inline(array(grouping_sets)), "n", "n_rural")
    return union_by_name(
        level_counts.groupBy("level", *_PLACE_COLUMNS).agg(*metrics),
        base_counts.agg(lit("total").alias("level"), *metrics),
    )


def find_spelling_fixes(locations: DataFrame) -> DataFrame:
    """Map each nonstandard `recorded` province, town or location type to its `standard` spelling.

    Among names that differ only in case or surrounding spaces, the standard is the most frequent
    one, trimmed.
    """
    spelling_counts = (
        count_by(locations, "n", *_PLACE_COLUMNS)
        .unpivot("n", _PLACE_COLUMNS, "column_name", "recorded")
        .groupBy("column_name", "recorded")
        .agg(F.sum("n").alias("n_locations"))
    )
    # Each window partition has only one row per spelling of a name.
    variant_window = Window.partitionBy("column_name", normalize_text("recorded"))
    most_frequent = first("recorded").over(
        variant_window.orderBy(desc("n_locations"), "recorded")
    )
    return spelling_counts.withColumn("standard", trim(most_frequent)).filter(
        col("recorded") != col("standard")
    )


def apply_spelling_fixes(locations: DataFrame, fixes: DataFrame) -> DataFrame:
    """Apply the output of `find_spelling_fixes`, so reports don't split a town by spelling."""
    for name in _PLACE_COLUMNS:
        spelling_lookup = fixes.filter(col("column_name") == name).select(
            col("recorded").alias(name), col("standard").alias("_standard")
        )
        joined = skew_join(locations, spelling_lookup, name, "left")
        locations = joined.withColumn(name, coalesce("_standard", name)).drop(
            "_standard"
        )
    return locations
