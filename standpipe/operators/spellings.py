"""Collation-aware counts that group the spelling variants of a name together.

Rows are pre-aggregated by exact spelling. The collation is applied only to that much smaller
result, because collated comparison is far slower than binary comparison.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, count, lit, struct

from standpipe.operators.shaping import count_by, union_by_name

# The Unicode collation that ignores case and accents, but not whitespace or punctuation.
IGNORE_CASE_AND_ACCENTS = "UNICODE_CI_AI"


def merge_spellings(counts: DataFrame, count_col: str, collation: str) -> DataFrame:
    """Sum `count_col`, grouping by all other columns under the collation.

    `counts` must have one row per exact spelling. Each group reports `n_spellings` and its most
    frequent spelling, with ties going to the lowest in code point order. Nulls form their own group.
    """
    name_cols = [name for name in counts.columns if name != count_col]
    most_frequent = F.min(struct(-col(count_col), *name_cols))
    merged = counts.groupBy(
        *(collate(name, collation).alias(f"_{name}") for name in name_cols)
    ).agg(
        *(most_frequent[name].alias(name) for name in name_cols),
        F.sum(count_col).alias(count_col),
        count("*").alias("n_spellings"),
    )
    return merged.select(*counts.columns, "n_spellings")


def apply_collation(
    counts: DataFrame, count_col: str, collation: str | None
) -> DataFrame:
    """Apply `merge_spellings`, keeping the input columns. Without a collation, this is a no-op."""
    return (
        merge_spellings(counts, count_col, collation).drop("n_spellings")
        if collation
        else counts
    )


def count_by_collated_names(
    df: DataFrame, count_col: str, *name_cols: str, collation: str | None
) -> DataFrame:
    """Group by `name_cols` under the collation and return each group's row count in `count_col`."""
    return apply_collation(count_by(df, count_col, *name_cols), count_col, collation)


def merged_spelling_report(
    employees: DataFrame,
    locations: DataFrame,
    mistakes: DataFrame,
    collation: str = IGNORE_CASE_AND_ACCENTS,
) -> DataFrame:
    """Union collated counts of staff by town, locations by town and province, and mistakes by name."""
    location_counts = count_by(locations, "n_rows", "province_name", "town_name")
    total = F.sum("n_rows").alias("n_rows")
    reports = {
        "employees_per_town": count_by(employees, "n_rows", "town_name"),
        "locations_per_town": location_counts.groupBy("town_name").agg(total),
        "locations_per_province": location_counts.groupBy("province_name").agg(total),
        "locations_per_province_town": location_counts,
        "mistakes_per_employee": mistakes.withColumnRenamed(
            "number_of_mistakes", "n_rows"
        ),
    }
    merged = (
        merge_spellings(counts, "n_rows", collation).withColumn(
            "report", lit(report_name)
        )
        for report_name, counts in reports.items()
    )
    return union_by_name(*merged).select(
        "report", "province_name", "town_name", "employee_name", "n_rows", "n_spellings"
    )
