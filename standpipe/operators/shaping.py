"""Helpers for combining aggregates into reports."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count


def count_by(df: DataFrame, count_col: str, *keys: str) -> DataFrame:
    """Group by `keys` and return each group's row count in `count_col`."""
    return df.groupBy(*keys).agg(count("*").alias(count_col))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row, computing them in parallel."""
    unioned = union_by_name(*dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
