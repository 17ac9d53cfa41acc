"""Skew-resistant joins and sorts that spread hot keys across many tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    sqrt,
)

from standpipe.functions.ratios import sum_or_zero
from standpipe.operators.shaping import union_by_name

# Broadcast limits: the row count, and the total bytes of all values cast to strings.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 * 2**20


def size_aggregates(df: DataFrame) -> list[Column]:
    """Return the row count and byte size aggregates to pass to `may_broadcast`."""
    row_string = concat_ws("", *(col(name).cast("string") for name in df.columns))
    return [count("*"), sum_or_zero(octet_length(row_string))]


def may_broadcast(n_rows: int, n_bytes: int) -> bool:
    """Return whether the measured size is within the broadcast limits."""
    return n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES


def are_few(df: DataFrame) -> bool:
    """Measure `df` and return whether it is small enough to broadcast."""
    return may_broadcast(*df.agg(*size_aggregates(df)).first())


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without scanning any rows."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_in_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough; otherwise leave it to a shuffle join.

    Measuring the size triggers a job, so `df` should already be materialized.
    """
    return broadcast(df) if are_few(df) else df


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are exact duplicates.

    Duplicates are dropped map-side before the shuffle, and the result stays partitioned by the key.
    """
    return df.dropDuplicates([key])


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    AQE splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the output partitioning. A join next to an aggregate or another join on the
    same key would share its partitioning, leaving the hot key in one task. Wrapping the join key in
    an expression prevents that. Only inner joins can also be split on the `right` side.
    """
    keys = [on] if isinstance(on, str) else on
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = [
        col(key) == _hide_from_optimizer(alias) for key, alias in key_aliases.items()
    ]
    return (
        left.join(right.withColumnsRenamed(key_aliases), condition, how)
        .drop(*key_aliases.values())
        .withColumns({key: _hide_from_optimizer(key) for key in keys})
    )


def _hide_from_optimizer(key: str) -> Column:
    """Wrap the key in a no-op expression that the optimizer can't simplify, nullable or not."""
    return greatest(key, key)


def skew_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join as the union of an inner and an anti join, so `right` may be skewed too."""
    return union_by_name(skew_join(left, right, key), skew_anti_join(left, right, key))


def skew_semi_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of `left` whose key exists in `right`. Either side may be skewed."""
    return skew_join(left, right.select(*keys).distinct(), keys, "left_semi")


def skew_anti_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of `left` whose key is null or not in `right`. Either side may be skewed."""
    return skew_join(left, right.select(*keys).distinct(), keys, "left_anti")


def add_match_flag(
    left: DataFrame, right: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` to `left` indicating whether each row's key exists in `right`."""
    right_keys = right.select(key).distinct().withColumn(flag_col, lit(True))
    return skew_join(left, right_keys, key, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on grouping keys, treating nulls as equal."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def repeated(df: DataFrame, count_col: str, number: str | None = None) -> DataFrame:
    """Replicate each row by its value in `count_col`, which must be positive.

    If `number` is given, a column of that name holds each copy's 1-based index. Rows are exploded
    in two stages with a repartition in between, so a million copies become a thousand chunks of a
    thousand, spread across all tasks.
    """
    n_copies = col(count_col)
    chunk_size = ceil(sqrt(count_col))
    chunks = df.withColumn("_to_go", explode(sequence(n_copies, lit(1), -chunk_size)))
    copy_index = explode(sequence(lit(1), least("_to_go", chunk_size)))
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    replicated = (
        chunks.repartition(n_partitions).withColumn("_copy", copy_index).drop(count_col)
    )
    if number:
        replicated = replicated.withColumn(number, col("_to_go") - col("_copy") + 1)
    return replicated.drop("_to_go", "_copy")


def salted_sort(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort globally, salting ties so that a heavily repeated sort key can be split across tasks.

    The salt is the input partition id, which is stable across task retries.
    """
    return df.orderBy(*sort_cols, spark_partition_id())
