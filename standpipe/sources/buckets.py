"""Tables bucketed by a key, so that joins and aggregations on that key avoid a shuffle.

Each bucket is one sorted Parquet file. Spark only gets bucketing metadata from the catalog, so
reads and writes temporarily register the folder as an external table. Dropping it deletes no files.

Each bucket is read by one task, and adaptive query execution can't split it. Tables are therefore
only bucketed if evenly distributed, and data with skewed keys must be joined using `skew_join`.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from standpipe.sources.files import SharedPath

# A bucket is skewed above twice the mean size plus this many rows, which allows for random noise.
_SKEW_TOLERANCE_ROWS = 100


class BucketSpec(NamedTuple):
    """`n` buckets by the hash of `key`. Tables with the same spec are co-partitioned."""

    key: str
    n: int

    def clause(self) -> str:
        """Return the bucketing clause for a CREATE TABLE statement."""
        return f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.n} BUCKETS"


def get_buckets_if_balanced(
    df: DataFrame, buckets: BucketSpec | None
) -> BucketSpec | None:
    """Return `buckets`, or None if `df` lacks the bucket key or any bucket would be skewed."""
    if not buckets or buckets.key not in df.columns:
        return None
    bucket_sizes_df = df.groupBy(pmod(F.hash(buckets.key), lit(buckets.n))).count()
    is_skewed = F.max("count") > 2 * F.sum("count") / buckets.n + _SKEW_TOLERANCE_ROWS
    return None if bucket_sizes_df.agg(is_skewed).first()[0] else buckets


def write_buckets(df: DataFrame, folder: str, buckets: BucketSpec) -> None:
    """Write one sorted file per bucket into a new folder."""
    spark, (key, n_buckets) = df.sparkSession, buckets
    with _temporary_table_name(spark) as name:
        writer = (
            df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
        )
        writer.saveAsTable(name, format="parquet", path=SharedPath(spark, folder).uri())


def read_buckets(
    spark: SparkSession, folder: str, schema: StructType, buckets: BucketSpec
) -> DataFrame:
    """Read the output of `write_buckets` from any session, preserving its bucketing metadata."""
    with _temporary_table_name(spark) as name:
        return register_external_table(spark, name, folder, schema, buckets)


def register_external_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType,
    buckets: BucketSpec | None,
    comment: str = "",
) -> DataFrame:
    """Register a Parquet folder as an external table in the catalog, and return its DataFrame."""
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) USING parquet"
        f" {buckets.clause() if buckets else ''} LOCATION :location COMMENT :comment",
        args={
            "name": name,
            "location": SharedPath(spark, folder).uri(),
            "comment": comment,
        },
    )
    return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"standpipe_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
