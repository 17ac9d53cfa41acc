"""SparkSession helpers and the recommended configuration for the jobs."""

import math
import uuid
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark records average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Prefer a shuffled hash join to a sort-merge join when all partitions of one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep a sketch per province and month in memory, avoiding the sort-based aggregation fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Iterations and micro-batches repeat their plans, so cache the generated code for all stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Config keys that control how many compressed bytes each task reads.
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)
# Approximate compressed shuffle size of a row with a few id and numeric columns.
_NARROW_ROW_BYTES = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("standpipe")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with this session's config plus `settings`, and isolated temp views."""
    session = spark.newSession()
    conf_diff = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in [*conf_diff, *(settings or {}).items()]:
        # A builder may have added application-level configs, which can't be set on a session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Bind `df` to another session in the same application, so that session's config applies."""
    spark = df.sparkSession
    view_name = f"standpipe_{uuid.uuid4().hex}"
    if session is spark:
        return df
    database = spark.conf.get("spark.sql.globalTempDatabase")
    df.createGlobalTempView(view_name)
    try:
        return session.table(f"{database}.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def build_session_for_row_count(
    spark: SparkSession, n_rows: int, rows_per_task: int
) -> SparkSession:
    """Return a session that splits `n_rows` narrow rows into tasks of up to about `rows_per_task`.

    Spark sizes tasks by compressed bytes, but narrow rows use many times that in sorts and hash
    tables. Settings that already give smaller tasks are kept, and `spark` is not modified.
    """
    if n_rows <= rows_per_task:
        return spark
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        key: min(parse_bytes(spark.conf.get(key)), rows_per_task * _NARROW_ROW_BYTES)
        for key in _PARTITION_SIZE_KEYS
    }
    partitions_key = "spark.sql.shuffle.partitions"
    settings[partitions_key] = max(
        int(spark.conf.get(partitions_key)), math.ceil(n_rows / rows_per_task)
    )
    return clone_session(spark, {key: str(value) for key, value in settings.items()})
