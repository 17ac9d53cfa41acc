"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct, xxhash64

from standpipe.operators.skew import broadcast_if_small
from standpipe.sources.scratch import materialize

ROW_COLUMN = "row"


def row_key(*more: Column) -> Column:
    """Build a join key from a document's id and content hash.

    The key is never null, so rows with a null or reused id still get their own results.
    Only duplicate rows share a key.
    """
    return struct(
        col("doc_id").alias("doc_id"), xxhash64("text", *more).alias("content")
    )


def named(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name."""
    return [column.alias(name) for name, column in columns.items()]


def pack_rows(docs: DataFrame, /, **working_columns: Column) -> DataFrame:
    """Pack each row into a struct so that its columns can't collide with the working columns."""
    return docs.select(struct("*").alias(ROW_COLUMN), *named(**working_columns))


def unpack_rows(packed_df: DataFrame, /, **results: Column) -> DataFrame:
    """Reverse `pack_rows` and add the result columns, replacing any with the same name."""
    original_columns = [
        results.pop(name.lower(), col(ROW_COLUMN)[name]).alias(name)
        for name in packed_df.schema[ROW_COLUMN].dataType.names
    ]
    return packed_df.select(*original_columns, *named(**results))


def join_findings(df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Left join the findings to `df` on `key`.

    The findings are materialized and measured first. If small, they are broadcast to avoid
    shuffling `df`. Otherwise Spark can split a key skewed by duplicate rows across many tasks.
    """
    return df.join(broadcast_if_small(materialize(findings_df)), "key", "left")


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column in a form that the optimizer won't inline into later filters."""
    return df.withColumn(name, explode(array(value)))
