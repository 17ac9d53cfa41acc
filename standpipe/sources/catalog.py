"""Register results in the Spark catalog so that analysts can query them with SQL."""

from pyspark.sql import DataFrame

from standpipe.sources.buckets import register_external_table
from standpipe.sources.files import SharedPath
from standpipe.sources.outputs import Outputs, StoredTable

_PUBLISHED_TABLE_COMMENT = "Published by standpipe"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as a temp view and return the view's DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def create_database(outputs: Outputs, database: str) -> None:
    """Create a database located at the output folder, if it doesn't already exist."""
    location = SharedPath(outputs.spark, outputs.folder).uri()
    outputs.spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :location",
        args={"database": database, "location": location},
    )


def publish_table(table: StoredTable, name: str) -> DataFrame:
    """Register a table that has a single data folder in the catalog, and return its DataFrame.

    The entry includes any bucket spec. It is external, so replacing it touches no files. Raises if
    the name belongs to a table standpipe didn't publish, because dropping it could delete its data.
    """
    spark = table.spark
    (folder,) = table.data_folders()
    if spark.catalog.tableExists(name):
        existing_table = spark.catalog.getTable(name)
        if (existing_table.tableType, existing_table.description) != (
            "EXTERNAL",
            _PUBLISHED_TABLE_COMMENT,
        ):
            raise ValueError(
                f"{name} already exists and was not published by standpipe"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    layout = table.layout()
    return register_external_table(
        spark, name, folder, layout.schema, layout.buckets, _PUBLISHED_TABLE_COMMENT
    )
