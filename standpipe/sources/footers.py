"""Schema validation for every Parquet file of a table.

Spark infers a table's schema from one of its files, and reads a column that is missing from another
file as nulls. These checks run on the executors, and for a valid file they read only the footer and
any timestamp columns.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import islice
from operator import or_
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from standpipe.sources.outputs import StoredTable
from standpipe.sources.schemas import SCHEMAS, SchemaError, check_schema
from standpipe.sources.scratch import materialize, release

_FILE_BATCH_SIZE = 10_000
_MAX_FILE_LOG_SEGMENTS = 16

# A sentinel value for each type, far outside the range of real data.
_SENTINEL_DEFAULTS = {
    "bigint": "-9223372036854775701L",
    "int": "-2147483587",
    "double": "-1.7E308D",
    "string": "'\U0010fffd absent'",
    "date": "DATE'9999-12-17'",
    "timestamp_ntz": "TIMESTAMP_NTZ'9999-12-17 01:02:03'",
}


def check_files(spark: SparkSession, table: str, paths: Sequence[str]) -> None:
    """Raise a `SchemaError` naming a file under `paths` that has a missing or mistyped column."""
    _check_merged_schema(spark, table, paths)
    for file in _find_files_missing_columns(spark, table, paths).toLocalIterator():
        _check_file(spark, table, unquote(file.file_path))


class NewFileValidator:
    """Validates each file in a streaming source folder once.

    Validated files are logged in the table at `log_path`. Only new paths pass through the driver.
    """

    def __init__(self, spark: SparkSession, table: str, folder: str, log_path: str):
        self._spark = spark
        self._table = table
        self._folder = folder
        self._notes = StoredTable(spark, log_path)
        self._unnoted: list[DataFrame] = []

    def check(self) -> None:
        """Validate the schema of any files that haven't been validated yet."""
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        new_files = reader.load(self._folder).select("path")
        for validated in self._unnoted + (
            [self._notes.read()] if self._notes.exists() else []
        ):
            new_files = new_files.join(validated, "path", "left_anti")
        new_files = materialize(new_files.hint("rebalance"))
        if new_files.isEmpty():
            release(new_files)
            return
        paths = (file.path for file in new_files.toLocalIterator())
        while path_batch := list(islice(paths, _FILE_BATCH_SIZE)):
            check_files(self._spark, self._table, path_batch)
        self._unnoted.append(new_files)

    def note(self) -> None:
        """Append the validated files to the log so that later runs skip them."""
        while self._unnoted:
            self._notes.append(self._unnoted[-1])
            release(self._unnoted.pop())
        self._notes.tidy(_MAX_FILE_LOG_SEGMENTS)


def _check_file(spark: SparkSession, table: str, path: str) -> None:
    try:
        check_schema(table, spark.read.parquet(path).schema)
    except SchemaError as error:
        raise SchemaError(f"{error} (in {path})") from None


def _check_merged_schema(spark: SparkSession, table: str, paths: Sequence[str]) -> None:
    """Validate the merged schema. On failure, bisect the files to find the invalid one."""
    try:
        check_schema(
            table, spark.read.option("mergeSchema", True).parquet(*paths).schema
        )
        return
    except (SchemaError, PySparkException, Py4JJavaError):
        files = list(
            map(unquote, spark.read.schema(SCHEMAS[table]).parquet(*paths).inputFiles())
        )
    if len(files) == 1:
        _check_file(spark, table, files[0])
    elif files:
        _check_merged_schema(spark, table, files[::2])
        _check_merged_schema(spark, table, files[1::2])


def _find_files_missing_columns(
    spark: SparkSession, table: str, paths: Sequence[str]
) -> DataFrame:
    """Return the files in which a column reads as its sentinel default, indicating it is missing.

    Predicate pushdown skips files that have all the columns, based on their Parquet statistics.
    Spark can't push down these timestamp filters, so timestamp columns are scanned separately.
    """

    def scan_for_sentinels(fields: list[StructField]) -> DataFrame:
        defaults = [
            (field, _SENTINEL_DEFAULTS[field.dataType.simpleString()])
            for field in fields
        ]
        schema = StructType()
        for field, value in defaults:
            schema.add(field.name, field.dataType, metadata={"EXISTS_DEFAULT": value})
        is_default = reduce(
            or_, (col(field.name) == expr(value) for field, value in defaults)
        )
        df = spark.read.schema(schema).parquet(*paths)
        return df.filter(is_default).select("_metadata.file_path")

    ts_fields = [
        field for field in SCHEMAS[table] if field.dataType == TimestampNTZType()
    ]
    files = scan_for_sentinels(
        [field for field in SCHEMAS[table] if field not in ts_fields]
    )
    return (
        files.union(scan_for_sentinels(ts_fields)) if ts_fields else files
    ).distinct()
