"""Read and write CSV in the dialect used by spreadsheets and database exports.

Files have a header, and embedded quotes are escaped by doubling. An unquoted empty field is null,
while a quoted one is an empty string. Statement fields span multiple lines, so files are not
splittable: supply a large table as many files, and convert it to Parquet once.
"""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from standpipe.sources.schemas import SchemaError

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Null representation used in database dumps.
_NULL_MARKER = r"\N"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in the CSV header, using types from `schema` and defaulting to string.

    A value of the wrong type, or a file with a mismatched header, fails the job that reads it.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=_NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST",
    )
    types = {field.name: field.dataType for field in schema}
    fields = [
        StructField(name, types.get(name, StringType()))
        for name in reader.csv(path).columns
    ]
    return reader.csv(path, StructType(fields))


def check_csv(table: str, df: DataFrame) -> None:
    """Parse every source file of `df`, and raise `SchemaError` on an invalid header or value."""
    try:
        df.write.format("noop").mode("append").save()
    except Py4JJavaError as error:
        messages, cause = [], error.java_exception
        while cause:
            messages.append(str(cause.getMessage()).splitlines()[0])
            cause = cause.getCause()
        if "FAILED_READ_FILE" not in messages[0]:
            raise
        raise SchemaError(f"table {table}: {' '.join(messages)}") from None


def write_csv(df: DataFrame, folder: str) -> None:
    """Write `df` as CSV to a new folder, with one file per task."""
    df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(folder)
