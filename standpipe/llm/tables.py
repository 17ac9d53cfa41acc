"""Read and validate the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from standpipe.sources.files import SharedPath
from standpipe.sources.schemas import SchemaError

# Required columns per table. Extra columns are passed through.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "url", "html"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "quality"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}
# Default Parquet row group size. Smaller files often have one row group, readable by only one task.
_ROW_GROUP_BYTES = 128 * 2**20
_BYTES_PER_TASK = 2**19


def read_table(spark: SparkSession, directory: str, table: str) -> DataFrame:
    """Read `<table>.parquet`, a file or a directory, and validate its required columns.

    Processing text costs far more than reading it, so a single small file is repartitioned to
    increase parallelism.
    """
    path = f"{str(directory).rstrip('/')}/{table}.parquet"
    df = spark.read.parquet(path)
    location = SharedPath(spark, path)
    actual_columns = {name.lower() for name in df.columns}
    if missing := [
        name for name in REQUIRED_COLUMNS[table] if name not in actual_columns
    ]:
        raise SchemaError(f"table {table} lacks the columns {', '.join(missing)}")
    if (
        location.is_file()
        and _BYTES_PER_TASK < (size := location.size()) < _ROW_GROUP_BYTES
    ):
        n_cores = spark.sparkContext.defaultParallelism
        return df.repartition(min(n_cores, size // _BYTES_PER_TASK + 1))
    return df
