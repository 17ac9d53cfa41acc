"""Working space in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from standpipe.sources.files import SharedPath

# Maps each materialized DataFrame to the callback that deletes its scratch folder.
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)
# The DataFrames materialized within the innermost `working_tables` block.
_intermediate_tables: ContextVar[list[DataFrame]] = ContextVar("working_tables")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It may be left unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="standpipe-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/standpipe-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch storage and read them back.

    This truncates lineage in a way that survives executor loss, and gives the planner accurate
    size statistics. The files are kept until Spark exits or `release` is called.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "scratch")
    cleanup = SharedPath(spark, folder).make_temporary_folder()
    rows.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _cleanup_callbacks[materialized_df] = cleanup
    _intermediate_tables.get([]).append(materialized_df)
    return materialized_df


def release(rows: DataFrame) -> None:
    """Delete the files of a `materialize` result that is no longer needed. No-op for any other."""
    if cleanup := _cleanup_callbacks.pop(rows, None):
        cleanup()


@contextmanager
def working_tables() -> Iterator[list[DataFrame]]:
    """Track the DataFrames materialized in the block and `release` them on exit, even on error."""
    intermediates: list[DataFrame] = []
    token = _intermediate_tables.set(intermediates)
    try:
        yield intermediates
    finally:
        _intermediate_tables.reset(token)
        for df in intermediates:
            release(df)


def materialize_with_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_fn` and `release` any intermediates it materialized."""
    with working_tables() as intermediates:
        materialized_df = materialize(build_fn())
        intermediates.remove(materialized_df)
    _intermediate_tables.get([]).append(materialized_df)
    return materialized_df
