"""Test helpers for building small tables, running jobs and comparing results."""

import inspect
import math
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from standpipe.session import build_session
from standpipe.sources.files import SharedPath
from standpipe.sources.schemas import SCHEMAS

# Disable AQE coalescing so that small test tables span several partitions, like large ones.
MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


class Stopped(Exception):
    """Raised to simulate a job being killed mid-run."""


def start_spark(
    base_dir: Path, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    local_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", {**local_conf, **(extra_conf or {})})
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_before_commit(table: str, action: str):
    """Simulate a crash after a table's data files are written but before its commit marker."""
    write_text = SharedPath.write_text

    def write_or_crash(marker: SharedPath, text: str) -> None:
        if re.search(rf"/{table}/_commits/\d+\.{action}\.", marker.uri()):
            raise Stopped
        write_text(marker, text)

    with patch.object(SharedPath, "write_text", write_or_crash), pytest.raises(Stopped):
        yield


@contextmanager
def stopping_after_each_commit(number: int):
    """Simulate a crash right after any table writes the commit with the given number."""
    write_text = SharedPath.write_text

    def write_then_crash(marker: SharedPath, text: str) -> None:
        write_text(marker, text)
        if re.search(rf"/_commits/0+{number}\.", marker.uri()):
            raise Stopped

    with patch.object(SharedPath, "write_text", write_then_crash):
        yield


def _to_arrow_table(table: str, rows: Iterable[dict | tuple]) -> pa.Table:
    columns = SCHEMAS[table].names
    records = [
        r if isinstance(r, dict) else dict(zip(columns, r, strict=False)) for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table]))


def make_df(spark: SparkSession, table: str, *rows: dict | tuple) -> DataFrame:
    """Build an input DataFrame from dicts or tuples of leading columns, null-filling the rest."""
    return spark.createDataFrame(_to_arrow_table(table, rows), SCHEMAS[table])


def write_tables(data_dir: Path, tables: Mapping[str, list], files: int = 1) -> str:
    """Append each table's rows to the input directory as new Parquet files."""
    for table, rows in tables.items():
        table_dir = data_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            temp_path = table_dir / f".{uuid.uuid4().hex}.parquet"
            pq.write_table(_to_arrow_table(table, rows[part::files]), temp_path)
            temp_path.rename(table_dir / temp_path.name[1:])
    return str(data_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, query)[1]


def get_reference_sql(job: Callable) -> str | None:
    """Return the reference SQL defined in the job's module, or None if there is none."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)


def assert_rows(
    actual: DataFrame | list[tuple], expected: list[tuple], ordered: bool = False
):
    """Assert that the rows are equal, within a small floating-point tolerance."""

    def sort_key(row: tuple) -> list:
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    def values_match(got: object, want: object) -> bool:
        if isinstance(got, float) and want is not None:
            return math.isclose(got, want, rel_tol=1e-11, abs_tol=1e-11)
        return got == want

    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected), f"{actual[:5]}... is not {expected[:5]}..."
    for got, want in zip(actual, expected, strict=True):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"{got} is not {want}"


def run_all(names: Iterable[str], run: Callable[[str], object]) -> dict[str, Future]:
    """Run small jobs concurrently, since each one is mostly single-threaded."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run, name) for name in names}


def get_file_mtimes(root: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under `root`."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }
