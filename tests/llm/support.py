"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from standpipe.llm.tables import REQUIRED_COLUMNS

_SYLLABLES = (
    "ba be di do fu ga hi jo ka lu mé ni ño pa qu ro sü ta ve wo xi yo zu 水".split()
)
# Names that the operators use for temporary columns, plus names that need quoting.
CONFLICTING_COLUMNS = (
    "row key words at token block window start counts tokens origin lines dropped page size root"
    " a.b KEY2 count number"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark: SparkSession, rows: Iterable[tuple], more: str = "") -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with temporary column names."""
    return add_conflicting_columns(
        table(spark, f"doc_id long, text string{more}", rows)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def generate_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def run_corpus_sql(corpus_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `corpus_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in REQUIRED_COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(corpus_dir, name)}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()
