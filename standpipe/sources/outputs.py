"""Parquet output tables with atomic commits, so an interrupted job never exposes a partial write.

Spark can neither update Parquet in place nor overwrite it safely, so every write goes to a new
numbered folder (a segment) and becomes visible only once a commit marker lists it (see `commits`):

    <table>/_data/_commit=7/part-*.parquet

The marker also records the table layout and the ID of the batch that was written, which lets a
restarted job skip committed batches. Nothing is ever deleted, and a table must have only one
writer at a time.
"""

import logging
from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, spark_partition_id
from pyspark.sql.types import StructType

from standpipe.sources.buckets import (
    BucketSpec,
    get_buckets_if_balanced,
    read_buckets,
    write_buckets,
)
from standpipe.sources.commits import Commit, CommitLog
from standpipe.sources.files import SharedPath
from standpipe.sources.schemas import SchemaError
from standpipe.sources.scratch import new_scratch_path

_COMMIT = "_commit"
# Compaction is worthwhile once the later segments total this fraction of the base segment's size.
_COMPACTION_RATIO = 0.25
# A lookup in a sorted table reads one Parquet page per key, so its pages are kept small.
_SORTED_PAGE_ROWS = 128

_log = logging.getLogger(__name__)


class FolderInUseError(ValueError):
    """The output folder contains data that a job would overwrite or conflict with."""


class TableLayout(NamedTuple):
    """A table's schema, partitioning and sort order.

    With an `upsert_key`, later rows replace earlier rows with the same key. Rows whose `hidden_if`
    column is true are filtered out on read. Only a single-segment table has `buckets`. In a sorted
    table, rows that match the SQL predicate `apart_if` come last in each file, so that a query for
    either matching or non-matching rows can skip the other group's pages.
    """

    schema: StructType
    partition_by: Sequence[str] = ()
    upsert_key: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    hidden_if: str | None = None
    buckets: BucketSpec | None = None
    apart_if: str | None = None


class _Segment(NamedTuple):
    number: int
    size: int
    batch: str


class _Snapshot(NamedTuple):
    """The state of a table as of one commit."""

    number: int = 0
    layout: TableLayout | None = None
    pieces: Sequence[_Segment] = ()


def _needs_compaction(segments: Sequence[_Segment]) -> bool:
    delta_size = sum(segment.size for segment in segments[1:])
    return len(segments) > 1 and delta_size >= segments[0].size * _COMPACTION_RATIO


def get_latest_versions(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate row versions, keeping the most recently written one for each key."""
    columns = versions.drop(_COMMIT).columns
    latest_values = [
        max_by(name, _COMMIT).alias(name) for name in columns if name not in key
    ]
    return versions.groupBy(*key).agg(*latest_values).select(columns)


class StoredTable:
    """A versioned Parquet table in the output folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._commits = CommitLog(spark, folder)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._commits.last() is not None

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._state().number

    def layout(self) -> TableLayout | None:
        """Return the storage layout, or None if the table doesn't exist."""
        return self._state().layout

    def batches(self) -> list[str]:
        """Return the IDs of the committed batches, oldest first."""
        return [commit.batch for commit in self._commits.history() if commit.batch]

    def has_batch(self, batch_id: str) -> bool:
        """Return whether the batch has been committed, without listing all batches."""
        return self._commits.has(batch_id)

    def holds(self, batch_id: str) -> bool:
        """Return whether the table consists of only this batch."""
        return [segment.batch for segment in self._state().pieces] == [batch_id]

    def data_folders(self) -> list[str]:
        """Return the active segments' Parquet folders, oldest first. Others may be purged."""
        return [self._data_folder(segment.number) for segment in self._state().pieces]

    def has_many_changes(self) -> bool:
        """Return whether the later segments are large relative to the oldest."""
        return _needs_compaction(self._state().pieces)

    def last_piece(self) -> int:
        """Return the number of the latest segment, or 0 if there is none."""
        return max((segment.number for segment in self._state().pieces), default=0)

    def versions(self) -> DataFrame:
        """Return all row versions in the active segments, each with its segment number."""
        snapshot = self._existing_state()
        return self._scan(snapshot.pieces, snapshot.layout)

    def versions_after(self, number: int) -> DataFrame:
        """Return the row versions written after segment `number` (see `last_piece`)."""
        snapshot = self._existing_state()
        return self._scan(
            [seg for seg in snapshot.pieces if seg.number > number], snapshot.layout
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the result."""
        _, layout, segments = self._existing_state()
        df = self._merged(segments, layout)
        return df.filter(~col(layout.hidden_if)) if layout.hidden_if else df

    def read_bucketed(self) -> DataFrame:
        """Like `read`, but let Spark use the table's bucketing, if it has any."""
        _, layout, segments = self._existing_state()
        if not (layout.buckets and segments):
            return self.read()
        folder = self._data_folder(segments[0].number)
        return read_buckets(self.spark, folder, layout.schema, layout.buckets)

    def create(self, layout: TableLayout) -> "StoredTable":
        """Create an empty table if it doesn't already exist."""
        if not self.exists():
            self._commit(_Snapshot(layout=layout), "create", "")
        return self

    def replace(
        self,
        df: DataFrame,
        batch_id: str = "",
        check: Callable[[DataFrame], None] | None = None,
        layout: TableLayout | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and read it back.

        The write is skipped if the table already consists of only `batch_id`. `check` receives the
        written rows before they are committed, and may raise to reject them. Without a `layout`,
        any existing bucketing is kept if the new rows are evenly distributed across the buckets.
        """
        if batch_id and self.holds(batch_id):
            return self.read()
        snapshot = self._state()
        buckets = snapshot.layout and snapshot.layout.buckets
        snapshot = snapshot._replace(
            layout=layout
            or TableLayout(df.schema, buckets=get_buckets_if_balanced(df, buckets))
        )
        segments = [self._write(df, snapshot, batch_id)]
        written_df = self._merged(segments, snapshot.layout)
        if check:
            check(written_df)
        self._commit(snapshot._replace(pieces=segments), "replace", batch_id)
        return written_df

    def append(
        self,
        df: DataFrame,
        batch_id: str = "",
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Append `df`, unless `batch_id` is already committed or `check` rejects the written rows.

        Columns missing from `df` are read as null.
        """
        if batch_id and self.has_batch(batch_id):
            return
        snapshot = self._state()
        snapshot = snapshot._replace(
            layout=(snapshot.layout or TableLayout(df.schema))._replace(buckets=None)
        )
        declared = {
            (field.name, field.dataType.simpleString())
            for field in snapshot.layout.schema
        }
        if unexpected_columns := sorted(set(df.dtypes) - declared):
            raise SchemaError(
                f"the table at {self.folder} has no columns {unexpected_columns}"
            )
        segments = [*snapshot.pieces, self._write(df, snapshot, batch_id)]
        if check:
            check(self._merged(segments[-1:], snapshot.layout))
        self._commit(snapshot._replace(pieces=segments), "append", batch_id)

    def compact(self) -> None:
        """Rewrite the table as a single segment."""
        self._merge_from(self._existing_state(), 0)

    def tidy(self, max_segments: int) -> None:
        """Compact the newest segments into one if the table has more than `max_segments`.

        An older segment is included only if the newer ones are large relative to it, which bounds
        write amplification.
        """
        snapshot = self._state()
        if (n := len(snapshot.pieces)) > max_segments:
            candidate_starts = (
                i for i in range(n) if _needs_compaction(snapshot.pieces[i:])
            )
            self._merge_from(snapshot, next(candidate_starts, n - 2))

    def _merge_from(self, snapshot: _Snapshot, start: int) -> None:
        merged = self._write(
            self._merged(snapshot.pieces[start:], snapshot.layout), snapshot, ""
        )
        self._commit(
            snapshot._replace(pieces=[*snapshot.pieces[:start], merged]), "merge", ""
        )

    def _write(self, df: DataFrame, snapshot: _Snapshot, batch_id: str) -> _Segment:
        """Write a segment under the next free number, skipping folders left by aborted writes."""
        layout, options = snapshot.layout, {}
        numbers = count(snapshot.pieces[-1].number + 1 if snapshot.pieces else 1)
        number = next(n for n in numbers if not self._data_path(n).exists())
        if layout.partition_by:
            # Coalesce small partitions into few files, and split large ones across tasks.
            df = df.hint("rebalance", *layout.partition_by)
        elif layout.sort_by:
            # Adding the source partition ID lets the sort split a hot key across tasks.
            range_keys = (*layout.sort_by, spark_partition_id())
            if layout.apart_if:
                file_sort_keys = (expr(layout.apart_if), *layout.sort_by)
                df = df.repartitionByRange(*range_keys).sortWithinPartitions(
                    *file_sort_keys
                )
            else:
                df = df.orderBy(*range_keys)
            options = {"parquet.page.row.count.limit": _SORTED_PAGE_ROWS}
        if layout.buckets:
            write_buckets(df, self._data_folder(number), layout.buckets)
        else:
            writer = df.write.options(**options).partitionBy(*layout.partition_by)
            writer.parquet(self._data_folder(number))
        _log.info("wrote %s", self._data_folder(number))
        return _Segment(number, self._data_path(number).size(), batch_id)

    def _merged(self, segments: Sequence[_Segment], layout: TableLayout) -> DataFrame:
        """Merge the segments on read, dropping rows superseded by a later upsert."""
        if segments and not (layout.upsert_key or layout.partition_by):
            folders = (self._data_folder(segment.number) for segment in segments)
            return self.spark.read.schema(layout.schema).parquet(*folders)
        versions = self._scan(segments, layout)
        key = layout.upsert_key
        if not key or len(segments) < 2:
            return versions.drop(_COMMIT)
        if _needs_compaction(segments):
            return get_latest_versions(versions, key)
        # The oldest segment holds most of the table. Avoid shuffling it while changes are small.
        base = versions.filter(col(_COMMIT) == segments[0].number).alias("oldest")
        changes = versions.filter(col(_COMMIT) != segments[0].number).alias("changes")
        join_cond = [
            col(f"oldest.{name}").eqNullSafe(col(f"changes.{name}")) for name in key
        ]
        return (
            base.join(changes, join_cond, "left_anti")
            .drop(_COMMIT)
            .union(get_latest_versions(changes, key))
        )

    def _scan(self, segments: Sequence[_Segment], layout: TableLayout) -> DataFrame:
        if _COMMIT in map(str.lower, layout.schema.names):
            raise SchemaError(
                f"the table at {self.folder} needs the name {_COMMIT} for itself"
            )
        schema = StructType([*layout.schema]).add(_COMMIT, "long")
        if not segments:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/_data"
        )
        df = reader.parquet(
            *(self._data_folder(segment.number) for segment in segments)
        )
        return df.select([f"`{name}`" for name in schema.names])

    def _commit(self, snapshot: _Snapshot, action: str, batch_id: str) -> None:
        layout = snapshot.layout._asdict() | {
            "schema": snapshot.layout.schema.toNullable().jsonValue()
        }
        metadata = {"layout": layout, "pieces": snapshot.pieces}
        self._commits.add(Commit(snapshot.number + 1, action, batch_id), metadata)

    def _state(self) -> _Snapshot:
        if not (commit := self._commits.last()):
            return _Snapshot()
        metadata = self._commits.read(commit)
        raw_layout = TableLayout(**metadata["layout"])
        buckets = raw_layout.buckets and BucketSpec(*raw_layout.buckets)
        layout = raw_layout._replace(
            schema=StructType.fromJson(raw_layout.schema), buckets=buckets
        )
        return _Snapshot(
            commit.number, layout, [*map(_Segment._make, metadata["pieces"])]
        )

    def _existing_state(self) -> _Snapshot:
        snapshot = self._state()
        if not snapshot.layout:
            raise FileNotFoundError(f"no table is stored at {self.folder}")
        return snapshot

    def _data_folder(self, number: int) -> str:
        return f"{self.folder}/_data/{_COMMIT}={number}"

    def _data_path(self, number: int) -> SharedPath:
        return SharedPath(self.spark, self._data_folder(number))


class Outputs:
    """The tables of an output folder. Defaults to a new scratch path in the checkpoint folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "output")
        )

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, whether or not it exists yet."""
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def names(self) -> list[str]:
        """Return the names of the tables stored in the folder."""
        entries = SharedPath(self.spark, self.folder).names()
        return [
            name
            for name in entries
            if name.isidentifier() and self.table(name).exists()
        ]

    def namesake(self, name: str) -> str | None:
        """Return the stored table name that matches `name` case-insensitively, as in SQL."""
        return next(
            (table for table in self.names() if table.lower() == name.lower()), None
        )
