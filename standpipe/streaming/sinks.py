"""Sinks that write batches to a stored table.

Each batch is applied exactly once and writes only the rows it adds or changes. Rows with the same
key must have the same values in the `partition_by` columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, collect_set, isnull
from pyspark.sql.types import StructType

from standpipe.operators.skew import null_safe_join
from standpipe.sources.outputs import TableLayout, StoredTable, get_latest_versions
from standpipe.streaming.batches import BatchKeys, cached

# Compaction threshold: a table's newest pieces are merged once it has more than this many.
MAX_PIECES = 16


def append_batch(table: StoredTable, rows: DataFrame, batch: str) -> None:
    """Append the rows, then compact the table if it exceeds `MAX_PIECES`."""
    table.append(rows, batch)
    table.tidy(MAX_PIECES)


class InsertOnceSink:
    """Insert-only sink that deduplicates by key, keeping the first row to arrive."""

    def __init__(
        self,
        table: StoredTable,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self._key = key
        self._layout = TableLayout(StructType.fromDDL(schema), partition_by)
        self.table = table.create(self._layout)

    def insert(self, rows: DataFrame, batch: str) -> None:
        """Insert rows whose key is not yet in the table. The batch must have one row per key."""
        rows = rows.select(self._layout.schema.names)
        if not self.table.data_folders():
            append_batch(self.table, rows, batch)
            return
        with cached(rows):
            existing_rows = _lookup_stored_rows(
                self.table, rows, self._key, self._layout.partition_by
            )
            new_rows = null_safe_join(
                rows, existing_rows.select(*self._key), self._key, "left_anti"
            )
            append_batch(self.table, new_rows, batch)


class UpsertSink:
    """Last-write-wins sink that keeps one row per key, sorted by key unless partitioned.

    Rows where the `hidden_if` column is true are available to lookups but excluded from reads.
    """

    def __init__(
        self,
        table: StoredTable,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        hidden_if: str | None = None,
    ):
        self._key = key
        sort_by = () if partition_by else key
        self._layout = TableLayout(
            StructType.fromDDL(schema), partition_by, key, sort_by, hidden_if
        )
        self.table = table.create(self._layout)

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Return the latest stored row for each key in `rows`."""
        versions = _lookup_stored_rows(
            self.table, rows, self._key, self._layout.partition_by
        )
        return get_latest_versions(versions, self._key)

    def upsert(self, rows: DataFrame, batch: str) -> None:
        """Insert or replace rows. The batch must have one row per key."""
        append_batch(self.table, rows.select(self._layout.schema.names), batch)

    def merge(
        self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], batch: str
    ) -> None:
        """Merge a batch with one row per key into the table.

        `combine` receives the union of the batch and the stored rows with matching keys, and must
        reduce it to one row per key.
        """
        if not self.table.data_folders():
            self.upsert(rows, batch)
            return
        with cached(rows):
            self.upsert(combine(rows.unionByName(self.look_up(rows))), batch)


def _lookup_stored_rows(
    table: StoredTable, rows: DataFrame, key: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Return stored rows matching the keys in `rows`, pruning partitions absent from `rows`."""
    stored_rows = table.versions()
    if not table.data_folders():
        return stored_rows
    for column_name in partition_by:
        partition_values = rows.agg(collect_set(column_name)).scalar()
        stored_rows = stored_rows.filter(
            array_contains(partition_values, col(column_name)) | isnull(column_name)
        )
    return BatchKeys(rows, key).rows_in(stored_rows)
