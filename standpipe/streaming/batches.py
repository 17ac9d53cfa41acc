"""Helpers for writing a stream to a stored table in micro-batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from standpipe.operators.shaping import union_by_name
from standpipe.operators.skew import (
    is_auto_broadcast,
    null_safe_join,
    may_broadcast,
    estimate_size_in_bytes,
    size_aggregates,
)
from standpipe.sources.inputs import Inputs
from standpipe.sources.outputs import TableLayout, StoredTable
from standpipe.sources.schemas import select_declared_columns

# Maximum number of a batch's IDs to collect to the driver, and to put in one scan's filter.
MAX_LISTED_IDS = 32_768
_IDS_PER_SCAN = 512
# Approximate bytes read per ID from a sorted table. IDs aren't collected if looking them up would
# read the whole table.
_BYTES_PER_ID = 2048


def run_stream(
    inputs: Inputs,
    stream_df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, str], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> DataFrame:
    """Call `write_batch` with each micro-batch and its ID, then read the table.

    The checkpoint is stored inside the table's folder, so that the two stay together. On restart,
    Spark replays the unfinished micro-batch with the same rows and ID, and the table skips any ID
    it has already committed. A file with a missing or mistyped column fails the stream before its
    batch is written; replace it with a valid file and restart.
    """
    validators = list(inputs.arrivals)

    def validate_and_write(rows: DataFrame, batch_number: int) -> None:
        for validator in validators:
            validator.check()
            validator.note()
        if not trigger_interval:
            # An `availableNow` query has determined all its input files by the first batch.
            validators.clear()
        write_batch(rows, f"micro-batch-{batch_number}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(validate_and_write)
        .option("checkpointLocation", f"{table.folder}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        # Spark wraps batch exceptions. Revalidate so that an invalid file raises a `SchemaError`.
        for validator in inputs.arrivals:
            validator.check()
        raise
    finally:
        query.stop()
    return table.read()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows for reuse within the block. They are recomputed if an executor is lost."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class BatchKeys:
    """The distinct keys of a batch, used to look up matching rows in much larger tables.

    The IDs in the first key column are sorted and pushed down as filters across as many scans as
    needed, so that only one small page of a sorted table is read per ID. If that would read most
    of the table, or there are too many IDs to collect, a single range scan is used instead. The
    keys are then broadcast if they are small enough, to avoid shuffling the table.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        self.key = key
        self._keys = rows.select(*key).distinct()
        agg_exprs = F.min(key[0]), F.max(key[0]), *size_aggregates(self._keys)
        *self._range, self._n_keys, n_bytes = self._keys.agg(*agg_exprs).first()
        self._are_few = may_broadcast(self._n_keys, n_bytes)

    def are_listed(self, table: DataFrame) -> bool:
        """Return whether there are few enough IDs to use point lookups on the table."""
        max_lookups = max(_IDS_PER_SCAN, estimate_size_in_bytes(table) // _BYTES_PER_ID)
        return self._n_keys <= min(max_lookups, MAX_LISTED_IDS)

    def rows_in(self, table: DataFrame) -> DataFrame:
        """Return exactly the rows of the table that match one of the keys."""
        id_col = col(self.key[0])
        if not self.are_listed(table):
            return self._matching(
                table.filter(id_col.between(*self._range) | id_col.isNull())
            )
        candidates = union_by_name(*map(table.where, self._scan_filters))
        return candidates if len(self.key) == 1 else self._matching(candidates)

    def narrow(self, table: DataFrame) -> DataFrame:
        """Filter the table to the keys if that is cheap and saves work, or else return it as is."""
        should_filter = self.are_listed(table) or (
            self._are_few and not is_auto_broadcast(table)
        )
        return self.rows_in(table) if should_filter else table

    def _matching(self, rows: DataFrame) -> DataFrame:
        keys = broadcast(self._keys) if self._are_few else self._keys
        return null_safe_join(rows, keys, self.key, "left_semi")

    @cached_property
    def _scan_filters(self) -> list[Column]:
        id_col = col(self.key[0])
        ids = {value for (value,) in self._keys.select(id_col).collect()}
        predicates = [id_col.isNull()] * (None in ids) + [
            id_col == v for v in sorted(ids - {None})
        ]
        offsets = range(0, max(len(predicates), 1), _IDS_PER_SCAN)
        return [
            _balanced_or(predicates[offset : offset + _IDS_PER_SCAN])
            for offset in offsets
        ]


def _balanced_or(tests: Sequence[Column]) -> Column:
    """Combine predicates into a balanced OR tree.

    Parquet skips pages for each equality predicate, but for an IN only by its min/max range.
    """
    if len(tests) < 2:
        return tests[0] if tests else lit(False)
    return _balanced_or(tests[::2]) | _balanced_or(tests[1::2])


class StaticLookupTable:
    """A static input table in which a stream looks up rows by a single `key` column.

    For small batches, a sorted copy is kept in the target table's folder. The copy is created on
    first use, and rebuilt if a later run finds that the input has changed.
    """

    def __init__(self, inputs: Inputs, name: str, key: str, target: StoredTable):
        self._inputs = inputs
        self._name = name
        self._key = key
        self._rows = select_declared_columns(inputs.read(name), name)
        self._copy = StoredTable(target.spark, f"{target.folder}/_sorted_inputs/{name}")

    def narrow(self, keys: BatchKeys) -> DataFrame:
        """Return a superset of the rows that match one of the keys."""
        return keys.narrow(self._sorted if keys.are_listed(self._rows) else self._rows)

    @cached_property
    def _sorted(self) -> DataFrame:
        layout = TableLayout(self._rows.schema, sort_by=[self._key])
        return self._copy.replace(
            self._rows, self._inputs.fingerprint(self._name), layout=layout
        )
