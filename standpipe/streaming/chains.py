"""Incremental source ID resolution, at a cost proportional to the size of each batch.

Changes that lead to the same final change form a chain, whose branches may merge (see
`operators.lineage`). The index stores each change under three entry keys and is sorted by key:

    from/<id>       the old ID
    to/<id>         the new ID
    chain/<number>  the final change of its chain

Any current or former ID therefore maps to its chains, and each chain to the sources that started
on it. A change from X to Y, however late it arrives, can only split the chains that pass through X
and join one that leaves Y. Only those chains are read and recomputed. The index size depends on
the number of changes, not on the chain lengths.

A batch that is large relative to the index, such as a backfill, affects so many chains that looking
them up costs more than it saves. In that case all chains are recomputed and the index is replaced.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from standpipe.operators import lineage
from standpipe.operators.shaping import union_by_name
from standpipe.operators.skew import (
    add_match_flag,
    estimate_size_in_bytes,
    skew_semi_join,
    skew_anti_join,
)
from standpipe.sources.files import SharedPath
from standpipe.sources.outputs import TableLayout, StoredTable, get_latest_versions
from standpipe.sources.scratch import materialize, working_tables
from standpipe.streaming.batches import BatchKeys
from standpipe.streaming.sinks import append_batch

_KEY_COLUMNS = ("entry", "change_id")
_STEP_COLUMNS = ("change_id", "changed_at", "source_id", "new_id")
_OUTCOME_COLUMNS = ("current_id", "n_renames", "last_changed_at")
# Batch-to-index size ratio that triggers a full rebuild, and the approximate index bytes per change.
LARGE_BATCH_RATIO = 0.25
_BYTES_PER_CHANGE = 150


class ChainIndex:
    """Persistent index of all source renames and deletions, with their resolved IDs."""

    def __init__(self, table: StoredTable):
        self._table = table

    def exists(self) -> bool:
        """Return whether any batch has been written to the index."""
        return self._table.exists()

    def version(self) -> int:
        """Return the index version, which increases whenever the index changes."""
        return self._table.version()

    @working_tables()
    def add(self, changes: DataFrame) -> None:
        """Add a batch of changes in a single commit, ignoring changes that are already indexed."""
        steps = lineage.get_effective_changes(changes).withColumns(
            {"may_be_first": lit(True), "old_chain": lit(None).cast("long")}
        )
        is_large_batch = True
        if self._table.data_folders():
            if not (batch_bytes := changes.count() * _BYTES_PER_CHANGE):
                return
            is_large_batch = batch_bytes >= LARGE_BATCH_RATIO * estimate_size_in_bytes(
                self._table.versions()
            )
            add_indexed_steps = (
                self._with_all_chains if is_large_batch else self._with_touched_chains
            )
            steps = materialize(add_indexed_steps(steps))
            if steps.filter(isnull("old_chain")).isEmpty():
                return
        revision = lit(self._table.version() + 1).cast("long")
        entries = _build_index_entries(
            lineage.resolve_change_chains(steps), steps
        ).withColumn("revision", revision)
        if is_large_batch:
            layout = TableLayout(
                entries.schema, (), _KEY_COLUMNS, _KEY_COLUMNS, hidden_if="is_void"
            )
            self._table.replace(entries.filter(~col("is_void")), layout=layout)
        else:
            append_batch(self._table, entries, "")

    def outcomes(self) -> DataFrame:
        """Return the `lineage.resolve_source_ids` result for all indexed changes."""
        return _extract_outcomes(self._table.read())

    def news(self, after: int = 0) -> AbstractContextManager[DataFrame]:
        """Return a context manager that yields the `outcomes` recomputed since the last checkpoint.

        The snapshot is taken by this call, so later batches appear in the next one. The checkpoint
        advances only when the `with` block completes. After a failure the same outcomes are
        replayed, so consumers must be idempotent. Pass a `version` as `after` to skip the outcomes
        already read up to that version.
        """
        version = self._table.version()
        consumed_version = next(
            (n for n in range(version, after, -1) if self._receipt(n).exists()), after
        )
        pending_entries = self._table.versions().filter(
            col("revision") > consumed_version
        )

        @contextmanager
        def consume_outcomes() -> Iterator[DataFrame]:
            yield _extract_outcomes(get_latest_versions(pending_entries, _KEY_COLUMNS))
            if consumed_version < version:
                self._receipt(version).write_text("")

        return consume_outcomes()

    def _with_all_chains(self, incoming_steps: DataFrame) -> DataFrame:
        """Union the incoming steps with all indexed steps and deduplicate them."""
        chain_entries = self._table.versions().filter(col("entry").startswith("chain/"))
        return (
            union_by_name(
                incoming_steps,
                chain_entries.select(*_STEP_COLUMNS, col("chain").alias("old_chain")),
            )
            .groupBy(*_STEP_COLUMNS)
            .agg(lit(True).alias("may_be_first"), F.max("old_chain").alias("old_chain"))
        )

    def _with_touched_chains(self, incoming_steps: DataFrame) -> DataFrame:
        """Union the new steps with all indexed steps of the chains they can alter or join."""
        incoming_steps = materialize(incoming_steps)
        adjacent_entries = materialize(
            self._filed_under(_get_adjacent_entry_keys(incoming_steps))
        )
        new_steps = skew_anti_join(incoming_steps, adjacent_entries, "change_id")
        affected_entries = skew_semi_join(
            adjacent_entries, _get_adjacent_entry_keys(new_steps), "entry"
        )
        chain_keys = materialize(
            affected_entries.select(
                _build_entry_key("chain", "chain").alias("entry")
            ).distinct()
        )
        indexed_steps = self._filed_under(chain_keys).select(
            *_STEP_COLUMNS,
            col("is_first").alias("may_be_first"),
            col("chain").alias("old_chain"),
        )
        return union_by_name(new_steps, indexed_steps)

    def _filed_under(self, entry_keys: DataFrame) -> DataFrame:
        versions = BatchKeys(entry_keys, ["entry"]).rows_in(self._table.versions())
        return get_latest_versions(versions, _KEY_COLUMNS).filter(~col("is_void"))

    def _receipt(self, version: int) -> SharedPath:
        return SharedPath(self._table.spark, f"{self._table.folder}/_used/{version}")


def _build_entry_key(prefix: str, column_name: str) -> Column:
    return concat(lit(f"{prefix}/"), col(column_name).cast("string"))


def _explode_entry_keys(df: DataFrame, *entry_keys: Column) -> DataFrame:
    return df.withColumn("entry", explode(array(*entry_keys))).dropna(subset="entry")


def _get_adjacent_entry_keys(steps: DataFrame) -> DataFrame:
    entry_keys = (
        _build_entry_key("from", "source_id"),
        _build_entry_key("to", "source_id"),
        _build_entry_key("from", "new_id"),
    )
    return _explode_entry_keys(steps, *entry_keys).select("entry")


def _build_index_entries(resolved_steps: DataFrame, steps: DataFrame) -> DataFrame:
    """Build index entries from `resolve_change_chains` output, with tombstones for former chains.

    A source follows the earliest step from its original ID. That step may be absent here if it is
    unaffected, so only steps that are new or were previously first are candidates.
    """
    candidates_by_source = steps.filter("may_be_first").groupBy("source_id")
    first_change_id = min_by("change_id", struct("changed_at", "change_id")).alias(
        "change_id"
    )
    flagged_steps = add_match_flag(
        resolved_steps,
        candidates_by_source.agg(first_change_id),
        "change_id",
        "is_first",
    )
    chain_key = _build_entry_key("chain", "chain")
    old_chain_key = _build_entry_key("chain", "old_chain")
    old_chain_key = when(old_chain_key != chain_key, old_chain_key)
    entries = _explode_entry_keys(
        flagged_steps,
        _build_entry_key("from", "source_id"),
        _build_entry_key("to", "new_id"),
        chain_key,
        old_chain_key,
    )
    is_tombstone = col("entry").eqNullSafe(old_chain_key).alias("is_void")
    return entries.select(
        "entry", *_STEP_COLUMNS, "chain", "is_first", *_OUTCOME_COLUMNS, is_tombstone
    )


def _extract_outcomes(entries: DataFrame) -> DataFrame:
    first_steps = entries.filter(col("entry").startswith("from/") & col("is_first"))
    return first_steps.select("source_id", *_OUTCOME_COLUMNS)
