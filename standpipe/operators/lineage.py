"""Resolve source ids through chains of renames and deletions.

All sources holding an id at the time of a change to that id follow the same path from then on. So
each rename has one successor, the next change to its new id, and the changes form a forest.
Successors are later in time, which rules out cycles even when a chain returns to an earlier id.
Pointer jumping then finds the end of every chain in a number of passes that is logarithmic in the
length of the longest chain.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    min_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from standpipe.functions.text import is_one_of
from standpipe.operators.shaping import union_by_name
from standpipe.operators.skew import skew_join
from standpipe.operators.windows import SortedSlices, first_after
from standpipe.sources.scratch import materialize

# Change types.
RENAME = "rename"
DELETE = "delete"

# Columns that describe the end of a path.
_END = ("chain", "current_id", "last_changed_at", "next_change")
# Pointer jumps per pass. They share one shuffle of all paths and reshuffle only unresolved paths.
_JUMPS_PER_PASS = 3


def resolve_source_ids(changes: DataFrame) -> DataFrame:
    """For each changed id, return the final state of a source that initially had that id.

    `current_id` is the final id, or null after a deletion; `n_renames` counts the renames in the
    chain and `last_changed_at` is the time of the last change.
    """
    final_state = struct("current_id", "n_renames", "last_changed_at")
    return (
        resolve_change_chains(get_effective_changes(changes))
        .groupBy("source_id")
        .agg(min_by(final_state, struct("changed_at", "change_id")).alias("outcome"))
        .select("source_id", "outcome.*")
    )


def source_id_lineage(sources: DataFrame, resolved_ids: DataFrame) -> DataFrame:
    """Return the `resolve_source_ids` result for every registered source, changed or not."""
    is_changed = col("last_changed_at").isNotNull()
    return (
        sources.select("source_id")
        .distinct()
        .join(resolved_ids, "source_id", "left")
        .withColumns(
            {
                "current_id": when(is_changed, col("current_id")).otherwise(
                    col("source_id")
                ),
                "n_renames": zeroifnull("n_renames"),
            }
        )
    )


def cascade_source_changes(df: DataFrame, resolved_ids: DataFrame) -> DataFrame:
    """Update each row's `source_id` to its current id and drop the rows of deleted sources."""
    id_mapping = resolved_ids.select(
        "source_id",
        col("current_id").alias("_current_id"),
        col("current_id").isNull().alias("_deleted"),
    )
    return (
        skew_join(df, id_mapping, "source_id", "left")
        .filter(~col("_deleted").eqNullSafe(True))
        .withColumn("source_id", coalesce("_current_id", "source_id"))
        .select(df.columns)
    )


def get_effective_changes(changes: DataFrame) -> DataFrame:
    """Return the deduplicated changes that take effect, with `new_id` null for deletions."""
    new_id = when(is_one_of("change_type", RENAME), col("new_source_id"))
    return (
        changes.filter(is_one_of("change_type", DELETE) | new_id.isNotNull())
        .select("change_id", "changed_at", "source_id", new_id.alias("new_id"))
        .distinct()
    )


def resolve_change_chains(changes: DataFrame) -> DataFrame:
    """Add to each row of `get_effective_changes` the final state of a source it applies to.

    `chain` is the id of the last change in the row's chain. Extra columns pass through.
    """
    return _resolve_paths(_link_successors(changes))


def _link_successors(changes: DataFrame) -> DataFrame:
    """Convert each change to a single-step path that points to its successor in `next_change`."""
    # Each change emits an event for its old id (side 0) and, if it is a rename, its new id (side 1).
    events = changes.select(
        "*", posexplode(array("source_id", "new_id")).alias("side", "id")
    ).filter(col("id").isNotNull())
    is_old_id = col("side") == 0
    linked = SortedSlices(events, "id", "changed_at", "change_id", "side").window(
        ["id"], next_to_leave=first_after(when(is_old_id, col("change_id")))
    )
    is_rename = col("new_id").isNotNull()
    return linked.filter(is_old_id != is_rename).select(
        *changes.columns,
        col("change_id").alias("chain"),
        col("new_id").alias("current_id"),
        is_rename.cast("long").alias("n_renames"),
        col("changed_at").alias("last_changed_at"),
        when(is_rename, col("next_to_leave")).alias("next_change"),
    )


def _resolve_paths(initial_paths: DataFrame) -> DataFrame:
    """Apply pointer jumping until no path has a `next_change`."""
    is_unresolved = col("next_change").isNotNull()
    resolved_dfs = []
    paths = materialize(initial_paths)
    while not paths.filter(is_unresolved).isEmpty():
        successors = union_by_name(paths, *resolved_dfs).select(
            col("change_id").alias("_start"),
            struct("n_renames", *_END).alias("_onward"),
        )
        resolved_dfs.append(paths.filter(~is_unresolved))
        paths = materialize(
            reduce(
                _jump_pointers,
                [successors] * _JUMPS_PER_PASS,
                paths.filter(is_unresolved),
            )
        )
    return union_by_name(paths, *resolved_dfs)


def _jump_pointers(paths: DataFrame, onward: DataFrame) -> DataFrame:
    """Extend each path by its successor. A resolved path joins its last change and is unchanged."""
    added_renames = when(isnotnull("next_change"), col("_onward.n_renames")).otherwise(
        0
    )
    return paths.join(onward, coalesce("next_change", "chain") == col("_start")).select(
        *(name for name in paths.columns if name not in ("n_renames", *_END)),
        (col("n_renames") + added_renames).alias("n_renames"),
        *(f"_onward.{name}" for name in _END),
    )
