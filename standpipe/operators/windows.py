"""Skew-resistant window functions for groups of any size.

A standard window shuffles each group to a single task, which fails when one group holds a fifth of
the sources or a tenth of the visits. Here a global sort first range-partitions the rows into evenly
sized slices. Each slice computes a partial window result, which is then combined with a few summary
rows per slice to handle groups that span slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)

from standpipe.operators.skew import broadcast_if_small, null_safe_join, salted_sort
from standpipe.sources.scratch import materialize

SLICE_COLUMN = "_slice"
POSITION_COLUMN = "_position"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function split into a slice-local part and a cross-slice part."""

    inside: Callable[[WindowSpec], Column]
    slice_summary: Column
    outside: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the group's cumulative sum through the current row, treating nulls as 0."""
    return _cumulative_sum(
        value,
        lambda window: F.sum(value).over(
            _cumulative_window(window, asc(POSITION_COLUMN), 0)
        ),
        asc,
    )


def group_sum(value: Column) -> SlicedWindowFunction:
    """Return the sum over all rows in the group."""
    return SlicedWindowFunction(
        inside=F.sum(value).over,
        slice_summary=F.sum(value),
        outside=lambda summary, window: F.sum(summary).over(window),
        combine=lambda local, cross_slice: coalesce(cross_slice, local),
    )


def suffix_min(value: Column) -> SlicedWindowFunction:
    """Return the minimum over the current row and all following rows in the group."""
    return SlicedWindowFunction(
        inside=lambda window: F.min(value).over(
            _cumulative_window(window, desc(POSITION_COLUMN), 0)
        ),
        slice_summary=F.min(value),
        outside=lambda summary, window: F.min(summary).over(
            _cumulative_window(window, desc(SLICE_COLUMN))
        ),
        combine=least,
    )


def last_before(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value in the group's preceding rows."""
    return _nearest_non_null(value, asc, max_by)


def first_after(value: Column) -> SlicedWindowFunction:
    """Return the first non-null value in the group's following rows."""
    return _nearest_non_null(value, desc, min_by)


def _cumulative_window(
    window: WindowSpec, order_by: Column, frame_end: int = -1
) -> WindowSpec:
    return window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, frame_end)


def _cumulative_sum(
    value: Column,
    local_fn: Callable[[WindowSpec], Column],
    direction: Callable[[str], Column],
) -> SlicedWindowFunction:
    """Return the result of `local_fn` plus the sum over preceding slices in `direction` order."""
    return SlicedWindowFunction(
        inside=local_fn,
        slice_summary=F.sum(value),
        outside=lambda summary, window: F.sum(summary).over(
            _cumulative_window(window, direction(SLICE_COLUMN))
        ),
        combine=lambda local, cross_slice: zeroifnull(local) + zeroifnull(cross_slice),
    )


def _nearest_non_null(
    value: Column,
    direction: Callable[[str], Column],
    agg_fn: Callable[[Column, Column], Column],
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        inside=lambda window: last(value, True).over(
            _cumulative_window(window, direction(POSITION_COLUMN))
        ),
        slice_summary=agg_fn(value, when(value.isNotNull(), col(POSITION_COLUMN))),
        outside=lambda summary, window: last(summary, True).over(
            _cumulative_window(window, direction(SLICE_COLUMN))
        ),
        combine=coalesce,
    )


class SortedSlices:
    """Globally sorted rows, range-partitioned into slices of roughly equal size.

    The sorted rows are eagerly materialized to shared storage, because Spark samples the data to
    choose partition boundaries and could choose different ones on recomputation. In every method,
    `group_by` must be a prefix of the sort columns.
    """

    def __init__(self, df: DataFrame, *order_by: Column | str):
        position = monotonically_increasing_id() % _IDS_PER_PARTITION
        index_columns = {SLICE_COLUMN: spark_partition_id(), POSITION_COLUMN: position}
        self.rows = materialize(salted_sort(df, *order_by).withColumns(index_columns))

    def numbered(self, group_by: Sequence[str], output_column: str) -> DataFrame:
        """Add a 1-based row number within each group.

        Positions are consecutive within a slice, so numbering only needs to add an offset. Unless
        there are very many groups, the offsets are broadcast and the rows are not shuffled.
        """
        preceding_slices = _cumulative_window(
            Window.partitionBy(*group_by), asc(SLICE_COLUMN)
        )
        offset = zeroifnull(F.sum("_rows").over(preceding_slices)) - col("_start") + 1
        offsets_df = (
            self.rows.groupBy(*group_by, SLICE_COLUMN)
            .agg(count("*").alias("_rows"), F.min(POSITION_COLUMN).alias("_start"))
            .select(*group_by, SLICE_COLUMN, offset.alias("_shift"))
        )
        return (
            null_safe_join(
                self.rows,
                broadcast_if_small(materialize(offsets_df)),
                [*group_by, SLICE_COLUMN],
            )
            .withColumn(output_column, col(POSITION_COLUMN) + col("_shift"))
            .drop(SLICE_COLUMN, POSITION_COLUMN, "_shift")
        )

    def window(
        self,
        group_by: Sequence[str],
        df: DataFrame | None = None,
        /,
        **window_fns: SlicedWindowFunction,
    ) -> DataFrame:
        """Add a column per window function to the sorted rows, or to a `df` derived from them."""
        df = self.rows if df is None else df
        slice_window = Window.partitionBy(*group_by, SLICE_COLUMN)
        # Each slice is one file and gets one task; hash partitioning would give some tasks several.
        local_df = df.repartitionById(
            len(self.rows.inputFiles()), SLICE_COLUMN
        ).withColumns(
            {
                name: window_fn.inside(slice_window)
                for name, window_fn in window_fns.items()
            }
        )
        # Safe to broadcast: at most two rows per slice, one for the group at each boundary.
        cross_slice_df = broadcast(self._from_other_slices(df, group_by, window_fns))
        combined_columns = {
            name: window_fn.combine(col(name), col(f"_outside_{name}"))
            for name, window_fn in window_fns.items()
        }
        joined_df = null_safe_join(
            local_df, cross_slice_df, [*group_by, SLICE_COLUMN], "left"
        )
        return joined_df.withColumns(combined_columns).select(local_df.columns)

    def sums_up_to(
        self, group_by: Sequence[str], order_column: str, /, **values: Column
    ) -> DataFrame:
        """Add each value's cumulative sum per group, using a RANGE frame over `order_column`.

        `order_column` must follow `group_by` in the sort order. Rows that tie on it get the same
        sums, even when the tie spans multiple slices.
        """

        def range_sum(value: Column) -> SlicedWindowFunction:
            return _cumulative_sum(
                value,
                lambda window: F.sum(value).over(window.orderBy(order_column)),
                asc,
            )

        tie_sums = {
            name: _cumulative_sum(value, lambda _: lit(0), desc)
            for name, value in values.items()
        }
        df = self.window(
            group_by, **{name: range_sum(value) for name, value in values.items()}
        )
        # Ties in later slices are summed from the slice summaries alone, so `df` is not reshuffled.
        tie_sums_df = broadcast(
            self._from_other_slices(self.rows, [*group_by, order_column], tie_sums)
        )
        return (
            null_safe_join(
                df, tie_sums_df, [*group_by, order_column, SLICE_COLUMN], "left"
            )
            .withColumns(
                {name: col(name) + zeroifnull(f"_outside_{name}") for name in values}
            )
            .select(df.columns)
        )

    def _from_other_slices(
        self,
        df: DataFrame,
        group_by: Sequence[str],
        window_fns: dict[str, SlicedWindowFunction],
    ) -> DataFrame:
        if group_by:
            # A group that spans a boundary contains the first row of a slice. There is one such
            # row per slice, and Parquet predicate pushdown skips the other pages.
            boundary_groups = self.rows.filter(col(POSITION_COLUMN) == 0).select(
                *group_by
            )
            df = null_safe_join(df, broadcast(boundary_groups), group_by, "left_semi")
        summaries = df.groupBy(*group_by, SLICE_COLUMN).agg(
            *(
                window_fn.slice_summary.alias(name)
                for name, window_fn in window_fns.items()
            )
        )
        group_window = Window.partitionBy(*group_by)
        cross_slice_columns = [
            window_fn.outside(col(name), group_window).alias(f"_outside_{name}")
            for name, window_fn in window_fns.items()
        ]
        return summaries.select(*group_by, SLICE_COLUMN, *cross_slice_columns)


def find_state_runs(
    df: DataFrame, key: str, time_column: str, tiebreaker: str, state_column: str
) -> DataFrame:
    """Return each key's runs of consecutive rows with the same state (gaps and islands).

    `state_column` must not contain nulls. Each run has the key, the state, a 1-based `run_no`, its
    start time (`started`), the start time of the next run (`ended`) and its row count (`n_rows`).
    """
    one = lit(1)
    timeline = SortedSlices(
        df.select(key, time_column, tiebreaker, state_column),
        key,
        time_column,
        tiebreaker,
    )
    run_starts = timeline.window(
        [key],
        previous_state=last_before(col(state_column)),
        row_no=running_sum(one),
        last_row_no=group_sum(one),
    ).filter(~col(state_column).eqNullSafe(col("previous_state")))
    runs = timeline.window(
        [key],
        run_starts,
        run_no=running_sum(one),
        ended=first_after(col(time_column)),
        next_start=first_after(col("row_no")),
    )
    n_rows = coalesce("next_start", col("last_row_no") + 1) - col("row_no")
    return runs.select(
        key,
        "run_no",
        state_column,
        col(time_column).alias("started"),
        "ended",
        n_rows.alias("n_rows"),
    )
