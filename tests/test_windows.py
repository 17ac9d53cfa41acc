"""Test window functions over sorted slices against a pure Python reference implementation."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from standpipe.operators.windows import (
    SLICE_COLUMN,
    SortedSlices,
    first_after,
    group_sum,
    last_before,
    running_sum,
)
from tests.support import (
    MANY_PARTITIONS,
    assert_rows,
    collect_rows,
    settings,
    collect_column,
)


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: two keys (one null) that span several slices, plus many small groups."""
    rng = random.Random(3)
    group_keys = (
        ["hot"] * 200 + [None] * 120 + [f"g{rng.randrange(60)}" for _ in range(180)]
    )
    rng.shuffle(group_keys)
    return [
        (group, step, rng.randint(-5, 9) if rng.random() < 0.04 else None)
        for step, group in enumerate(group_keys)
    ]


@pytest.fixture(scope="module")
def slices(spark, rows):
    with settings(spark, {**MANY_PARTITIONS, "spark.sql.shuffle.partitions": "24"}):
        return SortedSlices(
            spark.createDataFrame(rows, "g string, step int, v int"), "g", "step"
        )


def sort_and_group_rows(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", row[1]))
    return [
        list(group_rows) for _, group_rows in groupby(sorted_rows, lambda row: row[0])
    ]


def compute_expected_window_measures(groups):
    for group_rows in groups:
        values = [value for _, _, value in group_rows]
        for index, (_, step, _) in enumerate(group_rows):
            preceding = [v for v in values[:index] if v is not None]
            following = [v for v in values[index + 1 :] if v is not None]
            non_null = [v for v in values if v is not None]
            yield (
                step,
                sum(non_null) - sum(following),
                sum(non_null) if non_null else None,
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )


def compute_window_measures(slices, group_by, rows=None):
    value_col = col("v")
    measures = {
        measure.__name__: measure(value_col)
        for measure in (running_sum, group_sum, last_before, first_after)
    }
    return slices.window(group_by, rows, **measures).select("step", *measures)


def test_window_measures_span_slice_boundaries(slices, rows):
    assert len(set(collect_column(slices.rows.filter("g = 'hot'"), SLICE_COLUMN))) > 5
    assert_rows(
        compute_window_measures(slices, ["g"]),
        list(compute_expected_window_measures(sort_and_group_rows(rows))),
    )


def test_window_measures_without_group_keys(slices, rows):
    all_rows = [row for group_rows in sort_and_group_rows(rows) for row in group_rows]
    assert_rows(
        compute_window_measures(slices, []),
        list(compute_expected_window_measures([all_rows])),
    )


def test_window_measures_skip_slices_emptied_by_filter(slices, rows):
    filtered_df = slices.rows.filter(~col("step").between(100, 400))
    expected = compute_expected_window_measures(
        sort_and_group_rows([row for row in rows if not 100 <= row[1] <= 400])
    )
    assert_rows(compute_window_measures(slices, ["g"], filtered_df), list(expected))


def test_tied_rows_get_same_cumulative_sum_across_slices(spark, rows):
    tied_rows = [(group, step // 200, value) for group, step, value in rows]
    with settings(spark, {**MANY_PARTITIONS, "spark.sql.shuffle.partitions": "24"}):
        df = spark.createDataFrame(tied_rows, "g string, step int, v int").repartition(
            12
        )
        slices = SortedSlices(df, "g", "step")
    assert (
        len(
            set(
                collect_column(
                    slices.rows.filter("g = 'hot' AND step = 1"), SLICE_COLUMN
                )
            )
        )
        > 2
    )
    assert_rows(
        slices.sums_up_to(["g"], "step", total=col("v")).select("g", "step", "total"),
        [
            (
                group,
                step,
                sum(v or 0 for g, s, v in tied_rows if g == group and s <= step),
            )
            for group, step, _ in tied_rows
        ],
    )


def test_assigns_row_numbers_per_group(slices, rows):
    expected = [
        (row[1], row_number)
        for group_rows in sort_and_group_rows(rows)
        for row_number, row in enumerate(group_rows, 1)
    ]
    assert_rows(slices.numbered(["g"], "number").select("step", "number"), expected)


def test_duplicate_rows_are_distributed_across_slices(spark):
    duplicates_df = spark.range(0, 800, numPartitions=8).select(lit("same").alias("g"))
    with settings(spark, MANY_PARTITIONS):
        slices = SortedSlices(duplicates_df, "g")
    assert max(Counter(collect_rows(slices.rows, SLICE_COLUMN)).values()) <= 200
    assert sorted(collect_column(slices.numbered(["g"], "number"), "number")) == list(
        range(1, 801)
    )
