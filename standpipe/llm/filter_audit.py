"""Audit how filters overlap and how many rows each removes under every filter order.

The corpus is scanned once. Spark counts the documents in each group (`part`) by the bitmask of
filters they fail, which leaves at most 2^n rows per group regardless of its size. One task per
group builds a decision diagram from these counts and derives the steps of every permutation.
"""

from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count_if,
    length,
    lit,
    sha2,
    size,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from standpipe.llm.decision_diagrams import DecisionDiagram
from standpipe.llm.rows import named
from standpipe.llm.words import count_matches, null_to_empty, split_on_whitespace
from standpipe.operators.skew import broadcast_if_small, skew_join
from standpipe.sources.scratch import materialize

# The report has n * n! rows per group: 322,560 at this limit.
MAX_FILTERS = 8

_STEP_KEY_FIELDS = {
    "part": pa.string(),
    "filter_order": pa.list_(pa.string()),
    "step": pa.int32(),
}
_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails", "shapley")


def audit_filters(
    docs: DataFrame,
    fails: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return filter statistics with one row per `part`, `filter_order` and `step` (1-based).

    `fails` maps each filter name to its failure condition. Within a group, `removed` and `kept`
    count the rows that the step's `filter` drops and retains. `redundant` counts rows that fail it
    but were removed earlier, and `unique_fails` counts rows that fail only this filter. `shapley`
    is its `removed` count summed over all orders, i.e. n! times its Shapley value. Each entry in
    `losses` adds a column that counts the removed rows matching its condition.

    Null conditions are treated as false, and a null `part` becomes the empty string. Duplicate rows
    are counted separately, and empty input produces empty output. Columns that the conditions don't
    reference are ignored.
    """
    filter_names, losses = list(fails), dict(losses or {})
    if not 0 < len(filter_names) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, not {len(filter_names)}"
        )
    columns = (
        _STEP_KEY_FIELDS
        | {"filter": pa.string()}
        | dict.fromkeys(_COUNT_COLUMNS, pa.int64())
    )
    if conflicts := columns.keys() & map(str.lower, losses):
        raise ValueError(f"the report has columns named {sorted(conflicts)} already")
    schema = pa.schema(columns | dict.fromkeys(losses, pa.int64()))

    def build_report(mask_counts: pa.Table) -> pa.Table:
        counts = zip(
            mask_counts["mask"].to_pylist(),
            map(tuple, mask_counts["counts"].to_pylist()),
        )
        rows = _build_report_rows(
            mask_counts["part"][0].as_py(),
            filter_names,
            DecisionDiagram(len(filter_names), dict(counts)),
        )
        return pa.table(list(map(list, zip(*rows, strict=True))), schema)

    mask = sum(
        when(fails[name], 1 << bit).otherwise(0)
        for bit, name in enumerate(filter_names)
    )
    count_flags = {
        f"tally_{n}": flag for n, flag in enumerate([lit(True), *losses.values()])
    }
    return (
        docs.select(
            *named(part=null_to_empty(part.cast("string")), mask=mask, **count_flags)
        )
        .groupBy("part", "mask")
        .agg(array(*map(count_if, count_flags)).alias("counts"))
        .groupBy("part")
        .applyInArrow(build_report, from_arrow_schema(schema))
    )


def _build_report_rows(
    part: str, filter_names: list[str], diagram: DecisionDiagram
) -> list[tuple]:
    orders = list(diagram.every_order())
    fail_counts = {first.filter: first.removed[0] for first, *_ in orders}
    shapley = Counter()
    for steps in orders:
        shapley.update({step.filter: step.removed[0] for step in steps})
    rows = []
    for steps in orders:
        order = [filter_names[step.filter] for step in steps]
        for step_number, (
            filter_id,
            kept,
            (removed, *loss_counts),
            unique,
        ) in enumerate(steps, 1):
            counts = (
                kept[0],
                removed,
                fail_counts[filter_id] - removed,
                unique[0],
                shapley[filter_id],
            )
            rows.append(
                (
                    part,
                    order,
                    step_number,
                    filter_names[filter_id],
                    *counts,
                    *loss_counts,
                )
            )
    return rows


def compute_document_metrics(
    docs: DataFrame, labels: DataFrame, part: Column
) -> DataFrame:
    """Return `doc_id`, `part` and the metrics for `build_common_filters` and losses, per input row.

    Words are split on ASCII whitespace, and null text is treated as empty. `is_copy` is true if a
    row with a smaller ID has the same text, in any group. Repeats of the same row are therefore not
    copies of each other, and a row with a null ID is never a copy. `is_good` and `is_toxic` are
    true if any of the document's labels marks it as such.
    """
    text, words = col("text"), col("words")
    texts = docs.select("doc_id", *named(part=part, text=null_to_empty("text")))
    metric_cols = named(
        digest=unhex(sha2(text, 256)),
        n_chars=length(text).cast("long"),
        n_words=size(words).cast("long"),
        n_distinct_words=size(array_distinct(words)).cast("long"),
        n_capitals=count_matches(text, "[A-Z]"),
        has_symbol=text.rlike("[#$%&*|]"),
    )
    metrics = materialize(
        texts.withColumn("words", split_on_whitespace(text)).select(
            "doc_id", "part", *metric_cols
        )
    )
    duplicate_groups = materialize(
        metrics.groupBy("digest")
        .agg(*named(first_id=F.min("doc_id"), last_id=F.max("doc_id")))
        .where(col("first_id") < col("last_id"))
    )
    label_flags = labels.groupBy("doc_id").agg(
        *named(
            is_good=bool_or(col("quality") == 1), is_toxic=bool_or(col("toxic") == 1)
        )
    )
    flagged_metrics = (
        skew_join(metrics, broadcast_if_small(duplicate_groups), "digest", "left")
        .withColumn("is_copy", (col("doc_id") > col("first_id")).eqNullSafe(True))
        .drop(*duplicate_groups.columns)
    )
    return skew_join(flagged_metrics, label_flags, "doc_id", "left")


def build_common_filters(
    min_words: int = 200, min_distinct_percent: int = 50, max_capital_percent: int = 3
) -> dict[str, Column]:
    """Return the failure conditions of five common filters on `compute_document_metrics` output."""
    n_words = col("n_words")
    return {
        "short": n_words < min_words,
        "repetitive": 100 * col("n_distinct_words") < min_distinct_percent * n_words,
        "shouting": 100 * col("n_capitals") > max_capital_percent * col("n_chars"),
        "symbols": col("has_symbol"),
        "copy": col("is_copy"),
    }
