"""Temperature sampling: sample each source in proportion to a power of its token share.

An exponent of 1 preserves the corpus distribution, and 0 weights all sources equally. The exponent
is lowered until the mixture reaches the target entropy or a small source hits the epoch limit.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    first,
    floor,
    lit,
    log,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    to_json,
    try_divide,
    xxhash64,
    zeroifnull,
)

from standpipe.llm.rows import ROW_COLUMN, named, pack_rows, row_key, unpack_rows
from standpipe.llm.words import split_on_whitespace
from standpipe.operators.skew import are_few, repeated, skew_join
from standpipe.sources.scratch import materialize

# Each pass over the sources evaluates every midpoint that its bisection steps could visit.
_BISECTIONS_PER_PASS = 6
_BISECTION_PASSES = 4


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for sampling a data mixture.

    `target_entropy` is the entropy of the weights as a fraction of the maximum, `max_epochs` limits
    how often a source is repeated, and `budget` is the mixture size in tokens, which defaults to
    the corpus size. `max_epochs` takes precedence over `target_entropy`.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget: int | None = None
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError(
                "target_entropy is a share of the greatest entropy, from 0 to 1"
            )
        if self.max_epochs <= 0 or (self.budget is not None and self.budget < 0):
            raise ValueError("max_epochs must be positive and the budget not negative")


def compute_source_weights(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    n_tokens: Column | None = None,
) -> DataFrame:
    """Return `n_docs`, `source_tokens`, `exponent`, `weight` and token `quota` per `source`."""
    weights = _weights(_count_distinct_rows(docs, n_tokens), config)
    return weights.select(
        "origin.source", "n_docs", "source_tokens", "exponent", "weight", "quota"
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    n_tokens: Column | None = None,
) -> DataFrame:
    """Sample a mixture of documents by `source`, returning one row each time a document is sampled.

    Each source's documents are hashed into blocks, and every epoch reads the blocks in a new order
    until the source's quota is met, to within half a document. No document is repeated until its
    whole source has been sampled. Token counts default to word counts unless `n_tokens` is given.

    Adds `n_tokens`, the source's `weight`, the 0-based `epoch`, and a `position` from 0 to 1.
    Sorting by position interleaves the sources so that any contiguous range follows the weights.
    Sampling is deterministic for the same rows and seed.

    A null source is treated like any other, and sources of equal size get equal weights. Documents
    without tokens, such as null or empty texts, are never sampled, and empty input gives empty
    output. IDs may be null or duplicated, and duplicate rows are sampled as separate documents.
    Other columns pass through, unless overwritten by an output column of the same name.
    """
    row_counts = materialize(_count_distinct_rows(docs, n_tokens))
    weights = materialize(_weights(row_counts, config))
    rows = pack_rows(docs, key=_whole_row_key())
    duplicates = row_counts.filter(col("n_rows") > 1)
    candidates = row_counts.filter(col("n_rows") == 1).withColumnRenamed(
        "n_rows", "repeat"
    )
    if not duplicates.isEmpty():
        rows = _deduplicate_keys(rows, duplicates.select("key"))
        candidates = candidates.unionByName(
            repeated(duplicates, "n_rows", number="repeat")
        )
    output_cols = {
        name: col(name) for name in ("n_tokens", "weight", "epoch", "position")
    }
    return unpack_rows(
        rows.join(_sample_documents(candidates, weights, config.seed), "key"),
        **output_cols,
    )


def _whole_row_key() -> Column:
    return row_key(to_json(struct("*").dropFields("text")))


def _deduplicate_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate the rows whose key is in `keys`, leaving all other rows unchanged."""
    keys = broadcast(keys) if are_few(keys.select("key.*")) else keys
    deduplicated = (
        rows.join(keys, "key", "left_semi")
        .groupBy("key")
        .agg(first(ROW_COLUMN).alias(ROW_COLUMN))
    )
    return rows.join(keys, "key", "left_anti").unionByName(deduplicated)


def _count_distinct_rows(docs: DataFrame, n_tokens: Column | None) -> DataFrame:
    """Return `origin`, `n_tokens` and the occurrence count `n_rows` per distinct row with tokens."""
    token_count = (
        size(split_on_whitespace("text")) if n_tokens is None else n_tokens
    ).cast("long")
    source_key = struct(col("source").alias("source"))
    return (
        docs.select(*named(key=_whole_row_key(), origin=source_key, size=token_count))
        .groupBy("key", "origin")
        .agg(F.max("size").alias("n_tokens"), count("*").alias("n_rows"))
        .filter(col("n_tokens") > 0)
    )


def _weights(row_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    token_count = col("n_tokens") * col("n_rows")
    sources = materialize(
        row_counts.groupBy("origin").agg(
            *named(n_docs=F.sum("n_rows"), source_tokens=F.sum(token_count))
        )
    )
    n_sources, total = sources.agg(
        count("*"), zeroifnull(F.sum("source_tokens"))
    ).first()
    budget = total if config.budget is None else config.budget
    if total and budget > config.max_epochs * total:
        raise ValueError(
            f"{config.max_epochs} epochs of {total} tokens don't fill {budget}"
        )
    share = try_divide("source_tokens", lit(total))

    def check_bounds(exponents: Sequence[float]) -> dict[float, bool]:
        """Check whether each exponent stays within both the entropy target and the epoch limit."""
        exponent = col("exponent")
        raw_weight = F.pow(share, exponent)
        entropy = log(F.sum(raw_weight)) - exponent * F.sum(
            raw_weight * log(share)
        ) / F.sum(raw_weight)
        epochs = budget * F.max(raw_weight / col("source_tokens")) / F.sum(raw_weight)
        target = config.target_entropy * math.log(n_sources)
        by_exponent = sources.withColumn("exponent", explode(lit(exponents))).groupBy(
            "exponent"
        )
        return dict(
            by_exponent.agg(
                (entropy <= target) & (epochs <= config.max_epochs)
            ).collect()
        )

    exponent = _find_min_exponent(check_bounds) if n_sources > 1 else 1.0
    raw_weight = F.pow(share, exponent)
    weight = try_divide(
        raw_weight, lit(sources.agg(F.sum(raw_weight)).first()[0]).cast("double")
    )
    return sources.withColumns(
        {
            "exponent": lit(exponent),
            "weight": F.round(weight, 12),
            "quota": F.round(weight * budget).cast("long"),
        }
    )


def _find_min_exponent(
    check_bounds: Callable[[Sequence[float]], dict[float, bool]],
) -> float:
    """Binary search for the lowest feasible exponent in [0, 1], returning 1 if there is none."""
    low, high, steps = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    for _ in range(_BISECTION_PASSES):
        is_feasible = check_bounds(
            [low + (high - low) * step / steps for step in range(steps + 1)]
        )
        if is_feasible[low] or not is_feasible[high]:
            return low if is_feasible[low] else high
        for _ in range(_BISECTIONS_PER_PASS):
            middle = (low + high) / 2
            low, high = (low, middle) if is_feasible[middle] else (middle, high)
    return high


def _sample_documents(
    candidates: DataFrame, weights: DataFrame, seed: int
) -> DataFrame:
    """Return a row with `epoch` and `position` each time a document (`key`, `repeat`) is sampled.

    A source with n documents is split into sqrt(n) blocks. Even for the largest source, the windows
    over its blocks and over a block's documents therefore have only about sqrt(n) rows per partition.
    """

    def seeded_hash(salt: str, *columns: str) -> Column:
        return xxhash64(lit(seed), lit(salt), *columns)

    block_number = pmod(seeded_hash("deal", "key", "repeat"), ceil(sqrt("n_docs")))
    docs_with_block = skew_join(candidates, weights, "origin").withColumn(
        "block", struct("origin", block_number.alias("number"))
    )
    epoch_window = Window.partitionBy("block.origin", "epoch").orderBy(
        seeded_hash("blocks", "epoch", "block"), "block"
    )
    epochs = sequence(lit(0), floor(col("quota") / col("source_tokens")).cast("int"))
    schedule = (
        docs_with_block.groupBy("block", "source_tokens", "quota")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("epoch", explode(epochs))
        .withColumn(
            "start",
            col("epoch") * col("source_tokens") + _preceding_token_count(epoch_window),
        )
        .filter(col("start") < col("quota"))
        .select("block", "epoch", "start")
    )
    block_window = Window.partitionBy("block").orderBy(
        seeded_hash("documents", "key", "repeat"), "key", "repeat"
    )
    position = try_divide(col("start") + col("middle"), "quota")
    return (
        docs_with_block.withColumn(
            "middle", _preceding_token_count(block_window) + col("n_tokens") / 2
        )
        .join(schedule, "block")
        .select("key", "n_tokens", "weight", "epoch", position.alias("position"))
        .filter(col("position") < 1)
    )


def _preceding_token_count(window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
