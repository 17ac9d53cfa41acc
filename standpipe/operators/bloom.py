"""Prefilter a table with a Bloom filter before a join shuffles it.

Spark injects a runtime Bloom filter only when the other side has a selective predicate and is at
most a few megabytes. A sample such as the audit meets neither condition, yet most rows have no
match in it.

The filter is an array of 64-bit words. Each key sets a few bits in a single word, so a membership
test costs one hash and one lookup. It is built in a scalar subquery, so the caller's plan stays
lazy.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    flatten,
    floor,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from standpipe.operators import skew

_BITS_PER_KEY = 3
_WORDS_PER_PAGE = 1024
# The filter saturates (nearly all bits set) when the keys are this many times its size in bytes.
_SATURATION_FACTOR = 32


def bloom_prefilter(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs in `other`, plus some false positives, without shuffling `df`.

    The filter is roughly the on-disk size of the keys in `other`, capped at the broadcast limit.
    `df` is returned unchanged if it is small enough to be broadcast, or if there are enough keys
    to saturate the filter.
    """
    keys = other.select(col(key).cast(df.schema[key].dataType))
    n_bytes = skew.estimate_size_in_bytes(keys)
    if (
        skew.is_auto_broadcast(df)
        or n_bytes > _SATURATION_FACTOR * skew.MAX_BROADCAST_BYTES
    ):
        return df
    n_words = max(min(n_bytes, skew.MAX_BROADCAST_BYTES) // 8, _WORDS_PER_PAGE)
    word_index, mask = _word_index_and_mask(key, n_words)
    return df.filter(
        get(_words(keys, key, n_words), word_index).bitwiseAND(mask) == mask
    )


def _word_index_and_mask(key: str, n_words: int) -> tuple[Column, Column]:
    """Return a key's word index and its bit mask, which is derived from the hash's high bits."""
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    shifts = (
        shiftright(key_hash, 58 - 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    )
    bits = (call_function("shiftleft", one, shift.cast("int")) for shift in shifts)
    return pmod(key_hash, lit(n_words)).cast("int"), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )


def _words(keys: DataFrame, key: str, n_words: int) -> Column:
    """Build the filter as one array, filling pages in parallel and concatenating in a last task."""
    word_index, mask = _word_index_and_mask(key, n_words)
    zero_words = keys.sparkSession.range(n_words).select(
        col("id").cast("int"), lit(0).cast("long")
    )
    return (
        keys.select(word_index.alias("word"), mask.alias("bits"))
        .union(zero_words)
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(floor(col("word") / _WORDS_PER_PAGE).alias("page"))
        .agg(_collect_ordered("word", "bits").alias("bits"))
        .agg(flatten(_collect_ordered("page", "bits")))
        .scalar()
    )


def _collect_ordered(order_col: str, value_col: str) -> Column:
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]
