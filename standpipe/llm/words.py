"""Column expressions for word splitting and shingling. Null text is treated as empty."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    decode,
    get,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

# Enumerated because JVM regexes use a lookup table for single characters but test ranges in turn.
_WORD_BYTES = (
    string.ascii_letters + string.digits + "".join(map(chr, range(0x80, 0x100)))
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count the matches of the regex pattern in the text."""
    return regexp_count(null_to_empty(text), lit(pattern)).cast("long")


def split_on_whitespace(text: Column | str) -> Column:
    """Split the text on ASCII whitespace, preserving case and punctuation."""
    return array_remove(
        split(regexp_replace(null_to_empty(text), r"[\t-\r]", " "), " "), ""
    )


def split_normalized_words(text: Column | str) -> Column:
    """Extract runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    The words are meant for comparison, not display. The UTF-8 bytes are decoded as Latin-1, where
    lowercasing is fast and distinct words stay distinct unless they differ only in ASCII case.
    """
    lowercased = lower(decode(null_to_empty(text).cast("binary"), "ISO-8859-1"))
    return regexp_extract_all(lowercased, lit(f"[{_WORD_BYTES}]+"), 0)


def starts(words: Column, width: Column | int) -> Column:
    """Return the zero-based start position of every shingle of `width` words."""
    last_start = F.size(words) - width
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        array().cast("array<int>")
    )


def shingle_hash(
    words: Column, start: Column, width: int, limit: Column | None = None
) -> Column:
    """Return a 64-bit hash of the `width` words at `start`, or of the first `limit` of them."""
    shingle = [get(words, start + offset) for offset in range(width)]
    if limit is not None:
        shingle = [when(limit > offset, word) for offset, word in enumerate(shingle)]
    return xxhash64(*shingle)


def min_count_for_fraction(size: Column, fraction: float) -> Column:
    """Return `ceil(size * fraction)`, using decimals to avoid floating-point rounding errors."""
    if not 0 < fraction <= 1:
        raise ValueError(
            f"a containment threshold lies above 0 and at most at 1, not at {fraction}"
        )
    return ceil(size * lit(fraction).cast("decimal(10,9)")).cast("int")


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if lambdas in `body` reference it."""
    return transform(array(value), lambda bound: body(bound))[0]
