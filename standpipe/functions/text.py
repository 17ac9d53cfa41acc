"""String matching for manually entered text.

Field staff enter labels with inconsistent casing, so label comparisons are case-insensitive. They
never trim: whitespace around a label is a data quality issue that should stay visible.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, lower, trim, when


def is_one_of(text: Column | str, *labels: str) -> Column:
    """Check whether the text equals one of the labels."""
    return lower(text).isin([label.lower() for label in labels])


def starts_with(text: Column | str, prefix: str) -> Column:
    """Check whether the text starts with or equals the prefix."""
    return lower(text).startswith(prefix.lower())


def has_proper_prefix(text: Column | str, prefix: str) -> Column:
    """Check whether the text is the prefix followed by at least one more character."""
    return starts_with(text, prefix) & (length(text) > len(prefix))


def mentions(text: Column | str, *substrings: str) -> Column:
    """Check whether the text contains any of the substrings, even inside a word."""
    found = lit(False)
    for substring in substrings:
        found |= lower(text).contains(substring.lower())
    return found


def map_labels(text: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up the full text in `mapping`, returning null if no key matches."""
    matches = [when(is_one_of(text, old), new) for old, new in mapping.items()]
    return coalesce(*matches, lit(None).cast("string"))


def canonicalize_label(text: Column | str, labels: Iterable[str]) -> Column:
    """Return the canonical label that matches the text, or null if none does."""
    return map_labels(text, {label: label for label in labels})


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text, for jobs that detect variants of the same value."""
    return lower(trim(text))
