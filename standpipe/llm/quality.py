"""Quality filtering with two base rules followed by a decision list learned from labeled documents.

The statistics and rules are native column expressions, so evaluating a corpus takes a single scan
with no shuffle. Each rejected document is tagged with the rule that rejected it.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from standpipe.llm.decision_lists import Rule, first_matching_rule, learn_rules
from standpipe.llm.rows import with_column_computed_once, named, pack_rows, unpack_rows
from standpipe.llm.words import (
    count_matches,
    bind_once,
    null_to_empty,
    split_on_whitespace,
    starts,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MAX_EXAMPLES = 20_000

# Character classes to count, keyed by output column.
_CHAR_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_stops": r"[.!?]",
}
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHAR_COUNT_PATTERNS,
)
# Ratio features available to the rules, as (numerator, denominator) count columns.
_RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rules that reject documents with `quality` 0 that pass the base rules.

    The rules are fitted on the statistics of up to `max_examples` labeled documents, sampled by ID
    hash. Null labels and IDs are ignored. If an ID has multiple labels, the lowest is used; if it
    has multiple texts, only one is used. Returns no rules if there are no examples.
    """
    sampled_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min(col("quality").cast("int")) == 0).alias("is_bad"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labeled_texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "is_bad")
        .agg(F.max("text").alias("text"))
    )
    statistics = _compute_statistics(col("counts"))
    examples = sorted(
        _add_text_counts(labeled_texts)
        .filter(_base_rejection_reason(col("counts")).isNull())
        .select(xxhash64("doc_id"), "is_bad", *named(**statistics))
        .collect()
    )
    return learn_rules(
        {name: np.array([row[name] for row in examples], float) for name in statistics},
        np.array([row.is_bad for row in examples], bool),
        min_precision,
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Add the text count columns, `base_failed`, `kept` and `rejected_by` (the rejecting rule).

    The base rules, which set `base_failed`, reject texts with fewer than 10 words or with more than
    20% of their words in repeated 5-grams. The learned `rules` are applied next.

    Each row is evaluated independently on its full text, so IDs and duplicate rows have no effect
    and empty input gives empty output. Null or empty texts have no words and are rejected. Other
    columns pass through, unless overwritten by an output column of the same name.
    """
    counts = col("counts")
    rejection_reason = _rejection_reason(counts, rules)
    return unpack_rows(
        _add_text_counts(pack_rows(docs, text=col("text"))),
        **{name: counts[name] for name in _COUNT_COLUMNS},
        base_failed=_base_rejection_reason(counts).isNotNull(),
        kept=rejection_reason.isNull(),
        rejected_by=rejection_reason,
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their original columns unchanged."""
    rows = _add_text_counts(pack_rows(docs, text=col("text")))
    return unpack_rows(rows.filter(_rejection_reason(col("counts"), rules).isNull()))


def _rejection_reason(counts: Column, rules: Sequence[Rule]) -> Column:
    return coalesce(
        _base_rejection_reason(counts),
        first_matching_rule(rules, _compute_statistics(counts)),
    )


def _base_rejection_reason(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return when(counts["n_words"] < MIN_WORDS, "too short").when(
        is_repetitive, "repetitive"
    )


def _compute_statistics(counts: Column) -> dict[str, Column]:
    ratios = {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return {**ratios, "n_words": counts["n_words"]}


def _add_text_counts(df: DataFrame) -> DataFrame:
    """Add `counts`, a struct of word, line and character counts for each `text`."""
    text = null_to_empty("text")

    def build_counts(words: Column, hashes: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_distinct_words": size(array_distinct(hashes)),
            "n_repeat_words": _count_repeated_words(words, hashes),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            **{
                name: count_matches(text, pattern)
                for name, pattern in _CHAR_COUNT_PATTERNS.items()
            },
        }
        return struct(
            *(values[name].cast("long").alias(name) for name in _COUNT_COLUMNS)
        )

    def compute_counts(words: Column) -> Column:
        word_hashes = transform(words, lambda word: xxhash64(word))
        non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        return bind_once(
            word_hashes,
            lambda hashes: bind_once(
                non_blank_lines, lambda lines: build_counts(words, hashes, lines)
            ),
        )

    return with_column_computed_once(
        df, "counts", bind_once(split_on_whitespace(text), compute_counts)
    )


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""
    positions = starts(words, REPEAT_WINDOW)

    def build_ngram(pos: Column) -> Column:
        ngram_text = array_join(F.slice(words, pos + 1, REPEAT_WINDOW), " ")
        return struct(*named(words=ngram_text, at=pos))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = get(sorted_ngrams, index - 1)
            next_ngram = get(sorted_ngrams, index + 1)
            return (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        # Count each n-gram's words up to the next start; `least` ignores the null after the last.
        word_counts = transform(
            duplicate_starts,
            lambda pos, index: least(
                get(duplicate_starts, index + 1) - pos, lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(word_counts, lit(0), lambda total, n: total + n)

    # Comparing hashes rules out duplicates for most texts, so only the rest need sorting.
    ngram_hashes = transform(
        positions, lambda pos: xxhash64(F.slice(hashes, pos + 1, REPEAT_WINDOW))
    )
    may_have_duplicates = (
        size(array_distinct(ngram_hashes)) <= size(words) - REPEAT_WINDOW
    )
    ngrams = sort_array(transform(positions, build_ngram))
    return when(
        may_have_duplicates,
        bind_once(bind_once(ngrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)
