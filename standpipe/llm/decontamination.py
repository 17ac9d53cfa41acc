"""Benchmark contamination detection in training text, using a prefix-filtered set similarity join.

Benchmark items are split into sliding windows, each represented as a set of word shingles with
their offsets. A document span that contains enough of these shingles must contain one of the rarest
few, so only those are joined with the corpus. The shingle offset gives the candidate position of
the window, which is then verified against the document's words.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    flatten,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from standpipe.llm.rows import named, pack_rows, row_key, unpack_rows, join_findings
from standpipe.llm.words import (
    split_normalized_words,
    min_count_for_fraction,
    shingle_hash,
    starts,
)
from standpipe.operators.skew import are_few, broadcast_if_small, skew_join
from standpipe.sources.scratch import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find every occurrence of a benchmark item's windows in the documents.

    `benchmark` has `item_id` and `text` columns. A window is `window_words` consecutive words of an
    item, or the whole item if it is shorter or `window_words` is None. A window matches a span of
    the same length that has at least `min_containment` of its shingles at the same offsets: 1
    requires an exact match, and lower values allow word substitutions. Case and punctuation are
    ignored.

    Returns `doc_id`, `item_id`, the word offsets `start` (0-based) and `end` (exclusive), and
    `containment`. Duplicate rows are reported once; null and empty texts never match.
    """
    item_windows = _build_item_windows(benchmark, window_words)
    occurrences = _find_window_occurrences(docs, item_windows, min_containment)
    passages = skew_join(occurrences, broadcast_if_small(item_windows), "window")
    return passages.select("key.doc_id", "item_id", "start", "end", "containment")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Add the `n_hit`, `item_ids` and `contaminated` columns to each document.

    `n_hit` counts the words covered by `find_benchmark_passages` matches, and `item_ids` lists the
    matched items.

    Each input row produces one output row, evaluated on its own full text even if its ID is null or
    duplicated. Null and empty texts are never flagged, an empty benchmark flags nothing, and empty
    input produces empty output. An item with a null ID still flags a document but is omitted from
    `item_ids`. Other columns pass through; any that share a name with an output column are
    overwritten.
    """
    item_windows = _build_item_windows(benchmark, window_words)
    # Hash each window's item set so that windows shared by the same items (e.g. those of a common
    # instruction) join to those items only once.
    digests = (bit_xor(xxhash64(lit(salt), "item_id")).alias(salt) for salt in "ab")
    item_set_keys = materialize(
        item_windows.groupBy("window").agg(struct(*digests).alias("owners"))
    )
    item_set_members = (
        skew_join(item_windows, item_set_keys, "window")
        .select("owners", "item_id")
        .distinct()
    )
    covered_positions = flatten(collect_set(sequence("start", col("end") - 1)))
    n_hit = size(array_distinct(covered_positions)).cast("long")
    occurrences = _find_window_occurrences(docs, item_windows, min_containment)
    hit_counts = (
        skew_join(occurrences, broadcast_if_small(item_set_keys), "window")
        .groupBy("key")
        .agg(*named(n_hit=n_hit, owners=collect_set("owners")))
        .withColumn("owners", explode("owners"))
    )
    hits = (
        skew_join(hit_counts, item_set_members, "owners")
        .groupBy("key", "n_hit")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return unpack_rows(
        join_findings(pack_rows(docs, key=row_key()), hits),
        n_hit=zeroifnull("n_hit"),
        item_ids=coalesce("item_ids", array()),
        contaminated=col("n_hit").isNotNull(),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return the rows that `flag_contamination` would not flag, unchanged."""
    occurrences = _find_window_occurrences(
        docs, _build_item_windows(benchmark, window_words), min_containment
    )
    contaminated_keys = broadcast_if_small(
        materialize(occurrences.select("key").distinct())
    )
    return unpack_rows(
        pack_rows(docs, key=row_key()).join(contaminated_keys, "key", "left_anti")
    )


def _find_window_occurrences(
    docs: DataFrame, item_windows: DataFrame, min_containment: float
) -> DataFrame:
    """Find the occurrences of each distinct window, regardless of which items it belongs to."""
    tokenized_docs = docs.select(
        *named(key=row_key(), words=split_normalized_words("text"))
    )
    # Items shorter than the default shingle width are matched using shorter shingles.
    widths = [
        row[0]
        for row in item_windows.select(_shingle_width(col("window")))
        .distinct()
        .collect()
    ]
    shingles = _build_corpus_shingles(tokenized_docs, widths or [SHINGLE_WORDS])
    prefixes = materialize(
        _select_prefix_shingles(
            item_windows.select("window").distinct(), shingles, min_containment
        )
    )

    if are_few(prefixes):
        candidates = shingles.join(broadcast(prefixes), "token")
    else:
        # Drop the `words` array before the shuffle and join it back only for the candidates.
        candidates = skew_join(shingles.drop("words"), prefixes, "token").distinct()
        candidates = candidates.join(tokenized_docs.dropDuplicates(["key"]), "key")
    return _verify_hits(candidates, min_containment)


def _build_item_windows(benchmark: DataFrame, window_words: int | None) -> DataFrame:
    if window_words is not None and window_words < 1:
        raise ValueError("a window needs at least one word")
    words = col("words")
    length = least(size(words), lit(window_words))
    return materialize(
        benchmark.select("item_id", split_normalized_words("text").alias("words"))
        .filter(size(words) > 0)
        .withColumn("at", explode(starts(words, length)))
        .select("item_id", F.slice(words, col("at") + 1, length).alias("window"))
        .distinct()
    )


def _shingle_width(window: Column) -> Column:
    return least(size(window), lit(SHINGLE_WORDS))


def _n_shingles(window: Column) -> Column:
    return size(window) - _shingle_width(window) + 1


def _build_corpus_shingles(
    tokenized_docs: DataFrame, widths: Sequence[int]
) -> DataFrame:
    words, width = col("words"), col("width")
    token = shingle_hash(words, col("at"), SHINGLE_WORDS, width)
    return (
        tokenized_docs.withColumn("width", explode(lit(sorted(widths))))
        .withColumn("at", explode(starts(words, width)))
        .select("key", "words", "at", token.alias("token"))
    )


def _select_prefix_shingles(
    windows: DataFrame, corpus_shingles: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's k + 1 rarest shingles in the corpus, where a match may miss up to k."""
    window = col("window")
    token = shingle_hash(window, col("offset"), SHINGLE_WORDS, _shingle_width(window))
    offsets = windows.withColumn(
        "offset", explode(starts(window, _shingle_width(window)))
    )
    shingles = offsets.withColumn("token", token)
    vocabulary = broadcast_if_small(materialize(shingles.select("token").distinct()))
    matched_tokens = skew_join(
        corpus_shingles.select("token"), vocabulary, "token", "left_semi"
    )
    frequencies = matched_tokens.groupBy("token").agg(count("*").alias("frequency"))

    by_rarity = Window.partitionBy("window").orderBy(
        zeroifnull("frequency"), "token", "offset"
    )
    max_missing = _n_shingles(window) - min_count_for_fraction(
        _n_shingles(window), min_containment
    )
    return (
        skew_join(shingles, frequencies, "token", "left")
        .withColumn("rank", row_number().over(by_rarity))
        .filter((col("rank") <= max_missing + 1) & col("frequency").isNotNull())
        .select("token", "offset", "window")
    )


def _verify_hits(candidates: DataFrame, min_containment: float) -> DataFrame:
    """Compare candidate spans to their windows word by word and keep those that match."""
    window = col("window")
    start = col("at") - col("offset")
    length = size(window)
    width = _shingle_width(window)
    is_long_enough = size("words") >= length
    is_in_bounds = start.between(0, size("words") - length)
    spans = (
        candidates.filter(is_long_enough & is_in_bounds)
        .select(
            "key",
            "window",
            *named(start=start, found=F.slice("words", start + 1, length)),
        )
        .groupBy("key", "window", "start")
        .agg(first("found").alias("found"))
    )

    def shingle_matches(offset: Column) -> Column:
        return F.slice("found", offset + 1, width) == F.slice(window, offset + 1, width)

    overlap = size(F.filter(starts(window, width), shingle_matches))
    return spans.filter(
        overlap >= min_count_for_fraction(_n_shingles(window), min_containment)
    ).select(
        "key",
        "window",
        "start",
        *named(end=col("start") + length, containment=overlap / _n_shingles(window)),
    )
