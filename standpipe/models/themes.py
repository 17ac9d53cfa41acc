"""Extract recurring themes from residents' statements.

1. Find collocations: nearby terms that co-occur far more often than chance (Dunning, 1993).
2. Extract phrases: spans of a sentence covered by overlapping collocations.
3. Drop filler phrases that mostly appear alongside a more informative one, such as "the café
   owner" or "nobody disagreed".
4. Link each phrase to a similar, more frequent one. Each resulting tree of phrases is a theme.

Themes are built from phrases rather than words, so "took cash" stays separate from "no cash for
spare parts". No threshold scales with the number of statements, so rare themes are still detected
in a large corpus.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count_distinct,
    desc,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    map_from_entries,
    map_values,
    map_zip_with,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from standpipe.functions.ratios import percentage, sum_or_zero
from standpipe.operators.graphs import find_tree_roots, add_root_column
from standpipe.operators.shaping import count_by
from standpipe.operators.skew import null_safe_join, skew_join, skew_semi_join
from standpipe.parallel import run_in_parallel
from standpipe.sources.scratch import materialize

_SENTENCE_END_PATTERN = r"[.!?\n]+"
# Maximum distance between two co-occurring terms within a sentence.
_COOCCURRENCE_WINDOW = 4
# Minimum frequency for a term pair or phrase to count as recurring.
_MIN_OCCURRENCES = 3
# Collocation thresholds: observed-to-expected ratio and log-likelihood ratio (p < 1e-4).
_MIN_LIFT = 1.5
_MIN_EVIDENCE = 16
# Number of terms in a theme's name, and number of phrases in its keywords.
_NUM_NAME_TERMS = 3
_NUM_KEYWORDS = 10


def statement_themes(
    audit: DataFrame, locations: DataFrame, min_similarity: float = 0.3
) -> DataFrame:
    """Return one row per theme and province in which it occurs.

    `theme` holds the three most frequent terms and `keywords` the ten most frequent phrases.
    `n_statements` counts the distinct statements containing any of the theme's phrases, and
    `pct_of_province` is their share of the province's statements. `lift` is that share divided by
    the national share, so 1 is typical. Statements from unknown locations get a null province.
    """
    statements = materialize(
        audit.filter(trim("statements") != "")
        .select("location_id", "statements")
        .distinct()
        .join(locations.select("location_id", "province_name"), "location_id", "left")
        .select(
            monotonically_increasing_id().alias("statement"),
            "province_name",
            tokenize_sentences("statements").alias("sentences"),
        )
    )
    exploded = statements.select(
        "statement", "province_name", explode("sentences").alias("terms")
    )
    exploded = exploded.filter(size("terms") > 0).withColumn(
        "sentence", xxhash64("terms")
    )
    sentences = materialize(count_by(exploded, "n", "sentence", "terms"))
    vocabulary, n_sentences = _build_vocabulary(sentences)
    occurrences = materialize(
        _extract_phrases(
            sentences, _find_collocations(sentences, vocabulary, n_sentences)
        )
    )
    phrases = materialize(_select_key_phrases(occurrences, vocabulary))
    phrase_themes = add_root_column(
        phrases,
        find_tree_roots(_find_parent_phrases(phrases, min_similarity)),
        "phrase",
        "tree",
    )

    sentence_themes = skew_join(
        occurrences, phrase_themes.select("phrase", "tree"), "phrase"
    )
    mentions = skew_join(
        exploded, sentence_themes.select("sentence", "tree"), "sentence"
    )
    counts = mentions.groupBy("tree", "province_name").agg(
        count_distinct("statement").alias("n_statements")
    )
    return _add_province_shares(counts.join(_names(phrase_themes), "tree"), statements)


def tokenize_sentences(text: str) -> Column:
    """Split a text column into distinct sentences of lowercase terms, minus English stop words."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")

    def tokenize(sentence: Column) -> Column:
        words = regexp_extract_all(sentence, lit(r"\p{L}+(?:'\p{L}+)?"), 0)
        return F.filter(words, lambda word: ~word.isin(stop_words))

    return array_distinct(
        transform(split(lower(text), _SENTENCE_END_PATTERN), tokenize)
    )


def _build_vocabulary(sentences: DataFrame) -> tuple[DataFrame, int]:
    """Return each `term` with the `share` of sentences containing it, and the sentence count."""
    terms = sentences.select("n", explode(array_distinct("terms")).alias("term"))
    counts, (total,) = run_in_parallel(
        sentences.sparkSession,
        lambda: materialize(terms.groupBy("term").agg(F.sum("n").alias("n"))),
        sentences.agg(sum_or_zero("n")).first,
    )
    return counts.select("term", try_divide("n", lit(total)).alias("share")), total


def _get_cooccurring_pairs(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return co-occurring pairs of different `terms`: `a` at position `at`, then `b` at `to`."""
    return (
        df.select(*keep_cols, "terms", posexplode("terms").alias("at", "a"))
        .withColumn(
            "to", explode(sequence(col("at") + 1, col("at") + _COOCCURRENCE_WINDOW))
        )
        .select(*keep_cols, "at", "to", "a", get("terms", col("to")).alias("b"))
        .filter(col("a") != col("b"))
    )


def _find_collocations(
    sentences: DataFrame, vocabulary: DataFrame, n_sentences: int
) -> DataFrame:
    observed = col("seen")
    pairs = (
        _get_cooccurring_pairs(sentences, "n")
        .groupBy("a", "b")
        .agg(F.sum("n").alias("seen"))
    )
    pairs = pairs.filter(observed >= _MIN_OCCURRENCES)
    for side in "ab":
        pairs = skew_join(pairs, vocabulary.toDF(side, f"{side}_share"), side)
    expected = col("a_share") * col("b_share") * n_sentences
    log_likelihood_ratio = 2 * (
        observed * log(observed / expected) - (observed - expected)
    )
    return pairs.filter(
        (observed >= _MIN_LIFT * expected) & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )


def _extract_phrases(sentences: DataFrame, collocations: DataFrame) -> DataFrame:
    """Return one row per sentence and `phrase`, with the phrase's `terms`."""
    # Index n in `joints` links term n to term n + 1, so a phrase is a run of consecutive indices.
    link_starts = col("joints")
    sentence_links = (
        skew_semi_join(
            _get_cooccurring_pairs(sentences, "sentence"), collocations, "a", "b"
        )
        .groupBy("sentence")
        .agg(flatten(collect_set(sequence("at", col("to") - 1))).alias("joints"))
    )
    link_ends = transform(link_starts, lambda index: index + 1)
    spans = zip_with(
        sort_array(array_except(link_starts, link_ends)),
        sort_array(array_except(link_ends, link_starts)),
        lambda first, last: F.slice("terms", first + 1, last - first + 1),
    )
    return (
        sentences.join(sentence_links, "sentence")
        .select("sentence", "n", explode(array_distinct(spans)).alias("terms"))
        .withColumn("phrase", xxhash64("terms"))
    )


def _select_key_phrases(occurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return recurring phrases that are the most informative in at least half their sentences.

    `weights` maps each term to its inverse document frequency (IDF): the negative log of the share
    of sentences containing it.
    """
    recurring = (
        occurrences.groupBy("phrase", "terms")
        .agg(F.sum("n").alias("uses"))
        .filter(col("uses") >= _MIN_OCCURRENCES)
    )
    terms = recurring.select("phrase", "uses", posexplode("terms").alias("at", "term"))
    parts = sort_array(
        collect_list(struct("at", "term", (-log("share")).alias("weight")))
    )
    weights = map_from_entries(array_distinct(arrays_zip("parts.term", "parts.weight")))
    weighted = (
        skew_join(terms, vocabulary, "term")
        .groupBy("phrase", "uses")
        .agg(parts.alias("parts"))
        .select(
            "phrase", col("parts.term").alias("terms"), "uses", weights.alias("weights")
        )
    )
    information = F.round(_array_sum(map_values("weights")), 9).alias("information")
    top_phrase_counts = (
        skew_join(occurrences, weighted.select("phrase", information), "phrase")
        .groupBy("sentence", "n")
        .agg(max_by("phrase", struct("information", "phrase")).alias("phrase"))
        .groupBy("phrase")
        .agg(F.sum("n").alias("leads"))
    )
    return (
        weighted.join(top_phrase_counts, "phrase")
        .filter(2 * col("leads") >= col("uses"))
        .drop("leads")
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + zeroifnull(x))


def _find_parent_phrases(phrases: DataFrame, min_similarity: float) -> DataFrame:
    """Link each phrase to the closest more frequent phrase, if any, by cosine similarity.

    Similarity is computed on the term weights. Candidates are limited to the most frequent phrase
    containing each of the phrase's co-occurring term pairs.
    """
    pairs = _get_cooccurring_pairs(phrases, "phrase", "uses").select(
        "phrase", "uses", xxhash64(least("a", "b"), greatest("a", "b")).alias("pair")
    )
    most_frequent = max_by("phrase", struct("uses", "phrase")).alias("parent")
    candidates = (
        skew_join(pairs, pairs.groupBy("pair").agg(most_frequent), "pair")
        .filter(col("phrase") != col("parent"))
        .select(col("phrase").alias("node"), "parent")
        .distinct()
    )
    for side in ("node", "parent"):
        weights = phrases.select("phrase", "weights").toDF(side, f"{side}_weights")
        candidates = skew_join(candidates, weights, side)

    def dot(left: str, right: str) -> Column:
        products = map_zip_with(
            f"{left}_weights", f"{right}_weights", lambda _, x, y: x * y
        )
        return _array_sum(map_values(products))

    norms = sqrt(dot("node", "node") * dot("parent", "parent"))
    return (
        candidates.withColumn(
            "similarity", F.round(try_divide(dot("node", "parent"), norms), 9)
        )
        .filter(col("similarity") >= min_similarity)
        .groupBy("node")
        .agg(max_by("parent", struct("similarity", "parent")).alias("parent"))
    )


def _names(phrase_themes: DataFrame) -> DataFrame:
    """Build each tree's `theme` and `keywords`, ranking its terms and phrases in a single pass."""
    phrase_and_terms = array_prepend(array_distinct("terms"), array_join("terms", " "))
    is_term, rank = col("is_term"), col("rank")
    # Spark applies the rank limit within each task before shuffling for this window.
    rank_window = Window.partitionBy("tree", is_term).orderBy(desc("uses"), "words")

    def concat_by_rank(condition: Column, separator: str) -> Column:
        ranked = collect_list(when(condition, struct(rank, "words")))
        return array_join(sort_array(ranked)["words"], separator)

    return (
        phrase_themes.select(
            "tree", "uses", posexplode(phrase_and_terms).alias("at", "words")
        )
        .groupBy("tree", (col("at") > 0).alias("is_term"), "words")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(rank <= _NUM_KEYWORDS)
        .groupBy("tree")
        .agg(
            concat_by_rank(is_term & (rank <= _NUM_NAME_TERMS), " / ").alias("theme"),
            concat_by_rank(~is_term, ", ").alias("keywords"),
        )
    )


def _add_province_shares(counts: DataFrame, statements: DataFrame) -> DataFrame:
    province_totals = count_by(statements, "in_province", "province_name").withColumn(
        "in_country", F.sum("in_province").over(Window.partitionBy())
    )
    province_pct = percentage(col("n_statements"), col("in_province"))
    national_pct = percentage(
        F.sum("n_statements").over(Window.partitionBy("tree")), col("in_country")
    )
    return null_safe_join(counts, province_totals, ["province_name"]).select(
        "theme",
        "keywords",
        "province_name",
        "n_statements",
        province_pct.alias("pct_of_province"),
        (province_pct / national_pct).alias("lift"),
    )
