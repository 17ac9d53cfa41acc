"""License detection using an exact set-similarity join between text blocks and license templates.

A block is a paragraph, delimited by blank lines. Its tokens are word bigrams, so matching ignores
line breaks, comment markers, case and punctuation, while words scattered across a long paragraph
don't produce a false match.

Multi-paragraph templates are compared with overlapping sliding windows of paragraphs. The stride
is the template's paragraph count rounded up to a power of two, and each block is two strides long.
Any copy of the template therefore fits in one block, while each paragraph is in at most two.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_max,
    array_size,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    log2,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from standpipe.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from standpipe.llm.rows import (
    with_column_computed_once,
    named,
    pack_rows,
    row_key,
    unpack_rows,
    join_findings,
)
from standpipe.llm.words import (
    bind_once,
    null_to_empty,
    split_normalized_words,
    min_count_for_fraction,
    shingle_hash,
    starts,
)
from standpipe.operators.skew import are_few
from standpipe.sources.scratch import materialize

MIN_CONTAINMENT = 0.8
_WORDS_PER_TOKEN = 2
_BLANK_LINE = r"\n[\x20\t\r]*\n"


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates with columns `template`, `label` and `text`."""
    rows = [
        struct(*named(template=lit(name), label=lit(label), text=lit(text)))
        for name, label, text in LICENSE_TEMPLATES
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))


def find_license_blocks(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Find all blocks that contain at least `min_containment` of a template's tokens.

    Returns `doc_id`, `block` (the 0-based index of its first paragraph), `template`, `label` and
    `containment`. Duplicate rows are reported once. Null texts and templates with fewer than two
    words never match.
    """
    matches = _find_matching_blocks(docs, templates, min_containment)
    return matches.select("key.doc_id", "block", "template", "label", "containment")


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_containment: float = MIN_CONTAINMENT,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
) -> DataFrame:
    """Label each document with the licenses it mentions or quotes.

    Adds `n_words`; `mentions`, the 0-based `word` position and `label` of each occurrence of one of
    the `phrases`; `matches`, the document's results from `find_license_blocks`; `labels`, the
    sorted union of their labels; and `score`, the highest containment among the matches, or 0.

    Returns one row per input row, evaluated on its own full text even if its ID is null or
    duplicated. Null or empty texts have no words or labels, and empty input gives empty output.
    Other columns pass through, unless overwritten by an output column of the same name.
    """
    match = struct("block", "template", "label", "containment")
    matches_by_key = (
        _find_matching_blocks(docs, templates, min_containment)
        .groupBy("key")
        .agg(sort_array(collect_list(match)).alias("matches"))
    )
    n_words = size(split_normalized_words("text")).cast("long")
    rows = pack_rows(docs, key=row_key(), text=null_to_empty("text"), n_words=n_words)
    rows = with_column_computed_once(
        rows, "mentions", _find_mentions(col("text"), phrases)
    ).drop("text")
    matches = coalesce("matches", array())
    return unpack_rows(
        join_findings(rows, matches_by_key),
        n_words=col("n_words"),
        mentions=col("mentions"),
        matches=matches,
        labels=sort_array(
            array_compact(array_union("mentions.label", matches["label"]))
        ),
        score=coalesce(array_max("matches.containment"), lit(0.0)),
    )


def _find_mentions(text: Column, phrases: Mapping[str, str]) -> Column:
    """Return the word position and label of each phrase occurrence, sorted by position."""

    def match_phrase(words: Column, phrase: Column, label: str) -> Column:
        length = size(phrase)
        positions = F.filter(
            starts(words, length),
            lambda pos: (get(words, pos) == get(phrase, 0))
            & (F.slice(words, pos + 1, length) == phrase),
        )
        return transform(
            positions,
            lambda pos: struct(*named(word=pos.cast("long"), label=lit(label))),
        )

    def match_all_phrases(words: Column) -> Column:
        mentions = [
            match_phrase(words, split_normalized_words(lit(phrase)), label)
            for phrase, label in phrases.items()
        ]
        return sort_array(concat(empty_mentions, *mentions))

    empty_mentions = array().cast("array<struct<word:long,label:string>>")
    # Prefilter: only match word by word if the text contains the trailing letters of a phrase.
    suffixes = {re.search("[A-Za-z]*$", phrase)[0] for phrase in phrases}
    is_candidate = text.rlike("(?i)" + "|".join(sorted(suffixes)))
    return when(
        is_candidate, bind_once(split_normalized_words(text), match_all_phrases)
    ).otherwise(empty_mentions)


def _find_matching_blocks(
    docs: DataFrame, templates: DataFrame | None, min_containment: float
) -> DataFrame:
    if templates is None:
        templates = load_standard_templates(docs.sparkSession)
    paragraph_array = split("text", _BLANK_LINE)
    stride = F.pow(2, ceil(log2(array_size(paragraph_array)))).cast("int")
    template_id = struct(
        "template", "label", *named(wording=xxhash64("text"), stride=stride)
    )
    template_paragraphs = templates.withColumn("id", template_id).select(
        "id", explode(paragraph_array).alias("text")
    )
    template_tokens = materialize(_explode_tokens(template_paragraphs).distinct())
    # One size check is enough: no DataFrame derived from the templates has more tokens than they do.
    maybe_broadcast = (
        broadcast if are_few(template_tokens.select("id.*", "token")) else lambda df: df
    )

    # Tokens outside the template vocabulary can't add to an overlap, so drop them during the scan.
    paragraphs = docs.select(
        row_key().alias("key"), posexplode(paragraph_array).alias("paragraph", "text")
    )
    vocabulary = maybe_broadcast(
        template_tokens.select("token", "id.stride").distinct()
    )
    matched_tokens = (
        _explode_tokens(paragraphs)
        .join(vocabulary, "token")
        .withColumn("block", _explode_blocks())
    )
    block_tokens = materialize(
        matched_tokens.select("key", "block", "token").distinct()
    )
    frequencies = maybe_broadcast(
        block_tokens.groupBy("token").agg(count("*").alias("frequency"))
    )

    blocks = _sort_tokens_by_frequency(block_tokens, frequencies, "key", "block")
    template_sets = _sort_tokens_by_frequency(
        template_tokens, frequencies, "id"
    ).select(
        "id",
        *named(
            wanted=col("tokens"),
            needed=min_count_for_fraction(size("tokens"), min_containment),
        )
    )
    overlap = size(array_intersect("tokens", "wanted"))
    return (
        _find_candidate_pairs(
            blocks, maybe_broadcast(_select_prefix_tokens(template_sets))
        )
        .join(blocks, ["key", "block"])
        .join(maybe_broadcast(template_sets), "id")
        .filter(overlap >= col("needed"))
        .withColumns(
            {"block": col("block.first"), "containment": overlap / size("wanted")}
        )
        .select("key", "block", "id.*", "containment")
    )


def _explode_blocks() -> Column:
    """Explode to one row per block that contains `paragraph` at the row's `stride`."""
    stride = col("stride")
    last_start = col("paragraph") - col("paragraph") % stride
    first_start = when(stride > 1, greatest(last_start - stride, lit(0))).otherwise(
        last_start
    )
    block_starts = sequence(first_start, last_start, stride)
    return explode(
        transform(block_starts, lambda start: struct(start.alias("first"), stride))
    )


def _explode_tokens(df: DataFrame) -> DataFrame:
    """Explode `text` to one row per token, keeping the other columns."""
    words = col("words")
    other_cols = [name for name in df.columns if name != "text"]
    return (
        df.withColumn("words", split_normalized_words("text"))
        .withColumn("at", explode(starts(words, _WORDS_PER_TOKEN)))
        .select(
            *other_cols, shingle_hash(words, col("at"), _WORDS_PER_TOKEN).alias("token")
        )
    )


def _sort_tokens_by_frequency(
    tokens: DataFrame, frequencies: DataFrame, *group_cols: str
) -> DataFrame:
    """Collect each group's `tokens` in a shared global order: ascending block frequency."""
    sort_key = struct(zeroifnull("frequency").alias("frequency"), "token")
    return (
        tokens.join(frequencies, "token", "left")
        .groupBy(*group_cols)
        .agg(sort_array(collect_list(sort_key))["token"].alias("tokens"))
    )


def _select_prefix_tokens(template_sets: DataFrame) -> DataFrame:
    """Select each template's rarest tokens. A matching block must contain at least one of them."""
    prefix = F.slice("wanted", 1, size("wanted") - col("needed") + 1)
    return template_sets.select("id", "needed", explode(prefix).alias("token"))


def _find_candidate_pairs(blocks: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the (block, template) pairs that pass the prefix, length and positional filters."""
    probes = blocks.select(
        "key",
        "block",
        size("tokens").alias("size"),
        posexplode("tokens").alias("at", "token"),
    )
    is_long_enough = col("size") >= col("needed")
    # Positional filter: the whole overlap must come from the first shared token onward.
    has_enough_remaining = col("size") - col("at") >= col("needed")
    has_same_stride = col("block.stride") == col("id.stride")
    candidates = probes.join(prefixes, "token").filter(
        has_same_stride & is_long_enough & has_enough_remaining
    )
    return candidates.select("key", "block", "id").distinct()
