"""Per-site line deduplication to remove boilerplate such as menus, footers and banners.

A line is boilerplate if it appears on too large a fraction of a site's pages. The same line is kept
on other sites where it is regular content. Lines are compared by a 64-bit hash after trimming
whitespace.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    btrim,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    rtrim,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from standpipe.llm.rows import (
    ROW_COLUMN,
    named,
    pack_rows,
    row_key,
    unpack_rows,
    join_findings,
)
from standpipe.llm.words import null_to_empty
from standpipe.operators.skew import broadcast_if_small, skew_join, skew_semi_join
from standpipe.sources.scratch import materialize

MAX_RATIO = 0.05
MIN_PAGES = 2

# A page is a duplicate if less than this fraction of its characters is outside frequent lines.
_MIN_ORIGINAL_TEXT_RATIO = 0.5
_LINE_KEY_COLUMNS = ("site", "line_id")
_WHITESPACE = " \t\r\f\v"
# Optional scheme and user info, followed by a bracketed IP address or a hostname.
_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)


def extract_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host without user info, port or trailing dot; null if absent."""
    return nullif(
        rtrim(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(".")), lit("")
    )


def find_boilerplate_lines(
    docs: DataFrame,
    site: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """List the lines `drop_boilerplate` removes, for review: `site`, `line`, `n_pages`, `ratio`."""
    lines_df = _find_boilerplate_occurrences(docs, site, max_ratio, min_pages)
    return lines_df.select("site", "line", "n_pages", "ratio").distinct()


def drop_boilerplate(
    docs: DataFrame,
    site: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    spare_copies: bool = False,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_ratio` of their site's pages.

    A line must also appear on at least `min_pages` pages, since one page can exceed the ratio on a
    small site. Each line counts once per page, and lines at exactly `max_ratio` are kept. Blank
    lines are kept, and the remaining lines retain their order and spacing. Adds `n_dropped_lines`.

    An article with enough exact or near duplicates on a site also exceeds the ratio. Set
    `spare_copies` to preserve it so that deduplication can keep one copy: a line is then removed
    only if it also meets the thresholds among pages with at least half original text.

    Each input row is one page and produces one output row, including duplicate rows and rows with a
    null id or text. Null text stays null, pages with a null site are unchanged, and empty input
    returns an empty result. Other columns pass through unless an output column overwrites them.
    """
    dropped_df = (
        _find_boilerplate_occurrences(docs, site, max_ratio, min_pages, spare_copies)
        .groupBy("key")
        .agg(collect_set("line_no").alias("dropped"))
    )
    text = col(ROW_COLUMN)["text"]
    lines = col("lines")
    joined_df = join_findings(pack_rows(docs, key=row_key(site)), dropped_df)
    kept_line_nos = array_except(sequence(lit(0), size(lines) - 1), "dropped")
    cleaned_text = array_join(
        transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
    )
    return unpack_rows(
        joined_df.withColumn("lines", when(isnotnull("dropped"), split(text, "\n"))),
        text=when(isnotnull("dropped"), cleaned_text).otherwise(text),
        n_dropped_lines=zeroifnull(array_size("dropped")).cast("long"),
    )


def _find_boilerplate_occurrences(
    docs: DataFrame,
    site: Column,
    max_ratio: float,
    min_pages: int,
    spare_copies: bool = False,
) -> DataFrame:
    """Return one row per occurrence of a line that is boilerplate on its site."""
    keyed_df = docs.select(*named(key=row_key(site), site=site), "text").filter(
        isnotnull("site")
    )
    raw_lines = split(null_to_empty("text"), "\n")
    trimmed_lines = transform(raw_lines, lambda line: btrim(line, lit(_WHITESPACE)))
    line_structs = transform(
        array_distinct(array_remove(trimmed_lines, "")),
        lambda line: struct(*named(line_id=xxhash64(line), length=length(line))),
    )
    pages_df = materialize(keyed_df.select("site", line_structs.alias("lines")))
    boilerplate_df = materialize(_find_frequent_lines(pages_df, max_ratio, min_pages))
    if spare_copies:
        confirmed_df = _find_frequent_lines(
            _filter_original_pages(pages_df, boilerplate_df), max_ratio, min_pages
        )
        boilerplate_df = materialize(
            skew_semi_join(boilerplate_df, confirmed_df, *_LINE_KEY_COLUMNS)
        )
    lines_df = keyed_df.select(
        "key", "site", posexplode(trimmed_lines).alias("line_no", "line")
    )
    hashed_df = lines_df.withColumn("line_id", xxhash64("line"))
    return skew_join(hashed_df, broadcast_if_small(boilerplate_df), _LINE_KEY_COLUMNS)


def _find_frequent_lines(
    pages_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    line_counts_df = (
        pages_df.select("site", explode("lines.line_id").alias("line_id"))
        .groupBy(*_LINE_KEY_COLUMNS)
        .agg(count("*").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
    )
    site_counts_df = pages_df.groupBy("site").agg(count("*").alias("site_pages"))
    return (
        skew_join(line_counts_df, site_counts_df, "site")
        .withColumn("ratio", col("n_pages") / col("site_pages"))
        .filter(col("ratio") > max_ratio)
    )


def _filter_original_pages(pages_df: DataFrame, frequent_df: DataFrame) -> DataFrame:
    """Filter the materialized pages to those with enough text outside the frequent lines."""
    # The rows are read from files, so the generated ids are stable across task retries.
    indexed_df = pages_df.withColumn("page", monotonically_increasing_id())
    lines_df = indexed_df.select("page", "site", inline("lines"))
    is_frequent = isnotnull("ratio")
    original_ratio = F.sum(when(~is_frequent, col("length"))) / F.sum("length")
    frequent_lines = collect_list(when(is_frequent, struct("line_id")))
    return (
        skew_join(lines_df, broadcast_if_small(frequent_df), _LINE_KEY_COLUMNS, "left")
        .groupBy("page", "site")
        .agg(*named(own_share=original_ratio, lines=frequent_lines))
        .filter(col("own_share") >= _MIN_ORIGINAL_TEXT_RATIO)
    )
