"""Jobs that run each operator with its production settings on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    floor,
    get,
    lit,
    octet_length,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    transform,
)

from standpipe.llm import (
    boilerplate,
    chat,
    decontamination,
    filter_audit,
    html_text,
    jaccard,
    licenses,
    mixing,
    personal_data,
    quality,
    repeats,
    secret_scans,
    whitening,
)
from standpipe.llm.rows import named
from standpipe.llm.tables import read_table
from standpipe.llm.words import split_normalized_words
from standpipe.sources.scratch import materialize

# Scale and zero point used to quantize embeddings to integers for reporting.
_GRID_STEPS = 64
_GRID_ORIGIN = 1_000_000


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's license mentions, their positions, and matched license templates."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs).select(
        "doc_id",
        "n_words",
        *named(
            n_base=size("mentions").cast("long"),
            first_word=array_min("mentions.word"),
            last_word=array_max("mentions.word"),
            base_labels=_listed(col("mentions.label")),
            labels=_listed(col("labels")),
        ),
        "score",
        _listed(col("matches.template")).alias("templates"),
    )


def repeat_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's spans duplicated from earlier documents and a hash of the remaining text."""
    return repeats.remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        *named(
            n_removed=col("n_bytes") - octet_length("kept"),
            n_spans=size("spans").cast("long"),
            kept_sha256=sha2("kept", 256),
            spans=_format_spans(col("spans"), "start", "end"),
        ),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a training mixture the size of the corpus, rebalanced so that no source dominates."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents"))


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, sf_dir, "documents")
    return jaccard.group_near_duplicates(docs, shingle_words=4, threshold=0.85)


NEAR_DUPLICATE_REPORT_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, min(doc_id) OVER (PARTITION BY coalesce(text, '')) AS first_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 3], ' ')
                                    FOR i IN range(1, greatest(len(words) - 3, 1) + 1)]) AS shingle
    FROM texts WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (shingle)
    GROUP BY a, b, x.n, y.n HAVING 100 * count(*) >= 85 * (x.n + y.n - count(*))),
reach AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = texts.doc_id) AS n_shingles,
       (SELECT min(other) FROM reach r WHERE r.doc_id = texts.doc_id) AS component_id, first_id
FROM texts
"""


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items they match."""
    n_words = size(split_normalized_words("text")).cast("long").alias("n_words")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", n_words)
    flagged = decontamination.flag_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_listed(col("item_ids").cast("array<string>")), 256).alias("items_sha256"),
        "contaminated",
    )


CONTAMINATION_REPORT_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
windows AS (
    SELECT id AS item_id, least(len(words), 10) AS n,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS wording
    FROM texts WHERE is_item AND len(words) > 0),
stretches AS (
    SELECT id AS doc_id, n, unnest(range(1, len(words) - n + 2)) AS place,
           unnest([array_to_string(words[i:i + n - 1], ' ')
                   FOR i IN range(1, len(words) - n + 2)]) AS wording
    FROM texts JOIN (SELECT DISTINCT n FROM windows) ON n <= len(words) WHERE NOT is_item),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS word
          FROM stretches JOIN windows USING (n, wording))
    GROUP BY doc_id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON id = doc_id WHERE NOT is_item
"""


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation for training, marking assistant messages as loss spans."""
    return chat.format_conversations(read_table(spark, sf_dir, "conversations"))


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn quality rules from the labels and report each document's metrics and filter result."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    rules = quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = quality.evaluate_quality(docs, rules)
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "rejected_by"
    )


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the counts and offsets of credentials in each document, without exposing their values.

    For an assignment, the span runs from the variable name to the end of the value.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    pattern_matches = F.filter("secrets", lambda secret: ~secret["confirmed"])
    return secret_scans.find_secrets(docs, whole_matches=True).select(
        "doc_id",
        *_summarize_spans(col("secrets"), pattern_matches, secret_scans.PATTERN_KINDS),
    )


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the counts and offsets of PII in each document, without exposing the values."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    tagger = personal_data.train_tagger(personal_data.generate_synthetic_examples(docs))
    pii_spans = col("personal_data")
    pattern_matches = F.filter(pii_spans, lambda span: span["by_pattern"])
    return personal_data.find_personal_data(docs, tagger).select(
        "doc_id",
        *_summarize_spans(pii_spans, pattern_matches, personal_data.PATTERN_KINDS),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each web page as plain text."""
    pages = html_text.extract_text(read_table(spark, sf_dir, "pages"))
    return pages.select("page_id", "url", "title", "text")


def page_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each web page as plain text and drop boilerplate lines repeated across its host."""
    columns = named(doc_id=col("page_id"), host=boilerplate.extract_host("url"))
    texts = materialize(page_texts(spark, sf_dir).select(*columns, "text"))
    return boilerplate.drop_boilerplate(texts, col("host")).withColumnRenamed(
        "doc_id", "page_id"
    )


def whitening_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each embedding's top 16 whitened components, fitting on the deduplicated embeddings.

    Values are first quantized to integers by rounding down, so duplicate detection and sums are
    exact. Rows that are invalid for fitting, or whose quantized values overflow 64 bits, are dropped.
    `deviation` is n^2 times the squared distance from the mean, or null if that overflows 64 bits.
    """
    vector = col("embedding")
    quantized = transform(
        vector, lambda x: floor(x.cast("double") * _GRID_STEPS) + _GRID_ORIGIN
    )
    embeddings = (
        read_table(spark, sf_dir, "embeddings")
        .filter(
            whitening.is_valid_vector(
                vector, largest=(2**63 - 2 * _GRID_ORIGIN) / _GRID_STEPS
            )
        )
        .select("vec_id", quantized.alias("embedding"))
    )
    distinct_embeddings = whitening.deduplicate_embeddings(embeddings)
    model = whitening.fit_whitening(distinct_embeddings, n_components=16)
    whitened = whitening.whiten(
        embeddings.filter(size(vector) == len(model.sums)), model
    )
    with_deviation = whitened.withColumn(
        "deviation", whitening.scaled_squared_distance(vector, model)
    )
    # Use an outer explode: a plain one makes Spark whiten each vector again for an emptiness check.
    components = with_deviation.select(
        "vec_id", "deviation", posexplode_outer("whitened")
    )
    return components.dropna(subset="pos").select(
        "vec_id",
        *named(
            component=col("pos") + 1,
            n=lit(model.n).cast("long"),
            deviation=col("deviation"),
            whitened=col("col"),
            explained=get(lit(model.explained.tolist()).cast("array<double>"), "pos"),
            identity_error=lit(whitening.identity_error(distinct_embeddings, model)),
        ),
    )


def filter_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-language removal and loss counts for every ordering of five filters.

    The filters reject short texts (A), repetitive texts (B), texts with many uppercase letters (C),
    texts with symbols (D) and exact duplicates (E). `good_lost` and `toxic_lost` count the removed
    documents labeled good and toxic, respectively.
    """
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    audit = filter_audit.audit_filters(
        filter_audit.compute_document_metrics(docs, labels, part=col("lang")),
        fails=dict(
            zip("ABCDE", filter_audit.build_common_filters().values(), strict=True)
        ),
        part=col("part"),
        losses={"good_lost": col("is_good"), "toxic_lost": col("is_toxic")},
    )
    metric_cols = (
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        "shapley",
    )
    filter_order = array_join("filter_order", "").alias("filter_order")
    return audit.select("part", filter_order, "step", *metric_cols)


FILTER_REPORT_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
verdicts AS (
    SELECT part, concat(
               if(len(words) < 200, 'A', ''),
               if(100 * list_unique(words) < 50 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
               if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)),
fates AS (
    SELECT *, instr(filter_order, letter)::INT AS step, contains(failed, letter) AS fails,
           translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM (SELECT *, count(*) AS n FROM verdicts GROUP BY ALL), orders, letters
    WHERE length(filter_order) = 5)
SELECT part, filter_order, step,
       sum(if(arrives AND NOT fails, n, 0))::BIGINT AS kept,
       sum(if(arrives AND fails, n, 0))::BIGINT AS removed,
       sum(if(fails AND NOT arrives, n, 0))::BIGINT AS redundant,
       sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
       sum(if(arrives AND fails AND good, n, 0))::BIGINT AS good_lost,
       sum(if(arrives AND fails AND toxic, n, 0))::BIGINT AS toxic_lost,
       sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM fates GROUP BY part, filter_order, step, letter
"""


def _summarize_spans(
    spans: Column, by_pattern: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return columns for per-kind pattern match counts, a hash of those matches, and all spans."""

    def count_matches(kind: str) -> Column:
        return size(F.filter(by_pattern, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    fields = ("kind", "start", "end")
    return [
        *(count_matches(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(_format_spans(by_pattern, *fields), 256).alias("base_sha256"),
        _format_spans(spans, *fields).alias("spans"),
    ]


def _format_spans(spans: Column, *fields: str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")


def _listed(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
