"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage consumes the output of the previous one. Its result is checkpointed as Parquet in the
shared directory and read back, so losing an executor never recomputes an earlier stage. The stage's
intermediate tables and the previous checkpoint are then deleted.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from standpipe.llm import boilerplate, decontamination, jaccard, mixing, quality
from standpipe.llm.rows import pack_rows, unpack_rows
from standpipe.llm.tables import read_table
from standpipe.llm.words import split_on_whitespace
from standpipe.sources.scratch import materialize_with_cleanup, release


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn quality rules from `labels` and drop failing documents, including null and empty texts.

    Documents with identical statistics are classified the same way.
    """
    rules = quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, rules)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that become too short as a result.

    Lines shared only by exact or near duplicates are preserved, so the next stage can keep one copy
    of the text. Lines exactly at the frequency threshold are kept. `n_chars` is recomputed, and
    documents with no source or text pass through unchanged.
    """
    packed_df = pack_rows(
        docs, **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    cleaned_df = boilerplate.drop_boilerplate(
        packed_df, site=col("source"), spare_copies=True
    )
    has_min_words = size(split_on_whitespace("text")) >= quality.MIN_WORDS
    filtered_df = cleaned_df.filter((col("n_dropped_lines") == 0) | has_min_words)
    return unpack_rows(
        filtered_df, text=col("text"), n_chars=length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Duplicate rows are kept once. Documents with no words or no id are not clustered and are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a `benchmark` item or contain a shorter item.

    Null and empty texts never match and are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to rebalance sources, using the corpus size as the token budget; one row per draw.

    Sources of equal size get equal weights. Documents with a null source are treated as one source,
    and documents with no words are never sampled.
    """
    return mixing.mix_sources(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Every stage reads the full text, passes other columns through, and returns an empty result for
    empty input. Duplicate rows are treated identically until the near-duplicate stage keeps one.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_df = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        release(docs)
        docs = stage_df
    return docs
