"""Partition a corpus into blocks that fit in task memory, even with heavy duplication."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from standpipe.llm.counting import SCHEMA, DocFrequencyLookup, choose_counter
from standpipe.llm.rows import named
from standpipe.llm.words import null_to_empty
from standpipe.operators.skew import broadcast_if_small, repeated, skew_join
from standpipe.sources.scratch import materialize

BLOCK_BYTES = 12 * 2**20

# Maximum blocks per task. Larger corpora get more tasks instead.
_BLOCKS_PER_TASK = 8
# Maximum bytes that one row's duplicates may add to a block, and per-row overhead excluding text.
_MAX_REPEAT_BYTES = BLOCK_BYTES // 16
_ROW_BYTES = 32


class DocumentBlocks:
    """Documents hash-partitioned evenly into blocks by `key`, a hash of id and text.

    `members` holds each input row's `doc_id` and `key`, plus the `first_id` and `first_key` of the
    smallest id with the same text. Null text is treated as empty. Hot keys, whose duplicate rows
    would make a block too large, are deduplicated before partitioning.
    """

    def __init__(self, docs: DataFrame):
        text = null_to_empty("text")
        texts_df = docs.select(
            *named(
                doc_id=col("doc_id").cast("long"),
                key=xxhash64(text, "doc_id"),
                text=text,
            )
        )
        digest_cols = named(digest=unhex(sha2("text", 256)), size=octet_length("text"))
        digests_df = materialize(texts_df.select("doc_id", "key", *digest_cols))
        first_doc = F.min(struct(isnull("doc_id"), "doc_id", "key"))
        first_docs_df = digests_df.groupBy("digest").agg(
            *named(first_id=first_doc["doc_id"], first_key=first_doc["key"])
        )
        members_df = skew_join(digests_df, first_docs_df, "digest")
        self.members = materialize(members_df.drop("digest", "size"))

        keys_df = digests_df.groupBy("key", "size").agg(
            (count("*") - 1).alias("n_repeats")
        )
        size = col("size")
        n_repeats = col("n_repeats")
        is_hot_key = n_repeats * (size + _ROW_BYTES) > _MAX_REPEAT_BYTES
        key_bytes = when(is_hot_key, size).otherwise(size * (n_repeats + 1))
        n_bytes, n_hot_keys = keys_df.agg(
            zeroifnull(F.sum(key_bytes)), count_if(is_hot_key)
        ).first()
        min_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.n_tasks = max(
            min_tasks, math.ceil(n_bytes / (_BLOCKS_PER_TASK * BLOCK_BYTES))
        )
        self.n_blocks = self.n_tasks * max(
            1, math.ceil(n_bytes / BLOCK_BYTES / self.n_tasks)
        )
        self.mean_bytes = n_bytes // self.n_blocks
        # A marker row with null text flags its key as a duplicate of a smaller id. Markers are
        # unioned with the documents so that all passes over the blocks reuse one shuffle.
        markers_df = self.members.filter(col("first_id") < col("doc_id")).select("key")
        self._rows = texts_df.unionByName(markers_df, allowMissingColumns=True)
        self._floods = self._flood_rows = None
        if n_hot_keys:
            self._collapse(keys_df.filter(is_hot_key).select("key", "n_repeats"))

    def with_counts(
        self,
        fingerprint_func: Callable[[pa.ChunkedArray], np.ndarray],
        block_func: Callable[[pa.Table, DocFrequencyLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count fingerprints across all distinct texts, then apply `block_func` to each block.

        Each distinct text is passed as its first row (`doc_id`, `key` and `text`), sorted by id.
        Fingerprints collide at a rate of one in a few thousand, so counts may be overestimated,
        but they are never underestimated and are consistent across blocks.
        """
        counter = choose_counter(self.n_blocks)

        def build_requests(block: pa.Table) -> pa.Table:
            return counter.ask(
                block["block"][0].as_py(),
                fingerprint_func(_deduplicate_texts(block)["text"]),
            )

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return block_func(_deduplicate_texts(block), counter.holders(responses))

        responses_df = counter.answer(
            self._by_key(self._rows).applyInArrow(build_requests, SCHEMA), self._grouped
        )
        cogrouped = self._by_key(self._rows).cogroup(
            self._grouped(responses_df, "asker")
        )
        return cogrouped.applyInArrow(process_block, schema)

    def with_notes(
        self,
        annotations_df: DataFrame,
        block_func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `block_func` to each block's rows (with `is_copy`) and their annotations by `key`.

        `block_func` must return one result per row, including its `key`. The output then has one
        result per input row.
        """

        def process_blocks(df: DataFrame) -> DataFrame:
            cogrouped = self._by_key(df).cogroup(self._by_key(annotations_df))
            return cogrouped.applyInArrow(
                lambda block, annotations: block_func(
                    _extract_documents(block), annotations
                ),
                schema,
            )

        if self._floods is None:
            return process_blocks(self._rows)
        hot_results_df = skew_join(
            process_blocks(self._flood_rows), self._floods, "key"
        )
        return process_blocks(self._rows).unionByName(
            repeated(hot_results_df, "n_repeats")
        )

    def _collapse(self, hot_keys_df: DataFrame) -> None:
        self._floods = broadcast_if_small(materialize(hot_keys_df))
        hot_rows_df = skew_join(self._rows, self._floods, "key", "left_semi")
        self._flood_rows = materialize(hot_rows_df.distinct())
        other_rows_df = skew_join(self._rows, self._floods, "key", "left_anti")
        self._rows = other_rows_df.unionByName(self._flood_rows)

    def _by_key(self, df: DataFrame) -> GroupedData:
        block_id = pmod("key", lit(self.n_blocks)).cast("int")
        return self._grouped(df.withColumn("block", block_id), "block")

    def _grouped(self, df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(self.n_tasks, partition_col).groupBy(partition_col)


def _extract_documents(block: pa.Table) -> pa.Table:
    has_text = block["text"].is_valid()
    docs = block.filter(has_text)
    duplicate_keys = block["key"].filter(pc.invert(has_text))
    return docs.append_column("is_copy", pc.is_in(docs["key"], duplicate_keys))


def _deduplicate_texts(block: pa.Table) -> pa.Table:
    docs = _extract_documents(block)
    _, indices = np.unique(docs["key"].to_numpy(), return_index=True)
    is_eligible = pc.and_not(docs["doc_id"].is_valid(), docs["is_copy"]).to_numpy()
    indices = indices[is_eligible[indices]]
    return docs.take(
        indices[np.argsort(docs["doc_id"].take(indices).to_numpy(), kind="stable")]
    )
