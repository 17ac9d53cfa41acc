"""Round-trip validation of formatted conversations, to detect lost or injected content."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from standpipe.llm.chat import ChatTemplate

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_BATCH_ROWS = 4096


def compute_conversation_digests(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_conversations` and compute counts and hashes per conversation.

    `turns_sha256` covers each role and text, both followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text within the loss spans. Unsplit conversations need no
    shuffle; the parts of split conversations are hashed incrementally, one batch at a time.
    """
    schema = StructType.fromDDL(
        f"conv_id {dict(parts_df.dtypes)['conv_id']}, {_DIGEST_SCHEMA}"
    )
    compute_digests = partial(
        _compute_digest_batches, template=template, schema=to_arrow_schema(schema)
    )
    is_whole = col("is_whole")
    sorted_parts_df = (
        parts_df.where(~is_whole)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        parts_df.where(is_whole)
        .union(sorted_parts_df)
        .mapInArrow(compute_digests, schema)
    )


def _compute_digest_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        {"conv_id": conv_id, **_digest(conv_parts, template)}
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _digest(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in template.parse(part["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
