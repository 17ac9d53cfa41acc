"""Format conversations for training and compute their loss spans.

Formatting is vectorized per batch: offsets are derived from the segment lengths, then markers,
roles and texts are scattered into a single buffer that backs the Arrow column.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
)

from standpipe.llm.arrays import copy_ranges, from_binary, lengths_to_offsets, to_binary
from standpipe.llm.rows import named
from standpipe.llm.words import null_to_empty
from standpipe.operators.skew import broadcast_if_small, null_safe_join
from standpipe.operators.windows import SortedSlices
from standpipe.sources.scratch import materialize

MAX_TURNS = 1000

_TURN_SORT_COLUMNS = ("is_unnumbered", "turn", "role", "text")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.S)
# Segments of a turn, in order: opening, role, separator, text, closing and newline.
_TEXT_SEGMENT, _SEGMENTS = 3, 6


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `### role: text</turn>`, followed by a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of any embedded marker. This prevents turn injection and is fully reversible.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"

    def __post_init__(self):
        for marker in (self.opening, self.separator, self.closing):
            overlaps_itself = any(
                marker.endswith(marker[:n]) for n in range(1, len(marker))
            )
            if len(marker) < 2 or "\\" in marker or overlaps_itself:
                raise ValueError(
                    f"{marker!r} can't be a marker: it needs two characters or more, no backslash,"
                    " and an end that differs from its beginning"
                )

    def escape(self, text: Column, is_role: bool = False) -> Column:
        """Escape backslashes and template markers in the text."""
        markers = [self.opening, self.closing] + [self.separator] * is_role
        marker_pattern = "|".join(
            rf"\Q{marker[0]}\E(?=\Q{marker[1:]}\E)" for marker in markers
        )
        return regexp_replace(text, rf"\\|{marker_pattern}", r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        """Undo `escape`."""
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and text of each turn in a formatted conversation."""
        for turn in formatted.split(f"{self.closing}\n")[:-1]:
            role, _, text = turn.removeprefix(self.opening).partition(self.separator)
            yield self.unescape(role), self.unescape(text)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    train_on_closing: bool = False,
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as one training text per conversation.

    Returns `conv_id`, `part`, `n_turns`, the formatted `text`, its `loss_spans` (`start` and
    exclusive `end`, in code points) covering the texts of the `trained_roles`, and `is_whole`.
    Conversations longer than `max_turns` have `is_whole` set to false and are split into parts,
    numbered from 0 and built by separate tasks. Concatenating the parts gives the full text.

    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    Rows with a null `turn` sort last, ties are broken by role and text, and duplicate rows produce
    duplicate turns. Texts are never truncated. Empty input returns an empty result, and other
    columns are ignored.
    """
    normalized_df = turns_df.select(
        "conv_id",
        "turn",
        *named(
            is_unnumbered=isnull("turn"),
            role=null_to_empty("role"),
            text=null_to_empty("text"),
        ),
    )
    schema = (
        f"conv_id {normalized_df.schema[0].dataType.simpleString()}, part long, n_turns long, text string,"
        " loss_spans array<struct<start: long, end: long>>"
    )
    format_batch = partial(
        _format_batch, template=template, train_on_closing=train_on_closing
    )

    def prepare_turn(turn: Column) -> Column:
        role = template.escape(turn["role"], is_role=True)
        text = template.escape(turn["text"])
        return struct(
            *named(role=role, text=text, trained=turn["role"].isin(*trained_roles))
        )

    def format_parts(df: DataFrame, part: Column, is_whole: bool) -> DataFrame:
        sorted_turns = sort_array(collect_list(struct(*_TURN_SORT_COLUMNS)))
        return (
            df.groupBy("conv_id", part.cast("long").alias("part"))
            .agg(transform(sorted_turns, prepare_turn).alias("turns"))
            .mapInArrow(lambda batches: map(format_batch, batches), schema)
            .withColumn("is_whole", lit(is_whole))
        )

    turn_counts_df = normalized_df.groupBy("conv_id").count()
    long_ids_df = materialize(
        turn_counts_df.filter(col("count") > max_turns).select("conv_id")
    )
    if long_ids_df.isEmpty():
        return format_parts(normalized_df, lit(0), True)
    long_ids_df = broadcast_if_small(long_ids_df)
    slices = SortedSlices(
        null_safe_join(normalized_df, long_ids_df, ["conv_id"], "semi"),
        "conv_id",
        *_TURN_SORT_COLUMNS,
    )
    part = floor((col("number") - 1) / max_turns)
    unsplit_df = format_parts(
        null_safe_join(normalized_df, long_ids_df, ["conv_id"], "anti"), lit(0), True
    )
    return unsplit_df.union(
        format_parts(slices.numbered(["conv_id"], "number"), part, False)
    )


def _format_batch(
    batch: pa.RecordBatch, template: ChatTemplate, train_on_closing: bool
) -> pa.RecordBatch:
    turns = batch["turns"].flatten()
    n_turns = batch["turns"].value_lengths().to_numpy()
    n = len(turns)
    markers = [template.opening, template.separator, template.closing, "\n"]
    roles = turns.field("role")
    texts = turns.field("text")
    pool = pa.concat_arrays([roles, texts, pa.array(markers, texts.type)])
    # Map each segment of each turn to its index in the string pool.
    role, (opening, separator, closing, newline) = np.arange(n), 2 * n + np.arange(4)
    layout = np.broadcast_arrays(opening, role, separator, n + role, closing, newline)
    segments = np.column_stack(layout).ravel()

    pool_bytes, pool_offsets = from_binary(pool)
    lengths = np.diff(pool_offsets)[segments]
    offsets = lengths_to_offsets(lengths)
    buffer = np.frombuffer(pa.allocate_buffer(offsets[-1]), np.uint8)
    copy_ranges(pool_bytes, pool_offsets[segments], lengths, buffer, offsets[:-1])

    turn_offsets = lengths_to_offsets(n_turns)
    is_trained = turns.field("trained").to_numpy(zero_copy_only=False)
    char_offsets = lengths_to_offsets(pc.utf8_length(pool).to_numpy()[segments])
    row_starts = char_offsets[_SEGMENTS * turn_offsets[:-1]].repeat(n_turns)[is_trained]
    loss_segments = _SEGMENTS * np.flatnonzero(is_trained) + _TEXT_SEGMENT
    span_bounds = (
        char_offsets[loss_segments] - row_starts,
        char_offsets[loss_segments + 1 + train_on_closing] - row_starts,
    )
    spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    return pa.record_batch(
        {
            "conv_id": batch["conv_id"],
            "part": batch["part"],
            "n_turns": n_turns.astype(np.int64),
            "text": to_binary(buffer, offsets[_SEGMENTS * turn_offsets]).view(
                pa.string()
            ),
            "loss_spans": pa.ListArray.from_arrays(
                lengths_to_offsets(is_trained)[turn_offsets], spans
            ),
        }
    )
