"""Exact substring deduplication across documents, using sharded suffix arrays.

A window is a string of `min_bytes` bytes, and its anchor (minimizer) is the smallest hash among its
substrings of about half that length. Equal windows have equal anchors, so:

1. Windows whose anchor occurs in no other text are unique and are filtered out.
2. The rest are shuffled by anchor as pieces of text, which puts equal windows in the same shard.
   The windows of a hot anchor are partitioned by their own hash instead, to avoid skew.
3. Equal windows are adjacent in a shard's suffix array, which gives their smallest document id.
4. Windows that also occur in an earlier document are sent back to their document and removed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from standpipe.llm.arrays import (
    HASH_MULTIPLIER,
    changes,
    copy_ranges,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    sorted_unique_per_row,
    to_binary,
)
from standpipe.llm.blocks import DocumentBlocks
from standpipe.llm.counting import DocFrequencyLookup
from standpipe.llm.suffix_arrays import permuted_lcp, build_suffix_array

MIN_BYTES = 50
SHARD_BYTES = 2**20

_WORD_BYTES = 8
# Bytes hashed per chunk, small enough to fit in the CPU cache.
_HASH_CHUNK_SIZE = 2**15
# An anchor is hot if it occurs in one document per this many bytes of a block: its pieces would
# then total about a quarter of the block size.
_BYTES_PER_HOLDER = 256
_MIN_HOT_KEY_COUNT = 16
_NO_DOC_ID = np.iinfo(np.int64).max

# Equal pieces of one document, and their resulting cuts, share one row that lists all `starts`.
_CUTS_SCHEMA = "key long, starts array<int>, size int"
_PIECES_SCHEMA = f"{_CUTS_SCHEMA}, doc_id long, shard long, piece binary"
_RESULT_SCHEMA = (
    "key long, doc_id long, n_bytes long, spans array<struct<start: long, end: long>>,"
    " kept binary, mended string"
)


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every window of `min_bytes` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, the UTF-8 length `n_bytes`, the removed byte `spans`
    (`start` zero-based, `end` exclusive), the `kept` bytes, and `text`, the characters whose bytes
    were all kept. Windows are compared on the original input and never cross documents. Repeats
    that occur only within one document are kept. `shard_bytes` bounds memory use per task and does
    not affect the result.

    Null text is treated as empty, and text shorter than a window is unchanged. Rows with the same
    id are not deduplicated against each other, so duplicate rows get the same result. A row with a
    null id is unchanged and does not affect other rows. Empty input gives empty output, and other
    columns are ignored.
    """
    if min_bytes < _WORD_BYTES:
        raise ValueError(f"a repeat must be at least {_WORD_BYTES} bytes long")
    blocks = DocumentBlocks(docs)
    hot_key_threshold = max(_MIN_HOT_KEY_COUNT, blocks.mean_bytes // _BYTES_PER_HOLDER)
    pieces_df = blocks.with_counts(
        partial(_compute_anchor_sets, length=min_bytes),
        partial(_find_shared_pieces, length=min_bytes, crowd=hot_key_threshold),
        _PIECES_SCHEMA,
    )
    cuts_df = (
        pieces_df.repartition(blocks.n_tasks, "shard")
        .sortWithinPartitions("shard", "doc_id")
        .mapInArrow(
            partial(_compute_cuts, length=min_bytes, shard_bytes=shard_bytes),
            _CUTS_SCHEMA,
        )
    )
    cleaned_df = blocks.with_notes(
        cuts_df, partial(_apply_cuts, length=min_bytes), _RESULT_SCHEMA
    )
    text = coalesce("mended", col("kept").cast("string"))
    return cleaned_df.withColumn("text", text).drop("key", "mended")


class _Pieces(NamedTuple):
    """Runs of consecutive windows, each with its shard key, row and byte range in the block."""

    shard: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Pieces":
        return _Pieces(*(values[indexer] for values in self))

    def contents(self, data: np.ndarray) -> pa.Array:
        offsets = lengths_to_offsets(self.end - self.start)
        buffer = np.empty(offsets[-1], np.uint8)
        copy_ranges(data, self.start, self.end - self.start, buffer, offsets[:-1])
        return to_binary(buffer, offsets)


def _compute_window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor hash of each window in `data`."""
    n_words = max(1, length // (2 * _WORD_BYTES))
    words = (
        np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=(1,))
        * HASH_MULTIPLIER
    )
    words ^= words >> np.uint64(29)
    hashes = words[: len(words) - _WORD_BYTES * (n_words - 1)] * HASH_MULTIPLIER
    for word_idx in range(1, n_words):
        hashes += words[_WORD_BYTES * word_idx :][: len(hashes)]
        hashes *= HASH_MULTIPLIER
    width = 1
    target_width = length - _WORD_BYTES * n_words + 1
    while width < target_width:
        step = min(width, target_width - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _split_by_anchor(data: np.ndarray, offsets: np.ndarray, length: int) -> _Pieces:
    """Split each text's windows into runs that share an anchor."""
    n_windows = max(0, len(data) - length + 1)
    # Runs also break at the start of a text, and where its windows start to overlap the next text.
    boundaries = np.union1d(offsets, offsets - length + 1)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for low in range(0, n_windows, _HASH_CHUNK_SIZE):
        chunk_anchors = _compute_window_anchors(
            data[low : low + _HASH_CHUNK_SIZE + length - 1], length
        )
        is_run_start = changes(chunk_anchors)
        is_run_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [low, low + len(chunk_anchors)]))
            ]
            - low
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        starts.append(low + run_starts)
        anchors.append(chunk_anchors[run_starts])
    start = np.concatenate(starts)
    row = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets))
    )
    end = np.append(start, n_windows)[1:] + length - 1
    return _Pieces(np.concatenate(anchors), row, start, end).take(
        end <= offsets[row + 1]
    )


def _compute_anchor_sets(texts: pa.ChunkedArray, length: int) -> np.ndarray:
    data, offsets = from_binary(texts)
    pieces = _split_by_anchor(data, offsets, length)
    return sorted_unique_per_row(pieces.shard, np.searchsorted(pieces.start, offsets))[
        0
    ]


def _find_shared_pieces(
    docs: pa.Table, holders: DocFrequencyLookup, length: int, crowd: int
) -> pa.Table:
    """Return the pieces that may occur in other texts. A null `piece` marks a known duplicate."""
    block = _TextBlock(docs)
    pieces = _split_by_anchor(block.data, block.offsets, length)
    doc_freqs = holders(pieces.shard)
    by_anchor = block.to_shards(pieces.take((doc_freqs > 1) & (doc_freqs <= crowd)))

    hot_pieces, duplicate_pieces = block.combine(pieces.take(doc_freqs > crowd))
    windows, duplicate_windows = block.combine(_explode_windows(hot_pieces, length))
    contents = windows.contents(block.data).to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(contents, categorize=False)
    by_window = block.to_shards(windows._replace(shard=hashes))
    return pa.concat_tables([by_anchor, by_window, duplicate_pieces, duplicate_windows])


class _TextBlock:
    """The texts of one block, ordered by document id."""

    def __init__(self, docs: pa.Table):
        self.data, self.offsets = from_binary(docs["text"])
        self._ids = docs["doc_id"].to_numpy()
        self._keys = docs["key"].to_numpy()

    def to_shards(self, pieces: _Pieces) -> pa.Table:
        """Return each document's distinct pieces with their contents."""
        codes = _find_first_occurrences(pieces.contents(self.data))[1]
        distinct_pieces, columns = self._rows(pieces, alike=codes)
        return pa.table({**columns, "piece": distinct_pieces.contents(self.data)})

    def combine(self, pieces: _Pieces) -> tuple[_Pieces, pa.Table]:
        """Return the pieces found in no earlier text of the block, and the rest as duplicates."""
        first_indices, codes = _find_first_occurrences(pieces.contents(self.data))
        is_duplicate = (
            self._ids[pieces.row[first_indices[codes]]] < self._ids[pieces.row]
        )
        duplicates = pieces._replace(shard=self._keys[pieces.row]).take(is_duplicate)
        grouped, columns = self._rows(
            duplicates, alike=duplicates.end - duplicates.start
        )
        null_contents = pa.nulls(len(grouped.row), pa.binary())
        return pieces.take(~is_duplicate), pa.table({**columns, "piece": null_contents})

    def _rows(self, pieces: _Pieces, alike: np.ndarray) -> tuple[_Pieces, dict]:
        """Group pieces by document and `alike`. Return each group's first piece and output row."""
        order = np.lexsort((alike, pieces.row))
        pieces = pieces.take(order)
        group_starts = np.flatnonzero(changes(pieces.row) | changes(alike[order]))
        first = pieces.take(group_starts)
        starts = pieces.start - self.offsets[pieces.row]
        return first, {
            "key": self._keys[first.row],
            "starts": _to_int_list_array(starts, np.append(group_starts, len(starts))),
            "size": (first.end - first.start).astype(np.int32),
            "doc_id": self._ids[first.row],
            "shard": first.shard.view(np.int64),
        }


def _to_int_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets, values.astype(np.int32))


def _explode_windows(pieces: _Pieces, length: int) -> _Pieces:
    counts = pieces.end - pieces.start - length + 1
    starts = concat_ranges(pieces.start, counts)
    return _Pieces(
        pieces.shard.repeat(counts), pieces.row.repeat(counts), starts, starts + length
    )


def _find_first_occurrences(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct value, and the dictionary code of every value."""
    codes = pc.dictionary_encode(values).indices.to_numpy()
    return np.unique(codes, return_index=True)[1], codes


def _compute_cuts(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges to remove, reading pieces sorted by shard and id in `shard_bytes` chunks."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        yield batch.filter(batch["piece"].is_null()).select(["key", "starts", "size"])
        pieces = batch.drop_null()
        offsets = from_binary(pieces["piece"])[1]
        chunk_starts = np.flatnonzero(
            changes((buffered_bytes + offsets[:-1]) // shard_bytes)
        )
        for start, end in pairwise([*chunk_starts, len(pieces)]):
            buffer.append(pieces[start:end])
            buffered_bytes += offsets[end] - offsets[start]
            if buffered_bytes >= shard_bytes:
                chunk = pa.concat_batches(buffer)
                yield _find_duplicate_windows(chunk, length)
                # The last anchor may continue in the next chunk, so carry its distinct pieces over.
                carryover = chunk.filter(pc.equal(chunk["shard"], chunk["shard"][-1]))
                buffer = [
                    carryover.take(_find_first_occurrences(carryover["piece"])[0])
                ]
                buffered_bytes %= shard_bytes
    if buffer:
        yield _find_duplicate_windows(pa.concat_batches(buffer), length)


def _find_duplicate_windows(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the runs of windows that also occur in a piece with a smaller document id."""
    doc_ids = pieces["doc_id"].to_numpy()
    # Equal pieces are stored only once in the indexed text.
    first_indices, codes = _find_first_occurrences(pieces["piece"])
    text, offsets = from_binary(pieces["piece"].take(first_indices))
    min_doc_ids = np.full(len(first_indices), _NO_DOC_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    n_windows = np.diff(offsets) - length + 1
    window_doc_ids = np.full(len(text), _NO_DOC_ID)
    window_doc_ids[concat_ranges(offsets[:-1], n_windows)] = min_doc_ids.repeat(
        n_windows
    )

    positions = concat_ranges(offsets[codes], n_windows[codes])
    rows = np.arange(len(pieces)).repeat(n_windows[codes])
    duplicates = np.flatnonzero(
        _min_doc_id_per_window(text, window_doc_ids, length)[positions] < doc_ids[rows]
    )
    run_starts = np.flatnonzero(
        changes(rows[duplicates]) | changes(duplicates - np.arange(len(duplicates)))
    )
    run_rows = rows[duplicates[run_starts]]
    run_positions = positions[duplicates[run_starts]]
    starts = pieces["starts"].take(run_rows)
    n_starts = starts.value_lengths().to_numpy()
    cut_starts = starts.flatten().to_numpy() + (
        run_positions - offsets[codes[run_rows]]
    ).repeat(n_starts)
    return pa.record_batch(
        {
            "key": pieces["key"].take(run_rows),
            "starts": _to_int_list_array(cut_starts, lengths_to_offsets(n_starts)),
            "size": (np.diff(run_starts, append=len(duplicates)) + length - 1).astype(
                np.int32
            ),
        }
    )


def _min_doc_id_per_window(
    text: np.ndarray, holders: np.ndarray, length: int
) -> np.ndarray:
    """For each position, return the smallest document id among positions with an equal window."""
    suffix_array = build_suffix_array(text)
    group_starts = np.flatnonzero(
        permuted_lcp(text, suffix_array)[suffix_array] < length
    )
    min_doc_ids = np.empty_like(holders)
    group_mins = np.minimum.reduceat(holders[suffix_array], group_starts)
    min_doc_ids[suffix_array] = group_mins.repeat(
        np.diff(group_starts, append=len(text))
    )
    return min_doc_ids


def _apply_cuts(docs: pa.Table, cuts: pa.Table, length: int) -> pa.Table:
    spans_by_key = _merge_cuts(cuts)
    texts = docs["text"].cast(pa.binary()).to_numpy()
    all_spans, kept_bytes, repaired_texts = [], [], []
    for key, text, is_copy in zip(
        docs["key"].to_numpy(), texts, docs["is_copy"].to_numpy()
    ):
        spans = (
            [(0, len(text))]
            if is_copy and len(text) >= length
            else spans_by_key.get(key, [])
        )
        boundaries = [0, *(pos for span in spans for pos in span), len(text)]
        parts = [
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        splits_character = any(
            pos < len(text) and text[pos] >> 6 == 0b10 for pos in boundaries
        )
        decoded_parts = (part.decode(errors="ignore") for part in parts)
        all_spans.append(spans)
        kept_bytes.append(b"".join(parts))
        repaired_texts.append("".join(decoded_parts) if splits_character else None)
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return pa.table(
        {
            "key": docs["key"],
            "doc_id": docs["doc_id"],
            "n_bytes": pc.binary_length(docs["text"]).cast(pa.int64()),
            "spans": pa.array(all_spans, pa.list_(span_type)),
            "kept": pa.array(kept_bytes, pa.binary()),
            "mended": pa.array(repaired_texts, pa.string()),
        }
    )


def _merge_cuts(cuts: pa.Table) -> dict[int, list[tuple[int, int]]]:
    """Merge adjacent or overlapping cuts and return the resulting spans by key."""
    start_lists = cuts["starts"].combine_chunks()
    n_starts = start_lists.value_lengths().to_numpy()
    keys, rows = np.unique(cuts["key"].to_numpy(), return_inverse=True)
    # Pack the row into the upper 32 bits so that spans from different documents never merge.
    starts = rows.repeat(n_starts) << 32 | start_lists.flatten().to_numpy()
    starts, ends = np.sort(starts), np.sort(
        starts + cuts["size"].to_numpy().repeat(n_starts)
    )
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    spans_by_key = {}
    for start, end in zip(
        starts[is_span_start].tolist(), ends[np.roll(is_span_start, -1)].tolist()
    ):
        spans_by_key.setdefault(keys[start >> 32], []).append(
            (start % 2**32, end % 2**32)
        )
    return spans_by_key
