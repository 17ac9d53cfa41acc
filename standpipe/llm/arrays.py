"""Ragged array helpers for use within a task: flat NumPy values plus row start offsets."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# Odd multiplier that mixes the bits of a 64-bit value: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COPY_CHUNK_SIZE = 2**18


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous one. The first is always True."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sorted_unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row in ascending order and deduplicate it, returning the new values and offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = changes(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], lengths_to_offsets(is_first)[offsets]


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to values and offsets. It must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from values and offsets without copying the values."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def copy_ranges(
    source: np.ndarray,
    source_starts: np.ndarray,
    lengths: np.ndarray,
    target: np.ndarray,
    target_starts: np.ndarray,
) -> None:
    """Scatter ranges from `source` into `target`, in chunks to bound the index array size."""
    offsets = lengths_to_offsets(lengths)
    for chunk_start in range(0, offsets[-1], _COPY_CHUNK_SIZE):
        chunk_end = min(chunk_start + _COPY_CHUNK_SIZE, offsets[-1])
        first, last = np.searchsorted(offsets, [chunk_start, chunk_end - 1], "right")
        ranges = slice(first - 1, last)
        counts = np.diff(offsets[first - 1 : last + 1].clip(chunk_start, chunk_end))
        indices = np.arange(chunk_start, chunk_end)
        values = source[
            indices + np.repeat(source_starts[ranges] - offsets[ranges], counts)
        ]
        target[indices + np.repeat(target_starts[ranges] - offsets[ranges], counts)] = (
            values
        )
