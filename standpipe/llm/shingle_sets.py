"""Executor-side routines for the Jaccard join: shingle sets, bitmap filters and overlap counts.

A set is a sorted array of 64-bit shingle hashes. Its bitmap has one bit flipped per shingle, so the
Hamming distance of two bitmaps is at most the size of their sets' symmetric difference (Sandes,
Teodoro and Melo 2020). This gives an upper bound on the overlap. Bitmap width grows with set size
in powers of two, and a wider bitmap is XOR-folded to the narrower width for comparison.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from standpipe.llm.arrays import (
    HASH_MULTIPLIER,
    changes,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    sorted_unique_per_row,
    to_binary,
)
from standpipe.llm.counting import DocFrequencyLookup

SETS_SCHEMA = (
    "doc_id long, key long, size long, n_private long, prefix array<long>,"
    " bitmap binary, shingles binary"
)
PAIRS_SCHEMA = "a long, b long"
LINKS_SCHEMA = "a long, b long, similarity double"

_BITS_PER_SHINGLE = 4
# Caps a cell of very large sets at a few megabytes, at the cost of a looser overlap bound.
_MAX_BITMAP_WORDS = 2**12
_PAIR_BATCH_SIZE = 2**13
_WORD_BATCH_SIZE = 2**20
# Tokenizing uses many times the memory of its input, so process about this many bytes at a time.
_TEXT_BATCH_BYTES = 2**20


def shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingles. A text with fewer words is one shingle."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(changes(ends // _TEXT_BATCH_BYTES))[1:].tolist()
    chunks = (
        texts[start:end] for start, end in pairwise([0, *split_points, len(texts)])
    )
    shingles, offsets = zip(*(_compute_shingle_sets(chunk, width) for chunk in chunks))
    return np.concatenate(shingles), lengths_to_offsets(
        np.concatenate([*map(np.diff, offsets)])
    )


def _compute_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
    words = pc.dictionary_encode(word_lists.flatten().cast(pa.binary()))
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    codes = words.indices.to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[codes]
    rows = pc.list_parent_indices(word_lists).to_numpy()[is_word]
    hashes = pd.util.hash_array(vocabulary, categorize=False)[codes[is_word]]

    words_left = np.cumsum(np.bincount(rows))[rows] - np.arange(len(rows))
    shingles = hashes.copy()
    for step in range(1, width):
        shingles *= HASH_MULTIPLIER
        shingles[:-step] += hashes[step:] * (words_left[:-step] > step)
    is_start = (words_left >= width) | changes(rows)
    sizes = np.bincount(rows[is_start], minlength=len(texts))
    return sorted_unique_per_row(shingles[is_start], lengths_to_offsets(sizes))


def describe_sets(
    docs: pa.Table, holders: DocFrequencyLookup, width: int, threshold: Fraction
) -> pa.Table:
    """Return each text's set size and, if it could have a match, its prefix, bitmap and shingles.

    This is prefix filtering: similar sets must share one of their rarest shingles, the prefix. The
    `n_private` shingles unique to a text sort first and are omitted, so most prefixes are empty.
    """
    shingles, offsets = shingle_sets(docs["text"], width)
    sizes = np.diff(offsets)
    doc_freqs = holders(shingles)
    n_private = np.diff(lengths_to_offsets(doc_freqs == 1)[offsets])
    max_unmatched = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    prefix_sizes = np.where(sizes > 0, max_unmatched + 1 - n_private, 0).clip(0)

    prefixes = [np.empty(0, np.uint64)]
    for row in np.flatnonzero(prefix_sizes):
        row_slice = slice(offsets[row], offsets[row + 1])
        freq_order = np.argsort(doc_freqs[row_slice], kind="stable")
        prefixes.append(
            shingles[row_slice][freq_order[n_private[row] : max_unmatched[row] + 1]]
        )
    prefix = np.concatenate(prefixes).view(np.int64)

    candidate_sizes = np.where(prefix_sizes > 0, sizes, 0)
    candidate_shingles = shingles[concat_ranges(offsets[:-1], candidate_sizes)]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "key": docs["key"],
            "size": sizes,
            "n_private": n_private,
            "prefix": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_sizes), prefix
            ),
            "bitmap": _build_bitmaps(candidate_shingles, candidate_sizes),
            "shingles": to_binary(
                candidate_shingles, lengths_to_offsets(candidate_sizes)
            ),
        }
    )


def _build_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    target_widths = (sizes * _BITS_PER_SHINGLE / 64).clip(1, _MAX_BITMAP_WORDS)
    widths = (sizes > 0) << np.ceil(np.log2(target_widths)).astype(np.int64)
    offsets = lengths_to_offsets(widths)
    bit_positions = (shingles >> np.uint64(32)).astype(np.int64) % (64 * widths).repeat(
        sizes
    )
    word_idx, bit_idx = np.divmod(bit_positions, 64)
    words = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(words, offsets[:-1].repeat(sizes) + word_idx, 1 << bit_idx)
    return to_binary(words, offsets)


class Bitmaps:
    """A column of bitmaps, with their `widths` in 64-bit words."""

    def __init__(self, column: pa.Array):
        self._words, self._offsets = from_binary(column, np.uint64)
        self.widths = np.diff(self._offsets)

    def least_difference(
        self, a: np.ndarray, other: "Bitmaps", b: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the symmetric difference of sets `a` and `other`'s sets `b`."""
        width_pairs = self.widths[a] << 32 | other.widths[b]
        distances = np.zeros(len(a), np.int64)
        for width_pair in np.unique(width_pairs):
            mask, (a_width, b_width) = width_pairs == width_pair, divmod(
                width_pair, 2**32
            )
            min_width = min(a_width, b_width)
            diff_bits = self._folded(a[mask], a_width, min_width) ^ other._folded(
                b[mask], b_width, min_width
            )
            distances[mask] = np.bitwise_count(diff_bits).sum(axis=1)
        return distances

    def _folded(self, rows: np.ndarray, width: int, target_width: int) -> np.ndarray:
        words = self._words[self._offsets[rows, None] + np.arange(width)]
        return np.bitwise_xor.reduce(words.reshape(len(rows), -1, target_width), axis=1)


def _meets_jaccard_threshold(
    overlap: np.ndarray, total_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return threshold.denominator * overlap >= threshold.numerator * (
        total_size - overlap
    )


def scan_cells(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Cross join each cell's two lists of sets and yield the pairs that pass the bitmap filter.

    The set from `smaller` must be no larger than the other, and the two must be in different groups.
    """
    for cells in batches:
        (left, left_offsets), (right, right_offsets) = map(
            _unpack_join_side, cells.columns
        )
        n_right = np.diff(right_offsets)
        pair_offsets = lengths_to_offsets(np.diff(left_offsets) * n_right)
        batch_size = min(
            _PAIR_BATCH_SIZE, _WORD_BATCH_SIZE // right["bitmap"].widths.max(initial=1)
        )
        for start in range(0, pair_offsets[-1], batch_size):
            pairs = np.arange(start, min(start + batch_size, pair_offsets[-1]))
            cell = np.searchsorted(pair_offsets, pairs, "right") - 1
            a, b = np.divmod(pairs - pair_offsets[cell], n_right[cell])
            a = a + left_offsets[cell]
            b = b + right_offsets[cell]
            is_eligible = left["group"][a] != right["group"][b]
            is_eligible &= left["size"][a] <= right["size"][b]
            a, b = a[is_eligible], b[is_eligible]
            total_size = left["size"][a] + right["size"][b]
            max_overlap = (
                total_size - left["bitmap"].least_difference(a, right["bitmap"], b)
            ) // 2
            is_candidate = _meets_jaccard_threshold(max_overlap, total_size, threshold)
            if is_candidate.any():
                doc_ids = (
                    left["doc_id"][a[is_candidate]],
                    right["doc_id"][b[is_candidate]],
                )
                yield pa.record_batch(
                    {"a": np.minimum(*doc_ids), "b": np.maximum(*doc_ids)}
                )


def _unpack_join_side(
    lists: pa.ListArray,
) -> tuple[dict[str, np.ndarray | Bitmaps], np.ndarray]:
    sets = lists.flatten()
    fields = {name: sets.field(name).to_numpy() for name in ("doc_id", "group", "size")}
    fields["bitmap"] = Bitmaps(sets.field("bitmap"))
    return fields, lengths_to_offsets(lists.value_lengths().to_numpy())


def verify_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs that meet the threshold, checking the bitmap bound before exact overlap."""
    for pairs in batches:
        left, left_offsets = from_binary(pairs["a_shingles"], np.uint64)
        right, right_offsets = from_binary(pairs["b_shingles"], np.uint64)
        total_size = np.diff(left_offsets) + np.diff(right_offsets)
        rows = np.arange(len(pairs))
        min_difference = Bitmaps(pairs["a_bitmap"]).least_difference(
            rows, Bitmaps(pairs["b_bitmap"]), rows
        )
        overlap = (total_size - min_difference) // 2
        for row in np.flatnonzero(
            _meets_jaccard_threshold(overlap, total_size, threshold)
        ):
            overlap[row] = _intersection_size(
                left[left_offsets[row] : left_offsets[row + 1]],
                right[right_offsets[row] : right_offsets[row + 1]],
            )
        links = {
            "a": pairs["a"],
            "b": pairs["b"],
            "similarity": overlap / (total_size - overlap),
        }
        yield pa.record_batch(links).filter(
            _meets_jaccard_threshold(overlap, total_size, threshold)
        )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    # A stable sort detects the two sorted runs and merges them in one pass.
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])
