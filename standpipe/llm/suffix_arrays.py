"""Suffix array construction by induced sorting (SA-IS), and permuted LCP (PLCP) arrays.

Based on Nong, Zhang and Chan (2009), and Kärkkäinen, Manzini and Puglisi (2009). A suffix is S-type
if it sorts before the next suffix and L-type otherwise. An LMS (leftmost S-type) suffix is an
S-type suffix whose predecessor is L-type.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from standpipe.llm.arrays import changes, lengths_to_offsets, concat_ranges

# At or above this many suffixes per symbol, inducing by bucket is faster than inducing by suffix.
_LARGE_BUCKET_THRESHOLD = 256
# LMS substrings up to this length are faster to sort directly than by induced sorting.
_MAX_SHORT_SUBSTRING_LENGTH = 64


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order. Symbols must be small non-negative integers."""
    if len(symbols) < 2:
        return np.arange(len(symbols))
    # Append a 0 sentinel so that every comparison terminates.
    text = np.zeros(len(symbols) + 1, np.min_scalar_type(int(symbols.max()) + 1))
    text[:-1] = symbols
    text[:-1] += 1

    is_s_type = _classify_suffix_types(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)
    if np.diff(lms_positions).max(initial=0) < _MAX_SHORT_SUBSTRING_LENGTH:
        ranks = _rank_short_lms_substrings(
            2 * text.astype(np.int64) + is_s_type, lms_positions
        )
    else:
        # Inducing from the LMS suffixes in any order sorts the LMS substrings.
        partially_sorted = _induced_sort(text, is_s_type, lms_positions)
        order = (np.cumsum(is_lms) - 1)[partially_sorted[is_lms[partially_sorted]]]
        ranks = _rank_lms_substrings(text, lms_positions, order)
    return _induced_sort(
        text, is_s_type, lms_positions[_build_reduced_suffix_array(ranks)]
    )[1:]


def permuted_lcp(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix length with its sorted predecessor, in text order.

    If the same symbol precedes both suffixes, the value is reducible: it is one less than at the
    previous position. Only irreducible pairs are compared.
    """
    n = len(text)
    positions = np.arange(n)
    previous = np.full(n, n)
    previous[suffixes[1:]] = suffixes[:-1]
    is_reducible = (
        (np.roll(text, 1) == text[previous - 1]) & (previous % n > 0) & (positions > 0)
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(n, np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(match_ends) - positions


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    max_lengths = len(text) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    offset = 0
    width = 16
    padded = np.pad(text, (0, len(text) + width))
    while active.size:
        windows = sliding_window_view(padded[offset:], width)
        mismatches = windows[left[active]] != windows[right[active]]
        first_mismatch = mismatches.argmax(axis=1)
        is_full_match = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[active] += np.where(is_full_match, width, first_mismatch)
        offset, width = offset + width, 2 * width
        active = active[is_full_match & (max_lengths[active] > offset)]
    return np.minimum(lengths, max_lengths)


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    run_starts = np.flatnonzero(changes(text))
    is_s_type_run = np.append(text[run_starts[:-1]] < text[run_starts[1:]], True)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(text)))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring. Equal substrings share a rank."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=len(text) - 1)[order] + 1
    is_new_rank = changes(lengths)
    same_length = np.flatnonzero(~is_new_rank)
    if same_length.size:
        indices = concat_ranges(starts[same_length], lengths[same_length])
        previous_indices = indices + np.repeat(
            starts[same_length - 1] - starts[same_length], lengths[same_length]
        )
        offsets = lengths_to_offsets(lengths[same_length])[:-1]
        is_new_rank[same_length] = np.logical_or.reduceat(
            text[indices] != text[previous_indices], offsets
        )
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_new_rank) - 1
    return ranks


def _rank_short_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Rank each LMS substring by the number of substrings that sort before it.

    Each pass breaks ties on the next few symbols. Symbols encode their suffix type, so no substring
    is a prefix of another.
    """
    ends = np.append(lms_positions[1:], lms_positions[-1])
    symbol_bits = int(symbols.max()).bit_length()
    ranks = np.zeros(len(lms_positions), np.int64)
    tied = np.arange(len(lms_positions))
    depth = 0
    while tied.size:
        keys = ranks[tied]
        tied_starts = lms_positions[tied]
        tied_ends = ends[tied]
        for _ in range((63 - len(lms_positions).bit_length()) // symbol_bits):
            keys = (
                keys << symbol_bits
                | symbols[np.minimum(tied_starts + depth, tied_ends)]
            )
            depth += 1
        order = np.argsort(keys)
        indices = np.arange(len(tied))
        tied = tied[order]
        is_new_rank = changes(keys[order])
        group_starts = np.maximum.accumulate(indices * changes(ranks[tied]))
        ranks[tied] += np.maximum.accumulate(indices * is_new_rank) - group_starts
        is_unique = is_new_rank & np.roll(is_new_rank, -1)
        tied = tied[~is_unique & (lms_positions[tied] + depth <= ends[tied])]
    return ranks


def _build_reduced_suffix_array(ranks: np.ndarray) -> np.ndarray:
    """Recursively build the suffix array of the reduced string of LMS substring ranks.

    A unique rank terminates any comparison, so the recursion only needs it when it directly follows
    a duplicate rank.
    """
    sizes = np.bincount(ranks)
    is_duplicate = sizes[ranks] > 1
    required_positions = np.flatnonzero(is_duplicate | np.roll(is_duplicate, 1))
    dense_ranks = (
        np.cumsum(np.bincount(ranks[required_positions]) > 0)[ranks[required_positions]]
        - 1
    )
    sorted_positions = required_positions[build_suffix_array(dense_ranks)]
    order = np.empty(len(ranks), np.int64)
    order[lengths_to_offsets(sizes)[ranks]] = np.arange(len(ranks))
    order[np.repeat(sizes > 1, sizes)] = sorted_positions[
        is_duplicate[sorted_positions]
    ]
    return order


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Place the seed suffixes at their bucket tails and induce the order of all other suffixes.

    A forward scan places the L-type suffixes, and the same scan over the reversed array and
    alphabet places the S-type ones. An empty slot is treated as suffix 0, which has no predecessor.
    """
    sizes = np.bincount(text)
    seeds = seeds[np.argsort(text[seeds], kind="stable")]
    n_seeds = np.bincount(text[seeds], minlength=len(sizes))
    suffixes = np.zeros(len(text), np.int64)
    suffixes[concat_ranges(np.cumsum(sizes) - n_seeds, n_seeds)] = seeds

    induce = (
        _induce_by_bucket
        if len(text) >= _LARGE_BUCKET_THRESHOLD * len(sizes)
        else _induce_by_suffix
    )
    previous_symbols = text[:-1].astype(np.min_scalar_type(-len(sizes)))
    induce(
        suffixes,
        np.insert(np.where(is_s_type[:-1], -1, previous_symbols), 0, -1),
        sizes,
    )
    reversed_targets = np.where(is_s_type[:-1], len(sizes) - 1 - previous_symbols, -1)
    induce(suffixes[::-1], np.insert(reversed_targets, 0, -1), sizes[::-1])
    return suffixes


def _induce_by_suffix(
    suffixes: np.ndarray, targets: np.ndarray, sizes: np.ndarray
) -> None:
    """Append each suffix's predecessor to the bucket given by `targets`, if any."""
    slots = suffixes.tolist()
    buckets = memoryview(targets)
    heads = lengths_to_offsets(sizes).tolist()
    for suffix in slots:
        bucket = buckets[suffix]
        if bucket >= 0:
            head = heads[bucket]
            slots[head] = suffix - 1
            heads[bucket] = head + 1
    suffixes[:] = slots


def _induce_by_bucket(
    suffixes: np.ndarray, targets: np.ndarray, sizes: np.ndarray
) -> None:
    """Vectorized `_induce_by_suffix` that processes a bucket's already placed suffixes as a batch."""
    bounds = lengths_to_offsets(sizes)
    heads = bounds[:-1].copy()
    for bucket in np.flatnonzero(sizes):
        cursor, end = bounds[bucket], bounds[bucket + 1]
        while cursor < end:
            batch_end = heads[bucket] if heads[bucket] > cursor else end
            batch = suffixes[cursor:batch_end]
            cursor = batch_end
            batch = batch[targets[batch] >= 0]
            buckets = targets[batch]
            counts = np.bincount(buckets, minlength=len(sizes))
            suffixes[concat_ranges(heads, counts)] = (
                batch[np.argsort(buckets, kind="stable")] - 1
            )
            heads += counts
            if 0 < counts[bucket] < _LARGE_BUCKET_THRESHOLD // 8:
                cursor = _induce_remaining_runs(
                    suffixes, targets, heads, bucket, cursor
                )


def _induce_remaining_runs(
    suffixes: np.ndarray,
    targets: np.ndarray,
    heads: np.ndarray,
    bucket: int,
    cursor: int,
) -> int:
    """Induce a symbol's last few runs sequentially, as each batch would advance them only one step."""
    while cursor < heads[bucket]:
        suffix = suffixes[cursor]
        if (target := targets[suffix]) >= 0:
            suffixes[heads[target]] = suffix - 1
            heads[target] += 1
        cursor += 1
    return cursor
