"""Distributed document frequency counting for the fingerprints of a corpus split into blocks.

Deduplication needs the document frequency of every shingle or anchor, and one row per fingerprint
would shuffle many times the size of the corpus. Instead, each block pre-aggregates its fingerprints
and sends them to hash buckets, packed into one row per destination. A bucket responds only for
fingerprints that occur in multiple texts. A fingerprint that occurs in every document therefore
reaches its bucket once per block.

With n blocks and n buckets this produces n^2 rows, which get sparser as the corpus grows. Large
corpora therefore route requests through relays. A relay aggregates the counts that sqrt(n) blocks
have for sqrt(n) buckets and forwards them, so no sender emits more than sqrt(n) rows. Both
strategies produce the same counts.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from standpipe.llm.arrays import (
    HASH_MULTIPLIER,
    changes,
    from_binary,
    lengths_to_offsets,
    to_binary,
)

# With more blocks, a row would hold too few fingerprints to justify its shuffle overhead.
MAX_DIRECT_BLOCKS = 2**15
SCHEMA = "asker int, asked int, slots binary, counts binary"

# Maps 64-bit fingerprints to the number of distinct texts that contain each.
DocFrequencyLookup = Callable[[np.ndarray], np.ndarray]
# Partitions rows across tasks by the integer in the named column.
GroupByFn = Callable[[DataFrame, str], GroupedData]

_HALF = np.uint64(32)


class DirectCounter:
    """Sends requests directly from blocks to buckets, shuffling only each slot's low 32 bits."""

    def __init__(self, n_blocks: int):
        self.n_buckets = n_blocks

    def ask(self, block: int, fingerprints: np.ndarray) -> pa.Table:
        """Build the request rows that carry a block's local fingerprint counts."""
        return self._questions(
            block, *np.unique(self._slots(fingerprints), return_counts=True)
        )

    def answer(self, requests: DataFrame, group_by: GroupByFn) -> DataFrame:
        """Aggregate the requests and return the totals for each requesting block (`asker`)."""
        return group_by(requests, "asked").applyInArrow(_aggregate_bucket, SCHEMA)

    def holders(self, answers: pa.Table) -> DocFrequencyLookup:
        """Build a document frequency lookup from the responses a block received."""
        lookup_totals = _build_totals_lookup(self._slots_in(answers), answers)
        return lambda fingerprints: lookup_totals(self._slots(fingerprints))

    def _slots(self, fingerprints: np.ndarray) -> np.ndarray:
        """Pack each fingerprint's bucket (high 32 bits) and its own low 32 bits into a slot."""
        buckets = (
            (fingerprints * HASH_MULTIPLIER >> _HALF) * np.uint64(self.n_buckets)
        ) >> _HALF
        return buckets << _HALF | fingerprints.astype(np.uint32)

    def _questions(self, block: int, slots: np.ndarray, counts: np.ndarray) -> pa.Table:
        return _route_to_buckets(block, slots, counts)

    def _slots_in(self, rows: pa.Table) -> np.ndarray:
        return _reconstruct_slots(rows)


class RelayedCounter(DirectCounter):
    """Sends full 64-bit slots through relays, each receiving about one block's worth of slots."""

    def answer(self, requests: DataFrame, group_by: GroupByFn) -> DataFrame:
        forwarded = group_by(requests, "asked").applyInArrow(_forward_requests, SCHEMA)
        responses = group_by(super().answer(forwarded, group_by), "asker")
        return (
            group_by(requests, "asked")
            .cogroup(responses)
            .applyInArrow(_forward_responses, SCHEMA)
        )

    def _questions(self, block: int, slots: np.ndarray, counts: np.ndarray) -> pa.Table:
        fan_out = math.isqrt(self.n_buckets - 1) + 1
        relays = (
            block // fan_out * fan_out + (slots >> _HALF).astype(np.int64) // fan_out
        )
        return _build_requests(block, relays, slots, counts)

    def _slots_in(self, rows: pa.Table) -> np.ndarray:
        return from_binary(rows["slots"], np.uint64)[0]


def choose_counter(n_blocks: int) -> DirectCounter:
    """Return the cheaper counting strategy for the given number of blocks."""
    return (
        DirectCounter(n_blocks)
        if n_blocks <= MAX_DIRECT_BLOCKS
        else RelayedCounter(n_blocks)
    )


def _build_requests(
    asker: int, asked: np.ndarray, slots: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build one request row for each run of slots with the same destination."""
    offsets = np.append(np.flatnonzero(changes(asked)), len(slots))
    return pa.table(
        {
            "asker": np.full(len(offsets) - 1, asker, np.int32),
            "asked": asked[offsets[:-1]].astype(np.int32),
            "slots": to_binary(slots, offsets),
            "counts": to_binary(counts.astype(np.uint32), offsets),
        }
    )


def _route_to_buckets(asker: int, slots: np.ndarray, counts: np.ndarray) -> pa.Table:
    return _build_requests(asker, slots >> _HALF, slots.astype(np.uint32), counts)


def _reconstruct_slots(rows: pa.Table) -> np.ndarray:
    low_bits, offsets = from_binary(rows["slots"], np.uint32)
    buckets = np.repeat(rows["asked"].to_numpy().astype(np.uint64), np.diff(offsets))
    return buckets << _HALF | low_bits


def _aggregate_bucket(bucket: pa.Table) -> pa.Table:
    slots, offsets = from_binary(bucket["slots"], np.uint32)
    # Sorting slot and index packed into one integer is several times faster than argsort.
    sorted_keys = np.sort(
        slots.astype(np.uint64) << _HALF | np.arange(len(slots), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    run_starts = np.flatnonzero(changes(sorted_keys >> _HALF))
    sums = np.add.reduceat(
        from_binary(bucket["counts"], np.uint32)[0][order], run_starts, dtype="i8"
    )
    totals = np.empty(len(slots), np.int64)
    totals[order] = np.repeat(sums, np.diff(run_starts, append=len(slots)))
    return _build_responses(bucket, slots, offsets, totals)


def _forward_requests(relay: pa.Table) -> pa.Table:
    slots, inverse = np.unique(
        from_binary(relay["slots"], np.uint64)[0], return_inverse=True
    )
    counts = np.bincount(inverse, from_binary(relay["counts"], np.uint32)[0])
    return _route_to_buckets(relay["asked"][0].as_py(), slots, counts)


def _forward_responses(relay: pa.Table, answers: pa.Table) -> pa.Table:
    slots, offsets = from_binary(relay["slots"], np.uint64)
    return _build_responses(
        relay,
        slots,
        offsets,
        _build_totals_lookup(_reconstruct_slots(answers), answers)(slots),
    )


def _build_responses(
    requests: pa.Table, slots: np.ndarray, offsets: np.ndarray, totals: np.ndarray
) -> pa.Table:
    """Respond to each request row with the totals of its slots that occur in multiple texts."""
    is_shared = totals > 1
    offsets = lengths_to_offsets(is_shared)[offsets]
    responses = {
        "asker": requests["asker"],
        "asked": requests["asked"],
        "slots": to_binary(slots[is_shared], offsets),
        "counts": to_binary(totals[is_shared], offsets),
    }
    return pa.table(responses).filter(np.diff(offsets) > 0)


def _build_totals_lookup(
    response_slots: np.ndarray, answers: pa.Table
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a lookup from slots to totals, defaulting to 1 for slots not in `response_slots`."""
    shared_slots = pa.array(response_slots)
    counts = np.append(from_binary(answers["counts"], np.int64)[0], 1)
    return lambda slots: counts[
        pc.index_in(slots, shared_slots).fill_null(len(shared_slots)).to_numpy()
    ]
