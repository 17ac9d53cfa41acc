from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from standpipe.llm import counting
from standpipe.llm.counting import SCHEMA, DirectCounter, RelayedCounter
from standpipe.llm.jaccard import find_similar_pairs
from standpipe.llm.repeats import remove_duplicate_substrings
from tests.llm.support import documents, collect_records
from tests.llm.test_jaccard import brute_force_pairs, generate_near_duplicate_chains
from tests.llm.test_repeats import ROWS, brute_force, outcome
from tests.support import assert_rows


def generate_blocks(n_blocks: int) -> list[np.ndarray]:
    """Generate fingerprint blocks that share one hot key, leaving every seventh block empty."""
    rng = np.random.default_rng(n_blocks)
    pool = rng.integers(2**64, size=400 * n_blocks, dtype=np.uint64)
    blocks = [np.append(rng.choice(pool, 500), pool[0]) for _ in range(n_blocks)]
    return [
        block[:0] if block_id % 7 == 6 else block
        for block_id, block in enumerate(blocks)
    ]


@pytest.mark.parametrize("way", [DirectCounter, RelayedCounter])
@pytest.mark.parametrize("n_blocks", [1, 25, 38])
def test_every_block_receives_exact_global_counts(spark, way, n_blocks):
    counter = way(n_blocks)
    blocks = generate_blocks(n_blocks)
    requests = pa.concat_tables(counter.ask(*block) for block in enumerate(blocks))
    requests_df = spark.createDataFrame(requests.combine_chunks(), SCHEMA)
    responses = counter.answer(requests_df, lambda df, key: df.groupBy(key)).toArrow()
    expected = Counter(np.concatenate(blocks).tolist())
    for block_id, block in enumerate(blocks):
        lookup_counts = counter.holders(responses.filter(pc.field("asker") == block_id))
        assert lookup_counts(block).tolist() == [
            expected[value] for value in block.tolist()
        ]


def test_relayed_counter_limits_fan_out_and_balances_load():
    blocks = generate_blocks(400)
    requests = pa.concat_tables(
        RelayedCounter(400).ask(*block) for block in enumerate(blocks)
    )
    assert max(Counter(requests["asker"].to_pylist()).values()) == 20
    slots_per_row = pc.binary_length(requests["slots"]).to_numpy() // 8
    assert np.bincount(requests["asked"].to_numpy(), slots_per_row).max() < 1.2 * len(
        blocks[0]
    )


def test_deduplication_with_relayed_counter_matches_brute_force(spark):
    near_duplicates = generate_near_duplicate_chains()
    with patch.object(counting, "MAX_DIRECT_BLOCKS", 1):
        cleaned = remove_duplicate_substrings(documents(spark, ROWS))
        pairs = find_similar_pairs(documents(spark, near_duplicates))
    assert outcome(collect_records(cleaned)) == brute_force(ROWS, 50)
    assert_rows(pairs, brute_force_pairs(near_duplicates, 5, "0.8"))
