import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from standpipe.llm.jaccard import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from standpipe.llm.shingle_sets import Bitmaps, describe_sets
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    lower_ascii,
    generate_words,
    generate_text,
    collect_records,
    split_on_whitespace,
)
from tests.support import assert_rows, collect_rows, run_all


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_on_whitespace(lower_ascii(text))
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_pairs(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    sets = sorted((doc_id, shingles(text, width)) for doc_id, text in rows)
    pairs = (
        (a, b, len(x & y), len(x | y)) for (a, x), (b, y) in combinations(sets, 2) if x
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in pairs
        if overlap >= Fraction(threshold) * union
    ]


def brute_force_groups(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    components = {doc_id: doc_id for doc_id, _ in rows}
    for a, b, _ in brute_force_pairs(rows, width, threshold):
        low, high = sorted((components[a], components[b]))
        components = {
            doc_id: low if label == high else label
            for doc_id, label in components.items()
        }
    return [
        (doc_id, len(shingles(text, width)), components[doc_id])
        for doc_id, text in rows
    ]


def generate_near_duplicate_chains() -> list[tuple]:
    """Generate chains of near-duplicates with shuffled IDs, many near the similarity threshold."""
    rng = random.Random(3)
    texts = [generate_words(seed, 20 + 9 * seed) for seed in range(6)]
    for n in range(260):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 5)):
            start = rng.randrange(len(words))
            words[start : start + rng.randint(0, 2)] = [
                rng.choice([f"new{n}", "stock", "spare"])
            ]
        texts.append(words)
    distinct = sorted({" ".join(words) for words in texts})
    return list(zip(rng.sample(range(-50, 1000), len(distinct)), distinct))


NUMBERS = [str(n) for n in range(30)]
NEAR_DUPLICATE_ROWS = generate_near_duplicate_chains()
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, " \n\t"),
    (5, "Two Words"),
    (6, " two\vwords\n"),
    (7, "two words É"),
    (8, "two words é"),
    (10, " ".join(NUMBERS[:24])),
    (11, " ".join(NUMBERS[:20])),
    (12, " ".join(NUMBERS[5:24])),
    (20, generate_text(1, 30_000)),
    (21, generate_text(1, 28_000)),
    (22, generate_text(1, 20_000)),
    (31, generate_text(2, 50)),
    (31, generate_text(2, 50)),
    (30, generate_text(2, 50)),
    (None, generate_text(2, 50)),
    (None, generate_text(3, 10)),
]
DUPLICATE_ROWS = [
    *[(1, generate_text(4, 40), "web")] * 3,
    (1, generate_text(4, 40), "books"),
    (2, generate_text(4, 39), "web"),
    (3, generate_text(5, 40), "web"),
    *[(3, generate_text(6, 40), "web")] * 2,
    *[(4, "", "web")] * 2,
]


@pytest.fixture(scope="module")
def results(spark):
    chains_df = documents(spark, NEAR_DUPLICATE_ROWS)
    edge_cases_df = documents(spark, EDGE_CASE_ROWS)
    duplicates_df = documents(spark, DUPLICATE_ROWS, ", source string")
    columns = ("doc_id", "n_shingles", "component_id")
    runs = {
        "pairs": lambda: collect_rows(
            find_similar_pairs(chains_df, 2, 0.7, cell_sets=4)
        ),
        "groups": lambda: collect_rows(
            group_near_duplicates(chains_df, 2, 0.8, cell_sets=3), *columns
        ),
        "odd": lambda: collect_rows(group_near_duplicates(edge_cases_df), *columns),
        "kept": lambda: collect_records(drop_near_duplicates(edge_cases_df)),
        "thinned": lambda: collect_records(drop_near_duplicates(duplicates_df)),
        "empty": lambda: collect_rows(group_near_duplicates(documents(spark, []))),
    }
    return run_all(runs, lambda name: runs[name]())


def test_finds_all_similar_pairs_when_tiles_are_split_into_cells(results):
    expected = brute_force_pairs(NEAR_DUPLICATE_ROWS, 2, "0.7")
    assert len(expected) > 300
    assert_rows(results["pairs"].result(), expected)


def test_groups_match_connected_components(results):
    expected = brute_force_groups(NEAR_DUPLICATE_ROWS, 2, "0.8")
    assert 20 < len({group for *_, group in expected}) < 220
    assert_rows(results["groups"].result(), expected)


def test_groups_edge_case_rows(results):
    blank_docs = [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 0, 4)]
    short_docs = [(5, 1, 5), (6, 1, 5), (7, 1, 7), (8, 1, 8)]
    at_and_below_threshold = [(10, 20, 10), (11, 16, 10), (12, 15, 12)]
    long_docs = [(20, 29_996, 20), (21, 27_996, 20), (22, 19_996, 22)]
    duplicates = [
        (30, 46, 30),
        (31, 46, 30),
        (31, 46, 30),
        (None, None, None),
        (None, None, None),
    ]
    expected = blank_docs + short_docs + at_and_below_threshold + long_docs + duplicates
    assert_rows(results["odd"].result(), expected)


def test_keeps_one_document_per_group(results):
    deduplicated = results["kept"].result()
    assert_conflicting_columns_preserved(deduplicated)
    expected_ids = [1, 2, 3, 4, 5, 7, 8, 10, 12, 20, 22, 30, None, None]
    assert_rows(
        [(row["doc_id"],) for row in deduplicated],
        [(doc_id,) for doc_id in expected_ids],
    )


def test_removes_duplicate_rows_but_keeps_distinct_texts_with_same_id(results):
    deduplicated = results["thinned"].result()
    assert_conflicting_columns_preserved(deduplicated)
    expected = [
        (1, generate_text(4, 40)),
        (3, generate_text(5, 40)),
        (3, generate_text(6, 40)),
        (4, ""),
        (4, ""),
    ]
    assert_rows([(row["doc_id"], row["text"]) for row in deduplicated], expected)


def test_handles_empty_input(results):
    assert results["empty"].result() == []


@pytest.mark.parametrize("size", [40, 512, 7000, 60_000])
def test_bitmap_filter_prunes_unrelated_documents_but_not_near_duplicates(size):
    texts = [
        generate_text(1, size),
        generate_text(1, size + size // 10),
        generate_text(2, size),
    ]
    docs = pa.table({"doc_id": [0, 1, 2], "key": [0, 1, 2], "text": texts})
    sets = describe_sets(
        docs, lambda shingles: np.full(len(shingles), 2), 5, Fraction(4, 5)
    )
    bitmaps = Bitmaps(sets["bitmap"])
    similar_bound, unrelated_bound = bitmaps.least_difference(
        np.array([0, 0]), bitmaps, np.array([1, 2])
    )
    assert 0 < similar_bound <= size // 10 and unrelated_bound > size
