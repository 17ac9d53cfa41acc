import math
import random

import pytest

from standpipe.llm.decontamination import (
    find_benchmark_passages,
    drop_contaminated,
    flag_contamination,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    tokenize_words,
    generate_text,
    collect_records,
    table,
)
from tests.support import assert_rows

# Synthetic benchmark data.
QUESTION = generate_words(1, 14)
ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[2:12])),
    (9, " ".join(QUESTION[2:12])),
    (3, "Zebra Éclair?"),
    (4, "Xylophone"),
    (None, "an item without an id"),
    (5, None),
    (6, "?!"),
]
ROWS = [
    (1, f"{generate_text(2, 20)} {', '.join(QUESTION)}."),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join(QUESTION[4:])),
    (4, "ZEBRA, Éclair and xylophone"),
    (5, "zebra éclair, xylophones"),
    (6, None),
    (7, ""),
    (8, f"{generate_text(3, 40_000)} an item without an id"),
    (9, "xylophone"),
    (9, "xylophone"),
    (9, "the same id, but clean"),
    (None, "xylophone xylophone"),
]


def benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def test_flags_contamination_in_edge_case_rows(spark):
    flagged = collect_records(
        flag_contamination(documents(spark, ROWS), benchmark(spark, ITEMS))
    )
    assert_conflicting_columns_preserved(flagged)
    assert all(row["contaminated"] == (row["n_hit"] > 0) for row in flagged)
    clean = [(doc_id, 0, []) for doc_id in (2, 5, 6, 7, 9)]
    contaminated = [
        (1, 14, [9, 10]),
        (3, 10, [10]),
        (4, 3, [3, 4]),
        (8, 5, []),
        (None, 2, [4]),
    ]
    actual = [(row["doc_id"], row["n_hit"], row["item_ids"]) for row in flagged]
    assert_rows(actual, clean + contaminated + 2 * [(9, 1, [4])])


def test_drop_contaminated_keeps_clean_rows(spark):
    clean_rows = collect_records(
        drop_contaminated(documents(spark, ROWS), benchmark(spark, ITEMS))
    )
    assert_conflicting_columns_preserved(clean_rows)
    assert sorted(row["doc_id"] for row in clean_rows) == [2, 5, 6, 7, 9]


def brute_force(rows, items, window_words, threshold) -> list[tuple]:
    passages = []
    for item_id, item_text in items:
        words = tokenize_words(item_text)
        length = min(len(words), window_words or len(words))
        width = min(3, length)
        offsets = range(length - width + 1)
        for window in {
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        }:
            for doc_id, text in rows:
                doc_words = tuple(tokenize_words(text))
                for start in range(len(doc_words) - length + 1):
                    n_matches = sum(
                        doc_words[start + n :][:width] == window[n:][:width]
                        for n in offsets
                    )
                    if n_matches >= math.ceil(threshold * len(offsets)):
                        passages.append(
                            (
                                doc_id,
                                item_id,
                                start,
                                start + length,
                                n_matches / len(offsets),
                            )
                        )
    return passages


@pytest.mark.parametrize(
    "window_words, threshold, broadcast_rows", [(7, 1.0, 10_000), (None, 0.5, 0)]
)
def test_candidate_filtering_misses_no_passages(
    spark, monkeypatch, window_words, threshold, broadcast_rows
):
    monkeypatch.setattr("standpipe.operators.skew.MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(4)
    items = [(n, " ".join(rng.choices("abc", [5, 3, 1], k=n))) for n in range(1, 13)]
    rows = [(n, " ".join(rng.choices("abc", [5, 3, 1], k=n))) for n in range(40)]
    actual = find_benchmark_passages(
        documents(spark, rows), benchmark(spark, items), window_words, threshold
    )
    assert_rows(actual, brute_force(rows, items, window_words, threshold))


def test_handles_empty_inputs(spark):
    assert (
        flag_contamination(documents(spark, []), benchmark(spark, ITEMS)).count() == 0
    )
    assert drop_contaminated(
        documents(spark, ROWS), benchmark(spark, [])
    ).count() == len(ROWS)
