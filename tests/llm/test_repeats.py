import random
import re

import pytest

from standpipe.llm.repeats import remove_duplicate_substrings
from tests.llm.support import documents, generate_text, collect_records

PASSAGE = generate_text(1, 60)
BANNER = "This made-up banner stands in a third of all the documents here."


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for offset in range(len(data) - length + 1):
            min_doc_id_by_window.setdefault(data[offset : offset + length], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1) if doc_id is not None else ():
            if min_doc_id_by_window[data[offset : offset + length]] < doc_id:
                removal_mask[offset : offset + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"\1+", removal_mask)],
                retained_bytes,
            )
        )
    return sorted(results, key=repr)


def outcome(rows: list[dict]) -> list[tuple]:
    spans = [[tuple(span.values()) for span in row["spans"]] for row in rows]
    return sorted(
        (
            (row["doc_id"], doc_spans, row["kept"])
            for row, doc_spans in zip(rows, spans)
        ),
        key=repr,
    )


ROWS = [
    (5, f"{generate_text(2, 30)} {PASSAGE} {generate_text(3, 30)}"),
    (-2, f"{PASSAGE} {PASSAGE}"),
    (6, PASSAGE),
    (7, PASSAGE),
    (7, PASSAGE),
    (8, None),
    (9, ""),
    (10, "x" * 49),
    (11, "x" * 49),
    (12, "x" * 50),
    (13, "é" + "x" * 3000),
    (14, generate_text(4, 40)),
    (14, generate_text(4, 40) + " but with the same id"),
    (None, PASSAGE),
    (None, generate_text(5, 40)),
    (15, generate_text(5, 40)),
    (16, "è" + "0123456789" * 5 + "é"),
    (17, "a" + "0123456789" * 5 + "è!"),
    (18, generate_text(6, 30_000)),
    (19, generate_text(6, 30_000).replace(" ba ", " ab ")),
    *(
        (
            100 + n,
            f"{generate_text(100 + n, 12)}\n{BANNER}\n{generate_text(300 + n, 12)}",
        )
        for n in range(200)
    ),
    *((400 + n, f"{n} {'la di ' * (20 + n)}{BANNER * 3}") for n in range(150)),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    return collect_records(remove_duplicate_substrings(documents(spark, ROWS)))


def test_edge_case_long_and_frequent_passages_match_brute_force(cleaned):
    assert outcome(cleaned) == brute_force(ROWS, 50)


def test_text_drops_partial_utf8_characters(cleaned):
    (row,) = (row for row in cleaned if row["doc_id"] == 17)
    assert (row["n_bytes"], row["kept"], row["text"]) == (54, b"a\xa8!", "a!")


def test_small_shards_and_short_windows_match_brute_force(spark):
    rng = random.Random(7)
    rows = [
        (n, "".join(rng.choices("abé", [9, 3, 1], k=n % 90))) for n in range(150, 0, -1)
    ]
    result = remove_duplicate_substrings(
        documents(spark, rows), min_bytes=19, shard_bytes=600
    )
    assert outcome(collect_records(result)) == brute_force(rows, 19)


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_heavily_duplicated_rows_each_get_a_result(spark):
    base_text = generate_text(8, 1500)
    text_with_passage = f"{generate_text(9, 1500)} {PASSAGE}"
    distinct_rows = [
        (1, PASSAGE),
        (2, base_text),
        (3, base_text),
        (4, text_with_passage),
        (None, base_text),
    ]
    result = outcome(
        collect_records(
            remove_duplicate_substrings(
                documents(spark, distinct_rows[:1] + distinct_rows[1:] * 120)
            )
        )
    )
    first, *others = brute_force(distinct_rows, 50)
    assert result == sorted([first, *others * 120], key=repr)
