"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from standpipe.llm.jobs import personal_data_report
from standpipe.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    generate_synthetic_examples,
    redact_personal_data,
    train_tagger,
)
from standpipe.llm.personal_examples import planted
from standpipe.llm.personal_patterns import find_pattern_spans
from standpipe.llm.skip_chains import CHAIN
from standpipe.llm.tables import read_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    collect_records,
    table,
)

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a.@-+( é😀\n0",
    "b.c",
    "@d.e",
    "1.2",
    ".255",
    ".256",
    "00000",
    "4111 1111 1111 1111",
]


def brute_force(text):
    def is_valid(kind, matched_text):
        digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
        luhn_terms = (
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        if kind == "card":
            return (
                13 <= len(digits) <= 19
                and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
            )
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return train_tagger(
        generate_synthetic_examples(read_table(spark, sample_dir, "documents"))
    )


@pytest.fixture(scope="module")
def unseen_texts(test_data):
    return pq.read_table(Path(test_data, "sf0.1", "documents.parquet"))["text"][
        -2000:
    ].to_pylist()


def collect_spans(spark, tagger, texts):
    tagged_df = find_personal_data(documents(spark, enumerate(texts)), tagger).orderBy(
        "doc_id"
    )
    return [
        [tuple(span.values())[:3] for span in row["personal_data"]]
        for row in collect_records(tagged_df)
    ]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_linear_time_patterns_match_brute_force(text):
    assert find_pattern_spans([text]) == [brute_force(text)]


@pytest.mark.parametrize("piece", ["a", "1", "0", "1 ", "a@", "+1", ".", "@a"])
def test_long_repetitive_input_takes_linear_time(piece):
    text = f"x@y.org 1.2.3.4, +1 {piece * 500_000}!"
    assert find_pattern_spans([text]) == [[("email", 0, 7), ("ip", 8, 15)]]


def test_detects_held_out_entities_and_skip_edges_improve_name_recall(
    spark, tagger, unseen_texts
):
    examples = [
        planted(text[:400], 10**6 + n) for n, text in enumerate(unseen_texts[:500])
    ]
    ground_truth = {
        (n, *span) for n, (_, spans) in enumerate(examples) for span in spans
    }

    def predict_spans(model):
        spans = collect_spans(spark, model, [text for text, _ in examples])
        return {(n, *span) for n, doc_spans in enumerate(spans) for span in doc_spans}

    def recall(predicted, kind):
        expected = {span for span in ground_truth if span[1] == kind}
        return len(predicted & expected) / len(expected)

    predicted = predict_spans(tagger)
    assert len(predicted & ground_truth) > 0.97 * len(predicted)
    assert len(predicted & ground_truth) > 0.9 * len(ground_truth)
    assert min(recall(predicted, kind) for kind in PII_KINDS) > 0.75

    chain_only = 0 * tagger.potentials
    chain_only[CHAIN] = tagger.potentials[CHAIN]
    assert recall(predict_spans(tagger._replace(potentials=chain_only)), "name") < 0.5
    assert recall(predicted, "name") > 0.9


def test_false_positive_rate_is_low_on_clean_documents(spark, tagger, unseen_texts):
    clean_texts = [text for text in unseen_texts if not brute_force(text)]
    assert sum(map(bool, collect_spans(spark, tagger, clean_texts))) < 0.005 * len(
        clean_texts
    )


def test_name_redaction_propagates_only_within_a_document(spark, tagger):
    letter = (
        "Dr. Helena Whitlock came in May. The pump in Springfield failed. Later, Whitlock mended"
        " it, and WHITLOCK was paid. Call 020 7946 0958 or write to hw [at] example [dot] org. She"
        " lives at 12 Baker Street. Her order number 020 7946 1111 came from 10.0.0.7 today."
    )
    redacted_letter = (
        "Dr. [NAME] came in May. The pump in Springfield failed. Later, [NAME] mended"
        " it, and [NAME] was paid. Call [PHONE] or write to [EMAIL]. She"
        " lives at [ADDRESS]. Her order number 020 7946 1111 came from [IP] today."
    )
    text_without_cue = "Then we met Whitlock again. " * 300
    texts = [
        letter,
        text_without_cue,
        f"{text_without_cue}My name is Helena Whitlock.",
        None,
        "",
    ]
    result = collect_records(
        redact_personal_data(documents(spark, enumerate(texts)), tagger)
    )
    assert_conflicting_columns_preserved(result)
    fully_redacted = (
        text_without_cue.replace("Whitlock", "[NAME]") + "My name is [NAME]."
    )
    assert [row["text"] for row in result] == [
        redacted_letter,
        text_without_cue,
        fully_redacted,
        None,
        "",
    ]


def test_name_label_propagates_to_the_end_of_a_very_long_text(spark, tagger):
    text = (
        f"We thank Mrs. Okonkwo for {generate_text(1, 300_000)} and then Okonkwo left."
    )
    (spans,) = collect_spans(spark, tagger, [text])
    assert {("name", 14, 21), ("name", len(text) - 13, len(text) - 6)} <= set(spans)


def test_tagger_learns_from_custom_annotations(spark):
    def make_example(n):
        prefix = f"we saw {generate_text(1000 + n, 2).title()} with agent "
        name = generate_text(n, 2).title()
        return prefix + name, [
            {"kind": "name", "start": len(prefix), "end": len(prefix + name)}
        ]

    rows = map(make_example, range(400))
    custom_tagger = train_tagger(
        table(spark, EXAMPLE_SCHEMA, [*rows, (None, None), ("", [])])
    )
    text = "we saw Lake Tana with agent Mira Holt"
    assert collect_spans(spark, custom_tagger, [text]) == [[("name", 28, 37)]]
    assert collect_spans(
        spark, train_tagger(table(spark, EXAMPLE_SCHEMA, [])), [text]
    ) == [[]]


@pytest.mark.parametrize("n_rows", [0, 2, 7])
def test_report_handles_edge_case_rows(spark, tmp_path, n_rows):
    mixed_pii = "😀 +1 555 010-9999, a@b.c.d@e.f 1.2.3.4.5.6.7.999 4111-1111-1111-1111 4111111111111112"
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, mixed_pii),
        (4, mixed_pii),
        (None, "x@y.z"),
        (5, "\0"),
    ]
    documents(spark, rows[:n_rows]).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = collect_records(personal_data_report(spark, str(tmp_path)))
    for row, (doc_id, text) in zip(report, rows[:n_rows], strict=True):
        expected_spans = [":".join(map(str, span)) for span in brute_force(text)]
        counts = [
            sum(span.startswith(kind) for span in expected_spans) for kind in PATTERNS
        ]
        digest = hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert list(row.values())[:6] == [doc_id, *counts, digest]
        assert [
            span for span in row["spans"].split(",") if span in expected_spans
        ] == expected_spans
