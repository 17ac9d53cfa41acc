import random
import re
from collections import Counter

import numpy as np

from standpipe.llm.decision_lists import Rule, Threshold, learn_rules
from standpipe.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from standpipe.llm.tables import read_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    collect_records,
    split_on_whitespace,
    table,
)
from tests.support import assert_rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABEL_SCHEMA = "doc_id long, quality int"


def brute_force_counts(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "b\n", "A\t", "é😀\xa0 ", "#|\r\n", "\n", " \v"]
    texts = [
        None,
        "",
        " \n \n",
        "a " * 6,
        generate_text(1, 30_000) + " " + generate_text(1, 500),
    ]
    texts += ["one two three four five " * 2 + generate_text(2, n) for n in (39, 40)]
    texts += ["".join(rng.choices(fragments, k=n)) for n in range(0, 300, 4)]
    rows = [*enumerate(texts), (None, texts[5]), (3, texts[3])]
    evaluated = collect_records(evaluate_quality(documents(spark, rows)))
    assert_conflicting_columns_preserved(evaluated)
    assert all(row["kept"] != row["base_failed"] for row in evaluated)
    assert_rows(
        [(row["doc_id"], *(row[name] for name in COUNT_COLUMNS)) for row in evaluated],
        [(doc_id, *brute_force_counts(text)) for doc_id, text in rows],
    )


def test_rejection_reason_is_the_first_matching_rule(spark):
    is_mostly_uppercase = Threshold("capital_share", True, 0.5)
    is_short = Threshold("n_words", False, 20)
    rules = [Rule((is_mostly_uppercase, is_short)), Rule((is_short,))]
    texts = [
        generate_text(1, 20).upper(),
        generate_text(1, 20),
        generate_text(1, 21).upper(),
        "SHORT",
        "a b " * 20,
    ]
    docs = documents(spark, enumerate(texts))
    rejection_reasons = ["capital_share > 0.5 and n_words <= 20", "n_words <= 20", None]
    expected = [*enumerate([*rejection_reasons, "too short", "repetitive"])]
    assert_rows(evaluate_quality(docs, rules).select("doc_id", "rejected_by"), expected)
    retained_rows = collect_records(drop_low_quality(docs, rules))
    assert [row["doc_id"] for row in retained_rows] == [2] and list(
        retained_rows[0]
    ) == docs.columns


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    train_features, test_features = (
        {name: rng.random(4000) for name in "wxyz"} for _ in range(2)
    )

    def compute_true_labels(features):
        return (features["x"] > 0.85) | ((features["y"] <= 0.3) & (features["z"] > 0.6))

    rules = learn_rules(
        train_features, compute_true_labels(train_features) ^ (rng.random(4000) < 0.03)
    )
    predicted = np.any([rule.holds(test_features) for rule in rules], axis=0)
    assert (predicted == compute_true_labels(test_features)).mean() > 0.99
    assert sum(len(rule.thresholds) for rule in rules) <= 8


def test_random_or_constant_labels_produce_no_rules():
    rng = np.random.default_rng(1)
    features = {"x": rng.random(3000), "constant": np.zeros(3000)}
    for is_target in (
        rng.random(3000) < 0.2,
        np.ones(3000, bool),
        np.zeros(3000, bool),
    ):
        assert learn_rules(features, is_target) == []


def test_learned_rules_generalize_to_held_out_documents(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id % 3 > 0"))
    held_out = collect_records(
        evaluate_quality(docs, rules).join(labels.filter("doc_id % 3 = 0"), "doc_id")
    )
    assert np.mean([row["kept"] == bool(row["quality"]) for row in held_out]) >= 0.95
    assert any(not row["kept"] and not row["base_failed"] for row in held_out)


def test_edge_case_labels_and_empty_tables(spark):
    rows = [
        (n, generate_text(n, 30).replace(" ", " | " if n < 12 else " "))
        for n in range(40)
    ]
    docs = documents(spark, [*rows, rows[0], (None, "no id"), (41, None)])
    labels = [(n, int(n >= 12)) for n in range(42)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (99, 0),
    ]
    rules = learn_quality_rules(docs, table(spark, LABEL_SCHEMA, labels))
    assert_rows(
        drop_low_quality(docs, rules).select("doc_id"), [(n,) for n in range(12, 40)]
    )
    assert (
        learn_quality_rules(docs, table(spark, LABEL_SCHEMA, labels), max_examples=2)
        == []
    )
    assert learn_quality_rules(docs, table(spark, LABEL_SCHEMA, [])) == []
    assert evaluate_quality(documents(spark, []), rules).count() == 0
