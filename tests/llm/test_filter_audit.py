from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from standpipe.llm.decision_diagrams import DecisionDiagram, generate_adjacent_swaps
from standpipe.llm.filter_audit import audit_filters
from standpipe.llm.jobs import filter_report
from tests.llm.support import documents, collect_records, split_on_whitespace, table
from tests.support import assert_rows, collect_rows

MASKS = st.dictionaries(
    st.integers(0, 15), st.tuples(st.integers(0, 3), st.integers(0, 1))
)


def distinct_words(n: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{k}" for k in range(n))


TEXTS = [
    *(
        None,
        "",
        " \t\n",
        "水" * 97 + "ABC",
        "水" * 96 + "ABC",
        "a A a A",
        "a a a b a",
        "x|y",
    ),
    *(distinct_words(n) for n in (199, 200, 100_000)),
    *(distinct_words(100) + " w1" * n for n in (100, 101)),
    *(distinct_words(200, prefix) for prefix in ("W", "#", "W*", "É")),
    "A$ " * 300,
]
LANGUAGES = ["en", "de", None, "", "en"]
DOCS = [(n, text, LANGUAGES[n % 5]) for n, text in enumerate(TEXTS + TEXTS[::-2])]
DOCS += [DOCS[9], DOCS[20], (None, TEXTS[9], "en")]
LABELS = [(n, n % 2, n % 3) for n in range(30) if n % 7] * 2 + [
    (None, 1, 1),
    (7, None, None),
]


def brute_force(docs, labels):
    def get_failed_filters(doc_id, text):
        words, text = split_on_whitespace(text), text or ""
        earlier_texts = (
            other_text or ""
            for other_id, other_text, _ in docs
            if other_id is not None and other_id < doc_id
        )
        failure_flags = (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * sum("A" <= char <= "Z" for char in text) > 3 * len(text),
            any(symbol in text for symbol in "#$%&*|"),
            doc_id is not None and text in earlier_texts,
        )
        return {
            name for name, failed in zip("ABCDE", failure_flags, strict=True) if failed
        }

    good_ids, toxic_ids = (
        {label[0] for label in labels if label[n] == 1} - {None} for n in (1, 2)
    )
    evaluated = [
        (lang or "", doc_id, get_failed_filters(doc_id, text))
        for doc_id, text, lang in docs
    ]
    rows, shapley = [], Counter()
    for group in {group for group, _, _ in evaluated}:
        group_docs = [doc[1:] for doc in evaluated if doc[0] == group]
        for order in map("".join, permutations("ABCDE")):
            remaining = group_docs
            for step, name in enumerate(order, 1):
                dropped_ids = [
                    doc_id for doc_id, failures in remaining if name in failures
                ]
                remaining = [doc for doc in remaining if name not in doc[1]]
                redundant = sum(name in failures for _, failures in group_docs) - len(
                    dropped_ids
                )
                unique = sum(failures == {name} for _, failures in group_docs)
                label_counts = (
                    sum(doc_id in ids for doc_id in dropped_ids)
                    for ids in (good_ids, toxic_ids)
                )
                rows.append(
                    (
                        group,
                        order,
                        step,
                        len(remaining),
                        len(dropped_ids),
                        redundant,
                        unique,
                        *label_counts,
                    )
                )
                shapley[group, name] += len(dropped_ids)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows]


def write_corpus(spark, data_dir, docs, labels):
    documents(spark, docs, ", lang string").write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels_df = table(spark, "doc_id long, quality int, toxic int", labels)
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("docs, labels", [(DOCS, LABELS), (DOCS[:3], []), ([], LABELS)])
def test_report_matches_brute_force_for_every_filter_order(
    spark, tmp_path, docs, labels
):
    report = filter_report(spark, write_corpus(spark, tmp_path, docs, labels))
    assert_rows(report, brute_force(docs, labels))


def test_audits_custom_filter_conditions(spark):
    docs = table(spark, "mask int, part int", [(n, 0) for n in [*range(12), None]])
    drop_conditions = {"even": col("mask") % 2 == 0, "small": col("mask") < 3}
    audit = audit_filters(
        docs, drop_conditions, col("part") + 1, {"zeros": col("mask") == 0}
    )
    assert sorted(collect_rows(audit)) == [
        ("1", ["even", "small"], 1, "even", 7, 6, 0, 4, 10, 1),
        ("1", ["even", "small"], 2, "small", 6, 1, 2, 1, 4, 0),
        ("1", ["small", "even"], 1, "small", 10, 3, 0, 1, 4, 1),
        ("1", ["small", "even"], 2, "even", 6, 4, 2, 4, 10, 0),
    ]
    assert (
        collect_records(audit_filters(docs.limit(0), drop_conditions, lit(None))) == []
    )
    with pytest.raises(ValueError, match="kept"):
        audit_filters(docs, drop_conditions, lit(""), {"kept": lit(True)})
    with pytest.raises(ValueError, match="filters"):
        audit_filters(docs, {}, lit(""))


@pytest.mark.parametrize("n", range(7))
def test_adjacent_swaps_visit_every_permutation_once(n):
    order = list(range(n))
    visited = [tuple(order)]
    for i in generate_adjacent_swaps(n):
        order[i], order[i + 1] = order[i + 1], order[i]
        visited.append(tuple(order))
    assert sorted(visited) == list(permutations(range(n)))


@settings(deadline=None, database=None, max_examples=200)
@given(MASKS)
def test_reordered_diagram_matches_rebuilt_diagram(counts):
    diagram = DecisionDiagram(4, counts)
    for steps in diagram.every_order():
        permuted_counts = {
            sum(
                (mask >> old & 1) << new for new, old in enumerate(diagram.order)
            ): value
            for mask, value in counts.items()
        }
        rebuilt = DecisionDiagram(4, permuted_counts)
        assert diagram.n_nodes() == rebuilt.n_nodes()
        assert [step[1:] for step in steps] == [step[1:] for step in rebuilt.steps()]


def test_identical_subgraphs_share_nodes():
    assert DecisionDiagram(8, dict.fromkeys(range(256), (3,))).n_nodes() == 8
