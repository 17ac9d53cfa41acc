import math
from collections import Counter

import numpy as np
import pytest

from standpipe.llm.mixing import MixtureConfig, mix_sources, compute_source_weights
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    collect_records,
)
from tests.support import MANY_PARTITIONS, assert_rows, collect_rows, settings

SIZES = {"web": 600, "books": 60, "news": 60, None: 20}
SOURCES = [source for source, size in SIZES.items() for _ in range(size)]
ROWS = [(n, generate_text(n, 5 + n % 10), source) for n, source in enumerate(SOURCES)]


def corpus(spark, rows=ROWS):
    return documents(spark, rows, ", source string")


@pytest.fixture(scope="module")
def weights(spark):
    return {
        row["source"]: row
        for row in collect_records(
            compute_source_weights(corpus(spark), MixtureConfig(0.8, 10))
        )
    }


@pytest.fixture(scope="module")
def mixture(spark):
    return collect_records(mix_sources(corpus(spark), MixtureConfig(0.8, 10)))


def test_exponent_meets_target_entropy(weights):
    entropy = -sum(row["weight"] * math.log(row["weight"]) for row in weights.values())
    assert entropy / math.log(4) == pytest.approx(0.8, abs=1e-6)
    web, books = weights["web"], weights["books"]
    assert web["weight"] / books["weight"] == pytest.approx(10 ** web["exponent"])
    assert books["weight"] == weights["news"]["weight"]


@pytest.mark.parametrize(
    "recipe",
    [
        MixtureConfig(0.9, 10),
        MixtureConfig(0.99, 3),
        MixtureConfig(0.1),
        MixtureConfig(1, 99),
    ],
)
def test_weights_match_grid_search_over_exponents(spark, recipe):
    token_counts = Counter()
    for _, text, source in ROWS:
        token_counts[source] += len(text.split())
    shares = np.array(list(token_counts.values())) / token_counts.total()
    unnormalized = shares ** np.linspace(0, 1, 1_000_001)[:, None]
    candidates = unnormalized / unnormalized.sum(axis=1, keepdims=True)
    is_feasible = -(candidates * np.log(candidates)).sum(
        axis=1
    ) <= recipe.target_entropy * math.log(len(shares))
    is_feasible &= (candidates / shares).max(axis=1) <= recipe.max_epochs
    expected = candidates[is_feasible][0] if is_feasible.any() else shares
    actual = dict(
        collect_rows(compute_source_weights(corpus(spark), recipe), "source", "weight")
    )
    assert [actual[source] for source in token_counts] == pytest.approx(
        expected, abs=1e-5
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    capped_weights = collect_records(
        compute_source_weights(corpus(spark), MixtureConfig(1.0, max_epochs=2.5))
    )
    assert max(
        row["quota"] / row["source_tokens"] for row in capped_weights
    ) == pytest.approx(2.5)


def test_quotas_are_met_and_documents_repeat_only_after_a_full_epoch(weights, mixture):
    assert_conflicting_columns_preserved(mixture)
    sample_counts = Counter(row["doc_id"] for row in mixture)
    assert len({(row["doc_id"], row["epoch"]) for row in mixture}) == len(mixture)
    for source, weight_row in weights.items():
        sampled_tokens = sum(
            row["n_tokens"] for row in mixture if row["source"] == source
        )
        assert abs(sampled_tokens - weight_row["quota"]) <= 7
        epochs = weight_row["quota"] // weight_row["source_tokens"]
        assert {
            sample_counts[n]
            for n, doc_source in enumerate(SOURCES)
            if doc_source == source
        } <= {epochs, epochs + 1}


def test_mixture_prefix_matches_source_weights(weights, mixture):
    prefix = sorted(mixture, key=lambda row: row["position"])[:100]
    web_tokens = sum(row["n_tokens"] for row in prefix if row["source"] == "web")
    share = web_tokens / sum(row["n_tokens"] for row in prefix)
    assert share == pytest.approx(weights["web"]["weight"], abs=0.03)


def test_sampling_depends_on_seed_but_not_on_partitioning(spark, mixture):
    expected = [(row["doc_id"], row["epoch"], row["position"]) for row in mixture]
    with settings(spark, MANY_PARTITIONS):
        repartitioned_df = mix_sources(
            corpus(spark, ROWS[::-1]).repartition(5), MixtureConfig(0.8, 10)
        )
        assert_rows(repartitioned_df.select("doc_id", "epoch", "position"), expected)
    reseeded_df = mix_sources(corpus(spark), MixtureConfig(0.8, 10, seed=1))
    assert set(collect_rows(reseeded_df, "doc_id", "epoch")) != {
        row[:2] for row in expected
    }


def test_edge_case_rows_from_balanced_sources_are_sampled_once(spark):
    rows = [(1, generate_text(1, 30_000), "a"), (2, None, "a"), (3, " ", "empty")]
    rows += [(None, generate_text(2, 10_000), None)] * 2 + [
        (1, generate_text(3, 10_000), None)
    ]
    sampled_df = mix_sources(corpus(spark, rows)).select(
        "doc_id", "n_tokens", "weight", "epoch"
    )
    assert_rows(
        sampled_df,
        [(1, 30_000, 0.5, 0), (1, 10_000, 0.5, 0), *[(None, 10_000, 0.5, 0)] * 2],
    )


def test_heavily_duplicated_row_is_sampled_within_quota_and_spread_out(spark):
    rows = [(n, generate_text(n, 5), "web" if n < 300 else "books") for n in range(400)]
    rows += [(-1, generate_text(1000, 5), "web")] * 600
    sampled = collect_records(
        mix_sources(corpus(spark, rows), MixtureConfig(1.0, max_epochs=10))
    )
    assert Counter(row["source"] for row in sampled) == {"web": 500, "books": 500}
    positions = {row["position"] for row in sampled if row["doc_id"] == -1}
    assert len(positions) == pytest.approx(500 * 2 / 3, abs=30)
    assert min(positions) < 0.05 and max(positions) > 0.95


def test_rows_differing_only_in_a_passthrough_column_keep_their_values(spark):
    rows = [(1, "the same text", "web", {"tag": tag}) for tag in "aab"]
    docs = documents(spark, rows, ", source string, tags map<string, string>")
    assert_rows(mix_sources(docs).select("tags.tag"), [("a",), ("a",), ("b",)])


def test_empty_input_and_unfillable_budget(spark):
    assert mix_sources(corpus(spark, [])).count() == 0
    with pytest.raises(ValueError, match="don't fill"):
        mix_sources(corpus(spark), MixtureConfig(budget=10**6))
