import re
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from standpipe.llm.belief_propagation import (
    EdgeGroup,
    beliefs_to_probabilities,
    propagate_beliefs,
)
from standpipe.llm.tokens import LOWER, NUMBER, SIGN, TITLE, UPPER, tokenize

N_TOKENS, N_LABELS = 7, 3
RNG = np.random.default_rng(0)
SCORES = RNG.normal(size=(N_LABELS, N_TOKENS))
CHAIN_EDGES = (np.arange(6), np.arange(1, 7), RNG.normal(size=(N_LABELS, N_LABELS)))
SKIP_EDGES = (np.array([0, 1]), np.array([5, 6]), 1.5 * np.eye(N_LABELS))


def brute_force_marginals(*graph):
    """Return the exact label marginals and the expected label-pair counts of the first edge group."""
    labellings = np.array(list(product(range(N_LABELS), repeat=N_TOKENS)))
    total = SCORES[labellings, range(N_TOKENS)].sum(axis=1)
    for left, right, potentials in graph:
        total += potentials[labellings[:, left], labellings[:, right]].sum(axis=1)
    weights = np.exp(total) / np.exp(total).sum()
    one_hot = np.eye(N_LABELS)[labellings]
    left, right, _ = graph[0]
    pairs = np.einsum("n,nea,neb->ab", weights, one_hot[:, left], one_hot[:, right])
    return np.einsum("n,ntl->lt", weights, one_hot), pairs


def belief_propagation_marginals(*graph):
    beliefs = SCORES.copy()
    edges = [EdgeGroup(*group) for group in graph]
    propagate_beliefs(beliefs, edges, np.ones(N_TOKENS, bool), tolerance=1e-12)
    return beliefs_to_probabilities(beliefs), edges[0].expected_pairs(beliefs)


def test_belief_propagation_is_exact_on_a_chain():
    for actual, expected in zip(
        belief_propagation_marginals(CHAIN_EDGES),
        brute_force_marginals(CHAIN_EDGES),
        strict=True,
    ):
        np.testing.assert_allclose(actual, expected, 0, 1e-10)


def test_loopy_belief_propagation_approximates_exact_marginals():
    exact, _ = brute_force_marginals(CHAIN_EDGES, SKIP_EDGES)
    assert (
        np.abs(belief_propagation_marginals(CHAIN_EDGES, SKIP_EDGES)[0] - exact).max()
        < 0.02
    )
    assert np.abs(belief_propagation_marginals(CHAIN_EDGES)[0] - exact).max() > 0.1


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("aBé水19.😀 \n\xa0\0")))
def test_tokenize_matches_reference_regex(texts):
    tokens = tokenize(texts)
    pattern = re.compile(r"[^\W\d]+|\d+|\S")
    expected = [
        (n, *m.span()) for n, text in enumerate(texts) for m in pattern.finditer(text)
    ]
    assert list(zip(tokens.row, tokens.start, tokens.end, strict=True)) == expected


def test_tokenize_computes_shapes_gaps_and_stems():
    tokens = tokenize(["Ñuno ÑUNO\n ñunos, 42"])
    assert list(tokens.shape) == [TITLE, UPPER, LOWER, SIGN, NUMBER]
    assert list(tokens.gap) == [2, 1, 2, 0, 1]
    assert tokens.word[0] == tokens.word[1] == tokens.stem[2] != tokens.word[2]
