"""A skip-chain conditional random field (CRF) for token labelling (Sutton and McCallum 2004).

A token's label is scored from the surrounding words and shapes. Chain edges connect adjacent
tokens. Skip edges connect a token to the next mention of the same or a similar word at any distance
in the text, so a name that is unambiguous in one context is recognised in all the others.

Belief propagation first runs on the linear chain. Skip edges are then added for words with at least
one likely entity mention, and loopy belief propagation continues on the resulting graph. Other
words get no skip edges, so repetition alone never makes a word an entity.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from standpipe.llm.arrays import HASH_MULTIPLIER, changes
from standpipe.llm.belief_propagation import (
    EdgeGroup,
    beliefs_to_probabilities,
    propagate_beliefs,
)
from standpipe.llm.tokens import LOWER, NUMBER, SIGN, Tokens

# Label for tokens that are not part of an entity.
OUTSIDE_LABEL = 0
# Edge types: to the next token, to an exact repeat, and to the same stem with another spelling.
CHAIN, REPEATED, SIMILAR = range(3)

_FEATURE_BITS = 17
_WORD_BITS = 20
# Words in fewer examples than this map to a single out-of-vocabulary token, as most names will.
_MIN_EXAMPLES = 10
_MIN_MENTION_LENGTH = 3
# Minimum entity probability for a mention to trigger skip edges for its word.
_SEED_PROBABILITY = 0.8
# Training runs for two epochs, or more if that would give fewer steps than this.
_MIN_STEPS = 300
_LEARNING_RATE = 0.4
# Damps AdaGrad's first steps so that a rare feature doesn't overfit a single example.
_DAMPING = 4.0


class Batch(NamedTuple):
    """Tokens with pattern-based labels as `hints` and, for training, ground-truth `labels`."""

    tokens: Tokens
    hints: np.ndarray
    labels: np.ndarray | None = None


class Tagger(NamedTuple):
    """A trained CRF. Feature hashing fixes its size: 6 MB for eight labels.

    `weights` holds a score per feature and label, and `potentials` a score per edge type and label
    pair. `knows` flags in-vocabulary words, and `ordinary` those that are common in lower case.
    """

    weights: np.ndarray
    potentials: np.ndarray
    knows: np.ndarray
    ordinary: np.ndarray

    def entities(
        self, batch: Batch, min_probability: float
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return (row, label, start, end) for each entity with a token reaching `min_probability`.

        Spans made up entirely of hinted tokens are already known and are skipped.
        """
        tokens = batch.tokens
        if not len(tokens.row):
            return iter(())
        crf = _SkipChainCRF(self, batch, _extract_features(batch, self.knows))
        crf.add_skip_edges()
        probabilities = beliefs_to_probabilities(crf.beliefs)
        labels = probabilities.argmax(axis=0)
        first = np.flatnonzero(changes(labels) | changes(tokens.row))
        last = np.append(first[1:], len(labels)) - 1
        is_confident = (
            np.maximum.reduceat(probabilities.max(axis=0), first) >= min_probability
        )
        is_new = np.logical_or.reduceat(batch.hints == OUTSIDE_LABEL, first)
        is_new_entity = is_confident & is_new & (labels[first] != OUTSIDE_LABEL)
        first = first[is_new_entity]
        last = last[is_new_entity]
        columns = (
            tokens.row[first],
            labels[first],
            tokens.start[first],
            tokens.end[last],
        )
        return zip(*(column.tolist() for column in columns), strict=True)


def train_crf(batches: Sequence[Batch], n_labels: int) -> Tagger:
    """Train with AdaGrad, maximising label likelihood both before and after adding skip edges."""
    weights = np.zeros((2**_FEATURE_BITS, n_labels), np.float32)
    potentials = np.zeros((3, n_labels, n_labels), np.float32)
    tagger = Tagger(weights, potentials, *_build_vocabulary(batches))
    weight_sq_grads = np.zeros_like(weights)
    potential_sq_grads = np.zeros_like(potentials)
    features = [
        np.stack(list(_extract_features(batch, tagger.knows))) for batch in batches
    ]
    unique_features = [
        np.unique(batch_features, return_inverse=True) for batch_features in features
    ]
    epochs = max(2, _MIN_STEPS // max(len(batches), 1))
    for batch, batch_features, (feature_ids, inverse) in [
        *zip(batches, features, unique_features, strict=True)
    ] * epochs:
        crf = _SkipChainCRF(tagger, batch, batch_features)
        chain_errors, chain_pair_errors = crf.errors()
        crf.add_skip_edges()
        errors, pair_errors = crf.errors()
        errors_by_label = np.tile(chain_errors + errors, len(batch_features))
        gradient = np.stack(
            [np.bincount(inverse.ravel(), row) for row in errors_by_label], axis=1
        )
        _apply_adagrad_update(weights, weight_sq_grads, feature_ids, gradient)
        _apply_adagrad_update(
            potentials, potential_sq_grads, slice(None), chain_pair_errors + pair_errors
        )
    return tagger


def _apply_adagrad_update(
    params: np.ndarray,
    sq_grads: np.ndarray,
    indexer: np.ndarray | slice,
    gradient: np.ndarray,
) -> None:
    sq_grads[indexer] += gradient**2
    params[indexer] += (
        _LEARNING_RATE * gradient / (_DAMPING + np.sqrt(sq_grads[indexer]))
    )


class _SkipChainCRF:
    """The CRF graph for one batch, with its `beliefs` after message passing."""

    def __init__(self, tagger: Tagger, batch: Batch, features: Iterator[np.ndarray]):
        self._tagger, self._batch = tagger, batch
        row = batch.tokens.row
        scores = np.zeros((len(row), tagger.weights.shape[1]), np.float32)
        for feature in features:
            scores += tagger.weights.take(feature, axis=0)
        self.beliefs = np.ascontiguousarray(scores.T)
        chain_sources = np.flatnonzero(row[1:] == row[:-1])
        self._graph = [
            EdgeGroup(chain_sources, chain_sources + 1, tagger.potentials[CHAIN])
        ]
        propagate_beliefs(self.beliefs, self._graph, np.ones(len(row), bool))

    def add_skip_edges(self) -> None:
        tokens = self._batch.tokens
        left, right = self._successive_mentions()
        is_repeat = tokens.word[left] == tokens.word[right]
        is_repeat &= tokens.shape[left] == tokens.shape[right]
        for edge_type, mask in ((REPEATED, is_repeat), (SIMILAR, ~is_repeat)):
            self._graph.append(
                EdgeGroup(left[mask], right[mask], self._tagger.potentials[edge_type])
            )
        is_active = np.zeros(len(tokens.row), bool)
        is_active[left] = is_active[right] = True
        propagate_beliefs(self.beliefs, self._graph, is_active)

    def errors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected counts of labels per token and pairs per edge type."""
        labels = self._batch.labels
        token_errors = -beliefs_to_probabilities(self.beliefs)
        token_errors[labels, np.arange(len(labels))] += 1
        pair_errors = np.zeros_like(self._tagger.potentials)
        for edge_type, edges in enumerate(self._graph):
            pair_errors[edge_type] = edges.observed_pairs(
                labels
            ) - edges.expected_pairs(self.beliefs)
        return token_errors, pair_errors

    def _successive_mentions(self) -> tuple[np.ndarray, np.ndarray]:
        """Pair consecutive mentions of each stem that is a likely entity somewhere in its text.

        This gives n - 1 edges for n mentions, rather than one edge for every pair.
        """
        tokens, hints, _ = self._batch
        is_candidate = ~self._tagger.ordinary[_slots(tokens.word, _WORD_BITS)]
        is_candidate &= tokens.end - tokens.start >= _MIN_MENTION_LENGTH
        mentions = np.flatnonzero(
            is_candidate & ((tokens.shape != LOWER) | (hints != OUTSIDE_LABEL))
        )
        keys = _combine_hashes(tokens.stem[mentions], tokens.row[mentions])
        is_seed = (
            beliefs_to_probabilities(self.beliefs[:, mentions])[OUTSIDE_LABEL]
            <= 1 - _SEED_PROBABILITY
        )
        seeded = np.flatnonzero(np.isin(keys, keys[is_seed]))
        order = seeded[np.argsort(keys[seeded], kind="stable")]
        successors = np.flatnonzero(~changes(keys[order]))
        return mentions[order[successors - 1]], mentions[order[successors]]


def _build_vocabulary(batches: Sequence[Batch]) -> np.ndarray:
    """Flag the word hashes in at least `_MIN_EXAMPLES` examples, in any case and in lower case."""
    counts = np.zeros((2, 2**_WORD_BITS), np.int32)
    for tokens, _, labels in batches:
        buckets = _slots(tokens.word, _WORD_BITS)
        is_lower_non_entity = (tokens.shape == LOWER) & (labels == OUTSIDE_LABEL)
        for doc_freqs, mask in zip(
            counts, (tokens.shape != NUMBER, is_lower_non_entity), strict=True
        ):
            doc_word_pairs = np.unique((tokens.row << _WORD_BITS | buckets)[mask])
            np.add.at(doc_freqs, doc_word_pairs % len(doc_freqs), 1)
    return counts >= _MIN_EXAMPLES


def _extract_features(batch: Batch, in_vocabulary: np.ndarray) -> Iterator[np.ndarray]:
    """For each feature template, yield every token's row index into the weight matrix."""
    tokens, hints, _ = batch
    length = np.minimum(
        tokens.end - tokens.start, np.where(tokens.shape == NUMBER, 20, 3)
    )
    form = _combine_hashes(
        tokens.shape, tokens.gap, length, tokens.word * (tokens.shape == SIGN)
    )
    word = tokens.word * in_vocabulary[_slots(tokens.word, _WORD_BITS)]
    # Two padding positions between texts keep context windows from crossing text boundaries.
    positions = np.arange(len(form)) + 2 * (tokens.row + 1)

    def build_context_windows(values: np.ndarray) -> dict[int, np.ndarray]:
        padded = np.ones(positions.max(initial=0) + 3, np.uint64)
        padded[positions] = values
        return {
            offset: padded[2 + offset : len(padded) - 2 + offset]
            for offset in range(-2, 3)
        }

    # Forward-fill each cue word over numbers, signs, initials and unknown capitalised words.
    is_cue = (
        (tokens.shape == LOWER) | ((word != 0) & (length > 1)) | changes(tokens.row)
    )
    cue = word[np.maximum.accumulate(np.arange(len(word)) * is_cue)]
    w, c, f, s, h = map(
        build_context_windows, (word, cue, form, tokens.shape + 2, hints + 2)
    )
    templates = (
        *((w[offset],) for offset in (-1, 0, 1)),
        (f[0],),
        (f[-1], f[0]),
        (f[0], f[1]),
        (f[-2], f[-1], f[0]),
        (f[0], f[1], f[2]),
        (w[-1], s[0]),
        (w[-2], w[-1]),
        (w[-2], s[-1], s[0]),
        (c[-1], s[0]),
        (w[1], w[2]),
        (w[0] == 0, s[-1], s[0]),
        (w[0] == w[-1], s[-2], s[-1], s[0], s[1], s[2]),
        (h[0],),
        (h[0], f[0]),
        (h[-1], h[0], h[1]),
    )
    for template_id, parts in enumerate(templates):
        yield _slots(
            _combine_hashes(*parts) + np.uint64(template_id << 32), _FEATURE_BITS
        ).take(positions - 2)


def _combine_hashes(first: np.ndarray, *more: np.ndarray) -> np.ndarray:
    combined = first.astype(np.uint64)
    for part in more:
        combined *= HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
        combined += part.astype(np.uint64, copy=False)
    return combined


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes * HASH_MULTIPLIER >> np.uint64(64 - bits)).view(np.int64)
