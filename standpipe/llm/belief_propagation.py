"""Loopy belief propagation (sum-product), vectorized over the tokens of many texts.

Scores, beliefs and messages are in log space, with one row per label and one column per token or
edge. A token resends only after its incoming messages change, which focuses computation on the few
unconverged regions (Elidan, McGraw and Koller 2006). Inference is exact on acyclic graphs.
"""

import numpy as np

# Messages have converged when no log-odds value changes by more than this.
TOLERANCE = 0.05
# Convergence is not guaranteed on cyclic graphs, so use the current beliefs after this many sweeps.
MAX_SWEEPS = 100

_EDGE_BATCH_SIZE = 2**13


class EdgeGroup:
    """Edges that share a `potentials` matrix, indexed by their `left` and `right` endpoint labels.

    A token may appear at most once in `left` and at most once in `right`.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, potentials: np.ndarray):
        self.ends = left, right
        self._table = np.exp(potentials)
        # Latest message on each edge: index 0 is left to right, index 1 is right to left.
        self._sent = np.zeros((2, len(potentials), len(left)), potentials.dtype)

    def send(self, beliefs: np.ndarray, side: int, edges: np.ndarray) -> np.ndarray:
        """Send messages from one `side` of the edges and return each message's residual."""
        table = self._table if side else self._table.T
        message = np.log(table @ self._unheard(beliefs, side, edges))
        message -= message[0].copy()
        delta = message - self._sent[side].take(edges, axis=1)
        receivers = self.ends[1 - side][edges]
        for label in range(1, len(message)):
            self._sent[side, label][edges] = message[label]
            beliefs[label][receivers] += delta[label]
        return np.abs(delta).max(axis=0)

    def expected_pairs(self, beliefs: np.ndarray) -> np.ndarray:
        """Return the expected edge count for each label pair under the current beliefs."""
        edges = np.arange(len(self.ends[0]))
        left, right = (self._unheard(beliefs, side, edges) for side in (0, 1))
        normalizers = (left * (self._table @ right)).sum(axis=0)
        return self._table * ((left / normalizers) @ right.T)

    def observed_pairs(self, labels: np.ndarray) -> np.ndarray:
        """Return the observed edge count for each label pair."""
        counts = np.zeros_like(self._table)
        np.add.at(counts, (labels[self.ends[0]], labels[self.ends[1]]), 1)
        return counts

    def _unheard(self, beliefs: np.ndarray, side: int, edges: np.ndarray) -> np.ndarray:
        """Return unnormalized cavity beliefs: one endpoint's odds excluding the other's message."""
        cavity = beliefs.take(self.ends[side][edges], axis=1)
        cavity -= self._sent[1 - side].take(edges, axis=1)
        cavity -= cavity.max(axis=0)
        return np.exp(cavity, out=cavity)


def propagate_beliefs(
    beliefs: np.ndarray,
    graph: list[EdgeGroup],
    active: np.ndarray,
    tolerance: float = TOLERANCE,
) -> None:
    """Update `beliefs` in place, passing messages from the `active` tokens until convergence."""
    for _ in range(MAX_SWEEPS):
        if not active.any():
            return
        senders = active.copy()
        active = np.zeros_like(active)
        for group in graph:
            for side in (0, 1):
                pending = np.flatnonzero(senders[group.ends[side]])
                for start in range(0, len(pending), _EDGE_BATCH_SIZE):
                    batch = pending[start : start + _EDGE_BATCH_SIZE]
                    updated = group.ends[1 - side][
                        batch[group.send(beliefs, side, batch) > tolerance]
                    ]
                    senders[updated] = active[updated] = True


def beliefs_to_probabilities(beliefs: np.ndarray) -> np.ndarray:
    """Convert each token's log beliefs to probabilities with a softmax."""
    probs = np.exp(beliefs - beliefs.max(axis=0))
    probs /= probs.sum(axis=0)
    return probs
