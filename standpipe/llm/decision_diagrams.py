"""Count-weighted decision diagrams over the filters that documents fail.

Each level tests one filter, and each node stores the number of documents below it. The diagram is
reduced and zero-suppressed: identical subgraphs are shared, and a node is omitted if no document
below it fails its filter (Minato 1993). Swapping two adjacent levels rewrites only those two levels
(Rudell 1993).
"""

from collections.abc import Iterator, Mapping
from operator import add
from typing import NamedTuple

# A document count, followed by any additional counts over the same documents.
Counts = tuple[int, ...]


class _Node:
    """A node that splits its documents on `filter`, which is None for a leaf."""

    __slots__ = ("counts", "filter", "passed", "failed")

    def __init__(self, counts: Counts):
        self.counts = counts
        self.filter = self.passed = self.failed = None

    def ask(self, filter_id: int, passed: "_Node", failed: "_Node") -> "_Node":
        self.filter, self.passed, self.failed = filter_id, passed, failed
        return self


class FilterStep(NamedTuple):
    """Counts for one filter at its position in the order. `unique` documents fail only this one."""

    filter: int
    kept: Counts
    removed: Counts
    unique: Counts


class DecisionDiagram:
    """A diagram built from `counts` per failure bitmask, where bit n is set if filter n fails.

    `order` lists the filters from the top level down.
    """

    def __init__(self, n_filters: int, counts: Mapping[int, Counts]):
        self.order = list(range(n_filters))
        self._nobody = _Node((0,) * max(map(len, counts.values()), default=1))
        # One unique table per filter: its nodes, keyed by their (passed, failed) children.
        self._nodes: list[dict[tuple[_Node, _Node], _Node]] = [{} for _ in self.order]
        leaves = {value: _Node(value) for value in counts.values() if any(value)}
        layer = {mask: leaves[value] for mask, value in counts.items() if any(value)}
        for filter_id in reversed(self.order):
            bit = 1 << filter_id
            layer = {
                mask: self._node(
                    filter_id, *(layer.get(mask | b, self._nobody) for b in (0, bit))
                )
                for mask in {mask & ~bit for mask in layer}
            }
        self._root = layer.get(0, self._nobody)

    def n_nodes(self) -> int:
        """Return the number of non-leaf nodes in the diagram."""
        return sum(map(len, self._nodes))

    def steps(self) -> Iterator[FilterStep]:
        """Yield each filter's counts in the current order by following the all-pass path."""
        node = self._root
        for filter_id in self.order:
            node, failed = self._branches(node, filter_id)
            unique = failed
            while unique.passed:
                unique = unique.passed
            yield FilterStep(filter_id, node.counts, failed.counts, unique.counts)

    def swap(self, level: int) -> None:
        """Swap the filters at this level and the next.

        Nodes are rewritten in place and still represent the same documents, so the levels above
        keep their child references and no counts change.
        """
        upper, lower = self.order[level : level + 2]
        self.order[level : level + 2] = lower, upper
        nodes = self._nodes[upper]
        affected_keys = [
            key for key in nodes if any(child.filter == lower for child in key)
        ]
        for node in [nodes.pop(key) for key in affected_keys]:
            by_upper = self._branches(node.passed, lower), self._branches(
                node.failed, lower
            )
            by_lower = tuple(
                self._node(upper, *pair) for pair in zip(*by_upper, strict=True)
            )
            self._nodes[lower][by_lower] = node.ask(lower, *by_lower)
        self._drop_unreachable(level)

    def every_order(self) -> Iterator[list[FilterStep]]:
        """Yield the `steps` of every filter permutation, with one adjacent swap between each."""
        yield list(self.steps())
        for level in generate_adjacent_swaps(len(self.order)):
            self.swap(level)
            yield list(self.steps())

    def _node(self, filter_id: int, passed: _Node, failed: _Node) -> _Node:
        if failed is self._nobody:
            return passed
        nodes = self._nodes[filter_id]
        if (passed, failed) not in nodes:
            counts = tuple(map(add, passed.counts, failed.counts))
            nodes[passed, failed] = _Node(counts).ask(filter_id, passed, failed)
        return nodes[passed, failed]

    def _branches(self, node: _Node, filter_id: int) -> tuple[_Node, _Node]:
        return (
            (node.passed, node.failed)
            if node.filter == filter_id
            else (node, self._nobody)
        )

    def _drop_unreachable(self, level: int) -> None:
        child_pairs = (
            key for filter_id in self.order[:level] for key in self._nodes[filter_id]
        )
        reachable = {self._root}.union(*child_pairs)
        nodes = self._nodes[self.order[level]]
        for key in [key for key, node in nodes.items() if node not in reachable]:
            del nodes[key]


def generate_adjacent_swaps(n: int) -> Iterator[int]:
    """Yield the indices of the n! - 1 adjacent swaps that visit every permutation of n elements.

    Uses the Steinhaus-Johnson-Trotter algorithm: the last element sweeps back and forth, and the
    remaining elements advance by one swap between sweeps.
    """
    if n < 2:
        return
    left_sweep = range(n - 2, -1, -1)
    yield from left_sweep
    for i, position in enumerate(generate_adjacent_swaps(n - 1)):
        is_at_front = i % 2 == 0
        yield position + is_at_front
        yield from reversed(left_sweep) if is_at_front else left_sweep
