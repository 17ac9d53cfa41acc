"""Decision lists learned by sequential covering, with incremental reduced-error pruning.

Each rule is grown one threshold at a time on two thirds of the examples that no earlier rule
covers, then pruned on the held-out third (Fürnkranz and Widmer 1994; Cohen 1995).
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Values = np.ndarray | Column


@dataclass(frozen=True)
class Threshold:
    """A condition on one feature: `statistic > limit` if `above`, else `statistic <= limit`."""

    statistic: str
    above: bool
    limit: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.statistic]
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.limit:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds."""

    thresholds: tuple[Threshold, ...]

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Return whether all threshold conditions are met."""
        return reduce(
            operator.and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: Mapping[str, np.ndarray],
    is_target: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules that identify the positive examples. The examples must be in random order.

    Learning stops at the first rule that covers fewer than `min_support` positives, or whose
    precision is below `min_precision` on either all remaining examples or the holdout set.
    """
    rules = []
    uncovered = np.ones(len(is_target), bool)
    while (uncovered & is_target).sum() >= min_support:
        held_out = _select_every_third(uncovered & is_target) | _select_every_third(
            uncovered & ~is_target
        )
        thresholds = _grow_rule(features, is_target, uncovered & ~held_out)
        if not thresholds:
            break
        rule = _prune_rule(thresholds, features, is_target, held_out)
        covered = uncovered & rule.holds(features)
        held_out_labels = is_target[covered & held_out]
        if is_target[covered].sum() < min_support or not held_out_labels.size:
            break
        if min(held_out_labels.mean(), is_target[covered].mean()) < min_precision:
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _select_every_third(mask: np.ndarray) -> np.ndarray:
    return mask & (np.cumsum(mask) % 3 == 0)


def _grow_rule(
    features: Mapping[str, np.ndarray], is_target: np.ndarray, covered: np.ndarray
) -> list[Threshold]:
    """Add the highest-gain threshold until only positives are covered or no split has any gain."""
    thresholds = []
    while not is_target[covered].all():
        splits = [
            _find_best_split(name, above, values[covered], is_target[covered])
            for name, values in features.items()
            for above in (True, False)
        ]
        (gain, _), threshold = max(splits, key=operator.itemgetter(0))
        if gain <= 0:
            break
        thresholds.append(threshold)
        covered = covered & threshold.holds(features)
    return thresholds


def _find_best_split(
    name: str, above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[tuple[float, float], Threshold | None]:
    """Return `((gain, margin), threshold)` for the split with the highest FOIL gain.

    The margin is the standardized gap between the values around the split, used as a tiebreaker.
    """
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    run_ends = np.flatnonzero(values[:-1] != values[1:])
    if not run_ends.size or not is_target.any():
        return (0.0, 0.0), None
    positives = np.cumsum(is_target[order])[run_ends]
    gains = positives * np.log2(
        np.maximum(positives, 1) / (run_ends + 1) / is_target.mean()
    )
    last_covered, first_uncovered = values[run_ends[gains.argmax()] + np.arange(2)]
    score = float(gains.max()), float(
        abs(last_covered - first_uncovered) / values.std()
    )
    return score, Threshold(name, above, float((last_covered + first_uncovered) / 2))


def _prune_rule(
    thresholds: Sequence[Threshold],
    features: Mapping[str, np.ndarray],
    is_target: np.ndarray,
    held_out: np.ndarray,
) -> Rule:
    """Return the shortest prefix of the rule that minimizes errors on the holdout set."""

    def score_rule(rule: Rule) -> int:
        covered_labels = is_target[held_out & rule.holds(features)]
        return covered_labels.sum() - (~covered_labels).sum()

    return max(
        (Rule(tuple(thresholds[: n + 1])) for n in range(len(thresholds))),
        key=score_rule,
    )
