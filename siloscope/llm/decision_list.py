"""Learn an ordered list of interpretable rejection rules by sequential covering (Cohen, 1995).

Each rule is grown on two thirds of the rows, one threshold at a time, then pruned on the remaining third.
The rows it covers are removed and the next rule is learned from the rest, until no reliable rule is found.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    statistic: str
    above: bool
    value: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.6g}"


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. A row is rejected by the first rule whose thresholds it all meets, and accepted if none match."""

    rules: tuple[Rule, ...] = ()

    def rejected_by(self) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null if none match."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            conditions = (
                threshold.holds(col(threshold.statistic)) for threshold in rule
            )
            case_expr = case_expr.when(
                reduce(operator.and_, conditions), " AND ".join(map(str, rule))
            )
        return case_expr

    @classmethod
    def learn(
        cls,
        statistics: Statistics,
        labels: np.ndarray,
        min_precision: float = 0.8,
        min_support: int = 3,
    ) -> DecisionList:
        """Learn a decision list from randomly ordered rows. ``labels`` is True for rows that should be rejected.

        A rule is kept if, on the held-out pruning set, it has at least ``min_support`` true positives
        and a precision of at least ``min_precision``.
        """
        rules, indexes = [], np.arange(len(labels))
        while labels[indexes].any():
            sorted_by_label = indexes[np.argsort(labels[indexes], kind="stable")]
            prune_indexes = sorted_by_label[::3]
            grow_indexes = np.delete(sorted_by_label, slice(None, None, 3))
            rule = _prune_rule(
                _grow_rule(statistics, labels, grow_indexes),
                statistics,
                labels,
                prune_indexes,
            )
            covered_labels = labels[_get_covered_rows(rule, statistics, prune_indexes)]
            if (
                not rule
                or covered_labels.sum() < max(min_support, 1)
                or covered_labels.mean() < min_precision
            ):
                break
            rules.append(rule)
            indexes = np.setdiff1d(
                indexes, _get_covered_rows(rule, statistics, indexes)
            )
        return cls(tuple(rules))


def _get_covered_rows(
    rule: Sequence[Threshold], statistics: Statistics, indexes: np.ndarray
) -> np.ndarray:
    for threshold in rule:
        indexes = indexes[threshold.holds(statistics[threshold.statistic][indexes])]
    return indexes


def _grow_rule(statistics: Statistics, labels: np.ndarray, indexes: np.ndarray) -> Rule:
    """Greedily add thresholds by information gain until only positive rows are covered or no gain remains."""
    rule: list[Threshold] = []
    while labels[indexes].any() and not labels[indexes].all():
        candidates = [
            _find_best_split(name, above, values[indexes], labels[indexes])
            for name, values in statistics.items()
            for above in (True, False)
        ]
        gain, _, threshold = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        rule.append(threshold)
        indexes = _get_covered_rows([threshold], statistics, indexes)
    return tuple(rule)


def _find_best_split(
    name: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Threshold]:
    """Return the FOIL gain, relative margin and threshold of the best split on a statistic in one direction."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(labels[order])[:-1]
    precision = np.maximum(true_positives, 1) / np.arange(1, len(values))
    gains = np.where(
        values[:-1] != values[1:],
        true_positives * np.log2(precision / labels.mean()),
        0,
    )
    split_index = gains.argmax()
    last_covered = values[split_index]
    first_uncovered = values[split_index + 1]
    margin = abs(last_covered - first_uncovered) / (
        abs(last_covered) + abs(first_uncovered) or 1
    )
    low, high = sorted((last_covered, first_uncovered))
    return (
        gains[split_index],
        margin,
        Threshold(name, above, float(min((low + high) / 2, np.nextafter(high, low)))),
    )


def _prune_rule(
    rule: Rule, statistics: Statistics, labels: np.ndarray, indexes: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule that maximizes accuracy on the rows at ``indexes``."""

    def score_prefix(length: int) -> int:
        covered_labels = labels[_get_covered_rows(rule[:length], statistics, indexes)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return rule[: max(range(1, len(rule) + 1), key=score_prefix, default=0)]
