"""Decision lists of threshold rules, learned by sequential covering and applied as one Spark expression.

As in RIPPER (Cohen, 1995), each rule is grown on two thirds of the uncovered examples by adding the condition
with the highest information gain until it has no false positives. It is then pruned to the prefix that scores
best on the held-out third. Training stops at the first rule that is no better than chance on that pruning set.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """The predicate ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Return a boolean mask for NumPy arrays, or a boolean expression for Spark columns."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with its ``support`` (count of newly covered examples) and ``precision`` on them."""

    conditions: tuple[Condition, ...]
    support: int = 0
    precision: float = 1.0

    def holds(self, features: Mapping):
        """Return a boolean mask for NumPy arrays, or a boolean expression for Spark columns."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    return reduce(
        lambda acc, rule: acc.when(rule.holds(features), str(rule)), rules, case_expr
    )


def learn_rules(
    features: Mapping[str, np.ndarray], labels: np.ndarray, min_support: int = 3
) -> list[Rule]:
    """Learn rules that each cover at least ``min_support`` positive examples. Examples must be in random order."""
    rules, uncovered_idx = [], np.arange(len(labels))
    while labels[uncovered_idx].sum() >= min_support:
        sorted_idx = uncovered_idx[np.argsort(~labels[uncovered_idx], kind="stable")]
        grow_idx = np.delete(sorted_idx, slice(2, None, 3))
        prune_idx = sorted_idx[2::3]
        unpruned_conditions = _grow(_select_rows(features, grow_idx), labels[grow_idx])
        conditions = _prune(
            unpruned_conditions, _select_rows(features, prune_idx), labels[prune_idx]
        )
        if not conditions:
            break
        covered_mask = Rule(conditions).holds(_select_rows(features, uncovered_idx))
        covered_labels = labels[uncovered_idx][covered_mask]
        if covered_labels.sum() < min_support or covered_labels.mean() <= 0.5:
            break
        rules.append(
            Rule(conditions, len(covered_labels), float(covered_labels.mean()))
        )
        uncovered_idx = uncovered_idx[~covered_mask]
    return rules


def _select_rows(
    features: Mapping[str, np.ndarray], rows: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[rows] for name, values in features.items()}


def _grow(
    features: Mapping[str, np.ndarray], labels: np.ndarray
) -> tuple[Condition, ...]:
    conditions = ()
    while labels.any() and not labels.all():
        candidates = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values, labels)
        ]
        gain, _, best_condition = max(
            candidates, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions = (*conditions, best_condition)
        covered_mask = best_condition.holds(features)
        features, labels = _select_rows(features, covered_mask), labels[covered_mask]
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best split in each direction as (FOIL gain, relative gap around the threshold, condition)."""
    unique_values, inverse_idx = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    n_below = np.cumsum(np.bincount(inverse_idx))[:-1]
    n_positive_below = np.cumsum(np.bincount(inverse_idx, labels))[:-1]
    splits = []
    counts_by_direction = {
        False: (n_below, n_positive_below),
        True: (len(values) - n_below, labels.sum() - n_positive_below),
    }
    for above, (n_covered, n_positive) in counts_by_direction.items():
        gains = n_positive * np.log(
            np.maximum(n_positive, 1) / n_covered / labels.mean()
        )
        low, high = unique_values[gains.argmax() :][:2].tolist()
        splits.append(
            (
                gains.max(),
                (high - low) / (unique_values[-1] - unique_values[0]),
                Condition(name, above, (low + high) / 2),
            )
        )
    return splits


def _prune(
    conditions: tuple[Condition, ...],
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
) -> tuple:
    """Return the shortest prefix that maximizes true minus false positives, or ``()`` if none scores above 0."""
    prefixes = [conditions[:length] for length in range(1, len(conditions) + 1)]
    margins = [
        np.where(labels, 1, -1)[Rule(prefix).holds(features)].sum()
        for prefix in prefixes
    ]
    return prefixes[np.argmax(margins)] if max(margins, default=0) > 0 else ()
