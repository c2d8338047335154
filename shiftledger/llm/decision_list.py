"""Decision list learning: an ordered list of threshold rules, fitted by sequential covering.

Each rule is grown on two thirds of the examples that no earlier rule covers, and pruned on the remaining
third. See Fürnkranz and Widmer, "Incremental Reduced Error Pruning" (1994), and Cohen, "Fast Effective
Rule Induction" (1995).
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rule that matches when all of its conditions hold."""

    conditions: tuple[Condition, ...]

    def fires(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: tuple[Rule, ...], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
    no_match = F.when(F.lit(False), F.lit(None).cast("string"))
    return reduce(
        lambda case_expr, rule: case_expr.when(rule.fires(features), str(rule)),
        rules,
        no_match,
    )


def _find_best_splits(
    features: pd.DataFrame, labels: pd.Series
) -> Iterator[tuple[float, float, Condition]]:
    """Yield the best split per feature and direction as (FOIL gain, margin in standard deviations, condition)."""
    for name, column in features.items():
        values, value_indices = np.unique(column, return_inverse=True)
        if len(values) < 2:
            continue
        cum_counts = np.bincount(value_indices).cumsum()[:-1]
        cum_positives = np.bincount(value_indices, labels).cumsum()[:-1]
        for above, coverage, true_positives in (
            (False, cum_counts, cum_positives),
            (True, len(labels) - cum_counts, labels.sum() - cum_positives),
        ):
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1) / coverage / labels.mean()
            )
            low, high = values[gains.argmax() :][:2]
            yield gains.max(), (high - low) / column.std(), Condition(
                name, above, float(low + high) / 2
            )


def _grow_rule(
    features: pd.DataFrame, labels: pd.Series, max_conditions: int
) -> tuple[Condition, ...]:
    """Greedily add conditions until only positive examples remain. Ties in gain are broken by the widest margin."""
    conditions: list[Condition] = []
    while len(conditions) < max_conditions and labels.any() and not labels.all():
        gain, _, condition = max(
            _find_best_splits(features, labels),
            key=lambda split: split[:2],
            default=(0, 0, None),
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features = features[covered]
        labels = labels[covered]
    return tuple(conditions)


def _prune_rule(
    conditions: tuple[Condition, ...], features: pd.DataFrame, labels: pd.Series
) -> Rule:
    """Drop trailing conditions, keeping the shortest rule with the best accuracy on the held-out examples."""
    candidates = [Rule(conditions[:length]) for length in range(1, len(conditions) + 1)]
    return max(candidates, key=lambda rule: (rule.fires(features) == labels).sum())


def learn_rules(
    features: pd.DataFrame,
    labels: pd.Series,
    max_conditions: int = 4,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> tuple[Rule, ...]:
    """Learn rules that match the positive examples in ``labels``. The examples should be in random order.

    Learning stops at the first rule that covers fewer than ``min_support`` positive examples, or whose precision is
    below ``min_precision`` on all remaining examples or on the held-out ones. Single-class input produces no rules.
    """
    rules: list[Rule] = []
    while True:
        held_out = labels.groupby(labels).cumcount() % 3 == 2
        conditions = _grow_rule(features[~held_out], labels[~held_out], max_conditions)
        if not conditions:
            return tuple(rules)
        rule = _prune_rule(conditions, features[held_out], labels[held_out])
        covered = rule.fires(features)
        below_min_precision = any(
            labels[mask].sum() < min_precision * mask.sum()
            for mask in (covered, covered & held_out)
        )
        if below_min_precision or labels[covered].sum() < min_support:
            return tuple(rules)
        rules.append(rule)
        features, labels = features[~covered], labels[~covered]
