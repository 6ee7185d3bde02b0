"""Decision lists, learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, ICML 1994)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Stop after this many consecutive failed attempts to learn a rule, each on a different grow/prune split.
MAX_RULE_ATTEMPTS = 3


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: `feature > threshold` or `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        """Evaluate the condition on Spark columns or a pandas DataFrame."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covers(
    rule: Sequence[Condition], features: Mapping[str, Column] | pd.DataFrame
) -> Column | pd.Series:
    return reduce(and_, (condition.holds(features) for condition in rule))


@dataclass(frozen=True)
class DecisionList:
    """Ordered conjunctive rules that predict the positive class. Rows that match no rule are negative."""

    rules: tuple[Rule, ...] = ()

    def describe(self) -> list[str]:
        """Return a human-readable description of each rule, in evaluation order."""
        return [" AND ".join(map(str, rule)) for rule in self.rules]

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the description of the first matching rule, or null if none matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule, description in zip(self.rules, self.describe(), strict=True):
            case_expr = case_expr.when(_covers(rule, features), description)
        return case_expr


def _find_best_condition(
    examples: pd.DataFrame, labels: np.ndarray
) -> Condition | None:
    """Return the condition with the highest FOIL gain, breaking ties by the widest gap around the threshold."""
    best_condition, best_score = None, (1e-9, 0.0)
    for feature in examples:
        values, ranks = np.unique(examples[feature], return_inverse=True)
        if len(values) < 2:
            continue
        gaps = np.diff(values) / np.ptp(values)
        cumulative = np.cumsum([np.bincount(ranks, labels), np.bincount(ranks)], axis=1)
        for above, (n_pos, n_covered) in (
            (True, cumulative[:, -1:] - cumulative[:, :-1]),
            (False, cumulative[:, :-1]),
        ):
            gains = n_pos * np.log2(np.maximum(n_pos, 1) / n_covered / labels.mean())
            split_idx = np.argmax(gains)
            if (gains[split_idx], gaps[split_idx]) > best_score:
                best_score = (gains[split_idx], gaps[split_idx])
                best_condition = Condition(
                    feature, above, float(values[split_idx : split_idx + 2].mean())
                )
    return best_condition


def _grow_rule(examples: pd.DataFrame, labels: np.ndarray, max_conditions: int) -> Rule:
    """Greedily add up to `max_conditions` conditions, until the rule covers no negatives or stops improving."""
    rule = []
    while len(rule) < max_conditions and labels.any() and not labels.all():
        condition = _find_best_condition(examples, labels)
        if condition is None:
            break
        rule.append(condition)
        covered = condition.holds(examples).to_numpy()
        examples = examples[covered]
        labels = labels[covered]
    return tuple(rule)


def _laplace_precision(rule: Rule, examples: pd.DataFrame, labels: np.ndarray) -> float:
    """Return the rule's precision with Laplace smoothing, so a rule that covers no examples scores 0.5."""
    covered_labels = labels[_covers(rule, examples).to_numpy()]
    return (covered_labels.sum() + 1) / (len(covered_labels) + 2)


def _prune_rule(rule: Rule, examples: pd.DataFrame, labels: np.ndarray) -> Rule:
    """Return the shortest prefix with the best holdout precision, or an empty rule if it is no better than chance."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    best_prefix = max(
        prefixes,
        key=lambda prefix: _laplace_precision(prefix, examples, labels),
        default=(),
    )
    return (
        best_prefix
        if best_prefix and _laplace_precision(best_prefix, examples, labels) > 0.5
        else ()
    )


def learn_decision_list(
    examples: pd.DataFrame,
    labels: np.ndarray,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules for the positive class from numeric features and boolean labels.

    Each rule is grown on a stratified two-thirds split of the examples not yet covered, and pruned on the rest. It must
    cover at least `min_support` positive examples. Single-class input produces no rules. Training is deterministic.
    """
    rng = np.random.default_rng(0)
    rules, failures = [], 0
    while (
        len(rules) < max_rules
        and failures < MAX_RULE_ATTEMPTS
        and labels.sum() >= min_support
    ):
        shuffled_by_class = np.lexsort((rng.random(len(labels)), labels))
        holdout_mask = np.zeros(len(labels), bool)
        holdout_mask[shuffled_by_class[::3]] = True
        unpruned_rule = _grow_rule(
            examples[~holdout_mask], labels[~holdout_mask], max_conditions
        )
        rule = _prune_rule(unpruned_rule, examples[holdout_mask], labels[holdout_mask])
        covered = _covers(rule, examples).to_numpy() if rule else np.zeros_like(labels)
        if labels[covered].sum() < min_support:
            failures += 1
            continue
        rules.append(rule)
        examples = examples[~covered]
        labels = labels[~covered]
        failures = 0
    return DecisionList(tuple(rules))
