"""Decision lists learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Nth example is held out when growing a rule and used to prune it.
_PRUNING_STRIDE = 3


class Condition(NamedTuple):
    """A comparison of a statistic against a threshold."""

    statistic: str
    above: bool
    threshold: float

    def test(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with counts of the positive and negative examples it was the first to cover."""

    conditions: tuple[Condition, ...]
    positives: int
    negatives: int

    def column(self) -> Column:
        return reduce(
            and_,
            (
                condition.test(F.col(condition.statistic))
                for condition in self.conditions
            ),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order. Rows that match no rule are classified as negative."""

    rules: tuple[Rule, ...] = ()

    def first_rule(self) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null if none matches."""
        cases = F.when(F.lit(False), F.lit(None).cast("string"))
        return reduce(
            lambda acc, rule: acc.when(rule.column(), str(rule)), self.rules, cases
        )

    def __str__(self) -> str:
        return "\n".join(
            f"{rule}  ({rule.positives} right, {rule.negatives} wrong)"
            for rule in self.rules
        )


def _coverage_mask(
    conditions: tuple[Condition, ...], examples: pd.DataFrame
) -> np.ndarray:
    masks = (
        condition.test(examples[condition.statistic].to_numpy())
        for condition in conditions
    )
    return reduce(and_, masks, np.ones(len(examples), bool))


def _pick_round_threshold(low: float, high: float) -> float:
    """Pick a threshold with few significant digits in the middle half of the interval, falling back to ``low``."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _find_best_condition(
    examples: pd.DataFrame, labels: np.ndarray
) -> Condition | None:
    """Return the condition with the highest positive FOIL information gain, or None. Ties go to the earlier column."""
    best, best_gain = None, 1e-9
    for statistic in examples.columns:
        values, inverse = np.unique(examples[statistic].to_numpy(), return_inverse=True)
        cum_rows = np.cumsum(np.bincount(inverse))[:-1]
        cum_pos = np.cumsum(np.bincount(inverse, labels))[:-1]
        for above, n_covered, true_pos in (
            (True, len(labels) - cum_rows, labels.sum() - cum_pos),
            (False, cum_rows, cum_pos),
        ):
            gains = true_pos * np.log2(
                np.maximum(true_pos, 1) / n_covered / labels.mean()
            )
            if gains.max(initial=0) > best_gain:
                i = gains.argmax()
                best = Condition(
                    statistic, above, _pick_round_threshold(*values[i : i + 2].tolist())
                )
                best_gain = gains[i]
    return best


def _grow_rule(
    examples: pd.DataFrame, labels: np.ndarray, max_conditions: int
) -> tuple[Condition, ...]:
    conditions = ()
    while labels.any() and not labels.all() and len(conditions) < max_conditions:
        if (condition := _find_best_condition(examples, labels)) is None:
            break
        conditions = (*conditions, condition)
        covered = _coverage_mask((condition,), examples)
        examples = examples[covered]
        labels = labels[covered]
    return conditions


def _prune_rule(
    conditions: tuple[Condition, ...], examples: pd.DataFrame, labels: np.ndarray
) -> tuple[Condition, ...]:
    """Return the shortest prefix of the rule that maximizes smoothed precision on the held-out examples."""

    def smoothed_precision(prefix: tuple[Condition, ...]) -> float:
        covered = _coverage_mask(prefix, examples)
        return (labels[covered].sum() + 1) / (covered.sum() + 2)

    return max(
        (conditions[: end + 1] for end in range(len(conditions))),
        key=smoothed_precision,
        default=(),
    )


def learn_decision_list(
    examples: pd.DataFrame,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_positives: int = 3,
    max_conditions: int = 4,
    max_rules: int = 32,
) -> DecisionList:
    """Learn rules that predict the boolean ``labels``. ``examples`` must be shuffled, numeric and free of nulls.

    Each rule is grown on two thirds of the remaining examples and pruned on the rest, then the examples it covers
    are removed. Training stops at ``max_rules``, or when no fold yields a rule with at least ``min_positives`` true
    positives and a precision of at least ``min_precision``. No rules are learned unless both classes are present.
    """
    rules = []
    while len(rules) < max_rules:
        for fold in range(_PRUNING_STRIDE):
            is_holdout = np.arange(len(labels)) % _PRUNING_STRIDE == fold
            unpruned = _grow_rule(
                examples[~is_holdout], labels[~is_holdout], max_conditions
            )
            conditions = _prune_rule(unpruned, examples[is_holdout], labels[is_holdout])
            covered = _coverage_mask(conditions, examples)
            true_pos = int(labels[covered].sum())
            false_pos = int((~labels[covered]).sum())
            if conditions and true_pos >= max(
                min_positives, min_precision * (true_pos + false_pos)
            ):
                break
        else:
            break
        rules.append(Rule(conditions, true_pos, false_pos))
        examples = examples[~covered]
        labels = labels[~covered]
    return DecisionList(tuple(rules))
