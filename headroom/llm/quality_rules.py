"""Interpretable quality rules: a decision list learned by sequential covering and run as one CASE expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, isnull, when, xxhash64

from headroom.llm.rows import pack_columns, unpack_columns, text_or_empty
from headroom.llm.text_statistics import RATIOS, ratio_columns, text_counts
from headroom.llm.training import sample_labelled_docs

MAX_EXAMPLES = 20_000
FEATURES = (*RATIOS, "n_words")
# Rejection conditions that are evaluated before any learned rule.
BASE_RULES = ("n_words < 50", "100 * n_repeat_words > 50 * n_words")
MIN_PRECISION = 0.7
MIN_COVERAGE = 0.002

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold!r}"

    def holds(self, examples: Examples) -> np.ndarray:
        return (examples[self.feature] > self.threshold) == self.is_above


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[str]:
    """Learn SQL predicates on text statistics that flag low-quality documents, most useful first.

    `labels` has `doc_id` and `quality` (0 or 1). The rules are fitted to at most `max_examples` labelled
    documents, excluding those the base rules already reject. Returns no rules unless both classes are present.
    """
    sample_df = _with_text_statistics(
        sample_labelled_docs(docs, labels, "quality", max_examples)
    ).where(~col("base_failed"))
    rows = sorted(
        sample_df.select(xxhash64("row.doc_id"), "row.label", *FEATURES).collect()
    )
    examples = {
        feature: np.array([row[feature] for row in rows], float) for feature in FEATURES
    }
    rules = fit_sequential_covering(
        examples, np.array([row.label == 0 for row in rows], bool)
    )
    return [" AND ".join(map(str, rule)) for rule in rules]


def apply_quality_rules(docs: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Add text statistics, `base_failed`, `rejected_by` and `kept` to `docs`.

    `rejected_by` is the first matching rule, checking the base rules before `rules`. A document is kept
    if no rule matches. Null or empty text has counts of 0 and fails the base rules. Rows are evaluated
    independently, so duplicates get the same result and no shuffle is needed.
    """
    evaluated_df = _with_text_statistics(docs).withColumn(
        "rejected_by", _first_matching_rule([*BASE_RULES, *rules])
    )
    evaluated_df = evaluated_df.withColumn("kept", isnull("rejected_by"))
    return unpack_columns(evaluated_df, *evaluated_df.columns[1:])


def _with_text_statistics(docs: DataFrame) -> DataFrame:
    # Use a generator (`inline`) so that downstream filters and projections do not each recompute the counts.
    counts_df = pack_columns(docs, text=text_or_empty()).select(
        "row", inline(array(text_counts(col("text"))))
    )
    return counts_df.withColumns(
        {**ratio_columns(), "base_failed": _first_matching_rule(BASE_RULES).isNotNull()}
    )


def _first_matching_rule(rules: Sequence[str]) -> Column:
    return reduce(
        lambda case_expr, rule: case_expr.when(expr(rule), rule),
        rules[1:],
        when(expr(rules[0]), rules[0]),
    )


def fit_sequential_covering(
    examples: Examples, is_bad: np.ndarray
) -> list[list[Condition]]:
    """Learn rules by sequential covering: add one conjunction at a time and remove the examples it covers.

    Each rule is grown on two thirds of the remaining examples, stratified by label, and pruned on the rest.
    Training stops at the first rule that falls below the minimum precision or coverage.
    """
    remaining, rules = np.ones(len(is_bad), bool), []
    while True:
        rank_in_class = np.where(
            is_bad, np.cumsum(remaining & is_bad), np.cumsum(remaining & ~is_bad)
        )
        prune_mask = remaining & (rank_in_class % 3 == 0)
        if not (unpruned_rule := _grow_rule(examples, is_bad, remaining & ~prune_mask)):
            return rules
        rule = _prune_rule(unpruned_rule, examples, is_bad, prune_mask)
        matched = remaining & _evaluate_rule(rule, examples)
        true_positives = np.count_nonzero(matched & is_bad)
        if true_positives < max(
            MIN_COVERAGE * len(is_bad), MIN_PRECISION * np.count_nonzero(matched)
        ):
            return rules
        rules.append(rule)
        remaining &= ~matched


def _evaluate_rule(rule: Sequence[Condition], examples: Examples) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(examples) for condition in rule])


def _grow_rule(
    examples: Examples, is_bad: np.ndarray, matched: np.ndarray
) -> list[Condition]:
    """Greedily add the condition with the highest information gain until there are no false positives or no gain."""
    rule = []
    while (matched & is_bad).any() and (matched & ~is_bad).any():
        candidates = [
            candidate
            for feature, values in examples.items()
            for candidate in _find_best_thresholds(
                feature, values[matched], is_bad[matched]
            )
        ]
        gain, _, condition = max(
            candidates, key=lambda candidate: candidate[:2], default=(0, 0, None)
        )
        if gain <= 1e-9:
            break
        rule.append(condition)
        matched = matched & condition.holds(examples)
    return rule


def _find_best_thresholds(
    feature: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best upper and lower bound on a feature, each as (gain, normalised margin, condition)."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    n_bad_below = np.cumsum(np.bincount(value_indices, is_bad))[:-1]
    n_below = np.cumsum(np.bincount(value_indices))[:-1]
    candidates = []
    for is_above, n_bad, n_total in (
        (False, n_bad_below, n_below),
        (True, is_bad.sum() - n_bad_below, len(values) - n_below),
    ):
        gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_total / is_bad.mean())
        low, high = unique_values[gains.argmax() :][:2]
        candidates.append(
            (
                gains.max(),
                (high - low) / values.std(),
                Condition(feature, is_above, _round_midpoint(low, high)),
            )
        )
    return candidates


def _round_midpoint(low: float, high: float) -> float:
    """Return a value near the midpoint of `low` and `high` with as few decimal places as possible."""
    midpoint = float(low + high) / 2
    candidates = (round(midpoint, digits) for digits in range(17))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 10 and value < high
        ),
        float(low),
    )


def _prune_rule(
    rule: list[Condition],
    examples: Examples,
    is_bad: np.ndarray,
    prune_mask: np.ndarray,
) -> list[Condition]:
    """Drop trailing conditions unless they remove more false positives than true positives on the pruning set."""

    def score_prefix(length: int) -> int:
        matched = prune_mask & _evaluate_rule(rule[:length], examples)
        return np.count_nonzero(matched & is_bad) - np.count_nonzero(matched & ~is_bad)

    return rule[: max(range(1, len(rule) + 1), key=score_prefix)]
