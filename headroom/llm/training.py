"""Shared training utilities for the learned filters: holdout split, labelled sampling and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, exp, xxhash64

from headroom.llm.rows import deduplicate_by_key, text_or_empty

NEWTON_STEPS = 50


def held_out() -> Column:
    """Return whether `doc_id` is in the holdout test set (one third of all IDs). False for a null ID."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return `doc_id`, full `text` and `label` for a deterministic sample of at most `max_examples` documents.

    Labels other than 0 and 1 are ignored. A duplicated ID yields one example with its highest label.
    """
    valid_df = labels.where(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    deduplicated_df = valid_df.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    sampled_df = deduplicated_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_df), "doc_id"
    )
    return deduplicate_by_key(examples_df, col("doc_id")).select("row.*")


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit logistic regression weights by Newton's method, minimising log loss + `penalty` * ||weights||^2 / 2."""
    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probabilities - labels) + penalty * weights
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
