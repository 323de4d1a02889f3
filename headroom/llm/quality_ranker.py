"""Quality classifier trained on pairwise preferences: Bradley-Terry strengths thresholded at a corpus quantile."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor

from headroom.llm.rows import row_key, exclude_by_row_key
from headroom.llm.texts import apply_text_udf
from headroom.llm.training import fit_logistic, sample_labelled_docs, sigmoid
from headroom.sources.workspace import materialize

MAX_EXAMPLES = 20_000
PAIRS_PER_EXAMPLE = 4
PENALTY_PER_PAIR = 1e-3
QUANTILES = 1000
# Strengths are clipped and binned so that the histogram stays small regardless of corpus size.
STRENGTH_LIMIT, STRENGTH_STEP = 100.0, 0.01

# Character classes whose relative frequencies are used as features.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>^~=_+@\\/{}[]",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in char_class for char_class in _CHAR_CLASSES] for byte in range(256)],
    float,
)


def text_features(text: bytes) -> np.ndarray:
    """Compute language-agnostic features over the whole text. All features are 0 for empty text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_words = max(1, len(words))
    char_ratios = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _BYTE_CLASS_MATRIX
        / max(1, len(text))
    )
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_duplicate_bigrams = len(words[1:]) - len(set(zip(words, words[1:])))
    ratios = np.array(
        [
            *char_ratios,
            np.count_nonzero(word_lengths <= 3) / n_words,
            (len(words) - len(set(words))) / n_words,
            n_duplicate_bigrams / n_words,
            (len(lines) - len(set(lines))) / max(1, len(lines)),
        ]
    )
    return np.concatenate(
        [ratios, np.sqrt(ratios), np.log1p([len(words), word_lengths.sum() / n_words])]
    )


@dataclass(frozen=True)
class Ranker:
    """Bradley-Terry model: text A is preferred to text B with probability sigmoid(strength(A) - strength(B))."""

    weights: np.ndarray

    @classmethod
    def fit(cls, preferred: np.ndarray, rejected: np.ndarray) -> Ranker:
        """Minimise logistic loss on the differences of paired `text_features`. Without pairs, all texts tie."""
        differences = preferred - rejected
        n_pairs = max(1, len(differences))
        # The floor on the scale prevents low-variance features from getting huge weights.
        scale = np.sqrt((differences**2).sum(axis=0) / n_pairs) + 0.02
        return cls(
            fit_logistic(
                differences / scale,
                np.ones(len(differences)),
                PENALTY_PER_PAIR * n_pairs,
            )
            / scale
        )

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return np.clip(features @ self.weights, -STRENGTH_LIMIT, STRENGTH_LIMIT)

    def strength(self) -> Column:
        return apply_text_udf(
            lambda text: self.strengths(text_features(text)), "double"
        )


def rank_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return one row per document with `doc_id`, its row `key`, `strength`, `score` and `predicted`.

    `labels` has `doc_id` and `quality` (0 or 1). From a sample of at most `max_examples` labelled documents,
    each positive example is paired with a few negatives, and a `Ranker` is fitted to those pairs. The
    threshold is the `reject_share` quantile of all document strengths or, by default, the quantile that best
    separates the examples. `score` is the probability of being preferred to a document at the threshold, and
    `predicted` is 1 when `score` is at least 0.5.

    Only the text is scored, so identical texts get the same score and prediction, and null text is
    treated as empty. Unless the sample contains both classes, every document scores 0.5 and is kept.
    """
    sample_df = sample_labelled_docs(docs, labels, "quality", max_examples)
    examples = sorted(
        sample_df.select(
            "doc_id", "label", apply_text_udf(text_features, "array<double>")
        ).collect()
    )
    features = np.array([row[2] for row in examples]).reshape(
        -1, len(text_features(b""))
    )
    is_positive = np.array([row.label for row in examples], bool)
    ranker = Ranker.fit(
        *_sample_preference_pairs(features[is_positive], features[~is_positive])
    )

    ranked_df = materialize(
        docs.select(
            "doc_id", row_key().alias("key"), ranker.strength().alias("strength")
        )
    )
    if reject_share is None:
        candidates = _compute_quantile_thresholds(
            ranked_df, np.linspace(0, 1, QUANTILES + 1)
        )
        threshold = _select_best_threshold(
            candidates, ranker.strengths(features), is_positive
        )
    else:
        threshold = _compute_quantile_thresholds(ranked_df, np.array([reject_share]))[0]
    scored_df = ranked_df.withColumn(
        "score", sigmoid(col("strength") - float(threshold))
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Drop the documents that `rank_quality` rejects, leaving the remaining rows unchanged."""
    return exclude_by_row_key(
        docs,
        rank_quality(docs, labels, reject_share, max_examples).where("predicted = 0"),
    )


def _sample_preference_pairs(
    positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a few pairs per example instead of the full cross product. Every example is used at least once."""
    if not (len(positives) and len(negatives)):
        return positives[:0], negatives[:0]
    rng = np.random.default_rng(0)
    n_pairs = PAIRS_PER_EXAMPLE * max(len(positives), len(negatives))
    return (
        positives[rng.permutation(n_pairs) % len(positives)],
        negatives[rng.permutation(n_pairs) % len(negatives)],
    )


def _compute_quantile_thresholds(
    ranked_df: DataFrame, quantiles: np.ndarray
) -> np.ndarray:
    """Return a threshold per quantile with at most that fraction of strengths below it, midway between non-empty bins."""
    histogram = (
        ranked_df.groupBy(floor(col("strength") / STRENGTH_STEP)).count().collect()
    )
    bins, counts = np.array(sorted(histogram) or [(0, 1)]).T
    thresholds = (
        np.concatenate([bins[:1], (bins[:-1] + 1 + bins[1:]) / 2]) * STRENGTH_STEP
    )
    return thresholds[
        np.searchsorted(
            np.cumsum(counts) - counts, quantiles * counts.sum(), side="right"
        )
        - 1
    ]


def _select_best_threshold(
    candidates: np.ndarray, strengths: np.ndarray, is_positive: np.ndarray
) -> float:
    """Return the candidate that misclassifies the fewest examples, breaking ties by the largest margin."""
    positives = np.sort(strengths[is_positive])
    negatives = np.sort(strengths[~is_positive])
    errors = (
        np.searchsorted(positives, candidates)
        + len(negatives)
        - np.searchsorted(negatives, candidates)
    )
    best_candidates = candidates[errors == errors.min()]
    return max(
        best_candidates,
        key=lambda threshold: np.abs(strengths - threshold).min(initial=np.inf),
    )
