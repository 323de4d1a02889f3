"""Compression-based toxicity classifier: toxic text compresses better with a toxic dictionary than a non-toxic one."""

from __future__ import annotations

import math
import zlib
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    row_number,
    when,
)

from headroom.llm.texts import (
    sliding_uint64,
    hash_ngrams,
    hash_words,
    apply_text_udf,
    tokenize_words,
    sorted_unique,
)
from headroom.llm.training import fit_logistic, sample_labelled_docs, sigmoid
from headroom.sources.workspace import materialize

MAX_EXAMPLES = 10_000
NUM_FOLDS = 3
DEDUP_SHINGLE_WORDS = 12

FRAGMENT_BYTES = 5
MAX_CANDIDATES = 4096
LEAST_RATE_RATIO = 60
LEAST_EVIDENCE, LEAST_NEW_EVIDENCE = 9.0, 3.0
EXPLAINED_DISCOUNT = 0.8

WINDOW_BYTES = 240
PASSAGE_WINDOWS, SECTION_WINDOWS = 4, 16
# Zstandard stores a window uncompressed unless it saves several bytes. This padding guarantees that saving.
_COMPRESSIBLE_TAIL = bytes(32)


def encode_with_checksums(text: bytes) -> bytes:
    """Tokenize the text and append a two-byte checksum to each word.

    The compressor matches only short byte sequences. The checksum lets a match distinguish a whole word
    from others with the same suffix, while sequences inside the word still match its stem.
    """
    words = tokenize_words(text)
    encoded = np.frombuffer(b" " + b"   ".join([*words, b""]), np.uint8).copy()
    word_ends = np.flatnonzero(encoded == ord(" "))[1::3]
    checksums = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) | 0x8080
    encoded[word_ends], encoded[word_ends + 1] = checksums >> 8, checksums
    return encoded.tobytes()


@dataclass(frozen=True)
class Dictionaries:
    """Raw contents of the non-toxic (`ordinary`) and toxic Zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    def __getstate__(self) -> dict[str, bytes]:
        """Exclude the cached compressors, which cannot be pickled. Each task builds its own."""
        return asdict(self)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        # These parameters disable literal compression, so every match is reflected in the output size.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST,
            target_length=1,
            min_match=FRAGMENT_BYTES,
            hash_log=17,
            window_log=17,
        )
        compressors = []
        for content in (self.ordinary, self.toxic):
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )
        return compressors

    def savings(self, text: bytes) -> np.ndarray:
        """Return the bytes saved by the toxic dictionary over the non-toxic one for each window of the full text."""
        compress_ordinary, compress_toxic = (
            compressor.compress for compressor in self._compressors
        )
        data = encode_with_checksums(text)
        width = WINDOW_BYTES + FRAGMENT_BYTES - 1
        windows = (
            data[start : start + width] + _COMPRESSIBLE_TAIL
            for start in range(0, len(data), WINDOW_BYTES)
        )
        return np.array(
            [
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            ]
        )

    def signals(self, text: bytes) -> np.ndarray:
        """Return the feature vector: an intercept and the peak savings over any section and any passage.

        Averaging over the whole text would let enough non-toxic content mask any toxic passage.
        """
        savings = np.maximum(self.savings(text), 0)
        section_max, passage_max = (
            np.convolve(savings, np.ones(width)).max()
            for width in (SECTION_WINDOWS, PASSAGE_WINDOWS)
        )
        return np.sqrt(
            [
                1,
                section_max / (min(len(savings), SECTION_WINDOWS) + 1),
                passage_max / (2 * PASSAGE_WINDOWS),
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A dictionary pair and the logistic regression weights that map its features to toxicity log-odds."""

    dictionaries: Dictionaries
    weights: np.ndarray

    def log_odds(self) -> Column:
        return apply_text_udf(
            lambda text: self.dictionaries.signals(text) @ self.weights, "double"
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on at most `max_examples` labelled documents. `labels` has `doc_id` and `toxic` (0 or 1).

    Toxic text consists mostly of ordinary words, so dictionaries of frequent fragments would differ
    only by noise. Each dictionary is instead built from the discriminative fragments for its label.
    The weights are calibrated on out-of-fold features. Unless both labels are present, the
    dictionaries contain no fragments and all texts get the same score.
    """
    examples_df = _deduplicate_examples(
        sample_labelled_docs(docs, labels, "toxic", max_examples)
    )
    *fold_dictionaries, final_dictionaries = _train_dictionaries(examples_df)
    rows = []
    for fold, dictionaries in enumerate(fold_dictionaries):
        holdout_df = examples_df.where(col("fold") == fold)
        rows += sorted(
            holdout_df.select(
                "label", apply_text_udf(dictionaries.signals, "array<double>")
            ).collect()
        )
    features = np.array([row[1] for row in rows]).reshape(-1, 3)
    return ToxicityModel(
        final_dictionaries,
        fit_logistic(features, np.array([row.label for row in rows]), penalty=0.02),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score` (the calibrated toxicity probability) and `predicted` (1 if `score >= threshold`, else 0).

    The full text is the only input, and a long text is scored by its most toxic few hundred words. Null
    or empty text scores the same as text with no dictionary matches. Rows are scored independently, so
    duplicates get equal scores and no shuffle is needed.
    """
    scored_df = docs.withColumn("score", sigmoid(model.log_odds()))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Keep one example per near-duplicate cluster and label, so shared wording is not mistaken for signal."""

    def compute_minhash(text: bytes) -> int:
        word_hashes = hash_words(tokenize_words(text))
        return (
            hash_ngrams(word_hashes, min(DEDUP_SHINGLE_WORDS, len(word_hashes)))
            .view(np.int64)
            .min()
        )

    dedup_window = Window.partitionBy("family", "label").orderBy("doc_id")
    ranked_df = sample_df.withColumn("family", apply_text_udf(compute_minhash, "long"))
    ranked_df = ranked_df.withColumn("nth", row_number().over(dedup_window))
    return materialize(
        ranked_df.where("nth = 1").select(
            "label", pmod("family", lit(NUM_FOLDS)).alias("fold"), "text"
        )
    )


def _extract_fragments(text: bytes) -> np.ndarray:
    """Return the distinct byte n-grams of the checksum-encoded text, packed as integers."""
    return sorted_unique(
        sliding_uint64(encode_with_checksums(text))[:-FRAGMENT_BYTES]
        & (256**FRAGMENT_BYTES - 1)
    ).view(np.int64)


def _train_dictionaries(examples_df: DataFrame) -> list[Dictionaries]:
    """Train one dictionary pair per held-out fold, followed by a final pair trained on all folds."""
    candidates, scores = _find_discriminative_fragments(examples_df)
    candidate_bitmap = apply_text_udf(
        lambda text: np.packbits(
            np.isin(candidates, _extract_fragments(text), True)
        ).tobytes(),
        "binary",
    )
    rows = sorted(
        examples_df.select("label", "fold", candidate_bitmap.alias("holds")).collect()
    )
    candidates_by_doc = [
        np.flatnonzero(np.unpackbits(np.frombuffer(row.holds, np.uint8)))
        for row in rows
    ]

    def build_dictionary(holdout_fold: int, label: int) -> bytes:
        train_candidates = [
            indices
            for indices, row in zip(candidates_by_doc, rows)
            if row.label == label and row.fold != holdout_fold
        ]
        selected = candidates[
            _select_fragments(train_candidates, scores[:, holdout_fold, label])
        ]
        fragments = b"\n".join(
            int(fragment).to_bytes(FRAGMENT_BYTES, "little")
            for fragment in selected[::-1]
        )
        # Pad both ends: Zstandard sizes its tables by dictionary length and does not index the trailing bytes.
        return (fragments + b"\n" * 16).rjust(8 * MAX_CANDIDATES, b"\n")

    return [
        Dictionaries(
            build_dictionary(holdout_fold, 0), build_dictionary(holdout_fold, 1)
        )
        for holdout_fold in range(NUM_FOLDS + 1)
    ]


def _find_discriminative_fragments(
    examples_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative fragments and their scores, indexed by fragment, held-out fold and label."""
    groups = [(fold, label) for fold in range(NUM_FOLDS) for label in (0, 1)]
    totals = (
        examples_df.groupBy("fold", "label").agg(F.sum(octet_length("text"))).collect()
    )
    sizes = dict.fromkeys(groups, 1) | {
        (fold, label): size + 1 for fold, label, size in totals
    }
    counts_df = (
        examples_df.select(
            "fold",
            "label",
            explode(apply_text_udf(_extract_fragments, "array<long>")).alias(
                "fragment"
            ),
        )
        .groupBy("fragment")
        .agg(
            *(
                expr(f"count_if(fold = {fold} AND label = {label}) AS n_{fold}_{label}")
                for fold, label in groups
            )
        )
    )

    def score_fragment(holdout_fold: int, label: int) -> Column:
        """Return the log-likelihood ratio against equal frequency under both labels, or 0 if below the thresholds."""
        train_folds = [fold for fold in range(NUM_FOLDS) if fold != holdout_fold]
        n_label, n_other = (
            sum(col(f"n_{fold}_{class_id}") for fold in train_folds)
            for class_id in (label, 1 - label)
        )
        prior = sum(sizes[fold, label] for fold in train_folds) / sum(
            sizes[fold, 0] + sizes[fold, 1] for fold in train_folds
        )
        n_log_n = [
            count * log(greatest(count, lit(1)))
            for count in (n_label, n_other, n_label + n_other)
        ]
        llr = (
            n_log_n[0]
            + n_log_n[1]
            - n_log_n[2]
            - n_label * math.log(prior)
            - n_other * math.log(1 - prior)
        )
        is_discriminative = n_label / prior >= LEAST_RATE_RATIO * n_other / (1 - prior)
        return when(is_discriminative & (llr >= LEAST_EVIDENCE), llr).otherwise(0.0)

    scores = array(
        *(
            score_fragment(holdout_fold, label)
            for holdout_fold in range(NUM_FOLDS + 1)
            for label in (0, 1)
        )
    )
    scored_df = counts_df.select("fragment", scores.alias("evidence")).withColumn(
        "best", array_max("evidence")
    )
    rows = [
        row
        for row in scored_df.orderBy(desc("best"), "fragment").take(MAX_CANDIDATES)
        if row.best
    ]
    fragments = np.array([row.fragment for row in rows], np.int64)
    return fragments, np.array([row.evidence for row in rows]).reshape(
        -1, NUM_FOLDS + 1, 2
    )


def _select_fragments(
    candidates_by_doc: list[np.ndarray], scores: np.ndarray
) -> list[int]:
    """Select candidates greedily, down-weighting a document for each selected fragment it contains."""
    doc_indices = np.repeat(
        np.arange(len(candidates_by_doc)),
        [len(indices) for indices in candidates_by_doc],
    )
    candidate_indices = np.concatenate([np.empty(0, int), *candidates_by_doc])
    score_per_occurrence = scores / np.maximum(
        1, np.bincount(candidate_indices, minlength=len(scores))
    )
    doc_weights = np.ones(len(candidates_by_doc))
    selected = []
    while True:
        gains = score_per_occurrence * np.bincount(
            candidate_indices, doc_weights[doc_indices], len(scores)
        )
        if gains.max(initial=0) < LEAST_NEW_EVIDENCE:
            return selected
        selected.append(best := gains.argmax())
        score_per_occurrence[best] = 0
        doc_weights[doc_indices[candidate_indices == best]] *= EXPLAINED_DISCOUNT
