from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, when

from headroom.llm.queries import table, toxicity_scores
from headroom.llm.toxicity import fit_toxicity, score_toxicity
from headroom.llm.training import held_out
from tests.comparing import assert_same_rows, make_df, collect_sorted
from tests.llm.corpora import (
    LABEL_SCHEMA,
    make_corpus,
    make_document_rows,
    edge_case_rows,
    prose,
    words,
)

# Made-up words that stand in for insults.
INSULTS = ("grmblx", "snarkwit", "plonkerz", "drivelt")


def make_toxic_text(n_words, seed):
    tokens = words(n_words, seed)
    rng = Random(str(seed))
    tokens[::20] = rng.choices(INSULTS, k=len(tokens[::20]))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rows = (
        make_document_rows(
            prose(120, n) if n % 5 else make_toxic_text(120, n) for n in range(200)
        )
        + edge_case_rows()
    )
    label_rows = [(n, 1, int(n % 5 == 0)) for n in range(200)] + [
        (9001, 1, 0),
        (9006, 1, 0),
        (9002, 1, None),
        (None, 1, 1),
    ]
    return fit_toxicity(
        make_corpus(spark, rows), make_df(spark, LABEL_SCHEMA, label_rows)
    )


def test_toxic_dictionary_improves_compression_only_on_toxic_windows(model):
    savings = model.dictionaries.savings(
        f"{prose(300, 'calm')} {make_toxic_text(100, 'rant')}".encode()
    )
    assert not savings[:8].any() and savings[-4:].sum() > 0


def test_scores_unseen_texts_in_full_and_ignores_case(spark, model):
    texts = [
        prose(150, "new"),
        make_toxic_text(150, "new"),
        make_toxic_text(150, "loud").upper(),
    ]
    texts.append(f"{prose(3000, 'long')} {make_toxic_text(100, 'end')}")
    scores = collect_sorted(
        score_toxicity(make_corpus(spark, make_document_rows(texts)), model),
        "doc_id",
        "predicted",
        "score",
    )
    assert [predicted for _, predicted, _ in scores[:3]] == [0, 1, 1]
    assert scores[3][2] > 10 * scores[0][2]


def test_detects_toxic_passage_in_long_benign_text(spark, model):
    prefix = prose(20_000, "before")
    suffix = prose(20_000, "after")
    toxic_text = make_toxic_text(400, "rant")
    texts = [
        f"{prefix} {suffix}",
        f"{toxic_text} {suffix}",
        f"{prefix} {toxic_text} {suffix}",
        f"{prefix} {toxic_text}",
    ]
    scored = score_toxicity(make_corpus(spark, make_document_rows(texts)), model)
    assert collect_sorted(scored, "doc_id", "predicted") == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_edge_case_rows_are_not_flagged(spark, model):
    scored = score_toxicity(make_corpus(spark, edge_case_rows()), model)
    assert collect_sorted(
        scored.where("score BETWEEN 0 AND 0.1"), "predicted", "key"
    ) == [(0, "mine")] * len(edge_case_rows())


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_flags_nothing_without_labels(spark, rows):
    scores = toxicity_scores(
        spark,
        {
            "documents": make_corpus(spark, rows),
            "labels": make_df(spark, LABEL_SCHEMA, []),
        },
    )
    assert collect_sorted(scores, "score", "predicted") == [(0.5, 0)] * len(rows)


def test_predicts_held_out_labels_without_leakage(spark, sample_data):
    docs, labels = (
        table(spark, sample_data / "sf0.1", name) for name in ("documents", "labels")
    )
    scores = toxicity_scores(spark, {"documents": docs, "labels": labels})
    confusion_matrix = Counter(
        collect_sorted(
            scores.where("held_out").join(labels, "doc_id"), "toxic", "predicted"
        )
    )
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] >= 9 * confusion_matrix[0, 1]
    )
    flipped_labels = labels.withColumn(
        "toxic", when(held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    assert_same_rows(
        toxicity_scores(
            spark,
            {"documents": docs.select("doc_id", "text"), "labels": flipped_labels},
        ),
        scores,
    )
