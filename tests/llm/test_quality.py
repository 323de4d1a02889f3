from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from headroom.llm.quality_ranker import Ranker, drop_low_quality, rank_quality
from headroom.llm.quality_rules import (
    apply_quality_rules,
    fit_sequential_covering,
    learn_quality_rules,
)
from headroom.llm.queries import quality_scores, quality_verdicts, table
from headroom.llm.queries_sql import TEXT_COUNTS_SQL
from headroom.llm.training import held_out, sample_labelled_docs
from tests.comparing import assert_same_rows, make_df, collect_sorted, run_sql
from tests.llm.corpora import (
    LABEL_SCHEMA,
    assert_no_python,
    make_corpus,
    sort_rows,
    make_document_rows,
    edge_case_rows,
    prose,
    text_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Every fourth document is synthetic low-quality text.
ROWS = make_document_rows(
    prose(60 + n, n).replace(" ", " " if n % 4 else " ### ") for n in range(120)
)
LABEL_ROWS = [(n, int(n % 4 > 0), 0) for n in range(60)] + [
    (None, 1, 0),
    (61, None, None),
    (1, 1, 0),
    (777, 0, 0),
]


def test_ranker_recovers_true_weights_from_pairwise_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    left, right = rng.normal(size=(2, 20_000, 3))
    left_wins = (rng.random(20_000) < 1 / (1 + np.exp((right - left) @ true_weights)))[
        :, None
    ]
    assert Ranker.fit(
        np.where(left_wins, left, right), np.where(left_wins, right, left)
    ).weights == pytest.approx(true_weights, abs=0.2)


def test_ranker_rejects_unlabelled_low_quality_docs(spark):
    docs = make_corpus(spark, ROWS + ROWS[-2:])
    filtered = drop_low_quality(docs, make_df(spark, LABEL_SCHEMA, LABEL_ROWS))
    assert filtered.columns == docs.columns
    assert collect_sorted(filtered, "doc_id") == sorted(
        [(n,) for n in range(120) if n % 4] + [(118,), (119,)]
    )


def test_reject_share_sets_quantile_threshold(spark):
    ranked = rank_quality(
        make_corpus(spark, ROWS),
        make_df(spark, LABEL_SCHEMA, LABEL_ROWS),
        reject_share=0.6,
    )
    predictions = [
        predicted for _, predicted in collect_sorted(ranked, "strength", "predicted")
    ]
    assert predictions == sorted(predictions) and 64 <= predictions.count(0) <= 72


def test_edge_case_scores_depend_only_on_text(spark):
    scores = collect_sorted(
        rank_quality(
            make_corpus(spark, ROWS + edge_case_rows()),
            make_df(spark, LABEL_SCHEMA, LABEL_ROWS),
        ),
        "doc_id",
        "score",
    )
    assert len(scores) == len(ROWS + edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[9001] == dict(scores)[9002]
    assert [doc_id for doc_id, score in scores if score == dict(scores)[9006]] == [
        9006,
        9006,
        9007,
        None,
    ]


@pytest.mark.parametrize(
    "rows, marks",
    [([], LABEL_ROWS), (ROWS, []), (ROWS, [(0, 0, 0)])],
    ids=["empty", "none", "one"],
)
def test_rejects_nothing_with_insufficient_training_data(spark, rows, marks):
    docs = make_corpus(spark, rows)
    labels = make_df(spark, LABEL_SCHEMA, marks)
    assert collect_sorted(rank_quality(docs, labels), "score", "predicted") == [
        (0.5, 1)
    ] * len(rows)
    assert learn_quality_rules(docs, labels) == []
    assert collect_sorted(apply_quality_rules(docs, []), "kept") == [(True,)] * len(
        rows
    )


def test_sample_size_is_bounded_with_duplicate_rows(spark):
    labels = make_df(spark, LABEL_SCHEMA, LABEL_ROWS[:60])
    assert (
        sample_labelled_docs(
            make_corpus(spark, ROWS * 3), labels, "quality", 10
        ).count()
        == 10
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_data):
    docs, labels = (
        table(spark, sample_data / "sf0.01", name) for name in ("documents", "labels")
    )
    scores = quality_scores(spark, {"documents": docs, "labels": labels})
    confusion_matrix = Counter(
        collect_sorted(
            scores.where("held_out").join(labels, "doc_id"), "quality", "predicted"
        )
    )
    assert all(
        confusion_matrix[label, label] >= 9 * confusion_matrix[label, 1 - label]
        for label in (0, 1)
    )
    flipped_labels = labels.withColumn(
        "quality", when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    )
    assert_same_rows(
        quality_scores(
            spark,
            {"documents": docs.select("doc_id", "text"), "labels": flipped_labels},
        ),
        scores,
    )


def reference_counts(text):
    tokens = text_words(text)
    lines = [line for line in (text or "").split("\n") if text_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        len(b"".join(tokens).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    texts = [
        "a a a a",
        "a a a",
        "a b c 1 a b c\x01 a b c 0",
        "x\n \n \nx\nx\r\n\nx",
        "<a|b> #1 50% *&$",
        "A b c a b c",
    ]
    rows = make_document_rows(texts) + edge_case_rows()
    result = apply_quality_rules(make_corpus(spark, rows), [])
    assert_no_python(result)
    assert collect_sorted(result, "doc_id", *COUNT_COLUMNS) == sort_rows(
        (row[0], *reference_counts(row[1])) for row in rows
    )


def test_rejected_by_reports_first_matching_rule(spark):
    repeated_text = f"{prose(15, 'a')} x {prose(15, 'a')}"
    texts = [
        prose(49, 1),
        prose(50, 1),
        f"{repeated_text} {prose(29, 2)}",
        f"{repeated_text} {prose(28, 2)}",
        f"# {prose(70, 3)}",
    ]
    result = apply_quality_rules(
        make_corpus(spark, make_document_rows(texts)),
        ["symbol_share > 0", "n_words > 65"],
    )
    assert collect_sorted(result, "doc_id", "base_failed", "kept", "rejected_by") == [
        (0, True, False, "n_words < 50"),
        (1, False, True, None),
        (2, False, True, None),
        (3, True, False, "100 * n_repeat_words > 50 * n_words"),
        (4, False, False, "symbol_share > 0"),
    ]


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(2)
    features = dict(zip("abcd", rng.random((4, 4000))))
    is_bad = ((features["a"] > 0.6) & (features["b"] <= 0.5)) | (features["c"] > 0.9)
    rules = fit_sequential_covering(features, is_bad ^ (rng.random(4000) < 0.03))
    matched = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (matched == is_bad).mean() > 0.99
    assert len(rules) <= 3 and sum(map(len, rules)) <= 7


def test_rule_report_matches_reference_sql_and_predicts_held_out_labels(
    spark, sample_data
):
    folder = sample_data / "sf0.01"
    report = quality_verdicts(spark, folder)
    assert_same_rows(
        report.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        run_sql(folder, TEXT_COUNTS_SQL),
    )
    held_out_docs = report.where(held_out() & ~col("base_failed")).join(
        table(spark, folder, "labels"), "doc_id"
    )
    confusion_matrix = Counter(collect_sorted(held_out_docs, "quality", "kept"))
    assert all(
        confusion_matrix[label, label] > 9 * confusion_matrix[label, 1 - label]
        for label in (0, 1)
    )
