from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headroom.llm import decontamination
from headroom.llm.decontamination import (
    drop_contaminated,
    flag_contaminated,
    smith_waterman,
)
from headroom.llm.queries import benchmark_leaks
from headroom.llm.texts import tokenize_words
from tests.comparing import make_df, collect_sorted, run_sql
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    make_corpus,
    replace_words,
    make_document_rows,
    edge_case_rows,
    prose,
)

ITEM = prose(24, "item")
OTHER_ITEM = prose(20, "other item")
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def best_alignment_score(item, passage):
    previous_row = [0] * (len(passage) + 1)
    best_score = 0
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    previous_row[j] + (2 if item_word == passage_word else -1),
                    previous_row[j + 1] - 1,
                    row[j] - 1,
                )
            )
        previous_row = row
        best_score = max(best_score, *row)
    return best_score


def embed_passage(passage, seed):
    return f"{prose(30, (seed, 'before'))} {passage} {prose(30, (seed, 'after'))}"


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_reference_implementation(item, passage):
    score, first, last = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == best_alignment_score(item, passage)
        == best_alignment_score(item, passage[first : last + 1])
    )


def test_edited_copy_scores_match_full_document_alignment(spark):
    tokens = ITEM.split()
    copies = [
        replace_words(ITEM, num_replacements, num_replacements)
        for num_replacements in (0, 1, 2, 3, 4, 5, 6, 14, 20)
    ]
    copies += [
        " ".join(tokens[:8] + ["so", "to", "say"] + tokens[8:15] + tokens[17:]),
        " ".join(tokens[:6]),
    ]
    copies += [" ".join(tokens[::-1])]
    rows = make_document_rows(embed_passage(copy, n) for n, copy in enumerate(copies))
    scores = [best_alignment_score(tokens, text.split()) / 48 for _, text, *_ in rows]
    flags = flag_contaminated(
        make_corpus(spark, rows), make_df(spark, BENCHMARK_SCHEMA, [(1, ITEM)])
    )
    assert collect_sorted(flags, "doc_id", "score") == [
        (n, score * (score >= 0.5)) for n, score in enumerate(scores)
    ]
    assert sum(score >= 0.5 for score in scores) == 8


def test_detects_leak_present_in_most_documents(spark):
    leak = replace_words(ITEM, 4, "spread")
    docs = make_corpus(
        spark,
        make_document_rows(embed_passage(leak if n % 5 else "", n) for n in range(500)),
    )
    clean_docs = drop_contaminated(docs, make_df(spark, BENCHMARK_SCHEMA, [(1, ITEM)]))
    assert clean_docs.columns == docs.columns
    assert collect_sorted(clean_docs, "doc_id") == [(n,) for n in range(0, 500, 5)]


def test_aligns_shared_passage_once_and_reports_offsets_per_document(
    spark, monkeypatch
):
    alignment_count = spark.sparkContext.accumulator(0)
    original_align_batch = decontamination._align_batch

    def align_batch_spy(items: pa.Array, passages: pa.Array) -> pa.Array:
        alignment_count.add(len(items))
        return original_align_batch(items, passages)

    monkeypatch.setattr(decontamination, "_align_batch", align_batch_spy)
    shared_passage = f"{prose(200, 'before')} {ITEM} {prose(200, 'after')}"
    docs = make_corpus(
        spark, make_document_rows(f"{prose(n, n)} {shared_passage}" for n in range(50))
    )
    flags = flag_contaminated(docs, make_df(spark, BENCHMARK_SCHEMA, [(1, ITEM)]))
    assert collect_sorted(flags, "doc_id", "first_word", "last_word") == [
        (n, n + 200, n + 223) for n in range(50)
    ]
    assert alignment_count.value == 1


def test_handles_edge_case_documents_and_items(spark):
    items = [
        (1, ITEM),
        (1, ITEM),
        (2, ITEM),
        (None, OTHER_ITEM),
        (3, None),
        (4, ""),
        (5, "One"),
    ]
    reformatted_item = ITEM.encode().upper().decode().replace(" ", ",\n")
    contaminated_rows = (
        make_document_rows(
            [f"{prose(30_000, 'long')} {ITEM}", f"{reformatted_item} {ITEM}"]
        )
        + [(None, OTHER_ITEM, None, None)] * 2
    )
    flags = collect_sorted(
        flag_contaminated(
            make_corpus(spark, contaminated_rows + edge_case_rows()),
            make_df(spark, BENCHMARK_SCHEMA, items),
        )
    )
    assert [row for row in flags if row[1]] == [
        (0, True, 2, 1.0, 1, 30_000, 30_023),
        (1, True, 2, 1.0, 1, 0, 23),
        (None, True, 1, 1.0, None, 0, 19),
        (None, True, 1, 1.0, None, 0, 19),
    ]
    assert [row[1:] for row in flags if not row[1]] == [
        (False, 0, 0.0, None, None, None)
    ] * len(edge_case_rows())


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, ITEM)]), (make_document_rows([ITEM]), [])],
    ids=["no corpus", "no benchmark"],
)
def test_empty_tables(spark, rows, items):
    assert drop_contaminated(
        make_corpus(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items)
    ).count() == len(rows)


def test_benchmark_leaks_flags_sample_documents_containing_an_item(spark, sample_data):
    def load_normalized_texts(query):
        return [
            (key, b" ".join(tokenize_words(text.encode())))
            for key, text in collect_sorted(run_sql(folder, query))
        ]

    folder = sample_data / "sf0.01"
    items = load_normalized_texts("SELECT item_id, text FROM benchmark")
    docs = load_normalized_texts("SELECT doc_id, text FROM documents")
    expected = [
        (doc_id, any(item in text for _, item in items)) for doc_id, text in docs
    ]
    assert (
        collect_sorted(benchmark_leaks(spark, folder), "doc_id", "contaminated")
        == expected
    )
