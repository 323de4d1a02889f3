from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from headroom.sources.workspace import materialize
from tests.comparing import make_df, collect_sorted
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    LABEL_SCHEMA,
    make_corpus,
    replace_words,
    make_document_rows,
    edge_case_rows,
    prose,
    count_text_shuffles,
    text_words,
)

BENCHMARK_ITEM = prose(30, "item")
CLEAN_DOCS = make_document_rows(prose(100, n) for n in range(90))
LOW_QUALITY_DOCS = make_document_rows(
    (prose(100, -n).replace(" ", " ### ") for n in range(1, 21)), 100
)
DUPLICATE_DOCS = make_document_rows(
    [CLEAN_DOCS[0][1], replace_words(CLEAN_DOCS[1][1], 1, "copy")], 200
)
CONTAMINATED_DOCS = make_document_rows(
    [
        f"{prose(70, 'leak')} {BENCHMARK_ITEM}",
        f"{replace_words(BENCHMARK_ITEM, 3, 'edit')} {prose(70, 'other leak')}",
    ],
    300,
)
LABEL_ROWS = [(n, 1, 0) for n in range(40)] + [(n, 0, 0) for n in range(100, 110)]


def write(spark, folder, rows, label_rows):
    docs = make_corpus(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, LABEL_SCHEMA, label_rows).write.parquet(f"{folder}/labels.parquet")
    make_df(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_transforms_corpus_with_one_text_shuffle(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    folder = write(
        spark,
        tmp_path,
        CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        LABEL_ROWS,
    )
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, stage_dfs[-1], folder)
        assert count_text_shuffles(result) == 1
        stage_dfs.append(materialize(result))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    _, filtered, deduplicated, decontaminated, mixed, sharded = (
        collect_sorted(df, "doc_id", "text", "lang", "source") for df in stage_dfs
    )
    assert (filtered, deduplicated, decontaminated) == (
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS,
    )
    words_per_source = Counter(
        source for _, text, _, source in mixed for _ in text_words(text)
    )
    assert words_per_source == {"s0": 5625, "s1": 2250, "s2": 1125}
    assert sharded == mixed
    assert collect_sorted(stage_dfs[-1].select("shard").distinct()) == [
        (shard,) for shard in range(16)
    ]


@pytest.mark.parametrize(
    "rows, n_words", [([], 0), (edge_case_rows(), 40_216)], ids=["empty", "odd"]
)
def test_pipeline_handles_empty_and_edge_case_corpora(spark, tmp_path, rows, n_words):
    result = collect_sorted(
        corpus_pipeline.run(spark, write(spark, tmp_path, rows, [])),
        "text",
        "n_chars",
        "key",
        "shard",
    )
    assert sum(len(text_words(text)) for text, *_ in result) == n_words
    assert all(
        n_chars == len(text) and key == "mine" and 0 <= shard < 16
        for text, n_chars, key, shard in result
    )
