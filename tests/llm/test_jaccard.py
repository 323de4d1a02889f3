from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import explode

from headroom.llm import jaccard_links
from headroom.llm.components import find_components
from headroom.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from headroom.llm.queries import near_duplicate_classes
from headroom.llm.queries_sql import NEAR_DUPLICATE_CLASSES_SQL
from tests.comparing import assert_same_rows, make_df, collect_sorted, run_sql
from tests.llm.corpora import (
    make_corpus,
    replace_words,
    sort_rows,
    make_document_rows,
    edge_case_rows,
    prose,
    words,
)


def brute_force(rows, shingle_words=5, percent=75):
    """Return (doc_id, n_shingles, component_id, n_links) for each row by comparing all pairs."""
    shingle_sets = []
    for _, text, *_ in rows:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[i : i + shingle_words])
                for i in range(max(1, len(tokens) - shingle_words + 1))
            }
            - {()}
        )
    components = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            for i in (merged := components[left] | components[right]):
                components[i] = merged
    component_ids = [
        sort_rows((rows[i][0],) for i in component)[0][0] for component in components
    ]
    return sort_rows(
        zip(
            (row[0] for row in rows), map(len, shingle_sets), component_ids, link_counts
        )
    )


def make_near_duplicate_clusters():
    """Build rows with near-duplicates around the threshold, a long chain, and unrelated texts sharing a passage."""
    texts = []
    chain = words(400, "chain")
    passage = prose(40, "passage")
    for cluster in range(6):
        base = prose(30 + 25 * cluster, cluster)
        texts += [
            base,
            base.upper(),
            base.replace(" ", "\n"),
            *(replace_words(base, n % 6, (cluster, n)) for n in range(12)),
        ]
    texts += [" ".join(chain[start : start + 80]) for start in range(0, 320, 8)]
    texts += [f"{passage} {prose(length, ('own', length))}" for length in range(1, 25)]
    texts += [
        "a b",
        "A  B",
        "a b c",
        "a b c d e",
        "a b c d e f",
        "x x x x x x",
        "x x x x x",
        "É",
        "é",
    ]
    Random(1).shuffle(texts)
    return make_document_rows(texts)


@pytest.mark.parametrize(
    "sizes", [{}, {"block_bytes": 30_000, "lane_texts": 4}], ids=["usual", "tiny tiles"]
)
def test_clusters_and_link_counts_match_brute_force(spark, sizes):
    rows = (
        make_near_duplicate_clusters()
        + edge_case_rows()
        + make_document_rows([prose(400, "hot")] * 40, 5000)
    )
    clusters = cluster_near_duplicates(
        make_corpus(spark, rows), count_links=True, **sizes
    )
    assert collect_sorted(
        clusters, "doc_id", "n_shingles", "component_id", "n_links"
    ) == brute_force(rows)


@pytest.mark.parametrize("count_links", [False, True])
def test_large_cluster_preserves_links_across_distant_lanes(spark, count_links):
    base = prose(120, "crowd")
    outliers = [replace_words(base, 5, ("far", n)) for n in range(25)]
    texts = (
        [replace_words(base, 1, n) for n in range(150)]
        + outliers
        + [replace_words(text, 1, text) for text in outliers]
    )
    rows = make_document_rows(
        texts + texts[:5] + [replace_words(base, 2, ("near", n)) for n in range(20)]
    )
    clusters = cluster_near_duplicates(
        make_corpus(spark, rows), count_links=count_links, lane_texts=8
    )
    assert collect_sorted(clusters.drop("key", "is_representative")) == [
        row[: 3 + count_links] for row in brute_force(rows)
    ]


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    original_verify = jaccard_links._verify
    candidate_counts = []

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.select(explode("facing")).count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard_links, "_verify", verify_spy)
    rows = make_document_rows(
        replace_words(prose(100, "family"), 1, n) for n in range(2000)
    )
    clusters = cluster_near_duplicates(
        make_corpus(spark, rows), count_links=True, lane_texts=16
    )
    assert set(collect_sorted(clusters, "component_id", "n_links")) == {(0, 1999)}
    assert sum(candidate_counts) < len(rows)


def test_custom_shingle_size_and_threshold_on_small_vocabulary(spark):
    rng = Random(3)
    rows = make_document_rows(
        " ".join(rng.choices("abcd", k=rng.randint(0, 14))) for _ in range(200)
    )
    clusters = cluster_near_duplicates(
        make_corpus(spark, rows),
        shingle_words=2,
        percent=60,
        count_links=True,
        lane_texts=16,
    )
    assert collect_sorted(
        clusters, "doc_id", "n_shingles", "component_id", "n_links"
    ) == brute_force(rows, 2, 60)


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    seven_words = prose(7, "edge")
    docs = make_corpus(
        spark,
        make_document_rows([f"{seven_words} x", seven_words, f"{seven_words} y z"])
        + edge_case_rows(),
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[0] for row in collect_sorted(deduplicated, "doc_id")] == [
        -5,
        0,
        2,
        9001,
        9002,
        9003,
        9004,
        9005,
        9006,
        9007,
        None,
    ]


def test_empty_corpus_has_no_clusters(spark):
    assert cluster_near_duplicates(make_corpus(spark, []), count_links=True).isEmpty()


def test_chain_across_partitions_forms_one_component(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    nodes = Random(5).sample(range(1, 1000), 24)
    node_labels = [(node, min(pair)) for pair in zip(nodes, nodes[1:]) for node in pair]
    assert collect_sorted(
        find_components(make_df(spark, "node long, label long", node_labels))
    ) == sorted((n, min(nodes)) for n in nodes)


def test_report_matches_reference_sql(spark, sample_data):
    folder = sample_data / "sf0.01"
    assert_same_rows(
        near_duplicate_classes(spark, folder),
        run_sql(folder, NEAR_DUPLICATE_CLASSES_SQL),
    )
