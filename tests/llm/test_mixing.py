from __future__ import annotations

from collections import Counter, defaultdict
from statistics import pvariance

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from headroom.llm.mixing import mix_sources, permute_index, assign_cyclic_weights
from headroom.llm.queries import source_mix
from tests.comparing import make_df, collect_sorted
from tests.llm.corpora import (
    assert_no_python,
    make_corpus,
    sort_rows,
    make_document_rows,
    edge_case_rows,
    prose,
    text_words,
)

WEIGHT_SCHEMA = "source string, weight double"
# Sources of 100, 900 and 4,000 words. At weights 5, 4 and 1, the first hits its epoch cap immediately
# and the second hits its cap once the first's excess is redistributed.
ROWS = [
    (1000 * source_index + n, prose(length, (source_index, n)), "en", name)
    for source_index, (name, count, length) in enumerate(
        [("small", 4, 25), (None, 100, 9), ("large", 40, 100)]
    )
    for n in range(count)
]


def run_mix(spark, rows=ROWS, **options):
    weights = make_df(spark, WEIGHT_SCHEMA, [("small", 5), (None, 4), ("large", 1)])
    return mix_sources(
        make_corpus(spark, rows), weights, block_words=7, blocks_per_shard=20, **options
    )


@pytest.fixture(scope="module")
def mixture(spark):
    return run_mix(spark)


def test_sources_meet_targets_and_excess_is_redistributed(mixture):
    sampled = mixture.taken()
    assert_no_python(sampled)
    totals = sampled.groupBy("source", "source_size", F.round("target", 6)).agg(
        F.sum("taken")
    )
    assert collect_sorted(totals) == [
        ("large", 4000, 2000, 2000),
        ("small", 100, 300, 300),
        (None, 900, 2700, 2700),
    ]
    assert sampled.where("taken > size * ceil(target / source_size)").isEmpty()


def test_slots_are_filled_without_gaps(mixture):
    lengths = {
        (shard, slot): length
        for shard, slot, length in collect_sorted(
            mixture.slots, "shard", "slot", "length"
        )
    }
    assert list(lengths) == [divmod(position, 20) for position in range(len(lengths))]
    assert sum(length != 7 for length in lengths.values()) == 3 + 3 + 1
    filled = Counter()
    for shard, slot, offset, n_words in collect_sorted(
        mixture.pieces(), "shard", "slot", "offset", "n_words"
    ):
        assert offset == filled[shard, slot]
        filled[shard, slot] += n_words
    assert filled == lengths


def test_counts_per_shard_have_multinomial_variance(mixture):
    large_source_counts = (
        mixture.slots.where("origin.source = 'large' AND shard < 35")
        .groupBy("shard")
        .count()
    )
    assert (
        0.5
        < pvariance([count for _, count in collect_sorted(large_source_counts)])
        / (20 * 0.4 * 0.6)
        < 2
    )


def test_mixed_documents_contain_same_words_as_slots(mixture):
    words_by_doc = {doc_id: text.split() for doc_id, text, *_ in ROWS}
    expected = defaultdict(list)
    pieces = mixture.pieces().select("key.doc_id", "epoch", "first_word", "n_words")
    for doc_id, epoch, first_word, n_words in collect_sorted(pieces):
        expected[doc_id, epoch] += words_by_doc[doc_id][
            first_word : first_word + n_words
        ]
    documents = mixture.documents()
    assert documents.columns == mixture.docs.columns
    mixed = [
        (doc_id, text.split())
        for doc_id, text in collect_sorted(documents, "doc_id", "text")
    ]
    assert sorted(mixed) == sorted(
        (doc_id, sampled_words) for (doc_id, _), sampled_words in expected.items()
    )


def test_blocks_are_slices_of_source_word_stream(mixture):
    words_by_doc = {doc_id: text.split() for doc_id, text, *_ in ROWS}
    streams = defaultdict(list)
    for source, _, doc_id in collect_sorted(
        mixture.layout.select("origin.source", "start", "key.doc_id")
    ):
        streams[source] += words_by_doc[doc_id]
    slots = collect_sorted(
        mixture.slots.select("shard", "slot", "origin.source", "block", "length")
    )
    expected = [
        (*slot_key, source, streams[source][7 * block :][:length])
        for *slot_key, source, block, length in slots
    ]
    assert collect_sorted(mixture.blocks()) == expected


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(
    spark, settings, mixture
):
    baseline = collect_sorted(mixture.taken())
    settings({"spark.sql.shuffle.partitions": "19"})
    assert collect_sorted(run_mix(spark, ROWS[::-1]).taken()) == baseline
    assert collect_sorted(run_mix(spark, seed=1).taken()) != baseline


def test_permute_index_is_bijective_for_any_size(spark):
    indexes = spark.range(1, 60).select(
        "id", explode(sequence(lit(0), col("id") - 1)).alias("index")
    )
    permuted = indexes.withColumn(
        "to", permute_index(col("index"), col("id"), lit(7))
    ).toArrow()
    assert collect_sorted(permuted, "id", "to") == collect_sorted(
        permuted, "id", "index"
    )
    assert (
        sum(
            index == new_index
            for index, new_index in collect_sorted(permuted, "index", "to")
        )
        < 100
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_df(
        spark, "source string", [(None,), ("é",), ("a",), ("a",), ("B",), ("",)]
    )
    assert collect_sorted(assign_cyclic_weights(docs, (5, 2, 1))) == [
        ("", 5),
        ("B", 2),
        ("a", 1),
        ("é", 5),
        (None, 2),
    ]


@pytest.mark.parametrize(
    "rows",
    [[], make_document_rows([None, " "]), edge_case_rows()],
    ids=["empty", "no words", "odd"],
)
def test_report_accounts_for_every_row(spark, rows):
    report = source_mix(spark, {"documents": make_corpus(spark, rows)}).collect()
    assert sort_rows(row[:2] for row in report) == sort_rows(
        (row[0], len(text_words(row[1]))) for row in rows
    )
    targets = {row.source: row.target for row in report}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in report))
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in report if row.source == source) - target)
            <= 0.5
        )
    assert all(0 <= row.taken <= 3 * row["size"] for row in report)
