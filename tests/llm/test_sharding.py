from __future__ import annotations

import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from headroom.llm.queries import shard_assignments
from headroom.llm.sharding import shard_documents, write_shards
from tests.comparing import make_df, collect_sorted
from tests.llm.corpora import (
    assert_no_python,
    make_corpus,
    sort_rows,
    make_document_rows,
    edge_case_rows,
    prose,
)


def by_shard(result):
    shards = defaultdict(list)
    for row in result.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def test_shards_reach_target_size_despite_text_and_source_skew(spark):
    rows = [(n, "same text", "en", "hot") for n in range(1500)] + make_document_rows(
        (prose(n % 9, n) for n in range(900)), 2000
    )
    sizes = [len(text.encode()) + 1 for _, text, *_ in rows]
    result = shard_documents(make_corpus(spark, rows), target_bytes=sum(sizes) // 5 + 1)
    assert_no_python(result)
    shards = by_shard(result)
    assert sorted(shards) == list(range(5))
    for shard_rows in shards.values():
        assert abs(sum(row["size"] for row in shard_rows) - sum(sizes) / 5) <= max(
            sizes
        )


def test_splits_widest_dimension_at_median(spark):
    grid = [(10 * x + y, "t", x, y / 10) for x in range(10) for y in range(10)]
    docs = make_df(spark, "doc_id long, text string, x int, y double", grid)
    shards = by_shard(shard_documents(docs, dimensions=["x", "y"], shards=4))
    quadrants = {
        shard: {(row.x >= 5, row.y >= 0.5) for row in rows}
        for shard, rows in shards.items()
    }
    assert quadrants == {
        0: {(False, False)},
        1: {(False, True)},
        2: {(True, False)},
        3: {(True, True)},
    }


def test_median_is_size_weighted_and_handles_null_and_non_finite_values(spark):
    rows = [
        (1, "", None),
        (2, "", float("-inf")),
        (3, "", float("nan")),
        (4, "", 1.0),
        (5, "abc", float("inf")),
    ]
    result = shard_documents(
        make_df(spark, "doc_id long, text string, x double", rows),
        dimensions=["x"],
        shards=2,
    )
    assert collect_sorted(result, "doc_id", "shard") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 1),
    ]


def test_shard_files_contain_every_document_in_slot_order(spark, output):
    rows = make_document_rows(prose(20, n) for n in range(200))
    write_shards(shard_documents(make_corpus(spark, rows), shards=2), output)
    texts = []
    for shard in range(2):
        files = sorted(Path(output, f"shard={shard}").glob("*.parquet"))
        written_rows = [
            row for file in files for row in pq.read_table(file).to_pylist()
        ]
        assert [row["slot"] for row in written_rows] == list(range(len(written_rows)))
        texts += [row["text"] for row in written_rows]
    assert sorted(texts) == sorted(text for _, text, *_ in rows)


def test_edge_case_shard_assignments_are_independent_of_partitioning(spark, settings):
    rows = edge_case_rows() + make_document_rows(prose(900, n) for n in range(60))
    baseline = shard_documents(make_corpus(spark, rows), shards=3).toArrow()
    assert collect_sorted(baseline, "doc_id", "text", "lang", "source") == sort_rows(
        rows
    )
    assert set(collect_sorted(baseline, "row", "order", "a.b")) == {("mine",) * 3}
    settings({"spark.sql.shuffle.partitions": "37"})
    assert collect_sorted(
        shard_documents(make_corpus(spark, rows[::-1]), shards=3)
    ) == collect_sorted(baseline)


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_report_includes_sizes_and_checksums(spark, rows):
    shards = by_shard(shard_assignments(spark, {"documents": make_corpus(spark, rows)}))
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    assert set(shards) <= set(range(16))
    assert sort_rows(
        row[:4] for shard_rows in shards.values() for row in shard_rows
    ) == sort_rows(
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes")
        for doc_id, data in encoded_docs
    )
