from __future__ import annotations

import hashlib
import math
import re
from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headroom.llm.queries import repeated_passages
from headroom.llm.repeats import _merge_lanes, remove_duplicate_spans
from headroom.llm.suffix_array import permuted_lcp, build_suffix_array
from tests.comparing import collect_sorted, run_sql
from tests.llm.corpora import (
    make_corpus,
    replace_words,
    sort_rows,
    make_document_rows,
    edge_case_rows,
    prose,
)


def brute_force(rows, window=50):
    """Yield (doc_id, byte length, remaining bytes, removed spans) for each row by indexing every window."""
    encoded_docs = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    first_occurrence = {}
    for sort_key, data in sorted(encoded_docs):
        for start in range(len(data) - window + 1):
            first_occurrence.setdefault(data[start : start + window], sort_key)
    for row, (sort_key, data) in zip(rows, encoded_docs):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if first_occurrence[data[start : start + window]] < sort_key:
                removal_mask[start : start + window] = b"x" * window
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield row[0], len(data), remaining, [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ]


def collect_removals(result):
    return sort_rows(
        (row.doc_id, row.n_bytes, bytes(row.kept), list(map(tuple, row.spans)))
        for row in result.collect()
    )


def assert_sorted_with_prefixes(data):
    suffixes = build_suffix_array(data)
    assert suffixes.tolist() == sorted(range(len(data)), key=lambda start: data[start:])
    expected_lcp = [
        len(commonprefix([data[prev:], data[curr:]]))
        for prev, curr in zip([len(data), *suffixes], suffixes)
    ]
    assert permuted_lcp(data, suffixes)[suffixes].tolist() == expected_lcp


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"\x00", b"\xff", b"abaab" * 9]),
        max_size=40,
    ).map(b"".join)
)
def test_suffix_array_on_short_strings(data):
    assert_sorted_with_prefixes(data)


@pytest.mark.parametrize(
    "data",
    [
        prose(900, 1).encode(),
        prose(100, 2).encode() * 3,
        b"a" * 700,
        bytes(Random(1).choices(b"ab", k=5000)),
    ],
    ids=["prose", "copies", "one symbol", "two symbols"],
)
def test_suffix_array_with_batched_induced_sorting(data):
    assert_sorted_with_prefixes(data)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"block_bytes": 20_000, "lane_texts": 2}],
    ids=["usual", "split shards"],
)
def test_removed_spans_match_brute_force(spark, sizes):
    passage = prose(60, "passage")
    base = prose(1500, "base")
    texts = [f"{prose(n, n)} {passage[n:]} {prose(9, -n)}" for n in range(60)]
    texts += (
        [replace_words(base, 20, n) for n in range(8)]
        + [base] * 6
        + ["ab" * 3000, "ba" * 40, "z" * 49, "z" * 49]
    )
    Random(2).shuffle(texts)
    rows = make_document_rows(texts) + edge_case_rows()
    assert collect_removals(
        remove_duplicate_spans(make_corpus(spark, rows), **sizes)
    ) == sort_rows(brute_force(rows))


@pytest.mark.parametrize("heat", ["0", "1 + id % 7"], ids=["one heat", "several heats"])
def test_merge_lanes_keeps_only_first_occurrence_of_each_window(spark, heat):
    piece_expr = "CAST(IF(id = 0, 'abcd', 'abcde') AS binary) AS piece"
    position_exprs = (
        "id AS doc_id",
        "0 AS block",
        "id AS number",
        "10 AS start",
        "IF(id = 0, 14, 15) AS end",
    )
    spans = _merge_lanes(
        spark.range(100).selectExpr(
            *position_exprs, "5 AS route", f"{heat} AS heat", piece_expr
        ),
        window=4,
    )
    expected = [(n, 10, 14) for n in range(1, 100)] + [
        (n, 11, 15) for n in range(2, 100)
    ]
    assert collect_sorted(spans, "number", "start", "end") == sorted(expected)


def test_merge_lanes_does_not_explode_windows(spark):
    position_exprs = (
        "id AS doc_id",
        "0L AS block",
        "id AS number",
        "0L AS start",
        "128L AS end",
    )
    piece_expr = "CAST(sha2(CAST(id % 300 AS string), 512) AS binary) AS piece"
    spans = _merge_lanes(
        spark.range(301).selectExpr(
            *position_exprs, "5L AS route", "0L AS heat", piece_expr
        ),
        window=50,
    )
    assert "Generate" not in spans._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted(spans, "number", "start", "end") == [
        (300, start, start + 50) for start in range(79)
    ]


def test_removes_only_full_windows_found_in_one_earlier_document(spark):
    fifty_bytes = "".join(map(chr, range(65, 115)))
    texts = [
        fifty_bytes[:25],
        fifty_bytes[25:],
        f"{fifty_bytes}-{fifty_bytes}",
        f"({fifty_bytes[:49]})",
        f"<{fifty_bytes}>",
    ]
    assert [
        spans
        for *_, spans in collect_removals(
            remove_duplicate_spans(make_corpus(spark, make_document_rows(texts)))
        )
    ] == [[], [], [], [], [(1, 51)]]


def test_custom_window_size_on_two_letter_alphabet(spark):
    rng = Random(4)
    rows = make_document_rows(
        "".join(rng.choices("ab", k=rng.randint(0, 300))) for _ in range(80)
    )
    assert collect_removals(
        remove_duplicate_spans(make_corpus(spark, rows), window_bytes=16, lane_texts=8)
    ) == sort_rows(brute_force(rows, 16))


@pytest.mark.parametrize(
    "rows", [[], make_document_rows([None, ""])], ids=["no rows", "no bytes"]
)
def test_handles_empty_input(spark, rows):
    assert collect_removals(
        remove_duplicate_spans(make_corpus(spark, rows))
    ) == sort_rows(brute_force(rows))


def test_report_matches_brute_force(spark, sample_data):
    folder = sample_data / "sf0.001"
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, remaining, spans in brute_force(
            collect_sorted(run_sql(folder, "SELECT doc_id, text FROM documents"))
        )
    ]
    assert collect_sorted(repeated_passages(spark, folder)) == expected
