"""Exact substring deduplication against earlier documents, using suffix arrays (Lee et al., 2022).

A suffix array of the whole corpus does not fit on one machine, so the text is sharded to co-locate identical
windows. Each window has an anchor (its minimizer, the substring with the smallest hash) and is routed to the
shard of one representative location of that anchor. Adjacent windows usually map to the same location and are
shuffled as one passage. Windows whose anchor occurs in no other text cannot be duplicates and are not shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnull, rank, when

from headroom.llm.blocks import (
    TextBlocks,
    CorpusFeatureStats,
    DistinctText,
    ddl_to_arrow_schema,
    iter_rows,
    rows_to_table,
)
from headroom.llm.suffix_array import permuted_lcp, build_suffix_array
from headroom.llm.texts import sliding_uint64, hash_ngrams, find_run_starts
from headroom.operators.skew import get_salt_count

SEGMENT_BYTES = 4096
TEXTS_PER_LANE = 256
SUFFIX_ARRAY_BYTES = 2**20
BATCH_ROWS = 10_000
MAX_DOC_ID = 2**63 - 1

_SHARD_KEY = ("holder", "lane")
_PARTIAL_MERGE_KEY = ("heat", "route")
_PASSAGE_SCHEMA = "holder long, lane long, heat long, doc_id long, block long, number long, start long, passage binary"
_MATCH_SCHEMA = "doc_id long, block long, number long, start long, end long, route long, heat long, piece binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_spans(
    docs: DataFrame,
    window_bytes: int = 50,
    block_bytes: int | None = None,
    lane_texts: int = TEXTS_PER_LANE,
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_bytes`, the removed byte `spans` and the `kept` bytes.

    A byte is removed if it lies in a substring of `window_bytes` that also occurs in a document with a
    smaller id. Substrings are compared byte for byte on the original input, so a span boundary may split a
    character. An anchor shared by more than `lane_texts` texts is salted across several shards (lanes).

    Null or empty text has no bytes, and text shorter than the window is left unchanged. Rows with the same
    id are not deduplicated against each other. Null ids sort last.
    """
    if window_bytes < 16:
        raise ValueError("the window must have at least 16 bytes")
    blocks = TextBlocks(docs, block_bytes)
    passages_df = blocks.apply_with_census(
        partial(_compute_distinct_anchors, window=window_bytes),
        partial(_extract_shared_passages, window=window_bytes, lane_texts=lane_texts),
        _PASSAGE_SCHEMA,
    )
    sharded_df = passages_df.repartition(
        get_salt_count(docs.sparkSession), *_SHARD_KEY
    ).sortWithinPartitions(*_SHARD_KEY)
    search_fn = partial(
        _search_shards, window=window_bytes, schema=ddl_to_arrow_schema(_MATCH_SCHEMA)
    )
    spans_df = _merge_lanes(
        sharded_df.mapInArrow(search_fn, _MATCH_SCHEMA), window_bytes
    )
    return blocks.apply_with(
        spans_df, partial(_remove_spans, window=window_bytes), _RESULT_SCHEMA
    )


def _merge_lanes(matches_df: DataFrame, window: int) -> DataFrame:
    """Return all duplicate spans, both within a lane (salt bucket) and across lanes.

    Windows with no earlier match in their lane are shuffled as text fragments (`piece`) keyed by a longer
    anchor (`route`), and co-located fragments are searched whole with another suffix array. The lane count
    grows with the corpus, so lanes are first merged in fixed-size groups (`heat`). Only the earliest
    occurrences in each group reach the final merge, which is partitioned by window content. Group 0 contains
    all lanes of its anchor and needs no final merge.
    """
    # Confirmed duplicates need no ranking. Spread them by `start` to avoid skew on their null `piece`.
    window_spec = Window.partitionBy(
        "route", "piece", when(isnull("piece"), col("start"))
    ).orderBy("doc_id")
    ranked_df = _run_partial_merges(matches_df, window).withColumn(
        "rank", rank().over(window_spec)
    )
    return ranked_df.where("piece IS NULL OR rank > 1").select(
        "block", "number", "start", "end"
    )


def _run_partial_merges(matches_df: DataFrame, window: int) -> DataFrame:
    """Search each merge group, returning confirmed duplicates (null `piece`) and candidates for the final merge."""
    schema = ddl_to_arrow_schema(_MATCH_SCHEMA)

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        for batch in batches:
            # Confirmed duplicates have a null `heat`, so they sort first.
            if n_confirmed := batch["heat"].null_count:
                yield batch[:n_confirmed]
            if n_confirmed < len(batch):
                remaining = chain([batch[n_confirmed:]], batches)
                yield from _search_groups(
                    remaining,
                    _PARTIAL_MERGE_KEY,
                    "piece",
                    partial(_search_merge_groups, window=window),
                    schema,
                )

    partitioned_df = matches_df.repartition(
        get_salt_count(matches_df.sparkSession), *_PARTIAL_MERGE_KEY
    ).sortWithinPartitions(*_PARTIAL_MERGE_KEY)
    return partitioned_df.mapInArrow(merge_partition, _MATCH_SCHEMA)


def _search_merge_groups(rows: list[dict], window: int) -> Iterator[tuple]:
    """Yield windows that duplicate an earlier text, plus the remaining windows of groups that need a final merge."""
    data, offsets, row_indices, is_window, is_duplicate = _find_duplicate_windows(
        rows, "piece", window
    )
    needs_final_merge = np.array([row["heat"] > 0 for row in rows])[row_indices]
    for pos in np.flatnonzero(is_duplicate | is_window & needs_final_merge).tolist():
        row = rows[row_index := row_indices[pos]]
        start = row["start"] + pos - int(offsets[row_index])
        fragment = None if is_duplicate[pos] else data[pos : pos + window]
        yield row["doc_id"], row["block"], row["number"], start, start + window, row[
            "route"
        ], row["heat"], fragment


def _compute_anchors(
    data: bytes, window: int, is_long: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of windows with the same anchor.

    Runs are split at segment boundaries. An anchor covers about half of its window, or most of it with `is_long`.
    """
    if len(data) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    anchor_words = window // 8 - 1 if is_long else window // 16
    min_hashes = hash_ngrams(sliding_uint64(data)[:-8].copy(), anchor_words, step=8)
    n_candidates = window - 8 * anchor_words + 1
    n_covered = 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step
    is_start = np.empty(len(min_hashes), bool)
    is_start[1:] = min_hashes[1:] != min_hashes[:-1]
    is_start[::SEGMENT_BYTES] = True
    starts = np.flatnonzero(is_start)
    return starts, min_hashes[starts]


def _compute_distinct_anchors(
    data: bytes, window: int
) -> tuple[np.ndarray, np.ndarray]:
    starts, anchors = _compute_anchors(data, window)
    distinct_anchors, first_indices = np.unique(anchors, return_index=True)
    return distinct_anchors, (
        starts[first_indices] // SEGMENT_BYTES + zlib.crc32(data)
    ).astype(np.uint16)


def _extract_shared_passages(
    text: DistinctText, census: CorpusFeatureStats, window: int, lane_texts: int
) -> Iterator[tuple]:
    """Yield the passages of a text whose windows have shared anchors, each with its shard key."""
    starts, anchors = _compute_anchors(text.data, window)
    counts, locations = census.look_up(anchors)
    if counts.max(initial=1) == 1:
        return
    # Round lane counts up to a power of four so that anchors with similar frequencies do not split a passage.
    lane_counts = 4 ** np.ceil(np.log2(np.maximum(counts / lane_texts, 1)) / 2).astype(
        np.int64
    )
    run_starts = find_run_starts(locations, lane_counts, starts // SEGMENT_BYTES)
    ends = [*(starts[run_starts[1:]] + window - 1).tolist(), len(text.data)]
    doc_id = MAX_DOC_ID if text.ids[0] is None else text.ids[0]
    for location, n_lanes, start, end in zip(
        *(values[run_starts].tolist() for values in (locations, lane_counts, starts)),
        ends,
    ):
        if location >= 0:
            lane = n_lanes + (text.hash + text.block) % n_lanes
            merge_group = lane >> lane_texts.bit_length() if n_lanes > 1 else None
            yield location, lane, merge_group, doc_id, text.block, text.number, start, text.data[
                start:end
            ]


def _search_shards(
    batches: Iterable[pa.RecordBatch], window: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return _search_groups(
        batches, _SHARD_KEY, "passage", partial(_search_passages, window=window), schema
    )


def _search_groups(
    batches: Iterable[pa.RecordBatch],
    key_cols: tuple[str, ...],
    text: str,
    search_fn: Callable[[list[dict]], Iterable[tuple]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Buffer whole `key_cols` groups until there is enough `text` to justify a suffix array, then search them."""

    def search_buffer(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        for matches in batched(search_fn(rows), BATCH_ROWS):
            yield from rows_to_table(matches, schema).to_batches()

    buffer, buffer_bytes = [], 0
    for _, group in groupby(iter_rows(batches), itemgetter(*key_cols)):
        for row in group:
            buffer.append(row)
            buffer_bytes += len(row[text])
        if buffer_bytes >= SUFFIX_ARRAY_BYTES:
            yield from search_buffer(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield from search_buffer(buffer)


def _search_passages(rows: list[dict], window: int) -> Iterator[tuple]:
    """Yield the duplicate spans in these passages, plus fragments of salted shards that may match in another lane."""
    get_text_key = itemgetter("doc_id", "block", "number")

    def make_duplicate_row(row: dict, start: int, end: int) -> tuple:
        return (
            *get_text_key(row),
            start,
            end,
            row["block"] << 32 | row["number"],
            None,
            None,
        )

    min_doc_ids = {}
    for row in rows:
        min_doc_ids[row["passage"]] = min(
            row["doc_id"], min_doc_ids.get(row["passage"], MAX_DOC_ID)
        )
    originals = []
    for row in rows:
        if row["doc_id"] == min_doc_ids[row["passage"]]:
            originals.append(row)
        else:
            yield make_duplicate_row(
                row, row["start"], row["start"] + len(row["passage"])
            )

    data, offsets, row_indices, is_window, is_duplicate = _find_duplicate_windows(
        originals, "passage", window
    )
    needs_merge = (
        is_window
        & ~is_duplicate
        & np.array([row["heat"] is not None for row in originals])[row_indices]
    )
    routing_keys = np.zeros(len(data), np.int64)
    if needs_merge.any():
        anchor_starts, anchors = _compute_anchors(data, window, is_long=True)
        routing_keys = (
            np.repeat(anchors.view(np.int64), np.diff(anchor_starts, append=len(data)))
            * needs_merge
        )

    run_starts = find_run_starts(row_indices, is_window, is_duplicate, routing_keys)
    for start, next_start in zip(run_starts.tolist(), run_starts[1:].tolist()):
        row, end = originals[row_index := row_indices[start]], next_start + window - 1
        shift = row["start"] - int(offsets[row_index])
        if is_duplicate[start]:
            yield make_duplicate_row(row, start + shift, end + shift)
        elif needs_merge[start]:
            yield *get_text_key(row), start + shift, end + shift, int(
                routing_keys[start]
            ), row["heat"], data[start:end]


def _find_duplicate_windows(
    rows: list[dict], text: str, window: int
) -> tuple[bytes, *tuple[np.ndarray, ...]]:
    """Concatenate the `text` column and flag the windows that also occur in an earlier document.

    Returns the concatenated bytes, each row's start offset, and three per-byte arrays: the row index,
    whether a full window starts there, and whether that window is a duplicate.
    """
    lengths = np.array([len(row[text]) for row in rows])
    data = b"".join(row[text] for row in rows)
    offsets = np.cumsum(lengths) - lengths
    row_indices = np.repeat(np.arange(len(rows), dtype=np.int32), lengths)
    is_window = np.append(
        row_indices[: 1 - window] == row_indices[window - 1 :],
        np.zeros(window - 1, bool),
    )
    doc_ranks = np.unique([row["doc_id"] for row in rows], return_inverse=True)[
        1
    ].astype(np.int32)
    is_duplicate = is_window & _has_earlier_occurrence(
        data, np.where(is_window, doc_ranks[row_indices], len(rows)), window
    )
    return data, offsets, row_indices, is_window, is_duplicate


def _has_earlier_occurrence(
    data: bytes, doc_ranks: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the offsets whose next `window` bytes also occur at an offset with a lower document rank."""
    suffixes = build_suffix_array(data)
    group_starts = np.flatnonzero(permuted_lcp(data, suffixes)[suffixes] < window)
    sorted_ranks = doc_ranks[suffixes]
    min_ranks = np.repeat(
        np.minimum.reduceat(sorted_ranks, group_starts),
        np.diff(group_starts, append=len(data)),
    )
    has_earlier = np.empty(len(data), bool)
    has_earlier[suffixes] = sorted_ranks > min_ranks
    return has_earlier


def _remove_spans(
    texts: list[DistinctText], repeats: pa.Table, window: int
) -> Iterator[tuple]:
    merged_spans = [[] for _ in texts]
    for row in iter_rows(repeats.sort_by("start").to_batches()):
        spans = merged_spans[row["number"]]
        if spans and row["start"] <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], row["end"]))
        else:
            spans.append((row["start"], row["end"]))

    for text, spans in zip(texts, merged_spans):
        size = len(text.data)
        bounds = [0, *(bound for span in spans for bound in span), size]
        retained_bytes = b"".join(
            text.data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        for doc_id in text.ids:
            is_duplicate_doc = doc_id != text.ids[0] and size >= window
            yield (
                (doc_id, size, [(0, size)], b"")
                if is_duplicate_doc
                else (doc_id, size, spans, retained_bytes)
            )
