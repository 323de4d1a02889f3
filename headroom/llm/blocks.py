"""Partition a corpus into blocks of a few megabytes and count the hashed features shared between texts.

Both deduplication operators first find which of a text's features occur in any other text. There are
billions of features and most occur once, so they are shuffled as packed arrays at a few bytes per feature.
Counts are pre-aggregated by block, so even a feature present in every document has only one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headroom.llm.rows import text_bytes, text_hash
from headroom.llm.texts import find_run_starts
from headroom.operators.skew import get_salt_count
from headroom.sources.workspace import materialize

SMALLEST_BLOCK_BYTES = 4 * 2**20
LARGEST_BLOCK_BYTES = 64 * 2**20
ROW_BYTES = 64
_PACKED_SCHEMA = "block long, bucket long, keys binary, counts binary, holders binary"

# Returns a text's distinct feature hashes and, optionally, a 16-bit location marker for each.
FeatureExtractor = Callable[[bytes], tuple[np.ndarray, np.ndarray | None]]


class DistinctText(NamedTuple):
    """A distinct text within a block, with its document ids sorted ascending, nulls last."""

    block: int
    number: int
    hash: int
    data: bytes
    ids: list[int | None]


@dataclass(frozen=True)
class CorpusFeatureStats:
    """Corpus-wide statistics for the features in one block.

    Features are keyed by a truncated hash, so collisions can overcount but never undercount. Identical
    features always return the same result.
    """

    buckets: int
    keys: np.ndarray
    counts: np.ndarray
    holders: np.ndarray

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of texts containing each feature and a representative location id (-1 if not shared)."""
        keys = _truncate_hashes(hashes, self.buckets)
        indices = np.searchsorted(self.keys, keys)
        is_shared = self.keys[indices] == keys
        return np.where(is_shared, self.counts[indices], 1), np.where(
            is_shared, self.holders[indices], -1
        )


class TextBlocks:
    """Documents partitioned into blocks by text hash, so exact duplicates are co-located and processed once.

    A text whose duplicates would exceed the block size is salted across as many blocks as needed. Every step
    reads the same shuffle output, and block assignment is deterministic, so any task can be retried.

    There are as many buckets as blocks, and each block sends one array to each bucket. To keep those arrays
    from becoming too small, the default `block_bytes` scales with the square root of the corpus size.
    A task needs about ten times `block_bytes` of memory.
    """

    def __init__(self, docs: DataFrame, block_bytes: int | None = None) -> None:
        hashed_df = docs.select(
            col("doc_id").cast("long"),
            text_hash().alias("hash"),
            text_bytes().alias("text"),
        )
        size = F.sum(octet_length("text").cast("long") + ROW_BYTES)
        total_bytes = hashed_df.agg(size).first()[0] or 0
        block_bytes = block_bytes or min(
            max(10 * isqrt(total_bytes), SMALLEST_BLOCK_BYTES), LARGEST_BLOCK_BYTES
        )
        self.count = max(
            -(-total_bytes // block_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        hot_keys_df = materialize(
            hashed_df.groupBy("hash")
            .agg(ceil(size / block_bytes).alias("lanes"))
            .where("lanes > 1")
        )
        salt = pmod(xxhash64("doc_id"), coalesce("lanes", lit(1)))
        salted_df = hashed_df.join(hot_keys_df, "hash", "left").withColumn(
            "block", pmod(xxhash64("hash", salt), self.count)
        )
        self.rows = salted_df.drop("lanes").repartition(
            get_salt_count(docs.sparkSession), "block"
        )

    def apply_with_census(
        self,
        extractor: FeatureExtractor,
        func: Callable[[DistinctText, CorpusFeatureStats], Iterable[tuple]],
        schema: str,
    ) -> DataFrame:
        """Flat-map `func` over each distinct text, passing corpus-wide statistics for the features from `extractor`."""
        num_buckets = self.count
        block_counts_df = self.rows.groupBy("block").applyInArrow(
            lambda table: _count_block_features(table, extractor, num_buckets),
            _PACKED_SCHEMA,
        )
        shared_counts_df = block_counts_df.groupBy("bucket").applyInArrow(
            lambda packed: _aggregate_bucket_counts(packed), _PACKED_SCHEMA
        )

        def process_block(
            texts: list[DistinctText], packed: pa.Table
        ) -> Iterator[tuple]:
            stats = _build_feature_stats(packed, num_buckets)
            for text in texts:
                yield from func(text, stats)

        return self.apply_with(shared_counts_df, process_block, schema)

    def apply_with(
        self,
        other_df: DataFrame,
        func: Callable[[list[DistinctText], pa.Table], Iterable[tuple]],
        schema: str,
    ) -> DataFrame:
        """Cogroup with `other_df` on `block` and apply `func` to each block's distinct texts and matching rows."""
        arrow_schema = ddl_to_arrow_schema(schema)
        cogrouped = self.rows.groupBy("block").cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda left, right: rows_to_table(
                func(_group_distinct_texts(left), right), arrow_schema
            ),
            schema,
        )


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def rows_to_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(schema)
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.table(arrays, schema=schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a partition's rows as dicts, converting from Arrow in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _group_distinct_texts(table: pa.Table) -> list[DistinctText]:
    ids_by_text = {}
    for row in iter_rows(table.to_batches()):
        ids_by_text.setdefault((row["block"], row["hash"], row["text"]), []).append(
            row["doc_id"]
        )
    return [
        DistinctText(
            block,
            index,
            hash_value,
            data,
            sorted(ids, key=lambda doc_id: (doc_id is None, doc_id)),
        )
        for index, ((block, hash_value, data), ids) in enumerate(
            sorted(ids_by_text.items())
        )
    ]


def _truncate_hashes(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Build keys from a bucket id and the low 32 hash bits. Bucket count scales with the corpus to limit collisions."""
    shift = np.uint64(32)
    return (
        (hashes >> shift) % np.uint64(num_buckets) << shift
        | hashes & np.uint64(2**32 - 1)
    ).view(np.int64)


def _unpack_column(packed: pa.Table, column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed[column].to_pylist()), dtype)


def _repeat_per_key(packed: pa.Table, column: str) -> np.ndarray:
    """Repeat each row's `column` value once per key packed into that row."""
    return np.repeat(
        packed[column].to_numpy(),
        [len(keys.as_buffer()) // 4 for keys in packed["keys"]],
    )


def _pack_entries(
    block_ids: np.ndarray, bucket_ids: np.ndarray, **arrays: np.ndarray
) -> pa.Table:
    """Pack each run of entries with the same block and bucket into one row."""
    starts = find_run_starts(block_ids, bucket_ids)
    bounds = list(zip(starts, [*starts[1:], len(block_ids)]))
    columns = {
        name: pa.array(
            [values[start:end].tobytes() for start, end in bounds], pa.binary()
        )
        for name, values in arrays.items()
    }
    return pa.table(
        {"block": block_ids[starts], "bucket": bucket_ids[starts], **columns}
    )


def _count_block_features(
    table: pa.Table, extractor: FeatureExtractor, num_buckets: int
) -> pa.Table:
    hashes, locations = zip(
        *(extractor(text.data) for text in _group_distinct_texts(table))
    )
    keys = _truncate_hashes(np.concatenate(hashes), num_buckets)
    if locations[0] is None:
        keys.sort()
        starts = find_run_starts(keys)
        min_locations = np.empty(0, np.uint16)
    else:
        order = keys.argsort()
        keys = keys[order]
        starts = find_run_starts(keys)
        min_locations = np.minimum.reduceat(np.concatenate(locations)[order], starts)
    counts = np.diff(starts, append=len(keys)).clip(max=2**16 - 1).astype(np.uint16)
    block_ids = np.full(len(starts), table["block"][0].as_py())
    return _pack_entries(
        block_ids,
        keys[starts] >> 32,
        keys=keys[starts].astype(np.uint32),
        counts=counts,
        holders=min_locations,
    )


def _aggregate_bucket_counts(packed: pa.Table) -> pa.Table:
    """Sum one bucket's feature counts across blocks, and emit each shared feature for every block that contains it."""
    keys = _unpack_column(packed, "keys", np.uint32)
    block_ids = _repeat_per_key(packed, "block")
    order = np.sort(
        keys.astype(np.uint64) << np.uint64(32) | np.arange(len(keys), dtype=np.uint64)
    ).astype(np.uint32)
    starts = find_run_starts(keys[order])
    feature_ids = np.empty(len(keys), np.int32)
    feature_ids[order] = np.repeat(
        np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(keys))
    )
    totals = np.add.reduceat(
        _unpack_column(packed, "counts", np.uint16)[order], starts, dtype=np.int64
    )
    shared_idx = np.flatnonzero(totals[feature_ids] > 1)

    min_locations = locations = _unpack_column(packed, "holders", np.uint16)
    if len(locations):
        min_locations = np.minimum.reduceat(
            (block_ids << 16 | locations)[order], starts
        )[feature_ids[shared_idx]]
    counts = totals[feature_ids[shared_idx]].clip(max=2**32 - 1).astype(np.uint32)
    bucket_ids = np.full(len(shared_idx), packed["bucket"][0].as_py())
    return _pack_entries(
        block_ids[shared_idx],
        bucket_ids,
        keys=keys[shared_idx],
        counts=counts,
        holders=min_locations,
    )


def _build_feature_stats(packed: pa.Table, num_buckets: int) -> CorpusFeatureStats:
    """Merge the results of all buckets in key order, appending a sentinel to keep binary searches in bounds."""
    packed = packed.sort_by("bucket")
    keys = np.append(
        _repeat_per_key(packed, "bucket") << 32
        | _unpack_column(packed, "keys", np.uint32),
        num_buckets << 32,
    )
    locations = _unpack_column(packed, "holders", np.int64)
    counts = np.append(_unpack_column(packed, "counts", np.uint32), 1)
    return CorpusFeatureStats(
        num_buckets, keys, counts, np.pad(locations, (0, len(keys) - len(locations)))
    )
