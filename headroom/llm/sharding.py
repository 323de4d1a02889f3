"""Partition documents into evenly sized shards using a k-d tree over their metadata."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asinh,
    col,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    nanvl,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from headroom.llm.rows import (
    with_cumulative_offset,
    let,
    pack_columns,
    text_hash,
    unpack_columns,
    text_or_empty,
)
from headroom.sources.workspace import materialize

# An axis position packs a coordinate into the high bits and a tie-breaking document hash into the low bits.
COORDINATE_BITS, TIE_BITS = 28, 34
MAX_ASINH = 711
NUM_BINS = 1024


class Split(NamedTuple):
    """A tree split: documents positioned above `cut` on `axis` have `step` added to their shard number."""

    axis: int
    cut: int
    step: int


class _MedianSearch(NamedTuple):
    """Search state: the weighted median is in [`low`, `high`] on `axis`, `wanted` cumulative bytes from `low`."""

    axis: int
    low: int
    high: int
    wanted: int


# One mapping of node ID to split per tree level. A node's ID is the first shard number in its subtree.
Tree = list[dict[int, Split]]


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[str] = ("lang", "source"),
    target_bytes: int = 2**30,
    shards: int | None = None,
) -> DataFrame:
    """Add `size`, `shard` and `slot` (the zero-based row index within the shard) to `docs`.

    `size` is the text's UTF-8 byte length plus 1, so null or empty text has size 1. The tree's axes are
    `dimensions` and the size. Each node is split at the size-weighted median of its widest axis until
    the leaves hold about `target_bytes` each or, if `shards` is given, until there are that many leaves.
    For an odd leaf count, the split point shifts from the median proportionally.

    Null is a distinct value on every axis. Ties are broken by a hash of ID and text, so a heavily skewed
    source or text can still be split; only rows with the same ID and text always stay together.
    With fewer documents than shards, some shards are empty. The result is independent of input partitioning.
    """
    size = octet_length(text_or_empty()).cast("long") + 1
    is_number = [
        isinstance(field.dataType, NumericType)
        for field in docs.select(*dimensions).schema
    ]
    coordinates = [
        *map(_to_coordinate, map(col, dimensions), is_number),
        _to_coordinate(size, True),
    ]
    packed_df = pack_columns(
        docs,
        size=size,
        order=xxhash64("doc_id", text_hash()),
        coordinates=array(*coordinates),
    )
    tiebreaker = col("order").bitwiseAND(2**TIE_BITS - 1)
    packed_df = packed_df.withColumn(
        "point",
        transform("coordinates", lambda value: shiftleft(value, TIE_BITS) + tiebreaker),
    )

    points_df = materialize(packed_df.select("size", "point"))
    if shards is None:
        shards = -(-(points_df.agg(F.sum("size")).first()[0] or 1) // target_bytes)
    if shards < 1:
        raise ValueError("there must be at least one shard")
    sharded_df = packed_df.withColumn(
        "shard", _locate_node(_grow_tree(points_df, len(coordinates), shards))
    )
    indexed_df = with_cumulative_offset(
        sharded_df.select("row", "size", "order", "shard"), ["shard"], "order", lit(1)
    )
    return unpack_columns(
        indexed_df.withColumnRenamed("start", "slot"), "size", "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `shard_documents` output to a new `path` as Parquet, partitioned by shard with files in slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _to_coordinate(value: Column, is_number: bool) -> Column:
    """Map a value to a coordinate: numbers are log-scaled in order, other values are hashed, null and NaN are 0."""
    if is_number:
        scaled = asinh(nanvl(value.cast("double"), lit(None))) / MAX_ASINH
        normalized = (least(greatest(scaled, lit(-1.0)), lit(1.0)) + 1) / 2
        return floor(normalized * (2**COORDINATE_BITS - 1))
    return when(value.isNull(), 0).otherwise(
        shiftrightunsigned(xxhash64(value), 64 - COORDINATE_BITS)
    )


def _build_lookup_literal(tables: Sequence[Mapping[int, tuple]]) -> Column:
    """Encode lookup tables as one nested array literal indexed by table and node ID, with null for missing nodes."""
    dense_tables = [
        [table.get(node) for node in range(max(table, default=-1) + 1)]
        for table in tables
    ]
    return from_json(lit(json.dumps(dense_tables)), "array<array<array<long>>>")


def _locate_node(tree: Tree) -> Column:
    """Return the ID of the deepest tree node containing each row's `point`."""

    def traverse(point: Column) -> Column:
        def select_child(node: Column, level: Column) -> Column:
            axis, cut, step = (
                get(level, node)[field] for field in range(len(Split._fields))
            )
            return when(
                get(point, axis.cast("int")) > cut, node + step.cast("int")
            ).otherwise(node)

        return aggregate(_build_lookup_literal(tree), lit(0), select_child)

    return let(col("point"), traverse)


def _grow_tree(points_df: DataFrame, num_axes: int, shards: int) -> Tree:
    """Build the k-d tree one level at a time, collecting only one aggregate row per node to the driver."""
    tree, leaf_counts, root_widths = [], {0: shards}, None
    while pending_nodes := {
        node: count for node, count in leaf_counts.items() if count > 1
    }:
        assigned_df = points_df.withColumn("node", _locate_node(tree))
        bounds = [
            array(*(agg_fn(col("point")[axis]) for axis in range(num_axes)))
            for agg_fn in (F.min, F.max)
        ]
        searches = {}
        for node, size, lows, highs in (
            assigned_df.groupBy("node").agg(F.sum("size"), *bounds).collect()
        ):
            if count := pending_nodes.get(node):
                widths = [
                    (high >> TIE_BITS) - (low >> TIE_BITS)
                    for low, high in zip(lows, highs)
                ]
                root_widths = root_widths or widths
                relative_widths = [
                    width / max(1, root_width)
                    for width, root_width in zip(widths, root_widths)
                ]
                axis = relative_widths.index(max(relative_widths))
                searches[node] = _MedianSearch(
                    axis, lows[axis], highs[axis], size * (count // 2) // count
                )

        cuts = _find_weighted_medians(assigned_df, searches)
        tree.append(
            {
                node: Split(searches[node].axis, cut, pending_nodes[node] // 2)
                for node, cut in cuts.items()
            }
        )
        leaf_counts = {}
        for node, split in tree[-1].items():
            leaf_counts |= {
                node: split.step,
                node + split.step: pending_nodes[node] - split.step,
            }
    return tree


def _find_weighted_medians(
    assigned_df: DataFrame, searches: Mapping[int, _MedianSearch]
) -> dict[int, int]:
    """Find each node's exact split point by refining a size-weighted histogram down to a single position."""
    cuts = {}
    while searches:
        search = get(_build_lookup_literal([searches])[0], col("node"))
        axis, low, high, target_offset = (
            search[field] for field in range(len(_MedianSearch._fields))
        )
        position = get("point", axis.cast("int"))
        histogram_df = (
            assigned_df.where(position.between(low, high))
            .groupBy(
                "node",
                floor((position - low) / (high - low + 1) * NUM_BINS).alias("bin"),
            )
            .agg(
                F.sum("size").alias("size"),
                F.min(position).alias("low"),
                F.max(position).alias("high"),
            )
        )
        preceding_bytes = F.sum("size").over(
            Window.partitionBy("node").orderBy("bin")
        ) - col("size")
        median_bins = (
            histogram_df.withColumn("wanted", target_offset - preceding_bytes)
            .where("wanted >= 0 AND wanted < size")
            .collect()
        )
        # Assign the document that straddles the median to the side containing most of its bytes.
        cuts |= {
            row.node: row.low - (2 * row.wanted < row.size)
            for row in median_bins
            if row.low == row.high
        }
        searches = {
            row.node: _MedianSearch(
                searches[row.node].axis, row.low, row.high, row.wanted
            )
            for row in median_bins
            if row.low < row.high
        }
    return cuts
