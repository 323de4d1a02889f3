"""Connected components of a graph with integer node ids, merged within partitions and then across them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, explode, least, lit, xxhash64

from headroom.sources.workspace import materialize

BATCHES_PER_MERGE = 50


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in `range(num_nodes)` with the smallest id in its component, given edges (`src`, `dst`)."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def find_components(memberships_df: DataFrame) -> DataFrame:
    """Return the `component` of each `node`, given sets of connected nodes.

    Each input row assigns `node` to a set identified by its smallest node, `label`, which must have its own row.
    A node in multiple sets creates edges between their labels. Each iteration merges those edges within
    partitions and continues on the labels only, so a group of any size contracts to one node per partition
    in a single step. The result of every iteration is materialized.
    """
    levels = []
    for level in count():
        labels = collect_set("label").alias("labels")
        levels.append(
            materialize(
                memberships_df.groupBy("node").agg(
                    F.min("label").alias("component"), labels
                )
            )
        )
        edges_df = (
            levels[-1]
            .select("component", explode("labels").alias("label"))
            .where("component < label")
        )
        if edges_df.isEmpty():
            break
        # Partition each edge by one of its endpoints, rehashed every iteration so paths contract across the graph.
        partition_key = least(
            xxhash64("component", lit(level)), xxhash64("label", lit(level))
        )
        partitioned_df = edges_df.withColumn("end", partition_key).hint(
            "rebalance", "end"
        )
        # Which edges are merged together depends on arrival order, so materialize the result before shuffling it.
        memberships_df = materialize(
            partitioned_df.mapInArrow(_merge_components, "node long, label long")
        )

    components_df = levels.pop().select("node", "component")
    for level_df in reversed(levels):
        mapping_df = components_df.toDF("component", "final")
        relabelled_df = level_df.join(mapping_df, "component", "left")
        components_df = relabelled_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    return materialize(components_df) if levels else components_df


def _merge_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, BATCHES_PER_MERGE):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate(
            [edges["component"].to_numpy(), edges["label"].to_numpy()]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "label": nodes[label_components(len(nodes), *np.split(indices, 2))],
            }
        )
