"""Pointer jumping, connected components and shortest paths on an edge list DataFrame.

Each iteration is materialized to truncate lineage, so a lost executor costs at most one iteration. No
step collects or cross-joins a node's neighbours: high-degree nodes are reduced by partial aggregation,
and their edges are joined to plain table scans so that adaptive execution can split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from headroom.sources.workspace import materialize, scratch_path

JUMPS_PER_PASS = 3
MAX_HOPS_PER_PASS = 8


def resolve_chains(pointers: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Resolve each `node` to the terminal node of its `successor` chain.

    `pointers` has one row per node within the `scope` columns. Adds `last`, the terminal node, and
    `steps`; both are null for a node that is part of a cycle or leads into one.

    Uses pointer jumping, so the number of iterations is logarithmic in the length of the longest chain.
    Each iteration resolves at least the shortest unresolved acyclic chain, so an iteration that
    resolves nothing means that only cycles remain.
    """
    columns = pointers.columns
    done = col("done")
    unresolved = materialize(pointers).withColumns(
        {"last": col("successor"), "steps": lit(1).cast("long"), "done": lit(False)}
    )
    resolved = []
    while True:
        targets = reduce(DataFrame.unionByName, resolved, unresolved).select(
            *scope,
            col("node").alias("last"),
            struct("last", "steps", "done").alias("target"),
        )
        for _ in range(JUMPS_PER_PASS):
            unresolved = unresolved.join(targets, [*scope, "last"], "left").select(
                *columns,
                coalesce("target.last", "last").alias("last"),
                (col("steps") + coalesce("target.steps", lit(0))).alias("steps"),
                coalesce("target.done", lit(True)).alias("done"),
            )
        updated = materialize(unresolved)
        resolved.append(updated.where(done))
        unresolved = updated.where(~done)
        if unresolved.isEmpty() or resolved[-1].isEmpty():
            return reduce(DataFrame.unionByName, resolved, unresolved).select(
                *columns,
                when(done, col("last")).alias("last"),
                when(done, col("steps")).alias("steps"),
            )


def to_undirected_edges(edges: DataFrame, one: str, other: str) -> DataFrame:
    """Normalize edges to distinct (`low`, `high`) pairs and drop self-loops."""
    endpoints = edges.select(
        least(one, other).alias("low"), greatest(one, other).alias("high")
    )
    return endpoints.where("low < high").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node reachable from it.

    `edges` must be in the format returned by `to_undirected_edges`. Each iteration links every node to
    its smallest lower neighbour, contracts the resulting trees to their roots, and keeps only the edges
    between trees. The number of roots at least halves every two iterations.
    """
    remaining, levels = materialize(edges), []
    while not remaining.isEmpty():
        pointers = remaining.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("successor")
        )
        roots = resolve_chains(pointers).select("node", col("last").alias("component"))
        levels.append(roots)
        contracted = to_undirected_edges(
            _relabel(_relabel(remaining, "low", roots), "high", roots), "low", "high"
        )
        remaining = materialize(contracted)
    if not levels:
        return remaining.toDF("node", "component")

    # Propagate component labels from the last iteration back through the roots of each earlier level.
    merged = levels.pop()
    for roots in reversed(levels):
        merged = materialize(_relabel(roots, "component", merged).unionByName(merged))
    return merged.unionByName(
        merged.select(col("component").alias("node"), "component").distinct()
    )


def _relabel(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component from `roots`, leaving unmatched nodes unchanged."""
    labels = roots.select(col("node").alias(column), col("component").alias("_label"))
    return (
        rows.join(labels, column, "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def find_nearest_origins(
    edges: DataFrame, origins: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each reachable `node` with its nearest `origin` and the shortest-path `distance` from it.

    `edges` are directed from `node` to `neighbour` and have a non-negative `length`. `origins` has one
    row per starting `node` within the `scope` columns, labelled by `origin`; ties on distance go to the
    smaller label. All scopes are searched at once.

    A node is open until its best path has been propagated, and only open nodes are expanded. The first
    hops reach most nodes and the rest follow sparse chains, so later iterations run more hops. Each
    iteration writes only the nodes it reached, and the shortest path to each is selected once, at the end.
    """
    key = [*scope, "node"]
    # Add zero-length self-loops so that nodes reached early in an iteration are retained until its end.
    self_loop_expr = "stack(2, node, neighbour, length, neighbour, neighbour, 0) AS (node, neighbour, length)"
    edges = materialize(edges.selectExpr(self_loop_expr).distinct())
    changes_node = col("neighbour") != col("node")
    path_struct = struct("distance", "origin")

    def get_shortest_paths(paths: DataFrame) -> DataFrame:
        nearest = F.min(struct("distance", "origin", "is_open")).alias("way")
        return paths.groupBy("node", *scope).agg(nearest).select(*key, "way.*")

    def relax_edges(paths: DataFrame) -> DataFrame:
        hop = {
            "node": col("neighbour"),
            "distance": col("distance") + col("length"),
            "is_open": changes_node,
        }
        return get_shortest_paths(
            paths.join(edges, "node")
            .where(col("is_open") | ~changes_node)
            .withColumns(hop)
        )

    reached = origins.select(
        *key, lit(0).alias("distance"), "origin", lit(True).alias("is_open")
    )
    spark = origins.sparkSession
    schema = reached.schema
    scratch_dirs = []
    num_hops = 2
    while True:
        scratch_dirs.append(scratch_path(spark))
        reached.write.parquet(scratch_dirs[-1])
        visited = spark.read.schema(schema).parquet(*scratch_dirs)
        if (
            frontier := spark.read.schema(schema)
            .parquet(scratch_dirs[-1])
            .where("is_open")
        ).isEmpty():
            return get_shortest_paths(visited).drop("is_open")
        # Mark the frontier's visited neighbours as closed to prevent backtracking in the remaining hops.
        first_hop = materialize(relax_edges(frontier))
        closed = visited.join(first_hop, key, "left_semi").withColumn(
            "is_open", lit(False)
        )
        reached = get_shortest_paths(first_hop.unionByName(closed))
        for _ in range(num_hops - 1):
            reached = relax_edges(reached)
        num_hops = min(2 * num_hops, MAX_HOPS_PER_PASS)
