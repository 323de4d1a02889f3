"""Partition documents that share a prefix token into bounded-size tiles and find Jaccard links within each tile.

Documents with the same shingle count and prefix form a group. Each prefix token maps to a bucket (`home`),
which near-duplicates usually share, and a group is assigned once to each distinct bucket of its tokens.
The documents in a bucket are hash-partitioned into lanes, and a tile is a pair of lanes. In skewed buckets,
comparisons are skipped between documents already known to be in the bucket's largest connected component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from headroom.llm.blocks import ddl_to_arrow_schema, iter_rows, rows_to_table
from headroom.llm.components import find_components, label_components
from headroom.llm.prefix_join import TokenSet, find_similar_pairs
from headroom.operators.skew import get_salt_count
from headroom.sources.workspace import materialize

# A document uses one unit of lane capacity per this many tokens, rounded up.
TOKENS_PER_LOAD = 512
MAX_UNSKEWED_LANES = 3

_LINK_SCHEMA = "node long, label long, partners long"
_TILE_KEY = ("home", "low", "high")


def find_links(
    members: DataFrame, percent: int, count_links: bool, lane_texts: int
) -> DataFrame:
    """Return sets of linked nodes for `find_components`, with each node's match count (`partners`) per set.

    `members` has the columns `node`, `n_shingles`, `copies`, `tokens` and `prefix`. `partners` sums to a
    node's total link count only if `count_links` is set; otherwise just enough links are found to connect it.
    """
    load = ceil(octet_length("tokens") / (8 * TOKENS_PER_LOAD))
    num_lanes = col("lanes")
    members = members.withColumns(
        {"group": xxhash64("n_shingles", "prefix"), "load": load, "clique": col("node")}
    )
    visits = materialize(
        members.select("group", "node", "load")
        .join(_assign_home_groups(members), "group")
        .drop("group")
    )
    buckets = materialize(
        visits.groupBy("home").agg(ceil(F.sum("load") / lane_texts).alias("lanes"))
    )
    visits = visits.join(buckets, "home").withColumn("lane", _lane(num_lanes))
    unskewed_visits = visits.where(num_lanes <= MAX_UNSKEWED_LANES).withColumn(
        "facing", sequence(lit(0), num_lanes - 1)
    )
    if buckets.where(num_lanes > MAX_UNSKEWED_LANES).isEmpty():
        return _verify(unskewed_visits, members, percent)

    skewed_visits = visits.where(num_lanes > MAX_UNSKEWED_LANES)
    links = _find_clique_links(
        skewed_visits.select("home", "node").join(members, "node"), percent
    )
    components = links.select("node", col("label").alias("component"))
    members = members.join(components, "node", "left").withColumn(
        "clique", coalesce("component", "node")
    )
    links = links.unionByName(_verify(unskewed_visits, members, percent))
    if not count_links:
        adjacent_lanes = array(
            *(pmod(col("lane") + offset, num_lanes) for offset in (-1, 0, 1))
        )
        links = links.unionByName(
            _verify(
                skewed_visits.withColumn("facing", adjacent_lanes), members, percent
            )
        )
        components = find_components(links)
    return links.unionByName(
        _verify(
            _split_by_largest_component(skewed_visits, components, lane_texts),
            members,
            percent,
        )
    )


def _lane(num_lanes: Column) -> Column:
    return pmod(xxhash64("node"), num_lanes)


def _assign_home_groups(members: DataFrame) -> DataFrame:
    """Return one row per `group` and bucket (`home`), with the group's prefix tokens in that bucket (`own_tokens`).

    A token's bucket is the lowest group ID whose prefix contains it. Tokens in only one document's prefix are dropped.
    """
    groups = members.groupBy("group", "prefix").count()
    postings = groups.select("group", "count", explode("prefix").alias("token"))
    token_stats = postings.groupBy("token").agg(
        F.min("group").alias("home"), F.sum("count").alias("texts")
    )
    bucketed_postings = postings.join(
        materialize(token_stats.where("texts > 1").drop("texts")), "token"
    )
    return materialize(
        bucketed_postings.groupBy("group", "home").agg(
            collect_list("token").alias("own_tokens")
        )
    )


def _find_clique_links(skewed_members: DataFrame, percent: int) -> DataFrame:
    """Link documents so similar to their bucket's majority token set that every pair must meet the threshold.

    The overlap of two documents is at least the number of majority tokens minus those missing from each.
    This lower bound is a sum of one term per document, so documents can be tested independently and
    links counted without enumerating pairs.
    """

    @arrow_udf("array<long>")
    def unpack_tokens(packed: pa.Array) -> pa.Array:
        return pa.array(
            [np.frombuffer(tokens.as_py(), np.int64) for tokens in packed],
            pa.list_(pa.int64()),
        )

    token_counts = (
        skewed_members.select("home", explode(unpack_tokens("tokens")).alias("token"))
        .groupBy("home", "token")
        .count()
    )
    bucket_sizes = skewed_members.groupBy("home").agg(count("*").alias("texts"))
    majority_tokens = (
        materialize(token_counts)
        .join(materialize(bucket_sizes), "home")
        .where("2 * count > texts")
    )
    majority_tokens = materialize(
        majority_tokens.groupBy("home").agg(collect_list("token").alias("usual"))
    )
    overlap = size(array_intersect(unpack_tokens("tokens"), "usual")).cast("long")
    clique_members = skewed_members.join(majority_tokens, "home").where(
        (100 + percent) * (2 * overlap - size("usual"))
        >= 2 * percent * col("n_shingles")
    )
    clique_members = materialize(
        clique_members.groupBy("node", "copies").agg(F.min("home").alias("home"))
    )
    clique_totals = materialize(
        clique_members.groupBy("home").agg(
            F.min("node").alias("label"), F.sum("copies").alias("rows")
        )
    )
    return clique_members.join(clique_totals, "home").select(
        "node", "label", (col("rows") - col("copies")).alias("partners")
    )


def _split_by_largest_component(
    skewed_visits: DataFrame, components: DataFrame, lane_texts: int
) -> DataFrame:
    """Reassign lanes so that all pairs in a bucket are compared except those within its largest `component`."""
    skewed_visits = skewed_visits.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    skewed_visits = materialize(skewed_visits.drop("lanes", "lane"))
    component_loads = skewed_visits.groupBy("home", "component").agg(
        F.sum("load").alias("load")
    )
    lane_counts = component_loads.groupBy("home").agg(
        F.max(struct("load", "component")).component.alias("largest"),
        ceil(F.max("load") / lane_texts).alias("inner"),
        ceil((F.sum("load") - F.max("load")) / lane_texts).alias("outer"),
    )
    in_largest = col("component") == col("largest")
    num_inner_lanes = col("inner")
    num_outer_lanes = col("outer")
    lane = when(in_largest, num_outer_lanes + _lane(num_inner_lanes)).otherwise(
        _lane(num_outer_lanes)
    )
    candidate_lanes = sequence(
        lit(0),
        when(in_largest, num_outer_lanes).otherwise(num_outer_lanes + num_inner_lanes)
        - 1,
    )
    return skewed_visits.join(
        materialize(lane_counts.where(num_outer_lanes > 0)), "home"
    ).withColumns({"lane": lane, "facing": candidate_lanes})


def _verify(visits: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Compare each document with those in its candidate lanes (`facing`) of the same bucket and return the links."""
    documents = members.select("node", "n_shingles", "copies", "clique", "tokens")
    tiles = (
        visits.join(documents, "node")
        .withColumn("other", explode("facing"))
        .withColumns({"low": least("lane", "other"), "high": greatest("lane", "other")})
        .select(*_TILE_KEY, "lane", "own_tokens", *documents.columns)
        .repartition(get_salt_count(members.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "node")
    )
    return materialize(
        tiles.mapInArrow(
            partial(
                _join_tiles, percent=percent, schema=ddl_to_arrow_schema(_LINK_SCHEMA)
            ),
            _LINK_SCHEMA,
        )
    )


def _join_tiles(
    batches: Iterable[pa.RecordBatch], percent: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    tiles = groupby(iter_rows(batches), itemgetter(*_TILE_KEY))
    links = (
        link
        for (_, low, high), rows in tiles
        for link in _join_tile(rows, percent, low != high)
    )
    for link_batch in batched(links, 10_000):
        yield from rows_to_table(link_batch, schema).to_batches()


def _join_tile(rows: Iterable[dict], percent: int, cross_lane: bool) -> Iterator[tuple]:
    """Yield one row per linked document in a tile, regardless of its match count. `rows` must be sorted by node."""
    token_sets = []
    node_metadata = []
    bucket_tokens = set()
    for row in rows:
        token_sets.append(
            TokenSet(
                row["n_shingles"], np.frombuffer(row["tokens"], np.int64), row["lane"]
            )
        )
        node_metadata.append((row["node"], row["copies"], row["clique"]))
        bucket_tokens.update(row["own_tokens"])

    num_nodes, (nodes, copies, cliques) = len(token_sets), np.array(node_metadata).T
    labels = np.arange(num_nodes)
    match_counts = np.zeros(num_nodes)
    for pairs in find_similar_pairs(
        token_sets, np.fromiter(bucket_tokens, np.int64), percent, cross_lane
    ):
        left, right = np.compress(cliques[pairs[0]] != cliques[pairs[1]], pairs, axis=1)
        match_counts += np.bincount(left, copies[right], num_nodes) + np.bincount(
            right, copies[left], num_nodes
        )
        labels = label_components(num_nodes, labels[left], labels[right])[labels]
    for index in np.flatnonzero(match_counts):
        yield nodes[index], nodes[labels[index]], int(match_counts[index])
