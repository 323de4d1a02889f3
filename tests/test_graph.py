"""Test graph operators against breadth-first search on long chains, cycles, stars and random edges."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import pyarrow.parquet as pq

from headroom.operators import graph
from headroom.operators.graph import (
    connected_components,
    resolve_chains,
    find_nearest_origins,
    to_undirected_edges,
)
from headroom.plans.network.groups import overdue_contagion
from headroom.sources.workspace import scratch_path
from tests.builders import JAN, PARENT, balance, limit, loan
from tests.comparing import make_df, collect_sorted


def make_graph_edges(chain_length: int) -> list[tuple[int, int]]:
    rng = random.Random(1)
    ordered_chain = pairwise(range(chain_length))
    shuffled_chain = pairwise(rng.sample(range(1000, 2000), chain_length))
    star = ((2999, leaf) for leaf in range(2000, 2300))
    cycle = [(3000, 3001), (3001, 3002), (3002, 3000), (3001, 3000), (3001, 3001)]
    random_edges = (tuple(rng.sample(range(4000, 4300), 2)) for _ in range(170))
    return [*ordered_chain, *shuffled_chain, *star, *cycle, *random_edges]


def distances_from(start: int, edges: list[tuple[int, int]]) -> dict[int, int]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components(spark):
    edges = make_graph_edges(chain_length=200)
    expected = {}
    for node in sorted({node for edge in edges for node in edge}):
        if node not in expected:
            expected |= dict.fromkeys(distances_from(node, edges), node)
    result_df = connected_components(
        to_undirected_edges(make_df(spark, "a int, b int", edges), "a", "b")
    )
    assert collect_sorted(result_df, "node", "component") == sorted(expected.items())


def test_resolve_chains_returns_terminal_node_or_null_for_cycles(spark):
    chain = [("chain", node, node + 1) for node in range(1000)]
    chain_into_cycle = [("ring", node, node + 1) for node in range(40)] + [
        ("ring", 40, 33)
    ]
    result_df = resolve_chains(
        make_df(
            spark, "scope string, node int, successor int", chain + chain_into_cycle
        ),
        ["scope"],
    )
    assert collect_sorted(result_df) == [
        (*row, 1000, 1000 - row[1]) for row in chain
    ] + [(*row, None, None) for row in chain_into_cycle]


def test_find_nearest_origins(spark):
    edges = make_graph_edges(chain_length=15)
    origins = {
        "one": [0, 14, 2005, 2006, 9999],
        "two": [3, 3000, *range(4000, 4300, 9)],
    }
    expected = {}
    for scope, nodes in origins.items():
        for origin in nodes:
            for node, distance in distances_from(origin, edges).items():
                expected[scope, node] = min(
                    (distance, origin), expected.get((scope, node), (distance, origin))
                )

    edge_rows = [(*pair, 1) for edge in edges for pair in (edge, edge[::-1])]
    origin_rows = [
        (scope, node, node) for scope, nodes in origins.items() for node in nodes
    ]
    result_df = find_nearest_origins(
        make_df(spark, "node int, neighbour int, length int", edge_rows),
        make_df(spark, "scope string, node int, origin int", origin_rows),
        ["scope"],
    )
    assert collect_sorted(result_df, "scope", "node", "distance", "origin") == sorted(
        key + nearest for key, nearest in expected.items()
    )


def test_long_chain_traversal_does_not_rewrite_hub_rows(spark, monkeypatch):
    edges = [(0, -leaf) for leaf in range(1, 3000)] + list(pairwise(range(201)))
    edge_rows = [(*pair, 1) for edge in edges for pair in (edge, edge[::-1])]
    edges_df = make_df(spark, "node int, neighbour int, length int", edge_rows)
    scratch_paths = []
    monkeypatch.setattr(
        graph,
        "scratch_path",
        lambda session: scratch_paths.append(scratch_path(session))
        or scratch_paths[-1],
    )
    result_df = find_nearest_origins(
        edges_df, make_df(spark, "node int, origin int", [(0, 0)])
    )
    assert collect_sorted(result_df, "node", "distance") == sorted(
        distances_from(0, edges).items()
    )
    assert (
        max(pq.read_table(path).num_rows for path in scratch_paths[2:])
        <= graph.MAX_HOPS_PER_PASS + 2
    )


def test_customers_sharing_a_contract_are_one_hop_apart(spark, book):
    data = book(
        loan=[loan(customer, 1) for customer in (1, 2, 3)],
        limit=[limit(2, PARENT, 1, holder=4)],
        overdue=[balance("overdue", 3, 1)],
    )
    hops = {"1": 1, "2": 1, "3": 0, "4": 2}
    assert collect_sorted(overdue_contagion(spark, data)) == [
        (JAN, customer, hop, "3") for customer, hop in hops.items()
    ]
