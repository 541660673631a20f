"""Test the graph algorithms against sequential reference implementations."""

import random
from collections import Counter
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pytest

from flowslice.models import network
from flowslice.operators import graph, grouping
from flowslice.reports.sql import WITH_MOVEMENT
from flowslice.sources.tables import read_positions
from tests.support import assert_same_rows, create_df, collect_rows, run_sql

EDGE_SCHEMA = "src string, dst string, weight bigint"
HANDOVER_COUNTS = f"""{WITH_MOVEMENT}
    SELECT from_cell_id, to_cell_id, count(*) FROM handovers GROUP BY ALL"""


def make_edge_case_graph():
    """Build a graph with a hub, directed cycle, sink, equal-weight grid and isolated pair."""
    hub = [(f"leaf{leaf}", "", 3 + leaf % 5) for leaf in range(70)]
    ring = [(f"ring{i}", f"ring{(i + 1) % 40}", 9) for i in range(40)]
    grid = [
        (f"grid{x}.{y}", f"grid{x + dx}.{y + 1 - dx}", 2)
        for x in range(8)
        for y in range(8)
        for dx in (0, 1)
    ]
    return [
        *hub,
        *ring,
        *grid,
        ("", "ring0", 1),
        ("ring7", "dead end", 4),
        ("é", "😀", 1),
    ]


@pytest.fixture(params=["realistic", "awkward"])
def edges(request, medium_data):
    if request.param == "awkward":
        return make_edge_case_graph()
    return run_sql(medium_data, HANDOVER_COUNTS).fetchall()


def pair_weights(edges):
    edge_weights = Counter()
    weighted_degrees = Counter()
    for source, target, weight in edges:
        edge_weights[min(source, target), max(source, target)] += weight
        weighted_degrees.update({source: weight, target: weight})
    return edge_weights, weighted_degrees


def merge_groups(nodes, pairs, max_size=float("inf")):
    groups = {node: {node} for node in nodes}
    for a, b in pairs:
        if len(merged := groups[a] | groups[b]) <= max_size:
            groups.update(dict.fromkeys(merged, merged))
    return groups


def test_handover_graph_matches_sql(spark, odd_data):
    actual = network.build_handover_graph(read_positions(spark, odd_data))
    assert_same_rows(actual, run_sql(odd_data, HANDOVER_COUNTS).fetchall())


def test_centrality_matches_exact_pagerank(spark, edges):
    actual = collect_rows(
        network.compute_centrality(create_df(spark, edges, EDGE_SCHEMA))
    )
    node_index = {row[0]: index for index, row in enumerate(actual)}
    num_nodes = len(actual)
    adjacency = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        adjacency[node_index[source], node_index[target]] = weight
    out_weights = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, adjacency / np.maximum(out_weights, 1), 1 / num_nodes
    )
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    assert [row[1:3] for row in actual] == list(
        zip(adjacency.sum(axis=0), adjacency.sum(axis=1))
    )
    assert [row[3] for row in actual] == pytest.approx(scores, rel=1e-3)
    assert sum(row[3] for row in actual) == pytest.approx(1)


def test_tuning_clusters_are_connected_components_of_heavy_edges(spark, edges):
    edge_weights, weighted_degrees = pair_weights(edges)
    heavy_edges = [
        pair
        for pair, weight in edge_weights.items()
        if weight * 10 >= max(map(weighted_degrees.get, pair))
    ]
    assert_same_rows(
        network.find_tuning_clusters(create_df(spark, edges, EDGE_SCHEMA)),
        [
            (cell, min(group), len(group))
            for cell, group in merge_groups(weighted_degrees, heavy_edges).items()
        ],
    )


def test_connected_components_on_long_chain(spark):
    nodes = [f"{i:04d}" for i in range(9000)]
    random.Random(1).shuffle(nodes)
    chain = create_df(spark, [(a, b, 1) for a, b in pairwise(nodes)], EDGE_SCHEMA)
    non_root_nodes = sorted(nodes)[1:]
    assert_same_rows(
        graph.connected_components(chain), [(node, "0000") for node in non_root_nodes]
    )


def greedy_groups(edges, max_size=30):
    edge_weights, weighted_degrees = pair_weights(edges)
    groups = merge_groups(
        weighted_degrees,
        sorted(edge_weights, key=lambda pair: (-edge_weights[pair], pair)),
        max_size,
    )
    return {node: min(group) for node, group in groups.items()}


def random_edges(rng, num_nodes, count):
    endpoints = [rng.sample(range(num_nodes), 2) for _ in range(count)]
    return [(f"n{a:03d}", f"n{b:03d}", rng.randint(1, 9)) for a, b in endpoints]


def make_heavy_chains_with_leaves():
    """Build chains where filling a group with its first cell's leaves would cut a heavy edge."""
    chain = [("a", "b", 1000), ("b", "c", 800), ("c", "d", 640)]
    component = chain + [("a", f"leaf{leaf}", 1) for leaf in range(28)]
    return [
        (f"{i}{a}", f"{i}{b}", weight) for i in range(5) for a, b, weight in component
    ]


def test_paging_areas_match_greedy_grouping(spark, edges):
    _, weighted_degrees = pair_weights(edges)
    assert_same_rows(
        network.build_paging_areas(create_df(spark, edges, EDGE_SCHEMA)),
        [
            (cell, weighted_degrees[cell], area)
            for cell, area in greedy_groups(edges).items()
        ],
    )


def test_paging_areas_on_large_network(spark, large_data):
    edges = run_sql(large_data, HANDOVER_COUNTS).fetchall()
    actual = grouping.build_bounded_groups(create_df(spark, edges, EDGE_SCHEMA), 30)
    assert_same_rows(actual, greedy_groups(edges).items())


@pytest.mark.parametrize(
    "edge_list",
    [make_heavy_chains_with_leaves(), random_edges(random.Random(3), 400, 1500)],
    ids=["heavy chains", "random"],
)
def test_bounded_groups_match_greedy_grouping(spark, edge_list):
    actual = grouping.build_bounded_groups(create_df(spark, edge_list, EDGE_SCHEMA), 30)
    assert_same_rows(actual, greedy_groups(edge_list).items())


def test_monotonic_weight_chain_across_regions_converges_in_few_iterations(
    spark, monkeypatch
):
    monkeypatch.setattr(grouping, "EDGES_PER_REGION", 120)
    decide_spy = Mock(wraps=grouping._decide_by_region)
    monkeypatch.setattr(grouping, "_decide_by_region", decide_spy)
    chain = [(f"{i:03d}", f"{i + 1:03d}", i + 1) for i in range(300)]
    actual = grouping.build_bounded_groups(create_df(spark, chain, EDGE_SCHEMA), 30)
    assert_same_rows(actual, greedy_groups(chain).items())
    assert 1 < decide_spy.call_count < 12


@pytest.mark.parametrize("seed", range(30))
def test_region_merges_are_consistent_with_global_grouping(seed):
    rng = random.Random(seed)
    edge_list = random_edges(rng, 40, 70)
    edge_weights, weighted_degrees = pair_weights(edge_list)
    region = set(rng.sample(sorted(weighted_degrees), 30))
    region_edges = [
        ((a, 1), (b, 1), a in region and b in region)
        for a, b in sorted(edge_weights, key=lambda pair: (-edge_weights[pair], pair))
        if a in region or b in region
    ]
    global_groups = greedy_groups(edge_list, max_size=5)
    merges = grouping.find_safe_merges(region_edges, max_size=5)
    assert merges and all(
        global_groups[old] == global_groups[new]
        for (old, _), (new, _) in merges.items()
    )
