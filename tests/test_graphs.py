"""Graph algorithms and basket pair counts match brute-force reference results."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from doorstep import jobs
from doorstep.analytics.baskets import LARGE_BASKET_THRESHOLD, find_frequent_pairs
from doorstep.operators import graphs
from tests.support import make_dataframe, collect_sorted, run_sql

EDGE_SCHEMA = "source long, target long"


def make_chain(start: int, length: int) -> list[tuple[int, int]]:
    return [(node, node + 1) for node in range(start, start + length)]


def make_random_graph(seed: int) -> list[tuple[int, int]]:
    """Generate random edges with self-loops, duplicates, a hub and an isolated cycle."""
    rng = Random(seed)
    edges = [(rng.randrange(-20, 100), rng.randrange(-20, 100)) for _ in range(150)]
    hub_edges = [(leaf, 0) for leaf in range(200, 270)]
    return [*edges, *edges[:10], (5, 5), *hub_edges, *make_chain(300, 6), (306, 300)]


def bfs_levels(start: int, neighbours: dict[int, set[int]]):
    """Yield the sets of nodes 0, 1, 2, ... hops from `start`."""
    visited, frontier = set(), {start}
    while frontier:
        yield frontier
        visited |= frontier
        frontier = {
            neighbour for node in frontier for neighbour in neighbours.get(node, ())
        } - visited


def test_connected_components(cluster):
    edges = make_random_graph(1) + make_chain(1000, 300)
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    components = {
        node: set().union(*bfs_levels(node, neighbours)) for node in neighbours
    }
    actual = graphs.connected_components(make_dataframe(cluster, edges, EDGE_SCHEMA))
    assert collect_sorted(actual) == sorted(
        (node, min(c), len(c)) for node, c in components.items()
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_nearest_goals(cluster, seed):
    edges = make_random_graph(seed)
    goals = set(Random(seed).sample(range(100), 9))
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
    expected = []
    for node in sorted(neighbours.keys() - goals):
        goals_by_level = [
            (hops, level & goals)
            for hops, level in enumerate(bfs_levels(node, neighbours))
        ]
        expected += [
            (node, min(reached), hops) for hops, reached in goals_by_level if reached
        ][:1]

    goals_df = make_dataframe(cluster, [(goal,) for goal in goals], "node long")
    assert (
        collect_sorted(
            graphs.find_nearest_goals(
                make_dataframe(cluster, edges, EDGE_SCHEMA), goals_df
            )
        )
        == expected
    )


def test_long_chain_search_converges_in_few_iterations(spark):
    edges = make_dataframe(spark, make_chain(0, 2000), EDGE_SCHEMA)
    goals = make_dataframe(spark, [(2000,)], "node long")
    with patch.object(
        graphs, "materialize", wraps=graphs.materialize
    ) as materialize_spy:
        actual = collect_sorted(graphs.find_nearest_goals(edges, goals))
    assert actual == [(node, 2000, 2000 - node) for node in range(2000)]
    assert materialize_spy.call_count <= 14


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_substitute_importance_matches_exact_pagerank(spark, data_dirs, tables):
    edges = run_sql(
        data_dirs[tables],
        "SELECT item_replaced_id, item_id FROM norm_order_items WHERE item_replaced_id <> item_id",
    ).fetchall()
    items = sorted({item for edge in edges for item in edge})
    n = len(items)
    weights = np.zeros((n, n))
    for source, target in edges:
        weights[items.index(source), items.index(target)] += 1
    out_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix = out_weights / out_weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15) / n
    )

    actual = collect_sorted(jobs.substitute_importance(spark, data_dirs[tables]))
    assert [row[:3] for row in actual] == list(
        zip(items, weights.sum(axis=0), weights.sum(axis=1))
    )
    assert [row[3] for row in actual] == pytest.approx(list(scores), rel=1e-3)


@pytest.mark.parametrize("large_baskets", [1, 6])
def test_pair_counts_are_exact_when_large_baskets_are_handled_separately(
    cluster, large_baskets
):
    rng = Random(large_baskets)
    sizes = [LARGE_BASKET_THRESHOLD + 20] * large_baskets + [
        rng.randint(1, 9) for _ in range(200)
    ]
    baskets = [sorted(rng.sample(range(120), size)) for size in sizes]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    order_items = [
        (order_id, item) for order_id, basket in enumerate(baskets) for item in basket
    ]
    actual = find_frequent_pairs(
        make_dataframe(cluster, order_items, "order_id long, item_id long"),
        min_orders=3,
    )
    assert collect_sorted(actual) == sorted(
        (*pair, n) for pair, n in counts.items() if n >= 3
    )
