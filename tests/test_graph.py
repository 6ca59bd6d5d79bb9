"""Compare the graph operators with sequential reference implementations."""

from collections import defaultdict
from random import Random
from unittest.mock import patch

import pytest

from chainloom.operators import graph
from chainloom.sources.scratch import materialize
from tests.compare import to_sorted_tuples
from tests.made_up import make_df


def make_edges_df(spark, edges):
    symmetric_edges = {edge for a, b in edges if a != b for edge in ((a, b), (b, a))}
    return materialize(
        make_df(spark, "node INT, neighbour INT", sorted(symmetric_edges))
    )


def test_connected_components_on_long_chain_star_and_small_clusters(spark):
    rng = Random(5)
    chain, star = range(400), range(1000, 1200)
    edges = [(n, n + 1) for n in chain] + [(star[0], n) for n in star[1:]]
    edges += [tuple(rng.sample(range(2000, 2100), 2)) for _ in range(50)]
    expected = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected |= dict.fromkeys(merged, merged)

    actual = defaultdict(set)
    for node, component in to_sorted_tuples(
        graph.connected_components(make_edges_df(spark, edges))
    ):
        actual[component].add(node)
    assert all(members == expected[component] for component, members in actual.items())
    assert sum(map(len, actual.values())) == len(expected)


def test_label_propagation_averages_neighbour_scores_synchronously(spark):
    rng = Random(6)
    edges = [(n, n + 1) for n in range(12)] + [
        tuple(rng.sample(range(5), 2)) for _ in range(4)
    ]
    seeds = {0: "red", 3: "blue", 99: "unlinked"}
    n_steps = 7
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    seed_scores = dict.fromkeys(seeds.items(), 1.0)
    scores, arrival_steps = {}, {}
    for step in range(1, n_steps + 1):
        prev_scores = scores | seed_scores
        means = {
            (node, label): sum(prev_scores.get((n, label), 0) for n in neighbours)
            / len(neighbours)
            for node, neighbours in adjacency.items()
            for label in seeds.values()
            if node not in seeds
        }
        scores = {key: mean for key, mean in means.items() if mean}
        arrival_steps = dict.fromkeys(scores, step) | arrival_steps

    seeds_df = make_df(spark, "node INT, label STRING", list(seeds.items()))
    assert to_sorted_tuples(
        graph.spread_labels(make_edges_df(spark, edges), seeds_df, n_steps)
    ) == [
        (*key, pytest.approx(scores[key]), arrival_steps[key]) for key in sorted(scores)
    ]


def test_earliest_arrivals_respect_time_order_and_prefer_earlier_indirect_path(spark):
    rng = Random(7)
    # The direct edge to node 4 is found first, but only the indirect path is in time to reach node 5.
    edges = [
        (0, 4, 50),
        (0, 1, 1),
        (1, 2, 2),
        (2, 4, 3),
        (4, 5, 10),
        (5, 6, 10),
        (5, 0, 60),
    ]
    edges += [
        (*rng.sample([0, *range(10, 40)], 2), timestamp)
        for timestamp in range(100, 190)
    ]
    expected = {0: None}
    for source, target, timestamp in sorted(edges, key=lambda edge: edge[2]):
        if source in expected and timestamp > (expected[source] or 0):
            expected.setdefault(target, timestamp)

    edges_df = materialize(make_df(spark, "source INT, target INT, at INT", edges))
    arrivals = dict(
        to_sorted_tuples(
            graph.earliest_arrivals(edges_df, make_df(spark, "node INT", [(0,)]))
        )
    )
    assert arrivals == expected
    assert arrivals[5] == 10 and 6 not in arrivals


def test_long_relay_chain_converges_in_few_steps_and_stops_at_out_of_order_edge(spark):
    chain = [(n, n + 1, 10 + n) for n in range(1000)]
    chain += [(source, target, timestamp + 3) for source, target, timestamp in chain]
    unreachable_tail = [(1000, 1001, 5), (1001, 1002, 2000)]
    cycle = [(2000, 2001, 1), (2001, 2002, 2), (2002, 2000, 3)]
    edges_df = materialize(
        make_df(
            spark, "source INT, target INT, at INT", chain + unreachable_tail + cycle
        )
    )
    with patch.object(graph, "materialize", wraps=materialize) as materialize_spy:
        arrivals = graph.earliest_arrivals(
            edges_df, make_df(spark, "node INT", [(0,), (500,)])
        )
    assert dict(to_sorted_tuples(arrivals)) == {n: 9 + n for n in range(1001)} | {
        0: None,
        500: None,
    }
    assert materialize_spy.call_count < 20


def test_relays_with_parallel_edges_follow_only_edges_after_arrival(spark, monkeypatch):
    monkeypatch.setattr(graph, "MAX_RELAY_MOVES", 3)
    monkeypatch.setattr(graph, "STEPS_BETWEEN_WRITES", 1)
    rng = Random(8)
    edges = [
        (node // 2, node, 4 * node.bit_length() + rng.randrange(12))
        for node in range(2, 200)
        for _ in range(rng.randint(1, 4))
    ]
    expected = {1: None}
    for source, target, timestamp in sorted(edges, key=lambda edge: edge[2]):
        if source in expected and timestamp > (expected[source] or 0):
            expected.setdefault(target, timestamp)
    edges_df = materialize(make_df(spark, "source INT, target INT, at INT", edges))
    arrivals = graph.earliest_arrivals(edges_df, make_df(spark, "node INT", [(1,)]))
    assert dict(to_sorted_tuples(arrivals)) == expected
    assert 50 < len(expected) < 199
