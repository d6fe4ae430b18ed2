"""Tests for sliding totals, interval chains and connected components against brute-force results."""

from __future__ import annotations

from collections import Counter
from random import Random

from pitboss.operators.components import connected_components
from pitboss.operators.sliding import (
    Contribution,
    each_step,
    sliding_totals,
    with_chain_start,
)
from tests.support.compare import collect_rows


def test_sliding_totals_match_brute_force(spark):
    rng = Random(3)
    rows = [
        (key, rng.randint(-30, 90), rng.randint(-2, 6), rng.randint(1, 9))
        for key in "ab" * 30
    ]
    expected = Counter()
    for key, step, width, amount in rows:
        expected.update(
            {
                (key, covered_step): amount
                for covered_step in range(step, step + width + 1)
                if -20 <= covered_step <= 80
            }
        )
    intervals_df = sliding_totals(
        spark.createDataFrame(rows, "key string, step long, width long, amount long"),
        ["key"],
        Contribution("step", "step + width", {"total": "amount"}),
    )
    totals = collect_rows(
        each_step(intervals_df.filter("total > 0"), -20, 80), "key", "step", "total"
    )
    assert sorted(totals) == sorted(
        (*key_and_step, total) for key_and_step, total in expected.items()
    )


def test_intervals_overlapping_long_interval_share_chain_start(spark):
    intervals = [(0, 0, 10), (0, 1, 2), (0, 5, 6), (0, 10, 11), (0, 12, 12)]
    chains_df = with_chain_start(
        spark.createDataFrame(intervals, "k int, a int, b int"), ["k"], "a", "b"
    )
    assert sorted(collect_rows(chains_df, "a", "chain_start")) == [
        (0, 0),
        (1, 0),
        (5, 0),
        (10, 0),
        (12, 12),
    ]


def collect_components(spark, edges: list[tuple[int, int]]) -> set[frozenset[int]]:
    nodes_by_component: dict[int, set[int]] = {}
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    for node, component in collect_rows(components_df, "node", "component"):
        nodes_by_component.setdefault(component, set()).add(node)
    return set(map(frozenset, nodes_by_component.values()))


def test_components_match_brute_force_on_chain_star_and_random_graphs(spark):
    rng = Random(5)
    edges = [(node, node + 1) for node in range(150)] + [
        (1_999, leaf) for leaf in range(1_000, 1_100)
    ]
    edges += [tuple(rng.sample(range(2_000, 2_200), 2)) for _ in range(110)] * 2
    expected: set[frozenset[int]] = set()
    for edge in edges:
        components_to_merge = {
            component for component in expected if component.intersection(edge)
        }
        expected = expected - components_to_merge | {
            frozenset(edge).union(*components_to_merge)
        }
    assert collect_components(spark, edges) == expected


def test_graph_with_only_self_loops_has_no_components(spark):
    assert collect_components(spark, [(1, 1)]) == set()
