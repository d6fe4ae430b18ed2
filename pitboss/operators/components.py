"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pitboss.operators.skew import left_join_lookup
from pitboss.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``a``-``b`` to the representative node of its ``component``.

    Each iteration merges every node into its leader, the lowest-ranked of itself and its neighbours. Ranking
    alternates between natural node order, which contracts a star around a low-ranked node in one step, and a
    reseeded hash order, which shrinks any graph by a constant fraction. Even long chains take O(log n) iterations.
    Lookup joins are salted to handle skew, such as one node with most edges or one component with most nodes.
    """
    leader_mappings: list[DataFrame] = []
    remaining_edges = stage(_normalize_edges(edges))
    while not remaining_edges.isEmpty():
        leaders = stage(_select_leaders(remaining_edges, seed=len(leader_mappings)))
        remaining_edges = stage(
            _normalize_edges(_contract_edges(remaining_edges, leaders))
        )
        leader_mappings.append(leaders)
    components = (
        leader_mappings.pop()
        if leader_mappings
        else _select_leaders(remaining_edges, seed=0)
    )
    for leaders in reversed(leader_mappings):
        components = _resolve_leaders(leaders, components)
    return components.withColumnRenamed("leader", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    rank_expr = (
        f"struct(xxhash64(candidate, {seed}), candidate)" if seed % 2 else "candidate"
    )
    candidates = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)"
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(candidate, {rank_expr}) AS leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    endpoints = edges.selectExpr("struct(a, b) AS edge", "explode(array(a, b)) AS node")
    endpoint_leaders = left_join_lookup(endpoints, leaders, "node", ["edge"])
    return endpoint_leaders.groupBy("edge").agg(
        F.min("leader").alias("a"), F.max("leader").alias("b")
    )


def _resolve_leaders(leaders: DataFrame, later_leaders: DataFrame) -> DataFrame:
    """Replace each leader with the one it merged into in a later iteration, if any."""
    updates = later_leaders.selectExpr("node AS leader", "leader AS moved")
    return left_join_lookup(leaders, updates, "leader", ["node"]).selectExpr(
        "node", "coalesce(moved, leader) AS leader"
    )
