"""Group related alerts into incidents, so that each outage is reported once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, row_number

from pitboss.operators.components import connected_components
from pitboss.operators.sliding import with_chain_start
from pitboss.session import stage


def group_into_incidents(runs: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each run with the number, run count and time range of its incident.

    Runs with the same receiver are linked if they overlap in time and share a rule or a game; an incident
    is a connected component of that graph. To avoid a pairwise join, overlapping runs of a rule collapse into
    one *node*, and each chain of overlapping runs of a game links its nodes to its first node.
    """
    intervals = stage(
        runs.join(rules.select("rule_id", "receiver"), "rule_id").select(
            "rule_id",
            "series",
            "started_at",
            "last_breach_at",
            "receiver",
            "labels.game_id",
        )
    )
    nodes = _find_overlap_chains(intervals, ["rule_id"]).selectExpr(
        "rule_id", "started_at", "struct(chain_start, rule_id) AS node"
    )
    run_nodes = intervals.join(nodes, ["rule_id", "started_at"])
    run_components = stage(
        run_nodes.join(
            connected_components(_build_game_edges(run_nodes)), "node", "left"
        ).withColumn("component", coalesce("component", "node"))
    )
    return run_components.join(
        _number_incidents(run_components), ["receiver", "component"]
    ).select(
        "rule_id",
        "series",
        "started_at",
        "receiver",
        "incident_no",
        "incident_runs",
        "incident_start",
        "incident_end",
    )


def _find_overlap_chains(
    intervals: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Find the start of the chain of overlapping runs for each key and start time. Runs with the same start
    are aggregated first, which leaves at most one row per tick to sort."""
    starts = intervals.groupBy(*keys, "started_at").agg(
        F.max("last_breach_at").alias("last_breach_at"), *extra_aggs
    )
    return with_chain_start(starts, keys, "started_at", "last_breach_at")


def _build_game_edges(run_nodes: DataFrame) -> DataFrame:
    keys = ["receiver", "game_id"]
    game_runs = run_nodes.filter("game_id IS NOT NULL")
    hub = F.min("first_node").over(Window.partitionBy(*keys, "chain_start"))
    hubs = _find_overlap_chains(
        game_runs, keys, F.min("node").alias("first_node")
    ).select(*keys, "started_at", hub.alias("hub"))
    return game_runs.join(hubs, [*keys, "started_at"]).selectExpr(
        "node AS a", "hub AS b"
    )


def _number_incidents(run_components: DataFrame) -> DataFrame:
    """Number each receiver's incidents by start time and rule.

    The number is the count of earlier incidents plus the rank among those with the same start time. This
    avoids sorting all of a high-volume receiver's incidents in one task.
    """
    incidents = run_components.groupBy("receiver", "component").agg(
        count("*").alias("incident_runs"),
        F.min("started_at").alias("incident_start"),
        F.max("last_breach_at").alias("incident_end"),
        F.min("node").alias("first_node"),
    )
    start_keys = ["receiver", "incident_start"]
    running_count = F.sum("count").over(
        Window.partitionBy("receiver").orderBy("incident_start")
    )
    offsets = (
        incidents.groupBy(*start_keys)
        .count()
        .select(*start_keys, (running_count - col("count")).alias("earlier"))
    )
    rank = row_number().over(Window.partitionBy(*start_keys).orderBy("first_node"))
    ranked = incidents.withColumn("rank", rank).join(offsets, start_keys)
    return ranked.withColumn("incident_no", expr("int(earlier + rank)"))
