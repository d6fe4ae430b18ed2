"""Tests for salted joins and aggregations, and the connected components operator built on them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from pitboss.operators.components import connected_components
from pitboss.operators.skew import left_join_lookup, with_group_rank, with_group_totals

NUM_ROWS = 3000


@pytest.fixture
def lopsided(spark):
    """Skewed DataFrame: half the rows have key 0 and the rest have unique keys. ``salt`` is a regular data column."""
    return spark.range(NUM_ROWS).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key", "'mine' AS salt"
    )


@pytest.fixture
def shuffled_joins(spark):
    """Disable auto-broadcast and AQE so that joins shuffle as they would for large tables."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def test_lookup_join_distributes_hot_key_and_keeps_unmatched_rows(
    spark, lopsided, shuffled_joins
):
    lookup_df = spark.range(2).selectExpr("id AS key", "id + 10 AS value")
    joined_rows = (
        left_join_lookup(lopsided, lookup_df, "key", ["id"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row.value for row in joined_rows if row.salt == "mine") == {
        10: 1500,
        11: 1,
        None: 1499,
    }
    assert max(Counter(row.task for row in joined_rows).values()) < NUM_ROWS / 3


def test_group_totals_and_ranks_cover_all_rows_of_hot_key(lopsided):
    totals_df = with_group_totals(
        lopsided, ["key"], ["id"], size=(F.sum, lit(1)), last=(F.max, "id")
    )
    hot_key_rows = (
        with_group_rank(totals_df, "key", ["id"], "rank").filter("key = 0").collect()
    )
    assert {(row.size, row.last) for row in hot_key_rows} == {(1500, 2998)}
    assert sorted(row.rank for row in hot_key_rows) == list(range(1500))


def test_connected_components_handles_stars_chains_self_loops_and_duplicate_edges(
    spark,
):
    chain = random.Random(0).sample(range(1000, 1020), 20)
    edges = [
        *((leaf, 500) for leaf in range(500)),
        *zip(chain, chain[1:]),
        (7, 500),
        (2000, 2001),
        (3000, 3000),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(501)),
        sorted(chain),
        [2000, 2001],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
