"""Tests for learned partitioning and k-NN search, using brute force as the reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from pitboss.llm import jobs
from pitboss.llm.neighbours import PartitionIndex, select_valid_vectors
from pitboss.llm.partition_router import balanced_partition, build_knn_graph
from tests.llm.samples import table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(16, 12))[np.arange(count) % 16] + rng.normal(
        0, 0.4, (count, 12)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_similarity(a: list[float], b: list[float]) -> float:
    return math.sumprod(a, b) / (math.hypot(*a) * math.hypot(*b))


def brute_force_knn(
    vectors: dict[int, list[float]], query_stride: int, k: int
) -> set[tuple[int, int, int]]:
    neighbours = set()
    for query_id in (vec_id for vec_id in vectors if vec_id % query_stride == 0):
        candidates = (
            vec_id
            for vec_id in vectors.keys() - {query_id}
            if len(vectors[vec_id]) == len(vectors[query_id])
        )
        ranked = sorted(
            (-cosine_similarity(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in candidates
        )
        neighbours |= {
            (query_id, rank, vec_id) for rank, (_, vec_id) in enumerate(ranked[:k], 1)
        }
    return neighbours


def test_graph_partitions_are_balanced_with_small_edge_cut():
    vectors = make_clustered_vectors(1003)
    neighbours = build_knn_graph(vectors)
    partition_ids = balanced_partition(vectors, neighbours, 8, np.random.default_rng(0))
    assert set(np.bincount(partition_ids, minlength=8)) == {125, 126}
    assert np.mean(partition_ids[neighbours] == partition_ids[:, None]) > 0.85


@pytest.fixture(scope="module")
def crowded(spark) -> tuple[dict, PartitionIndex]:
    """Return clustered vectors of varying magnitude and their index. A third of the vectors are identical."""
    unit_vectors = make_clustered_vectors(1200)
    vectors = {
        i: (unit_vectors[i] * (1 + i % 7) if i % 3 else unit_vectors[0]).tolist()
        for i in range(1200)
    }
    return vectors, PartitionIndex.build(
        select_valid_vectors(table(spark, vectors.items(), VECTORS_SCHEMA)),
        max_sample=900,
    )


def test_probing_all_partitions_in_small_blocks_matches_brute_force_including_ties(
    crowded,
):
    vectors, index = crowded
    assert sum(index.sizes[12]) == len(vectors) and index.routers[12].partitions == 16
    results = index.search(
        index.rows.filter("id % 10 = 0"), 5, probes=16, block_components=2000
    ).collect()
    assert {row[:3] for row in results} == brute_force_knn(vectors, 10, 5)


def test_tuned_search_reaches_reported_recall_with_few_probes(crowded):
    vectors, index = crowded
    queries_df = index.rows.filter("id % 10 = 0")
    probes, recall = index.tune(queries_df, 5)
    actual = {
        (row.query_id, row.vec_id)
        for row in index.search(queries_df, 5, probes).collect()
    }
    expected = {
        (query_id, vec_id) for query_id, _, vec_id in brute_force_knn(vectors, 10, 5)
    }
    assert (
        probes <= 3
        and len(actual & expected) / len(expected) == pytest.approx(recall)
        and recall >= 0.95
    )


def test_search_probes_extra_partitions_until_it_has_k_candidates(crowded):
    _, index = crowded
    counts_df = (
        index.search(index.rows.filter("id % 100 = 0"), 300, probes=1)
        .groupBy("query_id")
        .count()
    )
    assert sorted(counts_df.collect()) == [
        (query_id, 300) for query_id in range(0, 1200, 100)
    ]


def test_vectors_of_different_dimensions_are_indexed_and_searched_separately(spark):
    rng = np.random.default_rng(0)
    dims = [*[8] * 600, *[16] * 400, 3, 3, 3]
    vectors = {vec_id: rng.normal(size=dim).tolist() for vec_id, dim in enumerate(dims)}
    index = PartitionIndex.build(
        select_valid_vectors(table(spark, vectors.items(), VECTORS_SCHEMA))
    )
    queries_df = index.rows.filter("id % 50 = 0")
    actual = {
        (row.query_id, row.vec_id)
        for row in index.search(
            queries_df, 5, index.tune(queries_df, 5).probes
        ).collect()
    }
    expected = {
        (query_id, vec_id) for query_id, _, vec_id in brute_force_knn(vectors, 50, 5)
    }
    assert len(actual) == len(expected) == 20 * 5 + 2 and len(
        actual & expected
    ) >= 0.95 * len(expected)


def test_held_out_queries_scan_smaller_fraction_as_clustered_data_grows(spark):
    rng, scan_fractions = np.random.default_rng(0), []
    centroids = rng.normal(size=(200, 16))
    for count in (3_000, 30_000):
        vectors = centroids[rng.integers(200, size=count)] + rng.normal(
            0, 0.4, (count, 16)
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        index = PartitionIndex.build(
            spark.createDataFrame(
                pa.table({"id": range(count), "vector": list(vectors)})
            )
        )
        probes = index.tune(index.rows.filter("id >= 200"), 5).probes
        actual = {
            (row.query_id, row.vec_id)
            for row in index.search(index.rows.filter("id < 200"), 5, probes).collect()
        }
        exact_knn = np.argsort(-vectors[:200] @ vectors.T, axis=1)[:, 1:6]
        assert (
            len(
                actual
                & {
                    (query_id, vec_id)
                    for query_id in range(200)
                    for vec_id in exact_knn[query_id]
                }
            )
            >= 900
        )
        probed_partitions = index.routers[16].rank_partitions(vectors[:200])[:, :probes]
        scan_fractions.append(
            index.sizes[16][probed_partitions].sum(axis=1).mean() / count
        )
    assert scan_fractions[1] < 0.5 * scan_fractions[0]


def test_drops_invalid_vectors_and_deduplicates_rows(spark):
    valid = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (2, [-3.0, 4.0])]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    vectors_df = select_valid_vectors(
        table(
            spark, [*valid, *enumerate(invalid, 3), (None, [1.0, 0.0])], VECTORS_SCHEMA
        )
    )
    index = PartitionIndex.build(vectors_df)
    results = index.search(vectors_df, 5, index.tune(vectors_df, 5).probes).collect()
    assert sorted(results) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, -0.6),
        (1, 1, 0, 1.0),
        (1, 2, 2, -0.6),
        (2, 1, 0, -0.6),
        (2, 2, 1, -0.6),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = select_valid_vectors(table(spark, [], VECTORS_SCHEMA))
    index = PartitionIndex.build(empty_df)
    assert index.search(empty_df, 5, index.tune(empty_df, 5).probes).collect() == []


def test_sample_embedding_search_has_exact_scores_and_high_recall(spark, sample_dir):
    vectors = dict(
        jobs.read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    results = jobs.nearest_embeddings(spark, sample_dir).collect()
    expected = {
        (query_id, vec_id) for query_id, _, vec_id in brute_force_knn(vectors, 50, 5)
    }
    assert len(results) == len(expected) and sum(
        (row.query_id, row.vec_id) in expected for row in results
    ) >= 0.9 * len(expected)
    for row in results:
        assert row.score == pytest.approx(
            cosine_similarity(vectors[row.query_id], vectors[row.vec_id]), abs=1e-14
        )
