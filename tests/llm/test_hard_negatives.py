"""Test the vertical scan and hard negative mining against brute-force pairwise scoring."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from pitboss.llm import jobs
from pitboss.llm.hard_negatives import MiningRule, mine_hard_negatives
from pitboss.llm.vertical_scan import SCORE_LIMIT, VerticalBlock
from tests.llm.samples import to_multiset, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, kind string"


def run_mining(
    spark, rows: list[tuple], anchor_stride: int, rule: MiningRule = MiningRule()
) -> Counter:
    is_anchor = col("vec_id") % anchor_stride == 0
    return to_multiset(
        mine_hard_negatives(
            table(spark, rows, EMBEDDINGS_SCHEMA), is_anchor, rule, label_col="kind"
        )
    )


def mine_by_brute_force(rows: list[tuple], anchor_stride: int) -> Counter:
    rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    triplets = Counter()
    for anchor_id, anchor, anchor_label in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        candidates = [
            row for row in rows if row[0] != anchor_id and len(row[1]) == len(anchor)
        ]
        scored = [
            (vec_id, math.sumprod(anchor, vector), label)
            for vec_id, vector, label in candidates
        ]
        scored.sort(key=lambda row: (-row[1], row[0]))
        for positive_id, positive_score, _ in [
            row for row in scored if row[2] == anchor_label
        ][:5]:
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label
                and 30 * positive_score <= 100 * row[1] <= 90 * positive_score
            ][:10]
            triplets.update(
                (anchor_id, positive_id, rank, row[0], positive_score, row[1])
                for rank, row in enumerate(negatives, 1)
            )
    return triplets


@pytest.mark.parametrize(("dimensions", "spread"), [(0, 1), (1, 3), (9, 2), (40, 100)])
def test_scan_returns_exact_top_k_for_arbitrary_score_windows(dimensions, spread):
    rng = np.random.default_rng(dimensions)
    ids = rng.permutation(500)
    vectors = rng.integers(-spread, spread + 1, (500, dimensions))
    block = VerticalBlock(ids, vectors)
    for query in [np.zeros(dimensions, np.int64), *vectors[:30] ** 3]:
        scores = vectors @ query
        allowed = rng.random(500) < 0.8
        windows = np.array([(-SCORE_LIMIT, SCORE_LIMIT), *rng.choice(scores, (5, 2))])
        for (low, high), top_k in zip(
            windows, block.best_in_windows(query, allowed, windows, 7), strict=True
        ):
            in_window = allowed & (scores >= low) & (scores <= high)
            assert (
                list(zip(-top_k[1], top_k[0]))
                == sorted(zip(-scores[in_window], ids[in_window]))[:7]
            )


def test_scan_prunes_most_reads_when_few_query_dimensions_dominate():
    rng = np.random.default_rng(0)
    block = VerticalBlock(np.arange(5000), rng.integers(-100, 100, (5000, 128)))
    query = rng.permutation(
        np.ceil(2000 * 0.7 ** np.arange(128)).astype(np.int64)
    ) * rng.choice([-1, 1], 128)
    [(ids, _)] = block.best_in_windows(
        query, np.ones(5000, bool), np.array([(100_000, 300_000)]), 10
    )
    assert len(ids) == 10 and block.components_read < 0.2 * 5000 * 128


def test_raises_when_scores_could_overflow():
    block = VerticalBlock(np.arange(1), np.full((1, 4), 1 << 31))
    with pytest.raises(OverflowError):
        block.best_in_windows(
            np.full(4, 1 << 31), np.ones(1, bool), np.array([(0, 1)]), 1
        )


def test_window_bounds_are_inclusive_and_quantization_rounds_down(spark):
    scores = {2: 90.9, 3: 91, 4: 30, 5: 29.9, 6: 90, 7: -0.1}
    rows = [
        (0, [1.0], "a"),
        (1, [100.0], "a"),
        (8, [0.5], "a"),
        (9, [-2.0], "a"),
        (11, [0.9], "b"),
    ]
    rows += [(vec_id, [float(score)], "b") for vec_id, score in scores.items()]
    assert sorted(run_mining(spark, rows, 100, MiningRule(scale=1))) == [
        (0, 1, 1, 2, 100, 90),
        (0, 1, 2, 6, 100, 90),
        (0, 1, 3, 4, 100, 30),
        (0, 8, 1, 11, 0, 0),
    ]


@pytest.mark.parametrize("block_components", [1 << 20, 700])
def test_matches_brute_force_with_label_skew_duplicate_vectors_and_mixed_dimensions(
    spark, block_components
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.2, (600, 20))
    vectors[::3] = vectors[0]
    labels = rng.choice(["hot", "b", "c", "d"], 600, p=[0.6, 0.2, 0.19, 0.01]).tolist()
    rows = [
        (vec_id, vectors[vec_id, : 20 if vec_id % 7 else 5].tolist(), labels[vec_id])
        for vec_id in range(600)
    ]
    assert run_mining(
        spark, rows, 10, MiningRule(block_components=block_components)
    ) == mine_by_brute_force(rows, 10)


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    valid_rows = [
        (0, [1.0, 0.0], "a"),
        (1, [2.0, 0.0], "a"),
        (2, [1.0, 1.0], "b"),
        (3, [0.0, 0.0], "b"),
    ]
    valid_rows += [(4, [], "a"), (5, [], "a"), (6, [], "b"), (7, [0.5, 0.5], "alone")]
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    ignored_rows = [(10 + i, vector, "b") for i, vector in enumerate(invalid_vectors)]
    ignored_rows += [
        (None, [1.0, 0.0], "b"),
        (20, [1.0, 0.0], None),
        valid_rows[2],
        (1, [1.0, 0.0], "b"),
    ]
    assert (
        run_mining(spark, valid_rows + ignored_rows, 1)
        == mine_by_brute_force(valid_rows, 1)
        != Counter()
    )


def test_empty_input_returns_no_rows(spark):
    assert run_mining(spark, [], 1) == Counter()


def test_matches_brute_force_on_sample_embeddings(spark, sample_dir):
    embeddings = jobs.read_table(spark, sample_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    assert to_multiset(jobs.mined_negatives(embeddings)) == mine_by_brute_force(
        embeddings.collect(), 100
    )
