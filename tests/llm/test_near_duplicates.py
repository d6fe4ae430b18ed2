"""Test MinHash signatures against exact Jaccard similarity, and near-duplicate classes against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pitboss.llm import jobs, near_duplicates
from pitboss.llm.dart_minhash import (
    WeightedSets,
    build_shingle_sets,
    compute_signatures,
)
from pitboss.llm.near_duplicates import (
    NearDuplicateRule,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.samples import to_multiset, documents, prose, words


def compute_shingle_weights(text: str | None) -> Counter:
    tokens = (text or "").lower().split()
    shingle_counts = Counter(
        hash(tuple(tokens[start : start + 5]))
        for start in range(max(len(tokens) - 4, 1))
    )
    return Counter(
        {shingle: 1 + math.log(count) for shingle, count in shingle_counts.items()}
    )


def similarity(left: Counter, right: Counter) -> float:
    if left.keys().isdisjoint(right):
        return 0
    intersection, union = left & right, left | right
    return max(len(intersection) / len(union), intersection.total() / union.total())


def cluster_by_brute_force(rows: list[tuple]) -> list[list[tuple]]:
    shingle_sets, labels = [compute_shingle_weights(text) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        if (
            labels[i] != labels[j]
            and similarity(shingle_sets[i], shingle_sets[j]) >= 0.8
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    return [
        [row for row, row_label in zip(rows, labels) if row_label == label]
        for label in set(labels)
    ]


def min_doc_id(members: list[tuple]) -> int | None:
    return min((doc_id for doc_id, _ in members if doc_id is not None), default=None)


def expected_memberships(rows: list[tuple]) -> Counter:
    clusters = cluster_by_brute_force(rows)
    return Counter(
        (doc_id, min_doc_id(members), len(members))
        for members in clusters
        for doc_id, _ in members
    )


def replace_random_words(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    positions = set(rng.sample(range(len(original)), num_edits))
    return [
        f"new{rng.random()}" if i in positions else word
        for i, word in enumerate(original)
    ]


@pytest.mark.parametrize(
    ("elements", "scale"), [(3, 0.01), (3, 1), (200, 1), (20, 1000)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, scale):
    weights = np.random.default_rng(elements).exponential(scale, (2, elements))
    hashes = np.random.default_rng(0).integers(2**64, size=elements, dtype=np.uint64)
    left, right = compute_signatures(
        WeightedSets(
            2, np.repeat([0, 1], elements), np.tile(hashes, 2), weights.ravel()
        ),
        4000,
    )
    assert np.mean(left == right) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [prose(random.Random(size), size) for size in (0, 1, 30, 500)] + [
        "again " * 99
    ]
    batch_signatures = compute_signatures(build_shingle_sets(texts, 5), 64)
    assert np.isfinite(batch_signatures).all()
    assert (
        batch_signatures
        == [compute_signatures(build_shingle_sets([text], 5), 64)[0] for text in texts]
    ).all()


@pytest.mark.parametrize("block_shingles", [100_000, 1_500])
def test_matches_brute_force_with_skewed_buckets_chains_and_shared_passages(
    spark, block_shingles
):
    rng = random.Random(0)
    page = words(rng, 120)
    passage = words(rng, 80)
    chain = [words(rng, 150)]
    for _ in range(20):
        chain.append(replace_random_words(rng, chain[-1], 2))
    outliers = [replace_random_words(rng, page, 4) for _ in range(20)]
    texts = [
        *[page] * 30,
        *(replace_random_words(rng, page, rng.randint(1, 5)) for _ in range(120)),
        *outliers,
        *(replace_random_words(rng, outlier, 2) for outlier in outliers),
        *chain,
        *(passage + words(rng, rng.randint(4, 60)) for _ in range(60)),
    ]
    rows = list(enumerate(" ".join(text) for text in rng.sample(texts, len(texts))))
    classes_df = near_duplicate_classes(
        documents(spark, rows), NearDuplicateRule(block_shingles=block_shingles)
    )
    assert to_multiset(classes_df) == expected_memberships(rows)


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of texts shuffled in each comparison round."""
    original_compare = near_duplicates._compare
    counts = []

    def compare_spy(tiles, *args):
        counts.append(tiles.count())
        return original_compare(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    return counts


def templated_pages(count: int) -> list[str]:
    template = words(random.Random(2), 100)
    return [
        " ".join(
            [*template, *(f"{page_index}-{word_index}" for word_index in range(30))]
        )
        for page_index in range(count)
    ]


def test_distinct_pages_sharing_a_template_are_not_compared_across_blocks(
    spark, tile_rows
):
    rows = enumerate(templated_pages(300))
    classes_df = near_duplicate_classes(
        documents(spark, rows), NearDuplicateRule(block_shingles=2_000)
    )
    assert to_multiset(classes_df, "class_size") == {(1,): 300}
    assert tile_rows[0] >= 300 and sum(tile_rows[1:]) == 0


def test_templated_pages_are_compared_across_blocks_only_with_near_duplicates(
    spark, tile_rows
):
    rows = enumerate(
        page + suffix for page in templated_pages(400) for suffix in ("", " again")
    )
    classes_df = near_duplicate_classes(
        documents(spark, rows), NearDuplicateRule(block_shingles=2_000)
    )
    assert to_multiset(classes_df) == {
        (doc_id, doc_id - doc_id % 2, 2): 1 for doc_id in range(800)
    }
    assert sum(tile_rows[1:]) <= 800


def test_unweighted_jaccard_matches_text_with_its_repetitions(spark):
    rng = random.Random(3)
    originals = [words(rng, 200) for _ in range(90)]
    repeated = [
        [text * 2, text + text[-150:] * 3, text * 3][i % 3]
        for i, text in enumerate(originals)
    ]
    rows = list(enumerate(map(" ".join, originals + repeated)))
    actual = to_multiset(near_duplicate_classes(documents(spark, rows)))
    assert actual == expected_memberships(rows) and {size for _, _, size in actual} == {
        2
    }


@pytest.fixture(scope="module")
def odd_copies(odd_rows) -> list[tuple]:
    """Add a case variant, a long text with a different second half, and pairs at and just below the threshold."""
    longest_text = max((text or "" for _, text in odd_rows), key=len)
    at_threshold, below_threshold = (
        [f"{letter}{i}" for i in range(104)] for letter in "ab"
    )
    texts = [
        "NO  id\nat all",
        longest_text + " more",
        longest_text[: len(longest_text) // 2] + prose(random.Random(1), 1500),
    ]
    texts += map(
        " ".join,
        (at_threshold, at_threshold[:84], below_threshold, below_threshold[:83]),
    )
    return [
        *odd_rows,
        *enumerate(texts, 100),
        (None, "only null ids"),
        (None, "only null ids"),
    ]


def test_matches_brute_force_on_edge_case_rows(spark, odd_copies):
    actual = to_multiset(near_duplicate_classes(documents(spark, odd_copies)))
    assert actual == expected_memberships(odd_copies)
    assert {
        (104, 103, 2),
        (106, 106, 1),
        (102, 102, 1),
        (None, 100, 2),
        (2, 0, 3),
    } <= set(actual)


def test_deduplication_keeps_one_row_with_lowest_id_per_class(spark, odd_copies):
    df = documents(spark, odd_copies)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.schema == df.schema
    retained_rows = list(to_multiset(deduplicated_df, "doc_id", "text").elements())
    for members in cluster_by_brute_force(odd_copies):
        assert [row[0] for row in retained_rows if row in members] == [
            min_doc_id(members)
        ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = list(
        map(
            tuple,
            jobs.read_table(spark, sample_dir, "documents")
            .select("doc_id", "text")
            .collect(),
        )
    )
    assert to_multiset(jobs.duplicate_classes(spark, sample_dir)) == Counter(
        row[:2] for row in expected_memberships(rows).elements()
    )
