"""Tests for the search tree against a sorted list, and for sharding against naive best-fit decreasing."""

from __future__ import annotations

import bisect
import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitboss.llm import jobs
from pitboss.llm.search_tree import SearchTree
from pitboss.llm.shard_plan import ShardPlan, best_fit_decreasing, plan_balanced_shards
from pitboss.llm.sharding import shard_layout, write_shards
from tests.llm.samples import to_multiset, documents, table, words


def test_search_tree_ceiling_matches_sorted_list_and_tree_stays_balanced():
    rng = random.Random(0)
    tree = SearchTree()
    keys = []
    for i in range(4000):
        key = (i if i < 1000 else rng.randrange(1500), i)
        tree.add(key)
        bisect.insort(keys, key)
        if i % 3 == 0:
            lower_bound = (rng.randrange(1600), 0)
            index = bisect.bisect_left(keys, lower_bound)
            assert tree.take_ceiling(lower_bound) == (
                keys.pop(index) if index < len(keys) else None
            )
        assert tree.height <= 1.45 * math.log2(len(keys) + 2)


def shard_sequentially(sizes: list[int], capacity: int) -> list[list[int]]:
    shards: list[list[int]] = []
    for size in sorted(sizes, reverse=True):
        if candidates := [shard for shard in shards if sum(shard) + size <= capacity]:
            max(candidates, key=sum).append(size)
        else:
            shards.append([size])
    return shards


def get_shard_contents(plan: ShardPlan) -> list[list[int]]:
    shards = [[] for _ in range(plan.shards)]
    for run in plan.runs:
        shards[run.shard] += [run.size] * (run.last - run.first + 1)
    return shards


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 12) | st.integers(1, 150), max_size=80), st.integers(1, 120)
)
def test_histogram_best_fit_matches_sequential_assignment(sizes, capacity):
    assert get_shard_contents(
        best_fit_decreasing(Counter(sizes), capacity)
    ) == shard_sequentially(sizes, capacity)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 12) | st.integers(1, 5000), max_size=80), st.integers(1, 30)
)
def test_planned_capacity_meets_shard_limit_and_one_byte_less_does_not(sizes, shards):
    plan = plan_balanced_shards(Counter(sizes), shards)
    assert plan.shards <= shards and get_shard_contents(plan) == shard_sequentially(
        sizes, plan.capacity
    )
    assert (
        len(sizes) <= shards
        or len(shard_sequentially(sizes, plan.capacity - 1)) > shards
    )


def test_plans_balanced_shards_for_100_tb_histogram():
    plan = plan_balanced_shards({size: 8_000_000 for size in range(9, 5000)}, 24)
    shard_sizes = Counter()
    for run in plan.runs:
        shard_sizes[run.shard] += run.size * (run.last - run.first + 1)
    assert len(shard_sizes) == 24 and min(shard_sizes.values()) > 0.999 * max(
        shard_sizes.values()
    )


def group_sizes_by_shard(layout: list, get_group_key) -> list[list[int]]:
    """Return each shard's group sizes, asserting that slots are contiguous and no group spans shards."""
    slots = defaultdict(list)
    sizes = defaultdict(Counter)
    for row in layout:
        slots[row.shard].append(row.slot)
        sizes[row.shard][get_group_key(row)] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert sum(map(len, sizes.values())) == len(set(map(get_group_key, layout)))
    return [sorted(sizes[shard].values(), reverse=True) for shard in range(len(sizes))]


def test_fixed_capacity_layout_matches_reference_with_skewed_groups_and_sizes(spark):
    rng = random.Random(0)
    texts = ["copied"] * 600 + [f"{i:05d}" for i in range(900)]
    texts += [" ".join(words(rng, rng.randint(1, 200))) for _ in range(150)] * 2
    layout = shard_layout(documents(spark, enumerate(texts)), capacity=5000).collect()
    sizes = [count * (len(text.encode()) + 8) for text, count in Counter(texts).items()]
    assert group_sizes_by_shard(
        layout, lambda row: texts[row.doc_id]
    ) == shard_sequentially(sizes, 5000)


def test_supports_custom_group_column(spark):
    hosts = ["a", "a", "a", "b", "b", None, "", "c"]
    rows = [(doc_id, f"{doc_id}.", host) for doc_id, host in enumerate(hosts)]
    layout_df = shard_layout(
        table(spark, rows, "doc_id long, text string, host string"),
        shards=2,
        group_col="host",
    )
    assert group_sizes_by_shard(
        layout_df.collect(), lambda row: hosts[row.doc_id] or ""
    ) == [[30, 10], [20, 20]]


def test_edge_case_rows_round_trip_in_slot_order(odd_documents, odd_rows, tmp_path):
    layout_df = shard_layout(odd_documents, shards=4)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in odd_rows]
    expected = Counter(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert to_multiset(layout_df, "doc_id", "size", "text_crc32") == expected
    write_shards(odd_documents, layout_df, str(tmp_path / "shards"))
    written_rows = Counter()
    for shard in range(4):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        written_rows.update((row["doc_id"], row["text"].encode()) for row in rows)
    assert written_rows == Counter(encoded)


def test_empty_input_returns_no_rows(spark):
    assert shard_layout(documents(spark, []), shards=24).collect() == []


@pytest.mark.parametrize(
    "options", [{}, {"capacity": 10, "shards": 2}, {"shards": 0}, {"capacity": -1}]
)
def test_requires_exactly_one_positive_limit(odd_documents, options):
    with pytest.raises(ValueError, match="either"):
        shard_layout(odd_documents, **options)


def test_sample_corpus_is_balanced_across_24_shards(spark, sample_dir):
    texts = dict(
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    layout = jobs.sharded_documents(spark, sample_dir).collect()
    shards = group_sizes_by_shard(layout, lambda row: texts[row.doc_id])
    multi_group_shard_sizes = [sum(shard) for shard in shards if len(shard) > 1]
    assert sorted(row.doc_id for row in layout) == sorted(texts)
    assert len(shards) == 24 and min(multi_group_shard_sizes) > 0.98 * max(
        multi_group_shard_sizes
    )
