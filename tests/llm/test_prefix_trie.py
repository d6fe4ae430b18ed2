"""Tests for the double-array and prefix tries against pure-Python references. All conversation turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitboss.llm.double_array import NO_NODE, ROOT, DoubleArrayTrie
from pitboss.llm.jobs import read_table, trie_digests
from pitboss.llm.prefix_trie import NODE_COLUMNS, fingerprint_turns, build_prefix_trie
from pitboss.llm.ragged import lengths_to_offsets
from tests.llm.samples import EDGE_CASE_TEXTS, to_multiset, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def flatten_sequences(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int64
    )
    return symbols, lengths_to_offsets(np.array(list(map(len, sequences)), np.int64))


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 4) | st.integers(0, 300), max_size=6), max_size=40)
)
def test_double_array_has_one_state_per_prefix_and_no_extra_transitions(sequences):
    inserted = sequences[::2]
    expected = {
        tuple(sequence[:end])
        for sequence in inserted
        for end in range(1, len(sequence) + 1)
    }
    prefixes = [
        tuple(sequence[:end])
        for sequence in sequences
        for end in range(1, len(sequence) + 1)
    ]
    trie = DoubleArrayTrie(*flatten_sequences(inserted))
    lookups = set(zip(prefixes, trie.traverse(*flatten_sequences(sequences)).tolist()))
    states = {prefix: state for prefix, state in lookups if state != NO_NODE}
    assert (
        len(lookups) == len(set(prefixes))
        and set(states) == expected
        and len(set(states.values())) == len(expected)
    )
    assert all(
        trie.check[state] == states.get(prefix[:-1], ROOT)
        for prefix, state in states.items()
    )


def test_double_array_has_high_load_factor():
    rng = random.Random(0)
    sequences = [
        [rng.randrange(30), rng.randrange(3000), *rng.sample(range(3000), 4)]
        for _ in range(2000)
    ]
    states = DoubleArrayTrie(*flatten_sequences(sequences)).traverse(
        *flatten_sequences(sequences)
    )
    assert len(set(states)) > 0.75 * states.max()


def nodes_by_brute_force(rows: list[tuple], turnless: tuple[int, ...] = ()) -> Counter:
    conversations = defaultdict(list, {conv_id: [] for conv_id in turnless})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    ids_by_prefix = defaultdict(list)
    terminal_ids = defaultdict(list)
    for conv_id in sorted(conversations):
        path = tuple(turn[2:] for turn in sorted(conversations[conv_id]))
        terminal_ids[path].append(str(conv_id))
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts = Counter()
    saved_chars = Counter()
    for node, conv_ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_chars[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1]) if node else 0
            )
    return Counter(
        (
            *(
                conv_ids[0],
                len(node),
                ids_by_prefix[node[:-1]][0] if node else None,
                len(conv_ids),
            ),
            *(
                child_counts[node],
                leaf_counts[node],
                saved_chars[node],
                hashlib.sha256(",".join(terminal_ids[node]).encode()).hexdigest(),
            ),
        )
        for node, conv_ids in ids_by_prefix.items()
    )


def test_small_trie_matches_hand_computed_result(spark):
    conversations = {
        7: ["hi", "yes"],
        3: ["hi", "no", "why"],
        5: ["hi", "yes"],
        9: ["hi"],
        8: ["other"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    trie = build_prefix_trie(fingerprint_turns(table(spark, rows, TURNS_SCHEMA)))
    assert sorted(to_multiset(trie.nodes, *NODE_COLUMNS)) == [
        (3, 0, None, 5, 2, 3, 9),
        (3, 1, 3, 4, 2, 2, 9),
        (3, 2, 3, 1, 1, 1, 0),
        (3, 3, 3, 1, 0, 1, 0),
        (5, 2, 3, 2, 0, 1, 3),
        (8, 1, 3, 1, 0, 1, 0),
    ]
    terminal_nodes = (
        trie.ends.join(trie.nodes, "node")
        .select("conv_id", "depth", "conv_ids")
        .collect()
    )
    assert sorted(terminal_nodes) == [
        (3, 1, [9]),
        (3, 3, [3]),
        (5, 2, [5, 7]),
        (8, 1, [8]),
    ]


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that conversations and prefixes span partitions even on small inputs."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("tier_turns", "shard_paths"), [(1024, 8192), (1024, 7), (4, 11)]
)
def test_handles_skewed_prefixes_duplicates_and_long_paths_across_shards_and_tiers(
    spark, tier_turns, shard_paths
):
    rng = random.Random(0)
    long_path = rng.choices("abc", k=300)
    paths = [
        *(
            ["common", *rng.choices(["a", "bb", "ccc"], k=rng.randrange(8))]
            for _ in range(150)
        ),
        *[["the", "same", "again"]] * 120,
        *(rng.choices(["x", "yy", "common"], k=rng.randint(1, 6)) for _ in range(80)),
        *(
            long_path,
            long_path,
            long_path[:3],
            long_path[:4],
            long_path[:299],
            [*long_path[:200], "fork", *long_path[201:]],
        ),
    ]
    ids = rng.sample(range(-50, 5000), len(paths))
    rows = [
        (conv_id, 3 * turn, "user", text)
        for conv_id, path in zip(ids, paths)
        for turn, text in enumerate(path)
    ]
    turns_df = fingerprint_turns(
        table(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    )
    trie = build_prefix_trie(turns_df, tier_turns=tier_turns, shard_paths=shard_paths)
    assert to_multiset(trie_digests(trie)) == nodes_by_brute_force(rows)
    assert max(len(row.conv_ids) for row in trie.ends.collect()) <= shard_paths


@pytest.mark.usefixtures("many_partitions")
def test_handles_nulls_ties_duplicate_rows_and_empty_conversations(spark):
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in (1, 2)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (3, None, "user", None),
        (3, -5, "user", ""),
        (4, 0, None, "x"),
        (5, 9, "", "x"),
        (None, 0, "user", "x"),
    ]
    rows += [
        (6, 0, "b", "a"),
        (6, 0, "a", "z"),
        (6, 0, "a", "b"),
        (7, 1, "a", "b"),
        (7, 2, "a", "z"),
    ]
    rows += [
        (8, 0, "ab", "c"),
        (9, 0, "a", "bc"),
        *[(10, None, "user", "again")] * 40,
        (11, 0, "user", "again"),
    ]
    conv_ids_df = table(spark, [(0,), (0,), (12,), (1,), (None,)], "conv_id long")
    trie = build_prefix_trie(
        fingerprint_turns(table(spark, rows, TURNS_SCHEMA)), conv_ids_df
    )
    assert to_multiset(trie_digests(trie)) == nodes_by_brute_force(
        rows, turnless=(0, 12)
    )


def test_empty_input_returns_no_nodes(spark):
    assert (
        trie_digests(
            build_prefix_trie(fingerprint_turns(table(spark, [], TURNS_SCHEMA)))
        ).collect()
        == []
    )


def test_sample_conversation_trie_matches_brute_force(spark, sample_dir):
    turns_df = read_table(spark, sample_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    assert to_multiset(
        trie_digests(build_prefix_trie(fingerprint_turns(turns_df)))
    ) == nodes_by_brute_force(turns_df.collect())
