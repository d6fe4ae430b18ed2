"""Tests that sequence packing preserves all tokens, respects capacity and leaves little unused space."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Row

from pitboss.llm import jobs
from pitboss.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from pitboss.llm.packing_plan import PackingPattern, plan_sequences
from pitboss.llm.tokens import TOKEN_ID
from tests.llm.samples import to_multiset, documents


def pieces_of(
    library_tokenizer, doc_id: int | None, text: str | None, capacity: int
) -> list[tuple]:
    token_ids = [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    ends = range(len(token_ids), 0, -capacity)[::-1]
    spans = [(max(end - capacity, 0), end) for end in ends]
    return [
        (
            doc_id,
            piece_index,
            start,
            end - start,
            np.array(token_ids[start:end], TOKEN_ID).tobytes(),
        )
        for piece_index, (start, end) in enumerate(spans)
    ]


def validate_sequences(pieces: list[Row], capacity: int) -> dict[int, list[Row]]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def test_plan_fills_remaining_capacity_with_up_to_three_pieces_while_counts_allow():
    counts = {100: 2, 90: 3, 10: 3, 60: 2, 25: 2, 15: 2, 55: 1, 21: 1, 12: 2}
    expected = [
        PackingPattern((100,), 2),
        PackingPattern((90, 10), 3),
        PackingPattern((60, 25, 15), 2),
        PackingPattern((55, 21, 12, 12), 1),
    ]
    assert plan_sequences(counts, 100) == expected


def test_exact_fit_uses_fewer_sequences_than_best_fit_alone():
    assert (
        sum(
            pattern.sequences
            for pattern in plan_sequences({51: 6, 27: 6, 26: 6, 23: 12}, 100)
        )
        == 9
    )


def test_plan_falls_back_to_best_fit_without_exact_fit():
    assert sorted(plan_sequences({70: 1, 60: 1, 25: 1}, 100)) == [
        PackingPattern((60,), 1),
        PackingPattern((70, 25), 1),
    ]


def min_sequence_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    """Return the minimum number of sequences needed, by exhaustive search over piece assignments."""
    if not lengths:
        return len(loads)
    length, *remaining = lengths
    next_loads = (
        (*loads[:i], load + length, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    )
    states = {tuple(sorted(state)) for state in next_loads}
    return min(
        min_sequence_count(remaining, capacity, state)
        for state in states
        if state[-1] <= capacity
    )


def test_small_plans_are_usually_optimal_and_use_at_most_one_extra_sequence():
    rng, optimality_gaps = random.Random(0), Counter()
    for _ in range(200):
        lengths = [rng.randint(3, 22) for _ in range(8)]
        num_sequences = sum(
            pattern.sequences for pattern in plan_sequences(Counter(lengths), 30)
        )
        optimality_gaps[num_sequences - min_sequence_count(lengths, 30)] += 1
    assert set(optimality_gaps) <= {0, 1} and optimality_gaps[0] >= 190


def test_plan_assigns_all_pieces_and_leaves_at_most_one_sequence_half_empty():
    rng = random.Random(0)
    for _ in range(500):
        capacity = rng.randint(1, 60)
        counts = {
            rng.randint(1, capacity): rng.choice([1, 2, 3, 50, 10**12])
            for _ in range(rng.randint(0, 12))
        }
        plan, assigned_counts = plan_sequences(counts, capacity), Counter()
        for lengths, num_sequences in plan:
            assert num_sequences > 0 and sum(lengths) <= capacity
            for length in lengths:
                assigned_counts[length] += num_sequences
        assert assigned_counts == counts
        assert (
            sum(
                num_sequences
                for lengths, num_sequences in plan
                if 2 * sum(lengths) <= capacity
            )
            <= 1
        )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(
            spark.createDataFrame([(1, length)], "doc_id long, length long"), 10
        )


def test_edge_case_rows_round_trip_through_packing(
    spark, tokenizer, library_tokenizer, odd_rows
):
    rows = [
        *odd_rows,
        *((count, " a" * count) for count in (62, 63, 64, 127, 128)),
        *[(7, "a tie")] * 100,
    ]
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, rows), tokenizer, 64, 0), 64
    )
    expected = Counter(
        piece for row in rows for piece in pieces_of(library_tokenizer, *row, 64)
    )
    assert (
        to_multiset(packed_df, "doc_id", "piece", "start", "length", "ids") == expected
    )
    assert {
        row.sequence_id: tuple(row)[1:]
        for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: (
            b"".join(p.ids for p in pieces),
            [p.doc_id for p in pieces],
            [p.offset for p in pieces],
        )
        for sequence_id, pieces in validate_sequences(packed_df.collect(), 64).items()
    }


def test_packing_preserves_extra_columns(spark):
    pieces_df = spark.range(6).selectExpr(
        "id rank", "5L length", "'x' slots", "map(1, 2) salt", "1 offset"
    )
    packed = pack_pieces(pieces_df, 10).collect()
    assert len(validate_sequences(packed, 10)) == 3
    assert sorted((row.rank, row.slots, row.salt) for row in packed) == [
        (rank, "x", {1: 2}) for rank in range(6)
    ]


def test_empty_input_returns_no_rows(spark):
    assert jobs.packing_layout(documents(spark, [])).collect() == []


def test_sample_corpus_sequence_count_is_near_lower_bound(
    spark, sample_dir, library_tokenizer
):
    packed = jobs.packed_documents(spark, sample_dir).collect()
    rows = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = (
        piece for row in rows for piece in pieces_of(library_tokenizer, *row, 2048)
    )
    assert Counter(row[:5] for row in packed) == Counter(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert len(validate_sequences(packed, 2048)) <= 1.005 * math.ceil(
        sum(row.length for row in packed) / 2048
    )
