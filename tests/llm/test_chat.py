"""Tests for chat formatting and round-trip decoding. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from pitboss.llm import jobs
from pitboss.llm.chat import ChatTemplate, format_conversations, decode_conversations
from pitboss.llm.tokens import TOKEN_ID, pack_ids
from tests.llm.samples import EDGE_CASE_TEXTS, to_multiset, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[TEXT]",
    "<|endoftext|>",
    "\\",
    "[\\INST]",
    "[",
    "<",
    "INST]",
    "\n",
    "é",
]


@pytest.fixture(scope="module")
def template(tokenizer) -> ChatTemplate:
    return ChatTemplate(tokenizer)


def random_adversarial_text(rng: random.Random) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))


@pytest.mark.parametrize("train_on_end", [False, True])
def test_token_ids_and_loss_mask_for_small_conversation(
    spark, tokenizer, library_tokenizer, train_on_end
):
    template = ChatTemplate(tokenizer, train_on_end=train_on_end)
    turns = [
        (1, 2, "assistant", " No </s> here"),
        (1, 0, "system", ""),
        (1, 1, "user", "Hi"),
        (1, 3, "tool", "42"),
    ]
    segments = [
        "<s>",
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "Hi",
        "[/INST]",
        "[REPLY]",
        " No <\\/s> here",
        "</s>",
    ]
    segments += ["[ROLE]", "tool", "[TEXT]", "42", "[/ROLE]"]
    loss_segments = {" No <\\/s> here", "</s>"} if train_on_end else {" No <\\/s> here"}
    reserved_ids = template.reserved_ids
    expected = [
        (token, segment in loss_segments)
        for segment in segments
        for token in (
            [reserved_ids[segment]]
            if segment in reserved_ids
            else library_tokenizer.encode(segment).ids
        )
    ]
    (row,) = format_conversations(table(spark, turns, TURNS_SCHEMA), template).collect()
    assert (row.n_turns, row.formatted) == (4, "".join(segments))
    assert (
        list(zip(np.frombuffer(row.ids, TOKEN_ID), row.loss_mask, strict=True))
        == expected
    )
    assert min(reserved_ids.values()) == library_tokenizer.get_vocab_size()


def test_escaping_is_reversible_and_leaves_no_special_tokens(template):
    rng = random.Random(0)
    for text in (random_adversarial_text(rng) for _ in range(3000)):
        escaped = template.escape(text)
        assert template.unescape(escaped) == text
        assert not any(
            special_token in escaped
            for special_token in (*template.reserved_ids, "<|endoftext|>")
        )


def test_rejects_ambiguous_markers(tokenizer):
    with pytest.raises(ValueError, match="must differ"):
        ChatTemplate(tokenizer, begin="[INST]")


def test_edge_case_and_adversarial_turns_round_trip(spark):
    rng = random.Random(1)
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "Assistant",
        "[TEXT]",
        "",
        None,
    ]
    texts = [*EDGE_CASE_TEXTS, *(random_adversarial_text(rng) for _ in range(200))]
    turns = [
        (
            rng.choice([None, *range(20)]),
            rng.choice([None, -1, 0, 1, 2]),
            rng.choice(roles),
            t,
        )
        for t in texts
    ]
    turns += turns[:30]
    expected = {}
    for conv_id in {turn[0] for turn in turns}:
        conv_turns = sorted(
            (t is None, t or 0, role or "", text or "")
            for c, t, role, text in turns
            if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in conv_turns)
        loss_text = "".join(
            text for _, _, role, text in conv_turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected[conv_id] = (len(conv_turns), digests[0], len(loss_text), digests[1])
    assert {
        row.conv_id: row[1:5]
        for row in jobs.chat_digests(table(spark, turns, TURNS_SCHEMA)).collect()
    } == expected


def test_splits_large_conversation_at_turn_boundaries_without_data_loss(
    spark, template
):
    turns = [(1, turn, "assistant", f"reply {turn}") for turn in (*range(300), None)]
    formatted_df = format_conversations(
        table(spark, turns, TURNS_SCHEMA),
        template,
        turns_per_section=100,
        max_part_chars=8000,
    )
    parts = (
        decode_conversations(formatted_df, template)
        .orderBy("section", "part")
        .collect()
    )
    assert (
        len({part.section for part in parts}) > 2
        and max(len(part.turns) for part in parts) < 50
    )
    assert [turn.text for part in parts for turn in part.turns] == [
        turn[3] for turn in turns
    ]


@pytest.mark.parametrize(("conv_id", "number"), [(1, None), (1, 7), (None, None)])
def test_turns_with_null_or_duplicate_numbers_are_split_across_tasks_in_order(
    spark, template, conv_id, number
):
    skewed_turns = [
        (conv_id, number, "assistant", f"reply {min(i, 250):03d}") for i in range(401)
    ]
    turns = [*skewed_turns, *((2, i, "user", "fills just one lot") for i in range(20))]
    unordered_df = table(
        spark, random.Random(2).sample(turns, len(turns)), TURNS_SCHEMA
    )
    formatted_df = format_conversations(unordered_df, template, turns_per_section=20)
    parts = (
        decode_conversations(formatted_df, template)
        .orderBy("section", "part")
        .collect()
    )
    conv_parts = [part for part in parts if part.conv_id == conv_id]
    assert [(part.part, len(part.turns)) for part in conv_parts] == [
        *((offset, 20) for offset in range(0, 400, 20)),
        (400, 1),
    ]
    assert [turn.text for part in conv_parts for turn in part.turns] == [
        turn[3] for turn in skewed_turns
    ]
    assert [part.conv_id for part in parts if part.is_whole] == [2]


def test_is_whole_only_for_unsplit_conversations(spark, template):
    turns_by_conv = {
        1: (0, 1),
        2: (0, 10),
        3: (20, 21),
        4: range(10),
        5: (None,),
        6: (0, 1, 2, 3),
        None: (0, None),
    }
    turns = [
        (conv_id, turn, "user", "x" * 2000)
        for conv_id, turn_numbers in turns_by_conv.items()
        for turn in turn_numbers
    ]
    formatted_df = format_conversations(
        table(spark, turns, TURNS_SCHEMA),
        template,
        turns_per_section=10,
        max_part_chars=8000,
    )
    unsplit_rows = ((1, True), (3, True), (5, True), (6, True))
    split_counts = {(2, False): 2, (4, False): 3, (None, False): 2}
    assert (
        to_multiset(formatted_df, "conv_id", "is_whole")
        == dict.fromkeys(unsplit_rows, 1) | split_counts
    )


def test_decode_matches_library_on_arbitrary_ids(tokenizer, library_tokenizer):
    ids = np.append(
        np.random.default_rng(0).permutation(tokenizer.size), [127, 127, 102]
    ).astype(TOKEN_ID)
    offsets = np.array([0, *range(0, len(ids), 7), len(ids)])
    rows = [row.tolist() for row in np.split(ids, offsets[1:-1])]
    assert tokenizer.decode(pack_ids(ids, offsets)) == library_tokenizer.decode_batch(
        rows, skip_special_tokens=False
    )


def test_conversation_without_text_has_empty_string_loss_digest(spark):
    (row,) = jobs.chat_digests(
        table(spark, [(1, 0, "user", None)], TURNS_SCHEMA)
    ).collect()
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (
        1,
        0,
        hashlib.sha256().hexdigest(),
    )


def test_empty_input_returns_no_rows(spark):
    assert jobs.chat_digests(table(spark, [], TURNS_SCHEMA)).collect() == []
