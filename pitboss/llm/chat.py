"""Token-level chat formatting for fine-tuning.

Each turn's text is escaped and tokenized separately, and the template markers are inserted as reserved ids outside
the vocabulary. This prevents marker injection and ensures that no token spans a loss mask boundary:

    <s>[SYS]Be brief.[/SYS][INST]Hello?[/INST][REPLY]Hello.</s>[ROLE]tool[TEXT]42[/ROLE]
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, count, desc, expr, lit, struct

from pitboss.llm.batches import (
    MEGABYTE,
    iter_rows,
    filled,
    map_batches,
    map_slices,
    sanitize_text,
)
from pitboss.llm.ordering import with_row_number
from pitboss.llm.ragged import to_flat_bytes, lengths_to_offsets
from pitboss.llm.tokens import ByteTokenizer, pack_ids, unpack_ids
from pitboss.session import stage

_ESCAPE = "\\"
_CHARS_PER_BATCH = 4 * MEGABYTE
# Section assigned to turns with a null turn number.
_LAST_SECTION = 2**63 - 1

# Opening and closing turn markers for each role.
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}

# Columns that identify a conversation part.
_PART_COLUMNS = ("conv_id", "section", "part", "is_whole")
_PART_SCHEMA = "conv_id long, section long, part long, is_whole boolean"

# Partition key for a chunk of turns that are formatted together.
_CHUNK_KEY = ("conv_id", "section", "lot")

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """A tokenizer and its turn markers. Unlisted roles are written between the first two ``other_role`` markers.

    The loss mask covers the text of ``trained_roles`` and, if ``train_on_end`` is set, their closing markers.
    """

    tokenizer: ByteTokenizer
    begin: str = "<s>"
    roles: dict[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self) -> None:
        markers = [
            self.begin,
            *chain.from_iterable(self.roles.values()),
            *self.other_role,
        ]
        if len(set(markers)) < len(markers) or any(
            len(marker) < 2 or _ESCAPE in marker for marker in markers
        ):
            raise ValueError(
                "markers must differ, have two characters or more, and hold no backslash"
            )

    @cached_property
    def reserved_ids(self) -> dict[str, int]:
        """Token id of each marker, numbered from the end of the vocabulary."""
        markers = (
            self.begin,
            *chain.from_iterable(self.roles.values()),
            *self.other_role,
        )
        return {
            marker: self.tokenizer.size + index for index, marker in enumerate(markers)
        }

    @cached_property
    def _to_escape(self) -> re.Pattern:
        controls = (*self.reserved_ids, *self.tokenizer.special_strings)
        start_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        )
        return re.compile("|".join((re.escape(_ESCAPE), *start_patterns)))

    def escape(self, text: str) -> str:
        r"""Double each backslash and insert one into each control string: ``[INST]`` becomes ``[\INST]``."""
        return self._to_escape.sub(lambda match: match[0] + _ESCAPE, text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, str, bool, bool]]:
        """Split a turn into (marker, escaped text, train on marker, train on text) segments."""
        is_trained = role in self.trained_roles
        *role_name_markers, opening, closing = self.roles.get(role, self.other_role)
        return [
            *(
                (marker, self.escape(role), False, False)
                for marker in role_name_markers
            ),
            (opening, self.escape(text), False, is_trained),
            (closing, "", is_trained and self.train_on_end, False),
        ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    *,
    turns_per_section: int = 4096,
    max_part_chars: int = MEGABYTE,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, usually with a single shuffle of the text.

    Each output row has ``conv_id``, ``section``, ``part``, ``n_turns``, the ``formatted`` text, its packed ``ids``,
    and a ``loss_mask`` with one byte (0 or 1) per id. Most conversations produce one row. To bound task size, turn
    numbers are bucketed into sections of ``turns_per_section``, and a section starts a new part at a turn boundary
    once it exceeds ``max_part_chars``. If null or duplicate turn numbers make a section oversized, it is split into
    chunks of ``turns_per_section`` turns, each partitioned separately and starting a new part. Part numbers increase
    but may have gaps. Nothing is truncated, and ``is_whole`` marks rows that hold an entire conversation.

    A null text or role is treated as empty. Turns are ordered by number (nulls last), then by role and text, and are
    not deduplicated. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    broadcast_template = turns.sparkSession.sparkContext.broadcast(template)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        parts = _parts(iter_rows(batches), max_part_chars)
        for part_batch in filled(
            parts,
            lambda keyed_part: sum(map(_turn_length, keyed_part[1])),
            _CHARS_PER_BATCH,
        ):
            keys, conversations = zip(*part_batch)
            yield dict(zip(_PART_COLUMNS, zip(*keys))) | _encode_conversations(
                broadcast_template.value, conversations
            )

    turns = turns.select(
        col("conv_id").cast("long"),
        expr(
            f"coalesce(CAST(turn AS long) div {turns_per_section}, {_LAST_SECTION})"
        ).alias("section"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
        "turn",
    )
    split_sections = stage(
        turns.groupBy("conv_id", "section")
        .agg(count("*").alias("n_turns"))
        .withColumn("sections", count("*").over(Window.partitionBy("conv_id")))
        .filter(f"sections > 1 OR n_turns > {turns_per_section}")
    )
    # Prepend a sentinel row to each chunk of a split conversation to avoid joining the flag onto the text rows.
    chunk_expr = f"explode(sequence(0, n_turns - 1, {turns_per_section})) AS lot"
    sentinels = split_sections.selectExpr(
        "conv_id", "section", chunk_expr, "true AS is_split"
    )
    sorted_turns = (
        _assign_turn_chunks(
            turns,
            split_sections.filter(col("n_turns") > turns_per_section),
            turns_per_section,
        )
        .unionByName(sentinels, allowMissingColumns=True)
        .repartition(*_CHUNK_KEY)
        .sortWithinPartitions(*_CHUNK_KEY, desc("is_split"), *_turn_order())
        .drop("turn")
    )
    schema = (
        f"{_PART_SCHEMA}, n_turns long, formatted string, ids binary, loss_mask binary"
    )
    return map_batches(sorted_turns, format_partition, schema)


def _turn_order() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "text"]


def _assign_turn_chunks(
    turns: DataFrame, oversized_sections: DataFrame, size: int
) -> DataFrame:
    """Chunk each section into at most ``size`` turns and add ``lot``, the chunk's start offset within its section.

    Only ``oversized_sections``, which exceed ``size`` because of null or duplicate turn numbers, need to be sorted.
    """
    default_chunk = turns.withColumn("lot", lit(0).cast("long"))
    if oversized_sections.isEmpty():
        return default_chunk
    section_key = struct("conv_id", "section").alias("place")
    oversized_keys = stage(oversized_sections.select(section_key))
    turns_to_chunk = turns.select("*", section_key).join(
        oversized_keys, "place", "left_semi"
    )
    numbered = with_row_number(
        turns_to_chunk, "place", _turn_order(), turns.columns, "number"
    )
    other_turns = (
        default_chunk.select("*", section_key)
        .join(oversized_keys, "place", "left_anti")
        .drop("place")
    )
    return other_turns.unionByName(
        numbered.selectExpr(*turns.columns, f"(number - 1) div {size} * {size} AS lot")
    )


def _parts(rows: Iterable[dict], max_chars: int) -> Iterator[tuple[tuple, list[Turn]]]:
    """Yield each part's key and turns from sorted rows.

    A chunk never has more parts than turns, so part numbers keep increasing across chunks.
    """
    for (*key, chunk_offset), chunk_rows in groupby(rows, itemgetter(*_CHUNK_KEY)):
        first_row = next(chunk_rows)
        turns = map(
            itemgetter("role", "text"),
            chunk_rows if first_row["is_split"] else chain([first_row], chunk_rows),
        )
        for index, (part, next_part) in enumerate(
            pairwise(chain(filled(turns, _turn_length, max_chars), [None]))
        ):
            yield (
                *key,
                chunk_offset + index,
                not (first_row["is_split"] or index or next_part),
            ), part


def _turn_length(turn: Turn) -> int:
    return sum(map(len, turn))


def _encode_conversations(
    template: ChatTemplate, conversations: Iterable[list[Turn]]
) -> dict:
    """Tokenize a batch of conversations, insert the marker ids and build the loss masks."""
    conv_segments = [
        [
            (template.begin, "", False, False),
            *chain.from_iterable(template.segments(*turn) for turn in turns),
        ]
        for turns in conversations
    ]
    markers, texts, marker_trained, text_trained = zip(
        *chain.from_iterable(conv_segments)
    )
    text_ids, text_offsets = unpack_ids(
        template.tokenizer.encode(pa.array(texts, pa.large_string()))
    )
    ids = np.insert(
        text_ids,
        text_offsets[:-1],
        [template.reserved_ids[marker] for marker in markers],
    )
    marker_positions = text_offsets + np.arange(len(text_offsets))

    marker_mask = np.array(marker_trained, np.int8)
    text_mask = np.array(text_trained, np.int8)
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[marker_positions[:-1]] += marker_mask
    mask_deltas[marker_positions[:-1] + 1] += text_mask - marker_mask
    mask_deltas[marker_positions[1:]] -= text_mask
    mask = np.cumsum(mask_deltas, dtype=np.int8)

    conv_offsets = marker_positions[lengths_to_offsets(list(map(len, conv_segments)))]
    return {
        "n_turns": list(map(len, conversations)),
        "formatted": [
            "".join(marker + text for marker, text, *_ in segments)
            for segments in conv_segments
        ],
        "ids": pack_ids(ids, conv_offsets),
        "loss_mask": [
            mask[start:stop].tobytes() for start, stop in pairwise(conv_offsets)
        ],
    }


def decode_conversations(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode each formatted row's ``ids`` and ``loss_mask``, for auditing or to reverse the formatting.

    Returns the row's keys, its ``turns`` (``role`` and ``text``), the ``loss_text`` selected by the loss mask (both
    unescaped), and ``formatted_chars``, the decoded length including markers and escapes.
    """
    schema = f"{_PART_SCHEMA}, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long"
    return map_slices(
        formatted.select(*_PART_COLUMNS, "ids", "loss_mask"),
        template,
        _read,
        schema,
        sized_by="ids",
    )


def _read(template: ChatTemplate, rows: pa.RecordBatch) -> dict:
    ids, offsets = unpack_ids(rows["ids"])

    def decode_spans(mask: np.ndarray, span_offsets: np.ndarray) -> list[str]:
        return template.tokenizer.decode(
            pack_ids(ids[mask], lengths_to_offsets(mask)[span_offsets])
        )

    is_text = ids < template.tokenizer.size
    is_trained = to_flat_bytes(rows["loss_mask"])[0] > 0
    marker_by_id = {token: marker for marker, token in template.reserved_ids.items()}
    marker_positions = np.flatnonzero(~is_text)
    segments = list(
        zip(
            (marker_by_id[token] for token in ids[marker_positions].tolist()),
            decode_spans(is_text, np.r_[marker_positions, len(ids)]),
        )
    )
    segments_by_row = [
        segments[start:stop]
        for start, stop in pairwise(np.searchsorted(marker_positions, offsets))
    ]
    return {name: rows[name] for name in _PART_COLUMNS} | {
        "turns": [
            _parse_turns(template, row_segments) for row_segments in segments_by_row
        ],
        "loss_text": list(
            map(template.unescape, decode_spans(is_text & is_trained, offsets))
        ),
        "formatted_chars": [
            sum(map(_turn_length, row_segments)) for row_segments in segments_by_row
        ],
    }


def _parse_turns(
    template: ChatTemplate, segments: Iterable[tuple[str, str]]
) -> list[Turn]:
    """Parse (marker, escaped text) segments into turns."""
    role_by_marker = {opening: role for role, (opening, _) in template.roles.items()}
    turns = []
    for marker, escaped in segments:
        if marker == template.other_role[0]:
            role_by_marker[template.other_role[1]] = template.unescape(escaped)
        elif marker in role_by_marker:
            turns.append((role_by_marker[marker], template.unescape(escaped)))
    return turns
