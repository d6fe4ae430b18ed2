"""Compile BPE merge rules into a deterministic finite automaton (DFA) that accepts exactly their tokenizations.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). Transitions are labelled
with tokens. The DFA starts as a single state with a self-loop for every symbol. Then, for each merge ``u v``:

1. Add a direct transition ``uv`` wherever ``u`` can be followed by ``v``.
2. Redirect the ``u`` transitions to a new copy of their target state that has no ``v`` transition.

Transitions with the same label share a target, so the transition table only stores each state's missing transitions.
A merged token's transition exists only where its left token's did, so a state without ``v`` also lacks every token
later built by extending ``v``. Assigning those tokens adjacent columns compresses each row of the table into a short
list of gaps (ranges of missing columns).
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from typing import NamedTuple

_NO_TOKEN = _NO_STATE = -1


class Merge(NamedTuple):
    """A BPE merge rule: the ids of the two input tokens and of the merged token."""

    left: int
    right: int
    merged: int


class TokenAutomaton:
    """A tokenization DFA built from ``symbol_ids`` (single character to token id) and ``merges`` in priority order.

    Raises ``ValueError`` if a merge references an undefined token or produces one that already exists.
    """

    def __init__(self, symbol_ids: Mapping[str, int], merges: Sequence[Merge]) -> None:
        token_strings = _build_token_strings(symbol_ids, merges)
        self._column, gaps = _assign_token_columns(
            len(token_strings), symbol_ids, merges
        )
        self._target, self._missing = _build_states(len(token_strings), merges, gaps)
        self._length = array("i", map(len, token_strings))
        self._longest = _build_longest_token_index(token_strings)
        self._shorter = array(
            "i", (self._longest.get(token[:-1], _NO_TOKEN) for token in token_strings)
        )

    @property
    def states(self) -> int:
        return len(self._missing)

    def follow(self, state: int, token_id: int) -> int | None:
        """Return the next state for ``token_id``, or None if there is no such transition. The start state is 0."""
        target = self._target[token_id]
        return (
            None
            if target == _NO_STATE
            or bisect_right(self._missing[state], self._column[token_id]) % 2
            else target
        )

    def encode(self, word: str) -> list[int]:
        """Return the token ids along the unique path that matches ``word``.

        Uses longest-match search with backtracking. Each prefix also has a unique path, so no position is
        reached by two different paths, and the running time is linear in the word length.
        """
        path = []
        state_stack = [0]
        start = 0
        token_id = None
        while start < len(word):
            if token_id is None:
                end = start + 1
                while end < len(word) and word[start : end + 1] in self._longest:
                    end += 1
                token_id = self._longest[word[start:end]]
            if token_id == _NO_TOKEN:
                state_stack.pop()
                start -= self._length[path[-1]]
                token_id = self._shorter[path.pop()]
            elif (next_state := self.follow(state_stack[-1], token_id)) is None:
                token_id = self._shorter[token_id]
            else:
                path.append(token_id)
                state_stack.append(next_state)
                start = start + self._length[token_id]
                token_id = None
        return path


def _build_token_strings(
    symbol_ids: Mapping[str, int], merges: Sequence[Merge]
) -> list[str]:
    """Return the string of each token, indexed by token id."""
    id_to_token = {token_id: symbol for symbol, token_id in symbol_ids.items()}
    for merge in merges:
        if (
            merge.merged in id_to_token
            or merge.left not in id_to_token
            or merge.right not in id_to_token
        ):
            raise ValueError(f"{merge} does not make a new token out of earlier ones")
        id_to_token[merge.merged] = id_to_token[merge.left] + id_to_token[merge.right]
    return [id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)]


def _assign_token_columns(
    vocab_size: int, symbol_ids: Mapping[str, int], merges: Sequence[Merge]
) -> tuple[array, list[range]]:
    """Return each token's transition table column, and the column range missing from each merge's new state.

    Columns follow a preorder traversal in which a merged token is a child of its left token, latest merge first.
    """
    subtree_sizes = [1] * vocab_size
    parent_offsets = [0] * vocab_size
    gap_widths = []
    for left, right, merged in reversed(merges):
        parent_offsets[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        gap_widths.append(subtree_sizes[right])
    columns = array("i", [0] * vocab_size)
    next_column = 0
    for token_id in symbol_ids.values():
        columns[token_id], next_column = (
            next_column,
            next_column + subtree_sizes[token_id],
        )
    for left, _, merged in merges:
        columns[merged] = columns[left] + parent_offsets[merged]
    gap_starts = (columns[merge.right] for merge in merges)
    return columns, [
        range(start, start + width)
        for start, width in zip(gap_starts, reversed(gap_widths))
    ]


def _build_states(
    vocab_size: int, merges: Sequence[Merge], gaps: Sequence[range]
) -> tuple[array, list[array]]:
    """Return each token's target state, and the start and end columns of each state's gaps.

    A merge adds no transition if higher-priority merges prevent its two tokens from ever being adjacent.
    """
    no_gaps = array("i")
    target_rows: list[array | None] = [no_gaps] * vocab_size
    for (left, right, merged), gap in zip(merges, gaps):
        if target_rows[left] is None or bisect_right(target_rows[left], gap.start) % 2:
            target_rows[merged] = None
        else:
            target_rows[merged] = target_rows[right]
            target_rows[left] = _insert_gap(target_rows[left], gap)
    state_ids = {no_gaps.tobytes(): 0}
    targets = [
        (
            _NO_STATE
            if row is None
            else state_ids.setdefault(row.tobytes(), len(state_ids))
        )
        for row in target_rows
    ]
    return array("i", targets), [array("i", row) for row in state_ids]


def _insert_gap(row: array, gap: range) -> array:
    start_index = bisect_left(row, gap.start)
    stop_index = bisect_right(row, gap.stop)
    new_bounds = [
        bound
        for bound, index in ((gap.start, start_index), (gap.stop, stop_index))
        if index % 2 == 0
    ]
    return row[:start_index] + array("i", new_bounds) + row[stop_index:]


def _build_longest_token_index(token_strings: Sequence[str]) -> dict[str, int]:
    """Map every token prefix to the id of the longest token that the prefix starts with."""
    longest_match = {
        token: token_id for token_id, token in enumerate(token_strings) if token
    }
    for token in token_strings:
        for end in range(2, len(token)):
            longest_match.setdefault(token[:end], longest_match[token[: end - 1]])
    return longest_match
