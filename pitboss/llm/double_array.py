"""Double-array trie (Aoe, "An Efficient Digital Search Algorithm", 1989).

State ``s`` transitions to ``base[s] + c`` on symbol ``c`` if and only if ``check[base[s] + c] == s``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

ROOT = 0
# Sentinel state for a missing transition.
NO_NODE = -1

_FREE, _NO_PARENT = -2, -3
_SLOTS_PER_BATCH = 64


class DoubleArrayTrie:
    """A trie built from a flat array of densely encoded ``symbols`` and the ``offsets`` that delimit each sequence."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        self.base = np.zeros(len(symbols) + 1, np.int64)
        self.check = np.full(len(symbols) + 1, _FREE)
        self.check[ROOT] = _NO_PARENT
        self._search_from = 0
        alphabet_size = int(symbols.max(initial=0)) + 1
        states = np.full(len(offsets) - 1, ROOT)
        for seq_idx, positions in _iter_levels(offsets):
            edges = np.unique(states[seq_idx] * alphabet_size + symbols[positions])
            self._add_level(*np.divmod(edges, alphabet_size))
            states[seq_idx] = self.base[states[seq_idx]] + symbols[positions]

    def traverse(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the state reached after each symbol of each sequence."""
        visited_states = np.empty(len(symbols), np.int64)
        states = np.full(len(offsets) - 1, ROOT)
        for seq_idx, positions in _iter_levels(offsets):
            parents = states[seq_idx]
            slots = self.base[parents] + symbols[positions]
            has_edge = (
                (slots >= 0)
                & (slots < len(self.check))
                & (self.check.take(slots, mode="clip") == parents)
            )
            visited_states[positions] = states[seq_idx] = np.where(
                has_edge, slots, NO_NODE
            )
        return visited_states

    def _add_level(self, parents: np.ndarray, symbols: np.ndarray) -> None:
        """Insert sorted edges. Siblings need slots at fixed offsets, so they go first; single children fill gaps."""
        _, starts, counts = np.unique(parents, return_index=True, return_counts=True)
        for start, count in zip(starts[counts > 1], counts[counts > 1]):
            parent = parents[start]
            siblings = symbols[start : start + count]
            self.base[parent] = self._first_fit(siblings - siblings[0]) - siblings[0]
            self.check[self.base[parent] + siblings] = parent
        single_child_idx = starts[counts == 1]
        slots = np.flatnonzero(self.check == _FREE)[: len(single_child_idx)]
        self.base[parents[single_child_idx]] = slots - symbols[single_child_idx]
        self.check[slots] = parents[single_child_idx]

    def _first_fit(self, offsets: np.ndarray) -> int:
        """Find the first slot where all ``slot + offsets`` are free. Later searches skip ranges that had no fit."""
        while True:
            start = self._search_from
            end = self._search_from + _SLOTS_PER_BATCH
            self._reserve(end + offsets[-1])
            free_slots = start + np.flatnonzero(self.check[start:end] == _FREE)
            valid_slots = free_slots[
                (self.check[free_slots[:, None] + offsets] == _FREE).all(axis=1)
            ]
            if len(valid_slots):
                return valid_slots[0]
            self._search_from = end

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            padding = (0, max(size - len(self.check), len(self.check) // 4))
            self.base, self.check = np.pad(self.base, padding), np.pad(
                self.check, padding, constant_values=_FREE
            )


def _iter_levels(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each depth, the indices of the sequences that reach it and the positions of their symbols."""
    seq_idx = np.arange(len(offsets) - 1)
    positions = offsets[:-1]
    while (is_active := positions < offsets[seq_idx + 1]).any():
        seq_idx = seq_idx[is_active]
        positions = positions[is_active]
        yield seq_idx, positions
        positions = positions + 1
