"""Plan sequence packing from a histogram of piece lengths.

Each sequence starts with the longest remaining piece. Its remaining capacity is looked up in an index of sums of one,
two and three lengths, and an exact match is reused as often as the counts allow. Pieces with no exact complement are
packed with best-fit decreasing. The running time depends on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """The piece lengths in a sequence and the number of sequences that use this pattern."""

    lengths: tuple[int, ...]
    sequences: int


class _SumIndex:
    """Index of combinations of the ``available`` lengths, keyed by combination size and sum.

    Each entry is a lazy iterator that yields the most balanced combination first, saving short pieces for gaps that
    nothing else fits. Counts only decrease, so an exhausted combination is never revisited.
    """

    def __init__(self, available: Counter[int]) -> None:
        self._available = available
        self._entries: dict[tuple[int, int], Iterator[tuple[int, ...]]] = {}

    def find(self, size: int, total: int) -> tuple[int, ...] | None:
        if (size, total) not in self._entries:
            self._entries[size, total] = self._combinations(size, total)
        return next(self._entries[size, total], None)

    def times_available(self, lengths: tuple[int, ...]) -> int:
        return min(
            self._available[length] // lengths.count(length) for length in lengths
        )

    def _combinations(self, size: int, total: int) -> Iterator[tuple[int, ...]]:
        """Yield each combination repeatedly until it is exhausted."""
        for lengths in self._splits(size, total, 1):
            while self.times_available(lengths):
                yield lengths

    def _splits(
        self, size: int, total: int, min_length: int
    ) -> Iterator[tuple[int, ...]]:
        if size == 1:
            yield (total,)
            return
        for shortest in range(total // size, min_length - 1, -1):
            if self._available.get(shortest) and self.find(size - 1, total - shortest):
                yield from (
                    (*rest, shortest)
                    for rest in self._splits(size - 1, total - shortest, shortest)
                )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack exactly ``counts[length]`` pieces of each length.

    Lengths must be between 1 and ``capacity``, inclusive.
    """
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    available = Counter(counts)
    exact_patterns = list(_extract_exact_fills(available, capacity))
    return exact_patterns + _pack_best_fit(+available, capacity)


def _extract_exact_fills(
    available: Counter[int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield patterns that fill a sequence exactly, removing their pieces from ``available`` in place."""
    index, unmatched = _SumIndex(available), Counter()
    for longest in sorted(available, reverse=True):
        gap = capacity - longest
        while available[longest]:
            available[longest] -= 1
            complement = (
                index.find(1, gap) or index.find(2, gap) or index.find(3, gap)
                if gap
                else ()
            )
            available[longest] += 1
            if complement is None:
                unmatched[longest], available[longest] = available[longest], 0
                break
            lengths = (longest, *complement)
            num_sequences = index.times_available(lengths)
            for length in lengths:
                available[length] -= num_sequences
            yield PackingPattern(lengths, num_sequences)
    available.update(unmatched)


def _pack_best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack pieces with best-fit decreasing, processing sequences with the same pattern as a group."""
    bins: list[tuple[int, PackingPattern]] = []
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            index = bisect_left(bins, (length,))
            gap, best_fit = (
                bins.pop(index)
                if index < len(bins)
                else (capacity, PackingPattern((), remaining))
            )
            per_bin = min(gap // length, remaining)
            num_filled = min(best_fit.sequences, remaining // per_bin)
            insort(
                bins,
                (
                    gap - per_bin * length,
                    PackingPattern(best_fit.lengths + (length,) * per_bin, num_filled),
                ),
            )
            if best_fit.lengths and num_filled < best_fit.sequences:
                insort(
                    bins,
                    (
                        gap,
                        PackingPattern(
                            best_fit.lengths, best_fit.sequences - num_filled
                        ),
                    ),
                )
            remaining -= num_filled * per_bin
    return [pattern for _, pattern in bins]
