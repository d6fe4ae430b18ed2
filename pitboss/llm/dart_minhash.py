"""Weighted MinHash signatures using DartMinHash (Christiani, 2020).

Each element's hash seeds a unit-density Poisson process of points ("darts") in the weight-rank plane. A dart hits a
weighted set if its weight coordinate is below the element's weight. Each dart is hashed to one signature coordinate,
which keeps the hit with the lowest rank. Two sets then agree on a coordinate with probability equal to their
weighted Jaccard similarity. Only low-rank darts are generated, so the cost per set is its size plus about
``k log k`` darts, whereas classic MinHash computes ``k`` hashes per element.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from pitboss.llm.ragged import ragged_indices

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

# Poisson(1) inverse CDF lookup table: the dart count of a unit-area cell, indexed by the top 16 bits of its hash.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


class WeightedSets(NamedTuple):
    """``count`` weighted sets as parallel arrays of set index (``owners``, ascending), element hash and weight."""

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def build_shingle_sets(texts: Sequence[str], width: int) -> WeightedSets:
    """Build each text's set of lowercase ``width``-word shingles, weighted by 1 + ln(count).

    A shorter or empty text is padded to produce a single shingle.
    """
    elements, counts = [], []
    for text in texts:
        words = text.lower().split()
        words += [""] * (width - len(words))
        hashes = np.fromiter(
            map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
        )
        shingles = hashes[: len(words) - width + 1]
        for offset in range(1, width):
            shingles = shingles * _GOLDEN + hashes[offset : offset + len(shingles)]
        unique_shingles, shingle_counts = np.unique(shingles, return_counts=True)
        elements.append(unique_shingles)
        counts.append(shingle_counts)
    set_idx = np.repeat(np.arange(len(texts)), list(map(len, elements)))
    return WeightedSets(
        len(texts),
        set_idx,
        np.concatenate(elements),
        1 + np.log(np.concatenate(counts)),
    )


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return each set's minimum dart rank per signature coordinate. Every set must have a positive total weight."""
    min_ranks = np.full((sets.count, num_hashes), np.inf)
    rank_limits = (
        num_hashes
        * (math.log(num_hashes) + 2)
        / np.bincount(sets.owners, sets.weights, sets.count)
    )
    while len(sets.owners):
        for set_idx, darts, ranks in _iter_dart_hits(sets, rank_limits):
            coordinate = (mix_hash64(darts) % np.uint64(num_hashes)).view(np.int64)
            np.minimum.at(
                min_ranks.reshape(-1), set_idx * num_hashes + coordinate, ranks
            )
        is_incomplete = np.isinf(min_ranks).any(axis=1)[sets.owners]
        sets = WeightedSets(sets.count, *(column[is_incomplete] for column in sets[1:]))
        rank_limits *= 2
    return min_ranks


def _iter_dart_hits(
    sets: WeightedSets, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the set index, hash and rank of all darts that hit a set below its rank limit, one region at a time.

    Regions double in size along both axes, and each is a grid of unit-area cells. A high-weight element with a low
    rank limit therefore visits as few cells as a low-weight element with a high limit.
    """
    limits = rank_limits[sets.owners]
    levels = (
        range(int(math.log2(1 + extent.max())) + 1) for extent in (sets.weights, limits)
    )
    for weight_level, rank_level in product(*levels):
        num_cols = 1 << rank_level
        num_rows = 1 << weight_level
        weight_start = num_rows - 1
        rank_start = num_cols - 1
        cell_width = num_rows / num_cols
        in_region = np.flatnonzero(
            (sets.weights > weight_start) & (limits > rank_start)
        )
        x_limits = np.minimum(
            (sets.weights[in_region] - weight_start) / cell_width, num_cols
        )
        y_limits = np.minimum((limits[in_region] - rank_start) * cell_width, num_rows)
        row_counts = np.ceil(y_limits).astype(np.int64)
        element_idx, cell_offset = ragged_indices(
            np.ceil(x_limits).astype(np.int64) * row_counts
        )
        column, row = np.divmod(cell_offset, row_counts[element_idx])
        cell_keys = ((num_cols + column) << 32 | num_rows + row).view(np.uint64)
        cell_hashes = mix_hash64(
            sets.elements[in_region][element_idx] + cell_keys * _GOLDEN
        )

        cell_idx, dart_idx = ragged_indices(
            _POISSON_DART_COUNTS[(cell_hashes >> 48).view(np.int64)]
        )
        darts = mix_hash64(cell_hashes[cell_idx] + dart_idx.view(np.uint64) * _GOLDEN)
        element_idx = element_idx[cell_idx]
        x = column[cell_idx] + (darts >> 32).view(np.int64) * 2.0**-32
        y = row[cell_idx] + (darts & 0xFFFFFFFF).view(np.int64) * 2.0**-32
        hit_idx = np.flatnonzero(
            (x < x_limits[element_idx]) & (y < y_limits[element_idx])
        )
        yield sets.owners[in_region][element_idx[hit_idx]], darts[
            hit_idx
        ], rank_start + y[hit_idx] / cell_width


def compute_band_keys(sets: WeightedSets, num_bands: int, band_size: int) -> np.ndarray:
    """Return a signed LSH key per set and band, hashed from the band index and the band's signature values."""
    bands = (
        compute_signatures(sets, num_bands * band_size)
        .view(np.uint64)
        .reshape(sets.count, num_bands, band_size)
    )
    keys = np.arange(num_bands, dtype=np.uint64)
    for offset in range(band_size):
        keys = mix_hash64(keys * _GOLDEN + bands[:, :, offset])
    return keys.view(np.int64)
