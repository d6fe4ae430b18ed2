"""Branch-and-bound search over vertically decomposed vectors (de Vries, Mamoulis, Nes and Kersten, "BOND", 2002).

A block of integer vectors is stored in columnar layout, and dimensions are scanned in descending order of query
magnitude. Each remaining dimension's minimum and maximum bound its contribution, so the bounds on the final scores
tighten as the scan proceeds. Rows are pruned from the candidate bitmap as soon as their bounds rule them out.
"""

from __future__ import annotations

import numpy as np

# Far larger than any score or bound in a search, yet small enough that adding either to it does not overflow.
SCORE_LIMIT = 1 << 62

_DIMENSIONS_PER_BATCH = 8


class VerticalBlock:
    """A columnar block of integer vectors with unique ids. ``components_read`` accumulates across all searches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.components_read = 0
        self._columns = np.ascontiguousarray(vectors.T)
        self._extremes = np.stack(
            [self._columns.min(axis=1), self._columns.max(axis=1)]
        )

    def best_in_windows(
        self, query: np.ndarray, allowed_mask: np.ndarray, windows: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the ids and scores of the top ``k`` allowed rows in each window (an inclusive inner-product range).

        Results are sorted by descending score, with ties broken by ascending id. All windows share a single scan.
        """
        if np.abs(query * self._extremes.astype(float)).sum() >= SCORE_LIMIT / 2:
            raise OverflowError(
                "these vectors are too long for scores of 64 bits; use a smaller scale"
            )
        scan_order = np.argsort(-np.abs(query), kind="stable")[
            : np.count_nonzero(query)
        ]
        min_contrib, max_contrib = np.sort(
            query[scan_order] * self._extremes[:, scan_order], axis=0
        )
        lows, highs = windows[:, :1], windows[:, 1:]
        rows = np.flatnonzero(allowed_mask)
        scores, candidates = np.zeros(len(rows), np.int64), np.repeat(
            lows <= highs, len(rows), axis=1
        )
        for start in range(0, max(len(scan_order), 1), _DIMENSIONS_PER_BATCH):
            end = start + _DIMENSIONS_PER_BATCH
            scores += self._contributions(query, scan_order[start:end], rows)
            candidates &= _prune_candidates(
                scores, min_contrib[end:].sum(), max_contrib[end:].sum(), lows, highs, k
            )
            if not (keep_mask := candidates.any(axis=0)).all():
                rows, scores, candidates = (
                    rows[keep_mask],
                    scores[keep_mask],
                    candidates.compress(keep_mask, axis=1),
                )
        ranking = np.lexsort((self.ids[rows], -scores))
        top_k = (ranking[bitmap[ranking]][:k] for bitmap in candidates)
        return [(self.ids[rows[indices]], scores[indices]) for indices in top_k]

    def _contributions(
        self, query: np.ndarray, dimensions: np.ndarray, rows: np.ndarray
    ) -> np.ndarray | int:
        self.components_read += len(dimensions) * len(rows)
        row_selector = slice(None) if len(rows) == len(self.ids) else rows
        return sum(
            query[dimension] * self._columns[dimension][row_selector]
            for dimension in dimensions
        )


def _prune_candidates(
    scores: np.ndarray,
    min_remaining: int,
    max_remaining: int,
    lows: np.ndarray,
    highs: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a per-window mask of the rows that can still reach its top ``k``, given their partial ``scores``."""
    thresholds = lows.copy()
    for window in np.flatnonzero(lows - min_remaining <= highs - max_remaining):
        in_window_scores = scores[
            (scores >= lows[window] - min_remaining)
            & (scores <= highs[window] - max_remaining)
        ]
        if len(in_window_scores) >= k:
            thresholds[window] = np.partition(in_window_scores, -k)[-k] + min_remaining
    return (scores >= thresholds - max_remaining) & (scores <= highs - min_remaining)
