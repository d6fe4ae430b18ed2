"""Learned vector space partitioning (Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions", 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A small classifier then generalises
the partitioning to the whole space by learning which partitions contain a vector's neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pitboss.llm.learning import Adam

GRAPH_DEGREE = 10
HIDDEN_UNITS = 128

_ROWS_PER_BATCH = 256
_SMOOTHING_STEPS = 40
_REFINING_STEPS = 30
_LEAST_STEPS, _EPOCHS = 600, 20
_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class PartitionRouter:
    """A classifier with one hidden layer that maps unit vectors to partitions."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_partitions: int, seed: int = 0
    ) -> PartitionRouter:
        """Train on unit vectors. ``num_partitions`` must be a power of two no larger than the sample size."""
        rng = np.random.default_rng(seed)
        sample = sample.astype(np.float32)
        router = cls(
            hidden=rng.normal(0, 1, (sample.shape[1], HIDDEN_UNITS)).astype(np.float32),
            hidden_bias=np.zeros(HIDDEN_UNITS, np.float32),
            output=np.zeros((HIDDEN_UNITS, num_partitions), np.float32),
            output_bias=np.zeros(num_partitions, np.float32),
        )
        if num_partitions > 1:
            neighbours = build_knn_graph(sample)
            partition_ids = balanced_partition(sample, neighbours, num_partitions, rng)
            labels = np.column_stack([partition_ids, partition_ids[neighbours]])
            steps = max(_LEAST_STEPS, _EPOCHS * len(sample) // _ROWS_PER_BATCH)
            optimiser = Adam(vars(router), _LEARNING_RATE, steps)
            for batch_indices in rng.integers(
                len(sample), size=(steps, _ROWS_PER_BATCH)
            ):
                optimiser.step(
                    router._gradients(sample[batch_indices], labels[batch_indices])
                )
        return router

    @property
    def partitions(self) -> int:
        return len(self.output_bias)

    def rank_partitions(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each unit vector, in descending order of probability."""
        return np.argsort(-self._forward(vectors)[1], axis=1, kind="stable")

    def _forward(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(vectors @ self.hidden + self.hidden_bias, 0)
        return activations, activations @ self.output + self.output_bias

    def _gradients(
        self, vectors: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute cross-entropy gradients against the distribution of partition ids in each row of ``labels``."""
        activations, logits = self._forward(vectors)
        grad_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad_logits /= grad_logits.sum(axis=1, keepdims=True)
        np.subtract.at(
            grad_logits,
            (np.arange(len(vectors))[:, None], labels),
            np.float32(1 / labels.shape[1]),
        )
        grad_hidden = (grad_logits @ self.output.T) * (activations > 0)
        return {
            "hidden": vectors.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": activations.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }


def build_knn_graph(vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each unit vector's nearest neighbours, excluding itself. Requires at least two vectors."""
    degree = min(GRAPH_DEGREE, len(vectors) - 1)
    blocks = []
    for start in range(0, len(vectors), _ROWS_PER_BATCH):
        distances = -vectors[start : start + _ROWS_PER_BATCH] @ vectors.T
        np.fill_diagonal(distances[:, start:], np.inf)
        blocks.append(np.argpartition(distances, degree - 1, axis=1)[:, :degree].copy())
    return np.concatenate(blocks)


def balanced_partition(
    vectors: np.ndarray,
    neighbours: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Assign each node a partition id by recursive bisection. Partition sizes differ by at most one."""
    nodes = np.repeat(np.arange(len(vectors)), neighbours.shape[1])
    edges = np.concatenate(
        [[nodes, neighbours.ravel()], [neighbours.ravel(), nodes]], axis=1
    )
    partition_ids = np.zeros(len(vectors), np.int64)
    for level in range(num_partitions.bit_length() - 1):
        edges = edges[:, partition_ids[edges[0]] == partition_ids[edges[1]]]
        is_upper = np.zeros(len(vectors), bool)
        for partition_id in range(1 << level):
            members = np.flatnonzero(partition_ids == partition_id)
            local_edges = np.searchsorted(
                members, edges[:, partition_ids[edges[0]] == partition_id]
            )
            is_upper[members] = _bisect(
                vectors[members] @ rng.normal(size=vectors.shape[1]), *local_edges
            )
        partition_ids = 2 * partition_ids + is_upper
    return partition_ids


def _bisect(scores: np.ndarray, sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Bisect a graph: smooth node scores along edges, split at the median, then swap nodes to reduce the edge cut."""
    num_nodes = len(scores)
    degrees = np.bincount(sources, minlength=num_nodes) + 1
    for _ in range(_SMOOTHING_STEPS):
        scores = (scores + np.bincount(sources, scores[targets], num_nodes)) / degrees
        scores -= scores.mean()
    is_upper = np.zeros(num_nodes, bool)
    is_upper[np.argsort(scores, kind="stable")[num_nodes // 2 :]] = True
    for _ in range(_REFINING_STEPS):
        gains = np.bincount(
            sources,
            np.where(is_upper[sources] == is_upper[targets], -1.0, 1.0),
            num_nodes,
        )
        by_gain = np.argsort(-gains, kind="stable")
        to_lower, to_upper = (
            by_gain[mask][: num_nodes // 2]
            for mask in (is_upper[by_gain], ~is_upper[by_gain])
        )
        # Apply only half of the improving swaps: neighbours that switch sides at once cancel each other's gain.
        num_swaps = (np.count_nonzero(gains[to_lower] + gains[to_upper] > 0) + 1) // 2
        is_upper[to_lower[:num_swaps]], is_upper[to_upper[:num_swaps]] = False, True
    return is_upper
