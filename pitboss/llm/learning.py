"""Shared utilities for model-based operators: bounded training samples, an optimiser and prediction columns."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from pitboss.llm.batches import sanitize_text


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    rows_per_class: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``rows_per_class`` documents per class by id hash, returning ``text`` and ``label``.

    Labels other than 0 and 1, ids with conflicting labels, null ids and empty texts are dropped. Rows are
    deduplicated by id, keeping the text that sorts last in code point order.
    """
    mean_labels = (
        labels.filter(col(label_col).isin(0, 1) & col(id_col).isNotNull())
        .groupBy(col(id_col).alias("id"))
        .agg(avg(label_col).alias("label"))
    )
    negatives, positives = (
        mean_labels.filter(col("label") == label)
        .orderBy(xxhash64("id"), "id")
        .limit(rows_per_class)
        for label in (0, 1)
    )
    texts = documents.select(col(id_col).alias("id"), col(text_col).alias("text"))
    return (
        texts.join(broadcast(negatives.unionByName(positives)), "id")
        .groupBy("id", "label")
        .agg(F.max(sanitize_text("text")).alias("text"))
        .filter(col("text") != "")
        .select("text", col("label").cast("int"))
    )


def with_prediction(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` columns. ``predicted`` is 1 if ``score >= threshold``, else 0."""
    return documents.withColumn("score", score).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates named weight arrays in place.

    The learning rate decays linearly to zero over ``steps``.
    """

    def __init__(
        self, weights: Mapping[str, np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._weights = weights
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }
        self._rate = learning_rate
        self._steps = steps
        self._done = 0

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        step_size = self._rate * (1 - self._done / self._steps)
        self._done += 1
        step_size *= (1 - 0.999**self._done) ** 0.5 / (1 - 0.9**self._done)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            self._weights[name][...] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
