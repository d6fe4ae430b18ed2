"""Classify document quality with a byte-level convolutional network.

Each text is split into overlapping chunks. Each chunk passes through a convolution, max pooling and a hidden layer
to produce a logit. The document's probability is the sigmoid of the mean logit over its chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from pitboss.llm.batches import MEGABYTE, make_text_udf, sanitize_text
from pitboss.llm.learning import Adam, labelled_sample, sigmoid, with_prediction
from pitboss.llm.ragged import ragged_indices, to_flat_bytes

THRESHOLD = 0.3

CHUNK_BYTES = 128
CHUNK_STRIDE = 112
FILTER_BYTES = 4
FILTERS = 32
HIDDEN_UNITS = 32

# Pads texts shorter than one chunk. This byte never occurs in UTF-8.
_PADDING = 0xFF
# Sized so that a batch's feature maps fit in one core's CPU cache.
_CHUNKS_PER_BATCH = 48
_TEXTS_PER_CLASS_AND_STEP = 8
_LEARNING_RATE = 0.01


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping byte chunks and each chunk's text index. A text's last chunk is aligned to its end."""
    data, offsets = to_flat_bytes(texts)
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    text_indices, chunk_indices = ragged_indices(-(-last_start // CHUNK_STRIDE) + 1)
    starts = offsets[text_indices] + np.minimum(
        chunk_indices * CHUNK_STRIDE, last_start[text_indices]
    )
    chunks = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES
    )[starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_indices, None]] = _PADDING
    return chunks, text_indices


@dataclass(frozen=True)
class ByteConvNet:
    """A byte-level CNN. ``filters[position, byte]`` holds each filter's weight for that byte at that position."""

    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteConvNet:
        """Initialise a network with random filters and a zero output layer, which predicts 0.5 for every text."""
        return cls(
            filters=rng.normal(0, 0.1, (FILTER_BYTES, 256, FILTERS)).astype(np.float32),
            filter_bias=np.full(FILTERS, -0.4, np.float32),
            hidden=rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)).astype(
                np.float32
            ),
            hidden_bias=np.zeros(HIDDEN_UNITS, np.float32),
            output=np.zeros(HIDDEN_UNITS, np.float32),
            output_bias=np.zeros(1, np.float32),
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality. Empty texts score 0."""
        chunks, text_indices = split_into_chunks(texts)
        pooled = np.concatenate(
            [feature_maps.max(axis=0) for feature_maps in self._convolve(chunks)]
        )
        _, _, probabilities = self._combine(pooled.astype(np.float64), text_indices)
        return np.where(np.diff(to_flat_bytes(texts)[1]) > 0, probabilities, 0.0)

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each weight array."""
        chunks, text_indices = split_into_chunks(texts)
        maxima = [
            (feature_maps.max(axis=0), feature_maps.argmax(axis=0))
            for feature_maps in self._convolve(chunks)
        ]
        pooled, max_indices = map(np.concatenate, zip(*maxima))
        features, activations, probabilities = self._combine(pooled, text_indices)
        grad_logits = (
            (probabilities - labels) / np.bincount(text_indices) / len(labels)
        )[text_indices]
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_features = np.einsum("cu,fu->cf", grad_hidden, self.hidden)
        grad_filters = np.zeros(self.filters.shape)
        for position in range(FILTER_BYTES):
            input_bytes = np.take_along_axis(chunks, max_indices + position, axis=1)
            np.add.at(
                grad_filters[position], (input_bytes, np.arange(FILTERS)), grad_features
            )
        return {
            "filters": grad_filters,
            "filter_bias": grad_features.sum(axis=0),
            "hidden": np.einsum("cf,cu->fu", features, grad_hidden),
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": np.einsum("c,cu->u", grad_logits, activations),
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _convolve(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield feature maps of shape (positions, chunks, filters) for each batch of chunks."""
        output_length = CHUNK_BYTES - FILTER_BYTES + 1
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            columns = np.ascontiguousarray(
                chunks[start : start + _CHUNKS_PER_BATCH].T, np.intp
            )
            feature_maps = self.filters[0].take(columns[:output_length], axis=0)
            for position in range(1, FILTER_BYTES):
                feature_maps += self.filters[position].take(
                    columns[position : position + output_length], axis=0
                )
            yield feature_maps

    def _combine(
        self, pooled: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        features = pooled + self.filter_bias
        activations = np.maximum(
            np.einsum("cf,fu->cu", features, self.hidden) + self.hidden_bias, 0
        )
        logits = np.einsum("cu,u->c", activations, self.output) + self.output_bias
        return (
            features,
            activations,
            sigmoid(np.bincount(text_indices, logits) / np.bincount(text_indices)),
        )


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    rows_per_class: int = 2_000,
    bytes_per_class: int = 16 * MEGABYTE,
    steps: int = 400,
    seed: int = 0,
) -> ByteConvNet:
    """Train on a sample of untruncated labelled texts, bounded by ``rows_per_class`` and ``bytes_per_class``.

    Both classes are weighted equally. If either is missing from the sample, training is skipped and every non-empty
    text scores 0.5.
    """
    cumulative_window = (
        Window.partitionBy("label")
        .orderBy(xxhash64("text"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sample = (
        labelled_sample(documents, labels, label_col, rows_per_class, id_col, text_col)
        .filter(octet_length("text") <= bytes_per_class)
        .distinct()
        .withColumn("bytes", F.sum(octet_length("text")).over(cumulative_window))
        .filter(col("bytes") <= bytes_per_class)
        .toArrow()
        .sort_by([("label", "ascending"), ("bytes", "ascending")])
    )
    texts = sample["text"].combine_chunks()
    targets = sample["label"].to_numpy()
    class_indices = [np.flatnonzero(targets == label) for label in (0, 1)]
    rng = np.random.default_rng(seed)
    model = ByteConvNet.untrained(rng)
    if all(map(len, class_indices)):
        optimiser = Adam(vars(model), _LEARNING_RATE, steps)
        for _ in range(steps):
            batch_indices = np.concatenate(
                [rng.choice(rows, _TEXTS_PER_CLASS_AND_STEP) for rows in class_indices]
            )
            optimiser.step(
                model.gradients(texts.take(batch_indices), targets[batch_indices])
            )
    return model


def score_quality(
    documents: DataFrame,
    model: ByteConvNet,
    *,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 if ``score >= threshold``), without a shuffle.

    Texts are never truncated. Null and empty texts score 0. Rows are scored independently, so duplicates are
    preserved and get the same score. Existing ``score`` and ``predicted`` columns are overwritten; all others pass
    through. Empty input yields empty output.
    """
    score_udf = make_text_udf(documents.sparkSession, model.score, "double")
    return with_prediction(documents, score_udf(sanitize_text(text_col)), threshold)


def drop_low_quality(
    documents: DataFrame,
    model: ByteConvNet,
    *,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows that ``score_quality`` would classify as high quality, leaving their columns unchanged."""
    score_udf = make_text_udf(documents.sparkSession, model.score, "double")
    return documents.filter(score_udf(sanitize_text(text_col)) >= threshold)
