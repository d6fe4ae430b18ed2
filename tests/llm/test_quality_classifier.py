"""Tests for the byte-level quality classifier: numerical correctness, training and edge cases."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from pitboss.llm import jobs
from pitboss.llm.learning import labelled_sample
from pitboss.llm.quality_classifier import (
    CHUNK_BYTES,
    CHUNK_STRIDE,
    FILTER_BYTES,
    ByteConvNet,
    split_into_chunks,
    drop_low_quality,
    fit_quality_classifier,
    score_quality,
)
from tests.llm.samples import to_multiset, documents, prose, table


def junk(rng: random.Random, sentences: int) -> str:
    """Generate low-quality text by appending symbols to every word of synthetic prose."""
    return " ".join(
        word + rng.choice("#$%") * 3 for word in prose(rng, sentences).split()
    )


@pytest.fixture(scope="module")
def network(spark) -> ByteConvNet:
    rng = random.Random(1)
    rows = [(doc_id, (prose if doc_id % 2 else junk)(rng, 3)) for doc_id in range(60)]
    labels_df = table(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(60)],
        "doc_id long, quality int",
    )
    return fit_quality_classifier(documents(spark, rows), labels_df, steps=100)


def test_scores_match_naive_forward_pass(network):
    def chunk_logit(chunk: bytes) -> float:
        windows = (
            chunk[start : start + FILTER_BYTES]
            for start in range(CHUNK_BYTES - FILTER_BYTES + 1)
        )
        conv_outputs = [
            sum(network.filters[i, byte] for i, byte in enumerate(window))
            for window in windows
        ]
        hidden = (
            np.max(conv_outputs, axis=0) + network.filter_bias
        ) @ network.hidden + network.hidden_bias
        return np.maximum(hidden, 0) @ network.output + network.output_bias[0]

    def expected_score(text: str) -> float:
        data = text.encode().ljust(CHUNK_BYTES, b"\xff")
        starts = [
            *range(0, len(data) - CHUNK_BYTES, CHUNK_STRIDE),
            len(data) - CHUNK_BYTES,
        ]
        return 1 / (
            1
            + np.exp(
                -np.mean(
                    [chunk_logit(data[start : start + CHUNK_BYTES]) for start in starts]
                )
            )
        )

    rng = random.Random(2)
    texts = [
        "x",
        "é" * 70,
        *(f"{prose(rng, size)} {junk(rng, 6 - size)}" for size in range(7)),
    ]
    assert network.score(pa.array(texts)) == pytest.approx(
        list(map(expected_score, texts)), abs=1e-4
    )


@pytest.mark.parametrize(
    "length", [0, 1, CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1, 240, 241, 1000]
)
def test_every_filter_window_is_contained_in_a_chunk(length):
    text = bytes(random.Random(length).choices(range(32, 127), k=length))
    chunks, text_indices = split_into_chunks(
        pa.array(["\1" * 7, text.decode(), "\2" * 300])
    )
    text_chunks = [chunk.tobytes() for chunk in chunks[text_indices == 1]]
    assert text_chunks and all(chunk.rstrip(b"\xff") in text for chunk in text_chunks)
    assert all(
        any(text[start : start + FILTER_BYTES] in chunk for chunk in text_chunks)
        for start in range(length)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteConvNet(
        *(
            rng.normal(0, 0.1, value.shape)
            for value in vars(ByteConvNet.untrained(rng)).values()
        )
    )
    texts = pa.array([prose(random.Random(0), 6), "short"])
    labels = np.array([1, 0])

    def loss(model: ByteConvNet) -> float:
        scores = model.score(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in network.gradients(texts, labels).items():
        delta = rng.normal(0, 1e-8, gradient.shape)
        perturbed = replace(network, **{name: getattr(network, name) + delta})
        assert loss(perturbed) - loss(network) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=0
        )


def test_held_out_documents_are_classified_correctly(spark, sample_dir):
    scored_df = jobs.quality_scores(spark, sample_dir).filter("held_out")
    confusion = to_multiset(
        scored_df.join(jobs.read_table(spark, sample_dir, "labels"), "doc_id"),
        "quality",
        "predicted",
    )
    assert confusion[1, 1] >= 0.98 * (confusion[1, 1] + confusion[1, 0]) > 0
    assert confusion[0, 0] >= 0.9 * (confusion[0, 0] + confusion[0, 1]) > 0


def test_start_and_end_of_long_text_are_weighted_equally(network):
    rng = random.Random(2)
    texts = [prose(rng, 200) + junk(rng, 4000), junk(rng, 200) + prose(rng, 4000)]
    clean_start_score, clean_end_score = network.score(pa.array(texts))
    assert clean_start_score < 0.1 and clean_end_score > 0.9


def test_batched_scores_match_individual_scores_on_edge_case_rows(
    network, odd_documents, odd_rows
):
    scored_df = score_quality(odd_documents, network)
    expected = {text: network.score(pa.array([text or ""]))[0] for _, text in odd_rows}
    assert expected[None] == expected[""] == 0
    rows = scored_df.collect()
    assert [(row.doc_id, row.text, row.label) for row in rows] == [
        (*row, "extra") for row in odd_rows
    ]
    assert all(
        row.score == pytest.approx(expected[row.text])
        and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    filtered_df = drop_low_quality(odd_documents, network)
    assert filtered_df.schema == odd_documents.schema
    assert to_multiset(filtered_df, "doc_id", "text") == to_multiset(
        scored_df.filter("predicted = 1"), "doc_id", "text"
    )


def test_score_threshold_is_inclusive(spark):
    untrained = ByteConvNet.untrained(np.random.default_rng(0))
    scored_df = score_quality(documents(spark, [(1, "text")]), untrained, threshold=0.5)
    assert to_multiset(scored_df, "score", "predicted") == {(0.5, 1): 1}


def test_empty_input_returns_untrained_network_and_no_rows(spark):
    empty_df = documents(spark, [])
    network = fit_quality_classifier(
        empty_df, table(spark, [], "doc_id long, quality int")
    )
    assert network.score(pa.array(["any text"])) == 0.5
    assert score_quality(empty_df, network).count() == 0


def test_labelled_sample_respects_limit_and_excludes_invalid_labels(spark):
    documents_df = documents(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "b"),
            (3, "c"),
            (4, None),
            (None, "e"),
            (6, "f"),
            (7, "g"),
        ],
    )
    labels = [
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (None, 0),
        (6, 1),
        (7, 1),
    ]
    labels = table(spark, labels, "doc_id long, quality int")
    sample_df = labelled_sample(documents_df, labels, "quality", 9, "doc_id", "text")
    assert to_multiset(sample_df) == {("a", 0): 1, ("f", 1): 1, ("g", 1): 1}
    assert (
        labelled_sample(documents_df, labels, "quality", 1, "doc_id", "text")
        .filter("label = 1")
        .count()
        == 1
    )
