"""Test the distributed n-gram models against a pure Python reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache
from statistics import fmean

import numpy as np
import pytest

from pitboss.llm import jobs
from pitboss.llm.cross_entropy import cross_entropy_difference
from tests.llm.samples import to_multiset, documents, prose, table

BOUNDARY = -1


def extract_ngrams(library, text: str | None, order: int) -> list[tuple[int, ...]]:
    tokens = [
        *[BOUNDARY] * (order - 1),
        *library.encode(text or "", add_special_tokens=False).ids,
        BOUNDARY,
    ]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def fit_reference_model(corpus: list[list[tuple]], vocab_size: int):
    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for document in corpus for ngram in document):
        for start in range(len(ngram)):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1

    @cache
    def probability(ngram: tuple) -> float:
        lower_order_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / vocab_size
        counts = counts_by_context[ngram[:-1]]
        return (
            (counts[ngram[-1]] + len(counts) * lower_order_prob)
            / (counts.total() + len(counts))
            if counts
            else lower_order_prob
        )

    return lambda ngrams: fmean(-math.log2(probability(ngram)) for ngram in ngrams)


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 1 << 20), (2, 600), (3, 1 << 20)]
)
def test_losses_match_reference_on_edge_case_rows(
    spark, tokenizer, library_tokenizer, odd_documents, odd_rows, order, block_bytes
):
    target_rows = [
        (0, prose(random.Random(1), 20)),
        (1, None),
        (2, "x"),
        (2, "x"),
        (3, "words that no document has"),
    ]
    corpora = [
        [extract_ngrams(library_tokenizer, text, order) for _, text in rows]
        for rows in (target_rows, odd_rows)
    ]
    target_loss, background_loss = (
        fit_reference_model(corpus, tokenizer.size + 1) for corpus in corpora
    )
    expected = [
        (
            doc_id or 0,
            len(ngrams),
            target_loss(ngrams),
            background_loss(ngrams),
            target_loss(ngrams) - background_loss(ngrams),
        )
        for (doc_id, _), ngrams in zip(odd_rows, corpora[1])
    ]
    scored_df = cross_entropy_difference(
        odd_documents,
        documents(spark, target_rows),
        tokenizer,
        order=order,
        block_bytes=block_bytes,
    )
    np.testing.assert_allclose(
        sorted(scored_df.fillna(0).collect()), sorted(expected), atol=1e-5
    )


def test_target_ids_and_target_texts_produce_same_scores(
    spark, tokenizer, odd_documents
):
    ids_df = table(spark, [(0,), (5,), (5,), (10,), (999,), (None,)], "doc_id long")
    scores_by_ids, scores_by_texts = (
        to_multiset(
            cross_entropy_difference(
                odd_documents, target_df, tokenizer, block_bytes=2_000
            )
        )
        for target_df in (ids_df, odd_documents.filter("doc_id IN (0, 5, 10)"))
    )
    assert scores_by_ids == scores_by_texts


def test_empty_target_is_uniform_and_empty_corpus_returns_no_rows(spark, tokenizer):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "some text")])
    loss = (
        cross_entropy_difference(single_doc_df, empty_df, tokenizer).first().target_loss
    )
    assert loss == pytest.approx(math.log2(tokenizer.size + 1))
    assert cross_entropy_difference(empty_df, single_doc_df, tokenizer).collect() == []


@pytest.mark.parametrize("order", [0, 5])
def test_rejects_ngram_orders_invalid_for_64_bit_keys(odd_documents, tokenizer, order):
    with pytest.raises(ValueError, match="64-bit"):
        cross_entropy_difference(odd_documents, odd_documents, tokenizer, order=order)


def test_held_out_high_quality_documents_score_below_low_quality(spark, sample_dir):
    labels_df = jobs.read_table(spark, sample_dir, "labels").filter(
        jobs.held_out("quality")
    )
    scored_rows = (
        jobs.target_likeness(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    low_quality_scores, high_quality_scores = (
        [row.score for row in scored_rows if row.quality == quality]
        for quality in (0, 1)
    )
    assert np.less.outer(high_quality_scores, low_quality_scores).mean() > 0.95
