"""Tests for text normalisation, lexicon matching and lexicon training. All insults are synthetic test data."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from functools import reduce
from operator import or_

import pyarrow as pa
import pytest

from pitboss.llm import jobs
from pitboss.llm.folding import fold_text, iter_folded_variants
from pitboss.llm.toxicity import Lexicon, drop_toxic, fit_lexicon, score_toxicity
from tests.llm.samples import to_multiset, documents, prose, table, words

LEXICON = Lexicon(
    {"idiot": 4.0, "loser": 3.0, "trash": 2.0, "stupid*": 1.0, "stupid cow": 5.0},
    ("trash can",),
)


def toxicity_weight(text: str, lexicon: Lexicon = LEXICON) -> float:
    return round(
        lexicon.density(text) * math.sqrt(len(fold_text(text).split(" ")) + 50), 6
    )


@pytest.mark.parametrize(
    "disguised",
    [
        "IDIOT!!",
        "1d10t",
        "іdіоt",
        "ΙDΙΟΤ",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "id\u200bi\u00adot",
        "i\u0336d\u0336iot",
        "!d!ot",
        "«idiot»",
    ],
)
def test_fold_text_normalises_obfuscated_spellings(disguised):
    assert fold_text(disguised) == "idiot"


def test_fold_text_preserves_accents_and_treats_trailing_symbols_as_punctuation():
    assert (
        fold_text("Très  BIEN,\ncafe\u0301 trash$$$ tr@$h")
        == "très bien café trash trash"
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("idiot idiot", 8),
        ("a 1053r", 3),
        ("closer idiots", 0),
        ("stupidity", 1),
        ("stupid cow", 5),
        ("the trash can is full", 0),
        ("the trash can, you trash", 2),
        ("trash candy", 2),
        ("you trash!loser!idiot!go away", 9),
        ("you @trash @loser @idiot go away", 9),
        ("tr@sh!idiot", 6),
    ],
)
def test_lexicon_matches_words_stems_phrases_and_exceptions(text, expected):
    assert toxicity_weight(text) == expected


def test_case_folding_works_across_scripts_with_case_specific_homoglyphs():
    lexicon = Lexicon({"придурок": 1.0, "hun": 2.0})
    assert [
        toxicity_weight(text, lexicon)
        for text in ("Придурок", "ПРИДУРОК", "ΗUΝ", "hυη")
    ] == [1, 1, 2, 2]


def test_standalone_numbers_are_not_treated_as_leetspeak():
    lexicon = Lexicon({"ass": 1.0})
    assert [
        toxicity_weight(text, lexicon)
        for text in ("room 455", "only $455!", "4$$", "a55", "4ss")
    ] == [0, 0, 0, 1, 1]


def test_sample_corpus_scores_match_per_word_lookup(spark, sample_dir):
    lexicon = jobs.toxicity_model(spark, sample_dir)
    weights = {term.replace("l", "i"): weight for term, weight in lexicon.terms.items()}

    def find_term(word: str) -> str | None:
        return next(
            filter(
                weights.get,
                [word, *(f"{word[:end]}*" for end in range(len(word), 0, -1))],
            ),
            None,
        )

    def expected_score(text: str) -> float:
        term_counts = reduce(
            or_,
            (
                Counter(map(find_term, variant.replace("l", "i").split()))
                for variant in iter_folded_variants(text)
            ),
        )
        total_weight = sum(
            weights.get(term, 0) * count for term, count in term_counts.items()
        )
        odds = (
            total_weight
            / math.sqrt(len(fold_text(text).split(" ")) + 50)
            / lexicon.midpoint
        ) ** 4
        return odds / (1 + odds)

    scored_rows = score_toxicity(
        jobs.read_table(spark, sample_dir, "documents"), lexicon
    ).collect()
    assert [row.score for row in scored_rows] == pytest.approx(
        [expected_score(row.text) for row in scored_rows]
    )
    assert any(row.predicted for row in scored_rows)


def test_automaton_matches_naive_word_search():
    rng = random.Random(0)
    for _ in range(300):
        tokens = rng.choices(
            [
                "idiot",
                "loser",
                "trash",
                "can",
                "stupid",
                "stupidly",
                "cow",
                "closer",
                "a",
            ],
            k=12,
        )
        expected = 0
        for word, next_word in zip(tokens, [*tokens[1:], ""]):
            word_weight = LEXICON.terms.get(word, word.startswith("stupid"))
            expected += {("trash", "can"): 0, ("stupid", "cow"): 5}.get(
                (word, next_word), word_weight
            )
        assert toxicity_weight(" ".join(tokens)) == expected


def test_long_text_dilutes_single_toxic_word_but_not_trailing_toxic_passage():
    long_text = prose(random.Random(0), 2000)
    short_score, diluted_score, passage_score = LEXICON.score(
        pa.array(["you idiot", f"{long_text} idiot", long_text + " idiot loser" * 4])
    )
    assert short_score > 0.9 and diluted_score < 0.1 and passage_score > 0.9


def test_fit_lexicon_learns_words_and_stems_without_overfitting_near_duplicates(spark):
    rng = random.Random(1)

    def make_toxic_text() -> str:
        tokens = [*words(rng, 60), "Blorp", "zogg" + words(rng, 1)[0]]
        return " ".join(rng.sample(tokens, len(tokens)))

    duplicated_text = "the quiet harbour " + make_toxic_text()
    texts = [
        *(make_toxic_text() for _ in range(40)),
        *(f"{duplicated_text} {word}" for word in words(rng, 30)),
    ]
    texts += [prose(rng, 6) for _ in range(400)]
    labels_df = table(
        spark,
        [(doc_id, int(doc_id < 70)) for doc_id in range(len(texts))],
        "doc_id long, toxic int",
    )
    lexicon = fit_lexicon(documents(spark, enumerate(texts)), labels_df)
    held_out = [
        f"{prose(rng, 3)} {suffix}"
        for suffix in ("bl0rp BLORP", "zoggxy zoggyx", "the quiet harbour", "")
    ]
    assert (lexicon.score(pa.array(held_out)) >= 0.3).tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_held_out_documents_are_classified_correctly(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored_df = jobs.toxicity_scores(spark, data_dir).filter("held_out")
    confusion = to_multiset(
        scored_df.join(jobs.read_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0]) > 0
    assert confusion[0, 0] >= 0.99 * (confusion[0, 0] + confusion[0, 1]) > 0


def test_scores_all_edge_case_rows(spark, odd_rows):
    documents_df = documents(spark, [*odd_rows, (99, "idiot"), (99, "idiot")])
    flagged_df = score_toxicity(documents_df, LEXICON).filter("score > 0")
    assert to_multiset(flagged_df, "doc_id", "predicted", "label") == {
        (99, 1, "extra"): 2
    }
    filtered_df = drop_toxic(documents_df, LEXICON)
    assert filtered_df.schema == documents_df.schema
    assert [(row.doc_id, row.text) for row in filtered_df.collect()] == odd_rows


def test_lexicon_fitted_on_empty_input_flags_nothing(spark):
    empty_df = documents(spark, [])
    lexicon = fit_lexicon(
        empty_df, table(spark, [], "doc_id long, toxic int"), exceptions=()
    )
    assert lexicon.score(pa.array(["idiot"])) == 0
    assert score_toxicity(empty_df, lexicon).count() == 0
