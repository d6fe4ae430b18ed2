"""Toxicity scoring with a weighted lexicon, matched against folded text by an Aho-Corasick automaton.

The lexicon is either supplied or fitted on labelled documents in any language. A term is a word, a phrase, or a stem
ending in ``*``. Matches inside an exception phrase are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    inline_outer,
    lit,
    split,
    struct,
    substring,
    transform,
    when,
)

from pitboss.llm.batches import make_text_udf, sanitize_text
from pitboss.llm.folding import fold_text, iter_folded_variants
from pitboss.llm.learning import labelled_sample, with_prediction
from pitboss.session import stage

THRESHOLD = 0.3

# Allowlist of harmless English phrases that contain an insult.
HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb waiter",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "loser bracket",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collect*",
)

# Smoothing term added to the word count, so that one match does not inflate the score of a very short text.
_PRIOR_WORDS = 50
_SHORTEST_STEM, _LONGEST_STEM = 3, 10
# A learned term must exceed this toxic-to-clean frequency ratio, with a log-likelihood ratio of at least _MIN_EVIDENCE.
_MIN_RATE_RATIO = 3
_MIN_EVIDENCE = 4.5


def _normalize_for_matching(folded: str) -> str:
    """Map "l" to "i" so that they match each other, since "1" can be a substitute for either."""
    return folded.replace("l", "i")


@dataclass(frozen=True)
class Lexicon:
    """Positively weighted terms, exception phrases that suppress matches, and the density that scores 0.5."""

    terms: Mapping[str, float]
    exceptions: Sequence[str] = HARMLESS_PHRASES
    midpoint: float = 0.1

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for entry, weight in [
            *self.terms.items(),
            *((phrase, 0.0) for phrase in self.exceptions),
        ]:
            if folded := _normalize_for_matching(fold_text(entry)):
                pattern = f" {folded}" if entry.endswith("*") else f" {folded} "
                automaton.add_word(pattern, (pattern, weight))
        automaton.make_automaton()
        return automaton

    def density(self, text: str) -> float:
        """Return the total match weight divided by the square root of the smoothed word count.

        Each term uses its maximum count across the text's folded variants. The square root limits the effect of
        incidental matches in a long text, without letting its length mask a single toxic passage.
        """
        if not len(self._automaton):
            return 0.0
        match_counts, word_counts = Counter(), []
        for folded in iter_folded_variants(text):
            match_counts |= self._matches(folded)
            word_counts.append(folded.count(" ") + 1)
        return sum(
            weight * count for (_, weight), count in match_counts.items()
        ) / math.sqrt(word_counts[0] + _PRIOR_WORDS)

    def _matches(self, folded: str) -> Counter[tuple[str, float]]:
        """Count matches per (pattern, weight), skipping those inside a longer match such as an exception phrase."""
        matches = self._automaton.iter(f" {_normalize_for_matching(folded)} ")
        match_counts, max_end = Counter(), -1
        for end, entry in sorted(
            matches, key=lambda match: (match[0] - len(match[1][0]), -match[0])
        ):
            if end > max_end:
                match_counts[entry], max_end = match_counts[entry] + 1, end
        return match_counts

    def score(self, texts: pa.Array) -> np.ndarray:
        """Map each text's density to a score between 0 and 1."""
        odds = (
            np.array([self.density(text) for text in texts.to_pylist()]) / self.midpoint
        ) ** 4
        return odds / (1 + odds)


def score_toxicity(
    documents: DataFrame,
    lexicon: Lexicon,
    *,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 at or above ``threshold``) without a shuffle.

    Texts are never truncated. Null and empty texts, and texts with no matches, score 0. Duplicate rows are kept with
    equal scores, and empty input gives empty output. Existing columns with these names are replaced; others are kept.
    """
    score_udf = make_text_udf(documents.sparkSession, lexicon.score, "double")
    return with_prediction(documents, score_udf(sanitize_text(text_col)), threshold)


def drop_toxic(
    documents: DataFrame,
    lexicon: Lexicon,
    *,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Filter out rows that ``score_toxicity`` predicts to be toxic, leaving the columns unchanged."""
    score_udf = make_text_udf(documents.sparkSession, lexicon.score, "double")
    return documents.filter(score_udf(sanitize_text(text_col)) < threshold)


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    exceptions: Sequence[str] = HARMLESS_PHRASES,
    rows_per_class: int = 8_000,
) -> Lexicon:
    """Fit a lexicon of toxic words and stems on at most ``rows_per_class`` documents per class.

    A term's weight is the log of its toxic-to-clean frequency ratio. Texts stay on the executors; only the sample's
    candidate terms are collected to the driver. If either class is missing, the lexicon flags nothing.
    """
    spark = documents.sparkSession
    fold_udf = make_text_udf(
        spark, lambda texts: [fold_text(text) for text in texts.to_pylist()], "string"
    )
    sample_df = labelled_sample(
        documents, labels, label_col, rows_per_class, id_col, text_col
    )
    sample_df = stage(sample_df.distinct().withColumn("folded", fold_udf("text")))
    counts_df = stage(_count_word_contexts(sample_df))
    totals = counts_df.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    ).first()
    if not (totals.toxic and totals.clean):
        return Lexicon({}, exceptions)
    prior_odds = totals.toxic / totals.clean
    lexicon = Lexicon(
        _compute_term_weights(
            _collect_candidate_terms(counts_df, prior_odds), prior_odds
        ),
        exceptions,
    )
    density_udf = make_text_udf(
        spark,
        lambda texts: [lexicon.density(text) for text in texts.to_pylist()],
        "double",
    )
    scored = sample_df.select("label", density_udf("text").alias("density")).toArrow()
    return replace(
        lexicon,
        midpoint=_find_best_threshold(
            scored["density"].to_numpy(), scored["label"].to_numpy()
        ),
    )


def _count_word_contexts(sample_df: DataFrame) -> DataFrame:
    """Count each word's distinct contexts (previous and next word) in ``toxic`` and in ``clean`` texts.

    Counting contexts rather than occurrences stops duplicates, boilerplate and repeated lines from inflating counts.
    ``first_text`` and ``last_text`` differ if the word appears in multiple texts.
    """

    def with_context(word, index):
        neighbours = (get("words", index + offset) for offset in (-1, 1))
        return struct(word.alias("term"), F.hash(*neighbours).alias("setting"))

    words_df = sample_df.select(
        "label", F.hash("folded").alias("text"), split("folded", " ").alias("words")
    )
    return (
        words_df.select("label", "text", inline_outer(transform("words", with_context)))
        .groupBy("term", "label", "setting")
        .agg(F.min("text").alias("text"))
        .groupBy("term")
        .agg(
            F.sum("label").alias("toxic"),
            F.sum(1 - col("label")).alias("clean"),
            F.min("text").alias("first_text"),
            F.max("text").alias("last_text"),
        )
    )


def _collect_candidate_terms(counts_df: DataFrame, prior_odds: float) -> list[Row]:
    """Collect the words and stems that appear in multiple texts and are strongly overrepresented in toxic ones.

    Terms that could not reach ``_MIN_EVIDENCE`` even with no clean contexts are filtered out before collecting.
    """
    max_evidence = col("toxic") * _log_likelihood_ratio(
        1, 0, prior_odds * _MIN_RATE_RATIO
    )
    stems = (
        when(F.length("term") >= length, concat(substring("term", 1, length), lit("*")))
        for length in range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    )
    return (
        counts_df.withColumn("term", explode(array("term", *stems)))
        .filter(col("term") != "")
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            (F.min("first_text") != F.max("last_text")).alias("is_shared"),
        )
        .filter(
            col("is_shared")
            & (col("toxic") > col("clean") * prior_odds * _MIN_RATE_RATIO)
        )
        .filter(max_evidence >= _MIN_EVIDENCE)
        .collect()
    )


def _compute_term_weights(candidates: list[Row], prior_odds: float) -> dict[str, float]:
    """Compute weights for significant candidates. A stem's counts exclude those of longer terms already selected."""
    weights = {}
    covered_toxic = Counter()
    covered_clean = Counter()
    for row in sorted(
        candidates, key=lambda row: (row.term.endswith("*"), -len(row.term), row.term)
    ):
        toxic_count = row.toxic - covered_toxic[row.term]
        clean_count = row.clean - covered_clean[row.term]
        if (
            _log_likelihood_ratio(
                toxic_count, clean_count, prior_odds * _MIN_RATE_RATIO
            )
            >= _MIN_EVIDENCE
        ):
            weights[row.term] = math.log(
                (toxic_count / prior_odds + 1) / (clean_count + 1)
            )
            for length in range(_SHORTEST_STEM, min(len(row.term), _LONGEST_STEM) + 1):
                covered_toxic[f"{row.term[:length]}*"] += toxic_count
                covered_clean[f"{row.term[:length]}*"] += clean_count
    return weights


def _log_likelihood_ratio(toxic_count: int, clean_count: int, odds: float) -> float:
    """Return the one-sided log-likelihood ratio that the true odds of a toxic context exceed ``odds``."""
    if toxic_count <= clean_count * odds:
        return 0.0
    expected_clean = (toxic_count + clean_count) / (1 + odds)
    cells = ((toxic_count, expected_clean * odds), (clean_count, expected_clean))
    return sum(
        observed * math.log(observed / expected)
        for observed, expected in cells
        if observed
    )


def _find_best_threshold(densities: np.ndarray, labels: np.ndarray) -> float:
    """Return the density threshold that minimizes classification errors, midway between two adjacent values."""
    unique_densities, inverse = np.unique(
        np.append(densities, [0.0, 2 * densities.max() + 1]), return_inverse=True
    )
    error_deltas = np.bincount(
        inverse[:-2], 2.0 * labels - 1, len(unique_densities) - 1
    )
    best_index = np.cumsum(error_deltas).argmin()
    return float(unique_densities[best_index : best_index + 2].mean())
