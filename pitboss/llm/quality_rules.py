"""Rule-based, line-level text cleaning using only built-in Spark functions.

Each line is checked against punctuation, navigation and boilerplate rules, and failing lines are removed. A document
is rejected if too much of it is removed, or if the original text is too short or too repetitive.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from pitboss.operators.skew import unique_column_name

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

# Sentence-ending punctuation; markup characters and repeated "!" or "?"; menu item separators.
SENTENCE_END = "[.!?\u2026\u3002\uff01\uff1f\u061f\u0964]"
NOISE = r"[#*$%&<>^~{}]|[!?]{2}"
MENU_SEPARATOR = "[|\u203a\u2022\u00b7\u2192]"

# Matches lines that contain only a counter, such as "12 comments" or "page 2 of 9".
COUNTER = r"(?i)^\W*(\d[\d.,]*k? (comments?|likes?|replies|shares?|views?)|page \d+( of \d+)?)\W*$"

# Phrases typical of links and buttons, and of legal and technical notices.
NAVIGATION_PHRASES = (
    "add to cart",
    "back to top",
    "click here",
    "follow us",
    "log in",
    "main menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "powered by",
    "privacy policy",
    "released under the",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for the quality rules.

    Phrases are matched only in lines of up to ``short_line_chars`` characters, since ordinary prose may contain them.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeated_pct: int = 30
    max_removed_pct: int = 30
    max_noise_pct: int = 5
    max_menu_item_chars: int = 30
    short_line_chars: int = 120
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def apply_quality_rules(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics, the cleaned text and a pass/fail flag to each document, without a shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words, and ``SYMBOL`` matches.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a duplicate n-gram of ``repeat_window`` words.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``removed_lines``: 0-based ``line_no`` and ``rule`` of each failing line. ``removed_chars``: their total length.
    - ``clean_text``: the remaining lines.
    - ``kept``: whether the document passed the base rules and stayed within ``max_removed_pct``.

    A null text is treated as empty: its metrics are 0 and it is not kept. Texts are never truncated, and duplicate
    rows are preserved. Existing columns with these names are overwritten; all others pass through. Empty input yields
    empty output.
    """
    text = coalesce(col(text_col).cast("string"), lit(""))
    base_col = unique_column_name(documents, "base")
    lines_col = unique_column_name(documents, "lines")
    df = documents.withColumns(
        {
            base_col: _compute_base_metrics(text, rules),
            lines_col: _evaluate_lines(text, rules),
        }
    )
    metrics = {
        name: col(base_col)[name]
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    }
    failed_lines = F.filter(lines_col, lambda line: line["rule"].isNotNull())
    passed_lines = F.filter(lines_col, lambda line: line["rule"].isNull())
    removed_chars = F.length(array_join(failed_lines["text"], "")).cast("long")
    base_failed = (metrics["n_words"] < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeated_pct * metrics["n_words"]
    )
    return df.withColumns(
        {
            **metrics,
            "base_failed": base_failed,
            "removed_lines": transform(
                failed_lines, lambda line: line.dropFields("text")
            ),
            "removed_chars": removed_chars,
            "clean_text": array_join(passed_lines["text"], "\n"),
            "kept": ~base_failed
            & (
                100 * removed_chars
                <= rules.max_removed_pct * F.length(text).cast("long")
            ),
        }
    ).drop(base_col, lines_col)


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first rule the line fails, or null if it is blank or passes them all.

    Rules are checked in this order: ``navigation``, ``boilerplate``, ``punctuation``.
    """

    def check_rules(length: Column) -> Column:
        def is_short_with_phrase(phrases: tuple[str, ...]) -> Column:
            if not phrases:
                return lit(False)
            return (length <= rules.short_line_chars) & line.rlike(
                rf"(?iU)\b({'|'.join(map(re.escape, phrases))})\b"
            )

        is_menu = _let(
            regexp_count(line, lit(MENU_SEPARATOR)),
            lambda n_separators: (n_separators >= 2)
            & (length / (n_separators + 1) <= rules.max_menu_item_chars),
        )
        is_counter = (length <= rules.short_line_chars) & line.rlike(COUNTER)
        is_noisy = (
            100 * regexp_count(line, lit(NOISE)).cast("long")
            > rules.max_noise_pct * length
        )
        return (
            when(~line.rlike(WORD), None)
            .when(
                is_menu | is_counter | is_short_with_phrase(rules.navigation_phrases),
                "navigation",
            )
            .when(is_short_with_phrase(rules.boilerplate_phrases), "boilerplate")
            .when(~line.rlike(SENTENCE_END) | is_noisy, "punctuation")
        )

    return _let(F.length(line).cast("long"), check_rules)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be recomputed per element."""
    return transform(array(value), body)[0]


def _evaluate_lines(text: Column, rules: QualityRules) -> Column:
    def evaluate_line(line: Column, line_no: Column) -> Column:
        return struct(
            line_no.alias("line_no"),
            first_failed_rule(line, rules).alias("rule"),
            line.alias("text"),
        )

    return transform(split(text, "\n"), evaluate_line)


def _compute_base_metrics(text: Column, rules: QualityRules) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": _let(non_blank_lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return _let(regexp_extract_all(text, lit(WORD), 0), build_metrics)


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(items) - size(array_distinct(items))


def _count_repeated_words(words: Column, n: int) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes duplicate n-grams adjacent."""

    def find_dup_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_entries, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, index: least(start - get(starts, index - 1), lit(n))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated(ngrams: Column) -> Column:
        entries = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        return when(
            _count_duplicates(ngrams) > 0,
            _let(_let(sort_array(entries), find_dup_starts), count_covered),
        ).otherwise(0)

    starts = sequence(lit(1), size(words) - n + 1)
    ngrams = transform(starts, lambda start: concat_ws(" ", F.slice(words, start, n)))
    return when(size(words) > n, _let(ngrams, count_repeated)).otherwise(0)
