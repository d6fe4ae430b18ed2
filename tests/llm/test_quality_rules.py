"""Tests for line-level rules, threshold boundaries, and quality metrics against a pure-Python reference."""

from __future__ import annotations

import random
import re
from collections import Counter

from pitboss.llm import jobs
from pitboss.llm.quality_rules import WORD, QualityRules, apply_quality_rules
from tests.llm.samples import to_multiset, documents, prose

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_on_edge_case_and_repetitive_rows(spark, odd_rows):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "#\t", "a\r\n", "\n"]
    rows = [
        *odd_rows,
        *((size, "".join(rng.choices(fragments, k=size))) for size in range(200)),
    ]
    rows += [(size, "x " * size) for size in (7, 8, 9, 20_000)]
    assert to_multiset(
        apply_quality_rules(documents(spark, rows)), *METRIC_COLUMNS
    ) == Counter(expected_metrics(*row) for row in rows)


def test_sample_corpus_metrics_match_reference_and_line_rules_reject_only_low_quality(
    spark, sample_dir
):
    results_df = jobs.rule_verdicts(spark, sample_dir)
    rows = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(results_df, *METRIC_COLUMNS) == Counter(
        expected_metrics(*row) for row in rows
    )
    labelled_df = results_df.where("NOT base_failed").join(
        jobs.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert set(to_multiset(labelled_df, "quality", "kept")) == {(1, True), (0, False)}


def test_removes_failing_lines_and_reports_violated_rules(spark):
    long_sentence = (
        "Anyone who has had to read a privacy policy to its end knows "
        + "how very " * 8
        + "long it is."
    )
    rule_by_line = {
        "Home | News | Contact us.": "navigation",
        "Click here to Sign In!": "navigation",
        "12 comments.": "navigation",
        "© 2024 Example. All rights reserved.": "boilerplate",
        "A heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "if (a && b) { return *c.d; }": "punctuation",
        "It rose by 5% to $3, said Smith & Sons in a note to their clients on Monday.": None,
        "The catalog includes a design in blue.": None,
        " ": None,
        "これは文です。": None,
        long_sentence: None,
    }
    row = apply_quality_rules(documents(spark, [(1, "\n".join(rule_by_line))])).first()
    assert row.removed_lines == [
        (line_index, rule)
        for line_index, rule in enumerate(rule_by_line.values())
        if rule
    ]
    assert row.clean_text == "\n".join(
        line for line, rule in rule_by_line.items() if not rule
    )
    assert row.removed_chars == sum(
        len(line) for line, rule in rule_by_line.items() if rule
    )
    assert (row.base, row.Lines) == ("extra", "extra")


def test_document_thresholds_are_inclusive(spark):
    def make_words(start: int, count: int) -> str:
        return " ".join(f"w{i}." for i in range(start, start + count))

    valid_line = make_words(100, 23) + " ."
    expected = {
        make_words(0, 20): True,
        make_words(0, 19): False,
        f"{make_words(0, 9)} {make_words(100, 42)} {make_words(0, 9)}": True,
        f"{make_words(0, 9)} {make_words(100, 41)} {make_words(0, 9)}": False,
        f"{valid_line}\n{'x' * 60}": True,
        f"{valid_line}\n{'x' * 61}": False,
        None: False,
    }
    assert len(valid_line) + 1 + 60 == 200
    assert (
        dict(
            apply_quality_rules(documents(spark, enumerate(expected)))
            .select("text", "kept")
            .collect()
        )
        == expected
    )


def test_supports_custom_phrase_lists(spark):
    rules = QualityRules(navigation_phrases=(), boilerplate_phrases=("acme (tm) inc",))
    body = prose(random.Random(0), 9)
    cleaned_df = apply_quality_rules(
        documents(spark, [(1, f"{body}\nBy Acme (TM) Inc.\nSign in.")]), rules
    )
    assert to_multiset(cleaned_df.where("kept"), "clean_text") == {
        (f"{body}\nSign in.",): 1
    }


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_physical_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = (
        jobs.rule_verdicts(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
