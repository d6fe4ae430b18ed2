"""Shared tokenizer and sample corpus fixtures for the LLM tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from pitboss.llm import jobs
from pitboss.llm.tokens import ByteTokenizer, tokenizer_file
from tests.llm.samples import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def tokenizer() -> ByteTokenizer:
    return ByteTokenizer.from_file(tokenizer_file(jobs.BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(jobs.BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple[int | None, str | None]]:
    """Return rows for the edge-case texts, followed by a duplicate row, a duplicate id and a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (5, EDGE_CASE_TEXTS[5]),
        (5, "another text under the same id"),
        (None, "no id at all"),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession, odd_rows: list) -> DataFrame:
    return documents(spark, odd_rows)
