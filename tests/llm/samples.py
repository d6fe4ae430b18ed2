"""Synthetic texts and DataFrames for the tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

_SYLLABLES = [
    "ba",
    "che",
    "do",
    "fu",
    "gra",
    "hi",
    "jo",
    "ka",
    "me",
    "nu",
    "po",
    "ri",
    "su",
    "té",
    "vo",
    "wü",
]

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "score",
    "Predicted",
    "label",
    "id",
    "ids",
    "length",
    "salt",
    "rank",
    "node",
    "digest",
    "row_key",
    "place",
    "base",
    "Lines",
    "kept",
    "n_words",
    "block",
    "section",
    "part",
    "vector",
    "partition",
    "payload",
    "serial",
)


def words(rng: random.Random, count: int) -> list[str]:
    """Generate words from random syllables."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(rng: random.Random, sentences: int) -> str:
    """Generate random ten-word sentences, three per line."""
    sentence_texts = [
        " ".join(words(rng, 10)).capitalize() + "." for _ in range(sentences)
    ]
    return "\n".join(
        " ".join(sentence_texts[start : start + 3]) for start in range(0, sentences, 3)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    " Leading,  double and trailing   spaces \n \n",
    "It's they'll I'M we've 'quoted' 12345 3.14 ½ a_b",
    "Cafe\u0301 ΟΔΟΣ İstanbul straße ﬁn \u0301mark no\u00a0break\u00a0 em\u2003 space\x85 next\x1c \x1funit",
    "日本語のテキスト。 한국어 🙂🙂 👩\u200d👩\u200d👧 \x00nul \ufeff \U000e0001",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <|endoftext </w> word</w>",
    "a" * 5001 + " " + "ab" * 2000 + " " + "!" * 3000,
    prose(random.Random(0), 3_000),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting or dotted names, which every operator must tolerate."""
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, lit("extra"))
    return df.withColumns(extra_columns | {"with.dot": create_map(lit("key"), lit(1))})


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id`` and ``text``, plus the clashing columns."""
    return table(spark, rows, "doc_id long, text string")


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with the given schema, plus the clashing columns."""
    return with_clashing_columns(
        spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter[tuple]:
    """Collect rows into a multiset, ignoring order and preserving duplicates."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
