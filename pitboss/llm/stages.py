"""Pipeline stages from raw documents to training sequences. Each stage consumes the output of the previous one.

All stages process full texts of any length and return no rows for empty input. The filters preserve every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitboss.llm import jobs
from pitboss.llm.near_duplicates import drop_near_duplicates
from pitboss.llm.quality_classifier import drop_low_quality
from pitboss.llm.toxicity import drop_toxic


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out low-quality documents, using a classifier trained on the labelled corpus in ``data_dir``.

    Null and empty texts are dropped, scores at the threshold are kept, and duplicate rows get the same result.
    Ids are ignored. If either class has no labels, only null and empty texts are dropped.
    """
    return drop_low_quality(docs, jobs.quality_model(spark, data_dir))


def keep_harmless(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out toxic documents, using a lexicon fitted on the labelled corpus in ``data_dir``.

    Null and empty texts are kept, scores at the threshold are dropped, and duplicate rows get the same result.
    Ids are ignored. If either class has no labels, all documents are kept.
    """
    return drop_toxic(docs, jobs.toxicity_model(spark, data_dir))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id (nulls last) in each near-duplicate cluster.

    Null and blank texts form a single cluster, and only one copy of a duplicate row is kept.
    """
    return drop_near_duplicates(docs)


def pack(
    spark: SparkSession, docs: DataFrame, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, and write the sequences to ``out_dir`` if set.

    A null or empty text yields one chunk containing only the end token. All rows are packed, including those with
    duplicate or null ids, and chunks of equal length are ordered deterministically by their values.
    """
    return jobs.packing_layout(docs, out_dir=out_dir)
