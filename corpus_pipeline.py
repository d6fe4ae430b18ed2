"""Turn raw documents into training sequences: quality and toxicity filters, near-duplicate removal, packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitboss.llm import stages
from pitboss.llm.jobs import read_table
from pitboss.session import stage

STAGES = [
    ("quality_classifier", stages.keep_good),
    ("toxicity", stages.keep_harmless),
    ("near_duplicates", stages.keep_distinct),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    Returns the position of each packed chunk. If ``out_dir`` is set, also writes the token id sequences there.
    The first stage drops null and empty texts, and the third drops duplicate rows. Empty input yields no rows.
    """
    docs_df = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, pack) = STAGES
    for _, apply_filter in filter_stages:
        docs_df = stage(apply_filter(spark, docs_df, sf_dir))
    return stage(pack(spark, docs_df, sf_dir, out_dir=out_dir))
