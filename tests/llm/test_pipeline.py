"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import DataFrame

import corpus_pipeline
from pitboss.llm.batches import MEGABYTE
from pitboss.llm.jobs import read_table
from pitboss.llm.tokens import TOKEN_ID
from pitboss.session import stage
from tests.llm.samples import to_multiset, documents, prose, table


def stage_results(spark, data_dir: str) -> list[DataFrame]:
    results = [read_table(spark, data_dir, "documents")]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], data_dir)))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    return results


def test_each_stage_drops_only_expected_documents(spark, sample_dir):
    results = stage_results(spark, sample_dir)
    all_ids, after_quality, after_toxicity, after_dedup, after_packing = (
        {row.doc_id for row in df.collect()} for df in results
    )
    assert all_ids > after_quality > after_toxicity > after_dedup == after_packing
    labels = read_table(spark, sample_dir, "labels").collect()
    low_quality = {row.doc_id for row in labels if not row.quality}
    toxic = {row.doc_id for row in labels if row.toxic}
    clean = {row.doc_id for row in labels} - low_quality - toxic
    assert len(low_quality & after_quality) <= 0.05 * len(low_quality)
    assert len(toxic & after_toxicity) <= 0.2 * len(toxic & after_quality)
    assert len(clean & after_toxicity) >= 0.98 * len(clean)
    assert set(to_multiset(results[3], "text").values()) == {1}


def test_all_stages_handle_unlabelled_edge_case_rows(
    spark, odd_documents, odd_rows, tmp_path
):
    odd_documents.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = table(
        spark, [(None, None, None)], "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    *_, deduplicated_df, packed_df = stage_results(spark, str(tmp_path))
    assert to_multiset(deduplicated_df, "doc_id", "text") == {
        row: 1 for row in odd_rows if row[1]
    }
    assert to_multiset(packed_df.filter("piece = 0"), "doc_id") == to_multiset(
        deduplicated_df, "doc_id"
    )


def test_text_larger_than_batch_is_written_without_truncation(
    spark, library_tokenizer, tmp_path
):
    text = prose(random.Random(0), 3_000) * 45
    assert len(text.encode()) > 7 * MEGABYTE
    documents(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    layout_df = corpus_pipeline.run(
        spark, str(tmp_path), out_dir=f"{tmp_path}/sequences"
    )
    pieces = (
        layout_df.join(spark.read.parquet(f"{tmp_path}/sequences"), "sequence_id")
        .orderBy("piece")
        .collect()
    )
    token_ids = np.concatenate(
        [np.frombuffer(row.ids, TOKEN_ID)[row.offset :][: row.length] for row in pieces]
    )
    assert (
        token_ids[-1] == 0 and library_tokenizer.decode(token_ids[:-1].tolist()) == text
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    schema = "doc_id long, text string, quality int, toxic int"
    for name in ("documents", "labels"):
        table(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and packed_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]
