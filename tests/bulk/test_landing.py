"""Tests for ingesting a large feed into the landing table."""

from __future__ import annotations

import pyarrow.parquet as pq

from pitboss.plans import feeds
from pitboss.sources.dataset import Dataset

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


def test_feeds_use_small_input_splits_unless_session_overrides_size(spark, bulk_dir):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(SPLIT_BYTES, "64m")
    for session in (default_session, tuned_session):
        Dataset(session, bulk_dir)
    assert [
        session.conf.get(SPLIT_BYTES) for session in (default_session, tuned_session)
    ] == [str(16 << 20), "64m"]


def test_ingest_writes_all_rows_with_zstd_compression(spark, bulk_dir, tmp_path):
    feeds.feed_ingest(spark, bulk_dir, out_dir=str(tmp_path))
    footers = [
        pq.read_metadata(file) for file in tmp_path.glob("event_day=*/*/*.parquet")
    ]
    assert (
        sum(footer.num_rows for footer in footers)
        == Dataset(spark, bulk_dir).feed().count()
    )
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
