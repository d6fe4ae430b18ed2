"""Tests for incremental updates to large stores."""

from __future__ import annotations

from pitboss.functions.clock import TimeRange
from pitboss.operators import locality
from pitboss.plans import rollups_sql
from pitboss.sources.dataset import Dataset
from pitboss.stores.bet_totals import StoredSlotTotals
from tests.support.compare import assert_matches_sql
from tests.support.tables import at


def test_update_copies_unchanged_entries_without_shuffling(
    spark, bulk_dir, tmp_path, written
):
    data = Dataset(spark, bulk_dir)
    totals = StoredSlotTotals(spark, str(tmp_path))
    for sync_range in (TimeRange(end=at("00:30")), TimeRange(at("00:00"))):
        totals.apply(data.feed().filter(sync_range.contains("synced_at")), data)
    downstream_plan, _, union_inputs = written["entries"][-1].partition("Union")
    assert union_inputs and "Exchange" not in downstream_plan
    assert_matches_sql(totals.read(), bulk_dir, rollups_sql.SLOT_GGR_ROLLUP)
    latest_versions = data.feed("slot").groupBy("mongo_id").max("row_version")
    assert sorted(
        totals.entries.table.read().select("mongo_id", "row_version").collect()
    ) == sorted(latest_versions.collect())


def test_bloom_filter_split_preserves_all_rows_with_few_false_positives(spark):
    df = spark.range(5_000).selectExpr("string(id) AS mongo_id")
    candidate_ids, unmatched_ids = (
        {bet_id for bet_id, in split_df.collect()}
        for split_df in locality.split_by_bloom_filter(df, df.filter("id < 100"))
    )
    assert candidate_ids >= set(map(str, range(100))) and len(candidate_ids) < 110
    assert (
        len(candidate_ids) + len(unmatched_ids)
        == len(candidate_ids | unmatched_ids)
        == 5_000
    )


def test_skips_range_partitioning_for_hot_keys_or_ids_not_in_time_order(spark):
    def make_feed(id_expr: str):
        return spark.range(5_000).selectExpr(
            f"{id_expr} AS mongo_id", "timestamp_seconds(id * 36) AS created_at"
        )

    monotonic_df, skewed_df, random_df = map(
        make_feed,
        ("format_string('%04d', id)", "string(least(id, 4000))", "md5(string(id))"),
    )
    assert locality.in_id_ranges(monotonic_df, if_rising=True) is not monotonic_df
    assert locality.in_id_ranges(skewed_df) is skewed_df
    assert locality.in_id_ranges(random_df, if_rising=True) is random_df
