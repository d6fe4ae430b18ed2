"""Tests for restating totals at scale."""

from __future__ import annotations

from unittest import mock

from pitboss.functions.clock import DAY, TimeRange
from pitboss.operators import locality
from pitboss.plans import rollups, rollups_sql
from pitboss.sources.dataset import Dataset
from pitboss.stores import current_bets
from pitboss.stores.bet_totals import StoredDailyCounts, StoredSlotTotals
from tests.bulk.plans import ID_RANGE_SHUFFLE, parse_shuffles
from tests.support.compare import assert_matches_sql
from tests.support.stops import retry_with_injected_failures
from tests.support.tables import at, make_df, reference_row


def test_build_and_restatement_shuffle_bets_once_per_store(
    spark, bulk_dir, tmp_path, written
):
    incorrect_dimensions = {
        "casinos": make_df(
            spark, "casinos", [reference_row(wl_id="other", is_test=True)]
        ),
        "currencies": make_df(
            spark, "currencies", [reference_row(symbol="GEM", is_fun=True)]
        ),
    }
    slots = StoredSlotTotals(spark, f"{tmp_path}/slots")
    daily = StoredDailyCounts(spark, f"{tmp_path}/daily")
    for store in (slots, daily):
        store.build(Dataset(spark, bulk_dir).feed(), incorrect_dimensions)
    rollups.rollup_restatement(
        spark, bulk_dir, slot_ggr_dir=slots.table.path, daily_dir=daily.table.path
    )
    assert [
        parse_shuffles(plan)
        for plan in written["slots/entries"] + written["daily/entries"]
    ] == [[ID_RANGE_SHUFFLE]] * 2
    assert_matches_sql(slots.read(), bulk_dir, rollups_sql.SLOT_GGR_ROLLUP)
    assert_matches_sql(daily.read(), bulk_dir, rollups_sql.DAILY_ROLLUP)


def test_combined_build_reuses_slot_entries_for_daily_entries(
    spark, bulk_dir, tmp_path
):
    data, input_counts = Dataset(spark, bulk_dir), []
    slots = StoredSlotTotals(spark, f"{tmp_path}/slots")
    daily = StoredDailyCounts(spark, f"{tmp_path}/daily")

    def spy_in_id_ranges(versions, **kwargs):
        input_counts.append(versions.count())
        return locality.in_id_ranges(versions, **kwargs)

    with mock.patch.object(current_bets, "in_id_ranges", spy_in_id_ranges):
        slots.build_with(daily, data.feed(), data)
    assert sum(input_counts) == data.feed().count()
    assert_matches_sql(slots.read(), bulk_dir, rollups_sql.SLOT_GGR_ROLLUP)
    assert_matches_sql(daily.read(), bulk_dir, rollups_sql.DAILY_ROLLUP)


def test_combined_build_recovers_from_failures_and_accepts_late_updates(
    spark, bulk_dir, tmp_path
):
    def open_stores():
        return StoredSlotTotals(spark, f"{tmp_path}/slots"), StoredDailyCounts(
            spark, f"{tmp_path}/daily"
        )

    data = Dataset(spark, bulk_dir)
    is_late = TimeRange(at("00:30")).contains("synced_at")
    retry_with_injected_failures(
        lambda: StoredSlotTotals.build_with(
            *open_stores(), data.feed().filter(~is_late), data
        )
    )
    for store, sql in zip(
        open_stores(), (rollups_sql.SLOT_GGR_ROLLUP, rollups_sql.DAILY_ROLLUP)
    ):
        store.apply(data.feed().filter(is_late), data)
        assert_matches_sql(store.read(), bulk_dir, sql)


def test_daily_counts_built_with_expired_slot_totals_keep_all_history(
    spark, bulk_dir, tmp_path
):
    data = Dataset(spark, bulk_dir)
    slots = StoredSlotTotals(spark, f"{tmp_path}/slots")
    daily = StoredDailyCounts(spark, f"{tmp_path}/daily")
    slots.expire(at("00:10", day=10), DAY)
    slots.build_with(daily, data.feed(), data)
    assert_matches_sql(daily.read(), bulk_dir, rollups_sql.DAILY_ROLLUP)


def test_restatement_copies_unchanged_totals_without_a_shuffle(
    spark, bulk_dir, tmp_path, written, monkeypatch
):
    monkeypatch.setattr(locality, "ROWS_PER_TASK", 10)
    data = Dataset(spark, bulk_dir)
    slots = StoredSlotTotals(spark, f"{tmp_path}/slots")
    casinos = make_df(spark, "casinos", [reference_row(wl_id="other", is_test=True)])
    slots.build(data.feed(), {"casinos": casinos, "currencies": data["currencies"]})
    slots.restate(data)
    post_union_plan, _, union_inputs = written["slots"][-1].partition("Union")
    assert union_inputs and "Exchange" not in post_union_plan
    assert_matches_sql(slots.read(), bulk_dir, rollups_sql.SLOT_GGR_ROLLUP)
