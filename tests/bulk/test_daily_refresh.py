"""Tests for refreshing daily counts at scale."""

from __future__ import annotations

from pitboss.plans import rollups, rollups_sql
from tests.support.compare import assert_matches_sql
from tests.support.tables import at


def test_refresh_with_out_of_order_versions_does_not_shuffle_stored_bets(
    spark, bulk_dir, tmp_path, written
):
    rollups.daily_rollup_refresh(
        spark, bulk_dir, daily_dir=str(tmp_path), arrived_from=at("01:00")
    )
    report = rollups.daily_rollup_refresh(
        spark, bulk_dir, daily_dir=str(tmp_path), arrived_before=at("01:00")
    )
    post_union_plan, _, union_inputs = written["entries"][1].partition("Union")
    assert union_inputs and "Exchange" not in post_union_plan
    refreshed_counts = report.filter("bets_after > 0").selectExpr(
        "bet_day", "game_id", "is_test", "bets_after AS bets"
    )
    assert_matches_sql(refreshed_counts, bulk_dir, rollups_sql.DAILY_ROLLUP)
