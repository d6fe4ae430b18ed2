"""Tests for expiring slot totals at scale."""

from __future__ import annotations

from pitboss.functions.clock import DAY
from pitboss.plans import rollups
from pitboss.stores.bet_totals import StoredSlotTotals
from tests.bulk.plans import parse_shuffles
from tests.support.compare import collect_rows
from tests.support.tables import at


def test_expired_entries_become_tombstones_without_a_shuffle(
    spark, bulk_dir, tmp_path, written
):
    rollups.slot_ggr_rollup(spark, bulk_dir, out_dir=str(tmp_path))
    entries = StoredSlotTotals(spark, str(tmp_path)).entries.table
    retained_columns = ("mongo_id", "row_version", "created_at")
    before = sorted(collect_rows(entries.read(), *retained_columns))
    rollups.slot_ggr_retention(
        spark,
        bulk_dir,
        as_of=at("00:10", day=10),
        retention=DAY,
        slot_ggr_dir=str(tmp_path),
    )
    assert parse_shuffles(written["entries"][1]) == []
    assert sorted(collect_rows(entries.read(), *retained_columns)) == before
    unexpired_entries = entries.read().filter("wl_user_id IS NOT NULL")
    assert set(collect_rows(unexpired_entries, "bet_hour")) == {
        (2024020900,),
        (2024020901,),
    }
