"""Tests for building the slot totals from a large feed."""

from __future__ import annotations

from pitboss.plans import rollups, rollups_sql
from tests.bulk.plans import ID_RANGE_SHUFFLE, parse_shuffles
from tests.support.compare import assert_matches_sql


def test_build_shuffles_bets_once_without_presorting(
    spark, bulk_dir, tmp_path, written
):
    totals = rollups.slot_ggr_rollup(spark, bulk_dir, out_dir=str(tmp_path))
    [plan] = written["entries"]
    assert (
        parse_shuffles(plan) == [ID_RANGE_SHUFFLE]
        and "Sort" not in plan.partition("Exchange")[2]
    )
    assert_matches_sql(totals, bulk_dir, rollups_sql.SLOT_GGR_ROLLUP)
