"""Tests for the revenue report on a large feed."""

from __future__ import annotations

from pitboss.plans import quality, quality_sql
from tests.bulk.plans import parse_shuffles
from tests.support.compare import assert_matches_sql


def test_shuffles_by_player_before_stacking_dimensions(
    spark, bulk_dir, tmp_path, written
):
    report = quality.ggr_report(spark, bulk_dir, out_dir=str(tmp_path))
    downstream_plan, _, upstream_plan = written[""][0].partition("Generate stack")
    assert parse_shuffles(upstream_plan) == [("hash", "wl_user_id")]
    assert not any(
        "Exchange" in line and "wl_user_id" in line
        for line in downstream_plan.splitlines()
    )
    assert_matches_sql(
        report.select("bet_day", *report.drop("bet_day").columns),
        bulk_dir,
        quality_sql.GGR_REPORT,
    )
