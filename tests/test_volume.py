"""Boundary tests for the volume rule. At 12:07 it compares 11:45-12:00 with the 24-hour baseline ending at 10:45."""

from __future__ import annotations

from dataclasses import replace

import pytest

from pitboss.functions.clock import QUARTER_HOUR
from pitboss.operators import volume
from pitboss.plans import volume as jobs
from pitboss.settings import Settings, VolumeRule
from tests.support.compare import collect_rows
from tests.support.tables import at, bet, bets, make_feed_df, make_df, updated

RULE = VolumeRule(excluded_games=("studio",))
SENSITIVE_SETTINGS = Settings(volume=VolumeRule(min_baseline_bets=1))


@pytest.fixture
def drops(spark):
    """Return a function that computes alert rows from (current, baseline) bet counts per game."""

    def compute_alerts(
        counts: dict[str, tuple[int, int]], rule: VolumeRule = RULE
    ) -> list[tuple]:
        rows = [("slot", game, *bet_counts) for game, bet_counts in counts.items()]
        counts_df = spark.createDataFrame(
            rows, "feed string, game_id string, cur_bets long, base_bets long"
        )
        return collect_rows(
            volume.volume_drops(counts_df, make_df(spark, "game_names"), rule)
        )

    return compute_alerts


def test_threshold_minimum_baseline_and_rounding(drops):
    counts = {
        "reels": (0, 9_600),
        "just under": (24, 9_600),
        "at threshold": (25, 9_600),
        "rounds up to threshold": (25, 9_601),
        "at gate": (0, 2_400),
        "under gate": (0, 2_399),
        "half": (25, 38_400),
        "carries the platform": (9_000, 9_600),
    }
    assert drops(counts) == [
        ("at gate", "at gate", "slot", "25", 0.0),
        ("reels", "Reels", "slot", "25", 0.0),
        ("half", "half", "slot", "25", 6.2),
        ("just under", "just under", "slot", "25", 24.0),
        ("rounds up to threshold", "rounds up to threshold", "slot", "25", 25.0),
    ]


def test_excluded_game_counts_toward_platform_total(drops):
    alerts = drops({"studio": (0, 96_000), "reels": (100, 9_600)})
    assert alerts == [("ALL_GAMES", "All games (platform total)", "all", "50", 9.1)]


def test_max_alerts_keeps_largest_drops(drops):
    counts = {"c": (1, 9_600), "b": (2, 9_600), "a": (2, 9_600), "fine": (900, 9_600)}
    assert [alert[0] for alert in drops(counts, replace(RULE, max_alerts=2))] == [
        "c",
        "a",
    ]


def test_periods_are_start_inclusive_and_end_exclusive(spark):
    expected_counts = {
        at("10:44:59", day=8): (0, 0),
        at("10:45", day=8): (0, 1),
        at("10:44:59.999"): (0, 1),
        at("10:45"): (0, 0),
        at("11:44:59"): (0, 0),
        at("11:45"): (1, 0),
        at("12:00"): (0, 0),
    }
    feed_df = make_feed_df(
        spark, live=[bet(ts, game_id=str(ts)) for ts in expected_counts]
    )
    counts_df = volume.row_counts(feed_df, volume.periods_at(at("12:07"), RULE)).filter(
        "cur_bets + base_bets > 0"
    )
    assert sorted(collect_rows(counts_df)) == [
        ("live", str(ts), *counts)
        for ts, counts in expected_counts.items()
        if any(counts)
    ]


def test_raw_variant_counts_versions_and_rollup_deduplicates_them(spark, tables):
    current_bet = bet(at("11:50"))
    data_dir = tables(
        slot_actions=[
            *bets(2_400, at("01:00")),
            current_bet,
            updated(current_bet),
            updated(updated(current_bet)),
        ]
    )
    columns = ("game_id", "pct_of_baseline")
    assert collect_rows(jobs.volume_drop_raw(spark, data_dir), *columns) == [
        ("ALL_GAMES", 12.0),
        ("reels", 12.0),
    ]
    assert collect_rows(jobs.volume_drop_rollup(spark, data_dir), *columns) == [
        ("ALL_GAMES", 4.0),
        ("reels", 4.0),
    ]


def make_steady_bets(*, except_between: list[tuple[str, str]]) -> list[dict]:
    """Build four bets per 15-minute bucket from the 8th to 16:00 on the 9th, skipping the given outages on the 9th."""
    bucket_starts = (at("00:00", day=8) + i * QUARTER_HOUR for i in range(160))
    active_buckets = (
        start
        for start in bucket_starts
        if not any(at(a) <= start < at(b) for a, b in except_between)
    )
    return [row for start in active_buckets for row in bets(4, start)]


def test_alert_fires_only_when_outage_exceeds_pending_period(spark, tables):
    outages = [("02:00", "03:00"), ("08:00", "09:15"), ("14:00", "16:00")]
    data_dir = tables(slot_actions=make_steady_bets(except_between=outages))
    events_df = jobs.volume_drop_alerting(
        spark, data_dir, settings=SENSITIVE_SETTINGS
    ).filter("game_id = 'reels'")
    assert sorted(
        collect_rows(events_df, "eval_ts", "event", "active_since", "pct_of_baseline")
    ) == [
        (at("09:20"), "fired", at("08:20"), 0.0),
        (at("09:35"), "resolved", at("08:20"), None),
        (at("15:20"), "fired", at("14:20"), 0.0),
    ]


def test_outage_free_baseline_excludes_low_buckets_until_convergence(spark, tables):
    counts = [100, 100, 100, 19, 5]
    rows = [
        row
        for i, count in enumerate(counts)
        for row in bets(count, at("00:00", 8) + i * QUARTER_HOUR)
    ]
    baseline_df = jobs.outage_free_baseline(spark, tables(slot_actions=rows))
    metrics = collect_rows(
        baseline_df, "plain_baseline", "clean_baseline", "quarters_dropped", "rounds"
    )
    assert metrics == [(3.375, 100.0, 93, 3)]
