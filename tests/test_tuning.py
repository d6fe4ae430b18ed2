"""Tests for backtests, threshold sweeps and reconciliations against hand-computed results."""

from __future__ import annotations

import pytest

from pitboss.functions.clock import QUARTER_HOUR
from pitboss.plans import reconcile, rtp, volume
from tests.support.compare import collect_rows
from tests.support.tables import (
    LOW_MINIMUMS,
    at,
    bet,
    bets,
    ledger_row,
    on,
    sample,
    slot_play,
    updated,
)


@pytest.fixture
def spikes(tables) -> str:
    """Write a dataset where, at 10:00, one game overpays both its players and another has a single jackpot."""
    jackpot_rows = [
        slot_play("a", 100, 900, game_id="wheel"),
        slot_play("b", 100, None, game_id="wheel"),
    ]
    return tables(
        slot_ggr=[slot_play("a", 100, 200), slot_play("b", 100, 200), *jackpot_rows]
    )


def test_backtest_distinguishes_jackpot_from_overpayment(spark, spikes):
    counts_df = rtp.backtest_rtp_spike(spark, spikes, settings=LOW_MINIMUMS)
    assert sorted(collect_rows(counts_df)) == [
        ("slot", "reels", "4h", 4, 4, 4, 4),
        ("slot", "wheel", "4h", 4, 4, 4, 0),
    ]


def test_rtp_alert_fires_after_pending_period_and_resolves_when_spike_leaves_window(
    spark, spikes
):
    events_df = rtp.rtp_spike_alerting(spark, spikes, settings=LOW_MINIMUMS)
    assert sorted(
        collect_rows(events_df, "game_id", "eval_ts", "event", "rtp_actual_pct")
    ) == [
        ("reels", at("10:30"), "fired", 200),
        ("reels", at("14:15"), "resolved", None),
    ]


def test_rtp_limit_is_three_standard_deviations_above_fitted_mean(spark, tables):
    hourly_totals = [(at("22:00", 7), 90, 100), (at("23:45", 7), 110, 100)]
    hourly_totals += [(at("00:00", 8), 130, 200), (at("01:00", 8), 116, 800)]
    rows = [
        slot_play("a", 100, win, bucket_start=hour, actions=actions)
        for hour, win, actions in hourly_totals
    ]
    limits_df = rtp.rtp_limits_fitted(
        spark, tables(slot_ggr=[*rows, slot_play("a", 1, 9, game_id="wheel")])
    )
    assert sorted(
        collect_rows(
            limits_df, "hour_start", "expected_rtp_pct", "limit_pct", "above_limit"
        )
    ) == [
        (at("00:00", 8), 100, 130, False),
        (at("01:00", 8), 100, 115, True),
        (at("10:00"), None, None, None),
    ]


def test_volume_equal_to_trial_threshold_is_not_a_breach(spark, tables):
    low_volume_rows = [bet(at("01:15") + i * QUARTER_HOUR) for i in range(4)]
    data_dir = tables(slot_actions=[*bets(384, at("00:00")), *low_volume_rows * 2])
    sweep_df = volume.volume_threshold_sweep(
        spark, data_dir, until=at("02:15"), settings=LOW_MINIMUMS, trials=(25, 26)
    )
    expected = [("slot", "reels", 25, 4, 0, 0, 25), ("slot", "reels", 26, 4, 4, 1, 25)]
    assert sorted(collect_rows(sweep_df.filter("game_id = 'reels'"))) == expected


def test_rollup_excludes_bets_not_yet_ingested(spark, tables):
    data_dir = tables(
        live_bets=[
            *bets(3, at("10:00")) * 2,
            bet(at("10:59:59"), synced_at=at("12:07")),
        ]
    )
    assert collect_rows(reconcile.reconcile_rollup(spark, data_dir)) == [
        ("live", at("10:00"), 4, 3, -25)
    ]


def test_updates_can_hide_a_drop_from_the_raw_volume_rule(spark, tables):
    current_rows = bets(6, at("11:45"))
    data_dir = tables(
        live_bets=[
            *bets(2_400, at("00:00")),
            *current_rows,
            *map(updated, current_rows),
        ]
    )
    comparison_df = reconcile.reconcile_volume_variants(spark, data_dir)
    assert collect_rows(comparison_df.filter("game_id = 'reels'")) == [
        ("live", "reels", 48, 24, 24, False)
    ]


def test_daily_totals_exclude_promotions_and_keep_unmatched_days(spark, tables):
    ledger = [ledger_row("reels", on(9), feed="live", bet_eur=4, win_eur=1)] * 2
    ledger += [ledger_row("reels", on(9), feed="live", bet_eur=99, is_promo=True)]
    ledger += [ledger_row("reels", on(8), bet_eur=7)]
    data_dir = tables(
        live_bets=[bet(at("10:00"), converted_win=5)] * 2, daily_bets=ledger
    )
    assert sorted(collect_rows(reconcile.reconcile_daily_totals(spark, data_dir))) == [
        ("live", on(9), 10, 8, 2, 50, 25, 25),
        ("slot", on(8), None, 7, -7, None, 0, None),
    ]
