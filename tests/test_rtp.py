"""Boundary tests for the return-to-player (RTP) rule."""

from __future__ import annotations

from decimal import Decimal

import pytest

from pitboss.plans import rollups
from pitboss.plans import rtp as jobs
from pitboss.settings import Minimums, RtpRule, RtpWindow, Settings
from tests.support.compare import collect_rows
from tests.support.tables import at, bet, bets, reference_row, updated


def make_live_bets(game: str, wins: list[float | Decimal]) -> list[dict]:
    """Build 15 bets totalling 150 per player. Twenty players exactly meet the four-hour minimum for live games."""
    rows = []
    for player_index, win in enumerate(wins):
        player_fields = {"game_id": game, "wl_user_id": f"user{player_index}"}
        rows += [
            bet(at("08:00"), converted_win=win, **player_fields),
            *bets(14, at("11:59:59.999"), **player_fields),
        ]
    return rows


def test_alerts_on_broad_spike_but_not_on_jackpot(spark, tables):
    zero_wins = [0] * 18
    rows = [
        *make_live_bets("broad", [180] * 20),
        *make_live_bets("jackpot", [5_150] + [141] * 19),
        *make_live_bets("at threshold", [1_000, 600] + [150] * 18),
        *make_live_bets(
            "above only before truncation", [1_000, Decimal("600.0015")] + [150] * 18
        ),
        *make_live_bets("just above", [1_000, Decimal("600.0030")] + [150] * 18),
        *make_live_bets("all lose", [10, 10, *zero_wins]),
    ]
    assert collect_rows(jobs.rtp_spike(spark, tables(live_bets=rows))) == [
        ("just above", "just above", "live", "4h", "115", 143.33),
        ("broad", "broad", "live", "4h", "115", 120.0),
    ]


def test_ineligible_bets_do_not_count_toward_minimum_activity(spark, tables):
    overrides_by_game = {
        "play money": {"currency": "FUN"},
        "test casino": {"wl_id": "sandbox"},
        "free spins": {"free_spins": "1"},
        "cancelled": {"status": "CANCELLED"},
        "too early": {"created_at": at("07:59:59")},
        "too late": {"created_at": at("12:00")},
        "no free spins": {"free_spins": "0"},
        "unknown currency": {"currency": "XXX"},
    }
    rows = []
    for game, overrides in overrides_by_game.items():
        rows += make_live_bets(game, [180] * 20)
        rows.append(updated(rows[-1], **overrides))
    alerted_games = collect_rows(
        jobs.rtp_spike(spark, tables(live_bets=rows)), "game_id"
    )
    assert alerted_games == [("no free spins",), ("unknown currency",)]


def test_thresholds_use_per_game_rtp_targets(spark, tables):
    targets = {"low": 86.0, "high": 99.5, "none": None, "not a number": float("nan")}
    data_dir = tables(
        live_bets=[
            row
            for game in targets
            for row in make_live_bets(game, [165 if game == "low" else 180] * 20)
        ],
        games=[
            reference_row(game_id=game, target_rtp_pct=target)
            for game, target in targets.items()
        ],
    )
    alerts = collect_rows(
        jobs.rtp_spike_game_targets(spark, data_dir),
        "game_id",
        "threshold_pct",
        "rtp_actual_pct",
    )
    assert alerts == [
        ("none", 115.0, 120.0),
        ("not a number", 115.0, 120.0),
        ("low", 107.0, 110.0),
    ]


def slot_play(
    *players: tuple[str, str, float, float], game: str = "reels"
) -> list[dict]:
    common_fields = {"bucket_start": at("15:00"), "game_id": game, "actions": 1}
    return [
        {
            **common_fields,
            "wl_id": casino,
            "wl_user_id": user,
            "bet_eur": stake,
            "win_eur": win,
        }
        for casino, user, stake, win in players
    ]


def test_players_are_scoped_per_casino_and_top_winner_can_have_zero_stake(
    spark, tables
):
    data_dir = tables(
        slot_ggr=slot_play(
            ("casino", "ann", 10, 0), ("other", "ann", 10, 15), ("casino", "bo", 0, 40)
        )
    )
    scores_df = jobs.rtp_window_scores(spark, data_dir).filter("window_label = '4h'")
    assert collect_rows(
        scores_df, "players", "top_net_win_eur", "rtp_raw_pct", "rtp_ex_top_pct"
    ) == [(2, 40, 275.0, 75.0)]


def test_winners_to_explain_handles_ties_and_exact_threshold(spark, tables):
    tied_winners = [("casino", f"user{i}", 10, 30) for i in range(10)]
    ggr_rows = [
        *slot_play(*tied_winners, ("casino", "even", 700, 700), game="exact fit"),
        *slot_play(*tied_winners, ("casino", "even", 699, 699), game="one more"),
        *slot_play(*tied_winners, ("other", "lucky", 1_900, 9_000), game="jackpot"),
    ]
    spikes_df = jobs.rtp_spike_winners(spark, tables(slot_ggr=ggr_rows)).filter(
        "window_label = '4h'"
    )
    assert sorted(
        collect_rows(
            spikes_df, "game_id", "top_wl_user_id", "winners", "winners_to_explain"
        )
    ) == [
        ("exact fit", "user0", 10, 4),
        ("jackpot", "lucky", 11, 1),
        ("one more", "user0", 10, 5),
    ]


def test_rtp_spike_winners_rejects_thresholds_below_100_pct(spark, tables):
    with pytest.raises(ValueError, match="at least 100%"):
        jobs.rtp_spike_winners(
            spark, tables(), settings=Settings(rtp=RtpRule(target_pct=80))
        )


def test_rtp_spike_reads_stored_slot_rollup(spark, tables, tmp_path):
    data_dir = tables(slot_actions=make_live_bets("reels", [180] * 20))
    rollups.slot_ggr_rollup(spark, data_dir, out_dir=str(tmp_path))
    min_activity = Minimums(3_000, 20, 300)
    settings = Settings(
        rtp=RtpRule(
            target_pct=96.5, windows=(RtpWindow(6, 20, min_activity, min_activity),)
        )
    )
    alerts_df = jobs.rtp_spike(
        spark, data_dir, settings=settings, slot_ggr_dir=str(tmp_path)
    )
    assert collect_rows(alerts_df) == [("reels", "Reels", "slot", "6h", "116.5", 120.0)]
