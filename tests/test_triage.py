"""Tests for alert triage jobs against hand-computed results. The invalid values are synthetic."""

from __future__ import annotations

from pitboss.plans import feeds, games, quality, reconcile, rtp, volume
from tests.support.compare import collect_rows
from tests.support.tables import (
    LOW_MINIMUMS,
    REFERENCE_ROWS,
    at,
    bet,
    bets,
    ledger_row,
    reference_row,
    on,
    sample,
    slot_play,
    updated,
)


def test_missing_casino_updated_to_test_casino_counts_as_repaired(spark, tables):
    repaired_bet = bet(at("10:00"), wl_id="")
    unrepaired_bet = bet(at("10:00"), wl_id=None)
    rows = [
        repaired_bet,
        updated(repaired_bet, wl_id="sandbox"),
        unrepaired_bet,
        unrepaired_bet,
        bet(at("10:00"), wl_id="sandbox", country=""),
    ]
    repairs_df = quality.missing_field_repairs(spark, tables(live_bets=rows))
    assert collect_rows(repairs_df) == [(on(9), "live", "casino (wlId)", 2, 1)]


def test_bursts_split_on_clean_minute_and_break_ties_by_casino_id(spark, tables):
    events = [
        ("10:00", "other"),
        ("10:00:59", "other"),
        ("10:01", "casino"),
        ("10:01", "casino"),
        ("10:03", "other"),
    ]
    rows = [
        *(bet(at(time_str), wl_id=casino, country=None) for time_str, casino in events),
        bet(at("10:02")),
    ]
    assert sorted(
        collect_rows(quality.missing_field_bursts(spark, tables(slot_actions=rows)))
    ) == [
        ("slot", "country", at("10:00"), at("10:02"), 4, 2, "casino", 2),
        ("slot", "country", at("10:03"), at("10:04"), 1, 1, "other", 1),
    ]


def test_bad_value_report_lists_raw_values_with_reasons(spark, tables):
    padded_country_bet = bet(at("10:00"), country="DE ")
    rows = [
        padded_country_bet,
        padded_country_bet,
        bet(at("11:00"), country="DE ", wl_id="other"),
        bet(at("10:00"), game_id="Reels"),
    ]
    rows += [
        bet(at("10:00"), wl_id="gone", currency=None),
        bet(at("10:00"), wl_id="sandbox", country=""),
    ]
    data_dir = tables(
        live_bets=rows,
        casinos=[
            *REFERENCE_ROWS["casinos"],
            reference_row(wl_id="gone", is_deleted=True),
        ],
    )
    assert sorted(
        collect_rows(
            quality.bad_value_report(spark, data_dir),
            "bad_value",
            "reason",
            "records",
            "casinos",
        )
    ) == [
        ("", "empty", 1, 1),
        ("DE ", "malformed", 3, 2),
        ("Reels", "unknown", 1, 1),
        ("gone", "deleted", 1, 1),
    ]


def test_ggr_report_includes_unattributed_revenue(spark, tables):
    winning_bet = bet(at("10:00"), converted_win=25)
    rows = [
        winning_bet,
        winning_bet,
        bet(at("10:00"), country="de"),
        bet(at("10:00"), country=None, wl_id="other", converted_bet=None),
    ]
    report_df = quality.ggr_report(
        spark, tables(live_bets=[*rows, bet(at("10:00"), currency="FUN")])
    )
    assert sorted(
        collect_rows(
            report_df.filter("dimension IN ('total', 'country')").drop(
                "bet_day", "feed"
            )
        )
    ) == [
        ("country", "", 2, 2, 10, 0, 10, 1),
        ("country", "DE", 1, 1, 10, 25, -15, 0),
        ("total", "all", 3, 2, 20, 25, -5, 1),
    ]


def test_freshness_counts_only_bets_ingested_before_evaluation_time(spark, tables):
    rows = [
        bet(at("12:03:59"), synced_at=at("12:06:59")),
        bet(at("12:06"), synced_at=at("12:07")),
    ]
    data_dir = tables(slot_actions=[*rows, bet(at("12:05"), bet_size=None)])
    assert collect_rows(reconcile.rollup_freshness(spark, data_dir)) == [
        ("slot", at("12:03"), 4)
    ]


def test_ingestion_lag_increases_while_no_rows_arrive(spark, tables):
    data_dir = tables(
        live_bets=[
            bet(at("10:00"), synced_at=at("10:05")),
            bet(at("10:13"), synced_at=at("10:10:01")),
        ]
    )
    lags = collect_rows(
        feeds.ingestion_lag(spark, data_dir, until=at("10:15")),
        "eval_ts",
        "lag_minutes",
    )
    assert sorted(lags) == [(at("10:05"), 5), (at("10:10"), 10), (at("10:15"), 2)]


def test_bet_is_missed_only_if_all_its_rows_are_late(spark, tables):
    on_time_bet = bet(at("10:00:30"), synced_at=at("10:03"))
    missed_bet = bet(at("10:00:59"), synced_at=at("10:03:01"))
    data_dir = tables(
        live_bets=[
            on_time_bet,
            updated(on_time_bet, synced_at=at("11:00")),
            missed_bet,
            missed_bet,
        ]
    )
    assert collect_rows(feeds.late_row_report(spark, data_dir, slack_minutes=[2])) == [
        ("live", on(9), 2, 4, 3, 75.0, 1)
    ]


def test_casino_volume_drop_counts_distinct_bets_and_requires_minimum_baseline(
    spark, tables
):
    rows = [
        *bets(2_400, at("10:45", day=8)),
        *bets(6, at("11:45")) * 2,
        bet(at("12:00")),
        bet(at("10:45")),
    ]
    rows += [
        *bets(2_399, at("10:44:59"), wl_id=None),
        bet(at("10:00"), wl_id="sandbox"),
    ]
    scores_df = volume.casino_volume_drop(
        spark, tables(slot_actions=rows), as_of=at("12:07")
    )
    assert sorted(collect_rows(scores_df)) == [
        ("", 0, 2_399, 0, False),
        ("casino", 6, 2_400, 24, True),
    ]


def test_one_non_breaching_bucket_splits_casino_episode(spark, tables):
    data_dir = tables(
        slot_actions=[
            *bets(96, at("00:00")),
            bet(at("01:45")),
            *bets(96, at("00:00"), wl_id="sandbox"),
        ]
    )
    assert sorted(
        collect_rows(
            volume.casino_volume_episodes(
                spark, data_dir, until=at("03:00"), settings=LOW_MINIMUMS
            )
        )
    ) == [
        ("casino", at("01:15"), at("01:45"), 2, 0, False),
        ("casino", at("02:00"), at("03:00"), 4, 0, True),
    ]


def test_volume_drop_caused_by_late_rows_is_false_alarm(spark, tables):
    rows = [
        *bets(96, at("00:00")),
        bet(at("01:15"), synced_at=at("01:32")),
        bet(at("01:30"), synced_at=at("01:47:01")),
    ]
    classified_df = volume.volume_drop_hindsight(
        spark, tables(live_bets=rows), until=at("02:00"), settings=LOW_MINIMUMS
    )
    assert sorted(
        collect_rows(
            classified_df.filter("game_id = 'reels'").drop("game_type", "game_id")
        )
    ) == [
        (at("01:30"), 0, 100, "false alarm"),
        (at("01:45"), 0, 0, "confirmed"),
    ]


def test_maintenance_suppresses_inactivity_alert_only_if_it_overlaps_window(
    spark, tables
):
    maintenance_ends = {"reels": "11:05:01", "wheel": "11:05"}
    data_dir = tables(
        slot_actions=[
            row
            for game in maintenance_ends
            for row in bets(24, at("09:00"), game_id=game)
        ],
        daily_bets=[ledger_row(game, on(8)) for game in maintenance_ends],
        game_modes=[
            reference_row(
                mode_id=i,
                game_id=game,
                game_mode="MAINTENANCE",
                started_at=at("10:00"),
                finished_at=at(end),
            )
            for i, (game, end) in enumerate(maintenance_ends.items())
        ],
    )
    assert collect_rows(games.inactive_games_maintenance(spark, data_dir)) == [
        ("wheel", "wheel", "slot", "new release", 1.0)
    ]


def test_excess_win_is_attributed_to_overpaying_casino(spark, tables):
    data_dir = tables(
        slot_ggr=[
            slot_play("a", 100, 200),
            slot_play("b", 100, 200),
            slot_play("a", 200, 188, wl_id=None),
        ]
    )
    shares_df = rtp.rtp_spike_by_casino(spark, data_dir, settings=LOW_MINIMUMS)
    assert sorted(
        collect_rows(
            shares_df,
            "wl_id",
            "players",
            "rtp_pct",
            "stake_share_pct",
            "excess_share_pct",
        )
    ) == [
        ("", 1, 94, 50, 0),
        ("casino", 2, 200, 50, 100),
    ]


def test_revisions_compare_first_settled_version_with_current_version(spark, tables):
    unchanged_bet, withdrawn_bet, corrected_bet = bets(3, at("10:00"))
    rows = [
        unchanged_bet,
        unchanged_bet,
        withdrawn_bet,
        updated(withdrawn_bet, status=None),
        bet(at("10:00"), status="OPEN"),
    ]
    rows += [corrected_bet, updated(corrected_bet, converted_win=5)]
    assert collect_rows(feeds.settlement_revisions(spark, tables(live_bets=rows))) == [
        ("live", on(9), 3, 1, 1, -10, 5)
    ]
