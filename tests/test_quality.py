"""Tests for the missing-field checks. A run at 12:07 covers 12:04 to 12:05. Invalid values are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from pitboss.functions.clock import HOUR
from pitboss.operators import quality
from pitboss.plans import quality as jobs
from pitboss.settings import QualityRule, Settings
from pitboss.sources.outputs import Editions
from tests.support.compare import collect_rows
from tests.support.tables import (
    REFERENCE_ROWS,
    at,
    bet,
    bets,
    make_feed_df,
    make_df,
    reference_row,
    updated,
)


def test_built_in_checks_flag_invalid_values(spark):
    cases = [
        ({}, ""),
        *(
            ({"country": code}, "country")
            for code in (None, "", "de", "DEU", " DE", "DE\n", "ÄÖ")
        ),
        ({"country": "ZZ"}, ""),
        *(({"wl_id": casino}, "casino (wlId)") for casino in (None, "", "Casino")),
        *(({"game_id": game}, "game (gameId)") for game in ("", "wheel", "reels ")),
        ({"currency": "FUN"}, ""),
        ({"wl_user_id": " "}, ""),
        ({"converted_bet": None}, "EUR conversion"),
        ({"bet_size": 0, "converted_bet": 0}, ""),
        (
            {"wl_user_id": None, "currency": "eur", "converted_bet": 0},
            "EUR conversion;currency;player (wlUserId)",
        ),
    ]
    catalog = [
        *REFERENCE_ROWS["games"],
        reference_row(game_id=""),
        updated(reference_row(game_id="wheel"), is_deleted=True),
    ]
    reference_tables = {name: make_df(spark, name) for name in REFERENCE_ROWS} | {
        "games": make_df(spark, "games", catalog)
    }
    bets_df = make_df(
        spark, "live_bets", [bet(at("12:04"), **overrides) for overrides, _ in cases]
    )
    checked_df = quality.with_reasons(
        bets_df, quality.built_in_checks(QualityRule().checks, reference_tables)
    )
    assert collect_rows(checked_df.orderBy("mongo_id"), "reasons") == [
        (reasons,) for _, reasons in cases
    ]


def test_null_pct_never_rounds_a_flagged_record_to_zero(spark):
    expected_pcts = {
        (0, 9): 0.0,
        (1, 13_500): 0.0074,
        (1, 3_000_000): 0.0001,
        (1, 128): 0.7812,
        (3, 128): 2.3438,
    }
    counts_df = spark.createDataFrame(list(expected_pcts), "flagged long, records long")
    assert collect_rows(quality.with_null_pct(counts_df), "null_pct") == [
        (pct,) for pct in expected_pcts.values()
    ]


def test_window_and_checks_are_configurable(spark, tables):
    invalid_bets = [
        bet(at(time_str), country="")
        for time_str in ("11:04:59", "11:05", "12:03:59", "12:05")
    ]
    data_dir = tables(
        slot_actions=[*invalid_bets, *bets(6, at("12:04"))],
        live_bets=[bet(at("12:04"), wl_id="sandbox")],
    )

    def run_check(**overrides) -> list[tuple]:
        settings = Settings(
            quality=QualityRule(checks=("player", "country"), **overrides)
        )
        return collect_rows(
            jobs.missing_dimensions_check(spark, data_dir, settings=settings)
        )

    assert run_check() == [("slot", "country", 0.0), ("slot", "player (wlUserId)", 0.0)]
    assert run_check(window=HOUR) == [
        ("slot", "country", 25.0),
        ("slot", "player (wlUserId)", 0.0),
    ]


def test_supports_custom_checks(spark):
    feed_df = make_feed_df(
        spark, live=[bet(at("12:04"), converted_win=-1), *bets(3, at("12:04"))]
    )
    checks = [quality.RowCheck("win (no. 1)", col("converted_win") < 0)]
    assert collect_rows(
        quality.missing_in_latest_window(feed_df, checks, at("12:07"), QualityRule())
    ) == [("live", "win (no. 1)", 25.0)]


def test_unknown_check_is_rejected():
    with pytest.raises(ValueError, match="there is no check 'county'"):
        quality.built_in_checks(["county"], {})


def test_quarantine_splits_feed_and_keeps_rows_unchanged(spark, tables, tmp_path):
    valid_bet = bet(at("10:00"), converted_win=None)
    invalid_bet = bet(at("10:00", day=8), country=None)
    data_dir = tables(
        slot_actions=[
            valid_bet,
            invalid_bet,
            invalid_bet,
            bet(at("10:00"), wl_id="sandbox", country=None),
        ]
    )
    for _ in range(2):
        jobs.feed_quarantine(spark, data_dir, out_dir=str(tmp_path))
    accepted_df, quarantined_df = (
        Editions.found_at(spark, f"{tmp_path}/{name}").read()
        for name in ("accepted", "quarantined")
    )
    assert collect_rows(accepted_df, "mongo_id", "converted_win") == [
        (valid_bet["mongo_id"], None)
    ]
    assert (
        collect_rows(quarantined_df, "mongo_id", "country", "reasons")
        == [(invalid_bet["mongo_id"], None, "country")] * 2
    )
