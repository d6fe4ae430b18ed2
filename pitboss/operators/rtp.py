"""Point-in-time return-to-player (RTP) rule: detect games whose RTP is too high even excluding the top winner.

The input (``play``) is gameplay activity with the columns ``game_type``, ``game_id``, ``wl_id``, ``wl_user_id``
and ``played_at``, and the additive measures ``bet_eur``, ``win_eur`` and ``actions``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache, lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, inline, lit, struct, when

from pitboss.functions.clock import TimeRange, latest_complete_window, timestamp_literal
from pitboss.functions.ratios import (
    MONEY_TOTAL_TYPE,
    money_sum,
    percent,
    round_truncated,
    truncated_percent,
)
from pitboss.functions.text import format_number_label
from pitboss.operators.dimensions import with_game_name
from pitboss.operators.frames import worst_first
from pitboss.operators.versions import get_active_dimension
from pitboss.settings import RtpRule, RtpWindow

GAME_KEY = ("game_type", "game_id")
WINDOW_KEY = (*GAME_KEY, "window_label")
PLAYER_KEY = ("wl_id", "wl_user_id")
MEASURES = ("bet_eur", "win_eur", "actions")
GATES = ("bet_eur", "players", "actions")


def union_play(
    slot_ggr: DataFrame, live_real_money: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union quarter-hour slot totals with real-money live bets, keeping ``extra_cols`` from the live bets."""
    keys = ("game_id", *PLAYER_KEY)
    slots = slot_ggr.selectExpr(
        "'slot' AS game_type", *keys, "bucket_start AS played_at", *MEASURES
    )
    live = live_real_money.selectExpr(
        "'live' AS game_type",
        *keys,
        "created_at AS played_at",
        "converted_bet AS bet_eur",
        "converted_win AS win_eur",
        "1L AS actions",
        *extra_cols,
    )
    return slots.unionByName(live, allowMissingColumns=True)


def summed_measures() -> list[Column]:
    """Return the sum aggregations for stake, win and actions."""
    return [
        *(money_sum(name).alias(name) for name in ("bet_eur", "win_eur")),
        F.sum("actions").alias("actions"),
    ]


def longest_window_span(as_of: datetime, rule: RtpRule) -> TimeRange:
    """Return the longest window's range. All windows end with the last complete bucket, assuming no ingestion lag."""
    return latest_complete_window(
        as_of, rule.bucket, timedelta(0), max(rule.lengths.values())
    )


def window_setting(rule: RtpRule, getter: Callable[[RtpWindow], object]) -> Column:
    """Return a column that maps ``window_label`` to the setting ``getter`` returns for that window."""
    first, *others = rule.windows
    label = col("window_label")
    case_expr = when(label == first.label, getter(first))
    for window in others:
        case_expr = case_expr.when(label == window.label, getter(window))
    return case_expr


def player_totals(play: DataFrame, as_of: datetime, rule: RtpRule) -> DataFrame:
    """Sum stake, win and actions per game, player and window in a single scan and shuffle."""
    span = longest_window_span(as_of, rule)
    recent = play.filter(span.contains("played_at")).withColumns(
        {
            f"in_{label}": col("played_at") >= timestamp_literal(span.end - length)
            for label, length in rule.lengths.items()
        }
    )
    window_structs = []
    for label in rule.lengths:
        sums = ", ".join(
            f"sum({name}) FILTER (WHERE in_{label}) AS {name}" for name in MEASURES
        )
        window_structs.append(expr(f"struct('{label}' AS window_label, {sums})"))
    return (
        recent.groupBy(*GAME_KEY, *PLAYER_KEY)
        .agg(array(*window_structs).alias("windows"))
        .select(*GAME_KEY, *PLAYER_KEY, inline("windows"))
        .filter("actions IS NOT NULL")
    )


def game_totals(players: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate per game and window: summed measures, count of ``players`` with a stake, and top player net win."""
    return players.groupBy(*WINDOW_KEY, *extra_keys).agg(
        *summed_measures(),
        expr("count_if(bet_eur > 0) AS players"),
        expr(
            "CAST(greatest(max(win_eur - bet_eur), 0) AS decimal(28,4)) AS top_net_win_eur"
        ),
    )


def gate_minimum(rule: RtpRule, metric: str, feed: str | None = None) -> Column:
    """Return the minimum ``metric`` value required for each row's window. ``feed`` defaults to the row's feed."""
    if feed is None:
        return when(
            col("game_type") == "slot", gate_minimum(rule, metric, "slot")
        ).otherwise(gate_minimum(rule, metric, "live"))
    branches = (
        f"WHEN '{window.label}' THEN {getattr(getattr(window, feed), metric)}"
        for window in rule.windows
    )
    return expr(f"CASE window_label {' '.join(branches)} END")


def meets_minimums(
    rule: RtpRule, feed: str | None = None, scale: Column | int = 1
) -> Column:
    """Return a predicate for windows with enough stake, players and actions to be evaluated."""
    stake_ok, players_ok, actions_ok = (
        col(metric) >= gate_minimum(rule, metric, feed) * scale for metric in GATES
    )
    return stake_ok & players_ok & actions_ok


def with_rtp(totals: DataFrame) -> DataFrame:
    """Filter to windows with a positive stake and add RTP including and excluding the top winner's net win.

    The top winner's stake stays in the denominator: they are treated as having broken even.
    """
    return totals.filter("bet_eur > 0").withColumns(_rtp_columns())


@cache
def _rtp_columns() -> dict[str, Column]:
    stake = col("bet_eur")
    return {
        "rtp_raw_pct": truncated_percent(col("win_eur"), stake),
        "rtp_ex_top_pct": truncated_percent(expr("win_eur - top_net_win_eur"), stake),
    }


def with_game_targets(totals: DataFrame, games: DataFrame, rule: RtpRule) -> DataFrame:
    """Add each game's ``target_rtp_pct`` from the catalog, defaulting to the rule's target if missing or non-finite."""
    targets = get_active_dimension(games, "game_id").filter(
        "abs(target_rtp_pct) < double('infinity')"
    )
    joined = totals.join(targets.select("game_id", "target_rtp_pct"), "game_id", "left")
    return joined.fillna({"target_rtp_pct": float(rule.target_pct)})


def score(totals: DataFrame, rule: RtpRule) -> DataFrame:
    """Apply ``with_rtp`` and add ``threshold_pct``, ``judged`` and ``breaching``.

    The threshold is based on ``target_rtp_pct`` if that column exists, otherwise on the rule's target.
    """
    return (
        with_rtp(totals)
        .withColumns(_threshold_columns(rule, "target_rtp_pct" in totals.columns))
        .withColumn("breaching", expr("judged AND rtp_ex_top_pct > threshold_pct"))
    )


def can_breach(rule: RtpRule) -> Column:
    """Return a pre-filter for ``with_rtp`` rows that could breach under the rule's target, using no player data."""
    stake_ok, actions_ok = (
        col(metric) >= gate_minimum(rule, metric) for metric in ("bet_eur", "actions")
    )
    return (
        stake_ok
        & actions_ok
        & (col("rtp_raw_pct") > _threshold_columns(rule, False)["threshold_pct"])
    )


@lru_cache
def _threshold_columns(rule: RtpRule, own_targets: bool) -> dict[str, Column]:
    target = col("target_rtp_pct") if own_targets else lit(float(rule.target_pct))
    threshold = target + window_setting(rule, lambda window: window.offset_pp)
    return {"threshold_pct": threshold, "judged": meets_minimums(rule)}


@cache
def actual_rtp() -> Column:
    """Return the value reported in alerts: raw RTP including all winners, rounded to two decimals."""
    return round_truncated(col("rtp_raw_pct"), 2).alias("rtp_actual_pct")


def label_breaches(
    scores: DataFrame, game_names: DataFrame, rule: RtpRule, *extra_cols: str
) -> DataFrame:
    """Return the breaching games and windows with their alert labels and value."""
    threshold = window_setting(
        rule, lambda window: format_number_label(rule.target_pct + window.offset_pp)
    )
    return with_game_name(scores.filter("breaching"), game_names).select(
        *extra_cols,
        "game_id",
        "game_name",
        "game_type",
        "window_label",
        threshold.alias("threshold_pct"),
        actual_rtp(),
    )


def rtp_spikes(
    play: DataFrame, game_names: DataFrame, as_of: datetime, rule: RtpRule
) -> DataFrame:
    """Return RTP spike alerts, sorted by RTP descending."""
    scores = score(game_totals(player_totals(play, as_of, rule)), rule)
    return _sort_by_rtp_desc(label_breaches(scores, game_names, rule), rule)


def spikes_over_game_targets(
    play: DataFrame,
    games: DataFrame,
    game_names: DataFrame,
    as_of: datetime,
    rule: RtpRule,
) -> DataFrame:
    """Compute ``rtp_spikes`` against per-game targets, including each target and threshold in the output."""
    scores = score(
        with_game_targets(game_totals(player_totals(play, as_of, rule)), games, rule),
        rule,
    )
    alerts = with_game_name(scores.filter("breaching"), game_names).select(
        "game_id",
        "game_name",
        "game_type",
        "window_label",
        "target_rtp_pct",
        "threshold_pct",
        actual_rtp(),
    )
    return _sort_by_rtp_desc(alerts, rule)


def spikes_by_casino(play: DataFrame, as_of: datetime, rule: RtpRule) -> DataFrame:
    """Break down each breaching game and window by casino, with its totals and share of the payout above target."""
    game_window = Window.partitionBy(*WINDOW_KEY)
    with_game_totals = game_totals(player_totals(play, as_of, rule), "wl_id").select(
        *WINDOW_KEY,
        struct("wl_id", "players", "bet_eur", "win_eur").alias("casino"),
        *(
            F.sum(name).over(game_window).cast(MONEY_TOTAL_TYPE).alias(name)
            for name in ("bet_eur", "win_eur")
        ),
        *(F.sum(name).over(game_window).alias(name) for name in ("actions", "players")),
        F.max("top_net_win_eur").over(game_window).alias("top_net_win_eur"),
    )
    stake = col("casino.bet_eur")
    win = col("casino.win_eur")
    target = Decimal(format_number_label(rule.target_pct)) / 100
    return (
        score(with_game_totals, rule)
        .filter("breaching")
        .select(
            *WINDOW_KEY,
            "casino.*",
            when(stake > 0, percent(win, stake)).alias("rtp_pct"),
            percent(stake, col("bet_eur")).alias("stake_share_pct"),
            percent(
                win - stake * target, col("win_eur") - col("bet_eur") * target
            ).alias("excess_share_pct"),
        )
    )


def _sort_by_rtp_desc(df: DataFrame, rule: RtpRule) -> DataFrame:
    return worst_first(
        df,
        desc("rtp_actual_pct"),
        ["game_id", "game_type", "window_label"],
        rule.max_alerts,
    )
