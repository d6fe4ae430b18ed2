"""Jobs for game activity, game lifecycle and the inactivity rule."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.functions.clock import (
    HOUR,
    MINUTE,
    to_step_index,
    truncate_timestamp,
    to_utc,
)
from pitboss.operators import inactivity, inactivity_history, lifecycle, schedule
from pitboss.operators.bets import bet_rows, count_bets_and_players
from pitboss.operators.players import rolling_players
from pitboss.plans import rules
from pitboss.plans.defaults import AS_OF, SETTINGS, UNTIL
from pitboss.plans.inputs import Inputs
from pitboss.session import scratch_dir
from pitboss.settings import Settings
from pitboss.stores.history import store_history


def game_life(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    daily_dir: str | None = None,
) -> DataFrame:
    """Return each game's first and last bet day, yesterday's bet count and launch delay.

    One row per game ever played outside test casinos, based on the ledger or the rollup at ``daily_dir``.
    ``launch_delay_days`` counts from the day the game was added to the catalog, and is null for unlisted games.
    """
    inputs = Inputs(spark, data_dir, daily_dir=daily_dir)
    return lifecycle.with_launch_delay(
        lifecycle.game_lives(inputs.daily(), to_utc(as_of).date()), inputs["games"]
    )


def classify_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    settings: Settings = SETTINGS,
    daily_dir: str | None = None,
) -> DataFrame:
    """Classify each catalog game as excluded, pre-launch, new release, retired or established.

    One row per listed game. The lifecycle stage depends only on which days had bets. The inactivity rule monitors
    only new releases and established games.
    """
    return rules.catalog(
        Inputs(spark, data_dir, daily_dir=daily_dir), as_of, settings.inactivity
    )


def inactivity_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    settings: Settings = SETTINGS,
    rollup_dir: str | None = None,
    daily_dir: str | None = None,
) -> DataFrame:
    """Report whether the inactivity rule covers each catalog game at ``as_of``, with the underlying metrics.

    ``expected_bets`` is null for games that are not monitored.
    """
    inputs = Inputs(spark, data_dir, rollup_dir=rollup_dir, daily_dir=daily_dir)
    return rules.expectations(inputs, as_of, settings.inactivity).select(
        "game_id",
        "game_name",
        "game_type",
        "lifecycle",
        "covered_days",
        "busy_days",
        "day_bets",
        "expected_bets",
    )


def inactive_games(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    settings: Settings = SETTINGS,
    feed_dir: str | None = None,
    rollup_dir: str | None = None,
    daily_dir: str | None = None,
) -> DataFrame:
    """Find established and new games that are normally active at this time but had no bets or players for an hour.

    The usual cause is a lobby that hides the game. One row per inactive game, sorted by ``expected_bets`` descending.
    History comes from the minute rollup and the last hour from the feeds, so a stalled rollup causes no false alerts.
    """
    inputs = Inputs(
        spark, data_dir, feed_dir=feed_dir, rollup_dir=rollup_dir, daily_dir=daily_dir
    )
    return rules.silent_games(inputs, as_of, settings.inactivity)


def inactive_games_maintenance(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    settings: Settings = SETTINGS,
    feed_dir: str | None = None,
    rollup_dir: str | None = None,
    daily_dir: str | None = None,
) -> DataFrame:
    """Find inactive games, excluding those under maintenance.

    A game is excluded if the current version of a maintenance period in ``game_modes`` overlaps the evaluated hour.
    """
    inputs = Inputs(
        spark, data_dir, feed_dir=feed_dir, rollup_dir=rollup_dir, daily_dir=daily_dir
    )
    rule = settings.inactivity
    window = inactivity.window_at(as_of, rule)
    available_games = inactivity.exclude_maintenance(
        rules.expectations(inputs, as_of, rule), inputs["game_modes"], window
    )
    return inactivity.silent_games(available_games, inputs.traffic(window), as_of, rule)


def inactive_game_alerting(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = UNTIL,
    settings: Settings = SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Replay the inactivity rule on its schedule, and store the alerts that fired and resolved.

    One row per event. Each tick uses ledger data only up to its own day. If a game's feed or lifecycle stage
    changes while it is inactive, the alert resolves under the old labels and fires under the new ones.
    """
    inputs = Inputs(spark, data_dir)
    rule = settings.inactivity
    slice_counts = inactivity_history.exact_slice_counts(inputs.traffic(), rule)
    first_bet_minute = bet_rows(inputs.feed()).agg(
        truncate_timestamp(F.min("created_at"), MINUTE).alias("minute_start")
    )
    coverage_start = inactivity_history.coverage(first_bet_minute, rule)
    inactive_ticks = inactivity_history.find_inactive_ticks(
        slice_counts,
        coverage_start,
        inputs["games"],
        inputs.ledger(),
        rule,
        last=to_step_index(until, rule.every),
    )
    labels = ("game_id", "game_type", "lifecycle")
    events = schedule.build_alert_history(
        inactive_ticks, labels, "expected_bets", rule.every, rule.pending, until
    )
    return store_history(
        events.drop("active_since"), out_dir or scratch_dir(spark, "inactivity_alerts")
    )


def same_hour_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    settings: Settings = SETTINGS,
) -> DataFrame:
    """Profile each game's activity by hour of day to show when inactivity would be detected.

    24 rows per game that was played in the week before today. An hour is ``always_busy`` if it met the minimum bet
    count on each of those days.
    """
    traffic = Inputs(spark, data_dir).traffic(
        inactivity.days_before(as_of, settings.inactivity)
    )
    return inactivity.hour_of_day_profile(traffic, as_of, settings.inactivity)


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bets and exact distinct players per game and hour over the full history.

    One row per hour and game with traffic. As in the inactivity rule, ``bets`` counts every row version, and a
    player who appears in both feeds is counted once per feed.
    """
    hour_start = truncate_timestamp("created_at", HOUR).alias("hour_start")
    return count_bets_and_players(
        Inputs(spark, data_dir).traffic(), hour_start, "game_id"
    )


def distinct_players_approx(
    spark: SparkSession, data_dir: str, *, until: datetime = UNTIL, hours: int = 24
) -> DataFrame:
    """Estimate distinct players per game and platform-wide over a window of ``hours`` that slides hourly.

    One row per series and window with traffic. The estimate has a standard error of 0.6%.
    """
    return rolling_players(Inputs(spark, data_dir).traffic(), hours * HOUR, until)
