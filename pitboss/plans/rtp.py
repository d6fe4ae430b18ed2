"""Jobs for the return-to-player (RTP) rule, which detects games that pay out too much."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pitboss.functions.clock import DAY, floor_datetime
from pitboss.operators import rtp, rtp_history, schedule
from pitboss.operators.rtp_search import SearchSpace, search_settings
from pitboss.operators.rtp_winners import explain_spikes
from pitboss.plans import rules
from pitboss.plans.defaults import AS_OF, SETTINGS, UNTIL
from pitboss.plans.inputs import Inputs
from pitboss.session import scratch_dir
from pitboss.settings import Settings
from pitboss.stores.history import store_history

_FIGURES = (
    *rtp.MEASURES,
    "players",
    "top_net_win_eur",
    "rtp_raw_pct",
    "rtp_ex_top_pct",
)


def rtp_spike(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    settings: Settings = SETTINGS,
    feed_dir: str | None = None,
    slot_ggr_dir: str | None = None,
) -> DataFrame:
    """Find games whose RTP over the last 4, 12 or 24 hours exceeds the threshold even without their top winner.

    Returns one row per breaching game and window that meets the stake, player and action minimums, highest RTP
    first. A single jackpot cannot trigger the alert, but ``rtp_actual_pct`` includes all players.
    """
    return rules.rtp_spikes(
        Inputs(spark, data_dir, feed_dir=feed_dir, slot_ggr_dir=slot_ggr_dir),
        as_of,
        settings.rtp,
    )


def rtp_spike_game_targets(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    settings: Settings = SETTINGS,
    feed_dir: str | None = None,
    slot_ggr_dir: str | None = None,
) -> DataFrame:
    """Evaluate the RTP alert using each game's target RTP from the catalog.

    Games without a valid target fall back to the rule's default. Each row includes the target and derived threshold.
    """
    inputs = Inputs(spark, data_dir, feed_dir=feed_dir, slot_ggr_dir=slot_ggr_dir)
    rule = settings.rtp
    play = inputs.play(rtp.longest_window_span(as_of, rule))
    return rtp.spikes_over_game_targets(
        play, inputs["games"], inputs["game_names"], as_of, rule
    )


def rtp_spike_by_casino(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    settings: Settings = SETTINGS,
    feed_dir: str | None = None,
    slot_ggr_dir: str | None = None,
) -> DataFrame:
    """Break down RTP spikes by casino to distinguish a misconfigured casino from a game-wide fault.

    Returns one row per casino with play in a game and window from ``rtp_spike``. For a game-wide fault, each
    casino's ``excess_share_pct`` (its share of winnings above the target) roughly equals its ``stake_share_pct``.
    """
    inputs = Inputs(spark, data_dir, feed_dir=feed_dir, slot_ggr_dir=slot_ggr_dir)
    return rtp.spikes_by_casino(
        inputs.play(rtp.longest_window_span(as_of, settings.rtp)), as_of, settings.rtp
    )


def rtp_window_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = UNTIL,
    settings: Settings = SETTINGS,
) -> DataFrame:
    """Compute the hourly history of stake, winnings, players, top net win and RTP for every game and window.

    Returns one row per game, window length and hourly window end with any positive stake. RTP is reported both
    including the top winner (``rtp_raw_pct``) and excluding them (``rtp_ex_top_pct``).
    """
    scores = rtp_history.compute_hourly_scores(
        Inputs(spark, data_dir).play(), until, settings.rtp
    )
    return scores.select(*rtp.GAME_KEY, "window_end", "window_label", *_FIGURES)


def backtest_rtp_spike(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = UNTIL,
    settings: Settings = SETTINGS,
) -> DataFrame:
    """Count each game's historical RTP breaches, before and after excluding the top winner.

    Returns one row per game and window length. The difference between ``raw_breaches`` and ``ex_top_breaches`` is
    the number of alerts that individual winners would have caused.
    """
    return rtp_history.count_breaches(
        rtp_history.compute_hourly_scores(
            Inputs(spark, data_dir).play(), until, settings.rtp
        )
    )


def rtp_spike_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = UNTIL,
    settings: Settings = SETTINGS,
) -> DataFrame:
    """Find historical episodes in which a game breached the RTP rule in consecutive hours.

    Returns one row per game, window length and episode, with its first and last window end and its peak RTP.
    """
    return rtp_history.find_episodes(
        rtp_history.compute_hourly_scores(
            Inputs(spark, data_dir).play(), until, settings.rtp
        )
    )


def rtp_gate_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = UNTIL,
    settings: Settings = SETTINGS,
) -> DataFrame:
    """Report how often each game was eligible for RTP evaluation, and which minimums it missed otherwise.

    Returns one row per game and window length. ``judged_slot_minimums`` counts the windows that would have been
    eligible under the slot minimums, which shows why live games need lower ones.
    """
    scores = rtp_history.compute_hourly_scores(
        Inputs(spark, data_dir).play(), until, settings.rtp
    )
    return rtp_history.gate_coverage(scores, settings.rtp)


def rtp_spike_winners(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = UNTIL,
    settings: Settings = SETTINGS,
) -> DataFrame:
    """Return the top winner of each historical raw RTP spike and the number of winners that account for it.

    Returns one row per hourly window whose RTP exceeds the threshold, ignoring minimums. ``winners_to_explain`` is 1
    for a jackpot, and large when the game overpays all players.
    """
    return explain_spikes(Inputs(spark, data_dir).play(), until, settings.rtp)


def rtp_spike_alerting(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = UNTIL,
    settings: Settings = SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Replay the RTP rule on its schedule, and store the alerts that fired and resolved.

    Returns one row per event. Each game and window length is a separate series, which fires once it has breached
    for the pending period and resolves at the first non-breaching tick.
    """
    rule = settings.rtp
    ticks = rtp_history.find_breaching_ticks(
        Inputs(spark, data_dir).play(), rule, until
    ).select("*", rtp.actual_rtp())
    events = schedule.build_alert_history(
        ticks, rtp.WINDOW_KEY, "rtp_actual_pct", rule.every, rule.pending, until
    )
    return store_history(events, out_dir or scratch_dir(spark, "rtp_alerts"))


def rtp_limits_fitted(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    scored_days: int = 2,
    sigmas: float = 3.0,
) -> DataFrame:
    """Score hourly RTP for the last ``scored_days``, including today, against control limits fitted on earlier data.

    Returns one row per game and hour of play. ``limit_pct`` is ``sigmas`` standard deviations above the game's
    expected RTP, and is wider for hours with fewer actions. It is null for games with insufficient history.
    """
    fit_until = floor_datetime(as_of, DAY) - (scored_days - 1) * DAY
    return rtp_history.fit_control_limits(
        Inputs(spark, data_dir).play(), fit_until, sigmas
    )


def rtp_settings_search(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = UNTIL,
    settings: Settings = SETTINGS,
    space: SearchSpace = SearchSpace(),
) -> DataFrame:
    """Rank candidate offsets and minimums for the RTP rule by backtest performance."""
    return search_settings(Inputs(spark, data_dir).play(), until, settings.rtp, space)
