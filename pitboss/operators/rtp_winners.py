"""Attribute return-to-player (RTP) spikes to players, distinguishing a single jackpot from many winners."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    floor,
    lit,
    log2,
    struct,
)

from pitboss.functions.clock import HOUR, to_step_index, step_start
from pitboss.functions.ratios import MONEY_TOTAL_TYPE, money_sum
from pitboss.functions.text import format_number_label
from pitboss.operators.rtp import (
    GAME_KEY,
    PLAYER_KEY,
    WINDOW_KEY,
    window_setting,
    summed_measures,
)
from pitboss.operators.rtp_history import PLAYER_IN_GAME, rolling_totals, step_totals
from pitboss.operators.sliding import each_step
from pitboss.session import run_concurrently, stage
from pitboss.settings import RtpRule

_SPIKE_KEY = ["step", *WINDOW_KEY]

# Net wins are binned into log-scale bands. Each band spans about 4%, so fewer than 1,500 bands
# cover the full range of a money total.
_BANDS_PER_DOUBLING = 16


def explain_spikes(play: DataFrame, until: datetime, rule: RtpRule) -> DataFrame:
    """For each hourly window whose raw RTP exceeds the threshold, return the top winner, the number of
    ``winners``, and how many of the largest net wins account for the excess (``winners_to_explain``).

    Sorting a window's winners would cause skew by sending all players of a popular game to one task. Instead,
    net wins are summed by band, and only the band where the running sum reaches the excess is sorted,
    with equal amounts grouped together. The result is exact.
    """
    last_step = to_step_index(until, HOUR)
    threshold_ratio = _threshold_ratio(rule)
    player_hours = stage(step_totals(play, PLAYER_IN_GAME, HOUR))
    winners, spike_windows = run_concurrently(
        play.sparkSession,
        lambda: stage(_find_winners(player_hours, rule)),
        lambda: stage(_find_spikes(player_hours, threshold_ratio, last_step, rule)),
    )
    spikes = stage(_with_cutoff_band(spike_windows, winners, last_step))
    return _find_cutoff_amount(spikes, winners).select(
        *GAME_KEY,
        step_start(col("step"), HOUR).alias("window_end"),
        "window_label",
        col("top.wl_id").alias("top_wl_id"),
        col("top.wl_user_id").alias("top_wl_user_id"),
        "top_net_win_eur",
        "winners",
        expr(
            "taken + excess div net + if(excess % net > 0, 1, 0) AS winners_to_explain"
        ),
    )


def _net_win_band(net_win: Column) -> Column:
    return floor(log2(net_win) * _BANDS_PER_DOUBLING)


def _threshold_ratio(rule: RtpRule) -> Column:
    """Return each window's threshold as an exact win-to-stake ratio."""
    thresholds = {
        window: Decimal(format_number_label(rule.target_pct + window.offset_pp))
        for window in rule.windows
    }
    if min(thresholds.values()) < 100:
        raise ValueError(
            "net wins can explain a spike only if its threshold is at least 100%"
        )
    return window_setting(rule, lambda window: thresholds[window] / 100)


def _find_winners(player_hours: DataFrame, rule: RtpRule) -> DataFrame:
    """Return the intervals of window ends where a player has a positive ``net`` win, with its ``band``."""
    net_win = expr("win_eur - bet_eur").cast(MONEY_TOTAL_TYPE)
    return (
        rolling_totals(player_hours, PLAYER_IN_GAME, rule.lengths, HOUR)
        .filter(net_win > 0)
        .select(
            *WINDOW_KEY,
            *PLAYER_KEY,
            "first_step",
            "last_step",
            net_win.alias("net"),
            _net_win_band(net_win).alias("band"),
        )
    )


def _find_spikes(
    player_hours: DataFrame, threshold_ratio: Column, last_step: int, rule: RtpRule
) -> DataFrame:
    """Return the windows that exceed their threshold, with the payout above it as ``excess``."""
    game_hours = player_hours.groupBy(*GAME_KEY, "step").agg(*summed_measures())
    return (
        each_step(
            rolling_totals(game_hours, GAME_KEY, rule.lengths, HOUR), last=last_step
        )
        .withColumn("excess", col("win_eur") - col("bet_eur") * threshold_ratio)
        .filter("bet_eur > 0 AND excess > 0")
        .select(*_SPIKE_KEY, "excess")
    )


def _with_cutoff_band(
    spikes: DataFrame, winners: DataFrame, last_step: int
) -> DataFrame:
    """Add each spike's winner count, top net win, and the band where the running sum reaches the excess."""
    interval_totals = winners.groupBy(
        *WINDOW_KEY, "first_step", "last_step", "band"
    ).agg(
        count("*").alias("players"),
        money_sum("net").alias("won"),
        F.max("net").alias("net"),
    )
    band_totals = (
        each_step(interval_totals, last=last_step)
        .join(spikes, _SPIKE_KEY)
        .groupBy(*spikes.columns, "band")
        .agg(
            F.sum("players").alias("players"),
            money_sum("won").alias("won"),
            F.max("net").alias("net"),
        )
    )
    window_spec = Window.partitionBy(*_SPIKE_KEY)
    with_spike_stats = band_totals.withColumns(
        {
            "winners": F.sum("players").over(window_spec),
            "top_net_win_eur": F.max("net").over(window_spec),
            "taken": lit(0),
        }
    )
    return (
        _find_cutoff_group(with_spike_stats)
        .withColumnRenamed("band", "deciding_band")
        .drop("players", "won", "net")
    )


def _find_cutoff_amount(spikes: DataFrame, winners: DataFrame) -> DataFrame:
    """Find each spike's ``top`` winner and the ``net`` amount where the running sum reaches the excess.

    Only winners in the cutoff band and the top band are joined. The range join is binned by the day of the window end.
    """
    bands = array_distinct(
        array("deciding_band", _net_win_band(col("top_net_win_eur")))
    )
    spike_bands = spikes.withColumn("day", expr("floor(step / 24)")).withColumn(
        "band", explode(bands)
    )
    amounts = (
        winners.withColumn(
            "day",
            expr("explode(sequence(floor(first_step / 24), floor(last_step / 24)))"),
        )
        .join(spike_bands, [*WINDOW_KEY, "day", "band"])
        .filter(
            "step BETWEEN first_step AND last_step AND (band = deciding_band OR net = top_net_win_eur)"
        )
        .groupBy(*spikes.columns, "band", "net")
        .agg(
            count("*").alias("players"),
            money_sum("net").alias("won"),
            F.min(struct(*PLAYER_KEY)).alias("top"),
        )
    )
    with_top_winner = amounts.withColumn(
        "top", first("top").over(_window_by_net_desc())
    )
    return _find_cutoff_group(with_top_winner.filter("band = deciding_band"))


def _window_by_net_desc() -> WindowSpec:
    return Window.partitionBy(*_SPIKE_KEY).orderBy(desc("net"))


def _find_cutoff_group(groups: DataFrame) -> DataFrame:
    """Return each spike's winner group where the running sum of ``won`` reaches the excess.

    The preceding groups' player counts are added to ``taken`` and their net wins are subtracted from ``excess``.
    """
    preceding_players = F.sum("players").over(_window_by_net_desc()) - col("players")
    preceding_wins = F.sum("won").over(_window_by_net_desc()).cast(
        MONEY_TOTAL_TYPE
    ) - col("won")
    remaining = groups.withColumns(
        {
            "taken": col("taken") + preceding_players,
            "excess": col("excess") - preceding_wins,
        }
    )
    return remaining.filter("excess > 0 AND excess <= won")
