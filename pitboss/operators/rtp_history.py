"""Historical evaluation of the return-to-player (RTP) rule at every window end, and analyses of the results.

A window is identified by the ``step`` that starts at the window's end.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lag,
    lead,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from pitboss.functions.clock import HOUR, to_step_index, floor_step_index, step_start
from pitboss.functions.ratios import MONEY_TOTAL_TYPE, percent
from pitboss.operators import rtp, schedule
from pitboss.operators.rtp import GAME_KEY, MEASURES, PLAYER_KEY, WINDOW_KEY
from pitboss.operators.sliding import (
    Contribution,
    each_step,
    sliding_totals,
    with_run_id,
)
from pitboss.settings import RtpRule

# The user id comes first in the key to make sorting cheap.
PLAYER_IN_GAME = (*reversed(PLAYER_KEY), *GAME_KEY)

_TOTALS = ("steps_played", *MEASURES)

# Spark cannot estimate how few buckets are selected, so without a broadcast hint it would shuffle all gameplay rows.
_MAX_BROADCAST_BUCKETS = 500_000


def step_totals(play: DataFrame, keys: Sequence[str], grain: timedelta) -> DataFrame:
    """Sum the gameplay measures per key and ``step``."""
    return play.groupBy(*keys, floor_step_index("played_at", grain).alias("step")).agg(
        *rtp.summed_measures()
    )


def rolling_totals(
    steps: DataFrame,
    keys: Sequence[str],
    lengths: Mapping[str, timedelta],
    grain: timedelta,
) -> DataFrame:
    """Sum ``step_totals`` per key and window, with one row per interval of window ends covering the same input rows.

    ``steps_played`` counts the window's non-empty steps. Most sessions are short, so most steps share no window
    with another step of the same key. These isolated steps map directly to intervals; only the rest need running sums.
    """
    step = col("step")
    window_spec = Window.partitionBy(*keys).orderBy("step")
    nearest_gap = least(
        step - lag(step).over(window_spec), lead(step).over(window_spec) - step
    )
    per_window = _explode_windows(
        steps.withColumn("nearest", nearest_gap), lengths, grain
    )
    first, last = "step + 1", "step + width"
    isolated = per_window.filter("nearest IS NULL OR nearest >= width").selectExpr(
        *keys,
        "window_label",
        f"{first} AS first_step",
        f"{last} AS last_step",
        *_TOTALS,
    )
    return isolated.unionByName(
        _aggregate_intervals(per_window.filter("nearest < width"), keys, first, last)
    )


def _explode_windows(
    steps: DataFrame, lengths: Mapping[str, timedelta], grain: timedelta
) -> DataFrame:
    widths = ", ".join(
        f"'{label}', {length // grain}" for label, length in lengths.items()
    )
    return steps.selectExpr(
        "*",
        "1L AS steps_played",
        f"stack({len(lengths)}, {widths}) AS (window_label, width)",
    )


def _aggregate_intervals(
    per_window: DataFrame, keys: Sequence[str], first: str, last: str
) -> DataFrame:
    return (
        sliding_totals(
            per_window,
            (*keys, "window_label"),
            Contribution(first, last, {name: name for name in _TOTALS}),
        )
        .filter("steps_played > 0")
        .withColumns(
            {name: col(name).cast(MONEY_TOTAL_TYPE) for name in ("bet_eur", "win_eur")}
        )
    )


def window_totals(
    play: DataFrame, lengths: Mapping[str, timedelta], grain: timedelta, last: int
) -> DataFrame:
    """Compute ``rtp.game_totals`` at every window end through step ``last``.

    Players are aggregated per interval before intervals are exploded into windows, so the cost of processing
    player rows is independent of window length and slide duration.
    """
    players = rolling_totals(
        step_totals(play, PLAYER_IN_GAME, grain), PLAYER_IN_GAME, lengths, grain
    )
    return _game_totals(players, grain, None, last)


def scores_at_ticks(play: DataFrame, rule: RtpRule, first: int, last: int) -> DataFrame:
    """Compute ``rtp.score`` at each tick (``eval_ts``) from step ``first`` through ``last``.

    Each input row counts only at ticks from ``known_from`` through ``known_to``; a null bound is open-ended.
    """
    players = _aggregate_known_intervals(play, PLAYER_IN_GAME, rule, first, last)
    return rtp.score(
        _game_totals(players, rule.every, first, last), rule
    ).withColumnRenamed("window_end", "eval_ts")


def find_candidate_ticks(
    play: DataFrame, rule: RtpRule, first: int, last: int
) -> DataFrame:
    """Find the games, windows and ticks (``step``) that could breach in ``scores_at_ticks``, using only game totals.

    Excluding the top winner never increases RTP, so only rows whose raw RTP exceeds the threshold are candidates.
    """
    games = rtp.with_rtp(
        _aggregate_known_intervals(play, GAME_KEY, rule, first, last).withColumn(
            "top_net_win_eur", lit(0)
        )
    )
    return each_step(games.filter(rtp.can_breach(rule))).select(*WINDOW_KEY, "step")


def score_selected_ticks(
    ticks: DataFrame, play: DataFrame, rule: RtpRule, first: int, last: int
) -> DataFrame:
    """Compute ``scores_at_ticks`` for the given games, windows and ticks (``step``), shuffling only their input rows."""
    end = floor(col("step") / (rule.bucket // rule.every))
    width = rtp.window_setting(
        rule, lambda window: rule.lengths[window.label] // rule.bucket
    )
    buckets = ticks.select(
        *GAME_KEY, explode(sequence(end - width, end - 1)).alias("bucket")
    ).distinct()
    if buckets.count() <= _MAX_BROADCAST_BUCKETS:
        buckets = broadcast(buckets)
    play = play.withColumn("bucket", floor_step_index("played_at", rule.bucket))
    scores = scores_at_ticks(
        play.join(buckets, buckets.columns, "left_semi"), rule, first, last
    )
    return scores.join(ticks, [*WINDOW_KEY, "step"], "left_semi")


def _aggregate_known_intervals(
    play: DataFrame, keys: Sequence[str], rule: RtpRule, first: int, last: int
) -> DataFrame:
    """Compute point-in-time totals per key, window and tick interval, repartitioning by key before exploding windows."""
    ticks_per_bucket = rule.bucket // rule.every
    start = f"greatest((step + 1) * {ticks_per_bucket}, known_from, {first})"
    end = f"least((step + width + 1) * {ticks_per_bucket} - 1, known_to, {last})"
    steps = step_totals(
        play, (*keys, "known_from", "known_to"), rule.bucket
    ).repartition(*keys)
    return _aggregate_intervals(
        _explode_windows(steps, rule.lengths, rule.bucket).filter(f"{start} <= {end}"),
        keys,
        start,
        end,
    )


def _game_totals(
    players: DataFrame, grain: timedelta, first: int | None, last: int
) -> DataFrame:
    top_net_win = F.max("top_net_win_eur").alias("top_net_win_eur")
    return (
        each_step(rtp.game_totals(players, "first_step", "last_step"), first, last)
        .groupBy(*WINDOW_KEY, "step")
        .agg(*rtp.summed_measures(), F.sum("players").alias("players"), top_net_win)
        .withColumn("window_end", step_start(col("step"), grain))
    )


def compute_hourly_scores(play: DataFrame, until: datetime, rule: RtpRule) -> DataFrame:
    """Compute ``rtp.score`` for the windows ending on each hour through ``until``."""
    return rtp.score(
        window_totals(play, rule.lengths, HOUR, last=to_step_index(until, HOUR)), rule
    )


def find_breaching_ticks(play: DataFrame, rule: RtpRule, last: datetime) -> DataFrame:
    """Return the breaching scores at each tick (``eval_ts``) of the buckets through ``last``."""
    totals = window_totals(
        play, rule.lengths, rule.bucket, to_step_index(last, rule.bucket)
    )
    breaches = rtp.score(totals, rule).filter("breaching")
    return schedule.expand_to_ticks(
        breaches, col("step"), rule.bucket, timedelta(0), rule.every
    )


def count_breaches(scores: DataFrame) -> DataFrame:
    """Count RTP breaches per game and window, including and excluding the top winner."""
    return scores.groupBy(*WINDOW_KEY).agg(
        expr("count(*) AS windows"),
        expr("count_if(judged) AS judged"),
        expr("count_if(judged AND rtp_raw_pct > threshold_pct) AS raw_breaches"),
        expr("count_if(breaching) AS ex_top_breaches"),
    )


def find_episodes(scores: DataFrame) -> DataFrame:
    """Return one row per run of consecutive breaching windows."""
    return (
        with_run_id(scores.filter("breaching"), WINDOW_KEY)
        .groupBy(*WINDOW_KEY, "run")
        .agg(
            F.min("window_end").alias("first_end"),
            F.max("window_end").alias("last_end"),
            count("*").cast("int").alias("windows"),
            F.max("rtp_raw_pct").alias("peak_rtp_pct"),
        )
        .drop("run")
    )


def gate_coverage(scores: DataFrame, rule: RtpRule) -> DataFrame:
    """Count, per game and window, how often each unmet minimum prevented evaluation."""

    def count_below_minimum(metric: str) -> Column:
        return count_if(col(metric) < rtp.gate_minimum(rule, metric))

    return scores.groupBy(*WINDOW_KEY).agg(
        count("*").alias("windows"),
        count_below_minimum("bet_eur").alias("short_stake"),
        count_below_minimum("players").alias("short_players"),
        count_below_minimum("actions").alias("short_actions"),
        count_if("judged").alias("judged"),
        count_if(rtp.meets_minimums(rule, "slot")).alias("judged_slot_minimums"),
    )


def fit_control_limits(
    play: DataFrame, fit_until: datetime, sigmas: float
) -> DataFrame:
    """Fit per-game control limits on the hours before ``fit_until`` and check the remaining hours against them.

    Hourly RTP variance is assumed to be inversely proportional to the action count, so low-volume hours get
    wider limits. The limit is null for games with fewer than two training hours.
    """
    game_window = Window.partitionBy(*GAME_KEY)
    is_training = col("step") < to_step_index(fit_until, HOUR)
    weight = when(is_training, col("actions"))
    rtp_pct = col("rtp_pct")
    expected = col("expected_rtp_pct")
    dof = count(weight).over(game_window) - 1
    return (
        step_totals(play, GAME_KEY, HOUR)
        .filter("bet_eur > 0 AND actions > 0")
        .withColumn("rtp_pct", percent(col("win_eur"), col("bet_eur")))
        .withColumn(
            "expected_rtp_pct",
            when(
                dof > 0,
                F.sum(weight * rtp_pct).over(game_window)
                / F.sum(weight).over(game_window),
            ),
        )
        .withColumn(
            "variance",
            try_divide(
                F.sum(weight * (rtp_pct - expected) ** 2).over(game_window), dof
            ),
        )
        .filter(~is_training)
        .select(
            *GAME_KEY,
            step_start(col("step"), HOUR).alias("hour_start"),
            "rtp_pct",
            "expected_rtp_pct",
            (expected + sigmas * sqrt(expr("variance / actions"))).alias("limit_pct"),
        )
        .withColumn("above_limit", expr("rtp_pct > limit_pct"))
    )
