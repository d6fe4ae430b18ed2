"""Backtest the inactivity rule at every historical tick, and find the gaps in each game's activity.

Bets are bucketed into *slices* the size of the rule's evaluation interval, offset by its lag, so that the
window of the tick at step ``t`` ends exactly where slice ``t`` begins.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lead,
    lit,
    when,
)

from pitboss.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    add_seconds,
    timestamp_literal,
    minutes_between,
    floor_step_index,
    step_start,
    truncate_timestamp,
    utc_day,
)
from pitboss.operators.dimensions import exclude_games, filter_to_catalog
from pitboss.operators.inactivity import expected_bets
from pitboss.operators.lifecycle import active_days, lifecycle_stage
from pitboss.operators.rollups import count_new_bets_by_arrival
from pitboss.operators.sliding import (
    Contribution,
    each_step,
    sliding_totals,
    with_chain_start,
)
from pitboss.operators.versions import BET_KEY
from pitboss.settings import InactivityRule


def _slice_index(timestamp_col: str, rule: InactivityRule) -> Column:
    return floor_step_index(col(timestamp_col) + lit(rule.lag), rule.every).alias(
        "slice"
    )


def exact_slice_counts(traffic: DataFrame, rule: InactivityRule) -> DataFrame:
    """Count distinct ``bets`` per game, feed and slice, split by the ``next_slice`` in which they reappear.

    Versions of a bet may have different timestamps. Tracking its next occurrence lets a sliding window
    still count it only once.
    """
    bet_window = Window.partitionBy(*BET_KEY, "game_id").orderBy("slice")
    return (
        traffic.select("game_id", *BET_KEY, _slice_index("created_at", rule))
        .distinct()
        .withColumn("next_slice", lead("slice").over(bet_window))
        .groupBy("game_id", "feed", "slice", "next_slice")
        .agg(count("*").alias("bets"), col("slice").alias("known_from"))
    )


def rollup_slice_counts(cells: DataFrame, rule: InactivityRule) -> DataFrame:
    """Compute slice counts from rollup cells that have a ``known_from`` tick.

    A bet is counted in every slice that contains a version of it.
    """
    counts = count_new_bets_by_arrival(
        cells, "game_id", "feed", _slice_index("minute_start", rule)
    )
    return counts.withColumn("next_slice", lit(None).cast("long"))


def coverage(bets: DataFrame, rule: InactivityRule) -> DataFrame:
    """Return one row with the timestamps from which the rule has 1, 2, ... full days of history.

    Expects bets with a ``minute_start`` column. If ``arrived_by`` is present, a bet only counts as history from then on.
    """
    arrival_col = "arrived_by" if "arrived_by" in bets.columns else "minute_start"
    offsets = {
        f"days_{days}": days * DAY + rule.window + rule.lag
        for days in range(1, rule.history_days + 1)
    }
    start_times = {
        name: add_seconds("minute_start", lit(offset // SECOND))
        for name, offset in offsets.items()
    }
    return bets.agg(
        *(
            F.min(greatest(start, arrival_col)).alias(name)
            for name, start in start_times.items()
        )
    )


def find_inactive_ticks(
    slice_counts: DataFrame,
    history_coverage: DataFrame,
    games: DataFrame,
    daily_counts: DataFrame,
    rule: InactivityRule,
    last: int,
    first: int | None = None,
) -> DataFrame:
    """Evaluate the rule at each tick (``eval_ts``) from step ``first`` through ``last``.

    ``history_coverage`` is the row returned by ``coverage``. Each tick ignores a game's active days after its own date.
    """
    tick_time = step_start(col("step"), rule.every)
    inactive_ticks = (
        each_step(
            _find_inactive_intervals(
                exclude_games(slice_counts, rule.excluded_games), rule
            ),
            first,
            last,
        )
        .withColumns(
            {
                "eval_ts": tick_time,
                "today": utc_day(tick_time),
                "moments": history_coverage.select(array("*")).scalar(),
            }
        )
        .withColumn(
            "covered_days",
            sum(
                expr(f"int(moments[{day}] <= eval_ts)")
                for day in range(rule.history_days)
            ),
        )
        .withColumn("earlier", expr("slice(earlier, 1, covered_days)"))
        .withColumns(
            {
                "busy_days": expr(
                    f"size(filter(earlier, bets -> bets >= {rule.busy_bets}))"
                ),
                "history_bets": expr(
                    "aggregate(earlier, 0L, (total, bets) -> total + bets)"
                ),
            }
        )
    )
    return (
        _with_lifecycle(
            inactive_ticks, filter_to_catalog(active_days(daily_counts), games), rule
        )
        .select(
            "game_id",
            "game_type",
            "lifecycle",
            "eval_ts",
            expected_bets(rule).alias("expected_bets"),
        )
        .filter("expected_bets IS NOT NULL")
    )


def _find_inactive_intervals(
    slice_counts: DataFrame, rule: InactivityRule
) -> DataFrame:
    """Find the tick intervals in which a game has no bets in the window but had ``day_bets`` in the preceding day.

    ``earlier`` holds the game's bet count for the same window on each day of history.
    """
    window_steps = rule.window // rule.every
    day_steps = DAY // rule.every

    def build_contribution(length: int, offset: int, **amounts: str) -> Contribution:
        last = f"least(slice + {length}, next_slice) + {offset}"
        return Contribution(
            f"greatest(slice + {offset + 1}, known_from)", last, amounts
        )

    window_cols = [f"bets_{days_ago}" for days_ago in range(rule.history_days + 1)]
    contributions = (
        build_contribution(window_steps, days_ago * day_steps, **{name: "bets"})
        for days_ago, name in enumerate(window_cols)
    )
    preceding_day = build_contribution(
        day_steps, window_steps, day_bets="bets", live_bets="if(feed = 'live', bets, 0)"
    )
    return (
        sliding_totals(
            slice_counts, ["game_id"], preceding_day, *contributions, combine=True
        )
        .filter(f"{window_cols[0]} = 0 AND day_bets > 0")
        .withColumns(
            {
                "game_type": expr("if(live_bets > 0, 'live', 'slot')"),
                "earlier": array(*window_cols[1:]),
            }
        )
    )


def _with_lifecycle(
    ticks: DataFrame, daily_counts: DataFrame, rule: InactivityRule
) -> DataFrame:
    """Filter to ticks on or after each game's launch day, and add the game's ``lifecycle`` stage on the tick's date."""
    launch_dates = daily_counts.groupBy("game_id").agg(
        F.min("bet_day").alias("first_bet_day")
    )
    previous_day_counts = daily_counts.selectExpr(
        "game_id", "date_add(bet_day, 1) AS today", "bets AS bets_yesterday"
    )
    return (
        ticks.join(launch_dates, "game_id")
        .filter("first_bet_day <= today")
        .join(previous_day_counts, ["game_id", "today"], "left")
        .withColumn("lifecycle", lifecycle_stage(col("today"), rule))
    )


def find_activity_sessions(traffic: DataFrame, min_gap: timedelta) -> DataFrame:
    """Sessionise each game's traffic (``busy_from`` to ``silent_from``). Gaps under ``min_gap`` do not end a session.

    Timestamps are truncated to the minute first, so each task emits one row per game and minute regardless of volume.
    """
    session_window = F.session_window("minute", f"{min_gap // MINUTE} minutes")
    return (
        traffic.withColumn("minute", truncate_timestamp("created_at", MINUTE))
        .groupBy("game_id", session_window)
        .agg(
            F.min("minute").alias("busy_from"),
            (F.max("minute") + lit(MINUTE)).alias("silent_from"),
        )
        .drop("session_window")
    )


def merge_sessions(sessions: DataFrame, min_gap: timedelta) -> DataFrame:
    """Merge a game's sessions that overlap or are less than ``min_gap`` apart."""
    padded_end = col("silent_from") + lit(min_gap - MINUTE)
    longest_per_start = sessions.groupBy("game_id", "busy_from").agg(
        F.max("silent_from").alias("silent_from")
    )
    chained = with_chain_start(
        longest_per_start.withColumn("reach", padded_end),
        ["game_id"],
        "busy_from",
        "reach",
    )
    grouped = chained.groupBy("game_id", col("chain_start").alias("busy_from"))
    return grouped.agg(F.max("silent_from").alias("silent_from"))


def with_resumed_at(sessions: DataFrame) -> DataFrame:
    """Add ``resumed_at``, the start of the game's next session, or null for its last session."""
    return sessions.withColumn(
        "resumed_at",
        lead("busy_from").over(Window.partitionBy("game_id").orderBy("busy_from")),
    )


def silences(sessions: DataFrame, as_of: datetime, min_gap: timedelta) -> DataFrame:
    """Return the inactivity gap after each session as known at ``as_of``. Ongoing gaps are measured up to that time."""
    resumed_at = when(col("resumed_at") < timestamp_literal(as_of), col("resumed_at"))
    gap_minutes = minutes_between(
        "silent_from", coalesce(resumed_at, timestamp_literal(as_of))
    )
    return sessions.filter(gap_minutes >= min_gap // MINUTE).select(
        "game_id",
        "silent_from",
        resumed_at.alias("resumed_at"),
        gap_minutes.alias("silent_minutes"),
    )
