"""Backtesting and analysis of the volume rule across all historical buckets."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from pitboss.functions.clock import (
    DAY,
    MICROSECOND,
    TimeRange,
    floor_datetime,
    to_step_index,
    floor_step_index,
    step_start,
)
from pitboss.operators import schedule, volume
from pitboss.operators.bets import count_bets
from pitboss.operators.rollups import count_new_bets_by_arrival
from pitboss.operators.sliding import (
    Contribution,
    each_step,
    sliding_totals,
    with_run_id,
)
from pitboss.operators.volume import SERIES_KEY
from pitboss.settings import VolumeRule


def bucket_counts(
    traffic: DataFrame,
    until: datetime,
    rule: VolumeRule,
    keys: Sequence[str] = ("feed", "game_id"),
) -> DataFrame:
    """Count exact distinct ``bets`` per key and bucket (``step``), for buckets that end by ``until``."""
    complete = traffic.filter(
        TimeRange(end=floor_datetime(until, rule.bucket)).contains("created_at")
    )
    return count_bets(
        complete, *keys, floor_step_index("created_at", rule.bucket).alias("step")
    )


def compute_counts_at_ticks(
    rollup: DataFrame, rule: VolumeRule, first: int, last: int
) -> DataFrame:
    """Compute ``cur_bets`` and ``base_bets`` per eligible series and tick (``eval_ts``), for steps ``first`` to ``last``.

    Each row of the minute rollup is included from its ``known_from`` tick onward.
    """

    def build_contribution(
        min_offset: int, max_offset: int, output_col: str
    ) -> Contribution:
        start, end = (
            f"(step + {offset + 1}) * {rule.bucket // rule.every} + {math.ceil(rule.lag / rule.every)}"
            for offset in (min_offset, max_offset + 1)
        )
        return Contribution(
            f"greatest({start}, known_from)", f"{end} - 1", {output_col: "bets"}
        )

    counts = count_new_bets_by_arrival(
        rollup,
        "feed",
        "game_id",
        floor_step_index("minute_start", rule.bucket).alias("step"),
    )
    intervals = sliding_totals(
        volume.with_total_row(counts, by=["step", "known_from"]),
        SERIES_KEY,
        build_contribution(0, 0, "cur_bets"),
        build_contribution(
            rule.gap // rule.bucket + 1, baseline_lookback_buckets(rule), "base_bets"
        ),
        combine=True,
    )
    ticks = each_step(intervals.filter(volume.is_judged(rule)), first, last)
    return ticks.withColumn("eval_ts", step_start(col("step"), rule.every))


def arrival_counts(traffic: DataFrame, rule: VolumeRule) -> DataFrame:
    """Count rows per feed, game, bucket and ``known_from``, the first bucket evaluated after they arrived."""
    step = floor_step_index("created_at", rule.bucket)
    next_eval_step = floor_step_index(
        col("synced_at") - lit(rule.lag + MICROSECOND), rule.bucket
    )
    keys = (
        "feed",
        "game_id",
        step.alias("step"),
        greatest(step, next_eval_step).alias("known_from"),
    )
    return traffic.groupBy(*keys).agg(F.count("*").alias("bets"))


def baseline_lookback_buckets(rule: VolumeRule) -> int:
    """Return the baseline lookback in buckets, including the gap."""
    return (rule.gap + rule.baseline) // rule.bucket


def _bucket_contributions(
    rule: VolumeRule,
    known_from: str,
    current: str = "cur_bets",
    base: str = "base_bets",
) -> tuple[Contribution, Contribution]:
    """Return a bucket's contributions to its own count and to later baselines, from bucket ``known_from`` onward."""
    first_baseline = f"greatest(step + {rule.gap // rule.bucket + 1}, {known_from})"
    last_baseline = f"step + {baseline_lookback_buckets(rule)}"
    return Contribution(known_from, "step", {current: "bets"}), Contribution(
        first_baseline, last_baseline, {base: "bets"}
    )


def _get_eligible_buckets(
    counts: DataFrame,
    keys: Sequence[str],
    rule: VolumeRule,
    last: int,
    first: int | None = None,
) -> DataFrame:
    """Return ``cur_bets`` and ``base_bets`` per key for buckets with a large enough baseline, including empty buckets.

    Counts with a ``known_from`` column are included only from that bucket onward.
    """
    known_from = "known_from" if "known_from" in counts.columns else "step"
    intervals = sliding_totals(counts, keys, *_bucket_contributions(rule, known_from))
    bucket_start = step_start(col("step"), rule.bucket).alias("bucket_start")
    eligible = each_step(intervals.filter(volume.is_judged(rule)), first, last)
    return eligible.select(*keys, "step", bucket_start, "cur_bets", "base_bets")


def score_buckets(
    counts: DataFrame, rule: VolumeRule, last: int, first: int | None = None
) -> DataFrame:
    """Score each game and the platform at every eligible bucket (``step``) from ``first`` through ``last``."""
    series = volume.with_total_row(
        counts, by=[name for name in ("step", "known_from") if name in counts.columns]
    )
    return volume.score(
        _get_eligible_buckets(series, SERIES_KEY, rule, last, first), rule
    )


def backtest(traffic: DataFrame, until: datetime, rule: VolumeRule) -> DataFrame:
    """Run ``score_buckets`` on exact distinct bet counts for all buckets that end by ``until``."""
    return score_buckets(
        bucket_counts(traffic, until, rule),
        rule,
        last=to_step_index(until, rule.bucket) - 1,
    )


def backtest_casinos(
    traffic: DataFrame, until: datetime, rule: VolumeRule
) -> DataFrame:
    """Backtest the rule for each casino, across all its games."""
    counts = bucket_counts(traffic, until, rule, ["wl_id"])
    return volume.score_casinos(
        _get_eligible_buckets(
            counts, ["wl_id"], rule, to_step_index(until, rule.bucket) - 1
        ),
        rule,
    )


def backtest_late_arrivals(
    traffic: DataFrame, until: datetime, rule: VolumeRule
) -> DataFrame:
    """Classify breaching buckets by whether they breach without late-arriving rows, with them, or in both cases."""
    on_time_cols = ("cur_seen", "base_seen")
    counts = volume.with_total_row(
        arrival_counts(traffic, rule), by=["step", "known_from"]
    )
    intervals = sliding_totals(
        counts,
        SERIES_KEY,
        *_bucket_contributions(rule, "known_from", *on_time_cols),
        *_bucket_contributions(rule, "step"),
    )
    initial_breach = volume.is_breaching(rule, *on_time_cols)
    final_breach = volume.is_breaching(rule)
    outcome = (
        when(initial_breach & final_breach, "confirmed")
        .when(initial_breach, "false alarm")
        .otherwise("missed")
    )
    breaches = intervals.filter(
        (initial_breach | final_breach) & ~volume.is_excluded(rule)
    )
    return each_step(breaches, last=to_step_index(until, rule.bucket) - 1).select(
        *SERIES_KEY,
        step_start(col("step"), rule.bucket).alias("bucket_start"),
        volume.pct_of_baseline(rule, *on_time_cols).alias("seen_pct"),
        volume.pct_of_baseline(rule).alias("final_pct"),
        outcome.alias("outcome"),
    )


def find_breaching_ticks(scores: DataFrame, rule: VolumeRule) -> DataFrame:
    """Expand breaching, non-excluded scores to one row per tick (``eval_ts``) that evaluates their bucket."""
    breaches = scores.filter(col("breaching") & ~volume.is_excluded(rule))
    return schedule.expand_to_ticks(
        breaches, col("step") + 1, rule.bucket, rule.lag, rule.every
    )


def _is_sustained(num_buckets: Column, rule: VolumeRule) -> Column:
    return num_buckets >= rule.pending / rule.bucket


def find_episodes(
    scores: DataFrame, rule: VolumeRule, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return one row per run of consecutive breaching buckets, flagged ``sustained`` if it spans the pending period."""
    return (
        with_run_id(scores.filter("breaching"), keys)
        .groupBy(*keys, "run")
        .agg(
            F.min("bucket_start").alias("started_at"),
            step_start(F.max("step") + 1, rule.bucket).alias("ended_at"),
            F.count("*").cast("int").alias("quarters"),
            F.min("pct_of_baseline").alias("lowest_pct"),
            _is_sustained(F.count("*"), rule).alias("sustained"),
        )
        .drop("run")
    )


def sweep_thresholds(
    scores: DataFrame, thresholds: Sequence[int], rule: VolumeRule
) -> DataFrame:
    """Count breaching buckets and sustained runs (``alert_windows``) per series and candidate threshold."""
    keys = (*SERIES_KEY, "trial_threshold_pct")
    trials = scores.withColumn(
        "trial_threshold_pct", explode(lit(list(thresholds)))
    ).withColumn("below", expr("pct_of_baseline < trial_threshold_pct"))
    runs = (
        with_run_id(trials, (*keys, "below"))
        .groupBy(*keys, "below", "run")
        .agg(
            F.count("*").alias("buckets"), F.min("pct_of_baseline").alias("lowest_pct")
        )
    )
    return runs.groupBy(*keys).agg(
        F.sum("buckets").alias("judged"),
        expr("sum(if(below, buckets, 0)) AS breaches"),
        count_if(col("below") & _is_sustained(col("buckets"), rule)).alias(
            "alert_windows"
        ),
        F.min("lowest_pct").alias("lowest_pct"),
    )


def outage_free_baseline(
    traffic: DataFrame, until: datetime, rule: VolumeRule
) -> DataFrame:
    """Compute mean bets per bucket for each game and day, before and after iteratively dropping breaching buckets.

    Each round drops every bucket below the threshold percentage of the mean, which raises the mean for the
    next round. Buckets are therefore dropped in ascending order, so one pass over a day's sorted counts (at
    most 96 with 15-minute buckets) computes all rounds.
    """
    buckets_per_day = DAY // rule.bucket
    num_buckets = expr(
        f"int(least({buckets_per_day}, {to_step_index(until, rule.bucket)} - day * {buckets_per_day}))"
    )
    daily_counts = (
        bucket_counts(traffic, until, rule)
        .groupBy("feed", "game_id", floor(col("step") / buckets_per_day).alias("day"))
        .agg(
            sort_array(collect_list("bets")).alias("busy"), F.sum("bets").alias("total")
        )
        .withColumn("buckets", num_buckets)
    )

    def make_state(
        total: Column,
        count: Column,
        round_total: Column,
        round_count: Column,
        rounds: Column,
    ) -> Column:
        fields = {
            "total": total,
            "kept": count,
            "round_total": round_total,
            "round_kept": round_count,
            "rounds": rounds,
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def update_state(acc: Column, bets: Column) -> Column:
        def is_below_threshold(total: Column, count: Column) -> Column:
            return bets * count * 100 < total * rule.game_threshold_pct

        remaining = (acc.total - bets, acc.kept - 1)
        return (
            when(
                is_below_threshold(acc.round_total, acc.round_kept),
                make_state(*remaining, acc.round_total, acc.round_kept, acc.rounds),
            )
            .when(
                is_below_threshold(acc.total, acc.kept),
                make_state(*remaining, acc.total, acc.kept, acc.rounds + 1),
            )
            .otherwise(acc)
        )

    sorted_counts = expr("concat(array_repeat(0L, buckets - size(busy)), busy)")
    initial_state = make_state(col("total"), col("buckets"), lit(0), lit(0), lit(0))
    return daily_counts.withColumn(
        "left", aggregate(sorted_counts, initial_state, update_state)
    ).selectExpr(
        "feed AS game_type",
        "game_id",
        "date_from_unix_date(int(day)) AS bet_day",
        "total / buckets AS plain_baseline",
        "try_divide(`left`.total, `left`.kept) AS clean_baseline",
        "int(buckets - `left`.kept) AS quarters_dropped",
        "int(`left`.rounds) AS rounds",
    )
