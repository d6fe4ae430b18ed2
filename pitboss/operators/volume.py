"""Point-in-time evaluation of the volume rule, which detects drops in bet volume for a game, casino or the platform."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, expr, row_number, when

from pitboss.functions.clock import TimeRange, latest_complete_window
from pitboss.functions.ratios import percent, rounded_ratio
from pitboss.functions.text import format_number_label
from pitboss.operators.dimensions import game_id_in, with_game_name
from pitboss.operators.frames import worst_first
from pitboss.operators.rollups import merge_by_quarter_hour, count_cells, distinct_bets
from pitboss.operators.versions import BET_KEY
from pitboss.settings import VolumeRule

SERIES_KEY = ("game_type", "game_id")

# Labels for the platform total series.
TOTAL_TYPE = "all"
TOTAL_ID = "ALL_GAMES"
TOTAL_NAME = "All games (platform total)"


class Periods(NamedTuple):
    """The bucket being evaluated and its baseline period."""

    current: TimeRange
    baseline: TimeRange

    @property
    def extent(self) -> TimeRange:
        return TimeRange(self.baseline.start, self.current.end)


def periods_at(as_of: datetime, rule: VolumeRule) -> Periods:
    current = latest_complete_window(as_of, rule.bucket, rule.lag, rule.bucket)
    baseline_end = current.start - rule.gap
    return Periods(current, TimeRange(baseline_end - rule.baseline, baseline_end))


def row_counts(
    traffic: DataFrame, periods: Periods, keys: Sequence[str] = ("feed", "game_id")
) -> DataFrame:
    """Compute ``cur_bets`` and ``base_bets`` per key in one scan, counting every row version."""
    return (
        traffic.filter(periods.extent.contains("created_at"))
        .groupBy(*keys)
        .agg(
            count_if(periods.current.contains("created_at")).alias("cur_bets"),
            count_if(periods.baseline.contains("created_at")).alias("base_bets"),
        )
    )


def exact_counts(
    traffic: DataFrame, periods: Periods, keys: Sequence[str] = ("feed", "game_id")
) -> DataFrame:
    """Count exact distinct bets (``cur_bets``, ``base_bets``) and rows (``cur_rows``, ``base_rows``) per key."""
    per_bet = row_counts(traffic, periods, list(dict.fromkeys((*keys, *BET_KEY))))
    return per_bet.groupBy(*keys).agg(
        expr("sum(cur_bets) AS cur_rows"),
        expr("sum(base_bets) AS base_rows"),
        expr("count_if(cur_bets > 0) AS cur_bets"),
        expr("count_if(base_bets > 0) AS base_bets"),
    )


def rollup_counts(
    rollup: DataFrame, periods: Periods, keys: Sequence[str] = ("feed", "game_id")
) -> DataFrame:
    """Count distinct bets (``cur_bets``, ``base_bets``) per key from the minute rollup."""
    is_current, is_baseline = (period.contains("minute_start") for period in periods)
    in_periods = rollup.filter(
        periods.extent.contains("minute_start") & (is_current | is_baseline)
    )
    return (
        merge_by_quarter_hour(in_periods, *keys, is_current.alias("is_current"))
        .groupBy(*keys)
        .agg(
            distinct_bets(col("is_current")).alias("cur_bets"),
            distinct_bets(~col("is_current")).alias("base_bets"),
        )
    )


def with_baseline(current_rollup: DataFrame, baseline: DataFrame) -> DataFrame:
    """Count ``cur_bets`` per feed and game from the current bucket's rollup and join the precomputed baseline."""
    current = count_cells(current_rollup, "feed", "game_id").withColumnRenamed(
        "bets", "cur_bets"
    )
    return current.join(
        baseline.withColumnRenamed("bets", "base_bets"), ["feed", "game_id"], "full"
    ).fillna(0)


def with_total_row(
    counts: DataFrame, by: Sequence[str] = (), merge: str = "sum"
) -> DataFrame:
    """Convert rows keyed by feed, game and ``by`` into series, and add the platform total series.

    The aggregate function ``merge`` is applied to all other columns.
    """
    measures = [name for name in counts.columns if name not in ("feed", "game_id", *by)]
    grouped = counts.groupingSets(
        [["feed", "game_id", *by], list(by)], "feed", "game_id", *by
    )
    return grouped.agg(
        *(expr(f"{merge}({name}) AS {name}") for name in measures)
    ).selectExpr(
        f"coalesce(feed, '{TOTAL_TYPE}') AS game_type",
        f"coalesce(game_id, '{TOTAL_ID}') AS game_id",
        *by,
        *measures,
    )


def is_total() -> Column:
    return col("game_type") == TOTAL_TYPE


def is_excluded(rule: VolumeRule) -> Column:
    return game_id_in(rule.excluded_games) & ~is_total()


def pct_of_baseline(
    rule: VolumeRule, current: str = "cur_bets", base: str = "base_bets"
) -> Column:
    """Return the current count as an unrounded percentage of the baseline's average count per bucket."""
    return percent(col(current) * rule.baseline_buckets, col(base))


def is_judged(rule: VolumeRule, base: str = "base_bets") -> Column:
    """Check whether the baseline has enough bets for a low count to be significant."""
    return col(base) >= max(rule.min_baseline_bets * rule.baseline_buckets, 1)


def is_breaching(
    rule: VolumeRule, current: str = "cur_bets", base: str = "base_bets"
) -> Column:
    threshold = when(is_total(), rule.total_threshold_pct).otherwise(
        rule.game_threshold_pct
    )
    return is_judged(rule, base) & (pct_of_baseline(rule, current, base) < threshold)


def score(series: DataFrame, rule: VolumeRule) -> DataFrame:
    """Add the unrounded ``pct_of_baseline`` and the ``breaching`` flag."""
    return series.withColumns(
        {"pct_of_baseline": pct_of_baseline(rule), "breaching": is_breaching(rule)}
    )


def label_breaches(
    series: DataFrame, game_names: DataFrame, rule: VolumeRule, *extra_cols: str
) -> DataFrame:
    """Return the breaching, non-excluded series with their alert labels and values."""
    is_total_row = is_total()
    threshold = when(
        is_total_row, format_number_label(rule.total_threshold_pct)
    ).otherwise(format_number_label(rule.game_threshold_pct))
    rounded_pct = rounded_ratio(
        col("cur_bets") * (100 * rule.baseline_buckets), col("base_bets"), 1
    )
    return with_game_name(
        series.filter(is_breaching(rule) & ~is_excluded(rule)), game_names
    ).select(
        *extra_cols,
        "game_id",
        when(is_total_row, TOTAL_NAME).otherwise(col("game_name")).alias("game_name"),
        "game_type",
        threshold.alias("threshold_pct"),
        rounded_pct.alias("pct_of_baseline"),
    )


def volume_drops(
    counts: DataFrame, game_names: DataFrame, rule: VolumeRule
) -> DataFrame:
    """Build the alert frame from counts per feed and game, worst drop first."""
    alerts = label_breaches(with_total_row(counts), game_names, rule)
    return worst_first(
        alerts, asc("pct_of_baseline"), ["game_id", "game_type"], rule.max_alerts
    )


def score_casinos(counts: DataFrame, rule: VolumeRule) -> DataFrame:
    """Score per-casino counts like ``score``, using the casino threshold."""
    pct = pct_of_baseline(rule)
    breaching = is_judged(rule) & (pct < rule.casino_threshold_pct)
    return counts.filter("base_bets > 0").withColumns(
        {"pct_of_baseline": pct, "breaching": breaching}
    )


def shortfall_by_casino(
    traffic: DataFrame, periods: Periods, rule: VolumeRule
) -> DataFrame:
    """Return the casinos below their baseline for each game, ranked by shortfall in bet count."""
    shortfall = expr(f"base_bets - {rule.baseline_buckets} * cur_bets")
    game_window = Window.partitionBy("feed", "game_id")
    return (
        exact_counts(traffic, periods, ["feed", "game_id", "wl_id"])
        .filter(shortfall > 0)
        .select(
            col("feed").alias("game_type"),
            "game_id",
            "wl_id",
            "cur_bets",
            "base_bets",
            (shortfall / rule.baseline_buckets).alias("lost_bets"),
            percent(shortfall, F.sum(shortfall).over(game_window)).alias(
                "loss_share_pct"
            ),
            row_number()
            .over(game_window.orderBy(shortfall.desc(), "wl_id"))
            .alias("loss_rank"),
        )
    )
