"""Reconcile the rules' inputs against independent counts of the same betting activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when, zeroifnull

from pitboss.functions.clock import HOUR, truncate_timestamp, utc_day
from pitboss.functions.ratios import MONEY_TOTAL_TYPE, money_sum, percent, rounded_ratio
from pitboss.operators import volume
from pitboss.operators.bets import count_bets
from pitboss.operators.rollups import count_cells
from pitboss.settings import VolumeRule


def compare_rollup_to_feed(cells: DataFrame, bets: DataFrame) -> DataFrame:
    """Compare the rollup's distinct bet count to the exact count per feed and hour, with the percentage difference."""
    exact_counts = count_bets(
        bets, "feed", truncate_timestamp("created_at", HOUR).alias("hour_start")
    )
    rollup_counts = count_cells(
        cells, "feed", truncate_timestamp("minute_start", HOUR).alias("hour_start")
    )
    return (
        exact_counts.withColumnRenamed("bets", "raw_bets")
        .join(rollup_counts, ["feed", "hour_start"], "full")
        .selectExpr(
            "feed",
            "hour_start",
            "nvl(raw_bets, 0) AS raw_bets",
            "double(nvl(bets, 0)) AS rollup_bets",
        )
        .withColumn(
            "diff_pct", percent(expr("rollup_bets - raw_bets"), col("raw_bets"))
        )
    )


def compare_volume_variants(
    traffic: DataFrame, periods: volume.Periods, rule: VolumeRule
) -> DataFrame:
    """Compare the volume rule evaluated on row versions to the same rule on distinct bets, per series."""
    row_count_cols = ("cur_rows", "base_rows")
    cross_difference = expr(
        "double(cur_rows) * base_bets - double(cur_bets) * base_rows"
    )
    gap_pp = rounded_ratio(
        100 * rule.baseline_buckets * cross_difference,
        expr("double(base_rows) * base_bets"),
        4,
    )
    return (
        volume.with_total_row(volume.exact_counts(traffic, periods))
        .filter("base_bets > 0")
        .select(
            *volume.SERIES_KEY,
            volume.pct_of_baseline(rule, *row_count_cols).alias("raw_pct"),
            volume.pct_of_baseline(rule).alias("distinct_pct"),
            gap_pp.alias("gap_pp"),
            (
                volume.is_breaching(rule, *row_count_cols) == volume.is_breaching(rule)
            ).alias("verdicts_agree"),
        )
    )


def compare_play_to_ledger(play: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare stake and RTP per feed and day between the RTP rule's input and the ledger's non-promo, non-test rows."""

    def aggregate_daily(df: DataFrame, prefix: str) -> DataFrame:
        stake = money_sum("bet_eur")
        rtp_pct = when(stake > 0, percent(money_sum("win_eur"), stake))
        return df.groupBy("feed", "bet_day").agg(
            stake.alias(f"{prefix}_bet_eur"), rtp_pct.alias(f"{prefix}_rtp_pct")
        )

    def stake_or_zero(prefix: str) -> Column:
        return zeroifnull(f"{prefix}_bet_eur")

    detail_totals = aggregate_daily(
        play.withColumns({"feed": col("game_type"), "bet_day": utc_day("played_at")}),
        "detail",
    )
    ledger_totals = aggregate_daily(
        ledger.filter("NOT is_test AND NOT is_promo"), "ledger"
    )
    return detail_totals.join(ledger_totals, ["feed", "bet_day"], "full").select(
        "feed",
        "bet_day",
        "detail_bet_eur",
        "ledger_bet_eur",
        (stake_or_zero("detail") - stake_or_zero("ledger"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("bet_diff_eur"),
        "detail_rtp_pct",
        "ledger_rtp_pct",
        # The inner rounding removes floating-point error from the subtraction, so exact ties round correctly.
        expr("bround(bround(detail_rtp_pct - ledger_rtp_pct, 11), 4) AS rtp_diff_pp"),
    )
