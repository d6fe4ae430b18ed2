"""Grid search over offsets and minimums for the return-to-player (RTP) rule, backtesting all candidates at once.

The historical data is unlabelled, so the search needs a proxy label that is independent of the candidates. It uses
*overpayments*: runs of consecutive clock hours in each of which the house lost money even excluding the top winner.
These hours do not overlap, so the game's other hours can be used to estimate how likely such a streak is by chance.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    log,
    row_number,
)

from pitboss.functions.clock import HOUR, to_step_index
from pitboss.operators import rtp
from pitboss.operators.rtp import GAME_KEY, WINDOW_KEY
from pitboss.operators.rtp_history import window_totals
from pitboss.operators.sliding import each_step, with_run_id
from pitboss.session import materialize
from pitboss.settings import RtpRule

_SINGLE_HOUR = "single hour"
_CANDIDATE_KEY = ["game_type", "window_label", "offset_shift_pp", "minimum_scale"]


@dataclass(frozen=True)
class SearchSpace:
    """Parameter grid, relative to the current rule, and the criteria for an overpayment.

    A streak counts only if at most ``lucky_streaks`` of that length are expected by chance over the game's history.
    """

    offset_shifts_pp: tuple[float, ...] = (
        -9.0,
        -6.0,
        -3.0,
        0.0,
        3.0,
        6.0,
        10.0,
        15.0,
        25.0,
        40.0,
    )
    minimum_scales: tuple[float, ...] = (
        0.01,
        0.02,
        0.05,
        0.1,
        0.25,
        0.5,
        1.0,
        2.0,
        4.0,
    )
    overpaid_above_pct: float = 100.0
    overpaid_hours: int = 3
    lucky_streaks: float = 0.02


def search_settings(
    play: DataFrame, until: datetime, rule: RtpRule, space: SearchSpace
) -> DataFrame:
    """Backtest every candidate for every feed and window; ``rank`` 1 is the recommended candidate.

    ``score`` is the harmonic mean of recall (share of overpayments that raised an alert), precision (share of alerts
    that overlap an overpayment) and coverage (share of windows evaluated, averaged over games). The harmonic mean
    prevents sacrificing one metric for the others. Ties go to the candidate closest to the current rule.

    The input is aggregated to window totals once, and all candidates are evaluated on those totals.
    """
    lengths = {**rule.lengths, _SINGLE_HOUR: HOUR}
    totals = materialize(
        rtp.with_rtp(
            window_totals(play, lengths, HOUR, last=to_step_index(until, HOUR))
        )
    )
    is_single_hour = col("window_label") == _SINGLE_HOUR
    windows = totals.filter(~is_single_hour)
    overlaps = _find_overlapping_windows(
        _find_overpayments(totals.filter(is_single_hour), space), rule
    )
    results = _count_alerts(windows, overlaps, rule, space).join(
        _count_detections(windows, overlaps, rule, space), _CANDIDATE_KEY, "left"
    )
    return _rank_candidates(results.fillna(0, ["overpayments", "caught"]), rule)


def _find_overpayments(hourly_totals: DataFrame, space: SearchSpace) -> DataFrame:
    """Return one row per overpayment, with the end steps of its first and last hours."""
    game_window = Window.partitionBy(*GAME_KEY)
    is_overpaid = col("rtp_ex_top_pct") > space.overpaid_above_pct
    with_counts = hourly_totals.withColumns(
        {
            "played": count("*").over(game_window),
            "overpaid": count_if(is_overpaid).over(game_window),
        }
    )
    expected_streaks = expr(
        "played * pow((overpaid - streak + 1) / (played - streak + 2), streak)"
    )
    return (
        with_run_id(with_counts.filter(is_overpaid), GAME_KEY)
        .groupBy(*GAME_KEY, "run", "played", "overpaid")
        .agg(
            F.min("step").alias("first_hour"),
            F.max("step").alias("last_hour"),
            count("*").alias("streak"),
        )
        .filter(
            (col("streak") >= space.overpaid_hours)
            & (expected_streaks <= space.lucky_streaks)
        )
    )


def _find_overlapping_windows(overpayments: DataFrame, rule: RtpRule) -> DataFrame:
    """Return the windows that overlap each overpayment."""
    width = rtp.window_setting(rule, lambda window: window.hours)
    intervals = overpayments.withColumn(
        "window_label", explode(lit(list(rule.lengths)))
    ).withColumns(
        {"first_step": col("first_hour"), "last_step": col("last_hour") + width - 1}
    )
    return each_step(intervals).select(*WINDOW_KEY, "step", "first_hour")


def _evaluate_candidates(
    windows: DataFrame, rule: RtpRule, space: SearchSpace
) -> DataFrame:
    """Explode each window into one row per candidate and add that candidate's ``judged`` and ``alert`` flags."""
    threshold = rtp.window_setting(
        rule, lambda window: rule.target_pct + window.offset_pp
    ) + col("offset_shift_pp")
    is_eligible = rtp.meets_minimums(rule, scale=col("minimum_scale"))
    return (
        windows.withColumn(
            "offset_shift_pp", explode(lit(list(map(float, space.offset_shifts_pp))))
        )
        .withColumn(
            "minimum_scale", explode(lit(list(map(float, space.minimum_scales))))
        )
        .withColumns(
            {
                "judged": is_eligible,
                "alert": is_eligible & (col("rtp_ex_top_pct") > threshold),
            }
        )
    )


def _count_alerts(
    windows: DataFrame, overlaps: DataFrame, rule: RtpRule, space: SearchSpace
) -> DataFrame:
    overpayment_windows = overlaps.selectExpr(
        *WINDOW_KEY, "step", "true AS explained"
    ).distinct()
    return (
        _evaluate_candidates(
            windows.join(overpayment_windows, [*WINDOW_KEY, "step"], "left"),
            rule,
            space,
        )
        .groupBy(*_CANDIDATE_KEY, "game_id")
        .agg(
            expr("count_if(alert) AS alerts"),
            expr("count_if(alert AND explained IS NULL) AS chance_alerts"),
            expr("CAST(count_if(judged) / count(*) AS decimal(9,8)) AS coverage"),
        )
        .groupBy(*_CANDIDATE_KEY)
        .agg(
            expr("sum(alerts) AS alerts"),
            expr("sum(chance_alerts) AS chance_alerts"),
            expr("count(*) AS games"),
            expr("count_if(coverage > 0) AS games_judged"),
            expr("double(avg(coverage)) AS coverage"),
        )
    )


def _count_detections(
    windows: DataFrame, overlaps: DataFrame, rule: RtpRule, space: SearchSpace
) -> DataFrame:
    return (
        _evaluate_candidates(windows.join(overlaps, [*WINDOW_KEY, "step"]), rule, space)
        .groupBy(*_CANDIDATE_KEY, "game_id", "first_hour")
        .agg(expr("bool_or(alert) AS caught"))
        .groupBy(*_CANDIDATE_KEY)
        .agg(expr("count(*) AS overpayments"), expr("count_if(caught) AS caught"))
    )


def _rank_candidates(results: DataFrame, rule: RtpRule) -> DataFrame:
    metrics = (
        "nvl(try_divide(caught, overpayments), 1)",
        "1 - nvl(try_divide(chance_alerts, alerts), 0)",
        "coverage",
    )
    harmonic_mean = expr(
        f"nvl(3 / ({' + '.join(f'try_divide(1, {metric})' for metric in metrics)}), 0)"
    )
    rank_window = Window.partitionBy("game_type", "window_label").orderBy(
        desc("score"),
        F.abs(log("minimum_scale")),
        F.abs("offset_shift_pp"),
        "minimum_scale",
        "offset_shift_pp",
    )
    scale = col("minimum_scale")
    return results.withColumn("score", harmonic_mean).select(
        "game_type",
        "window_label",
        (
            rtp.window_setting(rule, lambda window: window.offset_pp)
            + col("offset_shift_pp")
        ).alias("offset_pp"),
        (rtp.gate_minimum(rule, "bet_eur") * scale).alias("min_bet_eur"),
        ceil(rtp.gate_minimum(rule, "players") * scale).alias("min_players"),
        ceil(rtp.gate_minimum(rule, "actions") * scale).alias("min_actions"),
        expr("offset_shift_pp = 0 AND minimum_scale = 1 AS is_current"),
        "overpayments",
        "caught",
        "alerts",
        "chance_alerts",
        "games",
        "games_judged",
        "coverage",
        "score",
        row_number().over(rank_window).alias("rank"),
    )
