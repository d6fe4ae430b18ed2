"""Forecast each game's bet count one hour ahead.

A 24-hour moving average underestimates evenings, overestimates mornings, and takes a day to respond to a
promotion. This model multiplies two components: *seasonality*, a game's typical share of daily bets at that
hour, and *level*, its recent seasonally adjusted volume. The level uses the shortest lookback window with a
minimum number of bets, so it responds quickly for high-volume games and smooths noise for low-volume ones.
Training estimates seasonality and selects, per game, the minimum bet count with the lowest forecast error.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    expr,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from pitboss.functions.clock import (
    HOUR,
    TimeRange,
    to_step_index,
    floor_step_index,
    step_start,
)
from pitboss.operators.bets import count_bets
from pitboss.operators.sliding import each_step
from pitboss.operators.volume import SERIES_KEY
from pitboss.session import materialize

_HOURS_PER_DAY = 24
_LOOK_BACK_HOURS = (1, 2, 3, 6, 12, 24)


@dataclass(frozen=True)
class ForecastModel:
    """Hyperparameters of the forecast model.

    ``level_bets`` lists the candidate minimum bet counts for estimating the level. A game's seasonality uses its
    feed's seasonality as a prior, with a weight of ``prior_bets`` bets. Hourly counts are capped at ``burst_factor``
    times the maximum of the previous 24 hours, plus ``burst_bets``. This keeps an isolated spike from distorting
    seasonality or level, while a sustained increase is tracked from its second hour.
    """

    level_bets: tuple[int, ...] = (10, 30, 100, 300, 1_000, 3_000)
    prior_bets: int = 2_400
    burst_factor: int = 3
    burst_bets: int = 30


def forecast_hours(
    traffic: DataFrame, train_until: datetime, hours: int, model: ForecastModel
) -> DataFrame:
    """Train on all hours before ``train_until`` and forecast each of the next ``hours`` one hour ahead.

    Each forecast includes ``actual_bets`` and the moving-average ``baseline_bets`` for comparison.
    """
    cutoff_step = to_step_index(train_until, HOUR)
    bets_in_range = traffic.filter(
        TimeRange(end=train_until + hours * HOUR).contains("created_at")
    )
    counts = count_bets(
        bets_in_range,
        col("feed").alias("game_type"),
        "game_id",
        floor_step_index("created_at", HOUR).alias("step"),
    )
    series = materialize(
        _cap_outliers(
            _fill_missing_hours(counts, cutoff_step, cutoff_step + hours), model
        )
    )
    complete_days = series.filter(
        col("step") < cutoff_step // _HOURS_PER_DAY * _HOURS_PER_DAY
    )
    candidates = _add_candidate_forecasts(
        series.join(
            _compute_seasonality(complete_days, model), [*SERIES_KEY, "hour_of_day"]
        ),
        model,
    )
    return (
        _select_best_candidate(candidates, cutoff_step, model)
        .filter(col("step") >= cutoff_step)
        .select(
            *SERIES_KEY,
            step_start(col("step"), HOUR).alias("hour_start"),
            "actual_bets",
            "baseline_bets",
            "forecast_bets",
        )
    )


def _fill_missing_hours(
    counts: DataFrame, cutoff_step: int, end_step: int
) -> DataFrame:
    """Zero-fill the hourly counts of games played before the cutoff, starting two days before their first bet."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("step")
    first_step = coalesce(
        lag("step").over(series_window) + 1, col("step") - 2 * _HOURS_PER_DAY
    )
    last_step = when(lead("step").over(series_window).isNull(), end_step - 1).otherwise(
        col("step")
    )
    return (
        counts.withColumns(
            {
                "first_played": F.min("step").over(series_window),
                "first_step": first_step,
                "last_step": last_step,
            }
        )
        .filter(col("first_played") < cutoff_step)
        .withColumnRenamed("step", "played")
        .transform(each_step)
        .selectExpr(
            *SERIES_KEY,
            "step",
            f"pmod(step, {_HOURS_PER_DAY}) AS hour_of_day",
            "if(step = played, bets, 0) AS bets",
        )
    )


def _cap_outliers(series: DataFrame, model: ForecastModel) -> DataFrame:
    """Cap ``bets`` at the model's outlier threshold, preserving the original count as ``actual_bets``."""
    trailing_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("step").rowsBetween(-_HOURS_PER_DAY, -1)
    )
    upper_bound = (
        model.burst_factor * F.max("bets").over(trailing_window) + model.burst_bets
    )
    return series.withColumns(
        {"actual_bets": col("bets"), "bets": least("bets", upper_bound)}
    )


def _compute_seasonality(complete_days: DataFrame, model: ForecastModel) -> DataFrame:
    """Estimate each game's share of daily bets per hour, shrinking low-volume games towards their feed's share."""

    def sum_bets_by(*keys: str) -> Column:
        return F.sum("bets").over(Window.partitionBy(*keys))

    feed_share = (sum_bets_by("game_type", "hour_of_day") + 1) / (
        sum_bets_by("game_type") + _HOURS_PER_DAY
    )
    seasonality = (col("bets") + model.prior_bets * feed_share) / (
        sum_bets_by(*SERIES_KEY) + model.prior_bets
    )
    bets_by_hour = complete_days.groupBy(*SERIES_KEY, "hour_of_day").agg(
        F.sum("bets").alias("bets")
    )
    return bets_by_hour.select(*SERIES_KEY, "hour_of_day", seasonality.alias("season"))


def _add_candidate_forecasts(series: DataFrame, model: ForecastModel) -> DataFrame:
    """Add the moving-average baseline and one forecast per ``level_bets`` value, using only earlier hours."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("step")
    rolling_cols = {
        "baseline_bets": avg("actual_bets").over(
            series_window.rowsBetween(-_HOURS_PER_DAY - 1, -2)
        )
    }
    for hours in _LOOK_BACK_HOURS:
        rolling_cols[f"bets_{hours}h"] = F.sum("bets").over(
            series_window.rowsBetween(-hours, -1)
        )
        rolling_cols[f"season_{hours}h"] = F.sum("season").over(
            series_window.rowsBetween(-hours, -1)
        )

    def build_forecast(min_bets: int) -> Column:
        *shorter_lookbacks, max_lookback = _LOOK_BACK_HOURS
        when_clauses = " ".join(
            f"WHEN bets_{hours}h >= {min_bets} THEN bets_{hours}h / season_{hours}h"
            for hours in shorter_lookbacks
        )
        return expr(
            f"season * CASE {when_clauses} ELSE bets_{max_lookback}h / season_{max_lookback}h END"
        )

    return series.withColumns(rolling_cols).withColumns(
        {
            f"forecast_{min_bets}": build_forecast(min_bets)
            for min_bets in model.level_bets
        }
    )


def _select_best_candidate(
    candidates: DataFrame, cutoff_step: int, model: ForecastModel
) -> DataFrame:
    """Add ``forecast_bets``: each game's candidate with the lowest total absolute error before the cutoff.

    Errors are summed as decimals, so the selection does not depend on summation order.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    scored_forecasts = []
    for min_bets in model.level_bets:
        error = expr(
            f"sum(if(step < {cutoff_step}, CAST(abs(forecast_{min_bets} - bets) AS decimal(28,6)), 0))"
        ).over(series_window)
        scored_forecasts.append(
            struct(
                error.alias("error"),
                lit(min_bets).alias("tie"),
                col(f"forecast_{min_bets}").alias("bets"),
            )
        )
    return candidates.withColumn(
        "forecast_bets", array_min(array(*scored_forecasts))["bets"]
    )
