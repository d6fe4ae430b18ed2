"""Jobs for the volume rule, which detects outages of a game, a casino or the whole platform."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pitboss.functions.clock import HOUR, floor_datetime
from pitboss.operators import schedule, volume, volume_history
from pitboss.operators.forecast import ForecastModel, forecast_hours
from pitboss.plans import rules
from pitboss.plans.defaults import AS_OF, SETTINGS, UNTIL
from pitboss.plans.inputs import Inputs
from pitboss.session import scratch_dir
from pitboss.settings import Settings
from pitboss.stores.history import store_history


def volume_drop_raw(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    settings: Settings = SETTINGS,
    feed_dir: str | None = None,
) -> DataFrame:
    """Detect game and platform volume drops against the 24-hour average, using raw feed row counts.

    Compares the last complete 15-minute bucket with the average bucket of the 24 hours ending an hour before it.
    Returns one row per breaching series, largest drop first, so an empty result means no breaches. This variant
    needs no rollup, but scans a day of raw rows and does not deduplicate bet versions.
    """
    inputs = Inputs(spark, data_dir, feed_dir=feed_dir)
    rule = settings.volume
    periods = volume.periods_at(as_of, rule)
    counts = volume.row_counts(inputs.traffic(periods.extent), periods)
    return volume.volume_drops(counts, inputs["game_names"], rule)


def volume_drop_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    settings: Settings = SETTINGS,
    rollup_dir: str | None = None,
) -> DataFrame:
    """Detect game and platform volume drops against the 24-hour average, using distinct bets in the minute rollup.

    Uses the same rule and output schema as ``volume_drop_raw``. Prefer this variant for scheduled runs: given
    ``rollup_dir``, it does not read the feeds. Without it, the full rollup is built and written first.
    """
    return rules.volume_drops(
        Inputs(spark, data_dir, rollup_dir=rollup_dir), as_of, settings.volume
    )


def casino_volume_drop(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF + 3 * HOUR,
    settings: Settings = SETTINGS,
    rollup_dir: str | None = None,
) -> DataFrame:
    """Compare each casino's volume with its own 24-hour average to detect the outage of a single integration.

    Returns one row per casino with bets in the baseline period, across both feeds and all games, including healthy
    casinos. Counts come from the minute rollup; ``breaching`` flags the casinos that breach the rule.
    """
    periods = volume.periods_at(as_of, settings.volume)
    rollup = Inputs(spark, data_dir, rollup_dir=rollup_dir).traffic_cells(
        periods.extent
    )
    scores = volume.score_casinos(
        volume.rollup_counts(rollup, periods, ["wl_id"]), settings.volume
    )
    return scores.withColumns(
        {column: scores[column].cast("double") for column in ("cur_bets", "base_bets")}
    )


def casino_volume_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = UNTIL,
    settings: Settings = SETTINGS,
) -> DataFrame:
    """Find historical low-volume episodes per casino, to show how noisy the per-casino alert would have been.

    Returns one row per casino and run of consecutive breaching buckets, with the columns of ``volume_drop_episodes``.
    """
    scores = volume_history.backtest_casinos(
        Inputs(spark, data_dir).traffic(), until, settings.volume
    )
    return volume_history.find_episodes(scores, settings.volume, ["wl_id"])


def volume_drop_by_casino(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    settings: Settings = SETTINGS,
) -> DataFrame:
    """Break down each game's volume drop by casino, to show whether one casino disabled it or all are affected.

    Returns one row per game and casino that is below its own baseline, with ``lost_bets``, their share of the
    game's total shortfall, and their rank. Uses exact distinct bet counts.
    """
    periods = volume.periods_at(as_of, settings.volume)
    return volume.shortfall_by_casino(
        Inputs(spark, data_dir).traffic(periods.extent), periods, settings.volume
    )


def backtest_volume_drop(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = UNTIL,
    settings: Settings = SETTINGS,
) -> DataFrame:
    """Backtest the volume rule for every game and the platform over all historical 15-minute buckets.

    Returns one row per series and bucket that meets the minimum baseline, including buckets with no bets. Uses
    exact distinct bet counts. Games excluded from alerting are also scored, and flagged as ``excluded``.
    """
    scores = volume_history.backtest(
        Inputs(spark, data_dir).traffic(), until, settings.volume
    )
    return scores.withColumn("excluded", volume.is_excluded(settings.volume)).drop(
        "step"
    )


def volume_drop_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = UNTIL,
    settings: Settings = SETTINGS,
) -> DataFrame:
    """Find historical low-volume episodes and flag the sustained ones.

    Returns one row per series and run of consecutive breaching buckets, with its lowest percentage of baseline. An
    episode is ``sustained`` if it spans the rule's pending period.
    """
    scores = volume_history.backtest(
        Inputs(spark, data_dir).traffic(), until, settings.volume
    )
    return volume_history.find_episodes(scores, settings.volume)


def volume_drop_hindsight(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = UNTIL,
    settings: Settings = SETTINGS,
) -> DataFrame:
    """Distinguish real volume drops from those caused by late-arriving data.

    Each bucket is evaluated twice on raw rows: on those that had arrived by its deadline (``seen_pct``) and on all
    rows (``final_pct``). Returns one row per series and bucket that breaches in either case, labelled ``confirmed``,
    ``false alarm`` or ``missed``. Frequent false alarms call for more ingestion slack or lower replication lag.
    """
    return volume_history.backtest_late_arrivals(
        Inputs(spark, data_dir).traffic(), until, settings.volume
    )


def volume_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = UNTIL,
    settings: Settings = SETTINGS,
    trials: Sequence[int] = (10, 25, 50, 75),
) -> DataFrame:
    """Report how often each series would have alerted at each trial threshold, and its lowest percentage of baseline.

    Returns one row per series and trial threshold, counting the buckets evaluated (``judged``), the ``breaches``
    among them, and the ``alert_windows``, which are runs of breaches long enough to fire.
    """
    scores = volume_history.backtest(
        Inputs(spark, data_dir).traffic(), until, settings.volume
    )
    return volume_history.sweep_thresholds(scores, trials, settings.volume)


def volume_drop_alerting(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = UNTIL,
    settings: Settings = SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Replay the volume rule on its schedule, and store the alerts that fired and resolved.

    Returns one row per event. A series fires once it has breached at every tick for the pending period, and
    resolves at the first non-breaching tick.
    """
    rule = settings.volume
    scores = volume_history.backtest(Inputs(spark, data_dir).traffic(), until, rule)
    ticks = volume_history.find_breaching_ticks(scores, rule)
    events = schedule.build_alert_history(
        ticks, volume.SERIES_KEY, "pct_of_baseline", rule.every, rule.pending, until
    )
    return store_history(events, out_dir or scratch_dir(spark, "volume_alerts"))


def outage_free_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = UNTIL,
    settings: Settings = SETTINGS,
) -> DataFrame:
    """Compute each game's daily average bets per 15-minute bucket, with and without outage buckets.

    Returns one row per feed, game and day. Excluding breaching buckets raises the average, which can expose more
    breaches, so the filter is applied iteratively until none remain.
    """
    return volume_history.outage_free_baseline(
        Inputs(spark, data_dir).traffic(), until, settings.volume
    )


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = UNTIL,
    hours: int = 24,
    model: ForecastModel = ForecastModel(),
) -> DataFrame:
    """Forecast each game's bets one hour ahead over the last ``hours``, using a model trained on earlier data.

    Returns one row per feed, game and hour, with ``forecast_bets``, ``actual_bets`` and the flat
    ``baseline_bets`` that the volume rule uses, so that the two predictions can be compared.
    """
    return forecast_hours(
        Inputs(spark, data_dir).traffic(),
        floor_datetime(until, HOUR) - hours * HOUR,
        hours,
        model,
    )
