"""Jobs that reconcile the rules' inputs against independent counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pitboss.functions.clock import TimeRange
from pitboss.operators import arrivals, reconcile, volume
from pitboss.operators.bets import bet_rows
from pitboss.plans.defaults import AS_OF, SETTINGS
from pitboss.plans.inputs import Inputs
from pitboss.settings import Settings
from pitboss.stores.minute_rollup import MinuteRollup


def _load_or_build_rollup(
    inputs: Inputs, rollup_dir: str | None, as_of: datetime
) -> MinuteRollup:
    """Load the rollup at ``rollup_dir``, or build one from the rows that arrived before ``as_of``."""
    if rollup_dir is not None:
        return MinuteRollup(inputs.spark, rollup_dir)
    return inputs.rolled_up(
        inputs.feed().filter(TimeRange(end=as_of).contains("synced_at"))
    )


def reconcile_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    rollup_dir: str | None = None,
) -> DataFrame:
    """Compare the minute rollup with exact hourly distinct bet counts from the feeds.

    Returns one row per feed and hour. A ``diff_pct`` below -1 means bets are missing from the rollup. Without
    ``rollup_dir``, the rollup is built from the rows that arrived before ``as_of``.
    """
    inputs = Inputs(spark, data_dir)
    return reconcile.compare_rollup_to_feed(
        _load_or_build_rollup(inputs, rollup_dir, as_of).cells(),
        bet_rows(inputs.feed()),
    )


def rollup_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    rollup_dir: str | None = None,
) -> DataFrame:
    """Return the minute rollup's lag behind ``as_of`` for each feed. Check this first when a volume alert fires."""
    return arrivals.rollup_lag(
        _load_or_build_rollup(Inputs(spark, data_dir), rollup_dir, as_of).cells(), as_of
    )


def reconcile_volume_variants(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    settings: Settings = SETTINGS,
) -> DataFrame:
    """Compare the volume rule's results on raw rows and on distinct bets, per game.

    Returns one row per series with a baseline: both percentages, their difference in percentage points, and whether
    the two variants agree on the breach status.
    """
    periods = volume.periods_at(as_of, settings.volume)
    return reconcile.compare_volume_variants(
        Inputs(spark, data_dir).traffic(periods.extent), periods, settings.volume
    )


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily stakes and RTP in the RTP rule's inputs with the accounting ledger.

    Returns one row per feed and day present in either source. The ledger books by settlement day, so small
    differences are normal; a large one means the alert is evaluating different bets from those the business reports.
    """
    inputs = Inputs(spark, data_dir)
    return reconcile.compare_play_to_ledger(inputs.play(), inputs.ledger())
