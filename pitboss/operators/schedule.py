"""Replay a rule on its schedule, evaluating all ticks in a range in one job instead of one job per tick."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from pitboss.functions.clock import SECOND, timestamp_literal, step_start
from pitboss.operators.alert_runs import (
    merge_daily_runs,
    summarise_daily_runs,
    get_transitions,
)


def expand_to_ticks(
    results: DataFrame,
    end_step: Column,
    grain: timedelta,
    lag: timedelta,
    tick_interval: timedelta,
) -> DataFrame:
    """Explode each period's rows to the ticks (``eval_ts``) at which it is the latest complete period.

    A period ends at the start of ``end_step`` and is considered complete after ``lag``.
    """
    ticks_per_period = grain // tick_interval
    first_tick = end_step * ticks_per_period + math.ceil(lag / tick_interval)
    ticks = results.withColumn(
        "eval_ts", explode(sequence(first_tick, first_tick + (ticks_per_period - 1)))
    )
    return ticks.withColumn("eval_ts", step_start(col("eval_ts"), tick_interval))


def build_alert_history(
    breaches: DataFrame,
    labels: Sequence[str],
    value_col: str,
    tick_interval: timedelta,
    pending_period: timedelta,
    until: datetime,
) -> DataFrame:
    """Build a rule's fired and resolved events through ``until``, assuming every scheduled evaluation succeeded.

    ``breaches`` has one row per series and breaching tick. ``value_col`` is populated for
    fired events and null for resolved events.
    """
    next_ts = col("eval_ts") + lit(tick_interval)
    breach_ticks = breaches.filter(col("eval_ts") <= timestamp_literal(until)).select(
        *labels,
        "eval_ts",
        col(value_col).alias("alert_value"),
        lit(pending_period // SECOND).alias("pending_s"),
        when(next_ts <= timestamp_literal(until), next_ts).alias("next_ts"),
        lit(False).alias("next_failed"),
    )
    events = get_transitions(
        merge_daily_runs(summarise_daily_runs(breach_ticks, labels), labels), labels
    )
    return events.withColumn(
        value_col, expr("if(event = 'fired', alert_value, NULL)")
    ).drop("alert_value")
