"""Ingestion lag metrics for the feeds. Every rule's allowed lateness is based on these metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lead,
    lit,
    percentile_approx,
    struct,
    window,
)

from pitboss.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    timestamp_literal,
    minutes_between,
    seconds_between,
    to_step_index,
    ceil_step_index,
    step_start,
    truncate_timestamp,
    utc_day,
)
from pitboss.functions.ratios import percent
from pitboss.operators.locality import in_id_ranges
from pitboss.operators.sliding import each_step

# Limits the relative rank error of approximate quantiles to 1/2,000.
_QUANTILE_ACCURACY = 2_000


def rollup_lag(rollup: DataFrame, as_of: datetime) -> DataFrame:
    """Return each feed's latest minute in the rollup and its lag behind ``as_of`` in minutes."""
    latest_minutes = rollup.groupBy("feed").agg(
        F.max("minute_start").alias("newest_minute")
    )
    return latest_minutes.withColumn(
        "lag_minutes", minutes_between("newest_minute", timestamp_literal(as_of))
    )


def rollup_lag_history(
    bets: DataFrame, interval: timedelta, until: datetime
) -> DataFrame:
    """Reconstruct ``rollup_lag`` at each tick through ``until``, including ticks with no new data."""
    first_tick = ceil_step_index("synced_at", interval)
    feed_window = Window.partitionBy("feed").orderBy("first_step")
    step_ranges = (
        bets.groupBy("feed", first_tick.alias("first_step"))
        .agg(F.max("created_at").alias("newest"))
        .select(
            "feed",
            "first_step",
            (lead("first_step").over(feed_window) - 1).alias("last_step"),
            truncate_timestamp(F.max("newest").over(feed_window), MINUTE).alias(
                "newest_minute"
            ),
        )
    )
    return (
        each_step(step_ranges, last=to_step_index(until, interval))
        .select(
            "feed", step_start(col("step"), interval).alias("eval_ts"), "newest_minute"
        )
        .withColumn("lag_minutes", minutes_between("newest_minute", "eval_ts"))
    )


def arrival_rates(feed: DataFrame, interval: timedelta) -> DataFrame:
    """Return the row count and the earliest and latest event time per feed and arrival window."""
    arrival_window = window("synced_at", f"{interval // SECOND} seconds")
    return (
        feed.groupBy("feed", arrival_window)
        .agg(
            count("*").alias("records"),
            F.min("created_at").alias("oldest"),
            F.max("created_at").alias("newest"),
        )
        .selectExpr(
            "feed", "window.start AS arrived_from", "records", "oldest", "newest"
        )
    )


def count_late_rows(feed: DataFrame, slack_minutes: Sequence[int]) -> DataFrame:
    """Count late-arriving rows per feed, day and allowed lateness in ``slack_minutes``.

    Lateness is measured from the end of the event's minute. ``missed_bets`` counts bets whose rows were all late.
    """
    delay_s = (
        seconds_between(truncate_timestamp("created_at", MINUTE), "synced_at") - 60
    )
    per_bet = (
        in_id_ranges(feed)
        .withColumn("delay_s", delay_s)
        .groupBy("feed", utc_day("created_at").alias("event_day"), "mongo_id")
        .agg(
            count("*").alias("records"),
            *(expr(f"count_if(delay_s > {60 * n}) AS late_{n}") for n in slack_minutes),
        )
    )
    slack_aggs = (
        struct(
            lit(n).alias("slack_minutes"),
            expr(f"sum(late_{n}) AS late_records"),
            expr(f"count_if(late_{n} = records) AS missed_bets"),
        )
        for n in slack_minutes
    )
    late_pct = percent(col("late_records"), col("records")).alias("late_pct")
    return (
        per_bet.groupBy("feed", "event_day")
        .agg(F.sum("records").alias("records"), array(*slack_aggs).alias("slacks"))
        .select("feed", "event_day", "records", inline("slacks"))
        .select(
            "feed",
            "event_day",
            "slack_minutes",
            "records",
            "late_records",
            late_pct,
            "missed_bets",
        )
    )


def lag_quantiles(feed: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 lag and the maximum lag, in seconds, per feed and arrival hour."""
    return (
        feed.withColumn("lag_s", seconds_between("created_at", "synced_at"))
        .groupBy("feed", truncate_timestamp("synced_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("records"),
            percentile_approx("lag_s", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max("lag_s").alias("max_lag_s"),
        )
        .selectExpr(
            "feed",
            "hour_start",
            "records",
            "quantiles[0] AS p50_lag_s",
            "quantiles[1] AS p95_lag_s",
            "quantiles[2] AS p99_lag_s",
            "max_lag_s",
        )
    )
