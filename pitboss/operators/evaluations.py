"""Transformations of the evaluation log: each rule's evaluation attempts (*ticks*) and results (*samples*).

A *series* is one set of labels within a rule. Alerts fire and resolve per series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, struct

from pitboss.functions.clock import DAY, floor_step_index
from pitboss.functions.text import format_labels
from pitboss.sources.schemas import LABELS

TICK_KEY = ["rule_id", "eval_ts"]
SERIES_KEY = ("rule_id", "series")

_HAS_FINITE_VALUE = "abs(sample_value) < double('infinity')"

MAX_BROADCAST_TICKS = 300_000


def split_ticks_and_samples(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a combined evaluation log into ticks and samples."""
    return log.filter("failed IS NOT NULL"), log.filter("sample_no IS NOT NULL")


def prevent_large_broadcast(ticks: DataFrame, derived_df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``derived_df`` if there are too many ticks to broadcast.

    ``derived_df`` must have at most one row per tick. Ticks compress about 100x, so Spark's file size estimate
    would still allow a broadcast when the rows are far too large for one. Counting them triggers one small job.
    """
    return (
        derived_df if ticks.count() <= MAX_BROADCAST_TICKS else derived_df.hint("merge")
    )


def with_next_tick(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks and add the time and outcome of the rule's next tick as ``next_ts`` and ``next_failed``.

    The window is partitioned by rule and day, so no task sorts the whole log of a high-volume rule. Each
    partition includes the first tick of the rule's next day, so ``lead`` works across day boundaries.
    """
    tick_day = floor_step_index("eval_ts", DAY)
    ticks_with_day = ticks.select(*TICK_KEY, "failed", tick_day.alias("day"))
    boundary_ticks = (
        ticks_with_day.groupBy("rule_id", "day")
        .agg(expr("min(eval_ts) AS eval_ts"), expr("min_by(failed, eval_ts) AS failed"))
        .withColumn(
            "day", lag("day").over(Window.partitionBy("rule_id").orderBy("day"))
        )
        .filter("day IS NOT NULL")
    )
    daily_window = Window.partitionBy("rule_id", "day").orderBy("eval_ts")
    return (
        ticks_with_day.distinct()
        .unionByName(boundary_ticks)
        .withColumns(
            {
                "next_ts": lead("eval_ts").over(daily_window),
                "next_failed": lead("failed").over(daily_window),
            }
        )
        .filter(col("day") == tick_day)
        .drop("day")
    )


def _series_key() -> Column:
    return format_labels({name: col(name) for name in LABELS}).alias("series")


def series_labels(samples: DataFrame) -> DataFrame:
    """Return the ``labels`` struct for each ``rule_id`` and ``series``.

    Joining the labels back at the end avoids shuffling them with every sample.
    """
    distinct_labels = samples.select("rule_id", *LABELS).distinct()
    return distinct_labels.groupBy("rule_id", _series_key()).agg(
        F.max(struct(*LABELS)).alias("labels")
    )


def with_labels(df: DataFrame, samples: DataFrame) -> DataFrame:
    """Add the ``labels`` of each row's series.

    The join key includes ``rule_id`` because labels from different rules can format to the same ``series`` string.
    """
    return df.join(series_labels(samples), list(SERIES_KEY))


def get_latest_values(samples: DataFrame) -> DataFrame:
    """Return the last finite sample value per evaluation and series as ``alert_value``."""
    latest_value = expr("max_by(sample_value, sample_no) AS alert_value")
    return (
        samples.filter(_HAS_FINITE_VALUE)
        .groupBy(*TICK_KEY, _series_key())
        .agg(latest_value)
    )


def _evaluate_thresholds(rules: DataFrame, samples: DataFrame) -> DataFrame:
    values = get_latest_values(samples).join(
        rules.select("rule_id", "threshold", "pending_s"), "rule_id"
    )
    return values.withColumn("breaching", expr("alert_value > threshold"))


def evaluate_conditions(
    rules: DataFrame, ticks: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return each series' value at each successful tick, and whether it exceeds the rule's threshold."""
    successful_ticks = ticks.select(*TICK_KEY, "failed").distinct().filter("NOT failed")
    conditions = _evaluate_thresholds(rules, samples).join(
        prevent_large_broadcast(ticks, successful_ticks), TICK_KEY
    )
    return conditions.select(*TICK_KEY, "series", "alert_value", "breaching")


def find_breaches(rules: DataFrame, ticks: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the threshold breaches at successful ticks, with the rule's ``pending_s`` and next tick."""
    successful_ticks = with_next_tick(ticks).filter("NOT failed")
    breaches = (
        _evaluate_thresholds(rules, samples)
        .filter("breaching")
        .join(prevent_large_broadcast(ticks, successful_ticks), TICK_KEY)
    )
    return breaches.select(
        *SERIES_KEY, "eval_ts", "alert_value", "pending_s", "next_ts", "next_failed"
    )


def compute_rule_health(
    rules: DataFrame, ticks: DataFrame, samples: DataFrame
) -> DataFrame:
    """Count the evaluations of each rule that failed, returned no finite value or were skipped."""
    ticks_with_data = (
        samples.filter(_HAS_FINITE_VALUE)
        .selectExpr(*TICK_KEY, "true AS has_data")
        .distinct()
    )
    stats_by_gap = (
        with_next_tick(ticks)
        .join(ticks_with_data.hint("merge"), TICK_KEY, "left")
        .groupBy(
            "rule_id",
            expr("(unix_micros(next_ts) - unix_micros(eval_ts)) div 1000000 AS gap_s"),
        )
        .agg(
            expr("count(*) AS ticks"),
            expr("count_if(failed) AS failed_ticks"),
            expr("count_if(NOT failed AND has_data IS NULL) AS no_data_ticks"),
            expr("max(eval_ts) FILTER (WHERE NOT failed) AS last_ok_ts"),
        )
    )
    skipped_ticks = expr(
        "if(interval_s > 0, ticks * greatest(gap_s div interval_s - 1, 0), 0)"
    )
    count_cols = ("ticks", "failed_ticks", "no_data_ticks", "skipped_ticks")
    return (
        rules.join(stats_by_gap, "rule_id", "left")
        .withColumn("skipped_ticks", skipped_ticks)
        .groupBy("rule_id")
        .agg(
            *(expr(f"nvl(sum({name}), 0) AS {name}") for name in count_cols),
            expr("max(gap_s) AS longest_gap_s"),
            expr("max(last_ok_ts) AS last_ok_ts"),
        )
    )
