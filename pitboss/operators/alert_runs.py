"""Group threshold breaches into alert runs and derive their duration, firing time and end time.

A *run* is a series' breaches at consecutive ticks. It fires at its first tick that is at least the pending
period after its start, and ends at the next tick without a breach.

Runs are built in two stages: breaches are aggregated into daily *segments*, then adjacent segments are
merged. This avoids holding all breaches of a series in one task, and lets a streaming job treat an open
run as one more segment in the next batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from pitboss.functions.clock import (
    DAY,
    HOUR,
    add_seconds,
    seconds_between,
    floor_step_index,
)
from pitboss.operators.evaluations import (
    SERIES_KEY,
    prevent_large_broadcast,
    find_breaches,
)


def summarise_daily_runs(
    breaches: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Aggregate breaches into one segment per run and day.

    ``breaches`` has one row per breach, as returned by ``evaluations.find_breaches``. ``early_ticks`` holds a segment's
    ticks up to the one at which it would fire on its own: a run that started earlier can only fire at one of those.
    """
    daily_window = Window.partitionBy(*keys, "day").orderBy("eval_ts")
    is_consecutive = lag("next_ts").over(daily_window) == col("eval_ts")
    return (
        breaches.withColumn("day", floor_step_index("eval_ts", DAY))
        .withColumn(
            "previous_ts", when(is_consecutive, lag("eval_ts").over(daily_window))
        )
        .withColumn(
            "started_at",
            expr("max(if(previous_ts IS NULL, eval_ts, NULL))").over(daily_window),
        )
        .withColumn("due_at", add_seconds("started_at", col("pending_s")))
        .withColumn(
            "early_tick",
            expr("if(previous_ts >= due_at, NULL, struct(eval_ts, alert_value))"),
        )
        .groupBy(*keys, "day", "started_at", "due_at")
        .agg(
            expr("max(eval_ts) AS last_breach_at"),
            expr("max_by(next_ts, eval_ts) AS ended_at"),
            expr("max_by(next_failed, eval_ts) AS ended_by_error"),
            expr("count(*) AS breach_ticks"),
            expr("min(alert_value) AS min_value"),
            expr("max(alert_value) AS max_value"),
            expr("max_by(alert_value, eval_ts) AS last_value"),
            expr("collect_list(early_tick) AS early_ticks"),
        )
        .drop("day")
    )


def merge_daily_runs(
    segments: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Merge adjacent segments into one row per run.

    ``fired_at`` is null if the run never fired, and ``ended_at`` is null if it is still open.
    """
    series_window = Window.partitionBy(*keys).orderBy("started_at")
    is_run_start = ~lag("ended_at").over(series_window).eqNullSafe(col("started_at"))
    return (
        segments.withColumn("run", when(is_run_start, struct("started_at", "due_at")))
        .withColumn("run", F.max("run").over(series_window))
        .withColumns(
            {
                "firing": expr(
                    "array_min(filter(early_ticks, tick -> tick.eval_ts >= run.due_at))"
                ),
                "waiting": expr(
                    "size(filter(early_ticks, tick -> tick.eval_ts < run.due_at))"
                ),
            }
        )
        .groupBy(
            *keys, expr("run.started_at AS started_at"), expr("run.due_at AS due_at")
        )
        .agg(
            expr("min(firing.eval_ts) AS fired_at"),
            expr("min_by(firing.alert_value, firing.eval_ts) AS fired_value"),
            expr("max(last_breach_at) AS last_breach_at"),
            expr("max_by(ended_at, last_breach_at) AS ended_at"),
            expr("max_by(ended_by_error, last_breach_at) AS ended_by_error"),
            expr("sum(breach_ticks) AS breach_ticks"),
            expr("sum(breach_ticks - waiting) AS firing_ticks"),
            expr("min(min_value) AS min_value"),
            expr("max(max_value) AS max_value"),
            expr("max_by(`last_value`, last_breach_at) AS last_value"),
        )
    )


def build_runs_from_log(
    rules: DataFrame, ticks: DataFrame, samples: DataFrame
) -> DataFrame:
    """Build the runs of every series in an evaluation log."""
    return merge_daily_runs(summarise_daily_runs(find_breaches(rules, ticks, samples)))


def continue_runs(
    open_runs: DataFrame | None, rules: DataFrame, ticks: DataFrame, samples: DataFrame
) -> DataFrame:
    """Update any ``open_runs`` with the next batch of the log, and add the runs that start in that batch."""
    segments = summarise_daily_runs(find_breaches(rules, ticks, samples))
    if open_runs is not None:
        first_ticks = ticks.groupBy("rule_id").agg(
            expr("min(eval_ts) AS ended_at"),
            expr("min_by(failed, eval_ts) AS ended_by_error"),
        )
        early_ticks = expr(
            "if(fired_at IS NULL, array(), array(struct(fired_at AS eval_ts, fired_value AS alert_value)))"
        )
        prior_runs = open_runs.drop("ended_at", "ended_by_error").join(
            first_ticks, "rule_id", "left"
        )
        segments = segments.unionByName(
            prior_runs.withColumn("early_ticks", early_ticks).select(*segments.columns)
        )
    return merge_daily_runs(segments).drop("firing_ticks")


def get_transitions(
    runs: DataFrame, passthrough_cols: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return a ``fired`` event for each run that fired, plus a ``resolved`` or ``error`` event if it has ended.

    ``alert_value`` is the value of the latest breach as of the event, which is the value shown in notifications.
    """
    events_expr = """stack(2,
        fired_at, 'fired', fired_value,
        ended_at, if(ended_by_error, 'error', 'resolved'), `last_value`
    ) AS (eval_ts, event, alert_value)"""
    return (
        runs.filter("fired_at IS NOT NULL")
        .selectExpr(*passthrough_cols, "started_at AS active_since", events_expr)
        .filter("eval_ts IS NOT NULL")
        .select(*passthrough_cols, "eval_ts", "event", "active_since", "alert_value")
    )


def number_episodes(runs: DataFrame) -> DataFrame:
    """Number the runs of each series in chronological order."""
    episode_no = (
        row_number()
        .over(Window.partitionBy(*SERIES_KEY).orderBy("started_at"))
        .alias("episode_no")
    )
    return runs.select(
        *SERIES_KEY,
        episode_no,
        "started_at",
        "fired_at",
        "ended_at",
        "breach_ticks",
        "min_value",
        "max_value",
    )


def detect_flapping(runs: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find the series that fired again at most ``max_gap`` after resolving, and count how often they did.

    An alert ended by a failed evaluation does not count as resolved.
    """
    resolved_at = expr("if(ended_by_error, NULL, ended_at)")
    gap_s = seconds_between(
        lag(resolved_at).over(Window.partitionBy(*SERIES_KEY).orderBy("started_at")),
        "fired_at",
    )
    return (
        runs.filter("fired_at IS NOT NULL")
        .withColumn("pause_s", gap_s)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("times_fired"),
            count_if(col("pause_s") <= max_gap.total_seconds()).alias("times_refired"),
            F.min("pause_s").alias("shortest_pause_s"),
        )
        .filter("times_refired > 0")
    )


def states(runs: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return each series' ``state`` at every tick of its rule, starting from its first breach.

    Each run covers the ticks up to the series' next run. The join key includes an hourly bucket to avoid
    comparing all runs of a rule with all of its ticks.
    """
    last_ticks = ticks.groupBy("rule_id").agg(F.max("eval_ts").alias("last_tick"))
    next_start = lead("started_at").over(
        Window.partitionBy(*SERIES_KEY).orderBy("started_at")
    )
    hours = sequence(
        floor_step_index("started_at", HOUR),
        floor_step_index(coalesce("next_start", "last_tick"), HOUR),
    )
    run_intervals = runs.withColumn("next_start", next_start).join(
        last_ticks, "rule_id"
    )
    hourly_ticks = (
        ticks.select("rule_id", "eval_ts", "failed")
        .distinct()
        .withColumn("hour", floor_step_index("eval_ts", HOUR))
    )
    state = """CASE WHEN failed THEN 'Error'
                    WHEN eval_ts > last_breach_at THEN 'Normal'
                    WHEN eval_ts >= fired_at THEN 'Firing'
                    ELSE 'Pending' END AS state"""
    return (
        run_intervals.withColumn("hour", explode(hours))
        .join(prevent_large_broadcast(ticks, hourly_ticks), ["rule_id", "hour"])
        .filter(
            "eval_ts >= started_at AND (next_start IS NULL OR eval_ts < next_start)"
        )
        .selectExpr(
            *SERIES_KEY,
            "eval_ts",
            state,
            "if(eval_ts <= last_breach_at, started_at, NULL) AS active_since",
        )
    )


def get_latest_states(runs: DataFrame, last_ticks: DataFrame) -> DataFrame:
    """Return each series' ``state`` at its rule's last tick, with how often it has fired and resolved."""
    series_stats = runs.groupBy(*SERIES_KEY).agg(
        expr("max(started_at) FILTER (WHERE ended_at IS NULL) AS active_since"),
        expr("bool_or(ended_at IS NULL AND fired_at IS NOT NULL) AS firing"),
        expr("count(fired_at) AS times_fired"),
        expr("count(fired_at) FILTER (WHERE NOT ended_by_error) AS times_resolved"),
    )
    state = """CASE WHEN failed THEN 'Error'
                    WHEN active_since IS NULL THEN 'Normal'
                    WHEN firing THEN 'Firing'
                    ELSE 'Pending' END AS state"""
    return series_stats.join(last_ticks, "rule_id").selectExpr(
        *SERIES_KEY, state, "active_since", "times_fired", "times_resolved"
    )


def sweep_pending_periods(
    rules: DataFrame, ticks: DataFrame, samples: DataFrame, periods: Sequence[int]
) -> DataFrame:
    """Count the runs that would have fired, and their firing ticks, per rule and trial pending period in seconds."""
    trial_period = explode(lit(list(periods)))
    segments = summarise_daily_runs(
        find_breaches(rules.withColumn("pending_s", lit(max(periods))), ticks, samples)
    )
    trial_segments = segments.withColumn("trial_pending_s", trial_period).withColumn(
        "due_at", add_seconds("started_at", col("trial_pending_s"))
    )
    counts = (
        merge_daily_runs(trial_segments, (*SERIES_KEY, "trial_pending_s"))
        .groupBy("rule_id", "trial_pending_s")
        .agg(
            expr("count(*) AS runs"),
            expr("count(fired_at) AS fired_runs"),
            expr("sum(firing_ticks) AS firing_ticks"),
        )
    )
    rule_periods = rules.select("rule_id", trial_period.alias("trial_pending_s"))
    return rule_periods.join(counts, ["rule_id", "trial_pending_s"], "left").fillna(0)
