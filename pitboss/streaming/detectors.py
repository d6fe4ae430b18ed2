"""Evaluates the built-in rules over a range of ticks and produces an evaluation log.

Evaluation is point-in-time: a tick sees exactly the feed rows whose ``synced_at`` is at or before it. Its result is
therefore the same whether it is evaluated on time or backfilled, regardless of batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit

from pitboss import rulebook
from pitboss.functions.clock import (
    DAY,
    TimeRange,
    floor_datetime,
    timestamp_literal,
    to_step_index,
    ceil_step_index,
    step_start,
    utc_day,
)
from pitboss.isolation import evaluate_with_isolation
from pitboss.operators import (
    inactivity,
    inactivity_history,
    locality,
    quality,
    rollups,
    rtp,
    rtp_history,
    volume,
    volume_history,
)
from pitboss.operators.bets import bet_rows, real_money
from pitboss.operators.dimensions import exclude_test_casinos, with_game_name
from pitboss.operators.versions import compute_validity_intervals
from pitboss.rulebook import AlertRule
from pitboss.session import materialize, run_concurrently, staged
from pitboss.settings import Settings
from pitboss.sources.dataset import EVENT_DAY, Dataset
from pitboss.sources.outputs import Editions
from pitboss.sources.schemas import EVALUATION_LOG, merge_schemas
from pitboss.stores.backlog import Backlog
from pitboss.stores.minute_rollup import MinuteRollup
from pitboss.stores.retention import RETENTION

# Live bet columns required by the RTP rule.
_PLAY_COLUMNS = (
    "game_id",
    *rtp.PLAYER_KEY,
    "created_at",
    "converted_bet",
    "converted_win",
)


class TickRange(NamedTuple):
    """The ticks of a schedule from ``first`` to ``last``, inclusive."""

    first: datetime
    last: datetime
    every: timedelta

    @property
    def steps(self) -> dict[str, int]:
        return {
            "first": to_step_index(self.first, self.every),
            "last": to_step_index(self.last, self.every),
        }


class Detectors:
    """The four detectors and their state tables, which are derived from the feeds and stored under ``path``.

    Ingestion reads no reference tables, so a broken one fails only the rules that read it, and only until it is fixed.
    """

    def __init__(self, data: Dataset, path: str, settings: Settings) -> None:
        self.rollup = MinuteRollup(data.spark, f"{path}/minute_rollup")
        self._live_rows = Editions(data.spark, f"{path}/live_rows", EVENT_DAY)
        self._checked_values = Backlog(
            data.spark, f"{path}/checked_values", "created_at"
        )
        self._coverage = Editions(data.spark, f"{path}/coverage")
        self._data, self._settings = data, settings

    def has_input(self) -> bool:
        """Return whether at least one batch has been ingested."""
        return all(
            table.has()
            for table in (
                self.rollup.table,
                self._live_rows,
                self._checked_values,
                self._coverage,
            )
        )

    def take_in(
        self, feed: DataFrame, batch_id: int, evaluated_through: datetime
    ) -> None:
        """Ingest a batch of both feeds. Replaying a batch does not change any result."""
        settings = self._settings
        bets = bet_rows(feed).withColumns(rollups.minute_and_arrival_columns())
        checked_values = quality.aggregate_on_time_values(feed, settings.quality)
        coverage = inactivity_history.coverage(bets, settings.inactivity)
        if self._coverage.has():
            coverage = coverage.unionByName(self._coverage.read()).agg(
                *(F.min(c).alias(c) for c in coverage.columns)
            )
        unchecked_from = quality.window_at(evaluated_through, settings.quality).start
        live_rows = feed.filter("feed = 'live'").withColumn(
            EVENT_DAY, utc_day("created_at")
        )
        is_small_batch = feed.count() <= locality.ROWS_PER_TASK
        run_concurrently(
            self._data.spark,
            partial(
                self.rollup.add,
                rollups.build_minute_cells(bets, col("arrived_by")),
                gather=is_small_batch,
            ),
            partial(self._live_rows.append, live_rows, gather=is_small_batch),
            partial(self._checked_values.add, checked_values, batch_id, unchecked_from),
            partial(self._coverage.replace, coverage, number=batch_id),
        )

    def tidy(self, evaluated_through: datetime, *, expire: bool) -> None:
        """Compact fragmented rollup partitions and, if ``expire`` is set, drop data that no later tick can need."""
        self.rollup.compact(self.rollup.fragmented_days(), evaluated_through)
        if expire:
            settings = self._settings
            max_lookback = max(
                settings.volume.gap + settings.volume.baseline,
                settings.inactivity.history_days * DAY,
                *settings.rtp.lengths.values(),
            )
            retention = max(RETENTION, max_lookback + DAY)
            self.rollup.expire(evaluated_through, retention)
            expired_days = list(
                self._live_rows.filled(
                    *TimeRange(end=evaluated_through - retention - DAY).days
                )
            )
            self._live_rows.replace(self._live_rows.read(()), expired_days)

    def evaluate(self, after: datetime, through: datetime) -> DataFrame | None:
        """Return the ticks in ``(after, through]`` and their samples, or None if no rule is due."""
        detectors = (
            self._volume_drops,
            self._rtp_spikes,
            self._inactive_games,
            self._missing_fields,
        )
        jobs = []
        for detect, (rules, schedule) in zip(
            detectors, rulebook.by_detector(self._settings), strict=True
        ):
            interval = schedule.every
            ticks = TickRange(
                floor_datetime(after, interval) + interval,
                floor_datetime(through, interval),
                interval,
            )
            if ticks.first <= ticks.last:
                jobs.append(partial(self._logged, partial(detect, ticks), rules, ticks))
        return (
            reduce(DataFrame.unionByName, run_concurrently(self._data.spark, *jobs))
            if jobs
            else None
        )

    def _logged(
        self,
        detect: Callable[..., DataFrame],
        rules: Sequence[AlertRule],
        ticks: TickRange,
    ) -> DataFrame:
        """Run one detector and return its evaluation log rows. Ticks of a failing rule are marked ``failed``."""

        def compute_samples(rule_subset: Sequence[AlertRule]) -> DataFrame:
            df = detect(rule_subset).filter(
                col("eval_ts").between(
                    timestamp_literal(ticks.first), timestamp_literal(ticks.last)
                )
            )
            # A detector returns each series once per tick, so all its samples can share the same sample_no.
            return _to_log_schema(
                df.withColumns(
                    {"rule_id": rulebook.rule_id_of(rule_subset), "sample_no": lit(0)}
                )
            )

        outcomes = evaluate_with_isolation(rules, compute_samples)
        failed_ids = [
            rule.rule_id
            for outcome in outcomes
            if outcome.error
            for rule in outcome.rules
        ]
        tick_rows = self._data.spark.range(
            ticks.steps["first"], ticks.steps["last"] + 1
        ).select(
            explode(lit([rule.rule_id for rule in rules])).alias("rule_id"),
            step_start(col("id"), ticks.every).alias("eval_ts"),
        )
        samples = (outcome.rows for outcome in outcomes if not outcome.error)
        return reduce(
            DataFrame.unionByName,
            samples,
            _to_log_schema(
                tick_rows.withColumn("failed", col("rule_id").isin(failed_ids))
            ),
        )

    def _traffic_cells(self, span: TimeRange, ticks: TickRange) -> DataFrame:
        cells = exclude_test_casinos(self.rollup.cells(span), self._data["casinos"])
        known_from = greatest(
            ceil_step_index("arrived_by", ticks.every), lit(ticks.steps["first"])
        )
        return cells.withColumn("known_from", known_from)

    def _volume_drops(self, ticks: TickRange, _: Sequence[AlertRule]) -> DataFrame:
        rule = self._settings.volume
        span = TimeRange(
            volume.periods_at(ticks.first, rule).extent.start,
            volume.periods_at(ticks.last, rule).extent.end,
        )
        counts = volume_history.compute_counts_at_ticks(
            self._traffic_cells(span, ticks), rule, **ticks.steps
        )
        breaches = volume.label_breaches(
            counts, self._data["game_names"], rule, "eval_ts"
        )
        return breaches.withColumnRenamed("pct_of_baseline", "sample_value")

    def _rtp_spikes(self, ticks: TickRange, _: Sequence[AlertRule]) -> DataFrame:
        data, rule = self._data, self._settings.rtp
        span = TimeRange(
            rtp.longest_window_span(ticks.first, rule).start,
            rtp.longest_window_span(ticks.last, rule).end,
        )
        live_rows = self._live_rows.read()
        versions = compute_validity_intervals(
            live_rows, span, rule.every, live_rows.filter(span.touches_day(EVENT_DAY))
        )
        live_bets = real_money(versions, data["casinos"], data["currencies"])
        slot_totals = data.slot_ggr().filter(span.contains("bucket_start"))
        validity_columns = ("known_from", "known_to")
        with staged(live_bets.select(*_PLAY_COLUMNS, *validity_columns)) as staged_bets:
            play = rtp.union_play(slot_totals, staged_bets, *validity_columns)
            candidate_ticks = materialize(
                rtp_history.find_candidate_ticks(play, rule, **ticks.steps)
            )
            scores = materialize(
                rtp_history.score_selected_ticks(
                    candidate_ticks, play, rule, **ticks.steps
                )
            )
        breaches = rtp.label_breaches(scores, data["game_names"], rule, "eval_ts")
        return breaches.withColumnRenamed("rtp_actual_pct", "sample_value")

    def _inactive_games(self, ticks: TickRange, _: Sequence[AlertRule]) -> DataFrame:
        data, rule = self._data, self._settings.inactivity
        span = TimeRange(
            inactivity.window_at(ticks.first, rule).start,
            inactivity.window_at(ticks.last, rule).end,
        )
        cells = self._traffic_cells(
            TimeRange(span.start - rule.history_days * DAY, span.end), ticks
        )
        is_needed = TimeRange(span.start - DAY).contains(
            "minute_start"
        ) | inactivity.on_earlier_days(span, rule)
        slice_counts = inactivity_history.rollup_slice_counts(
            cells.filter(is_needed), rule
        )
        inactive_ticks = inactivity_history.find_inactive_ticks(
            slice_counts,
            self._coverage.read(),
            data["games"],
            data.ledger(),
            rule,
            **ticks.steps,
        )
        return with_game_name(inactive_ticks, data["game_names"]).withColumnRenamed(
            "expected_bets", "sample_value"
        )

    def _missing_fields(self, _: TickRange, rules: Sequence[AlertRule]) -> DataFrame:
        rule = self._settings.quality
        records = exclude_test_casinos(
            self._checked_values.read(), self._data["casinos"]
        )
        checks = quality.built_in_checks(
            [alert_rule.check for alert_rule in rules], self._data
        )
        rates = quality.missing_by_window(records, checks, rule)
        return quality.with_eval_ts(rates, rule).withColumnRenamed(
            "null_pct", "sample_value"
        )


def _to_log_schema(df: DataFrame) -> DataFrame:
    """Conform ticks or samples to the combined evaluation log schema, filling missing columns with null."""
    return df.to(merge_schemas(*EVALUATION_LOG))
