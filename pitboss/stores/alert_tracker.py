"""Persistent alert state, updated incrementally from an evaluation log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from pitboss.operators import alert_runs
from pitboss.operators.evaluations import SERIES_KEY, with_labels
from pitboss.operators.messages import digests
from pitboss.session import run_concurrently
from pitboss.sources.outputs import Editions
from pitboss.sources.schemas import LABELS
from pitboss.stores.history import OUTBOX_SORT_COLUMNS, HistoryTable


class AlertTracker:
    """Tracks breach runs, appending state transitions to ``events`` and, with ``notify``, messages to ``outbox``.

    Only open runs are read and rewritten; ended runs are append-only.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: DataFrame, *, notify: bool = True
    ) -> None:
        self.recent_runs = Editions(spark, f"{path}/recent_runs")
        self.ended_runs = HistoryTable(spark, f"{path}/ended_runs", "ended_at")
        self.last_ticks = Editions(spark, f"{path}/last_ticks")
        self.events = HistoryTable(spark, f"{path}/events")
        self.outbox = HistoryTable(spark, f"{path}/outbox", sort_by=OUTBOX_SORT_COLUMNS)
        self._spark = spark
        self._rules = rules
        self._notify = notify

    def advance(self, ticks: DataFrame, samples: DataFrame, batch_id: int) -> None:
        """Process a batch of ticks, in any order, with their samples. Rule state only moves forward in time, so
        ticks at or before a rule's last processed tick are ignored.

        Each write is idempotent per ``batch_id``, and events are derived from the persisted runs. Retrying after
        a failure at any point therefore completes the missing writes without creating duplicates.
        """
        if self.has_batch(batch_id):
            return
        last_ticks = self.last_ticks.read() if self.last_ticks.has() else None
        batch_ticks = ticks.select("rule_id", "eval_ts", "failed")
        if not self.recent_runs.has(batch_id):
            self.recent_runs.replace(
                self._touched_runs(batch_ticks, samples, last_ticks), number=batch_id
            )
        runs = self.recent_runs.read()
        passthrough_columns = [
            name
            for name in (*SERIES_KEY, "labels", "last_seen")
            if name in runs.columns
        ]
        events = _filter_unseen(alert_runs.get_transitions(runs, passthrough_columns))
        writes = [
            partial(
                self.ended_runs.append, runs.filter("ended_at IS NOT NULL"), batch_id
            ),
            partial(self.events.append, events.drop("labels"), batch_id),
            partial(
                self.last_ticks.replace,
                _get_latest_ticks(batch_ticks, last_ticks),
                number=batch_id,
            ),
        ]
        if self._notify:
            writes.append(
                lambda: self.outbox.append(digests(events, self._rules), batch_id)
            )
        run_concurrently(self._spark, *writes)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been fully committed."""
        output_tables = [
            self.ended_runs,
            self.events,
            self.last_ticks,
            *([self.outbox] if self._notify else []),
        ]
        return all(table.has(batch_id) for table in output_tables)

    def still_to_come(self, evaluation_log: DataFrame) -> DataFrame:
        """Return the ticks and samples newer than their rule's last processed tick."""
        return _filter_unseen(_with_last_seen(evaluation_log, self.last_ticks.read()))

    def already_past(self, evaluation_log: DataFrame) -> DataFrame:
        """Return the ticks and samples up to their rule's last processed tick, adding its time as ``last_seen``."""
        last_ticks = self.last_ticks.read() if self.last_ticks.has() else None
        return (
            _with_last_seen(evaluation_log, last_ticks)
            .filter("eval_ts <= last_seen")
            .select(*evaluation_log.columns, "last_seen")
        )

    def states(self) -> DataFrame:
        """Return the current state of every series that has ever breached."""
        return alert_runs.get_latest_states(
            self._open_runs().unionByName(self.ended_runs.read()),
            self.last_ticks.read(),
        )

    def _open_runs(self) -> DataFrame:
        return self.recent_runs.read().filter("ended_at IS NULL")

    def _touched_runs(
        self, ticks: DataFrame, samples: DataFrame, last_ticks: DataFrame | None
    ) -> DataFrame:
        """Return previously open and new runs, with ``last_seen`` as the tick up to which events were emitted."""
        open_runs = self._open_runs() if self.recent_runs.has() else None
        runs = alert_runs.continue_runs(
            open_runs,
            self._rules,
            _filter_unseen(_with_last_seen(ticks, last_ticks)),
            samples,
        )
        if self._notify:
            labels = samples.select("rule_id", *LABELS)
            runs = with_labels(
                runs,
                (
                    labels
                    if open_runs is None
                    else labels.union(open_runs.select("rule_id", "labels.*"))
                ),
            )
        return _with_last_seen(runs, last_ticks)


def _get_latest_ticks(ticks: DataFrame, last_ticks: DataFrame | None) -> DataFrame:
    all_ticks = ticks if last_ticks is None else ticks.unionByName(last_ticks)
    return all_ticks.groupBy("rule_id").agg(
        expr("max(eval_ts) AS eval_ts"), expr("max_by(failed, eval_ts) AS failed")
    )


def _with_last_seen(df: DataFrame, last_ticks: DataFrame | None) -> DataFrame:
    if last_ticks is None:
        return df.withColumn("last_seen", lit(None).cast("timestamp"))
    return df.join(
        last_ticks.selectExpr("rule_id", "eval_ts AS last_seen"), "rule_id", "left"
    )


def _filter_unseen(df: DataFrame) -> DataFrame:
    return df.filter("last_seen IS NULL OR eval_ts > last_seen").drop("last_seen")
