"""Resumable end-to-end monitoring service that ingests the feeds and emits alert messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from pitboss import rulebook
from pitboss.functions.clock import (
    DAY,
    EPOCH,
    MINUTE,
    floor_datetime,
    to_step_index,
    to_utc,
)
from pitboss.operators.evaluations import split_ticks_and_samples
from pitboss.settings import Settings
from pitboss.sources.dataset import Dataset
from pitboss.stores.alert_tracker import AlertTracker
from pitboss.stores.history import HistoryTable
from pitboss.streaming.detectors import Detectors
from pitboss.streaming.job import FeedJob


class MonitorService(FeedJob):
    """Streams both feeds into its state tables and runs the built-in rules at every tick after ``since``.

    All due ticks are evaluated together in one job per detector, so a week's backlog takes about as many jobs as a
    regular run and produces the same alerts as running on time. The reference tables, ``slot_ggr`` and the ledger
    have no arrival timestamps, so each evaluation reads their current snapshot.
    """

    def __init__(
        self, data: Dataset, path: str, settings: Settings, since: datetime
    ) -> None:
        super().__init__(path)
        self.detectors = Detectors(data, path, settings)
        self.evaluations = HistoryTable(data.spark, f"{path}/evaluations")
        self.tracker = AlertTracker(
            data.spark, f"{path}/alerts", rulebook.rules_table(data.spark, settings)
        )
        self._since = to_utc(since)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.detectors.take_in(batch, batch_id, self._evaluated_through())

    def result(self) -> DataFrame:
        """Return the outbox messages."""
        return self.tracker.outbox.read()

    def advance(self, as_of: datetime) -> None:
        """Evaluate the pending ticks up to ``as_of``, update the alerts and run table maintenance."""
        as_of = floor_datetime(as_of, MINUTE)
        last_evaluated = self._evaluated_through()
        self._track_last_evaluations()
        if (
            self.detectors.has_input()
            and (log := self.detectors.evaluate(last_evaluated, as_of)) is not None
        ):
            self.evaluations.append(log, to_step_index(as_of, MINUTE))
            self._track_last_evaluations()
            self.detectors.tidy(
                as_of,
                expire=to_step_index(last_evaluated, DAY) < to_step_index(as_of, DAY),
            )

    def _evaluated_through(self) -> datetime:
        """Return the last evaluated minute, or ``since``. Each log batch is numbered by the last minute it covers."""
        minute = self.evaluations.last()
        return self._since if minute is None else EPOCH + minute * MINUTE

    def _track_last_evaluations(self) -> None:
        """Apply the latest evaluation log batch to the alert tracker, unless it has already been applied."""
        last_batch_id = self.evaluations.last()
        if last_batch_id is not None and not self.tracker.has_batch(last_batch_id):
            self.tracker.advance(
                *split_ticks_and_samples(self.evaluations.read(last_batch_id)),
                batch_id=last_batch_id,
            )
