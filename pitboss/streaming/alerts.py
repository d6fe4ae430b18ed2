"""Streaming jobs over the evaluation log. A rule's ticks must arrive in time order; samples may be out of order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from pitboss.sources.file_streams import FileStreams
from pitboss.sources.schemas import EVALUATION_LOG, merge_schemas
from pitboss.stores.alert_tracker import AlertTracker
from pitboss.stores.waiting_room import SampleBuffer
from pitboss.streaming.job import StreamJob


class AlertStatesJob(StreamJob):
    """Maintains each series' alert state across micro-batches and records its events as they occur.

    Samples may arrive any time before their tick, or up to ``allowed_lateness`` after it (see ``SampleBuffer``).
    """

    tables = EVALUATION_LOG
    columns = tuple(merge_schemas(*EVALUATION_LOG).names)
    tables_belong_together = True
    notify = False

    def __init__(
        self, rules: DataFrame, path: str, allowed_lateness: timedelta = timedelta(0)
    ) -> None:
        super().__init__(path)
        self.tracker = AlertTracker(rules.sparkSession, path, rules, notify=self.notify)
        self.waiting_room = SampleBuffer(
            rules.sparkSession, path, self.tracker, allowed_lateness
        )

    def source(self, files: FileStreams) -> DataFrame:
        return files.stream(*self.tables)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.waiting_room.admit(batch, batch_id)

    def result(self) -> DataFrame:
        return self.tracker.states()


class OutboxJob(AlertStatesJob):
    """Extends ``AlertStatesJob`` to write each event notification to the outbox exactly once."""

    notify = True

    def result(self) -> DataFrame:
        return self.tracker.outbox.read()
