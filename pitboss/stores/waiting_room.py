"""Buffering of early evaluation log rows and quarantining of late ones."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pitboss.operators.evaluations import split_ticks_and_samples
from pitboss.sources.outputs import Batches, Editions
from pitboss.stores.alert_tracker import AlertTracker


class SampleBuffer:
    """Buffers ticks and samples that arrive separately, so the tracker receives them together.

    A sample is buffered until its rule has a tick at or after its timestamp. There is no way to tell whether a tick's
    samples are complete, so it is buffered until the log has a tick, for any rule, at least ``allowed_lateness`` newer.
    Rows that arrive after their rule has advanced past them do not affect alerts and are written to ``too_late``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tracker: AlertTracker,
        allowed_lateness: timedelta,
    ) -> None:
        self.waiting = Editions(spark, f"{path}/waiting")
        self.too_late = Batches(spark, f"{path}/too_late")
        self._tracker = tracker
        self._slack = allowed_lateness

    def admit(self, batch: DataFrame, batch_id: int) -> None:
        """Advance the tracker with all due rows before buffering the rest, so an interruption loses no data.

        Late rows are written first: once the tracker has advanced, the batch's own ticks would also look late.
        """
        if self.waiting.has(batch_id):
            return
        self.too_late.append(self._tracker.already_past(batch), batch_id)
        log = batch.unionByName(self.waiting.read()) if self.waiting.has() else batch
        ticks, samples = split_ticks_and_samples(log)
        if self._slack:
            ticks = ticks.filter(
                col("eval_ts")
                <= ticks.agg(F.max("eval_ts") - lit(self._slack)).scalar()
            )
        self._tracker.advance(ticks, samples, batch_id)
        self.waiting.replace(self._tracker.still_to_come(log), number=batch_id)
