"""Retention watermark for stored rollups."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pitboss.functions.clock import (
    ALL_TIME,
    DAY,
    EPOCH,
    MICROSECOND,
    TimeRange,
    to_step_index,
)
from pitboss.sources.files import Marker

RETENTION = 8 * DAY


class RetentionWatermark:
    """The latest expired timestamp of the table at ``path``. Monotonic, so late rows cannot recreate expired keys."""

    def __init__(self, spark: SparkSession, path: str, time_column: str) -> None:
        self._mark = Marker(spark, path, "expired_through")
        self._time = time_column

    def advance(self, as_of: datetime, retention: timedelta) -> datetime:
        """Advance the watermark to ``as_of - retention`` if that is later, and return the watermark."""
        cutoff = to_step_index(as_of - retention, MICROSECOND)
        stored_cutoff = self._mark.number()
        cutoff = cutoff if stored_cutoff is None else max(cutoff, stored_cutoff)
        self._mark.set(cutoff)
        return EPOCH + cutoff * MICROSECOND

    def kept(self) -> TimeRange:
        """Return the time range after the watermark."""
        cutoff = self._mark.number()
        return (
            ALL_TIME
            if cutoff is None
            else TimeRange(EPOCH + (cutoff + 1) * MICROSECOND)
        )

    def unexpired(self, df: DataFrame) -> DataFrame:
        """Return the rows whose timestamp is after the watermark."""
        retained_span = self.kept()
        return (
            df
            if retained_span == ALL_TIME
            else df.filter(retained_span.contains(self._time))
        )
