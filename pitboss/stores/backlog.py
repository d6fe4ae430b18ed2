"""A buffer of streaming rows, retained only until they fall behind a time cutoff."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pitboss.functions.clock import MICROSECOND, TimeRange, to_step_index
from pitboss.sources.files import Marker
from pitboss.sources.outputs import Editions

_PART = "part"


class Backlog:
    """Stores each batch as a partition. When the cutoff moves, compacts the partitions and drops expired rows.

    Each batch therefore writes only its own rows while catching up, however many batches that takes.
    """

    def __init__(self, spark: SparkSession, path: str, time_column: str) -> None:
        self._parts = Editions(spark, path, _PART, rebalance=False)
        self._unsplit = Editions(spark, path)
        self._trimmed_to = Marker(spark, path, "trimmed_to")
        self._time = time_column

    def has(self) -> bool:
        return self._parts.has()

    def add(self, rows: DataFrame, number: int, cutoff: datetime) -> None:
        """Add a batch idempotently, dropping rows older than ``cutoff``."""
        cutoff_micros = to_step_index(cutoff, MICROSECOND)
        is_retained = TimeRange(cutoff).contains(self._time)
        if self._trimmed_to.number() == cutoff_micros:
            next_partition = max(map(int, self._parts.filled()), default=-1) + 1
            self._parts.replace(
                rows.filter(is_retained).withColumn(_PART, lit(next_partition)),
                (),
                number,
            )
        else:
            rows = rows.unionByName(self.read()) if self.has() else rows
            self._parts.replace(
                rows.filter(is_retained).withColumn(_PART, lit(0)), number=number
            )
            self._trimmed_to.set(cutoff_micros)

    def read(self) -> DataFrame:
        """Read all retained rows. Also supports tables that were written unpartitioned."""
        return (
            self._parts.read().drop(_PART)
            if self._parts.paths()
            else self._unsplit.read()
        )
