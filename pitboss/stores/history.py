"""History tables for evaluations, verdicts, alert events and messages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pitboss.functions.clock import MICROSECOND, to_step_index, utc_day
from pitboss.sources.outputs import Batches, Editions

_DAY = "history_day"

# Sort stored messages so that filtering by receiver is fast.
OUTBOX_SORT_COLUMNS = ("receiver",)


def store_history(rows: DataFrame, path: str, sort_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows``, partitioned by the day of ``eval_ts``, and read them back."""
    table = Editions(rows.sparkSession, path, _DAY, [*sort_by, "eval_ts"])
    return table.overwrite(rows.withColumn(_DAY, utc_day("eval_ts"))).drop(_DAY)


class HistoryTable(Batches):
    """An append-only table written by a stream, partitioned by the day of ``time_column``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str = "eval_ts",
        sort_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, _DAY, [*sort_by, time_column])
        self._time = time_column

    def append(self, rows: DataFrame, number: int) -> None:
        super().append(rows.withColumn(_DAY, utc_day(self._time)), number)

    def read(self, number: int | None = None) -> DataFrame:
        return super().read(number).drop(_DAY)


class EvaluationTable:
    """A table partitioned by evaluation timestamp."""

    _INSTANT = "eval_micros"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = Editions(spark, path, self._INSTANT, rebalance=False)

    def record(self, eval_ts: datetime, rows: DataFrame) -> DataFrame:
        """Overwrite the partition for ``eval_ts`` with ``rows`` and read them back."""
        eval_micros = to_step_index(eval_ts, MICROSECOND)
        self._table.replace(
            rows.withColumn(self._INSTANT, lit(eval_micros).cast("long")), [eval_micros]
        )
        return self._table.read_last().drop(self._INSTANT)

    def read(self) -> DataFrame:
        return self._table.read().drop(self._INSTANT)
