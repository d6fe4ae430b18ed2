"""Landing table that stores both feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitboss.functions.clock import ALL_TIME, HOUR, TimeRange, floor_step_index, utc_day
from pitboss.operators.versions import compute_id_ranges
from pitboss.sources.dataset import EVENT_DAY
from pitboss.sources.outputs import PartitionedAppendTable
from pitboss.sources.schemas import LANDED_FEED
from pitboss.stores.id_ranges import IdRanges


class LandedFeed:
    """Stores all normalised rows as a plain Parquet table, partitioned by the day of ``created_at``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionedAppendTable(
            spark, path, EVENT_DAY, rebalance=False, schema=LANDED_FEED
        )
        self._ids = IdRanges(spark, path, EVENT_DAY)

    def land(self, feed: DataFrame, number: int) -> None:
        """Append a batch idempotently and update the id index."""
        self.table.append(feed.withColumn(EVENT_DAY, utc_day("created_at")), number)
        if unindexed_batches := range(self._ids.table.following(), number + 1):
            self._ids.widen(self.table.read(unindexed_batches), number)

    def read(self, span: TimeRange = ALL_TIME) -> DataFrame:
        """Return the rows created within ``span``."""
        return (
            self.table.read_between(*span.days)
            .filter(span.contains("created_at"))
            .drop(EVENT_DAY)
        )

    def around(self, bets: DataFrame) -> DataFrame:
        """Read the day partitions that may contain any version of the given bets."""
        if not self._ids.table.has(self.table.last()):
            return self.read()
        days = self._ids.partitions(
            compute_id_ranges(bets, floor_step_index("created_at", HOUR))
        )
        if not days:
            return bets
        return (
            self.table.read_between(days[0], days[-1])
            .filter(col(EVENT_DAY).isin(days))
            .drop(EVENT_DAY)
        )

    def superseded(self) -> list[str]:
        """Return the directories that contain no current rows."""
        return self.table.superseded() + self._ids.table.superseded()
