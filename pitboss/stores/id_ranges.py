"""Per-partition min/max id index, used to prune partitions when looking up bets."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, from_json, lit

from pitboss.operators.versions import IdRange
from pitboss.sources.outputs import Editions


class IdRanges:
    """Tracks the min and max id ever written per feed and ``partition`` of the table at ``path``.

    Index version N covers the table's writes up to and including write N. When ids increase with time, lookup cost is
    independent of the length of history; other ids still work, but prune fewer partitions.
    """

    def __init__(self, spark: SparkSession, path: str, partition: str) -> None:
        self.table = Editions(spark, f"{path}/_id_ranges")
        self._keys = (partition, "feed")

    def widen(self, new_rows: DataFrame, number: int) -> None:
        """Extend the ranges to cover the rows added since the last index version, through write ``number``."""
        ranges = new_rows.selectExpr(
            *self._keys, "mongo_id AS lowest", "mongo_id AS highest"
        )
        self.table.schema = ranges.schema
        if self.table.has():
            ranges = ranges.unionByName(self.table.read())
        merged = ranges.groupBy(*self._keys).agg(
            F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
        )
        self.table.replace(merged.coalesce(1), number=number)

    def highest(self) -> str:
        """Return an upper bound on the ids in the table."""
        return self.table.read().agg(F.max("highest")).first()[0] or ""

    def partitions(self, id_ranges: Sequence[IdRange]) -> list:
        """Return the partitions that overlap any of ``id_ranges``, skipping those that fall in the gaps between them."""
        ranges = from_json(lit(json.dumps(id_ranges)), "array<array<string>>")
        overlaps_any = exists(
            ranges,
            lambda bounds: (col("highest") >= bounds[0]) & (col("lowest") <= bounds[1]),
        )
        matching = self.table.read().filter(overlaps_any).select(self._keys[0])
        return sorted({value for value, in matching.collect()})
