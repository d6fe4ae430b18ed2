"""The stored minute rollup: distinct bets per minute, feed, game and casino."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from pitboss.functions.clock import (
    ALL_TIME,
    DAY,
    MINUTE,
    TimeRange,
    floor_datetime,
    timestamp_literal,
    to_utc,
)
from pitboss.operators import rollups, summaries
from pitboss.operators.dimensions import exclude_test_casinos, hash_test_casinos
from pitboss.session import materialize
from pitboss.sources.catalog import View
from pitboss.sources.files import count_writes
from pitboss.sources.outputs import Editions
from pitboss.sources.schemas import ROLLUP_CELLS, ROLLUP_SUMMARIES
from pitboss.stores.retention import RETENTION, RetentionWatermark

# A stream that loads every minute compacts the current day's partition every four hours.
COMPACTION_THRESHOLD_LOADS = 240

# Sketches make rows large and a rule reads only a few per day, so keep row groups small enough for filters to skip.
_CELLS_PER_GROUP, _SUMMARIES_PER_GROUP = 5_000, 32

_COUNTS_SQL = f"""SELECT {", ".join(rollups.CELL_KEY)}, rollup_day,
    theta_sketch_estimate(theta_union_agg(bet_sketch, {rollups.SKETCH_LG_SIZE})) AS bets FROM {{rows}} GROUP BY ALL"""


def backfill_span(as_of: datetime, days: int) -> TimeRange:
    """Return the range covering the last ``days`` days, excluding the incomplete minute at ``as_of``."""
    return TimeRange(as_of - days * DAY, floor_datetime(as_of, MINUTE))


class MinuteRollup:
    """A table of mergeable cells, partitioned by day. Loads append; compaction and expiry rewrite whole partitions.

    Some days may also have ``summaries``. A cell's ``generation`` is the first summary version that can include it.
    Readers use it to merge in cells loaded after a summary was built, so results from summaries are never stale.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.table = Editions(
            spark,
            path,
            "rollup_day",
            sort_by=["minute_start"],
            schema=ROLLUP_CELLS,
            group_rows=_CELLS_PER_GROUP,
        )
        self.summaries = Editions(
            spark,
            f"{path}/summaries",
            "rollup_day",
            sort_by=["quarters", "first_quarter"],
            schema=ROLLUP_SUMMARIES,
            group_rows=_SUMMARIES_PER_GROUP,
        )
        self.view = View(spark, self.table, _COUNTS_SQL)
        self._horizon = RetentionWatermark(spark, path, "minute_start")
        self._spark = spark

    def load(self, feed: DataFrame, *, gather: bool = True) -> None:
        """Aggregate and append the feed's bets. Bets already in the table are not double-counted.

        ``gather`` repartitions by day. Skip that second shuffle if every task already has a full file of rows per day.
        """
        self.add(rollups.build_minute_cells(feed), gather=gather)

    def add(self, cells: DataFrame, *, gather: bool = True) -> None:
        """Append cells, dropping those whose minute has expired."""
        generation = lit(self.summaries.following()).cast("long")
        self.table.append(
            self._horizon.unexpired(cells).withColumn("generation", generation),
            gather=gather,
        )
        self.view.update()

    def cells(self, span: TimeRange = ALL_TIME) -> DataFrame:
        """Return the stored cells in ``span``. A key has one cell per load that wrote to it since compaction."""
        return self.table.read_between(*span.days).filter(span.contains("minute_start"))

    def first_minute(self, since: datetime) -> Column:
        """Return the later of the earliest stored minute and ``since``, or null if the table is empty.

        The first day comes from the partition directory names. Only that partition is scanned, and only if needed.
        """
        first_day = next(map(date.fromisoformat, self.table.filled()), None)
        if first_day is None:
            return lit(None).cast("timestamp")
        if first_day < to_utc(since).date():
            return timestamp_literal(since)
        return (
            self.table.read_between(first_day, first_day)
            .agg(greatest(F.min("minute_start"), timestamp_literal(since)))
            .scalar()
        )

    def merged_cells(self) -> DataFrame:
        """Return one cell per key. Partitions written by a single load are already unique and skip the shuffle."""
        fragmented = self.fragmented_days(2)
        if not fragmented:
            return self.cells()
        merged = rollups.merge_cells(self.table.read(fragmented))
        return self.table.read(self.table.newest().keys() - fragmented).unionByName(
            merged
        )

    def counts(self) -> DataFrame:
        """Return the distinct ``bets`` count per key."""
        return self.merged_cells().select(*rollups.CELL_KEY, "bets")

    def fragmented_days(self, loads: int = COMPACTION_THRESHOLD_LOADS) -> list[str]:
        """Return the day partitions with at least ``loads`` writes."""
        days = list(self.table.newest())
        return [
            day
            for day, path in zip(days, self.table.paths(days))
            if count_writes(self._spark, path) >= loads
        ]

    def compact(
        self, days: Sequence[str] | None = None, known_at: datetime | None = None
    ) -> None:
        """Compact ``days`` (default: all) to one cell per key. Cells that arrived after ``known_at`` stay separate."""
        if days is None or days:
            self.table.replace(
                rollups.merge_cells(self.table.read(days), known_at), days
            )
            self.view.update()

    def expire(self, as_of: datetime, retention: timedelta = RETENTION) -> None:
        """Permanently drop cells that are at least ``retention`` old. Only the cutoff day's partition is read."""
        cutoff_day = self._horizon.advance(as_of, retention).date()
        if days := list(self.summaries.filled(last=cutoff_day)):
            self.summaries.replace(self.summaries.read(()), days)
        if days := list(self.table.filled(last=cutoff_day)):
            unexpired_cells = self._horizon.unexpired(self.table.read([cutoff_day]))
            self.table.replace(rollups.merge_cells(unexpired_cells, as_of), days)
            self.view.update()

    def superseded(self) -> list[str]:
        """Return the directories that no longer contain current rows."""
        return self.table.superseded() + self.summaries.superseded()

    def summarise(
        self, casinos: DataFrame, span: TimeRange = ALL_TIME, number: int | None = None
    ) -> None:
        """Summarise non-test traffic for the days that overlap ``span``. Idempotent for a given version ``number``."""
        if number is None or not self.summaries.has(number):
            days = list(self.table.filled(*span.days))
            summary_rows = summaries.summarise(
                exclude_test_casinos(self.table.read(days), casinos)
            )
            self.summaries.replace(
                summary_rows.withColumn("left_out", hash_test_casinos(casinos)),
                days,
                number,
            )

    def summarised_bets(self, span: TimeRange, casinos: DataFrame) -> DataFrame | None:
        """Count distinct non-test ``bets`` per feed and game in ``span``, from summaries plus unsummarised cells.

        Returns None, so the caller falls back to cells, unless the result is almost certainly within tolerance. That
        happens if there are no summaries, the span is not quarter-hour aligned, the summaries excluded a different set
        of test casinos, or many bets appear in multiple summaries.
        """
        days = list(self.summaries.filled(*span.days))
        if not days or not summaries.is_quarter_hour_aligned(span):
            return None
        versions = self.summaries.newest()
        is_unsummarised = " AND ".join(
            f"(rollup_day != DATE '{day}' OR generation > {versions[day]})"
            for day in days
        )
        new_cells = self.table.read(days).filter(
            f"generation > {min(map(versions.get, days))} AND {is_unsummarised}"
        )
        cells = new_cells.unionByName(
            self.table.read(set(self.table.filled(*span.days)).difference(days))
        )
        traffic = exclude_test_casinos(
            cells.filter(span.contains("minute_start")), casinos
        )
        summary_rows = self.summaries.read_between(*span.days).filter(
            summaries.span_filter(span)
        )
        if not summary_rows.filter(
            col("left_out") != hash_test_casinos(casinos)
        ).isEmpty():
            return None
        counts = materialize(summaries.count_distinct_bets(summary_rows, traffic))
        return (
            counts.drop("is_sure") if counts.filter("NOT is_sure").isEmpty() else None
        )
