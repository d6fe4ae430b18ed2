"""Aggregates over the latest version of each bet, updated as new versions arrive and classifications change."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pitboss.functions.clock import (
    ALL_TIME,
    HOUR,
    TimeRange,
    floor_datetime,
    to_hour_key,
)
from pitboss.isolation import postponable
from pitboss.operators.bets import IS_BET
from pitboss.operators.dimensions import Tables
from pitboss.operators.locality import is_large_and_compacted, split_by_bloom_filter
from pitboss.operators.totals import (
    DailyCounts,
    SlotTotals,
    Totals,
    redact_expired_entries,
)
from pitboss.session import run_concurrently, staged
from pitboss.sources.catalog import View
from pitboss.sources.files import Marker
from pitboss.sources.outputs import Editions
from pitboss.stores.current_bets import BET_HOUR, CurrentBets
from pitboss.stores.retention import RETENTION, RetentionWatermark
from pitboss.stores.upserts import get_affected_partitions


class BetTotals:
    """Stores totals along with each bet's current entry and the classifications used to aggregate them.

    Each update gets a version number and first writes its input under that version: all entries, signed changes, or
    new classifications. The totals are then committed under the same version. After a failure at any point, the next
    call performs only the missing writes, and retrying a completed update changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, totals: Totals) -> None:
        self.table = Editions(
            spark, path, totals.partition, sort_by=totals.key[:1], schema=totals.schema
        )
        self.entries = CurrentBets(spark, f"{path}/entries")
        self.changes = Editions(spark, f"{path}/changes")
        self.classes = Editions(spark, f"{path}/classes")
        self.view = View(spark, self.table)
        self._horizon = RetentionWatermark(spark, path, totals.key[0])
        self._spark, self._totals = spark, totals

    def build(self, feed: DataFrame, tables: Tables) -> None:
        """Rebuild the totals from ``feed``, replacing any stored data."""
        self._begin_build(self._totals.entries(feed), tables)
        self._finish()

    def apply(self, feed: DataFrame, tables: Tables, *, lenient: bool = False) -> None:
        """Apply row versions in any order. A higher version replaces its bet's contribution; others are ignored.

        The totals are restated first if any classification in the reference ``tables`` has changed; see ``restate``.
        """
        if not self.entries.table.has():
            self.build(feed, tables)
            return
        self.restate(tables, lenient=lenient)
        with self.entries.changes(
            self._stripped(self._totals.entries(feed))
        ) as changes:
            self.changes.replace(changes, number=self.table.following())
        self._finish()

    def restate(self, tables: Tables, *, lenient: bool = False) -> None:
        """Restate the totals for reclassified casinos and currencies, without reading the feeds.

        If ``lenient``, fall back to the stored classifications while the reference tables are unreadable. The first
        call after they recover corrects anything aggregated under a stale classification.
        """
        self._finish()
        has_changed = False
        with (
            postponable(f"reading the classes of {self.table.path}")
            if lenient
            else nullcontext()
        ):
            classifications = self._classified(tables)
            has_changed = not classifications.filter("was != now").isEmpty()
        if has_changed:
            self.classes.replace(classifications, number=self.table.following())
            self._finish()

    def read(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        """Read the totals from the partitions that overlap ``time_range``."""
        totals = self._totals
        rows = self.table.read_between(
            *(time_range.hours if totals.partition == BET_HOUR else time_range.days)
        )
        return rows.select(*totals.key, *totals.amounts, totals.count)

    def superseded(self) -> list[str]:
        """List directories that no longer contain current rows."""
        tables = (self.table, self.entries, self.changes, self.classes)
        return [folder for table in tables for folder in table.superseded()]

    def _begin_build(
        self,
        versions: DataFrame,
        tables: Tables,
        deduplicated_bets: DataFrame | None = None,
    ) -> None:
        """Write the classifications and entries for a full rebuild."""
        self._finish()
        table_version = max(self.table.following(), self.classes.following())
        self.classes.replace(self._classified(tables), number=table_version)
        self.entries.build(self._stripped(versions), table_version, deduplicated_bets)

    def _classified(self, tables: Tables) -> DataFrame:
        return self._totals.classified(
            tables, self.classes.read() if self.classes.has() else None
        )

    def _stripped(self, entries: DataFrame) -> DataFrame:
        """Redact bet details from entries whose entire hour has expired."""
        cutoff = self._horizon.kept().start
        return (
            entries
            if cutoff is None
            else redact_expired_entries(entries, floor_datetime(cutoff, HOUR))
        )

    def _finish(self) -> None:
        """Complete the latest update whose input has been written."""
        totals, entries = self._totals, self.entries.table
        if not entries.has():
            return
        table_version = (
            max(
                input_table.following()
                for input_table in (self.changes, entries, self.classes)
            )
            - 1
        )
        if self.changes.has(table_version):
            if not (entries.has(table_version) and self.table.has(table_version)):
                changes = self.changes.read()
                apply_deltas = partial(
                    self._move,
                    totals.movements(changes, self.classes.read()),
                    table_version,
                )
                run_concurrently(
                    self._spark,
                    apply_deltas,
                    partial(self.entries.apply, changes, table_version),
                )
        elif not self.table.has(table_version):
            if entries.has(table_version):
                rebuilt_totals = totals.movements(
                    entries.read_last().withColumn("sign", lit(1)), self.classes.read()
                )
                self.table.replace(
                    self._horizon.unexpired(rebuilt_totals), number=table_version
                )
            else:
                unexpired_entries = entries.read_between(*self._horizon.kept().hours)
                self._move(
                    totals.restatement(unexpired_entries, self.classes.read()),
                    table_version,
                )
        self.view.update()

    def _move(self, deltas: DataFrame, number: int) -> None:
        """Apply deltas to the totals, reading and rewriting only the affected partitions.

        For large, compacted data, unchanged totals in those partitions are copied without a shuffle.
        """
        totals = self._totals
        with staged(self._horizon.unexpired(deltas)) as unexpired_deltas:
            affected_partitions = get_affected_partitions(self.table, unexpired_deltas)
            existing = self.table.read(affected_partitions)
            if is_large_and_compacted(existing, len(affected_partitions)):
                candidates, unchanged = split_by_bloom_filter(
                    existing, unexpired_deltas, totals.key[1:]
                )
                updated = totals.moved(candidates, unexpired_deltas).hint(
                    "rebalance", totals.partition
                )
                self.table.replace(
                    unchanged.unionByName(updated),
                    affected_partitions,
                    number,
                    gather=False,
                )
            else:
                self.table.replace(
                    totals.moved(existing, unexpired_deltas),
                    affected_partitions,
                    number,
                )


class StoredDailyCounts(BetTotals):
    """The daily rollup. It is small, so its full history is retained."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, DailyCounts())


class StoredSlotTotals(BetTotals):
    """Slot totals in 15-minute buckets."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, SlotTotals())
        self._whole_since = Marker(spark, path, "whole_entries_since")

    def build_with(
        self, daily_counts: StoredDailyCounts, feed: DataFrame, tables: Tables
    ) -> None:
        """Rebuild these totals and the daily counts together, deduplicating slot bets only once.

        Daily entries for slot bets are copied from the slot entries, unless retention redacts some of those.
        """
        if self._horizon.kept().start is not None:
            run_concurrently(
                self._spark,
                *(partial(store.build, feed, tables) for store in (self, daily_counts)),
            )
            return
        self._begin_build(SlotTotals().entries(feed, f"{IS_BET} AS is_bet"), tables)
        slot_bets = self.entries.table.read_last().withColumn("counts", col("is_bet"))

        def build_daily_counts() -> None:
            daily_counts._begin_build(
                DailyCounts().entries(feed.filter("feed != 'slot'")), tables, slot_bets
            )
            daily_counts._finish()

        run_concurrently(self._spark, self._finish, build_daily_counts)

    def expire(self, as_of: datetime, retention: timedelta = RETENTION) -> None:
        """Permanently drop totals past the ``retention`` period. Only the cutoff hour's totals are read.

        Players, keys and amounts are redacted from earlier entries, once for each hourly partition. IDs and versions
        are retained so that a late-arriving old version is not mistaken for a new bet.
        """
        self._finish()
        cutoff = self._horizon.advance(as_of, retention)
        cutoff_hour = to_hour_key(cutoff)
        hours_to_expire = list(self.table.filled(last=cutoff_hour))
        hours_to_redact = list(
            self.entries.table.filled(
                self._whole_since.number(), to_hour_key(cutoff - HOUR)
            )
        )
        if hours_to_expire or hours_to_redact:
            self.table.replace(
                self._horizon.unexpired(self.table.read([cutoff_hour])), hours_to_expire
            )
            self.view.update()
        if hours_to_redact:
            # Reuse the totals' version number: entries with a newer one would look like an incomplete rebuild.
            self.entries.rewrite(hours_to_redact, self._stripped, self.table.last())
        self._whole_since.set(cutoff_hour)
