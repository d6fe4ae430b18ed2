"""Persistent table of the latest version of each bet."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pitboss.functions.clock import utc_hour
from pitboss.operators.locality import (
    in_id_ranges,
    is_large_and_compacted,
    split_by_bloom_filter,
)
from pitboss.operators.versions import (
    BET_KEY,
    compute_id_ranges,
    get_latest_versions,
    id_range_filter,
    signed_changes,
)
from pitboss.session import run_concurrently, staged
from pitboss.sources.outputs import Editions
from pitboss.stores.id_ranges import IdRanges
from pitboss.stores.upserts import get_affected_partitions

BET_HOUR = "bet_hour"


class CurrentBets:
    """A table with exactly one row per bet, partitioned by the hour of ``created_at`` and sorted by ID.

    At large volumes, bets with time-ordered IDs are shuffled once on ingestion and only copied afterwards. Small
    inputs, or inputs spread over many small files, are rebalanced by hour on every write, which compacts the files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Editions(
            spark, path, BET_HOUR, sort_by=["mongo_id"], rebalance=False
        )
        self._ids = IdRanges(spark, path, BET_HOUR)
        self._spark = spark

    def build(
        self,
        versions: DataFrame,
        number: int | None = None,
        deduplicated_bets: DataFrame | None = None,
    ) -> None:
        """Overwrite the table with the latest version of each bet.

        Additional ``deduplicated_bets`` from another ``CurrentBets`` table are copied in without a shuffle.
        """
        latest_bets = _get_latest_versions(versions)
        self.table.replace(
            (
                latest_bets
                if deduplicated_bets is None
                else latest_bets.unionByName(
                    deduplicated_bets.select(latest_bets.columns)
                )
            ),
            number=number,
        )

    def upsert(self, versions: DataFrame) -> None:
        """Upsert each bet, unless an equal or higher version is already stored."""
        if not self.table.has():
            self.build(versions)
            return
        with self.changes(versions) as changes, staged(changes) as staged_changes:
            self.apply(staged_changes)

    @contextmanager
    def changes(self, versions: DataFrame) -> Iterator[DataFrame]:
        """Yield the ``signed_changes`` for upserting ``versions``, reading only hours with overlapping ID ranges."""
        latest_bets = _get_latest_versions(versions)
        self.table.schema = latest_bets.schema
        with ExitStack() as stack:
            incoming, _ = run_concurrently(
                self._spark,
                partial(stack.enter_context, staged(latest_bets)),
                self._cover_ids,
            )
            id_ranges = compute_id_ranges(incoming, BET_HOUR, "feed")
            existing = self.table.read(self._ids.partitions(id_ranges))
            compute_changes = (
                self._bulk_changes
                if is_large_and_compacted(existing.unionByName(incoming))
                else signed_changes
            )
            yield compute_changes(existing.filter(id_range_filter(id_ranges)), incoming)

    def apply(self, changes: DataFrame, number: int | None = None) -> None:
        """Apply materialized ``changes`` in a single commit, rewriting only the hours with inserts or deletes."""
        hours = get_affected_partitions(self.table, changes)
        inserts = changes.filter("sign > 0").drop("sign")
        deletes = changes.filter("sign < 0")
        self.table.schema = inserts.schema
        existing = self.table.read(hours)
        if is_large_and_compacted(existing.unionByName(inserts)):
            candidates, unchanged = split_by_bloom_filter(existing, deletes)
            rows = inserts.unionByName(unchanged).unionByName(
                _rebalance_by_hour(_exclude_bets(candidates, deletes))
            )
        else:
            rows = _rebalance_by_hour(
                inserts.unionByName(_exclude_bets(existing, deletes))
            )
        self.table.replace(rows, hours, number)

    def rewrite(
        self,
        hours: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        number: int,
    ) -> None:
        """Rewrite a contiguous range of hours with ``transform``, which must preserve IDs, versions and timestamps."""
        existing = self.table.read_between(int(hours[0]), int(hours[-1]))
        rows = transform(existing.drop(BET_HOUR)).withColumn(
            BET_HOUR, utc_hour("created_at")
        )
        self.table.replace(
            rows if is_large_and_compacted(existing) else _rebalance_by_hour(rows),
            hours,
            number,
        )

    def superseded(self) -> list[str]:
        """List directories that no longer contain current rows."""
        return self.table.superseded() + self._ids.table.superseded()

    def _bulk_changes(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Compute ``signed_changes``, shuffling only the rows that may have a matching key."""
        is_new = col("mongo_id").isNotNull() & (col("mongo_id") > self._ids.highest())
        possible_updates = incoming.filter(~is_new)
        candidates, _ = split_by_bloom_filter(existing, possible_updates)
        return _rebalance_by_hour(
            signed_changes(candidates, possible_updates)
        ).unionByName(incoming.filter(is_new).withColumn("sign", lit(1)))

    def _cover_ids(self) -> None:
        first_unindexed_version = self._ids.table.following()
        if self.table.has(first_unindexed_version):
            self._ids.widen(
                self.table.read(self.table.newest(since=first_unindexed_version)),
                self.table.last(),
            )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each bet, partitioned so that each task covers only a few hours."""
    range_partitioned = in_id_ranges(versions, if_rising=True)
    latest_bets = get_latest_versions(range_partitioned, BET_KEY).withColumn(
        BET_HOUR, utc_hour("created_at")
    )
    return (
        _rebalance_by_hour(latest_bets)
        if range_partitioned is versions
        else latest_bets
    )


def _rebalance_by_hour(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", BET_HOUR)


def _exclude_bets(rows: DataFrame, deletes: DataFrame) -> DataFrame:
    return rows.join(deletes.select(*BET_KEY), list(BET_KEY), "left_anti")
