"""Version resolution for replicated tables, where every update is appended as a new row with a higher version."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from itertools import batched, starmap
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    dense_rank,
    desc,
    expr,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    zeroifnull,
)

from pitboss.functions.clock import ALL_TIME, TimeRange, ceil_step_index
from pitboss.operators.locality import in_id_ranges

# The id comes first because Spark sorts fastest when the leading column has high cardinality.
BET_KEY = ("mongo_id", "feed")

# A scan tests every row against every range, so adjacent ranges are merged above this limit.
MAX_ID_RANGES = 16

IdRange = tuple[str, str]


def get_latest_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``row_version`` for each key.

    Safe for hot keys: Spark plans this as a partial ``WindowGroupLimit``, so every task keeps one row per key
    before the shuffle, regardless of the number of versions or duplicates.
    """
    latest_first = Window.partitionBy(*keys).orderBy(desc("row_version"))
    return (
        df.withColumn("recency", row_number().over(latest_first))
        .filter("recency = 1")
        .drop("recency")
    )


def count_versions(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute the given aggregates and the exact number of distinct ``versions`` per key.

    Versions 0 to 63 are tracked in a bitmask, which is partially aggregated before the shuffle along with the
    other aggregates. Only rows with other version numbers go through the two shuffles of a distinct count.
    """
    fits_bitmask = "row_version BETWEEN 0 AND 63"
    bitmask_count = expr(
        f"bit_count(bit_or(if({fits_bitmask}, shiftleft(1L, int(row_version)), 0L)))"
    )
    overflow = (
        df.filter(f"NOT ({fits_bitmask})")
        .groupBy(*keys)
        .agg(count_distinct("row_version").alias("others"))
    )
    return (
        df.groupBy(*keys)
        .agg(*aggregates, bitmask_count.alias("versions"))
        .join(overflow, list(keys), "left")
        .withColumn("versions", col("versions") + zeroifnull("others"))
        .drop("others")
    )


def get_active_dimension(table: DataFrame, key: str) -> DataFrame:
    """Return the active rows of a reference table. A deleted key does not fall back to an older version."""
    return get_latest_versions(table, [key]).filter("is_deleted IS NOT TRUE")


def current_bets(
    feed: DataFrame,
    time_range: TimeRange = ALL_TIME,
    pruned_feed: DataFrame | None = None,
) -> DataFrame:
    """Return the latest version of each bet, if that version's ``created_at`` is in ``time_range``.

    ``pruned_feed`` is an optional cheaper view of the feed that still contains all rows in the range, such as only
    the relevant days. If it is given, only ids, versions and timestamps are read from the full feed.
    """
    if time_range == ALL_TIME:
        return get_latest_versions(feed, BET_KEY)
    in_range, competing = _get_competing_versions(feed, time_range, pruned_feed)
    competing = competing.selectExpr(
        "mongo_id AS rival_id", "feed AS rival_feed", "row_version AS rival_version"
    )
    is_superseded = expr(
        "mongo_id = rival_id AND feed = rival_feed AND row_version < rival_version"
    )
    return get_latest_versions(in_range, BET_KEY).join(
        competing, is_superseded, "left_anti"
    )


def compute_validity_intervals(
    feed: DataFrame,
    time_range: TimeRange,
    interval: timedelta,
    pruned_feed: DataFrame | None = None,
) -> DataFrame:
    """Return the versions created in ``time_range``, each with the ticks at which it was the highest version received.

    Ticks are steps of ``interval`` from ``known_from`` through ``known_to``, which is null for the current version.
    """
    versions = DataFrame.unionByName(
        *_get_competing_versions(feed, time_range, pruned_feed, "synced_at"),
        allowMissingColumns=True,
    )
    versions = versions.withColumn("known_from", ceil_step_index("synced_at", interval))
    latest_first = Window.partitionBy(*BET_KEY).orderBy(
        desc("row_version"), "known_from"
    )
    superseded_at = F.min("known_from").over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        get_latest_versions(versions, (*BET_KEY, "known_from"))
        .withColumn("known_to", superseded_at - 1)
        .filter(
            "created_at IS NOT NULL AND (known_to IS NULL OR known_to >= known_from)"
        )
    )


def _get_competing_versions(
    feed: DataFrame,
    time_range: TimeRange,
    pruned_feed: DataFrame | None,
    *extra_cols: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows in ``time_range``, and the keys and versions of rows outside it that might supersede them.

    The minimum and maximum in-range ids are pushed down to the second scan as a runtime filter. When ids increase
    with time, Parquet statistics let it skip the rest of history; other ids only make data skipping less effective.
    """
    is_in_range = time_range.contains("created_at")
    in_range = (feed if pruned_feed is None else pruned_feed).filter(is_in_range)
    ids = in_range.select("mongo_id")
    # Spark would merge min and max aggregates into one subquery, whose result it cannot push down to a scan.
    min_id, max_id = (
        ids.orderBy(order("mongo_id")).limit(1).scalar() for order in (asc, desc)
    )
    out_of_range = feed.filter(~is_in_range & col("mongo_id").between(min_id, max_id))
    return in_range, out_of_range.select(*BET_KEY, "row_version", *extra_cols).join(
        ids, "mongo_id", "left_semi"
    )


def current_bets_with_versions(feed: DataFrame) -> DataFrame:
    """Return the latest version of each bet, with its number of distinct ``versions``.

    If ``in_id_ranges`` can partition the feed, only one further sort is needed. Otherwise, the feed is partially
    aggregated before the shuffle.
    """
    if (partitioned := in_id_ranges(feed)) is not feed:
        oldest_first = Window.partitionBy(*BET_KEY).orderBy("row_version")
        window_cols = {
            "versions": dense_rank().over(oldest_first),
            "has_next": lead(lit(True)).over(oldest_first),
        }
        latest = partitioned.withColumns(window_cols).filter("has_next IS NULL")
        return latest.select(*feed.columns, col("versions").cast("long"))
    latest = max_by(
        struct(*(name for name in feed.columns if name not in BET_KEY)), "row_version"
    )
    aggregated = count_versions(feed, BET_KEY, latest.alias("newest"))
    return aggregated.select(*BET_KEY, "newest.*", "versions").select(
        *feed.columns, "versions"
    )


def compute_id_ranges(bets: DataFrame, *periods: Column | str) -> list[IdRange]:
    """Return sorted id ranges covering the given bets, for looking them up in a large table.

    Runs a small job to collect each period's minimum and maximum id. When ids increase with time, the ranges exclude
    periods containing none of these bets; other ids only make the ranges less selective.
    """
    return sorted(
        row[-2:]
        for row in bets.groupBy(*periods)
        .agg(F.min("mongo_id"), F.max("mongo_id"))
        .collect()
    )


def id_range_filter(ranges: Sequence[IdRange]) -> Column:
    """Build a Parquet pushdown filter matching at least the ids in ``ranges``, as returned by ``compute_id_ranges``."""
    batches = batched(ranges, math.ceil(len(ranges) / MAX_ID_RANGES) or 1)
    bounds = ((batch[0][0], max(max_id for _, max_id in batch)) for batch in batches)
    return reduce(or_, starmap(col("mongo_id").between, bounds), lit(False))


def signed_changes(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the changelog for upserting ``arrivals`` into ``stored``. Both must have one row per bet.

    A new bet or higher version is emitted with ``sign`` 1, and the row it supersedes with ``sign`` -1.
    """
    join_keys = list(BET_KEY)
    row_struct = struct(*arrivals.columns)
    existing = stored.join(arrivals.select(*join_keys), join_keys, "left_semi").select(
        *join_keys, row_struct.alias("known")
    )
    return (
        arrivals.select(*join_keys, row_struct.alias("arrival"))
        .join(existing, join_keys, "left")
        .filter("known IS NULL OR arrival.row_version > known.row_version")
        .selectExpr("stack(2, arrival, 1, known, -1) AS (changed, sign)")
        .filter("changed IS NOT NULL")
        .select("changed.*", "sign")
    )
