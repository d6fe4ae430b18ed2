"""The minute rollup, which lets rules count distinct bets without scanning the feeds, and rollup retention reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    lag,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from pitboss.functions.clock import (
    MINUTE,
    QUARTER_HOUR,
    timestamp_literal,
    ceil_step_index,
    floor_step_index,
    step_start,
    truncate_timestamp,
    utc_day,
)
from pitboss.functions.ratios import money_sum
from pitboss.operators.bets import bet_rows
from pitboss.operators.versions import BET_KEY

CELL_KEY = ("minute_start", "feed", "game_id", "wl_id")

# A theta sketch of 2**18 entries is exact up to that many bets and never stores more than 2 MB. Above
# that the standard error is 0.2%, so an error of 1% is extremely unlikely.
SKETCH_LG_SIZE = 18

# The bulk of a key's data ends with the last arrival that has at least this fraction of its largest arrival's bets.
_BULK_SHARE = 1 / 16


def minute_and_arrival_columns() -> dict[str, Column]:
    """Return expressions for a feed row's ``minute_start`` and ``arrived_by`` (its sync time rounded up to the minute)."""
    arrived_by = step_start(ceil_step_index("synced_at", MINUTE), MINUTE)
    return {
        "minute_start": truncate_timestamp("created_at", MINUTE),
        "arrived_by": arrived_by,
    }


def build_minute_cells(feed: DataFrame, arrived_by: Column | None = None) -> DataFrame:
    """Compute distinct ``bets`` and their sketch per minute, feed, game and casino, and optionally per arrival time.

    Merging sketches never double-counts a bet, so updates, replays and overlapping loads are safe.
    Test casinos are included because a casino's test status may change after the cell is written.
    """
    keys = (
        truncate_timestamp("created_at", MINUTE).alias("minute_start"),
        *CELL_KEY[1:],
    )
    sketch_agg = theta_sketch_agg(xxhash64(*BET_KEY), SKETCH_LG_SIZE)
    return _aggregate_cells(
        bet_rows(feed), keys, arrived_by, sketch_agg, "1L AS merged_rows"
    )


def merge_cells(cells: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Merge cells into one per key, with a count of the merged rows. Cells that arrived after ``as_of`` stay separate."""
    later_arrival = as_of and when(
        col("arrived_by") > timestamp_literal(as_of), col("arrived_by")
    )
    extra_aggs = ("count(*) AS merged_rows", "max(generation) AS generation")
    return _aggregate_cells(
        cells, CELL_KEY, later_arrival, union_sketches("bet_sketch"), *extra_aggs
    )


def _aggregate_cells(
    df: DataFrame,
    keys: Sequence,
    arrived_by: Column | None,
    sketch_agg: Column,
    *extra_aggs: str,
) -> DataFrame:
    cells = df.groupBy(
        *keys, lit(arrived_by).cast("timestamp").alias("arrived_by")
    ).agg(sketch_agg.alias("bet_sketch"), *map(expr, extra_aggs))
    return cells.withColumns(
        {
            "bets": theta_sketch_estimate("bet_sketch"),
            "rollup_day": utc_day("minute_start"),
        }
    )


def union_sketches(sketches: Column | str) -> Column:
    """Return an aggregate expression that unions theta sketches."""
    return theta_union_agg(sketches, SKETCH_LG_SIZE)


def merge_by_quarter_hour(cells: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge cells into one sketch per key and quarter hour, as a first aggregation stage.

    Otherwise a single task would receive a hot key's sketch from every task that read any of its cells.
    """
    quarter = floor_step_index("minute_start", QUARTER_HOUR).alias("quarter")
    return (
        cells.groupBy(*keys, quarter)
        .agg(union_sketches("bet_sketch").alias("bet_sketch"))
        .drop("quarter")
    )


def distinct_bets(condition: Column | None = None) -> Column:
    """Return an aggregate expression that estimates distinct bets from sketches, optionally filtered by ``condition``."""
    sketches = "bet_sketch" if condition is None else when(condition, col("bet_sketch"))
    return theta_sketch_estimate(union_sketches(sketches))


def count_cells(cells: DataFrame, *keys: Column | str) -> DataFrame:
    """Count distinct ``bets`` per key from rollup cells."""
    partial_sketches = merge_by_quarter_hour(cells, *keys)
    return partial_sketches.groupBy(*partial_sketches.columns[:-1]).agg(
        distinct_bets().alias("bets")
    )


def count_new_bets_by_arrival(cells: DataFrame, *keys: Column | str) -> DataFrame:
    """Count distinct ``bets`` not seen in an earlier arrival, per key and ``known_from``. Keys should span minutes.

    A running union processes the whole sketch at every arrival, and hot keys also have more late arrivals. Arrivals
    after the bulk of a key's data therefore use a separate union, seeded with only the bets they share with the bulk.
    """
    arrivals = cells.groupBy(*keys, "known_from").agg(
        union_sketches("bet_sketch").alias("bet_sketch")
    )
    key_names = arrivals.columns[:-2]
    sketch = col("bet_sketch")
    is_late = col("is_late")
    arrivals = _flag_late_arrivals(arrivals, key_names)
    overlap = theta_intersection(
        union_sketches(when(~is_late, sketch)), union_sketches(when(is_late, sketch))
    )
    seeds = arrivals.groupBy(*key_names).agg(
        overlap.alias("bet_sketch"), bool_or(is_late).alias("is_late")
    )
    seeded_arrivals = arrivals.unionByName(
        seeds.filter(is_late).withColumn("is_start", lit(True)),
        allowMissingColumns=True,
    )
    arrival_window = Window.partitionBy(*key_names, "is_late").orderBy("known_from")
    return (
        seeded_arrivals.withColumn(
            "bets", theta_sketch_estimate(union_sketches(sketch).over(arrival_window))
        )
        .withColumn("bets", col("bets") - lag("bets", default=0).over(arrival_window))
        .filter("is_start IS NULL")
        .select(*key_names, "known_from", "bets")
    )


def _flag_late_arrivals(arrivals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_late``, which is true for arrivals after the bulk of their key's data."""
    key_window = Window.partitionBy(*keys)
    bet_count = theta_sketch_estimate("bet_sketch")
    with_size_flag = arrivals.withColumn(
        "is_large", bet_count >= F.max(bet_count).over(key_window) * _BULK_SHARE
    )
    bulk_end = F.max(expr("if(is_large, known_from, NULL)")).over(key_window)
    return with_size_flag.withColumn(
        "is_late", (col("known_from") > bulk_end).eqNullSafe(True)
    ).drop("is_large")


def bets_by_day_and_overall(cells: DataFrame) -> DataFrame:
    """Count distinct bets per feed, game and ``period``, which is a day or ``'all'``."""
    keys = ("feed", "game_id", "rollup_day")
    daily_sketches = (
        merge_by_quarter_hour(cells, *keys)
        .groupBy(*keys)
        .agg(union_sketches("bet_sketch").alias("bet_sketch"))
    )
    period_sketches = daily_sketches.withColumn(
        "period", expr("explode(array(string(rollup_day), 'all'))")
    )
    return period_sketches.groupBy("feed", "game_id", "period").agg(
        distinct_bets().alias("bets")
    )


def ggr_retention_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report the stored slot totals dropped and retained by a retention run, per day."""

    def sum_retained(amount_col: str) -> Column:
        return money_sum(expr(f"if(kept, {amount_col}, 0)")).alias(f"{amount_col}_kept")

    snapshots = before.withColumn("kept", lit(False)).unionByName(
        after.withColumn("kept", lit(True))
    )
    return snapshots.groupBy(utc_day("bucket_start").alias("bucket_day")).agg(
        expr("count_if(NOT kept) - count_if(kept) AS rows_dropped"),
        money_sum(expr("if(kept, -bet_eur, bet_eur)")).alias("bet_eur_dropped"),
        expr("count_if(kept) AS rows_kept"),
        sum_retained("bet_eur"),
        sum_retained("win_eur"),
        expr("sum(if(kept, actions, 0)) AS actions_kept"),
        expr("min(bucket_start) FILTER (WHERE kept) AS oldest_kept"),
    )


def retention_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report the stored cells dropped and retained by a retention run, per day and feed."""
    snapshots = before.withColumn("kept", lit(False)).unionByName(
        after.withColumn("kept", lit(True))
    )
    return snapshots.groupBy("rollup_day", "feed").agg(
        expr("count_if(NOT kept) - count_if(kept) AS cells_dropped"),
        expr("count_if(kept) AS cells_kept"),
        expr("min(minute_start) FILTER (WHERE kept) AS oldest_kept"),
    )
