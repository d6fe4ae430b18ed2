"""Jobs that build, maintain and query the stored rollups."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitboss.functions.clock import QUARTER_HOUR, TimeRange, step_start
from pitboss.operators import rollups, totals
from pitboss.plans.defaults import AS_OF
from pitboss.plans.inputs import Inputs
from pitboss.session import run_concurrently, scratch_dir
from pitboss.stores.bet_totals import StoredDailyCounts, StoredSlotTotals
from pitboss.stores.minute_rollup import MinuteRollup, backfill_span
from pitboss.stores.retention import RETENTION


def minute_rollup_build(
    spark: SparkSession,
    data_dir: str,
    *,
    rollup_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Run a full load of both feeds into the minute rollup, creating it if needed, and return its counts.

    Returns one row per minute, feed, game and casino with its distinct ``bets``. The table stores sketches, so
    reloading the same rows leaves the counts unchanged.
    """
    rollup = MinuteRollup(spark, rollup_dir or scratch_dir(spark, "minute_rollup"))
    rollup.load(Inputs(spark, data_dir, feed_dir=feed_dir).feed())
    return rollup.counts()


def minute_rollup_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    rollup_dir: str,
    as_of: datetime = AS_OF,
    days: int = 2,
) -> DataFrame:
    """Backfill the last ``days`` into a minute rollup that is already receiving data, and return its counts.

    Bets already in the rollup are not double-counted, so this is safe to rerun.
    """
    rollup = MinuteRollup(spark, rollup_dir)
    rollup.load(Inputs(spark, data_dir).feed(span=backfill_span(as_of, days)))
    return rollup.counts()


def minute_rollup_compact(spark: SparkSession, *, rollup_dir: str) -> DataFrame:
    """Compact a minute rollup to one row per key, and return each key's count and ``merged_rows``.

    Every load appends a row for each affected key, so streaming writes slow down reads over time. Readers see the
    old rows until the rewrite is complete.
    """
    rollup = MinuteRollup(spark, rollup_dir)
    rollup.compact()
    return rollup.cells().select(*rollups.CELL_KEY, "merged_rows", "bets")


def minute_rollup_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    retention: timedelta = RETENTION,
    rollup_dir: str | None = None,
    publish_as: str | None = None,
) -> DataFrame:
    """Expire the minute rollup's old cells, and report retained and dropped cells per day and feed.

    A cell expires once its minute is ``retention`` old. Fully expired day partitions are dropped without being read,
    and only the cutoff day is rewritten. ``publish_as`` names a view of the retained counts, which all jobs then
    keep up to date.
    """
    rollup = Inputs(spark, data_dir, rollup_dir=rollup_dir).minute_rollup()
    before = rollup.merged_cells()
    rollup.expire(as_of, retention)
    if publish_as:
        rollup.view.publish(publish_as)
    return rollups.retention_report(before, rollup.merged_cells())


def minute_rollup_summarise(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime | None = None,
    rollup_dir: str | None = None,
) -> DataFrame:
    """Write the minute rollup's summary tier for the days from ``since`` onwards, and return its hourly counts.

    Returns one row per hour, feed and game with its distinct traffic ``bets``. The tier's size does not grow with
    traffic, and the volume rule then reads its baseline from it. Later loads stay visible to the rule without a rerun.
    """
    inputs = Inputs(spark, data_dir, rollup_dir=rollup_dir)
    span = TimeRange(since)
    rollup = inputs.minute_rollup()
    rollup.summarise(inputs["casinos"], span)
    hour_start = step_start(col("first_quarter"), QUARTER_HOUR).alias("hour_start")
    return (
        rollup.summaries.read_between(*span.days)
        .filter("quarters > 1")
        .select(hour_start, "feed", "game_id", "bets")
    )


def rollup_distinct_bets(
    spark: SparkSession, data_dir: str, *, rollup_dir: str | None = None
) -> DataFrame:
    """Count distinct bets per game from the minute rollup, by day and over all history.

    Returns one row per feed, game and ``period``, which is a date or ``all``. Test casinos are excluded.
    """
    counts = rollups.bets_by_day_and_overall(
        Inputs(spark, data_dir, rollup_dir=rollup_dir).traffic_cells()
    )
    return counts.withColumn("bets", col("bets").cast("double"))


def slot_ggr_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Build the 15-minute totals of real-money slot play. The RTP alert reads them from ``slot_ggr_dir``.

    Returns one row per 15-minute bucket, game and player. Only each bet's latest version counts, so cancelled bets
    are excluded. ``slot_ggr_stream`` can then update the table incrementally.
    """
    inputs = Inputs(spark, data_dir, feed_dir=feed_dir)
    store = StoredSlotTotals(spark, out_dir or scratch_dir(spark, "slot_ggr"))
    store.build(inputs.feed("slot"), inputs)
    return store.read()


def slot_ggr_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    retention: timedelta = RETENTION,
    slot_ggr_dir: str | None = None,
    publish_as: str | None = None,
) -> DataFrame:
    """Expire old 15-minute slot totals, and report retained and dropped rows per day.

    A row expires once its bucket is ``retention`` old, and later corrections do not restore it. The feed is not
    modified. Without ``slot_ggr_dir``, the totals are built first. ``publish_as`` names a view of the retained rows,
    which all jobs then keep up to date.
    """
    if slot_ggr_dir is None:
        slot_ggr_dir = scratch_dir(spark, "slot_ggr")
        slot_ggr_rollup(spark, data_dir, out_dir=slot_ggr_dir)
    store = StoredSlotTotals(spark, slot_ggr_dir)
    before = store.read()
    store.expire(as_of, retention)
    if publish_as:
        store.view.publish(publish_as)
    return rollups.ggr_retention_report(before, store.read())


def daily_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Build the bet counts per day, game and test flag. The inactivity alert reads them from ``daily_dir``.

    Both feeds are combined, and each bet is counted once, under the key of its latest version.
    ``daily_rollup_refresh`` can then update the table incrementally.
    """
    inputs = Inputs(spark, data_dir, feed_dir=feed_dir)
    store = StoredDailyCounts(spark, out_dir or scratch_dir(spark, "daily_rollup"))
    store.build(inputs.feed(), inputs)
    return store.read()


def daily_rollup_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    daily_dir: str,
    arrived_from: datetime | None = None,
    arrived_before: datetime | None = None,
) -> DataFrame:
    """Apply the rows that arrived in a time range to a daily rollup, and return its counts before and after.

    An updated bet is subtracted from its old key and added to its new key; no day is recomputed. The first run
    creates the rollup if it is missing. Ranges may overlap because applying a row is idempotent.
    """
    inputs = Inputs(spark, data_dir)
    store = StoredDailyCounts(spark, daily_dir)
    before = store.read() if store.table.has() else None
    store.apply(
        inputs.feed().filter(
            TimeRange(arrived_from, arrived_before).contains("synced_at")
        ),
        inputs,
    )
    after = store.read()
    before = after.limit(0) if before is None else before
    joined = before.withColumnRenamed("bets", "bets_before").join(
        after.withColumnRenamed("bets", "bets_after"),
        list(totals.DailyCounts.key),
        "full",
    )
    return joined.fillna(0)


def rollup_restatement(
    spark: SparkSession, data_dir: str, *, slot_ggr_dir: str, daily_dir: str
) -> DataFrame:
    """Restate the stored slot totals and daily counts for casinos and currencies that have been reclassified.

    Returns one row per day and game, with its EUR amounts, bets and test bets before and after. Previously excluded
    bets that now qualify are restored, and keys with no remaining bets are deleted. Only the affected hours and days
    are rewritten, and no feed is read.
    """
    inputs = Inputs(spark, data_dir)
    stores = (
        StoredSlotTotals(spark, slot_ggr_dir),
        StoredDailyCounts(spark, daily_dir),
    )
    before = totals.play_by_day(*(store.read() for store in stores))
    run_concurrently(spark, *(partial(store.restate, inputs) for store in stores))
    return totals.restatement_report(
        before, totals.play_by_day(*(store.read() for store in stores))
    )
