"""Jobs that ingest the replicated feeds and report feed metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pitboss.functions.clock import MINUTE
from pitboss.operators import arrivals, bets, dimensions, versions
from pitboss.plans.defaults import UNTIL
from pitboss.plans.inputs import Inputs
from pitboss.session import scratch_dir
from pitboss.streaming.stored import arriving_files
from pitboss.streaming.tables import LandingJob


def feed_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Ingest both feeds into one normalised table, partitioned by event day. Reruns append only new files.

    All rows are kept, including old versions and duplicates. Rules that use raw rows read the table via ``feed_dir``.
    The feeds arrive roughly in time order, so each task writes to few partitions without a shuffle. If
    ``inbox_dir`` is set, the files delivered there are ingested instead.
    """
    job = LandingJob(spark, out_dir or scratch_dir(spark, "feed"))
    job.catch_up(arriving_files(job, Inputs(spark, data_dir), inbox_dir))
    return job.result()


def current_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bet, with its version count.

    One row per feed and bet, using the highest version regardless of arrival order. No filters are applied.
    """
    return versions.current_bets_with_versions(Inputs(spark, data_dir).feed())


def current_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current casinos, currencies and games, flagging those excluded from reporting.

    One row per ``dimension`` and key whose highest version is not deleted.
    """
    inputs = Inputs(spark, data_dir)
    return dimensions.listed_entries(
        inputs["casinos"], inputs["currencies"], inputs["games"]
    )


def real_money_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily bet counts and EUR amounts removed by each real-money filter.

    One row per feed, day and ``outcome``. Each bet counts once, under the first filter that removes its current
    version: unsettled, test casino, fun currency or free spins. The remaining bets count as real money.
    """
    inputs = Inputs(spark, data_dir)
    return bets.outcome_funnel(
        versions.current_bets(inputs.feed()), inputs["casinos"], inputs["currencies"]
    )


def settlement_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count settled real-money bets that were later withdrawn or corrected, and sum the changes in EUR.

    One row per feed and day, comparing each bet's first real-money version with its current one. The RTP alert
    uses the former and its backtests use the latter, so this measures the possible discrepancy between them.
    """
    inputs = Inputs(spark, data_dir)
    return bets.summarise_revisions(
        inputs.feed(), inputs["casinos"], inputs["currencies"]
    )


def row_version_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much updates and duplicates inflate each game's raw row count over its distinct bet count.

    One row per feed, game and day with traffic. This is the error in ``volume_drop_raw``, which counts rows.
    """
    return bets.version_inflation(Inputs(spark, data_dir).traffic())


def ingestion_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = UNTIL,
    every: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Compute the lag between each tick and each feed's latest event minute, to detect replication stalls.

    One row per feed and tick. During a stall ``newest_minute`` stays constant and ``lag_minutes`` increases.
    """
    return arrivals.rollup_lag_history(
        bets.bet_rows(Inputs(spark, data_dir).feed()), every, until
    )


def late_row_report(
    spark: SparkSession, data_dir: str, *, slack_minutes: Sequence[int] = (1, 2, 5, 15)
) -> DataFrame:
    """Count the rows and bets the per-minute checks would miss for each allowed lateness in ``slack_minutes``.

    One row per feed, day and ``slack_minutes`` value. A row is late if it arrives more than that many minutes after
    its event minute ends. A bet is missed if all of its rows are late.
    """
    return arrivals.count_late_rows(Inputs(spark, data_dir).feed(), slack_minutes)


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail quantiles of ingestion lag per feed and hour.

    One row per feed and arrival hour, with lag in seconds. The quantiles are approximate; the maximum is exact.
    """
    return arrivals.lag_quantiles(Inputs(spark, data_dir).feed())
