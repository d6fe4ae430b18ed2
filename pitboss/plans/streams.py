"""Streaming jobs. Each processes the available input in about ``batches`` micro-batches of whole files, then stops.

Rerunning a job with the same ``out_dir`` processes only the files added to its source tables since the last run. With
``inbox_dir``, it reads inbox deliveries instead. Input is not copied, and late rows are never dropped.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pitboss.plans.defaults import BATCHES, SETTINGS, UNTIL
from pitboss.session import scratch_dir
from pitboss.settings import Settings
from pitboss.sources.dataset import Dataset
from pitboss.streaming.alerts import AlertStatesJob, OutboxJob
from pitboss.streaming.arrivals import ArrivalRateJob
from pitboss.streaming.closing import (
    WindowFinalizationJob,
    MissingFieldsJob,
    VolumeDropJob,
)
from pitboss.streaming.job import StreamJob
from pitboss.streaming.stored import arriving_files
from pitboss.streaming.tables import (
    CurrentBetsJob,
    GameSilenceJob,
    MinuteRollupJob,
    SlotGgrJob,
    SlotRtpWindowsJob,
)


def _run_stream(
    job: StreamJob, dataset: Dataset, inbox_dir: str | None, batches: int
) -> DataFrame:
    job.catch_up(arriving_files(job, dataset, inbox_dir, batches))
    return job.result()


def _finalise_windows(
    job: WindowFinalizationJob, as_of: datetime | None, until: datetime | None = None
) -> DataFrame:
    if as_of is None:
        return job.result_so_far(until)
    job.advance(as_of)
    return job.result()


def minute_rollup_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Incrementally maintain the minute rollup from both feeds, handling updates, late rows and restarts.

    Returns the same counts as ``minute_rollup_build``. Rows are bucketed by event time, however late they arrive.
    """
    dataset = Dataset(spark, data_dir)
    job = MinuteRollupJob(spark, out_dir or scratch_dir(spark, "minute_rollup"))
    return _run_stream(job, dataset, inbox_dir, batches)


def arrival_rate_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Count arriving rows per feed and five-minute window to reveal stalls and the bursts that follow them."""
    dataset = Dataset(spark, data_dir)
    job = ArrivalRateJob(spark, out_dir or scratch_dir(spark, "arrival_rates"))
    return _run_stream(job, dataset, inbox_dir, batches)


def current_bets_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Maintain the current state of each live bet by upserting its versions as they arrive.

    Returns one row per bet. Duplicates and late-arriving older versions are ignored.
    """
    dataset = Dataset(spark, data_dir)
    job = CurrentBetsJob(spark, out_dir or scratch_dir(spark, "current_bets"), "live")
    return _run_stream(job, dataset, inbox_dir, batches)


def slot_ggr_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Incrementally maintain the 15-minute slot totals, retracting bets that are later cancelled or corrected.

    Returns the same totals as ``slot_ggr_rollup``. A key is deleted when its last bet is retracted.
    """
    dataset = Dataset(spark, data_dir)
    job = SlotGgrJob(dataset, out_dir or scratch_dir(spark, "slot_ggr"))
    return _run_stream(job, dataset, inbox_dir, batches)


def slot_rtp_windows_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = SETTINGS,
    batches: int = BATCHES,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Maintain each slot game's RTP over 4, 12 and 24-hour windows that slide every 15 minutes.

    Returns one row per game, window length and window end with any play. A late row updates every window that
    contains it.
    """
    dataset = Dataset(spark, data_dir)
    job = SlotRtpWindowsJob(
        spark, out_dir or scratch_dir(spark, "slot_rtp_windows"), settings.rtp
    )
    return _run_stream(job, dataset, inbox_dir, batches)


def game_silence_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = UNTIL,
    settings: Settings = SETTINGS,
    batches: int = BATCHES,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Track inactivity gaps of an hour or more in which a catalog game had no bets.

    Returns one row per gap; ``resumed_at`` is null if the gap is still open at ``until``. A late row shortens or
    splits a gap.
    """
    dataset = Dataset(spark, data_dir)
    job = GameSilenceJob(
        dataset, out_dir or scratch_dir(spark, "silences"), settings.inactivity, until
    )
    return _run_stream(job, dataset, inbox_dir, batches)


def missing_dimensions_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    settings: Settings = SETTINGS,
    batches: int = BATCHES,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Run the missing-field checks on the incoming feeds, finalising each minute once after its grace period.

    Minutes whose grace period has elapsed at ``as_of`` are finalised and returned; later ones stay open for the next
    run. Without ``as_of``, nothing is finalised, and provisional results for open minutes are also stored and returned.
    """
    dataset = Dataset(spark, data_dir)
    job = MissingFieldsJob(
        dataset, out_dir or scratch_dir(spark, "missing_fields"), settings.quality
    )
    job.catch_up(arriving_files(job, dataset, inbox_dir, batches))
    return _finalise_windows(job, as_of)


def volume_drop_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    until: datetime = UNTIL,
    settings: Settings = SETTINGS,
    batches: int = BATCHES,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Evaluate bet volume as each 15-minute window closes, using the rows that had arrived by then.

    Windows whose grace period has elapsed at ``as_of`` are finalised; later ones stay open for the next run.
    Without ``as_of``, provisional results for open windows that end by ``until`` are also stored and returned.
    """
    dataset = Dataset(spark, data_dir)
    job = VolumeDropJob(
        dataset, out_dir or scratch_dir(spark, "volume_verdicts"), settings.volume
    )
    job.catch_up(arriving_files(job, dataset, inbox_dir, batches))
    return _finalise_windows(job, as_of, until)


def alert_states_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    slack: timedelta = timedelta(0),
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Update each alert's pending and firing state as evaluations arrive, and return the latest states.

    Returns one row per series that ever breached. Its events are written to ``events`` as they occur. Samples that
    arrive before their tick are buffered. To allow for late samples, ticks are buffered until the log is ``slack``
    past them. Rows that arrive even later do not affect alerts, and are stored in ``too_late`` with their rule's
    ``last_seen`` tick.
    """
    dataset = Dataset(spark, data_dir)
    job = AlertStatesJob(
        dataset["alert_rules"], out_dir or scratch_dir(spark, "alerts"), slack
    )
    return _run_stream(job, dataset, inbox_dir, batches=1)


def notification_outbox_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    slack: timedelta = timedelta(0),
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Convert incoming evaluations to chat messages and write each to an outbox exactly once.

    Returns the same messages as ``notification_digest``. A resolved alert's message is rendered from its last breach,
    even if that was in an earlier batch. Ticks and samples are buffered as in ``alert_states_stream``.
    """
    dataset = Dataset(spark, data_dir)
    job = OutboxJob(
        dataset["alert_rules"], out_dir or scratch_dir(spark, "alerts"), slack
    )
    return _run_stream(job, dataset, inbox_dir, batches=1)
