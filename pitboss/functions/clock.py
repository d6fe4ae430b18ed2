"""UTC time arithmetic.

Everything is computed from the epoch, so no result depends on the time zone of the session or of the
machine. A *step* is the number of a period on a regular grid: with a grain of one hour, step 0 is the
first hour of 1970. Sliding windows become integer arithmetic on steps.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    year,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def now() -> datetime:
    """The current time. Only entry points ask for it; everything else is told the time."""
    return datetime.now(UTC)


def to_utc(moment: datetime) -> datetime:
    """The moment in UTC. One without a time zone is taken to be in UTC already."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def to_step_index(moment: datetime, grain: timedelta) -> int:
    """The step that holds the moment."""
    return (to_utc(moment) - EPOCH) // grain


def floor_datetime(moment: datetime, grain: timedelta) -> datetime:
    """The start of the period that holds the moment."""
    return EPOCH + to_step_index(moment, grain) * grain


def to_hour_key(moment: datetime) -> int:
    """The UTC hour that holds the moment, as a number such as 2024020912."""
    return int(f"{to_utc(moment):%Y%m%d%H}")


@dataclass(frozen=True)
class TimeRange:
    """A time range that includes its start but not its end. ``None`` leaves that side open."""

    start: datetime | None = None
    end: datetime | None = None

    def contains(self, timestamp: str) -> Column:
        """A filter on a timestamp column, in a form that Parquet scans can use."""
        bounds = ((">=", self.start), ("<", self.end))
        return _combine_conditions(
            f"{timestamp} {test} {_timestamp_sql(bound)}"
            for test, bound in bounds
            if bound
        )

    def touches_day(self, day: str) -> Column:
        """A filter on a date column, for pruning day partitions."""
        return _combine_conditions(
            f"{day} {test} DATE '{bound}'"
            for test, bound in zip((">=", "<="), self.days)
            if bound
        )

    @property
    def days(self) -> tuple[date | None, date | None]:
        """The first and the last UTC date that the span touches."""
        return (
            self.start and to_utc(self.start).date(),
            self.end and to_utc(self.end - MICROSECOND).date(),
        )

    @property
    def hours(self) -> tuple[int | None, int | None]:
        """The first and the last hour that it touches, as ``hour_at`` writes them."""
        return self.start and to_hour_key(self.start), self.end and to_hour_key(
            self.end - MICROSECOND
        )


def _combine_conditions(conditions: Iterable[str]) -> Column:
    return expr(" AND ".join(conditions) or "true")


def _timestamp_sql(moment: datetime) -> str:
    return f"timestamp_micros({to_step_index(moment, MICROSECOND)})"


ALL_TIME = TimeRange()


def latest_complete_window(
    as_of: datetime, grain: timedelta, lag: timedelta, length: timedelta
) -> TimeRange:
    """The latest window of ``length`` that ends on the grid at least ``lag`` before ``as_of``."""
    end = floor_datetime(as_of - lag, grain)
    return TimeRange(end - length, end)


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal."""
    return expr(_timestamp_sql(moment))


def floor_step_index(timestamp: Column | str, grain: timedelta) -> Column:
    """The step that holds each timestamp."""
    return floor(unix_seconds(timestamp) / (grain // SECOND))


def ceil_step_index(timestamp: str, grain: timedelta) -> Column:
    """The first step that begins at or after each timestamp."""
    return floor_step_index(col(timestamp) - lit(MICROSECOND), grain) + 1


def step_start(step: Column, grain: timedelta) -> Column:
    """The instant at which each step begins."""
    return timestamp_seconds(step * (grain // SECOND))


def truncate_timestamp(timestamp: Column | str, grain: timedelta) -> Column:
    """The start of the period that holds each timestamp."""
    return step_start(floor_step_index(timestamp, grain), grain)


def utc_day(timestamp: Column | str) -> Column:
    """The UTC date of each timestamp."""
    return date_from_unix_date(floor_step_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """The UTC hour of each timestamp, as ``hour_at`` writes it."""
    day = utc_day(timestamp)
    digits = (year(day).cast("long") * 100 + month(day)) * 100 + F.day(day)
    return digits * 100 + pmod(floor_step_index(timestamp, HOUR), lit(24))


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Elapsed seconds, with their fraction."""
    return (unix_micros(later) - unix_micros(earlier)) / 1_000_000


def minutes_between(earlier: Column | str, later: Column | str) -> Column:
    """Elapsed clock minutes."""
    return floor_step_index(later, MINUTE) - floor_step_index(earlier, MINUTE)


def add_seconds(timestamp: Column | str, seconds: Column) -> Column:
    """Each timestamp moved by a whole number of seconds."""
    return timestamp_micros(unix_micros(timestamp) + seconds.cast("long") * 1_000_000)
