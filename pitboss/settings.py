"""Windows, thresholds and schedules of the alert rules."""

from __future__ import annotations

import dataclasses
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path
from typing import Any

from pitboss.functions.clock import DAY, HOUR, MINUTE, QUARTER_HOUR, SECOND

INGESTION_SLACK = 2 * MINUTE


def _require_multiples(unit: timedelta, **lengths: timedelta) -> None:
    if unit <= timedelta(0):
        raise ValueError(
            f"the grain of {', '.join(lengths)} must be positive, not {unit}"
        )
    for name, length in lengths.items():
        if length < timedelta(0) or length % unit:
            raise ValueError(f"{name} must be a whole multiple of {unit}, not {length}")


@dataclass(frozen=True)
class Wording:
    """Per-deployment overrides for a rule's alert messages. Unset fields use the built-in defaults.

    ``summary`` and ``description`` may reference labels in braces, and the value as ``{value_4f}`` or ``{value_si}``.
    ``{target_pct}`` is the target return to player.
    """

    severity: str | None = None
    summary: str | None = None
    description: str | None = None


@dataclass(frozen=True)
class VolumeRule:
    """Settings for comparing bets in the last complete ``bucket`` with the average bucket of a ``baseline`` period.

    The baseline ends ``gap`` before the bucket, so that a recent outage does not lower its own baseline.
    ``excluded_games`` have scheduled downtime: they raise no alert but still count towards the platform total.
    """

    bucket: timedelta = QUARTER_HOUR
    lag: timedelta = INGESTION_SLACK
    gap: timedelta = HOUR
    baseline: timedelta = DAY
    game_threshold_pct: float = 25.0
    total_threshold_pct: float = 50.0
    casino_threshold_pct: float = 25.0
    min_baseline_bets: float = 25.0
    excluded_games: tuple[str, ...] = ()
    max_alerts: int = 500
    every: timedelta = 5 * MINUTE
    pending: timedelta = HOUR
    wording: Wording = Wording()

    def __post_init__(self) -> None:
        _require_multiples(MINUTE, every=self.every)
        _require_multiples(self.every, bucket=self.bucket)
        _require_multiples(self.bucket, gap=self.gap, baseline=self.baseline)

    @property
    def baseline_buckets(self) -> int:
        """The number of buckets that the baseline count is averaged over, regardless of available history."""
        return self.baseline // self.bucket


@dataclass(frozen=True)
class Minimums:
    """The minimum activity for a window's return to player to be statistically meaningful."""

    bet_eur: float
    players: int
    actions: int


@dataclass(frozen=True)
class RtpWindow:
    """A rolling window, its tolerance above the target in percentage points, and its minimum activity per feed."""

    hours: int
    offset_pp: float
    slot: Minimums
    live: Minimums

    @property
    def label(self) -> str:
        return f"{self.hours}h"


@dataclass(frozen=True)
class RtpRule:
    """Settings for comparing return to player (wins / stakes, top winner excluded) with a target plus an offset."""

    target_pct: float = 94.0
    windows: tuple[RtpWindow, ...] = (
        RtpWindow(
            4, 21.0, slot=Minimums(10_000, 50, 5_000), live=Minimums(3_000, 20, 300)
        ),
        RtpWindow(
            12, 14.0, slot=Minimums(30_000, 100, 15_000), live=Minimums(8_000, 30, 600)
        ),
        RtpWindow(
            24,
            11.0,
            slot=Minimums(60_000, 200, 30_000),
            live=Minimums(15_000, 50, 1_200),
        ),
    )
    bucket: timedelta = QUARTER_HOUR
    max_alerts: int = 500
    every: timedelta = 5 * MINUTE
    pending: timedelta = QUARTER_HOUR
    wording: Wording = Wording()

    def __post_init__(self) -> None:
        if not self.windows or len(self.lengths) < len(self.windows):
            raise ValueError(
                "the RTP rule needs one or more windows, each of a different length"
            )
        _require_multiples(MINUTE, every=self.every)
        _require_multiples(self.every, bucket=self.bucket)
        _require_multiples(self.bucket, **self.lengths)

    @property
    def lengths(self) -> dict[str, timedelta]:
        """The length of each window, by label."""
        return {window.label: window.hours * HOUR for window in self.windows}


@dataclass(frozen=True)
class InactivityRule:
    """Settings for detecting games that are expected to be active but have no bets for a whole ``window``.

    An established game is expected to be active if it had ``busy_bets`` in the same window on every day of history;
    a new release, if it had ``new_release_bets`` in the preceding day.
    """

    window: timedelta = HOUR
    lag: timedelta = INGESTION_SLACK
    history_days: int = 7
    min_history_days: int = 2
    busy_bets: int = 5
    new_release_days: int = 7
    new_release_bets: int = 20
    excluded_games: tuple[str, ...] = ()
    every: timedelta = 5 * MINUTE
    pending: timedelta = timedelta(0)
    wording: Wording = Wording()

    def __post_init__(self) -> None:
        if (
            min(
                self.history_days,
                self.min_history_days,
                self.busy_bets,
                self.new_release_bets,
            )
            < 1
        ):
            raise ValueError(
                "the days of history and the numbers of bets must be at least 1"
            )
        if not timedelta(0) < self.window <= DAY:
            raise ValueError(
                f"window must be positive and at most a day, not {self.window}"
            )
        _require_multiples(MINUTE, every=self.every, lag=self.lag)
        _require_multiples(self.every, window=self.window, day=DAY)


@dataclass(frozen=True)
class QualityRule:
    """Settings for monitoring the failure rate of each of the missing-field ``checks`` over the last ``window``."""

    checks: tuple[str, ...] = (
        "casino",
        "country",
        "game",
        "currency",
        "player",
        "eur_conversion",
    )
    window: timedelta = MINUTE
    lag: timedelta = INGESTION_SLACK
    pending: timedelta = timedelta(0)
    wording: Wording = Wording()

    def __post_init__(self) -> None:
        if not self.checks or not self.window:
            raise ValueError(
                "the missing-field rule needs a window and at least one check"
            )
        _require_multiples(MINUTE, window=self.window, lag=self.lag)

    @property
    def every(self) -> timedelta:
        """The evaluation interval. It equals the window, so that each record is checked once."""
        return self.window


RuleSettings = VolumeRule | RtpRule | InactivityRule | QualityRule


@dataclass(frozen=True)
class Routing:
    """Notification recipients and message links for the built-in rules."""

    receiver: str = "on-call"
    team: str = "bi"
    rule_url: str | None = None
    silence_url: str | None = None
    dashboard_url: str | None = None


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a deployment."""

    volume: VolumeRule = VolumeRule()
    rtp: RtpRule = RtpRule()
    inactivity: InactivityRule = InactivityRule()
    quality: QualityRule = QualityRule()
    routing: Routing = Routing()


def parse_duration(text: str) -> timedelta:
    """Parse a duration string such as ``90s``, ``15m``, ``4h`` or ``8d``."""
    match = re.fullmatch(r"(\d+)([smhd])", str(text))
    if match is None:
        raise ValueError(
            f"{text!r} is not a duration such as '90s', '15m', '4h' or '8d'"
        )
    return int(match[1]) * {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}[match[2]]


def load_settings(path: str | Path, base: Settings = Settings()) -> Settings:
    """Return ``base`` with the overrides from a TOML file applied. Unknown keys raise an error."""
    return _apply_overrides(base, tomllib.loads(Path(path).read_text(encoding="utf-8")))


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = set(overrides) - {
        field.name for field in dataclasses.fields(section)
    }
    if unknown_keys:
        raise ValueError(
            f"{type(section).__name__} has no setting {', '.join(sorted(unknown_keys))}"
        )
    changes = {
        name: _parse_value(name, getattr(section, name), value)
        for name, value in overrides.items()
    }
    return dataclasses.replace(section, **changes)


def _parse_value(name: str, current: Any, value: Any) -> Any:
    if dataclasses.is_dataclass(current):
        return _apply_overrides(current, value)
    if isinstance(current, timedelta):
        return parse_duration(value)
    if isinstance(current, tuple):
        if not isinstance(value, list):
            raise ValueError(f"{name} must be a list")
        return tuple(map(_rtp_window, value) if name == "windows" else value)
    expected_type = str if current is None else type(current)
    if type(value) is not expected_type and (expected_type, type(value)) != (
        float,
        int,
    ):
        raise ValueError(f"{name} must be a {expected_type.__name__}, not {value!r}")
    return expected_type(value)


def _rtp_window(entry: Mapping[str, Any]) -> RtpWindow:
    return RtpWindow(
        **{
            **entry,
            "slot": Minimums(**entry["slot"]),
            "live": Minimums(**entry["live"]),
        }
    )
