"""Tests for matching alerts to incidents recorded in support tickets."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pitboss.functions.clock import to_utc
from pitboss.operators import detection
from tests.support.compare import collect_rows
from tests.support.tables import at, make_df, ticket, updated


def count_outcomes(
    spark, events: list[tuple], tickets: list[dict], kind: str = detection.OUTAGE
) -> Counter:
    rows = [
        (game_id, to_utc(eval_ts), event, to_utc(active_since))
        for game_id, eval_ts, event, active_since in events
    ]
    history_df = spark.createDataFrame(
        rows, "game_id string, eval_ts timestamp, event string, active_since timestamp"
    )
    incidents_df = detection.known_incidents(make_df(spark, "known_incidents", tickets))
    outcomes_df = detection.match_alerts_to_incidents(
        detection.build_alert_intervals(history_df, "rule", kind, ["game_id"]),
        incidents_df,
    )
    return Counter(
        collect_rows(outcomes_df, "outcome", "incident_id", "series", "delay_minutes")
    )


REELS_EVENTS = [
    ("reels", at("11:00"), "fired", at("10:00")),
    ("reels", at("13:00"), "resolved", at("10:00")),
]


def test_matches_overlapping_but_not_adjacent_intervals(spark):
    intervals = [
        ("09:00", "10:00"),
        ("09:00", "10:00:01"),
        ("12:59:30", "14:00"),
        ("13:00", "14:00"),
    ]
    assert count_outcomes(
        spark,
        REELS_EVENTS,
        [
            ticket(incident_id, *map(at, interval))
            for incident_id, interval in enumerate(intervals)
        ],
    ) == {
        ("missed", 0, None, None): 1,
        ("detected", 1, "game_id=reels", 120.0): 1,
        ("detected", 2, "game_id=reels", -119.5): 1,
        ("missed", 3, None, None): 1,
    }


def test_requires_matching_kind_and_game_and_uses_latest_valid_tickets(spark):
    interval = (at("10:30"), at("11:30"))
    withdrawn = ticket(4, *interval)
    corrected = ticket(5, *interval, game_id="reels")
    tickets = [
        ticket(1, *interval, game_id=""),
        ticket(2, *interval, kind="OVERPAYMENT"),
    ]
    tickets += [
        ticket(3, *interval, kind="outage"),
        ticket(6, at("11:00"), at("11:00")),
    ]
    tickets += [
        withdrawn,
        updated(withdrawn, is_deleted=True),
        corrected,
        *[updated(corrected, game_id="wheel")] * 2,
    ]
    assert count_outcomes(spark, REELS_EVENTS, tickets) == {
        ("unexplained", None, "game_id=reels", None): 1,
        **{("missed", incident_id, None, None): 1 for incident_id in (1, 2, 5)},
    }


def test_bad_data_incidents_match_any_game(spark):
    tickets = [ticket(1, at("11:00"), None, kind=detection.BAD_DATA, game_id="wheel")]
    assert count_outcomes(spark, REELS_EVENTS, tickets, detection.BAD_DATA) == {
        ("detected", 1, "game_id=reels", 0.0): 1
    }


def test_open_ended_intervals_match_once_despite_distant_start_times(spark):
    unresolved_alert = ("wheel", at("00:00", day=1), "fired", at("00:00", day=1))
    tickets = [
        ticket(1, datetime(1990, 1, 1), None),
        ticket(2, datetime(2090, 1, 1), None),
    ]
    pairs = sorted(
        row[1:3]
        for row in count_outcomes(
            spark, [*REELS_EVENTS, unresolved_alert], tickets
        ).elements()
    )
    assert pairs == [(1, "game_id=reels"), (1, "game_id=wheel"), (2, "game_id=wheel")]


def test_all_incidents_are_missed_without_alerts(spark):
    assert count_outcomes(spark, [], [ticket(1, at("10:00"), None)]) == {
        ("missed", 1, None, None): 1
    }
