"""Tests for row version resolution and the filters that depend on it."""

from __future__ import annotations

from random import Random

import pytest

from pitboss.functions.clock import MINUTE, TimeRange, to_step_index
from pitboss.operators import bets, dimensions, versions
from tests.support.compare import collect_rows
from tests.support.tables import at, bet, make_feed_df, make_df, reference_row, updated


def test_casino_exclusion_uses_latest_version(spark):
    deleted_casino = reference_row(wl_id="deleted", is_test=True)
    reclassified_casino = reference_row(wl_id="reformed", is_test=True)
    restored_casino = reference_row(wl_id="restored", is_test=True, is_deleted=True)
    casinos = [
        deleted_casino,
        reclassified_casino,
        restored_casino,
        reference_row(wl_id="", is_test=True),
    ]
    casinos += [
        updated(deleted_casino, is_deleted=True),
        updated(reclassified_casino, is_test=None),
        updated(restored_casino, is_deleted=False),
    ]
    rows = [
        bet(at("10:00"), wl_id=casino)
        for casino in ("deleted", "reformed", "restored", "unknown", None)
    ]
    filtered_df = dimensions.exclude_test_casinos(
        make_df(spark, "live_bets", rows), make_df(spark, "casinos", casinos * 2)
    )
    assert sorted(collect_rows(filtered_df, "wl_id")) == [
        ("deleted",),
        ("reformed",),
        ("unknown",),
    ]


def test_real_money_excludes_bet_cancelled_in_later_version(spark):
    cancelled_bet = bet(at("10:00"))
    settled_bet = bet(at("10:00"), status="OPEN")
    rows = [
        updated(cancelled_bet, status="CANCELLED"),
        cancelled_bet,
        settled_bet,
        updated(settled_bet, status="FINALIZED"),
    ]
    current_df = versions.current_bets(make_feed_df(spark, live=rows))
    real_money_df = bets.real_money(
        current_df, make_df(spark, "casinos"), make_df(spark, "currencies")
    )
    assert collect_rows(real_money_df, "mongo_id") == [(settled_bet["mongo_id"],)]


def test_newer_version_outside_time_range_supersedes_one_inside(spark):
    moved_out_bet = bet(at("10:30"), game_id="leaving")
    moved_in_bet = bet(at("09:00"), game_id="entering")
    rows = [
        moved_out_bet,
        updated(moved_out_bet, created_at=at("11:00")),
        moved_in_bet,
        updated(moved_in_bet, created_at=at("10:00")),
    ]
    feed_df = make_feed_df(spark, live=rows)
    time_range = TimeRange(at("10:00"), at("11:00"))
    assert collect_rows(versions.current_bets(feed_df, time_range), "game_id") == [
        ("entering",)
    ]
    assert (
        versions.current_bets(feed_df, TimeRange(at("20:00"), at("21:00"))).count() == 0
    )


def test_counts_distinct_versions_for_arbitrary_version_numbers(spark):
    versions_by_id = {
        "low": [0, 1, 1, 63],
        "high": [-1, 64, 64, 128, 2**62],
        "mixed": [1, 65, 65, -63],
    }
    rows = [
        bet(at("10:00"), mongo_id=bet_id, row_version=version)
        for bet_id in versions_by_id
        for version in versions_by_id[bet_id]
    ]
    current_df = versions.current_bets_with_versions(make_feed_df(spark, live=rows))
    expected = [
        (bet_id, max(row_versions), len(set(row_versions)))
        for bet_id, row_versions in versions_by_id.items()
    ]
    assert sorted(
        collect_rows(current_df, "mongo_id", "row_version", "versions")
    ) == sorted(expected)


@pytest.mark.parametrize("days", [0, 2, 3 * versions.MAX_ID_RANGES])
def test_id_ranges_cover_all_target_bets_and_exclude_ids_between_days(spark, days):
    stored_df = spark.range(6_000).selectExpr(
        "format_string('%04d', id) AS mongo_id", "id div 100 AS day"
    )
    target_df = stored_df.filter(f"day < {days} AND right(mongo_id, 2) IN ('10', '19')")
    matched_df = stored_df.filter(
        versions.id_range_filter(versions.compute_id_ranges(target_df, "day"))
    )
    assert target_df.exceptAll(matched_df).isEmpty()
    assert matched_df.count() == (
        10 * days if days <= versions.MAX_ID_RANGES else 210 * versions.MAX_ID_RANGES
    )


def test_only_new_bets_and_higher_versions_produce_changes(spark):
    replaced_bet, duplicate_bet, stale_bet, new_bet = (
        bet(at("10:00"), game_id=name)
        for name in ("replaced", "copied", "ahead", "new")
    )
    stored_df = make_feed_df(
        spark, live=[replaced_bet, duplicate_bet, updated(stale_bet)]
    )
    incoming_df = make_feed_df(
        spark,
        live=[
            updated(updated(replaced_bet), game_id="moved"),
            duplicate_bet,
            stale_bet,
            new_bet,
        ],
    )
    changes = collect_rows(
        versions.signed_changes(stored_df, incoming_df),
        "game_id",
        "row_version",
        "sign",
    )
    assert sorted(changes) == [("moved", 3, 1), ("new", 1, 1), ("replaced", 1, -1)]


def test_version_is_valid_from_arrival_until_higher_version_arrives(spark):
    first_version = bet(at("10:00"), synced_at=at("10:05"))
    rows = [
        first_version,
        {**first_version, "synced_at": at("10:06")},
        updated(first_version, synced_at=at("10:30")),
    ]
    rows += [{**first_version, "row_version": 3, "synced_at": at("10:15:01")}]
    rows += [
        {
            **first_version,
            "row_version": 4,
            "created_at": at("09:00"),
            "synced_at": at("10:45"),
        }
    ]
    intervals_df = versions.compute_validity_intervals(
        make_feed_df(spark, live=rows), TimeRange(at("10:00"), at("11:00")), 5 * MINUTE
    )
    step_indices = [
        to_step_index(at(time_str), 5 * MINUTE)
        for time_str in ("10:05", "10:15", "10:20", "10:40")
    ]
    assert sorted(
        collect_rows(intervals_df, "row_version", "known_from", "known_to")
    ) == [(1, *step_indices[:2]), (3, *step_indices[2:])]


def test_time_range_deduplication_matches_full_feed_with_random_ids(spark):
    rng = Random(3)
    time_range = TimeRange(at("10:00"), at("11:00"))
    bet_ids = [f"{rng.getrandbits(96):024x}" for _ in range(200)]
    rows = [
        bet(
            at("09:00") + rng.randrange(180) * MINUTE,
            mongo_id=bet_id,
            row_version=version,
        )
        for bet_id in bet_ids
        for version in (1, 2)
    ]
    expected = [
        (row["mongo_id"], 2)
        for row in rows[1::2]
        if time_range.start <= row["created_at"] < time_range.end
    ]
    current_df = versions.current_bets(make_feed_df(spark, live=rows), time_range)
    assert sorted(collect_rows(current_df, "mongo_id", "row_version")) == sorted(
        expected
    )


def test_only_slot_rows_require_positive_stake_to_count_as_bets(spark):
    rows = [bet(at("10:00"), bet_size=size) for size in (0, None, -1, 0.01)]
    counts_df = bets.count_bets(
        bets.bet_rows(make_feed_df(spark, slot=rows, live=rows * 2)), "feed"
    )
    assert sorted(collect_rows(counts_df)) == [("live", 4), ("slot", 1)]
