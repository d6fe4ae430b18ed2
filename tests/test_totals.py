"""Tests that updates to stored slot totals and daily counts are incremental, exact and idempotent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from pitboss.functions.clock import DAY, HOUR
from pitboss.operators.versions import MAX_ID_RANGES
from pitboss.plans import rollups, rollups_sql
from pitboss.session import shared_dir
from pitboss.sources.dataset import Dataset
from pitboss.sources.files import Folder
from pitboss.stores.bet_totals import BetTotals, StoredDailyCounts, StoredSlotTotals
from tests.support.compare import assert_matches_sql, collect_rows
from tests.support.stops import Stopped, fail_from_commit
from tests.support.tables import (
    at,
    bet,
    make_feed_df,
    make_df,
    reference_row,
    on,
    updated,
)
from tests.support.traffic import rows_written

# Five players have a bet each in every hour from 21:00 on the 8th to 03:00 on the 9th.
HISTORY = [
    bet(at("21:20", day=8) + hour * HOUR, wl_user_id=user)
    for hour in range(6)
    for user in "abcde"
]
FIRST, LAST = HISTORY[0], HISTORY[-1]


@pytest.fixture
def reference(spark) -> dict:
    return {name: make_df(spark, name) for name in ("casinos", "currencies")}


@pytest.fixture
def slots(spark, tmp_path, reference) -> StoredSlotTotals:
    totals = StoredSlotTotals(spark, str(tmp_path))
    totals.build(make_feed_df(spark, slot=HISTORY), reference)
    return totals


def test_apply_rewrites_only_affected_partitions(spark, tmp_path, reference, slots):
    def apply_and_count_writes(*rows) -> dict:
        return rows_written(
            tmp_path, lambda: slots.apply(make_feed_df(spark, slot=rows), reference)
        )

    assert apply_and_count_writes(bet(at("01:59:59"))) == {
        "changes": 1,
        "entries/bet_hour=2024020901": 6,
        "bet_hour=2024020901": 6,
    }
    assert apply_and_count_writes(updated(FIRST, created_at=at("00:15"))) == {
        "changes": 2,
        "entries/bet_hour=2024020821": 4,
        "entries/bet_hour=2024020900": 6,
        "bet_hour=2024020821": 4,
        "bet_hour=2024020900": 5,
    }
    assert apply_and_count_writes(updated(LAST, status="FINALIZED")) == {
        "changes": 2,
        "entries/bet_hour=2024020902": 5,
    }
    assert apply_and_count_writes(FIRST, LAST, HISTORY[7]) == {}


def test_apply_cleans_up_staging_tables(spark, reference, slots):
    shared_folder = Folder(spark, shared_dir(spark))
    staged_before = shared_folder.matches("stage-*")
    slots.apply(
        make_feed_df(spark, slot=[updated(FIRST, status="CANCELLED")]), reference
    )
    assert shared_folder.matches("stage-*") == staged_before


def test_apply_prunes_partitions_by_id_range(spark, tmp_path, reference, slots):
    slots.apply(make_feed_df(spark, slot=[bet(at("05:00"))]), reference)
    for file in tmp_path.glob("**/bet_hour=202402090[01]/*.parquet"):
        file.write_text("Made up for the test: opening this file would fail.")
    slots.apply(
        make_feed_df(
            spark, slot=[updated(row, converted_win=2) for row in (FIRST, LAST)]
        ),
        reference,
    )
    assert collect_rows(
        slots.table.read([2024020821, 2024020902]).groupBy().sum("win_eur", "actions")
    ) == [(4, 10)]


def test_scattered_late_updates_skip_intervening_partitions(spark, tmp_path, reference):
    history = [
        bet(at("00:20", day=1) + hour * HOUR) for hour in range(2 * MAX_ID_RANGES + 4)
    ]
    totals = StoredSlotTotals(spark, str(tmp_path))
    totals.build(make_feed_df(spark, slot=history), reference)
    totals.apply(make_feed_df(spark, slot=history[:1]), reference)
    for file in tmp_path.glob("entries/*/bet_hour=*[13579]/*.parquet"):
        file.write_text("Made up for the test: opening this file would fail.")
    late_rows = [updated(row, converted_win=1) for row in history[::2]]
    totals.apply(make_feed_df(spark, slot=late_rows), reference)
    assert collect_rows(totals.read().groupBy().sum("win_eur", "actions")) == [
        (len(late_rows), len(history))
    ]


def test_daily_counts_update_incrementally(spark, tmp_path, reference):
    daily_counts = StoredDailyCounts(spark, str(tmp_path))
    daily_counts.build(make_feed_df(spark, live=HISTORY), reference)
    # Delete one hour's entries so that recomputing the whole day would undercount.
    for file in tmp_path.glob("entries/*/bet_hour=2024020900/*.parquet"):
        file.unlink()
    incoming_df = make_feed_df(
        spark, live=[updated(LAST, wl_id="sandbox"), bet(at("02:00"), game_id=None)]
    )
    assert set(
        rows_written(tmp_path, lambda: daily_counts.apply(incoming_df, reference))
    ) == {
        "changes",
        "entries/bet_hour=2024020902",
        "bet_day=2024-02-09",
    }
    assert sorted(collect_rows(daily_counts.read())) == [
        (on(8), "reels", False, 15),
        (on(9), "", False, 1),
        (on(9), "reels", False, 14),
        (on(9), "reels", True, 1),
    ]


def test_key_with_bets_is_retained_when_amounts_sum_to_zero(spark, reference, slots):
    offsetting_bet = bet(FIRST["created_at"], wl_user_id="a", converted_bet=-10)
    slots.apply(
        make_feed_df(
            spark, slot=[offsetting_bet, updated(HISTORY[1], status="CANCELLED")]
        ),
        reference,
    )
    first_hour_df = slots.table.read([2024020821])
    assert sorted(collect_rows(first_hour_df, "wl_user_id", "bet_eur", "actions"))[
        :2
    ] == [("a", 0, 2), ("c", 10, 1)]


def test_late_data_does_not_recreate_expired_buckets(spark, reference, slots):
    backdated_bet = updated(LAST, created_at=FIRST["created_at"])
    slots.apply(make_feed_df(spark, slot=[backdated_bet]), reference)
    for as_of in (at("22:15"), at("10:00")):
        slots.expire(as_of, retention=DAY)
    late_rows = [
        bet(at("22:29", day=8)),
        bet(at("22:30", day=8)),
        updated(HISTORY[1], status="CANCELLED"),
        LAST,
    ]
    slots.apply(
        make_feed_df(
            spark, slot=[*late_rows, updated(FIRST, created_at=at("23:20", day=8))]
        ),
        reference,
    )
    assert sorted(
        collect_rows(slots.read().groupBy("bucket_start").sum("actions"))
    ) == [
        (at("22:30", day=8), 1),
        (at("23:15", day=8), 6),
        (at("00:15"), 5),
        (at("01:15"), 5),
        (at("02:15"), 4),
    ]


def count_full_entries(totals: StoredSlotTotals) -> dict[int, tuple[int, int]]:
    """Return (full, total) entry counts per hour. Full entries exclude tombstones (only ID, version and time)."""
    has_payload = "counts OR coalesce(game_id, wl_id, wl_user_id, currency, string(bet_eur), string(win_eur)) IS NOT NULL"
    hourly_counts_df = (
        totals.entries.table.read()
        .groupBy("bet_hour")
        .agg(count_if(expr(has_payload)), count("*"))
    )
    return {
        hour: (full_count, total_count)
        for hour, full_count, total_count in hourly_counts_df.collect()
    }


def test_expiry_tombstones_each_partition_once_and_late_entries_on_arrival(
    spark, tmp_path, reference, slots
):
    def expire_and_count_entry_writes(as_of) -> dict:
        write_counts = rows_written(
            tmp_path,
            lambda: StoredSlotTotals(spark, str(tmp_path)).expire(as_of, retention=DAY),
        )
        return {
            path: row_count
            for path, row_count in write_counts.items()
            if path.startswith("entries")
        }

    assert expire_and_count_entry_writes(at("22:10")) == {
        "entries/bet_hour=2024020821": 5
    }
    assert expire_and_count_entry_writes(at("22:59")) == {}
    assert expire_and_count_entry_writes(at("23:00")) == {
        "entries/bet_hour=2024020822": 5
    }
    slots.apply(
        make_feed_df(
            spark, slot=[bet(at("21:40", day=8)), updated(HISTORY[5], converted_win=1)]
        ),
        reference,
    )
    retained_counts = dict.fromkeys(
        (2024020823, 2024020900, 2024020901, 2024020902), (5, 5)
    )
    assert count_full_entries(slots) == {
        2024020821: (0, 6),
        2024020822: (0, 5),
        **retained_counts,
    }


def test_tombstone_rejects_older_versions_and_accepts_newer_ones(
    spark, tmp_path, reference
):
    misdated_bet = bet(at("01:00"), wl_user_id="misdated")
    totals = StoredSlotTotals(spark, str(tmp_path))
    totals.build(
        make_feed_df(
            spark, slot=[FIRST, updated(misdated_bet, created_at=FIRST["created_at"])]
        ),
        reference,
    )
    totals.expire(at("23:00"), retention=DAY)
    totals.apply(
        make_feed_df(
            spark, slot=[misdated_bet, updated(FIRST, created_at=at("02:00"))]
        ),
        reference,
    )
    assert collect_rows(
        totals.read(), "bucket_start", "wl_user_id", "bet_eur", "actions"
    ) == [(at("02:00"), "a", 10, 1)]


def test_expiry_interrupted_before_tombstoning_completes_on_retry(
    spark, reference, slots
):
    with fail_from_commit(2), pytest.raises(Stopped):
        slots.expire(at("22:30"), retention=DAY)
    slots.apply(make_feed_df(spark, slot=[updated(LAST, converted_win=3)]), reference)
    slots.expire(at("22:30"), retention=DAY)
    slots.restate(reference)
    assert count_full_entries(slots)[2024020821] == (0, 5)
    assert collect_rows(slots.read().groupBy().sum("win_eur", "actions")) == [(3, 20)]


def test_restatement_skips_expired_entry_partitions(spark, tmp_path, reference, slots):
    slots.apply(
        make_feed_df(spark, slot=[bet(at("23:50", day=8), currency="GEM")]), reference
    )
    slots.expire(at("23:30"), retention=DAY)
    for file in tmp_path.glob("entries/*/bet_hour=202402082[12]/*.parquet"):
        file.write_text("Made up for the test: opening this file would fail.")
    updated_reference = reference | {
        "currencies": make_df(
            spark, "currencies", [reference_row(symbol="GEM", is_fun=True)]
        )
    }
    StoredSlotTotals(spark, str(tmp_path)).restate(updated_reference)
    assert collect_rows(slots.read().agg(F.min("bucket_start"), F.sum("actions"))) == [
        (at("00:15"), 15)
    ]


def test_interrupted_update_is_recovered_by_any_next_batch(spark, reference, slots):
    """Fail on the entries and totals commits, which follow the ID range and change commits."""
    for failing_commit in (3, 4):
        with fail_from_commit(failing_commit), pytest.raises(Stopped):
            slots.apply(
                make_feed_df(
                    spark,
                    slot=[
                        updated(HISTORY[failing_commit], converted_win=failing_commit)
                    ],
                ),
                reference,
            )
        slots.apply(
            make_feed_df(
                spark,
                slot=[bet(at("09:00"), converted_win=100), HISTORY[failing_commit]],
            ),
            reference,
        )
    assert collect_rows(slots.read().groupBy().sum("win_eur", "actions")) == [(207, 32)]
    assert slots.entries.table.read().count() == 32


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (StoredSlotTotals, rollups_sql.SLOT_GGR_ROLLUP),
        (StoredDailyCounts, rollups_sql.DAILY_ROLLUP),
    ],
    ids=["slots", "daily"],
)
def test_totals_match_sql_after_reclassification_and_commit_failures(
    spark, awkward_dir, tmp_path, kind, sql
):
    dataset = Dataset(spark, awkward_dir)
    totals = kind(spark, str(tmp_path))
    incorrect_reference = {
        "casinos": make_df(
            spark,
            "casinos",
            [
                reference_row(wl_id="other", is_test=True),
                reference_row(wl_id="", is_test=True),
            ],
        ),
        "currencies": make_df(
            spark,
            "currencies",
            [
                reference_row(symbol="EUR", is_fun=True),
                reference_row(symbol="", is_fun=True),
            ],
        ),
    }
    with fail_from_commit(3), pytest.raises(Stopped):
        totals.build(dataset.feed().filter("hash(*) > 0"), incorrect_reference)
    with fail_from_commit(3), pytest.raises(Stopped):
        totals.restate(dataset)
    totals.apply(dataset.feed().filter("hash(*) <= 0"), dataset)
    assert_matches_sql(totals.read(), awkward_dir, sql)


def test_restatement_adds_and_removes_reclassified_bets_in_affected_partitions_only(
    spark, tables, tmp_path
):
    rows = [
        bet(at("08:00"), wl_id="casino"),
        bet(at("09:00"), wl_id="sandbox", converted_win=7),
        bet(at("09:00"), wl_id="sandbox", currency="FUN"),
        bet(at("10:00"), wl_id="other", game_id="wheel", converted_bet=3),
        bet(at("11:00"), wl_id="casino", game_id="dice", currency="GEM", bet_size=0),
    ]
    rollup_dirs = {
        "slot_ggr_dir": str(tmp_path / "slots"),
        "daily_dir": str(tmp_path / "daily"),
    }
    rollups.slot_ggr_rollup(
        spark, tables(slot_actions=rows), out_dir=rollup_dirs["slot_ggr_dir"]
    )
    rollups.daily_rollup(
        spark, tables(slot_actions=rows), out_dir=rollup_dirs["daily_dir"]
    )
    casinos = [
        reference_row(wl_id="sandbox", is_test=True, is_deleted=True),
        reference_row(wl_id="other", is_test=True),
    ]
    reference_only_dir = tables(
        casinos=casinos,
        currencies=[reference_row(symbol=name, is_fun=True) for name in ("FUN", "GEM")],
    )
    reports = []

    def restate() -> None:
        reports.append(
            sorted(
                row[1:]
                for row in collect_rows(
                    rollups.rollup_restatement(spark, reference_only_dir, **rollup_dirs)
                )
            )
        )

    assert rows_written(tmp_path / "slots", restate) == {
        "classes": 4,
        "bet_hour=2024020909": 1,
    }
    assert rows_written(tmp_path, restate) == {}
    assert reports == [
        [
            ("dice", 10, 0, 0, 0, 0, 0, 0, 0),
            ("reels", 10, 20, 0, 7, 1, 3, 2, 0),
            ("wheel", 3, 0, 0, 0, 1, 0, 0, 1),
        ],
        [("reels", 20, 20, 7, 7, 3, 3, 0, 0), ("wheel", 0, 0, 0, 0, 0, 0, 1, 1)],
    ]


@pytest.mark.parametrize("kind", [StoredSlotTotals, StoredDailyCounts])
def test_totals_can_start_empty_and_be_rebuilt_with_fewer_rows(
    spark, tmp_path, reference, kind: type[BetTotals]
):
    for method, rows, expected_count in (
        (kind.apply, [], 0),
        (kind.apply, [FIRST, LAST], 2),
        (kind.build, [LAST], 1),
    ):
        method(kind(spark, str(tmp_path)), make_feed_df(spark, slot=rows), reference)
        assert kind(spark, str(tmp_path)).read().count() == expected_count
