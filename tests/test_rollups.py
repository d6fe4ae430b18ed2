"""Tests for rollup maintenance: reruns, overlapping loads and interruptions must not change counts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from pitboss.functions.clock import timestamp_literal
from pitboss.operators import rollups
from pitboss.plans import feeds, streams
from pitboss.plans import rollups as jobs
from pitboss.sources.outputs import Editions
from pitboss.stores.minute_rollup import MinuteRollup, backfill_span
from tests.support.compare import collect_rows
from tests.support.stops import Stopped, fail_from_commit
from tests.support.tables import add_files, at, bet, bets, make_feed_df, on, updated


def collect_counts(rollup: MinuteRollup) -> list[tuple]:
    return sorted(collect_rows(rollup.counts(), "minute_start", "bets"))


def test_replays_backfills_and_compaction_do_not_double_count(spark, tmp_path):
    ingested_bets = bets(3, at("12:06:59"))
    historical_bets = [
        bet(at("12:07:29", day=7)),
        bet(at("12:07:30", day=7)),
        bet(at("12:06")),
        bet(at("12:07")),
    ]
    rollup = MinuteRollup(spark, str(tmp_path))
    rollup.load(make_feed_df(spark, slot=ingested_bets))
    rollup.load(make_feed_df(spark, slot=[ingested_bets[0], updated(ingested_bets[1])]))
    rollup.load(
        make_feed_df(spark, slot=ingested_bets + historical_bets).filter(
            backfill_span(at("12:07:30"), 2).contains("created_at")
        )
    )
    expected = [(at("12:07", day=7), 1), (at("12:06"), 4)]
    assert collect_counts(rollup) == expected
    assert rollup.fragmented_days(loads=2) == ["2024-02-09"]
    rollup.compact()
    assert collect_counts(rollup) == expected
    assert sorted(collect_rows(rollup.cells(), "merged_rows")) == [(1,), (3,)]


def test_expiry_has_minute_granularity_and_rewrites_only_cutoff_partition(
    spark, tmp_path
):
    minutes = [
        at("23:00", day=0),
        at("12:07", day=1),
        at("12:08", day=1),
        at("12:00", day=20),
    ]
    rollup = MinuteRollup(spark, str(tmp_path))
    rollup.load(make_feed_df(spark, live=[bet(minute) for minute in minutes]))
    future_paths = rollup.table.paths(["2024-02-20"])
    for _ in range(2):
        rollup.expire(at("12:07"))
        assert collect_counts(rollup) == [(minute, 1) for minute in minutes[2:]]
    assert rollup.table.paths(["2024-02-20"]) == future_paths
    assert spark.read.parquet(*rollup.table.paths()).count() == 2


def test_expiry_counts_each_key_once_across_loads(spark, tables, tmp_path):
    rollup = MinuteRollup(spark, str(tmp_path))
    for _ in range(2):
        rollup.load(
            make_feed_df(spark, live=[bet(at("12:00", day=1)), bet(at("13:00", day=1))])
        )
    report_df = jobs.minute_rollup_retention(spark, tables(), rollup_dir=rollup.path)
    assert collect_rows(report_df, "cells_dropped", "cells_kept") == [(1, 1)]
    assert collect_counts(rollup) == [(at("13:00", day=1), 2)]


@pytest.mark.parametrize(
    "maintain", [MinuteRollup.compact, lambda rollup: rollup.expire(at("12:07"))]
)
def test_interrupted_maintenance_leaves_table_unchanged(spark, tmp_path, maintain):
    rollup = MinuteRollup(spark, str(tmp_path))
    rollup.load(
        make_feed_df(spark, live=[bet(at("12:00", day=1)), bet(at("13:00", day=1))])
    )
    with fail_from_commit(1), pytest.raises(Stopped):
        maintain(rollup)
    assert collect_counts(rollup) == [(at("12:00", day=1), 1), (at("13:00", day=1), 1)]


def test_empty_id_is_counted_and_ids_are_scoped_per_feed(spark):
    rows = [bet(at("10:00"), mongo_id=""), bet(at("10:00"))]
    cells_df = rollups.build_minute_cells(make_feed_df(spark, slot=rows, live=rows))
    assert collect_rows(rollups.count_cells(cells_df, "game_id")) == [("reels", 4)]


def test_counts_stay_within_one_percent_beyond_sketch_capacity(spark):
    feed_df = spark.range(1_500_000).select(
        expr("hex(id % 1200000) AS mongo_id"),
        expr("'live' AS feed"),
        timestamp_literal(at("10:00")).alias("created_at"),
        expr("if(id % 1200000 < 200000, 'exact', 'estimated') AS game_id"),
        expr("string(id % 7 < 4) AS wl_id"),
        expr("1 AS bet_size"),
    )
    counts = dict(
        collect_rows(
            rollups.count_cells(rollups.build_minute_cells(feed_df), "game_id")
        )
    )
    assert counts == {"exact": 200_000, "estimated": pytest.approx(1_000_000, rel=0.01)}


@pytest.fixture
def repaired_history(tables) -> str:
    """Three bets: one whose game is corrected on the 9th, one whose stale version arrives that day, and one unchanged."""
    late_arrival = {"synced_at": at("10:00")}
    incomplete_bet = bet(at("10:00", day=7), game_id=None)
    stale_bet = bet(at("10:00", day=7), game_id="old", **late_arrival)
    early_update = updated(stale_bet, game_id="wheel", synced_at=at("11:00", day=7))
    correction = updated(incomplete_bet, game_id="reels", **late_arrival)
    return tables(
        slot_actions=[
            incomplete_bet,
            correction,
            stale_bet,
            early_update,
            bet(at("10:00", day=6)),
        ]
    )


def test_refresh_applies_corrections_and_skips_unaffected_partitions(
    spark, repaired_history, tmp_path
):
    options = {"daily_dir": str(tmp_path)}
    jobs.daily_rollup_refresh(
        spark, repaired_history, arrived_before=at("00:00"), **options
    )
    unaffected_paths = Editions.found_at(spark, str(tmp_path)).paths(["2024-02-06"])
    report_df = jobs.daily_rollup_refresh(
        spark, repaired_history, arrived_from=at("00:00"), **options
    )
    changes = collect_rows(
        report_df.filter("bet_day = '2024-02-07'"),
        "game_id",
        "bets_before",
        "bets_after",
    )
    assert sorted(changes) == [("", 1, 0), ("reels", 0, 1), ("wheel", 1, 1)]
    assert (
        Editions.found_at(spark, str(tmp_path)).paths(["2024-02-06"])
        == unaffected_paths
    )


def test_refresh_interrupted_between_commits_can_be_rerun(
    spark, repaired_history, tmp_path
):
    jobs.daily_rollup_refresh(
        spark, repaired_history, daily_dir=str(tmp_path), arrived_before=at("00:00")
    )
    with fail_from_commit(2), pytest.raises(Stopped):
        jobs.daily_rollup_refresh(spark, repaired_history, daily_dir=str(tmp_path))
    jobs.daily_rollup_refresh(spark, repaired_history, daily_dir=str(tmp_path))
    rebuilt_df = jobs.daily_rollup(spark, repaired_history)
    assert sorted(
        collect_rows(
            Editions.found_at(spark, str(tmp_path)).read(), *rebuilt_df.columns
        )
    ) == sorted(collect_rows(rebuilt_df))


def test_refresh_and_stream_resume_from_batch_built_tables(spark, tmp_path):
    original_bet = bet(at("10:00"))
    daily_dir = str(tmp_path / "daily")
    slot_ggr_dir = str(tmp_path / "totals")
    data_dir = add_files(
        tmp_path / "tables", slot_actions=[original_bet, bet(at("10:00"))]
    )
    jobs.daily_rollup(spark, data_dir, out_dir=daily_dir)
    jobs.slot_ggr_rollup(spark, data_dir, out_dir=slot_ggr_dir)
    add_files(
        tmp_path / "tables",
        slot_actions=[updated(original_bet, game_id="wheel", synced_at=at("11:00"))],
    )
    report_df = jobs.daily_rollup_refresh(
        spark, data_dir, daily_dir=daily_dir, arrived_from=at("11:00")
    )
    assert sorted(collect_rows(report_df, "game_id", "bets_before", "bets_after")) == [
        ("reels", 2, 1),
        ("wheel", 0, 1),
    ]
    resumed_df = streams.slot_ggr_stream(spark, data_dir, out_dir=slot_ggr_dir)
    assert sorted(collect_rows(resumed_df, "game_id", "bet_eur", "actions")) == [
        ("reels", 10, 1),
        ("wheel", 10, 1),
    ]


def test_feed_ingest_is_idempotent_after_failure_or_success(
    spark, repaired_history, tmp_path
):
    with fail_from_commit(2), pytest.raises(StreamingQueryException, match="Stopped"):
        feeds.feed_ingest(spark, repaired_history, out_dir=str(tmp_path))
    for _ in range(2):
        assert (
            feeds.feed_ingest(spark, repaired_history, out_dir=str(tmp_path)).count()
            == 5
        )
    assert sorted(
        collect_rows(spark.read.parquet(str(tmp_path)).groupBy("event_day").count())
    ) == [(on(6), 1), (on(7), 4)]


def test_slot_ggr_expires_by_quarter_hour_and_stream_resumes(spark, tmp_path):
    old_bets = [
        bet(at("10:00", day=0)),
        bet(at("12:14", day=1), converted_bet=3),
        bet(at("12:15", day=1), converted_win=4),
    ]
    data_dir = add_files(tmp_path / "tables", slot_actions=old_bets)
    slot_ggr_dir = str(tmp_path / "totals")
    streams.slot_ggr_stream(spark, data_dir, out_dir=slot_ggr_dir)
    retained_stats = (1, 10, 4, 1, at("12:15", day=1))
    for expected in (
        [(on(0), 1, 10, 0, 0, 0, 0, None), (on(1), 1, 3, *retained_stats)],
        [(on(1), 0, 0, *retained_stats)],
    ):
        report_df = jobs.slot_ggr_retention(
            spark, data_dir, as_of=at("12:00"), slot_ggr_dir=slot_ggr_dir
        )
        assert sorted(collect_rows(report_df)) == expected
    add_files(tmp_path / "tables", slot_actions=[bet(at("11:00"))])
    resumed_df = streams.slot_ggr_stream(spark, data_dir, out_dir=slot_ggr_dir)
    assert sorted(collect_rows(resumed_df, "bucket_start")) == [
        (at("12:15", day=1),),
        (at("11:00"),),
    ]
