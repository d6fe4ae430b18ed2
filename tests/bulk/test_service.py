"""Tests for catch-up processing of a large backlog in the monitor service. All data is synthetic."""

from __future__ import annotations

from collections import defaultdict
from random import Random
from unittest import mock

import pyarrow.parquet as pq
from pyspark.sql.functions import col, theta_sketch_agg

from pitboss.functions.clock import MINUTE, QUARTER_HOUR, TimeRange, to_step_index
from pitboss.operators import quality, rollups, rtp_history
from pitboss.operators.sliding import Contribution, sliding_totals
from pitboss.settings import Minimums, RtpRule, RtpWindow, Settings
from pitboss.sources.dataset import Dataset
from pitboss.sources.outputs import Editions
from pitboss.stores.backlog import Backlog
from pitboss.streaming.detectors import Detectors
from tests.bulk.plans import parse_shuffles
from tests.support.compare import collect_rows
from tests.support.tables import at


def test_catch_up_writes_checked_values_once_and_shuffles_rollup_once(
    spark, bulk_dir, tmp_path, written
):
    data = Dataset(spark, bulk_dir)
    settings = Settings()
    detectors = Detectors(data, str(tmp_path), settings)
    first_df, second_df = (
        data.feed().filter(period.contains("synced_at"))
        for period in (TimeRange(end=at("00:00")), TimeRange(at("00:00")))
    )
    for batch_id, batch_df in ((0, first_df), (1, second_df), (1, second_df)):
        detectors.take_in(batch_df, batch_id, at("20:00", day=8))
    files = tmp_path.glob("checked_values/**/*.parquet")
    record_count = sum(
        sum(pq.ParquetFile(file).read()["records"].to_pylist()) for file in files
    )
    assert record_count == quality.in_time(data.feed(), settings.quality).count() > 0
    assert (
        len(parse_shuffles(written["minute_rollup"][0])) == 1
        and parse_shuffles(written["live_rows"][0]) == []
    )


def test_backlog_retains_rows_without_duplicates_until_they_expire(spark, tmp_path):
    def make_df(*times):
        return spark.createDataFrame(
            [(time, at(time)) for time in times], "clock string, time timestamp"
        )

    Editions(spark, str(tmp_path)).replace(make_df("09:00", "10:00"))
    backlog = Backlog(spark, str(tmp_path), "time")
    for batch_id, new_times, cutoff, expected in (
        (1, ["11:00"], "10:00", ["10:00", "11:00"]),
        (2, [], "10:00", ["10:00", "11:00"]),
        (3, ["09:30", "12:00"], "10:00", ["10:00", "11:00", "12:00"]),
        (3, ["09:30", "12:00"], "10:00", ["10:00", "11:00", "12:00"]),
        (4, [], "11:30", ["12:00"]),
        (5, [], "13:00", []),
        (6, ["14:00"], "13:00", ["14:00"]),
    ):
        backlog.add(make_df(*new_times), batch_id, at(cutoff))
        assert (
            sorted(time for time, in collect_rows(backlog.read(), "clock")) == expected
        )


def test_late_arrivals_count_only_unseen_bets(spark):
    rng = Random(3)
    seen_bets = defaultdict(set)
    expected = []
    batch_sizes = {
        "steady": (900, 700, 5, 9, 1, 20, 20),
        "backfilled": (2, 900, 3, 800, 30, 30),
        "single": (4,),
    }
    rows = []
    for game, counts in batch_sizes.items():
        for tick, count in enumerate(counts):
            batch_bets = set(rng.sample(range(2_000), count))
            rows += [(game, tick, bet) for bet in batch_bets]
            expected.append((game, tick, len(batch_bets - seen_bets[game])))
            seen_bets[game] |= batch_bets
    grouped = spark.createDataFrame(
        rows, "game string, known_from long, bet long"
    ).groupBy("game", "known_from")
    counts_df = rollups.count_new_bets_by_arrival(
        grouped.agg(theta_sketch_agg("bet").alias("bet_sketch")), "game"
    )
    assert sorted(collect_rows(counts_df)) == sorted(expected)


def test_combining_deltas_does_not_change_sliding_totals(spark):
    df = spark.range(200).selectExpr("id % 3 AS game", "id % 7 AS step", "id AS bets")
    contribution = Contribution("step", "step + 2", {"total": "bets"})
    uncombined, combined = (
        sorted(collect_rows(sliding_totals(df, ["game"], contribution, combine=c)))
        for c in (False, True)
    )
    assert uncombined == combined


def test_aggregates_players_only_for_candidate_windows_without_missing_breaches(spark):
    min_activity = Minimums(20, 2, 2)
    rng = Random(7)
    rows = []
    rule = RtpRule(
        windows=(
            RtpWindow(1, 21.0, min_activity, min_activity),
            RtpWindow(2, 14.0, min_activity, min_activity),
        )
    )
    step_range = {
        "first": to_step_index(at("08:30"), rule.every),
        "last": to_step_index(at("14:00"), rule.every),
    }
    for game, wins in (("tight", (0, 5)), ("loose", (0, 10, 15, 20, 25))):
        for _ in range(80):
            played_at = at("08:00") + rng.randrange(24) * QUARTER_HOUR
            known_from = to_step_index(
                played_at + rng.randrange(40) * MINUTE, rule.every
            )
            known_range = rng.choice(
                [(None, None), (known_from, None), (known_from, known_from + 7)]
            )
            rows.append(
                (
                    "live",
                    game,
                    "casino",
                    rng.choice("abcde"),
                    played_at,
                    10,
                    rng.choice(wins),
                    1,
                    *known_range,
                )
            )
    activity_df = spark.createDataFrame(
        rows,
        "game_type string, game_id string, wl_id string, wl_user_id string, played_at timestamp, "
        "bet_eur long, win_eur long, actions long, known_from long, known_to long",
    ).withColumns(
        {name: col(name).cast("decimal(18,4)") for name in ("bet_eur", "win_eur")}
    )
    all_scores = rtp_history.scores_at_ticks(activity_df, rule, **step_range)
    candidate_ticks = rtp_history.find_candidate_ticks(
        activity_df, rule, **step_range
    ).localCheckpoint()
    with mock.patch.object(
        rtp_history, "scores_at_ticks", wraps=rtp_history.scores_at_ticks
    ) as scoring_spy:
        candidate_scores = rtp_history.score_selected_ticks(
            candidate_ticks, activity_df, rule, **step_range
        )
    expected = sorted(collect_rows(all_scores.filter("breaching")))
    assert (
        expected
        and sorted(
            collect_rows(candidate_scores.filter("breaching"), *all_scores.columns)
        )
        == expected
    )
    assert set(collect_rows(scoring_spy.call_args.args[0], "game_id")) == {("loose",)}
