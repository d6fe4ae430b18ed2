"""Tests that the minute rollup's summary tier matches its minute-level counts while reading far fewer bytes."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pitboss.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    QUARTER_HOUR,
    TimeRange,
    add_seconds,
    timestamp_literal,
    to_step_index,
)
from pitboss.operators import summaries
from pitboss.plans import rollups, volume, volume_sql
from pitboss.sources.dataset import Dataset
from pitboss.stores.minute_rollup import MinuteRollup
from tests.support.compare import assert_matches_sql, collect_rows
from tests.support.tables import (
    at,
    bet,
    bets,
    make_feed_df,
    make_df,
    reference_row,
    updated,
)
from tests.support.traffic import bytes_read

BASELINE = TimeRange(at("10:45", day=8), at("10:45"))


@pytest.fixture
def rollup(spark, tmp_path) -> MinuteRollup:
    return MinuteRollup(spark, str(tmp_path))


@pytest.fixture
def casinos(spark) -> DataFrame:
    return make_df(spark, "casinos")


@pytest.mark.parametrize(
    ("start", "length", "parts"),
    [("10:45", 96, 27), ("10:00", 96, 24), ("10:15", 2, 2), ("10:30", 4, 4)],
)
def test_span_filter_covers_range_exactly_with_fewest_summaries(
    spark, start, length, parts
):
    first_quarter = to_step_index(at(start), QUARTER_HOUR)
    summaries_df = spark.range(first_quarter - 10, first_quarter + 110).selectExpr(
        "id AS first_quarter", "explode(array(1, 4)) AS quarters"
    )
    time_range = TimeRange(at(start), at(start) + length * QUARTER_HOUR)
    selected_rows = (
        summaries_df.filter("first_quarter % quarters = 0")
        .filter(summaries.span_filter(time_range))
        .collect()
    )
    covered_quarters = sorted(
        row.first_quarter + offset
        for row in selected_rows
        for offset in range(row.quarters)
    )
    assert len(selected_rows) == parts and covered_quarters == list(
        range(first_quarter, first_quarter + length)
    )


def test_updated_and_late_bets_count_once_before_and_after_compaction(
    spark, rollup, casinos
):
    original_bet = bet(at("23:59", day=8))
    boundary_bets = [
        bet(at(time_str, day)) for time_str in ("10:44:59", "10:45") for day in (8, 9)
    ]
    rows = [
        original_bet,
        updated(original_bet, created_at=at("03:00")),
        bet(at("03:00"), wl_id="sandbox"),
        *boundary_bets,
    ]
    rollup.load(make_feed_df(spark, live=rows))
    rollup.summarise(casinos, TimeRange(at("00:00")))
    assert collect_rows(rollup.summarised_bets(BASELINE, casinos)) == [
        ("live", "reels", 3)
    ]
    rollup.load(
        make_feed_df(
            spark, live=[*rows, bet(at("03:00")), bet(at("04:00"), game_id="wheel")]
        )
    )
    for _ in range(2):
        assert dict(
            collect_rows(rollup.summarised_bets(BASELINE, casinos), "game_id", "bets")
        ) == {"reels": 4, "wheel": 1}
        rollup.compact()


def test_summaries_are_skipped_for_changed_test_casinos_unaligned_ranges_or_expired_days(
    spark, rollup, casinos
):
    rollup.load(
        make_feed_df(
            spark, live=[*bets(3, at("03:00"), wl_id="sandbox"), bet(at("05:00"))]
        )
    )
    rollup.summarise(casinos)
    assert rollup.summarised_bets(BASELINE, casinos).first().bets == 1
    assert (
        rollup.summarised_bets(
            BASELINE, make_df(spark, "casinos", [reference_row(wl_id="sandbox")])
        )
        is None
    )
    assert (
        rollup.summarised_bets(
            TimeRange(at("01:00"), at("05:00") + 5 * MINUTE), casinos
        )
        is None
    )
    rollup.expire(at("04:00") + DAY, retention=DAY)
    assert rollup.summarised_bets(BASELINE, casinos) is None


def test_volume_drop_on_summaries_and_incremental_load_matches_reference_sql(
    spark, awkward_dir, rollup
):
    dataset = Dataset(spark, awkward_dir)
    rollup.load(dataset.feed().filter("hash(*) > 0"))
    rollups.minute_rollup_summarise(spark, awkward_dir, rollup_dir=rollup.path)
    rollup.load(dataset.feed().filter("hash(*) <= 0"))
    assert rollup.summarised_bets(BASELINE, dataset["casinos"]) is not None
    drops_df = volume.volume_drop_rollup(spark, awkward_dir, rollup_dir=rollup.path)
    assert_matches_sql(
        drops_df, awkward_dir, volume_sql.VOLUME_DROP_ROLLUP, ordered=True
    )


def dense_feed(spark, num_rows: int, num_distinct: int, duration) -> DataFrame:
    """Generate bets for one game, spread evenly over ``duration``. IDs repeat after ``num_distinct`` rows."""
    return spark.range(num_rows).select(
        expr(f"hex(id % {num_distinct}) AS mongo_id"),
        add_seconds(
            timestamp_literal(at("11:00", day=8)),
            col("id") * duration.total_seconds() / num_rows,
        ).alias("created_at"),
        *map(
            expr,
            (
                "'live' AS feed",
                "'reels' AS game_id",
                "string(id % 5) AS wl_id",
                "1 AS bet_size",
            ),
        ),
    )


@pytest.mark.parametrize(("distinct", "error"), [(2_000_000, 0), (1_900_000, 0.01)])
def test_summaries_reduce_bytes_read_tenfold_for_dense_baseline(
    spark, tables, rollup, casinos, distinct, error
):
    def measure_bytes_read() -> int:
        return bytes_read(
            spark,
            lambda: volume.volume_drop_rollup(
                spark, data_dir, rollup_dir=rollup.path
            ).collect(),
        )

    data_dir = tables()
    rollup.load(dense_feed(spark, 2_000_000, distinct, 23 * HOUR))
    bytes_without_summaries = measure_bytes_read()
    rollup.summarise(casinos)
    assert measure_bytes_read() < bytes_without_summaries / 10
    assert rollup.summarised_bets(BASELINE, casinos).first().bets == pytest.approx(
        distinct, rel=error
    )


def test_summaries_are_skipped_when_overlap_is_too_high_for_accurate_count(
    spark, rollup, casinos
):
    rollup.load(dense_feed(spark, 200_000, 150_000, 2 * HOUR))
    rollup.summarise(casinos)
    assert rollup.summarised_bets(BASELINE, casinos) is None
