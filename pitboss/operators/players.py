"""Approximate distinct player counts over windows too large to count exactly."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hll_sketch_agg, xxhash64

from pitboss.functions.clock import HOUR, to_step_index, floor_step_index, step_start
from pitboss.operators.sliding import each_step
from pitboss.operators.volume import SERIES_KEY, with_total_row

# A HyperLogLog sketch of 2**15 registers takes 32 KB at most and has a standard error of 0.6%.
_SKETCH_LG_SIZE = 15


def rolling_players(
    traffic: DataFrame, window_length: timedelta, until: datetime
) -> DataFrame:
    """Estimate distinct ``players`` per game and platform-wide, over rolling windows that end on each hour.

    The traffic is scanned once into a sketch per game and hour. Window and platform totals are unions of those sketches.
    """
    hourly_sketches = traffic.groupBy(
        "feed", "game_id", floor_step_index("created_at", HOUR).alias("hour")
    ).agg(
        hll_sketch_agg(xxhash64("wl_id", "wl_user_id"), _SKETCH_LG_SIZE).alias("sketch")
    )
    intervals = with_total_row(
        hourly_sketches, by=["hour"], merge="hll_union_agg"
    ).selectExpr(
        *SERIES_KEY,
        "sketch",
        "hour + 1 AS first_step",
        f"hour + {window_length // HOUR} AS last_step",
    )
    return (
        each_step(intervals, last=to_step_index(until, HOUR))
        .groupBy(*SERIES_KEY, step_start(col("step"), HOUR).alias("window_end"))
        .agg(expr("double(hll_sketch_estimate(hll_union_agg(sketch))) AS players"))
    )
