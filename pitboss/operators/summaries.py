"""A coarse-grained tier of the minute rollup, whose size does not grow with the number of bets.

A *summary* stores a game's distinct bet count for one hour or quarter hour, plus a fixed-size Theta sketch. Counts
are summed, and the sketches are only used to estimate the fraction of each period's bets already seen in earlier
periods. The result is exact when that overlap is complete or empty, and has a known error otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    expr,
    lit,
    theta_difference,
    theta_intersection,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
)

from pitboss.functions.clock import (
    HOUR,
    QUARTER_HOUR,
    TimeRange,
    floor_datetime,
    to_step_index,
    floor_step_index,
    to_utc,
)
from pitboss.operators.rollups import (
    merge_by_quarter_hour,
    distinct_bets,
    union_sketches,
)

GAME_KEY = ("feed", "game_id")

# A summary's sketch has 2**11 entries, or about 13 kB.
SUMMARY_LG_SIZE = 11

# A count is considered reliable if this many standard errors fall within the relative tolerance.
TOLERANCE, STANDARD_ERRORS = 0.01, 5

_QUARTERS_PER_HOUR = HOUR // QUARTER_HOUR


def summarise(minute_rollup: DataFrame) -> DataFrame:
    """Build quarter-hour and hourly summaries per feed and game, each spanning ``quarters`` from ``first_quarter``."""
    keys = ("rollup_day", *GAME_KEY)
    by_quarter_hour = minute_rollup.groupBy(
        *keys, floor_step_index("minute_start", QUARTER_HOUR).alias("quarter")
    )
    periods_expr = f"stack(2, 1, quarter, {_QUARTERS_PER_HOUR}, quarter - pmod(quarter, {_QUARTERS_PER_HOUR})) AS (quarters, first_quarter)"
    return (
        by_quarter_hour.agg(union_sketches("bet_sketch").alias("bet_sketch"))
        .selectExpr("*", periods_expr)
        .groupBy(*keys, "quarters", "first_quarter")
        .agg(
            distinct_bets().alias("bets"),
            theta_union_agg("bet_sketch", SUMMARY_LG_SIZE).alias("bet_sketch"),
        )
    )


def is_quarter_hour_aligned(span: TimeRange) -> bool:
    """Return whether both bounds of ``span`` are set and fall on quarter-hour boundaries."""
    return all(
        bound and floor_datetime(bound, QUARTER_HOUR) == to_utc(bound)
        for bound in (span.start, span.end)
    )


def span_filter(span: TimeRange) -> Column:
    """Return a filter for the fewest summaries covering an aligned span: full hours, plus quarter hours at each end."""
    start, end = (
        to_step_index(bound, QUARTER_HOUR) for bound in (span.start, span.end)
    )
    hours_start = min(start + -start % _QUARTERS_PER_HOUR, end)
    hours_end = max(end - end % _QUARTERS_PER_HOUR, hours_start)
    intervals = (
        (1, start, hours_start),
        (_QUARTERS_PER_HOUR, hours_start, hours_end),
        (1, hours_end, end),
    )
    predicates = (
        f"quarters = {size} AND first_quarter BETWEEN {low} AND {high - 1}"
        for size, low, high in intervals
    )
    return expr(" OR ".join(predicates))


def count_distinct_bets(summaries: DataFrame, minute_rollup: DataFrame) -> DataFrame:
    """Estimate distinct ``bets`` per feed and game across both inputs; ``is_sure`` flags estimates within tolerance."""
    rollup_sketches = (
        merge_by_quarter_hour(minute_rollup, *GAME_KEY)
        .groupBy(*GAME_KEY)
        .agg(union_sketches("bet_sketch").alias("bet_sketch"))
    )
    partials = summaries.select(
        *GAME_KEY, "first_quarter", "bets", "bet_sketch"
    ).unionByName(
        rollup_sketches.withColumn("bets", theta_sketch_estimate("bet_sketch")),
        allowMissingColumns=True,
    )
    window_spec = Window.partitionBy(*GAME_KEY).orderBy(asc_nulls_last("first_quarter"))
    preceding_sketch = union_sketches("bet_sketch").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    duplicate_count = theta_sketch_estimate(theta_intersection("bet_sketch", "earlier"))
    new_count = theta_sketch_estimate(theta_difference("bet_sketch", "earlier"))
    bets_per_entry = f"max(if(first_quarter IS NULL, 0, bets)) / {1 << SUMMARY_LG_SIZE}"
    return (
        partials.withColumn("earlier", preceding_sketch)
        .withColumn(
            "repeated",
            coalesce(
                try_divide(duplicate_count, duplicate_count + new_count), lit(0.0)
            ),
        )
        .groupBy(*GAME_KEY)
        .agg(
            expr("bigint(rint(sum(bets * (1 - repeated)))) AS bets"),
            expr(
                f"sum(bets * repeated * (1 - repeated)) * greatest({bets_per_entry} - 1, 0) AS variance"
            ),
        )
        .selectExpr(
            *GAME_KEY,
            "bets",
            f"{STANDARD_ERRORS} * sqrt(variance) <= {TOLERANCE} * bets AS is_sure",
        )
    )
