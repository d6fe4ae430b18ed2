"""Sliding-window aggregation and run detection over fixed time steps.

Each row changes a sliding window's total twice: when it enters and when it leaves. A cumulative sum of
these deltas computes every window in one pass. This avoids duplicating rows per window and also produces
totals for empty steps, such as those during an outage.

Callers pre-aggregate to one row per key and step, so the row count per key is bounded by the time range
rather than by traffic volume.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, row_number, when


class Contribution(NamedTuple):
    """SQL expressions for the ``amounts`` a row adds to each named total at steps ``first`` through ``last``."""

    first: str
    last: str
    amounts: Mapping[str, str]


def sliding_totals(
    df: DataFrame,
    keys: Sequence[str],
    *contributions: Contribution,
    combine: bool = False,
) -> DataFrame:
    """Compute totals per key, with one row per interval (``first_step`` to ``last_step``) of constant totals.

    Intervals span a key's first contribution to its last, so some have zero totals. Filter them before
    calling ``each_step``. Set ``combine`` for input finer-grained than one row per key and step: it pre-aggregates
    deltas per step before all of a key's rows are shuffled to one task.
    """
    total_cols = list(
        dict.fromkeys(
            name for contribution in contributions for name in contribution.amounts
        )
    )

    def build_case_expr(name: str, values: Iterable[tuple[str, str]]) -> str:
        """Build a column's SQL CASE expression from each contribution's entry and exit values."""
        branches = (
            f"WHEN {index} THEN {value}"
            for index, value in enumerate(chain.from_iterable(values))
        )
        return f"CASE change {' '.join(branches)} END AS {name}"

    step_bounds = [
        (f"bigint({first})", f"greatest({first}, ({last}) + 1)")
        for first, last, _ in contributions
    ]
    delta_exprs = [build_case_expr("first_step", step_bounds)]
    for name in total_cols:
        amounts = (
            contribution.amounts.get(name, "0") for contribution in contributions
        )
        delta_exprs.append(
            build_case_expr(name, ((amount, f"-({amount})") for amount in amounts))
        )
    window_spec = Window.partitionBy(*keys).orderBy("first_step")
    cumulative_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = df.withColumn(
        "change", expr(f"explode(sequence(0, {2 * len(contributions) - 1}))")
    ).selectExpr(*keys, *delta_exprs)
    if combine:
        df = df.groupBy(*keys, "first_step").agg(
            *(F.sum(name).alias(name) for name in total_cols)
        )
    return df.select(
        *keys,
        "first_step",
        (lead("first_step").over(window_spec) - 1).alias("last_step"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in total_cols),
    ).filter("first_step <= last_step")


def each_step(
    stretches: DataFrame, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Explode each interval into one row per ``step``, optionally clipped to ``first`` through ``last``."""
    start = "first_step" if first is None else f"greatest(first_step, {first})"
    stop = "last_step" if last is None else f"least(last_step, {last})"
    return (
        stretches.filter(f"{start} <= {stop}")
        .withColumn("step", expr(f"explode(sequence({start}, {stop}))"))
        .drop("first_step", "last_step")
    )


def with_run_id(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``run`` id shared by rows with the same key and consecutive ``step`` values (gaps and islands)."""
    return df.withColumn(
        "run",
        col("step") - row_number().over(Window.partitionBy(*keys).orderBy("step")),
    )


def with_chain_start(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add ``chain_start``, the earliest start in each group of transitively overlapping intervals.

    Both bounds are inclusive. ``start_col`` must be unique within each key.
    """
    window_spec = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_chain_start = when(prev_max_end >= col(start_col), None).otherwise(
        col(start_col)
    )
    return intervals.withColumn("chain_start", new_chain_start).withColumn(
        "chain_start", F.max("chain_start").over(window_spec)
    )
