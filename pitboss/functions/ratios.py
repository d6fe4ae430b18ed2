"""Ratio expressions with the rounding that alert values and thresholds depend on. Division by zero returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rint, try_divide, try_mod

MONEY_TOTAL_TYPE = "decimal(28,4)"


def money_sum(amount: Column | str) -> Column:
    """Sum amounts exactly, casting to a fixed decimal type so that re-aggregation does not widen the precision."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator`` without rounding."""
    return try_divide(numerator.cast("double") * 100, denominator.cast("double"))


def rounded_ratio(
    numerator: Column, denominator: Column, decimal_places: int
) -> Column:
    """Divide two integers and round the result half to even.

    Scaling before the single division keeps ties exactly representable. Rounding the unscaled
    quotient would let floating-point error break the tie.
    """
    scale = 10**decimal_places
    return rint(try_divide(numerator.cast("double") * scale, denominator)) / scale + 0.0


def truncated_percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two money totals as a percentage, truncated to four decimals using exact arithmetic."""
    scaled = numerator * 1_000_000
    return (
        try_divide(scaled - try_mod(scaled, denominator), denominator).cast("double")
        / 10_000
    )


def round_truncated(pct: Column, decimal_places: int) -> Column:
    """Round a ``truncated_percent`` result to fewer decimal places, half to even."""
    return rounded_ratio(rint(pct * 10_000), lit(10_000), decimal_places)
