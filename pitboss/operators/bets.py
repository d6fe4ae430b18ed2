"""Filters and aggregations for bets, traffic and real-money bets.

The rules use three counts that are not interchangeable: row versions, distinct bets and current rows.
All functions take the normalised feed, including its ``feed`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, max_by, min_by, when

from pitboss.functions.clock import utc_day
from pitboss.functions.ratios import money_sum, percent
from pitboss.operators.dimensions import (
    exclude_fun_currencies,
    exclude_test_casinos,
    mark_fun_currencies,
    mark_test_casinos,
)
from pitboss.operators.locality import in_id_ranges
from pitboss.operators.versions import BET_KEY, count_versions

# Slot actions without a stake, such as bonus steps, are not bets; every live row is a bet.
IS_BET = "(feed = 'live' OR bet_size > 0)"
IS_SETTLED = "(status IN ('FINALIZED', 'COMPLETED'))"
IS_PAID_FOR = "(free_spins IS NULL OR free_spins IN ('', '0'))"
REAL_MONEY = "real money"


def bet_rows(feed: DataFrame) -> DataFrame:
    """Return the rows that are bets, regardless of version, status, casino or currency."""
    return feed.filter(IS_BET)


def traffic(feed: DataFrame, casinos: DataFrame) -> DataFrame:
    """Return bet rows, excluding test casinos. Play money is kept because it is real load that outages also affect."""
    return exclude_test_casinos(bet_rows(feed), casinos)


def real_money(
    current_rows: DataFrame, casinos: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Return the settled bets that players paid for in real money.

    Expects the latest version of each bet: filtering before deduplication would retain bets that were later cancelled.
    """
    settled_bets = current_rows.filter(f"{IS_SETTLED} AND {IS_PAID_FOR}")
    return exclude_fun_currencies(
        exclude_test_casinos(settled_bets, casinos), currencies
    )


def with_outcome(df: DataFrame, casinos: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add ``outcome``: the first ``real_money`` filter that excludes the row, or ``REAL_MONEY`` if none does."""
    outcome = (
        when(expr(f"{IS_SETTLED} IS NOT TRUE"), "unsettled")
        .when(col("is_test"), "test casino")
        .when(col("is_fun"), "fun currency")
        .when(expr(f"NOT {IS_PAID_FOR}"), "free spins")
        .otherwise(REAL_MONEY)
    )
    flagged_rows = mark_fun_currencies(mark_test_casinos(df, casinos), currencies)
    return flagged_rows.withColumn("outcome", outcome).drop("is_test", "is_fun")


def outcome_funnel(
    current_rows: DataFrame, casinos: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Aggregate bet counts and euro amounts per feed, day and ``outcome``."""
    return (
        with_outcome(current_rows, casinos, currencies)
        .groupBy("feed", utc_day("created_at").alias("bet_day"), "outcome")
        .agg(
            count("*").alias("bets"),
            money_sum("converted_bet").alias("bet_eur"),
            money_sum("converted_win").alias("win_eur"),
        )
    )


def summarise_revisions(
    feed: DataFrame, casinos: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Summarise bets ever settled in real money, and their later withdrawals and corrections, per feed and day."""
    is_real_money = col("outcome") == REAL_MONEY
    settled_version = when(is_real_money, col("row_version"))

    def compute_delta(amount_col: str) -> Column:
        return max_by(
            when(is_real_money, col(amount_col)).otherwise(0), "row_version"
        ) - min_by(amount_col, settled_version)

    per_bet = (
        in_id_ranges(with_outcome(feed, casinos, currencies))
        .groupBy(*BET_KEY)
        .agg(
            utc_day(min_by("created_at", settled_version)).alias("bet_day"),
            max_by(is_real_money, "row_version").alias("stands"),
            compute_delta("converted_bet").alias("bet_change"),
            compute_delta("converted_win").alias("win_change"),
        )
    )
    return (
        per_bet.filter("bet_day IS NOT NULL")
        .groupBy("feed", "bet_day")
        .agg(
            count("*").alias("settled_bets"),
            expr("count_if(NOT stands) AS withdrawn_bets"),
            expr(
                "count_if(stands AND (bet_change != 0 OR win_change != 0)) AS corrected_bets"
            ),
            money_sum("bet_change").alias("bet_change_eur"),
            money_sum("win_change").alias("win_change_eur"),
        )
    )


def count_bets(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the exact number of distinct ``bets`` per key.

    Rows are shuffled by key and bet before counting, so a hot key is spread across all tasks.
    """
    key_names = df.select(*keys).columns
    distinct_bets = df.select(
        *keys, *(name for name in BET_KEY if name not in key_names)
    ).distinct()
    return distinct_bets.groupBy(*key_names).agg(count("*").alias("bets"))


def count_bets_and_players(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows (``bets``) and exact distinct ``players`` per key. A player is identified by feed, casino and user."""
    return df.groupBy(*keys).agg(
        count("*").alias("bets"),
        count_distinct("feed", "wl_id", "wl_user_id").alias("players"),
    )


def version_inflation(df: DataFrame) -> DataFrame:
    """Count rows, distinct versions and distinct bets per feed, game and day.

    ``inflation_pct`` is the percentage by which the row count exceeds the bet count.
    """
    keys = ("feed", "game_id", "event_day")
    rows_with_day = df.withColumn("event_day", utc_day("created_at"))
    per_bet = count_versions(
        rows_with_day, (*keys, "mongo_id"), count("*").alias("records")
    )
    return (
        per_bet.groupBy(*keys)
        .agg(
            F.sum("records").alias("records"),
            F.sum("versions").alias("versions"),
            count("*").alias("bets"),
            F.max("versions").alias("max_versions"),
        )
        .withColumn("inflation_pct", percent(expr("records - bets"), col("bets")))
    )
