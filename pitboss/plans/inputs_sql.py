"""CTEs and helpers shared by all reference queries.

Each ``*_sql`` module defines the expected output of the corresponding jobs with their default arguments, in
DuckDB SQL over views named after the input tables. The queries favour clarity over performance, and the
tests compare job output against them. Timestamps are returned as timezone-naive UTC.
"""


def half_even(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL that rounds a ratio of integers half-to-even to ``scale`` decimal places, using integer arithmetic."""
    scaled = f"(abs({numerator})::HUGEINT * {10**scale})"
    quotient = f"({scaled} // ({denominator}))"
    twice_remainder = f"2 * ({scaled} % ({denominator}))"
    round_up = f"({twice_remainder} > ({denominator}) OR ({twice_remainder} = ({denominator}) AND {quotient} % 2 = 1))"
    return (
        f"((sign({numerator}) * ({quotient} + {round_up}::INT))::DOUBLE / {10**scale})"
    )


def utc(column: str) -> str:
    """Build SQL that converts a timestamp column to UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({column}))"


UNTIL = "TIMESTAMP '2024-02-09 16:00:00'"
STUDIOS = "('studio_a', 'studio_b')"

INPUTS = f"""
WITH RECURSIVE feed AS (
    SELECT feed, mongo_id, {utc("created_at")} AS created_at,
           coalesce(game_id, '') AS game_id, coalesce(wl_id, '') AS wl_id, coalesce(wl_user_id, '') AS wl_user_id,
           coalesce(country, '') AS country, coalesce(currency, '') AS currency,
           coalesce(bet_size, 0) AS bet_size, coalesce(converted_bet, 0) AS converted_bet,
           coalesce(converted_win, 0) AS converted_win, status, free_spins, row_version,
           {utc("synced_at")} AS synced_at
    FROM (SELECT 'slot' AS feed, * FROM slot_actions UNION ALL SELECT 'live', * FROM live_bets)
),
casinos_now AS (FROM casinos QUALIFY row_number() OVER (PARTITION BY wl_id ORDER BY row_version DESC) = 1),
currencies_now AS (FROM currencies QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY row_version DESC) = 1),
games_now AS (FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY row_version DESC) = 1),
listed_games AS (FROM games_now WHERE NOT is_deleted),
test_casinos AS (SELECT wl_id FROM casinos_now WHERE is_test AND NOT is_deleted),
fun_currencies AS (SELECT symbol FROM currencies_now WHERE is_fun AND NOT is_deleted),
checked_rows AS (FROM feed WHERE wl_id NOT IN (FROM test_casinos)),
bet_rows AS (FROM feed WHERE feed = 'live' OR bet_size > 0),
traffic AS (FROM bet_rows WHERE wl_id NOT IN (FROM test_casinos)),
current_rows AS (FROM feed QUALIFY row_number() OVER (PARTITION BY feed, mongo_id ORDER BY row_version DESC) = 1),
real_money AS (
    FROM current_rows
    WHERE status IN ('FINALIZED', 'COMPLETED') AND coalesce(free_spins, '') IN ('', '0')
      AND wl_id NOT IN (FROM test_casinos) AND currency NOT IN (FROM fun_currencies)
),
play AS (
    SELECT 'slot' AS game_type, coalesce(game_id, '') AS game_id, coalesce(wl_id, '') AS wl_id,
           coalesce(wl_user_id, '') AS wl_user_id, {utc("bucket_start")} AS played_at,
           coalesce(bet_eur, 0) AS bet_eur, coalesce(win_eur, 0) AS win_eur, coalesce(actions, 0) AS actions
    FROM slot_ggr
    UNION ALL
    SELECT feed, game_id, wl_id, wl_user_id, created_at, converted_bet, converted_win, 1
    FROM real_money WHERE feed = 'live'
)"""
