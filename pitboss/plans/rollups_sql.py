"""Reference SQL for the rollup jobs."""

from pitboss.plans.inputs_sql import INPUTS

_CELLS = f"""{INPUTS},
cells AS (
    SELECT date_trunc('minute', created_at) AS minute_start, feed, game_id, wl_id, count(DISTINCT mongo_id) AS bets
    FROM bet_rows GROUP BY ALL
)"""

MINUTE_ROLLUP_BUILD = f"""{_CELLS}
FROM cells
"""

MINUTE_ROLLUP_RETENTION = f"""{_CELLS}
SELECT minute_start::DATE AS rollup_day, feed, count(*) FILTER (expired) AS cells_dropped,
       count(*) FILTER (NOT expired) AS cells_kept, min(minute_start) FILTER (NOT expired) AS oldest_kept
FROM (SELECT *, minute_start + INTERVAL 8 DAY <= TIMESTAMP '2024-02-09 12:07:00' AS expired FROM cells) GROUP BY ALL
"""

MINUTE_ROLLUP_SUMMARISE = f"""{INPUTS}
SELECT date_trunc('hour', created_at) AS hour_start, feed, game_id, count(DISTINCT mongo_id) AS bets
FROM traffic GROUP BY ALL
"""

ROLLUP_DISTINCT_BETS = f"""{INPUTS}
SELECT feed, game_id, period, count(DISTINCT mongo_id)::DOUBLE AS bets
FROM (SELECT *, unnest([strftime(created_at, '%Y-%m-%d'), 'all']) AS period FROM traffic) GROUP BY ALL
"""

SLOT_GGR_ROLLUP = f"""{INPUTS}
SELECT time_bucket(INTERVAL 15 MINUTE, created_at) AS bucket_start, game_id, wl_id, wl_user_id,
       sum(converted_bet)::DECIMAL(28, 4) AS bet_eur, sum(converted_win)::DECIMAL(28, 4) AS win_eur, count(*) AS actions
FROM real_money WHERE feed = 'slot' GROUP BY ALL
"""

DAILY_ROLLUP = f"""{INPUTS}
SELECT created_at::DATE AS bet_day, game_id, wl_id IN (FROM test_casinos) AS is_test, count(*) AS bets
FROM current_rows WHERE feed = 'live' OR bet_size > 0 GROUP BY ALL
"""

SLOT_GGR_RETENTION = f"""
SELECT bucket_start::DATE AS bucket_day, count(*) FILTER (NOT kept) AS rows_dropped,
       sum(if(kept, 0, bet_eur))::DECIMAL(28, 4) AS bet_eur_dropped, count(*) FILTER (kept) AS rows_kept,
       sum(if(kept, bet_eur, 0))::DECIMAL(28, 4) AS bet_eur_kept,
       sum(if(kept, win_eur, 0))::DECIMAL(28, 4) AS win_eur_kept,
       sum(if(kept, actions, 0))::BIGINT AS actions_kept, min(bucket_start) FILTER (kept) AS oldest_kept
FROM (SELECT *, bucket_start + INTERVAL 8 DAY > TIMESTAMP '2024-02-09 12:07:00' AS kept FROM ({SLOT_GGR_ROLLUP}))
GROUP BY ALL
"""
