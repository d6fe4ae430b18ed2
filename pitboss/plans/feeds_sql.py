"""Reference SQL for the feed jobs."""

from pitboss.plans.inputs_sql import INPUTS, UNTIL

FEED_INGEST = f"""{INPUTS}
SELECT feed, created_at::DATE AS event_day, * EXCLUDE (feed) FROM feed
"""

CURRENT_BETS = f"""{INPUTS},
counted AS (SELECT feed, mongo_id, count(DISTINCT row_version) AS versions FROM feed GROUP BY ALL)
FROM current_rows JOIN counted USING (feed, mongo_id)
"""

CURRENT_DIMENSIONS = f"""{INPUTS}
SELECT 'casino' AS dimension, wl_id AS dim_key, row_version, coalesce(is_test, false) AS is_excluded
FROM casinos_now WHERE NOT is_deleted
UNION ALL SELECT 'currency', symbol, row_version, coalesce(is_fun, false) FROM currencies_now WHERE NOT is_deleted
UNION ALL SELECT 'game', game_id, row_version, false FROM listed_games
"""

REAL_MONEY_FUNNEL = f"""{INPUTS}
SELECT feed, created_at::DATE AS bet_day,
       CASE WHEN coalesce(status, '') NOT IN ('FINALIZED', 'COMPLETED') THEN 'unsettled'
            WHEN wl_id IN (FROM test_casinos) THEN 'test casino'
            WHEN currency IN (FROM fun_currencies) THEN 'fun currency'
            WHEN free_spins NOT IN ('', '0') THEN 'free spins' ELSE 'real money' END AS outcome,
       count(*) AS bets, sum(converted_bet)::DECIMAL(28, 4) AS bet_eur, sum(converted_win)::DECIMAL(28, 4) AS win_eur
FROM current_rows GROUP BY ALL
"""

ROW_VERSION_INFLATION = f"""{INPUTS},
per_bet AS (
    SELECT feed, game_id, created_at::DATE AS event_day, mongo_id, count(*) AS n, count(DISTINCT row_version) AS v
    FROM traffic GROUP BY ALL
)
SELECT feed, game_id, event_day, sum(n)::BIGINT AS records, sum(v)::BIGINT AS versions, count(*) AS bets,
       max(v) AS max_versions, 100 * (sum(n) - count(*)) / count(*) AS inflation_pct
FROM per_bet GROUP BY ALL
"""

INGESTION_LAG = f"""{INPUTS},
arrivals AS (
    SELECT feed, synced_at, max(max(created_at)) OVER (PARTITION BY feed ORDER BY synced_at) AS newest
    FROM bet_rows GROUP BY feed, synced_at
),
ticks AS (
    SELECT feed, unnest(generate_series(date_trunc('hour', min(synced_at)), {UNTIL}, INTERVAL 5 MINUTE)) AS eval_ts
    FROM bet_rows GROUP BY feed
)
SELECT ticks.feed, eval_ts, date_trunc('minute', newest) AS newest_minute,
       date_diff('minute', newest_minute, eval_ts) AS lag_minutes
FROM ticks ASOF JOIN arrivals ON ticks.feed = arrivals.feed AND eval_ts >= synced_at
"""

LATE_ROW_REPORT = f"""{INPUTS},
tried AS (
    SELECT *, synced_at > date_trunc('minute', created_at) + (1 + slack_minutes) * INTERVAL 1 MINUTE AS late
    FROM (SELECT *, unnest([1, 2, 5, 15]) AS slack_minutes FROM feed)
)
SELECT feed, created_at::DATE AS event_day, slack_minutes, count(*) AS records, count(*) FILTER (late) AS late_records,
       100 * count(*) FILTER (late) / count(*) AS late_pct,
       count(DISTINCT mongo_id) - count(DISTINCT mongo_id) FILTER (NOT late) AS missed_bets
FROM tried GROUP BY ALL
"""

# The exact lags that ``arrival_lag_quantiles`` summarises.
SORTED_ARRIVAL_LAGS = f"""{INPUTS}
SELECT feed, date_trunc('hour', synced_at) AS hour_start,
       list_sort(list((epoch_us(synced_at) - epoch_us(created_at)) / 1e6)) AS lags
FROM feed GROUP BY ALL
"""

SETTLEMENT_REVISIONS = f"""{INPUTS},
first_settled AS (
    FROM checked_rows
    WHERE status IN ('FINALIZED', 'COMPLETED') AND coalesce(free_spins, '') IN ('', '0')
      AND currency NOT IN (FROM fun_currencies)
    QUALIFY row_number() OVER (PARTITION BY feed, mongo_id ORDER BY row_version) = 1
),
compared AS (
    SELECT feed, was.created_at::DATE AS bet_day, now.row_version IS NOT NULL AS stands,
           coalesce(now.converted_bet, 0) - was.converted_bet AS bet_change,
           coalesce(now.converted_win, 0) - was.converted_win AS win_change
    FROM first_settled was LEFT JOIN real_money now USING (feed, mongo_id)
)
SELECT feed, bet_day, count(*) AS settled_bets, count(*) FILTER (NOT stands) AS withdrawn_bets,
       count(*) FILTER (stands AND (bet_change <> 0 OR win_change <> 0)) AS corrected_bets,
       sum(bet_change)::DECIMAL(28, 4) AS bet_change_eur, sum(win_change)::DECIMAL(28, 4) AS win_change_eur
FROM compared GROUP BY ALL
"""
