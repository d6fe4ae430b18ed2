"""Reference SQL for the missing-field jobs."""

from pitboss.plans.inputs_sql import INPUTS, UNTIL, half_even

NULL_PCT = (
    f"if(flagged = 0, 0, greatest({half_even('100 * flagged', 'records', 4)}, 0.0001))"
)

# Shared CTEs, including ``findings``, which has one row per record and check.
FINDINGS = f"""{INPUTS},
all_examined AS (
    SELECT *, date_trunc('minute', created_at) AS minute_start, feed AS feed_type, [
        {{'field': 'casino (wlId)', 'seen': wl_id,
          'bad': wl_id = '' OR wl_id NOT IN (SELECT wl_id FROM casinos_now WHERE NOT is_deleted)}},
        {{'field': 'country', 'seen': country, 'bad': NOT regexp_full_match(country, '[A-Z][A-Z]')}},
        {{'field': 'game (gameId)', 'seen': game_id,
          'bad': game_id = '' OR game_id NOT IN (SELECT game_id FROM listed_games)}},
        {{'field': 'currency', 'seen': currency,
          'bad': currency = '' OR currency NOT IN (SELECT symbol FROM currencies_now WHERE NOT is_deleted)}},
        {{'field': 'player (wlUserId)', 'seen': NULL, 'bad': wl_user_id = ''}},
        {{'field': 'EUR conversion', 'seen': NULL, 'bad': bet_size > 0 AND converted_bet = 0}}
    ] AS checks
    FROM feed
),
examined AS (FROM all_examined WHERE wl_id NOT IN (FROM test_casinos)),
all_findings AS (SELECT * EXCLUDE (checks), unnest(checks, recursive := true) FROM all_examined),
findings AS (FROM all_findings WHERE wl_id NOT IN (FROM test_casinos)),
per_minute AS (
    SELECT minute_start, feed_type, field, count(*) AS records, count(*) FILTER (bad) AS flagged
    FROM findings GROUP BY ALL
)"""


def _null_pct_by_minute_sql(field: str) -> str:
    return f"""{FINDINGS}
SELECT minute_start, feed_type, field, {NULL_PCT} AS null_pct FROM per_minute WHERE field = '{field}'
"""


MISSING_CASINO = _null_pct_by_minute_sql("casino (wlId)")
MISSING_COUNTRY = _null_pct_by_minute_sql("country")
MISSING_GAME = _null_pct_by_minute_sql("game (gameId)")
MISSING_CURRENCY = _null_pct_by_minute_sql("currency")
MISSING_PLAYER = _null_pct_by_minute_sql("player (wlUserId)")
MISSING_EUR_CONVERSION = _null_pct_by_minute_sql("EUR conversion")

MISSING_DIMENSIONS_CHECK = f"""{FINDINGS}
SELECT feed_type, field, {NULL_PCT} AS null_pct FROM per_minute WHERE minute_start = TIMESTAMP '2024-02-09 12:04:00'
ORDER BY null_pct DESC, feed_type, field
"""

MISSING_DIMENSIONS_HISTORY = f"""{FINDINGS},
per_day AS (
    SELECT created_at::DATE AS event_day, feed_type, field, count(*) AS records, count(*) FILTER (bad) AS flagged,
           count(DISTINCT minute_start) FILTER (bad) AS bad_minutes
    FROM findings GROUP BY ALL
)
SELECT *, {NULL_PCT} AS null_pct FROM per_day
"""

MISSING_DIMENSIONS_ALERTING = f"""{FINDINGS},
breaches AS (
    SELECT feed_type, field, minute_start + INTERVAL 3 MINUTE AS eval_ts, {NULL_PCT} AS null_pct
    FROM per_minute WHERE flagged > 0
),
tick_after AS (SELECT feed_type, field, eval_ts + INTERVAL 1 MINUTE AS eval_ts FROM breaches)
FROM (
    SELECT feed_type, field, eval_ts, 'fired' AS event, null_pct
    FROM breaches ANTI JOIN tick_after USING (feed_type, field, eval_ts)
    UNION ALL
    SELECT *, 'resolved', NULL FROM tick_after ANTI JOIN breaches USING (feed_type, field, eval_ts)
) WHERE eval_ts <= {UNTIL}
"""

MISSING_FIELD_REPAIRS = f"""{FINDINGS},
per_bet AS (
    SELECT feed_type, field, mongo_id, min(created_at)::DATE AS event_day,
           max(row_version) > max(row_version) FILTER (bad) AS repaired
    FROM all_findings GROUP BY ALL HAVING bool_or(bad AND wl_id NOT IN (FROM test_casinos))
)
SELECT event_day, feed_type, field, count(*) AS flagged_bets, count(*) FILTER (repaired) AS repaired_bets
FROM per_bet GROUP BY ALL
"""

BAD_VALUE_REPORT = f"""{FINDINGS},
deleted AS (
    SELECT 'casino (wlId)' AS field, wl_id AS seen, is_deleted FROM casinos_now
    UNION ALL SELECT 'game (gameId)', game_id, is_deleted FROM games_now
    UNION ALL SELECT 'currency', symbol, is_deleted FROM currencies_now
)
SELECT feed_type, field, seen AS bad_value,
       CASE WHEN seen = '' THEN 'empty' WHEN field = 'country' THEN 'malformed' WHEN is_deleted THEN 'deleted'
            ELSE 'unknown' END AS reason,
       count(*) AS records, count(DISTINCT wl_id) AS casinos, min(created_at) AS first_seen,
       max(created_at) AS last_seen
FROM findings LEFT JOIN deleted USING (field, seen) WHERE bad AND seen IS NOT NULL GROUP BY ALL
"""

FEED_QUARANTINE = f"""{FINDINGS}
SELECT feed, mongo_id, row_version, created_at,
       array_to_string(list_sort([c.field FOR c IN checks IF c.bad]), ';') AS reasons
FROM examined WHERE reasons != ''
"""

MISSING_FIELD_BURSTS = f"""{FINDINGS},
in_runs AS (
    SELECT *, epoch(minute_start) - 60 * dense_rank() OVER (PARTITION BY feed_type, field ORDER BY minute_start) AS run
    FROM findings WHERE bad
),
counted AS (SELECT *, count(*) OVER (PARTITION BY feed_type, field, run, wl_id) AS sent FROM in_runs)
SELECT feed_type, field, min(minute_start) AS started_at, max(minute_start) + INTERVAL 1 MINUTE AS ended_at,
       count(*) AS flagged, count(DISTINCT wl_id) AS casinos, first(wl_id ORDER BY sent DESC, wl_id) AS top_wl_id,
       max(sent) AS top_flagged
FROM counted GROUP BY feed_type, field, run
"""

GGR_REPORT = f"""{INPUTS},
attributed AS (
    SELECT *, unnest(['total', 'casino', 'game', 'country', 'currency']) AS dimension, unnest([
        'all',
        if(wl_id IN (SELECT wl_id FROM casinos_now WHERE NOT is_deleted), wl_id, ''),
        if(game_id IN (SELECT game_id FROM listed_games), game_id, ''),
        if(regexp_full_match(country, '[A-Z][A-Z]'), country, ''),
        if(currency IN (SELECT symbol FROM currencies_now WHERE NOT is_deleted), currency, '')
    ]) AS member
    FROM real_money
)
SELECT created_at::DATE AS bet_day, feed, dimension, member, count(*) AS actions,
       count(DISTINCT (wl_id, wl_user_id)) AS players, sum(converted_bet)::DECIMAL(28, 4) AS bet_eur,
       sum(converted_win)::DECIMAL(28, 4) AS win_eur,
       (sum(converted_bet) - sum(converted_win))::DECIMAL(28, 4) AS ggr_eur,
       count(*) FILTER (bet_size > 0 AND converted_bet = 0) AS unconverted
FROM attributed GROUP BY ALL
"""
