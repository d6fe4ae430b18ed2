"""Reference SQL for the streaming jobs' stored output once all input is consumed."""

from pitboss.plans import alerts_sql, rollups_sql
from pitboss.plans.inputs_sql import INPUTS, STUDIOS, UNTIL
from pitboss.plans.quality_sql import FINDINGS, NULL_PCT

MINUTE_ROLLUP_STREAM = rollups_sql.MINUTE_ROLLUP_BUILD
SLOT_GGR_STREAM = rollups_sql.SLOT_GGR_ROLLUP
ALERT_STATES_STREAM = alerts_sql.LATEST_ALERT_STATES
NOTIFICATION_OUTBOX_STREAM = alerts_sql.NOTIFICATION_DIGEST

ARRIVAL_RATE_STREAM = f"""{INPUTS}
SELECT feed, time_bucket(INTERVAL 5 MINUTE, synced_at) AS arrived_from, count(*) AS records,
       min(created_at) AS oldest, max(created_at) AS newest
FROM feed GROUP BY ALL
"""

CURRENT_BETS_STREAM = f"""{INPUTS}
SELECT * EXCLUDE (feed) FROM current_rows WHERE feed = 'live'
"""

SLOT_RTP_WINDOWS_STREAM = f"""{INPUTS},
per_quarter AS (
    SELECT game_id, time_bucket(INTERVAL 15 MINUTE, played_at) AS quarter,
           sum(bet_eur) AS stake, sum(win_eur) AS win, sum(actions) AS plays
    FROM play WHERE game_type = 'slot' GROUP BY ALL
),
windowed AS (
    SELECT *, quarter + unnest(generate_series(1, 4 * hours)) * INTERVAL 15 MINUTE AS window_end
    FROM (SELECT *, unnest([4, 12, 24]) AS hours FROM per_quarter)
)
SELECT game_id, hours || 'h' AS window_label, window_end, sum(stake)::DECIMAL(28, 4) AS bet_eur,
       sum(win)::DECIMAL(28, 4) AS win_eur, sum(plays)::BIGINT AS actions,
       if(sum(stake) > 0, 100 * sum(win)::DOUBLE / sum(stake)::DOUBLE, NULL) AS rtp_pct
FROM windowed GROUP BY ALL
"""

GAME_SILENCE_STREAM = f"""{INPUTS},
busy AS (
    SELECT DISTINCT game_id, date_trunc('minute', created_at) AS busy_minute FROM traffic
    WHERE created_at < {UNTIL} AND game_id IN (SELECT game_id FROM listed_games) AND game_id NOT IN {STUDIOS}
),
pauses AS (
    SELECT game_id, busy_minute + INTERVAL 1 MINUTE AS silent_from,
           lead(busy_minute) OVER (PARTITION BY game_id ORDER BY busy_minute) AS resumed_at
    FROM busy
)
SELECT *, date_diff('minute', silent_from, coalesce(resumed_at, {UNTIL})) AS silent_minutes
FROM pauses WHERE silent_minutes >= 60
"""

MISSING_DIMENSIONS_STREAM = f"""{FINDINGS},
in_time AS (
    SELECT minute_start, feed_type, field, count(*) AS records, count(*) FILTER (bad) AS flagged
    FROM findings WHERE synced_at <= minute_start + INTERVAL 3 MINUTE GROUP BY ALL
)
SELECT *, {NULL_PCT} AS null_pct FROM in_time
"""

VOLUME_DROP_STREAM = f"""{INPUTS},
arrived AS (
    SELECT feed, game_id, time_bucket(INTERVAL 15 MINUTE, created_at) AS quarter,
           date_trunc('minute', synced_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE AS there_by, count(*) AS bets
    FROM traffic GROUP BY ALL
),
used AS (
    SELECT *, quarter + later * INTERVAL 15 MINUTE AS bucket_start
    FROM (SELECT *, unnest([0] || range(5, 101)) AS later FROM arrived)
    WHERE there_by <= bucket_start + INTERVAL 17 MINUTE AND bucket_start < {UNTIL}
),
series AS (
    SELECT coalesce(feed, 'all') AS game_type, coalesce(used.game_id, 'ALL_GAMES') AS game_id, bucket_start,
           sum(if(later = 0, bets, 0))::BIGINT AS cur_bets, sum(if(later > 0, bets, 0))::BIGINT AS base_bets
    FROM used GROUP BY GROUPING SETS ((feed, used.game_id, bucket_start), (bucket_start))
)
SELECT *, 9600 * cur_bets / base_bets AS pct_of_baseline, pct_of_baseline < if(game_type = 'all', 50, 25) AS breaching
FROM series WHERE base_bets >= 2400 AND game_id NOT IN {STUDIOS}
"""
