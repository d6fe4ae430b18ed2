"""Reference SQL for the volume jobs."""

from pitboss.plans.inputs_sql import INPUTS, STUDIOS, UNTIL, half_even

IS_CURRENT = "created_at >= TIMESTAMP '2024-02-09 11:45:00' AND created_at < TIMESTAMP '2024-02-09 12:00:00'"
IS_BASELINE = "created_at >= TIMESTAMP '2024-02-08 10:45:00' AND created_at < TIMESTAMP '2024-02-09 10:45:00'"


def _volume_drop_sql(count: str) -> str:
    return f"""{INPUTS},
per_game AS (
    SELECT feed AS game_type, game_id, {count} FILTER ({IS_CURRENT}) AS cur, {count} FILTER ({IS_BASELINE}) AS base
    FROM traffic GROUP BY ALL
),
series AS (
    SELECT game_id, coalesce(game_name, game_id) AS game_name, game_type, 25 AS threshold, cur, base
    FROM per_game LEFT JOIN game_names USING (game_id) WHERE game_id NOT IN {STUDIOS}
    UNION ALL
    SELECT 'ALL_GAMES', 'All games (platform total)', 'all', 50, sum(cur), sum(base) FROM per_game
)
SELECT game_id, game_name, game_type, threshold::VARCHAR AS threshold_pct,
       {half_even("9600 * cur", "base", 1)} AS pct_of_baseline
FROM series WHERE base >= 2400 AND 9600 * cur < threshold * base
ORDER BY pct_of_baseline, game_id, game_type LIMIT 500
"""


VOLUME_DROP_RAW = _volume_drop_sql("count(*)")

VOLUME_DROP_ROLLUP = _volume_drop_sql("count(DISTINCT mongo_id)")

CASINO_VOLUME_DROP = f"""{INPUTS},
shifted AS (SELECT * REPLACE (created_at - INTERVAL 3 HOUR AS created_at) FROM traffic),
per_casino AS (
    SELECT wl_id, count(DISTINCT (feed, mongo_id)) FILTER ({IS_CURRENT}) AS cur,
           count(DISTINCT (feed, mongo_id)) FILTER ({IS_BASELINE}) AS base
    FROM shifted GROUP BY ALL
)
SELECT wl_id, cur::DOUBLE AS cur_bets, base::DOUBLE AS base_bets, 9600 * cur / base AS pct_of_baseline,
       base >= 2400 AND 9600 * cur < 25 * base AS breaching
FROM per_casino WHERE base > 0
"""

CASINO_VOLUME_EPISODES = f"""{INPUTS},
counts AS (
    SELECT wl_id, time_bucket(INTERVAL 15 MINUTE, created_at) AS quarter, count(DISTINCT (feed, mongo_id)) AS bets
    FROM traffic GROUP BY ALL
),
baselines AS (
    SELECT wl_id, quarter + later * INTERVAL 15 MINUTE AS quarter, sum(bets) AS base
    FROM (SELECT *, unnest(range(5, 101)) AS later FROM counts) GROUP BY ALL
),
runs AS (
    SELECT wl_id, quarter, 9600 * coalesce(bets, 0) / base AS pct,
           epoch(quarter) - 900 * row_number() OVER (PARTITION BY wl_id ORDER BY quarter) AS run
    FROM baselines LEFT JOIN counts USING (wl_id, quarter) WHERE base >= 2400 AND pct < 25 AND quarter < {UNTIL}
)
SELECT wl_id, min(quarter) AS started_at, max(quarter) + INTERVAL 15 MINUTE AS ended_at, count(*)::INT AS quarters,
       min(pct) AS lowest_pct, count(*) >= 4 AS sustained
FROM runs GROUP BY wl_id, run
"""

VOLUME_DROP_BY_CASINO = f"""{INPUTS},
counts AS (
    SELECT feed AS game_type, game_id, wl_id, count(DISTINCT mongo_id) FILTER ({IS_CURRENT}) AS cur_bets,
           count(DISTINCT mongo_id) FILTER ({IS_BASELINE}) AS base_bets
    FROM traffic GROUP BY ALL
),
short AS (SELECT *, base_bets - 96 * cur_bets AS lost FROM counts WHERE base_bets > 96 * cur_bets)
SELECT * EXCLUDE (lost), lost / 96 AS lost_bets,
       100 * lost / sum(lost) OVER (PARTITION BY game_type, game_id) AS loss_share_pct,
       (row_number() OVER (PARTITION BY game_type, game_id ORDER BY lost DESC, wl_id))::INT AS loss_rank
FROM short
"""

_SCORED_QUARTER_HOURS = f"""{INPUTS},
per_game AS (
    SELECT feed AS game_type, game_id, time_bucket(INTERVAL 15 MINUTE, created_at) AS quarter,
           count(DISTINCT mongo_id) AS bets
    FROM traffic GROUP BY ALL
),
per_series AS (FROM per_game UNION ALL SELECT 'all', 'ALL_GAMES', quarter, sum(bets) FROM per_game GROUP BY ALL),
baselines AS (
    SELECT game_type, game_id, quarter + later * INTERVAL 15 MINUTE AS quarter, sum(bets)::BIGINT AS base_bets
    FROM (SELECT *, unnest(range(5, 101)) AS later FROM per_series) GROUP BY ALL
),
judged AS (
    SELECT game_type, game_id, quarter AS bucket_start, coalesce(bets, 0)::BIGINT AS cur_bets, base_bets,
           9600 * cur_bets / base_bets AS pct_of_baseline,
           pct_of_baseline < if(game_type = 'all', 50, 25) AS breaching
    FROM baselines LEFT JOIN per_series USING (game_type, game_id, quarter)
    WHERE base_bets >= 2400 AND quarter < {UNTIL}
)"""

BACKTEST_VOLUME_DROP = f"""{_SCORED_QUARTER_HOURS}
SELECT *, game_id IN {STUDIOS} AS excluded FROM judged
"""

VOLUME_DROP_EPISODES = f"""{_SCORED_QUARTER_HOURS},
runs AS (
    SELECT *,
           epoch(bucket_start) - 900 * row_number() OVER (PARTITION BY game_type, game_id ORDER BY bucket_start) AS run
    FROM judged WHERE breaching
)
SELECT game_type, game_id, min(bucket_start) AS started_at, max(bucket_start) + INTERVAL 15 MINUTE AS ended_at,
       count(*)::INT AS quarters, min(pct_of_baseline) AS lowest_pct, count(*) >= 4 AS sustained
FROM runs GROUP BY game_type, game_id, run
"""

VOLUME_THRESHOLD_SWEEP = f"""{_SCORED_QUARTER_HOURS},
tried AS (SELECT *, unnest([10, 25, 50, 75]) AS trial FROM judged),
runs AS (
    SELECT game_type, game_id, trial,
           epoch(bucket_start) - 900 * row_number() OVER (PARTITION BY game_type, game_id, trial ORDER BY bucket_start)
    FROM tried WHERE pct_of_baseline < trial
),
long_runs AS (
    SELECT game_type, game_id, trial, count(*) AS found
    FROM (SELECT * FROM runs GROUP BY ALL HAVING count(*) >= 4) GROUP BY ALL
)
SELECT game_type, game_id, trial AS trial_threshold_pct, count(*) AS judged,
       count(*) FILTER (pct_of_baseline < trial) AS breaches, coalesce(max(found), 0) AS alert_windows,
       min(pct_of_baseline) AS lowest_pct
FROM tried LEFT JOIN long_runs USING (game_type, game_id, trial) GROUP BY ALL
"""

VOLUME_DROP_ALERTING = f"""{_SCORED_QUARTER_HOURS},
ticks AS (
    SELECT game_type, game_id, pct_of_baseline, bucket_start + unnest([20, 25, 30]) * INTERVAL 1 MINUTE AS tick
    FROM judged WHERE breaching AND game_id NOT IN {STUDIOS}
),
runs AS (
    SELECT game_type, game_id, min(tick) AS active_since, max(tick) AS last_tick,
           list(pct_of_baseline ORDER BY tick) AS pcts
    FROM (SELECT *, epoch(tick) - 300 * row_number() OVER (PARTITION BY game_type, game_id ORDER BY tick) AS run
          FROM ticks WHERE tick <= {UNTIL})
    GROUP BY game_type, game_id, run HAVING count(*) >= 13
)
SELECT game_type, game_id, active_since + INTERVAL 1 HOUR AS eval_ts, 'fired' AS event, active_since,
       pcts[13] AS pct_of_baseline
FROM runs
UNION ALL
SELECT game_type, game_id, last_tick + INTERVAL 5 MINUTE, 'resolved', active_since, NULL
FROM runs WHERE last_tick < {UNTIL}
"""

OUTAGE_FREE_BASELINE = f"""{INPUTS},
counted AS (
    SELECT feed AS game_type, game_id, created_at::DATE AS bet_day, count(DISTINCT mongo_id) AS bets
    FROM traffic WHERE created_at < {UNTIL} GROUP BY 1, 2, 3, time_bucket(INTERVAL 15 MINUTE, created_at)
),
passes AS (
    SELECT game_type, game_id, bet_day, 0 AS pass,
           list_resize(list(bets), if(bet_day = DATE '2024-02-09', 64, 96), 0) AS kept
    FROM counted GROUP BY 1, 2, 3
    UNION ALL
    SELECT game_type, game_id, bet_day, pass + 1, [bets FOR bets IN kept IF 4 * bets * len(kept) >= list_sum(kept)]
    FROM passes WHERE 4 * list_min(kept) * len(kept) < list_sum(kept)
)
SELECT game_type, game_id, bet_day, arg_min(list_avg(kept), pass) AS plain_baseline,
       arg_max(list_avg(kept), pass) AS clean_baseline, (max(len(kept)) - min(len(kept)))::INT AS quarters_dropped,
       max(pass) AS rounds
FROM passes GROUP BY ALL
"""

# All columns of ``volume_forecast`` except the forecast itself, which is evaluated by its prediction error.
FORECAST_ACTUALS = f"""{INPUTS},
hourly AS (
    SELECT feed AS game_type, game_id, date_trunc('hour', created_at) AS played, count(DISTINCT mongo_id) AS bets
    FROM traffic GROUP BY ALL
),
wanted AS (
    SELECT *, unnest(range(TIMESTAMP '2024-02-08 16:00:00', {UNTIL}, INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT game_type, game_id FROM hourly WHERE played < TIMESTAMP '2024-02-08 16:00:00')
)
SELECT game_type, game_id, hour_start, sum(if(played = hour_start, bets, 0))::BIGINT AS actual_bets,
       sum(if(date_diff('hour', played, hour_start) BETWEEN 2 AND 25, bets, 0)) / 24 AS baseline_bets
FROM wanted JOIN hourly USING (game_type, game_id) GROUP BY ALL
"""

VOLUME_DROP_HINDSIGHT = f"""{INPUTS},
arrived AS (
    SELECT feed, game_id, time_bucket(INTERVAL 15 MINUTE, created_at) AS quarter,
           date_trunc('minute', synced_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE AS there_by, count(*) AS bets
    FROM traffic GROUP BY ALL
),
used AS (
    SELECT *, quarter + later * INTERVAL 15 MINUTE AS bucket_start,
           there_by <= bucket_start + INTERVAL 17 MINUTE AS in_time
    FROM (SELECT *, unnest([0] || range(5, 101)) AS later FROM arrived)
    WHERE bucket_start < {UNTIL}
),
series AS (
    SELECT coalesce(feed, 'all') AS game_type, coalesce(used.game_id, 'ALL_GAMES') AS game_id, bucket_start,
           sum(if(later = 0 AND in_time, bets, 0)) AS cur_seen, sum(if(later > 0 AND in_time, bets, 0)) AS base_seen,
           sum(if(later = 0, bets, 0)) AS cur, sum(if(later > 0, bets, 0)) AS base
    FROM used GROUP BY GROUPING SETS ((feed, used.game_id, bucket_start), (bucket_start))
),
verdicts AS (
    SELECT *, if(game_type = 'all', 50, 25) AS threshold,
           base_seen >= 2400 AND 9600 * cur_seen < threshold * base_seen AS at_the_time,
           base >= 2400 AND 9600 * cur < threshold * base AS in_the_end
    FROM series WHERE game_id NOT IN {STUDIOS}
)
SELECT game_type, game_id, bucket_start, 9600 * cur_seen / nullif(base_seen, 0) AS seen_pct,
       9600 * cur / base AS final_pct,
       CASE WHEN NOT at_the_time THEN 'missed' WHEN in_the_end THEN 'confirmed' ELSE 'false alarm' END AS outcome
FROM verdicts WHERE at_the_time OR in_the_end
"""
