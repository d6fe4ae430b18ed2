"""Reference SQL for the game activity, lifecycle and inactivity jobs."""

from pitboss.plans.inputs_sql import INPUTS, STUDIOS, UNTIL, half_even, utc

_ACTIVE_DAYS = f"""{INPUTS},
active AS (
    SELECT coalesce(game_id, '') AS game_id, settle_day, sum(bet_count) AS bets
    FROM daily_bets WHERE is_test IS NOT TRUE GROUP BY ALL HAVING sum(bet_count) > 0
),
lives AS (
    SELECT game_id, min(settle_day) AS first_bet_day, max(settle_day) AS last_bet_day, count(*) AS active_days,
           sum(bets)::BIGINT AS total_bets, sum(if(settle_day = DATE '2024-02-08', bets, 0))::BIGINT AS bets_yesterday
    FROM active GROUP BY ALL
)"""

GAME_LIFE = f"""{_ACTIVE_DAYS}
SELECT lives.*, (first_bet_day - {utc("added_at")}::DATE)::INT AS launch_delay_days
FROM lives LEFT JOIN listed_games USING (game_id)
"""

_CATALOG = f"""{_ACTIVE_DAYS},
classified AS (
    SELECT game_id, coalesce(game_name, game_id) AS game_name,
           CASE WHEN game_id IN {STUDIOS} THEN 'excluded' WHEN first_bet_day IS NULL THEN 'pre-launch'
                WHEN first_bet_day >= DATE '2024-02-02' THEN 'new release' WHEN bets_yesterday = 0 THEN 'retired'
                ELSE 'established' END AS lifecycle,
           first_bet_day, last_bet_day
    FROM listed_games LEFT JOIN lives USING (game_id) LEFT JOIN game_names USING (game_id)
)"""

CLASSIFY_CATALOG = f"""{_CATALOG}
FROM classified
"""

_EXPECTED = f"""
CASE WHEN lifecycle = 'new release' AND day_bets >= 20 THEN {half_even("day_bets", "24", 1)}
     WHEN lifecycle = 'established' AND covered_days >= 2 AND busy_days = covered_days
     THEN {half_even("history_bets", "covered_days", 1)} END"""

_COVERAGE = f"""{_CATALOG},
relative AS (
    SELECT *, floor(epoch(created_at - TIMESTAMP '2024-02-09 11:05:00') / 3600)::BIGINT AS hour_no FROM traffic
),
history AS (
    SELECT least(7, floor(epoch(TIMESTAMP '2024-02-09 11:05:00' - date_trunc('minute', min(created_at))) / 86400))
    FROM bet_rows
),
same_hour AS (
    SELECT game_id, count(*) FILTER (bets >= 5) AS busy, sum(bets) AS history_bets
    FROM (SELECT game_id, hour_no, count(DISTINCT (feed, mongo_id)) AS bets FROM relative GROUP BY ALL)
    WHERE hour_no % 24 = 0 AND -hour_no / 24 BETWEEN 1 AND (FROM history) GROUP BY ALL
),
day_before AS (
    SELECT game_id, min(feed) AS first_feed, count(DISTINCT (feed, mongo_id)) AS bets
    FROM relative WHERE hour_no BETWEEN -24 AND -1 GROUP BY ALL
),
coverage AS (
    SELECT game_id, game_name, coalesce(first_feed, '') AS game_type, lifecycle, covered_days,
           coalesce(busy, 0) AS busy_days, coalesce(bets, 0) AS day_bets, {_EXPECTED} AS expected_bets
    FROM (SELECT *, (FROM history)::BIGINT AS covered_days FROM classified)
    LEFT JOIN same_hour USING (game_id) LEFT JOIN day_before USING (game_id)
),
silent AS (
    SELECT game_id, game_name, game_type, lifecycle, expected_bets FROM coverage
    WHERE expected_bets IS NOT NULL AND game_id NOT IN (SELECT game_id FROM relative WHERE hour_no = 0)
)"""

INACTIVITY_COVERAGE = f"""{_COVERAGE}
FROM coverage
"""

INACTIVE_GAMES = f"""{_COVERAGE}
FROM silent ORDER BY expected_bets DESC, game_id
"""

INACTIVE_GAMES_MAINTENANCE = f"""{_COVERAGE},
periods AS (
    SELECT game_id, game_mode, is_deleted, {utc("started_at")} AS began,
           coalesce({utc("finished_at")}, 'infinity') AS ended
    FROM game_modes QUALIFY row_number() OVER (PARTITION BY mode_id ORDER BY row_version DESC) = 1
)
FROM silent WHERE NOT EXISTS (
    FROM periods WHERE periods.game_id = silent.game_id AND NOT is_deleted AND game_mode = 'MAINTENANCE'
      AND began < ended AND began < TIMESTAMP '2024-02-09 12:05:00' AND ended > TIMESTAMP '2024-02-09 11:05:00'
)
ORDER BY expected_bets DESC, game_id
"""

INACTIVE_GAME_ALERTING = f"""{_ACTIVE_DAYS},
first_ticks AS (
    SELECT game_id, feed, list_sort(list(DISTINCT floor((epoch(created_at) + 120) / 300)::BIGINT + 1)) AS ticks
    FROM traffic GROUP BY game_id, feed, mongo_id
),
alike AS (SELECT *, count(*) AS bets FROM first_ticks GROUP BY ALL),
in_window AS (
    SELECT game_id, tick, sum(bets) AS bets
    FROM (SELECT *, unnest(list_distinct(flatten([range(t, t + 12) FOR t IN ticks]))) AS tick FROM alike) GROUP BY ALL
),
day_before AS (
    SELECT game_id, tick, sum(bets) AS day_bets, min(feed) AS game_type
    FROM (SELECT *, unnest(list_distinct(flatten([range(t + 12, t + 300) FOR t IN ticks]))) AS tick FROM alike)
    GROUP BY ALL
),
silent AS (
    SELECT *, make_timestamp(tick * 300000000) AS eval_ts, eval_ts::DATE AS today,
           least(7, floor((tick * 300 - 3720 - (SELECT epoch(date_trunc('minute', min(created_at))) FROM bet_rows))
                          / 86400))::BIGINT AS covered_days
    FROM day_before ANTI JOIN in_window USING (game_id, tick)
    WHERE game_id IN (SELECT game_id FROM listed_games) AND game_id NOT IN {STUDIOS}
),
same_hour AS (
    SELECT s.game_id, s.tick, count(*) FILTER (bets >= 5) AS busy_days, sum(bets) AS history_bets
    FROM (SELECT *, tick - 288 * unnest(generate_series(1, covered_days)) AS earlier FROM silent) s
    JOIN in_window w ON w.game_id = s.game_id AND w.tick = s.earlier GROUP BY ALL
),
verdicts AS (
    SELECT game_id, game_type, tick, eval_ts,
           CASE WHEN first_bet_day >= today - 7 THEN 'new release' WHEN was_active THEN 'established' END AS lifecycle,
           {_EXPECTED} AS expected_bets
    FROM silent JOIN lives USING (game_id) LEFT JOIN same_hour USING (game_id, tick)
    LEFT JOIN (SELECT game_id, settle_day + 1 AS today, true AS was_active FROM active) USING (game_id, today)
    WHERE first_bet_day <= today AND eval_ts <= {UNTIL}
),
runs AS (
    SELECT game_id, game_type, lifecycle, min(eval_ts) AS first_tick, max(eval_ts) AS last_tick,
           arg_min(expected_bets, tick) AS expected_bets
    FROM (SELECT *, tick - row_number() OVER (PARTITION BY game_id, game_type, lifecycle ORDER BY tick) AS run
          FROM verdicts WHERE expected_bets IS NOT NULL)
    GROUP BY game_id, game_type, lifecycle, run
)
SELECT game_id, game_type, lifecycle, first_tick AS eval_ts, 'fired' AS event, expected_bets FROM runs
UNION ALL
SELECT game_id, game_type, lifecycle, last_tick + INTERVAL 5 MINUTE, 'resolved', NULL
FROM runs WHERE last_tick < {UNTIL}
"""

SAME_HOUR_PROFILE = f"""{INPUTS},
counts AS (
    SELECT game_id, created_at::DATE, hour(created_at) AS hour_of_day, count(DISTINCT (feed, mongo_id)) AS bets
    FROM traffic WHERE created_at::DATE BETWEEN DATE '2024-02-02' AND DATE '2024-02-08' GROUP BY ALL
),
grid AS (SELECT game_id, unnest(range(24))::INT AS hour_of_day FROM (SELECT DISTINCT game_id FROM counts))
SELECT game_id, grid.hour_of_day, count(bets)::INT AS days_seen, (count(*) FILTER (bets >= 5))::INT AS busy_days,
       coalesce({half_even("sum(bets)", "count(bets)", 1)}, 0) AS hour_avg_bets,
       count(*) FILTER (bets >= 5) = 7 AS always_busy
FROM grid LEFT JOIN counts USING (game_id, hour_of_day) GROUP BY ALL
"""

HOURLY_TRAFFIC = f"""{INPUTS}
SELECT date_trunc('hour', created_at) AS hour_start, game_id, count(*) AS bets,
       count(DISTINCT (feed, wl_id, wl_user_id)) AS players
FROM traffic GROUP BY ALL
"""

# The exact counts that ``distinct_players_approx`` estimates.
EXACT_ROLLING_PLAYERS = f"""{INPUTS},
windowed AS (
    SELECT *, played + unnest(range(1, 25)) * INTERVAL 1 HOUR AS window_end
    FROM (SELECT DISTINCT feed, game_id, wl_id, wl_user_id, date_trunc('hour', created_at) AS played FROM traffic)
)
SELECT coalesce(feed, 'all') AS game_type, coalesce(windowed.game_id, 'ALL_GAMES') AS game_id, window_end,
       count(DISTINCT (wl_id, wl_user_id))::DOUBLE AS players
FROM windowed WHERE window_end <= {UNTIL}
GROUP BY GROUPING SETS ((feed, windowed.game_id, window_end), (window_end))
"""
