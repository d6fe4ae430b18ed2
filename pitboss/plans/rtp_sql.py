"""Reference SQL for the return-to-player jobs. RTP is represented as integer ten-thousandths of a percent."""

from pitboss.plans.inputs_sql import INPUTS, UNTIL, half_even


def _window_scores_sql(slide_minutes: int, end_condition: str) -> str:
    """Build the CTEs defining ``scores`` for sliding windows whose ``window_end`` satisfies ``end_condition``."""
    return f"""{INPUTS},
limits(game_type, hours, offset_pp, min_stake, min_players, min_actions) AS (
    VALUES ('slot', 4, 21, 10000, 50, 5000), ('slot', 12, 14, 30000, 100, 15000), ('slot', 24, 11, 60000, 200, 30000),
           ('live', 4, 21, 3000, 20, 300), ('live', 12, 14, 8000, 30, 600), ('live', 24, 11, 15000, 50, 1200)
),
windowed AS (
    SELECT *, time_bucket(INTERVAL {slide_minutes} MINUTE, played_at)
              + unnest(generate_series({slide_minutes}, 60 * hours, {slide_minutes})) * INTERVAL 1 MINUTE AS window_end
    FROM play JOIN limits USING (game_type)
),
per_player AS (
    SELECT game_type, game_id, hours, window_end, wl_id, wl_user_id,
           sum(bet_eur) AS stake, sum(win_eur) AS win, sum(actions) AS plays
    FROM windowed WHERE window_end {end_condition} GROUP BY ALL
),
per_game AS (
    SELECT game_type, game_id, hours, window_end, sum(stake)::DECIMAL(28, 4) AS bet_eur,
           sum(win)::DECIMAL(28, 4) AS win_eur, sum(plays)::BIGINT AS actions, count(*) FILTER (stake > 0) AS players,
           greatest(max(win - stake), 0)::DECIMAL(28, 4) AS top_net_win_eur
    FROM per_player GROUP BY ALL HAVING sum(stake) > 0
),
scores AS (
    SELECT *, hours || 'h' AS window_label, 94 + offset_pp AS threshold,
           (win_eur * 10000)::HUGEINT * 1000000 // (bet_eur * 10000)::HUGEINT AS raw,
           ((win_eur - top_net_win_eur) * 10000)::HUGEINT * 1000000 // (bet_eur * 10000)::HUGEINT AS ex_top,
           bet_eur >= min_stake AND players >= min_players AND actions >= min_actions AS is_judged,
           is_judged AND ex_top > 10000 * threshold AS breaching
    FROM per_game JOIN limits USING (game_type, hours)
)"""


_CURRENT_SCORES = _window_scores_sql(60, "= TIMESTAMP '2024-02-09 12:00:00'")
_HOURLY_SCORES = _window_scores_sql(60, f"<= {UNTIL}")
_ACTUAL_RTP_PCT = half_even("raw", "10000", 2)

RTP_SPIKE = f"""{_CURRENT_SCORES}
SELECT game_id, coalesce(game_name, game_id) AS game_name, game_type, window_label,
       threshold::VARCHAR AS threshold_pct, {_ACTUAL_RTP_PCT} AS rtp_actual_pct
FROM scores LEFT JOIN game_names USING (game_id) WHERE breaching
ORDER BY rtp_actual_pct DESC, game_id, game_type, window_label LIMIT 500
"""

RTP_SPIKE_GAME_TARGETS = f"""{_CURRENT_SCORES},
targets AS (SELECT game_id, target_rtp_pct AS own FROM listed_games WHERE isfinite(target_rtp_pct))
SELECT game_id, coalesce(game_name, game_id) AS game_name, game_type, window_label,
       coalesce(own, 94) AS target_rtp_pct, coalesce(own, 94) + offset_pp AS threshold_pct, {_ACTUAL_RTP_PCT} AS rtp_actual_pct
FROM scores LEFT JOIN game_names USING (game_id) LEFT JOIN targets USING (game_id)
WHERE is_judged AND ex_top / 10000 > coalesce(own, 94) + offset_pp
ORDER BY rtp_actual_pct DESC, game_id, game_type, window_label LIMIT 500
"""

RTP_WINDOW_SCORES = f"""{_HOURLY_SCORES}
SELECT game_type, game_id, window_end, window_label, bet_eur, win_eur, actions, players, top_net_win_eur,
       raw / 10000 AS rtp_raw_pct, ex_top / 10000 AS rtp_ex_top_pct
FROM scores
"""

BACKTEST_RTP_SPIKE = f"""{_HOURLY_SCORES}
SELECT game_type, game_id, window_label, count(*) AS windows, count(*) FILTER (is_judged) AS judged,
       count(*) FILTER (is_judged AND raw > 10000 * threshold) AS raw_breaches,
       count(*) FILTER (breaching) AS ex_top_breaches
FROM scores GROUP BY ALL
"""

RTP_SPIKE_EPISODES = f"""{_HOURLY_SCORES},
runs AS (
    SELECT *, epoch(window_end) - 3600 * row_number() OVER (PARTITION BY game_type, game_id, hours ORDER BY window_end)
              AS run
    FROM scores WHERE breaching
)
SELECT game_type, game_id, window_label, min(window_end) AS first_end, max(window_end) AS last_end,
       count(*)::INT AS windows, max(raw) / 10000 AS peak_rtp_pct
FROM runs GROUP BY game_type, game_id, window_label, run
"""

RTP_GATE_COVERAGE = f"""{_HOURLY_SCORES}
SELECT s.game_type, game_id, window_label, count(*) AS windows, count(*) FILTER (bet_eur < s.min_stake) AS short_stake,
       count(*) FILTER (players < s.min_players) AS short_players,
       count(*) FILTER (actions < s.min_actions) AS short_actions, count(*) FILTER (is_judged) AS judged,
       count(*) FILTER (bet_eur >= slot.min_stake AND players >= slot.min_players AND actions >= slot.min_actions)
           AS judged_slot_minimums
FROM scores s JOIN limits slot ON slot.game_type = 'slot' AND slot.hours = s.hours GROUP BY ALL
"""

RTP_SPIKE_WINNERS = f"""{_HOURLY_SCORES},
ranked AS (
    SELECT *, win - stake AS net, row_number() OVER by_net AS place, sum(win - stake) OVER by_net AS taken
    FROM per_player JOIN scores USING (game_type, game_id, hours, window_end)
    WHERE 100 * win_eur > threshold * bet_eur
    WINDOW by_net AS (PARTITION BY game_type, game_id, hours, window_end ORDER BY win - stake DESC, wl_id, wl_user_id)
)
SELECT game_type, game_id, window_end, window_label, arg_min(wl_id, place) AS top_wl_id,
       arg_min(wl_user_id, place) AS top_wl_user_id, max(net)::DECIMAL(28, 4) AS top_net_win_eur,
       count(*) FILTER (net > 0) AS winners,
       min(place) FILTER (100 * (win_eur - taken) <= threshold * bet_eur) AS winners_to_explain
FROM ranked GROUP BY ALL
"""

RTP_SPIKE_ALERTING = f"""{_window_scores_sql(15, f"<= {UNTIL}")},
ticks AS (
    SELECT game_type, game_id, window_label, {_ACTUAL_RTP_PCT} AS actual,
           window_end + unnest([0, 5, 10]) * INTERVAL 1 MINUTE AS tick
    FROM scores WHERE breaching
),
numbered AS (
    SELECT *, epoch(tick) - 300 * row_number() OVER (PARTITION BY game_type, game_id, window_label ORDER BY tick) AS run
    FROM ticks WHERE tick <= {UNTIL}
),
runs AS (
    SELECT game_type, game_id, window_label, min(tick) AS active_since, max(tick) AS last_tick,
           list(actual ORDER BY tick) AS actuals
    FROM numbered GROUP BY game_type, game_id, window_label, run HAVING count(*) >= 4
)
SELECT game_type, game_id, window_label, active_since + INTERVAL 15 MINUTE AS eval_ts, 'fired' AS event,
       active_since, actuals[4] AS rtp_actual_pct
FROM runs
UNION ALL
SELECT game_type, game_id, window_label, last_tick + INTERVAL 5 MINUTE, 'resolved', active_since, NULL
FROM runs WHERE last_tick < {UNTIL}
"""

RTP_LIMITS_FITTED = f"""{INPUTS},
hourly AS (
    SELECT game_type, game_id, date_trunc('hour', played_at) AS hour_start,
           100 * sum(win_eur)::DOUBLE / sum(bet_eur)::DOUBLE AS rtp_pct, sum(actions) AS n
    FROM play GROUP BY ALL HAVING sum(bet_eur) > 0 AND sum(actions) > 0
),
training AS (FROM hourly WHERE hour_start < TIMESTAMP '2024-02-08 00:00:00'),
means AS (
    SELECT game_type, game_id, sum(n * rtp_pct) / sum(n) AS expected_rtp_pct
    FROM training GROUP BY ALL HAVING count(*) >= 2
),
fits AS (
    SELECT game_type, game_id, expected_rtp_pct, sum(n * (rtp_pct - expected_rtp_pct) ** 2) / (count(*) - 1) AS v
    FROM training JOIN means USING (game_type, game_id) GROUP BY ALL
)
SELECT game_type, game_id, hour_start, rtp_pct, expected_rtp_pct, expected_rtp_pct + 3 * sqrt(v / n) AS limit_pct,
       rtp_pct > limit_pct AS above_limit
FROM hourly LEFT JOIN fits USING (game_type, game_id) WHERE hour_start >= TIMESTAMP '2024-02-08 00:00:00'
"""

RTP_SPIKE_BY_CASINO = f"""{_CURRENT_SCORES},
per_casino AS (
    SELECT game_type, game_id, hours, wl_id, count(*) FILTER (stake > 0) AS seats,
           sum(stake)::DECIMAL(28, 4) AS staked, sum(win)::DECIMAL(28, 4) AS won
    FROM per_player GROUP BY ALL
)
SELECT game_type, game_id, window_label, wl_id, seats AS players, staked AS bet_eur, won AS win_eur,
       if(staked > 0, 100 * won::DOUBLE / staked::DOUBLE, NULL) AS rtp_pct,
       100 * staked::DOUBLE / scores.bet_eur::DOUBLE AS stake_share_pct,
       100 * (won - 0.94 * staked)::DOUBLE / (scores.win_eur - 0.94 * scores.bet_eur)::DOUBLE AS excess_share_pct
FROM scores JOIN per_casino USING (game_type, game_id, hours) WHERE breaching
"""
