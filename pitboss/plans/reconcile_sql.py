"""Reference SQL for the reconciliation jobs."""

from pitboss.plans.inputs_sql import INPUTS, half_even
from pitboss.plans.volume_sql import IS_BASELINE, IS_CURRENT

_ARRIVED_BEFORE_AS_OF = "synced_at < TIMESTAMP '2024-02-09 12:07:00'"

RECONCILE_ROLLUP = f"""{INPUTS},
counts AS (
    SELECT feed, date_trunc('hour', created_at) AS hour_start, count(DISTINCT mongo_id) AS raw_bets,
           (count(DISTINCT mongo_id) FILTER ({_ARRIVED_BEFORE_AS_OF}))::DOUBLE AS rollup_bets
    FROM bet_rows GROUP BY ALL
)
SELECT *, 100 * (rollup_bets - raw_bets) / raw_bets AS diff_pct FROM counts
"""

ROLLUP_FRESHNESS = f"""{INPUTS}
SELECT feed, date_trunc('minute', max(created_at)) AS newest_minute,
       date_diff('minute', newest_minute, TIMESTAMP '2024-02-09 12:07:00') AS lag_minutes
FROM bet_rows WHERE {_ARRIVED_BEFORE_AS_OF} GROUP BY feed
"""

RECONCILE_VOLUME_VARIANTS = f"""{INPUTS},
per_game AS (
    SELECT feed AS game_type, game_id, 25 AS threshold,
           count(*) FILTER ({IS_CURRENT}) AS cur_rows, count(*) FILTER ({IS_BASELINE}) AS base_rows,
           count(DISTINCT mongo_id) FILTER ({IS_CURRENT}) AS cur,
           count(DISTINCT mongo_id) FILTER ({IS_BASELINE}) AS base
    FROM traffic GROUP BY feed, game_id
),
series AS (
    FROM per_game
    UNION ALL SELECT 'all', 'ALL_GAMES', 50, sum(cur_rows), sum(base_rows), sum(cur), sum(base) FROM per_game
)
SELECT game_type, game_id, 9600 * cur_rows / base_rows AS raw_pct, 9600 * cur / base AS distinct_pct,
       {half_even("9600 * (cur_rows * base - cur * base_rows)", "base_rows * base", 4)} AS gap_pp,
       (base_rows >= 2400 AND raw_pct < threshold) = (base >= 2400 AND distinct_pct < threshold) AS verdicts_agree
FROM series WHERE base > 0
"""

_UNITS = "(10000 * {})::HUGEINT".format
_RTP_GAP = half_even(
    f"100 * ({_UNITS('d.win')} * {_UNITS('l.stake')} - {_UNITS('l.win')} * {_UNITS('d.stake')})",
    f"{_UNITS('d.stake')} * {_UNITS('l.stake')}",
    4,
)

RECONCILE_DAILY_TOTALS = f"""{INPUTS},
d AS (
    SELECT game_type AS feed, played_at::DATE AS bet_day, sum(bet_eur)::DECIMAL(28, 4) AS stake, sum(win_eur) AS win
    FROM play GROUP BY ALL
),
l AS (
    SELECT feed, settle_day AS bet_day, sum(coalesce(bet_eur, 0))::DECIMAL(28, 4) AS stake,
           sum(coalesce(win_eur, 0)) AS win
    FROM daily_bets WHERE is_test IS NOT TRUE AND is_promo IS NOT TRUE GROUP BY ALL
)
SELECT feed, bet_day, d.stake AS detail_bet_eur, l.stake AS ledger_bet_eur,
       (coalesce(d.stake, 0) - coalesce(l.stake, 0))::DECIMAL(28, 4) AS bet_diff_eur,
       if(d.stake > 0, 100 * d.win::DOUBLE / d.stake::DOUBLE, NULL) AS detail_rtp_pct,
       if(l.stake > 0, 100 * l.win::DOUBLE / l.stake::DOUBLE, NULL) AS ledger_rtp_pct,
       if(d.stake > 0 AND l.stake > 0, {_RTP_GAP}, NULL) AS rtp_diff_pp
FROM d FULL JOIN l USING (feed, bet_day)
"""
