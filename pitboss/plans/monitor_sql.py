"""Reference SQL for the jobs that run all rules."""

from pitboss.plans.games_sql import INACTIVE_GAME_ALERTING, INACTIVE_GAMES
from pitboss.plans.inputs_sql import utc
from pitboss.plans.quality_sql import (
    MISSING_DIMENSIONS_ALERTING,
    MISSING_DIMENSIONS_CHECK,
)
from pitboss.plans.rtp_sql import RTP_SPIKE, RTP_SPIKE_ALERTING
from pitboss.plans.volume_sql import VOLUME_DROP_ALERTING, VOLUME_DROP_ROLLUP

_GAME = (
    "'game_id=' || game_id || ',game_name=' || game_name || ',game_type=' || game_type"
)

MONITOR_RUN = f"""
SELECT rule_name, series, TIMESTAMP '2024-02-09 12:07:00' AS eval_ts, severity, alert_value,
       alert_value > if(rule_name = 'bet_volume_drop', -1, 0) AS breaching
FROM (
    SELECT 'bet_volume_drop', {_GAME} || ',threshold_pct=' || threshold_pct, 'critical', pct_of_baseline
    FROM ({VOLUME_DROP_ROLLUP})
    UNION ALL
    SELECT 'game_rtp_spike', {_GAME} || ',threshold_pct=' || threshold_pct || ',window_label=' || window_label,
           NULL, rtp_actual_pct
    FROM ({RTP_SPIKE})
    UNION ALL
    SELECT 'inactive_game', {_GAME} || ',lifecycle=' || lifecycle, 'high', expected_bets
    FROM ({INACTIVE_GAMES})
    UNION ALL
    SELECT 'null_dimensions', 'feed_type=' || feed_type || ',field=' || field, 'high', null_pct
    FROM ({MISSING_DIMENSIONS_CHECK})
) results(rule_name, series, severity, alert_value)
"""

_GAME_KEY = "'game_id=' || game_id || ',game_type=' || game_type"

INCIDENT_DETECTION = f"""
WITH events(rule_name, kind, series, game_id, eval_ts, event, active_since) AS MATERIALIZED (
    SELECT 'bet_volume_drop', 'OUTAGE', {_GAME_KEY}, game_id, eval_ts, event, active_since FROM ({VOLUME_DROP_ALERTING})
    UNION ALL
    SELECT 'inactive_game', 'OUTAGE', {_GAME_KEY} || ',lifecycle=' || lifecycle, game_id, eval_ts, event, eval_ts
    FROM ({INACTIVE_GAME_ALERTING})
    UNION ALL
    SELECT 'game_rtp_spike', 'OVERPAYMENT', {_GAME_KEY} || ',window_label=' || window_label, game_id, eval_ts, event,
           active_since
    FROM ({RTP_SPIKE_ALERTING})
    UNION ALL
    SELECT 'null_dimensions', 'BAD_DATA', 'feed_type=' || feed_type || ',field=' || field, NULL, eval_ts, event, eval_ts
    FROM ({MISSING_DIMENSIONS_ALERTING})
),
alerts AS (
    SELECT *, eval_ts AS fired_at,
           (SELECT min(eval_ts) FROM events later
            WHERE (later.rule_name, later.series, later.event) = (fired.rule_name, fired.series, 'resolved')
              AND later.eval_ts > fired.eval_ts) AS resolved_at
    FROM events fired WHERE event = 'fired'
),
incidents AS (
    SELECT incident_id, kind, game_id, {utc("started_at")} AS started_at, {utc("finished_at")} AS finished_at
    FROM (FROM known_incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY row_version DESC) = 1) now
    WHERE NOT is_deleted AND (now.finished_at IS NULL OR now.finished_at > now.started_at)
      AND kind IN ('OUTAGE', 'OVERPAYMENT', 'BAD_DATA')
)
SELECT if(incident_id IS NULL, 'unexplained', if(series IS NULL, 'missed', 'detected')) AS outcome,
       coalesce(a.kind, i.kind) AS kind, incident_id, started_at, rule_name, series, fired_at, resolved_at,
       (epoch_us(fired_at) - epoch_us(started_at)) / 60e6 AS delay_minutes
FROM alerts a FULL JOIN incidents i
  ON a.kind = i.kind AND (i.game_id IS NULL OR i.game_id = a.game_id OR i.kind = 'BAD_DATA')
 AND active_since < coalesce(finished_at, 'infinity') AND started_at < coalesce(resolved_at, 'infinity')
"""
