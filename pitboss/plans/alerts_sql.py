"""Reference SQL for the jobs that process an alert evaluation log."""

from pitboss.plans.inputs_sql import utc
from pitboss.sources.schemas import LABELS


def _format_pairs(template: str, names: tuple[str, ...]) -> str:
    return ", ".join(template.format(name=name) for name in sorted(names))


_LABEL_FORMAT = "'{name}=' || {name}"
_LIST_ITEM_FORMAT = "'{name}: `' || {name} || '`  '"

_RUNS = f"""
WITH RECURSIVE ticks AS (
    SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY eval_ts) AS tick_no
    FROM (SELECT DISTINCT rule_id, {utc("eval_ts")} AS eval_ts, failed FROM rule_ticks) JOIN alert_rules USING (rule_id)
),
samples AS (
    SELECT * REPLACE ({utc("eval_ts")} AS eval_ts), concat_ws(',', {_format_pairs(_LABEL_FORMAT, LABELS)}) AS series
    FROM rule_samples WHERE isfinite(sample_value)
),
conditions AS (
    SELECT *, sample_value AS alert_value, sample_value > threshold AS breaching
    FROM samples JOIN ticks USING (rule_id, eval_ts) WHERE NOT failed
    QUALIFY row_number() OVER (PARTITION BY rule_id, eval_ts, series ORDER BY sample_no DESC) = 1
),
breaches AS (
    SELECT *, min(eval_ts) OVER (PARTITION BY rule_id, series, run) AS started_at, epoch(eval_ts - started_at) AS age_s
    FROM (SELECT *, tick_no - row_number() OVER (PARTITION BY rule_id, series ORDER BY eval_ts) AS run
          FROM conditions WHERE breaching)
),
runs AS (
    SELECT grouped.*, eval_ts AS ended_at, failed AS ended_by_error
    FROM (SELECT rule_id, series, started_at, receiver, max(game_id) AS game_id, max(eval_ts) AS last_breach_at,
                 max(tick_no) + 1 AS tick_no, min(eval_ts) FILTER (age_s >= pending_s) AS fired_at,
                 count(*) AS breach_ticks, min(alert_value) AS min_value, max(alert_value) AS max_value
          FROM breaches GROUP BY ALL) grouped
    LEFT JOIN ticks USING (rule_id, tick_no)
),
events AS (
    SELECT rule_id, series, fired_at AS happened_at, 'fired' AS event, fired_at AS eval_ts
    FROM runs WHERE fired_at IS NOT NULL
    UNION ALL
    SELECT rule_id, series, ended_at, if(ended_by_error, 'error', 'resolved'), last_breach_at
    FROM runs WHERE fired_at IS NOT NULL AND ended_at IS NOT NULL
)"""

ALERT_CONDITIONS = f"""{_RUNS}
SELECT rule_id, eval_ts, series, alert_value, breaching FROM conditions
"""

ALERT_STATES = f"""{_RUNS},
first_breaches AS (SELECT rule_id, series, min(eval_ts) AS first_breach FROM breaches GROUP BY ALL)
SELECT rule_id, series, eval_ts,
       CASE WHEN ticks.failed THEN 'Error' WHEN age_s IS NULL THEN 'Normal' WHEN age_s >= ticks.pending_s THEN 'Firing'
            ELSE 'Pending' END AS state,
       started_at AS active_since
FROM first_breaches JOIN ticks USING (rule_id) LEFT JOIN breaches USING (rule_id, series, eval_ts)
WHERE eval_ts >= first_breach
"""

ALERT_EPISODES = f"""{_RUNS}
SELECT rule_id, series, (row_number() OVER (PARTITION BY rule_id, series ORDER BY started_at))::INT AS episode_no,
       started_at, fired_at, ended_at, breach_ticks, min_value, max_value
FROM runs
"""

ALERT_TRANSITIONS = f"""{_RUNS}
SELECT rule_id, series, happened_at AS eval_ts, event, started_at AS active_since, alert_value
FROM events JOIN breaches USING (rule_id, series, eval_ts)
"""

LATEST_ALERT_STATES = f"""{_RUNS},
last_ticks AS (SELECT rule_id, arg_max(failed, eval_ts) AS failed, max(eval_ts) AS eval_ts FROM ticks GROUP BY ALL),
tallies AS (
    SELECT rule_id, series, count(*) FILTER (event = 'fired') AS times_fired,
           count(*) FILTER (event = 'resolved') AS times_resolved
    FROM (SELECT DISTINCT rule_id, series FROM breaches) LEFT JOIN events USING (rule_id, series) GROUP BY ALL
)
SELECT rule_id, series,
       CASE WHEN last_ticks.failed THEN 'Error' WHEN age_s IS NULL THEN 'Normal' WHEN age_s >= pending_s THEN 'Firing'
            ELSE 'Pending' END AS state,
       started_at AS active_since, times_fired, times_resolved
FROM tallies JOIN last_ticks USING (rule_id) LEFT JOIN breaches USING (rule_id, series, eval_ts)
"""


def _render_template_sql(template: str) -> str:
    """Return SQL that tokenizes a template and substitutes the known placeholders."""
    when_clauses = " ".join(
        f"WHEN '{{{name}}}' THEN coalesce({name}, '')"
        for name in (*LABELS, "value_4f", "value_si")
    )
    tokens = rf"regexp_extract_all({template}, '\{{\w+\}}|[^{{]+|\{{')"
    return f"coalesce(array_to_string([CASE token {when_clauses} ELSE token END FOR token IN {tokens}], ''), '')"


# Values are cast to DECIMAL via VARCHAR, which is exact for magnitudes from 1e-6 to 1e15.
_RENDERED_ALERTS = rf"""{_RUNS},
scaled AS (
    SELECT *, alert_value::VARCHAR::DECIMAL(38, 22) AS exact,
           if(alert_value = 0, 0, floor(log10(abs(alert_value)) / 3))::INT AS thousands,
           (exact::VARCHAR || 'e' || (-3 * thousands))::DECIMAL(38, 22) AS mantissa
    FROM breaches
),
formatted AS (
    SELECT *, title AS alertname, round(exact, 4)::VARCHAR AS value_4f,
           regexp_replace(CASE WHEN abs(mantissa) >= 100 THEN round(mantissa, 1)::VARCHAR
                               WHEN abs(mantissa) >= 10 THEN round(mantissa, 2)::VARCHAR
                               ELSE round(mantissa, 3)::VARCHAR END, '\.?0*$', '')
           || ['n', 'u', 'm', '', 'k', 'M', 'G', 'T', 'P'][thousands + 4] AS value_si
    FROM scaled
),
worded AS (
    SELECT *, {_render_template_sql("summary_template")} AS summary, {_render_template_sql("description_template")} AS description
    FROM formatted
)"""

ALERT_ANNOTATIONS = f"""{_RENDERED_ALERTS}
SELECT rule_id, series, eval_ts,
       concat_ws(',', {_format_pairs(_LABEL_FORMAT, (*LABELS, "team", "severity", "alertname"))}) AS labels, summary, description
FROM worded
"""

NOTIFICATION_DIGEST = f"""{_RENDERED_ALERTS},
blocks AS (
    SELECT *, concat(
        if(event = 'fired', ':red_circle:', ':large_green_circle:'),
        ' *', if(summary = '', title, summary), '*', chr(10),
        if(description = '', concat({_format_pairs(_LIST_ITEM_FORMAT, (*LABELS, "team", "severity"))}), description), chr(10),
        if(rule_url LIKE 'http://%' OR rule_url LIKE 'https://%', '<' || rule_url || '|Open rule>  ·  ', ''),
        '<', silence_url, '|Silence>', if(dashboard_url != '', '  ·  <' || dashboard_url || '|Dashboard>', ''),
        chr(10), chr(10)
    ) AS block
    FROM events JOIN worded USING (rule_id, series, eval_ts) WHERE event != 'error'
)
SELECT rule_id, happened_at AS eval_ts, receiver, count(*) AS alerts,
       concat(if(bool_or(event = 'fired'), ':rotating_light: ', ':white_check_mark: RESOLVED · '),
              if(alertname != '', alertname, 'BI alerts'),
              if(count(*) > 1, ' (' || count(*) || ' alerts)', '')) AS title,
       string_agg(block, '' ORDER BY series) AS body
FROM blocks GROUP BY rule_id, happened_at, receiver, alertname
"""

RULE_HEALTH = f"""{_RUNS},
gaps AS (
    SELECT rule_id, eval_ts, failed, (rule_id, eval_ts) IN (SELECT (rule_id, eval_ts) FROM samples) AS has_data,
           epoch(eval_ts - lag(eval_ts) OVER (PARTITION BY rule_id ORDER BY eval_ts)) AS gap
    FROM ticks
)
SELECT rule_id, count(eval_ts) AS ticks, count(*) FILTER (failed) AS failed_ticks,
       count(*) FILTER (NOT failed AND NOT has_data) AS no_data_ticks,
       sum(if(interval_s > 0 AND gap >= interval_s, floor(gap / interval_s) - 1, 0))::BIGINT AS skipped_ticks,
       floor(max(gap))::BIGINT AS longest_gap_s, max(eval_ts) FILTER (NOT failed) AS last_ok_ts
FROM alert_rules LEFT JOIN gaps USING (rule_id) GROUP BY ALL
"""

PENDING_PERIOD_SWEEP = f"""{_RUNS}
SELECT rule_id, trial_pending_s, count(*) FILTER (age_s = 0) AS runs,
       count(DISTINCT (series, started_at)) FILTER (age_s >= trial_pending_s) AS fired_runs,
       count(*) FILTER (age_s >= trial_pending_s) AS firing_ticks
FROM (SELECT rule_id, unnest([0, 900, 3600]) AS trial_pending_s FROM alert_rules) LEFT JOIN breaches USING (rule_id)
GROUP BY ALL
"""

INCIDENT_GROUPS = f"""{_RUNS},
nodes AS (SELECT *, row_number() OVER (ORDER BY started_at, rule_id, series) AS node FROM runs),
links AS (
    SELECT a.node, b.node AS other FROM nodes a JOIN nodes b USING (receiver)
    WHERE a.started_at <= b.last_breach_at AND b.started_at <= a.last_breach_at
      AND (a.rule_id = b.rule_id OR a.game_id = b.game_id)
),
reached AS (SELECT node, node AS origin FROM nodes UNION SELECT other, origin FROM reached JOIN links USING (node)),
members AS (SELECT node, min(origin) AS incident FROM reached GROUP BY ALL)
SELECT rule_id, series, started_at, receiver,
       (dense_rank() OVER (PARTITION BY receiver ORDER BY incident))::INT AS incident_no,
       count(*) OVER whole AS incident_runs, min(started_at) OVER whole AS incident_start,
       max(last_breach_at) OVER whole AS incident_end
FROM nodes JOIN members USING (node) WINDOW whole AS (PARTITION BY incident)
"""

ALERT_FLAPPING = f"""{_RUNS},
pauses AS (
    SELECT *, if(lag(ended_by_error) OVER in_order, NULL, epoch(fired_at - lag(ended_at) OVER in_order)) AS pause_s
    FROM runs WHERE fired_at IS NOT NULL WINDOW in_order AS (PARTITION BY rule_id, series ORDER BY fired_at)
)
SELECT rule_id, series, count(*) AS times_fired, count(*) FILTER (pause_s <= 1800) AS times_refired,
       min(pause_s) AS shortest_pause_s
FROM pauses GROUP BY ALL HAVING times_refired > 0
"""
