"""Match monitoring alerts to the incidents recorded in support tickets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
)

from pitboss.functions.clock import HOUR, seconds_between, floor_step_index
from pitboss.functions.text import format_labels
from pitboss.operators.versions import get_active_dimension
from pitboss.session import stage

OUTAGE, OVERPAYMENT, BAD_DATA = KINDS = ("OUTAGE", "OVERPAYMENT", "BAD_DATA")

_ALERT_KEY = ["rule_name", "series", "fired_at"]
_COLUMNS = ("outcome", "kind", "incident_id", "started_at", *_ALERT_KEY, "resolved_at")

# Time bucket size for the range join of alerts and tickets. Bucketing avoids a cross join of a game's full history.
_PERIOD = 6 * HOUR


def build_alert_intervals(
    events: DataFrame, rule_name: str, kind: str, labels: Sequence[str]
) -> DataFrame:
    """Convert a rule's events to one row per alert, from ``active_since`` to ``resolved_at`` (null if unresolved)."""
    next_event_ts = lead("eval_ts").over(Window.partitionBy(*labels).orderBy("eval_ts"))
    return (
        events.withColumn("resolved_at", next_event_ts)
        .filter("event = 'fired'")
        .select(
            lit(kind).alias("kind"),
            lit(rule_name).alias("rule_name"),
            format_labels({name: col(name) for name in labels}).alias("series"),
            expr("game_id" if "game_id" in labels else "string(NULL) AS game_id"),
            expr(
                "active_since"
                if "active_since" in events.columns
                else "eval_ts AS active_since"
            ),
            col("eval_ts").alias("fired_at"),
            "resolved_at",
        )
    )


def known_incidents(tickets: DataFrame) -> DataFrame:
    """Return current tickets of the monitored kinds, excluding withdrawn ones and those with non-positive duration."""
    valid_tickets = get_active_dimension(tickets, "incident_id").filter(
        "finished_at IS NULL OR finished_at > started_at"
    )
    monitored_tickets = valid_tickets.filter(col("kind").isin(*KINDS))
    return monitored_tickets.select(
        "incident_id", "kind", "game_id", "started_at", "finished_at"
    )


def match_alerts_to_incidents(alerts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return matched pairs (``detected``), unmatched alerts (``unexplained``) and unmatched incidents (``missed``).

    An alert and an incident match if they have the same kind and game and overlap in time. Incidents without a game
    and ``BAD_DATA`` incidents apply to all games.
    """
    alerts = stage(alerts)
    incidents = stage(incidents)
    detected = stage(
        _matches(alerts, incidents)
        .withColumn("outcome", lit("detected"))
        .select(*_COLUMNS)
    )
    unexplained = alerts.join(detected, _ALERT_KEY, "left_anti").withColumn(
        "outcome", lit("unexplained")
    )
    missed = incidents.join(detected, "incident_id", "left_anti").withColumn(
        "outcome", lit("missed")
    )
    return (
        detected.unionByName(unexplained, allowMissingColumns=True)
        .unionByName(missed, allowMissingColumns=True)
        .select(
            *_COLUMNS,
            (seconds_between("started_at", "fired_at") / 60).alias("delay_minutes"),
        )
    )


def _matches(alerts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Range join alerts to incidents by time bucket, keeping each pair only in the bucket where its overlap starts.

    Buckets are clamped to the alerts' time range, regardless of how long an incident lasts.
    """
    bounds = alerts.agg(
        F.min(floor_step_index("active_since", _PERIOD)),
        F.max(floor_step_index("fired_at", _PERIOD)),
    ).first()
    min_bucket, max_bucket = (lit(step or 0).cast("long") for step in bounds)

    def to_bucket(timestamp: Column | str) -> Column:
        return greatest(
            least(floor_step_index(timestamp, _PERIOD), max_bucket), min_bucket
        )

    def explode_buckets(
        df: DataFrame, start_col: str, end_col: str, scope_expr: str
    ) -> DataFrame:
        scoped_rows = df.withColumn("scope", expr(scope_expr)).drop("game_id")
        return scoped_rows.withColumn(
            "period", explode(sequence(to_bucket(start_col), to_bucket(end_col)))
        )

    game_scope = "'game ' || game_id"
    global_scope = "'any'"
    bucketed_alerts = explode_buckets(
        alerts,
        "active_since",
        "resolved_at",
        f"explode(array({game_scope}, {global_scope}))",
    )
    incident_scope = (
        f"if(game_id IS NULL OR kind = '{BAD_DATA}', {global_scope}, {game_scope})"
    )
    return (
        bucketed_alerts.join(
            explode_buckets(incidents, "started_at", "finished_at", incident_scope),
            ["kind", "scope", "period"],
        )
        .filter(
            "(started_at < resolved_at) IS NOT FALSE AND (active_since < finished_at) IS NOT FALSE"
        )
        .filter(col("period") == to_bucket(greatest("active_since", "started_at")))
    )
