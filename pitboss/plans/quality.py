"""Data quality jobs for the missing-field checks, which catch upstream errors before they reach reporting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pitboss.functions.clock import utc_day
from pitboss.operators import quality, schedule
from pitboss.operators.bets import real_money
from pitboss.operators.dimensions import exclude_test_casinos
from pitboss.operators.locality import in_id_ranges
from pitboss.operators.versions import current_bets
from pitboss.plans import rules
from pitboss.plans.defaults import AS_OF, SETTINGS, UNTIL
from pitboss.plans.inputs import Inputs
from pitboss.session import run_concurrently, scratch_dir
from pitboss.settings import QualityRule, Settings
from pitboss.sources.dataset import EVENT_DAY
from pitboss.sources.outputs import Editions
from pitboss.stores.history import store_history


def missing_dimensions_check(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    settings: Settings = SETTINGS,
    feed_dir: str | None = None,
) -> DataFrame:
    """Run all missing-field checks on the last complete minute in a single scan.

    One row per check and feed with records, sorted by the flagged percentage ``null_pct`` descending. Passing
    checks report 0, and a nonzero rate is never rounded down to 0.
    """
    return rules.missing_fields(
        Inputs(spark, data_dir, feed_dir=feed_dir), as_of, settings.quality
    )


def _null_pct_by_minute(spark: SparkSession, data_dir: str, check: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    missing_rates = quality.missing_by_window(
        inputs.records(), quality.built_in_checks([check], inputs), QualityRule()
    )
    return missing_rates.select("minute_start", "feed_type", "field", "null_pct")


def missing_casino(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute percentage of records whose casino is empty or unknown.

    One row per minute and feed with records. A deleted casino counts as unknown, even if it was a test casino.
    """
    return _null_pct_by_minute(spark, data_dir, "casino")


def missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute percentage of records whose country is not two uppercase letters.

    One row per minute and feed with records. Only the format is validated, not whether the country exists.
    """
    return _null_pct_by_minute(spark, data_dir, "country")


def missing_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute percentage of records whose game is empty or not in the catalog.

    One row per minute and feed with records. A deleted game counts as not in the catalog.
    """
    return _null_pct_by_minute(spark, data_dir, "game")


def missing_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute percentage of records whose currency is empty or unknown.

    One row per minute and feed with records. Fun (play-money) currencies count as known.
    """
    return _null_pct_by_minute(spark, data_dir, "currency")


def missing_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute percentage of records without a player id.

    One row per minute and feed with records. Null and empty ids count as missing; whitespace-only ids do not.
    """
    return _null_pct_by_minute(spark, data_dir, "player")


def missing_eur_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute percentage of records that have a stake but no EUR amount.

    One row per minute and feed with records. Records without a stake need no conversion and count as valid.
    """
    return _null_pct_by_minute(spark, data_dir, "eur_conversion")


def missing_dimensions_history(
    spark: SparkSession, data_dir: str, *, settings: Settings = SETTINGS
) -> DataFrame:
    """Count affected records and minutes per day for each check, to show baseline rates and anomalies.

    One row per day, feed and check, including checks with no failures.
    """
    inputs = Inputs(spark, data_dir)
    return quality.missing_by_day(
        inputs.records(), quality.built_in_checks(settings.quality.checks, inputs)
    )


def missing_dimensions_alerting(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = UNTIL,
    settings: Settings = SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Replay the missing-field rules minute by minute, and store the alerts that fired and resolved.

    One row per event. The alert for a feed and field fires on the first minute with flagged records, and resolves
    on the next minute that passes the check or has no records.
    """
    inputs = Inputs(spark, data_dir)
    rule = settings.quality
    missing_rates = quality.missing_by_window(
        inputs.records(), quality.built_in_checks(rule.checks, inputs), rule
    )
    breaches = quality.with_eval_ts(missing_rates.filter("flagged > 0"), rule)
    events = schedule.build_alert_history(
        breaches, ("feed_type", "field"), "null_pct", rule.every, rule.pending, until
    )
    return store_history(
        events.drop("active_since"),
        out_dir or scratch_dir(spark, "missing_field_alerts"),
    )


def missing_field_bursts(
    spark: SparkSession, data_dir: str, *, settings: Settings = SETTINGS
) -> DataFrame:
    """Find bursts of consecutive minutes with a missing field, and the casino with the most flagged records in each.

    One row per feed, field and burst. If ``top_flagged`` is close to ``flagged``, one casino's integration
    is at fault. Failures spread across many ``casinos`` indicate a platform issue.
    """
    inputs = Inputs(spark, data_dir)
    rule = settings.quality
    return quality.find_bursts(
        inputs.records(), quality.built_in_checks(rule.checks, inputs), rule
    )


def missing_field_repairs(
    spark: SparkSession, data_dir: str, *, settings: Settings = SETTINGS
) -> DataFrame:
    """Count flagged bets repaired by a later version, to show whether errors self-correct or need a resend.

    One row per day, feed and check that flagged any bet.
    """
    inputs = Inputs(spark, data_dir)
    return quality.count_repairs(
        inputs.feed(),
        inputs["casinos"],
        quality.built_in_checks(settings.quality.checks, inputs),
    )


def bad_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the empty, malformed, deleted and unknown values that cause alerts, and where and when they appeared.

    One row per feed, field and value. Values are reported as received so that they can be searched for upstream.
    """
    inputs = Inputs(spark, data_dir)
    return quality.find_bad_values(
        inputs.records(),
        quality.built_in_checks(["casino", "game", "currency", "country"], inputs),
    )


def feed_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Split the feeds into ``accepted`` and ``quarantined`` tables, and return the quarantined rows with reasons.

    Rows are stored as received, including nulls, so that they can be repaired. Both tables exclude test casinos.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or scratch_dir(spark, "screened_feed")
    records = exclude_test_casinos(inputs.raw_feed(), inputs["casinos"]).withColumn(
        EVENT_DAY, utc_day("created_at")
    )
    checked_records = quality.with_reasons(
        records, quality.built_in_checks(settings.quality.checks, inputs)
    )
    accepted_table = Editions(spark, f"{out_dir}/accepted", EVENT_DAY, rebalance=False)
    quarantine_table = Editions(spark, f"{out_dir}/quarantined", EVENT_DAY)
    run_concurrently(
        spark,
        lambda: accepted_table.replace(
            checked_records.filter("reasons = ''").drop("reasons")
        ),
        lambda: quarantine_table.replace(checked_records.filter("reasons != ''")),
    )
    return quarantine_table.read().select(
        "feed", "mongo_id", "row_version", "created_at", "reasons"
    )


def ggr_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Publish daily real-money gross gaming revenue (GGR) by casino, game, country and currency.

    This is the downstream table that the checks protect. One row per day, feed, ``dimension`` and ``member``, plus a
    ``total``. Values that fail a check are grouped under the member ``''``, so each dimension sums to the total.
    The exception is ``players``, an exact distinct count that is not additive.
    """
    inputs = Inputs(spark, data_dir, feed_dir=feed_dir)
    real_money_bets = real_money(
        current_bets(in_id_ranges(inputs.feed())),
        inputs["casinos"],
        inputs["currencies"],
    )
    dimensions = ("casino", "game", "country", "currency")
    report = quality.attributed_revenue(
        real_money_bets,
        dict(zip(dimensions, quality.built_in_checks(dimensions, inputs))),
    )
    return Editions(
        spark, out_dir or scratch_dir(spark, "ggr_report"), "bet_day"
    ).overwrite(report)
