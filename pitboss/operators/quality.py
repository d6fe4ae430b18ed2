"""Data quality checks that measure the percentage of records with an empty, malformed or unknown key.

Checks apply to every row version, regardless of stake. They treat null as ``''`` or 0, so results are the
same on the raw and the normalised feed. Any number of checks run in a single scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache, lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    min_by,
    signum,
    struct,
    when,
)

from pitboss.functions.clock import (
    MINUTE,
    TimeRange,
    latest_complete_window,
    floor_step_index,
    step_start,
    truncate_timestamp,
    utc_day,
)
from pitboss.functions.ratios import MONEY_TOTAL_TYPE, money_sum, rounded_ratio
from pitboss.operators import schedule
from pitboss.operators.dimensions import Lookup, Tables, mark_test_casinos
from pitboss.operators.frames import worst_first
from pitboss.operators.locality import estimate_task_count
from pitboss.operators.sliding import with_run_id
from pitboss.operators.versions import BET_KEY, get_latest_versions
from pitboss.session import stage
from pitboss.settings import QualityRule

# Built-in check names, mapped to their alert labels.
FIELDS = {
    "casino": "casino (wlId)",
    "country": "country",
    "game": "game (gameId)",
    "currency": "currency",
    "player": "player (wlUserId)",
    "eur_conversion": "EUR conversion",
}

# Feed columns read by the built-in checks.
CHECKED_COLUMNS = (
    "wl_id",
    "country",
    "game_id",
    "currency",
    "wl_user_id",
    "bet_size",
    "converted_bet",
)

# Only the format of a country code is validated, not whether the country exists.
COUNTRY_CODE = "[A-Z]{2}"


@dataclass(frozen=True)
class RowCheck:
    """Flags the rows for which ``fails`` is true. ``field`` is the label shown in alerts.

    ``column`` names the string column being validated, if there is exactly one.
    """

    field: str
    fails: Column
    column: str | None = None

    def test(self, df: DataFrame, flag: str) -> tuple[DataFrame, Column]:
        """Return ``df`` with any lookup the check needs joined in as ``flag``, and the failure condition."""
        return df, self.fails


@dataclass(frozen=True)
class KeyCheck:
    """Flags the rows whose ``column`` is empty or has no matching ``key`` in the reference ``table``."""

    field: str
    column: str
    table: DataFrame
    key: str

    def test(self, df: DataFrame, flag: str) -> tuple[DataFrame, Column]:
        lookup = Lookup(self.column, self.table, self.key, f"{self.key} != ''")
        is_known = lookup.in_place()
        return (
            (lookup.mark(df, flag), ~col(flag)) if is_known is None else (df, ~is_known)
        )


Check = RowCheck | KeyCheck


@lru_cache
def is_empty(column: str) -> Column:
    return expr(f"coalesce(`{column}`, '') = ''")


@lru_cache
def is_not_like(column: str, pattern: str) -> Column:
    """Test whether the value fails to fully match ``pattern``. Unlike ``$``, the anchors reject a trailing newline."""
    return ~expr(f"coalesce(`{column}`, '')").rlike(rf"\A(?:{pattern})\z")


@lru_cache
def is_unconverted(amount: str, converted: str) -> Column:
    return expr(f"coalesce(`{amount}`, 0) > 0 AND coalesce(`{converted}`, 0) = 0")


def built_in_checks(names: Sequence[str], tables: Tables) -> list[Check]:
    """Build the named checks, loading only the reference tables they need."""
    return [_build_check(name, tables) for name in names]


def _build_check(name: str, tables: Tables) -> Check:
    match name:
        case "casino":
            return KeyCheck(FIELDS[name], "wl_id", tables["casinos"], "wl_id")
        case "country":
            return RowCheck(
                FIELDS[name], is_not_like("country", COUNTRY_CODE), "country"
            )
        case "game":
            return KeyCheck(FIELDS[name], "game_id", tables["games"], "game_id")
        case "currency":
            return KeyCheck(FIELDS[name], "currency", tables["currencies"], "symbol")
        case "player":
            return RowCheck(FIELDS[name], is_empty("wl_user_id"), "wl_user_id")
        case "eur_conversion":
            return RowCheck(FIELDS[name], is_unconverted("bet_size", "converted_bet"))
    raise ValueError(f"there is no check {name!r}; choose from {', '.join(FIELDS)}")


def _add_check_flags(
    records: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, dict[str, Check]]:
    """Return the records with one boolean flag column per check, and a mapping from column name to check."""
    flags = {f"flag_{index}": check for index, check in enumerate(checks)}
    failure_conditions = {}
    for flag, check in flags.items():
        records, failure_conditions[flag] = check.test(records, flag)
    return records.withColumns(failure_conditions), flags


def _unpivot_flags(flags: Mapping[str, Check], value_col: str) -> Column:
    """Build a generator expression that unpivots the ``flags`` columns into rows of ``field`` and ``value_col``."""
    entries = (
        entry for flag, check in flags.items() for entry in (lit(check.field), flag)
    )
    return explode(create_map(*entries)).alias("field", value_col)


def count_flags(
    records: DataFrame, checks: Sequence[Check], *group_cols: str
) -> DataFrame:
    """Count ``records`` and ``flagged`` per ``group_cols``, feed and field. Only the counts are unpivoted, not the rows.

    If the input has a ``records`` column, it is used as the row weight.
    """
    with_flags, flags = _add_check_flags(records, checks)
    weight = "records" if "records" in records.columns else "1L"
    counts = with_flags.groupBy(*group_cols, expr("feed AS feed_type")).agg(
        expr(f"sum({weight}) AS records"),
        *(expr(f"sum(if({flag}, {weight}, 0)) AS {flag}") for flag in flags),
    )
    return counts.select(
        *group_cols,
        "feed_type",
        _unpivot_counts(tuple(check.field for check in checks), tuple(flags)),
    )


@lru_cache
def _unpivot_counts(fields: tuple[str, ...], flags: tuple[str, ...]) -> Column:
    structs = (
        struct(lit(field).alias("field"), "records", col(flag).alias("flagged"))
        for field, flag in zip(fields, flags, strict=True)
    )
    return inline(array(*structs))


def with_null_pct(counts: DataFrame) -> DataFrame:
    """Add ``null_pct``, rounded to four decimals. It never rounds to zero if any record is flagged."""
    return counts.select("*", _null_pct())


@cache
def _null_pct() -> Column:
    flagged_pct = rounded_ratio(expr("100 * flagged"), col("records"), 4)
    return (
        when(expr("flagged = 0"), 0.0)
        .otherwise(greatest(flagged_pct, lit(0.0001)))
        .alias("null_pct")
    )


def window_at(as_of: datetime, rule: QualityRule) -> TimeRange:
    """Return the time window that the rule checks at ``as_of``."""
    return latest_complete_window(as_of, MINUTE, rule.lag, rule.window)


def missing_in_latest_window(
    records: DataFrame, checks: Sequence[Check], as_of: datetime, rule: QualityRule
) -> DataFrame:
    """Return the alert frame for the latest complete window, by descending ``null_pct``. Passing fields appear with 0."""
    counts = count_flags(
        records.filter(window_at(as_of, rule).contains("created_at")), checks
    )
    # With one row per feed and check, the result is too small to be worth a distributed sort.
    alert_frame = counts.select("feed_type", "field", _null_pct()).coalesce(1)
    return worst_first(alert_frame, desc("null_pct"), ["feed_type", "field"])


def missing_by_window(
    records: DataFrame, checks: Sequence[Check], rule: QualityRule
) -> DataFrame:
    """Compute counts and ``null_pct`` for every historical window (``minute_start``) that has records."""
    windowed = records.withColumn(
        "minute_start", truncate_timestamp("created_at", rule.window)
    )
    return with_null_pct(count_flags(windowed, checks, "minute_start"))


def in_time(feed: DataFrame, rule: QualityRule) -> DataFrame:
    """Filter to the rows that arrived by their window's deadline."""
    return feed.filter(
        col("synced_at")
        <= truncate_timestamp("created_at", rule.window) + lit(rule.window + rule.lag)
    )


def aggregate_on_time_values(feed: DataFrame, rule: QualityRule) -> DataFrame:
    """Pre-aggregate on-time rows to the granularity the built-in checks need, with a ``records`` count per group."""
    coarsened_cols = {
        "created_at": truncate_timestamp("created_at", rule.window),
        "wl_user_id": when(~is_empty("wl_user_id"), "some"),
        "bet_size": signum("bet_size"),
        "converted_bet": signum("converted_bet"),
    }
    on_time = in_time(feed, rule).withColumns(coarsened_cols)
    return on_time.groupBy("feed", "created_at", *CHECKED_COLUMNS).agg(
        count("*").alias("records")
    )


def with_eval_ts(windows: DataFrame, rule: QualityRule) -> DataFrame:
    """Add the tick (``eval_ts``) at which each window is evaluated."""
    return schedule.expand_to_ticks(
        windows,
        floor_step_index("minute_start", rule.window) + 1,
        rule.window,
        rule.lag,
        rule.every,
    )


def missing_by_day(records: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Compute daily counts and ``null_pct``, plus the number of minutes with a flagged record."""
    minute_counts = count_flags(
        records.withColumn("minute_start", truncate_timestamp("created_at", MINUTE)),
        checks,
        "minute_start",
    )
    daily_counts = minute_counts.groupBy(
        utc_day("minute_start").alias("event_day"), "feed_type", "field"
    ).agg(
        F.sum("records").alias("records"),
        F.sum("flagged").alias("flagged"),
        expr("count_if(flagged > 0) AS bad_minutes"),
    )
    return with_null_pct(daily_counts)


def find_bursts(
    records: DataFrame, checks: Sequence[Check], rule: QualityRule
) -> DataFrame:
    """Find each run of consecutive windows with flagged records per feed and field, and the casino that sent the most.

    Expects the normalised feed.
    """
    series_keys = ["feed_type", "field"]
    with_flags, flags = _add_check_flags(records, checks)
    casino_counts = stage(
        with_flags.filter(" OR ".join(flags))
        .select(
            "feed",
            "wl_id",
            floor_step_index("created_at", rule.window).alias("step"),
            _unpivot_flags(flags, "fails"),
        )
        .filter("fails")
        .groupBy(col("feed").alias("feed_type"), "field", "step", "wl_id")
        .agg(count("*").alias("flagged"))
    )
    runs = with_run_id(
        casino_counts.select(*series_keys, "step").distinct(), series_keys
    )
    return (
        casino_counts.join(runs, [*series_keys, "step"])
        .groupBy(*series_keys, "run", "wl_id")
        .agg(
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
            F.sum("flagged").alias("sent"),
        )
        .groupBy(*series_keys, "run")
        .agg(
            step_start(F.min("first_step"), rule.window).alias("started_at"),
            step_start(F.max("last_step") + 1, rule.window).alias("ended_at"),
            F.sum("sent").alias("flagged"),
            count("*").alias("casinos"),
            min_by("wl_id", struct(-col("sent"), "wl_id")).alias("top_wl_id"),
            F.max("sent").alias("top_flagged"),
        )
        .drop("run")
    )


def count_repairs(
    feed: DataFrame, casinos: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Count the bets that had a flagged version, and those of them whose latest version passes, per day, feed and field.

    Versions at test casinos are not flagged, but can still count as the repair.
    """
    with_flags, flags = _add_check_flags(mark_test_casinos(feed, casinos), checks)
    ever_flagged = (
        expr(f"bool_or({flag} AND NOT is_test) AS {flag}") for flag in flags
    )
    still_flagged = (
        expr(f"max_by({flag}, row_version) AS still_{flag}") for flag in flags
    )
    count_aggs = (
        expr(
            f"struct(count_if({flag}) AS ever, count_if({flag} AND still_{flag}) AS still) AS {flag}"
        )
        for flag in flags
    )
    return (
        with_flags.groupBy(*BET_KEY)
        .agg(
            utc_day(F.min("created_at")).alias("event_day"),
            *ever_flagged,
            *still_flagged,
        )
        .groupBy("event_day", col("feed").alias("feed_type"))
        .agg(*count_aggs)
        .select("event_day", "feed_type", _unpivot_flags(flags, "bets"))
        .filter("bets.ever > 0")
        .selectExpr(
            "* EXCEPT (bets)",
            "bets.ever AS flagged_bets",
            "bets.ever - bets.still AS repaired_bets",
        )
    )


def attributed_revenue(bets: DataFrame, dimensions: Mapping[str, Check]) -> DataFrame:
    """Aggregate bets per day and feed, in total and by each ``dimension``. Bets that fail its check are unattributed.

    Bets are pre-aggregated per player, which gives exact player counts and spreads a skewed member across all tasks.
    Only those aggregates are expanded per dimension, and only after repartitioning by player.
    """
    with_flags, flags = _add_check_flags(bets, list(dimensions.values()))
    player_day_keys = ("wl_user_id", "wl_id", "bet_day", "feed")
    member_cols = (
        expr(f"if({flag}, '', {check.column}) AS member_{flag}")
        for flag, check in flags.items()
    )
    player_totals = stage(
        with_flags.withColumn("bet_day", utc_day("created_at"))
        .groupBy(*player_day_keys, *member_cols)
        .agg(
            count("*").alias("actions"),
            money_sum("converted_bet").alias("bet_eur"),
            money_sum("converted_win").alias("win_eur"),
            count_if(is_unconverted("bet_size", "converted_bet")).alias("unconverted"),
        )
    )
    stack_args = (
        f"'{name}', member_{flag}" for name, flag in zip(dimensions, flags, strict=True)
    )
    stack_expr = expr(
        f"stack({len(flags) + 1}, 'total', 'all', {', '.join(stack_args)}) AS (dimension, member)"
    )
    keys = ("bet_day", "feed", "dimension", "member")
    return (
        player_totals.repartition(
            estimate_task_count(
                player_totals, player_totals.count() * (len(flags) + 1)
            ),
            *player_day_keys,
        )
        .select("*", stack_expr)
        .groupBy(*keys, "wl_id", "wl_user_id")
        .agg(
            F.sum("actions").alias("actions"),
            money_sum("bet_eur").alias("bet_eur"),
            money_sum("win_eur").alias("win_eur"),
            F.sum("unconverted").alias("unconverted"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("actions").alias("actions"),
            count("*").alias("players"),
            money_sum("bet_eur").alias("bet_eur"),
            money_sum("win_eur").alias("win_eur"),
            (money_sum("bet_eur") - money_sum("win_eur"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("ggr_eur"),
            F.sum("unconverted").alias("unconverted"),
        )
    )


def with_reasons(records: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add ``reasons``: the failing fields, sorted and joined by ``;``. It is empty for a valid record."""
    with_flags, flags = _add_check_flags(
        records, sorted(checks, key=lambda check: check.field)
    )
    reasons = concat_ws(
        ";", *(when(col(flag), check.field) for flag, check in flags.items())
    )
    return with_flags.withColumn("reasons", reasons).drop(*flags)


def find_bad_values(records: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Summarise each flagged value with its failure reason, record and casino counts, and first and last occurrence.

    Expects the normalised feed. Every check must specify a ``column``.
    """
    with_flags, flags = _add_check_flags(records, checks)
    violations = (
        when(
            col(flag),
            struct(
                lit(check.field).alias("field"), col(check.column).alias("bad_value")
            ),
        )
        for flag, check in flags.items()
    )
    bad_values = (
        with_flags.filter(" OR ".join(flags))
        .select(
            "feed", "wl_id", "created_at", inline(array_compact(array(*violations)))
        )
        .groupBy(col("feed").alias("feed_type"), "field", "bad_value")
        .agg(
            count("*").alias("records"),
            count_distinct("wl_id").alias("casinos"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )
    key_checks = [check for check in checks if isinstance(check, KeyCheck)]
    reason = when(is_empty("bad_value"), "empty")
    if key_checks:
        bad_values = bad_values.join(
            reduce(DataFrame.union, map(_get_key_deletion_status, key_checks)),
            ["field", "bad_value"],
            "left",
        )
        reason = reason.when(col("is_deleted"), "deleted")
        reason = reason.when(
            col("field").isin([check.field for check in key_checks]), "unknown"
        )
    return bad_values.withColumn("reason", reason.otherwise("malformed")).select(
        "feed_type",
        "field",
        "bad_value",
        "reason",
        "records",
        "casinos",
        "first_seen",
        "last_seen",
    )


def _get_key_deletion_status(check: KeyCheck) -> DataFrame:
    latest = get_latest_versions(check.table, [check.key])
    return latest.select(
        lit(check.field).alias("field"), col(check.key).alias("bad_value"), "is_deleted"
    )
