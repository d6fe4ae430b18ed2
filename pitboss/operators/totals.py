"""Incremental aggregates that count each bet once, at its latest version, and are updated with signed deltas.

A bet's *entry* is the projection of its row that an aggregate needs. Entries do not store the test casino and play
money flags. Those *classes* live in a separate table, so a reclassification changes totals without rewriting entries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when
from pyspark.sql.types import StructType

from pitboss.functions.clock import QUARTER_HOUR, TimeRange, truncate_timestamp, utc_day
from pitboss.functions.ratios import MONEY_TOTAL_TYPE, money_sum
from pitboss.operators.bets import IS_BET, IS_PAID_FOR, IS_SETTLED
from pitboss.operators.dimensions import Tables, listed_keys
from pitboss.operators.versions import BET_KEY
from pitboss.sources import schemas

# Maps each class to (feed column, reference table, reference key column).
_CLASSIFICATION_LOOKUPS = {
    "is_test": ("wl_id", "casinos", "wl_id"),
    "is_fun": ("currency", "currencies", "symbol"),
}

_VERSION_COLUMNS = (*BET_KEY, "row_version", "created_at")


class Totals(ABC):
    """Base class for aggregates of ``amounts`` and a bet ``count`` per ``key`` that depend on ``classes``."""

    key: tuple[str, ...]
    amounts: tuple[str, ...] = ()
    count: str
    classes: tuple[str, ...]
    partition: str
    schema: StructType

    @abstractmethod
    def entries(self, feed: DataFrame) -> DataFrame:
        """Project each row version to an entry. ``counts`` flags those eligible before class filters are applied."""

    @abstractmethod
    def keyed(self, entries: DataFrame) -> DataFrame:
        """Apply any class filters to the entries and add the grouping key columns."""

    def classified(self, tables: Tables, previous: DataFrame | None) -> DataFrame:
        """Return current (``now``) and ``previous`` (``was``) membership for each class ``kind`` and ``member``."""
        member_dfs = [
            listed_keys(tables[table], key, kind).selectExpr(
                f"'{kind}' AS kind", "listed_key AS member", "true AS now"
            )
            for kind in self.classes
            for _, table, key in [_CLASSIFICATION_LOOKUPS[kind]]
        ]
        if previous is not None:
            member_dfs.append(
                previous.filter("now").selectExpr("kind", "member", "false AS now")
            )
        members = reduce(DataFrame.unionByName, member_dfs).groupBy("kind", "member")
        return members.agg(expr("bool_or(NOT now) AS was"), expr("bool_or(now) AS now"))

    def movements(self, changes: DataFrame, classifications: DataFrame) -> DataFrame:
        """Aggregate entries with a ``sign`` into a net delta per key, omitting keys whose changes cancel out."""
        enriched = self._with_classes(changes.filter("counts"), classifications)
        return self._netted(
            enriched.withColumns(
                {kind: expr(f"{kind}.now IS TRUE") for kind in self.classes}
            )
        )

    def restatement(self, entries: DataFrame, classifications: DataFrame) -> DataFrame:
        """Return deltas that retract entries of reclassified casinos and currencies and re-add them with the new flags."""
        is_reclassified = " OR ".join(
            f"{kind}.was != {kind}.now" for kind in self.classes
        )
        reclassified = self._with_classes(
            entries.filter("counts"), classifications
        ).filter(is_reclassified)
        flags = {
            kind: expr(f"if(sign > 0, {kind}.now, {kind}.was) IS TRUE")
            for kind in self.classes
        }
        return self._netted(
            reclassified.withColumn("sign", explode(lit([-1, 1]))).withColumns(flags)
        )

    def moved(self, totals: DataFrame, deltas: DataFrame) -> DataFrame:
        """Apply deltas to the totals and drop keys whose bet count reaches zero."""
        return self._added_up(totals.unionByName(deltas)).filter(col(self.count) != 0)

    def _with_classes(
        self, entries: DataFrame, classifications: DataFrame
    ) -> DataFrame:
        for kind in self.classes:
            join_key = _CLASSIFICATION_LOOKUPS[kind][0]
            members = classifications.filter(col("kind") == kind)
            members = members.selectExpr(
                f"member AS {join_key}", f"struct(was, now) AS {kind}"
            )
            entries = entries.join(members, join_key, "left")
        return entries

    def _netted(self, entries: DataFrame) -> DataFrame:
        signed = {
            name: expr(f"if(sign > 0, {name}, -{name})") for name in self.amounts
        } | {self.count: col("sign")}
        deltas = self._added_up(self.keyed(entries).withColumns(signed))
        return deltas.filter(" OR ".join(f"{name} != 0" for name in signed))

    def _added_up(self, df: DataFrame) -> DataFrame:
        sums = (
            *(money_sum(name).alias(name) for name in self.amounts),
            F.sum(self.count).alias(self.count),
        )
        return df.groupBy(*dict.fromkeys((*self.key, self.partition))).agg(*sums)


class SlotTotals(Totals):
    """Real-money slot stakes, wins and actions per quarter hour, game and player."""

    key = ("bucket_start", "game_id", "wl_id", "wl_user_id")
    amounts = ("bet_eur", "win_eur")
    count = "actions"
    classes = ("is_test", "is_fun")
    partition = "bet_hour"
    schema = schemas.SLOT_TOTALS

    def entries(self, feed: DataFrame, *extra_cols: str) -> DataFrame:
        amounts = ("converted_bet AS bet_eur", "converted_win AS win_eur")
        is_eligible = f"({IS_SETTLED} AND {IS_PAID_FOR}) IS TRUE AS counts"
        return feed.filter("feed = 'slot'").selectExpr(
            *_VERSION_COLUMNS,
            *self.key[1:],
            "currency",
            *amounts,
            is_eligible,
            *extra_cols,
        )

    def keyed(self, entries: DataFrame) -> DataFrame:
        real_money = entries.filter("NOT is_test AND NOT is_fun")
        return real_money.withColumn(
            "bucket_start", truncate_timestamp("created_at", QUARTER_HOUR)
        )


class DailyCounts(Totals):
    """Bet counts across both feeds per day, game and test flag."""

    key = ("bet_day", "game_id", "is_test")
    count = "bets"
    classes = ("is_test",)
    partition = "bet_day"
    schema = schemas.DAILY_COUNTS

    def entries(self, feed: DataFrame) -> DataFrame:
        return feed.selectExpr(
            *_VERSION_COLUMNS, "game_id", "wl_id", f"{IS_BET} AS counts"
        )

    def keyed(self, entries: DataFrame) -> DataFrame:
        return entries.withColumn("bet_day", utc_day("created_at"))


def redact_expired_entries(entries: DataFrame, cutoff: datetime) -> DataFrame:
    """Redact entries for bets placed before ``cutoff``, keeping only their key, version and timestamp.

    A redacted entry identifies no player and is excluded from totals, but still supersedes older versions of its bet.
    """
    is_retained = TimeRange(cutoff).contains("created_at")
    redacted_cols = {
        name: when(is_retained, col(name))
        for name in entries.columns
        if name not in _VERSION_COLUMNS
    }
    return entries.withColumns(redacted_cols | {"counts": is_retained & col("counts")})


def play_by_day(slot_totals: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Union both aggregates as ``bet_day``, ``game_id``, ``bet_eur``, ``win_eur``, ``bets`` and ``test_bets``."""
    slots = slot_totals.select(
        utc_day("bucket_start").alias("bet_day"), "game_id", "bet_eur", "win_eur"
    )
    count_exprs = ("if(is_test, 0, bets) AS bets", "if(is_test, bets, 0) AS test_bets")
    return slots.unionByName(
        daily_counts.selectExpr("bet_day", "game_id", *count_exprs),
        allowMissingColumns=True,
    )


def restatement_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two ``play_by_day`` results, returning each measure's before and after totals per day and game."""
    stages = {"before": before, "after": after}
    measure_types = {
        "bet_eur": MONEY_TOTAL_TYPE,
        "win_eur": MONEY_TOTAL_TYPE,
        "bets": "bigint",
        "test_bets": "bigint",
    }
    sums = (
        expr(
            f"CAST(nvl(sum({name}) FILTER (WHERE stage = '{stage}'), 0) AS {data_type}) AS {name}_{stage}"
        )
        for name, data_type in measure_types.items()
        for stage in stages
    )
    combined = reduce(
        DataFrame.unionByName,
        (df.withColumn("stage", lit(stage)) for stage, df in stages.items()),
    )
    return combined.groupBy("bet_day", "game_id").agg(*sums)


def storage_report(
    feed: DataFrame,
    minute_counts: DataFrame,
    slot_totals: DataFrame,
    daily_counts: DataFrame,
) -> DataFrame:
    """Report ``stored_rows``, bets or actions (``counted``) and any EUR totals per ``store`` and ``stored_day``."""
    stores = {
        "feed": (feed, utc_day("created_at"), "1L", "converted_bet", "converted_win"),
        "minute_rollup": (minute_counts, utc_day("minute_start"), "bets"),
        "slot_totals": (
            slot_totals,
            utc_day("bucket_start"),
            "actions",
            "bet_eur",
            "win_eur",
        ),
        "daily_counts": (daily_counts, col("bet_day"), "bets"),
    }
    summaries = (
        df.groupBy(lit(store).alias("store"), day.alias("stored_day")).agg(
            expr("count(*) AS stored_rows"),
            expr(f"sum({count_expr}) AS counted"),
            *(
                money_sum(amount).alias(name)
                for amount, name in zip(amounts, SlotTotals.amounts)
            ),
        )
        for store, (df, day, count_expr, *amounts) in stores.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), summaries)
