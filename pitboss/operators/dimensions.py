"""Lookups against the casino, currency and game dimension tables.

The keys of a small snapshot are collected into an ``isin`` predicate that is cached until the table changes. Other
lookups use a join without a broadcast hint. Spark broadcasts a side only if its size is within
``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache, reduce
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from pitboss.operators.versions import get_active_dimension
from pitboss.sources.snapshots import is_snapshot

# Above this many keys, inlining them in the query plan costs more than a join.
MAX_INLINE_KEYS = 2_000


class Tables(Protocol):
    """Reference tables by name, such as a ``Dataset`` or a dictionary."""

    def __getitem__(self, name: str) -> DataFrame: ...


def listed_keys(table: DataFrame, key: str, condition: str = "true") -> DataFrame:
    """Return, as ``listed_key``, the keys whose latest row is not deleted and satisfies ``condition``."""
    qualifies = expr(
        f"max_by(is_deleted IS NOT TRUE AND {condition}, row_version) AS qualifies"
    )
    return (
        table.groupBy(expr(f"{key} AS listed_key"))
        .agg(qualifies)
        .filter("qualifies")
        .drop("qualifies")
    )


class Lookup(NamedTuple):
    """A membership test of ``column`` against the ``listed_keys`` of a dimension table."""

    column: str
    table: DataFrame
    key: str
    where: str = "true"

    def in_place(self) -> Column | None:
        """Return the lookup as an inline predicate, or ``None`` if it requires a join."""
        return _build_isin_predicate(self) if is_snapshot(self.table) else None

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column, named by ``flag_col``, indicating whether each row matches."""
        if (predicate := self.in_place()) is not None:
            return df.withColumn(flag_col, predicate)
        return self._join(df, "left").selectExpr(
            "* EXCEPT (listed_key)", f"listed_key IS NOT NULL AS {flag_col}"
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows that match the lookup."""
        return (
            self._join(df, "left_semi")
            if (predicate := self.in_place()) is None
            else df.filter(predicate)
        )

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not match the lookup."""
        return (
            self._join(df, "left_anti")
            if (predicate := self.in_place()) is None
            else df.filter(~predicate)
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        keys = listed_keys(self.table, self.key, self.where)
        return df.join(keys, expr(f"coalesce(`{self.column}`, '') = listed_key"), how)


@lru_cache(maxsize=128)
def _build_isin_predicate(lookup: Lookup) -> Column | None:
    key_rows = (
        listed_keys(lookup.table, lookup.key, lookup.where)
        .dropna()
        .limit(MAX_INLINE_KEYS + 1)
        .collect()
    )
    if len(key_rows) > MAX_INLINE_KEYS:
        return None
    return expr(f"coalesce(`{lookup.column}`, '')").isin(
        sorted(key for key, in key_rows)
    )


def mark_test_casinos(df: DataFrame, casinos: DataFrame) -> DataFrame:
    """Add ``is_test``, which is false for unknown and deleted casinos."""
    return Lookup("wl_id", casinos, "wl_id", "is_test").mark(df, "is_test")


def mark_fun_currencies(df: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add the play-money flag ``is_fun``, which is false for unknown and deleted currencies."""
    return Lookup("currency", currencies, "symbol", "is_fun").mark(df, "is_fun")


def exclude_test_casinos(df: DataFrame, casinos: DataFrame) -> DataFrame:
    """Drop rows from test casinos. Rows from unknown and deleted casinos are kept."""
    return Lookup("wl_id", casinos, "wl_id", "is_test").drop(df)


def exclude_fun_currencies(df: DataFrame, currencies: DataFrame) -> DataFrame:
    """Drop rows with a play-money currency."""
    return Lookup("currency", currencies, "symbol", "is_fun").drop(df)


def filter_to_catalog(df: DataFrame, games: DataFrame) -> DataFrame:
    """Keep rows whose game is in the catalog and not deleted."""
    return Lookup("game_id", games, "game_id").keep(df)


def hash_test_casinos(casinos: DataFrame) -> Column:
    """Return an order-independent hash of the test casino ids as a scalar subquery."""
    return (
        listed_keys(casinos, "wl_id", "is_test")
        .agg(expr("nvl(bit_xor(xxhash64(listed_key)), 0)"))
        .scalar()
    )


def game_id_in(game_ids: Sequence[str]) -> Column:
    """Return a predicate that checks whether ``game_id`` exactly matches one of the given ids."""
    return col("game_id").isin(list(game_ids))


def exclude_games(df: DataFrame, game_ids: Sequence[str]) -> DataFrame:
    """Drop rows for the given games."""
    return df.filter(~game_id_in(game_ids))


def with_game_name(df: DataFrame, game_names: DataFrame) -> DataFrame:
    """Add ``game_name``, falling back to ``game_id`` when the name is missing."""
    return df.join(game_names, "game_id", "left").withColumn(
        "game_name", expr("coalesce(game_name, game_id)")
    )


def listed_entries(
    casinos: DataFrame, currencies: DataFrame, games: DataFrame
) -> DataFrame:
    """Union all active casinos, currencies and games; ``is_excluded`` flags test casinos and play money."""
    dimension_dfs = (
        get_active_dimension(table, key).selectExpr(
            f"'{dimension}' AS dimension",
            f"{key} AS dim_key",
            "row_version",
            f"{excluded_expr} IS TRUE AS is_excluded",
        )
        for dimension, table, key, excluded_expr in (
            ("casino", casinos, "wl_id", "is_test"),
            ("currency", currencies, "symbol", "is_fun"),
            ("game", games, "game_id", "false"),
        )
    )
    return reduce(DataFrame.unionByName, dimension_dfs)
