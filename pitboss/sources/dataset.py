"""Read the input tables, validate them against their declared schemas and fill nulls with defaults."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pitboss.functions.clock import ALL_TIME, TimeRange
from pitboss.sources.files import Folder, limit_split_size
from pitboss.sources.schemas import FEED_TABLES, SCHEMAS, check_columns
from pitboss.sources.snapshots import snapshot

# Name template for a table's file or directory.
TABLE_ENTRY = "{}.parquet"

# Optional feed partition column, the UTC date of ``created_at``. Enables partition pruning when reading a time range.
EVENT_DAY = "event_day"

# SQL defaults for nulls in the feeds and their rollups. Nulls in ``status`` and ``free_spins`` are preserved.
_NULL_MEANS = {
    **dict.fromkeys(("game_id", "wl_id", "wl_user_id", "country", "currency"), "''"),
    **dict.fromkeys(
        ("bet_size", "converted_bet", "converted_win", "bet_eur", "win_eur"), "0"
    ),
    **dict.fromkeys(("actions", "bet_count"), "0"),
    **dict.fromkeys(("is_test", "is_promo"), "false"),
}

# Reference tables no larger than ``ONE_TASK_BYTES`` are read as snapshots.
_REFERENCE_TABLES = ("casinos", "currencies", "games", "game_modes", "game_names")
ONE_TASK_BYTES = 1 << 20

# Modification time of each path when it last passed schema validation.
_schema_check_cache: dict[str, int] = {}


def normalize(rows: DataFrame) -> DataFrame:
    """Fill null keys with ``''``, null amounts and counts with 0, and null flags with false."""
    return rows.selectExpr(
        *(
            (
                f"coalesce({name}, {_NULL_MEANS[name]}) AS {name}"
                if name in _NULL_MEANS
                else f"`{name}`"
            )
            for name in rows.columns
        )
    )


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the given feeds, adding a ``feed`` column that identifies each row's source."""
    tagged_dfs = (df.select(lit(name).alias("feed"), "*") for name, df in feeds.items())
    return reduce(DataFrame.unionByName, tagged_dfs)


class Dataset:
    """A directory that stores each input table as ``<name>.parquet``, either a file or a directory of files.

    ``elsewhere`` overrides the directory per table. Opening a dataset applies ``limit_split_size`` to the session.
    """

    def __init__(
        self, spark: SparkSession, path: str, elsewhere: Mapping[str, str] | None = None
    ) -> None:
        limit_split_size(spark)
        self.spark = spark
        self.path = str(path)
        overrides = {
            name: Folder(spark, folder) for name, folder in (elsewhere or {}).items()
        }
        self._folders = dict.fromkeys(SCHEMAS, Folder(spark, path)) | overrides

    def path_of(self, name: str) -> str:
        """Return the path of the table's file or directory."""
        return self._folders[name].path(TABLE_ENTRY.format(name))

    def check(self, name: str) -> None:
        """Raise ``SchemaError`` if a column of the table is missing or has the wrong type.

        Reading with a declared schema alone would fill a missing column with nulls, causing false alerts.
        """
        path = self.path_of(name)
        mtime = self._folders[name].modified(TABLE_ENTRY.format(name))
        if _schema_check_cache.get(path) != mtime:
            check_columns(name, self.spark.read.parquet(path).schema, SCHEMAS[name])
            _schema_check_cache[path] = mtime

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table as stored, after validating its schema."""
        return self._read(name, ALL_TIME)

    def _read(self, name: str, span: TimeRange) -> DataFrame:
        if name in _REFERENCE_TABLES and self.size(name) <= ONE_TASK_BYTES:
            return snapshot(
                self.spark,
                name,
                self.path_of(name),
                self._folders[name].stamp(TABLE_ENTRY.format(name)),
            )
        self.check(name)
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path_of(name))
        if EVENT_DAY in df.columns:
            df = df.filter(span.touches_day(EVENT_DAY))
        return (
            df if df.columns == SCHEMAS[name].names else df.select(*SCHEMAS[name].names)
        )

    def size(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return self._folders[name].size(TABLE_ENTRY.format(name))

    def is_single_file(self, name: str) -> bool:
        """Return whether a table is a single file, rather than a directory that can be appended to."""
        return self._folders[name].is_file(TABLE_ENTRY.format(name))

    def raw_feed(self, *feeds: str, span: TimeRange = ALL_TIME) -> DataFrame:
        """Read all row versions created in ``span`` from the named feeds (both by default), without normalisation."""
        df = union_feeds(
            {feed: self._read(FEED_TABLES[feed], span) for feed in feeds or FEED_TABLES}
        )
        return df if span == ALL_TIME else df.filter(span.contains("created_at"))

    def feed(self, *feeds: str, span: TimeRange = ALL_TIME) -> DataFrame:
        """Return ``raw_feed`` with nulls normalised."""
        return normalize(self.raw_feed(*feeds, span=span))

    def slot_ggr(self) -> DataFrame:
        """Read real-money slot activity per 15-minute bucket, game and player, with nulls normalised."""
        return normalize(self["slot_ggr"])

    def ledger(self) -> DataFrame:
        """Read the daily accounting ledger, with nulls normalised and columns renamed to match the daily rollup."""
        return normalize(self["daily_bets"]).withColumnsRenamed(
            {"settle_day": "bet_day", "bet_count": "bets"}
        )
