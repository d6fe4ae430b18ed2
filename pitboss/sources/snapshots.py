"""Snapshots of small tables that reuse the same DataFrame object until the underlying files change.

Rules run every minute, but their reference tables change far less often. Derived results can be cached with the
snapshot DataFrame as the key for as long as that snapshot is current.
"""

from __future__ import annotations

from functools import lru_cache
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from pitboss.sources.schemas import SCHEMAS, check_columns

_snapshots: WeakSet[DataFrame] = WeakSet()


@lru_cache(maxsize=64)
def snapshot(spark: SparkSession, name: str, path: str, stamp: tuple) -> DataFrame:
    """Read the named input table, memoized on its ``Folder.stamp`` and coalesced to one partition to avoid shuffles.

    Raises ``SchemaError`` if a column is missing or has the wrong type.
    """
    check_columns(name, spark.read.parquet(path).schema, SCHEMAS[name])
    df = (
        spark.read.schema(SCHEMAS[name])
        .parquet(path)
        .select(*SCHEMAS[name].names)
        .coalesce(1)
    )
    _snapshots.add(df)
    return df


def is_snapshot(df: DataFrame) -> bool:
    return df in _snapshots
