"""Salted joins and aggregations for skewed keys.

Each key is spread over as many salts as there are shuffle partitions, so per-key steps process only one row per
salt. Keys must not be null. The input is read twice, so it should be materialized or cheap to recompute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, row_number, xxhash64


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with existing columns, regardless of their case."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _add_salt(rows: DataFrame, salt_by: Sequence[str]) -> tuple[DataFrame, str]:
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_col = unique_column_name(rows, "salt")
    return (
        rows.withColumn(salt_col, pmod(xxhash64(*salt_by), lit(num_salts)).cast("int")),
        salt_col,
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    **aggs: tuple[Callable, Column | str],
) -> DataFrame:
    """Add group aggregates to every row. Each of ``aggs`` pairs ``F.sum``, ``F.min`` or ``F.max`` with its input."""
    salted, salt_col = _add_salt(rows, salt_by)
    partials = salted.groupBy(*keys, salt_col).agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items())
    )
    group_window = Window.partitionBy(*keys)
    totals = partials.withColumns(
        {name: agg_fn(name).over(group_window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(totals, [*keys, salt_col]).drop(salt_col)


def with_group_rank(
    rows: DataFrame, key: str, order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Add a zero-based row number within each group, in an order that depends only on the ``order_by`` columns."""
    salted, salt_col = _add_salt(rows, order_by)
    row_count = count("*")
    offsets = salted.groupBy(key, salt_col).agg(
        (
            F.sum(row_count).over(Window.partitionBy(key).orderBy(salt_col)) - row_count
        ).alias(rank_col)
    )
    local_rank = (
        row_number().over(Window.partitionBy(key, salt_col).orderBy(*order_by)) - 1
    )
    return (
        salted.join(offsets, [key, salt_col])
        .withColumn(rank_col, col(rank_col) + local_rank)
        .drop(salt_col)
    )


def left_join_lookup(
    rows: DataFrame, lookup: DataFrame, join_key: str, salt_by: Sequence[str]
) -> DataFrame:
    """Perform a salted left join to a lookup table that has at most one row per join key."""
    salted, salt_col = _add_salt(rows, salt_by)
    salted_lookup = salted.select(join_key, salt_col).distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, salt_col], "left").drop(salt_col)
