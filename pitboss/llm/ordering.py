"""Skew-tolerant row numbering within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from pitboss.session import stage


def with_row_number(
    df: DataFrame,
    group_col: str,
    order: Sequence[Column | str],
    keep_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Return ``group_col``, ``keep_cols`` and the 1-based row number within each group as ``output_col``.

    Range partitioning spreads a large group across tasks, even if all its rows tie on the sort key. The window only
    processes one count per partition. The group key must not be null, but may be a struct of nulls.
    """
    order = (group_col, *order, "_copy")
    sorted_df = stage(
        stage(df.withColumn("_copy", monotonically_increasing_id()))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(group_col, *keep_cols)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    running_count = F.sum(count("*")).over(
        Window.partitionBy(group_col).orderBy("_range")
    )
    offsets = sorted_df.groupBy(group_col, "_range").agg(
        (running_count - F.max("_serial")).alias("_shift")
    )
    return sorted_df.join(offsets, [group_col, "_range"]).select(
        group_col, expr("_serial + _shift").alias(output_col), *keep_cols
    )
