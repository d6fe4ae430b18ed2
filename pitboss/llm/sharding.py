"""Shard a corpus with best-fit bin packing, never splitting a group of documents across shards.

Spark computes a histogram of group sizes, and only that is collected for the planner. It stays small: a corpus of
n bytes has fewer than sqrt(2n) distinct sizes. The plan is converted to a DataFrame and joined back to the groups
and their documents with salted joins. No text is shuffled until the shards are written.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
)

from pitboss.llm.batches import arrow_schema, sanitize_text
from pitboss.llm.shard_plan import ShardPlan, best_fit_decreasing, plan_balanced_shards
from pitboss.operators.skew import left_join_lookup, with_group_rank
from pitboss.session import stage
from pitboss.sources.files import write_parquet

# Storage overhead per document in addition to its text: the id.
RECORD_BYTES = 8

# Groups are joined to the plan's runs in rank buckets of this size, to avoid skew from a common size or many shards.
_STRETCH = 256


def shard_layout(
    documents: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``size`` in bytes, ``text_crc32``, ``text_digest``, ``shard`` and ``slot`` for each row.

    Pass either ``capacity`` in bytes to minimize the shard count, or ``shards`` to minimize the capacity; with few
    groups, trailing shards may be empty. Slots are numbered from 0 within each shard, in hash order.
    Rows with the same ``group_col`` value (the text by default) share a shard, and a group that exceeds the capacity
    gets a dedicated one. A null text or group is treated as empty. Duplicate rows and null ids get slots as usual.
    Empty input gives empty output, and other columns are ignored.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    text = sanitize_text(text_col)
    metadata_df = stage(
        documents.select(
            col(id_col).cast("long").alias("doc_id"),
            (octet_length(text).cast("long") + RECORD_BYTES).alias("size"),
            crc32(text).alias("text_crc32"),
            _text_digest(text).alias("text_digest"),
            *(
                [_text_digest(sanitize_text(group_col)).alias("group")]
                if group_col
                else []
            ),
        )
    )
    group_key = "group" if group_col else "text_digest"
    groups_df = stage(metadata_df.groupBy(group_key).agg(F.sum("size").alias("size")))
    histogram = dict(
        zip(*groups_df.groupBy("size").count().toArrow().to_pydict().values())
    )
    plan = (
        best_fit_decreasing(histogram, capacity)
        if capacity
        else plan_balanced_shards(histogram, shards)
    )
    assigned_df = stage(
        left_join_lookup(
            metadata_df,
            _assign_shards(groups_df, group_key, plan),
            group_key,
            ["doc_id", "text_digest"],
        )
    )
    ranked_df = with_group_rank(assigned_df, "shard", ["text_digest", "doc_id"], "slot")
    return ranked_df.select(
        "doc_id", "size", "text_crc32", "text_digest", "shard", "slot"
    )


def write_shards(
    documents: DataFrame,
    layout: DataFrame,
    out_dir: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` to new ``shard=<number>`` Parquet partitions, following ``shard_layout``.

    A large shard is written by multiple tasks; sorting its files by name gives slot order. Null texts become empty.
    """
    text = sanitize_text(text_col)
    join_key = struct(
        col(id_col).cast("long").alias("doc_id"),
        _text_digest(text).alias("text_digest"),
    )
    texts_df = documents.select(
        join_key.alias("key"), text.alias("text")
    ).dropDuplicates(["key"])
    joined_df = layout.withColumn("key", struct("doc_id", "text_digest")).join(
        texts_df, "key"
    )
    partitioned_df = joined_df.select(
        "shard", "slot", "doc_id", "text"
    ).repartitionByRange("shard", "slot")
    write_parquet(
        partitioned_df.sortWithinPartitions("shard", "slot"), out_dir, ["shard"]
    )


def _text_digest(text: Column) -> Column:
    return substring(unhex(sha2(text, 256)), 1, 16)


def _assign_shards(groups_df: DataFrame, group_key: str, plan: ShardPlan) -> DataFrame:
    """Assign each group the ``shard`` of the run that covers its rank among groups of the same size."""
    schema = arrow_schema("size long, first long, last long, shard int")
    runs_df = groups_df.sparkSession.createDataFrame(
        pa.Table.from_pylist([run._asdict() for run in plan.runs], schema)
    )
    runs_df = runs_df.withColumn(
        "stretch", expr(f"explode(sequence(first div {_STRETCH}, last div {_STRETCH}))")
    )
    return (
        with_group_rank(groups_df, "size", [group_key], "number")
        .withColumn("stretch", expr(f"number div {_STRETCH}"))
        .join(stage(runs_df).hint("shuffle_hash"), ["size", "stretch"])
        .filter(col("number").between(col("first"), col("last")))
        .select(group_key, "shard")
    )
