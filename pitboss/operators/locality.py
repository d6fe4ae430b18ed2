"""Preserve data locality to reduce the number and size of shuffles on large feeds.

Hash partitioning by id spreads each player session and each hour across all tasks. The shuffle then compresses poorly,
later map-side aggregation is ineffective, and an hour-partitioned table needs another shuffle. These optimisations do
not affect results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import batched
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from pitboss.functions.clock import HOUR, floor_step_index

# Number of feed rows that one task can sort or aggregate in memory.
ROWS_PER_TASK = 500_000

# Below this average row count per file, compaction is worth a shuffle.
MIN_ROWS_PER_FILE = 5_000

# Size of the sample used to decide whether the ids suit range partitioning.
_SAMPLED_PER_TASK, _MAX_SAMPLED = 100, 100_000

# Ids count as time-ordered if an hour-partitioned table would get at most this multiple of the minimum file count.
_MAX_SCATTER = 16

# Bloom filter size in 64-bit words, regardless of how many ids it holds.
_FILTER_WORDS = 1 << 19


def estimate_task_count(rows: DataFrame, row_count: int) -> int:
    """Return a task count for ``row_count`` rows that keeps task size bounded and uses every core."""
    return max(
        math.ceil(row_count / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def in_id_ranges(feed: DataFrame, *, if_rising: bool = False) -> DataFrame:
    """Range-partition the feed by id into partitions of bounded size, so grouping by bet needs no further shuffle.

    Eagerly counts the rows and collects a bounded sample of ids. Returns ``feed`` unchanged if it fits in one task,
    or if one skewed bet id would fill a task and so needs aggregating before any shuffle. With ``if_rising``, it is
    also unchanged if the ids do not increase with time, since each range would then span most hours.
    """
    row_count = feed.count()
    if row_count <= ROWS_PER_TASK:
        return feed
    num_tasks = estimate_task_count(feed, row_count)
    sample_fraction = (
        min(_SAMPLED_PER_TASK * num_tasks, _MAX_SAMPLED, row_count) / row_count
    )
    ids_and_hours = feed.select(
        expr("nvl(mongo_id, '')"), floor_step_index("created_at", HOUR)
    )
    sample = sorted(
        ids_and_hours.sample(fraction=sample_fraction, seed=0).collect(),
        key=itemgetter(0),
    )
    samples_per_task = len(sample) // num_tasks + 1
    if (
        max(Counter(bet_id for bet_id, _ in sample).values(), default=0)
        > samples_per_task
    ):
        return feed
    estimated_files = sum(
        len({hour for _, hour in batch}) for batch in batched(sample, samples_per_task)
    )
    if if_rising and estimated_files > _MAX_SCATTER * (
        num_tasks + len({hour for _, hour in sample})
    ):
        return feed
    return feed.repartitionByRange(num_tasks, "mongo_id")


def is_large_and_compacted(table: DataFrame, num_partitions: int = 0) -> bool:
    """Return whether the table is too large for one task and its files need no compaction.

    Allows one file for each of ``num_partitions`` partitions, regardless of its row count.
    """
    row_count = table.count()
    return row_count > ROWS_PER_TASK and row_count >= MIN_ROWS_PER_FILE * (
        len(table.inputFiles()) - num_partitions
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str] = ("mongo_id",)
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those that may match ``lookup`` on ``key`` and those that cannot.

    Only a Bloom filter of bounded size is broadcast. Its false positive rate grows with the number of keys it holds.
    """
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = expr(f"pmod({key_hash}, {_FILTER_WORDS})")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (40, 48, 56)
        )
    )
    bloom_filter = lookup.groupBy(word_index.alias("filter_word")).agg(
        bit_or(bit_mask).alias("filter_bits")
    )
    joined = rows.join(
        broadcast(bloom_filter), word_index == col("filter_word"), "left"
    )
    might_match = col("filter_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return joined.filter(might_match).select(*rows.columns), joined.filter(
        ~might_match
    ).select(*rows.columns)
