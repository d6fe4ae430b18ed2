"""Upserts into a partitioned table that rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pitboss.session import materialize
from pitboss.sources.outputs import Editions


def get_affected_partitions(table: Editions, changes: DataFrame) -> list:
    """Return the distinct values of the table's partition column in ``changes``."""
    return [value for value, in changes.select(table.partition_by).distinct().collect()]


def upsert(
    table: Editions,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Overwrite the affected partitions with ``merge_fn`` applied to their rows plus ``changes``. Idempotent per batch."""
    if table.has(batch_id):
        return
    affected_partitions = None
    if table.has():
        changes = materialize(changes)
        affected_partitions = get_affected_partitions(table, changes)
        changes = changes.unionByName(
            table.read(affected_partitions).select(*changes.columns)
        )
    table.replace(merge_fn(changes), affected_partitions, batch_id)
