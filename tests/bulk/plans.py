"""Helpers for inspecting physical query plans."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

ID_RANGE_SHUFFLE = ("range", "mongo_id")


def get_query_plan(df: DataFrame) -> str:
    """Return the physical plan as ``explain`` would print it."""
    return df._jdf.queryExecution().executedPlan().toString()


def parse_shuffles(plan: str) -> list[tuple[str, str]]:
    """Return the partitioning type and first key column of each shuffle, in reverse execution order."""
    return re.findall(r"Exchange (\w+)partitioning\((\w+)", plan)


def count_id_range_tasks(plan: str) -> int:
    """Return the number of partitions in the range shuffle on ``mongo_id``."""
    return int(re.search(r"Exchange rangepartitioning\(mongo_id.*?, (\d+)\)", plan)[1])
