"""Helpers for measuring a job's file I/O."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

# Vectored reads bypass Hadoop's local file system statistics.
_VECTORED_READS = "parquet.hadoop.vectored.io.enabled"


def bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of bytes a local Spark session reads from tables while running ``action``."""

    def get_total_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    spark.conf.set(_VECTORED_READS, "false")
    try:
        bytes_before = get_total_bytes_read()
        action()
        return get_total_bytes_read() - bytes_before
    finally:
        spark.conf.unset(_VECTORED_READS)


def rows_written(folder: Path, action: Callable[[], object]) -> Counter[str]:
    """Count the rows in the Parquet files that ``action`` adds under ``folder``, grouped by relative directory.

    Keys omit ``edition=`` and ``batch=`` path segments. Hidden directories (prefixed with ``_``) are excluded.
    """
    existing_files = set(folder.rglob("*.parquet"))
    action()
    row_counts = Counter()
    for file in set(folder.rglob("*.parquet")) - existing_files:
        parts = [
            part
            for part in file.parent.relative_to(folder).parts
            if not re.match("edition=|batch=", part)
        ]
        if not any(part.startswith("_") for part in parts):
            row_counts["/".join(parts)] += pq.read_metadata(file).num_rows
    return +row_counts
