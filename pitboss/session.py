"""Spark session setup, and the shared directory for checkpoints and intermediate tables."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pitboss.sources.files import FEED_CODEC, Folder, write_parquet

Result = TypeVar("Result")

# These settings only affect performance; results are the same on any session.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has row-group statistics, which enable predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The monitor runs the same small plans every minute: cache their generated code and preserve their parallelism.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Tables partitioned by hour have many directories, too small to justify one listing task each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Recording the Python call site of every column takes longer than running a one-minute check.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("pitboss").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _create_local_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _create_local_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="pitboss-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, for use when the caller specifies no output path."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory, so that it is computed once and survives executor loss."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a temporary Parquet table. Prefer this to ``materialize`` before a join.

    A checkpoint inherits its plan's size estimate, which iterative joins inflate without bound. A table reports
    its actual size, so Spark can decide whether to broadcast it. The table is deleted when the session ends.
    """
    staged_df, folder = _write_and_read_back(rows)
    folder.remove_at_exit()
    return staged_df


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``stage``, but delete the table on leaving the block, so that a stream does not accumulate tables."""
    staged_df, folder = _write_and_read_back(rows, FEED_CODEC)
    try:
        yield staged_df
    finally:
        folder.remove()


def _write_and_read_back(
    rows: DataFrame, codec: str | None = None
) -> tuple[DataFrame, Folder]:
    path = scratch_dir(rows.sparkSession, "stage")
    write_parquet(rows, path, codec=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), Folder(
        rows.sparkSession, path
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that their short stages use otherwise idle executors."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_once(action: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that runs the action on the first call and caches its result."""
    lock = threading.Lock()
    cached_action = cache(action)

    def wrapper() -> Result:
        with lock:
            return cached_action()

    return wrapper
