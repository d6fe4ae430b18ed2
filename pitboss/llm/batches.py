"""Helpers for applying Python functions to Arrow batches with bounded memory use."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitboss.session import scratch_dir
from pitboss.sources.files import Folder

Item = TypeVar("Item")
Model = TypeVar("Model")

MEGABYTE = 1 << 20

# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
_ROW_BYTES = 256
_ROWS_PER_BATCH = 128

# Spark defaults to 64 MB per batch, and each task holds several off-heap copies of a batch.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 * MEGABYTE

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers, and lower the Arrow batch size limit unless it is already set."""
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, str(_BATCH_BYTES))
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable by the session's Python workers, whether or not it is installed there."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = Folder(spark, scratch_dir(spark, "library"))
    zip_name = f"{package_dir.name}-workers.zip"
    folder.write_bytes(zip_name, zip_buffer.getvalue())
    folder.remove_at_exit()
    spark.sparkContext.addPyFile(folder.uri(zip_name))
    _contexts_with_library.add(spark.sparkContext)


def _release_memory() -> None:
    """Release unused Arrow memory, which reused Python workers would otherwise retain during JVM-only stages."""
    pa.default_memory_pool().release_unused()


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def bounded_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split rows into contiguous slices of similar byte size, each exceeding ``max_bytes`` by at most one row."""
    if not len(texts):
        return
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    target_offsets = np.linspace(
        0, cumulative_bytes[-1], -(-cumulative_bytes[-1] // max_bytes) + 1
    )
    for start, stop in pairwise(
        np.unique(np.searchsorted(cumulative_bytes, target_offsets, "right")).tolist()
    ):
        yield slice(start, stop)


def filled(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_bytes: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, flushing each batch once it reaches ``target_bytes``."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_fn(item) + _ROW_BYTES
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def to_column_batches(
    rows: Iterable[dict], size_fn: Callable[[dict], int] = lambda row: 0
) -> Iterator[dict[str, list]]:
    """Convert rows to columnar batches of about 1 MB each."""
    for batch in filled(rows, size_fn, MEGABYTE):
        yield {name: [row[name] for row in batch] for name in batch[0]}


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting only a small slice of each batch to Python objects at a time."""
    for batch in batches:
        for offset in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from batch.slice(offset, _ROWS_PER_BATCH).to_pylist()


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string such as ``id long, name string`` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` with ``mapInArrow``. It must yield dicts mapping column names to Arrow-compatible values."""
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield pa.RecordBatch.from_pydict(columns, output_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    model: Model,
    transform: Callable[[Model, pa.RecordBatch], dict],
    schema: str,
    *,
    sized_by: str = "text",
    max_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``transform`` to batch slices holding about ``max_bytes`` of the ``sized_by`` column.

    ``model`` is broadcast, so its size must be bounded.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def transform_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row_slice in bounded_slices(batch[sized_by], max_bytes):
                yield transform(broadcast_model.value, batch[row_slice])

    return map_batches(df, transform_slices, schema)


def make_text_udf(
    spark: SparkSession, transform: Callable[[pa.Array], object], return_type: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from ``transform``, which takes about 1 MB of text at a time and returns one value per row."""
    prepare_workers(spark)
    value_type = arrow_schema(f"value {return_type}").types[0]

    @arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in bounded_slices(texts, MEGABYTE):
                yield pa.array(transform(texts[row_slice]), value_type)
        _release_memory()

    return text_udf
