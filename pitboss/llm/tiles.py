"""Tiled vector search: cogroup query vectors with stored vectors in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from pitboss.llm.batches import arrow_schema, prepare_workers
from pitboss.session import stage

BLOCK_COMPONENTS = 1 << 20

# Per-row overhead, counted in vector components, so that blocks of very short vectors are also bounded.
_ROW_LOAD = 8


def search_in_tiles(
    queries: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    search: Callable[[pa.Table, pa.Table], dict],
    schema: str,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Apply ``search`` to every (query block, row block) pair with matching ``keys`` and return its output columns.

    Both inputs need ``id`` and ``vector`` columns and are scanned twice. Block counts are computed per key, so a hot
    key produces more tasks rather than larger ones. Rows with no matching query are not shuffled.
    """
    prepare_workers(rows.sparkSession)
    out_schema = arrow_schema(schema)
    num_blocks = ceil(F.sum(size("vector") + _ROW_LOAD) / block_components)
    block_counts_df = stage(
        queries.groupBy(*keys)
        .agg(num_blocks.alias("query_blocks"))
        .join(rows.groupBy(*keys).agg(num_blocks.alias("row_blocks")), list(keys))
    )

    def group_by_tile(df: DataFrame, block_col: str, other_block_col: str):
        blocked_df = df.join(block_counts_df, list(keys)).withColumn(
            block_col, pmod(xxhash64("id"), f"{block_col}s")
        )
        replicated_df = blocked_df.withColumn(
            other_block_col, explode(sequence(lit(0), col(f"{other_block_col}s") - 1))
        )
        tile_key = struct(*keys, "query_block", "row_block")
        return replicated_df.select(*df.columns, tile_key.alias("tile")).groupBy("tile")

    def search_tile(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return (
            pa.table(search(query_block, row_block), out_schema)
            if query_block.num_rows and row_block.num_rows
            else out_schema.empty_table()
        )

    query_groups = group_by_tile(queries, "query_block", "row_block")
    row_groups = group_by_tile(rows, "row_block", "query_block")
    return query_groups.cogroup(row_groups).applyInArrow(search_tile, schema)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), dtype).reshape(
        len(vectors), len(vectors[0])
    )
