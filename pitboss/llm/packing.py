"""Pack documents into as few training sequences as possible, splitting only those that exceed the capacity."""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    element_at,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import AtomicType

from pitboss.llm.batches import arrow_schema, map_slices, sanitize_text
from pitboss.llm.packing_plan import PackingPattern, plan_sequences
from pitboss.llm.ragged import ragged_indices, lengths_to_offsets
from pitboss.llm.tokens import ENCODING_BYTES, ByteTokenizer, pack_ids, unpack_ids
from pitboss.operators.skew import unique_column_name, with_group_rank
from pitboss.session import stage


def split_into_pieces(
    documents: DataFrame,
    tokenizer: ByteTokenizer,
    capacity: int,
    end_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Output columns are ``doc_id``, ``piece``
    (0-based), ``start`` (token offset in the document), ``length`` and the packed ``ids``.
    A null or empty text yields one piece containing only ``end_id``. Each row is split independently, even if its
    id is duplicated or null. Other columns are ignored.
    """

    def split_batch(tokenizer: ByteTokenizer, batch: pa.RecordBatch) -> dict:
        ids, offsets = unpack_ids(tokenizer.encode(batch["text"]))
        full_pieces, remainders = np.divmod(np.diff(offsets), capacity)
        doc_indices, piece_indices = ragged_indices(full_pieces + 1)
        ends = remainders[doc_indices] + 1 + piece_indices * capacity
        lengths = np.minimum(ends, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pack_ids(
                np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
            ),
        }

    texts = documents.select(
        col(id_col).cast("long").alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(texts, tokenizer, split_batch, schema, max_bytes=ENCODING_BYTES)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0 and have no gaps. The packing plan is computed once for the whole corpus, from a
    histogram of at most ``capacity`` distinct lengths. Pieces of the same length are ranked deterministically by
    their column values and assigned to that length's slots; duplicate rows get separate slots. Empty input yields
    empty output. Existing ``sequence_id`` and ``offset`` columns are overwritten; all others pass through.
    """
    pieces = stage(pieces)
    histogram = (
        pieces.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    rank_col = unique_column_name(pieces, "rank")
    slots_col = unique_column_name(pieces, "slots")
    slots = _slots_by_length(
        pieces.sparkSession, plan_sequences(dict(histogram), capacity)
    ).toDF("length", slots_col)
    order_cols = [
        f"`{field.name}`"
        for field in pieces.schema
        if isinstance(field.dataType, AtomicType)
    ]
    matching_run = element_at(
        F.filter(slots_col, lambda run: run["first_rank"] <= col(rank_col)), -1
    )
    rank_in_run = col(rank_col) - col(slots_col)["first_rank"]
    run = col(slots_col)
    return (
        with_group_rank(pieces, "length", order_cols, rank_col)
        .join(broadcast(slots), "length")
        .withColumn(slots_col, matching_run)
        .select(*(f"`{name}`" for name in pieces.columns), rank_col, slots_col)
        .withColumn(
            "sequence_id",
            run["first_sequence"]
            + call_function("div", rank_in_run, run["per_sequence"]),
        )
        .withColumn(
            "offset", run["offset"] + rank_in_run % run["per_sequence"] * col("length")
        )
        .drop(rank_col, slots_col)
    )


def _slots_by_length(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build a lookup table from piece length to runs of slots.

    A run covers the pieces starting at ``first_rank``, with ``per_sequence`` adjacent slots in each sequence.
    """
    runs = defaultdict(list)
    next_rank = defaultdict(int)
    first_sequence = 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, group in groupby(lengths):
            per_sequence = len(list(group))
            runs[length].append(
                (next_rank[length], first_sequence, per_sequence, offset)
            )
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences
    run_type = "struct<first_rank: long, first_sequence: long, per_sequence: long, offset: long>"
    schema = arrow_schema(f"length long, slots array<{run_type}>")
    # Pass an Arrow table: with a list, Spark would start a second pool of Python workers on every executor.
    return spark.createDataFrame(
        pa.table([list(runs), list(runs.values())], schema=schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its packed ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
