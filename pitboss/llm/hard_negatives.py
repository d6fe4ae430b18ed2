"""Hard negative mining for contrastive training: finds rows with a different label that score just below a positive.

Scores are exact inner products of vectors floored to integers. Two vertical scans (``vertical_scan``) compare the
anchors against all rows, block by block. The first finds positives within each label, and the second finds negatives
within each positive's score window. Each block emits only its local top-k rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    floor,
    forall,
    row_number,
    size,
    struct,
    transform,
)

from pitboss.llm.tiles import BLOCK_COMPONENTS, as_matrix, search_in_tiles
from pitboss.llm.vertical_scan import SCORE_LIMIT, VerticalBlock
from pitboss.session import stage

_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_NEGATIVE_COLUMNS = (*_POSITIVE_COLUMNS, "negative_id", "negative_score")


@dataclass(frozen=True)
class MiningRule:
    """Settings for selecting the top ``positives`` per anchor and the top ``negatives`` per positive.

    A negative must score between ``min_pct`` and ``max_pct`` percent of the positive's score. The lower bound excludes
    easy negatives, and the upper bound excludes likely mislabelled positives. Each component x is quantised to
    ``floor(scale * x)``. ``block_components`` affects only task size.
    """

    positives: int = 5
    negatives: int = 10
    min_pct: int = 30
    max_pct: int = 90
    scale: int = 256
    block_components: int = BLOCK_COMPONENTS

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or not 0 <= self.min_pct <= self.max_pct <= 100
        ):
            raise ValueError(
                "counts and the scale must be positive, and the percentages ascend from 0 to 100"
            )

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive score bounds for negatives. Below zero the bounds cross, giving an empty range."""
        return (
            -(-self.min_pct * positive_score // 100),
            self.max_pct * positive_score // 100,
        )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    rule: MiningRule = MiningRule(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Mine hard negatives for the rows where ``is_anchor`` is true.

    Returns ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Candidates are ranked by descending score, with ties broken by the smaller id. If there are
    fewer positives or negatives than the rule requests, all are returned.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Only vectors of equal length
    are compared, and empty vectors score 0. Rows are deduplicated by id, keeping the smallest (label, vector). Empty
    input produces empty output, and other columns are ignored. Vectors large enough that a score could overflow
    64 bits raise an error instead of producing an incorrect score.
    """
    rows = stage(
        _quantise_embeddings(
            embeddings, is_anchor, rule.scale, id_col, vector_col, label_col
        )
    )
    anchors = stage(rows.filter("is_anchor"))
    scan = partial(search_in_tiles, block_components=rule.block_components)

    candidates = scan(
        anchors,
        rows,
        ["length", "label"],
        partial(_find_positives, rule),
        _long_columns_ddl(_POSITIVE_COLUMNS),
    )
    positives = (
        _top_k_per_key(candidates, ["anchor_id"], "positive", rule.positives)
        .groupBy(col("anchor_id").alias("id"))
        .agg(collect_list(array("positive_id", "positive_score")).alias("positives"))
    )
    candidates = scan(
        stage(anchors.join(positives, "id")),
        rows,
        ["length"],
        partial(_find_negatives, rule),
        _long_columns_ddl(_NEGATIVE_COLUMNS),
    )
    return _top_k_per_key(
        candidates, ["anchor_id", "positive_id"], "negative", rule.negatives
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _quantise_embeddings(
    embeddings: DataFrame,
    is_anchor: Column,
    scale: int,
    id_col: str,
    vector_col: str,
    label_col: str,
) -> DataFrame:
    """Return ``id``, ``label``, integer ``vector``, ``is_anchor`` and ``length`` for valid rows, deduplicated by id."""
    components = col(vector_col).cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    row = struct(
        col(label_col).alias("label"),
        transform(components, lambda x: floor(x * scale)).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    return (
        embeddings.filter(
            col(id_col).isNotNull() & col(label_col).isNotNull() & is_finite
        )
        .select(col(id_col).cast("long").alias("id"), row.alias("row"))
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.*", size("row.vector").alias("length"))
    )


def _long_columns_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} long" for name in names)


def _top_k_per_key(
    candidates: DataFrame, keys: list[str], col_prefix: str, k: int
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(
            desc(f"{col_prefix}_score"), f"{col_prefix}_id"
        )
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _find_positives(rule: MiningRule, anchors: pa.Table, rows: pa.Table) -> dict:
    """Find each anchor's top-scoring rows in a same-label block, excluding the anchor itself."""
    block = _to_vertical_block(rows)
    full_range = np.array([[-SCORE_LIMIT, SCORE_LIMIT]])
    matches = []
    for anchor_id, query in zip(
        anchors["id"].to_pylist(), as_matrix(anchors["vector"], np.int64)
    ):
        [top_k] = block.best_in_windows(
            query, block.ids != anchor_id, full_range, rule.positives
        )
        matches.append(np.broadcast_arrays(anchor_id, *top_k))
    return dict(zip(_POSITIVE_COLUMNS, np.concatenate(matches, axis=1)))


def _find_negatives(rule: MiningRule, anchors: pa.Table, rows: pa.Table) -> dict:
    """Find a block's top-scoring rows with a different label in each (anchor, positive) pair's score window."""
    block, matches = _to_vertical_block(rows), []
    anchor_columns = (
        anchors["id"].to_pylist(),
        anchors["label"],
        anchors["positives"].to_pylist(),
    )
    for anchor_id, label, positives, query in zip(
        *anchor_columns, as_matrix(anchors["vector"], np.int64)
    ):
        windows = np.array([rule.window(score) for _, score in positives])
        top_k = block.best_in_windows(
            query,
            pc.not_equal(rows["label"], label).to_numpy(),
            windows,
            rule.negatives,
        )
        matches += [
            np.broadcast_arrays(anchor_id, *positive, *negatives)
            for positive, negatives in zip(positives, top_k)
        ]
    return dict(zip(_NEGATIVE_COLUMNS, np.concatenate(matches, axis=1)))


def _to_vertical_block(rows: pa.Table) -> VerticalBlock:
    return VerticalBlock(rows["id"].to_numpy(), as_matrix(rows["vector"], np.int64))
