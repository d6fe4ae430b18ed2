"""Approximate nearest neighbour search by cosine similarity over learned partitions.

A classifier assigns each vector to its most probable partition. Each query probes its top partitions, whose vectors
are ranked exactly. Both sides are split into blocks, so a skewed partition or a large query set only adds tasks.
Cosine similarity requires vectors of equal dimension, so each dimension is indexed separately.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    explode,
    lit,
    nullifzero,
    row_number,
    xxhash64,
)

from pitboss.llm.batches import map_batches
from pitboss.llm.partition_router import PartitionRouter
from pitboss.llm.ragged import lengths_to_offsets
from pitboss.llm.tiles import BLOCK_COMPONENTS, as_matrix, search_in_tiles
from pitboss.session import stage

_SAMPLE_ROWS_PER_PARTITION = 32
_QUERIES_PER_BATCH = 128
_ROUTING_BATCH_SIZE = 2048
# Upper bound on the floating-point difference between a matrix product and a direct sum of the same terms.
_ROUNDING_TOLERANCE = 1e-9
_PAIRS_SCHEMA = "query_id long, vec_id long, score double"


class TuningResult(NamedTuple):
    """The number of partitions to probe and the resulting recall, measured against brute-force search."""

    probes: int
    recall: float


def select_valid_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return valid rows as ``id`` and ``vector``, the input schema for indexing and search.

    Null ids, null or zero vectors, and vectors with a null or non-finite component are dropped. Rows are deduplicated
    by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )
    return (
        rows.select(
            col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
        )
        .filter(col("id").isNotNull() & (nullifzero(squared_norm) < math.inf))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


@dataclass(frozen=True)
class PartitionIndex:
    """Vector index of ``rows`` tagged with ``length`` and ``partition``, plus per-dimension routers and partition sizes.

    Dimensions with too few vectors to train a router use a single partition, 0.
    """

    rows: DataFrame
    routers: Mapping[int, PartitionRouter]
    sizes: Mapping[int, np.ndarray]

    @classmethod
    def build(
        cls, vectors: DataFrame, *, min_sample: int = 8192, max_sample: int = 65_536
    ) -> PartitionIndex:
        """Index all vectors. A dimension with n vectors gets sqrt(n) partitions, rounded down to a power of two.

        Routers are fitted on a single sample of 32 rows per partition, clamped to [``min_sample``, ``max_sample``].
        A dimension with too few sampled rows gets fewer partitions.
        """
        vectors = stage(vectors)
        total = vectors.count()
        sample = _collect_sample(
            vectors,
            min(
                max(_SAMPLE_ROWS_PER_PARTITION * math.isqrt(total), min_sample),
                max_sample,
            ),
        )
        routers = {}
        for dim, group in _group_by_dimension(sample).items():
            train_vectors = np.unique(_l2_normalize(as_matrix(group["vector"])), axis=0)
            max_partitions = min(
                math.isqrt(total * len(group) // len(sample)),
                len(train_vectors) // _SAMPLE_ROWS_PER_PARTITION,
            )
            if max_partitions > 1:
                routers[dim] = PartitionRouter.fit(
                    train_vectors, 1 << (max_partitions.bit_length() - 1)
                )
        sizes = {
            dim: np.zeros(router.partitions, np.int64)
            for dim, router in routers.items()
        }
        rows = stage(
            _route_to_partitions(vectors, routers, sizes, probes=1, least_rows=0)
        )
        routed = rows.filter(col("length").isin(list(routers)))
        for dim, partition, size in (
            routed.groupBy("length", "partition").count().collect()
        ):
            sizes[dim][partition] = size
        return cls(rows, routers, sizes)

    def tune(
        self,
        queries: DataFrame,
        k: int,
        *,
        min_recall: float = 0.95,
        sample_queries: int = 500,
    ) -> TuningResult:
        """Find the fewest probes that reach ``min_recall`` on a query sample, against brute force over all rows."""
        queries_by_dim = _group_by_dimension(
            _collect_sample(
                queries.filter(F.size("vector").isin(list(self.routers))),
                sample_queries,
            )
        )
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(queries_by_dim)

        def brute_force_search(batches):
            for batch in batches:
                for dim, rows in _group_by_dimension(
                    pa.Table.from_batches([batch])
                ).items():
                    if dim in broadcast_queries.value:
                        yield _find_k_nearest(broadcast_queries.value[dim], rows, k)

        ground_truth = _top_k_per_query(
            map_batches(
                self.rows.select("id", "vector"), brute_force_search, _PAIRS_SCHEMA
            ),
            k,
        )
        ground_truth = self.rows.join(
            broadcast(ground_truth), col("id") == col("vec_id")
        ).select("query_id", "partition")
        partition_ranks = {}
        for dim, group in queries_by_dim.items():
            ranking = self.routers[dim].rank_partitions(
                _l2_normalize(as_matrix(group["vector"]))
            )
            partition_ranks.update(
                zip(group["id"].to_pylist(), ranking.argsort(axis=1) + 1)
            )
        required_probes = np.sort(
            [
                partition_ranks[query_id][partition]
                for query_id, partition in ground_truth.collect()
            ]
            or [1]
        )
        probes = int(
            required_probes[max(math.ceil(min_recall * len(required_probes)) - 1, 0)]
        )
        return TuningResult(probes, float(np.mean(required_probes <= probes)))

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int,
        *,
        block_components: int = BLOCK_COMPONENTS,
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours of the same dimension, excluding the query's own id.

        Each query probes its top ``probes`` partitions, and more as needed until it has ``k`` candidates or none
        remain. The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (exact cosine
        similarity in double precision). Ties go to the smaller id. An empty index or query set gives an empty result.
        """
        routed = stage(
            _route_to_partitions(
                queries, self.routers, self.sizes, probes, least_rows=k + 1
            )
        )
        rerank = partial(_find_k_nearest, k=k)
        return _top_k_per_query(
            search_in_tiles(
                routed,
                self.rows,
                ["length", "partition"],
                rerank,
                _PAIRS_SCHEMA,
                block_components,
            ),
            k,
        )


def _collect_sample(vectors: DataFrame, sample_size: int) -> pa.Table:
    return vectors.orderBy(xxhash64("id"), "id").limit(sample_size).toArrow()


def _group_by_dimension(rows: pa.Table) -> dict[int, pa.Table]:
    dims = pc.list_value_length(rows["vector"])
    return {
        dim: rows.filter(pc.equal(dims, dim)) for dim in pc.unique(dims).to_pylist()
    }


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _l2_norms(vectors)[:, None]


def _route_to_partitions(
    vectors: DataFrame,
    routers: Mapping[int, PartitionRouter],
    sizes: Mapping[int, np.ndarray],
    probes: int,
    least_rows: int,
) -> DataFrame:
    """Add ``length`` and explode each row to its top ``probes`` partitions, or enough to cover ``least_rows`` rows."""
    broadcast_routing = vectors.sparkSession.sparkContext.broadcast((routers, sizes))

    def select_partitions(dim: int, rows: pa.Table) -> pa.Array | list:
        routers, sizes = broadcast_routing.value
        if dim not in routers:
            return [[0]] * len(rows)
        ranking = (
            routers[dim]
            .rank_partitions(_l2_normalize(as_matrix(rows["vector"])))
            .astype(np.int32)
        )
        ranked_sizes = sizes[dim][ranking]
        probe_mask = (np.arange(ranking.shape[1]) < probes) | (
            ranked_sizes.cumsum(axis=1) - ranked_sizes < least_rows
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(probe_mask.sum(axis=1)).astype(np.int32),
            ranking[probe_mask],
        )

    def route_batches(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _ROUTING_BATCH_SIZE):
                for dim, rows in _group_by_dimension(
                    pa.Table.from_batches([batch.slice(start, _ROUTING_BATCH_SIZE)])
                ).items():
                    ids, vectors = (
                        rows[name].combine_chunks() for name in ("id", "vector")
                    )
                    yield {
                        "id": ids,
                        "vector": vectors,
                        "partition": select_partitions(dim, rows),
                    }

    schema = f"id long, vector {vectors.schema['vector'].dataType.simpleString()}, partition array<int>"
    routed = map_batches(vectors.select("id", "vector"), route_batches, schema)
    return routed.select(
        "id",
        "vector",
        F.size("vector").alias("length"),
        explode("partition").alias("partition"),
    )


def _find_k_nearest(queries: pa.Table, rows: pa.Table, k: int) -> dict[str, list]:
    """Return each query's ``k`` nearest neighbours among ``rows``.

    A matrix product selects the candidates. Its rounding error depends on row position, so candidates are rescored
    with direct sums, which give identical scores for identical vectors.
    """
    result = {"query_id": [], "vec_id": [], "score": []}
    query_ids = queries["id"].to_pylist()
    ids = rows["id"].to_numpy()
    query_vectors = as_matrix(queries["vector"])
    vectors = as_matrix(rows["vector"])
    query_norms = _l2_norms(query_vectors)
    norms = _l2_norms(vectors)
    unit_vectors = (vectors / norms[:, None]).T
    min_candidates = min(k + 1, len(ids))
    for start in range(0, len(query_vectors), _QUERIES_PER_BATCH):
        approx_scores = (
            _l2_normalize(query_vectors[start : start + _QUERIES_PER_BATCH])
            @ unit_vectors
        )
        candidate_masks = (
            approx_scores
            >= np.partition(approx_scores, -min_candidates, axis=1)[
                :, [-min_candidates]
            ]
            - _ROUNDING_TOLERANCE
        )
        for i, mask in enumerate(candidate_masks, start):
            candidates = np.flatnonzero(mask)
            candidates = candidates[ids[candidates] != query_ids[i]]
            scores = (vectors[candidates] * query_vectors[i]).sum(axis=1) / (
                norms[candidates] * query_norms[i]
            )
            top_k = np.lexsort((ids[candidates], -scores))[:k]
            result["query_id"] += [query_ids[i]] * len(top_k)
            result["vec_id"] += ids[candidates[top_k]].tolist()
            result["score"] += scores[top_k].tolist()
    return result


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
