"""Near-duplicate document clustering using LSH over DartMinHash signatures, with exact verification on the texts.

1. Identical texts are deduplicated into one node, so exact copies add no further work.
2. Nodes that match on a band of their weighted or unweighted signatures share a bucket. Each bucket is assigned to the
   candidate group of its highest-degree node, the hub.
3. Each group is split into bounded-size blocks. Each block is compared with the hub, then pairwise within itself.
4. Prefix filtering: nodes in different blocks can only be similar if they share a prefix shingle (the ``leading``
   column), with shingles absent from the hub ordered first. The prefix buckets form smaller groups, which are
   compared in the same way. Nodes still not connected to their hub are then compared with every block of their group.
5. The clusters are the connected components of the verified edges.

A pair within a group is skipped only if it cannot be similar or is already connected, so no bucket is capped and no
connectivity is lost. Even so, the work for a million near duplicates of one page, or a million distinct pages sharing
a template, scales linearly and is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from pitboss.llm.batches import (
    MEGABYTE,
    arrow_schema,
    filled,
    map_batches,
    map_slices,
    sanitize_text,
)
from pitboss.llm.dart_minhash import WeightedSets, compute_band_keys, build_shingle_sets
from pitboss.operators.components import connected_components
from pitboss.operators.skew import (
    left_join_lookup,
    unique_column_name,
    with_group_totals,
)
from pitboss.session import stage

# Bytes of text per DartMinHash batch, small enough to keep the working arrays in the CPU cache.
_SIGNING_BYTES = MEGABYTE // 8
# Minimum load per text, in shingles. This bounds the number of texts in a block.
_LEAST_LOAD = 100
# Floating-point tolerance, so that summation order cannot decide a pair exactly at the threshold.
_ROUNDING = 1e-9
# Bloom filter sizing. The false positive rate is 1/16, and rises once the filter hits its cap of 2**20 64-bit words.
_IDS_PER_WORD, _MAX_FILTER_WORDS = 4, 1 << 20
_LINKS_AT_ONCE = 500_000


@dataclass(frozen=True)
class NearDuplicateRule:
    """Matching settings. Texts match if their shingles' weighted or unweighted Jaccard similarity is >= ``threshold``.

    A pair that shares at least ``min_shared_bands`` bands is always a candidate. With the defaults, the false negative
    rate is 1 in 60,000 when either similarity is 0.8, and 1 in 30 million at 0.85.
    ``block_shingles`` only controls task size and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 36
    band_size: int = 4
    min_shared_bands: int = 4
    block_shingles: int = 100_000


def near_duplicate_classes(
    documents: DataFrame,
    rule: NearDuplicateRule = NearDuplicateRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's ``doc_id`` with its cluster's smallest id (``class_id``) and row count (``class_size``).

    Full texts are compared, ignoring case and spacing. Null and blank texts form one cluster. Duplicate rows share a
    cluster; different texts with the same id are clustered independently. A cluster with only null ids has a null
    ``class_id``. Empty input produces empty output, and other columns are ignored.
    """
    doc_digests, clusters = _cluster_documents(documents, rule, id_col, text_col)
    return left_join_lookup(doc_digests, clusters, "digest", ["doc_id"]).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame,
    rule: NearDuplicateRule = NearDuplicateRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each ``near_duplicate_classes`` cluster, preserving all columns.

    Null ids sort last. Ties are broken by text digest, then by the other columns.
    """
    _, clusters = _cluster_documents(documents, rule, id_col, text_col)
    key_col = unique_column_name(documents, "row_key")
    rank_col = unique_column_name(documents, "place")
    canonical_keys = clusters.filter("is_first").select(
        struct(col("class_id").alias("doc_id"), "digest").alias(key_col)
    )
    row_key = struct(
        col(id_col).cast("long").alias("doc_id"),
        _text_digest(sanitize_text(text_col)).alias("digest"),
    )
    tiebreak_cols = [
        f"`{field.name}`"
        for field in documents.schema
        if isinstance(field.dataType, AtomicType)
    ]
    return (
        documents.withColumn(key_col, row_key)
        .withColumn(
            rank_col,
            row_number().over(Window.partitionBy(key_col).orderBy(*tiebreak_cols)),
        )
        .filter(col(rank_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _text_digest(text: Column) -> Column:
    return substring(unhex(sha2(text, 256)), 1, 16)


def _cluster_documents(
    documents: DataFrame, rule: NearDuplicateRule, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id`` and ``digest``, and each digest's cluster (``is_first`` marks the canonical one)."""
    texts = documents.select(
        col(id_col).cast("long").alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    texts = texts.withColumn("digest", _text_digest(col("text")))
    signatures = stage(_compute_lsh_signatures(texts, rule))
    nodes = stage(
        signatures.groupBy("digest", "load", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("rows"))
        .withColumn("node", monotonically_increasing_id())
    )
    edges = stage(
        _find_similarity_edges(
            _build_candidate_groups(_find_shared_buckets(nodes, rule), nodes),
            nodes,
            texts,
            rule,
        )
    )
    components = connected_components(_to_star_edges(edges))
    assignments = stage(
        nodes.join(components, "node", "left").select(
            "digest", "doc_id", "rows", coalesce("component", "node").alias("component")
        )
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "digest")
    clusters = with_group_totals(
        assignments,
        ["component"],
        ["digest"],
        first=(F.min, sort_key),
        class_size=(F.sum, "rows"),
    )
    return signatures.select("doc_id", "digest"), clusters.selectExpr(
        "digest",
        "first.doc_id AS class_id",
        "class_size",
        "first.digest = digest AS is_first",
    )


def _compute_lsh_signatures(texts: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    def compute_signatures(rule: NearDuplicateRule, batch: pa.RecordBatch) -> dict:
        sets = build_shingle_sets(batch["text"].to_pylist(), rule.shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "load": np.maximum(np.bincount(sets.owners), _LEAST_LOAD),
            "buckets": _compute_lsh_buckets(sets, rule),
        }

    schema = "doc_id long, digest binary, load long, buckets array<long>"
    return map_slices(texts, rule, compute_signatures, schema, max_bytes=_SIGNING_BYTES)


def _compute_lsh_buckets(
    sets: WeightedSets, rule: NearDuplicateRule
) -> list[np.ndarray]:
    """Return each set's weighted and unweighted band keys, which are identical unless a shingle repeats."""
    buckets = list(compute_band_keys(sets, rule.bands, rule.band_size))
    sets_with_repeats = np.unique(sets.owners[sets.weights > 1])
    mask = np.isin(sets.owners, sets_with_repeats)
    set_ids = np.searchsorted(sets_with_repeats, sets.owners[mask])
    unweighted = WeightedSets(
        len(sets_with_repeats), set_ids, sets.elements[mask], np.ones(len(set_ids))
    )
    for set_id, keys in zip(
        sets_with_repeats, compute_band_keys(unweighted, rule.bands, rule.band_size)
    ):
        buckets[set_id] = np.union1d(buckets[set_id], keys)
    return buckets


def _find_shared_buckets(nodes: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Return one row per ``node`` and shared ``bucket``. ``neighbours`` is the total size of the node's shared buckets.

    If two nodes share n buckets, at least one is outside the n - 1 largest buckets of both nodes. Each node can
    therefore skip those without losing a candidate pair, which prunes buckets caused only by boilerplate.
    """
    buckets = nodes.select("node", explode("buckets").alias("bucket"))
    node_window = Window.partitionBy("node")
    return stage(
        with_group_totals(buckets, ["bucket"], ["node"], size=(F.sum, lit(1)))
        .filter(col("size") > 1)
        .withColumn(
            "crowding", row_number().over(node_window.orderBy(desc("size"), "bucket"))
        )
        .withColumn("neighbours", F.sum("size").over(node_window))
        .filter(col("crowding") >= rule.min_shared_bands)
        .select("bucket", "node", "neighbours")
    )


def _build_candidate_groups(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Group nodes by hub, returning ``hub``, ``node`` and ``load`` for each member except the hub itself."""
    return stage(
        with_group_totals(
            buckets, ["bucket"], ["node"], best=(F.max, struct("neighbours", "node"))
        )
        .select(col("best.node").alias("hub"), "node")
        .filter(col("hub") != col("node"))
        .distinct()
        .join(nodes.select("node", "load"), "node")
    )


def _find_similarity_edges(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all similar nodes within each group."""
    candidate_nodes = members.select(
        explode(array("hub", "node")).alias("node")
    ).distinct()
    candidate_keys = stage(
        nodes.join(candidate_nodes, "node").select(
            "node", struct("doc_id", "digest").alias("first_row")
        )
    )
    prefiltered = _bloom_filter_texts(texts, candidate_keys.select("first_row.doc_id"))
    node_texts = prefiltered.select(
        "text", struct("doc_id", "digest").alias("first_row")
    ).join(candidate_keys, "first_row")
    node_texts = stage(node_texts.dropDuplicates(["first_row"]).select("node", "text"))

    results = [_compare_within_blocks(members, node_texts, rule)]
    unresolved = _find_unresolved_buckets(results[-1])
    if not unresolved.isEmpty():
        results.append(
            _compare_within_blocks(
                _build_candidate_groups(unresolved, nodes), node_texts, rule
            )
        )
        unresolved = _find_unresolved_buckets(results[-1])
    if not unresolved.isEmpty():
        members = (
            unresolved.select("hub", "node", "root")
            .distinct()
            .join(nodes.select("node", "load"), "node")
        )
        results.append(_compare_across_blocks(stage(members), node_texts, rule))
    return reduce(
        DataFrame.union, (df.selectExpr("node AS a", "root AS b") for df in results)
    )


def _to_star_edges(edges: DataFrame) -> DataFrame:
    """Compress each bounded chunk of edges into stars, so the same connected components take fewer iterations."""

    def compress_paths(batches):
        for chunk in filled(batches, len, _LINKS_AT_ONCE):
            nodes, endpoints = np.unique(
                np.concatenate(pa.Table.from_batches(chunk).columns),
                return_inverse=True,
            )
            roots = np.arange(len(nodes))
            endpoints = endpoints.reshape(2, -1)
            while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
                np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                endpoints = roots[endpoints]
            yield {"a": nodes, "b": nodes[roots]}

    return map_batches(
        edges.coalesce(edges.count() // _LINKS_AT_ONCE + 1),
        compress_paths,
        "a long, b long",
    )


def _bloom_filter_texts(texts: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Filter texts to ``doc_ids`` with a bounded-size Bloom filter to avoid a shuffle. May return false positives."""
    num_words = min(doc_ids.count() // _IDS_PER_WORD + 1, _MAX_FILTER_WORDS)
    word = expr(f"pmod(xxhash64(doc_id), {num_words}) AS word")
    bit = expr("shiftleft(1L, hash(doc_id))")
    bloom_filter = doc_ids.groupBy(word).agg(bit_or(bit).alias("bits"))
    return (
        texts.select("*", word)
        .join(broadcast(bloom_filter), "word")
        .filter(bit.bitwiseAND(col("bits")) != 0)
    )


def _compare_within_blocks(
    members: DataFrame, node_texts: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Compare each group member with its hub and with the other members of its block."""
    block_members = stage(_split_groups_by_load(members, "block", "blocks", rule))
    hubs = (
        block_members.select("hub", "blocks")
        .distinct()
        .withColumn("block", _explode_range("blocks"))
    )
    hubs = left_join_lookup(
        hubs.withColumn("node", col("hub")), node_texts, "node", ["block"]
    )
    tiles = block_members.drop("load").join(node_texts, "node").unionByName(hubs)
    return stage(
        _compare(tiles.withColumn("is_visitor", lit(True)), ["hub", "block"], rule)
    )


def _find_unresolved_buckets(comparisons: DataFrame) -> DataFrame:
    """Return the prefix buckets whose nodes are not yet all connected, in the format of ``_find_shared_buckets``."""
    buckets = comparisons.select(
        "hub", "node", "root", explode("leading").alias("bucket")
    )
    aggregations = {
        "size": (F.sum, lit(1)),
        "one_root": (F.min, "root"),
        "other_root": (F.max, "root"),
    }
    return stage(
        with_group_totals(buckets, ["bucket"], ["node"], **aggregations)
        .filter(col("one_root") != col("other_root"))
        .select(
            "hub",
            "node",
            "root",
            "bucket",
            F.sum("size").over(Window.partitionBy("node")).alias("neighbours"),
        )
    )


def _compare_across_blocks(
    members: DataFrame, node_texts: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Compare each node that is not connected to its hub with all ``members`` of the same group."""
    candidates = stage(_split_groups_by_load(members, "block", "blocks", rule))
    unmatched = stage(
        _split_groups_by_load(
            candidates.filter(col("root") != col("hub")), "party", "parties", rule
        )
    )
    queries = unmatched.withColumn("block", _explode_range("blocks")).withColumn(
        "is_visitor", lit(True)
    )
    candidates = left_join_lookup(
        candidates, unmatched.select("hub", "parties").distinct(), "hub", ["node"]
    )
    candidates = candidates.withColumn("party", _explode_range("parties")).withColumn(
        "is_visitor", lit(False)
    )
    tiles = queries.unionByName(candidates).select(
        "hub", "block", "party", "node", "is_visitor"
    )
    return _compare(tiles.join(node_texts, "node"), ["hub", "block", "party"], rule)


def _split_groups_by_load(
    members: DataFrame, index_col: str, count_col: str, rule: NearDuplicateRule
) -> DataFrame:
    """Hash-partition each group into as many blocks as its load requires, adding block index and count columns."""
    return (
        with_group_totals(members, ["hub"], ["node"], **{count_col: (F.sum, "load")})
        .withColumn(count_col, ceil(col(count_col) / rule.block_shingles))
        .withColumn(index_col, pmod(xxhash64("node", lit(index_col)), count_col))
    )


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _compare(tiles: DataFrame, keys: list[str], rule: NearDuplicateRule) -> DataFrame:
    """Compare each tile's query nodes (``is_visitor``) with all its nodes, mapping each ``node`` to a ``root``.

    The root is a node in the same component, preferably the hub. Prefix keys (``leading``) are populated only if the
    tile contains the hub and the group has multiple blocks.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        hub = tile["hub"][0].as_py()
        tile = tile.take(
            np.lexsort([tile["node"].to_numpy(), tile["node"].to_numpy() != hub])
        )
        nodes = tile["node"].to_numpy()
        sets = build_shingle_sets(tile["text"].to_pylist(), rule.shingle_words)
        roots = nodes[
            _cluster_similar_sets(
                sets, tile["is_visitor"].to_numpy(), nodes[0] == hub, rule.threshold
            )
        ]
        needs_prefixes = nodes[0] == hub and tile["blocks"][0].as_py() > 1
        prefixes = (
            [prefix ^ hub for prefix in _iter_filter_prefixes(sets, rule.threshold)]
            if needs_prefixes
            else [None] * len(nodes)
        )
        result = pa.table(
            [np.full(len(nodes), hub), nodes, roots, prefixes], schema=pa_schema
        )
        return result.filter((nodes != hub) & (needs_prefixes | (roots != nodes)))

    schema = "hub long, node long, root long, leading array<long>"
    pa_schema = arrow_schema(schema)
    return tiles.groupBy(*keys).applyInArrow(compare_tile, schema)


def _iter_filter_prefixes(sets: WeightedSets, threshold: float) -> Iterator[np.ndarray]:
    """Yield each set's prefix: the elements that could be its first match with a similar set (Chaudhuri et al., 2006).

    Elements of the first set (the hub) sort last and are all mapped to the sentinel element 0.
    """
    in_hub = np.isin(sets.elements, sets.elements[sets.owners == 0])
    reverse_order = np.lexsort((~sets.elements, ~in_hub, sets.owners))
    for idx in np.split(reverse_order, np.cumsum(np.bincount(sets.owners))[:-1]):
        suffix_fraction = np.maximum(
            np.arange(1, len(idx) + 1) / len(idx),
            np.cumsum(sets.weights[idx]) / sets.weights[idx].sum(),
        )
        prefix = idx[suffix_fraction >= threshold - 2 * _ROUNDING]
        yield np.unique(np.where(in_hub[prefix], 0, sets.elements[prefix])).view(
            np.int64
        )


def _cluster_similar_sets(
    sets: WeightedSets, is_query: np.ndarray, first_is_hub: bool, threshold: float
) -> np.ndarray:
    """Merge query sets with their matches and return the smallest index in each set's connected component."""
    sizes = np.bincount(sets.owners)
    total_weights = np.bincount(sets.owners, sets.weights)
    _, shingles, doc_freqs = np.unique(
        sets.elements, return_inverse=True, return_counts=True
    )
    set_ids, weights = sets.owners, sets.weights

    def aggregate_by_set(
        mask: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.bincount(set_ids[mask], minlength=sets.count), np.bincount(
            set_ids[mask], values, sets.count
        )

    threshold -= _ROUNDING
    is_shared = doc_freqs[shingles] > 1
    shared_size, shared_weight = aggregate_by_set(is_shared, weights[is_shared])
    can_match = (shared_size >= threshold * sizes) | (
        shared_weight >= threshold * total_weights
    )
    set_ids, shingles, weights = (
        column[is_shared & can_match[set_ids]]
        for column in (set_ids, shingles, weights)
    )
    offsets = np.searchsorted(set_ids, np.arange(sets.count + 1))

    roots = np.arange(sets.count)
    pending = is_query & can_match
    query_weights = np.zeros(len(doc_freqs))
    for query in filter(pending.__getitem__, range(sets.count)):
        query_slice = slice(offsets[query], offsets[query + 1])
        query_weights[shingles[query_slice]] = weights[query_slice]
        min_weights = np.minimum(query_weights[shingles], weights)
        query_weights[shingles[query_slice]] = 0
        overlap_size, overlap_weight = aggregate_by_set(
            min_weights > 0, min_weights[min_weights > 0]
        )
        is_similar = (
            overlap_size >= threshold * (sizes + sizes[query] - overlap_size)
        ) | (
            overlap_weight
            >= threshold * (total_weights + total_weights[query] - overlap_weight)
        )
        is_similar[query] = True
        roots[np.isin(roots, roots[is_similar])] = roots[is_similar].min()
        if first_is_hub and query == 0:
            pending &= ~is_similar
    return roots
