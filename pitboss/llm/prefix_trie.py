"""Build a trie of conversation prefixes to measure the savings from a shared prefix cache.

1. Each turn is fingerprinted, so a conversation becomes a path of fingerprints. Very long paths are split into tiers.
2. Paths are sorted and split into prefix shards of bounded size, so a frequent prefix simply spans more shards.
3. Each shard builds a double-array trie over shard-local dense turn ids and traverses it to emit its nodes.
4. A node can span shards only if it is on the path of a *witness*: the shard's first or last conversation, or one
   that was split into tiers. These *upper* nodes are merged across shards. All other nodes are already *complete*.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    expr,
    lead,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from pitboss.llm.batches import map_batches, sanitize_text
from pitboss.llm.double_array import DoubleArrayTrie
from pitboss.llm.ordering import with_row_number
from pitboss.llm.ragged import to_binary_array, ragged_indices, lengths_to_offsets
from pitboss.session import stage

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)

_SUBTREE_TOTALS = ("n_leaves", "saved_tokens")
_KEY_BYTES = 16
_SHARD_NODES_SCHEMA = (
    "shard long, node binary, parent binary, witness long, tokens long, ends array<long>, "
    + ", ".join(f"{name} long" for name in NODE_COLUMNS)
)


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    ``nodes`` has one row per node, including the empty root at ``depth`` 0. It holds the key (``node``), the minimum
    member id (``conv_id``), the parent's minimum member id (``parent_conv_id``, null for the root), the member count
    (``n_convs``) and ``n_children``. ``n_leaves`` and ``saved_tokens`` are subtree totals that include the node
    itself; a node saves the tokens of its last turn for all members but one.

    ``ends`` lists the ``conv_ids`` that end at each ``node``, in ascending order. Long lists are split across rows
    with non-overlapping ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def fingerprint_turns(turns: DataFrame) -> DataFrame:
    """Compute each turn's 1-based ``depth``, ``digest`` and ``tokens``.

    Expects ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. ``tokens`` counts the code points
    in the full text. A null role or text is treated as empty. Null turn numbers sort first, and ties are broken by
    role and then text; only the texts of tied turns are shuffled. Duplicate rows count as separate turns. Rows with a
    null ``conv_id`` are dropped. Empty input yields empty output.
    """
    valid_turns = turns.filter(col("conv_id").isNotNull()).select(
        struct(col("conv_id").cast("long").alias("conv_id"), "turn").alias("place"),
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    duplicate_keys = stage(
        valid_turns.groupBy("place").count().filter(col("count") > 1)
    )
    content = concat_ws(":", length("role"), "role", "text")
    fingerprints = valid_turns.join(duplicate_keys, "place", "left").select(
        "place.*",
        when(col("count").isNotNull(), struct("role", "text")).alias("tie"),
        substring(unhex(sha2(content, 256)), 1, _KEY_BYTES).alias("digest"),
        length("text").alias("tokens"),
    )
    return with_row_number(
        fingerprints, "conv_id", ["turn", "tie"], ["digest", "tokens"], "depth"
    )


def build_prefix_trie(
    fingerprints: DataFrame,
    conversations: DataFrame | None = None,
    *,
    tier_turns: int = 1024,
    shard_paths: int = 8192,
) -> PrefixTrie:
    """Build the prefix trie from the output of ``fingerprint_turns``.

    ``conversations`` may supply additional ``conv_id`` values; a conversation with no turns belongs to the root and
    ends there. With no conversations, the trie has no nodes. ``tier_turns`` and ``shard_paths`` control tier and shard
    sizes and do not change the resulting trie.
    """

    def build_shards(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, shard_paths):
                yield _build_shard_nodes(batch.slice(start, shard_paths))

    conv_ids = fingerprints.filter(col("depth") == 1).select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(
            conversations.select(col("conv_id").cast("long")).dropna()
        ).distinct()
    paths = stage(_build_tier_paths(fingerprints, conv_ids, tier_turns))
    sorted_paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )
    shard_nodes = stage(map_batches(sorted_paths, build_shards, _SHARD_NODES_SCHEMA))

    visits = shard_nodes.filter(col("witness").isNotNull())
    upper_nodes = stage(_merge_upper_nodes(visits))
    upper_parents = (
        shard_nodes.filter(col("parent_conv_id").isNull())
        .select("shard", "parent")
        .distinct()
    )
    upper_parents = stage(
        upper_parents.join(
            upper_nodes.selectExpr("node AS parent", "conv_id AS above"), "parent"
        )
    )
    nodes = (
        shard_nodes.filter(col("witness").isNull())
        .unionByName(
            _with_subtree_totals(upper_nodes, visits, tier_turns),
            allowMissingColumns=True,
        )
        .join(upper_parents, ["shard", "parent"], "left")
        .withColumn("parent_conv_id", coalesce("parent_conv_id", "above"))
    )
    ends = shard_nodes.filter(F.size("ends") > 0).select(
        "node", col("ends").alias("conv_ids")
    )
    return PrefixTrie(nodes.select("node", *NODE_COLUMNS), ends)


def _build_tier_paths(
    fingerprints: DataFrame, conv_ids: DataFrame, tier_turns: int
) -> DataFrame:
    """Return one ``path`` per conversation and tier, with ``is_cut`` (multiple tiers) and ``is_last`` (final tier).

    Each step is a pair of hashes of a turn and its depth, and a node's key is the XOR of the steps leading to it.
    A single synthetic step at the start of a path can therefore represent all earlier tiers.
    """
    roots = conv_ids.withColumns(
        {"depth": lit(0), "digest": lit(b""), "tokens": lit(0)}
    )
    steps = fingerprints.select(*roots.columns).unionByName(roots)
    steps = steps.withColumns(
        {"high": xxhash64("depth", "digest"), "low": xxhash64("digest", "depth")}
    )
    tiers = steps.groupBy("conv_id", expr(f"depth div {tier_turns} AS tier")).agg(
        sort_array(collect_list(struct("depth", "high", "low", "tokens"))).alias(
            "steps"
        ),
        *(bit_xor(name).alias(name) for name in ("high", "low")),
    )
    window = Window.partitionBy("conv_id").orderBy("tier")
    prefix_hashes = (
        bit_xor(name).over(window).bitwiseXOR(col(name)).alias(name)
        for name in ("high", "low")
    )
    prefix_step = struct(
        (col("tier") * tier_turns - 1).alias("depth"),
        *prefix_hashes,
        lit(0).alias("tokens"),
    )
    is_last = lead("tier").over(window).isNull()
    return tiers.select(
        "conv_id",
        concat(array(prefix_step), "steps").alias("path"),
        is_last.alias("is_last"),
        (~is_last | (col("tier") > 0)).alias("is_cut"),
    )


def _keys(hash_pairs: np.ndarray) -> pa.Array:
    return to_binary_array(
        np.ascontiguousarray(hash_pairs), np.arange(len(hash_pairs) + 1) * _KEY_BYTES
    )


def _assign_dense_ids(hashes: np.ndarray, level_order: np.ndarray) -> np.ndarray:
    """Dictionary-encode steps in level order, so most siblings get adjacent ids and are easy to pack."""
    ids = np.empty(len(hashes), np.int64)
    ids[level_order] = _keys(hashes[level_order]).dictionary_encode().indices
    return ids


def _build_shard_nodes(shard: pa.RecordBatch) -> dict:
    """Return one row per complete node and one row per witness visit to an upper node.

    Only a node's first visit carries the shard's partial aggregates: the local member count and the totals of its
    complete children.
    """
    conv_ids = shard["conv_id"].to_numpy()
    lengths = shard["path"].value_lengths().to_numpy()
    depths, *halves, tokens = (
        field.to_numpy() for field in shard["path"].flatten().flatten()
    )
    hashes, offsets, (path_ids, levels) = (
        np.column_stack(halves),
        lengths_to_offsets(lengths),
        ragged_indices(lengths),
    )
    symbols = _assign_dense_ids(hashes, np.argsort(levels, kind="stable"))
    trie = DoubleArrayTrie(symbols, offsets)
    states = trie.traverse(symbols, offsets)
    size = len(trie.check)

    is_witness = np.array(shard["is_cut"])
    is_witness[[0, -1]] = True
    on_witness_path = is_witness[path_ids]
    is_upper = np.bincount(states[on_witness_path], minlength=size) > 0
    min_conv_ids = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(min_conv_ids, states, conv_ids[path_ids])

    visits = np.lexsort((~on_witness_path, states))
    is_first = np.diff(states[visits], prepend=-1) != 0
    should_emit = (is_first | on_witness_path[visits]) & (levels[visits] > 0)
    visits, is_first = visits[should_emit], is_first[should_emit]
    complete = visits[~on_witness_path[visits]]
    totals = _totals(
        trie,
        np.bincount(states, minlength=size),
        states[complete],
        levels[complete],
        tokens[complete],
    )

    final_paths = np.flatnonzero(shard["is_last"])
    end_states = states[offsets[final_paths + 1] - 1]
    nodes = states[visits]
    end_offsets = lengths_to_offsets(
        np.bincount(end_states, minlength=size)[nodes] * is_first
    ).astype(np.int32)
    keys = np.bitwise_xor.accumulate(hashes)
    keys ^= (keys ^ hashes)[offsets[path_ids]]
    return {
        "shard": np.full(len(visits), conv_ids[0]),
        "node": _keys(keys[visits]),
        "parent": _keys(keys[visits - 1]),
        "witness": pa.array(conv_ids[path_ids[visits]], mask=~on_witness_path[visits]),
        "tokens": tokens[visits],
        "ends": pa.ListArray.from_arrays(
            end_offsets, conv_ids[final_paths[np.argsort(end_states, kind="stable")]]
        ),
        "conv_id": min_conv_ids[nodes],
        "depth": depths[visits],
        "parent_conv_id": pa.array(
            min_conv_ids[trie.check[nodes]], mask=is_upper[trie.check[nodes]]
        ),
        **{name: values[nodes] * is_first for name, values in totals.items()},
    }


def _totals(
    trie: DoubleArrayTrie,
    n_convs: np.ndarray,
    complete: np.ndarray,
    levels: np.ndarray,
    tokens: np.ndarray,
) -> dict[str, np.ndarray]:
    """Compute per-state aggregates by rolling up only ``complete`` states. ``trie.check`` maps child to parent."""
    n_children = np.bincount(trie.check[complete], minlength=len(n_convs))
    n_leaves, saved_tokens = np.zeros((2, len(n_convs)), np.int64)
    n_leaves[complete], saved_tokens[complete] = (
        n_children[complete] == 0,
        (n_convs[complete] - 1) * tokens,
    )
    deepest_first = np.argsort(-levels)
    for level_states in np.split(
        complete[deepest_first], np.flatnonzero(np.diff(levels[deepest_first])) + 1
    ):
        for total in (n_leaves, saved_tokens):
            np.add.at(total, trie.check[level_states], total[level_states])
    return {
        "n_convs": n_convs,
        "n_children": n_children,
        "n_leaves": n_leaves,
        "saved_tokens": saved_tokens,
    }


def _merge_upper_nodes(visits: DataFrame) -> DataFrame:
    """Merge witness visits into one row per upper node. Subtree totals do not yet include upper children."""
    merged = visits.groupBy("node", "parent", "depth", "tokens").agg(
        *(F.min(name).alias(name) for name in ("conv_id", "witness", "shard")),
        *(
            F.sum(name).alias(name)
            for name in ("n_convs", "n_children", *_SUBTREE_TOTALS)
        ),
    )
    upper_child_counts = merged.groupBy(col("parent").alias("node")).count()
    return (
        merged.join(upper_child_counts, "node", "left")
        .withColumn("n_children", col("n_children") + zeroifnull("count"))
        .withColumn("n_leaves", expr("n_leaves + int(n_children = 0)"))
        .withColumn("saved_tokens", expr("saved_tokens + (n_convs - 1) * tokens"))
        .drop("count")
    )


def _with_subtree_totals(
    upper_nodes: DataFrame, visits: DataFrame, tier_turns: int
) -> DataFrame:
    """Compute subtree totals for upper nodes at any depth, without iterating over levels.

    Each node's contribution is assigned to one of its witnesses. That witness passes through all the node's ancestors,
    so a subtree's total is the sum of the contributions assigned to its root's witnesses at that depth or deeper.
    """
    contributions = (
        visits.selectExpr("node", "witness", "depth", f"depth div {tier_turns} AS tier")
        .join(
            upper_nodes.select("node", "witness", *_SUBTREE_TOTALS),
            ["node", "witness"],
            "left",
        )
        .fillna(0, list(_SUBTREE_TOTALS))
    )
    tier_window = Window.partitionBy("witness").orderBy(desc("tier"))
    depth_window = Window.partitionBy("witness", "tier").orderBy(desc("depth"))
    later_tier_totals = contributions.groupBy("witness", "tier").agg(
        *(
            (F.sum(F.sum(name)).over(tier_window) - F.sum(name)).alias(f"later_{name}")
            for name in _SUBTREE_TOTALS
        )
    )
    totals = (
        contributions.join(later_tier_totals, ["witness", "tier"])
        .withColumns(
            {
                name: F.sum(name).over(depth_window) + col(f"later_{name}")
                for name in _SUBTREE_TOTALS
            }
        )
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in _SUBTREE_TOTALS))
    )
    return upper_nodes.drop(*_SUBTREE_TOTALS).join(totals, "node")
