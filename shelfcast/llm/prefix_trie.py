"""Build a prefix trie over conversation turns and count the tokens saved by prefix sharing.

Conversations are sorted by their turns and range-partitioned into shards of a fixed number of turns. This avoids
skew even if a third of them share a system prompt or are identical. In sorted order, each conversation opens the
nodes it does not share with the previous one, which encodes the shard's trie as balanced parentheses. Subtrees
are then ranges, and their metrics are differences of ranks and of cumulative sums (see ``parentheses``).

Only nodes on the boundary path (``spine``) between two shards belong to both. Each shard therefore starts with a
replica of the previous shard's last path (``is_guest``). The replica contributes no members or new nodes, so the
partial counts of boundary nodes can be summed across shards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.parentheses import BlockMinima, BalancedParentheses
from shelfcast.llm.support.batches import counts_to_offsets, enumerate_runs
from shelfcast.llm.support.corpus import WHITE_SPACE, sanitize_text
from shelfcast.llm.support.ordering import with_position
from shelfcast.session import register_pickle_by_value
from shelfcast.sources.scratch import Workspace, materialize

SHARD_TURNS = 2**15
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NUMERIC_COLUMNS = (
    "shard",
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_tokens",
    "max_depth",
    *_SUM_COLUMNS,
)
_PARTIAL_NODE_SCHEMA = (
    ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS)
    + ", spine binary, parent_spine binary, members array<long>"
)


@dataclass(frozen=True)
class PrefixTrie:
    """Trie of conversation prefixes. A node is keyed by its ``depth`` and the smallest ``conv_id`` with its prefix.

    ``nodes`` also has ``parent_conv_id`` (null for the root), ``n_tokens`` (in the node's last turn), ``n_convs``
    (conversations with the prefix) and ``n_children``. Its subtree metrics include the node itself: ``n_leaves``,
    ``max_depth`` and ``saved_tokens`` (tokens saved by processing each shared turn only once).

    ``endings`` lists, per ``conv_id`` and ``depth``, the conversations that end at that node and are therefore
    duplicates. Their ids are split across rows into sorted, size-bounded ``members`` arrays with disjoint ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
) -> PrefixTrie:
    """Build the trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``. Each word counts as one token.

    Turns are compared by a 128-bit hash of their role and full text, with nulls treated as empty. A null ``turn``
    sorts first, and ties are broken by hash so the order is consistent across conversations. Every row is a turn,
    including duplicates, and rows with a null ``conv_id`` are dropped. ``conversations`` may supply extra ids;
    those without turns belong only to the root. Other columns are ignored, and there is no root if there are no
    conversations. Text is never shuffled; each conversation becomes one row of about 40 bytes per turn.
    """
    with Workspace(turns.sparkSession) as workspace:
        paths_df = with_position(
            workspace,
            workspace.stage(_paths(turns, conversations)),
            ["path", "conv_id"],
            F.size("path"),
        )
        start_shard, end_shard = (
            F.expr(f"({offset_expr}) div {shard_turns}")
            for offset_expr in ("position", "position + size(path)")
        )
        sharded_df = paths_df.withColumn(
            "shard", F.explode(F.array_distinct(F.array(start_shard, end_shard)))
        )
        register_pickle_by_value()
        shard_groups = sharded_df.withColumn(
            "is_guest", F.col("shard") != start_shard
        ).groupBy("shard")
        partial_nodes_df = materialize(
            shard_groups.applyInArrow(_build_shard_nodes, _PARTIAL_NODE_SCHEMA)
        )
    boundary_df = partial_nodes_df.filter(F.isnotnull("spine"))
    merged_df = boundary_df.groupBy("spine", "parent_spine", "depth", "n_tokens").agg(
        *(F.min(name).alias(name) for name in ("shard", "conv_id")),
        F.max("max_depth").alias("max_depth"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
    # Most nodes may be children of the root. Include the shard in the join key so that parent is not a hot key.
    id_lookup_df = boundary_df.select("shard", "spine").join(
        merged_df.select("spine", F.col("conv_id").alias("name")), "spine"
    )
    local_nodes_df = partial_nodes_df.filter(F.isnull("spine")).drop("members")
    nodes_df = local_nodes_df.unionByName(merged_df, allowMissingColumns=True).join(
        id_lookup_df.withColumnRenamed("spine", "parent_spine").hint("merge"),
        ["shard", "parent_spine"],
        "left",
    )
    parent_conv_id = F.when(
        F.col("depth") > 0, F.coalesce("name", "parent_conv_id")
    ).alias("parent_conv_id")
    endings_df = partial_nodes_df.filter(F.size("members") > 0).join(
        id_lookup_df.hint("merge"), ["shard", "spine"], "left"
    )
    return PrefixTrie(
        nodes_df.select(
            "conv_id", "depth", parent_conv_id, *_SUM_COLUMNS, "n_tokens", "max_depth"
        ),
        endings_df.select(
            F.coalesce("name", "conv_id").alias("conv_id"), "depth", "members"
        ),
    )


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Build each conversation's ``path``: a root step followed by the hash and token count of each turn."""
    conv_id = F.col("conv_id").cast("long")
    steps_df = turns.select(
        conv_id, "turn", sanitize_text("role"), sanitize_text()
    ).select(
        "conv_id",
        F.struct(
            "turn",
            F.struct(
                *(
                    F.xxhash64(F.lit(hash_field), "role", "text").alias(hash_field)
                    for hash_field in ("high", "low")
                ),
                F.regexp_count("text", F.lit(f"[^{WHITE_SPACE}]+"))
                .cast("long")
                .alias("tokens"),
            ).alias("step"),
        ).alias("ordered"),
    )
    if conversations is not None:
        steps_df = steps_df.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    root = F.struct(
        *(F.lit(0).cast("long").alias(name) for name in ("high", "low", "tokens"))
    )
    path = F.concat(F.array(root), F.sort_array(F.collect_list("ordered"))["step"])
    return steps_df.dropna(subset="conv_id").groupBy("conv_id").agg(path.alias("path"))


def _build_shard_nodes(shard: pa.Table) -> pa.Table:
    """Return the nodes on the paths of one shard's own conversations, with that shard's partial metrics."""
    shard = shard.sort_by("position")
    paths = shard["path"].combine_chunks()
    is_member = ~shard["is_guest"].to_numpy()
    steps, open_counts, tree = _encode_trie(paths)
    conv_ids = shard["conv_id"].to_numpy()[is_member]
    terminal_nodes = np.cumsum(open_counts)[is_member] - 1
    nodes = np.arange(len(steps))
    subtree_ends = tree.subtree_ends()
    parents = tree.parents()
    is_new_node = nodes >= open_counts[~is_member].sum()
    conv_offsets = counts_to_offsets(np.bincount(terminal_nodes, minlength=len(nodes)))
    n_convs = conv_offsets[subtree_ends] - conv_offsets[nodes]
    min_conv_ids = BlockMinima(conv_ids).lowest(
        conv_offsets[nodes], conv_offsets[subtree_ends]
    )
    cumulative_savings = counts_to_offsets((n_convs - is_new_node) * steps[:, 2])
    boundary_hashes, parent_hashes = np.full((2, len(nodes)), None)
    for node in np.flatnonzero(~is_new_node | (subtree_ends == len(nodes))):
        boundary_hashes[node] = xxhash.xxh3_128_digest(
            (boundary_hashes[parents[node]] or b"") + steps[node].tobytes()
        )
    parent_hashes[1:] = boundary_hashes[parents[1:]]
    columns = {
        "shard": np.full(len(nodes), shard["shard"][0].as_py()),
        "conv_id": min_conv_ids,
        "depth": tree.depths,
        "parent_conv_id": min_conv_ids[parents],
        "n_tokens": steps[:, 2],
        "max_depth": tree.deepest(),
        "n_convs": n_convs,
        "n_children": np.bincount(
            parents[is_new_node & (nodes > 0)], minlength=len(nodes)
        ),
        "n_leaves": tree.leaves() - ~is_new_node,
        "saved_tokens": cumulative_savings[subtree_ends] - cumulative_savings[nodes],
        "spine": pa.array(boundary_hashes, pa.binary()),
        "parent_spine": pa.array(parent_hashes, pa.binary()),
        "members": pa.ListArray.from_arrays(conv_offsets, conv_ids),
    }
    return pa.table(columns).filter(n_convs > 0)


def _encode_trie(
    paths: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, BalancedParentheses]:
    """Encode sorted paths as a trie. Return each node's incoming step, each path's new node count, and the tree."""
    steps = np.column_stack(paths.flatten().flatten())
    lengths = paths.value_lengths().to_numpy()
    path_idx, depths = enumerate_runs(lengths)
    prev_lengths = np.append(0, lengths[:-1])[path_idx]
    matches_prev = (depths < prev_lengths) & (
        steps == steps[np.arange(len(steps)) - prev_lengths]
    ).all(axis=1)
    common_prefix_lengths = np.minimum.reduceat(
        np.where(matches_prev, lengths[path_idx], depths),
        counts_to_offsets(lengths)[:-1],
    )
    open_counts = lengths - common_prefix_lengths
    close_counts = lengths - np.append(common_prefix_lengths[1:], 0)
    bits = np.repeat(
        np.tile([True, False], len(paths)),
        np.column_stack([open_counts, close_counts]).ravel(),
    )
    return (
        steps[depths >= common_prefix_lengths[path_idx]],
        open_counts,
        BalancedParentheses(bits),
    )
