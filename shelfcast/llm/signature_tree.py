"""Exact Jaccard similarity self-join using dual traversal of a signature tree.

Each leaf is a set, ordered so that likely matches are adjacent. A node stores the bitwise OR of its
descendants' token bitmaps and the range of their sizes. The overlap between sets under two nodes is bounded by
the intersection of the nodes' bitmaps and by the largest set under each. If that bound is too low for their
smallest sets to reach the similarity threshold, the node pair and all its descendant pairs are pruned.

The upper levels are DataFrames, traversed level by level. Each remaining pair of size-bounded subtrees is
processed within a single task. Every token has a dedicated bit, so bitmaps never saturate and the bound is
exact at the leaves.

A *member* row has ``doc_id``, ``n_shingles``, ``bits`` (the sorted bit indices of tokens shared with other sets),
``n_prefix`` (the prefix filter length: matching sets must share a token in their prefixes), ``block`` (a blocking
key shared with all its matches), ``hub`` (a key shared with likely matches) and ``label``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.broadcasts import broadcast_if_small
from shelfcast.llm.support.ordering import with_position
from shelfcast.session import register_pickle_by_value, task_count
from shelfcast.sources.scratch import Workspace

# Maximum sets and tokens per subtree. The token limit excludes the subtree's last set.
SUBTREE_SETS = 256
SUBTREE_TOKENS = 2**17
# Upper-level nodes have a fan-out of 2**FAN_BITS.
FAN_BITS = 4
PAIR = ["left", "right"]


def can_link(overlap, left_size, right_size, percent: int):
    """Return whether sets sharing ``overlap`` tokens reach ``percent`` similarity. Accepts numbers or Columns."""
    return 100 * overlap >= percent * (left_size + right_size - overlap)


def assign_subtrees(
    workspace: Workspace, members: DataFrame, sort_cols: list[str]
) -> DataFrame:
    """Assign each member a ``subtree`` id, ordering by block and then ``sort_cols``, and stage the result."""
    weight = F.greatest(F.size("bits"), F.lit(SUBTREE_TOKENS // SUBTREE_SETS))
    leaves = members.select(
        "doc_id",
        "block",
        *sort_cols,
        F.least(weight, F.lit(SUBTREE_TOKENS)).alias("weight"),
    )
    positioned = with_position(
        workspace, leaves, ["block", *sort_cols, "doc_id"], F.col("weight")
    )
    subtrees = positioned.select(
        "doc_id", "position", F.expr(f"position div {SUBTREE_TOKENS}").alias("subtree")
    )
    return workspace.stage(members.join(subtrees, "doc_id"))


def adjacent_subtree_pairs(tree: DataFrame) -> DataFrame:
    """Pair each subtree with itself, and with the next subtree if a block spans both."""
    left = F.col("left")
    bounds = (
        tree.groupBy("subtree")
        .agg(F.min("block"), F.max("block"))
        .toDF("left", "first", "last")
    )
    next_bounds = bounds.select(left - 1, "first", left).toDF("left", "last", "right")
    return bounds.select(left, left.alias("right")).union(
        bounds.join(next_bounds, ["left", "last"]).select(*PAIR)
    )


def candidate_subtree_pairs(
    workspace: Workspace, tree: DataFrame, percent: int
) -> DataFrame:
    """Traverse the upper levels and return the subtree pairs that may contain an edge between different labels."""
    height = max(tree.agg(F.zeroifnull(F.max("subtree"))).first()[0].bit_length(), 1)
    pairs = workspace.spark.range(1).select(*(F.col("id").alias(side) for side in PAIR))
    shifts = range(0, height, FAN_BITS)
    for shift, bitmaps in zip(
        reversed(shifts), reversed(_build_bitmap_levels(workspace, tree, len(shifts)))
    ):
        for side in PAIR:
            first_child = F.shiftleft(side, FAN_BITS)
            pairs = pairs.withColumn(
                side, F.explode(F.sequence(first_child, first_child + 2**FAN_BITS - 1))
            )
        level = tree.withColumn("node", F.shiftright("subtree", shift))
        candidates = workspace.stage(
            _prune_by_ranges(
                pairs.filter(F.col("left") <= F.col("right")), level, percent
            )
        )
        pairs = workspace.stage(_prune_by_bitmaps(candidates, bitmaps, percent))
    return pairs


def _build_bitmap_levels(
    workspace: Workspace, tree: DataFrame, n_levels: int
) -> list[DataFrame]:
    """Build ``n_levels`` levels of bitmaps from the subtrees up, each the bitwise OR of the level below.

    Each ``node`` has one row per non-zero 64-bit ``word`` of its ``bits`` and ``prefix`` bitmaps, so no task
    has to hold a full bitmap.
    """

    def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
        return bitmaps.groupBy("node", "word").agg(
            *(F.bit_or(name).alias(name) for name in ("bits", "prefix"))
        )

    tokens = tree.select(
        "subtree", "n_prefix", F.posexplode("bits").alias("place", "bit")
    )
    mask = F.expr("shiftleft(1L, int(bit & 63))")
    prefix_mask = F.when(F.col("place") < F.col("n_prefix"), mask).otherwise(0)
    leaves = tokens.select("subtree", F.shiftright("bit", 6), mask, prefix_mask).toDF(
        "node", "word", "bits", "prefix"
    )
    levels = [merge_bitmaps(leaves)]
    while len(levels) < n_levels:
        levels[-1] = workspace.stage(levels[-1])
        levels.append(
            merge_bitmaps(levels[-1].withColumn("node", F.shiftright("node", FAN_BITS)))
        )
    return levels


def _prune_by_ranges(pairs: DataFrame, level: DataFrame, percent: int) -> DataFrame:
    def agg_range(name: str, low: Column | str, high: Column | str) -> Column:
        return F.struct(F.min(low).alias("low"), F.max(high).alias("high")).alias(name)

    ranges = F.struct(
        agg_range("size", "n_shingles", F.size("bits")),
        *(agg_range(name, name, name) for name in ("block", "label")),
    )
    nodes = level.groupBy("node").agg(ranges)
    pairs = pairs.join(nodes.toDF("left", "a"), "left").join(
        nodes.toDF("right", "b"), "right"
    )
    blocks_overlap = F.col("a.block.high") >= F.col("b.block.low")
    labels_differ = F.least("a.label.low", "b.label.low") < F.greatest(
        "a.label.high", "b.label.high"
    )
    min_sizes = F.col("a.size.low").alias("left_size"), F.col("b.size.low").alias(
        "right_size"
    )
    may_match = can_link(
        F.least("a.size.high", "b.size.high").cast("long"), *min_sizes, percent
    )
    return pairs.filter(blocks_overlap & labels_differ & may_match).select(
        *PAIR, *min_sizes
    )


def _prune_by_bitmaps(pairs: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    left, right = (
        bitmaps.toDF(side, "word", f"{side}_bits", f"{side}_prefix") for side in PAIR
    )
    joined = left.join(broadcast_if_small(pairs), "left").join(
        right.hint("merge"), ["right", "word"]
    )
    overlaps = joined.groupBy(*pairs.columns).agg(
        *(
            F.sum(F.expr(f"bit_count(left_{name} & right_{name})")).alias(name)
            for name in ("bits", "prefix")
        )
    )
    may_match = can_link(
        F.col("bits"), F.col("left_size"), F.col("right_size"), percent
    )
    return overlaps.filter(may_match & (F.col("prefix") > 0)).select(*PAIR)


def find_similarity_edges(
    tree: DataFrame, pairs: DataFrame, percent: int, spanning: bool
) -> DataFrame:
    """Traverse subtree pairs and return the labels ``a`` and ``b`` of matching sets and their ``jaccard`` similarity.

    With ``spanning``, skip edges between already connected labels and prune node pairs that contain only such
    edges. The cost of a near-duplicate cluster is then roughly linear in its size, and ``jaccard`` is null.
    """

    def traverse(members: pa.Table) -> pa.Table:
        edges = list(
            _DualTraversal(percent, spanning).links(
                *_build_subtrees(members.sort_by("position"), percent)
            )
        )
        schema = pa.schema({"a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64()})
        return pa.table(
            [[edge[field] for edge in edges] for field in range(3)], schema=schema
        )

    register_pickle_by_value()
    pair_subtrees = pairs.withColumn(
        "subtree", F.explode(F.array_distinct(F.array(*PAIR)))
    )
    pair_members = tree.select(
        "subtree", "position", "label", "n_shingles", "bits"
    ).join(pair_subtrees, "subtree")
    by_pair = pair_members.repartition(task_count(tree.sparkSession), *PAIR).groupBy(
        *PAIR
    )
    return by_pair.applyInArrow(traverse, "a long, b long, jaccard double")


@dataclass(slots=True)
class _Node:
    """Signature tree node.

    ``largest`` counts only tokens in the bitmap. ``label`` is set once all descendant sets are connected.
    """

    bitmap: int
    smallest: int
    largest: int
    sets: int
    label: int | None = None
    children: tuple = ()


def _build_subtrees(
    members: pa.Table, percent: int
) -> tuple[_Node | None, _Node | None]:
    """Build both subtrees of a pair and return their roots. A self-pair returns the same root twice.

    Bitmaps include only tokens that can contribute to a match.
    """
    bits = members["bits"].combine_chunks()
    set_idx = bits.value_parent_indices().to_numpy()
    subtree = members["subtree"].to_numpy()
    _, codes, doc_freq = np.unique(
        bits.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    on_right = subtree != subtree[0]
    right_doc_freq = np.bincount(codes, on_right[set_idx])
    is_shared = (
        (right_doc_freq > 0) & (right_doc_freq < doc_freq)
        if on_right.any()
        else doc_freq > 1
    )
    mask = is_shared[codes]
    bit_ids = np.split(
        (np.cumsum(is_shared) - 1)[codes[mask]],
        np.searchsorted(set_idx[mask], range(1, len(members))),
    )
    leaves = ([], [])
    sizes = members["n_shingles"].to_pylist()
    labels = members["label"].to_pylist()
    for member_bits, is_right, size, label in zip(
        bit_ids, on_right.tolist(), sizes, labels
    ):
        if 100 * len(member_bits) >= percent * size:
            bitmap = int.from_bytes(
                np.packbits(np.bincount(member_bits) > 0, bitorder="little"), "little"
            )
            leaves[is_right].append(_Node(bitmap, size, len(member_bits), 1, label))
    left = _build_tree(leaves[0])
    return left, _build_tree(leaves[1]) if on_right.any() else left


def _build_tree(leaves: list[_Node]) -> _Node | None:
    if len(leaves) < 2:
        return leaves[0] if leaves else None
    a = _build_tree(leaves[: len(leaves) // 2])
    b = _build_tree(leaves[len(leaves) // 2 :])
    size_range = min(a.smallest, b.smallest), max(a.largest, b.largest)
    return _Node(
        a.bitmap | b.bitmap,
        *size_range,
        len(leaves),
        a.label if a.label == b.label else None,
        (a, b),
    )


class _DualTraversal:
    def __init__(self, percent: int, spanning: bool):
        self.percent, self.spanning = percent, spanning
        self.merged_into: dict[int, int] = {}

    def links(
        self, left: _Node | None, right: _Node | None
    ) -> Iterator[tuple[int, int, float]]:
        stack = [(left, right)] if left and right else []
        while stack:
            a, b = stack.pop()
            if a is b:
                if a.children:
                    stack += [a.children, *((child, child) for child in a.children)]
            elif overlap := self._possible_overlap(a, b):
                if a.children or b.children:
                    larger, smaller = (a, b) if a.sets >= b.sets else (b, a)
                    stack += [(child, smaller) for child in larger.children]
                elif self.spanning:
                    low, high = sorted((self._root(a.label), self._root(b.label)))
                    self.merged_into[high] = low
                else:
                    yield *sorted((a.label, b.label)), overlap / (
                        a.smallest + b.smallest - overlap
                    )
        # Emit each component as a star graph, which is fastest to merge with the edges from other tasks.
        yield from ((self._root(label), label, None) for label in self.merged_into)

    def _possible_overlap(self, a: _Node, b: _Node) -> int:
        """Return an upper bound on the overlap between sets under two nodes, or 0 if the pair can be pruned."""
        max_overlap = min(a.largest, b.largest)
        if not can_link(max_overlap, a.smallest, b.smallest, self.percent):
            return 0
        if (component := self._group(a)) == self._group(b) and component is not None:
            return 0
        max_overlap = min(max_overlap, (a.bitmap & b.bitmap).bit_count())
        return (
            max_overlap
            if can_link(max_overlap, a.smallest, b.smallest, self.percent)
            else 0
        )

    def _group(self, node: _Node) -> int | None:
        """Return the component label of the sets under a node, or None unless all are known to be connected."""
        if node.label is None:
            left, right = node.children
            if (
                left.label is None
                or right.label is None
                or self._root(left.label) != self._root(right.label)
            ):
                return None
            node.label = left.label
        return self._root(node.label)

    def _root(self, label: int) -> int:
        root = label
        while root in self.merged_into:
            root = self.merged_into[root]
        if root != label:
            self.merged_into[label] = root
        return root
