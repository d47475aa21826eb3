"""Suffix array and longest common prefix (LCP) construction by prefix doubling, using only DataFrame operations.

The input has one row per symbol: ``doc_id``, ``place`` (its offset), ``name`` (a non-negative symbol id) and
``room`` (the length of the suffix starting there). A document may contain several sequences, each at
consecutive offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.support.ordering import assign_ordered_key_ids, with_position
from shelfcast.llm.support.skew import HotKeys, group_size, join_back
from shelfcast.sources.scratch import Workspace

ADDRESS = ["doc_id", "place"]
_HALVES = ["rank", "next_rank"]
_END = -1
# The suffix data is small relative to the text that sets the partition count, so it needs fewer tasks and files.
SUFFIXES_PER_TASK = 25_000
# Fan-out of the tree over the array (about 16 KB per node), and the maximum nodes in a level that is broadcast.
FAN = 256
_BROADCAST_NODES = 1024


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array in which identical suffixes share one entry, so duplicate sequences add no entries.

    ``suffixes`` has the ``doc_id``, ``place``, ``room`` and ``rank`` of every suffix. ``entries`` has one row per
    ``rank``: its lexicographic ``position``, the count (``size``) and length (``room``) of its suffixes,
    the ``doc_id`` and ``place`` of the earliest occurrence, and the ``lcp`` with the previous entry.
    """

    suffixes: DataFrame
    entries: DataFrame


def build_suffix_array(workspace: Workspace, symbols: DataFrame) -> SuffixArray:
    """Sort all suffixes in O(log L) iterations, where L is the longest common prefix of any two distinct suffixes."""
    levels = _prefix_doubling_ranks(workspace, symbols)
    suffixes = levels[-1].drop("next_rank")
    distinct = suffixes.groupBy("rank", "room").agg(
        F.min(F.struct(*ADDRESS)).alias("first"), group_size()
    )
    entries = workspace.stage(
        with_position(
            workspace, distinct.select("rank", "room", "size", "first.*"), ["rank"]
        )
    )
    lcp_df = _compute_lcp(workspace, entries, levels[:-1])
    return SuffixArray(
        suffixes,
        workspace.stage(entries.join(lcp_df, "position", "left").fillna({"lcp": 0})),
    )


def _prefix_doubling_ranks(workspace: Workspace, symbols: DataFrame) -> list[DataFrame]:
    """Return levels where level k ranks suffixes by their first 2**k symbols. Only equal suffixes tie in the last."""
    levels = []
    num_ranks = None
    num_tasks = symbols.count() // SUFFIXES_PER_TASK + 2
    while True:
        step = 2 ** len(levels)
        lead_rank = F.lead("name", step).over(
            Window.partitionBy("doc_id").orderBy("place")
        )
        next_rank = (
            F.when(F.col("room") > step, lead_rank).otherwise(_END).alias("next_rank")
        )
        ranks = symbols.select(*ADDRESS, "room", F.col("name").alias("rank"), next_rank)
        levels.append(workspace.stage(ranks.coalesce(num_tasks)))
        pair_ids = assign_ordered_key_ids(
            workspace, levels[-1], _HALVES, tasks=num_tasks
        )
        prev_num_ranks = num_ranks
        num_ranks = pair_ids.count()
        # Converged: if doubling the prefix length breaks no ties, longer prefixes will not either.
        if num_ranks == prev_num_ranks:
            return levels
        symbols = join_back(levels[-1], pair_ids, _HALVES)


def _compute_lcp(
    workspace: Workspace, entries: DataFrame, levels: list[DataFrame]
) -> DataFrame:
    """Compute the ``lcp`` of every entry except the first by summing the powers of two at which the ranks match.

    Levels are visited in descending order. An adjacent pair is only included once both its suffixes are at least
    as long as the level's prefix length.
    """
    suffix = F.struct(*ADDRESS, "room")
    max_lcp = F.least("own.room", "previous.room")
    previous = entries.select(
        (F.col("position") + 1).alias("position"), suffix.alias("previous")
    )
    current = entries.select("position", suffix.alias("own"))
    pending = workspace.stage(current.join(previous, "position")).withColumn(
        "lcp", F.lit(0)
    )
    pairs = pending.limit(0)
    for level, ranks in reversed(list(enumerate(levels))):
        step = 2**level
        pairs = pairs.union(pending.filter(max_lcp >= step))
        pending = pending.filter(max_lcp < step)
        for side in ("own", "previous"):
            join_keys = {
                "doc_id": F.col(f"{side}.doc_id"),
                "place": F.col(f"{side}.place") + F.col("lcp"),
            }
            side_ranks = ranks.filter(F.col("room") >= step).select(
                *ADDRESS, F.col("rank").alias(f"{side}_rank")
            )
            pairs = pairs.withColumns(join_keys).join(side_ranks, ADDRESS, "left")
        new_lcp = F.col("lcp") + step
        is_match = (F.col("own_rank") == F.col("previous_rank")) & (new_lcp <= max_lcp)
        pairs = pairs.select(
            "position",
            "own",
            "previous",
            F.when(is_match, new_lcp).otherwise(F.col("lcp")).alias("lcp"),
        )
    return pairs.select("position", "lcp")


def longest_previous_factors(
    workspace: Workspace, suffix_array: SuffixArray
) -> DataFrame:
    """Return the ``length`` of each suffix's longest prefix that also starts at an earlier address, or 0 if none.

    This is the depth of the deepest LCP interval containing both the suffix and an earlier one, which equals the
    minimum ``lcp`` between it and the nearest earlier entry to its left or right. These entries are found with a
    range-minimum tree over address and ``lcp``: ascend until a node contains an earlier address, then descend into it.
    """
    address = F.struct(*ADDRESS)
    # Interleave the values: entries at odd indexes, and the lcp of two adjacent entries at the even index between.
    items = suffix_array.entries.select(
        "position", "lcp", address.alias("first")
    ).selectExpr(
        "stack(2, 2 * position, NULL, lcp, 2 * position + 1, first, NULL) AS (index, first, lcp)"
    )
    levels = _build_tree_levels(workspace, items, 2 * suffix_array.entries.count())
    hits_by_level = []
    ascending = suffix_array.entries.select(
        "rank",
        address.alias("own"),
        F.explode(F.lit([-1, 1])).alias("direction"),
        (2 * F.col("position") + 1).alias("index"),
        F.col("room").alias("length"),
    )
    for level in levels:
        cursors = ascending.withColumns(
            {
                "node": F.expr(f"index div {FAN}"),
                "cursor": F.expr(f"int(index % {FAN})"),
            }
        )
        scanned = workspace.stage(_scan_children(cursors.join(level, "node")))
        ascending = scanned.filter("NOT is_found")
        hits_by_level.append(scanned.filter("is_found"))
    descending = hits_by_level.pop()
    for level in reversed(levels[:-1]):
        subtrees = descending.withColumn("node", F.col("index")).join(level, "node")
        descending = _scan_children(
            subtrees.withColumn(
                "cursor", F.expr("if(direction > 0, -1, size(children))")
            )
        )
        descending = descending.union(hits_by_level.pop())
    lengths = descending.groupBy("rank").agg(F.max("length").alias("length"))
    earliest = suffix_array.entries.select("rank", address.alias("first")).join(
        lengths.hint("merge"), "rank", "left"
    )
    length = (
        F.when(F.col("first") < address, F.col("room"))
        .otherwise(F.zeroifnull("length"))
        .alias("length")
    )
    return (
        HotKeys(suffix_array.entries, ["rank"])
        .join(suffix_array.suffixes, earliest)
        .select(*ADDRESS, length)
    )


def _build_tree_levels(
    workspace: Workspace, items: DataFrame, count: int
) -> list[DataFrame]:
    """Build the tree levels bottom-up. Each ``node`` stores the minimum address (``first``) and ``lcp`` per child."""
    levels = []
    while count > 1 or not levels:
        count = -(-count // FAN)
        children = F.sort_array(F.collect_list(F.struct("index", "first", "lcp")))
        nodes = workspace.stage(
            items.groupBy(F.expr(f"index div {FAN}").alias("node")).agg(
                children.alias("children")
            )
        )
        levels.append(
            nodes.hint("broadcast" if levels and count <= _BROADCAST_NODES else "merge")
        )
        items = nodes.select(
            "node", F.array_min("children.first"), F.array_min("children.lcp")
        ).toDF(*items.columns)
    return levels


def _scan_children(searches: DataFrame) -> DataFrame:
    """Scan ``children`` past ``cursor`` for the first with an earlier address, dropping searches with no shared prefix.

    The new ``index`` is that child's index if one is found, otherwise the node's index in the parent level.
    """
    candidates = F.expr(
        f"if(direction > 0, slice(children, cursor + 2, {FAN}), reverse(slice(children, 1, cursor)))"
    )
    hit = F.array_position(
        F.transform("ahead", lambda child: child["first"] < F.col("own")), True
    )
    scanned = (
        searches.withColumn("ahead", candidates)
        .withColumn("hit", hit.cast("int"))
        .selectExpr(
            "rank",
            "own",
            "direction",
            # Use a generator so that this is evaluated once rather than recomputed for the filter.
            f"""inline(array(struct(
            if(hit > 0, node * {FAN} + cursor + direction * hit, node) AS index,
            least(length, array_min(slice(ahead.lcp, 1, if(hit > 0, hit - 1, {FAN})))) AS length,
            hit > 0 AS is_found)))""",
        )
    )
    return scanned.filter("length > 0")
