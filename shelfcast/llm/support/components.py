"""Connected components by iterative graph contraction, using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.support.skew import HotKeys, group_size, join_back
from shelfcast.sources.scratch import Workspace

# The graph shrinks on every iteration, so scale the number of tasks and files with the remaining edges.
EDGES_PER_TASK = 100_000


def connected_components(workspace: Workspace, input_edges: DataFrame) -> DataFrame:
    """Return the ``component`` (smallest node id) and its ``size`` for each ``node`` with an edge to another node.

    Edges have columns ``a`` and ``b``. In each iteration, every node selects the minimum of itself and its
    neighbours as its parent, and nodes with the same parent are merged. Ordering by id collapses a star or a
    clique immediately. Every third iteration orders by a reseeded hash, which halves a long chain, so the number
    of iterations is logarithmic in the component size.
    """
    edges = workspace.stage(_distinct_edges(input_edges))
    steps = []
    while (num_edges := edges.count()) or not steps:
        tasks = num_edges // EDGES_PER_TASK + 2
        parents = workspace.stage(_select_parents(edges, len(steps)).coalesce(tasks))
        edges = workspace.stage(_contract_edges(edges, parents).coalesce(tasks))
        steps.append((parents, tasks))
    roots = parents
    for parents, tasks in reversed(steps[:-1]):
        parent_roots = roots.select(
            F.col("node").alias("parent"), F.col("parent").alias("root")
        )
        joined = HotKeys.counted(parents, ["parent"]).join(
            parents, parent_roots, "left"
        )
        roots = workspace.stage(
            joined.select(
                "node", F.coalesce("root", "parent").alias("parent")
            ).coalesce(tasks)
        )
    stats = workspace.stage(
        roots.groupBy("parent")
        .agg(F.min("node").alias("component"), group_size())
        .coalesce(tasks)
    )
    return join_back(roots.select("node", "parent"), stats, ["parent"]).select(
        "node", "component", "size"
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return pairs.distinct()


def _select_parents(edges: DataFrame, step: int) -> DataFrame:
    def sort_key(node: Column) -> Column:
        return F.xxhash64(F.lit(step), node) if step % 3 == 2 else node

    a, b = F.col("a"), F.col("b")
    min_endpoint = F.when(sort_key(a) < sort_key(b), a).otherwise(b)
    candidates = edges.select(
        F.explode(F.array(a, b)).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", sort_key(F.col("offer"))).alias("parent"), group_size()
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    hot_keys = HotKeys(parents, ["node"])
    parent_lookup = parents.drop("size")
    remapped = hot_keys.join(edges.toDF("node", "b"), parent_lookup)
    # Keep the original endpoint so that edges which now connect the same nodes still get different salts.
    remapped = remapped.select(
        F.col("parent").alias("a"),
        F.col("node").alias("old_end"),
        F.col("b").alias("node"),
    )
    return _distinct_edges(
        hot_keys.join(remapped, parent_lookup).select("a", F.col("parent").alias("b"))
    )
