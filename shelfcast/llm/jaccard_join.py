"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

Each document is represented by its distinct ``width``-word shingles, ASCII-lowercased and hashed to 64 bits.
A document with fewer words is a single shingle. Three filters reduce the input to the signature tree
(see ``signature_tree``) without introducing false negatives:

* Exact deduplication: of documents with identical sets, only the one with the smallest id is joined.
* Unique shingle filter: shingles found in only one set count toward its size but get no signature bit. A set with
  too many of them cannot match, which for most sets can be detected from a fixed third of all shingles.
* Prefix filter: similar sets must share one of their rarest shingles. Sets connected by such shingles form a
  block and are stored contiguously in the tree.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import signature_tree
from shelfcast.llm.support.batches import counts_to_offsets, map_slices
from shelfcast.llm.support.components import connected_components
from shelfcast.llm.support.corpus import distinct_texts, keep_documents
from shelfcast.llm.support.ordering import with_ordered_id
from shelfcast.llm.support.skew import HotKeys, group_size, join_back
from shelfcast.llm.support.words import shingle_sets
from shelfcast.sources.scratch import Workspace, materialize

_SIMILARITY_SORT_KEY = ["hub", "n_shingles"]


def near_duplicates(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """Cluster documents that are directly or transitively connected by a Jaccard similarity of at least ``percent``.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its cluster).
    Texts that are null or contain no words have no shingles and match nothing. Long texts are not truncated.
    Rows are deduplicated by id, null ids are dropped and other columns are ignored. Empty input returns no rows.
    Pairs already known to be in the same component are skipped.
    """
    return _ShingleJoin(percent, width).groups(distinct_texts(docs))


def similar_pairs(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets and map each document to its set.

    Returns the edges ``(a, b, jaccard)`` with ``a < b``, where a set is identified by its smallest ``doc_id``, and
    ``(doc_id, set_id)`` for every document with at least one word. Input is handled as in ``near_duplicates``.
    Prefer that function for large clusters, since the number of edges is quadratic in cluster size.
    """
    with Workspace(docs.sparkSession) as workspace:
        doc_sets, distinct_sets, members = _ShingleJoin(percent, width).prepare(
            workspace, distinct_texts(docs)
        )
        tree = signature_tree.assign_subtrees(workspace, members, _SIMILARITY_SORT_KEY)
        pairs = signature_tree.candidate_subtree_pairs(workspace, tree, percent)
        doc_to_set = join_back(
            doc_sets, distinct_sets.withColumnRenamed("doc_id", "set_id"), ["digest"]
        )
        edges = signature_tree.find_similarity_edges(
            tree, pairs, percent, spanning=False
        )
        return materialize(edges), materialize(doc_to_set.select("doc_id", "set_id"))


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each ``near_duplicates`` cluster, preserving all columns."""
    return keep_documents(
        docs,
        lambda texts: _ShingleJoin(percent, width)
        .groups(texts)
        .filter("doc_id = component_id"),
    )


@dataclass(frozen=True)
class _ShingleJoin:
    percent: int
    width: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError(
                "The similarity is a percentage above 0, and a shingle has at least one word."
            )

    def groups(self, texts: DataFrame) -> DataFrame:
        """Compute ``near_duplicates`` for texts that are already deduplicated by id."""
        component_id = F.coalesce("label", "doc_id")
        with Workspace(texts.sparkSession) as workspace:
            doc_sets, distinct_sets, members = self.prepare(workspace, texts)
            set_labels = distinct_sets.join(
                self.components(workspace, members), "doc_id", "left"
            )
            labelled = HotKeys(distinct_sets, ["digest"]).join(
                doc_sets,
                set_labels.select("digest", component_id.alias("label")),
                "left",
            )
            return materialize(
                labelled.select(
                    "doc_id", "n_shingles", component_id.alias("component_id")
                )
            )

    def prepare(
        self, workspace: Workspace, texts: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each document's set ``digest``, the smallest ``doc_id`` per distinct set, and the tree members."""
        schema = "doc_id long, n_shingles long, digest binary, probes array<long>"
        doc_sets = workspace.stage(map_slices(texts, self._probes, schema))
        by_digest = doc_sets.filter("n_shingles > 0").groupBy("digest")
        distinct_sets = workspace.stage(
            by_digest.agg(F.min("doc_id").alias("doc_id"), group_size())
        )
        representatives = doc_sets.join(
            distinct_sets.select("doc_id").hint("merge"), "doc_id"
        )
        probes = representatives.select("doc_id", F.explode("probes").alias("token"))
        doc_freqs = probes.groupBy("token").agg(
            F.min("doc_id").alias("doc_id"), group_size()
        )
        unique_counts = (
            doc_freqs.filter("size = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("unshared"))
        )
        can_match = 100 * F.zeroifnull("unshared") <= (100 - self.percent) * F.col(
            "n_shingles"
        )
        candidates = workspace.stage(
            representatives.join(unique_counts, "doc_id", "left")
            .filter(can_match)
            .select("doc_id")
        )
        members = self._members(
            workspace, texts.join(candidates.hint("merge"), "doc_id")
        )
        # Empty sets are excluded from distinct_sets. Give each a unique digest so they don't form a hot key.
        digest = F.when(F.col("n_shingles") > 0, F.col("digest")).otherwise(
            F.unhex(F.hex("doc_id"))
        )
        return (
            doc_sets.select("doc_id", "n_shingles", digest.alias("digest")),
            distinct_sets,
            members,
        )

    def _members(self, workspace: Workspace, texts: DataFrame) -> DataFrame:
        """Assign signature bits to shared shingles, rarest first, and group sets into blocks by prefix shingles."""
        doc_sets = workspace.stage(
            map_slices(texts, self._tokens, "doc_id long, tokens array<long>")
        )
        tokens = doc_sets.select(
            "doc_id",
            F.size("tokens").cast("long").alias("n_shingles"),
            F.explode("tokens").alias("token"),
        )
        doc_freqs = tokens.groupBy("token").agg(
            F.min("doc_id").alias("hub"), group_size()
        )
        vocabulary = with_ordered_id(
            workspace, doc_freqs.filter("size > 1"), ["size", "hub", "token"], "bit"
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("bit", "hub"))).alias(
            "shared"
        )
        shared = (
            join_back(tokens, vocabulary, ["token"])
            .groupBy("doc_id", "n_shingles")
            .agg(rarest_first)
        )
        min_overlap = F.expr(f"({self.percent} * n_shingles + 99) div 100")
        shared = shared.withColumn(
            "n_prefix", (F.size("shared") - min_overlap + 1).cast("int")
        ).filter("n_prefix > 0")
        hubs = F.array_distinct(F.slice("shared.hub", 1, F.col("n_prefix"))).alias(
            "hubs"
        )
        shared = workspace.stage(
            shared.select(
                "doc_id",
                "n_shingles",
                "n_prefix",
                F.col("shared.bit").alias("bits"),
                hubs,
            )
        )
        components = connected_components(
            workspace,
            shared.select(F.col("doc_id").alias("a"), F.explode("hubs").alias("b")),
        )
        blocks = components.select(
            F.col("node").alias("doc_id"), F.col("component").alias("block")
        )
        members = shared.withColumns(
            {"hub": F.element_at("hubs", -1), "label": F.col("doc_id")}
        ).drop("hubs")
        return workspace.stage(members.join(blocks, "doc_id"))

    def components(self, workspace: Workspace, members: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with the smallest id in its connected component as ``label``.

        The first pass joins adjacent subtrees, which resolves small blocks and connects most of each large
        near-duplicate cluster. The tree is then rebuilt for unresolved blocks, with each large cluster in its
        own subtrees so that the top-down traversal prunes all pairs within it.
        """
        tree = signature_tree.assign_subtrees(workspace, members, _SIMILARITY_SORT_KEY)
        labels = workspace.stage(
            self._relabelled(
                workspace, tree, signature_tree.adjacent_subtree_pairs(tree)
            )
        )
        is_unresolved = (F.max("subtree") - F.min("subtree") > 1) & (
            F.min("label") < F.max("label")
        )
        blocks = labels.groupBy("block").agg(
            is_unresolved.alias("is_open"), group_size()
        )
        if blocks.filter("is_open").isEmpty():
            return labels.select("doc_id", "label")
        labels = workspace.stage(join_back(labels, blocks, ["block"]))
        large_group = F.when(
            F.col("connected") >= signature_tree.SUBTREE_SETS, F.col("label")
        ).alias("large_group")
        remaining = members.drop("label").join(
            labels.filter("is_open").select("doc_id", "label", large_group), "doc_id"
        )
        tree = signature_tree.assign_subtrees(
            workspace, remaining, ["large_group", *_SIMILARITY_SORT_KEY]
        )
        resolved = self._relabelled(
            workspace,
            tree,
            signature_tree.candidate_subtree_pairs(workspace, tree, self.percent),
        )
        return resolved.select("doc_id", "label").union(
            labels.filter("NOT is_open").select("doc_id", "label")
        )

    def _relabelled(
        self, workspace: Workspace, tree: DataFrame, pairs: DataFrame
    ) -> DataFrame:
        """Merge leaf labels along the edges found in ``pairs``; ``connected`` is the number of labels merged."""
        merged = connected_components(
            workspace,
            signature_tree.find_similarity_edges(
                tree, pairs, self.percent, spanning=True
            ),
        )
        leaves = tree.select("doc_id", "block", "subtree", "label")
        joined = HotKeys.counted(leaves, ["label"]).join(
            leaves, merged.toDF("label", "merged", "connected"), "left"
        )
        return joined.withColumn("label", F.coalesce("merged", "label")).drop("merged")

    def _probes(self, batch: pa.RecordBatch) -> tuple:
        """Hash each set and sample probes from a fixed hash range, 4/3 of the allowed fraction of unshared shingles."""
        tokens, offsets = shingle_sets(batch["text"], self.width)
        digests = [
            xxhash.xxh3_128_digest(tokens[start:end])
            for start, end in pairwise(offsets)
        ]
        is_probe = (tokens & 0xFFFF) < 2**16 * (100 - self.percent) / 75
        probes = pa.ListArray.from_arrays(
            counts_to_offsets(is_probe)[offsets], tokens[is_probe]
        )
        return batch["doc_id"], np.diff(offsets), digests, probes

    def _tokens(self, batch: pa.RecordBatch) -> tuple:
        tokens, offsets = shingle_sets(batch["text"], self.width)
        return batch["doc_id"], pa.ListArray.from_arrays(offsets, tokens)
