"""Near-duplicate detection using SetSketch LSH banding, a likelihood filter and exact Jaccard verification.

Sets that match on every register of a band share a *bucket* and become candidates. A bucket may contain a third
of the corpus, so its pairs are never enumerated. Instead, candidates are compared in *tiles* of a few hundred
sets, skipping pairs that are already connected:

1. Sort sets by *hub* (the smallest id they share a bucket with) and partition them into *cells*. A tile is two
   adjacent cells plus their hubs. This resolves small buckets and connects large near-duplicate clusters.
2. Revisit buckets that did not fit in one tile and still span several components, usually because dissimilar
   documents quote the same passage. Two sets can match only if they share one of their rarest shingles
   (prefix filtering), so only those are compared again.

No bucket is capped or skipped. False negatives come only from sketch error, whose probability ``miss`` bounds.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.set_sketch import REGISTER, JointEstimate, compute_sketches
from shelfcast.llm.support.batches import map_slices, slices
from shelfcast.llm.support.components import connected_components
from shelfcast.llm.support.corpus import distinct_texts, keep_documents
from shelfcast.llm.support.ordering import with_position
from shelfcast.llm.support.skew import HotKeys, group_size, join_back
from shelfcast.llm.support.words import shingle_sets
from shelfcast.session import register_pickle_by_value, task_count
from shelfcast.sources.scratch import Workspace, materialize

REGISTERS = 128
MISS = 1e-7
# Maximum sets and shingles per cell. The shingle limit excludes the cell's last set.
CELL_SETS = 256
CELL_SHINGLES = 2**17
# Approximate size of a shingle shard, measured in cells.
_CELLS_PER_SHARD = 8
_HELD = ["shingle", "holders", "hub"]
_COUNTS = (
    "shard long, cell long, shingle array<long>, holders array<long>, hub array<long>"
)
_SHARED = "cell long, shingle long, holders long, hub long"
_TILE = ["left", "right"]
_BITMAP_WORDS = 2**21
_RAREST = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "hub": pa.int64(),
        "rarest": pa.list_(pa.int64()),
    }
)


def sketch_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    width: int = 5,
    registers: int = REGISTERS,
    miss: float = MISS,
) -> DataFrame:
    """Transitively cluster documents whose ``width``-word shingle sets reach ``percent`` Jaccard similarity.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its cluster)
    and ``kept`` (true for the document with that id). There are no false positives, and a pair exactly at the
    threshold is missed with a probability of about ``miss``.

    ASCII letters are lowercased, and text shorter than ``width`` words forms a single shingle. Null or blank text
    matches nothing, and long text is not truncated. Rows are deduplicated by id, and rows with a null id are
    dropped. Other columns are ignored, and empty input returns no rows.
    """
    return _SketchSearch(percent, width, registers, miss).groups(distinct_texts(docs))


def drop_sketch_near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Return the rows that ``sketch_near_duplicates`` marks as ``kept``, preserving all input columns."""
    search = _SketchSearch(percent, width, REGISTERS, MISS)
    return keep_documents(docs, lambda texts: search.groups(texts).filter("kept"))


def band_width(percent: int, registers: int, miss: float) -> int:
    """Return the largest band width whose false negative rate at ``percent`` similarity is at most ``miss``."""
    for width in range(registers, 0, -1):
        if (1 - (percent / 100) ** width) ** (registers // width) <= miss:
            return width
    raise ValueError(
        f"{registers} registers are too few to find a similarity of {percent}% that surely."
    )


@dataclass(frozen=True)
class _SketchSearch:
    percent: int
    width: int
    registers: int
    miss: float

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError(
                "The similarity is a percentage above 0, and a shingle has at least one word."
            )

    @property
    def bands(self) -> range:
        """Index of the first register in each LSH band. The range's step is the band width."""
        width = band_width(self.percent, self.registers, self.miss)
        return range(0, self.registers - width + 1, width)

    def groups(self, texts: DataFrame) -> DataFrame:
        """Compute the ``sketch_near_duplicates`` result for texts with unique ids."""
        with Workspace(texts.sparkSession) as ws:
            schema = "doc_id long, n_shingles long, digest binary, sketch binary"
            sketches = ws.stage(map_slices(texts, self.sketch, schema))
            non_empty = sketches.filter("n_shingles > 0")
            by_digest = non_empty.groupBy("digest", "n_shingles", "sketch")
            unique_sets = ws.stage(
                by_digest.agg(F.min("doc_id").alias("doc_id"), group_size())
            )
            labeled = unique_sets.join(
                self.labels(ws, unique_sets, texts).hint("merge"), "doc_id", "left"
            )
            components = labeled.select(
                "digest", F.coalesce("label", "doc_id").alias("component_id")
            )
            clustered = (
                HotKeys(unique_sets, ["digest"])
                .join(non_empty.drop("sketch"), components)
                .drop("digest")
            )
            result = clustered.union(
                sketches.filter("n_shingles = 0").select(
                    "doc_id", "n_shingles", "doc_id"
                )
            )
            return materialize(
                result.withColumn("kept", F.col("doc_id") == F.col("component_id"))
            )

    def sketch(self, batch: pa.RecordBatch) -> tuple:
        shingles, offsets = shingle_sets(batch["text"], self.width)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        sketches = compute_sketches(shingles, np.diff(offsets), self.registers)
        return (
            batch["doc_id"],
            np.diff(offsets),
            digests,
            [row.tobytes() for row in sketches],
        )

    def labels(self, ws: Workspace, sets: DataFrame, texts: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``label`` (the smallest id in its component) for each set with a candidate match."""
        cells = _assign_cells(ws, self._candidates(ws, sets), ["hub"])
        members = ws.stage(
            cells.join(sets.select("doc_id", "sketch"), "doc_id")
            .hint("merge")
            .join(texts, "doc_id")
        )
        assignments = F.expr(
            "stack(3, cell, doc_id, cell - 1, doc_id, cell, hub) AS (left, doc_id)"
        )
        tiles = members.select(assignments).withColumn("right", F.col("left") + 1)
        label_map = self._connected(
            ws, tiles, members.withColumn("label", F.col("doc_id"))
        )
        labeled = members.drop("text", "sketch").join(
            label_map.withColumnRenamed("label", "doc_id"), "doc_id", "left"
        )
        labeled = ws.stage(
            labeled.withColumn("label", F.coalesce("merged", "doc_id")).drop("merged")
        )

        postings = labeled.select(
            "doc_id", "label", "connected", "cell", F.explode("buckets").alias("bucket")
        )
        is_unresolved = (F.min("label") < F.max("label")) & (
            F.max("cell") - F.min("cell") > 1
        )
        buckets = ws.stage(
            postings.groupBy("bucket")
            .agg(is_unresolved.alias("is_open"), group_size())
            .filter("is_open")
        )
        labels = labeled.select("doc_id", "label")
        if buckets.isEmpty():
            return labels
        unresolved = (
            join_back(postings, buckets, ["bucket"])
            .select("doc_id", "label", "connected", "cell")
            .distinct()
        )
        members = ws.stage(
            unresolved.hint("merge").join(
                members.select("doc_id", "sketch", "text"), "doc_id"
            )
        )
        label_map = self._connected(
            ws, self._tiles_by_rare_shingles(ws, members), members
        )
        relabeled = HotKeys.counted(labels, ["label"]).join(labels, label_map, "left")
        return relabeled.select("doc_id", F.coalesce("merged", "label").alias("label"))

    def _candidates(self, ws: Workspace, sets: DataFrame) -> DataFrame:
        """Return the sets that share an LSH bucket with another set, with their ``hub`` and shared ``buckets``."""
        itemsize = REGISTER.itemsize
        width = self.bands.step
        hashes = (
            F.xxhash64(
                F.lit(i), F.substring("sketch", itemsize * i + 1, itemsize * width)
            )
            for i in self.bands
        )
        postings = sets.select(
            "doc_id", "n_shingles", F.explode(F.array(*hashes)).alias("bucket")
        )
        shared = ws.stage(
            postings.groupBy("bucket")
            .agg(F.min("doc_id").alias("hub"), group_size())
            .filter("size > 1")
        )
        candidates = join_back(postings, shared, ["bucket"]).groupBy(
            "doc_id", "n_shingles"
        )
        return candidates.agg(
            F.min("hub").alias("hub"), F.collect_list("bucket").alias("buckets")
        )

    def _tiles_by_rare_shingles(self, ws: Workspace, members: DataFrame) -> DataFrame:
        """Build tiles covering every pair of sets that have different labels and share a prefix shingle.

        For each shingle, sets in the largest component need no comparison with each other, so large components
        are placed in their own cells.
        """
        is_large = F.col("connected") >= CELL_SETS
        prefixes = self._rarest_shingles(ws, members).withColumn(
            "large_group", F.when(is_large, F.col("label"))
        )
        postings = ws.stage(
            _assign_cells(ws, prefixes, ["large_group", "hub"])
        ).withColumn("shingle", F.explode("rarest"))
        dominant = F.max("largest").over(Window.partitionBy("shingle"))["label"]
        cells = postings.groupBy("shingle", "cell").agg(
            F.min("label").alias("low"),
            F.max("label").alias("high"),
            F.max(F.struct("connected", "label")).alias("largest"),
        )
        cells = cells.select(
            "shingle",
            "cell",
            ((F.col("low") != dominant) | (F.col("high") != dominant)).alias(
                "has_stray"
            ),
        )
        probe_cells = cells.filter("has_stray").select(
            "shingle", F.col("cell").alias("other")
        )
        tile_cells = probe_cells.join(cells.hint("merge"), "shingle").select(
            "shingle",
            F.least("cell", "other").alias("left"),
            F.greatest("cell", "other").alias("right"),
            F.explode(F.array_distinct(F.array("cell", "other"))).alias("cell"),
        )
        return tile_cells.join(postings.hint("merge"), ["shingle", "cell"])

    def _rarest_shingles(self, ws: Workspace, members: DataFrame) -> DataFrame:
        """Return each set's prefix: its ``rarest`` shared shingles, one more than a matching set could be missing.

        Similar sets share a ``cell``, so each shingle is counted and looked up once per cell instead of once per set.
        Most shingles occur in only one set and are filtered out per ``shard`` while still packed in arrays.
        """
        by_cell = members.select("cell", "doc_id", "text").groupBy("cell")
        n_shards = max(
            task_count(members.sparkSession),
            by_cell.count().count() // _CELLS_PER_SHARD,
        )
        register_pickle_by_value()
        by_shard = by_cell.applyInArrow(
            lambda cell: self._counted(cell, n_shards), _COUNTS
        ).groupBy("shard")
        counts = ws.stage(
            by_shard.applyInArrow(lambda shard: _find_shared_shingles(shard), _SHARED)
        )
        totals = counts.groupBy("shingle").agg(
            F.sum("holders").alias("holders"), F.min("hub").alias("hub"), group_size()
        )
        shared = join_back(
            counts.select("cell", "shingle"),
            ws.stage(totals.filter("holders > 1")),
            ["shingle"],
        )
        prefixes = by_cell.cogroup(shared.drop("size").groupBy("cell")).applyInArrow(
            lambda cell, stats: self._rarest_in(cell, stats),
            "doc_id long, n_shingles long, hub long, rarest array<long>",
        )
        return prefixes.join(
            members.select("doc_id", "label", "connected").hint("merge"), "doc_id"
        )

    def _counted(self, cell: pa.Table, n_shards: int) -> pa.Table:
        """Compute each shingle's document frequency and smallest ``doc_id`` in a cell.

        Returns one ``_COUNTS`` row per non-empty shard.
        """
        cell = cell.sort_by("doc_id")
        shingles, set_offsets = shingle_sets(cell["text"].combine_chunks(), self.width)
        distinct, first_idx, doc_freq = np.unique(
            shingles, return_index=True, return_counts=True
        )
        hubs = cell["doc_id"].to_numpy()[
            np.searchsorted(set_offsets, first_idx, "right") - 1
        ]
        order = (distinct % n_shards).argsort(kind="stable")
        shard_ids, starts = np.unique(distinct[order] % n_shards, return_index=True)
        shard_offsets = np.append(starts, len(order)).astype(np.int32)
        list_cols = (
            pa.ListArray.from_arrays(shard_offsets, values[order])
            for values in (distinct, doc_freq, hubs)
        )
        return pa.table(
            [shard_ids, pa.repeat(cell["cell"][0], len(shard_ids)), *list_cols],
            ["shard", "cell", *_HELD],
        )

    def _rarest_in(self, cell: pa.Table, stats: pa.Table) -> pa.Table:
        """Compute ``_rarest_shingles`` for one cell from the document frequency and ``hub`` of its shared shingles."""
        stats = stats.sort_by(
            [(name, "ascending") for name in ("holders", "hub", "shingle")]
        )
        shared_shingles = stats["shingle"].to_numpy()
        hubs = stats["hub"].to_numpy()
        shingles, offsets = shingle_sets(cell["text"].combine_chunks(), self.width)
        order = shared_shingles.argsort()
        is_shared = np.isin(shingles, shared_shingles)
        rows = []
        positions = np.searchsorted(shared_shingles[order], shingles)
        for doc_id, (start, end) in zip(
            cell["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            ranks = np.sort(order[positions[start:end][is_shared[start:end]]])
            if (
                max_missing := len(ranks) - (self.percent * (end - start) + 99) // 100
            ) >= 0:
                row = (
                    doc_id,
                    end - start,
                    hubs[ranks[max_missing]],
                    shared_shingles[ranks[: max_missing + 1]],
                )
                rows.append(dict(zip(_RAREST.names, row)))
        return pa.Table.from_pylist(rows, _RAREST)

    def _connected(
        self, ws: Workspace, tiles: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Map each ``label`` with an edge in any tile to its component's id (``merged``) and size (``connected``)."""
        assignments = tiles.select(*_TILE, "doc_id").distinct().hint("merge")
        by_tile = assignments.join(
            members.select("doc_id", "label", "sketch", "text"), "doc_id"
        ).groupBy(*_TILE)
        register_pickle_by_value()
        edges = by_tile.applyInArrow(lambda tile: self._links(tile), "a long, b long")
        return (
            connected_components(ws, edges)
            .toDF("label", "merged", "connected")
            .hint("merge")
        )

    def _links(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs and return edges joining each label to the smallest in its component.

        Each set checks one candidate at first and twice as many each round, so near duplicates are connected after
        about one comparison per set.
        """
        sketches = np.frombuffer(
            b"".join(tile["sketch"].to_pylist()), REGISTER
        ).reshape(len(tile), -1)
        bitmaps, sizes = _build_bitmaps(
            *shingle_sets(tile["text"].combine_chunks(), self.width)
        )
        pending = np.tril(
            100 * np.minimum.outer(sizes, sizes)
            >= self.percent * np.maximum.outer(sizes, sizes),
            -1,
        )
        pending &= self._share_a_band(sketches)
        labels = tile["label"].to_numpy().copy()
        batch_size = 1
        while (pending := pending & (labels[:, None] != labels)).any():
            a, b = np.nonzero(pending & (pending.cumsum(axis=1) <= batch_size))
            pending[a, b], batch_size = False, 2 * batch_size
            estimate = JointEstimate(sketches[a], sketches[b], sizes[a], sizes[b])
            a, b = np.compress(
                estimate.may_reach(self.percent / 100, self.miss), [a, b], axis=1
            )
            overlaps = _intersection_sizes(bitmaps, a, b)
            is_match = 100 * overlaps >= self.percent * (sizes[a] + sizes[b] - overlaps)
            for pair in np.column_stack([a, b])[is_match]:
                low, high = sorted(labels[pair].tolist())
                labels[labels == high] = low
        return pa.table({"a": labels, "b": tile["label"]}).filter(
            labels != tile["label"].to_numpy()
        )

    def _share_a_band(self, sketches: np.ndarray) -> np.ndarray:
        shares_band = np.zeros((len(sketches), len(sketches)), bool)
        width = self.bands.step
        for start in self.bands:
            band = (
                sketches[:, start : start + width]
                .copy()
                .view(f"V{width * REGISTER.itemsize}")
            )
            buckets = (
                np.unique(band, return_inverse=True)[1].astype(np.int16).reshape(-1, 1)
            )
            shares_band |= buckets == buckets.T
        return shares_band


def _find_shared_shingles(shard: pa.Table) -> pa.Table:
    """Flatten a shard's ``_COUNTS`` rows, keeping shingles that occur in more than one set across all cells."""
    cells = np.repeat(
        shard["cell"].to_numpy(),
        shard["shingle"].combine_chunks().value_lengths().to_numpy(),
    )
    columns = {
        name: shard[name].combine_chunks().flatten().to_numpy() for name in _HELD
    }
    _, codes, cell_counts = np.unique(
        columns["shingle"], return_inverse=True, return_counts=True
    )
    return pa.table({"cell": cells, **columns}).filter(
        (cell_counts[codes] > 1) | (columns["holders"] > 1)
    )


def _assign_cells(ws: Workspace, sets: DataFrame, sort_cols: list[str]) -> DataFrame:
    """Assign each set a ``cell`` id, ordering by ``sort_cols`` and then by set size."""
    weight = F.least(
        F.greatest("n_shingles", F.lit(CELL_SHINGLES // CELL_SETS)),
        F.lit(CELL_SHINGLES),
    )
    positioned = with_position(ws, sets, [*sort_cols, "n_shingles", "doc_id"], weight)
    return positioned.withColumn("cell", F.expr(f"position div {CELL_SHINGLES}")).drop(
        "position"
    )


def _build_bitmaps(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one bitmap per set, covering shingles that occur in at least two sets, and the full set sizes."""
    _, codes, doc_freq = np.unique(shingles, return_inverse=True, return_counts=True)
    sizes = np.diff(offsets)
    is_shared = doc_freq[codes] > 1
    set_idx = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    bits = np.cumsum(doc_freq > 1)[codes[is_shared]]
    bitmaps = np.zeros((len(sizes), bits.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (set_idx, bits // 64), np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    return bitmaps, sizes


def _intersection_sizes(
    bitmaps: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    overlaps = np.zeros(len(a), np.int64)
    for batch in slices(np.full(len(a), bitmaps.shape[1]), _BITMAP_WORDS):
        overlaps[batch] = np.bitwise_count(bitmaps[a[batch]] & bitmaps[b[batch]]).sum(
            axis=1
        )
    return overlaps
