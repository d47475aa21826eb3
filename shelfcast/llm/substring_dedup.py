"""Substring deduplication: remove passages that occur in an earlier document, using seed-and-extend matching.

1. *Winnow.* Each window of ``min_words`` words selects its lowest-hash n-gram (minimizer) as its anchor.
   Identical windows select identical anchors, but only about one position in five is selected.
2. *Seed.* Documents are joined on anchors. Each occurrence is paired only with the earliest one, so the
   number of seeds is linear, not quadratic, in the number of documents that contain a passage.
3. *Extend.* Each seed is extended left and right while the actual words match. Matches of at least
   ``min_words`` words are repeats.
4. *Reseed.* Two later documents can share a longer match around an anchor than either does with the earliest.
   For anchors with three or more occurrences, the windows that are still unmatched are used as anchors in a
   second pass. These always include the earliest copy of a window, so no repeat is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.support.batches import counts_to_offsets, map_rows, map_slices
from shelfcast.llm.support.corpus import distinct_texts, replace_texts
from shelfcast.llm.support.skew import HotKeys, group_size, join_back
from shelfcast.llm.support.words import WORD_BYTES, HashedWords
from shelfcast.sources.scratch import Workspace, checkpoint_by_key, materialize

# Seeds within a page of this many source words share an excerpt, which bounds the excerpts per source.
PAGE_WORDS = 256
_EXCERPT = ["source_id", "first", "last"]
_REPEATS = "array<struct<start: int, end: int, source_id: long, source_start: int>>"


def repeated_passages(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 6
) -> DataFrame:
    """Find passages of at least ``min_words`` words that also occur in a document with a smaller id.

    Returns ``doc_id``, the word range ``[start, end)``, and the ``source_id`` and ``source_start`` of an
    earlier copy. Passages are never nested, and together they cover every repeated window.
    See ``remove_repeated_passages`` for edge-case handling.
    """
    _, repeats = _SeedAndExtend(min_words, anchor_words).search(distinct_texts(docs))
    return repeats.select("doc_id", F.inline("repeats"))


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 6
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs in a document with a smaller id.

    Returns one row per document: ``doc_id``, the remaining ``text``, ``n_words`` and ``n_removed``. Words are
    compared without normalization, and windows are matched against the original input. Passages repeated only
    within one document are kept. Words are removed with their trailing whitespace; other formatting is preserved.
    Null text is treated as empty, and long texts are never truncated. Rows are deduplicated by id, and rows with
    a null id are dropped. Other columns are ignored, and empty input returns no rows. ``anchor_words`` affects
    performance only, not the result.
    """
    return _SeedAndExtend(min_words, anchor_words).cut(distinct_texts(docs))


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 6
) -> DataFrame:
    """Apply ``remove_repeated_passages``, keeping all columns and dropping rows whose words were all removed.

    Recomputes the ``n_chars`` column if present.
    """
    matcher = _SeedAndExtend(min_words, anchor_words)
    return replace_texts(
        docs,
        lambda texts: matcher.cut(texts).filter("n_removed = 0 OR n_removed < n_words"),
    )


@dataclass(frozen=True)
class _SeedAndExtend:
    min_words: int
    anchor_words: int

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError(
                "An anchor has at least one word, and no more than the shortest repeat."
            )

    @property
    def flank(self) -> int:
        """Maximum number of words a window can extend past its anchor on either side."""
        return self.min_words - self.anchor_words

    def cut(self, texts: DataFrame) -> DataFrame:
        """Compute the ``remove_repeated_passages`` result for texts already deduplicated by id."""
        texts, repeats = self.search(texts)
        schema = "doc_id long, text string, n_words long, n_removed long"
        return map_rows(
            texts.join(repeats, "doc_id", "left"), _remove_repeated_spans, schema
        )

    def search(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the texts, checkpointed for joins on ``doc_id``, and the ``repeats`` of documents that have any."""
        texts = checkpoint_by_key(texts, "doc_id")
        with Workspace(texts.sparkSession) as workspace:
            seeds = self._seeds(
                workspace,
                map_slices(texts, self._winnow, "doc_id long, start int, anchor long"),
            )
            frequent = (
                seeds.filter("size > 2")
                .groupBy("doc_id")
                .agg(F.collect_list("start").alias("crowded"))
            )
            seeded = texts.join(
                self._diagonals(workspace, texts, seeds), "doc_id", "left"
            ).join(frequent, "doc_id", "left")
            seeded = seeded.dropna(how="all", subset=["diagonals", "crowded"])
            schema = f"doc_id long, repeats {_REPEATS}, unmatched array<struct<start: int, anchor: long>>"
            first_pass = workspace.stage(map_rows(seeded, self._extend_first, schema))

            seeds = self._seeds(
                workspace, first_pass.select("doc_id", F.inline("unmatched"))
            )
            diagonals = self._diagonals(workspace, texts, seeds)
            seeded = texts.join(first_pass.drop("unmatched"), "doc_id").join(
                diagonals, "doc_id", "left"
            )
            pruned = seeded.withColumn(
                "text", F.when(F.col("diagonals").isNull(), "").otherwise(F.col("text"))
            )
            return texts, materialize(
                map_rows(pruned, self._extend_again, f"doc_id long, repeats {_REPEATS}")
            )

    def _winnow(self, batch: pa.RecordBatch) -> tuple:
        words = HashedWords.of(batch["text"])
        window_starts = np.flatnonzero(words.room() >= self.min_words)
        if not len(window_starts):
            return ()
        ngrams = words.grams(self.anchor_words)
        starts = (
            window_starts
            + sliding_window_view(ngrams, self.flank + 1).argmin(axis=1)[window_starts]
        )
        starts = starts[np.diff(starts, prepend=-1) > 0]
        doc_idx = words.owners()[starts]
        return (
            batch["doc_id"].take(doc_idx),
            starts - counts_to_offsets(words.counts)[doc_idx],
            ngrams[starts].view(np.int64),
        )

    @staticmethod
    def _seeds(workspace: Workspace, anchors: DataFrame) -> DataFrame:
        """Pair each occurrence of an anchor shared across documents with one in the earliest of those documents."""
        anchor_stats = anchors.groupBy("anchor").agg(
            F.min("doc_id").alias("source_id"),
            F.min_by("start", "doc_id").alias("source_start"),
            F.max("doc_id").alias("latest"),
            group_size(),
        )
        shared_anchors = workspace.stage(
            anchor_stats.filter("source_id < latest").drop("latest")
        )
        return workspace.stage(
            join_back(anchors, shared_anchors, ["anchor"]).drop("anchor")
        )

    def _diagonals(
        self, workspace: Workspace, texts: DataFrame, seeds: DataFrame
    ) -> DataFrame:
        """Group each document's seeds into diagonals by source and ``shift``, and attach their source excerpts.

        Each excerpt is extracted once, however many documents use it, and full source texts are never shuffled.
        """
        start = F.col("source_start")
        shift = (F.col("start") - start).alias("shift")
        page = F.floor(start / PAGE_WORDS).alias("page")
        bounds = F.min(start).alias("first"), F.max(start).alias("last")
        grouped = seeds.filter("source_id < doc_id").groupBy(
            "doc_id", "source_id", shift, page
        )
        diagonals = workspace.stage(
            grouped.agg(*bounds, F.sort_array(F.collect_list("start")).alias("seeds"))
        )
        ref_counts = diagonals.groupBy(*_EXCERPT).agg(group_size())
        spans = (
            ref_counts.groupBy("source_id")
            .agg(F.collect_list(F.array("first", "last")))
            .toDF("doc_id", "spans")
        )
        schema = "source_id long, first int, last int, excerpt binary"
        excerpts = map_rows(texts.join(spans, "doc_id"), self._excerpts, schema)
        with_excerpts = HotKeys(ref_counts, _EXCERPT).join(diagonals, excerpts)
        fields = F.struct("source_id", "shift", "first", "seeds", "excerpt")
        return with_excerpts.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(fields)).alias("diagonals")
        )

    def _excerpts(
        self, doc_id: int, text: str, spans: list[list[int]]
    ) -> Iterator[tuple]:
        words = text.encode().split()
        for first, last in spans:
            yield doc_id, first, last, b" ".join(
                words[max(first - self.flank, 0) : last + self.min_words]
            )

    def _extend_first(
        self, doc_id: int, text: str, diagonals: list, crowded: list[int]
    ) -> Iterator[tuple]:
        """Yield a document's repeats and the unmatched windows around its frequent (``crowded``) anchors."""
        words = text.encode().split()
        repeats = _drop_nested_repeats(self._matches(words, diagonals))
        needs_reseed = np.zeros(len(words) - self.min_words + 1, bool)
        candidate_starts = np.array(crowded, int)[:, None] - np.arange(self.flank + 1)
        needs_reseed[candidate_starts.clip(0, len(needs_reseed) - 1)] = True
        for start, end, *_ in repeats:
            needs_reseed[start : end - self.min_words + 1] = False
        starts = np.flatnonzero(needs_reseed).tolist()
        anchors = (
            xxhash.xxh3_64_intdigest(b" ".join(words[start : start + self.min_words]))
            - 2**63
            for start in starts
        )
        yield doc_id, repeats, list(zip(starts, anchors))

    def _extend_again(
        self, doc_id: int, text: str, repeats: list, diagonals: list
    ) -> Iterator[tuple]:
        if all_repeats := _drop_nested_repeats(
            [*repeats, *self._matches(text.encode().split(), diagonals)]
        ):
            yield doc_id, all_repeats

    def _matches(self, words: list[bytes], diagonals: list[tuple]) -> Iterator[tuple]:
        """Extend all seeds, merging matches that cross source page boundaries."""
        for (source_id, shift), pages in groupby(diagonals, lambda page: page[:2]):
            extended = (
                span for _, *page in pages for span in self._extended(words, *page)
            )
            for start, end in _merge_spans(extended):
                if end - start >= self.min_words:
                    yield start, end, source_id, start - shift

    def _extended(
        self,
        words: list[bytes],
        shift: int,
        first: int,
        seeds: list[int],
        excerpt: bytes,
    ) -> Iterator[tuple[int, int]]:
        source_words = excerpt.split()
        offset = max(first - self.flank, 0) + shift
        min_start = max(offset, 0)
        max_end = min(offset + len(source_words), len(words))
        end = 0
        for seed in seeds:
            if seed >= end:
                start = end = seed
                while (
                    start > min_start
                    and words[start - 1] == source_words[start - 1 - offset]
                ):
                    start -= 1
                while end < max_end and words[end] == source_words[end - offset]:
                    end += 1
                yield start, end


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _drop_nested_repeats(repeats: Iterable[tuple]) -> list[tuple]:
    """Drop repeats contained in another repeat. For identical spans, keep the one with the earliest source."""
    maximal_repeats = []
    for repeat in sorted(
        repeats, key=lambda repeat: (repeat[0], -repeat[1], *repeat[2:])
    ):
        if not maximal_repeats or repeat[1] > maximal_repeats[-1][1]:
            maximal_repeats.append(repeat)
    return maximal_repeats


def _remove_repeated_spans(
    doc_id: int, text: str, repeats: list[tuple]
) -> Iterator[tuple]:
    content = text.encode()
    word_starts = np.flatnonzero(
        np.diff(WORD_BYTES.take(np.frombuffer(b" " + content, np.uint8)))
    )[::2]
    spans = _merge_spans(repeat[:2] for repeat in repeats)
    offsets = np.append(word_starts, len(content))
    boundaries = [
        0,
        *(offsets[word_idx] for span in spans for word_idx in span),
        len(content),
    ]
    deduplicated = b"".join(
        content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    yield doc_id, deduplicated.decode(), len(word_starts), sum(
        end - start for start, end in spans
    )
