"""Detect and collapse periodic runs in text, where a word sequence repeats consecutively.

A *run* is a maximal periodic segment: no neighbouring word extends it with the same smallest period. Runs are
extended from the Lyndon roots that ``lyndon`` finds under both word orderings. Short n-grams inside a run repeat
within their document, while few others do, so only segments of repeated n-grams are searched. This prefilter
has no false negatives.

Documents are processed independently, so there is no shuffle and a failed task can simply be retried.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.lyndon import maximal_runs
from shelfcast.llm.support.batches import counts_to_offsets, map_slices
from shelfcast.llm.support.corpus import doc_id, sanitize_text
from shelfcast.llm.support.words import HashedWords

_SCHEMA = "doc_id long, text string, n_words long, runs array<struct<start: long, length: long, period: long>>"


def collapse_runs(
    docs: DataFrame, min_exponent: int = 4, min_words: int = 6
) -> DataFrame:
    """Collapse every run of at least ``min_exponent`` full periods and ``min_words`` words to its first period.

    Returns ``doc_id``, the collapsed ``text``, the input's ``n_words``, and its ``runs`` sorted by ``start`` and
    ``period``. Runs are measured in words, with zero-based offsets. Words are compared without normalisation.
    Where runs overlap or nest, a word is removed if it is past the first period of any of them. Its preceding
    whitespace is removed too; all other formatting is preserved.

    Null text is treated as empty, and texts are never truncated. Each input row produces one output row,
    including duplicates and null ids. Other columns are ignored, and empty input returns no rows.
    """
    return map_slices(
        docs.select(doc_id(), sanitize_text()),
        _RunSearch(min_exponent, min_words).collapse,
        _SCHEMA,
    )


def periodic_runs(
    docs: DataFrame, min_exponent: int = 4, min_words: int = 6
) -> DataFrame:
    """Return one row of ``doc_id``, ``start``, ``length`` and ``period`` per run found by ``collapse_runs``."""
    return collapse_runs(docs, min_exponent, min_words).select(
        "doc_id", F.inline("runs")
    )


@dataclass(frozen=True)
class _RunSearch:
    min_exponent: int
    min_words: int

    def __post_init__(self) -> None:
        if self.min_exponent < 2:
            raise ValueError("A run has at least two whole periods.")

    def collapse(self, batch: pa.RecordBatch) -> tuple:
        words = HashedWords.of(batch["text"])
        runs = [[] for _ in range(len(batch))]
        content = words.data.tobytes()
        doc_offsets = counts_to_offsets(words.counts)
        segments = self._recurring_stretches(words)
        doc_indices = np.searchsorted(doc_offsets, segments[:, 0], "right") - 1
        for doc_idx, (start, end) in zip(doc_indices, segments.tolist()):
            segment_words = content[
                words.spans[start, 0] : words.spans[end - 1, 1]
            ].split()
            segment_runs = maximal_runs(
                segment_words, self.min_exponent, self.min_words
            )
            runs[doc_idx] += [
                (start - doc_offsets[doc_idx] + offset, length, period)
                for offset, length, period in segment_runs
            ]
        collapsed_texts = [
            _remove_repeats(
                batch["text"][doc_idx].as_py().encode(),
                words.spans[doc_offsets[doc_idx] : doc_offsets[doc_idx + 1]],
                doc_runs,
            )
            for doc_idx, doc_runs in enumerate(runs)
            if doc_runs
        ]
        texts = pc.replace_with_mask(
            batch["text"],
            pa.array(map(bool, runs)),
            pa.array(collapsed_texts, batch["text"].type),
        )
        return batch["doc_id"], texts, words.counts, runs

    def _recurring_stretches(self, words: HashedWords) -> np.ndarray:
        """Return the start and end of each candidate segment, in which every n-gram is frequent enough for a run.

        N-grams are counted in hash buckets. Collisions only add false positives, which exact comparison removes.
        """
        min_length = max(self.min_words, self.min_exponent)
        ngram_size = min(3, min_length - self.min_exponent + 2)
        buckets = (words.grams(ngram_size).view(np.int64) + words.owners()) & (
            4 << len(words.hashes).bit_length()
        ) - 1
        is_candidate = (np.bincount(buckets)[buckets] >= self.min_exponent - 1) & (
            words.room() >= ngram_size
        )
        segments = np.flatnonzero(
            np.diff(is_candidate, prepend=False, append=False)
        ).reshape(-1, 2) + [0, ngram_size - 1]
        return segments[segments[:, 1] - segments[:, 0] >= min_length]


def _remove_repeats(
    text: bytes, spans: np.ndarray, runs: list[tuple[int, int, int]]
) -> str:
    word_ends = spans[:, 1] - spans[0, 0] + len(text) - len(text.lstrip())
    chunks, cursor = [], 0
    for repeat_start, repeat_end in sorted(
        (start + period, start + length) for start, length, period in runs
    ):
        chunks.append(text[cursor : word_ends[repeat_start - 1]])
        cursor = max(cursor, word_ends[repeat_end - 1])
    return b"".join([*chunks, text[cursor:]]).decode()
