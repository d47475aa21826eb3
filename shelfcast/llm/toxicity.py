"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

A text's features are its distinct lowercased words, word pairs that skip up to two words, word stems, and stems
shared by different words in the text. FTRL-proximal (McMahan et al., 2013) uses per-feature learning rates, and
its L1 penalty keeps nearly all weights at exactly zero, so the model is small enough to broadcast.
Weights are non-negative, so no amount of harmless text around an insult can lower the score.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.support.batches import map_slices, cache_per_worker
from shelfcast.llm.support.corpus import (
    binary_labels,
    bounded_sample,
    doc_id,
    sanitize_text,
)
from shelfcast.llm.support.words import MULTIPLIER, HashedWords, byte_class, scramble
from shelfcast.session import cached, tree_sum
from shelfcast.sources.scratch import Workspace

THRESHOLD = 0.7
PAIR_DISTANCES = (1, 2, 3)
# Stem lengths in bytes. Stems match inflections of an insult that never appear in the labelled data.
STEM_BYTES = (4, 5, 7)
_WORD_BYTE_MASK = byte_class(string.ascii_lowercase + string.digits) | (
    np.arange(256) > 127
)
_OTHER_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_CANDIDATES_PER_FEATURE = 64
# The sample is spread over as many files as the corpus, so derive the task count from its size in bytes.
SAMPLE_BYTES_PER_TASK = 2**19


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model: sorted 32-bit hashed ``features``, their non-zero ``weights``, and the ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class Examples(NamedTuple):
    """Example ``digests`` and ``labels``, with features in COO format (row indices ``owners``, and ``columns``)."""

    digests: np.ndarray
    labels: np.ndarray
    owners: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, rows: Iterable[tuple[int, int, list[int]]]) -> Examples:
        """Build from rows of (digest, label, distinct column indices)."""
        rows = list(rows)
        digests, labels, sizes = (
            np.array([(*row[:2], len(row[2])) for row in rows], np.int64)
            .reshape(-1, 3)
            .T
        )
        col_indices = np.fromiter(
            (col_idx for row in rows for col_idx in row[2]), np.int64
        )
        return cls(
            digests.view(np.uint64),
            labels,
            np.repeat(np.arange(len(rows)), sizes),
            col_indices,
        )


@dataclass(frozen=True)
class FtrlTrainer:
    """Trains a ``ToxicityModel`` with mini-batch FTRL-proximal.

    Uses at most ``max_examples`` labelled documents, untruncated, in shards of about ``shard_bytes`` of text.
    Selects at most ``max_features`` features, each occurring in toxic texts ``min_deviations`` standard deviations
    more often than expected by chance. Each epoch hashes the examples into ``batches`` mini-batches. Spark sums a
    batch's gradients across shards before a single FTRL update and L1 step, so the model does not depend on the
    shard count. ``alpha`` and ``beta`` control the learning rates. ``l1`` and ``l2`` are per-epoch penalties:
    a weight stays at zero until its accumulated gradient exceeds the L1 penalty.

    Each step drops a ``dropout`` fraction of an example's features. Insults tend to co-occur, so without dropout
    none would get enough weight to be detected on its own. Dropout is disabled in the last epoch so that
    scores are calibrated on complete texts.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.2
    l2: float = 0.0
    dropout: float = 0.5
    epochs: int = 10
    batches: int = 3
    max_examples: int = 50_000
    max_features: int = 2**12
    min_deviations: float = 3.5
    shard_bytes: int = 24 * 2**20

    def fit(
        self, docs: DataFrame, labels: DataFrame, label_col: str = "toxic"
    ) -> ToxicityModel:
        """Train on the documents whose ``label_col`` in ``labels`` is 0 or 1.

        Examples are deduplicated by text and label for gradient descent. Null labels, null ids and labels with no
        matching document are skipped, and conflicting labels resolve to 1. With no examples, every text scores 0.5.
        """
        matched_labels = binary_labels(labels, label_col).join(
            docs.select(doc_id()).hint("merge"), "doc_id", "left_semi"
        )
        sampled_labels = F.broadcast(
            bounded_sample(matched_labels, self.max_examples, "doc_id")
        )
        with Workspace(docs.sparkSession) as workspace:
            texts = workspace.stage(
                docs.select(doc_id(), sanitize_text())
                .join(sampled_labels, "doc_id")
                .drop("doc_id")
            )
            totals = (
                F.zeroifnull(F.sum(expr))
                for expr in (F.lit(1), "label", F.octet_length("text"))
            )
            n_docs, n_toxic, total_bytes = texts.agg(*totals).first()
            n_partitions = total_bytes // SAMPLE_BYTES_PER_TASK + 2
            texts = texts.coalesce(n_partitions)
            features = self._telling(
                texts,
                self._candidates(workspace, texts, n_partitions),
                n_toxic / max(n_docs, 1),
            )
            examples_df = (
                _encode_examples(texts, features)
                .distinct()
                .repartition(total_bytes // self.shard_bytes + 1)
            )
            with cached(
                examples_df.rdd.mapPartitions(lambda rows: [Examples.of(rows)])
            ) as shards:
                weights, bias = self.descend(
                    lambda *args: tree_sum(
                        shards.map(lambda examples: self.gradient(examples, *args))
                    ),
                    len(features),
                    math.log((n_toxic + 1) / (n_docs - n_toxic + 1)),
                )
        return ToxicityModel(features[weights > 0], weights[weights > 0], bias)

    def _candidates(
        self, workspace: Workspace, texts: DataFrame, n_partitions: int
    ) -> np.ndarray:
        """Return the features with the highest document frequency (at least 2) in toxic texts, sorted by hash."""

        def count_doc_freqs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            return np.unique(
                _distinct_pairs(*_extract_hashed_features(batch["text"]))[1].astype(
                    np.int64
                ),
                return_counts=True,
            )

        counts = map_slices(
            texts.filter("label = 1"), count_doc_freqs, "feature long, holders long"
        )
        totals = counts.groupBy("feature").agg(F.sum("holders").alias("holders"))
        totals = workspace.stage(totals.filter("holders > 1").coalesce(n_partitions))
        histogram = np.array(
            sorted(totals.groupBy("holders").count().collect(), reverse=True), np.int64
        ).reshape(-1, 2)
        freq_cutoff = histogram[
            histogram[:, 1].cumsum() > _CANDIDATES_PER_FEATURE * self.max_features, 0
        ].max(initial=0)
        return np.sort(
            totals.filter(f"holders > {freq_cutoff}")
            .toArrow()["feature"]
            .to_numpy()
            .astype(np.uint32)
        )

    def _telling(
        self, texts: DataFrame, candidates: np.ndarray, toxic_rate: float
    ) -> np.ndarray:
        """Select up to ``max_features`` candidates most significantly associated with toxicity, sorted by hash."""
        get_index = cache_per_worker(texts.sparkSession, _FeatureIndex, candidates)

        def doc_freqs(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            row_indices, col_indices = get_index().hits(batch["text"])
            nonzero_cols = np.flatnonzero(counts := np.bincount(col_indices))
            return (
                nonzero_cols,
                counts[nonzero_cols],
                np.bincount(col_indices, batch["label"].to_numpy()[row_indices])[
                    nonzero_cols
                ],
            )

        counts = map_slices(
            texts,
            doc_freqs,
            "column long, holders long, toxic double",
            slice_bytes=4 * 2**20,
        )
        totals = (
            counts.groupBy("column").sum("holders", "toxic").toArrow().sort_by("column")
        )
        col_indices, doc_freqs, toxic_counts = map(np.asarray, totals.columns)
        scores = (toxic_counts - toxic_rate * doc_freqs) / np.sqrt(doc_freqs)
        ranked = np.argsort(-scores, kind="stable")[: self.max_features]
        is_significant = scores[ranked] > self.min_deviations * math.sqrt(
            toxic_rate * (1 - toxic_rate)
        )
        return np.sort(candidates[col_indices[ranked[is_significant]]])

    def gradient(
        self, examples: Examples, weights: np.ndarray, bias: float, step: int
    ) -> np.ndarray:
        """Compute the loss gradient (weights, then bias) over the examples that fall in this step's mini-batch."""
        epoch_hashes = scramble(examples.digests + np.uint64(step // self.batches))
        in_batch = epoch_hashes % self.batches == step % self.batches
        row_indices, col_indices = (
            indices[in_batch[examples.owners]]
            for indices in (examples.owners, examples.columns)
        )
        dropout = self.dropout if step // self.batches < self.epochs - 1 else 0
        keep_mask = (
            scramble(epoch_hashes[row_indices] + col_indices.view(np.uint64)) / 2**64
            >= dropout
        )
        row_indices = row_indices[keep_mask]
        col_indices = col_indices[keep_mask]
        errors = (
            _sigmoid(
                bias + np.bincount(row_indices, weights[col_indices], len(epoch_hashes))
            )
            - examples.labels
        ) * in_batch
        # Round to multiples of a power of two so that sums are exact and independent of order.
        errors = np.rint(errors * 2**30) / 2**30
        return np.append(
            np.bincount(col_indices, errors[row_indices], len(weights)), errors.sum()
        )

    def descend(
        self, gradient_fn: Callable, n_features: int, initial_bias: float
    ) -> tuple[np.ndarray, float]:
        """Fit weights and bias with FTRL-proximal. ``gradient_fn(weights, bias, step)`` sums over all examples."""
        neg_z, grad_norms, params = np.zeros((3, n_features + 1))
        for step in range(self.epochs * self.batches if n_features else 0):
            gradient = gradient_fn(params[:-1], initial_bias + params[-1], step)
            epochs = (step + 1) / self.batches
            prev_norms = grad_norms
            grad_norms = np.hypot(grad_norms, gradient)
            neg_z += (grad_norms - prev_norms) / self.alpha * params - gradient
            thresholded = np.append(
                np.maximum(neg_z[:-1] - self.l1 * epochs, 0), neg_z[-1]
            )
            params = (
                self.alpha
                * thresholded
                / (self.beta + grad_norms + self.alpha * self.l2 * epochs)
            )
        return params[:-1], float(initial_bias + params[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, based only on its full text.

    Returns one row per input row, including duplicates and null ids. Null or empty text scores the same as text
    with no toxic features. Other columns are ignored, and empty input yields no rows.
    """
    score = _make_scorer(docs, model)
    texts = docs.select(doc_id(), sanitize_text())
    return map_slices(
        texts,
        lambda batch: (batch["doc_id"], score(batch["text"])),
        "doc_id long, score double",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``score_toxicity`` is below ``threshold``, unchanged and without a shuffle."""
    score = _make_scorer(docs, model)
    rows = docs.select(F.struct("*").alias("row"), sanitize_text())
    non_toxic_df = map_slices(
        rows,
        lambda batch: [batch["row"].filter(score(batch["text"]) < threshold)],
        rows.select("row").schema,
    )
    return non_toxic_df.select("row.*")


def _make_scorer(docs: DataFrame, model: ToxicityModel):
    """Broadcast the model (at most ``FtrlTrainer.max_features`` weights) and return a function that scores texts."""
    get_index = cache_per_worker(docs.sparkSession, _FeatureIndex, model.features)
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    bias = model.bias

    def score(texts: pa.Array) -> np.ndarray:
        row_indices, col_indices = get_index().hits(texts)
        return _sigmoid(
            bias + np.bincount(row_indices, weights.value[col_indices], len(texts))
        )

    return score


def _encode_examples(texts: DataFrame, features: np.ndarray) -> DataFrame:
    """Encode each text as its ``digest``, ``label`` and ``columns`` (indices into the sorted ``features``)."""
    get_index = cache_per_worker(texts.sparkSession, _FeatureIndex, features)

    def encode(batch: pa.RecordBatch) -> tuple[pa.Array, ...]:
        row_indices, col_indices = get_index().hits(batch["text"])
        offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        return (
            batch["digest"],
            batch["label"],
            pa.ListArray.from_arrays(offsets, col_indices.astype(np.int32)),
        )

    hashed_df = texts.withColumn("digest", F.xxhash64("text"))
    return map_slices(hashed_df, encode, "digest long, label int, columns array<int>")


def _sigmoid(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2


def _extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every feature occurrence."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
    )
    words = HashedWords.of(normalized, _WORD_BYTE_MASK)
    word_rows = words.owners().astype(np.int32)
    hash_halves = words.hashes.view(np.uint32)
    left_hashes = hash_halves[0::2].copy()
    right_hashes = hash_halves[1::2].copy()
    row_indices, features = [word_rows], [left_hashes]
    for distance in PAIR_DISTANCES:
        is_same_row = word_rows[distance:] == word_rows[:-distance]
        factor = np.uint32(int(MULTIPLIER) ** distance % 2**32)
        row_indices.append(word_rows[distance:][is_same_row])
        features.append(
            (left_hashes[:-distance] * factor + right_hashes[distance:])[is_same_row]
        )
    for has_stem, stems in map(words.stems, STEM_BYTES):
        # Sort by row, stem and 12 bits of the word hash so that different words sharing a stem are adjacent.
        keys = np.sort(
            word_rows[has_stem].astype(np.uint64) << 44
            | stems << 32 >> 20
            | words.hashes[has_stem] >> 52
        )
        shared_stem_keys = keys[1:][(keys[1:] ^ keys[:-1]) - 1 < 2**12 - 1]
        row_indices += [word_rows[has_stem], (shared_stem_keys >> 44).astype(np.int32)]
        features += [
            stems.astype(np.uint32),
            ~(shared_stem_keys >> 12).astype(np.uint32),
        ]
    return np.concatenate(row_indices), np.concatenate(features)


def _distinct_pairs(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (row index, 32-bit value) pairs."""
    pairs = np.sort(row_indices.astype(np.int64) << 32 | values)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs.astype(np.uint32)


class _FeatureIndex:
    """Looks up text features in a sorted vocabulary. A hash prefix table filters out most non-matches first."""

    IGNORED_BITS = 10

    def __init__(self, features: np.ndarray):
        self.features = features
        self.possible = np.zeros(2 ** (32 - self.IGNORED_BITS), bool)
        self.possible[features >> self.IGNORED_BITS] = True

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (row index, column index) pairs of the features found in ``texts``."""
        row_indices, hashes = _extract_hashed_features(texts)
        candidates = np.flatnonzero(self.possible.take(hashes >> self.IGNORED_BITS))
        row_indices = row_indices[candidates]
        hashes = hashes[candidates]
        col_indices = np.searchsorted(self.features, hashes)
        is_match = self.features.take(col_indices, mode="clip") == hashes
        return _distinct_pairs(row_indices[is_match], col_indices[is_match])
