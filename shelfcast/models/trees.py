"""Regression trees on binned features, grown level by level from histograms aggregated in Spark."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate sample size for computing bin edges, and total row count of the series it is sampled from.
EDGE_ROWS, EDGE_SERIES_ROWS = 25_000, 500_000

# Maps each internal node to (feature index, last left bin), parents first. The root is 1; k has children 2k and 2k + 1.
Splits = dict[int, tuple[int, int]]
# Takes the current trees and the requested nodes of each. Returns per-node histograms of row count,
# weight and weighted label, indexed by feature and bin.
HistogramFunction = Callable[[list[Splits], list[list[int]]], Sequence[np.ndarray]]


class Tree(NamedTuple):
    """A tree stored in preorder, so a left child directly follows its parent. Leaves have feature index -1."""

    inputs: np.ndarray
    thresholds: np.ndarray
    right_children: np.ndarray
    values: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, splits: Splits, bin_edges: Sequence[np.ndarray]) -> Tree:
        """Build a tree by converting binned splits to raw feature thresholds. Values and gains start at zero."""
        node_indices = {node: idx for idx, node in enumerate(_preorder(splits))}
        tree = cls(
            np.full(len(node_indices), -1),
            np.zeros(len(node_indices)),
            np.arange(len(node_indices)),
            *np.zeros((2, len(node_indices))),
        )
        for node, (feature_idx, bin_idx) in splits.items():
            idx = node_indices[node]
            tree.inputs[idx], tree.thresholds[idx], tree.right_children[idx] = (
                feature_idx,
                bin_edges[feature_idx][bin_idx],
                node_indices[2 * node + 1],
            )
        return tree

    def leaves_of(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of ``features``."""
        nodes = np.zeros(len(features), int)
        row_indices = np.arange(len(features))
        while (is_split := (feature_indices := self.inputs[nodes]) >= 0).any():
            goes_left = is_split & (
                features[row_indices, feature_indices] <= self.thresholds[nodes]
            )
            nodes = np.where(goes_left, nodes + 1, self.right_children[nodes])
        return nodes


def _preorder(splits: Splits, node: int = 1) -> list[int]:
    return (
        [node, *_preorder(splits, 2 * node), *_preorder(splits, 2 * node + 1)]
        if node in splits
        else [node]
    )


def leaf_nodes(splits: Splits) -> list[int]:
    """Return the leaf nodes from left to right."""
    return [node for node in _preorder(splits) if node not in splits]


def compute_bin_edges(
    df: DataFrame, features_col: str, n_rows: int, max_bins: int, seed: int
) -> list[np.ndarray] | None:
    """Compute bin edges for each feature in the ``features_col`` array, or return ``None`` if there are no rows.

    ``n_rows`` is an upper bound on the input row count. Rows are sampled by hashing ``id`` and ``date``.
    Series are sampled first so Spark can skip computing features for the rest. If the sample is much
    too small, it is retried at a higher sampling rate.
    """
    while True:
        series_modulus = max(n_rows // EDGE_SERIES_ROWS, 1)
        day_modulus = max(n_rows // series_modulus // EDGE_ROWS, 1)
        sample_df = df.filter(
            F.xxhash64("id", F.lit(seed)) % series_modulus == 0
        ).filter(F.xxhash64("date", "id") % day_modulus == 0)
        sample = sample_df.select(features_col).toArrow()[features_col].combine_chunks()
        if 10 * len(sample) >= EDGE_ROWS or series_modulus == day_modulus == 1:
            break
        n_rows //= 10
    if not len(sample):
        return None
    return [
        _compute_feature_edges(values, max_bins)
        for values in sample.flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(sample), -1)
        .T
    ]


def _compute_feature_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between distinct values, chosen by quantile if there are more than ``max_bins`` values.

    A frequent value occupies only one bin.
    """
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    bin_numbers = np.arange(1, max_bins)
    edge_indices = bin_numbers + np.maximum.accumulate(
        np.searchsorted(counts.cumsum(), bin_numbers * len(values) / max_bins)
        - bin_numbers
    )
    return midpoints[np.unique(edge_indices.clip(max=len(midpoints) - 1))]


def grow_trees(
    n_trees: int,
    max_depth: int,
    min_leaf_rows: int,
    compute_histograms: HistogramFunction,
) -> list[Splits]:
    """Grow ``n_trees`` trees together, calling ``compute_histograms`` once per level.

    Uses histogram subtraction: only the smaller child's histogram is computed, and its sibling's is
    derived from the parent's.
    """
    forest = [{} for _ in range(n_trees)]
    pending_nodes = [[1]] * n_trees
    parent_histograms = {}
    for _ in range(max_depth):
        if not any(pending_nodes):
            break
        level_histograms = {}
        for tree_idx, (nodes, histograms) in enumerate(
            zip(pending_nodes, compute_histograms(forest, pending_nodes))
        ):
            for node, histogram in zip(nodes, histograms):
                level_histograms[tree_idx, node] = histogram
                if node > 1:
                    level_histograms[tree_idx, node ^ 1] = (
                        parent_histograms[tree_idx, node // 2] - histogram
                    )
        pending_nodes = [[] for _ in forest]
        parent_histograms = level_histograms
        for (tree_idx, node), histogram in level_histograms.items():
            if split := _find_best_split(histogram, min_leaf_rows):
                forest[tree_idx][node], smaller_side = split
                pending_nodes[tree_idx].append(2 * node + smaller_side)
    return forest


def _find_best_split(
    histogram: np.ndarray, min_leaf_rows: int
) -> tuple[tuple[int, int], int] | None:
    """Return the (feature, bin) split that minimizes weighted squared error, and the side with fewer rows.

    Return ``None`` if no valid split reduces the error.
    """
    left_sums = histogram.cumsum(axis=2)
    counts, weights, label_sums = np.stack(
        [left_sums, left_sums[..., -1:] - left_sums], axis=1
    )
    is_valid, (_, parent_weight, parent_sum) = (
        counts.min(axis=0) >= max(min_leaf_rows, 1),
        left_sums[:, 0, -1],
    )
    scores = np.divide(
        label_sums**2, weights, out=np.zeros_like(label_sums), where=is_valid
    ).sum(axis=0)
    feature_idx, bin_idx = divmod(int(scores.argmax()), scores.shape[1])
    if scores[feature_idx, bin_idx] <= parent_sum**2 / parent_weight * (1 + 1e-12):
        return None
    return (feature_idx, bin_idx), int(counts[:, feature_idx, bin_idx].argmin())
