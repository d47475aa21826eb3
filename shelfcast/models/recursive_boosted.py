"""Recursive forecasting with a one-step-ahead boosted model per series."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from shelfcast.models.per_series import PerSeriesModel, Series
from shelfcast.operators.history import MIN_EXAMPLES, STEP_LAGS

# Number of series trained together, small enough to keep their examples in the CPU cache.
_SIDE_BY_SIDE = 32


@dataclass(frozen=True)
class RecursiveBoosted(PerSeriesModel):
    """Gradient-boosted trees with squared error loss on binned lag features.

    MLlib trains one model per job, which does not scale to a model per series. Here training is
    vectorized across a batch: each series has its own root node, and one histogram pass covers
    a full tree level for all series. The children of node ``k`` are ``2k`` and ``2k + 1``.
    ``seed`` breaks ties between lags with equal split gain.
    """

    lags: tuple[int, ...] = STEP_LAGS
    trees: int = 150
    learning_rate: float = 0.02
    depth: int = 3
    min_leaf_rows: int = 10
    bins: int = 32
    seed: int = 42

    batch_size = 256

    @property
    def min_values(self) -> int:
        return max(self.lags) + MIN_EXAMPLES

    def predict(self, batch: list[Series]) -> Sequence[np.ndarray]:
        edges = np.stack([self._bin_edges(series.values) for series in batch])
        forecasts = {}
        # The series with the most bins sets the histogram width, so group series with similar bin counts.
        order = np.isfinite(edges).sum(axis=1).argsort(kind="stable")
        for indices in np.split(order, range(_SIDE_BY_SIDE, len(batch), _SIDE_BY_SIDE)):
            forecasts.update(
                zip(indices, self._paths([batch[i] for i in indices], edges[indices]))
            )
        return [forecasts[i] for i in range(len(batch))]

    def _paths(self, batch: list[Series], edges: np.ndarray) -> list[np.ndarray]:
        base_scores, splits, leaf_values = self._fit(batch, edges)
        roots = np.arange(len(batch))
        tree_indices = np.arange(self.trees)[:, None]
        values = np.stack([series.values[-max(self.lags) :] for series in batch])
        for _ in range(max(series.steps.max() for series in batch)):
            features = (
                values[:, [-lag for lag in self.lags], None] > edges[:, None, :]
            ).sum(axis=2)
            node = roots
            for lag, threshold in splits:
                node = 2 * node + (
                    features[roots, lag[tree_indices, node]]
                    > threshold[tree_indices, node]
                )
            values = np.column_stack(
                [
                    values,
                    np.maximum(
                        0, base_scores + leaf_values[tree_indices, node].sum(axis=0)
                    ),
                ]
            )
        return [
            path[max(self.lags) - 1 + series.steps]
            for path, series in zip(values, batch)
        ]

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Return midpoints between adjacent distinct values, reduced to quantile edges if there are too many."""
        distinct = np.unique(values)
        edges = np.append(
            (distinct[:-1] + distinct[1:]) / 2, np.full(self.bins, np.inf)
        )
        if len(distinct) <= self.bins:
            return edges[: self.bins - 1]
        return edges[
            np.searchsorted(
                distinct,
                np.sort(values)[np.arange(1, self.bins) * len(values) // self.bins],
            )
        ]

    def _fit(
        self, batch: list[Series], edges: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Return per-series base scores, per-level splits (lag and threshold by tree and node), and leaf values."""
        max_lag = max(self.lags)
        binned = [
            np.searchsorted(series_edges, series.values)
            for series_edges, series in zip(edges, batch)
        ]
        features = np.array(
            [
                np.concatenate([bin_ids[max_lag - lag : -lag] for bin_ids in binned])
                for lag in self.lags
            ]
        )
        roots = np.repeat(
            np.arange(len(batch)), [len(bin_ids) - max_lag for bin_ids in binned]
        )
        base_scores = np.array([series.values[max_lag:].mean() for series in batch])
        residuals = (
            np.concatenate([series.values[max_lag:] for series in batch])
            - base_scores[roots]
        )
        # Interleave the series so that consecutive additions don't stall on the same histogram cell.
        interleaved_order = np.concatenate(
            [np.arange(len(bin_ids) - max_lag) for bin_ids in binned]
        ).argsort(kind="stable")
        features, roots, residuals = (
            array.take(interleaved_order, axis=-1)
            for array in (features, roots, residuals)
        )
        num_bins = features.max() + 1
        rng = np.random.default_rng(self.seed)
        splits = [[] for _ in range(self.depth)]
        leaf_values = []
        router = _NodeRouter(features, self.bins)
        # An imaginary part of 1 lets a single pass compute both the sum and the count of the residuals.
        complex_residuals = residuals + 1j
        levels = [
            _LevelBuffers(features, roots, len(batch), level, num_bins)
            for level in range(self.depth)
        ]
        for _ in range(self.trees):
            node = roots
            lag_order = rng.permutation(len(self.lags))
            for level_splits, level in zip(splits, levels):
                level_splits.append(
                    self._best_splits(
                        level,
                        lag_order,
                        node,
                        complex_residuals,
                        (level.nodes, num_bins),
                    )
                )
                node = router.children(node, *level_splits[-1])
            sums = np.zeros(len(batch) << self.depth, complex)
            np.add.at(sums, node, complex_residuals)
            leaf_values.append(
                self.learning_rate * sums.real / np.maximum(sums.imag, 1)
            )
            complex_residuals -= _at(leaf_values[-1].astype(complex), node)
        return (
            base_scores,
            [np.stack(level_splits, axis=1) for level_splits in splits],
            np.stack(leaf_values),
        )

    def _best_splits(
        self,
        level: _LevelBuffers,
        lag_order: np.ndarray,
        node: np.ndarray,
        complex_residuals: np.ndarray,
        shape: tuple[int, int],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's highest-gain lag and last left bin. If no split is valid, all examples go left."""
        (num_nodes, num_bins), histograms = shape, level.histograms
        histograms.fill(0)
        for cell_indices, histogram in zip(level.cells(lag_order, node), histograms):
            np.add.at(histogram.ravel(), cell_indices, complex_residuals)
        left_stats = histograms.cumsum(axis=1, out=histograms)
        counts, sums = child_stats = level.sides
        counts[0], sums[0] = left_stats.imag, left_stats.real
        np.subtract(child_stats[:, 0, :, -1:], child_stats[:, 0], out=child_stats[:, 1])
        is_too_small = np.minimum(*counts) < self.min_leaf_rows
        sums *= sums
        sums /= np.maximum(counts, 1, out=counts)
        gain = np.where(is_too_small, -1, sums[0] + sums[1]).reshape(-1, num_nodes)
        best_split = gain.argmax(axis=0)
        lag_position, threshold = np.divmod(best_split, num_bins)
        return lag_order[lag_position], np.where(
            gain[best_split, np.arange(num_nodes)] < 0, self.bins, threshold
        )


class _LevelBuffers:
    """Per-example histogram offsets and preallocated sum buffers, reused by every tree at one depth.

    Histograms are laid out by bin, then by node, so NumPy's inner loops run over all nodes rather than a few bins.
    """

    def __init__(
        self,
        features: np.ndarray,
        roots: np.ndarray,
        series: int,
        depth: int,
        width: int,
    ):
        self.nodes = series << depth
        self.is_top = depth == 0
        index_dtype = np.min_scalar_type(width * self.nodes)
        self.firsts = (
            features * self.nodes + roots
            if self.is_top
            else (features * self.nodes).astype(index_dtype)
        )
        self.histograms = np.empty((len(features), width, self.nodes), complex)
        self.sides = np.empty((2, 2, *self.histograms.shape))

    def cells(self, lag_order: np.ndarray, node: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the examples' flat histogram indices for each lag in ``lag_order``."""
        if self.is_top:
            return (self.firsts[lag] for lag in lag_order)
        downcast_node = node.astype(self.firsts.dtype)
        return ((self.firsts[lag] + downcast_node).astype(np.intp) for lag in lag_order)


class _NodeRouter:
    """Routes examples to child nodes with one lookup each, by packing a node's thresholds for all lags into a word."""

    def __init__(self, features: np.ndarray, bins: int):
        self.rows = np.zeros(
            (features.shape[1], -(-len(features) // 4) * 4), np.min_scalar_type(bins)
        )
        self.bins = bins
        self.rows[:, : len(features)] = features.T

    def children(
        self, node: np.ndarray, lag: np.ndarray, threshold: np.ndarray
    ) -> np.ndarray:
        """Return each example's child node, given every node's split."""
        node_thresholds = np.full(
            (len(lag), self.rows.shape[1]), self.bins, self.rows.dtype
        )
        node_thresholds[np.arange(len(lag)), lag] = threshold
        is_above = self.rows > _at(node_thresholds, node)
        children = (
            reduce(np.bitwise_or, is_above.view(np.uint32).T)
            .astype(bool)
            .astype(node.dtype)
        )
        children += node
        children += node
        return children


def _at(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Gather entries at indices known to be in bounds. Wrap mode is faster than bounds checking."""
    return values.take(places, axis=0, mode="wrap")
