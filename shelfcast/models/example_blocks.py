"""Compressed blocks of training examples for gradient boosting (one byte per feature) and their per-task aggregates.

Summed values are rounded to binary fractions, so the sums are exact regardless of how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfcast.models.trees import Splits, leaf_nodes
from shelfcast.sources.packing import coalesce_batches

BLOCKS = (
    "validates boolean, size long, examples binary, fitted binary, errors array<double>"
)
# Residual histogram bins are 1/256 wide near 0 (in scaled units) and 1/16 of the residual far from 0.
_BIN_SCALE, _FURTHEST_BIN = 16, 448
# Maximum number of trees that share a node's histogram. Each tree doubles the histogram's size.
_SHARING_TREES = 5


class ExampleBlock(NamedTuple):
    """Per-example random keys, scales, scaled targets and scaled predictions. ``bins`` has one array per feature."""

    keys: np.ndarray
    units: np.ndarray
    wanted: np.ndarray
    fitted: np.ndarray
    bins: list[np.ndarray]

    @classmethod
    def opened(
        cls, examples: bytes, fitted: bytes | None, start: float
    ) -> ExampleBlock:
        """Deserialize a block. Predictions default to ``start`` if none have been stored yet."""
        keys, scales, sales, *bins = _deserialize_arrays(examples)
        scales = scales.astype(float)
        return cls(
            keys,
            scales,
            sales / scales,
            _deserialize_arrays(fitted)[0] if fitted else np.full(len(keys), start),
            bins,
        )

    def after(
        self, forest: Sequence[Splits], values: Sequence[np.ndarray]
    ) -> ExampleBlock:
        """Return the block with the trees' leaf ``values`` added to its predictions."""
        updates = (
            leaf_values.take(self.leaves(splits))
            for splits, leaf_values in zip(forest, values)
        )
        return self._replace(fitted=reduce(np.add, updates, self.fitted))

    def leaves(self, splits: Splits) -> np.ndarray:
        """Return the leaf index of each example, with leaves numbered from left to right."""
        n_examples = len(self.keys)
        depth = max(splits, default=0).bit_length()
        path_bits = np.zeros((depth, n_examples), bool)
        stack = [(1, np.ones(n_examples, bool))]
        while stack:
            node, node_mask = stack.pop()
            if node in splits:
                feature, threshold = splits[node]
                right_mask = node_mask & (self.bins[feature] > threshold)
                path_bits[node.bit_length() - 1] |= right_mask
                stack += [
                    (2 * node, node_mask ^ right_mask),
                    (2 * node + 1, right_mask),
                ]
        # Read as a binary number, an example's path is its position in the last level of a perfect binary tree.
        positions = np.zeros(n_examples, np.min_scalar_type(2**depth - 1))
        for level_bits in path_bits.view(np.uint8):
            positions += positions + level_bits
        widths = [2 ** (depth + 1 - node.bit_length()) for node in leaf_nodes(splits)]
        return np.repeat(np.arange(len(widths)), widths).take(positions)


class _SharedNode(NamedTuple):
    """A node shared by ``trees``, with its path ``turns`` (feature, threshold, side) and output indices ``places``."""

    turns: frozenset[tuple[int, int, int]]
    trees: tuple[int, ...]
    places: tuple[int, ...]


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    batch = pa.record_batch(list(arrays), list(map(str, range(len(arrays)))))
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_arrays(serialized: bytes) -> list[np.ndarray]:
    batch = pa.ipc.open_stream(
        serialized, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return [column.to_numpy() for column in batch.columns]


def _shared_nodes(
    forest: Sequence[Splits], wanted: Sequence[Sequence[int]]
) -> list[_SharedNode]:
    nodes_by_path = {}
    for index, (tree, node) in enumerate(
        (tree, node) for tree, nodes in enumerate(wanted) for node in nodes
    ):
        path = (node >> shift for shift in range(node.bit_length() - 1))
        nodes_by_path.setdefault(
            frozenset((*forest[tree][n // 2], n % 2) for n in path), []
        ).append((tree, index))
    return [
        _SharedNode(conditions, *zip(*group[offset : offset + _SHARING_TREES]))
        for conditions, group in nodes_by_path.items()
        for offset in range(0, len(group), _SHARING_TREES)
    ]


def _members(
    nodes: Sequence[_SharedNode],
    columns: Sequence[np.ndarray],
    is_sampled: Sequence[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each node, yield its rows sampled by any of its trees and a per-row bitmask of the trees that sampled it."""
    bitmasks = {}
    for conditions, trees, _ in nodes:
        if trees not in bitmasks:
            bitmasks[trees] = sum(
                is_sampled[tree].view(np.uint8) * 2**bit
                for bit, tree in enumerate(trees)
            )
        masks = (
            columns[i] > threshold if is_right else columns[i] <= threshold
            for i, threshold, is_right in conditions
        )
        rows = reduce(np.logical_and, masks, bitmasks[trees] > 0).nonzero()[0]
        yield rows, bitmasks[trees].take(rows)


def _stored(*values) -> pa.RecordBatch:
    dtypes = pa.bool_(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.float64())
    names = [field.split()[0] for field in BLOCKS.split(",")]
    return pa.record_batch(
        [pa.array([value], dtype) for value, dtype in zip(values, dtypes)], names
    )


def binned(
    edges: Sequence[np.ndarray], size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin ``inputs`` and pack them with ``validates``, ``key``, ``unit`` and ``sales`` into ``BLOCKS``.

    Each block holds about ``size`` rows.
    """
    bin_dtype = np.min_scalar_type(max(map(len, edges)))
    for table in coalesce_batches(batches, size):
        validation_flags = table["validates"].to_numpy()
        for is_validation in np.unique(validation_flags).tolist():
            rows = table.filter(validation_flags == is_validation)
            features = (
                rows["inputs"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(rows), -1)
            )
            bins = (
                np.searchsorted(bin_edges, values).astype(bin_dtype)
                for bin_edges, values in zip(edges, features.T)
            )
            keys, scales, sales = (
                rows[name].to_numpy() for name in ("key", "unit", "sales")
            )
            yield _stored(
                is_validation,
                len(rows),
                _serialize_arrays(keys.astype(np.uint32), scales, sales, *bins),
                None,
                [],
            )


def split_sums(
    forest: Sequence[Splits],
    wanted: Sequence[Sequence[int]],
    drawn: Sequence[int],
    mixers: np.ndarray,
    row_share: float,
    bins: int,
    blocks: Iterable[ExampleBlock],
) -> np.ndarray:
    """Build histograms indexed by ``drawn`` feature, ``wanted`` node, residual sign and bin.

    The real part holds the weight and the imaginary part holds the count. Each tree samples the ``row_share`` of
    examples with the lowest hash, computed as the key times the tree's odd multiplier in ``mixers``. Trees share
    more nodes as the data grows. Shared nodes are aggregated once, grouped by the set of trees that sampled each row.
    """
    nodes = _shared_nodes(forest, wanted)
    offsets = np.cumsum([0, *(2 ** len(node.trees) for node in nodes)])
    sums = np.zeros((len(drawn), offsets[-1], 3, bins), complex)
    for block in blocks:
        columns = [block.bins[feature] for feature in drawn]
        stats = np.rint(block.units * 256) / 256 + 1j
        signs = np.sign(block.wanted - block.fitted).astype(int) + 1
        is_sampled = [
            block.keys * multiplier <= np.uint32(row_share * (2**32 - 1))
            for multiplier in mixers
        ]
        node_rows, bitmasks = zip(*_members(nodes, columns, is_sampled))
        rows = np.concatenate(node_rows)
        groups = np.repeat(offsets[:-1], list(map(len, node_rows))) + np.concatenate(
            bitmasks
        )
        bin_offsets = (3 * groups + signs.take(rows)) * bins
        row_stats = stats.take(rows)
        for column, histogram in zip(columns, sums):
            np.add.at(histogram.ravel(), bin_offsets + column.take(rows), row_stats)
    sums_by_node = {
        index: sums[
            :, offset + np.flatnonzero(np.arange(2 ** len(node.trees)) >> bit & 1)
        ].sum(axis=1)
        for node, offset in zip(nodes, offsets)
        for bit, index in enumerate(node.places)
    }
    return np.stack([sums_by_node[index] for index in range(len(sums_by_node))], axis=1)


def leaf_sums(forest: Sequence[Splits], blocks: Iterable[ExampleBlock]) -> np.ndarray:
    """Aggregate residuals by tree and leaf.

    The last axis holds the weight per log-scale bin, then the weighted residual per bin, then the weighted sign sum.
    """
    n_leaves = 1 + max(map(len, forest))
    n_bins = 2 * _FURTHEST_BIN + 1
    sums = np.zeros((len(forest), n_leaves * n_bins), complex)
    sign_sums = np.zeros((len(forest), n_leaves))
    for block in blocks:
        residuals = block.wanted - block.fitted
        bins = np.rint(_BIN_SCALE * np.arcsinh(_BIN_SCALE * residuals)).clip(
            -_FURTHEST_BIN, _FURTHEST_BIN
        )
        bins = bins.astype(int) + _FURTHEST_BIN
        signed_weights = block.units * np.sign(residuals)
        stats = block.units + 1j * (np.rint(block.units * residuals * 2**16) / 2**16)
        for tree, splits in enumerate(forest):
            leaf_indices = block.leaves(splits)
            np.add.at(sums[tree], leaf_indices * n_bins + bins, stats)
            np.add.at(sign_sums[tree], leaf_indices, signed_weights)
    sums = sums.reshape(len(forest), n_leaves, n_bins)
    return np.dstack([sums.real, sums.imag, sign_sums])


def moved(
    forest: Sequence[Splits],
    values: Sequence[np.ndarray],
    start: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield ``BLOCKS`` with leaf ``values`` added to the predictions and total absolute ``errors`` after each tree."""
    for batch in batches:
        for row in batch.to_pylist():
            block = ExampleBlock.opened(row["examples"], row["fitted"], start)
            errors = []
            fitted = block.fitted
            for splits, leaf_values in zip(forest, values):
                fitted = fitted + leaf_values.take(block.leaves(splits))
                errors.append(
                    (block.units * np.abs(block.wanted - np.maximum(fitted, 0))).sum()
                )
            yield _stored(
                row["validates"],
                row["size"],
                row["examples"],
                _serialize_arrays(fitted),
                errors,
            )
