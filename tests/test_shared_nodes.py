"""Tests that nodes shared by trees in the same boosting step are aggregated only once."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np

from shelfcast.models import example_blocks
from shelfcast.models.example_blocks import ExampleBlock, split_sums
from shelfcast.models.trees import Tree

ROWS, BINS = 2000, 8
RNG = np.random.default_rng(0)
BLOCK = ExampleBlock(
    RNG.integers(2**32, size=ROWS, dtype=np.uint32),
    *RNG.integers(1, 5, (3, ROWS)).astype(float),
    list(RNG.integers(BINS, size=(3, ROWS), dtype=np.uint8)),
)
HASH_MULTIPLIERS = RNG.integers(2**32, size=10, dtype=np.uint32) | 1


def test_split_sums_match_per_tree_subsamples_with_fewer_additions(monkeypatch):
    forest = [{1: (0, 3), 3: (1, 4)}] * 7 + [
        {1: (1, 4), 2: (0, 3)},
        {1: (0, 3), 3: (1, 5)},
        {},
    ]
    requested_nodes = [[2, 6]] * 7 + [[5], [6], []]
    addition_counts = []
    expected = []
    add_spy = SimpleNamespace(
        at=lambda out, indices, values: addition_counts.append(len(indices))
        or np.add.at(out, indices, values)
    )
    monkeypatch.setattr(
        example_blocks, "np", SimpleNamespace(**vars(np) | {"add": add_spy})
    )
    sums = split_sums(
        forest, requested_nodes, [0, 1, 2], HASH_MULTIPLIERS, 0.8, BINS, [BLOCK]
    )
    signs = np.sign(BLOCK.wanted - BLOCK.fitted).astype(int) + 1
    for splits, nodes, multiplier in zip(forest, requested_nodes, HASH_MULTIPLIERS):
        for node in nodes:
            mask = BLOCK.keys * multiplier <= 0.8 * (2**32 - 1)
            histograms = np.zeros((3, 3, BINS), complex)
            while node > 1:
                feature, threshold = splits[node // 2]
                mask = mask & ((BLOCK.bins[feature] > threshold) == node % 2)
                node = node // 2
            for histogram, bins in zip(histograms, BLOCK.bins):
                np.add.at(histogram, (signs[mask], bins[mask]), BLOCK.units[mask] + 1j)
            expected.append(histograms)
    np.testing.assert_array_equal(sums, np.stack(expected, axis=1))
    assert sum(addition_counts) < sums.imag.sum() / 2


def test_assigns_examples_to_correct_leaves_in_unbalanced_tree():
    for splits in ({}, {1: (0, 3), 2: (1, 1), 5: (2, 6), 10: (0, 0)}):
        tree = Tree.of(splits, [np.arange(BINS) + 0.5] * 3)
        expected_leaves = tree.leaves_of(np.column_stack(BLOCK.bins))
        np.testing.assert_array_equal(
            np.flatnonzero(tree.inputs < 0)[BLOCK.leaves(splits)], expected_leaves
        )
