"""Balanced-parentheses tree representation, navigated using per-block minimum and maximum excess.

Implements the range min-max tree of Navarro and Sadakane (2014), with queries vectorised over all nodes.
"""

from __future__ import annotations

import numpy as np

from shelfcast.llm.support.batches import counts_to_offsets

BLOCK_SIZE = 16
_BLOCK_OFFSETS = np.arange(BLOCK_SIZE)
_INT64_MAX = np.iinfo(np.int64).max


class BlockMinima:
    """Range-minimum index over integers. ``above`` recursively indexes the block minima so queries can skip blocks."""

    def __init__(self, values: np.ndarray):
        self.blocks = np.append(
            values, np.full(BLOCK_SIZE - len(values) % BLOCK_SIZE, _INT64_MAX)
        ).reshape(-1, BLOCK_SIZE)
        self.above = (
            BlockMinima(self.blocks.min(axis=1)) if len(self.blocks) > 1 else None
        )

    def first_at_most(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the first index at or after each start whose value is at most the threshold. A match must exist."""
        block_idx, offsets = np.divmod(starts, BLOCK_SIZE)
        matches = (self.blocks[block_idx] <= thresholds[:, None]) & (
            _BLOCK_OFFSETS >= offsets[:, None]
        )
        if (unmatched := ~matches.any(axis=1)).any():
            block_idx[unmatched] = self.above.first_at_most(
                block_idx[unmatched] + 1, thresholds[unmatched]
            )
            matches[unmatched] = (
                self.blocks[block_idx[unmatched]] <= thresholds[unmatched, None]
            )
        return block_idx * BLOCK_SIZE + matches.argmax(axis=1)

    def lowest(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the minimum of each range ``[start, stop)``, or the maximum int64 value if the range is empty."""
        first_block = starts // BLOCK_SIZE
        last_block = stops // BLOCK_SIZE
        minima = _INT64_MAX
        for block_idx in (first_block, last_block):
            positions = block_idx[:, None] * BLOCK_SIZE + _BLOCK_OFFSETS
            in_range = (starts[:, None] <= positions) & (positions < stops[:, None])
            minima = np.minimum(
                minima,
                self.blocks[block_idx].min(axis=1, where=in_range, initial=_INT64_MAX),
            )
        if (has_inner := first_block + 1 < last_block).any():
            minima[has_inner] = np.minimum(
                minima[has_inner],
                self.above.lowest(first_block[has_inner] + 1, last_block[has_inner]),
            )
        return minima


class BalancedParentheses:
    """A tree encoded as ``bits``: true for an opening parenthesis and false for a closing one.

    Nodes are numbered in preorder, and every method returns one value per node.
    """

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.excess = np.cumsum(np.where(bits, 1, -1))
        self.minima, self.negated_maxima = BlockMinima(self.excess), BlockMinima(
            -self.excess
        )
        self.opens = np.flatnonzero(bits)
        self.depths = self.excess[self.opens] - 1
        self.closes = self.find_close(self.opens)

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Return the matching close of each opening parenthesis: the first later position with a lower excess."""
        return self.minima.first_at_most(opens, self.excess[opens] - 1)

    def subtree_ends(self) -> np.ndarray:
        """Return the first node after each subtree, i.e. the number of opening parentheses before its close."""
        return counts_to_offsets(self.bits)[self.closes]

    def leaves(self) -> np.ndarray:
        """Count the leaves in each subtree, as a difference of ranks of the pattern ``()``."""
        leaf_rank = counts_to_offsets(self.bits[:-1] & ~self.bits[1:])
        return leaf_rank[self.closes] - leaf_rank[self.opens]

    def parents(self) -> np.ndarray:
        """Return each node's parent, i.e. its nearest enclosing pair. The root is its own parent."""
        node_by_close = np.zeros(len(self.bits), np.int64)
        node_by_close[self.closes] = np.arange(len(self.opens))
        return node_by_close[
            self.minima.first_at_most(self.closes, np.maximum(self.depths - 1, 0))
        ]

    def deepest(self) -> np.ndarray:
        """Return the maximum depth in each subtree."""
        return -self.negated_maxima.lowest(self.opens, self.closes) - 1
