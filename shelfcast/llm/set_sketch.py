"""SetSketch (Ertl, 2021): a compact sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Each register stores the minimum of one exponentially distributed hash per element, quantized to a power of
``BASE``. The probability that two sets collide in a register is at least their Jaccard similarity.
"""

from __future__ import annotations

import math

import numpy as np

from shelfcast.llm.support.words import MULTIPLIER, scramble

# With these values, 16-bit registers cover cardinalities of 1 to 10**18, and disjoint sets collide in 1 of 4,000.
BASE, RATE = 1.001, 20.0
REGISTER = np.dtype("<u2")
_BISECTIONS = 20


def compute_sketches(
    elements: np.ndarray, set_sizes: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute one row of ``n_registers`` registers per set. Empty sets produce all zeros.

    ``elements`` holds the concatenated 64-bit elements of all sets. Each element generates ascending points with
    exponential spacing, and each point is assigned to a register by hash. An element stops once it can no longer
    lower any of its set's minima, so elements of large sets generate little more than one point on average.
    """
    minima = np.full((len(set_sizes), n_registers), np.inf)
    seeds = elements.view(np.uint64)
    set_idx = np.repeat(np.arange(len(set_sizes)), set_sizes)
    last_points, n_points = np.zeros(len(seeds)), 0
    while len(seeds):
        counters = (
            np.arange(
                n_points, n_points := n_points + n_points // 3 + 1, dtype=np.uint64
            )
            + 1
        )
        hashes = scramble(seeds + counters[:, None] * MULTIPLIER)
        points = last_points - np.log(((hashes >> 32) + 0.5) / 2**32).cumsum(axis=0)
        register_idx = ((hashes & 0xFFFFFFFF) * n_registers >> 32).view(np.int64)
        np.minimum.at(
            minima.reshape(-1),
            (set_idx * n_registers + register_idx).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_idx])
        seeds = seeds[active]
        set_idx = set_idx[active]
        last_points = points[-1, active]
    quantized = np.floor(1 - np.log(minima / (RATE * n_registers)) / math.log(BASE))
    return quantized.clip(0, np.iinfo(REGISTER).max).astype(REGISTER)


def merged(sketches: np.ndarray) -> np.ndarray:
    """Merge sketches, one per row, into the sketch of the union of their sets."""
    return sketches.max(axis=0, initial=0)


class JointEstimate:
    """Jaccard similarity estimator for sketch pairs, one pair per row. Sets must be non-empty and of known size."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self.outcomes = np.array(
            [
                compare(left, right).sum(axis=1)
                for compare in (np.greater, np.less, np.equal)
            ]
        )
        self.shares = np.array([left_sizes, right_sizes]) / (left_sizes + right_sizes)
        self.highest = self.shares.min(axis=0) / self.shares.max(axis=0)

    def log_likelihood(self, jaccard: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of the observed greater/less/equal register counts, given ``jaccard``."""
        p_greater = -np.log1p(
            (self.shares[::-1] * jaccard - self.shares) * (1 - 1 / BASE)
        ) / math.log(BASE)
        probabilities = np.vstack([p_greater, 1 - p_greater.sum(axis=0)])
        return (self.outcomes * np.log(probabilities.clip(np.finfo(float).tiny))).sum(
            axis=0
        )

    def jaccard(self) -> np.ndarray:
        """Return the maximum likelihood estimate, found by bisection on the slope of the concave log-likelihood."""
        low = np.zeros(len(self.highest))
        width = self.highest
        for _ in range(_BISECTIONS):
            width = width / 2
            low = low + width * (
                self.log_likelihood(low + 1.001 * width)
                > self.log_likelihood(low + 0.999 * width)
            )
        return low + width / 2

    def may_reach(self, threshold: float, min_ratio: float) -> np.ndarray:
        """Return whether any similarity >= ``threshold`` has at least ``min_ratio`` times the maximum likelihood."""
        mle = self.jaccard()
        log_ratio = self.log_likelihood(
            np.maximum(mle, threshold)
        ) - self.log_likelihood(mle)
        return log_ratio >= math.log(min_ratio)
