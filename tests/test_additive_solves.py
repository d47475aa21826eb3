"""Test the additive model's reweighted least squares solver."""

from __future__ import annotations

import numpy as np

from shelfcast.models import additive


def test_weighted_gram_reads_only_outlier_rows_and_matches_full_computation():
    design = np.random.default_rng(0).normal(size=(50, 4))
    weights = np.ones(50)
    weights[[3, 17]] = 0.25, 0.001
    outliers_only = np.where(weights[:, None] < 1, design, np.nan)
    np.testing.assert_allclose(
        additive._weighted_gram(design.T @ design, outliers_only, weights),
        design.T * weights @ design,
    )
