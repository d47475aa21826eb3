"""Tests that fitting the pooled model on aggregated cells matches fitting on individual examples."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.models.recursive_pooled import RecursivePooled
from shelfcast.operators.history import STEP_LAGS, pack_history
from shelfcast.sources.scratch import Workspace, checkpoint
from tests.frames import daily, generate_weekly_sales


def test_leaf_values_from_aggregated_cells_match_weighted_mean_residuals(
    spark, monkeypatch
):
    series = {
        str(seed): generate_weekly_sales(200, seed, 1 + seed) for seed in range(4)
    }
    staged_counts = []
    original_stage = Workspace.stage
    monkeypatch.setattr(
        Workspace,
        "stage",
        lambda self, df: staged_counts.append(df.count()) or original_stage(self, df),
    )
    model = RecursivePooled(trees=2, depth=2, bins=2).fit(
        checkpoint(pack_history(daily(spark, series)))
    )
    assert staged_counts and max(staged_counts) <= 2**5

    windows = np.vstack([sliding_window_view(sales, 29) for sales in series.values()])
    scales = windows[:, :-1].mean(axis=1) + 1
    features = np.column_stack(
        [*(windows[:, -1 - lag] / scales for lag in STEP_LAGS), scales]
    )
    residuals = windows[:, -1] / scales
    for tree, learning_rate in zip(model.trees, [1, 0.6], strict=True):
        leaves = tree.leaves_of(features)
        means = [
            np.average(residuals[leaves == leaf], weights=scales[leaves == leaf])
            for leaf in np.unique(leaves)
        ]
        assert len(means) > 2
        np.testing.assert_allclose(
            tree.values[tree.inputs < 0], learning_rate * np.array(means), atol=1e-4
        )
        residuals = residuals - tree.values[leaves]
