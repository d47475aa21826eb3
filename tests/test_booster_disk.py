"""Test the disk usage of the global boosted model during training."""

from __future__ import annotations

import numpy as np

from shelfcast.models import median_boosting
from shelfcast.models.boosted import GlobalBoosted
from shelfcast.operators.rolling import add_lags
from shelfcast.sources.scratch import Workspace, checkpoint
from tests.frames import daily, generate_weekly_sales


def test_replays_last_trees_instead_of_checkpointing_examples_again(spark, monkeypatch):
    train_df = checkpoint(
        add_lags(
            daily(
                spark,
                {str(seed): generate_weekly_sales(200, seed) for seed in range(3)},
            ),
            [7, 14],
        )
    )
    estimator = GlobalBoosted(trees=4, trees_per_step=1, learning_rate=0.5, leaves=4)
    checkpoints = []
    original_advance = Workspace.advance
    monkeypatch.setattr(
        Workspace,
        "advance",
        lambda workspace, state: checkpoints.append(state)
        or original_advance(workspace, state),
    )
    expected_trees = estimator.fit(train_df).trees.trees
    assert len(checkpoints) == 1
    for num_replayed_trees, expected_checkpoints in ((0, 4), (2, 3)):
        checkpoints.clear()
        monkeypatch.setattr(median_boosting, "_REPLAYED_TREES", num_replayed_trees)
        np.testing.assert_equal(estimator.fit(train_df).trees.trees, expected_trees)
        assert len(checkpoints) == expected_checkpoints
