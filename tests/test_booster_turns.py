"""Test that fits large enough to saturate the cluster never keep their training data on disk concurrently."""

from __future__ import annotations

from functools import partial

from shelfcast.models import median_boosting
from shelfcast.models.boosted import GlobalBoosted
from shelfcast.operators.rolling import add_lags
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import Workspace, checkpoint
from tests.frames import daily, generate_weekly_sales


def test_large_fits_run_sequentially(spark, monkeypatch):
    events, original_exit = [], Workspace.__exit__
    monkeypatch.setattr(median_boosting, "BUSY_ROWS_PER_CORE", 0, raising=False)
    monkeypatch.setattr(
        Workspace, "__enter__", lambda workspace: events.append("store") or workspace
    )
    monkeypatch.setattr(
        Workspace,
        "__exit__",
        lambda workspace, *exc_info: original_exit(workspace, *exc_info)
        or events.append("free"),
    )
    train_df = checkpoint(
        add_lags(daily(spark, {"a": generate_weekly_sales(200)}), [7])
    )
    run_concurrently(
        spark,
        dict.fromkeys(
            ["model", "trial"], partial(GlobalBoosted(trees=1, leaves=4).fit, train_df)
        ),
    )
    assert events == ["store", "free", "store", "free"]
