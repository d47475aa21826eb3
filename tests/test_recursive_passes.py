"""Tests for the number and cost of the passes that per-series boosting makes over its training data."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest

from shelfcast.models import recursive_boosted
from tests.frames import as_series, generate_weekly_sales


def test_computes_sums_and_counts_in_one_pass_per_lag(monkeypatch):
    calls = []

    def spy(func):
        return lambda *args: calls.append(func) or func(*args)

    overrides = {
        "bincount": spy(np.bincount),
        "add": SimpleNamespace(at=spy(np.add.at)),
        "random": np.random,
    }
    monkeypatch.setattr(
        recursive_boosted, "np", SimpleNamespace(**vars(np) | overrides)
    )
    model = recursive_boosted.RecursiveBoosted(trees=2)
    model.predict([as_series(generate_weekly_sales(100))])
    assert len(calls) == model.trees * (model.depth * len(model.lags) + 1)


def test_low_volume_series_use_fewer_bins_in_mixed_batch(monkeypatch):
    model = recursive_boosted.RecursiveBoosted(trees=3)
    bin_counts = set()
    batch = [
        as_series(generate_weekly_sales(150, seed, size=0.2 if seed else 50))
        for seed in range(40)
    ]
    expected = [model.predict([series])[0] for series in batch]
    best_splits = type(model)._best_splits
    monkeypatch.setattr(
        type(model),
        "_best_splits",
        lambda *args: bin_counts.add(args[-1][1]) or best_splits(*args),
    )
    np.testing.assert_allclose(model.predict(batch), expected, rtol=1e-12)
    assert 2 * min(bin_counts) < max(bin_counts) == model.bins


@pytest.mark.parametrize(("lags", "bins"), [(4, 32), (1, 2), (6, 300)])
def test_routes_examples_to_child_nodes_with_one_lookup(monkeypatch, lags, bins):
    rng = np.random.default_rng(0)
    lookups = []
    original_at = recursive_boosted._at
    features = rng.integers(bins, size=(lags, 500))
    node = rng.integers(20, size=500)
    lag = rng.integers(lags, size=20)
    threshold = np.append(rng.integers(bins, size=19), bins)
    monkeypatch.setattr(
        recursive_boosted,
        "_at",
        lambda *args: lookups.append(args) or original_at(*args),
    )
    children = recursive_boosted._NodeRouter(features, bins).children(
        node, lag, threshold
    )
    np.testing.assert_array_equal(
        children, 2 * node + (features[lag[node], np.arange(500)] > threshold[node])
    )
    assert len(lookups) == 1
