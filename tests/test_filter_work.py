"""Tests that one series in a batch adds no Kalman filter overhead for the others."""

from __future__ import annotations

import numpy as np

from shelfcast.models import kalman
from shelfcast.models.arima import SeasonalArima
from tests.frames import as_series, generate_weekly_sales


def test_long_gap_and_nonstationary_coefficients_add_no_overhead_to_other_series(
    monkeypatch,
):
    model = SeasonalArima()
    squaring_counts = []
    original_doubled = kalman._GapTransition.doubled
    days = [np.r_[:50, 1074:1124], *[np.r_[:50, 51:101]] * 9]
    batch = model._observed(
        [
            as_series(generate_weekly_sales(100, seed), series_days)
            for seed, series_days in enumerate(days)
        ]
    )
    coefficients = np.tile([0.1, 0.1, -0.5, 0.1, 0.1, -0.5], (len(batch), 1, 1))
    coefficients[1, 0, 0] = 1.2
    monkeypatch.setattr(
        kalman._GapTransition,
        "doubled",
        lambda gap: squaring_counts.append(len(gap.transition))
        or original_doubled(gap),
    )
    unbatched_costs = [
        model._costs(coefficients[[i]], [series])[0][0]
        for i, series in enumerate(batch)
    ]
    unbatched_squarings = sum(squaring_counts)
    np.testing.assert_allclose(
        model._costs(coefficients, batch)[0], unbatched_costs, rtol=1e-12
    )
    assert sum(squaring_counts) == 2 * unbatched_squarings and np.isinf(
        unbatched_costs
    ).ravel().tolist() == [i == 1 for i in range(10)]


def test_state_initialization_includes_weekday_first_observed_late():
    days = np.array([day for day in range(200) if day % 7 or day > 150])
    (observed,) = SeasonalArima()._observed(
        [as_series(generate_weekly_sales(len(days)), days)]
    )
    assert len(observed.reveals) == 8 and days[max(observed.reveals)] == 154
