"""Per-series additive model with trend, weekly and yearly seasonality, based on Taylor and Letham (2018)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfcast.models.per_series import PerSeriesModel, Series

_YEAR = 365.25
_VALUES_PER_CHANGEPOINT = 14
_VAGUE_PRIOR = 25.0
_OUTLIER_DEVIATIONS = 2.5


def _fourier_terms(days: np.ndarray, period: float, order: int) -> np.ndarray:
    """Return (cosine, sine) column pairs for the first ``order`` harmonics."""
    phasor = np.exp(2j * np.pi * (days % period) / period)
    return np.cumprod(np.tile(phasor[:, None], order), axis=1).view(float)


def _weighted_gram(
    gram: np.ndarray, design: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Apply ``sample_weights`` to an unweighted Gram matrix, reading only the outlier rows (weight below 1)."""
    outliers = np.flatnonzero(sample_weights < 1)
    downdate = design[outliers] * np.sqrt(1 - sample_weights[outliers, None])
    return gram - downdate.T @ downdate


@dataclass(frozen=True)
class TrendSeasonal(PerSeriesModel):
    """Piecewise linear trend with Fourier seasonality, fitted by penalized least squares.

    Slope changes have a Laplace prior with scale ``changepoint_scale``; smaller values make the trend less
    flexible. Iteratively reweighted least squares applies this prior and downweights bulk sales spikes. It stops
    once no fitted value changes by more than ``tolerance`` times the series' standard deviation.

    Shorter series get a tighter prior on yearly seasonality, which would otherwise absorb the trend.
    The trend is held constant between the last observation and the cutoff.
    """

    weekly_order: int = 3
    yearly_order: int = 10
    changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_scale: float = 0.05
    yearly_scale: float = 0.1
    tolerance: float = 0.002
    max_iterations: int = 200

    min_values = 28
    components = ("trend", "weekly", "yearly")

    def predict(self, batch: list[Series]) -> Sequence[np.ndarray]:
        return [self._decompose(series) for series in batch]

    def _decompose(self, series: Series) -> np.ndarray:
        """Return the forecast and its trend, weekly and yearly components for each target."""
        n_obs = len(series.days)
        span = series.days[-1] - series.days[0]
        days = np.concatenate([series.days, series.target_days])
        trailing_gap = series.target_days[0] - series.steps[0] - series.days[-1]
        time = (
            np.concatenate([series.days, series.target_days - trailing_gap]) - days[0]
        ) / span
        n_knots = min(self.changepoints, n_obs // _VALUES_PER_CHANGEPOINT)
        knots = time[
            np.linspace(0, self.changepoint_range * (n_obs - 1), n_knots + 1).astype(
                int
            )[1:]
        ]
        yearly_scale = self.yearly_scale / (1 + (_YEAR / span) ** 4)
        blocks = [
            np.column_stack(
                [np.maximum(0, time[:, None] - knots), time, np.ones_like(time)]
            ),
            _fourier_terms(days, 7, self.weekly_order),
            _fourier_terms(days, _YEAR, self.yearly_order),
        ]
        prior_variances = np.concatenate(
            [
                np.full(n_knots, 2 * self.changepoint_scale**2),
                np.full(2 + 2 * self.weekly_order, _VAGUE_PRIOR),
                np.repeat(yearly_scale / np.arange(1, self.yearly_order + 1), 2) ** 2,
            ]
        )
        scale = np.abs(series.values).max() or 1.0
        coefs = scale * self._solve(
            np.hstack(blocks)[:n_obs], series.values / scale, prior_variances, n_knots
        )
        coefs_by_block = np.split(
            coefs, np.cumsum([block.shape[1] for block in blocks[:-1]])
        )
        components = [
            block[n_obs:] @ block_coefs
            for block, block_coefs in zip(blocks, coefs_by_block)
        ]
        return np.column_stack([sum(components), *components])

    def _solve(
        self,
        design: np.ndarray,
        values: np.ndarray,
        prior_variances: np.ndarray,
        n_knots: int,
    ) -> np.ndarray:
        sample_weights = np.ones(len(values))
        noise_var = values.var()
        fitted = np.inf
        abs_tolerance = self.tolerance * values.std() + 1e-9
        gram = design.T @ design
        for _ in range(self.max_iterations):
            penalized = _weighted_gram(gram, design, sample_weights) + np.diag(
                (noise_var + 1e-9) / prior_variances
            )
            coefs = np.linalg.solve(penalized, (sample_weights * values) @ design)
            prev_fitted, fitted = fitted, design @ coefs
            if np.abs(fitted - prev_fitted).max() <= abs_tolerance:
                break
            abs_residuals = np.abs(values - fitted) + 1e-12
            noise_var = np.mean(sample_weights * abs_residuals**2)
            sample_weights = np.minimum(
                1, _OUTLIER_DEVIATIONS * abs_residuals.mean() / abs_residuals
            )
            prior_variances[:n_knots] = (
                self.changepoint_scale * np.abs(coefs[:n_knots]) + 1e-9
            )
        return coefs
