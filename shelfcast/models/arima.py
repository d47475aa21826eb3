"""Per-series seasonal ARIMA, fitted by exact maximum likelihood."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.kalman import ObservedSeries, StateSpace, multiply_polynomials
from shelfcast.models.per_series import PerSeriesModel, Series, map_histories
from shelfcast.operators.history import n_values

_FINITE_DIFF_STEP = 1e-6
_PROBE_STEP = 0.01
_PRECISE_DAYS = 2**13
# The conditional cost only approximates the exact one, so its tolerance is relaxed by this factor.
_ROUGHER = 10


@dataclass(frozen=True)
class SeasonalArima(PerSeriesModel):
    """ARIMA with ``order`` (p, d, q) and ``seasonal_order`` (P, D, Q, period in days) on calendar days.

    Missing days are treated as unobserved: the Kalman filter propagates uncertainty across gaps of months or years.
    AR terms are constrained to be stationary, and MA terms are unconstrained. Fitting stops when neither a
    quasi-Newton step nor changing one coefficient by 0.01 improves the log-likelihood by more than ``tolerance``.

    If ``exact`` is false, fitting stops at the conditional least squares estimate that initializes the exact fit.
    Forecasts always use the exact filter. Double precision is insufficient for gaps over 22 years (e.g. from a
    mistyped date), so such a series has no ``estimate`` and is forecast from the observations after the gap.
    """

    order: tuple[int, int, int] = (2, 1, 2)
    seasonal_order: tuple[int, int, int, int] = (1, 1, 1, 7)
    exact: bool = True
    tolerance: float = 0.02
    max_iterations: int = 200

    @property
    def coefficients(self) -> list[str]:
        """Coefficient names, in order. Seasonal terms of order 1 have no lag suffix."""
        return [
            kind if count == 1 and kind.startswith("s") else f"{kind}{lag}"
            for kind, count in self._counts.items()
            for lag in range(1, count + 1)
        ]

    @property
    def _counts(self) -> dict[str, int]:
        return {
            "ar": self.order[0],
            "ma": self.order[2],
            "sar": self.seasonal_order[0],
            "sma": self.seasonal_order[2],
        }

    @property
    def _differences(self) -> np.ndarray:
        lags = [1] * self.order[1] + [self.seasonal_order[3]] * self.seasonal_order[1]
        return reduce(
            np.convolve, (_lag_polynomial(-np.ones(1), lag) for lag in lags), np.ones(1)
        )

    @property
    def _state_size(self) -> int:
        return self._state_space(np.zeros((1, 1, len(self.coefficients)))).size

    @property
    def min_values(self) -> int:
        return (self._state_size // self.seasonal_order[3] + 2) * self.seasonal_order[3]

    def predict(self, batch: list[Series]) -> Sequence[np.ndarray]:
        """Forecast with the series' ``fitted`` coefficients if present; otherwise fit them first."""
        batch = [_truncate_for_precision(series) for series in batch]
        observed = self._observed(batch)
        stored_coefs = [series.fitted for series in batch]
        model = self._state_space(
            (
                self._fit(batch, observed)
                if stored_coefs[0] is None
                else np.array(stored_coefs)
            )[:, None]
        )
        return model.forecast(
            model.filter(observed).state,
            [series.target_days - series.days[-1] - 1 for series in batch],
        )

    def estimate(self, history: DataFrame) -> DataFrame:
        """Return ``n_values``, the ``coefficients``, ``sigma2`` and ``log_likelihood`` for each non-empty series.

        The likelihood is conditional on the consecutive observations consumed by differencing. If a series has no
        such run, too few values or no residual variance, or the fit fails, estimates are null and ``fallback`` is true.
        """
        fits = map_histories(
            history.filter(n_values() > 0),
            self._estimates,
            self.min_values,
            self.batch_size,
        )
        names = [*self.coefficients, "sigma2", "log_likelihood"]
        estimate_cols = (
            F.get("outputs", i).alias(name) for i, name in enumerate(names)
        )
        count = n_values().cast("long").alias("n_values")
        return fits.select(
            "id", count, *estimate_cols, F.isnull("outputs").alias("fallback")
        )

    def forecast_from(
        self, estimates: DataFrame, history: DataFrame, targets: DataFrame
    ) -> DataFrame:
        """Forecast with stored ``estimates`` in one filter pass. Series without estimates fall back to their mean."""
        stored_coefs = estimates.filter("NOT fallback").select(
            "id", F.array(*self.coefficients).alias("fitted")
        )
        return self.forecast_history(
            history.join(stored_coefs.hint("merge"), "id", "left"), targets
        )

    def _estimates(self, batch: list[Series]) -> np.ndarray:
        truncated = [_truncate_for_precision(series) for series in batch]
        observed = self._observed(truncated)
        diff_degree = len(self._differences) - 1
        coefficients = self._fit(truncated, observed)
        costs, variances, _ = self._costs(coefficients[:, None], observed)
        estimates = np.hstack([coefficients, variances, -costs])
        for row, series in zip(estimates, batch):
            longest_run = np.unique(
                series.days - np.arange(len(series.days)), return_counts=True
            )[1].max()
            if longest_run < diff_degree or np.diff(series.days).max() > _PRECISE_DAYS:
                row[:] = np.nan
        return estimates

    def _observed(self, batch: list[Series]) -> list[ObservedSeries]:
        state_size = self._state_size
        return [
            ObservedSeries.of(
                series.days,
                series.values,
                partial(self._unknowns, series.days),
                state_size,
            )
            for series in batch
        ]

    def _unknowns(self, observed_days: np.ndarray, days: np.ndarray) -> np.ndarray:
        """Return a basis for the null space of the differencing operator: seasonal and overall polynomials in time."""
        _, seasonal_d, _, period = self.seasonal_order
        powers = ((days - observed_days[0]) / (np.ptp(observed_days) + 1))[
            :, None
        ] ** np.arange(seasonal_d + self.order[1])
        seasonal = np.eye(period)[days % period, :, None] * powers[:, None, :seasonal_d]
        return np.hstack(
            [seasonal.reshape(len(days), period * seasonal_d), powers[:, seasonal_d:]]
        )

    def _state_space(self, coefficients: np.ndarray) -> StateSpace:
        """Build the state-space model from an array of shape (series, candidate, coefficient)."""
        ar, ma, sar, sma, _ = np.split(
            np.moveaxis(coefficients, -1, 0), np.cumsum(list(self._counts.values()))
        )
        period = self.seasonal_order[3]
        return StateSpace(
            multiply_polynomials(
                _lag_polynomial(-ar, 1), _lag_polynomial(-sar, period)
            ),
            self._differences,
            multiply_polynomials(_lag_polynomial(ma, 1), _lag_polynomial(sma, period)),
        )

    def _costs(
        self, coefficients: np.ndarray, batch: list[ObservedSeries], exact: bool = True
    ) -> tuple[np.ndarray, ...]:
        """Return negative log-likelihoods, ML variances, and residuals whose sum of squares is monotonic in the cost.

        The cost is infinite for candidates that are non-stationary or whose residuals are only rounding error.
        """
        counts, log_volumes, scales = np.array(
            [
                (
                    len(obs.values) - len(obs.reveals),
                    obs.log_volume,
                    np.abs(obs.values).max(),
                )
                for obs in batch
            ]
        ).T[:, :, None]
        with np.errstate(all="ignore"):
            residuals, log_variances, _ = self._state_space(coefficients).filter(
                batch, exact
            )
            variances = (residuals**2).sum(axis=0) / counts
            costs = (
                counts * (np.log(2 * np.pi * variances) + 1) + log_variances
            ) / 2 + log_volumes
            costs[~(variances > (1e-10 * scales) ** 2)] = np.inf
            return costs, variances, residuals * np.exp(log_variances / (2 * counts))

    def _fit(self, raw_batch: list[Series], batch: list[ObservedSeries]) -> np.ndarray:
        """Minimize the conditional cost and then the exact cost, starting from exponential smoothing coefficients.

        The exact cost has saddle points at MA unit roots, so the optimizer restarts from any better neighbour.
        """
        initial_coefs = [
            -0.85 * (name in ("ma1", "sma", "sma1")) for name in self.coefficients
        ]
        centred = [
            ObservedSeries.centred(series.days, series.values, self.seasonal_order[3])
            for series in raw_batch
        ]
        start_points = np.tile(initial_coefs, (len(batch), 2, 1))
        start_points[:, 0], _ = self._descend(start_points[:, 0], centred, exact=False)
        # A very long gap can distort the conditional fit, so use the exact cost to choose the starting point.
        best = start_points[
            np.arange(len(batch)), self._costs(start_points, batch)[0].argmin(axis=1)
        ]
        probes = _PROBE_STEP * np.vstack(
            [np.eye(len(initial_coefs)), -np.eye(len(initial_coefs))]
        )
        active = np.arange(len(batch) if initial_coefs and self.exact else 0)
        for _ in range(self.max_iterations):
            if not (active_batch := [batch[i] for i in active]):
                break
            best[active], cost = self._descend(best[active], active_batch, exact=True)
            costs = self._costs(best[active, None] + probes, active_batch)[0]
            improved = costs.min(axis=1) < cost - self.tolerance
            active = active[improved]
            best[active] += probes[costs[improved].argmin(axis=1)]
        return best

    def _slopes(
        self, coefficients: np.ndarray, batch: list[ObservedSeries], exact: bool
    ) -> tuple[np.ndarray, ...]:
        """Return the cost, gradient and Gauss-Newton Hessian approximation for each series."""
        # Variance and rounding error grow with gap length, so the finite-difference step must grow too.
        n_coefs = coefficients.shape[1]
        step_sizes = _FINITE_DIFF_STEP * np.sqrt(
            [[1 + obs.gaps.max()] for obs in batch]
        )
        costs, _, residuals = self._costs(
            coefficients[:, None]
            + step_sizes[:, None] * np.eye(n_coefs + 1, n_coefs, -1),
            batch,
            exact,
        )
        jacobian = ((residuals[..., 1:] - residuals[..., :1]) / step_sizes).swapaxes(
            0, 1
        )
        noise_var = (residuals[..., 0] ** 2).sum(axis=0) / [
            len(obs.values) for obs in batch
        ]
        cost = np.where(np.isfinite(costs).all(axis=1), costs[:, 0], np.inf)
        with np.errstate(all="ignore"):
            return (
                cost,
                (costs[:, 1:] - costs[:, :1]) / step_sizes,
                jacobian.mT @ jacobian / noise_var[:, None, None],
            )

    def _descend(
        self, best: np.ndarray, batch: list[ObservedSeries], exact: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Minimize the cost for all series at once using damped steps, accepted or rejected per series.

        Gauss-Newton is inaccurate near a unit root, so the exact fit switches to BFGS updates after the first step.
        """
        cost, grad, hessian = self._slopes(best, batch, exact)
        damping, active = np.full(len(batch), 30.0), np.flatnonzero(np.isfinite(cost))
        for _ in range(self.max_iterations):
            damped = hessian[active] + damping[active, None, None] * np.eye(
                best.shape[1]
            )
            step = -np.linalg.solve(damped, grad[active, :, None])
            not_converged = -(step[..., 0] * grad[active]).sum(
                axis=1
            ) > self.tolerance * (1 if exact else _ROUGHER)
            active, step = active[not_converged], step[not_converged]
            if not len(active):
                break
            trial = best[active] + step[..., 0]
            trial_cost, trial_grad, gauss_newton = self._slopes(
                trial, [batch[i] for i in active], exact
            )
            grad_diff = (trial_grad - grad[active])[..., None]
            predicted_diff = hessian[active] @ step
            with np.errstate(all="ignore"):
                update = grad_diff @ grad_diff.mT / (
                    grad_diff.mT @ step
                ) - predicted_diff @ predicted_diff.mT / (predicted_diff.mT @ step)
                is_convex = ((grad_diff.mT @ step)[:, 0, 0] > 0) & np.isfinite(
                    update
                ).all(axis=(1, 2))
            hessian[active[is_convex]] += update[is_convex]
            improved = trial_cost < cost[active]
            damping[active] = np.where(
                improved, damping[active] / 3, 10 * damping[active] + 10
            )
            accepted = active[improved]
            best[accepted], cost[accepted], grad[accepted] = (
                trial[improved],
                trial_cost[improved],
                trial_grad[improved],
            )
            if not exact:
                hessian[accepted] = gauss_newton[improved]
        return best, cost


def _truncate_for_precision(series: Series) -> Series:
    start = np.flatnonzero(
        np.diff(series.days, prepend=series.days[0]) > _PRECISE_DAYS
    ).max(initial=0)
    return series._replace(days=series.days[start:], values=series.values[start:])


def _lag_polynomial(coefficients: np.ndarray, spacing: int) -> np.ndarray:
    """Build the lag polynomial ``1 + c1 B^s + c2 B^2s + ...``."""
    terms = np.zeros((len(coefficients) * spacing + 1, *coefficients.shape[1:]))
    terms[0], terms[spacing::spacing] = 1, coefficients
    return terms
