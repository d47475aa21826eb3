"""Exact Kalman filter for ARIMA models on series with missing days (Durbin and Koopman, 2012).

The last two array axes index the series in a batch and the coefficient variants of each series, so a single pass
yields a full gradient. Lag polynomials are indexed by power along the first axis. The noise has unit variance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# After 2**24 days, the effect of the initial state has decayed for stationary models but not for non-stationary ones.
_DOUBLINGS = 24
_START_SEASONS = 8
# This many leading observations are almost always enough to complete the diffuse initialization.
_EARLY_VALUES = 64


class ObservedSeries(NamedTuple):
    """A series prepared for filtering. ``gaps`` counts the missing days before each observation.

    Differencing leaves the initial level, slope and seasonality unknown (diffuse). Observations that first identify
    one of these components carry no information about the noise. ``reveals`` maps their indices to their effect on
    subsequent forecasts, as a convolution matrix. ``log_volume`` corrects the likelihood for gaps between them.
    """

    values: np.ndarray
    gaps: np.ndarray
    reveals: dict[int, np.ndarray]
    log_volume: float

    @classmethod
    def of(
        cls,
        days: np.ndarray,
        values: np.ndarray,
        diffuse_basis: Callable,
        state_size: int,
    ) -> ObservedSeries:
        """Prepare a series for exact filtering.

        ``diffuse_basis`` returns a matrix with one row per day and one column per component removed by differencing.
        """
        basis = diffuse_basis(days[:_EARLY_VALUES])
        diffuse_effects = {}
        offsets = np.arange(state_size)
        projection = np.eye(basis.shape[1])
        lags = offsets[:, None] - offsets
        log_volume = -np.linalg.slogdet(
            diffuse_basis(days[-1] + np.arange(len(projection)))
        )[1]
        for _ in range(len(projection)):
            norms = np.linalg.norm(basis @ projection, axis=1)
            if len(basis) < len(days) and not (norms > 1e-9).any():
                basis = diffuse_basis(days)
                norms = np.linalg.norm(basis @ projection, axis=1)
            if norms[step := int((norms > 1e-9).argmax())] > 1e-9:
                direction = basis[step] @ projection / norms[step]
                effect = (
                    diffuse_basis(days[step] + 1 + offsets) @ direction / norms[step]
                )
                diffuse_effects[step] = np.where(lags >= 0, effect[lags], 0)
                projection = projection - np.outer(direction, direction)
                log_volume = log_volume + np.log(norms[step])
        return cls(
            values, np.diff(days, prepend=days[0] - 1) - 1, diffuse_effects, log_volume
        )

    @classmethod
    def centred(
        cls, days: np.ndarray, values: np.ndarray, period: int
    ) -> ObservedSeries:
        """Subtract the initial seasonal means, which a conditional fit treats as known."""
        phases = days[: _START_SEASONS * period] % period
        initial = values[: _START_SEASONS * period]
        means = (np.bincount(phases, initial, period) + initial.mean()) / (
            np.bincount(phases, None, period) + 1
        )
        return cls(
            values - means[days % period],
            np.diff(days, prepend=days[0] - 1) - 1,
            {},
            0.0,
        )


class FilterResult(NamedTuple):
    """Standardized one-step ``errors``, the sum of their log variances, and the next day's predicted ``state``."""

    errors: np.ndarray
    log_variances: np.ndarray
    state: np.ndarray


class _GapTransition(NamedTuple):
    """Stacked ``transition`` matrices across unobserved days and, optionally, the accumulated ``noise`` covariance."""

    transition: np.ndarray
    noise: np.ndarray | None

    def of(self, index: np.ndarray | int) -> _GapTransition:
        return _GapTransition(
            self.transition[index], None if self.noise is None else self.noise[index]
        )

    def doubled(self) -> _GapTransition:
        transition, noise = self
        return _GapTransition(
            transition @ transition,
            None if noise is None else noise + transition @ noise @ transition.mT,
        )


def multiply_polynomials(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two lag polynomials. ``right`` may be shared by all series and variants."""
    product = np.zeros((len(left) + len(right) - 1, *left.shape[1:]))
    for power, coefficient in enumerate(right):
        product[power : power + len(left)] += left * coefficient
    return product


class StateSpace:
    """State-space form of ``ar(B) differences(B) sales = ma(B) noise``. The first state entry is the day's sales."""

    def __init__(self, ar: np.ndarray, differences: np.ndarray, ma: np.ndarray):
        self.size = max(len(ar) + len(differences) - 2, len(ma))
        self.ar, self.whole = (
            self._padded(poly, self.size + 1)
            for poly in (ar, multiply_polynomials(ar, differences))
        )
        self.ma = ma

    @staticmethod
    def _padded(polynomial: np.ndarray, size: int) -> np.ndarray:
        return np.pad(polynomial, ((0, size - len(polynomial)), (0, 0), (0, 0)))

    def _day(self, polynomial: np.ndarray, noisy: bool = True) -> _GapTransition:
        """Build the one-day transition."""
        ar_coefs, ma_coefs = (
            np.moveaxis(poly, 0, -1)
            for poly in (-polynomial[1:], self._padded(self.ma, self.size))
        )
        transition = np.zeros((*ar_coefs.shape, self.size))
        indices = np.arange(self.size)
        transition[..., indices[:-1], indices[1:]], transition[..., 0] = 1, ar_coefs
        return _GapTransition(
            transition, ma_coefs[..., None] * ma_coefs[..., None, :] if noisy else None
        )

    def _leaps(self, max_gaps: np.ndarray, noisy: bool) -> list[list[_GapTransition]]:
        """Precompute each series' transitions over 1, 2, 4... days, enough to cover its entry in ``max_gaps``."""
        powers = [[] for _ in max_gaps]
        active = np.arange(len(max_gaps))
        power = self._day(self.whole, noisy)
        for bit in range(int(max_gaps.max()).bit_length()):
            is_needed = max_gaps[active] >> bit > 0
            active = active[is_needed]
            power = power.of(is_needed).doubled() if bit else power.of(is_needed)
            for index, series in enumerate(active):
                powers[series].append(power.of(index))
        return powers

    def _first_covariance(self) -> np.ndarray:
        """Return the stationary state covariance of the differenced series, or NaN where it is non-stationary."""
        covariance = np.full((*self.ma.shape[1:], self.size, self.size), np.nan)
        (series, variants), is_active = np.indices(self.ma.shape[1:]), np.ones(
            self.ma.shape[1:], bool
        )
        power = self._day(self.ar)
        for bit in range(_DOUBLINGS):
            series = series[is_active]
            variants = variants[is_active]
            power = power.of(is_active).doubled() if bit else power.of(is_active)
            has_converged = np.abs(power.transition).max(axis=(1, 2)) < 1e-9
            covariance[series[has_converged], variants[has_converged]] = power.noise[
                has_converged
            ]
            if not (is_active := ~has_converged).any():
                break
        return covariance.transpose(2, 3, 0, 1).copy()

    def filter(
        self, batch: Sequence[ObservedSeries], exact: bool = True
    ) -> FilterResult:
        """Run the filter with one step per observation. Crossing a gap of n days takes O(log n) transitions.

        If ``exact`` is false, the state is treated as known. This yields the conditional least squares residuals
        and is several times faster.
        """
        counts = np.array([len(observed.values) for observed in batch])
        ar_coefs = -self.whole[1:]
        values = np.zeros((len(batch), counts.max()))
        gaps = defaultdict(list)
        diffuse_effects = defaultdict(list)
        is_scored = np.arange(counts.max())[:, None] < counts
        powers = self._leaps(_longest_gaps(batch), exact)
        # Only the MA terms are uncertain, except for a few days after a gap or a diffuse observation.
        needs_full_update = np.zeros_like(is_scored)
        transient_steps = self.size - len(self.ma)
        needs_full_update[:transient_steps] = True
        for series, observed in enumerate(batch):
            values[series, : counts[series]] = observed.values
            for step in np.flatnonzero(observed.gaps).tolist():
                gaps[step].append((series, int(observed.gaps[step])))
                needs_full_update[step : step + transient_steps, series] = True
            for step, effect in observed.reveals.items():
                diffuse_effects[step].append((series, effect @ self.whole[:-1, series]))
                (
                    is_scored[step, series],
                    needs_full_update[step + 1 : step + 1 + transient_steps, series],
                ) = (False, True)
        covariance = (
            _StateCovariance(self._first_covariance(), self.ma) if exact else None
        )
        (state, next_state, correction, final_state), last_steps = np.zeros(
            (4, *ar_coefs.shape)
        ), set((counts - 1).tolist())
        # Initialize the errors to the observed values. One copy per variant lets NumPy vectorize over the whole batch.
        errors = values.T.repeat(ar_coefs.shape[2], axis=1).reshape(
            -1, *ar_coefs.shape[1:]
        )
        variances = np.empty_like(errors) if exact else None
        gain = self.ma[1:]
        for step, error in enumerate(errors):
            for series, days in gaps.get(step, ()):
                _propagate_over_gap(
                    state[:, series].T[..., None],
                    covariance.of(series).T if exact else None,
                    powers[series],
                    days,
                )
            np.multiply(ar_coefs, error, out=next_state)
            error -= state[0]
            if exact:
                gain = covariance.advance(
                    needs_full_update[step].nonzero()[0], variances[step]
                )
            next_state[:-1] += state[1:]
            next_state[: len(gain)] += np.multiply(
                gain, error, out=correction[: len(gain)]
            )
            state, next_state = next_state, state
            for series, effect in diffuse_effects.get(step, ()):
                gain_delta = effect - ar_coefs[:, series]
                gain_delta[: len(gain)] -= gain[:, series]
                state[:, series] += gain_delta * error[series]
                if exact:
                    covariance.of(series)[...] += (
                        gain_delta[:, None] * gain_delta * variances[step, series]
                    )
            if step in last_steps:
                final_state[:, counts - 1 == step] = state[:, counts - 1 == step]
        errors[~is_scored] = 0
        if not exact:
            return FilterResult(errors, np.zeros(errors.shape[1:]), final_state)
        variances[~is_scored] = 1
        errors /= np.sqrt(variances)
        return FilterResult(
            errors, np.log(variances, out=variances).sum(axis=0), final_state
        )

    def forecast(
        self, state: np.ndarray, horizons: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """Forecast each series' sales ``horizons`` days after the day of its ``state``, using the first variant."""
        states = [
            np.tile(initial, (len(days), 1))
            for initial, days in zip(state[:, :, 0].T, horizons)
        ]
        for projected, days, powers in zip(
            states,
            horizons,
            self._leaps(np.array([days.max() for days in horizons]), noisy=False),
        ):
            for bit, power in enumerate(powers):
                np.copyto(
                    projected,
                    projected @ power.transition[0].T,
                    where=days[:, None] >> bit & 1 == 1,
                )
        return [projected[:, 0] for projected in states]


class _StateCovariance:
    """The state ``covariance``. Entries outside the MA block are updated only for series that need a full update."""

    def __init__(self, covariance: np.ndarray, ma: np.ndarray):
        self.covariance = covariance
        self.shocks = ma[:, None] * ma
        self.core, self.spare = covariance[: len(ma), : len(ma)], np.empty_like(
            self.shocks[1:, 1:]
        )
        # View each series' variants as a single element so that they are copied together.
        self.items = covariance.view((np.void, covariance.strides[2]))[..., 0]

    def of(self, series: int) -> np.ndarray:
        return self.covariance[:, :, series]

    def advance(
        self, full_update_series: np.ndarray, variance: np.ndarray
    ) -> np.ndarray:
        """Condition on the observation, write its ``variance`` in place, advance a day and return the Kalman gain."""
        ma_block = self.core
        noise_cov = self.shocks
        scratch = self.spare
        size = len(self.core)
        variance[...] = ma_block[0, 0]
        gain = (
            self.covariance[1 : None if len(full_update_series) else size, 0] / variance
        )
        if len(full_update_series):
            prior_cov = self.covariance.take(full_update_series, axis=2)
            next_cov = np.zeros_like(prior_cov)
            np.multiply(
                prior_cov[1:, :1] / prior_cov[0, 0],
                prior_cov[0, 1:],
                out=next_cov[:-1, :-1],
            )
            np.subtract(prior_cov[1:, 1:], next_cov[:-1, :-1], out=next_cov[:-1, :-1])
            next_cov[:size, :size] += noise_cov.take(full_update_series, axis=2)
        np.multiply(gain[: size - 1, None], ma_block[0, 1:], out=scratch)
        np.add(
            np.subtract(ma_block[1:, 1:], scratch, out=scratch),
            noise_cov[:-1, :-1],
            out=ma_block[:-1, :-1],
        )
        ma_block[-1], ma_block[:, -1] = noise_cov[-1], noise_cov[:, -1]
        if len(full_update_series):
            self.items[:, :, full_update_series] = next_cov.view(self.items.dtype)[
                ..., 0
            ]
        return gain


def _longest_gaps(batch: Sequence[ObservedSeries]) -> np.ndarray:
    return np.array([observed.gaps.max() for observed in batch])


def _propagate_over_gap(
    state: np.ndarray,
    covariance: np.ndarray | None,
    powers: list[_GapTransition],
    days: int,
) -> None:
    """Propagate the state and covariance of one series' variants in place across ``days`` missing days."""
    for bit, (transition, noise) in enumerate(powers):
        if days >> bit & 1:
            state[...] = transition @ state.copy()
            if covariance is not None:
                covariance[...] = transition @ covariance.copy() @ transition.mT + noise
