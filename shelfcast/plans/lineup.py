"""Model registry: builds forecasters for jobs by name and applies their configuration."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace

from shelfcast.config import Config, apply_overrides
from shelfcast.evaluation.bands import BandForecaster, SeriesConformal
from shelfcast.models.additive import TrendSeasonal
from shelfcast.models.arima import SeasonalArima
from shelfcast.models.base import Forecaster
from shelfcast.models.baselines import GlobalMean, SeriesMean, WeekdayMean, WeeklyNaive
from shelfcast.models.boosted import GlobalBoosted
from shelfcast.models.ensemble import ENSEMBLE_WEIGHTS, SERVING_WEIGHTS, Ensemble
from shelfcast.models.lstm import GlobalLstm
from shelfcast.models.pretrained import PretrainedSampler
from shelfcast.models.recursive_boosted import RecursiveBoosted
from shelfcast.models.recursive_linear import RecursiveLinear
from shelfcast.models.recursive_pooled import RecursivePooled
from shelfcast.models.sampling import ResampledPaths, SamplingForecaster
from shelfcast.models.seasonal_ridge import SeasonalRidge
from shelfcast.models.sequence import GlobalSequence
from shelfcast.operators.timeline import HORIZON

MODEL_FACTORIES: Mapping[str, Callable[[Config], Forecaster]] = {
    "arima": lambda config: SeasonalArima(),
    "additive": lambda config: TrendSeasonal(),
    "boosted": lambda config: GlobalBoosted(
        target_encoding=config.features.target_encoding
    ),
    "recurrent": lambda config: GlobalSequence(horizon=max(config.horizon, HORIZON)),
    "lstm": lambda config: GlobalLstm(horizon=max(config.horizon, HORIZON)),
    "zeroshot": lambda config: ResampledPaths(),
    "pretrained": lambda config: PretrainedSampler(config.path("pretrained")),
    "recursive_boosted": lambda config: RecursiveBoosted(),
    "recursive_linear": lambda config: RecursiveLinear(
        horizon=max(config.horizon, HORIZON)
    ),
    "recursive_pooled": lambda config: RecursivePooled(
        horizon=max(config.horizon, HORIZON)
    ),
    "seasonal_ridge": lambda config: SeasonalRidge(),
    "global_mean": lambda config: GlobalMean(),
    "series_mean": lambda config: SeriesMean(),
    "weekly_naive": lambda config: WeeklyNaive(),
    "weekday_mean": lambda config: WeekdayMean(),
}
MODEL_NAMES = (*MODEL_FACTORIES, "ensemble")


def build_model(
    name: str, config: Config, leak_free: bool = False, precomputed: bool = False
) -> Forecaster:
    """Build the named forecaster with its settings from ``config``.

    With ``leak_free``, the boosted model ignores existing feature columns and builds only features known
    a full horizon ahead. If those are ``precomputed``, it reuses them and ignores only the leaking ones.
    """
    for model_name in (name, *config.models):
        if model_name not in MODEL_NAMES:
            raise ValueError(
                f"Unknown model {model_name!r}; choose from {', '.join(MODEL_NAMES)}."
            )
    settings = config.models.get(name, {})
    if name == "ensemble":
        weights = settings.get("weights", ENSEMBLE_WEIGHTS)
        model = Ensemble(
            {
                member: build_model(member, config, leak_free, precomputed)
                for member in weights
            },
            weights,
        )
    else:
        model = MODEL_FACTORIES[name](config)
    if leak_free and precomputed and name == "boosted":
        model = replace(model, ignored=config.features.leaking(config.horizon))
    elif leak_free and name == "boosted":
        model = replace(
            model,
            features=config.features.leak_free(config.horizon),
            horizon=config.horizon,
        )
    return apply_overrides(model, settings)


def build_point_model(name: str, config: Config) -> Forecaster:
    """Build the named point forecaster for serving, where sales are the only input.

    'boosted' therefore maps to the per-series recursive model. Sampling models return their median, and
    the ensemble redistributes the weight of a failed member so that the failure does not bias it low.
    """
    if name == "ensemble":
        members = {
            member: build_point_model(member, config) for member in SERVING_WEIGHTS
        }
        return Ensemble(members, SERVING_WEIGHTS, reweight=True)
    model = build_model("recursive_boosted" if name == "boosted" else name, config)
    return (
        replace(model, point="median")
        if isinstance(model, SamplingForecaster)
        else model
    )


def build_served_model(name: str, config: Config) -> BandForecaster:
    """Add per-series intervals to ``build_point_model``: quantiles for sampling models, otherwise conformal."""
    model = build_point_model(name, config)
    return (
        model
        if isinstance(model, SamplingForecaster)
        else SeriesConformal(model, config.coverage)
    )
