"""Weighted ensembles of forecasters."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import coalesce_non_negative, finite_or_null
from shelfcast.models.base import Forecaster
from shelfcast.session import run_skipping_failures
from shelfcast.sources.scratch import checkpoint

# Weights for the backtest ensemble and for the lighter ensemble used in per-series serving.
ENSEMBLE_WEIGHTS = {
    "boosted": 0.45,
    "recurrent": 0.25,
    "zeroshot": 0.15,
    "additive": 0.15,
}
SERVING_WEIGHTS = {"boosted": 0.45, "recurrent": 0.30, "zeroshot": 0.25}


def normalize_weights(weights: Mapping[str, float]) -> dict[str, float]:
    """Rescale the weights to sum to 1, unless their sum is already within 0.001 of 1."""
    total = sum(weights.values())
    if total <= 0:
        raise ValueError(f"Blend weights must have a positive sum: {dict(weights)}")
    divisor = total if abs(total - 1) > 1e-3 else 1.0
    return {name: weight / divisor for name, weight in weights.items()}


def pivot_predictions(
    forecasts: DataFrame, members: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Pivot to a ``predictions`` array per key with each member's finite forecast or null, ignoring duplicate rows."""
    member_aggs = (
        F.max(F.when(F.col("model") == name, finite_or_null("prediction")))
        for name in members
    )
    return (
        forecasts.filter(F.col("model").isin(*members))
        .groupBy(*keys)
        .agg(F.array(*member_aggs).alias("predictions"))
    )


def member_columns(members: Sequence[str]) -> dict[str, Column]:
    """Map each member name to its element of the ``predictions`` array."""
    return {name: F.get("predictions", i) for i, name in enumerate(members)}


def weighted_sum(
    predictions: Mapping[str, Column], weights: Mapping[str, float]
) -> Column:
    """Return the weighted sum of member predictions, treating nulls as 0."""
    return sum(
        weight * F.zeroifnull(predictions[name])
        for name, weight in normalize_weights(weights).items()
    )


def blend(
    forecasts: DataFrame, weights: Mapping[str, float], keys: Sequence[str]
) -> DataFrame:
    """Compute ``prediction`` per key as the weighted sum of each ``model``'s forecast, floored at 0."""
    blended = coalesce_non_negative(
        weighted_sum(member_columns(list(weights)), weights)
    )
    return pivot_predictions(forecasts, list(weights), keys).select(
        *keys, blended.alias("prediction")
    )


@dataclass(frozen=True)
class Ensemble(Forecaster):
    """Runs its members concurrently and blends their forecasts. The output also has one column per member.

    A failed member is logged and contributes 0, unless ``reweight`` redistributes its weight to the others.
    """

    members: Mapping[str, Forecaster]
    weights: Mapping[str, float] = field(default_factory=ENSEMBLE_WEIGHTS.copy)
    reweight: bool = False

    def __post_init__(self):
        if set(self.members) != set(normalize_weights(self.weights)):
            raise ValueError(
                f"Members {sorted(self.members)} do not match weights {sorted(self.weights)}."
            )

    @property
    def needs_features(self) -> bool:
        return any(member.needs_features for member in self.members.values())

    def forecast(self, train: DataFrame, targets: DataFrame) -> DataFrame:
        return self._run(
            targets,
            lambda member, member_targets: member.forecast(train, member_targets),
        )

    def forecast_history(self, history: DataFrame, targets: DataFrame) -> DataFrame:
        return self._run(
            targets,
            lambda member, member_targets: member.forecast_history(
                history, member_targets
            ),
        )

    def _run(
        self,
        targets: DataFrame,
        forecast_fn: Callable[[Forecaster, DataFrame], DataFrame],
    ) -> DataFrame:
        targets = checkpoint(targets)

        def run_member(name: str) -> DataFrame:
            member = self.members[name]
            forecasts = forecast_fn(
                member,
                (
                    targets
                    if member.needs_features
                    else targets.select("id", "date", "step")
                ),
            )
            # Materialize here so that a failure is isolated to this member instead of failing the blend.
            return checkpoint(
                forecasts.select("id", "date", "prediction", F.lit(name).alias("model"))
            )

        results = run_skipping_failures(
            targets.sparkSession,
            {name: partial(run_member, name) for name in self.members},
        )
        if not results:
            raise RuntimeError("Every member of the ensemble failed.")
        names = list(self.members)
        columns = member_columns(names)
        weights = {
            name: self.weights[name] for name in (results if self.reweight else names)
        }
        pivoted_df = pivot_predictions(
            reduce(DataFrame.unionByName, results.values()), names, ["id", "date"]
        )
        return targets.join(pivoted_df, ["id", "date"], "left").select(
            *targets.columns,
            *(column.alias(name) for name, column in columns.items()),
            coalesce_non_negative(weighted_sum(columns, weights)).alias("prediction"),
        )
