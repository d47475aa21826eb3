"""A global one-step-ahead linear model, applied recursively within the JVM."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_mean
from shelfcast.functions.numeric import coalesce_non_negative
from shelfcast.models.base import Forecaster
from shelfcast.operators.history import (
    MIN_EXAMPLES,
    STEP_LAGS,
    build_lagged_examples,
    n_values,
    pack_history,
)
from shelfcast.operators.timeline import HORIZON
from shelfcast.sources.scratch import materialize


@dataclass(frozen=True)
class RecursiveLinear(Forecaster):
    """Least-squares regression on the ``lags`` of all series. Steps past ``horizon`` repeat the last forecast."""

    lags: tuple[int, ...] = STEP_LAGS
    horizon: int = HORIZON

    def fit(self, history: DataFrame) -> np.ndarray:
        """Return the intercept followed by one coefficient per lag, using the minimum-norm solution if not unique.

        A single aggregation reduces all examples to their means and covariances.
        """
        columns = [*(f"lag_{lag}" for lag in self.lags), "sales"]
        upper_indices = np.triu_indices(len(columns))
        means, upper_covariances = (
            build_lagged_examples(history, self.lags)
            .agg(
                F.array(*map(F.avg, columns)),
                F.array(
                    *(
                        F.covar_pop(columns[i], columns[j])
                        for i, j in zip(*upper_indices)
                    )
                ),
            )
            .first()
        )
        if means[0] is None:
            return np.zeros(len(columns))
        covariance = np.zeros((len(columns), len(columns)))
        covariance[upper_indices] = covariance.T[upper_indices] = upper_covariances
        # The slopes are only identifiable along directions in which the features vary, and the fit must
        # pass through the means. Least squares on just these constraints gives the minimum-norm solution.
        eigenvalues, eigenvectors = np.linalg.eigh(covariance[:-1, :-1])
        has_variance = eigenvalues > max(
            1e-11 * eigenvalues.max(), 1e-24 * max(mean**2 for mean in means)
        )
        eigenvectors = eigenvectors[:, has_variance].T
        constraints = np.vstack(
            [np.pad(eigenvectors, ((0, 0), (1, 0))), [1.0, *means[:-1]]]
        )
        rhs = np.append(
            eigenvectors @ covariance[:-1, -1] / eigenvalues[has_variance], means[-1]
        )
        return np.linalg.lstsq(constraints, rhs)[0]

    def forecast(self, train: DataFrame, targets: DataFrame) -> DataFrame:
        return self.forecast_history(materialize(pack_history(train)), targets)

    def forecast_history(self, history: DataFrame, targets: DataFrame) -> DataFrame:
        intercept, *slopes = self.fit(history).tolist()
        max_lag = max(self.lags)

        def append_forecast(values: Column, _: Column) -> Column:
            terms = (
                slope * F.element_at(values, -lag)
                for slope, lag in zip(slopes, self.lags)
            )
            return F.array_append(
                values, coalesce_non_negative(sum(terms, F.lit(intercept)))
            )

        context = F.slice("values", -max_lag, max_lag).cast("array<double>")
        forecast_path = F.aggregate(
            F.sequence(F.lit(1), F.lit(self.horizon)), context, append_forecast
        )
        paths_df = history.select(
            "id",
            F.when(n_values() >= max_lag + MIN_EXAMPLES, forecast_path).alias("_path"),
            array_mean("values").alias("_mean"),
        )
        return targets.join(paths_df, "id", "left").select(
            *targets.columns,
            coalesce_non_negative(
                F.get("_path", max_lag - 1 + F.least("step", F.lit(self.horizon))),
                "_mean",
            ).alias("prediction"),
            F.isnull("_path").alias("fallback"),
        )
