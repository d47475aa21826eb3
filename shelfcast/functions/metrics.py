"""Forecast error metrics as aggregate expressions, usable with any ``groupBy``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def residual(actual: str = "sales", predicted: str = "prediction") -> Column:
    """Return the per-row error, which is positive when the forecast is too low."""
    return F.col(actual).cast("double") - F.col(predicted)


def _abs_as_double(column_name: str) -> Column:
    return F.abs(F.col(column_name).cast("double"))


def _percent_error(actual: str, predicted: str, denominator: Column) -> Column:
    return F.avg(100 * F.abs(residual(actual, predicted)) / denominator)


def mean_residual(actual: str = "sales", predicted: str = "prediction") -> Column:
    """Forecast bias: the mean of actual minus predicted."""
    return F.avg(residual(actual, predicted))


def mae(actual: str = "sales", predicted: str = "prediction") -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(residual(actual, predicted)))


def rmse(actual: str = "sales", predicted: str = "prediction") -> Column:
    """Root mean squared error."""
    error = residual(actual, predicted)
    return F.sqrt(F.avg(error * error))


def mape(
    actual: str = "sales", predicted: str = "prediction", least_base: float = 1.0
) -> Column:
    """Mean absolute percentage error, with the denominator floored at ``least_base``."""
    return _percent_error(
        actual, predicted, F.greatest(_abs_as_double(actual), F.lit(least_base))
    )


def shifted_mape(actual: str = "sales", predicted: str = "prediction") -> Column:
    """MAPE with ``abs(actual) + 1`` as the denominator, as reported in the per-series views."""
    return _percent_error(actual, predicted, _abs_as_double(actual) + 1)


def smape(actual: str = "sales", predicted: str = "prediction") -> Column:
    """Symmetric mean absolute percentage error, from 0 to 200."""
    return _percent_error(
        actual,
        predicted,
        (_abs_as_double(actual) + _abs_as_double(predicted)) / 2 + 1e-8,
    )


def wrmsse(mse: str = "mse", scale: str = "scale", weight: str = "dollars") -> Column:
    """Weighted mean of each row's root mean squared scaled error; null if the weights sum to 0."""
    rmsse = F.sqrt(F.col(mse) / (F.col(scale) + 1e-8))
    return F.try_divide(F.sum(F.col(weight) * rmsse), F.sum(weight))


METRICS = {
    "mae": mae,
    "rmse": rmse,
    "mape": mape,
    "smape": smape,
    "mean_residual": mean_residual,
}


def metric_columns(*names: str, predicted: str = "prediction") -> list[Column]:
    """Return the requested metric expressions, each aliased to its name."""
    return [METRICS[name](predicted=predicted).alias(name) for name in names]


def series_metric_columns(predicted: str = "prediction") -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``mape`` (shifted MAPE) columns used by the per-series views."""
    return [
        *metric_columns("mae", "rmse", predicted=predicted),
        shifted_mape(predicted=predicted).alias("mape"),
    ]
