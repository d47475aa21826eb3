"""Expressions for building and evaluating prediction intervals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import as_column, floor_at_zero

# Actuals within this distance of a bound count as covered, so rounding error does not affect coverage.
TOLERANCE = 1e-9


def validate_coverage(coverage: float) -> None:
    """Raise ``ValueError`` unless the coverage target is strictly between 0 and 1."""
    if not 0 < coverage < 1:
        raise ValueError(
            f"The coverage target must lie strictly between 0 and 1, not at {coverage}."
        )


def conformal_rank(n_scores: Column, coverage: float) -> Column:
    """Return the 1-based rank of the score that achieves the coverage target, capped at ``n_scores``."""
    validate_coverage(coverage)
    return F.least(
        F.ceil((n_scores + 1) * F.lit(Decimal(str(coverage)))).cast("long"), n_scores
    )


def conformal_level(n_scores: Column, coverage: float) -> Column:
    """Return the coverage target with a finite-sample correction for the calibration set size."""
    return F.try_divide(conformal_rank(n_scores, coverage), n_scores)


def interval_bounds(
    prediction: Column | str, half_width: Column | str
) -> dict[str, Column]:
    """Return ``lower`` and ``upper`` around a prediction. Demand is non-negative, so ``lower`` is floored at 0."""
    prediction = as_column(prediction)
    half_width = as_column(half_width)
    return {
        "lower": floor_at_zero(prediction - half_width),
        "upper": prediction + half_width,
    }


def is_covered() -> Column:
    """Check whether ``sales`` is between ``lower`` and ``upper``, inclusive."""
    return F.col("sales").between(
        F.col("lower") - TOLERANCE, F.col("upper") + TOLERANCE
    )


def coverage_rate() -> Column:
    """Return an aggregate expression for the fraction of actuals inside their interval."""
    return F.avg(is_covered().cast("double"))


def mean_width() -> Column:
    """Return an aggregate expression for the mean interval width."""
    return F.avg(F.col("upper") - F.col("lower"))
