"""Numeric expressions following the library's convention that missing values are null, never NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark orders NaN above infinity, so one comparison rejects both.
    return F.when(F.abs(value) < math.inf, as_column(value))


def floor_at_zero(value: Column | str) -> Column:
    """Replace negative values with 0. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(value <= 0, 0.0).otherwise(value)


def coalesce_non_negative(*columns: Column | str) -> Column:
    """Return the first non-null value, floored at 0, or 0 if all values are null."""
    return F.greatest(F.lit(0.0), F.coalesce(*columns))


def snap_to_zero(value: Column | str, tolerance: float) -> Column:
    """Set values within ``tolerance`` of 0 to exactly 0 to remove floating-point noise."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(as_column(value))
