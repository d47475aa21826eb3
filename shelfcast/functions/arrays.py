"""Expressions for building, filtering and computing statistics on array columns."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(elements: list, element_type: str) -> Column:
    """Build a large array literal, sent to the JVM in one call rather than one per element."""
    return F.from_json(F.lit(json.dumps(elements)), f"array<{element_type}>")


def filter_by_label(
    values: Column | str, labels: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the non-null values whose corresponding element in ``labels`` satisfies ``predicate``.

    Looking labels up by index would be quadratic: the optimizer may inline the array expression
    into the lambda, which then rebuilds the whole array for every element.
    """
    return F.array_compact(
        F.zip_with(values, labels, lambda value, label: F.when(predicate(label), value))
    )


def array_sum(values: Column | str) -> Column:
    """Return the sum of a null-free array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def array_mean(values: Column | str) -> Column:
    """Return the mean of a null-free array, or null if it is empty."""
    return F.try_divide(array_sum(values), F.array_size(values))


def array_stddev(values: Column | str) -> Column:
    """Return the population standard deviation of a null-free array, or null if it is empty."""
    # Store the mean in the accumulator so that it is computed once, not once per element.
    return F.aggregate(
        values,
        F.struct(array_mean(values).alias("mean"), F.lit(0.0).alias("squares")),
        lambda acc, value: acc.withField(
            "squares", acc.squares + (value - acc.mean) ** 2
        ),
        lambda acc: F.sqrt(F.try_divide(acc.squares, F.array_size(values))),
    )


def interpolate(lower: Column, upper: Column, position: Column) -> Column:
    """Linearly interpolate between the values at the floor and ceiling of ``position``."""
    return lower + (upper.cast("double") - lower) * (position - F.floor(position))


def sorted_quantile(values: Column | str, quantile: Column | float) -> Column:
    """Return the linearly interpolated quantile of a null-free array sorted in ascending order."""
    position = (F.array_size(values) - 1) * quantile
    lower, upper = (
        F.get(values, round_fn(position).cast("int")) for round_fn in (F.floor, F.ceil)
    )
    return interpolate(lower, upper, position)
