"""Run one small model per series, across millions of series.

Spark packs each series into a row and distributes the rows evenly across partitions. Each task receives its
rows through Arrow and fits them in batches, so NumPy calls are vectorized over many series.
"""

from __future__ import annotations

import logging
from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_mean
from shelfcast.functions.numeric import coalesce_non_negative
from shelfcast.models.base import HistoryForecaster
from shelfcast.session import register_pickle_by_value, task_count

log = logging.getLogger(__name__)


class Series(NamedTuple):
    """Training values and targets for one series, in date order, with any previously ``fitted`` parameters.

    Dates are represented as days since the Unix epoch.
    """

    id_hash: int
    days: np.ndarray
    values: np.ndarray
    target_days: np.ndarray | None = None
    steps: np.ndarray | None = None
    fitted: np.ndarray | None = None


# Returns one array per series in the batch, with one entry or row per target, or of any shape if there are no targets.
BatchFunction = Callable[[list[Series]], Sequence[np.ndarray]]


def _run_batch_with_retry(
    batch_func: BatchFunction, batch: list[Series], errors: list[str]
) -> list[np.ndarray | None]:
    """Return flattened outputs per series, or ``None`` on failure. A failed batch is retried one series at a time."""
    try:
        with np.errstate(all="ignore"):
            row_counts = (
                1 if series.steps is None else len(series.steps) for series in batch
            )
            outputs = [
                np.asarray(result, float).reshape(n, -1)
                for result, n in zip(batch_func(batch), row_counts, strict=True)
            ]
    except Exception as error:
        if len(batch) > 1:
            return [
                _run_batch_with_retry(batch_func, [series], errors)[0]
                for series in batch
            ]
        errors.append(repr(error))
        return [None]
    return [
        output.ravel() if output.size and np.isfinite(output).all() else None
        for output in outputs
    ]


def _run_in_batches(
    series_pdf: pd.DataFrame,
    batch_func: BatchFunction,
    min_values: int,
    batch_size: int,
) -> pd.Series:
    lengths = np.array(
        [0 if values is None else len(values) for values in series_pdf["values"]]
    )
    # Batch series of similar length together to minimize padding.
    eligible_indices = [
        index for index in np.argsort(lengths) if lengths[index] >= min_values
    ]
    records = series_pdf.to_dict("records")
    outputs = [None] * len(series_pdf)
    errors = []
    for start in range(0, len(eligible_indices), batch_size):
        batch_indices = eligible_indices[start : start + batch_size]
        batch = [Series(**records[index]) for index in batch_indices]
        for index, output in zip(
            batch_indices, _run_batch_with_retry(batch_func, batch, errors)
        ):
            outputs[index] = output
    if errors:
        log.warning(
            "%d of %d series fall back to their mean, the first on %s",
            len(errors),
            len(eligible_indices),
            errors[0],
        )
    return pd.Series(outputs, dtype=object)


def _build_outputs_column(
    batch_func: BatchFunction, min_values: int, batch_size: int, **fields: Column
) -> Column:
    """Build a column of flattened outputs per packed history. ``fields`` supplies additional ``Series`` fields."""
    register_pickle_by_value()
    batch_udf = F.pandas_udf(
        lambda series_pdf: _run_in_batches(
            series_pdf, batch_func, min_values, batch_size
        ),
        "array<double>",
    )
    values = (
        F.when(fields["fitted"].isNotNull(), F.col("values"))
        if "fitted" in fields
        else F.col("values")
    )
    fields |= {
        "days": F.col("days").cast("array<long>"),
        "values": values.cast("array<double>"),
    }
    return batch_udf(
        F.struct(
            F.xxhash64("id").alias("id_hash"),
            *(column.alias(name) for name, column in fields.items()),
        )
    )


def map_histories(
    history: DataFrame, batch_func: BatchFunction, min_values: int, batch_size: int
) -> DataFrame:
    """Apply ``batch_func`` to each history and add an ``outputs`` column. See ``map_series`` for when it is null."""
    repartitioned_df = history.repartition(
        task_count(history.sparkSession), F.xxhash64("id")
    )
    return repartitioned_df.withColumn(
        "outputs", _build_outputs_column(batch_func, min_values, batch_size)
    )


def map_series(
    history: DataFrame,
    targets: DataFrame,
    by: Sequence[str],
    batch_func: BatchFunction,
    min_values: int,
    batch_size: int,
) -> DataFrame:
    """Apply ``batch_func`` to each series and add its ``outputs`` and training ``series_mean`` to the targets.

    ``outputs`` is null if the series has fewer than ``min_values`` values, the function raises,
    or a result is not finite. It is also null if ``history`` has a ``fitted`` column that is null for the series.
    """
    join_keys = [*by, "id"]
    passthrough_cols = [
        name for name in targets.columns if name not in (*join_keys, "date")
    ]
    grouped_targets = targets.groupBy(*join_keys).agg(
        F.sort_array(F.collect_list(F.struct("date", *passthrough_cols))).alias(
            "_targets"
        )
    )
    target_days = F.transform(
        "_targets", lambda target: F.unix_date(target.date).cast("long")
    )
    fields = {"target_days": target_days, "steps": F.col("_targets.step")}
    fields |= {name: F.col(name) for name in history.columns if name == "fitted"}
    results_df = (
        grouped_targets.join(history.hint("merge"), join_keys, "left")
        .repartition(task_count(history.sparkSession), F.xxhash64(*join_keys))
        .withColumn(
            "_flat", _build_outputs_column(batch_func, min_values, batch_size, **fields)
        )
        .withColumns(
            {
                "series_mean": array_mean("values"),
                "_width": (F.array_size("_flat") / F.size("_targets")).cast("int"),
            }
        )
    )
    outputs = F.slice("_flat", F.col("_place") * F.col("_width") + 1, F.col("_width"))
    return (
        results_df.select(
            "*", F.posexplode_outer("_targets").alias("_place", "_target")
        )
        .select(*join_keys, "_target.*", outputs.alias("outputs"), "series_mean")
        .select(*targets.columns, "outputs", "series_mean")
    )


class PerSeriesModel(HistoryForecaster):
    """Base class for models implementing ``predict``. Unhandled series use their mean and are flagged ``fallback``."""

    min_values = 1
    batch_size = 64
    components: tuple[str, ...] = ()
    """Names of the columns that ``predict`` returns after the prediction."""

    @abstractmethod
    def predict(self, batch: list[Series]) -> Sequence[np.ndarray]:
        """Forecast each series' targets. Each result must be independent of the other series in the batch."""

    def forecast_history(
        self, history: DataFrame, targets: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        return map_series(
            history, targets, by, self.predict, self.min_values, self.batch_size
        ).select(
            *targets.columns,
            coalesce_non_negative(F.get("outputs", 0), "series_mean").alias(
                "prediction"
            ),
            *(
                F.get("outputs", index).alias(name)
                for index, name in enumerate(self.components, start=1)
            ),
            F.isnull("outputs").alias("fallback"),
        )


@dataclass(frozen=True)
class SeriesFunction(PerSeriesModel):
    """Adapter for a user function that takes one series' date-indexed sales and the dates to forecast.

    The function returns one number per date, or a scalar for all dates, and may raise to trigger the fallback.
    """

    function: Callable[[pd.Series, pd.DatetimeIndex], Sequence[float] | float]

    batch_size = 1

    def predict(self, batch: list[Series]) -> Sequence[np.ndarray]:
        def to_datetime_index(days: np.ndarray) -> pd.DatetimeIndex:
            return pd.DatetimeIndex(days.astype("datetime64[D]"))

        results = (
            self.function(
                pd.Series(s.values, to_datetime_index(s.days)),
                to_datetime_index(s.target_days),
            )
            for s in batch
        )
        return [
            np.broadcast_to(result, series.steps.shape)
            for result, series in zip(results, batch)
        ]


def recent_median(sales: pd.Series, dates: pd.DatetimeIndex) -> np.ndarray:
    """Forecast the median of the last four weeks, requiring at least two. An example for ``SeriesFunction``."""
    if len(sales) < 14:
        raise ValueError("A median needs two weeks of sales.")
    return np.full(len(dates), np.median(sales.to_numpy()[-28:]))
