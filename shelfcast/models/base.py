"""Base classes that define the forecaster interface."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from shelfcast.functions.numeric import coalesce_non_negative, finite_or_null
from shelfcast.operators.history import pack_history, unpack_history


class Forecaster(ABC):
    """Fits on training rows and adds a finite, non-negative ``prediction`` to each target row.

    Training rows have ``id``, ``date`` and non-null ``sales``. Targets have ``id``, ``date`` and
    ``step``, the offset from the end of training; their other columns are passed through.
    """

    needs_features = False
    """Whether the model uses columns other than ``id``, ``date`` and ``sales``."""

    reads_history = False
    """Whether the model works on packed histories, in which case callers should prefer passing those."""

    cuts_own_folds = False
    """Whether the model accepts targets for many folds at once, training each on rows through its ``cutoff``."""

    @abstractmethod
    def forecast(self, train: DataFrame, targets: DataFrame) -> DataFrame:
        """Forecast from daily rows."""

    def forecast_history(self, history: DataFrame, targets: DataFrame) -> DataFrame:
        """Forecast from packed histories."""
        return self.forecast(unpack_history(history), targets)

    def forecast_folds(
        self, df: DataFrame, is_train: Column, targets: DataFrame
    ) -> DataFrame:
        """Forecast targets drawn from ``df`` using the training rows of all folds. Requires ``cuts_own_folds``."""
        return self.forecast(df.filter(is_train), targets)


class GroupedForecaster(Forecaster):
    """A forecaster that handles many independent groups, such as backtest folds, in one query plan."""

    @abstractmethod
    def forecast(
        self, train: DataFrame, targets: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Forecast each target from the training rows that match on the ``by`` columns."""


class HistoryForecaster(GroupedForecaster):
    """A forecaster that works on each series' packed history."""

    reads_history = True

    @abstractmethod
    def forecast_history(
        self, history: DataFrame, targets: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Forecast each target from the history that matches on ``id`` and the ``by`` columns."""

    def forecast(
        self, train: DataFrame, targets: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        return self.forecast_history(pack_history(train, by), targets, by)


def align_forecasts(
    targets: DataFrame, forecasts: DataFrame, join_keys: Sequence[str] = ("id", "date")
) -> DataFrame:
    """Left-join forecasts to targets, floored at 0. Missing or non-finite forecasts become 0 and set ``is_missing``."""
    prediction = finite_or_null("prediction")
    joined = targets.join(
        forecasts.select(*join_keys, "prediction"), list(join_keys), "left"
    )
    return joined.select(
        *targets.columns,
        coalesce_non_negative(prediction).alias("prediction"),
        prediction.isNull().alias("is_missing"),
    )


@dataclass(frozen=True)
class FunctionForecaster(Forecaster):
    """Wraps a function that takes training rows and targets and returns ``id``, ``date`` and ``prediction``.

    ``sales`` is dropped from the targets before the call. The function may omit targets from its result.
    """

    function: Callable[[DataFrame, DataFrame], DataFrame]
    needs_features: bool = False

    def forecast(self, train: DataFrame, targets: DataFrame) -> DataFrame:
        return align_forecasts(targets, self.function(train, targets.drop("sales")))
