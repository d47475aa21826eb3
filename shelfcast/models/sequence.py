"""A global recurrent network that forecasts every series from its most recent values."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from shelfcast.models.base import Forecaster
from shelfcast.models.per_series import PerSeriesModel, Series
from shelfcast.operators.history import SCALE_FLOOR, n_values, pack_history
from shelfcast.operators.timeline import HORIZON
from shelfcast.session import cached, register_pickle_by_value, task_count
from shelfcast.sources.scratch import materialize

log = logging.getLogger(__name__)


def _compute_scaling_params(values: np.ndarray) -> tuple[float, float]:
    return values.mean(), values.std() + SCALE_FLOOR


@dataclass(frozen=True)
class SequenceNetwork(PerSeriesModel):
    """An echo state network (Jaeger 2001): fixed recurrent weights and a learned ``readout``."""

    length: int
    input_weights: np.ndarray
    recurrent_weights: np.ndarray
    readout: np.ndarray

    batch_size = 1024

    @property
    def horizon(self) -> int:
        return self.readout.shape[1]

    @property
    def min_values(self) -> int:
        return self.length + self.horizon

    def encode(self, contexts: np.ndarray) -> np.ndarray:
        """Return readout features for each standardized context: its values, final hidden state and a bias term."""
        state = np.zeros((len(self.input_weights), len(contexts)), np.float32)
        for value in contexts.T.astype(np.float32):
            state = np.tanh(self.recurrent_weights @ state + self.input_weights * value)
        return np.column_stack([contexts, state.T, np.ones(len(contexts))])

    def predict(self, batch: list[Series]) -> Sequence[np.ndarray]:
        center, scale = np.array(
            [_compute_scaling_params(series.values) for series in batch]
        ).T[:, :, None]
        contexts = np.stack([series.values[-self.length :] for series in batch])
        forecasts = (
            self.encode((contexts - center) / scale) @ self.readout * scale + center
        )
        return [
            forecast[np.minimum(series.steps, self.horizon) - 1]
            for forecast, series in zip(forecasts, batch)
        ]

    def training_sums(self, values: np.ndarray, huber_delta: float) -> np.ndarray:
        """Return one series' window count, Huber loss, Gram matrix and negative gradient as a flat vector."""
        center, scale = _compute_scaling_params(values)
        windows = sliding_window_view((values - center) / scale, self.min_values)
        features = self.encode(windows[:, : self.length])
        residuals = windows[:, self.length :] - features @ self.readout
        clipped = np.clip(residuals, -huber_delta, huber_delta)
        loss = np.vdot(clipped, residuals) - np.vdot(clipped, clipped) / 2
        return np.concatenate(
            [
                [len(windows), loss],
                (features.T @ features).ravel(),
                (features.T @ clipped).ravel(),
            ]
        )


@dataclass(frozen=True)
class GlobalSequence(Forecaster):
    """Trains a ``SequenceNetwork`` with Huber loss on every sliding window of every standardized series.

    Each epoch is one Spark job. Tasks create windows as views of the packed series, so the training
    examples (56 times the size of the data) are never stored or shuffled. Spark aggregates the partial
    sums, then a gradient step preconditioned by the Gram matrix updates the readout. This step never
    increases the loss.
    """

    length: int = 28
    horizon: int = HORIZON
    hidden_size: int = 16
    max_epochs: int = 30
    tolerance: float = 1e-3
    huber_delta: float = 1.0
    seed: int = 42

    reads_history = True

    def untrained(self) -> SequenceNetwork:
        """Initialize an untrained network, which predicts the mean of each series."""
        rng = np.random.default_rng(self.seed)
        orthogonal_matrix = np.linalg.qr(
            rng.normal(size=(self.hidden_size, self.hidden_size))
        )[0]
        return SequenceNetwork(
            self.length,
            input_weights=rng.normal(0, 0.15, (self.hidden_size, 1)).astype(np.float32),
            recurrent_weights=(0.95 * orthogonal_matrix).astype(np.float32),
            readout=np.zeros((self.length + self.hidden_size + 1, self.horizon)),
        )

    def fit(self, history: DataFrame) -> SequenceNetwork:
        """Train the network, stopping early once the estimated relative loss reduction is at most ``tolerance``."""
        network = self.untrained()
        n_features = len(network.readout)
        eligible_df = history.where(n_values() >= network.min_values)
        with cached(
            eligible_df.repartition(task_count(history.sparkSession), "id").select(
                "values"
            )
        ) as series_df:
            for epoch in range(1, self.max_epochs + 1):
                sums = _sum_over_series(series_df, network, self.huber_delta)
                if not len(sums):
                    break
                (n_windows, loss), gram, neg_gradient = np.split(
                    sums, [2, 2 + n_features * n_features]
                )
                damped_gram = gram.reshape(
                    n_features, n_features
                ) + 1e-4 * n_windows * np.eye(n_features)
                step = np.linalg.solve(
                    damped_gram, neg_gradient.reshape(n_features, -1)
                )
                network = replace(network, readout=network.readout + step)
                log.info(
                    "Epoch %d: loss %.5f over %d windows",
                    epoch,
                    loss / n_windows / self.horizon,
                    n_windows,
                )
                if np.vdot(step, neg_gradient) / 2 <= self.tolerance * loss:
                    break
        return network

    def forecast(self, train: DataFrame, targets: DataFrame) -> DataFrame:
        return self.forecast_history(materialize(pack_history(train)), targets)

    def forecast_history(self, history: DataFrame, targets: DataFrame) -> DataFrame:
        return self.fit(history).forecast_history(history, targets)


def _sum_over_series(
    series_df: DataFrame, network: SequenceNetwork, huber_delta: float
) -> np.ndarray:
    """Aggregate the training sums over all series. The collected result's size depends only on the network."""
    register_pickle_by_value()

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(
            network.training_sums(values, huber_delta)
            for batch in batches
            for values in batch["values"]
        )
        if np.ndim(total):
            yield pd.DataFrame({"entry": np.arange(len(total)), "total": total})

    totals_df = (
        series_df.mapInPandas(sum_partition, "entry long, total double")
        .groupBy("entry")
        .sum("total")
    )
    return np.array([total for _, total in sorted(totals_df.collect())])
