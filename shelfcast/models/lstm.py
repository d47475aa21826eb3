"""A global LSTM shared by all series, trained end to end with gradients aggregated by Spark."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_stddev, array_mean
from shelfcast.models.base import Forecaster
from shelfcast.models.lstm_layers import GATES, Buffers, ForwardPass
from shelfcast.models.per_series import PerSeriesModel, Series
from shelfcast.operators.history import SCALE_FLOOR, n_values, pack_history
from shelfcast.operators.timeline import HORIZON
from shelfcast.session import cached, register_pickle_by_value, task_count, tree_sum
from shelfcast.sources.scratch import materialize

log = logging.getLogger(__name__)

WEIGHTS = "layer int, gate string, unit int, weights array<double>, bias double"
EPOCHS = "epoch int, loss double, n_examples long"
# Number of examples per forward pass, chosen so that their activations fit in the CPU cache.
_CHUNK = 256
_ADAM_MEMORY = np.array([[0.9], [0.999]])


def series_scales(history: DataFrame) -> DataFrame:
    """Return each series' mean as ``center`` and its standard deviation, offset to stay positive, as ``scale``."""
    scale = array_stddev("values") + SCALE_FLOOR
    return history.select(
        "id", array_mean("values").alias("center"), scale.alias("scale")
    )


@dataclass(frozen=True)
class LstmNetwork(PerSeriesModel):
    """Predicts the next values from the last ``length`` standardized ones. See ``lstm_layers`` for the layer format."""

    length: int
    layers: Sequence[np.ndarray]

    batch_size = _CHUNK

    @property
    def min_values(self) -> int:
        return self.length + len(self.layers[-1])

    def predict(self, batch: list[Series]) -> Sequence[np.ndarray]:
        center, scale = np.array([series.fitted for series in batch]).T[:, :, None]
        contexts = np.stack([series.values[-self.length :] for series in batch])
        forecasts = (
            ForwardPass(self.layers, (contexts - center) / scale).outputs * scale
            + center
        )
        return [
            forecast[np.minimum(series.steps, len(forecast)) - 1]
            for forecast, series in zip(forecasts, batch)
        ]

    def forecast_from(
        self, scales: DataFrame, history: DataFrame, targets: DataFrame
    ) -> DataFrame:
        """Forecast using the ``series_scales`` from training. Series without a scale fall back to their mean."""
        fitted = scales.select("id", F.array("center", "scale").alias("fitted"))
        return self.forecast_history(
            history.join(fitted.hint("merge"), "id", "left"), targets
        )

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Export one ``WEIGHTS`` row per layer, gate and unit (1-based). The last two layers use the gate 'dense'."""
        rows = [
            {
                "layer": layer_number,
                "gate": gate,
                "unit": unit,
                "weights": params[:-1],
                "bias": params[-1],
            }
            for layer_number, layer in enumerate(self.layers, start=1)
            for gates in [GATES if layer_number <= len(self.layers) - 2 else ["dense"]]
            for gate, gate_params in zip(gates, np.split(layer, len(gates)))
            for unit, params in enumerate(gate_params, start=1)
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows), WEIGHTS)

    @classmethod
    def from_rows(cls, weights_df: DataFrame, length: int) -> LstmNetwork | None:
        """Rebuild a network from the output of ``to_rows``, or return ``None`` if there are no rows.

        Collecting to the driver is safe because the network's size does not depend on the data.
        """
        layers = {}
        for row in sorted(
            weights_df.collect(),
            key=lambda row: (row.layer, (*GATES, "dense").index(row.gate), row.unit),
        ):
            layers.setdefault(row.layer, []).append([*row.weights, row.bias])
        return (
            cls(length, [np.array(layer) for layer in layers.values()])
            if layers
            else None
        )


@dataclass(frozen=True)
class GlobalLstm(Forecaster):
    """Trains an ``LstmNetwork`` with Huber loss. Each epoch covers every window of every standardized series.

    Each step is one Spark job: tasks slice their part of the batch from their cached series and backpropagate,
    Spark tree-aggregates the gradients, and the driver applies an Adam update with the gradient norm clipped to
    ``clip``. The learning rate decays to 0 over the second half of training. Batches and dropout masks depend only
    on ``seed`` and the series ids, so neither partitioning nor task retries affect the result.

    Batches hold about ``batch_size`` examples. Each job has a fixed overhead, so large datasets need larger batches:
    set ``steps_per_epoch`` to scale them with the data. ``dropout`` is applied between the LSTM layers and
    ``dense_dropout`` after the ReLU.
    """

    length: int = 28
    horizon: int = HORIZON
    hidden_size: int = 128
    depth: int = 2
    dropout: float = 0.2
    dense_dropout: float = 0.2
    epochs: int = 30
    batch_size: int = 256
    steps_per_epoch: int | None = None
    learning_rate: float = 0.001
    clip: float = 1.0
    huber_delta: float = 1.0
    seed: int = 42

    reads_history = True

    def untrained(self) -> LstmNetwork:
        """Initialize a network with orthogonal recurrent weights and identity input weights above the first layer.

        Input and output gates start open and there is no decay to unlearn, so the last few weeks of input
        reach the output from the first training step.
        """
        rng = np.random.default_rng(self.seed)
        units = self.hidden_size
        layers = []
        for input_size in [1] + [units] * (self.depth - 1):
            gates = rng.normal(
                0, 0.05 / math.sqrt(units), (len(GATES), units, input_size + units + 1)
            )
            orthogonal = np.linalg.qr(rng.normal(size=(units, units)))[0]
            input_weights = (
                np.eye(units)
                if layers
                else rng.normal(0, 0.6 / math.sqrt(units), (units, 1))
            )
            gates[GATES.index("cell"), :, :-1] = np.hstack(
                [input_weights, orthogonal * (0.3 if layers else 1)]
            )
            gates[:, :, -1] = [[3], [-3], [0], [3]]
            layers.append(np.vstack(gates))
        for shape in ((units // 2, units + 1), (self.horizon, units // 2 + 1)):
            layers.append(rng.uniform(-1, 1, shape) / math.sqrt(units))
        layers[-2][:, -1] = 0.2
        return LstmNetwork(self.length, layers)

    def fit(
        self, history: DataFrame
    ) -> tuple[LstmNetwork, list[tuple[int, float, int]]]:
        """Train a network and return it with ``EPOCHS`` rows of mean losses (empty if there are no examples)."""
        layers, epoch_stats = self.untrained().layers, []
        eligible_df = history.filter(n_values() >= self.length + self.horizon)
        n_examples = eligible_df.agg(
            F.zeroifnull(F.sum(n_values() - self.length - self.horizon + 1))
        ).first()[0]
        steps = min(
            self.steps_per_epoch or math.ceil(n_examples / self.batch_size), n_examples
        )
        # Give each task at least one chunk per batch. Using an RDD caches the series as the arrays that every
        # step needs and makes each step a single stage with no query replanning.
        n_partitions = min(
            task_count(history.sparkSession), n_examples // max(steps, 1) // _CHUNK + 1
        )
        partitioned_df = eligible_df.repartition(n_partitions, "id").select(
            F.xxhash64("id"), "values"
        )
        moments = np.zeros((2, sum(layer.size for layer in layers)))
        register_pickle_by_value()
        with cached(partitioned_df.rdd.mapValues(_standardize)) as series_rdd:
            for epoch in range(self.epochs if n_examples else 0):
                totals = np.zeros(2)
                for step in range(epoch * steps, (epoch + 1) * steps):
                    sums = tree_sum(
                        series_rdd.mapPartitions(
                            partial(self._task_sums, layers, step, steps)
                        )
                    )
                    totals += sums[:2]
                    gradient = sums[2:] / (max(sums[0], 1) * self.horizon)
                    layers = self._stepped(
                        layers, gradient, moments, step, self.epochs * steps
                    )
                epoch_stats.append(
                    (
                        epoch + 1,
                        float(totals[1] / totals[0] / self.horizon),
                        int(totals[0]),
                    )
                )
                log.info("Epoch %d: loss %.5f over %d windows", *epoch_stats[-1])
        return LstmNetwork(self.length, layers), epoch_stats

    def _task_sums(
        self, layers: list[np.ndarray], step: int, steps: int, series: Iterable[tuple]
    ) -> list[np.ndarray]:
        """Sum the example count, loss and gradient over this partition's part of a batch into one vector."""
        layers, sums = [layer.astype(np.float32) for layer in layers], np.zeros(
            2 + sum(layer.size for layer in layers)
        )
        buffers = Buffers()
        dropout_scales = 1 / (1 - self._drop_chances()[:, None])
        for windows, keep_mask in self._chunks(series, step, steps):
            masks = np.multiply(
                keep_mask.T.copy(),
                dropout_scales,
                out=buffers.get("factors", keep_mask.T.shape, np.float32),
            )
            *lstm_masks, dense_mask = np.split(
                masks, np.arange(1, self.depth) * self.length * self.hidden_size
            )
            dropout = [
                *(
                    mask.reshape(self.length, self.hidden_size, -1)
                    for mask in lstm_masks
                ),
                dense_mask,
            ]
            contexts, targets = np.split(windows, [self.length], axis=1)
            loss, gradients = ForwardPass(layers, contexts, dropout, buffers).huber(
                targets, self.huber_delta
            )
            sums += np.concatenate(
                [[len(windows), loss], *(gradient.ravel() for gradient in gradients)]
            )
        return [sums]

    def _drop_chances(self) -> np.ndarray:
        counts = (
            self.depth - 1
        ) * self.length * self.hidden_size, self.hidden_size // 2
        return np.repeat(np.float32([self.dropout, self.dense_dropout]), counts)

    def _chunks(
        self, series: Iterable[tuple], step: int, steps: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of windows and their dropout masks. A batch takes every ``steps``-th window of each series."""
        drop_probs = self._drop_chances()
        pending = []
        count = 0
        for id_hash, values in series:
            offset = (hash((id_hash, self.seed, step // steps)) + step) % steps
            if len(
                windows := sliding_window_view(values, self.length + self.horizon)[
                    offset::steps
                ]
            ):
                rng = np.random.default_rng([self.seed, step, abs(id_hash)])
                pending.append(
                    (
                        windows,
                        rng.random((len(windows), len(drop_probs)), np.float32)
                        >= drop_probs,
                    )
                )
                if (count := count + len(windows)) >= _CHUNK:
                    yield tuple(map(np.vstack, zip(*pending)))
                    pending, count = [], 0
        if pending:
            yield tuple(map(np.vstack, zip(*pending)))

    def _stepped(
        self,
        layers: list[np.ndarray],
        gradient: np.ndarray,
        moments: np.ndarray,
        step: int,
        steps: int,
    ) -> list[np.ndarray]:
        """Return the layers after a clipped Adam step (Kingma and Ba, 2015). Updates ``moments`` in place."""
        gradient = gradient * self.clip / max(math.sqrt((gradient**2).sum()), self.clip)
        moments += (1 - _ADAM_MEMORY) * ([gradient, gradient**2] - moments)
        m_hat, v_hat = moments / (1 - _ADAM_MEMORY ** (step + 1))
        flat_update = (
            self.learning_rate
            * min(1, 2 - 2 * step / steps)
            * m_hat
            / (np.sqrt(v_hat) + 1e-8)
        )
        updates = np.split(flat_update, np.cumsum([layer.size for layer in layers]))
        return [
            layer - update.reshape(layer.shape)
            for layer, update in zip(layers, updates)
        ]

    def forecast(self, train: DataFrame, targets: DataFrame) -> DataFrame:
        return self.forecast_history(materialize(pack_history(train)), targets)

    def forecast_history(self, history: DataFrame, targets: DataFrame) -> DataFrame:
        return self.fit(history)[0].forecast_from(
            series_scales(history), history, targets
        )


def _standardize(values: list[int]) -> np.ndarray:
    return ((values - np.mean(values)) / (np.std(values) + SCALE_FLOOR)).astype(
        np.float32
    )
