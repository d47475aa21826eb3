"""LSTM tests: finite-difference gradient checks, a reference forward pass and distributed training."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from shelfcast.evaluation.folds import Fold
from shelfcast.models import lstm
from shelfcast.models.lstm import GlobalLstm
from shelfcast.models.lstm_layers import ForwardPass
from shelfcast.operators.history import pack_history
from shelfcast.sources.scratch import checkpoint
from tests.frames import daily, day, generate_weekly_sales

SERIES = {
    str(seed): generate_weekly_sales(140 + seed, seed, size=5 + seed)[seed:]
    for seed in range(9)
}
SHORT_SERIES = {"short": [None] * 85 + [4] * 55}
FOLD = Fold(1, day(139))


@pytest.fixture(scope="module")
def history(spark):
    return checkpoint(pack_history(daily(spark, SERIES | SHORT_SERIES)))


def reference_forward_pass(weights: pd.DataFrame, context: np.ndarray) -> np.ndarray:
    gate_rows = {
        key: group.sort_values("unit")
        for key, group in weights.groupby(["layer", "gate"])
    }
    gate_params = {
        key: (np.stack(group.weights), group.bias.to_numpy())
        for key, group in gate_rows.items()
    }

    def compute_preactivation(layer: int, gate: str, inputs: np.ndarray) -> np.ndarray:
        return gate_params[layer, gate][0] @ inputs + gate_params[layer, gate][1]

    sequence = context[:, None]
    for layer in (1, 2):
        hidden_states = [np.zeros(len(gate_rows[layer, "cell"]))]
        cell_state = 0
        for inputs in sequence:
            gate_inputs = np.append(inputs, hidden_states[-1])
            i, f, o = (
                1 / (1 + np.exp(-compute_preactivation(layer, gate, gate_inputs)))
                for gate in ("input", "forget", "output")
            )
            cell_state = f * cell_state + i * np.tanh(
                compute_preactivation(layer, "cell", gate_inputs)
            )
            hidden_states.append(o * np.tanh(cell_state))
        sequence = hidden_states[1:]
    return compute_preactivation(
        4, "dense", compute_preactivation(3, "dense", sequence[-1]).clip(0)
    )


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_gradients_match_finite_differences(depth):
    rng = np.random.default_rng(depth)
    initial_layers = GlobalLstm(5, 3, hidden_size=4, depth=depth).untrained().layers
    layers = [
        rng.normal(0, 0.7, initial_layer.shape) for initial_layer in initial_layers
    ]
    layers[-2][:, -1] = 0.5
    contexts = rng.normal(size=(6, 5))
    targets = rng.normal(size=(6, 3))
    dropout_masks = [
        (rng.random(shape) > 0.2) / 0.8
        for shape in [(5, 4, 6)] * (depth - 1) + [(2, 6)]
    ]
    for layer, gradient in zip(
        layers,
        ForwardPass(layers, contexts, dropout_masks).huber(targets, 1)[1],
        strict=True,
    ):
        assert np.abs(gradient).max() > 1e-3
        for index in np.ndindex(layer.shape):
            weight, losses = layer[index], []
            for layer[index] in (weight + 1e-6, weight - 1e-6, weight):
                losses.append(
                    ForwardPass(layers, contexts, dropout_masks).huber(targets, 1)[0]
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_training_is_independent_of_partitioning_and_updates_every_layer(
    history, monkeypatch
):
    estimator = GlobalLstm(hidden_size=6, epochs=1, batch_size=300, learning_rate=0.01)
    coalesced_model, (coalesced_epoch,) = estimator.fit(history.coalesce(1))
    monkeypatch.setattr(lstm, "_CHUNK", 40)
    repartitioned_model, (repartitioned_epoch,) = estimator.fit(history.repartition(5))
    assert repartitioned_epoch == pytest.approx(coalesced_epoch)
    for coalesced_layer, repartitioned_layer, initial_layer in zip(
        coalesced_model.layers, repartitioned_model.layers, estimator.untrained().layers
    ):
        np.testing.assert_allclose(coalesced_layer, repartitioned_layer, atol=1e-4)
        assert (coalesced_layer != initial_layer).all()


def test_executor_loss_after_each_step_does_not_change_weights(
    history, lose_executors_after
):
    estimator = GlobalLstm(hidden_size=4, epochs=1, steps_per_epoch=3)
    baseline_model, _ = estimator.fit(history)
    reduce_calls = lose_executors_after(RDD, "treeReduce")
    np.testing.assert_equal(estimator.fit(history)[0].layers, baseline_model.layers)
    assert len(reduce_calls) == 3
