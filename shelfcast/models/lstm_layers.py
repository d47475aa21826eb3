"""Forward pass and backpropagation through time for stacked LSTM layers followed by a ReLU and a linear layer.

Each layer is one weight matrix. Rows are units, grouped by gate. Columns correspond to the inputs, then the previous
hidden state (LSTM layers only), then the bias. Activations have the batch dimension last.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Sequence

import numpy as np

GATES = ("input", "forget", "cell", "output")


class Buffers:
    """A pool of arrays reused across passes, since allocating memory costs more than the arithmetic itself."""

    def __init__(self):
        self._flat = {}

    def get(
        self, name: Hashable, shape: tuple[int, ...], dtype: np.dtype
    ) -> np.ndarray:
        """Return an uninitialized array that stays valid until the same ``name`` is requested again."""
        key = (name, np.dtype(dtype))
        size = math.prod(shape)
        if key not in self._flat or len(self._flat[key]) < size:
            self._flat[key] = np.empty(2 * size, dtype)
        return self._flat[key][:size].reshape(shape)


class _UnrolledLayer:
    """An LSTM layer unrolled over time-major ``inputs`` from a zero state, caching activations for the backward pass.

    The inputs are multiplied by ``dropout_mask``. ``layer_index`` gives each layer its own buffers.
    """

    def __init__(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        dropout_mask: np.ndarray,
        buffers: Buffers,
        layer_index: int,
    ):
        (steps, self.width, batch_size), units = inputs.shape, len(weights) // len(
            GATES
        )
        self.weights, self.factor = weights, dropout_mask
        self.seen = buffers.get(
            ("seen", layer_index),
            (steps + 1, weights.shape[1], batch_size),
            weights.dtype,
        )
        self.gates = buffers.get(
            ("gates", layer_index),
            (steps, len(GATES), units, batch_size),
            weights.dtype,
        )
        self.cells, self.squashed = buffers.get(
            ("cells", layer_index), (2, steps + 1, units, batch_size), weights.dtype
        )
        np.multiply(inputs, dropout_mask, out=self.seen[:-1, : self.width])
        self.seen[0, self.width : -1], self.seen[:, -1], self.cells[0] = 0, 1, 0
        self.outputs = self.seen[1:, self.width : -1]
        # sigmoid(x) = 0.5 * tanh(x / 2) + 0.5, so a single tanh call covers all gates.
        scaled_weights = (
            np.repeat(np.array([0.5, 0.5, 1, 0.5], weights.dtype), units)[:, None]
            * weights
        )
        for step, gates in enumerate(self.gates):
            preactivations = np.matmul(
                scaled_weights, self.seen[step], out=gates.reshape(-1, batch_size)
            )
            np.tanh(preactivations, out=preactivations)
            for sigmoid_gates in (gates[:2], gates[3]):
                sigmoid_gates *= 0.5
                sigmoid_gates += 0.5
            (input_gate, forget_gate, candidate, output_gate), cell, tanh_cell = (
                gates,
                self.cells[step + 1],
                self.squashed[step],
            )
            np.multiply(forget_gate, self.cells[step], out=cell)
            cell += np.multiply(input_gate, candidate, out=tanh_cell)
            np.multiply(
                output_gate, np.tanh(cell, out=tanh_cell), out=self.outputs[step]
            )

    def backward(self, d_outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and input gradients, given the loss gradients for the outputs of the last steps.

        The input gradients overwrite the cached inputs, so this can be called only once per forward pass.
        """
        d_weights, d_preactivations, d_concat = map(
            np.zeros_like, (self.weights, self.gates[0], self.seen[0])
        )
        d_cell, scratch = np.zeros_like(d_preactivations[:2])
        d_input_gate, d_forget_gate, d_candidate, d_output_gate = d_preactivations
        d_hidden = d_concat[self.width : -1]
        d_gates_flat = d_preactivations.reshape(len(d_weights), -1)
        for step in reversed(range(len(self.gates))):
            (input_gate, forget_gate, candidate, output_gate), tanh_cell = (
                self.gates[step],
                self.squashed[step],
            )
            if (output_index := step + len(d_outputs) - len(self.gates)) >= 0:
                d_hidden += d_outputs[output_index]
            d_hidden *= output_gate
            d_cell += np.multiply(
                d_hidden, _tanh_derivative(tanh_cell, scratch), out=scratch
            )
            np.multiply(d_cell, input_gate, out=d_candidate)
            d_cell *= forget_gate
            for d_gate, d_operand, operand, gate in (
                (d_input_gate, d_candidate, candidate, input_gate),
                (d_forget_gate, d_cell, self.cells[step], forget_gate),
                (d_output_gate, d_hidden, tanh_cell, output_gate),
            ):
                np.multiply(d_operand, operand, out=d_gate)
                d_gate *= np.subtract(1, gate, out=scratch)
            d_candidate *= _tanh_derivative(candidate, scratch)
            d_weights += d_gates_flat @ self.seen[step].T
            np.matmul(self.weights.T, d_gates_flat, out=d_concat)
            dropout_mask = self.factor[step] if np.ndim(self.factor) else self.factor
            np.multiply(
                d_concat[: self.width], dropout_mask, out=self.seen[step, : self.width]
            )
        return d_weights, self.seen[:-1, : self.width]


class ForwardPass:
    """Computes a network's ``outputs`` for ``contexts``. Both have one row per example.

    ``dropout`` holds a scaled mask for the output of every layer except the last LSTM layer and the linear layer.
    Passes that share ``buffers`` must not overlap: finish using one before starting the next.
    """

    def __init__(
        self,
        layers: Sequence[np.ndarray],
        contexts: np.ndarray,
        dropout: Sequence[np.ndarray] = (),
        buffers: Buffers | None = None,
    ):
        *lstm_layers, self.relu, self.linear = layers
        self.factors = dropout or [1] * len(lstm_layers)
        self.unrolled = []
        inputs = contexts.T[:, None]
        for layer_index, (weights, dropout_mask) in enumerate(
            zip(lstm_layers, [1, *self.factors[:-1]])
        ):
            self.unrolled.append(
                _UnrolledLayer(
                    weights, inputs, dropout_mask, buffers or Buffers(), layer_index
                )
            )
            inputs = self.unrolled[-1].outputs
        self.summary = _append_bias_row(inputs[-1])
        self.hidden = _append_bias_row(
            np.maximum(self.relu @ self.summary, 0) * self.factors[-1]
        )
        self.outputs = (self.linear @ self.hidden).T

    def huber(
        self, targets: np.ndarray, delta: float
    ) -> tuple[float, list[np.ndarray]]:
        """Return the Huber loss summed over all outputs and its gradient for each layer. Call only once per pass."""
        errors = (self.outputs - targets).T.astype(self.outputs.dtype)
        clipped = errors.clip(-delta, delta)
        d_hidden = (self.linear.T @ clipped * (self.hidden > 0))[:-1] * self.factors[-1]
        gradients = [d_hidden @ self.summary.T, clipped @ self.hidden.T]
        d_outputs = (self.relu.T @ d_hidden)[None, :-1]
        for layer in self.unrolled[::-1]:
            d_weights, d_outputs = layer.backward(d_outputs)
            gradients.insert(0, d_weights)
        return float((clipped * (errors - clipped / 2)).sum(dtype=float)), gradients


def _tanh_derivative(tanh_output: np.ndarray, out: np.ndarray) -> np.ndarray:
    return np.subtract(1, np.square(tanh_output, out=out), out=out)


def _append_bias_row(activations: np.ndarray) -> np.ndarray:
    return np.vstack([activations, np.ones_like(activations[:1])])
