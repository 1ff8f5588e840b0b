"""A unidirectional character-level LSTM whose piecewise linear gates make it cheap enough to run on full corpora.

Arrays have shape (time, feature, window), so each time step operates on contiguous rows across a batch of windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_N_GATES = 3  # Input, forget and output; the fourth block of a weight matrix computes the candidate cell state.

# Surrogate gradient for saturated units, so that they can recover during training.
_SATURATED_SLOPE = np.float32(0.002)


class Step(NamedTuple):
    """The inputs and activations of one time step."""

    inputs: np.ndarray
    gates: np.ndarray
    previous_cell: np.ndarray
    cell: np.ndarray
    hidden: np.ndarray


def initial_weights(
    n_inputs: int, n_units: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialise weights over (inputs, previous hidden state, bias), with gates at least half open, the forget gate most."""
    weights = rng.normal(
        0,
        0.5 / np.sqrt(n_inputs + n_units),
        (_N_GATES + 1, n_units, n_inputs + n_units + 1),
    )
    weights[:_N_GATES] /= 2
    weights[:, :, -1] = np.array([0.5, 0.8, 0.7, 0.0])[:, None]
    return weights.reshape(-1, weights.shape[-1]).astype(np.float32)


def run(weights: np.ndarray, sequence: np.ndarray) -> Iterator[Step]:
    """Run the forward pass over character embeddings. The cell state is clipped so long windows behave like short ones."""
    n_units = len(weights) // (_N_GATES + 1)
    n_windows = sequence.shape[-1]
    cell = hidden = np.zeros((n_units, n_windows), weights.dtype)
    bias_input = np.ones((1, n_windows), weights.dtype)
    for embedding in sequence:
        inputs = np.concatenate([embedding, hidden, bias_input])
        gates = (weights @ inputs).reshape(-1, n_units, n_windows)
        input_gate, forget_gate, output_gate = gates[:_N_GATES].clip(
            0, 1, out=gates[:_N_GATES]
        )
        candidate = gates[_N_GATES].clip(-1, 1, out=gates[_N_GATES])
        previous_cell = cell
        cell = (forget_gate * cell + input_gate * candidate).clip(-1, 1)
        hidden = output_gate * cell
        yield Step(inputs, gates, previous_cell, cell, hidden)


def backpropagate(
    weights: np.ndarray, activations: Step, d_hidden: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute weight and input gradients from the stacked steps of a forward pass and the hidden state gradients."""
    n_units = d_hidden.shape[1]
    input_gate, forget_gate, output_gate, candidate = activations.gates.transpose(
        1, 0, 2, 3
    )
    gate_slopes = _activation_slope(
        (activations.gates != 0) & (np.abs(activations.gates) != 1)
    )
    cell_slopes = _activation_slope(np.abs(activations.cell) != 1)
    d_gates = gate_slopes * np.stack(
        [candidate, activations.previous_cell, activations.cell, input_gate], axis=1
    )
    recurrent_weights = np.ascontiguousarray(weights[:, -1 - n_units : -1].T)

    d_cell = d_recurrent = 0
    for t in reversed(range(len(d_hidden))):
        d_output = d_hidden[t] + d_recurrent
        d_cell = (d_cell + d_output * output_gate[t]) * cell_slopes[t]
        d_gates[t] *= (d_cell, d_cell, d_output, d_cell)
        d_recurrent = recurrent_weights @ d_gates[t].reshape(len(weights), -1)
        d_cell = d_cell * forget_gate[t]

    d_gates = d_gates.reshape(len(d_gates), len(weights), -1)
    return (d_gates @ activations.inputs.transpose(0, 2, 1)).sum(axis=0), weights[
        :, : -1 - n_units
    ].T @ d_gates


def _activation_slope(is_linear: np.ndarray) -> np.ndarray:
    return np.maximum(is_linear, _SATURATED_SLOPE)
