"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a sequence.

Sequences are batched into a symbol matrix with one row per time step and one column per sequence.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# The symbol for positions outside a text. It saturates the update gate, so the hidden state passes through unchanged.
PADDING = 256

_UPDATE, _RESET, _CANDIDATE = range(3)
_GATE_SATURATION_BIAS = 30.0


class Network(NamedTuple):
    """Model weights or their gradients. Except for `bias`, the first axis is the direction (forward, backward)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


def init_network(n_units: int, n_classes: int, rng: np.random.Generator) -> Network:
    """Initialise random weights, varying the update gate bias so that the units have different memory timescales."""
    inputs = rng.normal(0, 0.1, (2, 3, PADDING + 1, n_units))
    inputs[:, _UPDATE] += np.linspace(-0.5, 1.5, n_units)
    inputs[:, _UPDATE, PADDING] = _GATE_SATURATION_BIAS
    recurrent = rng.normal(0, 0.5 / np.sqrt(n_units), (2, 3, n_units, n_units))
    outputs = rng.normal(0, 1 / np.sqrt(n_units), (2, n_classes, n_units))
    return Network(
        *(
            weights.astype(np.float32)
            for weights in (inputs, recurrent, outputs, np.zeros((n_classes, 1)))
        )
    )


def predict_probabilities(
    network: Network, symbols: np.ndarray, tapes: tuple[list, list] | None = None
) -> np.ndarray:
    """Return probabilities shaped (step, class, batch). `tapes` record each direction's activations for backprop."""
    n_steps, batch_size = symbols.shape
    scores = np.tile(network.bias, (n_steps, 1, batch_size))
    for direction, steps in enumerate((range(n_steps), reversed(range(n_steps)))):
        inputs, recurrent, outputs = (weights[direction] for weights in network[:3])
        state = np.zeros((batch_size, recurrent.shape[-1]), scores.dtype)
        for step in steps:
            prev_state, hidden_proj = state, state @ recurrent
            gates = inputs.take(symbols[step], axis=1)
            update, reset, candidate = gates
            sigmoid_gates = gates[:_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            # (1 + tanh(a)) / 2 equals sigmoid(2a) and is faster to compute in NumPy.
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += reset * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            state = prev_state - candidate
            state *= update
            state += candidate
            scores[step] += outputs @ state.T
            if tapes:
                tapes[direction].append(
                    (step, prev_state, gates, hidden_proj[_CANDIDATE], state)
                )
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def compute_gradients(
    network: Network, symbols: np.ndarray, labels: np.ndarray
) -> Network:
    """Backpropagate the mean cross-entropy over all bytes through time, given one label per byte or per sequence."""
    tapes = ([], [])
    logit_grads = predict_probabilities(network, symbols, tapes)
    step_indices, batch_indices = np.indices(symbols.shape, sparse=True)
    logit_grads[step_indices, labels, batch_indices] -= 1
    mask = symbols != PADDING
    logit_grads *= mask[:, None, :] / max(mask.sum(), 1)

    grads = Network(
        *map(np.zeros_like, network[:3]), logit_grads.sum(axis=(0, 2))[:, None]
    )
    for direction, tape in enumerate(tapes):
        steps, prev_states, gates, hidden_proj, states = map(
            np.array, zip(*tape, strict=True)
        )
        update, reset, candidate = gates.swapaxes(0, 1)
        # Partial derivatives of each step's hidden state with respect to the gates' input and hidden projections.
        d_candidate = (1 - update) * (1 - candidate**2)
        d_update = (prev_states - candidate) * 2 * update * (1 - update)
        d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
        d_input_proj = np.stack([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=1)

        state_grads = logit_grads[steps].mT @ network.outputs[direction]
        recurrent_transposed = network.recurrent[direction].mT
        for index in range(len(steps) - 1, 0, -1):
            state_grads[index - 1] += state_grads[index] * update[index] + (
                (state_grads[index] * d_hidden_proj[index]) @ recurrent_transposed
            ).sum(axis=0)

        grads.inputs[direction] = _sum_gradients_by_symbol(
            symbols[steps], state_grads[:, None] * d_input_proj
        )
        grads.recurrent[direction] = (
            prev_states.mT[:, None] @ (state_grads[:, None] * d_hidden_proj)
        ).sum(axis=0)
        grads.outputs[direction] = (logit_grads[steps] @ states).sum(axis=0)
    return grads


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Train in place with Adam (Kingma and Ba, 2015): one step per learning rate, on the next (symbols, labels) batch."""
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step, (learning_rate, batch) in enumerate(
        zip(learning_rates, batches, strict=False), 1
    ):
        for weights, grad, (first_moment, second_moment) in zip(
            network, compute_gradients(network, *batch), moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )


def _sum_gradients_by_symbol(symbols: np.ndarray, grads: np.ndarray) -> np.ndarray:
    """Sum gradients shaped (step, gate, batch, unit) by symbol, returning an array shaped (gate, symbol, unit)."""
    flat_symbols = symbols.ravel()
    sums = [
        [np.bincount(flat_symbols, unit.ravel(), PADDING + 1) for unit in gate]
        for gate in grads.transpose(1, 3, 0, 2)
    ]
    return np.array(sums).mT
