"""A NumPy bidirectional GRU that classifies every byte in a window.

Windows are the columns of an array of shape (position, window). The gates use a hard sigmoid, which
is several times cheaper than the logistic function. There are no bias terms and input weights have a
neutral initialization, so bytes unseen in training give a uniform distribution over labels.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Pads short windows. Leaves the hidden state unchanged.
PADDING_ID = 256

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (0, 1)
_GATE_SLOPE = 0.25
_CLOSED_GATE_LOGIT = -1e4
_MOMENTUM, _VARIANCE_MEMORY = 0.9, 0.99
_SMALLEST_BATCH, _LARGEST_BATCH = 64, 256


class _StepCache(NamedTuple):
    direction: int
    position: int
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class ByteNetwork(NamedTuple):
    """The GRU's weights. Also used to hold their gradients.

    Attributes:
        inputs: Input weights of shape (direction, gate, symbol, unit).
        recurrent: Recurrent weights of shape (direction, gate, unit, unit).
        outputs: Output weights of shape (direction, label, unit).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray

    @classmethod
    def untrained(
        cls, num_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> "ByteNetwork":
        """Initialize a network with mostly closed update gates, so it retains long-range context early in training."""
        inputs = np.zeros((2, 3, PADDING_ID + 1, hidden_size))
        inputs[:, _UPDATE] = -1.0
        inputs[:, _UPDATE, PADDING_ID] = _CLOSED_GATE_LOGIT
        recurrent = rng.normal(
            0, 0.5 / hidden_size**0.5, (2, 3, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, 1 / hidden_size**0.5, (2, num_labels, hidden_size))
        return cls(
            *(weights.astype(np.float32) for weights in (inputs, recurrent, outputs))
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities of shape (position, label, window), with zeros at padded positions."""
        return self._read_out(windows, self._steps(windows))

    def gradients(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray | float = 1.0,
    ) -> "ByteNetwork":
        """Compute the gradients of the mean per-byte cross-entropy using backpropagation through time.

        ``sample_weights`` scales the loss of each window.
        """
        steps = list(self._steps(windows))
        valid_mask = (windows != PADDING_ID)[:, None]
        targets = (np.arange(self.outputs.shape[1])[:, None] == labels) & valid_mask
        d_logits = (self._read_out(windows, steps) - targets) * (
            sample_weights / int(valid_mask.sum())
        )

        d_recurrent = np.zeros_like(self.recurrent)
        d_outputs = np.zeros_like(self.outputs)
        d_input_proj = np.zeros(
            (2, 3, *windows.shape, self.inputs.shape[-1]), self.inputs.dtype
        )
        d_state_carry = [0.0, 0.0]
        for (
            direction,
            position,
            prev_state,
            gates,
            recurrent_proj,
            candidate,
            state,
        ) in reversed(steps):
            d_outputs[direction] += d_logits[position] @ state
            d_state = (
                d_state_carry[direction]
                + d_logits[position].T @ self.outputs[direction]
            )
            d_candidate = d_state * gates[_UPDATE] * (1 - candidate * candidate)
            d_preactivations = np.array(
                [
                    d_state * (candidate - prev_state),
                    d_candidate * recurrent_proj,
                    d_candidate,
                ]
            )
            d_preactivations[:_CANDIDATE] *= _GATE_SLOPE * ((gates > 0) & (gates < 1))
            d_input_proj[direction, :, position] = d_preactivations
            d_preactivations[_CANDIDATE] *= gates[_RESET]
            d_recurrent[direction] += prev_state.T @ d_preactivations
            d_state_via_gates = (
                d_preactivations @ self.recurrent[direction].swapaxes(1, 2)
            ).sum(axis=0)
            d_state_carry[direction] = (
                d_state * (1 - gates[_UPDATE]) + d_state_via_gates
            )

        flat_indices = (
            np.arange(self.inputs.size).reshape(self.inputs.shape).take(windows, axis=2)
        )
        d_inputs = np.bincount(
            flat_indices.ravel(), d_input_proj.ravel(), self.inputs.size
        ).reshape(self.inputs.shape)
        return ByteNetwork(d_inputs, d_recurrent, d_outputs)

    def _steps(self, windows: np.ndarray) -> Iterator[_StepCache]:
        """Run the GRU over all windows left to right, then right to left, yielding each time step's activations."""
        for direction in _DIRECTIONS:
            state = np.zeros(
                (windows.shape[1], self.inputs.shape[-1]), self.inputs.dtype
            )
            for position in range(len(windows))[:: -1 if direction else 1]:
                input_proj = self.inputs[direction].take(windows[position], axis=1)
                recurrent_proj = state @ self.recurrent[direction]
                gates = (
                    _GATE_SLOPE
                    * (input_proj[:_CANDIDATE] + recurrent_proj[:_CANDIDATE])
                    + 0.5
                ).clip(0, 1)
                candidate = np.tanh(
                    input_proj[_CANDIDATE] + gates[_RESET] * recurrent_proj[_CANDIDATE]
                )
                prev_state = state
                state = state + gates[_UPDATE] * (candidate - state)
                yield _StepCache(
                    direction,
                    position,
                    prev_state,
                    gates,
                    recurrent_proj[_CANDIDATE],
                    candidate,
                    state,
                )

    def _read_out(self, windows: np.ndarray, steps: Iterable[_StepCache]) -> np.ndarray:
        logits = np.zeros(
            (len(windows), self.outputs.shape[1], windows.shape[1]), self.outputs.dtype
        )
        for step in steps:
            logits[step.position] += self.outputs[step.direction] @ step.state.T
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * (
            (windows != PADDING_ID)[:, None] / exp_logits.sum(axis=1, keepdims=True)
        )


def whole_epochs(
    num_windows: int, min_steps: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return at least ``min_steps`` shuffled index batches of bounded size that cover every window equally often."""
    num_epochs = math.ceil(min_steps * _SMALLEST_BATCH / num_windows)
    indices = np.concatenate([rng.permutation(num_windows) for _ in range(num_epochs)])
    return np.array_split(
        indices, max(min_steps, math.ceil(len(indices) / _LARGEST_BATCH))
    )


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    min_steps: int,
    seed: int,
    learning_rate: float = 0.05,
) -> ByteNetwork:
    """Train a network on all windows using Adam with linear learning rate decay. Labels are zero-based integers.

    Each class's total weight is proportional to the square root of its window count. This lets the model
    learn rare languages without weighting a rare alias of a common language as heavily as its usual label.
    """
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    network = ByteNetwork.untrained(len(class_counts), hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    class_weights = (
        len(labels) / (np.sqrt(class_counts).sum() * np.sqrt(class_counts))
    ).astype(np.float32)
    batches = whole_epochs(len(labels), min_steps, rng)
    for step, batch_indices in enumerate(batches):
        bias_correction = (1 - _VARIANCE_MEMORY ** (step + 1)) ** 0.5 / (
            1 - _MOMENTUM ** (step + 1)
        )
        gradients = network.gradients(
            windows[:, batch_indices],
            labels[batch_indices],
            class_weights[labels[batch_indices]],
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _VARIANCE_MEMORY) * (
                gradient * gradient - second_moment
            )
            weights -= (
                learning_rate
                * (1 - step / len(batches))
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )
    return network
