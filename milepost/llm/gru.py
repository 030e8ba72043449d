"""A NumPy implementation of a bidirectional GRU with attention pooling, including the backward pass.

Arrays are laid out as (gate, direction, window, unit), so one step advances both directions of all windows.
The three gates are update, reset and candidate (Cho et al. 2014).
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

PADDING = -1


class ForwardCache(NamedTuple):
    """Intermediate values from the forward pass, required by ``compute_gradients``."""

    inputs: np.ndarray
    reads: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray


def init_weights(n_features: int, units: int, rng: np.random.Generator) -> Weights:
    shapes = {
        "input": (3, 2, n_features, units),
        "recurrent": (3, 2, units, units),
        "attention": (2 * units, 1),
    }
    weights = {
        name: rng.normal(0, shape[-2] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((3, 2, 1, units)),
        "output": np.zeros((2 * units, 1)),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def window_logits(
    weights: Weights, inputs: np.ndarray, windows: np.ndarray, keep_steps: bool = False
) -> tuple[np.ndarray, ForwardCache]:
    """Run the forward pass and return one logit per window, along with the forward cache.

    ``windows[t, w]`` is the row index into ``inputs`` at step t of window w, or ``PADDING``.
    """
    inputs = np.vstack([inputs, np.zeros((1, inputs.shape[1]), inputs.dtype)])
    rows = windows % len(inputs)
    input_indices = np.stack([rows, rows[::-1] + len(inputs)], axis=1)
    units = weights["recurrent"].shape[-1]
    projected = (inputs @ weights["input"] + weights["gate_bias"]).reshape(3, -1, units)
    state = np.zeros((2, windows.shape[1], units), projected.dtype)
    states = np.empty((*windows.shape, 2 * units), projected.dtype)
    steps = []
    for step, step_indices in enumerate(input_indices):
        input_proj = projected.take(step_indices, axis=1)
        hidden_proj = state @ weights["recurrent"]
        update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        if keep_steps:
            steps.append((state, update, reset, candidate, hidden_proj[2]))
        state = state + update * (candidate - state)
        states[step, :, :units], states[-1 - step, :, units:] = state
    scores = np.where(windows == PADDING, -1e4, (states @ weights["attention"])[..., 0])
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (states @ weights["output"])[..., 0]).sum(axis=0) + weights[
        "bias"
    ]
    return logits, ForwardCache(inputs, input_indices, steps, states, attention)


def compute_gradients(
    weights: Weights, cache: ForwardCache, grad_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the loss gradients with respect to the weights and inputs using backpropagation through time.

    No two windows may read the same input row at the same step. Sliding windows always satisfy this.
    """
    inputs, input_indices, steps, states, attention = cache
    units = weights["recurrent"].shape[-1]
    step_logits = (states @ weights["output"])[..., 0]
    grad_step_logits = (attention * grad_logits)[..., None]
    grad_scores = (
        grad_step_logits
        * (step_logits - (attention * step_logits).sum(axis=0))[..., None]
    )
    grad_states = (
        grad_step_logits * weights["output"].T + grad_scores * weights["attention"].T
    )
    grad_recurrent = np.zeros_like(weights["recurrent"])
    grad_projected = np.zeros((3, 2 * len(inputs), units), states.dtype)
    grad_state = 0
    for step in reversed(range(len(steps))):
        prev_state, update, reset, candidate, hidden_proj = steps[step]
        grad_state = grad_state + np.stack(
            [grad_states[step, :, :units], grad_states[-1 - step, :, units:]]
        )
        grad_candidate = grad_state * update * (1 - candidate**2)
        grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
        grad_gates = np.stack(
            [
                grad_update,
                grad_candidate * hidden_proj * reset * (1 - reset),
                grad_candidate,
            ]
        )
        grad_projected[:, input_indices[step]] += grad_gates
        grad_gates[2] *= reset
        grad_recurrent += prev_state.mT @ grad_gates
        grad_state = grad_state * (1 - update) + (
            grad_gates @ weights["recurrent"].mT
        ).sum(axis=0)
    grad_projected = grad_projected.reshape(3, 2, -1, units)
    grad_weights = {
        "input": inputs.T @ grad_projected,
        "recurrent": grad_recurrent,
        "attention": np.tensordot(states, grad_scores, ((0, 1), (0, 1))),
        "gate_bias": grad_projected.sum(axis=2, keepdims=True),
        "output": np.tensordot(states, grad_step_logits, ((0, 1), (0, 1))),
        "bias": grad_logits.sum(keepdims=True),
    }
    return grad_weights, (grad_projected @ weights["input"].mT).sum(axis=(0, 1))[:-1]


class Adam:
    """The Adam optimizer (Kingma and Ba 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments = {
            name: np.zeros((2, *values.shape), np.float32)
            for name, values in weights.items()
        }
        self._steps = 0

    def step(self, grad_weights: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in grad_weights.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
