"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Arrays have shape (step, direction, feature, window), so one matrix multiplication advances both
directions of all windows. Direction 1 processes the steps in reverse. Windows are padded with zero
vectors, which the recurrence treats as normal input but which are masked out of the attention.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Activations saved during the forward pass for use in the backward pass."""

    inputs: np.ndarray
    states: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    attention: np.ndarray
    values: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Randomly initialize the model weights.

    GRU weight rows are stacked as update gate, reset gate and candidate. The last `input` column
    is a bias. The two rows of `head` project a hidden state to its attention score and value.
    """
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size + 1)),
        "state": rng.normal(
            0, 0.3 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "head": rng.normal(0, hidden_size**-0.5, (2, 2, hidden_size)),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, vectors: np.ndarray, mask: np.ndarray, traced: bool = False
) -> tuple[np.ndarray, ForwardCache]:
    """Run the forward pass and return one logit per window, along with the activation cache.

    `vectors` has shape (step, window, feature), and `mask` is false at padded positions. Set
    `traced` to cache the per-step activations that `backward` needs.
    """
    n_steps, n_windows, n_features = vectors.shape
    hidden_size = weights["state"].shape[2]
    inputs = np.ones((n_steps, 2, n_features + 1, n_windows), vectors.dtype)
    inputs[:, 0, :n_features] = vectors.transpose(0, 2, 1)
    inputs[:, 1] = inputs[::-1, 0]
    states = np.zeros((n_steps + 1, 2, hidden_size, n_windows), vectors.dtype)
    step_cache = []
    for step in range(n_steps):
        input_proj = weights["input"] @ inputs[step]
        state_proj = weights["state"] @ states[step]
        gates = _sigmoid(
            input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
        )
        recurrent_term = state_proj[:, 2 * hidden_size :]
        candidate = gates[:, hidden_size:] * recurrent_term
        candidate += input_proj[:, 2 * hidden_size :]
        np.tanh(candidate, out=candidate)
        state = np.subtract(states[step], candidate, out=states[step + 1])
        state *= gates[:, :hidden_size]
        state += candidate
        if traced:
            step_cache.append((gates, recurrent_term, candidate))

    heads = weights["head"] @ states[1:]
    scores, values = (heads[:, 0] + heads[::-1, 1]).transpose(1, 0, 2)
    scores = np.where(mask, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * values).sum(axis=0) + weights["bias"]
    return logits, ForwardCache(inputs, states, step_cache, attention, values)


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate `d_logits` and return the gradients of the weights and input vectors."""
    inputs, states, step_cache, attention, values = cache
    hidden_size = states.shape[2]
    d_values = attention * d_logits
    d_scores = d_values * (values - (attention * values).sum(axis=0))
    d_heads = np.stack([d_scores, d_values], axis=1)
    d_heads = np.stack([d_heads, d_heads[::-1]], axis=1)
    d_outputs = weights["head"].swapaxes(1, 2) @ d_heads

    d_input_proj = np.empty(
        (len(step_cache), 2, 3 * hidden_size, states.shape[3]), states.dtype
    )
    d_state_proj = np.empty_like(d_input_proj)
    d_state = np.zeros_like(states[0])
    for step, (gates, recurrent_term, candidate) in reversed(
        list(enumerate(step_cache))
    ):
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        d_state = d_state + d_outputs[step]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_gates = np.hstack(
            [d_state * (states[step] - candidate), d_candidate * recurrent_term]
        )
        d_gates *= gates * (1 - gates)
        d_input_proj[step] = np.hstack([d_gates, d_candidate])
        d_state_proj[step] = np.hstack([d_gates, d_candidate * reset])
        d_state = (
            d_state * update + weights["state"].swapaxes(1, 2) @ d_state_proj[step]
        )

    gradients = {
        "input": (d_input_proj @ inputs.swapaxes(2, 3)).sum(axis=0),
        "state": (d_state_proj @ states[:-1].swapaxes(2, 3)).sum(axis=0),
        "head": (d_heads @ states[1:].swapaxes(2, 3)).sum(axis=0),
        "bias": d_logits.sum(keepdims=True),
    }
    d_inputs = weights["input"].swapaxes(1, 2)[:, :-1] @ d_input_proj
    return gradients, (d_inputs[:, 0] + d_inputs[::-1, 1]).transpose(0, 2, 1)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) that clips the global gradient norm to 1."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        grad_norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients.values()))
        for name, gradient in gradients.items():
            gradient = gradient / max(grad_norm, 1)
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denom = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-6
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denom
            )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the sigmoid in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values
