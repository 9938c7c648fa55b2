"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Arrays have shape (position, direction, feature, window), so each time step is vectorised over long rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Create small random weights. The first three arrays stack reset gate, update gate and candidate state rows."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "bias": (2, 3 * hidden_size, 1),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
        "offset": (1,),
    }
    return {
        name: rng.normal(0, 0.2, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


def predict(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return the logit of each window, given inputs of shape (position, window, feature)."""
    states = np.stack([state for state, *_ in _steps(weights, windows)])
    return _attention_pool(weights, _concat_directions(states))[0]


def compute_gradients(
    weights: Weights,
    windows: np.ndarray,
    loss_grad_fn: Callable[[np.ndarray], np.ndarray],
) -> tuple[Weights, np.ndarray]:
    """Return the weight and input gradients. `loss_grad_fn` gives the loss gradient with respect to the logits."""
    states, gates, recurrent_terms, candidates = map(
        np.stack, zip(*_steps(weights, windows))
    )
    outputs = _concat_directions(states)
    hidden_size = states.shape[2]
    logits, attn_weights, values = _attention_pool(weights, outputs)
    d_logits = loss_grad_fn(logits).astype(logits.dtype)
    d_values = attn_weights * d_logits
    d_scores = d_values * (values - (attn_weights * values).sum(axis=0))
    d_outputs = (
        weights["output"][:, None] * d_values[:, None]
        + weights["attention"][:, None] * d_scores[:, None]
    )
    d_states = np.stack(
        [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
    )

    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
    d_x_proj, d_h_proj = np.empty(
        (2, len(states), 2, 3 * hidden_size, states.shape[3]), states.dtype
    )
    d_prev_state = 0
    for t in reversed(range(len(states))):
        d_state = d_states[t] + d_prev_state
        reset = gates[t, :, :hidden_size]
        update = gates[t, :, hidden_size:]
        d_candidate = d_state * update * (1 - candidates[t] ** 2)
        d_gates = np.concatenate(
            [
                d_candidate * recurrent_terms[t],
                d_state * (candidates[t] - prev_states[t]),
            ],
            axis=1,
        )
        d_x_proj[t, :, : 2 * hidden_size] = d_h_proj[t, :, : 2 * hidden_size] = (
            d_gates * gates[t] * (1 - gates[t])
        )
        d_x_proj[t, :, 2 * hidden_size :], d_h_proj[t, :, 2 * hidden_size :] = (
            d_candidate,
            d_candidate * reset,
        )
        d_prev_state = d_state * (1 - update) + weights["recurrent"].mT @ d_h_proj[t]

    gradients = {
        "input": (d_x_proj @ np.stack([windows, windows[::-1]], axis=1)).sum(axis=0),
        "recurrent": (d_h_proj @ prev_states.mT).sum(axis=0),
        "bias": d_x_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("pfw,pw->f", outputs, d_scores),
        "output": np.einsum("pfw,pw->f", outputs, d_values),
        "offset": d_logits.sum(keepdims=True),
    }
    d_inputs = d_x_proj.mT @ weights["input"]
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimiser with the standard decay rates. Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )


def _steps(weights: Weights, windows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Run the GRU in both directions at once, yielding the state and intermediate activations at each time step."""
    hidden_size = weights["recurrent"].shape[2]
    state = np.zeros((2, hidden_size, windows.shape[1]), windows.dtype)
    for step_inputs in zip(windows, windows[::-1]):
        x_proj = weights["input"] @ np.stack(step_inputs).mT + weights["bias"]
        h_proj = weights["recurrent"] @ state
        gates = sigmoid(x_proj[:, : 2 * hidden_size] + h_proj[:, : 2 * hidden_size])
        recurrent_term = h_proj[:, 2 * hidden_size :]
        candidate = np.tanh(
            x_proj[:, 2 * hidden_size :] + gates[:, :hidden_size] * recurrent_term
        )
        state = state + gates[:, hidden_size:] * (candidate - state)
        yield state, gates, recurrent_term, candidate


def _concat_directions(states: np.ndarray) -> np.ndarray:
    return np.concatenate([states[:, 0], states[::-1, 1]], axis=1)


def _attention_pool(
    weights: Weights, outputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pooled logits and the per-position attention weights and values."""
    scores = weights["attention"] @ outputs
    values = weights["output"] @ outputs
    attn_weights = np.exp(scores - scores.max(axis=0))
    attn_weights /= attn_weights.sum(axis=0)
    return (attn_weights * values).sum(axis=0) + weights["offset"], attn_weights, values
