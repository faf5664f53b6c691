"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

The last array axis is the batch of windows, and both directions are computed in the same step:
hidden states have shape (time, direction, unit, window). The second direction reads each window in reverse.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Activations saved during the forward pass for use in the backward pass."""

    steps: list[tuple[np.ndarray, ...]]
    outputs: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


def init_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. GRU weight rows are ordered as update gates, reset gates and candidate states."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * units, input_size)),
        "recurrent": rng.normal(0, 0.5 * units**-0.5, (2, 3 * units, units)),
        "gate_bias": np.zeros((2, 3 * units, 1)),
        "attention": rng.normal(0, 0.3, 2 * units),
        "sink": np.full(1, 4.0),
        "output": rng.normal(0, 0.3, 2 * units),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights,
    embeddings: np.ndarray,
    token_ids: np.ndarray,
    mask: np.ndarray,
    *,
    traced: bool = False
) -> tuple[np.ndarray, ForwardCache]:
    """Run the forward pass and return each window's logit and the activation cache.

    ``token_ids`` (time, window) indexes the rows of ``embeddings``, and ``mask`` is false on trailing padding.
    A zero-valued attention sink absorbs part of the attention, so that three toxic words score higher than one.
    """
    seq_len, batch_size = token_ids.shape
    units = weights["recurrent"].shape[2]
    bidirectional_ids = np.stack([token_ids, token_ids[::-1]], axis=1)
    bidirectional_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(
        embeddings.dtype
    )
    states = np.zeros((seq_len + 1, 2, units, batch_size), embeddings.dtype)
    steps = []
    for t in range(seq_len):
        prev_state = states[t]
        inputs = embeddings.take(bidirectional_ids[t], axis=0)
        input_proj = weights["input"] @ inputs.transpose(0, 2, 1)
        input_proj += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ prev_state
        gates = sigmoid(input_proj[:, : 2 * units] + hidden_proj[:, : 2 * units])
        update, reset = gates[:, :units], gates[:, units:]
        update *= bidirectional_mask[t]
        candidate = np.tanh(
            input_proj[:, 2 * units :] + reset * hidden_proj[:, 2 * units :]
        )
        np.add(prev_state, update * (candidate - prev_state), out=states[t + 1])
        if traced:
            steps.append(
                (
                    inputs,
                    prev_state,
                    update,
                    reset,
                    candidate,
                    hidden_proj[:, 2 * units :],
                )
            )

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores = np.where(mask, weights["attention"] @ outputs, -np.inf)
    max_score = np.maximum(scores.max(axis=0), weights["sink"])
    attention = np.exp(scores - max_score)
    attention /= attention.sum(axis=0) + np.exp(weights["sink"] - max_score)
    pooled = np.einsum("tw,tuw->uw", attention, outputs)
    return weights["output"] @ pooled + weights["bias"], ForwardCache(
        steps, outputs, attention, pooled
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the gradients of the weights and input embeddings (time, window, input)."""
    steps, outputs, attention, pooled = cache
    units = weights["recurrent"].shape[2]
    d_scores = (
        attention
        * (weights["output"] @ outputs - weights["output"] @ pooled)
        * d_logits
    )
    d_outputs = (attention * d_logits)[:, None] * weights["output"][:, None]
    d_outputs += d_scores[:, None] * weights["attention"][:, None]
    d_states = np.stack([d_outputs[:, :units], d_outputs[::-1, units:]], axis=1)

    inputs, prev_state, update, reset, candidate, hidden_proj = map(
        np.stack, zip(*steps, strict=True)
    )
    # Local gradients of each new state with respect to the update, reset and candidate pre-activations.
    local_grad_update = (candidate - prev_state) * update * (1 - update)
    local_grad_candidate = update * (1 - candidate**2)
    local_grad_reset = local_grad_candidate * hidden_proj * reset * (1 - reset)
    local_grad_hidden_proj = np.stack(
        [local_grad_update, local_grad_reset, local_grad_candidate * reset], axis=2
    )
    carry = 1 - update
    recurrent_transposed = weights["recurrent"].transpose(0, 2, 1)
    for t in range(len(steps) - 1, 0, -1):
        d_hidden_proj = (local_grad_hidden_proj[t] * d_states[t][:, None]).reshape(
            2, 3 * units, -1
        )
        d_states[t - 1] += d_states[t] * carry[t] + recurrent_transposed @ d_hidden_proj

    d_hidden_proj = (local_grad_hidden_proj * d_states[:, :, None]).reshape(
        len(steps), 2, 3 * units, -1
    )
    d_input_proj = np.concatenate(
        [d_hidden_proj[:, :, : 2 * units], local_grad_candidate * d_states], axis=2
    )
    d_inputs = d_input_proj.transpose(0, 1, 3, 2) @ weights["input"]
    gradients = {
        "input": (d_input_proj @ inputs).sum(axis=0),
        "recurrent": (d_hidden_proj @ prev_state.transpose(0, 1, 3, 2)).sum(axis=0),
        "gate_bias": d_input_proj.sum(axis=0).sum(axis=2, keepdims=True),
        "attention": np.einsum("tw,tuw->u", d_scores, outputs),
        "sink": -d_scores.sum().reshape(1),
        "output": pooled @ d_logits,
        "bias": d_logits.sum().reshape(1),
    }
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015).

    Updates the weights in place. ``lr_multipliers`` scales the learning rate of individual weights by name.
    """

    def __init__(self, weights: Weights, lr_multipliers: dict[str, float]) -> None:
        self._weights = weights
        self._pace = lr_multipliers
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        bias_corrected_lr = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            direction = self._means[name] / (np.sqrt(self._squares[name]) + 1e-6)
            self._weights[name] -= (
                bias_corrected_lr * self._pace.get(name, 1.0) * direction
            )
