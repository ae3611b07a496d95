"""Forward and backward passes of a bidirectional GRU with attention pooling.

Arrays have shape (time, feature, window), so each time step is contiguous in memory.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def init_matrix(rows: int, columns: int) -> np.ndarray:
        return rng.normal(0, columns**-0.5, (rows, columns)).astype(np.float32)

    weights = {
        "attention_keys": init_matrix(hidden_size, 2 * hidden_size),
        "attention_query": init_matrix(1, hidden_size),
        "output": init_matrix(1, 2 * hidden_size),
        "output_bias": np.zeros((1, 1), np.float32),
    }
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"] = init_matrix(3 * hidden_size, input_size)
        weights[f"{direction}_state"] = init_matrix(3 * hidden_size, hidden_size)
        weights[f"{direction}_bias"] = np.zeros((3 * hidden_size, 1), np.float32)
    return weights


def _compute_gates(
    weights: Weights, direction: str, inputs: np.ndarray, state: np.ndarray
) -> tuple:
    """Return one step's reset gate, update gate, candidate state and the candidate's recurrent term."""
    hidden_size = len(state)
    input_proj = weights[f"{direction}_input"] @ inputs + weights[f"{direction}_bias"]
    state_proj = weights[f"{direction}_state"] @ state
    gates = sigmoid(input_proj[:-hidden_size] + state_proj[:-hidden_size])
    candidate = np.tanh(
        input_proj[-hidden_size:] + gates[:hidden_size] * state_proj[-hidden_size:]
    )
    return (
        gates[:hidden_size],
        gates[hidden_size:],
        candidate,
        state_proj[-hidden_size:],
    )


def _compute_hidden_states(
    weights: Weights, direction: str, inputs: np.ndarray
) -> np.ndarray:
    """Return the initial zero state followed by the hidden state after each time step."""
    hidden_size = weights[f"{direction}_state"].shape[1]
    states = np.zeros((len(inputs) + 1, hidden_size, inputs.shape[2]), inputs.dtype)
    for step, state in enumerate(states[:-1]):
        _, update, candidate, _ = _compute_gates(
            weights, direction, inputs[step], state
        )
        states[step + 1] = candidate + update * (state - candidate)
    return states


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left @ right.transpose(0, 2, 1)).sum(axis=0)


@dataclass(frozen=True)
class Activations:
    """Forward-pass activations for a batch of windows, with one entry in ``logits`` per window."""

    weights: Weights
    inputs: np.ndarray
    runs: dict[str, np.ndarray]
    states: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray

    @classmethod
    def of(cls, weights: Weights, inputs: np.ndarray) -> "Activations":
        direction_states = {
            name: _compute_hidden_states(weights, name, inputs[order])
            for name, order in _DIRECTIONS.items()
        }
        states = np.concat(
            [direction_states[name][1:][order] for name, order in _DIRECTIONS.items()],
            axis=1,
        )
        keys = np.tanh(weights["attention_keys"] @ states)
        scores = weights["attention_query"] @ keys
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = (attention * states).sum(axis=0)
        logits = (weights["output"] @ pooled + weights["output_bias"])[0]
        return cls(
            weights, inputs, direction_states, states, keys, attention, pooled, logits
        )

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients for the weights and the inputs."""
        weights, d_logits = self.weights, d_logits[None]
        d_pooled = weights["output"].T @ d_logits
        d_attention_centred = (d_pooled * (self.states - self.pooled)).sum(
            axis=1, keepdims=True
        )
        d_scores = self.attention * d_attention_centred
        d_keys = weights["attention_query"].T * d_scores * (1 - self.keys**2)
        d_states = self.attention * d_pooled + weights["attention_keys"].T @ d_keys
        gradients = {
            "attention_keys": _sum_outer_products(d_keys, self.states),
            "attention_query": _sum_outer_products(d_scores, self.keys),
            "output": d_logits @ self.pooled.T,
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = np.zeros_like(self.inputs)
        for (name, order), d_outputs in zip(
            _DIRECTIONS.items(), np.split(d_states, 2, axis=1)
        ):
            d_input_proj, d_state_proj = self._back_through_time(
                name, self.inputs[order], d_outputs[order]
            )
            gradients[f"{name}_input"] = _sum_outer_products(
                d_input_proj, self.inputs[order]
            )
            gradients[f"{name}_state"] = _sum_outer_products(
                d_state_proj, self.runs[name][:-1]
            )
            gradients[f"{name}_bias"] = d_input_proj.sum(axis=(0, 2))[:, None]
            d_inputs[order] += weights[f"{name}_input"].T @ d_input_proj
        return gradients, d_inputs

    def _back_through_time(
        self, direction: str, inputs: np.ndarray, d_outputs: np.ndarray
    ) -> tuple:
        d_input_proj, d_state_proj, d_state = [], [], 0
        for step in reversed(range(len(inputs))):
            state = self.runs[direction][step]
            reset, update, candidate, recurrent_term = _compute_gates(
                self.weights, direction, inputs[step], state
            )
            d_state = d_state + d_outputs[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_update = d_state * (state - candidate) * update * (1 - update)
            d_input_proj.append(np.concat([d_reset, d_update, d_candidate]))
            d_state_proj.append(np.concat([d_reset, d_update, d_candidate * reset]))
            d_state = (
                d_state * update
                + self.weights[f"{direction}_state"].T @ d_state_proj[-1]
            )
        return np.stack(d_input_proj[::-1]), np.stack(d_state_proj[::-1])
