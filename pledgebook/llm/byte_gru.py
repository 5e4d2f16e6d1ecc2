"""A bidirectional GRU for byte-level sequence labeling.

Inputs are matrices with one column per text window and one row per position. Both directions are
computed in the same NumPy calls: direction is axis 1 of the gate weights and axis 0 of the hidden
state. Axis 0 of the gate weights is the gate (reset, update, candidate).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pledgebook.llm.learning import adam, scatter_add_rows

# Right-pads a window after the end of its text. This byte never occurs in valid UTF-8.
PADDING = 0xFF

_NUM_BYTE_VALUES = 256
_UPDATE_GATE = 1


class ByteGru(NamedTuple):
    """GRU parameters: per-byte input weights, recurrent weights, output weights and output bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, num_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> ByteGru:
        """Create a randomly initialized network with ``hidden_size`` units per direction."""
        inputs = rng.normal(0, 0.3, (3, 2, _NUM_BYTE_VALUES, hidden_size))
        # Saturate the update gate so that padding leaves the state unchanged and gets no gradient.
        inputs[_UPDATE_GATE, :, PADDING] = 1_000
        recurrent = rng.normal(
            0, 0.5 * hidden_size**-0.5, (3, 2, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, 0.1, (2, num_labels, hidden_size))
        weights = (inputs, recurrent, outputs, np.zeros((num_labels, 1)))
        return cls(*(values.astype(np.float32) for values in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (position, label, window), zeroed on padding."""
        logits = np.zeros(
            (len(windows), len(self.bias), windows.shape[1]), self.bias.dtype
        )
        state = self._first_state(windows)
        for position, input_ids in enumerate(_bidirectional_input_indices(windows)):
            state = self._step(input_ids, state)[0]
            forward, backward = self.outputs @ state.swapaxes(1, 2)
            logits[position] += forward
            logits[-1 - position] += backward
        return _masked_softmax(logits + self.bias, windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        input_ids = _bidirectional_input_indices(windows)
        states = [self._first_state(windows)]
        cache = []
        for step_ids in input_ids:
            state, *activations = self._step(step_ids, states[-1])
            states.append(state)
            cache.append(activations)
        states = np.stack(states)
        logits = self.outputs @ states[1:].swapaxes(2, 3)
        text_mask = (windows != PADDING)[:, None]
        d_logits = _masked_softmax(logits[:, 0] + logits[::-1, 1] + self.bias, windows)
        d_logits -= text_mask & (labels == np.arange(len(self.bias))[:, None])
        d_logits /= max(int(text_mask.sum()), 1)
        d_logits_by_step = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_state_from_outputs = d_logits_by_step.swapaxes(2, 3) @ self.outputs

        d_gates = np.empty((len(windows), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for position in reversed(range(len(windows))):
            (reset, update, candidate), candidate_projection = cache[position]
            d_state = d_state + d_state_from_outputs[position]
            d_reset, d_update, d_candidate = d_gates[position]
            d_candidate[:] = d_state * (1 - update) * (1 - candidate * candidate)
            d_update[:] = (
                d_state * (states[position] - candidate) * 2 * update * (1 - update)
            )
            d_reset[:] = d_candidate * candidate_projection * 2 * reset * (1 - reset)
            d_projections = np.stack([d_reset, d_update, d_candidate * reset])
            d_recurrent += states[position].swapaxes(1, 2) @ d_projections
            d_state = d_state * update + (
                d_projections @ self.recurrent.swapaxes(2, 3)
            ).sum(0)
        d_inputs = [
            scatter_add_rows(d_gates[:, gate], input_ids, 2 * _NUM_BYTE_VALUES)
            for gate in range(3)
        ]
        return ByteGru(
            np.reshape(d_inputs, self.inputs.shape),
            d_recurrent,
            (d_logits_by_step @ states[1:]).sum(0),
            d_logits.sum((0, 2))[:, None],
        )

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
        batch_size: int = 96,
    ) -> None:
        """Train in place, truncating about a quarter of the windows to simulate short texts."""

        def compute_batch_gradients() -> ByteGru:
            indices = rng.integers(len(labels), size=batch_size)
            lengths = rng.integers(1, 4 * len(windows), size=batch_size)
            mask = np.arange(len(windows))[:, None] < lengths
            return self.gradients(
                np.where(mask, windows[:, indices], PADDING), labels[indices]
            )

        adam(self, compute_batch_gradients, steps, rate=0.03)

    def _first_state(self, windows: np.ndarray) -> np.ndarray:
        return np.zeros((2, windows.shape[1], self.inputs.shape[-1]), self.inputs.dtype)

    def _step(self, input_ids: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the next state, the gates and the candidate's pre-reset recurrent projection."""
        gates = self.inputs.reshape(3, 2 * _NUM_BYTE_VALUES, -1).take(input_ids, axis=1)
        projections = state @ self.recurrent
        sigmoid_gates, (reset, update, candidate) = gates[:2], gates
        sigmoid_gates += projections[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += reset * projections[2]
        np.tanh(candidate, out=candidate)
        state = state - candidate
        state *= update
        state += candidate
        return state, gates, projections[2]


def _bidirectional_input_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (step, direction, window)."""
    input_ids = windows.astype(np.intp, order="C")
    return np.stack([input_ids, input_ids[::-1] + _NUM_BYTE_VALUES], axis=1)


def _masked_softmax(logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits * (
        (windows != PADDING)[:, None] / exp_logits.sum(axis=1, keepdims=True)
    )
