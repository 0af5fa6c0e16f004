"""A bidirectional LSTM for binary sequence labelling.

Sequences are packed into one matrix and processed together, in both directions at once. Each time step
includes only the sequences that are still active, so no padding is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from millrace.llm.batches import lengths_to_offsets
from millrace.llm.learning import Adam, sigmoid

DIRECTIONS = np.array([[0], [1]])
BATCH_SIZE = 24
LEARNING_RATE = 0.02
WEIGHT_DECAY = 4e-5


class BiLstm(NamedTuple):
    """Model weights. The first three have direction as axis 0; gates (input, forget, output, candidate) are axis -1."""

    from_input: np.ndarray
    from_state: np.ndarray
    readout: np.ndarray
    shortcut: np.ndarray

    @classmethod
    def random(
        cls, input_dim: int, hidden_dim: int, rng: np.random.Generator
    ) -> BiLstm:
        """Create a randomly initialized model. It has no bias terms, so one input feature should be constant."""
        shapes = (
            (2, input_dim, 4 * hidden_dim),
            (2, hidden_dim, 4 * hidden_dim),
            (2, hidden_dim),
            (input_dim,),
        )
        return cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        hidden_dim: int,
        steps: int,
        seed: int = 0,
    ) -> BiLstm:
        """Train on (feature vectors, labels) pairs, one per sequence. Unknown labels are NaN."""
        rng = np.random.default_rng(seed)
        model = cls.random(examples[0][0].shape[1], hidden_dim, rng)
        optimizer = Adam(model)
        for step in range(steps):
            inputs, labels = zip(
                *(
                    examples[index]
                    for index in rng.integers(len(examples), size=BATCH_SIZE)
                )
            )
            lengths = np.array([len(sequence) for sequence in inputs])
            grads = model.gradients(
                np.concatenate(inputs, dtype=np.float32),
                lengths,
                np.concatenate(labels),
            )
            regularized_grads = [
                grad + WEIGHT_DECAY * weights for grad, weights in zip(grads, model)
            ]
            optimizer.step(
                regularized_grads, LEARNING_RATE * min(1.0, 2 * (1 - step / steps))
            )
            for weights in model:
                # Flush to zero: weights of unused inputs would decay into subnormal floats, which are very slow.
                weights[np.abs(weights) < 1e-12] = 0
        return model

    def margins(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class logit for every item in the packed sequences with the given lengths."""
        return self._read_out(inputs, self._states(inputs, lengths))

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> BiLstm:
        """Compute the gradient of the mean cross-entropy over labelled items by backpropagation through time."""
        tape: list[tuple] = []
        states = self._states(inputs, lengths, tape)
        d_logits = np.nan_to_num(
            sigmoid(self._read_out(inputs, states)) - labels
        ).astype(inputs.dtype)
        d_logits /= max(np.count_nonzero(~np.isnan(labels)), 1)
        d_all_gates = np.zeros((2, len(inputs), self.from_state.shape[2]), inputs.dtype)
        d_state_next, d_cell_next = np.zeros(
            (2, 2, len(lengths), self.readout.shape[1]), inputs.dtype
        )
        d_from_state = np.zeros_like(self.from_state)
        for (
            rows,
            prev_state,
            prev_cell,
            input_gate,
            forget_gate,
            output_gate,
            candidate,
            tanh_cell,
        ) in reversed(tape):
            active = slice(rows.shape[1])
            d_state = (
                d_state_next[:, active] + d_logits[rows, None] * self.readout[:, None]
            )
            d_cell = d_cell_next[:, active] + d_state * output_gate * (1 - tanh_cell**2)
            gate_grads = (
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_state * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            )
            d_all_gates[DIRECTIONS, rows] = d_gates = np.concatenate(gate_grads, axis=2)
            d_from_state += prev_state.mT @ d_gates
            d_state_next[:, active], d_cell_next[:, active] = (
                d_gates @ self.from_state.mT,
                d_cell * forget_gate,
            )
        return BiLstm(
            inputs.T @ d_all_gates, d_from_state, d_logits @ states, d_logits @ inputs
        )

    def _states(
        self, inputs: np.ndarray, lengths: np.ndarray, tape: list[tuple] | None = None
    ) -> np.ndarray:
        dim = self.readout.shape[1]
        states = np.zeros((2, len(inputs), dim), inputs.dtype)
        state = cell = np.zeros((2, len(lengths), dim), inputs.dtype)
        projected_inputs = inputs @ self.from_input
        for rows in _steps(lengths):
            prev_state = state[:, : rows.shape[1]]
            prev_cell = cell[:, : rows.shape[1]]
            preactivations = (
                projected_inputs[DIRECTIONS, rows] + prev_state @ self.from_state
            )
            gates = sigmoid(preactivations[..., : 3 * dim])
            candidate = np.tanh(preactivations[..., 3 * dim :])
            input_gate = gates[..., :dim]
            forget_gate = gates[..., dim:-dim]
            output_gate = gates[..., -dim:]
            cell = forget_gate * prev_cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            states[DIRECTIONS, rows] = state = output_gate * tanh_cell
            if tape is not None:
                tape.append(
                    (
                        rows,
                        prev_state,
                        prev_cell,
                        input_gate,
                        forget_gate,
                        output_gate,
                        candidate,
                        tanh_cell,
                    )
                )
        return states

    def _read_out(self, inputs: np.ndarray, states: np.ndarray) -> np.ndarray:
        return (
            states[0] @ self.readout[0]
            + states[1] @ self.readout[1]
            + inputs @ self.shortcut
        )


def _steps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward row indices for each time step, longest sequences first."""
    order = np.argsort(-lengths, kind="stable")
    offsets = lengths_to_offsets(lengths)
    endpoints = np.stack([offsets[order], offsets[order + 1] - 1])
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    for step, count in enumerate(active_counts):
        yield endpoints[:, :count] + step * (1 - 2 * DIRECTIONS)
