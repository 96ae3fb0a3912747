"""A small bidirectional LSTM that outputs one logit per sequence element."""

from dataclasses import dataclass, fields
from itertools import pairwise

import numpy as np

from echoless.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from echoless.llm.training import sigmoid


@dataclass(frozen=True)
class BiLstm:
    """Bidirectional LSTM. A leading axis of size 2 indexes the forward and backward directions.

    Sequences are passed as the rows of a single matrix plus their start offsets. They are
    processed as a packed batch, one time step at a time, without padding.
    """

    embedding: np.ndarray  # (input_size, embedding_size)
    input_gates: np.ndarray  # (2, embedding_size, 4 * hidden_size)
    state_gates: np.ndarray  # (2, hidden_size, 4 * hidden_size)
    gate_bias: np.ndarray  # (2, 1, 4 * hidden_size)
    state_output: np.ndarray  # (2, hidden_size)
    direct_output: np.ndarray  # (embedding_size,)

    @classmethod
    def untrained(
        cls,
        input_size: int,
        embedding_size: int,
        hidden_size: int,
        dtype: type = np.float32,
    ) -> "BiLstm":
        rng = np.random.default_rng(0)
        shapes = (
            (input_size, embedding_size),
            (2, embedding_size, 4 * hidden_size),
            (2, hidden_size, 4 * hidden_size),
            (2, 1, 4 * hidden_size),
        )
        return cls(
            *(
                rng.normal(0, 0.1, s).astype(dtype)
                for s in (*shapes, (2, hidden_size), embedding_size)
            )
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def embed(self, inputs: np.ndarray) -> np.ndarray:
        return np.tanh(inputs @ self.embedding)

    def logits(self, embedded: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._forward(embedded, *_pack_sequences(offsets))[0]

    def gradients(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate the mean log loss through time; return gradients in ``parameters`` order."""
        rows, step_offsets = _pack_sequences(offsets)
        embedded = self.embed(inputs)
        logits, gates, cells, states = self._forward(embedded, rows, step_offsets)
        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)

        d_states = d_logits[rows][..., None] * self.state_output[:, None]
        d_cells = np.zeros_like(cells)
        d_gates = np.zeros_like(gates)
        prev_states = np.zeros_like(states)
        for step in range(len(step_offsets) - 2, -1, -1):
            curr, prev = _step_slices(step_offsets, step)
            in_gate, forget_gate, out_gate, candidate = _split_gates(gates[:, curr])
            cell_tanh = np.tanh(cells[:, curr])
            d_cell_total = d_cells[:, curr] + d_states[:, curr] * out_gate * (
                1 - cell_tanh * cell_tanh
            )
            d_in_gate, d_forget_gate, d_out_gate, d_candidate = _split_gates(
                d_gates[:, curr]
            )
            d_in_gate[:] = d_cell_total * candidate * in_gate * (1 - in_gate)
            d_out_gate[:] = d_states[:, curr] * cell_tanh * out_gate * (1 - out_gate)
            d_candidate[:] = d_cell_total * in_gate * (1 - candidate * candidate)
            if step:
                d_forget_gate[:] = (
                    d_cell_total * cells[:, prev] * forget_gate * (1 - forget_gate)
                )
                d_cells[:, prev] = d_cell_total * forget_gate
                d_states[:, prev] += d_gates[:, curr] @ self.state_gates.swapaxes(1, 2)
                prev_states[:, curr] = states[:, prev]

        d_embedded = d_logits[:, None] * self.direct_output
        for order, d_input in zip(rows, d_gates @ self.input_gates.swapaxes(1, 2)):
            d_embedded[order] += d_input
        return [
            inputs.T @ (d_embedded * (1 - embedded * embedded)),
            embedded[rows].swapaxes(1, 2) @ d_gates,
            prev_states.swapaxes(1, 2) @ d_gates,
            d_gates.sum(axis=1, keepdims=True),
            (d_logits[rows][..., None] * states).sum(axis=1),
            d_logits @ embedded,
        ]

    def _forward(self, embedded: np.ndarray, rows: np.ndarray, step_offsets: list[int]):
        gates = embedded[rows] @ self.input_gates + self.gate_bias
        hidden_size = self.state_output.shape[1]
        cells, states = np.empty((2, 2, len(embedded), hidden_size), gates.dtype)
        for step in range(len(step_offsets) - 1):
            curr, prev = _step_slices(step_offsets, step)
            if step:
                gates[:, curr] += states[:, prev] @ self.state_gates
            gates[:, curr, :-hidden_size] = sigmoid(gates[:, curr, :-hidden_size])
            in_gate, forget_gate, out_gate, candidate = _split_gates(gates[:, curr])
            cells[:, curr] = in_gate * np.tanh(candidate, out=candidate)
            if step:
                cells[:, curr] += forget_gate * cells[:, prev]
            states[:, curr] = out_gate * np.tanh(cells[:, curr])

        logits = embedded @ self.direct_output
        for order, direction_states, output_weights in zip(
            rows, states, self.state_output
        ):
            logits[order] += direction_states @ output_weights
        return logits, gates, cells, states


def _pack_sequences(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the packed row order for each direction and the offset of each time step in it.

    Each step is sorted by descending sequence length, so the active sequences always form a prefix.
    """
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    sequence = np.argsort(-lengths, kind="stable")[concat_ranges(0, batch_sizes)]
    step = parent_indices(step_offsets)
    return (
        np.array([offsets[sequence] + step, offsets[sequence + 1] - 1 - step]),
        step_offsets.tolist(),
    )


def _step_slices(step_offsets: list[int], step: int) -> tuple[slice, slice]:
    """Return the slices of the active sequences at the current and previous time steps."""
    start = step_offsets[step]
    end = step_offsets[step + 1]
    prev_start = step_offsets[step - 1]
    return slice(start, end), slice(prev_start, prev_start + end - start)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    bounds = range(0, gates.shape[-1] + 1, gates.shape[-1] // 4)
    return [gates[..., low:high] for low, high in pairwise(bounds)]
