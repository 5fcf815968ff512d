"""A bidirectional LSTM in NumPy for binary sequence labelling."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

# Indexes the direction axis (forward, backward), broadcasting against per-direction row indices.
_DIRECTION_INDEX = np.array([[0], [1]])
UNLABELLED = -1


@dataclass(frozen=True)
class Sequences:
    """Sequence i is `features[offsets[i]:offsets[i + 1]]`, one row per element."""

    features: np.ndarray
    offsets: np.ndarray

    def steps(self) -> Iterator[np.ndarray]:
        """Yield the forward and backward row indices per time step, longest sequences first.

        Finished sequences are dropped from the end of the batch, so no padding is needed.
        """
        lengths = np.diff(self.offsets)
        order = np.argsort(-lengths, kind="stable")
        start_rows = np.stack([self.offsets[:-1][order], self.offsets[1:][order] - 1])
        batch_sizes = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        direction = np.array([[1], [-1]])
        for step, batch_size in enumerate(batch_sizes):
            yield start_rows[:, :batch_size] + step * direction


class BiLstm:
    """A dense layer, one LSTM in each direction, and a logistic output over all three."""

    def __init__(
        self, n_features: int, width: int = 32, seed: int = 0, dtype=np.float32
    ):
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape).astype(dtype)

        self.width = width
        self.weights = {
            "embed": init_weights(n_features, width),
            "embed_bias": np.zeros(width, dtype),
            "input": init_weights(2, width, 4 * width),
            "recurrent": init_weights(2, width, 4 * width),
            "gate_bias": np.zeros((2, 1, 4 * width), dtype),
            "output": init_weights(3, width, 1),
            "output_bias": np.zeros(1, dtype),
        }
        # Gate order is input, forget, output, candidate. A bias of 1 makes forget gates start open.
        self.weights["gate_bias"][..., width : 2 * width] = 1

    def logits(self, sequences: Sequences) -> np.ndarray:
        return self._forward(sequences, None)[0]

    def fit(
        self,
        batches: Iterable[tuple[Sequences, np.ndarray]],
        n_batches: int,
        lr: float = 0.01,
    ) -> None:
        """Take one Adam step per batch, decaying the learning rate linearly to zero."""
        exp_avg = {name: np.zeros_like(weight) for name, weight in self.weights.items()}
        exp_avg_sq = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        for step, (sequences, labels) in zip(range(1, n_batches + 1), batches):
            lr_t = (
                lr
                * (1 - (step - 1) / n_batches)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(sequences, labels).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                self.weights[name] -= (
                    lr_t * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                )

    def gradients(
        self, sequences: Sequences, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy over labelled elements, using BPTT."""
        weights, tape = self.weights, []
        logits, layers = self._forward(sequences, tape)
        mask = labels != UNLABELLED
        d_logits = ((_sigmoid(logits) - labels) * mask / max(mask.sum(), 1)).astype(
            logits.dtype
        )
        d_layers = d_logits[:, None] * _batch_transpose(weights["output"])

        d_input_proj = np.zeros((2, len(logits), 4 * self.width), logits.dtype)
        d_recurrent = np.zeros_like(weights["recurrent"])
        d_hidden, d_cell = np.zeros(
            (2, 2, len(sequences.offsets) - 1, self.width), logits.dtype
        )
        for rows, hidden, cell, gates, candidate, tanh_cell in reversed(tape):
            batch_size = rows.shape[1]
            input_gate, forget_gate, output_gate = self._split(gates)
            d_out = d_hidden[:, :batch_size] + d_layers[_DIRECTION_INDEX, rows]
            d_new_cell = d_cell[:, :batch_size] + d_out * output_gate * (
                1 - tanh_cell**2
            )
            d_gates = np.dstack(
                [d_new_cell * candidate, d_new_cell * cell, d_out * tanh_cell]
            )
            d_candidate = d_new_cell * input_gate * (1 - candidate**2)
            d_preactivations = np.dstack([d_gates * gates * (1 - gates), d_candidate])
            d_input_proj[_DIRECTION_INDEX, rows] = d_preactivations
            d_recurrent += _batch_transpose(hidden) @ d_preactivations
            d_hidden[:, :batch_size] = d_preactivations @ _batch_transpose(
                weights["recurrent"]
            )
            d_cell[:, :batch_size] = d_new_cell * forget_gate

        embedded = layers[2]
        d_embedded = d_layers[2] + (
            d_input_proj @ _batch_transpose(weights["input"])
        ).sum(0)
        d_embedded *= 1 - embedded**2
        return {
            "embed": sequences.features.T @ d_embedded,
            "embed_bias": d_embedded.sum(0),
            "input": embedded.T @ d_input_proj,
            "recurrent": d_recurrent,
            "gate_bias": d_input_proj.sum(1, keepdims=True),
            "output": _batch_transpose(layers) @ d_logits[:, None],
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _forward(
        self, sequences: Sequences, tape: list | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and each element's forward state, backward state and embedding."""
        weights, width = self.weights, self.width
        embedded = np.tanh(
            sequences.features @ weights["embed"] + weights["embed_bias"]
        )
        layers = np.stack([embedded] * 3)
        hidden, cell = np.zeros(
            (2, 2, len(sequences.offsets) - 1, width), embedded.dtype
        )
        for rows in sequences.steps():
            hidden = hidden[:, : rows.shape[1]]
            cell = cell[:, : rows.shape[1]]
            z = embedded[rows] @ weights["input"] + hidden @ weights["recurrent"]
            z += weights["gate_bias"]
            gates = _sigmoid(z[..., : 3 * width])
            candidate = np.tanh(z[..., 3 * width :])
            input_gate, forget_gate, output_gate = self._split(gates)
            new_cell = forget_gate * cell + input_gate * candidate
            tanh_cell = np.tanh(new_cell)
            if tape is not None:
                tape.append((rows, hidden, cell, gates, candidate, tanh_cell))
            hidden, cell = output_gate * tanh_cell, new_cell
            layers[_DIRECTION_INDEX, rows] = hidden
        return (layers @ weights["output"]).sum(0)[:, 0] + weights[
            "output_bias"
        ], layers

    def _split(self, gates: np.ndarray) -> list[np.ndarray]:
        return [
            gates[..., i : i + self.width] for i in range(0, 3 * self.width, self.width)
        ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(1, 2)
