"""A bidirectional LSTM that predicts a probability for each item in a sequence.

Variable-length sequences are packed by time step, longest first, so no padding or truncation is needed. The two
directions are stacked on the first axis of the recurrent arrays and computed together.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from candlemill.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    positions_within_rows,
)
from candlemill.llm.learning import Weights, init_layer_weights, sigmoid


class ForwardPass(NamedTuple):
    """Forward pass results. ``gates``, ``cells`` and ``hidden`` are packed: row ``i`` maps to item ``order[:, i]``."""

    order: np.ndarray
    steps: list[slice]
    embedded: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    hidden: np.ndarray
    context: np.ndarray
    probabilities: np.ndarray


def init_weights(
    rng: np.random.Generator,
    num_features: int,
    embedding_dim: int = 32,
    hidden_dim: int = 16,
) -> Weights:
    """Initialize the weights. The gate order is input, forget, output, candidate; the forget bias starts at 1."""
    return {
        "embedding": init_layer_weights(rng, num_features, embedding_dim),
        "embedding_bias": np.zeros(embedding_dim, np.float32),
        "input": init_layer_weights(rng, 2, embedding_dim, 4 * hidden_dim),
        "recurrent": init_layer_weights(rng, 2, hidden_dim, 4 * hidden_dim),
        "gate_bias": np.tile(
            np.repeat(np.float32([0, 1, 0, 0]), hidden_dim), (2, 1, 1)
        ),
        "output": init_layer_weights(rng, embedding_dim + 2 * hidden_dim, 1),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(weights: Weights, features: np.ndarray, lengths: np.ndarray) -> ForwardPass:
    """Run a forward pass over sequences of the given ``lengths``. ``features`` has one row per item."""
    hidden_dim = weights["recurrent"].shape[1]
    sequence_idx = parent_indices(lengths)
    positions = positions_within_rows(lengths)
    order = np.stack(
        [
            np.lexsort((sequence_idx, -lengths[sequence_idx], t))
            for t in (positions, lengths[sequence_idx] - 1 - positions)
        ]
    )
    steps = [
        slice(*bounds)
        for bounds in pairwise(sizes_to_offsets(np.bincount(positions)).tolist())
    ]

    embedded = np.maximum(
        0, features @ weights["embedding"] + weights["embedding_bias"]
    )
    gates = embedded[order] @ weights["input"] + weights["gate_bias"]
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    cells, hidden = np.zeros((2, 2, len(features), hidden_dim), gates.dtype)
    cell_state = hidden_state = np.zeros((2, len(lengths), hidden_dim), gates.dtype)
    for step in steps:
        batch_size = step.stop - step.start
        preactivations = (
            gates[:, step] + hidden_state[:, :batch_size] @ weights["recurrent"]
        )
        gates[:, step, : 3 * hidden_dim] = sigmoid(
            preactivations[..., : 3 * hidden_dim]
        )
        candidate[:, step] = np.tanh(preactivations[..., 3 * hidden_dim :])
        cells[:, step] = cell_state = (
            forget_gate[:, step] * cell_state[:, :batch_size]
            + input_gate[:, step] * candidate[:, step]
        )
        hidden[:, step] = hidden_state = output_gate[:, step] * np.tanh(cell_state)

    context = np.hstack([embedded, *_unpack_sequences(hidden, order)])
    probabilities = sigmoid(context @ weights["output"] + weights["output_bias"])[:, 0]
    return ForwardPass(
        order, steps, embedded, gates, cells, hidden, context, probabilities
    )


def compute_gradients(
    weights: Weights, features: np.ndarray, lengths: np.ndarray, targets: np.ndarray
) -> Weights:
    """Compute gradients of the mean per-item cross-entropy using backpropagation through time."""
    order, steps, embedded, gates, cells, hidden, context, probabilities = forward(
        weights, features, lengths
    )
    d_logit = (probabilities - targets)[:, None] / len(targets)
    d_embedded, *d_directions = np.split(
        d_logit @ weights["output"].T, [embedded.shape[1], -hidden.shape[2]], axis=1
    )
    d_hidden = np.take_along_axis(np.stack(d_directions), order[..., None], axis=1)

    prev_cells = np.zeros_like(cells)
    prev_hidden = np.zeros_like(hidden)
    prev_slices = [
        slice(prev_step.start, prev_step.start + step.stop - step.start)
        for prev_step, step in pairwise(steps)
    ]
    for prev_slice, step in zip(prev_slices, steps[1:], strict=True):
        prev_cells[:, step], prev_hidden[:, step] = (
            cells[:, prev_slice],
            hidden[:, prev_slice],
        )
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    tanh_cells = np.tanh(cells)
    dh_dc = output_gate * (1 - tanh_cells**2)
    gate_derivatives = [
        candidate * input_gate * (1 - input_gate),
        prev_cells * forget_gate * (1 - forget_gate),
        tanh_cells * output_gate * (1 - output_gate),
    ]
    d_gates = np.concatenate(
        [*gate_derivatives, input_gate * (1 - candidate**2)], axis=2
    )
    d_cells = np.zeros_like(cells)
    for prev_slice, step in reversed(
        list(zip([None, *prev_slices], steps, strict=True))
    ):
        d_cell = d_cells[:, step] + d_hidden[:, step] * dh_dc[:, step]
        d_gates[:, step] *= np.concatenate(
            [d_cell, d_cell, d_hidden[:, step], d_cell], axis=2
        )
        if prev_slice:
            d_cells[:, prev_slice] = d_cell * forget_gate[:, step]
            d_hidden[:, prev_slice] += d_gates[:, step] @ weights["recurrent"].swapaxes(
                1, 2
            )

    d_embedded = (
        d_embedded
        + _unpack_sequences(d_gates @ weights["input"].swapaxes(1, 2), order).sum(
            axis=0
        )
    ) * (embedded > 0)
    return {
        "embedding": features.T @ d_embedded,
        "embedding_bias": d_embedded.sum(axis=0),
        "input": embedded[order].swapaxes(1, 2) @ d_gates,
        "recurrent": prev_hidden.swapaxes(1, 2) @ d_gates,
        "gate_bias": d_gates.sum(axis=1, keepdims=True),
        "output": context.T @ d_logit,
        "output_bias": d_logit.sum(axis=0),
    }


def _unpack_sequences(packed: np.ndarray, order: np.ndarray) -> np.ndarray:
    unpacked = np.empty_like(packed)
    unpacked[[[0], [1]], order] = packed
    return unpacked
