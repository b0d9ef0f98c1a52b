"""Character-level bidirectional LSTM. Arrays use a batch-last layout: (time, feature, window)."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

EMBEDDING_SIZE = 8


class BiLSTM(NamedTuple):
    """Network parameters. The first axis of ``gates`` and ``output`` is the direction.

    ``gates`` maps (embedding, hidden state, 1) to the input, forget and output gates and the
    candidate cell state. ``output`` maps (hidden state, 1) to the tag scores.
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray


def init_network(hidden_size: int, num_tags: int, rng: np.random.Generator) -> BiLSTM:
    """Randomly initialize a network, giving characters of the same class similar embeddings."""
    char_classes = [
        2 * chr(byte).isalpha() + chr(byte).isupper() for byte in range(128)
    ] + [4] * 128
    embedding = rng.normal(0, 0.2, (EMBEDDING_SIZE, 256))
    embedding += rng.normal(0, 1, (EMBEDDING_SIZE, 5))[:, char_classes]
    embedding[:, ord("0") : ord("9") + 1] += rng.normal(0, 1, (EMBEDDING_SIZE, 1))
    gate_weights = rng.normal(
        0, 0.2, (2, 4 * hidden_size, EMBEDDING_SIZE + hidden_size + 1)
    )
    gate_weights[:, hidden_size : 2 * hidden_size, -1] += 1.5
    output_weights = rng.normal(0, 0.2, (2, num_tags, hidden_size + 1))
    return BiLSTM(
        *(
            param.astype(np.float32)
            for param in (embedding, gate_weights, output_weights)
        )
    )


def compute_tag_scores(network: BiLSTM, symbols: np.ndarray) -> np.ndarray:
    """Compute tag scores of shape (time, tag, window) for ``symbols`` of shape (time, window).

    Buffers are reused so they stay in the CPU cache. Since 2 sigmoid(z) = 1 + tanh(z / 2), a
    single tanh computes all gates, with the factors of 1/2 folded into the weights.
    """
    hidden_size, (seq_len, batch_size) = network.output.shape[2] - 1, symbols.shape
    gate_weights = network.gates.copy()
    output_weights = network.output.copy()
    gate_weights[:, : 3 * hidden_size] /= 2
    gate_weights[:, :, EMBEDDING_SIZE:-1] /= 2
    output_weights[:, :, :-1] /= 2
    scores = np.zeros((seq_len, output_weights.shape[1], batch_size), np.float32)
    activations = np.empty((4 * hidden_size, batch_size), np.float32)
    input_gate, forget_gate, output_gate, candidate = activations.reshape(
        4, hidden_size, batch_size
    )
    for direction, timesteps in enumerate((range(seq_len), reversed(range(seq_len)))):
        inputs = np.zeros((gate_weights.shape[2], batch_size), np.float32)
        inputs[-1] = 1
        char_embedding = inputs[:EMBEDDING_SIZE]
        hidden_state = inputs[EMBEDDING_SIZE:-1]
        cell = np.zeros_like(hidden_state)
        for t in timesteps:
            network.embedding.take(symbols[t], axis=1, out=char_embedding, mode="wrap")
            np.tanh(
                np.matmul(gate_weights[direction], inputs, out=activations),
                out=activations,
            )
            activations[: 3 * hidden_size] += 1
            candidate *= input_gate
            cell *= forget_gate
            cell += candidate
            cell *= 0.5
            np.tanh(cell, out=hidden_state)
            hidden_state *= output_gate
            scores[t] += output_weights[direction] @ inputs[EMBEDDING_SIZE:]
    return scores


def compute_tag_scores_with_vjp(
    network: BiLSTM, symbols: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], BiLSTM]]:
    """Return the same scores as ``compute_tag_scores``, plus a backward function.

    The backward function maps score gradients to parameter gradients (vector-Jacobian product).
    """
    hidden_size, (seq_len, batch_size) = network.output.shape[2] - 1, symbols.shape
    bidirectional_symbols = np.stack([symbols, symbols[::-1]], axis=1)
    inputs = np.zeros((seq_len + 1, 2, network.gates.shape[2], batch_size), np.float32)
    inputs[:-1, :, :EMBEDDING_SIZE] = network.embedding[
        :, bidirectional_symbols
    ].transpose(1, 2, 0, 3)
    inputs[:, :, -1] = 1
    cells = np.zeros((seq_len + 1, 2, hidden_size, batch_size), np.float32)
    activations = np.empty((seq_len, 2, 4 * hidden_size, batch_size), np.float32)
    input_gate, forget_gate, output_gate, candidate = np.split(activations, 4, axis=2)
    scaled_weights = network.gates.copy()
    scaled_weights[:, : 3 * hidden_size] /= 2
    for t in range(seq_len):
        sigmoids = np.tanh(scaled_weights @ inputs[t], out=activations[t])[
            :, : 3 * hidden_size
        ]
        sigmoids += 1
        sigmoids *= 0.5
        cells[t + 1] = forget_gate[t] * cells[t] + input_gate[t] * candidate[t]
        inputs[t + 1, :, EMBEDDING_SIZE:-1] = output_gate[t] * np.tanh(cells[t + 1])
    hidden_states = inputs[1:, :, EMBEDDING_SIZE:]
    scores = network.output @ hidden_states

    def backward(d_scores: np.ndarray) -> BiLSTM:
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(np.float32)
        d_hidden_states = network.output[:, :, :-1].mT @ d_scores
        tanh_cells = np.tanh(cells[1:])
        cell_derivatives = output_gate * (1 - tanh_cells**2)
        gate_derivatives = np.stack(
            [
                candidate * input_gate * (1 - input_gate),
                cells[:-1] * forget_gate * (1 - forget_gate),
                tanh_cells * output_gate * (1 - output_gate),
                input_gate * (1 - candidate**2),
            ],
            axis=2,
        )
        d_gates = gate_derivatives.reshape(activations.shape)
        d_inputs = np.zeros_like(inputs)
        d_cell = np.zeros_like(cells[0])
        for t in reversed(range(seq_len)):
            d_hidden_state = d_hidden_states[t] + d_inputs[t + 1, :, EMBEDDING_SIZE:-1]
            d_cell += d_hidden_state * cell_derivatives[t]
            gate_derivatives[t, :, :2] *= d_cell[:, None]
            gate_derivatives[t, :, 2] *= d_hidden_state
            gate_derivatives[t, :, 3] *= d_cell
            np.matmul(network.gates.mT, d_gates[t], out=d_inputs[t])
            d_cell *= forget_gate[t]
        d_embedding = [
            np.bincount(
                bidirectional_symbols.ravel(), d_inputs[:-1, :, feature].ravel(), 256
            )
            for feature in range(EMBEDDING_SIZE)
        ]
        return BiLSTM(
            np.array(d_embedding, np.float32),
            (d_gates @ inputs[:-1].mT).sum(axis=0),
            (d_scores @ hidden_states.mT).sum(axis=0),
        )

    return scores[:, 0] + scores[::-1, 1], backward
