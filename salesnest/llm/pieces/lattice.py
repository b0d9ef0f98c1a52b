"""Vectorised segmentation lattices for a batch of words.

Text is split into words wherever no piece can span two adjacent bytes. A text's lattice is the
concatenation of its word lattices, which are built once per distinct word in a batch of texts.
"""

from itertools import count

import numpy as np
import pyarrow as pa

from salesnest.llm.batches import (
    from_byte_buffers,
    sizes_to_offsets,
    expand_run_indices,
    to_byte_buffers,
)
from salesnest.llm.pieces.vocabulary import Vocabulary

WORD_END = -1
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def split_words(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words in order, and the offsets delimiting each text."""
    data, offsets = to_byte_buffers(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.adjacent[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return from_byte_buffers(data, starts).dictionary_encode(), np.searchsorted(
        starts, offsets
    )


def splitmix64(seeds: np.ndarray, counter: np.ndarray | int) -> np.ndarray:
    """Return the value at index ``counter`` in each seed's SplitMix64 stream."""
    state = seeds + (np.array(counter, np.uint64, ndmin=1) + 1) * _GOLDEN_GAMMA
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> shift
        state *= factor
    return state ^ state >> 31


class Lattice:
    """Word segmentation lattices in compressed sparse row (CSR) format.

    A node's outgoing edges are ``first[node]:first[node + 1]``, longest piece first. Each edge has
    a ``piece``, a ``target`` node and a ``cost``: its negative log-probability given its source
    node. A backward pass normalises these exactly, so a path's costs sum to its negative
    log-probability, where probability is proportional to exp(alpha * sum of piece scores).
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary, alpha: float):
        data, offsets = to_byte_buffers(words)
        word_ids, offset_in_word = expand_run_indices(np.diff(offsets))
        remaining_bytes = np.diff(offsets)[word_ids] - offset_in_word
        # Number nodes by distance from the end of the word, so edges point to lower node ids.
        positions = np.sort(remaining_bytes << 32 | np.arange(len(data))) & 0xFFFFFFFF
        node_at = np.zeros(len(data) + 1, np.int32)
        node_at[positions] = np.arange(len(data))
        remaining_bytes = remaining_bytes[positions]
        self.start = node_at[offsets[:-1]]

        matches = _find_piece_matches(data, positions, remaining_bytes, vocabulary)
        out_degree = np.bincount(np.concatenate([nodes for nodes, _, _ in matches]))
        self.first = sizes_to_offsets(out_degree).astype(np.int32)
        self.piece, self.target = np.empty((2, self.first[-1]), np.int32)
        write_offsets = self.first[:-1].copy()
        for nodes, pieces, length in reversed(matches):
            edges = write_offsets[nodes]
            next_nodes = node_at[positions[nodes] + length]
            self.piece[edges] = pieces
            self.target[edges] = np.where(
                remaining_bytes[nodes] == length, WORD_END, next_nodes
            )
            write_offsets[nodes] += 1

        log_weights = alpha * vocabulary.scores[self.piece]
        backward_scores = np.zeros(len(data) + 1)
        level_offsets = sizes_to_offsets(np.bincount(remaining_bytes)[1:])
        for low, high in zip(level_offsets, level_offsets[1:]):
            edges = slice(self.first[low], self.first[high])
            log_weights[edges] += backward_scores[self.target[edges]]
            group_starts = self.first[low:high] - edges.start
            backward_scores[low:high] = np.logaddexp.reduceat(
                log_weights[edges], group_starts
            )
        self.cost = np.repeat(backward_scores[:-1], out_degree) - log_weights
        # Each node's last edge absorbs any probability mass lost to rounding.
        self.chance = np.exp(-self.cost)
        self.chance[self.first[1:] - 1] = np.inf

    def walk(
        self, word_ids: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path through each word; return the concatenated edges and per-word offsets."""
        indices = np.arange(len(word_ids))
        nodes = self.start[word_ids]
        steps = []
        lengths = np.zeros(len(word_ids), np.int64)
        while len(indices):
            edges = self.first[nodes]
            uniform = (splitmix64(seeds, len(steps)) >> 11).view(np.int64) * 2.0**-53
            residual = uniform - self.chance[edges]
            pending = np.flatnonzero(residual >= 0)
            residual = residual[pending]
            while len(pending):
                edges[pending] += 1
                residual -= self.chance[edges[pending]]
                still_pending = np.flatnonzero(residual >= 0)
                pending = pending[still_pending]
                residual = residual[still_pending]
            steps.append((indices, edges))
            lengths[indices] = len(steps)
            nodes = self.target[edges]
            active = np.flatnonzero(nodes != WORD_END)
            indices = indices[active]
            nodes = nodes[active]
            seeds = seeds[active]
        word_offsets = sizes_to_offsets(lengths)
        path = np.empty(word_offsets[-1], np.int32)
        for step, (indices, edges) in enumerate(steps):
            path[word_offsets[indices] + step] = edges
        return path, word_offsets


def _find_piece_matches(
    data: np.ndarray,
    positions: np.ndarray,
    remaining_bytes: np.ndarray,
    vocabulary: Vocabulary,
) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Return matches as (start nodes, piece ids, byte length) tuples, shortest first."""
    nodes = np.arange(len(data))
    states = np.zeros(len(data), np.int64)
    matches, unmatched = [], np.ones(len(data), bool)
    for length in count(1):
        states = vocabulary.follow(states, data[positions[nodes] + length - 1])
        pieces = vocabulary.piece_at[states]
        matched = np.flatnonzero(pieces >= 0)
        matches.append((nodes[matched], pieces[matched], length))
        unmatched[nodes[matched]] = False
        active = np.flatnonzero((states > 0) & (remaining_bytes[nodes] > length))
        nodes, states = nodes[active], states[active]
        if not len(nodes):
            return [
                (
                    np.flatnonzero(unmatched),
                    vocabulary.byte_ids[data[positions[unmatched]]],
                    1,
                ),
                *matches,
            ]
