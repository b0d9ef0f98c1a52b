"""An array-backed SentencePiece vocabulary: piece bytes, log-probabilities and a trie."""

import os
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from salesnest.llm.batches import from_byte_buffers, to_byte_buffers

DEFAULT_MODEL = "piece_bpe_32k.model"
UNKNOWN_SURFACE = " ⁇ ".encode()


class Vocabulary:
    """Piece bytes (``surfaces``) and log-probabilities (``scores``), indexed by piece id.

    ``byte_ids`` holds the 256 byte fallback ids, used where no piece matches.
    """

    def __init__(
        self,
        surfaces: Sequence[bytes],
        scores: Mapping[int, float],
        byte_ids: Sequence[int],
    ):
        self.surfaces = pa.array([*surfaces, UNKNOWN_SURFACE], pa.large_binary())
        self.byte_ids = np.array(byte_ids, np.int32)
        self.scores = np.full(len(surfaces), min(scores.values()))
        self.scores[list(scores)] = list(scores.values())
        # Whether a pair of adjacent bytes occurs in any piece, indexed by first * 256 + second.
        self.adjacent = np.zeros(1 << 16, bool)
        transitions, piece_by_node = {}, {}
        for piece in scores:
            node = 0
            for byte in surfaces[piece]:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            piece_by_node[node] = piece
            self.adjacent[
                [first << 8 | second for first, second in pairwise(surfaces[piece])]
            ] = 1
        self._steps = pd.Index(list(transitions), dtype=np.int64)
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[list(piece_by_node)] = list(piece_by_node.values())

    def follow(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each trie node by one byte, returning 0 (the root) if there is no transition."""
        return self._steps.get_indexer(nodes << 8 | next_bytes) + 1

    def spell(self, ids: np.ndarray, id_offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of ``ids`` to bytes. Out-of-range ids map to the unknown piece."""
        unknown_id = len(self.surfaces) - 1
        data, byte_offsets = to_byte_buffers(
            self.surfaces.take(np.where(ids < 0, unknown_id, ids).clip(max=unknown_id))
        )
        return from_byte_buffers(data, byte_offsets[id_offsets])


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a model file with byte fallback, defaulting to the 32k model in ``$TOKENIZER_DIR``.

    Only the driver needs the file. Unigram scores are already log-probabilities. BPE scores are
    integer ranks, so BPE pieces are assigned Zipf probabilities in vocabulary order.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte fallback, so it cannot spell every text.")
    special_surfaces = {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}
    special_surfaces[model.unk_id()] = UNKNOWN_SURFACE
    surfaces, scores = [], {}
    for piece in range(model.get_piece_size()):
        if (
            piece in special_surfaces
            or model.is_control(piece)
            or model.is_unused(piece)
        ):
            surfaces.append(special_surfaces.get(piece, b""))
        else:
            surfaces.append(model.id_to_piece(piece).replace("▁", " ").encode())
            scores[piece] = model.get_score(piece)
    if all(score.is_integer() for score in scores.values()):
        zipf = 1 / np.arange(1, len(scores) + 1)
        scores = dict(zip(scores, np.log(zipf / zipf.sum())))
    return Vocabulary(surfaces, scores, byte_ids)
