"""Train the BiLSTM-CRF on labelled spans and use it to tag texts of any length."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from salesnest.llm.batches import sizes_to_offsets, expand_run_indices, to_byte_buffers
from salesnest.llm.optimizer import Adam
from salesnest.llm.pii.crf import (
    compute_max_gains,
    compute_loss_gradients,
    find_candidate_spans,
    viterbi,
)
from salesnest.llm.pii.lstm import (
    BiLSTM,
    init_network,
    compute_tag_scores,
    compute_tag_scores_with_vjp,
)
from salesnest.llm.pii.patterns import PATTERN_KINDS, Span

HIDDEN_SIZE = 12
TRAINING_STEPS = 400
TRAINING_WINDOW = 96
TRAINING_BATCH = 32
LEARNING_RATE = 0.04
# Each window scores STRIDE characters, with MARGIN characters of overlapping context on each side.
STRIDE, MARGIN = 320, 24
WINDOW_BATCH_SIZE = 768
# Padding symbol added before and after each text.
PADDING = ord("\n")
_FORBIDDEN_SCORE = -1e6

Example = tuple[str, Sequence[Span]]


class Tagger(NamedTuple):
    """A trained BiLSTM-CRF model. Tag ``i + 1`` corresponds to ``kinds[i]``."""

    kinds: tuple[str, ...]
    network: BiLSTM
    transitions: np.ndarray


def train_tagger(
    examples: Sequence[Example],
    hidden_size: int = HIDDEN_SIZE,
    steps: int = TRAINING_STEPS,
) -> Tagger:
    """Maximise the CRF likelihood on random windows of the examples. Training is deterministic."""
    kinds = tuple(
        sorted({span[0] for _, spans in examples for span in spans} | {*PATTERN_KINDS})
    )
    symbols, tags = _build_training_stream(examples, kinds)
    rng = np.random.default_rng(0)
    network = init_network(hidden_size, len(kinds), rng)
    transitions = np.where(np.eye(len(kinds) + 1), 0, -3).astype(np.float32)
    optimizer = Adam([*network, transitions])
    span_positions = np.append(np.flatnonzero(tags), TRAINING_WINDOW)
    for step in range(steps):
        # Spans may be rare, so oversample them by centring half of the windows on one.
        centres = rng.integers(
            TRAINING_WINDOW, len(tags) - TRAINING_WINDOW + 1, TRAINING_BATCH
        )
        centres[::2] = rng.choice(span_positions, TRAINING_BATCH // 2)
        positions = centres + np.arange(TRAINING_WINDOW)[:, None] - TRAINING_WINDOW // 2
        scores, backward = compute_tag_scores_with_vjp(network, symbols[positions])
        d_scores, d_transitions = compute_loss_gradients(
            scores, transitions, tags[positions]
        )
        gradients = [*backward(d_scores), d_transitions]
        norm = max(np.sqrt(sum((gradient**2).sum() for gradient in gradients)), 1.0)
        learning_rate = LEARNING_RATE * min(1, 2 - 2 * step / steps)
        optimizer.step([gradient / norm for gradient in gradients], learning_rate)
    return Tagger(kinds, network, transitions)


def tag_texts(tagger: Tagger, texts: pa.Array) -> list[list[Span]]:
    """Predict the spans in each text.

    The network runs on overlapping windows, and each character is scored by the window whose
    central region contains it. Viterbi decoding then finds a single path through the whole text,
    so spans can cross window boundaries.
    """
    encoded_texts = list(_encode_symbols(texts))
    lengths = np.array([len(symbols) for symbols in encoded_texts])
    # Each text is followed by at least one padding position, which no span may cover.
    text_offsets = sizes_to_offsets(lengths // STRIDE + 1) * STRIDE
    windows = np.concatenate([_sliding_windows(symbols) for symbols in encoded_texts])
    text_indices, window_indices = expand_run_indices(lengths // STRIDE + 1)
    is_padding = (
        np.arange(STRIDE)[:, None] >= lengths[text_indices] - window_indices * STRIDE
    )
    scores = np.empty((STRIDE, len(tagger.kinds), len(windows)), np.float32)
    for start in range(0, len(windows), WINDOW_BATCH_SIZE):
        batch = slice(start, start + WINDOW_BATCH_SIZE)
        batch_scores = compute_tag_scores(
            tagger.network, windows[batch].T.astype(np.intp, order="C")
        )
        scores[:, :, batch] = np.where(
            is_padding[:, None, batch], _FORBIDDEN_SCORE, batch_scores[MARGIN:-MARGIN]
        )
    gains = compute_max_gains(scores, tagger.transitions).T.ravel()
    starts, ends = find_candidate_spans(gains, tagger.transitions)
    candidate_indices, offsets = expand_run_indices(ends - starts)
    positions = starts[candidate_indices] + offsets
    tags = np.zeros(len(gains), np.int16)
    tags[positions] = viterbi(
        scores[positions % STRIDE, :, positions // STRIDE],
        sizes_to_offsets(ends - starts),
        tagger.transitions,
    )
    spans = [[] for _ in encoded_texts]
    boundaries = np.flatnonzero(np.diff(tags, prepend=np.int16(0))).tolist()
    for start, end in zip(boundaries, boundaries[1:]):
        if tags[start]:
            text_index = text_indices[start // STRIDE]
            text_offset = int(text_offsets[text_index])
            spans[text_index].append(
                Span(
                    tagger.kinds[tags[start] - 1],
                    start - text_offset,
                    end - text_offset,
                )
            )
    return spans


def _encode_symbols(texts: pa.Array) -> Iterator[np.ndarray]:
    """Encode each text as one symbol per code point, using its leading UTF-8 byte."""
    data, offsets = to_byte_buffers(texts)
    is_lead_byte = data & 0xC0 != 0x80
    return (
        data[start:end][is_lead_byte[start:end]]
        for start, end in zip(offsets, offsets[1:])
    )


def _sliding_windows(symbols: np.ndarray) -> np.ndarray:
    padded = np.full(
        (len(symbols) // STRIDE + 1) * STRIDE + 2 * MARGIN, PADDING, np.uint8
    )
    padded[MARGIN : MARGIN + len(symbols)] = symbols
    return np.lib.stride_tricks.sliding_window_view(padded, STRIDE + 2 * MARGIN)[
        ::STRIDE
    ]


def _build_training_stream(
    examples: Sequence[Example], kinds: tuple[str, ...]
) -> np.ndarray:
    """Concatenate the examples, separated by padding, into a two-row array of symbols and tags."""
    padding = np.tile(np.array([[PADDING], [0]], np.int16), TRAINING_WINDOW)
    parts = [padding]
    texts = pa.array([text for text, _ in examples], pa.large_string())
    for symbols, (_, spans) in zip(_encode_symbols(texts), examples):
        tags = np.zeros(len(symbols), np.int16)
        for kind, start, end in spans:
            tags[start:end] = kinds.index(kind) + 1
        parts += [np.stack([symbols, tags]), padding[:, :MARGIN]]
    return np.hstack([*parts, padding])
