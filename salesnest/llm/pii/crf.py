"""A linear-chain CRF. Tag 0 (outside any span) always scores 0 and pads both ends of a sequence."""

import numpy as np


def compute_loss_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute gradients of the negative log-likelihood with the forward-backward algorithm.

    ``tags`` has shape (time, window). ``scores`` and its gradient have shape (time, tag, window)
    and exclude tag 0.
    """
    num_tags = len(transitions)
    padded = np.pad(scores.astype(np.float64), ((1, 1), (1, 0), (0, 0)))
    padded[[0, -1], 1:] = -np.inf
    emissions = np.exp(padded - padded.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    backward = emissions.copy()
    for time in range(1, len(emissions)):
        forward[time] *= exp_transitions.T @ forward[time - 1]
        forward[time] /= forward[time].sum(axis=0)
        backward[-1 - time] *= exp_transitions @ backward[-time]
        backward[-1 - time] /= backward[-1 - time].sum(axis=0)
    joint = forward[:-1] * (exp_transitions @ backward[1:])
    normalizer = joint.sum(axis=1, keepdims=True)
    expected_counts = exp_transitions * (
        (forward[:-1] / normalizer) @ backward[1:].mT
    ).sum(axis=0)
    path = np.pad(tags.astype(np.int64), ((1, 1), (0, 0)))
    observed_counts = np.bincount(
        (path[:-1] * num_tags + path[1:]).ravel(), minlength=num_tags * num_tags
    )
    one_hot_tags = tags[:, None] == np.arange(1, num_tags)[:, None]
    return (joint / normalizer)[
        1:, 1:
    ] - one_hot_tags, expected_counts - observed_counts.reshape(num_tags, num_tags)


def compute_max_gains(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return an upper bound on each position's score gain from being inside a span.

    ``scores`` has shape (time, tag, window).
    """
    return (scores + _max_incoming_transitions(transitions)[:, None]).max(
        axis=1
    ) - transitions[0, 0]


def find_candidate_spans(
    gains: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the intervals where the best path can have nonzero tags.

    A run of nonzero tags on the best path scores at least as high as tag 0 at the same positions.
    It must therefore lie in an interval whose ``gains`` (from ``compute_max_gains``) cover the
    entry and exit transition costs, so pruning all other positions is exact.
    """
    entry_score = (transitions[0, 1:] - _max_incoming_transitions(transitions)).max()
    exit_score = transitions[1:, 0].max() - transitions[0, 0]
    prefix_sums = np.append(0, np.cumsum(gains, dtype=np.float64))
    max_interval_gains = np.maximum.accumulate(prefix_sums[:0:-1])[
        ::-1
    ] - np.minimum.accumulate(prefix_sums[:-1])
    boundaries = np.flatnonzero(
        np.diff(
            max_interval_gains >= -entry_score - exit_score, prepend=False, append=False
        )
    )
    return boundaries[::2], boundaries[1::2]


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Batch-decode the best tags for the sequences concatenated in ``scores`` (position, tag)."""
    scores = np.pad(scores.astype(np.float64), ((0, 0), (1, 0)))
    order = np.argsort(-np.diff(offsets))
    starts = offsets[order]
    lengths = np.diff(offsets)[order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    best_scores = np.full((len(starts), len(transitions)), -np.inf)
    best_scores[:, 0] = 0
    backpointers = np.empty(scores.shape, np.int16)
    for time, count in enumerate(active_counts):
        candidate_scores = best_scores[:count, :, None] + transitions
        backpointers[starts[:count] + time] = candidate_scores.argmax(axis=1)
        best_scores[:count] = (
            candidate_scores.max(axis=1) + scores[starts[:count] + time]
        )
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    tags = np.empty(len(scores), np.int16)
    for time, count in reversed(list(enumerate(active_counts))):
        tags[starts[:count] + time] = current_tags[:count]
        current_tags[:count] = backpointers[starts[:count] + time, current_tags[:count]]
    return tags


def _max_incoming_transitions(transitions: np.ndarray) -> np.ndarray:
    return transitions[1:, 1:].max(axis=0)
