"""Multinomial logistic regression on word n-grams, with a calibrated unknown class."""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import cache
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from salesnest.llm.batches import sizes_to_offsets, expand_run_indices
from salesnest.llm.columns import text_or_empty
from salesnest.llm.licenses.notices import TEMPLATES, UNKNOWN, generate_notice_examples
from salesnest.llm.optimizer import Adam
from salesnest.llm.sampling import SAMPLE_BYTES, sample_texts

# Tokenises identically in Python and Spark: ASCII letters and digits, and accented Latin letters.
WORD_PATTERN = "[a-z0-9à-öø-ɏß]+"
# N-grams containing only these stop words and numbers are excluded from the features.
FUNCTION_WORDS = frozenset(
    """a an and any are at be by can for in into is it may no of on or so the this to with
    you""".split()
)
STEPS = 120
LEARNING_RATE = 0.25
L1 = 2e-5
L2 = 1e-4
HOLDOUT_INTERVAL = 5


class LicenseModel(NamedTuple):
    """Calibrated n-gram ``weights`` and ``bias``, ordered by ``families`` with unknown first."""

    families: tuple[str, ...]
    bias: list[float]
    weights: dict[str, list[float]]
    templates: Mapping[str, Sequence[str]]


@cache
def default_model() -> LicenseModel:
    """Return the model trained on the built-in notices."""
    return train(generate_notice_examples(), TEMPLATES)


def fit_license_model(
    labelled_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_examples: int = 20_000,
    max_bytes: int = SAMPLE_BYTES,
) -> LicenseModel:
    """Train on the built-in notices plus a sample of rows with ``paragraph`` and ``family``.

    The sample is limited to ``max_examples`` rows and ``max_bytes``. A null family is treated as
    unknown. A family without ``templates`` can be predicted but not confirmed.
    """
    examples_df = labelled_df.select(
        text_or_empty("paragraph"), coalesce("family", lit(UNKNOWN))
    )
    sample = sample_texts(
        examples_df.toDF("paragraph", "family"), max_examples, max_bytes
    ).collect()
    return train([*generate_notice_examples(), *map(tuple, sample)], templates)


def bigrams(paragraph: str) -> list[str]:
    return sorted(
        set(map(" ".join, pairwise(re.findall(WORD_PATTERN, paragraph.lower()))))
    )


def content_words(gram: str) -> list[str]:
    return [
        word
        for word in gram.split()
        if word not in FUNCTION_WORDS and not word.isdigit()
    ]


def train(examples: Sequence[tuple[str, str]], templates: Mapping) -> LicenseModel:
    """Fit on 80% of the examples and calibrate on the held-out 20%."""
    families = (UNKNOWN, *sorted({family for _, family in examples} - {UNKNOWN}))
    labels = np.array([families.index(family) for _, family in examples])
    features = [_extract_features(paragraph) for paragraph, _ in examples]
    holdout_mask = (
        np.random.default_rng(0).permutation(len(examples)) % HOLDOUT_INTERVAL == 0
    )
    doc_freq = Counter(
        gram
        for grams, is_holdout in zip(features, holdout_mask)
        if not is_holdout
        for gram in grams
    )
    # Feature 0 is the bias term, present in every example.
    feature_ids = {
        gram: n
        for n, gram in enumerate(
            sorted(g for g in doc_freq if doc_freq[g] > 1), start=1
        )
    }
    rows = [
        [0, *(feature_ids[gram] for gram in grams if gram in feature_ids)]
        for grams in features
    ]
    sizes = np.array([*map(len, rows)])
    columns = np.concatenate(rows)
    rows_by_column = expand_run_indices(sizes)[0][np.argsort(columns, kind="stable")]
    row_starts = sizes_to_offsets(sizes)[:-1]
    column_starts = sizes_to_offsets(np.bincount(columns))[:-1]

    weights, targets = (
        np.zeros((len(feature_ids) + 1, len(families))),
        np.eye(len(families))[labels],
    )
    optimizer = Adam([weights])
    for step in range(STEPS):
        errors = (
            np.exp(_log_softmax(np.add.reduceat(weights[columns], row_starts)))
            - targets
        )
        errors[holdout_mask] = 0
        gradient = np.add.reduceat(errors[rows_by_column], column_starts) / len(rows)
        gradient[1:] += L2 * weights[1:] + L1 * np.sign(weights[1:])
        optimizer.step([gradient], LEARNING_RATE * (1 - step / STEPS))
    weights[np.abs(weights) < 0.05] = 0

    logits = np.add.reduceat(weights[columns], row_starts)
    scale, unknown_shift = _fit_calibration(logits[holdout_mask], targets[holdout_mask])
    weights *= scale
    weights[0, 0] += unknown_shift
    nonzero_weights = {
        gram: weights[n].round(3).tolist()
        for gram, n in feature_ids.items()
        if weights[n].any()
    }
    return LicenseModel(
        families, weights[0].round(3).tolist(), nonzero_weights, templates
    )


def _extract_features(paragraph: str) -> list[str]:
    grams = {*re.findall(WORD_PATTERN, paragraph.lower()), *bigrams(paragraph)}
    return sorted(filter(content_words, grams))


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _fit_calibration(logits: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Grid-search the logit scale and unknown-class shift that best fit the held-out labels.

    Labels are smoothed as in Platt scaling; otherwise a perfect fit would favour an infinite scale.
    """
    smoothed_targets = (targets * len(targets) + 1) / (len(targets) + targets.shape[1])
    unknown_one_hot = np.eye(targets.shape[1])[0]
    return max(
        product(np.geomspace(0.25, 4, 17), np.linspace(-3, 3, 13)),
        key=lambda params: (
            smoothed_targets
            * _log_softmax(params[0] * logits + params[1] * unknown_one_hot)
        ).sum(),
    )
