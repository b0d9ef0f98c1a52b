"""Detect and redact PII with a character-level BiLSTM-CRF and validated pattern matches."""

from salesnest.llm.pii.detection import (
    bootstrap_tagger,
    find_personal_data,
    fit_tagger,
    redact_personal_data,
)
from salesnest.llm.pii.tagger import Tagger

__all__ = [
    "Tagger",
    "bootstrap_tagger",
    "find_personal_data",
    "fit_tagger",
    "redact_personal_data",
]
