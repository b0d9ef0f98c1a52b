"""Toxicity scores from a weighted finite-state grammar of insulting and threatening clauses."""

from salesnest.llm.toxicity.model import ToxicityModel
from salesnest.llm.toxicity.scoring import drop_toxic, fit_toxicity, score_toxicity

__all__ = ["ToxicityModel", "drop_toxic", "fit_toxicity", "score_toxicity"]
