"""Find benchmark passages in a corpus using a positional inverted index."""

from salesnest.llm.decontamination.index import build_index
from salesnest.llm.decontamination.report import contamination_report, drop_contaminated
from salesnest.llm.decontamination.search import find_matches

__all__ = ["build_index", "contamination_report", "drop_contaminated", "find_matches"]
