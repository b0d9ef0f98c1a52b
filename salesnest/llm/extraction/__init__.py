"""Extract the main text of web pages with a graphical model on the DOM tree."""

from salesnest.llm.extraction.model import TreeModel
from salesnest.llm.extraction.pages import (
    bootstrap_extractor,
    extract_main_text,
    fit_extractor,
    label_by_markup,
)

__all__ = [
    "TreeModel",
    "bootstrap_extractor",
    "extract_main_text",
    "fit_extractor",
    "label_by_markup",
]
