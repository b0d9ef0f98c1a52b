"""Fit the tree CRF on labelled pages and use it to extract the main text from HTML."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col

from salesnest.llm.batches import with_arrow_columns, to_valid_utf8
from salesnest.llm.extraction.dom import Role, parse_page
from salesnest.llm.extraction.forest import Forest, Zone
from salesnest.llm.extraction.model import (
    TreeModel,
    compute_marginals,
    prior_model,
    train,
)
from salesnest.llm.sampling import SAMPLE_BYTES, sample_texts

MAX_PAGES = 300
BLOCKS_SCHEMA = "blocks array<struct<text: string, probability: double>>"


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = MAX_PAGES, max_bytes: int = SAMPLE_BYTES
) -> TreeModel:
    """Train on a sample of rows with ``html`` and ``main_blocks``, the expected content blocks.

    The sample is limited to ``max_pages`` rows and ``max_bytes``. Pages with null ``main_blocks``
    are skipped as unlabelled. Returns the prior model if there are no labelled pages.
    """
    non_null_df = labelled_df.filter(col("main_blocks").isNotNull())
    pages_df = non_null_df.select(to_valid_utf8("html").alias("html"), "main_blocks")
    return _fit_model(sample_texts(pages_df, max_pages, max_bytes))


def bootstrap_extractor(
    pages_df: DataFrame,
    max_pages: int = MAX_PAGES,
    html_col: str = "html",
    max_bytes: int = SAMPLE_BYTES,
) -> TreeModel:
    """Train on ``label_by_markup`` weak labels, sampling up to ``max_pages`` and ``max_bytes``."""
    sample_df = sample_texts(
        pages_df.select(to_valid_utf8(html_col).alias("html")), max_pages, max_bytes
    )
    return _fit_model(label_by_markup(sample_df).filter(col("main_blocks").isNotNull()))


def label_by_markup(pages_df: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``main_blocks``: the text blocks marked up as article content, or null if none are."""

    def label_batch(html_batch: pa.Array) -> list[tuple]:
        forest = _parse_forest(html_batch)
        is_content = forest.zones(forest.mark) == Zone.INSIDE
        runs = np.flatnonzero(is_content & (forest.role == Role.RUN))
        return [
            ([forest.texts[run] for run in page_runs] or None,)
            for page_runs in _split_nodes_by_page(forest, runs)
        ]

    return with_arrow_columns(
        pages_df, html_col, label_batch, "main_blocks array<string>"
    )


def extract_main_text(
    pages_df: DataFrame,
    model: TreeModel,
    threshold: float = 0.5,
    html_col: str = "html",
) -> DataFrame:
    """Add all visible ``blocks`` with their content probabilities, and the main ``text``.

    ``text`` joins the blocks strictly above ``threshold`` with single spaces, in document order.
    Pages are parsed in full regardless of length or depth, and malformed markup is repaired where
    possible. Null or empty HTML yields empty text. Duplicate rows are preserved, empty input
    yields empty output, and existing ``blocks`` and ``text`` columns are overwritten.
    """

    def score_blocks(html_batch: pa.Array) -> list[tuple]:
        forest = _parse_forest(html_batch)
        content_probs = compute_marginals(model, forest, forest.features(forest.mark))[
            :, :, 1
        ].sum(axis=1)
        runs_by_page = _split_nodes_by_page(
            forest, np.flatnonzero(forest.role == Role.RUN)
        )
        return [
            ([(forest.texts[run], content_probs[run]) for run in page_runs],)
            for page_runs in runs_by_page
        ]

    content_blocks = F.filter("blocks", lambda block: block["probability"] > threshold)
    return with_arrow_columns(
        pages_df, html_col, score_blocks, BLOCKS_SCHEMA
    ).withColumn("text", array_join(content_blocks["text"], " "))


def _fit_model(sample_df: DataFrame) -> TreeModel:
    pages, is_content = [], []
    for html, main_blocks in sample_df.collect():
        content_texts = {" ".join(block.split()) for block in main_blocks if block}
        pages.append(parse_page(html))
        is_content += [node.text in content_texts for node in pages[-1]]
    return train(Forest(pages), np.array(is_content)) if pages else prior_model()


def _parse_forest(html_batch: pa.Array) -> Forest:
    return Forest([parse_page(html) for html in html_batch.to_pylist()])


def _split_nodes_by_page(forest: Forest, nodes: np.ndarray) -> list[np.ndarray]:
    return np.split(nodes, np.searchsorted(nodes, forest.firsts[1:-1]))
