"""Fit the PII tagger on a bounded sample, then detect or redact PII across a corpus."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, struct, transform

from salesnest.functions.names import quoted
from salesnest.llm.batches import with_arrow_columns, to_valid_utf8
from salesnest.llm.columns import unique_column_name
from salesnest.llm.pii.examples import generate_synthetic_examples
from salesnest.llm.pii.patterns import Span, pattern_spans, is_plausible_span
from salesnest.llm.pii.tagger import TRAINING_STEPS, Tagger, tag_texts, train_tagger
from salesnest.llm.sampling import SAMPLE_BYTES, sample_texts

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
NUM_SYNTHETIC_EXAMPLES = 2500
SLICE_BYTES = 900_000


def fit_tagger(
    labelled_df: DataFrame,
    max_documents: int = 5000,
    steps: int = TRAINING_STEPS,
    max_bytes: int = SAMPLE_BYTES,
) -> Tagger:
    """Train a tagger on a sample of rows with ``text`` and ``spans`` (kind, start, end) columns.

    The sample is capped at ``max_documents`` rows and ``max_bytes``. Any span kind is accepted.
    Null ``spans`` means the text has no PII, and spans with a null field are ignored.
    """
    spans = transform(
        "spans", lambda span: struct(*(span[name] for name in Span._fields))
    )
    training_df = labelled_df.select(
        to_valid_utf8("text").alias("text"), spans.alias("spans")
    )
    examples = [
        (text, [Span(*span) for span in row_spans or () if None not in tuple(span)])
        for text, row_spans in sample_texts(
            training_df, max_documents, max_bytes
        ).collect()
    ]
    return train_tagger(examples, steps=steps)


def bootstrap_tagger(
    docs: DataFrame,
    max_documents: int = 500,
    text_col: str = "text",
    max_bytes: int = SAMPLE_BYTES,
) -> Tagger:
    """Train a tagger on synthetic PII inserted into a sample of unlabelled documents.

    The sample is capped at ``max_documents`` texts and ``max_bytes`` in total.
    """
    sample_df = sample_texts(
        docs.select(to_valid_utf8(text_col).alias("text")), max_documents, max_bytes
    )
    return train_tagger(
        generate_synthetic_examples(
            [row[0] for row in sample_df.collect()], NUM_SYNTHETIC_EXAMPLES
        )
    )


def find_personal_data(
    docs: DataFrame, tagger: Tagger, text_col: str = "text"
) -> DataFrame:
    """Add ``pattern_spans`` (regex matches) and ``tagged_spans`` (additional tagger predictions).

    Offsets are in code points, and texts are never truncated. Predicted spans are expanded to word
    boundaries and validated by kind; any that overlap a regex match are dropped. Null and empty
    texts have no spans, duplicate rows are preserved, empty input gives empty output, and existing
    columns with these two names are overwritten.
    """
    schema = f"pattern_spans {SPANS_SCHEMA}, tagged_spans {SPANS_SCHEMA}"

    def detect_batch(texts: pa.Array) -> list[tuple]:
        return [
            (matched, tagged) for _, matched, tagged in _detect_spans(tagger, texts)
        ]

    return with_arrow_columns(
        docs, text_col, detect_batch, schema, slice_bytes=SLICE_BYTES
    )


def redact_personal_data(
    docs: DataFrame, tagger: Tagger, text_col: str = "text"
) -> DataFrame:
    """Replace each span ``find_personal_data`` detects with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. All rows and other columns are preserved,
    and texts without spans, including nulls, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list[tuple]:
        return [
            (_redact_spans(text, matched + tagged) if matched or tagged else None,)
            for text, matched, tagged in _detect_spans(tagger, texts)
        ]

    temp_col = unique_column_name(docs, "redacted")
    redacted_df = with_arrow_columns(
        docs, text_col, redact_batch, f"{temp_col} string", slice_bytes=SLICE_BYTES
    )
    return redacted_df.withColumn(text_col, coalesce(temp_col, quoted(text_col))).drop(
        temp_col
    )


def _detect_spans(
    tagger: Tagger, texts: pa.Array
) -> Iterator[tuple[str, list[Span], list[Span]]]:
    for text, tagged in zip(texts.to_pylist(), tag_texts(tagger, texts)):
        matched = pattern_spans(text)
        yield text, matched, (
            list(_iter_additional_spans(text, matched, tagged)) if tagged else []
        )


def _iter_additional_spans(
    text: str, matched: list[Span], tagged: list[Span]
) -> Iterator[Span]:
    match_mask, last_end = bytearray(len(text)), 0
    for _, start, end in matched:
        match_mask[start:end] = b"\1" * (end - start)
    for kind, start, end in tagged:
        if start < last_end:
            continue
        end = start + len(text[start:end].rstrip(" \n.,\"'"))
        start = end - len(text[start:end].lstrip(" \n=:\"'"))
        while 0 < start < end and text[start - 1 : start + 1].isalnum():
            start -= 1
        while start < end < len(text) and text[end - 1 : end + 1].isalnum():
            end += 1
        last_end = end
        if 1 not in match_mask[start:end] and is_plausible_span(kind, text[start:end]):
            yield Span(kind, start, end)


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, last_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= last_end:
            parts += [text[last_end:start], f"[{kind.upper()}]"]
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])
