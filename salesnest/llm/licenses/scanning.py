"""Apply the licence classifier to each paragraph using Spark built-ins, without a shuffle."""

import json
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    concat,
    concat_ws,
    crc32,
    exists,
    exp,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    zip_with,
)

from salesnest.llm.columns import bind, text_or_empty, with_struct_fields
from salesnest.llm.licenses.classifier import (
    WORD_PATTERN,
    LicenseModel,
    bigrams,
    content_words,
)
from salesnest.llm.licenses.notices import UNKNOWN

MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.7
# Match a line break unless it is a hard wrap: a line of 40 to 120 characters ending mid-sentence.
PARAGRAPH_END = r"\n(?<!(?:\A|\n)[^\n]{39,119}[^\r\n.!?]\r?\n)"


def scan_licenses(
    docs_df: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
    separator: str = PARAGRAPH_END,
    text_col: str = "text",
) -> DataFrame:
    """Add the detected ``notices``, their confirmed ``families`` and the most likely ``license``.

    Text is split on the ``separator`` regex into paragraphs indexed from 0. The default splits on
    line breaks but keeps hard-wrapped sentences together. A paragraph is a notice if its predicted
    class is a known family with at least ``min_probability``. It is ``confirmed`` if it also
    contains at least a ``min_similarity`` fraction of the bigrams in one of the family's templates.

    Texts are scanned in full. The licence is ``unknown`` if no notice is confirmed, including for
    null or empty text; ties resolve to the first notice. Duplicate rows are preserved, empty input
    yields empty output, and the three output columns are overwritten if they already exist.
    """
    # Skip paragraphs with none of these words: they have no features, so their class is unknown.
    feature_words = sorted(
        {word for gram in model.weights for word in content_words(gram)}
    )

    def tokenize(paragraph: Column, index: Column) -> Column:
        words = regexp_extract_all(lower(paragraph), lit(WORD_PATTERN), 0)
        return struct(index.alias("number"), words.alias("words"))

    def has_features(paragraph: Column) -> Column:
        return exists(paragraph["words"], lambda word: word.isin(feature_words))

    def is_notice(prediction: Column) -> Column:
        return (prediction["family"] != UNKNOWN) & (
            prediction["probability"] >= min_probability
        )

    paragraphs = F.filter(
        transform(split(text_or_empty(text_col), separator), tokenize), has_features
    )
    candidates = F.filter(
        transform(paragraphs, lambda paragraph: _classify_paragraph(paragraph, model)),
        is_notice,
    )
    notices = transform(
        candidates,
        lambda candidate: _compare_to_templates(candidate, model, min_similarity),
    )
    return with_struct_fields(docs_df, bind(notices, _summarize_notices))


def _classify_paragraph(paragraph: Column, model: LicenseModel) -> Column:
    """Add the predicted ``family`` and its ``probability`` to the paragraph struct."""
    # Spark map lookups are linear scans, so hash the weights into many small buckets.
    buckets = [{} for _ in range(len(model.weights) + 1)]
    for gram, weights in model.weights.items():
        buckets[zlib.crc32(gram.encode()) % len(buckets)][gram] = weights
    lookup_table = _nested_literal(buckets, "array<map<string, array<double>>>")
    grams = array_distinct(
        concat(paragraph["words"], _word_bigrams(paragraph["words"]))
    )
    weight_rows = transform(
        grams, lambda gram: lookup_table[(crc32(gram) % len(buckets)).cast("int")][gram]
    )

    def predict_family(logits: Column) -> Column:
        max_logit = array_max(logits)
        sum_exp = aggregate(
            logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
        )
        family = lit(list(model.families))[
            array_position(logits, max_logit).cast("int") - 1
        ]
        return paragraph.withField("family", family).withField(
            "probability", 1 / sum_exp
        )

    def add_weights(logits: Column, weight_row: Column) -> Column:
        return zip_with(logits, weight_row, lambda logit, weight: logit + weight)

    bias = _nested_literal(model.bias, "array<double>")
    return aggregate(array_compact(weight_rows), bias, add_weights, predict_family)


def _compare_to_templates(
    prediction: Column, model: LicenseModel, min_similarity: float
) -> Column:
    bigrams_by_family = {
        family: [*map(bigrams, texts)] for family, texts in model.templates.items()
    }
    templates = _nested_literal(bigrams_by_family, "map<string, array<array<string>>>")[
        prediction["family"]
    ]

    def compute_similarity(paragraph_bigrams: Column) -> Column:
        def compute_containment(template: Column) -> Column:
            return try_divide(
                size(array_intersect(template, paragraph_bigrams)), size(template)
            )

        return coalesce(array_max(transform(templates, compute_containment)), lit(0.0))

    def build_notice(similarity: Column) -> Column:
        return struct(
            prediction["number"].alias("paragraph"),
            prediction["family"].alias("family"),
            prediction["probability"].alias("probability"),
            similarity.alias("similarity"),
            (similarity >= min_similarity).alias("confirmed"),
        )

    return bind(
        bind(_word_bigrams(prediction["words"]), compute_similarity), build_notice
    )


def _summarize_notices(notices: Column) -> Column:
    confirmed = F.filter(notices, lambda notice: notice["confirmed"])
    probabilities = confirmed["probability"]
    best_index = array_position(probabilities, array_max(probabilities)).cast("int") - 1
    return struct(
        coalesce(get(confirmed["family"], best_index), lit(UNKNOWN)).alias("license"),
        sort_array(array_distinct(confirmed["family"])).alias("families"),
        notices.alias("notices"),
    )


def _word_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return transform(next_words, lambda word, index: concat_ws(" ", words[index], word))


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested value that the optimizer constant-folds into a single literal."""
    return from_json(lit(json.dumps(value)), schema)
