"""Tests for segmentation sampling against exhaustive enumeration, and for round-trip decoding."""

import math
import os
from collections import Counter
from itertools import permutations

import pytest
import sentencepiece
from pyspark.sql.functions import col, explode, lit

from salesnest.llm import queries
from salesnest.llm.pieces import (
    Vocabulary,
    decode_pieces,
    load_vocabulary,
    sample_segmentations,
)
from salesnest.llm.pieces.vocabulary import DEFAULT_MODEL
from tests.llm.corpus import (
    documents,
    make_df,
    collect_ordered_column,
    make_numbered_documents,
    generate_prose,
)
from tests.support import assert_rows_equal, collect_rows

PIECES = {
    b" ": -2.0,
    b"a": -1.0,
    b"b": -1.5,
    b" a": -2.2,
    b"ab": -2.0,
    b" ab": -4.5,
    b"ba": -2.1,
}
TOY_VOCABULARY = Vocabulary(
    [*PIECES, *(bytes([byte]) for byte in range(256))],
    dict(enumerate(PIECES.values())),
    range(len(PIECES), len(PIECES) + 256),
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def all_segmentations(text: str, alpha: float = 1.0) -> dict[tuple, float]:
    def iter_segmentations(suffix: bytes):
        if not suffix:
            yield (), 0.0
        for piece_id, (piece, score) in enumerate(PIECES.items()):
            if suffix.startswith(piece):
                yield from (
                    ((piece_id, *ids), score + s)
                    for ids, s in iter_segmentations(suffix[len(piece) :])
                )

    weights = {
        ids: math.exp(alpha * score)
        for ids, score in iter_segmentations(f" {text}".encode())
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


@pytest.mark.parametrize("alpha", [1.0, 0.2])
def test_oversized_sample_returns_each_segmentation_once(spark, alpha):
    expected = all_segmentations("abab ab aba", alpha)
    encoded_df = sample_segmentations(
        make_numbered_documents(spark, ["abab ab aba"] * 3), TOY_VOCABULARY, 300, alpha
    )
    for samples in collect_ordered_column(encoded_df, "segmentations"):
        actual = {
            tuple(sample.ids): math.exp(sample.log_probability) for sample in samples
        }
        assert len(samples) == len(expected) and actual == pytest.approx(expected)
        assert {sample.log_inclusion for sample in samples} == {0}


def test_distribution_matches_sampling_without_replacement(spark):
    num_rows = 20_000
    probabilities = all_segmentations("ab ba")
    docs = spark.range(num_rows).select(
        col("id").alias("doc_id"), lit("ab ba").alias("text")
    )
    sample_counts, weights = Counter(), Counter()
    for (samples,) in collect_rows(
        sample_segmentations(docs, TOY_VOCABULARY, 3), "segmentations"
    ):
        sample_counts.update(enumerate(ids for ids, _, _ in samples))
        weights.update({ids: math.exp(log_p - log_q) for ids, log_p, log_q in samples})
    expected = Counter()
    for order in permutations(probabilities, 3):
        first, second, third = map(probabilities.get, order)
        likelihood = first * second / (1 - first) * third / (1 - first - second)
        expected.update(dict.fromkeys(enumerate(order), likelihood))
    assert {
        key: count / num_rows for key, count in sample_counts.items()
    } == pytest.approx(expected, abs=0.012)
    assert {ids: total / num_rows for ids, total in weights.items()} == pytest.approx(
        probabilities, abs=0.012
    )


def test_edge_case_texts_round_trip(spark, vocabulary):
    texts = [
        "",
        " ",
        "  two  spaces ",
        "a▁b",
        "ﬁ\x00\t\r\n",
        "<s></s><0x41>",
        "🚂 梦 ꙮ",
        "7" * 50,
    ]
    texts += ["a" * 20_000, generate_prose(150_000)]
    encoded_df = sample_segmentations(make_numbered_documents(spark, texts), vocabulary)
    samples_df = encoded_df.select(
        "text", "round_trip", explode("segmentations.ids").alias("ids")
    )
    matches_original = decode_pieces(col("ids"), vocabulary) == col("text")
    assert set(collect_rows(samples_df.select(matches_original, "round_trip"))) == {
        (True, True)
    }


def test_decodes_null_special_and_invalid_ids(spark, vocabulary):
    rows = enumerate([None, [], [1, 272, 2], [272, None, -5, 2**40], [258]])
    ids_df = make_df(spark, rows, "id int, ids array<long>")
    decoded = collect_ordered_column(
        ids_df.withColumn("text", decode_pieces(col("ids"), vocabulary)), "text"
    )
    assert decoded == [None, "", "the", "the" + " ⁇ " * 3, "\ufffd"]


def test_sampling_depends_on_key_and_seed_but_not_on_other_rows(spark, vocabulary):
    text = generate_prose(200)

    def collect_samples(rows, seed=0):
        encoded_df = sample_segmentations(documents(spark, rows), vocabulary, seed=seed)
        return collect_rows(encoded_df.filter(col("text") == text), "segmentations")

    (baseline,) = collect_samples([(1, text)])
    assert collect_samples(
        [(0, generate_prose(99, 1)), (1, text), (1, text), (3, None)]
    ) == [baseline, baseline]
    assert (
        len(
            {
                baseline,
                *collect_samples([(2, text), (None, text)]),
                *collect_samples([(1, text)], seed=1),
            }
        )
        == 4
    )


def test_handles_null_text_empty_input_and_column_name_conflicts(spark):
    docs = make_numbered_documents(spark, [None]).withColumns(
        {"round_trip": lit("x"), "record": lit(7)}
    )
    assert_rows_equal(
        sample_segmentations(docs, TOY_VOCABULARY), [(0, None, True, 7, [([], 0, 0)])]
    )
    assert sample_segmentations(
        make_numbered_documents(spark, []), TOY_VOCABULARY
    ).isEmpty()


def test_sample_corpus_decodes_with_sentencepiece(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    model = sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )
    texts = dict(
        collect_rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    actual = collect_rows(
        queries.sampled_segmentations(spark, data_dir), "doc_id", "segmentations.ids"
    )
    assert len(actual) == len(texts)
    for doc_id, samples in actual:
        assert len(set(samples)) == 3
        assert {model.decode(list(ids)) for ids in samples} == {texts[doc_id]}
