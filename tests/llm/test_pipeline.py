"""Tests for the five pipeline stages. The insult, email address and question are synthetic."""

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from salesnest.llm.pieces import decode_pieces, load_vocabulary
from tests.llm.corpus import documents, make_df, generate_prose
from tests.support import assert_rows_equal, collect_rows

QUESTION = "Which lantern crosses the narrow bridge before the winter market opens?"
CONFLICTING_COLUMNS = (
    "score",
    "fingerprint",
    "key",
    "row",
    "identity",
    "redacted",
    "record",
)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = make_df(
        spark, [(1, QUESTION), (2, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    labels_df = make_df(spark, [(1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect_and_preserves_clean_rows(spark, folder):
    long_text = generate_prose(60_000)
    pii_text = f"{generate_prose(50, 1)} Write to ina@shop.invalid soon."
    rows = [
        (1, long_text),
        (1, long_text),
        (2, long_text + " End"),
        (3, "You are an idiot."),
        (4, pii_text),
    ]
    rows += [
        (5, f"{generate_prose(50, 2)} {QUESTION}"),
        (6, None),
        (7, ""),
        (None, generate_prose(50, 3)),
    ]
    docs = documents(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text").cast("long")}
        | dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )
    expected_ids_by_stage = (
        [1, 1, 2, 4, 5, 6, 7, None],
        [1, 4, 5, 6, None],
        [1, 4, 6, None],
        [1, 4, 6, None],
    )
    for (name, stage), ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        result_df = stage(spark, docs, folder)
        assert result_df.dtypes == docs.dtypes
        result_df.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert_rows_equal(docs.select("doc_id"), list(zip(ids)))

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    decoded_text = decode_pieces(col("segmentations.ids")[0], load_vocabulary())
    redacted_text = pii_text.replace("ina@shop.invalid", "[EMAIL]")
    expected = [
        (1, long_text),
        (4, redacted_text),
        (6, ""),
        (None, generate_prose(50, 3)),
    ]
    actual_df = encoded_df.select(
        "doc_id", decoded_text, "n_chars", *CONFLICTING_COLUMNS
    )
    assert_rows_equal(
        actual_df,
        [
            (*row, len(row[1]) or None, *["mine"] * len(CONFLICTING_COLUMNS))
            for row in expected
        ],
    )


def test_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert (
        collect_rows(corpus_pipeline.run(spark, folder), "doc_id", "segmentations")
        == []
    )
