"""Tests that training samples respect their row and byte limits."""

import pytest

from salesnest.llm.sampling import sample_rows, sample_texts
from tests.llm.corpus import make_numbered_documents, generate_prose
from tests.support import assert_rows_equal, collect_rows


def test_sample_within_byte_limit_is_independent_of_partitioning(spark):
    docs = make_numbered_documents(
        spark, [None, "", *(generate_prose(20, seed) for seed in range(500))]
    )
    expected = collect_rows(sample_rows(docs, 40))
    assert len(expected) == 40
    assert collect_rows(sample_texts(docs.repartition(7), 40)) == expected


def test_drops_longest_texts_without_truncating_others(spark):
    short_texts = [None, "", *(generate_prose(20, seed) for seed in range(30))]
    docs = make_numbered_documents(
        spark, [*short_texts, "é" * 20_000, "x" * 30_000, "y" * 1_000_000]
    ).select("text")
    sample_df = sample_texts(docs.union(docs), 100, max_bytes=50_000)
    assert_rows_equal(sample_df, list(zip([*short_texts, "x" * 30_000])))


@pytest.mark.parametrize(
    "rows, max_bytes, taken", [(50, 10_500, 10), (50, 999, 0), (0, 999, 0)]
)
def test_samples_equal_length_texts_up_to_byte_limit(spark, rows, max_bytes, taken):
    docs = make_numbered_documents(spark, [f"{number:01000}" for number in range(rows)])
    assert sample_texts(docs, 30, max_bytes).count() == taken
