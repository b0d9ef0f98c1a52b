"""Test index search against a brute-force scan of every document for every n-gram."""

import hashlib
import re
from random import Random

import pytest
from pyspark.sql.functions import lit

from salesnest.llm import queries
from salesnest.llm.decontamination import (
    build_index,
    contamination_report,
    drop_contaminated,
    find_matches,
)
from tests.llm.corpus import documents, make_df, make_numbered_documents, generate_prose
from tests.support import assert_rows_equal, get_executed_plan, collect_rows

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = "Which lantern crosses the narrow bridge before the winter market opens?"


def split_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_matches(
    text: str | None, items: list, ngram_size: int, max_gap: int
) -> set[tuple]:
    """Return (item ID, is exact, position) for every word within an n-gram match."""
    words, matches = split_words(text), set()
    positions_by_word = {word: [] for word in words}
    for position, word in enumerate(words):
        positions_by_word[word].append(position)
    for item_id, phrase in items:
        phrase = split_words(phrase)
        for offset in range(max(len(phrase) - ngram_size + 1, bool(phrase))):
            ngram = phrase[offset : offset + ngram_size]
            for start in positions_by_word.get(ngram[0], ()):
                for gap in range(max_gap + 1):
                    span = iter(words[start : start + len(ngram) + gap])
                    if all(word in span for word in ngram):
                        end = start + len(ngram) + gap
                        matches |= {
                            (item_id, not gap, position)
                            for position in range(start, end)
                        }
                        break
    return matches


@pytest.mark.parametrize("size, gap", [(4, 0), (4, 2), (1, 1), (10, 3)])
def test_finds_phrase_and_proximity_matches_across_shards_and_blocks(spark, size, gap):
    rng = Random(size)

    def generate_text(length_limit: int) -> str:
        parts = ["a ", "A-", "b\n", "é ", "É ", "c1_", "d", ", "]
        return "".join(
            rng.choices(parts, [5, 2, 5, 2, 1, 2, 1, 1], k=rng.randrange(length_limit))
        )

    texts = [generate_text(60) for _ in range(80)]
    items = [(item_id, generate_text(16)) for item_id in range(12)]
    index = build_index(make_numbered_documents(spark, texts), shard_bytes=300)
    matches = find_matches(
        index, make_df(spark, items, ITEMS_SCHEMA), size, gap, block_bytes=120
    )
    actual = {
        (row.key, row.item_id, row.exact, position)
        for row in matches.collect()
        for position in range(row.start, row.end)
    }
    expected = [reference_matches(text, items, size, gap) for text in texts]
    assert actual == {
        (key, *match)
        for key, doc_matches in enumerate(expected)
        for match in doc_matches
    }
    hit_counts = [
        len({position for _, exact, position in doc_matches if exact})
        for doc_matches in expected
    ]
    assert_rows_equal(
        contamination_report(index, matches).select("doc_id", "n_hit"),
        [*enumerate(hit_counts)],
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = f"{generate_prose(300_000)} {QUESTION.upper()}"
    split_question_rows = [(7, QUESTION[:25]), (8, QUESTION[25:])]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (4, "other"),
        (None, "none"),
        *split_question_rows,
    ]
    docs = documents(spark, [*clean_rows, (4, QUESTION), (None, long_text)]).coalesce(1)
    docs = docs.withColumns(dict.fromkeys(["key", "row", "shard"], lit("x")))
    items = make_df(
        spark, [(1, QUESTION), (None, QUESTION), (2, None), (3, "?")] * 2, ITEMS_SCHEMA
    )
    index = build_index(docs)
    report = contamination_report(index, find_matches(index, items))
    assert report.count() == 10
    assert_rows_equal(
        report.filter("contaminated").select("doc_id", "n_words", "n_hit", "items"),
        [(4, 11, 11, ["", "1"]), (None, 300_011, 11, ["", "1"])],
    )
    assert_rows_equal(
        drop_contaminated(docs, items), [(*row, *"xxx") for row in clean_rows]
    )


@pytest.mark.parametrize(
    "texts, items", [([], [(1, "a")]), (["a"], []), ([None], [(1, "a")])]
)
def test_handles_empty_tables(spark, texts, items):
    docs = make_numbered_documents(spark, texts)
    assert_rows_equal(
        drop_contaminated(docs, make_df(spark, items, ITEMS_SCHEMA)), docs
    )


def test_persisted_index_is_reusable_for_another_benchmark(spark, tmp_path):
    build_index(
        make_numbered_documents(spark, ["one two three", "three two"]),
        str(tmp_path / "index"),
    )
    index = spark.read.parquet(str(tmp_path / "index"))
    matches = find_matches(index, make_df(spark, [(5, "Two, three")], ITEMS_SCHEMA))
    assert_rows_equal(matches.select("key", "item_id", "start", "end"), [(0, 5, 1, 3)])


def test_result_plan_does_not_retain_benchmark_blocks(spark):
    items = make_df(spark, [(1, "one two"), (2, "two three")], ITEMS_SCHEMA)
    matches = find_matches(
        build_index(make_numbered_documents(spark, ["one two three"])),
        items,
        block_bytes=20,
    )
    assert not re.search("Arrow|Broadcast|LocalTableScan", get_executed_plan(matches))
    assert_rows_equal(matches.select("item_id", "start", "end"), [(1, 0, 2), (2, 1, 3)])


def test_sample_corpus_contamination_matches_reference(spark, sample_data):
    folder = str(sample_data / "sf0.001")
    items = collect_rows(queries.read_table(spark, folder, "benchmark"))
    expected = []
    for doc_id, text in collect_rows(
        queries.read_table(spark, folder, "documents"), "doc_id", "text"
    ):
        matches = reference_matches(text, items, 10, 0)
        item_ids = sorted({str(match[0]) for match in matches})
        hit_count = len({match[2] for match in matches})
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(split_words(text)),
                hit_count,
                len(item_ids),
                digest,
                hit_count > 0,
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        queries.benchmark_contamination(spark, folder).drop("n_near_items"), expected
    )
