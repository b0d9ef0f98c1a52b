"""Tests for the compiled quality rules against a Python reference implementation."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from salesnest.llm import queries
from salesnest.llm.quality_rules import Rule, check_quality
from tests.llm.corpus import (
    documents,
    collect_ordered_column,
    make_numbered_documents,
    generate_prose,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_edge_case_counts_match_reference(spark, tmp_path):
    rng, parts = Random(0), [
        "a ",
        "b ",
        "a\n",
        "B\t",
        "#",
        "🚂",
        "\xa0",
        "\n",
        "\r",
        "\x0b",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(150))) for _ in range(300)]
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        "a b a b",
        "x " * 50_000,
        generate_prose(120_000),
    ]
    make_numbered_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual_df = queries.quality_verdicts(spark, str(tmp_path)).drop(
        "kept", "failed_rules"
    )
    assert_rows_equal(
        actual_df,
        [(doc_id, *reference_counts(text or "")) for doc_id, text in enumerate(texts)],
    )


def test_each_rule_flags_violating_text(spark):
    valid_text = generate_prose(200)
    lines = [generate_prose(12, seed).replace("\n", " ") for seed in range(20)]
    texts_by_rule = {
        "too_short": generate_prose(49),
        "too_long": generate_prose(100_001),
        "word_length": valid_text + " " + "x" * 2000,
        "symbols": valid_text.replace("the", "the####").replace("and", "and***"),
        "few_letters": valid_text.replace(" ", "123 "),
        "shouting": valid_text.upper(),
        "few_stop_words": valid_text.replace(" ", "z "),
        "duplicate_lines": valid_text + "\nHome" * 30,
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "cut_off_lines": "... \n".join(lines),
        "repetitive": f"{valid_text} {valid_text}",
    }
    checked_df = check_quality(
        make_numbered_documents(spark, [*texts_by_rule.values(), valid_text])
    )
    *failures, valid_text_failures = collect_ordered_column(checked_df, "failed_rules")
    assert valid_text_failures == [] and all(
        rule in failed_rules for rule, failed_rules in zip(texts_by_rule, failures)
    )


def test_custom_rules_handle_boundary_values_edge_cases_and_column_name_conflicts(
    spark,
):
    rules = [Rule("symbols", "n_symbols", "n_words", maximum=0.5)]
    docs = documents(spark, [(1, "a #"), (1, "a #"), (None, "a ##"), (3, None)])
    checked_df = check_quality(
        docs.withColumns({"kept": lit("x"), "record": lit(7)}), rules
    )
    expected = [(1, True, 7), (1, True, 7), (None, False, 7), (3, True, 7)]
    assert_rows_equal(checked_df.select("doc_id", "kept", "record"), expected)
    assert check_quality(make_numbered_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="n_typos"):
        check_quality(docs, [Rule("typos", "n_typos", maximum=1)])


def test_sample_corpus_verdicts_match_labels_without_python_udfs_or_shuffles(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.01")
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(verdicts_df))
    labeled_df = verdicts_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = collect_rows(labeled_df.filter("NOT base_failed"), "kept", "quality")
    assert sum(predicted == label for predicted, label in outcomes) >= 0.99 * len(
        outcomes
    )
