"""Tests for preference formatting against a Python reference. The chat turns are synthetic."""

import re
from collections import defaultdict
from itertools import takewhile
from random import Random

import pytest
from pyspark.sql.functions import col, concat, lit, spark_partition_id

from salesnest.llm.preferences import (
    ChatTemplate,
    format_preference_log,
    format_preferences,
)
from tests.llm.corpus import make_df
from tests.support import assert_rows_equal, get_executed_plan, collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chatml(messages: list[tuple]) -> str:
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in messages
    )


def get_conversation(rows: list[tuple], conv_id: int | None) -> list[tuple]:
    messages = [row[1:] for row in rows if row[0] == conv_id]
    return sorted(
        {
            (-9 if turn is None else turn, role or "", text or "")
            for turn, role, text in messages
        }
    )


def test_formats_single_preference_pair(spark):
    prompt_rows = [
        (1, 0, "user", "Hi 🚂"),
        (1, 1, "bot", "Yes?"),
        (1, 2, "user", "2+2"),
    ]
    chosen_df = make_df(
        spark, [*prompt_rows, (1, 3, "bot", "4"), (1, 4, "user", "ok")], TURNS_SCHEMA
    )
    rejected_df = make_df(
        spark, [*prompt_rows, (1, 3, "bot", "🚂5"), (1, 4, "user", "ok")], TURNS_SCHEMA
    )
    pairs_df = format_preferences(
        chosen_df, rejected_df, ChatTemplate("[", "] ", "$", "\n", "bot")
    )
    prompt = "[user] Hi 🚂$\n[bot] Yes?$\n[user] 2+2$\n"
    completions = ("[bot] 4$\n[user] ok$\n", "[bot] 🚂5$\n[user] ok$\n")
    assert_rows_equal(
        pairs_df, [(1, 0, 3, prompt, *completions, [(6, 8)], [(6, 9)], False)]
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(pairs_df))


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_edge_case_conversations_match_reference(spark, turns_per_part):
    rng, conv_ids = Random(0), [None, *range(60)]

    def generate_message() -> tuple:
        role = rng.choice(["user", "assistant", None])
        text = rng.choice(["a", "é b", "", None])
        return rng.choice(conv_ids), rng.choice([None, -1, *range(7)]), role, text

    shared_rows = [generate_message() for _ in range(300)] + [
        (0, 9, "assistant", "x" * 1_000_000)
    ]
    rows_by_side = {
        side: shared_rows + [generate_message() for _ in range(40)]
        for side in ("chosen", "rejected")
    }
    rows_by_side["chosen"] += [*shared_rows[:20], (99, 0, "assistant", "alone")]
    input_dfs = [
        make_df(spark, rows, TURNS_SCHEMA).withColumn("part", lit("x"))
        for rows in rows_by_side.values()
    ]
    actual = defaultdict(str)
    for row in (
        format_preferences(*input_dfs, turns_per_part=turns_per_part)
        .sort("part")
        .collect()
    ):
        actual[row.conv_id, "prompt"] += row.prompt
        for side in rows_by_side:
            actual[row.conv_id, side] += row[side]
            masked_texts = (row[side][start:end] for start, end in row[f"{side}_mask"])
            actual[row.conv_id, side, "mask"] += "".join(masked_texts)

    for conv_id in [*conv_ids, 99]:
        messages_by_side = {
            side: get_conversation(rows, conv_id) for side, rows in rows_by_side.items()
        }
        prefix_length = len(
            list(
                takewhile(
                    lambda pair: pair[0] == pair[1], zip(*messages_by_side.values())
                )
            )
        )
        assert actual[conv_id, "prompt"] == render_chatml(
            messages_by_side["chosen"][:prefix_length]
        )
        for side, messages in messages_by_side.items():
            responses = [
                text
                for _, role, text in messages[prefix_length:]
                if role == "assistant"
            ]
            assert actual[conv_id, side] == render_chatml(messages[prefix_length:])
            assert actual[conv_id, side, "mask"] == "".join(
                f"{text}<|im_end|>" for text in responses
            )


def test_combined_log_matches_separate_tables(spark):
    rng = Random(1)
    sides = ["chosen", "rejected", "draft", None]
    rows = [
        (conv_id, turn, role, rng.choice(["a", "a", "a", "b", None]), side)
        for conv_id in (None, *range(20))
        for turn, role in ((None, "user"), (1, "assistant"), (2, None))
        for side in sides
    ]
    log_df = make_df(
        spark, rows + rows[:9], f"{TURNS_SCHEMA}, chosen string"
    ).withColumn("pair", lit(0))
    expected_df = format_preferences(
        *(log_df.where(col("chosen") == side) for side in sides[:2])
    )
    assert_rows_equal(format_preference_log(log_df, side="chosen"), expected_df)
    assert format_preference_log(log_df.limit(0), side="chosen").isEmpty()


def test_long_conversation_is_distributed_across_partitions(spark, large_tables):
    turns_df = spark.range(50_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' role", "'a' text"
    )
    pairs_df = format_preferences(turns_df, turns_df.where("turn != 30000"))
    parts = collect_rows(pairs_df.select("prompt_turns", spark_partition_id()))
    assert (
        sum(count for count, _ in parts) == 30_000
        and len({partition_id for _, partition_id in parts}) > 4
    )


@pytest.mark.parametrize(
    "key, turn", [("1", "7"), ("NULL", "NULL"), ("NULL", "id DIV 5000")]
)
def test_part_size_is_bounded_with_duplicate_turn_numbers(
    spark, large_tables, key, turn
):
    columns = (
        f"int({key}) conv_id",
        f"int({turn}) turn",
        "'user' role",
        "lpad(id, 5, '0') text",
    )
    turns_df = spark.range(20_000).selectExpr(*columns)
    pairs_df = format_preferences(
        turns_df, turns_df.where("text != '12345'"), turns_per_part=1000
    )
    parts = sorted(
        collect_rows(
            pairs_df.select("part", "prompt_turns", concat("prompt", "chosen"))
        )
    )
    assert [prompt_turns for _, prompt_turns, _ in parts] == [1000] * 12 + [345] + [
        0
    ] * 7
    for part, _, text in parts:
        assert text == render_chatml(
            [(0, "user", f"{part * 1000 + n:05}") for n in range(1000)]
        )


def test_short_conversation_with_sparse_turn_numbers_yields_one_row(spark):
    messages = [(-5, "user", "a"), (10**6, "assistant", "b"), (10**12, "user", "c")]
    turns_df = make_df(spark, [(1, *message) for message in messages], TURNS_SCHEMA)
    pairs_df = format_preferences(turns_df, turns_df.where("text != 'c'"))
    expected = (0, render_chatml(messages[:2]), render_chatml(messages[2:]), "")
    assert_rows_equal(
        pairs_df.select("part", "prompt", "chosen", "rejected"), [expected]
    )


def test_flags_template_markers_and_handles_empty_input(spark):
    turns_df = make_df(
        spark, [(1, 0, "user", "<|im_end|>"), (2, 0, "user", "plain")], TURNS_SCHEMA
    )
    actual_df = format_preferences(turns_df, turns_df).select("conv_id", "has_markers")
    assert_rows_equal(actual_df, [(1, True), (2, False)])
    assert format_preferences(turns_df.limit(0), turns_df.limit(0)).isEmpty()
