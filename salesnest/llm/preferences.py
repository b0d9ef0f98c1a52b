"""Format chosen and rejected conversations as a shared prompt and two loss-masked completions."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    col,
    collect_set,
    concat,
    count,
    exists,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zip_with,
)

from salesnest.functions.names import quoted
from salesnest.llm.columns import text_or_empty
from salesnest.operators.skew import skew_join
from salesnest.plans.lineage import materialize

SIDES = ("chosen", "rejected")
MESSAGE_FIELDS = ("turn", "role", "text")
TURNS_PER_PART = 1024


class ChatTemplate(NamedTuple):
    """Message format: ``opening``, role, ``after_role``, text, ``closing``, ``separator``."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"


CHATML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHATML,
    key: str = "conv_id",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build preference pairs by key from two message tables (``key``, ``turn``, ``role``, ``text``).

    The longest common prefix of messages, compared on turn, role and text, is rendered once as
    ``prompt``; the remaining messages become ``chosen`` and ``rejected``. ``chosen_mask`` and
    ``rejected_mask`` hold the loss spans in code points, covering the trained role's texts and
    their closing markers. ``has_markers`` flags rows whose messages contain template markers.

    To bound the data a task collects per conversation, each row covers at most ``turns_per_part``
    distinct messages, regardless of turn numbering. Most pairs fit in one row with ``part`` 0; for
    longer pairs, concatenate each column in ``part`` order.

    Null roles and texts are treated as empty, null turns sort first, and null is a valid key.
    Messages are deduplicated, and ties on turn are broken by role and text. Identical sides give
    empty completions, a missing side gives an empty prompt, and empty input gives empty output.
    Texts are never truncated, and other columns are ignored regardless of their names.
    """
    chosen_messages, rejected_messages = (
        _normalize_messages(turns, key, lit(side))
        for side, turns in zip(SIDES, (chosen, rejected))
    )
    return _format_parts(
        _build_parts(chosen_messages.union(rejected_messages), turns_per_part),
        template,
        key,
    )


def format_preference_log(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    key: str = "conv_id",
    side: str = "side",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build the same output as ``format_preferences`` from one table with a ``side`` column.

    Rows whose side is null or not ``chosen`` or ``rejected`` are dropped. When both sides of a pair
    are co-located, they are shuffled as one record, where their shared content compresses well.
    """
    messages = _normalize_messages(
        turns.filter(quoted(side).isin(*SIDES)), key, quoted(side)
    )
    return _format_parts(_build_parts(messages, turns_per_part), template, key)


def _normalize_messages(turns: DataFrame, key: str, side: Column) -> DataFrame:
    return turns.select(
        struct(quoted(key).alias("key")).alias("pair"),
        col("turn").cast("long").alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
        *((side == name).alias(name) for name in SIDES),
    )


def _format_parts(parts: DataFrame, template: ChatTemplate, key: str) -> DataFrame:
    prompt_turns = col("prompt_turns")
    completions = {side: F.slice(side, prompt_turns + 1, size(side)) for side in SIDES}
    return _with_prompt_turns(parts).select(
        col("pair.key").alias(key),
        "part",
        prompt_turns,
        _render_messages(F.slice("chosen", 1, prompt_turns), template).alias("prompt"),
        *(_render_messages(completions[side], template).alias(side) for side in SIDES),
        *(
            _loss_spans(completions[side], template).alias(f"{side}_mask")
            for side in SIDES
        ),
        exists(
            concat(*SIDES), lambda turn: _has_template_markers(turn, template)
        ).alias("has_markers"),
    )


def _build_parts(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect each side's messages per pair and part, range-sorting only oversized pairs."""
    counts = messages.groupBy("pair").count()
    long_pairs = materialize(
        counts.filter(col("count") > turns_per_part).select("pair"), "long-pairs"
    )
    short_pair_messages = skew_join(messages, long_pairs, "pair", "left_anti")
    single_part_df = _collect_messages_by_part(
        short_pair_messages.withColumn("part", lit(0).cast("long"))
    )
    single_part_df = single_part_df.withColumn("fork", lit(None).cast("long"))
    if long_pairs.isEmpty():
        return single_part_df
    long_pair_messages = skew_join(messages, long_pairs, "pair", "left_semi")
    return single_part_df.unionByName(
        _collect_parts_with_divergence(
            _assign_parts(long_pair_messages, turns_per_part)
        )
    )


def _assign_parts(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Deduplicate messages and assign each a ``part``, using range partitions to sort in parallel."""
    sort_cols = ("pair", *MESSAGE_FIELDS)
    deduplicated_df = messages.groupBy(*sort_cols).agg(
        *(F.max(side).alias(side) for side in SIDES)
    )
    position_cols = {
        "range": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    # Materialize, because Spark would sample different range boundaries on recomputation.
    sorted_df = (
        deduplicated_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(position_cols)
    )
    sorted_df = materialize(sorted_df, "long-messages")
    partition_stats = sorted_df.groupBy("pair", "range").agg(
        count("*").alias("count"), F.min("serial").alias("first")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("pair").orderBy("range")
    ) - col("count")
    offsets_df = partition_stats.select(
        "pair", "range", (preceding_count - col("first")).alias("shift")
    )
    part = floor((col("serial") + col("shift")) / turns_per_part)
    return sorted_df.join(offsets_df, ["pair", "range"]).withColumn("part", part)


def _collect_messages_by_part(messages: DataFrame) -> DataFrame:
    message_sets = {
        side: collect_set(when(col(side), struct(*MESSAGE_FIELDS))) for side in SIDES
    }
    return messages.groupBy("pair", "part").agg(
        *(sort_array(message_sets[side]).alias(side) for side in SIDES)
    )


def _collect_parts_with_divergence(messages: DataFrame) -> DataFrame:
    """Collect messages by part, setting ``fork`` to the first divergent part on all later parts."""
    divergence_df = (
        messages.filter("chosen != rejected")
        .groupBy("pair")
        .agg(F.min("part").alias("fork"))
    )
    later_parts = (
        messages.select("pair", "part")
        .distinct()
        .join(divergence_df, "pair")
        .filter("part > fork")
    )
    return _collect_messages_by_part(messages).join(
        later_parts, ["pair", "part"], "left"
    )


def _with_prompt_turns(parts: DataFrame) -> DataFrame:
    """Add ``prompt_turns``: the part's common prefix length, or 0 if an earlier part diverged."""
    is_equal = zip_with(
        "chosen", "rejected", lambda left, right: left.eqNullSafe(right)
    )
    prefix_length = array_position(array_append(is_equal, False), False).cast("int") - 1
    return parts.withColumn(
        "prompt_turns", when(col("fork").isNull(), prefix_length).otherwise(0)
    )


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    def render(message: Column) -> Column:
        header = concat(
            lit(template.opening), message["role"], lit(template.after_role)
        )
        return concat(
            header, message["text"], lit(template.closing + template.separator)
        )

    return array_join(transform(messages, render), "")


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def add_message(acc: Column, message: Column) -> Column:
        start = acc["length"] + len(template.opening + template.after_role)
        start += length(message["role"])
        end = start + length(message["text"]) + len(template.closing)
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return struct(
            (end + len(template.separator)).alias("length"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start: int, end: int>>").alias("spans")
    return aggregate(
        messages, struct(lit(0).alias("length"), empty_spans), add_message
    )["spans"]


def _has_template_markers(message: Column, template: ChatTemplate) -> Column:
    content = concat(message["role"], message["text"])
    markers = [
        marker for marker in (template.opening, template.closing) if marker.strip()
    ]
    return exists(
        lit(markers).cast("array<string>"), lambda marker: content.contains(marker)
    )
