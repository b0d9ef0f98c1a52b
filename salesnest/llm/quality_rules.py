"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from salesnest.llm.columns import bind, text_or_empty, with_struct_fields

WHITE_SPACE = r"\x20\x09-\x0D"
# The commonest function words of English, German, French and Spanish.
STOP_WORDS = """
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y""".split()


class Rule(NamedTuple):
    """Bounds, both inclusive, on a count or on its ratio to the count ``per``."""

    name: str
    count: str
    per: str | None = None
    minimum: float | None = None
    maximum: float | None = None


DEFAULT_RULES = (
    Rule("too_short", "n_words", minimum=50),
    Rule("too_long", "n_words", maximum=100_000),
    Rule("word_length", "word_chars", "n_words", minimum=3, maximum=10),
    Rule("symbols", "n_symbols", "n_words", maximum=0.1),
    Rule("few_letters", "n_letters", "word_chars", minimum=0.7),
    Rule("shouting", "n_capitals", "n_letters", maximum=0.5),
    Rule("few_stop_words", "n_stop_words", "n_words", minimum=0.03),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", maximum=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", maximum=0.9),
    Rule("cut_off_lines", "n_cut_off_lines", "n_lines", maximum=0.3),
    Rule("repetitive", "n_repeat_words", "n_words", maximum=0.5),
)

# What rules can count, from a record of the text, its words and its lines that have a word.
COUNT_EXPRESSIONS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda doc: size(doc["words"]),
    "n_lines": lambda doc: size(doc["lines"]),
    "word_chars": lambda doc: length(array_join(doc["words"], "")),
    "n_symbols": lambda doc: regexp_count(doc["text"], lit("[#*$%&|<>]")),
    "n_letters": lambda doc: length(regexp_replace(doc["text"], r"[^\p{L}\p{M}]+", "")),
    "n_capitals": lambda doc: regexp_count(doc["text"], lit(r"\p{Lu}")),
    "n_stop_words": lambda doc: _count(
        doc["words"], lambda word: lower(word).isin(STOP_WORDS)
    ),
    "n_dup_lines": lambda doc: size(doc["lines"]) - size(array_distinct(doc["lines"])),
    "n_bullet_lines": lambda doc: _count(
        doc["lines"], lambda line: line.rlike(r"^\s*[-*•▪‣]\s")
    ),
    "n_cut_off_lines": lambda doc: _count(doc["lines"], _ends_in_ellipsis),
    "n_repeat_words": lambda doc: _count_repeated_words(doc["words"]),
}


def check_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text: str = "text"
) -> DataFrame:
    """Add the counts that the rules use, the names of the ``failed_rules``, and ``kept``.

    Whole texts are measured. A null text counts 0 of everything, a ratio to 0 breaks no rule, and
    a value equal to a bound passes. Repeated rows stay, no rows give no rows, and columns of these
    names are replaced.
    """
    return with_struct_fields(docs, compile_rules(text_or_empty(text), rules))


def compile_rules(text: Column, rules: Sequence[Rule]) -> Column:
    """One expression for the record of ``check_quality``, in which each count is made once."""
    needed = {name for rule in rules for name in (rule.count, rule.per) if name}
    if unknown := needed - COUNT_EXPRESSIONS.keys():
        raise ValueError(
            f"Rules cannot count {sorted(unknown)}; choose from {list(COUNT_EXPRESSIONS)}."
        )
    names = [name for name in COUNT_EXPRESSIONS if name in needed]
    doc = struct(
        text.alias("text"),
        regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")).alias(
            "lines"
        ),
    )

    def measure(parts: Column) -> Column:
        return struct(
            *(COUNT_EXPRESSIONS[name](parts).cast("long").alias(name) for name in names)
        )

    def judge(counts: Column) -> Column:
        broken = array(
            *(when(_violates_rule(rule, counts), rule.name) for rule in rules)
        )
        failed = array_compact(broken.cast("array<string>"))
        verdict = (failed.alias("failed_rules"), (size(failed) == 0).alias("kept"))
        return struct(*(counts[name].alias(name) for name in names), *verdict)

    return bind(bind(doc, measure), judge)


def get_rules_by_name(names: Iterable[str]) -> list[Rule]:
    """These of the default rules."""
    by_name = {rule.name: rule for rule in DEFAULT_RULES}
    return [by_name[name] for name in names]


def _violates_rule(rule: Rule, counts: Column) -> Column:
    value = (
        try_divide(counts[rule.count], counts[rule.per])
        if rule.per
        else counts[rule.count]
    )
    return (value < lit(rule.minimum)) | (value > lit(rule.maximum))


def _count(values: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(values, condition))


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in a window that occurs twice or more, in O(n log n).

    Sorting numbers made of a window's hash and start finds the suspects cheaply. Sorting those by
    their words then makes the answer exact.
    """
    low_bits = (1 << 31) - 1

    def phrase(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(window)]

    def hashed(_: Column, start: Column) -> Column:
        return xxhash64(*phrase(start)).bitwiseAND(~low_bits).bitwiseOR(start)

    def spelled(suspect: Column) -> Column:
        start = suspect.bitwiseAND(low_bits).cast("int")
        return struct(
            concat_ws(" ", *phrase(start)).alias("phrase"), start.alias("start")
        )

    suspects = _find_duplicates_by_key(
        transform(words, hashed), lambda entry: entry.bitwiseAND(~low_bits)
    )
    repeated = _find_duplicates_by_key(
        transform(suspects, spelled), lambda entry: entry["phrase"]
    )
    covered = transform(
        repeated["start"], lambda start: sequence(start, start + window - 1)
    )
    return size(array_distinct(flatten(covered)))


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values that share their key with another. Values must sort by their keys first."""

    def twins(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, place: (key(value) == key(get(ordered, place - 1)))
            | (key(value) == key(get(ordered, place + 1))),
        )

    return bind(sort_array(values), twins)
