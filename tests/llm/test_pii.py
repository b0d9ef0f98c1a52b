"""Tests for the PII patterns, LSTM and CRF. Addresses, numbers and credentials are synthetic."""

import hashlib
import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from salesnest.llm import queries
from salesnest.llm.pii import (
    bootstrap_tagger,
    crf,
    find_personal_data,
    fit_tagger,
    lstm,
    redact_personal_data,
)
from salesnest.llm.pii.detection import SPANS_SCHEMA
from salesnest.llm.pii.examples import generate_synthetic_examples
from salesnest.llm.pii.patterns import PATTERN_KINDS, pattern_spans
from salesnest.llm.pii.tagger import STRIDE, tag_texts
from tests.llm.corpus import (
    documents,
    make_df,
    collect_ordered_column,
    make_numbered_documents,
    generate_prose,
)
from tests.support import assert_rows_equal, collect_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TOKEN = "4be1a09c77d2f35e8a60b19cd47e02f5a3c8d961"


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(
        make_numbered_documents(
            spark, [None, *(generate_prose(300, seed) for seed in range(20))]
        )
    )


def reference_spans(text: str) -> list[tuple]:
    def is_valid_match(kind: str, matched_text: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
        luhn_digits = "".join(
            str(digit << pos % 2) for pos, digit in enumerate(digits[::-1])
        )
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]


@settings(max_examples=3000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@.+- (a_0é٣",
                "@b.c",
                "1.2",
                ".255",
                ".256",
                ".0007",
                "+49 30",
                "4111111111111111",
            ]
        ),
        min_size=4,
    )
)
def test_pattern_spans_match_reference_regexes(parts):
    assert pattern_spans("".join(parts)) == reference_spans("".join(parts))


def test_pattern_matching_runs_in_linear_time():
    assert pattern_spans("a" * 10**6 + "@ " + "1" * 10**6 + ".2") == []


def path_score(path: tuple, scores: np.ndarray, transitions: np.ndarray) -> float:
    emission_score = sum(scores[pos, tag - 1] for pos, tag in enumerate(path) if tag)
    return emission_score + sum(
        transitions[pair] for pair in zip((0, *path), (*path, 0))
    )


def test_loss_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = lstm.init_network(3, 2, rng)
    transitions = rng.normal(size=(3, 3))
    symbols = rng.integers(97, 100, (4, 2))
    tags = rng.integers(0, 3, (4, 2))

    def compute_loss() -> float:
        total = 0.0
        for scores, true_tags in zip(
            lstm.compute_tag_scores(network, symbols).transpose(2, 0, 1), tags.T
        ):
            path_scores = [
                path_score(path, scores, transitions)
                for path in product(range(3), repeat=4)
            ]
            total += np.logaddexp.reduce(path_scores) - path_score(
                true_tags, scores, transitions
            )
        return total

    tag_scores, backward = lstm.compute_tag_scores_with_vjp(network, symbols)
    d_scores, d_transitions = crf.compute_loss_gradients(tag_scores, transitions, tags)
    for params, gradient in zip(
        [*network, transitions], [*backward(d_scores), d_transitions]
    ):
        step = 0.003 * rng.normal(size=params.shape)
        params += step
        loss_plus = compute_loss()
        params -= 2 * step
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.01
        )
        params += step


@pytest.mark.parametrize("seed", range(12))
def test_pruned_viterbi_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(-2, 3, (7, 2))
    transitions = rng.normal(size=(3, 3))
    best_path = max(
        product(range(3), repeat=7),
        key=lambda path: path_score(path, scores, transitions),
    )
    starts, ends = crf.find_candidate_spans(
        crf.compute_max_gains(scores[:, :, None], transitions), transitions
    )
    positions = [pos for start, end in zip(starts, ends) for pos in range(start, end)]
    tags = np.zeros(7, int)
    tags[positions] = crf.viterbi(
        scores[positions], np.cumsum([0, *(ends - starts)]), transitions
    )
    assert tuple(tags) == best_path


def test_held_out_spans_are_tagged(tagger):
    examples = generate_synthetic_examples([generate_prose(5000, 99)], 300)
    predicted_spans = tag_texts(tagger, pa.array([text for text, _ in examples]))
    actual, expected = (
        {
            (row, pos)
            for row, row_spans in enumerate(spans)
            for s in row_spans
            for pos in range(*s[1:])
        }
        for spans in (predicted_spans, [spans for _, spans in examples])
    )
    assert len(actual & expected) > 0.93 * max(len(actual), len(expected))


def test_spans_are_not_split_at_window_boundaries(spark, tagger):
    texts = [
        f'{generate_prose(200)[: STRIDE - shift]} token = "{TOKEN}" and so on'
        for shift in range(60)
    ]
    actual = collect_ordered_column(
        find_personal_data(make_numbered_documents(spark, texts), tagger),
        "tagged_spans",
    )
    for text, spans in zip(texts, actual, strict=True):
        assert [text[span.start : span.end] for span in spans] == [TOKEN]


def test_redaction_handles_edge_cases_and_column_name_conflicts(spark, tagger):
    long_text = generate_prose(150_000)
    clean_text = "Version 2.0. came on 2021-03-04 at 9:30 and cost $1,200.50"
    cases = [
        (None, None),
        ("", ""),
        (clean_text, clean_text),
        ("🚂 é to ina@shop.invalid, from 10.0.0.7", "🚂 é to [EMAIL], from [IP]"),
        (
            "call (555) 010-4477 or +1 (555) 010-4477 today",
            "call [PHONE] or [PHONE] today",
        ),
        (
            "4111111111111111@shop.invalid not 4111111111111112",
            "[EMAIL] not 4111111111111112",
        ),
        (f"{long_text} password={TOKEN[:18]}", f"{long_text} password=[SECRET]"),
    ] * 2
    docs = documents(spark, [(None, text) for text, _ in cases]).withColumn(
        "redacted", lit(1)
    )
    assert_rows_equal(
        redact_personal_data(docs, tagger), [(None, text, 1) for _, text in cases]
    )
    spans_df = find_personal_data(
        docs.filter("text IS NULL").toDF("tagged_spans", "text", "x"), tagger
    )
    assert_rows_equal(spans_df, [([], None, 1, [])] * 2)


def test_learns_new_entity_type_from_labeled_spans(spark):
    rng, rows = Random(0), [(None, None)]
    for seed in range(200):
        prefix, badge = generate_prose(12, seed), f"#{rng.randrange(10**5):05d}"
        span = {"kind": "badge", "start": len(prefix) + 1, "end": len(prefix) + 7}
        rows.append((f"{prefix} {badge} {generate_prose(12, seed + 500)}", [span]))
    trained_tagger = fit_tagger(
        make_df(spark, rows, f"text string, spans {SPANS_SCHEMA}"), steps=60
    )
    redacted_df = redact_personal_data(
        make_numbered_documents(spark, ["the painter #40912 opens"]), trained_tagger
    )
    assert redacted_df.first().text == "the painter [BADGE] opens"


def test_handles_empty_input(spark):
    untrained_tagger = fit_tagger(
        make_df(spark, [], f"text string, spans {SPANS_SCHEMA}"), steps=2
    )
    assert redact_personal_data(
        make_numbered_documents(spark, []), untrained_tagger
    ).isEmpty()
    assert (
        len(generate_synthetic_examples([], 3))
        == len(generate_synthetic_examples([""], 3))
        == 3
    )


def test_detects_pii_in_sample_corpus(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    texts = dict(
        collect_rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    rows = queries.personal_data_spans(spark, data_dir).collect()
    assert len(rows) == len(texts) and sum(row.n_added for row in rows) >= 10
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            [span[0] for span in spans].count(k) for k in PATTERN_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.n_added or re.search(r"AKIA|=|[0-9]{3}", texts[row.doc_id])
