"""Tests for JSON ingestion, field profiling, document repair and flattening."""

import json
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from salesnest import Store
from salesnest.documents import (
    flattening,
    json_census,
    json_load,
    lookups,
    repair,
    shaping,
)
from salesnest.functions.exact_json import ObjectParser
from tests.datasets import table
from tests.support import assert_rows_equal, collect_rows


def order(fields: str) -> str:
    return '{"order_number": 1, ' + fields + "}"


# Synthetic corrupt and edge-case payloads, grouped by expected verdict.
JSON_PAYLOADS = {
    "malformed": [
        None,
        "",
        "plain text",
        "null",
        '[{"order_number": 1}]',
        '{"order_number": 1',
        '{"order_number": 1} trailing',
        '{"order_number": 1}]',
        '{"order_number": 1}, 5]',
        '{"order_number": 1}{"order_number": 2}',
        '{"order_number": 1},{"order_number": 2}',
        '{"order_number": 1,}',
        "{'order_number': 1}",
        '{"order_number": 01}',
        '\ufeff{"order_number": 1}',
        order('"x": NaN'),
        order('"x": "raw\ttab"'),
        order('"x": 1 /* note */'),
    ],
    "no_key": ["{}", '{"order_number": null}', '{"Order_Number": 1}', '{"status": 5}'],
    "bad_type": [
        '{"order_number": "1"}',
        '{"order_number": 1.0}',
        '{"order_number": 1e2}',
        '{"order_number": true}',
        '{"order_number": 9223372036854775808}',
        order('"status": 5'),
        order('"comments": {}'),
        order('"order_date": "2024-1-5"'),
        order('"order_date": "2023-02-29"'),
        order(r'"order_date": "2024-01-05\n"'),
        order('"shipped_date": "2024-01-05T10:00"'),
        order('"required_date": 20240105'),
        order('"order_details": {}'),
        order('"order_details": "[]"'),
        order('"order_details": [1]'),
        order('"order_details": [[]]'),
        order('"order_details": [{"quantity_ordered": 2147483648}]'),
        order('"order_details": [{}, {"price_each": "NaN"}]'),
        order('"payments": [{"amount": "1.00"}]'),
        order('"payments": [{"amount": true}]'),
        order('"payments": [{"amount": 9999999999.995}]'),
        order('"payments": [{"amount": 1e999}]'),
    ],
    "ok": [
        ' \t{"order_number": -9223372036854775808}\r\n',
        r'{"order\u005fnumber": 1}',
        order('"document_id": "ignored", "Status": 5, "x": [[{"y": 1}]]'),
        order('"order_date": "2024-02-29", "status": null, "payments": null'),
        order('"order_details": [null, {}, {"price_each": 1, "x": []}]'),
        order('"payments": [{"amount": 9999999999.994}, {"amount": 1E-400}]'),
    ],
}


def lines(spark, payloads):
    return table(spark, "order_json", list(enumerate(payloads)))


@pytest.mark.parametrize("verdict", JSON_PAYLOADS)
def test_parse_orders_assigns_expected_verdict(spark, verdict):
    parsed_df = json_load.parse_orders(lines(spark, JSON_PAYLOADS[verdict]))
    assert dict(collect_rows(parsed_df, "body", "verdict")) == dict.fromkeys(
        JSON_PAYLOADS[verdict], verdict
    )


@pytest.mark.parametrize("verdict", ["no_key", "bad_type", "ok"])
@pytest.mark.parametrize(
    "member",
    ['"x": ' + "[" * 1100 + "]" * 1100, '"x": ' + "9" * 5000, f'"{"x" * 60_000}": 1'],
    ids=["deep", "long number", "long name"],
)
def test_parse_orders_ignores_oversized_unknown_fields(spark, verdict, member):
    payloads = [
        body.replace("{", "{" + member + ",", 1)
        for body in JSON_PAYLOADS[verdict]
        if body != "{}"
    ]
    parsed_df = json_load.parse_orders(lines(spark, payloads))
    baseline_df = json_load.parse_orders(
        lines(spark, [body for body in JSON_PAYLOADS[verdict] if body != "{}"])
    )
    assert_rows_equal(parsed_df.drop("body"), baseline_df.drop("body"))


def test_amounts_are_rounded_from_exact_decimal_literals(spark):
    literals = (
        "1.00499999999999999999e0",
        "1.004" + "9" * 60,
        "100.5e-2",
        "1e-99999999999999999999",
    )
    payloads = [order(f'"payments": [{{"amount": {text}}}]') for text in literals]
    parsed_df = json_load.parse_orders(lines(spark, payloads))
    actual_df = parsed_df.select("line_id", "document.payments.amount")
    assert_rows_equal(actual_df, [(0, [1]), (1, [1]), (2, [Decimal("1.01")]), (3, [0])])


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*"{}[],: 1", '"a"', '"b":', "-0.5e1", "null", "[]", "{}"])
    )
)
def test_iterative_parser_matches_stdlib_json(tokens):
    def try_decode(decode):
        try:
            return decode('{"k":' + "".join(tokens) + "}")
        except ValueError:
            return "refused"

    stdlib_decoder = json.JSONDecoder(parse_float=Decimal)
    assert try_decode(ObjectParser().decode_without_recursion) == try_decode(
        stdlib_decoder.decode
    )


def test_amounts_are_rounded_half_up_and_strings_unescaped(spark):
    amounts = ", ".join(
        f'{{"amount": {text}}}' for text in ("1.005", "-1.005", "2675e-3", "7")
    )
    body = order(rf'"comments": "\ud83d\ude82\n\u00e9", "payments": [{amounts}]')
    parsed_df = json_load.parse_orders(lines(spark, [body]))
    expected = [Decimal(text) for text in ("1.01", "-1.01", "2.68", "7")]
    actual_df = parsed_df.select("document.comments", "document.payments.amount")
    assert_rows_equal(actual_df, [("🚂\né", expected)])


def test_every_line_is_loaded_or_quarantined(spark, store):
    valid_body = order(
        '"order_details": [{"quantity_ordered": 3, "price_each": 0.125}, null]'
    )
    orders = store.collection("orders")
    quarantine = store.collection("quarantine")
    result_df = json_load.load_orders(
        lines(spark, [valid_body, valid_body, "{}", None]), orders, quarantine
    )
    assert_rows_equal(
        result_df.select(
            "line_id", "verdict", "line_count", "payment_count", "line_value"
        ),
        [
            (0, "ok", 2, 0, Decimal("0.39")),
            (1, "ok", 2, 0, Decimal("0.39")),
            (2, "no_key", None, None, None),
            (3, "malformed", None, None, None),
        ],
    )
    assert_rows_equal(quarantine.read(), [(2, "{}", "no_key"), (3, None, "malformed")])


def test_documents_round_trip_through_json(spark, odd_folder):
    documents_df = Store(spark, odd_folder).read("order_docs")
    parsed_df = json_load.parse_orders(
        documents_df.selectExpr("to_json(struct(*)) AS body")
    )
    expected_df = documents_df.dropna(subset="order_number").drop("document_id")
    assert_rows_equal(
        parsed_df.filter("verdict = 'ok'").select("document.*"), expected_df
    )
    assert_rows_equal(
        parsed_df.filter("verdict != 'ok'").select("verdict"), [("no_key",)] * 2
    )


def test_field_profile_matches_expected_counts(spark):
    nested_body = (
        r'{"a": {"b": [1, 2.5, "3", [null]]}, "a.b": [], "\u0041": true, "": {}}'
    )
    profile_df = json_census.profile_json_fields(
        lines(spark, [nested_body, nested_body, "{}", *JSON_PAYLOADS["malformed"]])
    )
    assert_rows_equal(
        profile_df,
        [
            ("", "object", 2, 2),
            ("A", "boolean", 2, 2),
            ("a", "object", 2, 2),
            ("a.b", "array", 4, 2),
            ("a.b[]", "number", 4, 2),
            ("a.b[]", "string", 2, 2),
            ("a.b[]", "array", 2, 2),
            ("a.b[][]", "null", 2, 2),
        ],
    )


def test_field_profile_handles_deeply_nested_json(spark):
    depth = 12_000
    profile_df = json_census.profile_json_fields(
        lines(spark, ['{"":' * depth + "1" + "}" * depth])
    )
    assert_rows_equal(
        profile_df.groupBy("json_type").count(), [("object", depth - 1), ("number", 1)]
    )


def test_profiling_and_parsing_match_stdlib_json_on_sample_data(spark, sample_data):
    def parse_object(body):
        try:
            value = json.loads(body or "")
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    sample_df = Store(spark, str(sample_data / "sf0.01")).read("order_json")
    objects = {line_id: parse_object(body) for line_id, body in collect_rows(sample_df)}
    verdicts = dict(
        collect_rows(json_load.parse_orders(sample_df), "line_id", "verdict")
    )
    assert all(
        (objects[line_id] is None) == (verdicts[line_id] == "malformed")
        for line_id in objects
    )
    field_counts = Counter(name for value in objects.values() for name in value or ())
    top_level_df = json_census.profile_json_fields(sample_df).filter(
        "field_path RLIKE '^[a-z_]+$'"
    )
    assert_rows_equal(
        top_level_df.groupBy("field_path").sum("document_count"),
        list(field_counts.items()),
    )


def test_repair_keeps_documents_intact_and_leaves_no_duplicates(
    spark, odd_folder, store
):
    documents_df = Store(spark, odd_folder).read("order_docs")
    repaired = store.collection("repaired")
    retained_df = repair.repair_orders(documents_df, repaired)
    assert_rows_equal(
        repaired.read(), documents_df.join(retained_df, "document_id", "left_semi")
    )
    assert set(collect_rows(repair.surviving_documents(repaired.read()), "copies")) == {
        (1,)
    }


def test_flatten_orders_writes_every_order_and_line(spark, store):
    line, null_fields = ("A", 1, 2, 1), (None,) * 5
    rows = [
        (1, 5, 9, *null_fields, [line, None], [(3,), (3,)]),
        (2, 5, 9, *null_fields, None, [(3,), (4,)]),
    ]
    flat_tables = flattening.flatten_orders(table(spark, "order_docs", rows), store)
    assert_rows_equal(
        flat_tables["orders"], [(1, 5, 9, *null_fields), (2, 5, 9, *null_fields)]
    )
    assert_rows_equal(
        flat_tables["lines"], [(1, 5, *line), (1, 5, None, None, None, None)]
    )
    assert_rows_equal(
        flat_tables["payments"].select("customer_number", "amount"),
        [(9, 3), (9, 3), (9, 4)],
    )


def test_find_orders_filters_by_status_and_payment_count(spark, odd_folder):
    documents_df = Store(spark, odd_folder).read("order_docs")
    actual_df = shaping.find_orders(documents_df, ["open", "held"], payment_count=2)
    assert_rows_equal(
        actual_df.select("document_id", "line_count"), [(1, 2), (2, 2), (10, None)]
    )
    assert_rows_equal(
        shaping.find_orders(documents_df, ["held "]).select("document_id"), [(8,), (9,)]
    )


def test_explode_result_is_independent_of_tile_size(spark, odd_folder):
    documents_df = Store(spark, odd_folder).read("order_docs")
    expected = lookups.explode_lines_and_payments(documents_df).collect()
    for tile_size in (1, 2):
        assert_rows_equal(
            lookups.explode_lines_and_payments(documents_df, tile_size), expected
        )


def test_explode_distributes_large_document_across_partitions(spark):
    row = (1, 5, 9, *(None,) * 5, [("A", 1, 2, 1)] * 3000, [(3,)] * 600)
    exploded_df = lookups.explode_lines_and_payments(table(spark, "order_docs", [row]))
    partition_sizes = [
        size
        for _, size in collect_rows(exploded_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 3000 * 600 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )
