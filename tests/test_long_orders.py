"""Test that every job writes a very large order as one document with the standard schema."""

import json

import pytest

from salesnest import Batch, SalesTables, Store
from salesnest.documents import shaping
from salesnest.functions.orders import compute_document_totals
from salesnest.migration import full, incremental
from salesnest.migration.resumable import migrate_by_month
from salesnest.sources.schemas import ORDER_DOCUMENT
from salesnest.streaming import jobs
from salesnest.streaming.replay import replay
from tests.datasets import SHOP_ROWS, table, write_tables
from tests.support import assert_rows_equal

NUM_ORDER_LINES = 150_000


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> Store:
    rows = {**SHOP_ROWS, "order_details": [(1, "P1", 1, 2, 1)] * NUM_ORDER_LINES}
    return Store(spark, write_tables(tmp_path_factory.mktemp("long"), rows))


def at_once(source: Store, target: Store) -> None:
    full.migrate(SalesTables.read(source), target)


def by_month(source: Store, target: Store) -> None:
    migrate_by_month(SalesTables.read(source), target.collection("orders"))


def by_a_change(source: Store, target: Store) -> None:
    tables = SalesTables.read(source)
    orders = target.collection("orders")
    other_orders_df = tables.customer_orders.filter("order_number != 1")
    incremental.load_orders(tables.replacing(customer_orders=other_orders_df), orders)
    insert = (1, 1, "insert", "2024-01-01", "2024-01-01", 100)
    incremental.apply_changes(
        orders, table(source.spark, "order_changes", [insert]), tables
    )


def paid_later(source: Store, target: Store) -> None:
    tables = SalesTables.read(source)
    orders = target.collection("orders")
    incremental.load_orders(tables.replacing(payments=tables.payments.limit(0)), orders)
    incremental.add_payments(orders, tables.payments, Batch("all"))


def from_arriving_orders(source: Store, target: Store) -> None:
    replay(jobs.migrate_orders, source, ["customer_orders"], target, deliveries=1)


def from_arriving_lines(source: Store, target: Store) -> None:
    tables = SalesTables.read(source)
    without_lines = tables.replacing(order_details=tables.order_details.limit(0))
    incremental.load_orders(without_lines, target.collection("orders"))
    replay(jobs.embed_lines, source, ["order_details"], target, deliveries=2)


@pytest.mark.parametrize(
    "job",
    [
        at_once,
        by_month,
        by_a_change,
        paid_later,
        from_arriving_orders,
        from_arriving_lines,
    ],
)
def test_large_order_is_written_as_single_row(spark, source, store, job):
    job(source, store)
    stored_df = (
        spark.read.parquet(store.path("orders"))
        .drop("order_month")
        .filter("order_number = 1")
    )
    assert stored_df.columns == ORDER_DOCUMENT.names
    assert_rows_equal(
        compute_document_totals(stored_df).select("line_count", "payment_count"),
        [(NUM_ORDER_LINES, 2)],
    )


def test_large_order_is_written_as_single_json_object(spark, source, tmp_path):
    at_once(source, Store(spark, str(tmp_path), "json"))
    lines = [line for file in tmp_path.glob("orders/*.json") for line in file.open()]
    assert sorted(len(json.loads(line)["order_details"]) for line in lines) == [
        0,
        0,
        0,
        NUM_ORDER_LINES,
    ]


def test_large_appended_order_is_aggregated_as_single_document(spark, source, store):
    orders = store.collection("orders")
    orders.write(table(spark, "order_docs", [(1, 9)]))
    incremental.load_orders(SalesTables.read(source), orders, "append")
    totals_df = shaping.compute_order_totals(orders.read()).filter("order_number = 1")
    assert_rows_equal(
        totals_df,
        [(2, 1, NUM_ORDER_LINES, 2, 1, NUM_ORDER_LINES, 2 * NUM_ORDER_LINES, 70)],
    )
