"""Test that hash-based sync of a large collection gives the same results as a small-input sync."""

import pytest

from salesnest import Store
from salesnest.migration.embedding import order_documents
from salesnest.migration.incremental import load_orders
from salesnest.migration.sync import sync_orders
from tests.datasets import table
from tests.shuffles import (
    find_hash_shuffles,
    get_scaled_up_shuffle_keys,
    filter_document_shuffles,
)
from tests.support import assert_rows_equal, settings


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_sync_fully_compares_only_potentially_changed_orders(
    spark, shop, store, plans, threshold
):
    orders = store.collection("orders")
    invalid_orders_df = table(
        spark, "customer_orders", [(4, 103), (None, 101), (None, 103)]
    )
    load_orders(
        shop.replacing(customer_orders=shop.customer_orders.union(invalid_orders_df)),
        orders,
    )
    duplicate_line_df = table(spark, "order_details", [(2, "P2", 1, 18, 2)])
    reassigned_orders_df = shop.customer_orders.replace(101, 103, "customer_number")
    updated_tables = shop.replacing(
        customer_orders=reassigned_orders_df.union(
            table(spark, "customer_orders", [(99, 100)])
        ),
        order_details=shop.order_details.replace(3, 7, "quantity_ordered").union(
            duplicate_line_df
        ),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        report_df = sync_orders(orders, updated_tables, Store.scratch(spark, "report"))
    assert_rows_equal(
        report_df,
        [
            (None, "delete", 0, 0, 0, 0, 0, 0),
            (2, "update", 2, 1, 0, 0, 3, 2),
            (3, "update", 0, 0, 1, 0, 1, 1),
            (4, "update", 0, 0, 0, 0, 0, 1),
            (99, "insert", 1, 0, 2, 0, 1, 2),
        ],
    )
    assert_rows_equal(orders.read(), order_documents(updated_tables))
    document_shuffles = filter_document_shuffles(find_hash_shuffles(plans))
    assert "_route" in get_scaled_up_shuffle_keys(document_shuffles)
    assert threshold == "-1" or len(document_shuffles) == 1
