"""Test that a repeated migration is deduplicated without sorting its documents."""

import pytest

from salesnest import Store
from salesnest.documents.repair import repair_migration
from salesnest.migration.full import migrate
from tests.datasets import table
from tests.support import assert_rows_equal, settings


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_repair_does_not_shuffle_documents_with_row_positions(
    spark, shop, tmp_path, plans, file_format
):
    store = Store(spark, str(tmp_path), file_format)
    invalid_orders_df = table(
        spark, "customer_orders", [(None, 100), (7, 100), (7, 100)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        migrate(
            shop.replacing(
                customer_orders=shop.customer_orders.union(invalid_orders_df)
            ),
            store,
        )
        migrate(shop, store, "append")
        counts_df = repair_migration(store)["orders"]
    assert_rows_equal(
        counts_df,
        [(None, 1, 1), *((order_number, 2, 1) for order_number in (1, 2, 3, 4, 7))],
    )
    assert_rows_equal(
        store.read("orders").select("order_number"), counts_df.select("order_number")
    )
    aggregates_full_documents = any("first(payments" in plan for plan in plans)
    assert aggregates_full_documents == (file_format == "orc")
