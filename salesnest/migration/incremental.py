"""Incremental updates to a stored orders collection.

Each job rewrites only the files that may contain an affected document. The other documents in
those files are copied unchanged, so documents do not need a unique ID.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, max_by, struct, when

from salesnest.documents.identity import (
    LOAD_NUMBER,
    with_next_load_number,
    with_new_ids,
)
from salesnest.functions.names import columns_except
from salesnest.functions.nulls import null_safe_not_equal
from salesnest.migration.embedding import order_documents
from salesnest.model import SalesTables
from salesnest.operators.joins import anti_join
from salesnest.operators.nesting import extend_lists
from salesnest.operators.picking import split_by_match
from salesnest.operators.skew import skew_join
from salesnest.operators.unions import union_all
from salesnest.plans.lineage import materialize
from salesnest.sources.collection import NOTES, Batch, Collection
from salesnest.sources.schemas import ORDER_COLUMNS

# Log of the change IDs seen for each order.
SEEN_CHANGES_PATH = f"{NOTES}/seen_changes"


def load_orders(
    tables: SalesTables,
    orders: Collection,
    mode: str = "error",
    batches: Sequence[Batch] = (),
) -> None:
    """Write one document per order. Append mode does not replace or merge existing documents."""
    orders.check_writable(mode)
    new_orders = tables.customer_orders
    if mode == "append":
        new_orders = with_new_ids(new_orders, orders)
        # Named batches are idempotent, so they need a load number only if the column exists.
        if not batches or LOAD_NUMBER in orders.schema().names:
            new_orders = with_next_load_number(new_orders, orders)
    orders.write(
        order_documents(tables.replacing(customer_orders=new_orders)), mode, batches
    )


def add_payments(orders: Collection, payments: DataFrame, batch: Batch) -> None:
    """Append new payments to all of their customer's stored orders. Idempotent per ``batch``."""
    if orders.pending([batch]):
        section = orders.section(payments, "customer_number")
        updated = extend_lists(
            section.documents, payments, "customer_number", "payments"
        )
        orders.replace(section, updated, [batch])


def add_lines(
    orders: Collection, lines: DataFrame, unmatched: Collection, batch: Batch
) -> None:
    """Append late-arriving lines to their stored orders. Idempotent per ``batch``.

    Lines with no matching order are written to ``unmatched``.
    """
    if orders.pending([batch]):
        section = orders.section(lines, "order_number")
        unmatched.write(
            anti_join(lines, section.documents, "order_number"), "append", [batch]
        )
        affected, unchanged = split_by_match(section.documents, lines, "order_number")
        updated = extend_lists(
            affected, lines, "order_number", "order_details", section.documents
        )
        orders.replace(section, updated.unionByName(unchanged), [batch])


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return each order's latest state by ``change_id``, for batch or streaming input."""
    is_deleted = col("change_kind") == "delete"
    state = struct(
        col("change_id").alias("last_change_id"),
        "changed_at",
        is_deleted.alias("is_deleted"),
        *(when(~is_deleted, col(name)).alias(name) for name in ORDER_COLUMNS),
    )
    latest = changes.groupBy("order_number").agg(
        max_by(state, "change_id").alias("state")
    )
    return latest.select("order_number", "state.*")


def apply_changes(orders: Collection, changes: DataFrame, tables: SalesTables) -> None:
    """Merge order inserts, updates and deletes into the collection.

    The collection tracks each order's highest change ID, including deletes, so changes can be
    replayed or arrive out of order across calls: an older change never overwrites a newer one.
    Existing arrays are preserved, except that new orders load their lines from ``tables``, and
    orders that are new or have a different customer load their payments from there.
    """
    current_changes = _record_and_filter_changes(
        materialize(latest_changes(changes), "latest-changes"), orders
    )
    section = orders.section(current_changes, "order_number")
    upserts = current_changes.filter(~col("is_deleted")).select(
        "order_number", *ORDER_COLUMNS
    )
    affected, unchanged = split_by_match(
        section.documents, current_changes, "order_number"
    )
    changed = materialize(
        _build_updated_documents(affected, upserts, orders), "changed-orders"
    )
    is_new = col("_is_new")
    has_new_payer = col("_has_new_payer")
    without_payments = changed.filter(has_new_payer)
    inserted = extend_lists(
        changed.filter(is_new), tables.order_details, "order_number", "order_details"
    )
    with_lines = inserted.unionByName(without_payments.filter(~is_new))
    with_payments = extend_lists(
        with_lines, tables.payments, "customer_number", "payments", without_payments
    )
    parts = (unchanged, with_payments, changed.filter(~has_new_payer))
    orders.replace(
        section, union_all(part.drop("_is_new", "_has_new_payer") for part in parts)
    )


def _record_and_filter_changes(changes: DataFrame, orders: Collection) -> DataFrame:
    """Log the change IDs and drop changes superseded by a newer one for the same order.

    IDs are logged first and replayed changes pass the filter, so a failed merge is safe to retry.
    """
    if not orders.exists():
        raise FileNotFoundError(f"No collection is stored at {orders.path}.")
    ids = changes.select("order_number", "last_change_id")
    path = f"{orders.path}/{SEEN_CHANGES_PATH}"
    ids.write.mode("append").parquet(path)
    seen_by_order = (
        orders.spark.read.schema(ids.schema).parquet(path).groupBy("order_number")
    )
    max_ids = seen_by_order.agg(F.max("last_change_id").alias("last_change_id"))
    return materialize(
        changes.join(max_ids, ids.columns, "left_semi"), "current-changes"
    )


def _build_updated_documents(
    existing: DataFrame, upserts: DataFrame, orders: Collection
) -> DataFrame:
    """Build the documents for ``upserts``, resetting stale arrays to empty."""
    payer = col("customer_number")
    previous = existing.select(
        *columns_except(existing, *ORDER_COLUMNS), payer.alias("_payer")
    )
    updates = skew_join(
        previous, upserts, "order_number", keys_from=existing
    ).withColumns(
        {
            "_is_new": lit(False),
            "_has_new_payer": null_safe_not_equal(payer, col("_payer")),
        }
    )
    inserts = with_new_ids(
        anti_join(upserts, existing, "order_number", unique=True), orders
    )
    inserts = inserts.withColumns({"_is_new": lit(True), "_has_new_payer": lit(True)})

    def clear_array_if(flag_column: str, array_column: str) -> Column:
        return when(col(flag_column), array()).otherwise(col(array_column))

    array_columns = {
        "order_details": clear_array_if("_is_new", "order_details"),
        "payments": clear_array_if("_has_new_payer", "payments"),
    }
    return (
        updates.drop("_payer")
        .unionByName(inserts, allowMissingColumns=True)
        .withColumns(array_columns)
    )
