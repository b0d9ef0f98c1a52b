"""Entry points for running the migration jobs on a folder of Parquet tables.

Jobs that write collections use a new folder under ``spark.checkpoint.dir`` and compute the
metrics they return from the written data.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from salesnest.functions.arrays import list_length
from salesnest.functions.money import money_total
from salesnest.functions.orders import compute_document_totals, order_month
from salesnest.migration import consolidation, embedding, full, incremental, resumable
from salesnest.model import SalesDocuments, SalesTables
from salesnest.plans.lineage import new_scratch_path
from salesnest.sources.collection import Batch, Collection
from salesnest.sources.schemas import ORDER_COLUMNS
from salesnest.sources.store import Store

NEW_PAYMENTS_START_DATE = date(2024, 1, 1)


def migrate_order_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order with an array of its lines."""
    tables = SalesTables.in_folder(spark, folder)
    return embedding.embed_order_lines(tables.customer_orders, tables.order_details)


def migrate_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order with an array of all its customer's payments."""
    tables = SalesTables.in_folder(spark, folder)
    return embedding.embed_payments(tables.customer_orders, tables.payments)


def migrate_employee_office(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee with their office as a sub-document."""
    tables = SalesTables.in_folder(spark, folder)
    return embedding.embed_office(tables.employees, tables.offices)


def migrate_order_line_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's sorted lines as numbered pages of at most 100 lines."""
    return embedding.paginate_order_lines(SalesTables.in_folder(spark, folder))


def migrate_all(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four collections and return a summary of each."""
    documents = full.migrate(
        SalesTables.in_folder(spark, folder), Store.scratch(spark, "collections")
    )
    return full.describe_collections(documents)


def migrate_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four collections and their ten reports, and return the control totals."""
    return full.migrate_and_report(
        SalesTables.in_folder(spark, folder),
        Store.scratch(spark, "collections"),
        Store.scratch(spark, "document-reports"),
    )


def migrate_from_text_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Dump orders, lines and payments to text, migrate the dump, and return per-order totals."""
    table_names = ("customer_orders", "order_details", "payments")
    dump = Store.scratch(spark, "dump", "dump")
    dump.write_all(SalesTables.in_folder(spark, folder).open(spark, table_names))
    dump_tables = SalesTables.of(**SalesTables.read(dump).open(spark, table_names))
    orders = _create_scratch_collection(spark)
    incremental.load_orders(dump_tables, orders)
    metric_columns = ("line_count", "payment_count", "line_value", "payment_amount")
    return compute_document_totals(orders.read()).select(
        "order_number", *ORDER_COLUMNS, *metric_columns
    )


def migrate_append_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Append the migrated orders to the existing documents and return counts per order number."""
    orders = _create_scratch_collection(spark)
    orders.write(Store(spark, folder).read("order_docs"))
    incremental.load_orders(SalesTables.in_folder(spark, folder), orders, "append")
    return (
        compute_document_totals(orders.read())
        .groupBy("order_number")
        .agg(*_count_aggregates())
    )


def migrate_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the monthly migration after one step, resume it, and return per-month totals."""
    tables = SalesTables.in_folder(spark, folder)
    orders = _create_scratch_collection(spark)
    resumable.migrate_by_month(tables, orders, max_steps=1)
    resumable.migrate_by_month(tables, orders)
    return (
        compute_document_totals(orders.read())
        .groupBy(order_month())
        .agg(*_count_aggregates(), money_total("line_value").alias("line_value"))
    )


def migrate_upsert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the orders, merge the change feed, and return totals for each remaining order."""
    tables = SalesTables.in_folder(spark, folder)
    orders = _create_scratch_collection(spark)
    incremental.load_orders(tables, orders)
    incremental.apply_changes(
        orders, Store(spark, folder).read("order_changes"), tables
    )
    return compute_document_totals(orders.read()).select(
        "order_number", *ORDER_COLUMNS, "line_count", "payment_count", "payment_amount"
    )


def migrate_refresh_payments(
    spark: SparkSession, folder: str, cutoff_date: date = NEW_PAYMENTS_START_DATE
) -> DataFrame:
    """Migrate orders with older payments, append the newer ones, and return per-order totals."""
    tables = SalesTables.in_folder(spark, folder)
    orders = _create_scratch_collection(spark)
    is_new = (col("payment_date") >= cutoff_date).eqNullSafe(True)
    old_payments = tables.payments.filter(~is_new)
    new_payments = tables.payments.filter(is_new)
    orders.write(embedding.embed_payments(tables.customer_orders, old_payments))
    incremental.add_payments(
        orders, new_payments, Batch(f"payments from {cutoff_date}")
    )
    added_count = list_length(
        F.filter(
            "payments.payment_date", lambda payment_date: payment_date >= cutoff_date
        )
    )
    return compute_document_totals(orders.read(), added_payments=added_count).select(
        "order_number",
        "customer_number",
        "payment_count",
        "added_payments",
        "payment_amount",
    )


def publish_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the collections as JSON Lines before and after a merge, and list the final output."""
    tables = SalesTables.in_folder(spark, folder)
    store = Store.scratch(spark, "collections")
    output_path, archive_path = (
        new_scratch_path(spark, label) for label in ("published", "unpublished")
    )
    # Compress the output, since JSON repeats every field name and each order's copy of the payments.
    target = Store(spark, output_path, "json", {"compression": "gzip"}, archive_path)
    full.publish(full.migrate(tables, store), target)
    changes = Store(spark, folder).read("order_changes")
    incremental.apply_changes(store.collection("orders"), changes, tables)
    current = SalesDocuments.read(store)
    full.publish(current, target, "overwrite")
    published = SalesDocuments(
        lambda name: spark.read.json(target.path(name), current[name].schema)
    )
    return full.list_documents(published)


def consolidate_order_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate orders across the existing documents, the JSON export and the flat tables.

    Writes one document per order and returns per-order totals.
    """
    source = Store(spark, folder)
    tables = SalesTables.in_folder(spark, folder)
    migrated = _create_scratch_collection(spark)
    incremental.load_orders(tables, migrated)
    incremental.apply_changes(migrated, source.read("order_changes"), tables)
    candidates = (source.read("order_docs"), source.read("order_json"), migrated.read())
    consolidated = consolidation.consolidate_orders(
        *candidates, Store.scratch(spark, "consolidated")
    )
    metric_columns = (
        "candidate_count",
        "line_count",
        "payment_count",
        "line_value",
        "payment_amount",
    )
    return compute_document_totals(consolidated).select(
        "order_number", *ORDER_COLUMNS, "source", *metric_columns
    )


def _create_scratch_collection(spark: SparkSession) -> Collection:
    return Store.scratch(spark, "collections").collection("orders")


def _count_aggregates() -> list[Column]:
    return [
        count("*").alias("document_count"),
        F.sum("line_count").alias("embedded_lines"),
        F.sum("payment_count").alias("embedded_payments"),
    ]
