"""Entry points that run each streaming job by replaying a folder of Parquet tables through it.

Each query writes its result to a new directory under ``spark.checkpoint.dir`` and reads it back.
"""

from pyspark.sql import DataFrame, SparkSession

from salesnest.functions.orders import compute_document_totals
from salesnest.sources.partitioning import choose_key_partitioning
from salesnest.sources.schemas import SCHEMAS
from salesnest.sources.store import Store
from salesnest.streaming import jobs
from salesnest.streaming.documents import build_empty_order_documents
from salesnest.streaming.replay import replay


def stream_migrate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate streamed orders to stored documents and return the totals for each document."""
    target = Store.scratch(spark, "collections")
    replay(jobs.migrate_orders, Store(spark, folder), ["customer_orders"], target)
    order_cols = ("order_number", "customer_number", "order_date", "status")
    metric_cols = ("line_count", "payment_count", "line_value", "payment_amount")
    return compute_document_totals(target.read("orders")).select(
        *order_cols, *metric_cols
    )


def stream_embed_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write orders without lines, embed the late-arriving lines, and return per-order totals."""
    source = Store(spark, folder)
    target = Store.scratch(spark, "collections")
    orders = target.collection("orders")
    empty_docs = build_empty_order_documents(
        source.read("customer_orders"), SCHEMAS["order_details"]
    )
    orders.write(
        empty_docs,
        partitioning=choose_key_partitioning(
            source.read("order_details"), "order_number"
        ),
    )
    replay(jobs.embed_lines, source, ["order_details"], target)
    metric_cols = ("line_count", "total_quantity", "line_value")
    return compute_document_totals(orders.read()).select("order_number", *metric_cols)


def stream_upsert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest state of every order in the change feed."""
    target = Store.scratch(spark, "collections")
    replay(jobs.order_states, Store(spark, folder), ["order_changes"], target)
    return target.read("order_states")


def stream_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count, quantity and distinct customers per product from streamed documents."""
    target = Store.scratch(spark, "live-reports")
    replay(jobs.product_sales, Store(spark, folder), ["order_docs"], target)
    return target.read("product_sales")


def stream_sales_at_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for each streamed order line that is priced below cost."""
    target = Store.scratch(spark, "live-reports")
    replay(jobs.loss_alerts, Store(spark, folder), ["order_details"], target)
    return target.read("loss_alerts")


def stream_customer_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's balance, computed from streamed order lines and payments."""
    target = Store.scratch(spark, "live-reports")
    replay(jobs.balances, Store(spark, folder), ["order_details", "payments"], target)
    return target.read("balances")


def stream_daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return change counts and arrival delays per day and change kind from the change feed."""
    target = Store.scratch(spark, "live-reports")
    replay(jobs.daily_changes, Store(spark, folder), ["order_changes"], target)
    return target.read("daily_changes")
