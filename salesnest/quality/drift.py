"""Detect inconsistent copies of data that the flat tables' key constraints would have prevented."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, struct, when

from salesnest.documents.flattening import flatten_payments
from salesnest.functions.arrays import list_length
from salesnest.functions.nulls import null_safe_not_equal
from salesnest.functions.orders import compute_document_totals
from salesnest.sources.schemas import ORDER_COLUMNS


def order_number_conflicts(
    customer_orders: DataFrame, order_docs: DataFrame
) -> DataFrame:
    """Return order numbers that an append would duplicate, with any conflicting columns.

    ``differing_columns`` compares the flat row with the order's latest document. If it is empty,
    the order is an exact duplicate; otherwise the conflict must be resolved manually.
    """
    latest_documents = order_docs.groupBy("order_number").agg(
        count("*").alias("document_count"),
        F.max(struct("document_id", *ORDER_COLUMNS)).alias("last"),
    )
    column_diffs = [
        when(null_safe_not_equal(col(name), col("last")[name]), name)
        for name in ORDER_COLUMNS
    ]
    return customer_orders.join(latest_documents, "order_number").select(
        "order_number",
        "document_count",
        "last.document_id",
        array_compact(array(*column_diffs)).alias("differing_columns"),
    )


def stale_payment_copies(order_docs: DataFrame) -> DataFrame:
    """Return customers with documents that are missing payments found in their other documents.

    ``missing_copies`` is the number of array elements needed to backfill all stale documents.
    """
    known_payment_counts = (
        flatten_payments(order_docs).groupBy("customer_number").count()
    )
    embedded_count = list_length(array_compact("payments"))
    missing_count = col("known_payments") - col("held")
    return (
        compute_document_totals(order_docs, held=embedded_count)
        .groupBy("customer_number", "held")
        .agg(count("*").alias("documents"))
        .join(
            known_payment_counts.toDF("customer_number", "known_payments"),
            "customer_number",
        )
        .groupBy("customer_number", "known_payments")
        .agg(
            F.sum("documents").alias("document_count"),
            F.sum(when(missing_count > 0, col("documents"))).alias("stale_documents"),
            F.sum(missing_count * col("documents")).alias("missing_copies"),
        )
        .filter(col("missing_copies") > 0)
    )
