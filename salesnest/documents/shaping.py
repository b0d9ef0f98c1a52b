"""Filter, total and reshape order documents using narrow transformations (no shuffle)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    struct,
    transform,
)

from salesnest.functions import orders as figures
from salesnest.functions.arrays import list_length
from salesnest.functions.money import TOTAL_TYPE, line_value

PROBLEM_STATUSES = ("held", "disputed")


def find_orders(
    orders: DataFrame,
    statuses: Sequence[str] = PROBLEM_STATUSES,
    payment_count: int = 0,
) -> DataFrame:
    """Return the documents with one of ``statuses`` and exactly ``payment_count`` payments.

    A null array has a null size, so it matches no count, not even 0.
    """
    return orders.filter(
        col("status").isin(list(statuses))
        & (array_size("payments.amount") == payment_count)
    ).select(
        "document_id",
        "order_number",
        "customer_number",
        "order_date",
        "status",
        array_size("order_details.quantity_ordered").cast("long").alias("line_count"),
    )


def compute_order_totals(orders: DataFrame) -> DataFrame:
    """Compute counts and sums per document, aggregating lines and payments independently."""
    product_codes = array_distinct(array_compact("order_details.product_code"))
    return orders.select(
        "document_id",
        "order_number",
        figures.line_count(),
        figures.payment_count(),
        list_length(product_codes).alias("product_count"),
        figures.total_quantity(),
        figures.order_value(),
        figures.payment_amount(),
    )


def build_billing_view(orders: DataFrame) -> DataFrame:
    """Project each document to its dates, line values and payment amounts."""

    def build_priced_line(line: Column) -> Column:
        return struct(
            line["product_code"].alias("product_code"),
            line_value(line).cast(TOTAL_TYPE).alias("line_value"),
        )

    dates = struct(
        col("order_date").alias("ordered"),
        col("required_date").alias("required"),
        col("shipped_date").alias("shipped"),
    )
    return orders.select(
        "document_id",
        "order_number",
        dates.alias("dates"),
        transform("order_details", build_priced_line).alias("priced_lines"),
        col("payments.amount").alias("payment_amounts"),
    )


def filter_payments_since_order(orders: DataFrame) -> DataFrame:
    """Keep each document's payments made on or after the order date; null dates never match."""
    filtered_payments = F.filter(
        "payments", lambda payment: payment["payment_date"] >= col("order_date")
    )
    return orders.withColumn("kept", filtered_payments).select(
        "document_id",
        "order_number",
        "order_date",
        col("kept").alias("payments"),
        (list_length("payments") - list_length("kept")).alias("removed_count"),
    )
