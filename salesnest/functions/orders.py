"""Named per-order metrics computed from a document's embedded arrays.

Each metric references only the fields it needs (a single field for an array length), so a columnar
scan can prune the other nested columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import trunc, zip_with

from salesnest.functions.arrays import list_length, array_sum

ARRAY_COLUMNS = ("order_details", "payments")


def line_count() -> Column:
    """Return the number of lines, including nulls."""
    return list_length("order_details.quantity_ordered").alias("line_count")


def payment_count() -> Column:
    """Return the number of payments, including nulls."""
    return list_length("payments.amount").alias("payment_count")


def total_quantity() -> Column:
    """Return the total quantity ordered, net of returns."""
    return array_sum("order_details.quantity_ordered", result_type="long").alias(
        "total_quantity"
    )


def order_value() -> Column:
    """Return the sum of quantity times price over all lines, aliased as ``line_value``."""
    line_values = zip_with(
        "order_details.quantity_ordered",
        "order_details.price_each",
        lambda quantity, price: quantity * price,
    )
    return array_sum(line_values).alias("line_value")


def payment_amount() -> Column:
    """Return the sum of the embedded payment amounts."""
    return array_sum("payments.amount").alias("payment_amount")


def line_metrics() -> dict[str, Column]:
    """Return the metrics derived from ``order_details``, keyed by column name."""
    return {
        "line_count": line_count(),
        "total_quantity": total_quantity(),
        "line_value": order_value(),
    }


def payment_metrics() -> dict[str, Column]:
    """Return the metrics derived from ``payments``, keyed by column name."""
    return {"payment_count": payment_count(), "payment_amount": payment_amount()}


def compute_document_totals(orders: DataFrame, **extra_metrics: Column) -> DataFrame:
    """Replace each document's arrays with their metrics and any ``extra_metrics``."""
    metrics = {
        **(line_metrics() if "order_details" in orders.columns else {}),
        **(payment_metrics() if "payments" in orders.columns else {}),
        **extra_metrics,
    }
    return orders.withColumns(metrics).drop(*ARRAY_COLUMNS)


def order_month() -> Column:
    """Return the first day of the order's month, or null if the order has no date."""
    return trunc("order_date", "month").alias("order_month")
