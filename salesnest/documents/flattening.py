"""Flatten order documents back into relational tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, inline, lit, sequence

from salesnest.functions.names import columns_except
from salesnest.functions.orders import ARRAY_COLUMNS
from salesnest.operators.nesting import unwind
from salesnest.sources.store import Store


def flat_orders(orders: DataFrame) -> DataFrame:
    """Return one row per document, without its array columns."""
    return orders.drop(*ARRAY_COLUMNS)


def flatten_lines(orders: DataFrame, *order_columns: str) -> DataFrame:
    """Explode embedded order lines into rows, with the parent's ``order_columns`` first."""
    return orders.select(*order_columns, inline("order_details"))


def flatten_payments(orders: DataFrame, id_column: str = "document_id") -> DataFrame:
    """Extract each customer's payments, deduplicating the copies embedded in every order.

    A customer's documents may be inconsistent, and identical payments can be legitimate. Each
    payment's row count is therefore its maximum number of occurrences in any single document.
    """
    payments = (
        unwind(
            orders.select(id_column, "customer_number", "payments"),
            "payments",
            "payment",
        )
        .filter(col("customer_number").isNotNull() & col("payment").isNotNull())
        .select(id_column, "customer_number", "payment.*")
    )
    payment_columns = columns_except(payments, id_column)
    return (
        payments.groupBy(id_column, *payment_columns)
        .agg(count("*").alias("_times"))
        .groupBy(*payment_columns)
        .agg(F.max("_times").alias("_times"))
        .withColumn("_copy", explode(sequence(lit(1), "_times")))
        .select(*payment_columns)
    )


def flatten_orders(orders: DataFrame, target: Store) -> dict[str, DataFrame]:
    """Write the ``orders``, ``lines`` and ``payments`` tables and return the stored DataFrames."""
    return target.write_all(
        {
            "orders": flat_orders(orders),
            "lines": flatten_lines(orders, "document_id", "order_number"),
            "payments": flatten_payments(orders),
        }
    )
