"""Allocate payments, which reference only a customer, to the orders they settle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, col, greatest, least, lit

from salesnest.functions.money import TOTAL_TYPE
from salesnest.model import SalesTables
from salesnest.operators.ordering import with_running_total
from salesnest.operators.skew import skew_join
from salesnest.reports.facts import lines_per_order, payments_per_customer


def allocate_payments(tables: SalesTables) -> DataFrame:
    """Allocate each customer's payments to their orders (FIFO) and compute outstanding amounts.

    The credit available to an order is the total paid minus the amount due on all earlier orders.
    This replaces a sequential loop with a running total that can be split across tasks for
    customers with many orders.
    """
    orders = tables.customer_orders.select(
        "order_number", "customer_number", "order_date"
    )
    charges = orders.join(lines_per_order(tables), "order_number", "left").select(
        *orders.columns, _clamp_to_zero(col("purchased")).alias("amount_due")
    )
    fifo_order = [asc_nulls_last("order_date"), asc("order_number")]
    due = col("amount_due")
    charges = with_running_total(
        charges, ["customer_number"], fifo_order, due, "due_so_far", orders
    )
    remaining_credit = _clamp_to_zero(col("paid") - (col("due_so_far") - due))
    return (
        skew_join(
            charges, payments_per_customer(tables), "customer_number", "left", orders
        )
        .select(
            *orders.columns, due, least(due, remaining_credit).alias("amount_covered")
        )
        .withColumn("amount_open", due - col("amount_covered"))
    )


def _clamp_to_zero(amount: Column) -> Column:
    """Return the amount, or 0 if it is negative or null."""
    return greatest(amount, lit(0)).cast(TOTAL_TYPE)
