"""Shared aggregates for the reports on the flat tables.

Each child table is pre-aggregated to one row per parent before it is joined. This avoids join
fan-out, and partial aggregation reduces a hot order, customer or sales rep key to one row per task
before the shuffle.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from salesnest.functions.money import line_value, money_or_zero, money_total
from salesnest.model import SalesTables
from salesnest.operators.skew import skew_join
from salesnest.plans.sizing import in_bounded_tasks

FACT_COUNTS = ("order_count", "empty_order_count", "line_count", "payment_count")
VALUE_COLUMNS = ("quantity_ordered", "price_each")


def lines_per_order(tables: SalesTables) -> DataFrame:
    """Return ``line_count`` and ``purchased`` (null if all line values are null) per order."""
    return tables.order_details.groupBy("order_number").agg(
        count("*").alias("line_count"), F.sum(line_value()).alias("purchased")
    )


def orders_per_customer(tables: SalesTables) -> DataFrame:
    """Return ``order_count`` per customer."""
    return tables.customer_orders.groupBy("customer_number").agg(
        count("*").alias("order_count")
    )


def payments_per_customer(tables: SalesTables) -> DataFrame:
    """Return ``payment_count`` and ``paid`` (null if all amounts are null) per customer."""
    return tables.payments.groupBy("customer_number").agg(
        count("*").alias("payment_count"), F.sum("amount").alias("paid")
    )


def purchases_per_customer(tables: SalesTables) -> DataFrame:
    """Count orders, empty orders and order lines, and sum ``purchased``, per customer."""
    return (
        tables.customer_orders.select("order_number", "customer_number")
        .join(lines_per_order(tables), "order_number", "left")
        .groupBy("customer_number")
        .agg(
            count("*").alias("order_count"),
            count_if(col("line_count").isNull()).alias("empty_order_count"),
            F.sum("line_count").alias("line_count"),
            F.sum("purchased").alias("purchased"),
        )
    )


def customer_facts(
    tables: SalesTables,
    customer_columns: Sequence[str] = ("country", "sales_rep_employee_number"),
) -> DataFrame:
    """Return one row of order and payment metrics per customer, without double counting."""
    return (
        tables.customers.select("customer_number", *customer_columns)
        .join(purchases_per_customer(tables), "customer_number", "left")
        .join(payments_per_customer(tables), "customer_number", "left")
        .fillna(0, FACT_COUNTS)
        .select(
            "customer_number",
            *customer_columns,
            *FACT_COUNTS,
            money_or_zero("purchased").alias("purchased"),
            money_or_zero("paid").alias("paid"),
        )
    )


def lines_with_product(
    tables: SalesTables, line_columns: Sequence[str], product_columns: Sequence[str]
) -> DataFrame:
    """Inner join order lines to products and select the given columns from each table."""
    non_key_columns = [name for name in line_columns if name != "product_code"]
    lines = tables.order_details.select("product_code", *non_key_columns)
    products = tables.products.select("product_code", *product_columns)
    matched_lines = skew_join(
        lines, products, "product_code", keys_from=tables.order_details
    )
    return matched_lines.select(*line_columns, *product_columns)


def with_order(
    df: DataFrame,
    tables: SalesTables,
    columns: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join order columns onto a DataFrame derived from the order lines."""
    orders = tables.customer_orders.select("order_number", *columns)
    return skew_join(df, orders, "order_number", how, keys_from=tables.order_details)


def with_customer(
    df: DataFrame,
    tables: SalesTables,
    columns: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join customer columns onto a DataFrame derived from the orders."""
    customers = tables.customers.select("customer_number", *columns)
    return skew_join(
        df, customers, "customer_number", how, keys_from=tables.customer_orders
    )


@lru_cache(maxsize=1)
def customer_product_lines(tables: SalesTables) -> DataFrame:
    """Return distinct ``order_count`` and total ``line_count`` per customer and product line.

    Lines with no matching order get a null customer number and are excluded from ``order_count``.
    Grouping by order directly after joining on it avoids an extra shuffle. Building the query plan
    may sample the order lines, so the plan is cached for reports on the same tables.
    """
    lines = lines_with_product(tables, ["order_number"], ["product_line"])
    order_line_counts = (
        with_order(
            lines, tables, ["customer_number", lit(True).alias("is_known")], "left"
        )
        .groupBy("order_number", "customer_number", "is_known", "product_line")
        .count()
    )
    group_keys = ["customer_number", "product_line"]
    return (
        in_bounded_tasks(order_line_counts, group_keys)
        .groupBy(*group_keys)
        .agg(count("is_known").alias("order_count"), F.sum("count").alias("line_count"))
    )


def spending_by_product_line(tables: SalesTables) -> DataFrame:
    """Sum positive order line values as ``purchased`` per matched customer and product line."""
    filtered_tables = tables.replacing(
        order_details=tables.order_details.filter(line_value() > 0)
    )
    lines = lines_with_product(
        filtered_tables, ["order_number", *VALUE_COLUMNS], ["product_line"]
    )
    return (
        with_order(lines, filtered_tables, ["customer_number"])
        .groupBy("customer_number", "product_line")
        .agg(money_total(line_value()).alias("purchased"))
        .join(tables.customers.select("customer_number", "country"), "customer_number")
    )
