"""Approximate distinct counts using HyperLogLog sketches, for when exact counts are too expensive.

Sketches are bounded in size and mergeable across tasks, so a hot product key costs no more to
shuffle than any other. Estimates are nearly exact at low cardinality and have about 1.6% relative
error at high cardinality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from salesnest.functions.orders import order_month
from salesnest.model import SalesTables
from salesnest.operators.grouping import summarise_by_code
from salesnest.operators.skew import skew_join
from salesnest.reports import facts

# 4,096 registers, which limits each sketch to about 4 kB.
HLL_LG_CONFIG_K = 12


def estimate_product_sales(tables: SalesTables) -> DataFrame:
    """Count order lines and estimate distinct orders and customers for every product."""
    lines = tables.order_details.select("order_number", "product_code")
    known_order = col("order_number").alias("known_order")
    sales = summarise_by_code(
        facts.with_order(lines, tables, [known_order, "customer_number"], "left"),
        "product_code",
        count("*").alias("line_count"),
        hll_sketch_estimate(_hll_sketch("known_order")).alias("approx_orders"),
        hll_sketch_estimate(_hll_sketch("customer_number")).alias("approx_customers"),
    )
    return (
        tables.products.select("product_code")
        .join(sales, "product_code", "left")
        .fillna(0)
    )


def build_monthly_line_country_summaries(tables: SalesTables) -> DataFrame:
    """Count order lines and build order and customer sketches by month, product line, country."""
    orders = tables.customer_orders.select(
        "order_number", "customer_number", order_month()
    )
    orders = facts.with_customer(orders, tables, ["country"])
    lines = facts.lines_with_product(tables, ["order_number"], ["product_line"])
    return (
        skew_join(lines, orders, "order_number", keys_from=tables.order_details)
        .groupBy("order_month", "product_line", "country")
        .agg(
            count("*").alias("line_count"),
            _hll_sketch("order_number").alias("order_sketch"),
            _hll_sketch("customer_number").alias("customer_sketch"),
        )
    )


def merge_line_country_summaries(summaries: DataFrame) -> DataFrame:
    """Merge all months in ``summaries`` into one crosstab, counting repeat customers once."""
    return summaries.groupBy("product_line", "country").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("order_sketch")).alias("approx_orders"),
        hll_sketch_estimate(hll_union_agg("customer_sketch")).alias("approx_customers"),
    )


def _hll_sketch(column: str) -> Column:
    return hll_sketch_agg(column, HLL_LG_CONFIG_K)
