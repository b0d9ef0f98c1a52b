"""Market basket analysis of co-purchased products."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from salesnest.model import SalesTables
from salesnest.operators.cooccurrence import find_frequent_pairs
from salesnest.reports.facts import lines_with_product

MIN_SHARED_ORDERS = 3


def get_co_purchased_product_pairs(
    tables: SalesTables, min_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders of any size.

    ``lift`` is the ratio of observed co-occurrences to the number expected under independence.
    """
    lines = tables.order_details.select("order_number", "product_code").dropna()
    known_items = tables.products.select(col("product_code").alias("item"))
    pairs = find_frequent_pairs(
        lines.toDF("basket", "item"), min_orders, items=known_items
    )
    pairs = pairs.toDF(
        "product_a", "product_b", "shared_orders", "orders_a", "orders_b"
    )
    matched_lines = lines_with_product(tables, ["order_number"], [])
    total_orders = matched_lines.agg(
        count_distinct("order_number").cast("double")
    ).scalar()
    support_product = col("orders_a").cast("double") * col("orders_b")
    lift = col("shared_orders") * total_orders / support_product
    return pairs.withColumn("lift", lift)
