"""Product margin ranking shared by the relational and document reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from salesnest.functions.money import money_mean

TOP_PRODUCTS = 10


def top_products_by_mean_margin(
    lines: DataFrame, products: DataFrame, limit: int, metric_name: str
) -> DataFrame:
    """Return the top ``limit`` sold products by mean unit margin, weighting order lines equally.

    Prices are aggregated before joining to product costs, so the join has one row per product.
    Null margins rank last, and ties are broken by ascending product code.
    """
    price_totals = lines.groupBy("product_code").agg(
        F.sum("price_each").alias("price_total"),
        count("price_each").alias("priced_lines"),
    )
    margin_total = col("price_total") - col("buy_price") * col("priced_lines")
    return (
        products.select("product_code", "product_name", "buy_price")
        .join(price_totals, "product_code")
        .select(
            "product_code",
            "product_name",
            money_mean(margin_total, col("priced_lines")).alias(metric_name),
        )
        .orderBy(desc(metric_name), "product_code")
        .limit(limit)
    )
