"""Sorting recipes. Nulls sort first in ascending order and last in descending order.

Tie-breaker columns make the order deterministic and let a skewed sort key span several partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from salesnest.model import SalesTables
from salesnest.reports.margins import TOP_PRODUCTS


def customers_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers sorted by name."""
    customers = SalesTables.in_folder(spark, folder).customers
    columns = ["customer_name", "customer_number"]
    return customers.select(columns).orderBy(columns)


def catalogue_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Return products sorted by product line, then by name."""
    columns = ["product_line", "product_name", "product_code"]
    return (
        SalesTables.in_folder(spark, folder).products.select(columns).orderBy(columns)
    )


def customers_by_credit_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers sorted by credit limit in descending order."""
    return (
        SalesTables.in_folder(spark, folder)
        .customers.select("customer_number", "credit_limit")
        .orderBy(desc("credit_limit"), "customer_number")
    )


def best_sellers(
    spark: SparkSession, folder: str, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``limit`` product codes by total quantity ordered."""
    return (
        SalesTables.in_folder(spark, folder)
        .order_details.dropna(subset="product_code")
        .groupBy("product_code")
        .agg(F.sum("quantity_ordered").alias("quantity"))
        .orderBy(desc("quantity"), "product_code")
        .limit(limit)
    )
