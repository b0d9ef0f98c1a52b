"""Recipes for selecting columns and nested fields, and for filtering rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count_if

from salesnest.functions import orders as figures
from salesnest.functions.nulls import null_safe_not_equal
from salesnest.model import SalesDocuments, SalesTables
from salesnest.operators.skew import skew_join
from salesnest.reports.document import FEATURED_PRODUCT_LINES


def cost_list(spark: SparkSession, folder: str) -> DataFrame:
    """Select each product's code, name and cost, using shorter column aliases."""
    return SalesTables.in_folder(spark, folder).products.select(
        col("product_code").alias("code"),
        col("product_name").alias("name"),
        col("buy_price").alias("cost"),
    )


def order_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Select the order number, buyer and computed order value from each order document."""
    return SalesDocuments.in_folder(spark, folder).orders.select(
        "order_number", col("customer_number").alias("buyer"), figures.order_value()
    )


def products_without_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return products without the description column, as they would be embedded."""
    return SalesTables.in_folder(spark, folder).products.drop("product_description")


def employee_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Select the city and country of each employee's office, or nulls if there is no office."""
    employees = SalesDocuments.in_folder(spark, folder).employees
    return employees.select("employee_number", "office.city", "office.country")


def order_product_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract an array of product codes from each order document, one per order line."""
    orders = SalesDocuments.in_folder(spark, folder).orders
    return orders.select(
        "document_id", col("order_details.product_code").alias("product_codes")
    )


def unshipped_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with a null shipped date."""
    orders = SalesTables.in_folder(spark, folder).customer_orders
    return orders.filter(col("shipped_date").isNull())


def held_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose status is exactly ``held``."""
    return SalesTables.in_folder(spark, folder).customer_orders.filter(
        col("status") == "held"
    )


def late_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders shipped after their required date."""
    orders = SalesTables.in_folder(spark, folder).customer_orders
    return orders.filter(col("shipped_date") > col("required_date"))


def featured_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products in the featured product lines."""
    products = SalesTables.in_folder(spark, folder).products
    return products.filter(col("product_line").isin(*FEATURED_PRODUCT_LINES))


def documents_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return order documents with an empty ``order_details`` array. Null arrays do not match."""
    orders = SalesDocuments.in_folder(spark, folder).orders
    return orders.filter(array_size("order_details") == 0).select(
        "document_id", "order_number"
    )


def mostly_late_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer numbers with more late shipments than on-time shipments."""
    is_late = col("shipped_date") > col("required_date")
    return (
        SalesTables.in_folder(spark, folder)
        .customer_orders.groupBy("customer_number")
        .agg(count_if(is_late).alias("late"), count_if(~is_late).alias("punctual"))
        .filter(col("late") > col("punctual"))
    )


def customers_served_from_abroad(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers whose country differs from their sales rep's, where neither is null."""
    return _rep_countries(spark, folder).filter(col("country") != col("rep_country"))


def customers_not_served_at_home(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers whose country differs from their sales rep's in a null-safe comparison."""
    return _rep_countries(spark, folder).filter(
        null_safe_not_equal(col("country"), col("rep_country"))
    )


def _rep_countries(spark: SparkSession, folder: str) -> DataFrame:
    documents = SalesDocuments.in_folder(spark, folder)
    join_key = "sales_rep_employee_number"
    reps = documents.employees.select("employee_number", "office.country").toDF(
        join_key, "rep_country"
    )
    customers = documents.customers.select("customer_number", "country", join_key)
    return skew_join(customers, reps, join_key).drop(join_key)
