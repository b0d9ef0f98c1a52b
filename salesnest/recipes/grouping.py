"""Grouping and aggregation recipes. Arrays are collected after aggregation to keep them small."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, first, struct, trunc, when

from salesnest.functions.money import money_mean, money_total
from salesnest.functions.orders import order_month
from salesnest.model import SalesDocuments, SalesTables
from salesnest.operators.nesting import collect_sorted_list
from salesnest.reports import facts


def orders_per_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per status, treating null as its own group."""
    orders = SalesTables.in_folder(spark, folder).customer_orders
    return orders.groupBy("status").agg(count("*").alias("order_count"))


def customers_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers per country and city."""
    customers = SalesTables.in_folder(spark, folder).customers
    return customers.groupBy("country", "city").agg(count("*").alias("customer_count"))


def distinct_order_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct (order number, product code) pairs."""
    lines = SalesTables.in_folder(spark, folder).order_details
    return lines.select("order_number", "product_code").distinct()


def quantity_per_product_code(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the quantity ordered per product code, returning null if all quantities are null."""
    lines = SalesTables.in_folder(spark, folder).order_details
    return lines.groupBy("product_code").agg(
        F.sum("quantity_ordered").alias("quantity")
    )


def refunds_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Sum refunds per customer number in the payments table, returning 0 if there are none."""
    payments = SalesTables.in_folder(spark, folder).payments
    refund = when(col("amount") < 0, -col("amount"))
    return payments.groupBy("customer_number").agg(
        money_total(refund).alias("refunded")
    )


def documents_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored documents per order number."""
    orders = SalesDocuments.in_folder(spark, folder).orders
    return orders.groupBy("order_number").agg(count("*").alias("document_count"))


def monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct customers and order dates per month."""
    orders = SalesTables.in_folder(spark, folder).customer_orders
    return orders.groupBy(order_month()).agg(
        count_distinct("customer_number").alias("customer_count"),
        count_distinct("order_date").alias("trading_days"),
    )


def monthly_customers_kept_waiting(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct customers with a late shipment per order month."""
    orders = SalesTables.in_folder(spark, folder).customer_orders
    late_order_customer = when(
        col("shipped_date") > col("required_date"), col("customer_number")
    )
    return orders.groupBy(order_month()).agg(
        count_distinct(late_order_customer).alias("customer_count")
    )


def mean_sale_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unweighted, unrounded mean price per product code, ignoring null prices."""
    lines = SalesTables.in_folder(spark, folder).order_details
    mean_price = money_mean(F.sum("price_each"), count("price_each"))
    return lines.groupBy("product_code").agg(mean_price.alias("mean_price"))


def staff_per_embedded_office(spark: SparkSession, folder: str) -> DataFrame:
    """Count employees per office, taking the city from an arbitrary document in each group."""
    employees = SalesDocuments.in_folder(spark, folder).employees
    return employees.groupBy("office.office_code").agg(
        first("office.city").alias("city"), count("*").alias("staff")
    )


def statuses_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Collect the distinct order statuses per customer number."""
    orders = SalesTables.in_folder(spark, folder).customer_orders
    statuses = orders.select("customer_number", "status").distinct()
    return statuses.groupBy("customer_number").agg(
        collect_sorted_list("status").alias("statuses")
    )


def monthly_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Collect an array of monthly payment totals per customer number."""
    return (
        SalesTables.in_folder(spark, folder)
        .payments.groupBy(
            "customer_number", trunc("payment_date", "month").alias("month")
        )
        .agg(F.sum("amount").alias("paid"))
        .groupBy("customer_number")
        .agg(collect_sorted_list(struct("month", "paid")).alias("months"))
    )


def customers_by_order_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequency distribution of order counts per customer number."""
    order_counts = facts.orders_per_customer(SalesTables.in_folder(spark, folder))
    return order_counts.groupBy("order_count").agg(count("*").alias("customer_count"))


def orders_by_status_and_country(spark: SparkSession, folder: str) -> DataFrame:
    """Count known customers' orders by status and country, with one row per observed pair."""
    tables = SalesTables.in_folder(spark, folder)
    orders = tables.customer_orders.select("customer_number", "status")
    return (
        facts.with_customer(orders, tables, ["country"])
        .groupBy("status", "country")
        .agg(count("*").alias("order_count"))
    )
