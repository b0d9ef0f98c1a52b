"""Corrected financial reports that count each order line and payment exactly once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from salesnest.functions.money import money_total
from salesnest.functions.nulls import sum_or_zero
from salesnest.model import SalesTables
from salesnest.reports.facts import (
    customer_facts,
    payments_per_customer,
    spending_by_product_line,
)


def employee_sales(tables: SalesTables) -> DataFrame:
    """Return customer count, order count, order value and total payments per employee."""
    employee_columns = ["employee_number", "first_name", "last_name"]
    return (
        tables.employees.select(*employee_columns)
        .join(_totals_per_rep(tables), "employee_number", "left")
        .groupBy(*employee_columns)
        .agg(*_total_aggregates())
    )


def office_sales(tables: SalesTables) -> DataFrame:
    """Roll up employee metrics by office, adding the value sold to customers in other countries."""
    office_country_totals = (
        _totals_per_rep(tables, "country")
        .join(
            tables.employees.select("employee_number", "office_code"), "employee_number"
        )
        .groupBy("office_code", col("country").alias("customer_country"))
        .agg(*_total_aggregates())
    )
    foreign_purchases = when(
        col("country") != col("customer_country"), col("purchased")
    )
    return (
        tables.offices.select("office_code", "city", "country")
        .join(office_country_totals, "office_code", "left")
        .groupBy("office_code", "city", "country")
        .agg(
            *_total_aggregates(),
            money_total(foreign_purchases).alias("purchased_abroad")
        )
    )


def country_sales(tables: SalesTables) -> DataFrame:
    """Aggregate customers, orders, order value, payments and outstanding balance by country."""
    return (
        _customer_facts_with_count(tables, "country")
        .groupBy("country")
        .agg(*_total_aggregates())
        .withColumn("outstanding", col("purchased") - col("paid"))
    )


def overpaying_customers(tables: SalesTables) -> DataFrame:
    """Return customers whose payments exceed their purchases, with the overpaid amount."""
    return (
        customer_facts(tables, ["customer_name"])
        .filter(col("paid") > col("purchased"))
        .select("customer_number", "customer_name", "paid", "purchased")
        .withColumn("overpaid", col("paid") - col("purchased"))
    )


def line_country_paid(tables: SalesTables) -> DataFrame:
    """Allocate payments by product line and country in proportion to each customer's purchases.

    The window runs over pre-aggregated spending, with one row per customer and product line.
    """
    customer_total = F.sum("purchased").over(Window.partitionBy("customer_number"))
    purchase_share = col("purchased").cast("double") / customer_total.cast("double")
    return (
        spending_by_product_line(tables)
        .join(payments_per_customer(tables), "customer_number", "left")
        .withColumn("paid_share", col("paid") * purchase_share)
        .groupBy("product_line", "country")
        .agg(
            money_total("purchased").alias("purchased"),
            sum_or_zero("paid_share").alias("paid_share"),
        )
    )


def _customer_facts_with_count(
    tables: SalesTables, *customer_columns: str
) -> DataFrame:
    return customer_facts(tables, customer_columns).withColumn("customer_count", lit(1))


def _totals_per_rep(tables: SalesTables, *customer_columns: str) -> DataFrame:
    return (
        _customer_facts_with_count(
            tables, "sales_rep_employee_number", *customer_columns
        )
        .groupBy(
            col("sales_rep_employee_number").alias("employee_number"), *customer_columns
        )
        .agg(*_total_aggregates())
    )


def _total_aggregates() -> list[Column]:
    """Return sums of the four metrics, preserving column names so they can be re-aggregated."""
    return [
        sum_or_zero("customer_count").alias("customer_count"),
        sum_or_zero("order_count").alias("order_count"),
        money_total("purchased").alias("purchased"),
        money_total("paid").alias("paid"),
    ]
