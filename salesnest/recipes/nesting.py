"""Recipes for nesting rows into documents and flattening documents into rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, struct

from salesnest.model import SalesDocuments, SalesTables
from salesnest.operators.crosstab import with_placeholder_rows
from salesnest.operators.nesting import embed_many, embed_one, first_per_key, unwind
from salesnest.reports.document import PLACEHOLDER_COUNTRY


def customer_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Wrap all columns of each customer row in a single struct."""
    customers = SalesTables.in_folder(spark, folder).customers
    return customers.select("customer_number", struct("*").alias("document"))


def offices_with_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Embed an array of headcounts by job title in each office."""
    tables = SalesTables.in_folder(spark, folder)
    headcounts = tables.employees.groupBy("office_code", "job_title").agg(
        count("*").alias("staff")
    )
    return embed_many(tables.offices, headcounts, "office_code", "headcount")


def customers_with_first_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Embed each customer's earliest dated payment as a struct, or null if there is none."""
    tables = SalesTables.in_folder(spark, folder)
    payments = tables.payments.select("customer_number", "payment_date", "amount")
    first_payments = first_per_key(
        payments.dropna(subset="payment_date"), "customer_number"
    )
    customers = tables.customers.select("customer_number", "customer_name")
    return embed_one(customers, first_payments, "customer_number", "first_payment")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Explode embedded order lines into rows, dropping documents without lines."""
    orders = SalesDocuments.in_folder(spark, folder).orders
    return unwind(orders, "order_details", "line").select("document_id", "line.*")


def document_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Explode embedded payments into rows; documents without payments yield one row of nulls."""
    orders = SalesDocuments.in_folder(spark, folder).orders
    return unwind(orders, "payments", "payment", keep_empty=True).select(
        "document_id", "payment.*"
    )


def rep_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers per sales rep and country, adding a zero-count placeholder row per rep."""
    rep_key = "sales_rep_employee_number"
    customers = SalesTables.in_folder(spark, folder).customers
    customer_counts = customers.groupBy(rep_key, "country").agg(
        count("*").alias("customer_count")
    )
    return with_placeholder_rows(
        customer_counts, rep_key, "country", "customer_count", PLACEHOLDER_COUNTRY
    )
