"""Recipes for reading tables and collections, running SQL, and writing documents."""

from pyspark.sql import DataFrame, SparkSession

from salesnest.analytics.extracts import run_sql
from salesnest.migration.embedding import to_documents
from salesnest.model import SalesDocuments, SalesTables
from salesnest.sources.store import Store


def all_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full order details table."""
    return SalesTables.in_folder(spark, folder).order_details


def all_order_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all order documents, including their embedded arrays."""
    return SalesDocuments.in_folder(spark, folder).orders


def yearly_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate payments by year using Spark SQL, where identifiers are case-insensitive."""
    query = """
        SELECT year(Payment_Date) AS year, count(*) AS payment_count, sum(Amount) AS paid
        FROM Payments
        GROUP BY 1
    """
    return run_sql(spark, SalesTables.in_folder(spark, folder), query)


def stored_employee_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Append employees with embedded offices to JSON Lines and read them back with Spark."""
    employee_docs = to_documents(SalesTables.in_folder(spark, folder)).employees
    collection = Store.scratch(spark, "collections", "json").collection("employees")
    collection.write(employee_docs, "append")
    return spark.read.json(collection.path, employee_docs.schema)
