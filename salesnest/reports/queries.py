"""Entry points for running the sales reports on a folder of Parquet tables.

Jobs that persist output write to a new folder under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from salesnest.model import SalesDocuments, SalesTables
from salesnest.reports import corrected, document, facts, relational, suites
from salesnest.sources.store import Store


def rel_customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Query the flat tables for customers with no orders."""
    return relational.customers_without_orders(SalesTables.in_folder(spark, folder))


def rel_employee_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Query the flat tables for customer count, order count and total payments per employee."""
    return relational.employee_sales(SalesTables.in_folder(spark, folder))


def rel_office_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Query the flat tables for customer, order, payment and foreign customer totals per office."""
    return relational.office_sales(SalesTables.in_folder(spark, folder))


def rel_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Query the flat tables for order count, quantity and distinct customer count per product."""
    return relational.product_sales(SalesTables.in_folder(spark, folder))


def rel_country_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Query the flat tables for order count, order value and payments per customer country."""
    return relational.country_sales(SalesTables.in_folder(spark, folder))


def rel_line_country_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Query the flat tables for order count by product line and customer country."""
    return relational.line_country_orders(SalesTables.in_folder(spark, folder))


def rel_line_country_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Query the flat tables for total payments by product line and customer country."""
    return relational.line_country_paid(SalesTables.in_folder(spark, folder))


def rel_top_margin_products(spark: SparkSession, folder: str) -> DataFrame:
    """Query the flat tables for the top ten products by mean unit margin."""
    return relational.top_margin_products(SalesTables.in_folder(spark, folder))


def rel_sales_at_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Query the flat tables for order lines priced below cost."""
    return relational.sales_at_loss(SalesTables.in_folder(spark, folder))


def rel_overpaying_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Query the flat tables for customers whose total payments exceed their total purchases."""
    return relational.overpaying_customers(SalesTables.in_folder(spark, folder))


def rel_report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ten relational reports and return their control totals."""
    tables = SalesTables.in_folder(spark, folder)
    return suites.run_relational_reports(
        tables, Store.scratch(spark, "relational-reports")
    )


def doc_customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Query the documents for customers with no orders."""
    return document.customers_without_orders(SalesDocuments.in_folder(spark, folder))


def doc_employee_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Query the documents for customer count, order count and total payments per employee."""
    # This report does not use the embedded office, so read the flat employees table directly.
    documents = SalesDocuments.read(Store(spark, folder), {"orders": "order_docs"})
    return document.employee_sales(documents)


def doc_office_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Query the documents for customer, order, payment and foreign customer totals per office."""
    return document.office_sales(SalesDocuments.in_folder(spark, folder))


def doc_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Query the documents for order count, quantity and distinct customer count per product."""
    return document.product_sales(SalesDocuments.in_folder(spark, folder))


def doc_country_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Query the documents for order count, order value and payments per customer country."""
    return document.country_sales(SalesDocuments.in_folder(spark, folder))


def doc_line_country_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Query the documents for order count by product line and customer country."""
    return document.line_country_orders(SalesDocuments.in_folder(spark, folder))


def doc_line_country_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Query the documents for total payments by product line and customer country."""
    return document.line_country_paid(SalesDocuments.in_folder(spark, folder))


def doc_top_margin_products(spark: SparkSession, folder: str) -> DataFrame:
    """Query the documents for the top ten products by mean unit margin."""
    return document.top_margin_products(SalesDocuments.in_folder(spark, folder))


def doc_sales_at_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Query the documents for order lines priced below cost."""
    return document.sales_at_loss(SalesDocuments.in_folder(spark, folder))


def doc_overpaying_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Query the documents for customers whose total payments exceed their total purchases."""
    return document.overpaying_customers(SalesDocuments.in_folder(spark, folder))


def doc_report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ten document reports and return their control totals."""
    documents = SalesDocuments.in_folder(spark, folder)
    return suites.run_document_reports(
        documents, Store.scratch(spark, "document-reports")
    )


def regroup_line_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return one document per product line, with total payments per country and a subtotal."""
    return document.product_line_summaries(SalesDocuments.in_folder(spark, folder))


def customer_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return order, order line, purchase and payment metrics per customer."""
    customer_metrics = facts.customer_facts(SalesTables.in_folder(spark, folder))
    return Store.scratch(spark, "facts").write("customer_facts", customer_metrics)


def true_employee_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return order value and payments per employee, without double counting."""
    return corrected.employee_sales(SalesTables.in_folder(spark, folder))


def true_office_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return order value, payments and foreign sales per office, without double counting."""
    return corrected.office_sales(SalesTables.in_folder(spark, folder))


def true_country_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return order value, payments and outstanding balance per country, without double counting."""
    return corrected.country_sales(SalesTables.in_folder(spark, folder))


def true_overpaying_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers whose payments exceed their purchases, without double counting."""
    return corrected.overpaying_customers(SalesTables.in_folder(spark, folder))


def true_line_country_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate payments by product line and country in proportion to each customer's purchases."""
    return corrected.line_country_paid(SalesTables.in_folder(spark, folder))
