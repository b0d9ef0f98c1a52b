"""Entry points for running the document jobs on a folder of Parquet tables.

Jobs that write output use a new folder under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from salesnest.documents import (
    flattening,
    json_census,
    json_load,
    lookups,
    repair,
    shaping,
)
from salesnest.model import SalesDocuments, SalesTables
from salesnest.sources.schemas import SCHEMAS
from salesnest.sources.store import Store


def match_order_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Return held or disputed order documents that have no payments."""
    return shaping.find_orders(_orders(spark, folder))


def order_doc_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order document's totals from its embedded arrays."""
    return shaping.compute_order_totals(_orders(spark, folder))


def reshape_order_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Project each order document to its dates, line values and payment amounts."""
    return shaping.build_billing_view(_orders(spark, folder))


def filter_embedded_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Filter each order document's payments to those made on or after the order date."""
    return shaping.filter_payments_since_order(_orders(spark, folder))


def lookup_rep_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee with an array of the customers they serve."""
    tables = SalesTables.in_folder(spark, folder)
    return lookups.collect_rep_customers(tables.employees, tables.customers)


def lookup_rep_customer_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rep's sorted customers in numbered pages of at most 100."""
    tables = SalesTables.in_folder(spark, folder)
    return lookups.paginate_rep_customers(tables.employees, tables.customers)


def lookup_array_key_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order document with the products referenced by its lines."""
    return lookups.enrich_orders_with_products(SalesDocuments.in_folder(spark, folder))


def lookup_unwind_outer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Join customers to order lines, keeping customers without orders and orders without lines."""
    return lookups.join_customer_order_lines(SalesDocuments.in_folder(spark, folder))


def unwind_lines_with_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per embedded line, with its product as a struct."""
    return lookups.enrich_lines_with_product_document(
        SalesDocuments.in_folder(spark, folder)
    )


def unwind_siblings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cross product of lines and payments within each order document."""
    return lookups.explode_lines_and_payments(_orders(spark, folder))


def collect_product_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sold product with the countries it was sold to."""
    return lookups.collect_countries_by_product(SalesDocuments.in_folder(spark, folder))


def dedupe_order_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the last inserted document per order and report how many copies each had."""
    target = Store.scratch(spark, "repaired").collection("orders")
    return repair.repair_orders(_orders(spark, folder), target)


def flatten_order_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order documents as flat order, line and payment tables; return the payments."""
    target = Store.scratch(spark, "flattened")
    return flattening.flatten_orders(_orders(spark, folder), target)["payments"]


def export_order_docs_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export the order documents as JSON Lines with explicit nulls, and read them back."""
    export_store = Store.scratch(spark, "export", "json")
    export_store.write("order_docs", _orders(spark, folder))
    return export_store.read("order_docs", SCHEMAS["order_docs"], discover=False)


def load_order_json(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exported JSON orders, quarantine invalid ones and return each validation result."""
    target = Store.scratch(spark, "json-load")
    orders = target.collection("orders")
    quarantine = target.collection("quarantine")
    return json_load.load_orders(
        Store(spark, folder).read("order_json"), orders, quarantine
    )


def json_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the exported JSON orders, counting occurrences of each field path and type."""
    return json_census.profile_json_fields(Store(spark, folder).read("order_json"))


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return Store(spark, folder).read("order_docs")
