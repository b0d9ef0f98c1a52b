"""Entry points for running the data quality checks on a folder of Parquet tables.

Jobs that write output use a new folder under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salesnest.migration.embedding import (
    order_documents,
    to_documents,
    embed_order_lines,
)
from salesnest.migration.full import migrate
from salesnest.model import SalesTables
from salesnest.plans.lineage import materialize
from salesnest.quality import (
    acceptance,
    comparisons,
    drift,
    integrity,
    losses,
    profiling,
)
from salesnest.sources.schemas import FLAT_TABLES
from salesnest.sources.store import Store


def validate_source_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count null keys, orphans and unreferenced parents for each foreign key."""
    return integrity.check_foreign_keys(SalesTables.in_folder(spark, folder))


def find_mistyped_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned office and product codes that match a known code after normalization."""
    return integrity.mistyped_keys(SalesTables.in_folder(spark, folder))


def find_order_number_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find order numbers present in both stores, with any conflicting columns."""
    store = Store(spark, folder)
    return drift.order_number_conflicts(
        store.read("customer_orders"), store.read("order_docs")
    )


def find_stale_payment_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers whose embedded payments differ across their order documents."""
    return drift.stale_payment_copies(Store(spark, folder).read("order_docs"))


def quarantine_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and rejected order lines separately; return the rejected lines with a reason."""
    tables = SalesTables.in_folder(spark, folder)
    return integrity.quarantine_lines(
        tables, Store.scratch(spark, "checked-lines")
    ).rejected


def profile_source_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute row, null and distinct counts and max string length per flat table column."""
    tables = SalesTables.in_folder(spark, folder)
    return profiling.profile_columns(tables.open(spark, FLAT_TABLES))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that account for more than 1% of a foreign key column's non-null rows."""
    return profiling.find_hot_keys(SalesTables.in_folder(spark, folder))


def embedding_size_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast embedded element counts and the largest document size per customer."""
    return profiling.forecast_document_sizes(SalesTables.in_folder(spark, folder))


def migration_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rows that the migration drops; return their count and amount per key."""
    tables = SalesTables.in_folder(spark, folder)
    return losses.audit_losses(tables, Store.scratch(spark, "lost-rows"))


def migration_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate, rebuild the flat tables from storage, and count missing and extra rows."""
    tables = SalesTables.in_folder(spark, folder)
    return losses.verify_round_trip(
        tables, migrate(tables, Store.scratch(spark, "collections"))
    )


def compare_office_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compare total and foreign customer counts per office before and after the migration."""
    tables = SalesTables.in_folder(spark, folder)
    return comparisons.compare_office_customers(tables, to_documents(tables))


def compare_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compare quantity sold per product before and after the migration."""
    tables = SalesTables.in_folder(spark, folder)
    orders = tables.customer_orders.select("order_number", "customer_number")
    lines = tables.order_details.select(
        "order_number", "product_code", "quantity_ordered"
    )
    documents = to_documents(tables).replacing(orders=embed_order_lines(orders, lines))
    return comparisons.compare_product_quantities(tables, documents)


def compare_country_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compare reported payment totals per country before and after the migration."""
    tables = SalesTables.in_folder(spark, folder)
    projected_tables = SalesTables.of(
        customer_orders=tables.customer_orders.select(
            "order_number", "customer_number"
        ),
        order_details=tables.order_details.select(
            "order_number", "quantity_ordered", "price_each"
        ),
        payments=tables.payments.select("customer_number", "amount"),
    )
    orders = materialize(order_documents(projected_tables), "order-documents")
    documents = to_documents(tables).replacing(orders=orders)
    return comparisons.compare_country_payments(tables, documents)


def compare_all_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate, explain each report row that differs between the models, and accept or reject."""
    tables = SalesTables.in_folder(spark, folder)
    documents = migrate(tables, Store.scratch(spark, "collections"))
    result = acceptance.assess_migration(
        tables, documents, Store.scratch(spark, "acceptance")
    )
    return result.findings.withColumn(
        "verdict", lit("accept" if result.accepted else "reject")
    )
