"""Full migration of the seven flat tables to four stored collections in a single job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from salesnest.documents.identity import with_next_load_number
from salesnest.functions.money import money_total
from salesnest.functions.nulls import sum_or_zero
from salesnest.functions.orders import compute_document_totals
from salesnest.migration.embedding import to_documents
from salesnest.model import SalesDocuments, SalesTables
from salesnest.operators.unions import union_all, union_allow_missing_columns
from salesnest.plans.concurrency import run_concurrently
from salesnest.reports.suites import run_document_reports
from salesnest.sources.schemas import COLLECTIONS, DOCUMENT_KEYS, FLAT_TABLES
from salesnest.sources.store import Store


def migrate(tables: SalesTables, target: Store, mode: str = "error") -> SalesDocuments:
    """Write the four collections as plain nested files and read them back.

    ``mode`` controls what happens if a collection is not empty: ``error`` fails, ``append`` adds
    every document again with a ``load_number``, and ``overwrite`` replaces the contents. All inputs
    and targets are validated before anything is written.
    """
    tables.open(target.spark, FLAT_TABLES)
    documents = to_documents(tables)

    def add_load_number(name: str) -> DataFrame:
        return with_next_load_number(documents[name], target.collection(name))

    publish(
        SalesDocuments(add_load_number) if mode == "append" else documents, target, mode
    )
    return SalesDocuments.read(target)


def publish(documents: SalesDocuments, target: Store, mode: str = "error") -> None:
    """Write each collection to a folder that any reader of the target's format can open.

    With ``overwrite``, previously published data is moved to the target's archive.
    """
    for name in COLLECTIONS:
        target.collection(name).check_writable(mode)

    def write_collection(name: str) -> None:
        target.collection(name).write(documents[name], mode)

    run_concurrently(target.spark, write_collection, COLLECTIONS)


def migrate_and_report(
    tables: SalesTables,
    collection_store: Store,
    report_store: Store,
    mode: str = "error",
) -> DataFrame:
    """Migrate, run the ten reports on the stored collections, and return the control totals."""
    return run_document_reports(migrate(tables, collection_store, mode), report_store)


def describe_collections(documents: SalesDocuments) -> DataFrame:
    """Return the document count, embedded record counts and monetary totals per collection."""
    return union_all(_describe(name, documents[name]) for name in COLLECTIONS)


def list_documents(documents: SalesDocuments) -> DataFrame:
    """List each document's collection and key, plus its office (employees) or metrics (orders)."""
    metric_columns = [
        "status",
        "line_count",
        "payment_count",
        "line_value",
        "payment_amount",
    ]
    detail_columns = {"employees": ["office.office_code"], "orders": metric_columns}
    with_totals = documents.replacing(orders=compute_document_totals(documents.orders))
    listings = (
        with_totals[name].select(
            lit(name).alias("collection"),
            col(key).cast("string").alias("document_key"),
            *detail_columns.get(name, ()),
        )
        for name, key in DOCUMENT_KEYS.items()
    )
    return union_allow_missing_columns(listings).select(
        "collection", "document_key", "office_code", *metric_columns
    )


def _describe(name: str, documents: DataFrame) -> DataFrame:
    def column_or_zero(collection: str, column: Column | str) -> Column | str:
        return column if name == collection else lit(0)

    has_office = col("office").isNotNull().cast("int")
    return (compute_document_totals(documents) if name == "orders" else documents).agg(
        lit(name).alias("collection"),
        count("*").alias("document_count"),
        sum_or_zero(column_or_zero("orders", "line_count")).alias("embedded_lines"),
        sum_or_zero(column_or_zero("orders", "payment_count")).alias(
            "embedded_payments"
        ),
        sum_or_zero(column_or_zero("employees", has_office)).alias("embedded_offices"),
        money_total(column_or_zero("orders", "line_value")).alias("line_value"),
        money_total(column_or_zero("orders", "payment_amount")).alias("payment_amount"),
    )
