"""Denormalize the flat tables into nested documents.

Each source row becomes one document with all its columns, including unknown ones. Rows with no
parent document are dropped: lines without an order, payments of customers without an order, and
offices without employees. :mod:`salesnest.quality.losses` detects and retains these rows.
"""

from pyspark.sql import DataFrame

from salesnest.model import SalesDocuments, SalesTables
from salesnest.operators.joins import semi_join, filter_by_key_range
from salesnest.operators.nesting import (
    embed_many,
    embed_one,
    embed_shared,
    paginate_lists,
)
from salesnest.plans.sizing import ensure_min_parallelism

LINES_PER_PAGE = 100


def embed_order_lines(orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Embed all of each order's lines as an array."""
    return embed_many(orders, order_details, "order_number", "order_details")


def embed_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Embed all of the customer's payments in each order, regardless of payment date."""
    return embed_shared(
        ensure_min_parallelism(orders), payments, "customer_number", "payments", orders
    )


def embed_office(employees: DataFrame, offices: DataFrame) -> DataFrame:
    """Embed each employee's office as a struct, or null if there is no match."""
    return embed_one(employees, offices, "office_code", "office")


def order_documents(tables: SalesTables) -> DataFrame:
    """Build one document per order, with no limit on array size.

    Payments are embedded last, because duplicating them makes the documents large.
    See :func:`paginate_order_lines` for paginated output.
    """
    orders = tables.customer_orders
    documents = embed_order_lines(orders, tables.order_details)
    return embed_shared(
        documents, tables.payments, "customer_number", "payments", keys_from=orders
    )


def filter_tables_by_orders(tables: SalesTables, orders: DataFrame) -> SalesTables:
    """Return the tables needed to migrate only ``orders``, avoiding a full scan of the lines."""
    lines = filter_by_key_range(tables.order_details, orders, "order_number")
    return tables.replacing(customer_orders=orders, order_details=lines)


def paginate_order_lines(
    tables: SalesTables, page_size: int = LINES_PER_PAGE
) -> DataFrame:
    """Split each order's sorted lines into numbered pages of at most ``page_size`` lines."""
    lines = semi_join(tables.order_details, tables.customer_orders, "order_number")
    return paginate_lists(
        lines, "order_number", "order_details", page_size, tables.order_details
    )


def to_documents(tables: SalesTables) -> SalesDocuments:
    """Return the four collections, each built lazily on first access."""

    def build_collection(name: str) -> DataFrame:
        if name == "orders":
            return order_documents(tables)
        if name == "employees":
            return embed_office(tables.employees, tables.offices)
        return tables[name]

    return SalesDocuments(build_collection)
