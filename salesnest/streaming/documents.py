"""Streaming queries that incrementally update stored orders."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesnest.migration.incremental import add_lines, latest_changes, load_orders
from salesnest.model import SalesTables
from salesnest.operators.nesting import with_empty_list
from salesnest.plans.lineage import materialize
from salesnest.sources.collection import Batch, Collection
from salesnest.sources.partitioning import choose_key_partitioning
from salesnest.streaming.lookups import build_partitioned_lookup
from salesnest.streaming.runner import StreamRun


def migrate_arriving_orders(
    stream: DataFrame, tables: SalesTables, orders: Collection, config: StreamRun
) -> StreamingQuery:
    """Append a document for each incoming order, with its lines and payments from ``tables``."""
    template = build_empty_order_documents(stream, tables.order_details.schema)
    template = with_empty_list(
        template, tables.payments.schema, "customer_number", "payments"
    )
    orders.create(template.schema)
    get_lines = build_partitioned_lookup(
        tables.order_details, "order_number", config, "order_details"
    )
    get_payments = build_partitioned_lookup(
        tables.payments, "customer_number", config, "payments"
    )

    def append(batch_df: DataFrame, batch: Batch) -> None:
        child_tables = {
            "order_details": get_lines(batch_df),
            "payments": get_payments(batch_df),
        }
        batch_tables = SalesTables.of(customer_orders=batch_df, **child_tables)
        load_orders(batch_tables, orders, "append", [batch])

    return config.for_each_batch(stream, append)


def build_empty_order_documents(
    orders: DataFrame, line_schema: StructType
) -> DataFrame:
    """Build order documents with empty line arrays for :func:`embed_arriving_lines` to populate."""
    return with_empty_list(orders, line_schema, "order_number", "order_details")


def embed_arriving_lines(
    lines: DataFrame, orders: Collection, unmatched: Collection, config: StreamRun
) -> StreamingQuery:
    """Add each incoming line to its stored order, however late; write orphans to ``unmatched``.

    Partition ``orders`` by order number first so that a micro-batch reads only matching partitions.
    """
    unmatched.create(lines.schema)
    return config.for_each_batch(
        lines, lambda df, batch: add_lines(orders, df, unmatched, batch)
    )


def upsert_order_changes(
    changes: DataFrame, orders: DataFrame, states: Collection, config: StreamRun
) -> StreamingQuery:
    """Upsert the latest state of every changed order into ``states``.

    The aggregation state retains each order's latest change, including deletes, so an older change
    that arrives late can neither overwrite nor restore the order. The static ``orders`` table is
    used only to choose the partitioning of a new collection.
    """
    latest_df = latest_changes(changes)
    if not states.exists():
        states.create(latest_df.schema, choose_key_partitioning(orders, "order_number"))

    def upsert(batch_df: DataFrame, batch: Batch) -> None:
        updates_df = materialize(batch_df, "order-states")
        subset = states.section(updates_df, "order_number")
        unchanged_df = subset.documents.join(updates_df, "order_number", "left_anti")
        states.replace(subset, unchanged_df.unionByName(updates_df), [batch])

    return config.for_each_update(latest_df, states, upsert)
