"""Streaming job entry points. Each job maintains one collection in the target store."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesnest.model import SalesTables
from salesnest.sources.schemas import SCHEMAS
from salesnest.sources.store import Store
from salesnest.streaming import documents, reports
from salesnest.streaming.runner import StreamRun, read_parquet_stream


class Wiring(NamedTuple):
    """A job's inputs, target and config. New files land in per-table directories of ``inbox``."""

    inbox: str
    tables: SalesTables
    target: Store
    run: StreamRun
    files_per_batch: int | None = None

    def feed(self, name: str) -> DataFrame:
        path = f"{self.inbox}/{name}"
        return read_parquet_stream(
            self.target.spark, path, SCHEMAS[name], self.files_per_batch
        )


def migrate_orders(wiring: Wiring) -> StreamingQuery:
    """Stream ``customer_orders`` into the ``orders`` collection."""
    stream = wiring.feed("customer_orders")
    orders = wiring.target.collection("orders")
    return documents.migrate_arriving_orders(stream, wiring.tables, orders, wiring.run)


def embed_lines(wiring: Wiring) -> StreamingQuery:
    """Stream ``order_details`` into the existing ``orders`` collection or ``unmatched_lines``."""
    orders, unmatched = map(wiring.target.collection, ("orders", "unmatched_lines"))
    lines = wiring.feed("order_details")
    return documents.embed_arriving_lines(lines, orders, unmatched, wiring.run)


def order_states(wiring: Wiring) -> StreamingQuery:
    """Upsert the ``order_changes`` stream into the ``order_states`` collection."""
    changes = wiring.feed("order_changes")
    states = wiring.target.collection("order_states")
    orders = wiring.tables.customer_orders
    return documents.upsert_order_changes(changes, orders, states, wiring.run)


def product_sales(wiring: Wiring) -> StreamingQuery:
    """Update the ``product_sales`` collection from the ``order_docs`` stream."""
    orders = wiring.feed("order_docs")
    report = wiring.target.collection("product_sales")
    return reports.track_product_sales(
        orders, wiring.tables.products, report, wiring.run
    )


def loss_alerts(wiring: Wiring) -> StreamingQuery:
    """Update the ``loss_alerts`` collection from the ``order_details`` stream."""
    lines = wiring.feed("order_details")
    alerts = wiring.target.collection("loss_alerts")
    return reports.alert_on_losses(lines, wiring.tables.products, alerts, wiring.run)


def balances(wiring: Wiring) -> StreamingQuery:
    """Update the ``balances`` collection from the ``order_details`` and ``payments`` streams."""
    lines = wiring.feed("order_details")
    payments = wiring.feed("payments")
    orders = wiring.tables.customer_orders
    report = wiring.target.collection("balances")
    return reports.track_balances(lines, payments, orders, report, wiring.run)


def daily_changes(wiring: Wiring) -> StreamingQuery:
    """Update the ``daily_changes`` collection from the ``order_changes`` stream."""
    changes = wiring.feed("order_changes")
    report = wiring.target.collection("daily_changes")
    return reports.monitor_changes(changes, report, wiring.run)


JOBS = {
    "migrate-orders": migrate_orders,
    "embed-lines": embed_lines,
    "order-states": order_states,
    "product-sales": product_sales,
    "loss-alerts": loss_alerts,
    "balances": balances,
    "daily-changes": daily_changes,
}
