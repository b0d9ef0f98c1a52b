"""Migrate orders in monthly batches so that an interrupted job can resume."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, last_day, lit

from salesnest.migration.embedding import order_documents, filter_tables_by_orders
from salesnest.model import SalesTables
from salesnest.plans.sizing import estimate_shuffle_partitions
from salesnest.sources.collection import Batch, Collection
from salesnest.sources.partitioning import BY_ORDER_MONTH, UNDATED

MONTHS_PER_STEP = 24


def migrate_by_month(
    tables: SalesTables,
    orders: Collection,
    months_per_step: int = MONTHS_PER_STEP,
    max_steps: int | None = None,
) -> list[str]:
    """Write the monthly partitions missing from ``orders`` and return the months still pending.

    Each step stages several months, commits them and moves them into place. If a step fails before
    the commit, its files are never read and its months are rewritten on the next run. Every step
    rescans all payments: larger steps mean fewer scans, smaller ones lose less work on failure.
    ``max_steps`` stops the job early to fit a maintenance window.
    """
    if months_per_step < 1:
        raise ValueError("A step must take at least one month.")
    partition_value = BY_ORDER_MONTH.value()
    months = sorted(
        month
        for (month,) in tables.customer_orders.select(partition_value)
        .distinct()
        .collect()
    )
    if not months:
        orders.create(order_documents(tables).schema)
    pending = [batch.name for batch in orders.pending(map(Batch, months))]
    steps = [
        pending[i : i + months_per_step]
        for i in range(0, len(pending), months_per_step)
    ]
    for step in steps[:max_steps]:
        step_orders = tables.customer_orders.filter(reduce(or_, map(_in_month, step)))
        documents = order_documents(filter_tables_by_orders(tables, step_orders))
        # The first step fails on a non-empty collection, to avoid duplicating existing documents.
        mode = "error" if pending == months else "append"
        # A large step is already split into tasks of bounded size, and repartitioning it by month
        # would shuffle every copy of the payments.
        should_repartition = estimate_shuffle_partitions(documents) is None
        orders.write(
            documents,
            mode,
            [Batch(month) for month in step],
            BY_ORDER_MONTH,
            should_repartition,
        )
        pending = pending[len(step) :]
    return pending


def _in_month(month: str) -> Column:
    """Build a filter for ``month`` as a simple range predicate, so the scan can skip files."""
    if month == UNDATED:
        return col("order_date").isNull()
    first_day = lit(month).cast("date")
    return col("order_date").between(first_day, last_day(first_day))
