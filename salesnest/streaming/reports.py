"""Incrementally updated reports. A micro-batch rewrites only the partitions holding its keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesnest.documents.lookups import embedded_lines
from salesnest.functions.money import TOTAL_TYPE, line_value, money_total, unit_margin
from salesnest.functions.nulls import sum_or_zero
from salesnest.operators.skew import skew_join
from salesnest.plans.lineage import materialize
from salesnest.sources.collection import Batch, Collection
from salesnest.sources.partitioning import choose_key_partitioning
from salesnest.streaming.lookups import build_partitioned_lookup
from salesnest.streaming.runner import StreamRun, current_batch_id

LATE_AFTER_SECONDS = 3_600
MICROS_PER_SECOND = 1_000_000

_ALERTS_SCHEMA = (
    "order_number long, product_code string, quantity_ordered int, price_each decimal(12,2),"
    f" buy_price decimal(12,2), loss {TOTAL_TYPE}"
)
_BALANCES_SCHEMA = (
    f"customer_number long, purchased {TOTAL_TYPE}, paid {TOTAL_TYPE}, balance {TOTAL_TYPE},"
    " is_overpaid boolean"
)
_PRODUCT_SALES_SCHEMA = (
    "product_code string, product_name string, number_of_orders long,"
    " total_quantity_ordered long, number_of_distinct_customers long"
)
_DAILY_CHANGES_SCHEMA = (
    "change_date date, change_kind string, change_count long, late_count long,"
    " max_delay_micros long"
)


def loss_alerts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the order lines priced below cost, with the ``loss`` on each."""
    costs = products.select("product_code", "buy_price")
    columns = ["order_number", "product_code", "quantity_ordered", "price_each"]
    loss = (-unit_margin() * col("quantity_ordered")).cast(TOTAL_TYPE)
    return (
        skew_join(lines.select(*columns), costs, "product_code")
        .filter(col("price_each") < col("buy_price"))
        .select(*columns, "buy_price", loss.alias("loss"))
    )


def alert_on_losses(
    lines: DataFrame, products: DataFrame, alerts: Collection, config: StreamRun
) -> StreamingQuery:
    """Append an alert for each incoming order line that is priced below cost."""
    alerts.create(StructType.fromDDL(_ALERTS_SCHEMA))
    return config.for_each_batch(
        lines,
        lambda batch_df, batch: alerts.write(
            loss_alerts(batch_df, products), "append", [batch]
        ),
    )


def track_balances(
    lines: DataFrame,
    payments: DataFrame,
    orders: DataFrame,
    balances: Collection,
    config: StreamRun,
) -> StreamingQuery:
    """Maintain customer balances from the line and payment streams; ``orders`` is static.

    The stored balances are the only state. Lines are pre-aggregated per order, so even a very
    large order contributes only one row to the join.
    """
    orders = orders.select("order_number", "customer_number")
    if not balances.exists():
        balances.create(
            StructType.fromDDL(_BALANCES_SCHEMA),
            choose_key_partitioning(orders, "customer_number"),
        )
    lookup_customers = build_partitioned_lookup(
        orders, "order_number", config, "buyers"
    )
    transactions = lines.select(
        "order_number", line_value().alias("purchased")
    ).unionByName(
        payments.select("customer_number", col("amount").alias("paid")),
        allowMissingColumns=True,
    )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        purchases = (
            batch_df.groupBy("order_number")
            .agg(F.sum("purchased").alias("purchased"))
            .join(
                lookup_customers(batch_df.dropna(subset="order_number")), "order_number"
            )
        )
        agg_exprs = [money_total(name).alias(name) for name in ("purchased", "paid")]
        updates = (
            purchases.unionByName(batch_df, allowMissingColumns=True)
            .filter(col("customer_number").isNotNull())
            .groupBy("customer_number")
            .agg(*agg_exprs)
        )
        balance = col("paid") - col("purchased")

        def with_balance(totals: DataFrame) -> DataFrame:
            return totals.withColumns({"balance": balance, "is_overpaid": balance > 0})

        _upsert_aggregates(
            balances, updates, ["customer_number"], agg_exprs, batch, with_balance
        )

    return config.for_each_batch(transactions, upsert_batch)


def track_product_sales(
    orders: DataFrame, products: DataFrame, report: Collection, config: StreamRun
) -> StreamingQuery:
    """Maintain total quantity and exact distinct order and customer counts per product.

    The state has one small row per (product, order), per (product, customer) and per product.
    This avoids skew by spreading a hot product's distinct values across all tasks.
    """
    products = products.select("product_code", "product_name")
    if not report.exists():
        report.create(
            StructType.fromDDL(_PRODUCT_SALES_SCHEMA),
            choose_key_partitioning(products, "product_code"),
        )
    lookup_product_names = build_partitioned_lookup(
        products, "product_code", config, "product_names"
    )
    kind = col("kind")
    member = when(kind == "order", col("order_number")).when(
        kind == "customer", col("customer_number")
    )
    facts = (
        embedded_lines(orders, ["quantity_ordered"], "order_number", "customer_number")
        .withColumn("kind", explode(lit(["order", "customer", "quantity"])))
        .select("product_code", "kind", member.alias("member"), "quantity_ordered")
    )
    state = _mark_new_groups(
        facts,
        ["product_code", "kind", "member"],
        sum_or_zero("quantity_ordered").alias("quantity"),
    )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        is_new_member = col("is_new") & col("member").isNotNull()
        updates = batch_df.groupBy("product_code").agg(
            count_if(is_new_member & (kind == "order")).alias("number_of_orders"),
            count_if(is_new_member & (kind == "customer")).alias(
                "number_of_distinct_customers"
            ),
            F.max(when(kind == "quantity", col("quantity"))).alias("quantity_so_far"),
        )
        agg_exprs = [
            max_by("product_name", "quantity_so_far").alias("product_name"),
            F.sum("number_of_orders").alias("number_of_orders"),
            F.max("quantity_so_far").alias("total_quantity_ordered"),
            F.sum("number_of_distinct_customers").alias("number_of_distinct_customers"),
        ]
        updates = materialize(updates, "product-news")
        enriched_updates = updates.join(lookup_product_names(updates), "product_code")
        _upsert_aggregates(report, enriched_updates, ["product_code"], agg_exprs, batch)

    return config.for_each_update(state, report, upsert_batch)


def monitor_changes(
    changes: DataFrame,
    report: Collection,
    config: StreamRun,
    late_after_seconds: int = LATE_AFTER_SECONDS,
) -> StreamingQuery:
    """Maintain change counts and arrival delays per day and kind, counting each change ID once."""
    report.create(StructType.fromDDL(_DAILY_CHANGES_SCHEMA))
    key_cols = ["change_date", "change_kind"]
    # Subtraction uses wall-clock time, whereas timestamp_diff would apply daylight saving.
    delay = (col("received_at") - col("changed_at")).cast("interval second")
    events = changes.select(
        "change_id",
        col("changed_at").cast("date").alias("change_date"),
        "change_kind",
        (delay.cast("decimal(19,6)") * MICROS_PER_SECOND).cast("long").alias("delay"),
    )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        is_late = col("delay") > late_after_seconds * MICROS_PER_SECOND
        updates = (
            batch_df.filter("is_new")
            .groupBy(*key_cols)
            .agg(
                count("*").alias("change_count"),
                count_if(is_late).alias("late_count"),
                F.max("delay").alias("max_delay_micros"),
            )
        )
        agg_exprs = [
            F.sum("change_count").alias("change_count"),
            F.sum("late_count").alias("late_count"),
            F.max("max_delay_micros").alias("max_delay_micros"),
        ]
        _upsert_aggregates(report, updates, key_cols, agg_exprs, batch)

    return config.for_each_update(
        _mark_new_groups(events, events.columns), report, upsert_batch
    )


def _mark_new_groups(
    df: DataFrame, key_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate a stream by ``key_cols``; ``is_new`` is true in a group's first micro-batch.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a
    heavily duplicated row does not overload one task.
    """
    is_new = F.min("_batch") == F.max("_batch")
    tagged_df = df.withColumn("_batch", current_batch_id())
    return tagged_df.groupBy(*key_cols).agg(is_new.alias("is_new"), *agg_exprs)


def _upsert_aggregates(
    report: Collection,
    updates: DataFrame,
    key_cols: Sequence[str],
    agg_exprs: Sequence[Column],
    batch: Batch,
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Upsert ``updates`` into ``report``, merging rows that share a key with ``agg_exprs``."""
    # Materialize first so the batch is read exactly once and the joins have size statistics.
    updates = materialize(updates, "report-news")
    section = report.section(updates, key_cols[0])
    matched_df, unmatched_df = (
        section.documents.join(updates, list(key_cols), how) for how in ("semi", "anti")
    )
    merged_df = (
        matched_df.unionByName(updates, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(*agg_exprs)
    )
    report.replace(section, unmatched_df.unionByName(finalize(merged_df)), [batch])
