"""Monthly sales during a migration, when orders are split across flat tables and documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, lit, max_by, struct

from salesnest.functions.money import money_total
from salesnest.functions.orders import compute_document_totals, order_month
from salesnest.model import SalesTables
from salesnest.reports.facts import lines_per_order


def aggregate_monthly_sales(tables: SalesTables, order_docs: DataFrame) -> DataFrame:
    """Aggregate orders, customers and value by month.

    An order's latest document takes precedence over its older documents and its flat row.
    """
    version = struct(order_month(), "customer_number", "line_value")
    keyed_docs = order_docs.filter(col("order_number").isNotNull())
    latest_docs = (
        compute_document_totals(keyed_docs)
        .select("order_number", "document_id", version.alias("version"))
        .groupBy("order_number")
        .agg(max_by("version", "document_id").alias("version"))
        .select("version.*", lit(True).alias("is_document"))
    )
    unmigrated_orders = (
        tables.customer_orders.join(
            keyed_docs.select("order_number").distinct(), "order_number", "left_anti"
        )
        .join(lines_per_order(tables), "order_number", "left")
        .select(
            order_month(),
            "customer_number",
            col("purchased").alias("line_value"),
            lit(False).alias("is_document"),
        )
    )
    return (
        latest_docs.unionByName(unmigrated_orders)
        .groupBy("order_month")
        .agg(
            count_if(~col("is_document")).alias("flat_orders"),
            count_if("is_document").alias("document_orders"),
            count_distinct("customer_number").alias("customer_count"),
            money_total("line_value").alias("line_value"),
        )
    )
