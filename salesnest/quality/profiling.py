"""Profile the flat tables to guide the choice of schemas, keys and document sizes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StringType

from salesnest.functions.names import quoted
from salesnest.model import SalesTables
from salesnest.operators.unions import union_all
from salesnest.reports.facts import lines_per_order, payments_per_customer

FOREIGN_KEY_COLUMNS = (
    ("order_details", "product_code"),
    ("order_details", "order_number"),
    ("customer_orders", "customer_number"),
    ("payments", "customer_number"),
    ("customers", "sales_rep_employee_number"),
)
HOT_KEY_SHARE = 0.01


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts and max string length per flat table column.

    Each table is scanned once and unpivoted to (column index, string value) pairs, so a single
    shuffle of narrow rows covers all columns of all tables.
    """
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        string_values = array(*(quoted(name).cast("string") for name in df.columns))
        unpivoted_df = df.select(posexplode(string_values).alias("place", "value"))
        unpivoted_dfs.append(
            unpivoted_df.select(
                (col("place") + len(column_metadata)).alias("column"), "value"
            )
        )
        column_metadata += [
            struct(
                lit(table_name).alias("table_name"),
                lit(field.name).alias("column_name"),
                lit(isinstance(field.dataType, StringType)).alias("is_text"),
            )
            for field in df.schema
        ]
    column_stats = (
        union_all(unpivoted_dfs)
        .groupBy("column", "value")
        .count()
        .groupBy("column")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
            F.max(length("value")).alias("max_length"),
        )
    )
    count_cols = ["row_count", "null_count", "distinct_count"]
    return (
        column_stats.sparkSession.range(1)
        .select(posexplode(array(*column_metadata)).alias("column", "about"))
        .join(column_stats, "column", "left")
        .fillna(0, count_cols)
        .select(
            "about.table_name",
            "about.column_name",
            *count_cols,
            when(col("about.is_text"), col("max_length")).alias("max_length"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Return values occurring in more than ``min_share`` of a column's non-null rows, with counts.

    A fixed-size frequent-items sketch finds the candidates, and a second scan counts only those.
    Neither scan shuffles more than about ``1 / min_share`` rows per task.
    """
    values = df.select(col(column).alias("value")).dropna()
    candidates = values.freqItems(["value"], min_share).select(
        explode("value_freqItems").alias("candidate")
    )
    counts = (
        values.join(broadcast(candidates), col("value") == col("candidate"), "left")
        .groupBy("candidate")
        .agg(count("*").alias("rows"))
    )
    return (
        counts.agg(
            F.sum("rows").alias("total"), collect_list(struct("*")).alias("counts")
        )
        .select("total", inline("counts"))
        .filter(col("candidate").isNotNull() & (col("rows") > col("total") * min_share))
        .select(col("candidate").alias("value"), "total", "rows")
    )


def find_hot_keys(
    tables: SalesTables,
    columns: Sequence[tuple[str, str]] = FOREIGN_KEY_COLUMNS,
    min_share: float = HOT_KEY_SHARE,
) -> DataFrame:
    """Find the hot keys of each (table, column) to help choose how to partition a collection."""
    return union_all(
        find_heavy_hitters(tables[table_name], column, min_share).select(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            col("value").cast("string").alias("key_value"),
            col("total").alias("non_null_rows"),
            col("rows").alias("approx_rows"),
        )
        for table_name, column in columns
    )


def forecast_document_sizes(tables: SalesTables) -> DataFrame:
    """Forecast embedded element counts and the largest document for each customer with orders.

    Only counts are computed, so this is safe to run even when the arrays are too large to build.
    """
    line_count_desc = struct((-col("line_count")).alias("negated"), "order_number")
    return (
        tables.customer_orders.select("order_number", "customer_number")
        .join(lines_per_order(tables), "order_number", "left")
        .fillna(0, ["line_count"])
        .groupBy("customer_number")
        .agg(
            count("*").alias("order_count"),
            F.sum("line_count").alias("embedded_lines"),
            F.min(line_count_desc).alias("longest"),
        )
        .join(payments_per_customer(tables), "customer_number", "left")
        .fillna(0, ["payment_count"])
        .select(
            "customer_number",
            "order_count",
            "payment_count",
            "embedded_lines",
            (col("order_count") * col("payment_count")).alias("embedded_payments"),
            (col("payment_count") - col("longest.negated")).alias("largest_elements"),
            col("longest.order_number").alias("largest_order_number"),
        )
    )
