"""Ad hoc extracts from the flat tables."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from salesnest.model import SalesTables
from salesnest.operators.skew import many_to_many_join
from salesnest.sources.schemas import FLAT_TABLES

LINES_WITH_ORDERS_SQL = (
    "SELECT * FROM order_details JOIN customer_orders USING (order_number)"
)


def register_views(tables: SalesTables, names: Iterable[str] = FLAT_TABLES) -> None:
    """Register flat tables as temporary views of the same name for use in ``spark.sql``."""
    for name in names:
        tables[name].createOrReplaceTempView(name)


def run_sql(spark: SparkSession, tables: SalesTables, statement: str) -> DataFrame:
    """Run a Spark SQL statement over the flat tables. Only referenced tables need to exist."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    register_views(tables, tokens.intersection(FLAT_TABLES))
    return spark.sql(statement)


def join_payments_with_orders(tables: SalesTables) -> DataFrame:
    """Join each payment to all of its customer's orders, the flat form of the embedded payments."""
    order_columns = ["order_number", "order_date", "status"]
    orders = tables.customer_orders.select("customer_number", *order_columns)
    payments = tables.payments.select(
        "customer_number", "amount", "check_number", "payment_date"
    )
    joined = many_to_many_join(orders, payments, "customer_number")
    return joined.select(*payments.columns, *order_columns)
