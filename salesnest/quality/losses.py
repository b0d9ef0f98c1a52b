"""Audit rows dropped by the migration and verify the rest can be recovered from the collections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, inline, lit

from salesnest.documents.flattening import flatten_lines, flat_orders
from salesnest.functions.money import line_value, money_total
from salesnest.functions.names import columns_except
from salesnest.functions.nulls import sum_or_zero
from salesnest.model import SalesDocuments, SalesTables
from salesnest.operators.joins import semi_join, anti_join
from salesnest.operators.unions import count_row_occurrences, union_all
from salesnest.sources.schemas import FLAT_TABLES
from salesnest.sources.store import Store

# Tables migrated only as embedded data, mapped to (join key, table they are embedded in).
EMBEDDED_TABLES = {
    "order_details": ("order_number", "customer_orders"),
    "payments": ("customer_number", "customer_orders"),
    "offices": ("office_code", "employees"),
}


def lost_rows(tables: SalesTables) -> dict[str, DataFrame]:
    """Return the order lines, payments and offices that have no parent document."""
    return {
        name: anti_join(tables[name], tables[parent_table], join_key)
        for name, (join_key, parent_table) in EMBEDDED_TABLES.items()
    }


def drop_lost_rows(tables: SalesTables) -> SalesTables:
    """Return the flat tables without their :func:`lost_rows`."""
    return tables.replacing(
        **{
            name: semi_join(tables[name], tables[parent_table], join_key)
            for name, (join_key, parent_table) in EMBEDDED_TABLES.items()
        }
    )


def audit_losses(tables: SalesTables, target: Store) -> DataFrame:
    """Write dropped rows in full, one folder per table; return their count and amount per key."""
    amount_exprs = {
        "order_details": line_value(),
        "payments": col("amount"),
        "offices": lit(0),
    }
    return union_all(
        df.groupBy(col(EMBEDDED_TABLES[name][0]).cast("string").alias("lost_key"))
        .agg(
            count("*").alias("lost_rows"),
            money_total(amount_exprs[name]).alias("lost_amount"),
        )
        .select(lit(name).alias("source_table"), "*")
        for name, df in target.write_all(lost_rows(tables)).items()
    )


def recover_tables(documents: SalesDocuments) -> SalesTables:
    """Rebuild the flat tables from freshly migrated collections.

    Right after migration, all of a customer's orders embed the same payments, so payments are
    read from only one order per customer.
    """
    orders = documents.orders
    employees = documents.employees
    first_order_numbers = orders.groupBy("customer_number").agg(
        F.min("order_number").alias("order_number")
    )
    first_orders = orders.join(first_order_numbers, "order_number", "left_semi")
    return SalesTables.of(
        offices=employees.filter(col("office").isNotNull())
        .select("office.*")
        .distinct(),
        employees=employees.drop("office"),
        customers=documents.customers,
        products=documents.products,
        customer_orders=flat_orders(orders),
        order_details=flatten_lines(orders, "order_number"),
        payments=first_orders.select("customer_number", inline("payments")),
    )


def verify_round_trip(tables: SalesTables, documents: SalesDocuments) -> DataFrame:
    """Reconcile recovered rows with the source and count missing and extra rows per table."""
    recovered = recover_tables(documents)
    count_diff = col("left_copies") - col("right_copies")
    return union_all(
        count_row_occurrences(
            tables[name], recovered[name].select(*columns_except(tables[name]))
        ).agg(
            lit(name).alias("source_table"),
            sum_or_zero("left_copies").alias("source_rows"),
            sum_or_zero("right_copies").alias("recovered_rows"),
            sum_or_zero(greatest(count_diff, lit(0))).alias("missing_rows"),
            sum_or_zero(greatest(-count_diff, lit(0))).alias("extra_rows"),
        )
        for name in FLAT_TABLES
    )
