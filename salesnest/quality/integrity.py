"""Referential integrity checks for the flat tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, lower, ltrim, trim, when

from salesnest.functions.names import columns_except
from salesnest.functions.nulls import sum_or_zero
from salesnest.model import SalesTables
from salesnest.operators.skew import skew_join
from salesnest.operators.unions import union_all
from salesnest.sources.schemas import KEY_COLUMNS, SCHEMAS, TEXT
from salesnest.sources.store import Store


class ForeignKey(NamedTuple):
    """A child column that references the key of a parent table."""

    child_table: str
    child_column: str
    parent_table: str

    @property
    def parent_column(self) -> str:
        return KEY_COLUMNS[self.parent_table][0]


FOREIGN_KEYS = (
    ForeignKey("employees", "office_code", "offices"),
    ForeignKey("employees", "reports_to", "employees"),
    ForeignKey("customers", "sales_rep_employee_number", "employees"),
    ForeignKey("customer_orders", "customer_number", "customers"),
    ForeignKey("payments", "customer_number", "customers"),
    ForeignKey("order_details", "order_number", "customer_orders"),
    ForeignKey("order_details", "product_code", "products"),
)


class LineValidationResult(NamedTuple):
    """Accepted and rejected order lines; rejected lines include a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def check_foreign_keys(tables: SalesTables) -> DataFrame:
    """Count child rows, null keys, orphans and unreferenced parents for each foreign key."""
    return union_all(
        _check_foreign_key(tables, foreign_key) for foreign_key in FOREIGN_KEYS
    )


def mistyped_keys(tables: SalesTables) -> DataFrame:
    """Find orphaned string keys that match a parent except for case, padding or leading zeros.

    Correcting them at the source keeps their rows from being dropped. ``intended_key`` is null if
    multiple parents match.
    """
    return union_all(
        _find_mistyped_references(tables, foreign_key)
        for foreign_key in FOREIGN_KEYS
        if SCHEMAS[foreign_key.child_table][foreign_key.child_column].dataType == TEXT
    )


def with_rejection_reason(tables: SalesTables) -> DataFrame:
    """Add the first ``reason`` each order line cannot be embedded or valued, or null if valid."""
    lines = joined_df = tables.order_details
    for key, parent_table in {
        "product_code": "products",
        "order_number": "customer_orders",
    }.items():
        parent_keys = tables[parent_table].select(key, lit(True).alias(f"_known_{key}"))
        joined_df = skew_join(joined_df, parent_keys, key, "left", keys_from=lines)
    reason = (
        when(col("_known_order_number").isNull(), "no_order")
        .when(col("_known_product_code").isNull(), "no_product")
        .when(col("quantity_ordered").isNull(), "no_quantity")
        .when(col("price_each").isNull(), "no_price")
    )
    return joined_df.select(*columns_except(lines), reason.alias("reason"))


def quarantine_lines(tables: SalesTables, target: Store) -> LineValidationResult:
    """Sort the lines into ``order_details/outcome=accepted`` and ``outcome=quarantine``.

    One partitioned write fills both folders, so the lines are checked once and never cached.
    """
    outcome = when(col("reason").isNull(), "accepted").otherwise("quarantine")
    validated_df = with_rejection_reason(tables).withColumn("outcome", outcome)
    stored_df = target.write("order_details", validated_df, partition_by=["outcome"])
    return LineValidationResult(
        accepted=stored_df.filter(col("outcome") == "accepted").drop(
            "outcome", "reason"
        ),
        rejected=stored_df.filter(col("outcome") == "quarantine").drop("outcome"),
    )


def _check_foreign_key(tables: SalesTables, foreign_key: ForeignKey) -> DataFrame:
    """Count child and parent rows per key in one aggregation to avoid join skew on hot keys."""
    children = tables[foreign_key.child_table].select(
        foreign_key.child_column, lit(1), lit(0)
    )
    parents = tables[foreign_key.parent_table].select(
        foreign_key.parent_column, lit(0), lit(1)
    )
    key_counts = (
        children.union(parents)
        .toDF("key", "children", "parents")
        .groupBy("key")
        .agg(F.sum("children").alias("children"), F.sum("parents").alias("parents"))
    )
    is_orphan = col("key").isNotNull() & (col("parents") == 0)
    return key_counts.agg(
        *(lit(value).alias(name) for name, value in foreign_key._asdict().items()),
        sum_or_zero("children").alias("child_rows"),
        sum_or_zero(when(col("key").isNull(), col("children"))).alias("null_rows"),
        sum_or_zero(when(is_orphan, col("children"))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        sum_or_zero(when(col("children") == 0, col("parents"))).alias(
            "childless_parents"
        ),
    )


def _find_mistyped_references(
    tables: SalesTables, foreign_key: ForeignKey
) -> DataFrame:
    normalized_key = ltrim(lower(trim("key")), lit("0")).alias("loose_key")
    children = tables[foreign_key.child_table].select(
        col(foreign_key.child_column).alias("key")
    )
    parents = tables[foreign_key.parent_table].select(
        col(foreign_key.parent_column).alias("key")
    )
    candidates = parents.groupBy(normalized_key).agg(
        count("*").alias("candidates"),
        when(count("*") == 1, F.min("key")).alias("intended_key"),
    )
    return (
        children.groupBy("key")
        .count()
        .join(parents, "key", "left_anti")
        .select(
            lit(foreign_key.child_table).alias("child_table"),
            lit(foreign_key.child_column).alias("child_column"),
            col("key").alias("orphan_key"),
            col("count").alias("orphan_rows"),
            normalized_key,
        )
        .join(candidates, "loose_key")
        .drop("loose_key")
    )
