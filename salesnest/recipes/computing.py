"""Recipes for deriving columns from scalar fields and embedded arrays."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    concat,
    lit,
    struct,
    transform,
    when,
)

from salesnest.functions import orders as figures
from salesnest.functions.arrays import array_or_empty
from salesnest.functions.money import TOTAL_TYPE, line_value, unit_margin
from salesnest.model import SalesDocuments, SalesTables
from salesnest.reports.facts import lines_with_product

MILESTONES = {
    "ordered": "order_date",
    "required": "required_date",
    "shipped": "shipped_date",
}


def line_values(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quantity times price for each order line."""
    lines = SalesTables.in_folder(spark, folder).order_details
    return lines.select(
        "order_number", "product_code", line_value().alias("line_value")
    )


def line_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unit margin (price minus cost) for each order line with a matching product."""
    tables = SalesTables.in_folder(spark, folder)
    key_cols = ["order_number", "product_code"]
    lines = lines_with_product(tables, [*key_cols, "price_each"], ["buy_price"])
    return lines.select(*key_cols, unit_margin().alias("unit_margin"))


def credit_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's credit limit, replacing null with 0."""
    customers = SalesTables.in_folder(spark, folder).customers
    return customers.select(
        "customer_number", coalesce("credit_limit", lit(0)).alias("credit")
    )


def returned_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the returned quantity for each order line, or null if the line is not a return."""
    lines = SalesTables.in_folder(spark, folder).order_details
    returned_quantity = when(
        col("quantity_ordered") < 0, -col("quantity_ordered").cast("long")
    )
    return lines.select(
        "order_number", "product_code", returned_quantity.alias("returned")
    )


def order_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's ordered, required and shipped dates as an array of structs."""
    milestones = [
        struct(lit(event).alias("event"), col(column).alias("day"))
        for event, column in MILESTONES.items()
    ]
    orders = SalesTables.in_folder(spark, folder).customer_orders
    return orders.select("order_number", array(*milestones).alias("milestones"))


def document_list_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sizes of each order document's arrays, or null for a null array."""
    return _select_per_document(
        spark,
        folder,
        lines=array_size("order_details"),
        payments=array_size("payments"),
    )


def document_element_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the combined count of lines and payments in each order document."""
    return _select_per_document(
        spark, folder, elements=figures.line_count() + figures.payment_count()
    )


def document_line_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return an array of line values for each order document."""
    return _select_per_document(
        spark, folder, line_values=transform("order_details", line_value)
    )


def document_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Filter each order document's lines to those with a negative quantity."""
    returned_lines = F.filter(
        "order_details", lambda line: line["quantity_ordered"] < 0
    )
    return _select_per_document(spark, folder, returned_lines=returned_lines)


def document_payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each order document's payments, returning 0 if it has none."""
    return _select_per_document(spark, folder, paid=figures.payment_amount())


def document_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order document's balance by subtracting each payment from the order value."""

    def subtract_payment(acc: Column, amount: Column) -> Column:
        return (acc - coalesce(amount, lit(0))).cast(TOTAL_TYPE)

    balance = aggregate(
        array_or_empty("payments.amount"), figures.order_value(), subtract_payment
    )
    return _select_per_document(spark, folder, balance=balance)


def document_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate each order document's line values and negated payments into one array."""
    charges = transform("order_details", line_value)
    credits = transform("payments.amount", lambda amount: -amount)
    return _select_per_document(
        spark, folder, entries=concat(array_or_empty(charges), array_or_empty(credits))
    )


def _select_per_document(
    spark: SparkSession, folder: str, **exprs: Column
) -> DataFrame:
    orders = SalesDocuments.in_folder(spark, folder).orders
    return orders.select(
        "document_id", *(expr.alias(name) for name, expr in exprs.items())
    )
