"""Compute the expected post-migration report results from the flat tables alone.

The two models have known differences: the migration drops some rows, and a document store has
different null semantics. Applying exactly those rules to the flat tables predicts every document
report, so any other difference indicates a migration error.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct, when

from salesnest.functions.nulls import null_safe_not_equal, sum_or_zero
from salesnest.model import SalesTables
from salesnest.operators.crosstab import with_placeholder_rows
from salesnest.quality.losses import drop_lost_rows
from salesnest.reports import facts, relational
from salesnest.reports.document import FEATURED_PRODUCT_LINES, PLACEHOLDER_COUNTRY


def compute_expected_answers(
    tables: SalesTables, relational_results: dict[int, DataFrame]
) -> dict[int, DataFrame]:
    """Derive each expected document report from ``relational_results`` and their source tables."""
    retained_tables = drop_lost_rows(tables)
    orders_crosstab, payments_crosstab = _cells_of_known_customers(tables)
    return {
        1: relational_results[1],
        2: relational_results[2].fillna(0, ["tt_amount"]),
        3: _office_sales(tables),
        4: _product_sales(retained_tables, relational_results[4]),
        5: relational.country_sales(
            tables.replacing(payments=retained_tables.payments)
        ),
        6: orders_crosstab,
        7: payments_crosstab,
        8: relational.top_margin_products(retained_tables),
        9: _sales_at_loss(tables, relational_results[9]),
        10: _overpaying_customers(tables),
    }


def _office_sales(tables: SalesTables) -> DataFrame:
    """Aggregate sales by employee office, treating a missing office or country as foreign."""
    metric_cols = ("customers", "orders", "paid")
    rep_totals = (
        facts.customer_facts(tables)
        .groupBy(col("sales_rep_employee_number").alias("employee_number"), "country")
        .agg(
            count("*").alias("customers"),
            F.sum("order_count").alias("orders"),
            F.sum(col("paid") * col("order_count")).alias("paid"),
        )
    )
    offices = tables.offices.select(
        "office_code", struct("office_code", "city", "country").alias("office")
    )
    is_foreign = col("office").isNull() | null_safe_not_equal(
        col("country"), col("office.country")
    )
    return (
        tables.employees.select("employee_number", "office_code")
        .join(rep_totals, "employee_number", "left")
        .groupBy("office_code", "country")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .join(offices, "office_code", "left")
        .groupBy("office.office_code", "office.city", "office.country")
        .agg(
            sum_or_zero("customers"),
            sum_or_zero("orders"),
            sum_or_zero("paid").cast("double"),
            sum_or_zero(when(is_foreign, col("customers"))),
        )
    )


def _product_sales(retained_tables: SalesTables, relational_df: DataFrame) -> DataFrame:
    """Keep only products with retained order lines and recompute quantities from those lines."""
    quantities = retained_tables.order_details.groupBy("product_code").agg(
        sum_or_zero("quantity_ordered").alias("tt_quantity")
    )
    return (
        relational_df.drop("tt_quantity")
        .join(quantities, "product_code")
        .select(*relational_df.columns)
    )


def _cells_of_known_customers(tables: SalesTables) -> tuple[DataFrame, DataFrame]:
    """Build the order and payment crosstabs for known customers, adding placeholder rows."""
    cells = (
        facts.customer_product_lines(tables)
        .join(tables.customers.select("customer_number", "country"), "customer_number")
        .join(facts.payments_per_customer(tables), "customer_number", "left")
        .withColumn("paid", coalesce("paid", lit(0)) * col("line_count"))
    )
    featured_cells = cells.filter(col("product_line").isin(*FEATURED_PRODUCT_LINES))
    orders_crosstab, payments_crosstab = (
        with_placeholder_rows(
            df, "product_line", "country", measure, PLACEHOLDER_COUNTRY
        )
        for df, measure in ((featured_cells, "order_count"), (cells, "paid"))
    )
    return orders_crosstab, payments_crosstab.withColumn(
        "paid", col("paid").cast("double")
    )


def _sales_at_loss(tables: SalesTables, relational_df: DataFrame) -> DataFrame:
    """Exclude order lines without a known customer and include those with a null price."""
    unpriced_tables = tables.replacing(
        order_details=tables.order_details.filter("price_each IS NULL")
    )
    lines = facts.lines_with_product(
        unpriced_tables,
        ["order_number", "product_code", "price_each"],
        ["product_name", "buy_price"],
    ).filter(col("buy_price").isNotNull())
    lines = facts.with_order(lines, unpriced_tables, ["customer_number"])
    lines = facts.with_customer(lines, unpriced_tables, ["customer_name"])
    return relational_df.filter(col("customer_number").isNotNull()).union(
        lines.select(*relational_df.columns)
    )


def _overpaying_customers(tables: SalesTables) -> DataFrame:
    """Find overpaying customers; an order with no lines counts payments once, empty sums are 0."""
    paid = col("paid") * (col("line_count") + col("empty_order_count"))
    purchased = col("purchased") * greatest("payment_count", lit(1))
    return (
        facts.customer_facts(tables, ["customer_name"])
        .filter(paid > purchased)
        .select(
            "customer_number",
            "customer_name",
            paid.cast("double"),
            purchased.cast("double"),
        )
    )
