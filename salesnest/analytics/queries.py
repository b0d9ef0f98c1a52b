"""Entry points for running the analytics queries on a directory of Parquet tables.

Jobs that write output use a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from salesnest.analytics import (
    baskets,
    crosstabs,
    extracts,
    margins,
    monthly,
    receivables,
    sketches,
    teams,
)
from salesnest.model import SalesTables
from salesnest.operators.joins import natural_join
from salesnest.sources.store import Store


def sql_query_order_lines(
    spark: SparkSession, input_dir: str, statement: str = extracts.LINES_WITH_ORDERS_SQL
) -> DataFrame:
    """Run a SQL statement over the flat tables. The default joins each line to its order."""
    return extracts.run_sql(spark, SalesTables.in_folder(spark, input_dir), statement)


def join_natural_customer_offices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each customer to the offices in the same city and country."""
    tables = SalesTables.in_folder(spark, input_dir)
    return natural_join(tables.customers, tables.offices)


def join_orders_payments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each payment to every order from the same customer."""
    return extracts.join_payments_with_orders(SalesTables.in_folder(spark, input_dir))


def allocate_payments_to_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute due, covered and outstanding amounts per order using FIFO payment allocation."""
    return receivables.allocate_payments(SalesTables.in_folder(spark, input_dir))


def line_country_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the product line by country crosstab with row, column and grand totals."""
    return crosstabs.line_country_totals(SalesTables.in_folder(spark, input_dir))


def line_country_independence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare observed and expected order counts for each product line and country."""
    return crosstabs.line_country_independence(SalesTables.in_folder(spark, input_dir))


def monthly_sales_both_stores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate monthly sales across flat tables and order documents, deduplicated by order."""
    store = Store(spark, input_dir)
    return monthly.aggregate_monthly_sales(
        SalesTables.read(store), store.read("order_docs")
    )


def products_ordered_together(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return baskets.get_co_purchased_product_pairs(
        SalesTables.in_folder(spark, input_dir)
    )


def management_chain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each employee's direct and indirect managers."""
    return teams.build_management_chain(
        SalesTables.in_folder(spark, input_dir).employees
    )


def team_sales_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up customers, orders and order value to every manager in the hierarchy."""
    return teams.aggregate_team_sales(SalesTables.in_folder(spark, input_dir))


def sort_lines_by_margin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export all order lines sorted by descending unit margin, with row numbers."""
    tables = SalesTables.in_folder(spark, input_dir)
    return margins.export_margin_ranking(tables, Store.scratch(spark, "margin-ranking"))


def approx_margin_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate unit margin quantiles per product line."""
    return margins.estimate_margin_quantiles(SalesTables.in_folder(spark, input_dir))


def approx_product_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct order and customer counts per product."""
    return sketches.estimate_product_sales(SalesTables.in_folder(spark, input_dir))


def approx_line_country_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write monthly sketches per product line and country, and estimate the crosstab from them."""
    summaries = sketches.build_monthly_line_country_summaries(
        SalesTables.in_folder(spark, input_dir)
    )
    stored = Store.scratch(spark, "sketches").write("line_country_months", summaries)
    return sketches.merge_line_country_summaries(stored)
