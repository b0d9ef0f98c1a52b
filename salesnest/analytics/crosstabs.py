"""Crosstab of product line by country, with marginal totals and Pearson residuals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, grouping, lit, sqrt, when

from salesnest.functions.money import line_value, money_total
from salesnest.functions.nulls import sum_or_zero
from salesnest.model import SalesTables
from salesnest.operators.crosstab import build_full_grid
from salesnest.operators.joins import bounded_join
from salesnest.plans.lineage import materialize
from salesnest.reports.facts import (
    VALUE_COLUMNS,
    customer_product_lines,
    lines_with_product,
)


def line_country_totals(tables: SalesTables) -> DataFrame:
    """Aggregate value and distinct orders and customers by cell, product line, country and overall.

    Each order has one customer and each customer one country. Rolling up in that order turns every
    distinct count into a plain count, whereas a cube would shuffle each order line a dozen times.
    """
    orders = tables.customer_orders.select("order_number", "customer_number")
    lines = lines_with_product(
        tables, ["order_number", *VALUE_COLUMNS], ["product_line"]
    )
    group_keys = ["order_number", "product_line"]
    per_order = lines.groupingSets([group_keys, ["order_number"]], *group_keys).agg(
        (grouping("product_line") == 1).alias("all_lines"),
        F.sum(line_value()).alias("value"),
    )
    per_customer = (
        per_order.join(orders, "order_number")
        .groupBy("customer_number", "product_line", "all_lines")
        .agg(count("*").alias("orders"), F.sum("value").alias("value"))
        .join(tables.customers.select("customer_number", "country"), "customer_number")
    )
    all_lines_levels = lit(["country", "all"])
    per_line_levels = lit(["cell", "line"])
    levels = when(col("all_lines"), all_lines_levels).otherwise(per_line_levels)
    grand_total_placeholder = lines.sparkSession.range(1).select(
        lit("all").alias("total_level")
    )
    country = when(col("total_level").isin("cell", "country"), col("country"))
    return (
        per_customer.withColumn("total_level", explode(levels))
        .unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy("total_level", "product_line", country.alias("country"))
        .agg(
            sum_or_zero("orders").alias("order_count"),
            count("customer_number").alias("customer_count"),
            money_total("value").alias("line_value"),
        )
    )


def line_country_independence(tables: SalesTables) -> DataFrame:
    """Compute observed and expected orders and the Pearson residual per product line and country.

    A positive residual means a product line sells better in a country than the marginal totals
    predict. The squared residuals sum to the table's chi-square statistic.
    """
    group_keys = ["product_line", "country"]
    customers = tables.customers.select("customer_number", "country")
    observed = materialize(
        bounded_join(customer_product_lines(tables), customers, "customer_number")
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(F.sum("order_count").alias("observed")),
        "line-country-orders",
    )
    total = F.sum("observed").cast("double")
    grid = build_full_grid(
        observed.groupBy("country").agg(total.alias("country_total")),
        observed.groupBy("product_line").agg(total.alias("line_total")),
    )
    expected = col("line_total") * col("country_total") / observed.agg(total).scalar()
    return (
        grid.join(observed, group_keys, "left")
        .fillna(0, ["observed"])
        .select(*group_keys, "observed", expected.alias("expected"))
        .withColumn("residual", (col("observed") - col("expected")) / sqrt("expected"))
    )
