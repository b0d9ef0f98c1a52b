"""Predict a product's typical sale price for a given quantity.

The model is ``price = cost * exp(markup) * quantity ** elasticity``, with a markup per product and
a global elasticity for the volume discount. Markups use medians to be robust to clearance sales.
Products with little history are shrunk towards their product line's mean, which is in turn shrunk
towards the global mean. Training takes a single aggregation over the order lines.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    struct,
    try_divide,
)

from salesnest.model import SalesTables
from salesnest.operators.grouping import summarise_by_code
from salesnest.operators.skew import skew_join
from salesnest.plans.lineage import materialize
from salesnest.reports.facts import with_order

# Weight of the parent group's prior, as an equivalent number of order lines.
PRIOR_LINES = 1.0
# Clip the elasticity so that a fit on a small sample cannot produce extreme prices.
MAX_ELASTICITY = 1.0
MEDIAN_ACCURACY = 200


def fit_price_list(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Fit on ``lines``; return each product's ``unit_price`` at quantity 1 and the ``elasticity``.

    Quantities, prices and costs must all be positive.
    """
    costs = products.select(
        "product_code", struct("product_line").alias("group"), "buy_price"
    )
    log_quantity = log("quantity_ordered")
    log_price = log("price_each")
    product_stats = summarise_by_code(
        lines,
        "product_code",
        count("*").alias("lines"),
        avg(log_quantity).alias("usual_size"),
        percentile_approx(log_price, 0.5, MEDIAN_ACCURACY).alias("usual_price"),
        regr_sxx(log_price, log_quantity).alias("size_variation"),
        regr_sxy(log_price, log_quantity).alias("covariation"),
    )
    product_stats = materialize(
        product_stats.join(costs, "product_code"), "price-history"
    )

    slope = product_stats.agg(
        try_divide(F.sum("covariation"), F.sum("size_variation"))
    ).first()[0]
    elasticity = max(-MAX_ELASTICITY, min(MAX_ELASTICITY, slope or 0.0))
    markup = col("usual_price") - log("buy_price") - elasticity * col("usual_size")
    global_markup = coalesce(product_stats.agg(avg(markup)).scalar(), lit(0.0))
    group_markups = product_stats.groupBy("group").agg(
        avg(markup).alias("group_markup"), count("*").alias("group_products")
    )
    product_markups = product_stats.select(
        "product_code", "lines", markup.alias("own_markup")
    )
    smoothed_markup = _shrink_to_prior(
        "own_markup",
        "lines",
        _shrink_to_prior("group_markup", "group_products", global_markup),
    )
    return (
        skew_join(costs, group_markups, "group", "left")
        .join(product_markups, "product_code", "left")
        .select(
            "product_code",
            (col("buy_price") * exp(smoothed_markup)).alias("unit_price"),
            lit(elasticity).alias("elasticity"),
        )
    )


def predict_later_prices(tables: SalesTables, cutoff: date) -> DataFrame:
    """Train on lines ordered before ``cutoff`` and predict prices for those on or after it."""
    columns = ["order_number", "product_code", "quantity_ordered", "price_each"]
    sales = tables.order_details.filter(
        "quantity_ordered > 0 AND price_each > 0"
    ).select(*columns)

    def filter_sales(order_condition: Column) -> DataFrame:
        orders = tables.customer_orders.filter(order_condition)
        return with_order(sales, tables.replacing(customer_orders=orders), [])

    products = tables.products.filter(col("buy_price") > 0)
    price_list = fit_price_list(filter_sales(col("order_date") < cutoff), products)
    predicted_price = col("unit_price") * F.pow("quantity_ordered", "elasticity")
    test_df = filter_sales(col("order_date") >= cutoff)
    return skew_join(test_df, price_list, "product_code", keys_from=sales).select(
        *columns, predicted_price.alias("predicted_price")
    )


def _shrink_to_prior(estimate_column: str, count_column: str, prior: Column) -> Column:
    """Shrink the estimate towards ``prior``, giving the estimate more weight as its count grows."""
    weight = col(count_column) / (col(count_column) + PRIOR_LINES)
    return prior + coalesce(weight * (col(estimate_column) - prior), lit(0.0))
