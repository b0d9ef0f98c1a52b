"""Top-k product recommendations for each customer.

A product's score is the probability that it is the customer's next new purchase: their affinity for
its product line, times its share of that line's buyers. Affinity is estimated from the customer's
own purchases, smoothed with the global purchase distribution as a prior.

To avoid a cross join with the whole catalogue, products are ranked by popularity within scopes (the
``shelf`` column): one per product line and one global. Scores decrease with rank, so for a customer
who owns n products in a scope, the top k new ones are among the first n + k. The pruning is exact.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    when,
)

from salesnest.model import SalesTables
from salesnest.operators.ordering import with_running_total
from salesnest.operators.skew import skew_join
from salesnest.plans.lineage import materialize
from salesnest.plans.sizing import in_bounded_tasks
from salesnest.reports import facts

NUM_RECOMMENDATIONS = 5
# Weight of the global prior, as a pseudo-count of purchases.
PRIOR_PURCHASES = 3.0
GLOBAL_SCOPE = "all"
_PURCHASE_KEY = ["customer_number", "product_code"]


def purchase_history(tables: SalesTables, cutoff: date) -> DataFrame:
    """Return the distinct pairs of known customer and product in orders before ``cutoff``."""
    prior_orders = tables.customer_orders.filter(col("order_date") < cutoff)
    order_lines = facts.lines_with_product(
        tables, ["order_number", "product_code"], ["product_line"]
    )
    order_lines = facts.with_order(
        order_lines, tables.replacing(customer_orders=prior_orders), ["customer_number"]
    )
    purchases = in_bounded_tasks(
        order_lines.drop("order_number"), _PURCHASE_KEY
    ).distinct()
    return facts.with_customer(purchases, tables, [])


def recommend_products(
    history: DataFrame, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's ``top_k`` products from ``history``, excluding their own purchases."""
    history = materialize(history, "purchase-history")
    scoped_purchases = history.select("customer_number", _explode_ranking_scopes())
    owned_counts = (
        in_bounded_tasks(scoped_purchases, scoped_purchases.columns)
        .groupBy("customer_number", "shelf")
        .agg(count("*").alias("owned"))
    )
    is_global_scope = col("shelf") == GLOBAL_SCOPE
    candidate_ranks = owned_counts.withColumn(
        "place", explode(sequence(lit(1), col("owned") + top_k))
    )
    customer_weight = when(is_global_scope, 0).otherwise(
        col("owned") * col("shelf_share")
    )
    rank_window = Window.partitionBy("customer_number").orderBy(
        desc("weight"), "product_code"
    )
    scoped_candidates = skew_join(
        candidate_ranks,
        materialize(_rank_products_by_popularity(history), "shelf-places"),
        ["shelf", "place"],
    )
    candidates = (
        in_bounded_tasks(scoped_candidates, _PURCHASE_KEY)
        .groupBy(*_PURCHASE_KEY)
        .agg(
            F.max(customer_weight + PRIOR_PURCHASES * col("overall_share")).alias(
                "weight"
            )
        )
        .join(history, _PURCHASE_KEY, "left_anti")
    )
    return (
        in_bounded_tasks(candidates, ["customer_number"])
        .withColumn("suggestion_rank", row_number().over(rank_window))
        .filter(col("suggestion_rank") <= top_k)
        .join(owned_counts.filter(is_global_scope), "customer_number")
        .select(
            "customer_number",
            "suggestion_rank",
            "product_code",
            (col("weight") / (col("owned") + PRIOR_PURCHASES)).alias("score"),
        )
    )


def _explode_ranking_scopes() -> Column:
    """Explode each row into its product-line and global scopes. A null line is its own scope."""
    line_scope = concat_ws(":", lit("line"), "product_line")
    return explode(array(line_scope, lit(GLOBAL_SCOPE))).alias("shelf")


def _rank_products_by_popularity(history: DataFrame) -> DataFrame:
    """Return each product's rank (``place``) and share of buyers in both of its scopes."""
    buyer_counts = history.groupBy("product_code", "product_line").agg(
        count("*").alias("buyers")
    )
    scoped_counts = materialize(
        buyer_counts.select("product_code", "buyers", _explode_ranking_scopes()),
        "shelves",
    )
    scope_totals = scoped_counts.groupBy("shelf").agg(
        F.sum("buyers").alias("shelf_buyers")
    )
    popularity_order = [desc("buyers"), asc("product_code")]
    ranked = with_running_total(
        scoped_counts, ["shelf"], popularity_order, lit(1), "place"
    )
    return skew_join(ranked, scope_totals, "shelf", keys_from=scoped_counts).select(
        "shelf",
        "place",
        "product_code",
        (col("buyers") / col("shelf_buyers")).alias("shelf_share"),
        (col("buyers") / history.agg(count("*")).scalar()).alias("overall_share"),
    )
