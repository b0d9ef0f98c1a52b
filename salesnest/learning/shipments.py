"""Predict the probability that an order ships after its required date.

A logistic regression on features known at order time: the days allowed, the number of lines, the
month and the customer's country. Orders with identical features and label are aggregated into one
weighted row, so training iterates over a small table regardless of the number of orders.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    datediff,
    lit,
    log1p,
    month,
)

from salesnest.model import SalesTables
from salesnest.plans.lineage import materialize
from salesnest.reports.facts import lines_per_order, with_customer

FEATURES = ("days_allowed", "order_size", "month", "country")
# Feature hashing keeps the model size fixed regardless of the number of country spellings.
NUM_HASH_FEATURES = 1 << 14


def order_features(tables: SalesTables) -> DataFrame:
    """Build the features and ``shipped_late`` label for orders with order and required dates."""
    orders = tables.customer_orders.dropna(
        subset=["order_date", "required_date"]
    ).select(
        "order_number",
        "customer_number",
        "order_date",
        (col("shipped_date") > col("required_date")).alias("shipped_late"),
        # asinh scales like a logarithm, but is also defined for orders due before they were placed.
        asinh(datediff("required_date", "order_date")).alias("days_allowed"),
        month("order_date").cast("string").alias("month"),
    )
    return (
        with_customer(orders, tables, ["country"], "left")
        .join(lines_per_order(tables), "order_number", "left")
        .withColumn("order_size", log1p(coalesce("line_count", lit(0))))
        .select("order_number", "order_date", "shipped_late", *FEATURES)
    )


def with_late_probability(training: DataFrame, orders: DataFrame) -> DataFrame:
    """Fit on the labelled rows of ``training``, and add ``late_probability`` to ``orders``."""
    weighted_samples = materialize(
        training.filter(col("shipped_late").isNotNull())
        .groupBy(*FEATURES, col("shipped_late").cast("double").alias("label"))
        .agg(count("*").alias("orders")),
        "shipment-cases",
    )
    label_counts = dict(weighted_samples.groupBy("label").sum("orders").collect())
    if len(label_counts) < 2:
        # A classifier needs two classes, so fall back to the Laplace-smoothed base rate.
        base_rate = (label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2)
        return orders.withColumn("late_probability", lit(base_rate))
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES),
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
        ),
        LogisticRegression(weightCol="orders", regParam=0.002, maxIter=50, tol=1e-4),
    ]
    scored = Pipeline(stages=stages).fit(weighted_samples).transform(orders)
    late_probability = vector_to_array("probability")[1]
    return scored.select(*orders.columns, late_probability.alias("late_probability"))


def predict_late_shipments(tables: SalesTables, cutoff: date) -> DataFrame:
    """Train on the orders placed before ``cutoff``, and score those placed on or after it."""
    orders = materialize(order_features(tables), "order-features")
    is_before_cutoff = col("order_date") < cutoff
    scored = with_late_probability(
        orders.filter(is_before_cutoff), orders.filter(~is_before_cutoff)
    )
    return scored.select("order_number", "shipped_late", "late_probability")
