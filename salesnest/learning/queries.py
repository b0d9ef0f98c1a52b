"""Entry points for training and applying the models on a folder of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesnest.learning import prices, recommendations, segments, shipments
from salesnest.model import SalesTables

# Train/test split date: models train on earlier orders, and the rest are held out for testing.
CUTOFF = date(2023, 1, 1)


def learn_sale_price(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Train on lines ordered before ``cutoff`` and predict prices for those on or after it."""
    return prices.predict_later_prices(SalesTables.in_folder(spark, folder), cutoff)


def learn_late_shipment(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability of late shipment for each order on or after ``cutoff``."""
    return shipments.predict_late_shipments(
        SalesTables.in_folder(spark, folder), cutoff
    )


def learn_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer with purchases to one of six segments by product line spend."""
    return segments.segment_customers(SalesTables.in_folder(spark, folder))


def learn_product_recommendations(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend five products that each customer has not bought yet."""
    history = recommendations.purchase_history(
        SalesTables.in_folder(spark, folder), cutoff
    )
    return recommendations.recommend_products(history)
