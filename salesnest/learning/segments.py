"""Customer segments: k-means on the share of each customer's spending per product line."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit, struct, to_json, transform
from pyspark.sql.types import StructType

from salesnest.functions.money import to_cents, money_total
from salesnest.model import SalesTables
from salesnest.operators.nesting import collect_sorted_list
from salesnest.operators.ordering import with_row_number
from salesnest.operators.skew import skew_join
from salesnest.plans.lineage import materialize
from salesnest.reports.facts import spending_by_product_line

NUM_SEGMENTS = 6


def build_spending_profiles(spending: DataFrame) -> DataFrame:
    """Return each customer's total ``purchased`` and a sparse ``features`` vector of its shares.

    ``spending`` has one row per customer and product line, and every line gets its own dimension.
    """
    product_lines = spending.select("product_line").distinct()
    product_lines = materialize(
        with_row_number(product_lines, [col("product_line")], "place"), "product-lines"
    )
    cents = to_cents(col("purchased"))
    entry = struct((col("place") - 1).alias("dimension"), cents.alias("cents"))
    # Divide integer cents so that customers with equal proportions get identical vectors.
    shares = transform("entries.cents", lambda line_cents: line_cents / col("cents"))
    features = _sparse_vector(product_lines.count(), col("entries.dimension"), shares)
    return (
        skew_join(spending, product_lines, "product_line")
        .groupBy("customer_number")
        .agg(
            collect_sorted_list(entry).alias("entries"),
            money_total("purchased").alias("purchased"),
        )
        .withColumn("cents", cents)
        .select("customer_number", "purchased", features.alias("features"))
    )


def segment_customers(
    tables: SalesTables, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Assign a zero-based ``segment`` to every customer who bought from a non-null product line."""
    spending = spending_by_product_line(tables).filter(col("product_line").isNotNull())
    profiles = materialize(
        build_spending_profiles(materialize(spending, "spending")), "profiles"
    )
    if profiles.isEmpty():
        return profiles.select("customer_number", "purchased", lit(0).alias("segment"))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=30, tol=1e-3, predictionCol="segment"
    )
    return kmeans.fit(profiles).transform(profiles).drop("features")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via ``from_json``, since no built-in function creates one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(
        to_json(struct(vector)), StructType().add("vector", VectorUDT())
    ).vector
