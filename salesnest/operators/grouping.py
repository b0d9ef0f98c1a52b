"""Grouping for sort-based aggregations, such as sketches and percentiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64


def summarise_by_code(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute ``df.groupBy(key).agg(*aggregates)``, faster for string keys with a common prefix.

    Spark's fast sort path compares only the first eight bytes of a key. Grouping by a leading hash
    makes those bytes differ between keys.
    """
    return df.groupBy(xxhash64(key).alias("_hash"), key).agg(*aggregates).drop("_hash")
