"""Unions and multiset comparison of DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from salesnest.functions.names import columns_except


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def union_allow_missing_columns(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def count_row_occurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences per side, as ``left_copies`` and ``right_copies``.

    The comparison is null-safe. One aggregation gives the difference in both directions, and
    partial aggregation before the shuffle prevents heavily duplicated rows from causing skew.
    """
    tagged = left.withColumn("_left", lit(True)).unionByName(
        right.withColumn("_left", lit(False))
    )
    return tagged.groupBy(*columns_except(left)).agg(
        count_if("_left").alias("left_copies"),
        count_if(~col("_left")).alias("right_copies"),
    )
