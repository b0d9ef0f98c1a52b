"""Skew handling changes how rows are partitioned without changing the results."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_xor,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from salesnest.operators.ordering import with_row_number, with_running_total
from salesnest.operators.skew import hot_keys, many_to_many_join, skew_join
from tests.support import assert_rows_equal, get_executed_plan, collect_rows

NUM_ROWS = 24_000
pytestmark = pytest.mark.usefixtures("large_tables")


def skewed(spark, hot_key=7, identical=False, rows=NUM_ROWS) -> DataFrame:
    """Build a skewed DataFrame in which half of the rows have the key ``hot_key``."""
    is_hot = col("id") % 2 == 0
    key = when(is_hot, lit(hot_key).cast("long")).otherwise(col("id") % 997)
    value = when(is_hot & lit(identical), 0).otherwise(col("id"))
    return spark.range(0, rows, 1, 32).select(key.alias("key"), value.alias("value"))


def labels(spark) -> DataFrame:
    return spark.range(900).select(
        col("id").alias("key"), (col("id") * 2).alias("label")
    )


def get_max_partition_fraction(rows: DataFrame) -> float:
    partition_counts_df = rows.groupBy(spark_partition_id()).count()
    return partition_counts_df.agg(F.max("count") / F.sum("count")).first()[0]


def test_hot_keys_detects_only_skewed_keys(spark):
    assert len(hot_keys(skewed(spark), ["key"])) == 1
    assert hot_keys(spark.range(NUM_ROWS), ["id"]) == {}


def test_hot_key_sampling_is_deterministic(spark):
    # The sample is so small that nondeterministic sampling would often miss the hot key.
    results = [hot_keys(skewed(spark, rows=4_000), ["key"]) for _ in range(6)]
    assert all(result == results[0] for result in results)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", [7, 5_000, None], ids=["known", "unknown", "null"])
def test_skew_join_matches_plain_join(spark, how, hot):
    skewed_df = skewed(spark, hot)
    lookup_df = labels(spark)
    assert_rows_equal(
        skew_join(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("identical", [False, True], ids=["distinct rows", "copies"])
@pytest.mark.parametrize("hot", [7, None], ids=["known", "null"])
def test_skew_join_balances_partitions(spark, hot, identical):
    skewed_df = skewed(spark, hot, identical)
    lookup_df = labels(spark)
    assert get_max_partition_fraction(skewed_df.join(lookup_df, "key", "left")) > 0.5
    assert (
        get_max_partition_fraction(skew_join(skewed_df, lookup_df, "key", "left")) < 0.3
    )


def test_skew_join_handles_different_join_key_types(spark):
    skewed_df = skewed(spark)
    lookup_df = labels(spark).withColumn("key", col("key").cast("int"))
    assert_rows_equal(
        skew_join(skewed_df, lookup_df, "key"), skewed_df.join(lookup_df, "key")
    )


def test_skew_join_skips_salting_for_uniform_keys(spark):
    assert "_salt" not in get_executed_plan(
        skew_join(labels(spark), labels(spark), "key")
    )


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(labels(spark), labels(spark), "key", "full")


def test_many_to_many_join_handles_skew_on_both_sides(spark):
    left_df = skewed(spark, rows=6_000)
    right_df = skewed(spark, rows=6_000).withColumnRenamed("value", "other")
    joined_df = many_to_many_join(left_df, right_df, "key")
    checksum_exprs = [count("*"), bit_xor(xxhash64("key", "value", "other"))]
    assert_rows_equal(
        joined_df.agg(*checksum_exprs),
        left_df.join(right_df, "key").agg(*checksum_exprs),
    )
    assert get_max_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("hot", [7, None], ids=["known", "null"])
def test_running_total_of_skewed_group_matches_window_sum(spark, hot):
    rows = skewed(spark, hot)
    totals_df = with_running_total(
        rows, ["key"], [desc("value")], col("value"), "total"
    )
    window = Window.partitionBy("key").orderBy(desc("value"))
    assert_rows_equal(totals_df, rows.withColumn("total", F.sum("value").over(window)))


def test_row_number_follows_sort_order_and_balances_duplicates_across_partitions(spark):
    rows = skewed(spark, identical=True)
    numbered_df = with_row_number(rows, [desc("key"), asc("value")], "position")
    sorted_rows = sorted(collect_rows(rows), key=lambda row: (-row[0], row[1]))
    assert collect_rows(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 1)
    ]
    assert get_max_partition_fraction(numbered_df) < 0.3
