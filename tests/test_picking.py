"""Test that selecting rows by position matches the equivalent semi and anti joins."""

from salesnest.operators.picking import split_by_match
from tests.support import assert_rows_equal, get_executed_plan


def test_split_matches_semi_and_anti_joins_across_files_and_blocks(spark, store, plans):
    df = spark.range(0, 27_000, 1, 3).selectExpr("id", "nullif(id % 5000, 7) AS key")
    stored_df = store.write("rows", df)
    keys_df = spark.range(0, 9000, 3).selectExpr("nullif(id % 6000, 9) AS key")
    matched_df, unmatched_df = split_by_match(stored_df, keys_df, "key")
    assert "_block" in get_executed_plan(matched_df)
    assert_rows_equal(
        matched_df, stored_df.join(keys_df, "key", "left_semi").select("id", "key")
    )
    assert_rows_equal(
        unmatched_df, stored_df.join(keys_df, "key", "left_anti").select("id", "key")
    )
