"""Test that the data quality checks accept a correct migration and reject a corrupted one."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import upper

from salesnest import SalesTables, Store
from salesnest.migration.full import migrate
from salesnest.quality import acceptance, integrity, losses, profiling
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def odd(spark, odd_folder):
    return SalesTables.in_folder(spark, odd_folder)


@pytest.fixture(scope="module")
def migrated_shop(spark, shop):
    return migrate(shop, Store.scratch(spark, "shop"))


def test_union_of_accepted_and_rejected_lines_equals_input(odd, store):
    accepted_df, rejected_df = integrity.quarantine_lines(odd, store)
    assert_rows_equal(accepted_df.union(rejected_df.drop("reason")), odd.order_details)


def test_audit_stores_dropped_rows_with_all_columns(shop, store):
    losses.audit_losses(shop, store)
    assert_rows_equal(store.read("order_details"), [(99, "P3", 1, 4, 1)])
    assert_rows_equal(store.read("payments"), [(102, 25, None, None)])
    assert_rows_equal(store.read("offices"), [("3", "Tokyo", "Japan", None)])


def test_round_trip_check_detects_modified_values(shop, migrated_shop):
    uppercased_df = migrated_shop.customers.withColumn("country", upper("country"))
    result_df = losses.verify_round_trip(
        shop, migrated_shop.replacing(customers=uppercased_df)
    )
    assert_rows_equal(result_df.filter("extra_rows > 0"), [("customers", 6, 6, 3, 3)])


@pytest.mark.parametrize("place", ["id < 1100", "id >= 98900", "id % 90 = 0"])
def test_heavy_hitter_near_threshold_is_detected_regardless_of_position(spark, place):
    df = spark.range(0, 100_000, 1, 7).selectExpr(f"if({place}, -1, id) AS key")
    heavy_hitters_df = profiling.find_heavy_hitters(df, "key")
    assert_rows_equal(heavy_hitters_df, [(-1, 100_000, df.filter("key = -1").count())])


def test_acceptance_explains_every_difference_in_correct_migration(
    shop, migrated_shop, store
):
    accepted, findings_df = acceptance.assess_migration(shop, migrated_shop, store)
    assert accepted
    assert_rows_equal(
        findings_df.filter("outcome != 'same'")
        .groupBy("question", "explanation")
        .count(),
        [
            (2, acceptance.EMPTY_SUM, 2),
            (3, acceptance.LOST_OFFICE, 1),
            (3, acceptance.NO_OFFICE, 1),
            (3, acceptance.NULL_COUNTRY, 1),
            (4, acceptance.LOST_LINES, 1),
            (4, acceptance.NOT_ORDERED, 1),
            (5, acceptance.LOST_PAYMENTS, 1),
            (6, acceptance.NO_CUSTOMER, 1),
            (6, acceptance.NOT_FEATURED, 2),
            (6, acceptance.PLACEHOLDER, 2),
            (7, acceptance.NO_CUSTOMER, 2),
            (7, acceptance.PLACEHOLDER, 3),
            (8, acceptance.LOST_LINES, 1),
            (9, acceptance.NO_CUSTOMER, 1),
            (10, acceptance.EMPTY_ORDER, 1),
        ],
    )


def test_acceptance_passes_with_edge_case_rows(spark, odd, store):
    documents = migrate(odd, Store.scratch(spark, "odd"))
    assert acceptance.assess_migration(odd, documents, store).accepted


def test_missing_payment_fails_acceptance_even_where_differences_are_expected(
    shop, migrated_shop, store
):
    corrupted_df = migrated_shop.orders.withColumn(
        "payments", F.slice("payments", 1, 1)
    )
    result = acceptance.assess_migration(
        shop, migrated_shop.replacing(orders=corrupted_df), store
    )
    assert not result.accepted
    unexplained_df = result.findings.filter("outcome = 'unexplained'")
    assert {question for (question,) in collect_rows(unexplained_df, "question")} == {
        2,
        3,
        5,
        7,
        10,
    }
