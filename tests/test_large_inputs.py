"""Test that large inputs scale up partitions and avoid document shuffles with identical results."""

import pytest

from salesnest.catalog import discover_queries, get_reference_sql
from salesnest.operators import skew
from tests.shuffles import (
    SHUFFLE_PARTITIONS,
    get_shuffle_partition_counts,
    find_hash_shuffles,
    get_sort_input_columns,
    get_scaled_up_shuffle_keys,
    filter_document_shuffles,
)
from tests.support import assert_matches_sql, get_executed_plan, settings

QUERIES = discover_queries()


@pytest.fixture
def run(spark, odd_folder, plans):
    """Run a query on simulated large input, check it against its SQL and return its shuffles."""

    def run_and_verify(name):
        result_df = QUERIES[name](spark, odd_folder)
        plans.append(get_executed_plan(result_df))
        assert_matches_sql(result_df, odd_folder, get_reference_sql(QUERIES[name]))
        return find_hash_shuffles(plans)

    return run_and_verify


def test_product_sales_scales_up_partitions(run):
    assert {
        "order_number",
        "product_code, customer_number",
    } <= get_scaled_up_shuffle_keys(run("rel_product_sales"))


def test_relational_report_suite_scales_up_partitions(run):
    assert {
        "order_number",
        "product_code, customer_number",
    } <= get_scaled_up_shuffle_keys(run("rel_report_suite"))


def test_migration_acceptance_check_scales_up_partitions(spark, odd_folder, plans):
    comparison_df = QUERIES["compare_all_reports"](spark, odd_folder)
    assert {row["verdict"] for row in comparison_df.collect()} == {"accept"}
    assert "product_code, order_number, customer_number" in get_scaled_up_shuffle_keys(
        find_hash_shuffles(plans)
    )


def test_upsert_shuffles_only_changed_documents(run):
    shuffles = run("migrate_upsert_changes")
    assert "_file, _block" in get_scaled_up_shuffle_keys(
        filter_document_shuffles(shuffles)
    )
    assert all(
        num_partitions > SHUFFLE_PARTITIONS
        for _, _, num_partitions in filter_document_shuffles(shuffles)
    )


def test_consolidation_scales_up_line_aggregation_partitions(spark, odd_folder, plans):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        QUERIES["consolidate_order_stores"](spark, odd_folder)
    line_shuffles = [
        shuffle for shuffle in find_hash_shuffles(plans) if "price_each" in shuffle[0]
    ]
    assert get_scaled_up_shuffle_keys(line_shuffles) == {"order_number"}


def test_payment_refresh_scales_up_partitions(run):
    assert get_scaled_up_shuffle_keys(
        filter_document_shuffles(run("migrate_refresh_payments"))
    ) == {"customer_number"}


@pytest.mark.parametrize("pieces", [{}, {0: 2}], ids=["plain", "salted"])
def test_payment_refresh_does_not_sort_stored_documents(
    run, plans, monkeypatch, pieces
):
    monkeypatch.setattr(skew, "hot_keys", lambda df, keys: pieces)
    run("migrate_refresh_payments")
    order_sorts = [
        columns
        for columns in get_sort_input_columns(plans)
        if "order_number" in columns
    ]
    assert order_sorts and not any("payments" in columns for columns in order_sorts)


def test_skew_join_uses_sort_merge_when_size_is_unknown(spark, odd_folder, plans):
    documents_df = spark.read.parquet(f"{odd_folder}/order_docs.parquet")
    unknown_size_df = spark.createDataFrame([(1, 2)], "customer_number long, rank long")
    plan = get_executed_plan(
        skew.skew_join(documents_df, unknown_size_df, "customer_number", bulky=True)
    )
    assert get_scaled_up_shuffle_keys(find_hash_shuffles([plan])) == {"customer_number"}
    assert "SortMergeJoin" in plan


def test_line_pagination_scales_up_partitions_even_with_broadcast_orders(spark, run):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert "order_number" in get_scaled_up_shuffle_keys(
            run("migrate_order_line_pages")
        )


def test_line_country_paid_scales_up_partitions(run):
    assert "customer_number, product_line" in get_scaled_up_shuffle_keys(
        run("rel_line_country_paid")
    )


def test_customer_and_payment_joins_scale_up_partitions(run):
    shuffles = run("rel_line_country_paid")
    for column in ("line_count", "country", "paid"):
        assert (
            min(get_shuffle_partition_counts(shuffles, "customer_number", column))
            > SHUFFLE_PARTITIONS
        )


def test_recommendations_are_unchanged_with_more_partitions(spark, odd_folder, request):
    expected = sorted(
        QUERIES["learn_product_recommendations"](spark, odd_folder).collect()
    )
    request.getfixturevalue("plans")
    actual_df = QUERIES["learn_product_recommendations"](spark, odd_folder)
    shuffle_keys = get_scaled_up_shuffle_keys(
        find_hash_shuffles([get_executed_plan(actual_df)])
    )
    assert {"customer_number, product_code", "customer_number"} <= shuffle_keys
    assert sorted(actual_df.collect()) == expected


def test_contingency_table_scales_up_partitions(run):
    assert "customer_number, product_line" in get_scaled_up_shuffle_keys(
        run("line_country_independence")
    )


def test_contingency_table_country_join_scales_up_partitions(run):
    shuffles = run("line_country_independence")
    for column in ("order_count", "country"):
        assert (
            min(get_shuffle_partition_counts(shuffles, "customer_number", column))
            > SHUFFLE_PARTITIONS
        )


def test_line_country_orders_scales_up_partitions(run):
    assert "customer_number, product_line" in get_scaled_up_shuffle_keys(
        run("rel_line_country_orders")
    )


def test_unsold_product_lookup_scales_up_partitions(run):
    shuffles = run("rel_line_country_orders")
    assert (
        min(get_shuffle_partition_counts(shuffles, "product_code", "product_line"))
        > SHUFFLE_PARTITIONS
    )
    assert (
        min(get_shuffle_partition_counts(shuffles, "customer_number", "order_count"))
        > SHUFFLE_PARTITIONS
    )


def test_late_arriving_lines_join_only_affected_documents(run):
    assert "_file, _block" in get_scaled_up_shuffle_keys(run("stream_embed_late_lines"))


def test_large_monthly_batch_does_not_shuffle_embedded_payments(run):
    shuffles = run("migrate_resume")
    assert shuffles and not filter_document_shuffles(shuffles)
