"""Test full, resumable and incremental migrations."""

import json
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, year

from salesnest import Batch, SalesTables, Store
from salesnest.catalog import get_reference_sql
from salesnest.documents import json_load
from salesnest.documents.repair import repair_migration, repair_orders
from salesnest.migration import incremental, queries
from salesnest.migration.consolidation import consolidate_orders
from salesnest.migration.embedding import order_documents, to_documents
from salesnest.migration.full import describe_collections, migrate
from salesnest.migration.resumable import migrate_by_month
from salesnest.migration.sync import sync_orders
from salesnest.sources.files import Folder
from salesnest.sources.schemas import COLLECTIONS
from tests.datasets import MAX_ID, table
from tests.support import assert_rows_equal, connect_duckdb, collect_rows


@pytest.fixture
def orders(store):
    return store.collection("orders")


@pytest.fixture(scope="module")
def odd(spark, odd_folder):
    return SalesTables.in_folder(spark, odd_folder)


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_migration_preserves_extra_columns_empty_arrays_and_null_offices(
    spark, shop, tmp_path, file_format
):
    annotated_tables = SalesTables(
        lambda name: shop[name].withColumn("a.note", lit(name))
    )
    documents = migrate(annotated_tables, Store(spark, str(tmp_path), file_format))
    orders = {row["order_number"]: row for row in documents.orders.collect()}
    assert orders[1]["a.note"] == "customer_orders"
    assert orders[1]["order_details"][0]["a.note"] == "order_details"
    assert orders[1]["payments"][0]["a.note"] == "payments"
    assert orders[3]["payments"] == orders[4]["order_details"] == []
    offices = dict(collect_rows(documents.employees, "employee_number", "office"))
    assert offices[12] == ("2", "Boston", "USA", None, "offices")
    assert offices[13] is None


def test_rerun_respects_error_append_and_overwrite_modes(shop, store):
    def migrate_and_count(mode):
        summary_df = describe_collections(migrate(shop, store, mode))
        return dict(collect_rows(summary_df, "collection", "document_count"))

    expected = {"products": 4, "customers": 6, "orders": 4, "employees": 4}
    assert migrate_and_count("error") == expected
    with pytest.raises(FileExistsError):
        migrate_and_count("error")
    assert migrate_and_count("append") == {
        name: 2 * count for name, count in expected.items()
    }
    assert migrate_and_count("overwrite") == expected


def test_existing_collection_aborts_entire_migration(shop, store):
    store.collection("employees").write(shop.employees)
    with pytest.raises(FileExistsError):
        migrate(shop, store)
    assert not store.collection("products").exists()


def test_failed_migration_resumes_without_data_loss_or_duplicates(
    shop, orders, monkeypatch
):
    assert migrate_by_month(shop, orders, 1, max_steps=1) == ["2022-02-01", "undated"]
    first_month_files = set(orders.read().inputFiles())

    def fail_commit(*args):
        raise OSError("stopped between the files and their record")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Folder, "publish_text", fail_commit)
        migrate_by_month(shop, orders, 1)

    assert migrate_by_month(shop, orders, 1) == []
    final_files = set(orders.read().inputFiles())
    assert first_month_files < final_files
    assert {Path(file).parent.name for file in final_files} == {
        f"order_month={month}" for month in ("2022-01-01", "2022-02-01", "undated")
    }
    assert_rows_equal(orders.read(), order_documents(shop))
    assert migrate_by_month(shop, orders) == []
    assert set(orders.read().inputFiles()) == final_files


def test_monthly_migration_rejects_existing_full_load(shop, orders):
    incremental.load_orders(shop, orders)
    with pytest.raises(FileExistsError):
        migrate_by_month(shop, orders)


@pytest.mark.parametrize("highest, first_new", [(70, 71), (MAX_ID, MAX_ID - 5)])
def test_appended_orders_take_precedence_in_deduplication(
    spark, shop, orders, highest, first_new
):
    orders.write(
        table(spark, "order_docs", [(highest, 1, 100, None, None, None, "earlier")])
    )
    sparse_orders_df = shop.customer_orders.union(
        table(spark, "customer_orders", [(MAX_ID, 100)])
    )
    incremental.load_orders(
        shop.replacing(customer_orders=sparse_orders_df), orders, "append"
    )
    deduplicated_df = repair_orders(orders.read(), orders, "overwrite")
    expected = [
        (1, None, 2),
        (2, None, 1),
        (3, None, 1),
        (4, None, 1),
        (MAX_ID, None, 1),
    ]
    assert_rows_equal(
        deduplicated_df.select("order_number", "status", "copies"), expected
    )
    assert_rows_equal(
        orders.read().select("document_id"),
        [(first_new + offset,) for offset in range(5)],
    )


def test_all_collections_are_readable_as_plain_parquet(spark, shop, store):
    for num_runs in (1, 2):
        migrate(shop, store, "append")
        for name in COLLECTIONS:
            stored_df = spark.read.parquet(store.path(name)).drop("load_number")
            assert_rows_equal(stored_df, to_documents(shop)[name].collect() * num_runs)


def test_repair_deduplicates_repeated_migrations_to_latest_run(shop, store):
    updated_tables = shop.replacing(products=shop.products.replace("Glider", "Kite"))
    for tables in (shop, shop, updated_tables):
        migrate(tables, store, "append")
    counts_df = repair_migration(store)["products"]
    assert_rows_equal(
        counts_df, [("P1", 3, 1), ("P2", 3, 1), ("P3", 3, 2), ("P4", 3, 1)]
    )
    assert set(collect_rows(repair_migration(store)["orders"], "copies")) == {(1,)}
    for name in COLLECTIONS:
        assert_rows_equal(store.read(name), to_documents(updated_tables)[name])


def test_batch_is_not_reapplied_after_repair(spark, shop, orders):
    for _ in range(2):
        incremental.load_orders(shop, orders, "append")
    payment_df = table(spark, "payments", [(101, 9)])
    incremental.add_payments(orders, payment_df, Batch("spring"))
    repair_orders(orders.read(), orders, "overwrite")
    incremental.add_payments(orders, payment_df, Batch("spring"))
    assert_rows_equal(
        orders.read().filter("order_number = 3").select("payments.amount"), [([9],)]
    )


def test_add_payments_distinguishes_duplicate_order_numbers_without_document_ids(
    spark, orders, store
):
    payloads = [
        json.dumps({"order_number": 5, "customer_number": number})
        for number in (100, 101)
    ]
    json_df = table(spark, "order_json", list(enumerate(payloads))).coalesce(1)
    json_load.load_orders(json_df, orders, store.collection("quarantine"))
    incremental.add_payments(
        orders, table(spark, "payments", [(100, 9)]), Batch("spring")
    )
    amounts_df = orders.read().select("customer_number", "payments.amount")
    assert_rows_equal(amounts_df, [(100, [9]), (101, None)])


def test_add_payments_is_idempotent_and_matches_full_migration(odd, orders):
    is_new = year("payment_date").eqNullSafe(2024)
    incremental.load_orders(
        odd.replacing(payments=odd.payments.filter(~is_new)), orders
    )
    for _ in range(2):
        incremental.add_payments(orders, odd.payments.filter(is_new), Batch("spring"))
    assert_rows_equal(orders.read(), order_documents(odd))


def test_add_payments_distinguishes_duplicate_order_numbers(spark, orders):
    orders.write(table(spark, "order_docs", [(1, 5, 100), (2, 5, 101), (3, None, 100)]))
    incremental.add_payments(
        orders, table(spark, "payments", [(100, 9)]), Batch("spring")
    )
    amounts_df = orders.read().select("document_id", "payments.amount")
    assert_rows_equal(amounts_df, [(1, [9]), (2, None), (3, [9])])


def test_apply_changes_handles_duplicate_and_out_of_order_events(
    spark, odd, odd_folder, store
):
    changes_df = Store(spark, odd_folder).read("order_changes")
    single_batch = store.collection("at_once")
    multi_batch = store.collection("piecemeal")
    for collection in (single_batch, multi_batch):
        incremental.load_orders(odd, collection)
    incremental.apply_changes(single_batch, changes_df, odd)
    is_older = col("change_id").isin(4, 7)
    for batch_df in (
        changes_df.filter(~is_older),
        changes_df.filter(is_older),
        changes_df,
    ):
        incremental.apply_changes(multi_batch, batch_df, odd)
    assert_rows_equal(multi_batch.read(), single_batch.read())


def test_deleted_order_is_restored_only_by_newer_change(spark, shop, orders):
    def apply_change(change_id, operation):
        change = (change_id, 1, operation, "2024-01-01", "2024-01-01", 103)
        incremental.apply_changes(orders, table(spark, "order_changes", [change]), shop)
        stored_df = orders.read().filter("order_number = 1")
        return collect_rows(stored_df, "order_details.product_code", "payments.amount")

    incremental.load_orders(shop, orders)
    assert apply_change(5, "delete") == []
    assert apply_change(4, "update") == []
    assert apply_change(6, "insert") == [(("P1", "P2"), (5,))]


def test_update_preserves_target_only_columns_and_lines(spark, shop, orders, store):
    annotated_tables = shop.replacing(
        customer_orders=shop.customer_orders.withColumn("note", lit("kept"))
    )
    incremental.load_orders(annotated_tables, orders)
    late_line_df = table(spark, "order_details", [(4, "P4", 1, 8)])
    incremental.add_lines(
        orders, late_line_df, store.collection("unmatched"), Batch("late")
    )
    change = (1, 4, "update", "2024-01-01", "2024-01-01", 103, None, None, None, "held")
    incremental.apply_changes(orders, table(spark, "order_changes", [change]), shop)
    stored_df = orders.read().filter("order_number = 4")
    actual = collect_rows(stored_df, "status", "note", "order_details.product_code")
    assert actual == [("held", "kept", ("P4",))]


def test_updated_order_moves_to_new_month_partition(spark, shop, orders):
    migrate_by_month(shop, orders)
    change = (1, 1, "update", "2024-01-01", "2024-01-01", 100, "2022-02-03")
    incremental.apply_changes(orders, table(spark, "order_changes", [change]), shop)
    month_counts_df = spark.read.parquet(orders.path).groupBy("order_month").count()
    assert_rows_equal(month_counts_df, [("2022-02-01", 3), ("undated", 1)])


@pytest.mark.parametrize("seed", [0, 1])
def test_random_incremental_updates_match_full_migration(spark, store, orders, seed):
    rng = random.Random(seed)
    customer_by_order = {1: 1, 2: 1, 3: 2}
    lines = []
    payments = []

    def build_source_tables() -> SalesTables:
        return SalesTables.of(
            customer_orders=table(
                spark, "customer_orders", list(customer_by_order.items())
            ),
            order_details=table(spark, "order_details", lines),
            payments=table(spark, "payments", payments),
        )

    def add_random_lines(step: int) -> None:
        new_rows = [(rng.randint(1, 4), "P1", rng.randint(1, 9), 1) for _ in range(8)]
        lines.extend(new_rows)
        late_lines_df = table(spark, "order_details", new_rows)
        incremental.add_lines(
            orders, late_lines_df, store.collection("unmatched"), Batch("lines", step)
        )

    def add_random_payments(step: int) -> None:
        new_rows = [(rng.randint(1, 3), rng.randint(1, 99)) for _ in range(6)]
        payments.extend(new_rows)
        incremental.add_payments(
            orders, table(spark, "payments", new_rows), Batch("payments", step)
        )

    def apply_random_changes(step: int) -> None:
        changes = []
        for number, operation in zip(
            rng.sample(range(1, 5), 3), ("delete", "update", "insert")
        ):
            customer_by_order[number] = rng.randint(1, 3)
            changes.append(
                (
                    step,
                    number,
                    operation,
                    "2024-01-01",
                    "2024-01-01",
                    customer_by_order[number],
                )
            )
        del customer_by_order[changes[0][1]]
        incremental.apply_changes(
            orders, table(spark, "order_changes", changes), build_source_tables()
        )

    incremental.load_orders(build_source_tables(), orders)
    for step, update in enumerate(
        [add_random_lines, add_random_payments, apply_random_changes] * 2
    ):
        update(step)
    assert_rows_equal(
        spark.read.parquet(orders.path), order_documents(build_source_tables())
    )


def test_sync_reports_and_applies_each_change_type_idempotently(spark, shop, orders):
    incremental.load_orders(shop, orders)
    extra_orders_df = table(spark, "customer_orders", [(4, 103), (None, 101)])
    incremental.load_orders(
        shop.replacing(customer_orders=extra_orders_df), orders, "append"
    )
    duplicate_line_df = table(spark, "order_details", [(2, "P2", 1, 18, 2)])
    updated_tables = shop.replacing(
        customer_orders=shop.customer_orders.replace(3, 99, "order_number"),
        order_details=shop.order_details.replace(3, 7, "quantity_ordered").union(
            duplicate_line_df
        ),
    )
    assert_rows_equal(
        sync_orders(orders, updated_tables, Store.scratch(spark, "report")),
        [
            (None, "delete", 0, 0, 0, 0, 0, 0),
            (2, "update", 2, 1, 0, 0, 3, 2),
            (3, "delete", 0, 1, 0, 0, 0, 0),
            (4, "update", 0, 0, 0, 0, 0, 1),
            (99, "insert", 1, 0, 0, 0, 1, 0),
        ],
    )
    assert_rows_equal(
        orders.read().drop("load_number"), order_documents(updated_tables)
    )
    files = orders.read().inputFiles()
    assert sync_orders(orders, updated_tables, Store.scratch(spark, "report")).isEmpty()
    assert sorted(orders.read().inputFiles()) == sorted(files)


def test_consolidation_applies_precedence_and_records_superseded_and_invalid_rows(
    spark, shop, store
):
    documents_df = table(
        spark, "order_docs", [(7, 1, 107), (8, 1, 108), (9, None, 109)]
    )
    payloads = [
        {"order_number": number, "customer_number": 200}
        for number in (1, 2, 2, None, "3")
    ]
    export_df = table(spark, "order_json", list(enumerate(map(json.dumps, payloads))))
    consolidated_df = consolidate_orders(
        documents_df, export_df, order_documents(shop), store
    )
    assert_rows_equal(
        consolidated_df.select(
            "order_number", "source", "source_id", "candidate_count", "payments.amount"
        ),
        [
            (1, "store", 8, 4, None),
            (2, "export", 2, 3, None),
            (3, "flat", None, 1, []),
            (4, "flat", None, 1, [5]),
        ],
    )
    assert_rows_equal(
        store.read("superseded_orders").select("order_number", "source", "source_id"),
        [
            (1, "store", 7),
            (1, "export", 0),
            (1, "flat", None),
            (2, "export", 1),
            (2, "flat", None),
        ],
    )
    assert_rows_equal(
        store.read("quarantine").select("source", "source_id", "reason"),
        [("store", 9, "no_key"), ("export", 3, "no_key"), ("export", 4, "bad_type")],
    )


def test_consolidation_of_sample_data_matches_python_reference(spark, sample_data):
    folder = str(sample_data / "sf0.001")
    source = Store(spark, folder)
    upsert_sql = get_reference_sql(queries.migrate_upsert_changes)
    select_exprs = ("order_number", "status", "coalesce(size(order_details), 0)")
    export_df = (
        json_load.parse_orders(source.read("order_json"))
        .sort("line_id")
        .select("document.*")
    )
    by_ascending_precedence = {
        "flat": connect_duckdb(folder)
        .sql(upsert_sql)
        .select("order_number, status, line_count")
        .fetchall(),
        "export": collect_rows(export_df.selectExpr(*select_exprs)),
        "store": collect_rows(
            source.read("order_docs").sort("document_id").selectExpr(*select_exprs)
        ),
    }
    selected, counts = {}, Counter()
    for name, candidates in by_ascending_precedence.items():
        selected |= {row[0]: (*row, name) for row in candidates if row[0] is not None}
        counts.update(row[0] for row in candidates)
    consolidated_df = queries.consolidate_order_stores(spark, folder)
    assert_rows_equal(
        consolidated_df.select(
            "order_number", "status", "line_count", "source", "candidate_count"
        ),
        [(*row, counts[number]) for number, row in selected.items()],
    )
