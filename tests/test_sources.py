"""Tests for reading and writing stores, collections and text dumps."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, raise_error

from salesnest import Batch, SalesDocuments, SalesTables, Store
from salesnest.migration.embedding import to_documents
from salesnest.reports import document
from salesnest.sources.files import Folder
from salesnest.sources.partitioning import Partitioning, choose_key_partitioning
from salesnest.sources.schemas import MissingColumnError
from tests import support
from tests.datasets import EDGE_CASE_STRINGS, table
from tests.support import assert_rows_equal

PAYMENT_HEADER = "customer_number,amount,check_number,payment_date\n"


def make_key_value_df(spark, *rows):
    values = ", ".join(f"({key}, '{value}')" for key, value in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS rows(key, value)")


def make_store_from_text(
    spark, folder: Path, file_format: str, table_name: str, text: str
) -> Store:
    (folder / f"{table_name}.{file_format}").write_text(text)
    return Store(spark, str(folder), file_format)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_collection_round_trip_preserves_values(
    spark, odd_folder, tmp_path, file_format
):
    documents_df = Store(spark, odd_folder).read("order_docs")
    store = Store(spark, str(tmp_path), file_format)
    store.collection("orders").write(documents_df)
    assert_rows_equal(store.read("orders"), documents_df)


def test_json_export_serializes_nulls_dates_and_decimals(spark, odd_folder, tmp_path):
    Store(spark, str(tmp_path), "json").write(
        "orders", Store(spark, odd_folder).read("order_docs")
    )
    lines = [
        line for file in tmp_path.glob("orders/*.json") for line in file.open("rb")
    ]
    documents_by_id = {doc["document_id"]: doc for doc in map(json.loads, lines)}
    assert (
        documents_by_id[7]["payments"] is None
        and documents_by_id[7]["order_details"] == []
    )
    assert documents_by_id[3]["payments"] == [
        {"amount": 5.0, "check_number": "K-1", "payment_date": "2024-02-01"},
        None,
        {"amount": None, "check_number": None, "payment_date": None},
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "xml"])
def test_spark_and_collection_readers_agree_after_each_write_mode(
    spark, tmp_path, file_format
):
    options = {"rowTag": "thing"}
    collection = Store(spark, str(tmp_path), file_format, options).collection("things")

    def assert_stored(expected):
        assert_rows_equal(
            spark.read.load(collection.path, file_format, **options), expected
        )
        assert_rows_equal(collection.read(), expected)

    collection.write(make_key_value_df(spark, (1, "a")))
    with pytest.raises(FileExistsError):
        collection.write(make_key_value_df(spark, (1, "a")))
    collection.write(make_key_value_df(spark, (1, "a")), "append")
    assert_stored([(1, "a"), (1, "a")])
    collection.write(make_key_value_df(spark, (2, "b")), "overwrite")
    assert_stored([(2, "b")])
    assert len(list(tmp_path.glob("_archive/things/*/replaced/part-*"))) == 2


def test_write_and_append_leave_no_extra_directories(spark, store):
    store.write("things", make_key_value_df(spark, (1, "a")))
    store.collection("things").write(make_key_value_df(spark, (2, "b")), "append")
    assert_rows_equal(store.read("things"), [(1, "a"), (2, "b")])
    dir_names = [
        entry.name for entry in Path(store.location).rglob("*") if entry.is_dir()
    ]
    assert dir_names == ["things"]


def test_append_rejects_externally_partitioned_table(spark, store):
    store.write("things", make_key_value_df(spark, (1, "a")), partition_by=["value"])
    with pytest.raises(FileExistsError, match="another tool"):
        store.collection("things").write(make_key_value_df(spark, (2, "b")), "append")
    assert_rows_equal(store.read("things"), [(1, "a")])


def test_failed_write_is_not_visible_and_retry_is_idempotent(spark, store):
    collection = store.collection("things")
    batch = Batch("second")
    collection.write(make_key_value_df(spark, (1, "a")))
    failing_df = spark.range(1).select(
        lit(2).alias("key"), raise_error("stop").cast("string")
    )
    with pytest.raises(Exception, match="stop"):
        collection.write(failing_df.toDF("key", "value"), "append", [batch])
    assert_rows_equal(collection.read(), [(1, "a")])
    for _ in range(2):
        collection.write(make_key_value_df(spark, (2, "b")), "append", [batch])
    assert_rows_equal(collection.read(), [(1, "a"), (2, "b")])


@pytest.mark.parametrize("moves_made", [0, 1, 2])
def test_merge_interrupted_during_file_moves_is_rolled_forward(
    spark, store, monkeypatch, moves_made
):
    collection = store.collection("things")
    batch = Batch("merge")
    original_move = Folder.move
    calls = []

    def move_or_fail(*args):
        if len(calls) == moves_made:
            raise OSError("the job was stopped")
        calls.append(original_move(*args))

    collection.write(
        make_key_value_df(spark, (1, "old")),
        partitioning=Partitioning("part", "key", "range"),
    )
    updates_df = make_key_value_df(spark, (1, "new"))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Folder, "move", move_or_fail)
        collection.replace(collection.section(updates_df, "key"), updates_df, [batch])
    assert store.collection("things").pending([batch]) == []
    assert_rows_equal(spark.read.parquet(collection.path), [(1, "new", 1)])


def test_section_includes_only_files_with_matching_keys(spark, tmp_path, large_tables):
    collection = Store(spark, str(tmp_path / "with space")).collection("things")
    collection.write(make_key_value_df(spark, (9, "far")))
    unmatched_files = set(collection.read().inputFiles())
    collection.write(
        make_key_value_df(spark, (1, "wanted"), (3, "near")).coalesce(1), "append"
    )
    section = collection.section(make_key_value_df(spark, (0, "wanted")), "value")
    assert_rows_equal(section.documents, [(1, "wanted"), (3, "near")])
    collection.replace(section, section.documents.filter("key = 3"))
    assert_rows_equal(collection.read(), [(3, "near"), (9, "far")])
    assert unmatched_files < set(collection.read().inputFiles())


@pytest.mark.parametrize("kind, size", [("range", 10), ("hash", 5)])
def test_section_by_partition_key_prunes_other_partitions(spark, store, kind, size):
    collection = store.collection("things")
    df = spark.range(50).selectExpr("id", "0 AS visits")
    collection.write(df, partitioning=Partitioning("part", "id", kind, size))
    section = collection.section(spark.range(23, 24), "id")
    for file in Path(collection.path).glob("part=*/*.parquet"):
        if f"{file.parent.name}/{file.name}" not in section.files:
            # Corrupt files that should be pruned, so that reading one fails the test.
            file.write_bytes(b"unreadable")
    for _ in range(2):
        section = collection.section(spark.range(23, 24), "id")
        collection.replace(
            section, section.documents.withColumn("visits", col("visits") + 1)
        )
    section_rows = collection.section(spark.range(23, 24), "id").documents.collect()
    assert (23, 2) in section_rows and len(section_rows) < 20


def test_partition_count_depends_on_table_size_not_outlier_keys(spark, store):
    keys_df = spark.range(20_000).union(spark.range(2**62, 2**62 + 1))
    df = store.write("keys", keys_df.withColumn("code", col("id").cast("string")))
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        for key in df.columns:
            assert (
                5
                <= df.select(choose_key_partitioning(df, key).value())
                .distinct()
                .count()
                <= 30
            )


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, store):
    collection = store.collection("things")
    collection.write(make_key_value_df(spark, (1, "a")))
    collection.write(
        make_key_value_df(spark, (2, "b")).withColumn("extra", lit(True)), "append"
    )
    assert_rows_equal(collection.read(), [(1, "a", None), (2, "b", True)])
    with pytest.raises(TypeError, match="value is stored as string"):
        collection.write(
            make_key_value_df(spark, (3, "c")).withColumn("value", lit(1)), "append"
        )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text() | st.text('\\Nnr0",\n\r\0 #'), min_size=40, max_size=60
    )
)
def test_dump_round_trip_preserves_arbitrary_text(spark, texts):
    rows = [
        (1, None, None, None, None, text, text) for text in (*texts, *EDGE_CASE_STRINGS)
    ]
    orders_df = table(spark, "customer_orders", [*rows, ()])
    assert_rows_equal(
        Store.scratch(spark, "dump", "dump").write("customer_orders", orders_df),
        orders_df,
    )


# Synthetic records that are deliberately malformed.
@pytest.mark.parametrize(
    "record",
    [
        "1,2.00,K",
        "1,2.00,K,2024-01-01,more",
        "one,2.00,K,2024-01-01",
        "1.5,2.00,K,2024-01-01",
        '1,"12,50",K,2024-01-01',
        "1,0.125,K,2024-01-01",
        "1,99999999999.00,K,2024-01-01",
        "1,2.00,K,2024-02-30",
        "1,2.00,K,2024",
        r"\N,bad,K,2024-01-01",
    ],
)
def test_dump_read_fails_on_malformed_record_even_if_query_skips_it(
    spark, tmp_path, record
):
    store = make_store_from_text(
        spark, tmp_path, "dump", "payments", PAYMENT_HEADER + record
    )
    with pytest.raises(Exception, match="is not a|MALFORMED|FAILED_READ_FILE"):
        store.read("payments").select("customer_number").dropna().collect()


@pytest.mark.parametrize(
    "file_format, text",
    [
        ("csv", "paymentDate,Bank,customerNumber,AMOUNT\n2024-01-02,007,1,2.50\n"),
        ("dump", "paymentDate,Bank,customerNumber,AMOUNT\n2024-01-02,007,1,2.50\n"),
        (
            "json",
            '{"paymentDate":"2024-01-02","Bank":"007","customerNumber":1,"AMOUNT":2.5}',
        ),
    ],
)
def test_text_sources_are_conformed_to_declared_schema(
    spark, tmp_path, file_format, text
):
    store = make_store_from_text(spark, tmp_path, file_format, "Receipts", text)
    payments_df = SalesTables.read(store, {"payments": "Receipts"}).payments
    assert payments_df.first().asDict() == {
        "customer_number": 1,
        "amount": Decimal("2.50"),
        "payment_date": date(2024, 1, 2),
        "Bank": "007",
    }


def test_external_documents_are_conformed_to_nested_schema(spark, shop, tmp_path):
    order_line = {
        "productCode": "P1",
        "quantityOrdered": 2,
        "priceEach": 9.15,
        "note": "kept",
    }
    order = {
        "_id": {"$oid": "1"},
        "customerNumber": 100,
        "orderDetails": [order_line],
        "payments": [],
    }
    store = make_store_from_text(spark, tmp_path, "json", "orders", json.dumps(order))
    documents = to_documents(shop).replacing(orders=SalesDocuments.read(store).orders)
    assert_rows_equal(
        documents.orders.select("order_details.note", "payments.amount"),
        [(["kept"], [])],
    )
    losses_df = document.sales_at_loss(documents).select("product_code", "price_each")
    assert_rows_equal(losses_df, [("P1", Decimal("9.15"))])


def test_floating_point_amounts_are_cast_to_decimal(spark, store):
    payments_df = spark.sql(
        "SELECT 1L AS customerNumber, 1.15D AS amount, 0.125D AS rate"
    )
    store.write("payments", payments_df)
    assert_rows_equal(store.read("payments"), [(1, Decimal("1.15"), 0.125)])


def test_missing_key_column_error_names_the_column(spark, tmp_path):
    store = make_store_from_text(spark, tmp_path, "csv", "payments", "amount\n1\n")
    with pytest.raises(
        MissingColumnError, match="payments has no column customer_number"
    ):
        SalesTables.read(store)["payments"]


def test_per_table_options_override_store_options(spark):
    options = {"payments:fetchsize": "10", "fetchsize": "1000"}
    store = Store(spark, "jdbc:sqlite:sales.db", "jdbc", options)
    assert store.options_for("offices")["fetchsize"] == "1000"
    assert store.options_for("payments") == {
        "url": "jdbc:sqlite:sales.db",
        "dbtable": "payments",
        "fetchsize": "10",
    }
