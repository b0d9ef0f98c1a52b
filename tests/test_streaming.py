"""A streaming query that fails mid-batch produces the same result after a restart."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from salesnest import SalesTables, Store
from salesnest.catalog import discover_queries, get_reference_sql
from salesnest.session import ROCKSDB_STATE_SETTINGS
from salesnest.sources.files import Folder
from salesnest.sources.partitioning import choose_key_partitioning
from salesnest.sources.schemas import SCHEMAS
from salesnest.streaming import jobs, queries, reports
from salesnest.streaming.documents import build_empty_order_documents
from salesnest.streaming.lookups import build_partitioned_lookup
from salesnest.streaming.replay import replay
from salesnest.streaming.runner import StreamRun, read_parquet_stream
from tests.datasets import table, write_tables
from tests.support import assert_matches_sql, assert_rows_equal, settings

STREAMING_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name.startswith("stream_")
}


@pytest.mark.parametrize(
    "stored", [False, True], ids=["before storing", "after storing"]
)
@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_recovers_from_failure_in_second_batch(
    spark, odd_folder, monkeypatch, name, stored
):
    original_publish = Folder.publish_text
    failures = []

    def publish_or_fail(folder, file_name, text):
        should_fail = not failures and 1 in json.loads(text)["batches"].values()
        if stored or not should_fail:
            original_publish(folder, file_name, text)
        if should_fail:
            failures.append(file_name)
            raise OSError("the job was stopped")

    def replay_with_restart(job, *args):
        def run_with_restart(context):
            stream = job(context)
            try:
                stream.awaitTermination()
            except StreamingQueryException:
                return job(context)
            return stream

        replay(run_with_restart, *args)

    monkeypatch.setattr(Folder, "publish_text", publish_or_fail)
    monkeypatch.setattr(queries, "replay", replay_with_restart)
    result_df = STREAMING_QUERIES[name](spark, odd_folder)
    assert failures
    assert_matches_sql(
        result_df, odd_folder, get_reference_sql(STREAMING_QUERIES[name])
    )


def test_running_stream_updates_report_after_each_batch(spark, shop, store):
    def append_input(table_name, rows):
        table(spark, table_name, rows).coalesce(1).write.mode("append").parquet(
            store.path(table_name)
        )

    table_names = ("order_details", "payments")
    for name in table_names:
        append_input(name, [])
    input_streams = [
        read_parquet_stream(spark, store.path(name), SCHEMAS[name], files_per_batch=1)
        for name in table_names
    ]
    balances = store.collection("balances")
    config = StreamRun(store.path("position"), "0 seconds")
    stream = reports.track_balances(
        *input_streams, shop.customer_orders, balances, config
    )
    try:
        append_input("payments", [(100, 10)])
        stream.processAllAvailable()
        assert_rows_equal(balances.read(), [(100, 0, 10, 10, True)])
        append_input("order_details", [(1, "P1", 2, 5), (99, "P1", 1, 1)])
        stream.processAllAvailable()
        assert_rows_equal(balances.read(), [(100, 10, 10, 0, False)])
    finally:
        stream.stop()


def make_row_with_id(table_name: str, row_id: int) -> tuple:
    """Build a row for the given table, deriving its order, customer and product keys from ``row_id``."""
    order_line = (f"P{row_id}", 1, 5)
    return {
        "customer_orders": (row_id, row_id),
        "order_details": (row_id, *order_line),
        "payments": (row_id, 2),
        "products": (f"P{row_id}", f"Model {row_id**7}"),
        "order_docs": (row_id, row_id, row_id, *(None,) * 5, [order_line]),
        "order_changes": (row_id, row_id, "update", "2024-01-01", "2024-01-01"),
    }[table_name]


@pytest.mark.parametrize(
    "job, feeds",
    [
        (jobs.migrate_orders, ["customer_orders"]),
        (jobs.embed_lines, ["order_details"]),
        (jobs.balances, ["order_details", "payments"]),
        (jobs.product_sales, ["order_docs"]),
        (jobs.order_states, ["order_changes"]),
    ],
)
def test_small_batch_reads_only_matching_partitions(spark, tmp_path, store, job, feeds):
    def append_input_and_run_job(row_ids):
        for name in feeds:
            df = table(
                spark, name, [make_row_with_id(name, row_id) for row_id in row_ids]
            )
            df.coalesce(1).write.mode("append").parquet(f"{context.inbox}/{name}")
        job(context).awaitTermination()

    static_table_names = ("customer_orders", "order_details", "payments", "products")
    rows_by_table = {
        name: [make_row_with_id(name, row_id) for row_id in range(2000)]
        for name in static_table_names
    }
    tables = SalesTables.in_folder(spark, write_tables(tmp_path, rows_by_table))
    context = jobs.Wiring(
        str(tmp_path / "inbox"), tables, store, StreamRun(store.path("position"))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        if job is jobs.embed_lines:
            empty_orders_df = build_empty_order_documents(
                tables.customer_orders, SCHEMAS["order_details"]
            )
            store.collection("orders").write(
                empty_orders_df,
                partitioning=choose_key_partitioning(empty_orders_df, "order_number"),
            )
        append_input_and_run_job(range(0, 2000, 100))
        unmatched_files = []
        for partition_dir in Path(store.location).rglob("*_*=*"):
            key = partition_dir.name.rpartition("_")[0]
            sql_literal = "'P7'" if key == "product_code" else "7"
            if "_archive" not in partition_dir.parts and not is_partition_dir_for(
                spark, partition_dir, key, sql_literal
            ):
                unmatched_files += partition_dir.glob("*.parquet")
        for file in unmatched_files:
            # Corrupt files that should be pruned, so that reading one fails the test.
            file.write_bytes(b"unreadable")
        append_input_and_run_job([7])
    assert unmatched_files and all(file.exists() for file in unmatched_files)


def is_partition_dir_for(
    spark, partition_dir: Path, key: str, sql_literal: str
) -> bool:
    collection = Store(spark, str(partition_dir.parents[1])).collection(
        partition_dir.parent.name
    )
    files = collection.section(spark.sql(f"SELECT {sql_literal} AS {key}"), key).files
    partition_names = {Path(file).parent.name for file in files}
    assert len(partition_names) <= 1
    return partition_dir.name in partition_names


def test_partitioned_lookup_is_rebuilt_only_when_source_changes(spark, store):
    def read_lookup():
        source_df = spark.read.parquet(store.path("table"))
        return build_partitioned_lookup(
            source_df, "id", StreamRun(store.path("position")), "table"
        )(spark.range(9))

    spark.range(3).write.parquet(store.path("table"))
    assert read_lookup().inputFiles() == read_lookup().inputFiles()
    spark.range(3, 5).write.mode("append").parquet(store.path("table"))
    assert_rows_equal(read_lookup(), spark.range(5))


def test_stream_uses_rocksdb_state_store_without_changing_session_config(
    spark, odd_folder, shop, store
):
    store.write("order_changes", Store(spark, odd_folder).read("order_changes"))
    context = jobs.Wiring(
        store.location, shop, store, StreamRun(store.path("position"))
    )
    stream = jobs.daily_changes(context)
    stream.awaitTermination()
    assert "rocksdb" in str(stream.lastProgress["stateOperators"][0]["customMetrics"])
    assert all(spark.conf.get(name, None) is None for name in ROCKSDB_STATE_SETTINGS)
