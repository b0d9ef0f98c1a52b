"""End-to-end CLI tests covering migration from flat tables, acceptance checks and maintenance."""

import pytest

from salesnest import Store
from salesnest.catalog import discover_queries
from salesnest.cli import main
from tests.datasets import table
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("spark")


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_migration_is_accepted_until_payments_are_duplicated(
    spark, shop_folder, tmp_path, capsys
):
    source_args = ("--source", shop_folder)
    store_dir = tmp_path / "collections"
    assert run("migrate", *source_args, "--target", store_dir) == 0
    report_args = ("--target", tmp_path / "reports", "--target-format", "csv")
    assert (
        run("report", "document", "--source", store_dir, *report_args, "--questions", 1)
        == 0
    )
    report_df = Store(spark, str(tmp_path / "reports"), "csv").read(
        "doc_customers_without_orders"
    )
    assert report_df.count() == 3
    assert (
        run(
            "accept",
            *source_args,
            "--collections",
            store_dir,
            "--target",
            tmp_path / "first"
        )
        == 0
    )
    assert (
        run(
            "add-payments", *source_args, "--target", store_dir, "--batch", "twice over"
        )
        == 0
    )
    assert (
        run(
            "accept",
            *source_args,
            "--collections",
            store_dir,
            "--target",
            tmp_path / "second"
        )
        == 1
    )
    assert capsys.readouterr().out.endswith("Rejected\n")


def test_migrate_by_month_apply_changes_and_compact(spark, odd_folder, tmp_path):
    path_args = ("--source", odd_folder, "--target", tmp_path)
    assert run("migrate-by-month", *path_args) == 0
    assert run("apply-changes", *path_args) == 0
    assert run("compact", "orders", "--target", tmp_path, "--by", "order_number") == 0
    partition_columns = {
        file.parent.name.split("=")[0] for file in tmp_path.glob("orders/*/*.parquet")
    }
    assert partition_columns == {"order_number_range"}
    orders_df = Store(spark, str(tmp_path)).read("orders").select("order_number")
    assert_rows_equal(orders_df.filter("order_number IN (2, 500)"), [(500,)])


def test_stream_restart_does_not_duplicate_alerts(
    spark, shop, shop_folder, store, tmp_path
):
    store.write("order_details", shop.order_details)
    path_args = (
        "--inbox",
        store.location,
        "--source",
        shop_folder,
        "--target",
        tmp_path,
    )
    for _ in range(2):
        assert (
            run(
                "stream",
                "loss-alerts",
                *path_args,
                "--checkpoint",
                tmp_path / "position"
            )
            == 0
        )
    alerts_df = Store(spark, str(tmp_path)).read("loss_alerts")
    assert_rows_equal(
        alerts_df.select("order_number", "loss"), [(1, 2), (2, 3), (2, 2), (99, 1)]
    )


@pytest.mark.parametrize(
    "command, shown, stored",
    [
        ("quarantine", "no_quantity", "order_details/outcome=accepted"),
        ("audit", "payments", "offices"),
        ("load-json", "malformed", "quarantine"),
    ],
)
def test_quality_checks_write_and_print_results(
    odd_folder, tmp_path, capsys, command, shown, stored
):
    assert run(command, "--source", odd_folder, "--target", tmp_path) == 0
    assert shown in capsys.readouterr().out and (tmp_path / stored).is_dir()


def test_repair_in_place_and_export_as_json(spark, store, tmp_path):
    store.collection("orders").write(
        table(spark, "order_docs", [(1, 5), (2, 5), (3, 6)])
    )
    assert run("repair", "--target", store.location) == 0
    export_args = ("--target", tmp_path / "export", "--target-format", "json")
    assert run("convert", "orders", "--source", store.location, *export_args) == 0
    exported_df = spark.read.json(str(tmp_path / "export" / "orders"))
    assert_rows_equal(
        exported_df.select("document_id", "order_number"), [(2, 5), (3, 6)]
    )


def test_repair_all_sync_publish_and_consolidate(spark, shop_folder, tmp_path, capsys):
    source_args = ("--source", shop_folder)
    store_dir = tmp_path / "collections"
    for _ in range(2):
        assert (
            run("migrate", *source_args, "--target", store_dir, "--mode", "append") == 0
        )
    assert run("repair-all", "--target", store_dir) == 0
    assert "customers: 6 keys had several documents" in capsys.readouterr().out
    assert (
        run(
            "sync", *source_args, "--target", store_dir, "--report", tmp_path / "report"
        )
        == 0
    )
    assert spark.read.parquet(
        str(tmp_path / "report" / "order_changes_applied")
    ).isEmpty()
    publish_args = (
        "--target",
        tmp_path / "out",
        "--target-format",
        "orc",
        "--mode",
        "overwrite",
    )
    for _ in range(2):
        assert (
            run(
                "publish",
                "--source",
                store_dir,
                *publish_args,
                "--target-archive",
                tmp_path
            )
            == 0
        )
    assert spark.read.orc(str(tmp_path / "out"), recursiveFileLookup=True).count() == 18
    assert (
        run(
            "consolidate",
            *source_args,
            "--collections",
            store_dir,
            "--target",
            tmp_path / "one"
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "one" / "orders")).count() == 4


def test_non_empty_target_exits_with_one_line_error(shop, shop_folder, store, capsys):
    store.collection("products").write(shop.products)
    with pytest.raises(SystemExit, match="2"):
        run("migrate", "--source", shop_folder, "--target", store.location)
    assert capsys.readouterr().err.endswith("ask for append or overwrite.\n")


def test_ad_hoc_sql_and_catalog_queries(shop_folder, store, capsys):
    run("sql", "SELECT max(city) FROM offices", "--source", shop_folder)
    assert "Tokyo" in capsys.readouterr().out
    run("run", "unsold_products", shop_folder, "--target", store.location)
    assert_rows_equal(store.read("unsold_products"), [("P4", "Coupe")])
    capsys.readouterr()
    run("queries")
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
