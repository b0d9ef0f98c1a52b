"""Test physical query plans when no table is small enough to broadcast."""

import re
from types import SimpleNamespace

import pytest

from salesnest.catalog import discover_queries
from salesnest.operators import skew
from salesnest.plans.lineage import CHECKPOINT_DIR_KEY, new_scratch_path, shared_folder
from tests.support import get_executed_plan

QUERIES = discover_queries()
pytestmark = pytest.mark.usefixtures("large_tables")


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if re.match("(rel|doc|true)_(?!report)", name)]
)
def test_reports_prune_unused_columns_and_nested_fields(spark, shop_folder, name):
    plan = get_executed_plan(QUERIES[name](spark, shop_folder))
    read_schemas = "".join(re.findall("ReadSchema: .*", plan))
    assert read_schemas and not re.search(
        "comments|description|order_line_number|check_number|_date", read_schemas
    )


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("match_order_docs", "In(status, [disputed,held])"),
        ("doc_line_country_orders", "In(product_line, [Classic Cars,Vintage Cars])"),
        ("learn_sale_price", "GreaterThanOrEqual(order_date,2023-01-01)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, shop_folder, name, pushed):
    assert pushed in get_executed_plan(QUERIES[name](spark, shop_folder))


@pytest.mark.parametrize("name", ["compare_product_sales", "compare_country_sales"])
def test_comparisons_prune_comments_column_when_salted(
    spark, shop_folder, monkeypatch, name
):
    monkeypatch.setattr(skew, "hot_keys", lambda df, keys: {0: 2})
    assert "comments" not in get_executed_plan(QUERIES[name](spark, shop_folder))


# Expected samples for the relational suite: lines by order and by product, and losses by customer.
# For the document suite: lines by customer and by product, orders by customer, employees by office.
@pytest.mark.parametrize(
    "name, samples", [("rel_report_suite", 3), ("doc_report_suite", 4)]
)
def test_suite_samples_each_table_and_key_once(
    spark, odd_folder, monkeypatch, name, samples
):
    dataframe_cls = type(spark.range(1))
    sampled_dfs = []
    original_sample = dataframe_cls.sample

    def record_sample(df, **kwargs):
        sampled_dfs.append(df)
        return original_sample(df, **kwargs)

    monkeypatch.setattr(dataframe_cls, "sample", record_sample)
    QUERIES[name](spark, odd_folder)
    assert len(sampled_dfs) == samples


def make_fake_cluster_session(checkpoint_dir: str | None) -> SimpleNamespace:
    """Return a stub SparkSession with a YARN master and the given checkpoint directory."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: checkpoint_dir)
    return SimpleNamespace(
        conf={CHECKPOINT_DIR_KEY: checkpoint_dir}, sparkContext=context
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert new_scratch_path(
        make_fake_cluster_session("hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/s")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_folder(make_fake_cluster_session(None))
