"""Test each query against its reference SQL on sample, edge-case, skewed and empty datasets."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from salesnest.catalog import discover_queries, get_reference_sql
from tests import datasets
from tests.support import (
    LARGE_TABLE_CONF,
    Result,
    assert_matches_sql,
    connect_duckdb,
    frozen,
    collect_rows,
    settings,
)

QUERIES = discover_queries()
DATASET_CONFS = {
    "sample": {},
    "odd": {"spark.sql.session.timeZone": "America/New_York"},
    "skewed": LARGE_TABLE_CONF,
    "empty": {},
}
# Queries with sorted output, mapped to the columns used to verify row order.
SORT_KEYS = {
    "rel_country_sales": ["country"],
    "rel_line_country_orders": ["product_line", "country"],
    "rel_line_country_paid": ["product_line", "country"],
    "rel_top_margin_products": ["product_code"],
    "rel_overpaying_customers": ["customer_number"],
    "doc_customers_without_orders": ["customer_number"],
    "doc_employee_sales": ["employee_number"],
    "doc_office_sales": ["office_code"],
    "doc_product_sales": ["product_code"],
    "doc_country_sales": ["country"],
    "doc_line_country_orders": ["product_line", "country"],
    "doc_line_country_paid": ["product_line", "country"],
    "doc_top_margin_products": ["product_code"],
    "doc_overpaying_customers": ["customer_number"],
    "customers_by_name": ["customer_number"],
    "catalogue_by_line": ["product_code"],
    "customers_by_credit_limit": ["customer_number"],
    "best_sellers": ["product_code"],
}


class QueryRun(NamedTuple):
    tables: str
    folder: str
    results: dict[str, Future]


@pytest.fixture(scope="module", params=DATASET_CONFS)
def run(request, spark, sample_data, odd_folder, tmp_path_factory) -> QueryRun:
    """Run the selected queries on one dataset. The jobs are small, so they run concurrently."""
    dataset = request.param
    sample_dir = sample_data / "sf0.001"
    data_dir = {
        "sample": lambda: str(sample_dir),
        "odd": lambda: odd_folder,
        "skewed": lambda: datasets.write_skewed(
            sample_dir, tmp_path_factory.mktemp(dataset)
        ),
        "empty": lambda: datasets.write_tables(tmp_path_factory.mktemp(dataset), {}),
    }[dataset]()
    selected_tests = [
        item for item in request.session.items if "run" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def execute_query(name: str) -> Result:
        return Result(QUERIES[name](spark, data_dir))

    with settings(
        spark, DATASET_CONFS[dataset]
    ), pytest.MonkeyPatch.context() as monkeypatch:
        if dataset == "skewed":
            # The default fraction samples too few rows from these small tables to detect a hot key.
            monkeypatch.setattr("salesnest.operators.skew.SAMPLE_FRACTION", 1.0)
        with ThreadPoolExecutor(6) as pool:
            return QueryRun(
                dataset,
                data_dir,
                {name: pool.submit(execute_query, name) for name in query_names},
            )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(run, name):
    result = run.results[name].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", result.plan)
    if reference_sql := get_reference_sql(QUERIES[name]):
        assert_matches_sql(result, run.folder, reference_sql)
    else:
        assert bool(result.collect()) == (run.tables != "empty")


@pytest.mark.parametrize("name", SORT_KEYS)
def test_row_order_matches_reference_sql(spark, odd_folder, name):
    query = QUERIES[name]
    result_df = query(spark, odd_folder)
    key_indices = [result_df.columns.index(column) for column in SORT_KEYS[name]]
    expected = map(
        frozen, connect_duckdb(odd_folder).sql(get_reference_sql(query)).fetchall()
    )
    assert [
        [row[index] for index in key_indices] for row in collect_rows(result_df)
    ] == [[row[index] for index in key_indices] for row in expected]
