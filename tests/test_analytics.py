"""Test the margin ranking and approximate aggregations against exact results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salesnest import SalesTables
from salesnest.analytics import extracts, margins, queries
from tests.support import connect_duckdb, collect_rows

ORDER_LINES_JOIN = """
    order_details JOIN customer_orders USING (order_number) JOIN products USING (product_code)
"""


@pytest.fixture(params=["sample", "odd"])
def folder(request, sample_data, odd_folder) -> str:
    return odd_folder if request.param == "odd" else str(sample_data / "sf0.01")


def assert_close(estimates: dict, exact: dict) -> None:
    """Assert that at least 95% of estimates are within max(5%, 1) and all within max(15%, 3).

    Keys missing from `exact` must have estimates of exactly zero.
    """
    for index in (0, 1):
        exact_counts = {key: counts[index] for key, counts in exact.items()}
        errors = [
            (abs(estimates[key][index] - count), count)
            for key, count in exact_counts.items()
        ]
        assert sum(
            error <= max(0.05 * count, 1) for error, count in errors
        ) >= 0.95 * len(errors)
        assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert all(estimates[key] == (0, 0) for key in estimates.keys() - exact.keys())


def test_approx_product_sales_are_within_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT product_code, count(DISTINCT order_number), count(DISTINCT customer_number)
        FROM {ORDER_LINES_JOIN} GROUP BY ALL
    """)
    actual = collect_rows(queries.approx_product_sales(spark, folder))
    assert_close(
        {row[0]: row[2:] for row in actual},
        {row[0]: row[1:] for row in exact.fetchall()},
    )
    line_counts = connect_duckdb(folder).sql("""
        SELECT p.product_code, count(d.product_code)
        FROM products p LEFT JOIN order_details d USING (product_code) GROUP BY ALL
    """)
    assert sorted(row[:2] for row in actual) == sorted(line_counts.fetchall())


def test_merged_monthly_estimates_are_within_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT product_line, country, count(*),
            count(DISTINCT order_number), count(DISTINCT customer_number)
        FROM {ORDER_LINES_JOIN} JOIN customers USING (customer_number) GROUP BY ALL
    """)
    actual = collect_rows(queries.approx_line_country_orders(spark, folder))
    exact_counts = {row[:3]: row[3:] for row in exact.fetchall()}
    assert_close({row[:3]: row[3:] for row in actual}, exact_counts)


def test_margin_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT product_line, list(price_each - buy_price)
        FROM order_details JOIN products USING (product_code)
        WHERE price_each - buy_price IS NOT NULL GROUP BY ALL
    """)
    margins_by_line = dict(exact.fetchall())
    actual = collect_rows(queries.approx_margin_quantiles(spark, folder))
    assert {row[0]: row[1] for row in actual} == {
        line: len(values) for line, values in margins_by_line.items()
    }
    for line, count, *estimates in actual:
        values = margins_by_line[line]
        for quantile, estimate in zip(margins.QUANTILES.values(), estimates):
            assert estimate in values
            assert sum(value < estimate for value in values) / count <= quantile + 0.005
            assert (
                sum(value <= estimate for value in values) / count >= quantile - 0.005
            )


def test_margin_ranking_is_globally_sorted_across_files(spark, sample_data, store):
    tables = SalesTables.in_folder(spark, str(sample_data / "sf0.001"))
    count = margins.export_margin_ranking(tables, store).count()
    files = sorted(Path(store.location).glob("*/*.parquet"))
    ranks = [rank for file in files for rank in pq.read_table(file)[0].to_pylist()]
    assert len(files) > 1 and ranks == list(range(1, count + 1))


def test_run_sql_requires_only_referenced_tables(spark, shop):
    tables = SalesTables.of(offices=shop.offices)
    sql = "select CITY from `Offices` where Office_Code = '2'"
    assert collect_rows(extracts.run_sql(spark, tables, sql)) == [("Boston",)]
