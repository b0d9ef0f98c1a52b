"""Test the ten reports against hand-computed results on small tables."""

from pathlib import Path

import pytest

from salesnest import SalesDocuments, SalesTables
from salesnest.migration.embedding import to_documents
from salesnest.reports import corrected, document, relational, suites
from salesnest.sources.schemas import MissingColumnError
from tests.datasets import table
from tests.support import assert_rows_equal, collect_rows

NAME_COLUMNS = (
    "customer_name",
    "first_name",
    "last_name",
    "product_name",
    "city",
    "office_country",
)
CLASSIC, VINTAGE = "Classic Cars", "Vintage Cars"
EXPECTED_RELATIONAL_RESULTS = {
    1: [(102,), (104,), (105,)],
    2: [(10, 2, 3, 140), (11, 0, 0, None), (12, 2, 1, 5), (13, 1, 0, None)],
    3: [
        ("1", "France", 2, 3, 140, 1),
        ("2", "USA", 2, 1, 5, 0),
        ("3", "Japan", 0, 0, None, 0),
    ],
    4: [("P1", 2, 5, 1), ("P2", 2, 2, 1), ("P3", 1, 5, 1), ("P4", 0, None, 0)],
    5: [
        (None, 1, 0, 5),
        ("France", 2, 186, 280),
        ("Spain", 1, 24, 0),
        ("USA", 0, 0, 25),
    ],
    6: [
        (CLASSIC, None, 0),
        (CLASSIC, "France", 2),
        ("Planes", None, 0),
        ("Planes", "Spain", 1),
        (VINTAGE, "France", 2),
    ],
    7: [
        (CLASSIC, None, 0),
        (CLASSIC, "France", 140),
        ("Planes", None, 0),
        ("Planes", "Spain", 0),
        (VINTAGE, "France", 140),
    ],
    8: [("P1", 2), ("P3", 0), ("P2", -2)],
    9: [
        ("P1", 100, 9, 10),
        ("P2", 100, 18, 20),
        ("P2", 100, 18, 20),
        ("P3", None, 4, 5),
    ],
    10: [(100, 280, 186)],
}
EXPECTED_DOCUMENT_RESULTS = {
    1: [(102,), (104,), (105,)],
    2: [(10, 2, 3, 140), (11, 0, 0, 0), (12, 2, 1, 5), (13, 1, 0, 0)],
    3: [(None, 1, 0, 0, 1), ("1", 2, 3, 140, 1), ("2", 2, 1, 5, 1)],
    4: [("P1", 2, 5, 1), ("P2", 2, 2, 1), ("P3", 1, 4, 1)],
    5: [
        (None, 1, 0, 5),
        ("France", 2, 186, 280),
        ("Spain", 1, 24, 0),
        ("USA", 0, 0, 0),
    ],
    6: [
        (CLASSIC, "France", 2),
        (CLASSIC, "None", 0),
        (VINTAGE, "France", 2),
        (VINTAGE, "None", 0),
    ],
    7: [
        (CLASSIC, "France", 140),
        (CLASSIC, "None", 0),
        ("Planes", "None", 0),
        ("Planes", "Spain", 0),
        (VINTAGE, "France", 140),
        (VINTAGE, "None", 0),
    ],
    8: [("P1", 2), ("P3", 1), ("P2", -2)],
    9: [("P1", 100, 9, 10), ("P2", 100, 18, 20), ("P2", 100, 18, 20)],
    10: [(100, 280, 186), (103, 5, 0)],
}


@pytest.mark.parametrize(
    "report", suites.RELATIONAL_REPORTS, ids=lambda report: report.name
)
def test_relational_report_returns_expected_rows(shop, report):
    assert_rows_equal(
        report.build(shop).drop(*NAME_COLUMNS),
        EXPECTED_RELATIONAL_RESULTS[report.question],
    )


@pytest.mark.parametrize(
    "report", suites.DOCUMENT_REPORTS, ids=lambda report: report.name
)
def test_document_report_returns_expected_rows(shop, report):
    assert_rows_equal(
        report.build(to_documents(shop)).drop(*NAME_COLUMNS),
        EXPECTED_DOCUMENT_RESULTS[report.question],
    )


def test_corrected_report_excludes_overpayment_caused_by_double_counting(shop):
    overpaying_df = corrected.overpaying_customers(shop).drop(*NAME_COLUMNS)
    assert_rows_equal(overpaying_df, [(102, 25, 0, 25), (103, 5, 0, 5)])


def test_margin_ties_are_broken_by_product_code(spark):
    products_df = table(spark, "products", [(code, None, None, 1) for code in "CBAD"])
    prices = [
        ("C", "1.10"),
        ("A", "1.05"),
        ("A", "1.15"),
        *[("B", "1.10")] * 3,
        ("D", None),
    ]
    lines_df = table(
        spark, "order_details", [(1, code, 1, price) for code, price in prices]
    )
    tables = SalesTables.of(products=products_df, order_details=lines_df)
    assert collect_rows(relational.top_margin_products(tables, 2), "product_code") == [
        ("A",),
        ("B",),
    ]
    assert collect_rows(relational.top_margin_products(tables))[-1] == ("D", None, None)


def test_product_lines_and_placeholder_are_configurable(shop):
    report_df = document.line_country_orders(
        to_documents(shop), ["Planes"], placeholder="-"
    )
    assert collect_rows(report_df) == [("Planes", "-", 0), ("Planes", "Spain", 1)]


def test_customers_without_orders_are_deduplicated(shop):
    documents = to_documents(shop).replacing(
        customers=shop.customers.union(shop.customers)
    )
    assert_rows_equal(
        document.customers_without_orders(documents).drop(*NAME_COLUMNS),
        EXPECTED_DOCUMENT_RESULTS[1],
    )


def test_suite_writes_only_selected_reports(shop, store):
    totals_df = suites.run_relational_reports(shop, store, [5, 10])
    expected = [
        (5, "rel_country_sales", 4, 310),
        (10, "rel_overpaying_customers", 1, 280),
    ]
    assert_rows_equal(totals_df, expected)
    written_reports = sorted(folder.name for folder in Path(store.location).iterdir())
    assert written_reports == ["rel_country_sales", "rel_overpaying_customers"]


@pytest.mark.parametrize(
    "name, column", [("products", "buy_price"), ("order_details", "price_each")]
)
def test_suite_raises_on_missing_column_before_writing(shop, store, name, column):
    with pytest.raises(MissingColumnError, match=column):
        suites.run_relational_reports(
            shop.replacing(**{name: shop[name].drop(column)}), store
        )
    assert not Path(store.location).exists()


def test_suite_rejects_unknown_question_number(store):
    with pytest.raises(ValueError, match="Choose questions"):
        suites.run_document_reports(SalesDocuments.of(), store, [11])
