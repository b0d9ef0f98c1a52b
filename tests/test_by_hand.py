"""Test analyses, checks and recipes against hand-computed results on small tables.

The expected rows are independent of the reference SQL, so they also catch logic errors that a
query shares with its SQL.
"""

from datetime import date

import pytest

from salesnest.catalog import discover_queries
from tests.datasets import SHOP_ROWS, write_tables
from tests.support import assert_rows_equal, collect_rows

QUERIES = discover_queries()
CLASSIC, VINTAGE = "Classic Cars", "Vintage Cars"
JANUARY = date(2022, 1, 1)
FEBRUARY = date(2022, 2, 1)
MAY = date(2024, 5, 1)
NULL_FIELDS = (None,) * 4

# The shop dataset plus dates, statuses, a refund, a return, two mistyped keys and a few documents.
INPUT_ROWS = SHOP_ROWS | {
    "employees": [*SHOP_ROWS["employees"], (14, *(None,) * 6, "02")],
    "customers": [
        (100, "Petit Train", "France", 10, "Lyon", 500),
        *SHOP_ROWS["customers"][1:],
    ],
    "customer_orders": [
        (1, 100, "2022-01-05", "2022-01-10", "2022-01-12", "shipped"),
        (2, 100, "2022-02-10", "2022-02-15", "2022-02-15", "shipped"),
        (3, 101, "2022-02-28", "2022-03-01", "2022-03-02", "held"),
        (4, 103),
    ],
    "order_details": [*SHOP_ROWS["order_details"], (99, "p1 ", -2, 5, 2)],
    "payments": [
        (100, 80, None, "2022-01-20"),
        (100, -10, None, "2022-02-01"),
        (102, 25, None, "2024-05-01"),
        (103, 5),
    ],
    "order_docs": [
        (1, 3, 101, "2022-02-28", *NULL_FIELDS, [], [(4,)]),
        (
            2,
            3,
            101,
            "2024-05-09",
            *NULL_FIELDS,
            [("P1", 2, 12, 1), ("X", -1, 3, 2)],
            [(4,), (6,)],
        ),
        (3, 7, 404, "2024-05-10", *NULL_FIELDS, None, []),
    ],
}

# Query name -> (columns to compare or "*" for all, expected rows in any order).
EXPECTED_RESULTS = {
    "allocate_payments_to_orders": (
        "order_number amount_due amount_covered amount_open",
        [(1, 48, 48, 0), (2, 45, 22, 23), (3, 24, 0, 24), (4, 0, 0, 0)],
    ),
    "line_country_totals": (
        "*",
        [
            ("cell", CLASSIC, "France", 2, 1, 57),
            ("cell", VINTAGE, "France", 2, 1, 36),
            ("cell", "Planes", "Spain", 1, 1, 24),
            ("line", CLASSIC, None, 2, 1, 57),
            ("line", VINTAGE, None, 2, 1, 36),
            ("line", "Planes", None, 1, 1, 24),
            ("country", None, "France", 2, 1, 93),
            ("country", None, "Spain", 1, 1, 24),
            ("all", None, None, 3, 2, 117),
        ],
    ),
    "line_country_independence": (
        "product_line country observed round(expected,3) round(residual,3)",
        [
            (CLASSIC, "France", 2, 1.6, 0.316),
            (CLASSIC, "Spain", 0, 0.4, -0.632),
            (VINTAGE, "France", 2, 1.6, 0.316),
            (VINTAGE, "Spain", 0, 0.4, -0.632),
            ("Planes", "France", 0, 0.8, -0.894),
            ("Planes", "Spain", 1, 0.2, 1.789),
        ],
    ),
    "monthly_sales_both_stores": (
        "*",
        [
            (JANUARY, 1, 0, 1, 48),
            (FEBRUARY, 1, 0, 1, 45),
            (MAY, 0, 2, 2, 21),
            (None, 1, 0, 1, 0),
        ],
    ),
    "true_employee_sales": (
        "employee_number customer_count order_count purchased paid",
        [
            (10, 2, 3, 117, 70),
            (11, 0, 0, 0, 0),
            (12, 2, 1, 0, 30),
            (13, 1, 0, 0, 0),
            (14, 0, 0, 0, 0),
        ],
    ),
    "true_office_sales": (
        "city customer_count order_count purchased paid purchased_abroad",
        [
            ("Paris", 2, 3, 117, 70, 24),
            ("Boston", 2, 1, 0, 30, 0),
            ("Tokyo", 0, 0, 0, 0, 0),
        ],
    ),
    "true_country_sales": (
        "*",
        [
            ("France", 1, 2, 93, 70, 23),
            ("Spain", 2, 1, 24, 0, 24),
            ("USA", 2, 0, 0, 25, -25),
            (None, 1, 1, 0, 5, -5),
        ],
    ),
    "true_line_country_paid": (
        "product_line country purchased round(paid_share,2)",
        [
            (CLASSIC, "France", 57, 42.9),
            (VINTAGE, "France", 36, 27.1),
            ("Planes", "Spain", 24, 0),
        ],
    ),
    "find_mistyped_keys": (
        "child_table orphan_key orphan_rows candidates intended_key",
        [("employees", "02", 1, 1, "2"), ("order_details", "p1 ", 1, 1, "P1")],
    ),
    "find_order_number_conflicts": (
        "*",
        [(3, 2, 2, ["order_date", "required_date", "shipped_date", "status"])],
    ),
    "find_stale_payment_copies": ("*", [(101, 2, 2, 1, 1)]),
    "lookup_rep_customer_pages": (
        "employee_number page served.customer_number",
        [(10, 0, [100, 101]), (12, 0, [102, 103]), (13, 0, [105])],
    ),
    "all_order_lines": ("count(*) sum(price_each)", [(7, 75)]),
    "all_order_documents": (
        "document_id payments.amount",
        [(1, [4]), (2, [4, 6]), (3, [])],
    ),
    "yearly_payments": ("*", [(2022, 2, 70), (2024, 1, 25), (None, 1, 5)]),
    "stored_employee_documents": (
        "office.city",
        ["Paris", "Paris", "Boston", None, None],
    ),
    "cost_list": ("code cost", [("P1", 10), ("P2", 20), ("P3", 5), ("P4", 7)]),
    "order_headlines": ("*", [(3, 101, 0), (3, 101, 21), (7, 404, 0)]),
    "products_without_descriptions": ("product_code", ["P1", "P2", "P3", "P4"]),
    "employee_locations": ("country", ["France", "France", "USA", None, None]),
    "order_product_codes": ("*", [(1, []), (2, ["P1", "X"]), (3, None)]),
    "unshipped_orders": ("order_number", [4]),
    "held_orders": ("order_number", [3]),
    "late_shipments": ("order_number", [1, 3]),
    "featured_products": ("product_code", ["P1", "P2", "P4"]),
    "documents_without_lines": ("*", [(1, 3)]),
    "mostly_late_customers": ("*", [(101, 1, 0)]),
    "customers_served_from_abroad": ("*", [(101, "Spain", "France")]),
    "customers_not_served_at_home": ("customer_number", [101, 103, 105]),
    "line_costs": (
        "price_each buy_price",
        [(15, 10), (9, 10), (18, 20), (18, 20), (6, 5), (4, 5)],
    ),
    "customer_contacts": ("left(email,3)", ["ina", "ina", "uma", "uma", None, "eli"]),
    "staff_directory": (
        "employee_number city",
        [(10, "Paris"), (11, "Paris"), (12, "Boston")],
    ),
    "unsold_products": ("*", [("P4", "Coupe")]),
    "employees_with_known_office": ("employee_number", [10, 11, 12]),
    "order_payment_pair_totals": ("*", [(100, 4, 140), (103, 1, 5)]),
    "customers_with_yearly_payments": (
        "years",
        [[(2022, 70)], [], [(2024, 25)], [(None, 5)], [], []],
    ),
    "orders_with_product_costs": (
        "document_id costs",
        [(1, []), (2, [("P1", 10)]), (3, [])],
    ),
    "orders_with_customer": (
        "document_id customer.country",
        [(1, "Spain"), (2, "Spain")],
    ),
    "payments_with_payer": ("payer.country", ["France", "France", "USA", None]),
    "orders_per_status": ("*", [("shipped", 2), ("held", 1), (None, 1)]),
    "customers_per_city": (
        "*",
        [("France", "Lyon", 1), ("Spain", None, 2), ("USA", None, 2), (None, None, 1)],
    ),
    "distinct_order_products": ("order_number", [1, 1, 2, 2, 3, 99, 99]),
    "quantity_per_product_code": ("*", [("P1", 5), ("P2", 2), ("P3", 5), ("p1 ", -2)]),
    "refunds_per_customer": ("*", [(100, 10), (102, 0), (103, 0)]),
    "documents_per_order": ("*", [(3, 2), (7, 1)]),
    "monthly_activity": ("*", [(JANUARY, 1, 1), (FEBRUARY, 2, 2), (None, 1, 0)]),
    "monthly_customers_kept_waiting": ("*", [(JANUARY, 1), (FEBRUARY, 1), (None, 0)]),
    "mean_sale_prices": ("*", [("P1", 12), ("P2", 18), ("P3", 5), ("p1 ", 5)]),
    "staff_per_embedded_office": (
        "*",
        [("1", "Paris", 2), ("2", "Boston", 1), (None, None, 2)],
    ),
    "statuses_per_customer": ("*", [(100, ["shipped"]), (101, ["held"]), (103, [])]),
    "monthly_statements": (
        "*",
        [
            (100, [(JANUARY, 80), (FEBRUARY, -10)]),
            (102, [(MAY, 25)]),
            (103, [(None, 5)]),
        ],
    ),
    "customers_by_order_count": ("*", [(2, 1), (1, 2)]),
    "orders_by_status_and_country": (
        "*",
        [("shipped", "France", 2), ("held", "Spain", 1), (None, None, 1)],
    ),
    "customer_documents": ("document.customer_number", [100, 101, 102, 103, 104, 105]),
    "offices_with_headcount": (
        "city headcount",
        [
            ("Paris", [("Agent", 1), ("Director", 1)]),
            ("Boston", [("Agent", 1)]),
            ("Tokyo", []),
        ],
    ),
    "customers_with_first_payment": (
        "first_payment.amount",
        [80, None, 25, None, None, None],
    ),
    "document_lines": ("*", [(2, "P1", 2, 12, 1), (2, "X", -1, 3, 2)]),
    "document_payments": ("document_id amount", [(1, 4), (2, 4), (2, 6), (3, None)]),
    "rep_customers_by_country": (
        "country customer_count",
        [("France", 1), (None, 1), *[("Spain", 1), ("USA", 1)] * 2, *[("None", 0)] * 4],
    ),
    "line_values": ("line_value", [30, 18, 27, 18, 24, 4, -10]),
    "line_margins": ("unit_margin", [5, -2, -1, -2, 1, -1]),
    "credit_limits": ("credit", [500, 0, 0, 0, 0, 0]),
    "returned_quantities": ("returned", [*[None] * 6, 2]),
    "order_milestones": (
        "milestones[2].event day(milestones[2].day)",
        [("shipped", 12), ("shipped", 15), ("shipped", 2), ("shipped", None)],
    ),
    "document_list_sizes": ("*", [(1, 0, 1), (2, 2, 2), (3, None, 0)]),
    "document_element_counts": ("*", [(1, 1), (2, 4), (3, 0)]),
    "document_line_values": ("*", [(1, []), (2, [24, -3]), (3, None)]),
    "document_returns": ("*", [(1, []), (2, [("X", -1, 3, 2)]), (3, None)]),
    "document_payment_totals": ("*", [(1, 4), (2, 10), (3, 0)]),
    "document_balances": ("*", [(1, -4), (2, 11), (3, 0)]),
    "document_ledgers": ("*", [(1, [-4]), (2, [24, -3, -4, -6]), (3, [])]),
}
EXPECTED_ORDERED_RESULTS = {
    "customers_by_name": ("customer_number", [105, 101, 104, 103, 100, 102]),
    "catalogue_by_line": ("product_code", ["P4", "P1", "P3", "P2"]),
    "customers_by_credit_limit": ("customer_number", [100, 101, 102, 103, 104, 105]),
    "best_sellers": ("product_code", ["P1", "P3", "P2", "p1 "]),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by-hand"), INPUT_ROWS)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, folder, name):
    columns, expected = EXPECTED_RESULTS[name]
    actual_df = QUERIES[name](spark, folder).selectExpr(*columns.split())
    assert_rows_equal(
        actual_df, expected if len(actual_df.columns) > 1 else list(zip(expected))
    )


@pytest.mark.parametrize("name", EXPECTED_ORDERED_RESULTS)
def test_query_returns_expected_rows_in_order(spark, folder, name):
    column, expected = EXPECTED_ORDERED_RESULTS[name]
    assert collect_rows(QUERIES[name](spark, folder), column) == list(zip(expected))
