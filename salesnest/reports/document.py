"""The ten sales reports, computed from the document collections.

Every order embeds its customer's payments, so monetary totals count each amount multiple times;
see :mod:`salesnest.reports.corrected` for accurate totals. Each document's totals come from its own
arrays, which may differ from those in the customer's other documents. The line and payment arrays
are never exploded together, and a customer's documents are never collected into a single row.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from salesnest.documents.lookups import (
    embedded_lines,
    product_codes,
    with_customer,
    with_product,
)
from salesnest.functions.money import money_or_zero, money_total
from salesnest.functions.nulls import (
    null_safe_not_equal,
    null_safe_less_than,
    sum_or_zero,
)
from salesnest.functions.orders import compute_document_totals, payment_amount
from salesnest.model import SalesDocuments
from salesnest.operators.crosstab import with_placeholder_rows
from salesnest.operators.joins import anti_join
from salesnest.operators.nesting import collect_sorted_list
from salesnest.operators.skew import skew_join
from salesnest.plans.sizing import in_bounded_tasks
from salesnest.reports.margins import TOP_PRODUCTS, top_products_by_mean_margin

FEATURED_PRODUCT_LINES = ("Classic Cars", "Vintage Cars")
PLACEHOLDER_COUNTRY = "None"

_REP_METRICS = ("number_of_customers", "number_of_orders", "total_order_amount")


def customers_without_orders(documents: SalesDocuments) -> DataFrame:
    """Return customers with no order documents."""
    customers = documents.customers.groupBy("customer_number").agg(
        F.min("customer_name").alias("customer_name")
    )
    unmatched_customers = anti_join(
        customers, documents.orders, "customer_number", unique=True
    )
    return unmatched_customers.orderBy("customer_number")


def employee_sales(documents: SalesDocuments) -> DataFrame:
    """Return customer count, order document count and total embedded payments per employee."""
    return (
        documents.employees.select("employee_number", "first_name", "last_name")
        .join(_sales_per_rep(documents), "employee_number", "left")
        .withColumn("total_order_amount", col("total_order_amount").cast("double"))
        .fillna(0, _REP_METRICS)
        .orderBy("employee_number")
    )


def office_sales(documents: SalesDocuments) -> DataFrame:
    """Roll up employee metrics by embedded office, adding a count of foreign customers.

    Employees without an office are grouped into one row, where every customer counts as foreign.
    """
    employees = documents.employees.select(
        "employee_number",
        "office.office_code",
        "office.city",
        col("office.country").alias("office_country"),
    )
    foreign_customers = when(is_foreign(), col("number_of_customers"))
    return (
        employees.join(_sales_per_rep(documents, "country"), "employee_number", "left")
        .groupBy("office_code", "city", "office_country")
        .agg(
            sum_or_zero("number_of_customers").alias("number_of_customers"),
            sum_or_zero("number_of_orders").alias("number_of_orders"),
            sum_or_zero("total_order_amount")
            .cast("double")
            .alias("total_order_amount"),
            sum_or_zero(foreign_customers).alias("customers_from_different_country"),
        )
        .orderBy("office_code")
    )


def is_foreign() -> Column:
    """Check whether ``country`` differs from ``office_country`` or there is no office."""
    return col("office_code").isNull() | null_safe_not_equal(
        col("country"), col("office_country")
    )


def product_sales(documents: SalesDocuments) -> DataFrame:
    """Return distinct order count, total quantity and distinct customer count per sold product.

    Each order line is expanded into two rows, one keyed by order and one by customer, so a single
    aggregation deduplicates both.
    """
    distinct_columns = ("order_number", "customer_number")
    group_keys = ["product_code", *distinct_columns]

    def build_struct(*included: str) -> Column:
        fields = (*distinct_columns, "quantity_ordered")
        return struct(
            *(name if name in included else lit(None).alias(name) for name in fields)
        )

    projections = array(
        build_struct("order_number", "quantity_ordered"),
        build_struct("customer_number"),
    )
    lines = embedded_lines(documents.orders, ["quantity_ordered"], *distinct_columns)
    product_totals = (
        in_bounded_tasks(lines.select("product_code", inline(projections)), group_keys)
        .groupBy(*group_keys)
        .agg(F.sum("quantity_ordered").alias("quantity_ordered"))
        .groupBy("product_code")
        .agg(
            count("order_number").alias("number_of_orders"),
            sum_or_zero("quantity_ordered").alias("total_quantity_ordered"),
            count("customer_number").alias("number_of_distinct_customers"),
        )
    )
    products = documents.products.select("product_code", "product_name")
    return products.join(product_totals, "product_code").orderBy("product_code")


def country_sales(documents: SalesDocuments, money: str = "double") -> DataFrame:
    """Return distinct order count, order value and total payments per country.

    Customers with no orders are included. Within a document, each order line is counted once per
    payment and each payment once per line. ``money`` is the data type of the two totals.
    """
    countries = documents.customers.select("customer_number", "country")
    totals = _cross_product_totals(documents)
    totals_with_country = skew_join(
        totals, countries, "customer_number", keys_from=documents.orders
    )
    return (
        totals_with_country.unionByName(countries, allowMissingColumns=True)
        .groupBy("country")
        .agg(
            count_distinct("order_number").alias("number_of_orders"),
            money_total("purchased").cast(money).alias("total_order_amount"),
            money_total("paid").cast(money).alias("total_paid_amount"),
        )
        .orderBy("country")
    )


def line_country_orders(
    documents: SalesDocuments,
    product_lines: Sequence[str] = FEATURED_PRODUCT_LINES,
    placeholder: str = PLACEHOLDER_COUNTRY,
) -> DataFrame:
    """Count distinct orders by product line and country for the given product lines.

    Adds one placeholder row per product line. Null order numbers count as a single order.
    """
    selected_products = documents.products.filter(
        col("product_line").isin(list(product_lines))
    )
    lines = _lines_by_cell(
        documents.replacing(products=selected_products), col("order_number")
    )
    order_counts = (
        in_bounded_tasks(lines, lines.columns)
        .distinct()
        .groupBy("product_line", "country")
        .agg(count("*").alias("number_of_orders"))
    )
    return _format_report(order_counts, "number_of_orders", placeholder)


def line_country_paid(
    documents: SalesDocuments, placeholder: str = PLACEHOLDER_COUNTRY
) -> DataFrame:
    """Sum payments by product line and country, counting each payment once per order line.

    Adds one placeholder row per product line.
    """
    report = _format_report(_paid_cells(documents), "total_paid_amount", placeholder)
    return report.withColumn(
        "total_paid_amount", col("total_paid_amount").cast("double")
    )


def product_line_summaries(
    documents: SalesDocuments, placeholder: str = PLACEHOLDER_COUNTRY
) -> DataFrame:
    """Return :func:`line_country_paid` as one document per product line, with a subtotal.

    The arrays are collected after aggregation, so they hold at most one element per country.
    """
    placeholder_entry = struct(
        lit(placeholder).alias("country"),
        money_or_zero(lit(0)).alias("total_paid_amount"),
    )
    country_totals = collect_sorted_list(struct("country", "total_paid_amount"))
    return (
        _paid_cells(documents)
        .groupBy("product_line")
        .agg(
            concat(array(placeholder_entry), country_totals).alias("countries"),
            money_total("total_paid_amount").alias("subtotal"),
        )
    )


def top_margin_products(
    documents: SalesDocuments, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``limit`` products by mean unit margin."""
    lines = embedded_lines(documents.orders, ["price_each"])
    return top_products_by_mean_margin(
        lines, documents.products, limit, "average_margin"
    )


def sales_at_loss(documents: SalesDocuments) -> DataFrame:
    """Return order lines priced below cost that have a matching customer.

    A null price is treated as lower than any cost.
    """
    lines = embedded_lines(documents.orders, ["price_each"], "customer_number")
    loss_lines = with_product(lines, documents, "product_name", "buy_price").filter(
        null_safe_less_than(col("price_each"), col("buy_price"))
    )
    return with_customer(loss_lines, documents, "customer_name").select(
        "product_code",
        "product_name",
        "customer_name",
        "customer_number",
        "price_each",
        "buy_price",
    )


def overpaying_customers(documents: SalesDocuments) -> DataFrame:
    """Return customers whose total payments exceed their total purchases.

    Within a document, each payment is counted once per order line and each line once per payment.
    """
    overpaying = (
        _cross_product_totals(documents)
        .groupBy("customer_number")
        .agg(F.sum("paid").alias("paid"), F.sum("purchased").alias("purchased"))
        .filter(col("paid") > col("purchased"))
    )
    return (
        documents.customers.select("customer_number", "customer_name")
        .join(overpaying, "customer_number")
        .select(
            "customer_number",
            "customer_name",
            col("paid").cast("double").alias("total_paid"),
            col("purchased").cast("double").alias("total_purchased"),
        )
        .orderBy("customer_number")
    )


@lru_cache(maxsize=1)
def order_figures(documents: SalesDocuments) -> DataFrame:
    """Return the counts and totals of order lines and payments for each order document.

    Four reports share this query plan, and a report suite also reuses its result.
    """
    metrics = ("line_count", "payment_count", "line_value", "payment_amount")
    return compute_document_totals(documents.orders).select(
        "customer_number", "order_number", *metrics
    )


def _sales_per_rep(documents: SalesDocuments, *customer_columns: str) -> DataFrame:
    customer_totals = (
        order_figures(documents)
        .groupBy("customer_number")
        .agg(count("*").alias("orders"), F.sum("payment_amount").alias("paid"))
    )
    columns = ["customer_number", "sales_rep_employee_number", *customer_columns]
    return (
        documents.customers.select(columns)
        .join(customer_totals, "customer_number", "left")
        .groupBy(
            col("sales_rep_employee_number").alias("employee_number"), *customer_columns
        )
        .agg(
            count("*").alias("number_of_customers"),
            F.sum("orders").alias("number_of_orders"),
            F.sum("paid").alias("total_order_amount"),
        )
    )


def _cross_product_totals(documents: SalesDocuments) -> DataFrame:
    """Compute per-document totals as if the line and payment arrays were exploded together."""
    return order_figures(documents).select(
        "customer_number",
        "order_number",
        (col("line_value") * greatest("payment_count", lit(1))).alias("purchased"),
        (col("payment_amount") * greatest("line_count", lit(1))).alias("paid"),
    )


def _lines_by_cell(documents: SalesDocuments, order_column: Column) -> DataFrame:
    """Return ``product_line``, ``country`` and ``order_column`` for each matched order line."""
    orders = documents.orders.select(
        "customer_number", order_column, product_codes().alias("codes")
    )
    lines = with_customer(orders, documents, "country")
    lines = lines.withColumn("product_code", explode("codes")).drop(
        "customer_number", "codes"
    )
    return with_product(lines, documents, "product_line").drop("product_code")


def _paid_cells(documents: SalesDocuments) -> DataFrame:
    return (
        _lines_by_cell(documents, payment_amount())
        .groupBy("product_line", "country")
        .agg(money_total("payment_amount").alias("total_paid_amount"))
    )


def _format_report(totals: DataFrame, metric_name: str, placeholder: str) -> DataFrame:
    report = with_placeholder_rows(
        totals, "product_line", "country", metric_name, placeholder
    )
    return report.orderBy("product_line", "country")
