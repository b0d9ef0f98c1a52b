"""The ten sales reports, computed from the flat tables.

These reports are defined by joining a customer's payments to their orders or order lines, so join
fan-out inflates the monetary totals. This is preserved to match pre-migration results; see
:mod:`salesnest.reports.corrected` for accurate totals. The joined rows are never materialized:
each total is a per-customer sum multiplied by its fan-out factor.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from salesnest.functions.nulls import sum_or_zero
from salesnest.model import SalesTables
from salesnest.operators.joins import bounded_join, anti_join
from salesnest.operators.skew import skew_join
from salesnest.plans.lineage import materialize
from salesnest.plans.sizing import fits_broadcast, in_bounded_tasks
from salesnest.reports import facts
from salesnest.reports.margins import TOP_PRODUCTS, top_products_by_mean_margin


def customers_without_orders(tables: SalesTables) -> DataFrame:
    """Return customers with no orders."""
    customers = tables.customers.select("customer_number", "customer_name")
    return anti_join(customers, tables.customer_orders, "customer_number", unique=True)


def employee_sales(tables: SalesTables) -> DataFrame:
    """Return customer count, order count and total payments per employee.

    Each payment is counted once per order.
    """
    return (
        tables.employees.select("employee_number", "first_name", "last_name")
        .join(_sales_per_rep(tables), "employee_number", "left")
        .fillna(0, ["nb_customers", "nb_orders"])
        .withColumn("tt_amount", col("tt_amount").cast("double"))
    )


def office_sales(tables: SalesTables) -> DataFrame:
    """Roll up employee metrics by office, adding a count of foreign customers.

    A customer does not count as foreign if their country or the office's country is null.
    """
    office_country_totals = (
        _sales_per_rep(tables, "country")
        .join(
            tables.employees.select("employee_number", "office_code"), "employee_number"
        )
        .groupBy("office_code", col("country").alias("customer_country"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("nb_customers", "nb_orders", "tt_amount")
            )
        )
    )
    foreign_customers = when(
        col("country") != col("customer_country"), col("nb_customers")
    )
    return (
        tables.offices.select("office_code", "city", "country")
        .join(office_country_totals, "office_code", "left")
        .groupBy("office_code", "city", "country")
        .agg(
            sum_or_zero("nb_customers").alias("nb_customers"),
            sum_or_zero("nb_orders").alias("nb_order"),
            F.sum("tt_amount").cast("double").alias("tt_amount"),
            sum_or_zero(foreign_customers).alias("customers_from_different_country"),
        )
    )


def product_sales(tables: SalesTables) -> DataFrame:
    """Return order count, quantity and distinct customer count per product, including unsold ones.

    Each order has one customer, so rolling up from order to customer to product gives both distinct
    counts without shuffling every order line once per count.
    """
    lines = tables.order_details.select(
        "order_number", "product_code", "quantity_ordered"
    )
    matched_order_number = col("order_number").alias("known_order")
    total_quantity = F.sum("quantity_ordered").alias("quantity_ordered")
    group_keys = ["product_code", "customer_number"]
    order_totals = (
        facts.with_order(
            lines, tables, [matched_order_number, "customer_number"], "left"
        )
        .groupBy(*group_keys, "order_number", "known_order")
        .agg(total_quantity)
    )
    product_totals = (
        in_bounded_tasks(order_totals, group_keys)
        .groupBy(*group_keys)
        .agg(count("known_order").alias("orders"), total_quantity)
        .groupBy("product_code")
        .agg(
            F.sum("orders").alias("nb_order"),
            F.sum("quantity_ordered").alias("tt_quantity"),
            count("customer_number").alias("nb_distinct_customers"),
        )
    )
    return (
        tables.products.select("product_code", "product_name")
        .join(product_totals, "product_code", "left")
        .fillna(0, ["nb_order", "nb_distinct_customers"])
    )


def country_sales(tables: SalesTables, money: str = "double") -> DataFrame:
    """Return order count, order value and payments per country, including customers with no orders.

    Each order line is counted once per payment by its customer, and each payment once per line or
    empty order. ``money`` is the data type of the two totals.
    """
    joined_row_count = col("line_count") + col("empty_order_count")
    purchased = col("purchased") * greatest("payment_count", lit(1))
    paid = col("paid") * greatest(joined_row_count, lit(1))
    return (
        facts.customer_facts(tables, ["country"])
        .groupBy("country")
        .agg(
            F.sum("order_count").alias("nb_orders"),
            F.sum(purchased).cast(money).alias("total_order_amount"),
            F.sum(paid).cast(money).alias("total_paid_amount"),
        )
        .orderBy("country")
    )


def line_country_orders(tables: SalesTables) -> DataFrame:
    """Count distinct orders by product line and customer country."""
    return _build_line_country_crosstab(
        tables, _customer_countries(tables), col("order_count"), "nb_orders", "long"
    )


def line_country_paid(tables: SalesTables) -> DataFrame:
    """Sum payments by product line and customer country, counting each once per order line."""
    payments = facts.payments_per_customer(tables)
    customers = bounded_join(
        _customer_countries(tables), payments, "customer_number", "left"
    )
    paid = col("paid") * col("line_count")
    return _build_line_country_crosstab(
        tables, customers, paid, "total_amount", "double"
    )


def top_margin_products(tables: SalesTables, limit: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``limit`` products by mean unit margin, including orphaned order lines."""
    return top_products_by_mean_margin(
        tables.order_details, tables.products, limit, "marge_moy"
    )


def sales_at_loss(tables: SalesTables) -> DataFrame:
    """Return order lines priced below cost.

    Customer columns are null unless the line has both a matching order and a matching customer.
    """
    loss_lines = facts.lines_with_product(
        tables,
        ["order_number", "product_code", "price_each"],
        ["product_name", "buy_price"],
    ).filter(col("price_each") < col("buy_price"))
    loss_lines = facts.with_order(loss_lines, tables, ["customer_number"], "left")
    join_key = col("customer_number")
    customers = tables.customers.select(
        join_key, "customer_name", join_key.alias("known_customer")
    )
    if not fits_broadcast(customers):
        # Materialize for skew detection: no stored table reflects these lines' hot customer keys.
        loss_lines = materialize(loss_lines, "loss-lines")
    return skew_join(loss_lines, customers, "customer_number", "left").select(
        "product_code",
        "product_name",
        "customer_name",
        col("known_customer").alias("customer_number"),
        "price_each",
        "buy_price",
    )


def overpaying_customers(tables: SalesTables) -> DataFrame:
    """Return customers whose total payments exceed their total purchases.

    Each payment is counted once per order line and each line once per payment.
    """
    paid = col("paid") * col("line_count")
    purchased = col("purchased") * col("payment_count")
    return (
        tables.customers.select("customer_number", "customer_name")
        .join(facts.purchases_per_customer(tables), "customer_number")
        .join(facts.payments_per_customer(tables), "customer_number")
        .filter(paid > purchased)
        .select(
            "customer_number",
            "customer_name",
            paid.cast("double").alias("mt_tot_paye"),
            purchased.cast("double").alias("mt_tot_achats"),
        )
        .orderBy("customer_number")
    )


def _sales_per_rep(tables: SalesTables, *customer_columns: str) -> DataFrame:
    return (
        tables.customers.select(
            "customer_number", "sales_rep_employee_number", *customer_columns
        )
        .join(facts.orders_per_customer(tables), "customer_number", "left")
        .join(facts.payments_per_customer(tables), "customer_number", "left")
        .groupBy(
            col("sales_rep_employee_number").alias("employee_number"), *customer_columns
        )
        .agg(
            count("*").alias("nb_customers"),
            F.sum("order_count").alias("nb_orders"),
            F.sum(col("paid") * col("order_count")).alias("tt_amount"),
        )
    )


def _customer_countries(tables: SalesTables) -> DataFrame:
    return tables.customers.select("customer_number", "country")


def _build_line_country_crosstab(
    tables: SalesTables,
    customers: DataFrame,
    metric: Column,
    metric_name: str,
    result_type: str,
) -> DataFrame:
    """Sum ``metric`` by product line and country.

    Unsold products and unmatched customers are grouped under a null country.
    """
    sales = bounded_join(
        facts.customer_product_lines(tables), customers, "customer_number", "left"
    )
    products = tables.products.select("product_code", "product_line")
    unsold_products = anti_join(
        products, tables.order_details, "product_code", unique=True
    )
    return (
        sales.select("product_line", "country", metric.alias(metric_name))
        .unionByName(unsold_products.select("product_line"), allowMissingColumns=True)
        .groupBy("product_line", "country")
        .agg(sum_or_zero(metric_name).cast(result_type).alias(metric_name))
        .orderBy("product_line", "country")
    )
