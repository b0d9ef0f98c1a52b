"""Join and lookup recipes. ``skew_join`` replaces ``join`` where the join key may be skewed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from salesnest.model import SalesDocuments, SalesTables
from salesnest.operators.joins import natural_join, semi_join, anti_join
from salesnest.operators.nesting import embed_by_key_list, embed_many, embed_one
from salesnest.operators.skew import skew_join
from salesnest.reports import facts


def line_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join order lines to products to add the product cost."""
    tables = SalesTables.in_folder(spark, folder)
    lines = tables.order_details.select("product_code", "order_number", "price_each")
    return skew_join(
        lines, tables.products.select("product_code", "buy_price"), "product_code"
    )


def customer_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer with their sales rep's email and territory, or null where unknown."""
    tables = SalesTables.in_folder(spark, folder)
    rep_key = "sales_rep_employee_number"
    reps = tables.employees.select(
        col("employee_number").alias(rep_key), "email", "office_code"
    )
    territories = tables.offices.select("office_code", "territory")
    contacts = skew_join(reps, territories, "office_code", "left")
    customers = tables.customers.select("customer_number", rep_key)
    return skew_join(customers, contacts, rep_key, "left").drop(rep_key, "office_code")


def staff_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the natural join of employees and offices."""
    tables = SalesTables.in_folder(spark, folder)
    return natural_join(tables.employees, tables.offices)


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products with no matching order line."""
    tables = SalesTables.in_folder(spark, folder)
    products = tables.products.select("product_code", "product_name")
    return anti_join(products, tables.order_details, "product_code", unique=True)


def employees_with_known_office(spark: SparkSession, folder: str) -> DataFrame:
    """Return employees with a matching office."""
    tables = SalesTables.in_folder(spark, folder)
    return semi_join(tables.employees, tables.offices, "office_code")


def order_payment_pair_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-customer count and sum of an orders-payments join without its fan-out."""
    tables = SalesTables.in_folder(spark, folder)
    return (
        facts.orders_per_customer(tables)
        .join(facts.payments_per_customer(tables), "customer_number")
        .select(
            "customer_number",
            (col("order_count") * col("payment_count")).alias("pair_count"),
            (col("order_count") * col("paid")).alias("pair_amount"),
        )
    )


def customers_with_yearly_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Embed an array of yearly payment totals in each customer, empty if they have no payments."""
    tables = SalesTables.in_folder(spark, folder)
    yearly_totals = tables.payments.groupBy(
        "customer_number", year("payment_date").alias("year")
    ).agg(F.sum("amount").alias("paid"))
    customers = tables.customers.select("customer_number", "customer_name")
    return embed_many(customers, yearly_totals, "customer_number", "years")


def orders_with_product_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order document's product codes with the costs of the matching products."""
    documents = SalesDocuments.in_folder(spark, folder)
    product_codes = col("order_details.product_code").alias("codes")
    orders = documents.orders.select("document_id", product_codes)
    costs = documents.products.select("product_code", "buy_price")
    return embed_by_key_list(
        orders, "document_id", col("codes"), costs, "product_code", "costs"
    )


def orders_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Embed the customer as a struct in each order document, dropping unmatched orders."""
    documents = SalesDocuments.in_folder(spark, folder)
    orders = documents.orders.select("document_id", "customer_number")
    customers = documents.customers.select(
        "customer_number", "customer_name", "country"
    )
    return embed_one(orders, customers, "customer_number", "customer", "inner")


def payments_with_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Embed the customer as a struct in each payment, or null if the customer is unknown."""
    tables = SalesTables.in_folder(spark, folder)
    customers = tables.customers.select("customer_number", "customer_name", "country")
    return embed_one(tables.payments, customers, "customer_number", "payer")
