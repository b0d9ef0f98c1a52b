"""Compare individual report metrics before and after the migration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from salesnest.functions.money import TOTAL_TYPE, money_total
from salesnest.functions.names import columns_except
from salesnest.functions.nulls import sum_or_zero
from salesnest.model import SalesDocuments, SalesTables
from salesnest.reports import document, relational


def compare_office_customers(
    tables: SalesTables, documents: SalesDocuments
) -> DataFrame:
    """Compare total and foreign customer counts per office between the two models."""
    country = col("country")
    office_country = col("office_country")
    offices = tables.offices.select(
        "office_code", col("country").alias("office_country")
    )
    employees = tables.employees.select("employee_number", "office_code")
    customer_counts = offices.join(
        _count_customers_served(employees, tables.customers), "office_code", "left"
    )
    relational_df = _aggregate_by_office(
        customer_counts, "rel", country != office_country
    )

    employees = documents.employees.select(
        "employee_number",
        "office.office_code",
        col("office.country").alias("office_country"),
    )
    document_df = _aggregate_by_office(
        _count_customers_served(employees, documents.customers),
        "doc",
        document.is_foreign(),
    )
    status = (
        when(col("rel_customers").isNull(), "only_document")
        .when(col("doc_customers").isNull(), "only_relational")
        .otherwise(_comparison_status("rel_foreign", "doc_foreign"))
    )
    return relational_df.join(document_df, "office_code", "full").select(
        "office_code",
        "rel_customers",
        "doc_customers",
        "rel_foreign",
        "doc_foreign",
        status.alias("verdict"),
    )


def compare_product_quantities(
    tables: SalesTables, documents: SalesDocuments
) -> DataFrame:
    """Compare quantity sold per product, which differs where orphaned order lines were dropped."""
    relational_df = tables.order_details.groupBy("product_code").agg(
        F.sum("quantity_ordered").alias("rel_quantity")
    )
    document_df = document.product_sales(documents).select(
        "product_code", col("total_quantity_ordered").alias("doc_quantity")
    )
    status = when(col("doc_quantity").isNull(), "only_relational").otherwise(
        _comparison_status("rel_quantity", "doc_quantity")
    )
    return (
        tables.products.select("product_code")
        .join(relational_df, "product_code", "left")
        .join(document_df, "product_code", "left")
        .withColumn("verdict", status)
    )


def compare_country_payments(
    tables: SalesTables, documents: SalesDocuments
) -> DataFrame:
    """Compare payment totals per country; documents omit payments from customers with no orders."""
    relational_df = relational.country_sales(tables, TOTAL_TYPE).select(
        "country", col("total_paid_amount").alias("rel_paid")
    )
    document_df = document.country_sales(documents, TOTAL_TYPE).select(
        "country", col("total_paid_amount").alias("doc_paid")
    )
    return (
        relational_df.unionByName(document_df, allowMissingColumns=True)
        .groupBy("country")
        .agg(*(money_total(name).alias(name) for name in ("rel_paid", "doc_paid")))
        .withColumn("paid_difference", col("rel_paid") - col("doc_paid"))
        .withColumn("verdict", _comparison_status("rel_paid", "doc_paid"))
    )


def _count_customers_served(employees: DataFrame, customers: DataFrame) -> DataFrame:
    """Count customers by country and by their sales rep's non-key columns in ``employees``."""
    rep_key = col("sales_rep_employee_number").alias("employee_number")
    return (
        employees.join(
            customers.groupBy(rep_key, "country").count(), "employee_number", "left"
        )
        .groupBy(*columns_except(employees, "employee_number"), "country")
        .agg(F.sum("count").alias("customers"))
    )


def _aggregate_by_office(
    customer_counts: DataFrame, prefix: str, is_foreign: Column
) -> DataFrame:
    return customer_counts.groupBy("office_code").agg(
        sum_or_zero("customers").alias(f"{prefix}_customers"),
        sum_or_zero(when(is_foreign, col("customers"))).alias(f"{prefix}_foreign"),
    )


def _comparison_status(relational_col: str, document_col: str) -> Column:
    return when(col(relational_col) == col(document_col), "same").otherwise("different")
