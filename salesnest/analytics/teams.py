"""Management chains and team sales rollups over the reporting hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from salesnest.functions.money import money_or_zero
from salesnest.model import SalesTables
from salesnest.operators.hierarchy import ancestors, compute_subtree_totals
from salesnest.operators.skew import skew_join
from salesnest.reports.facts import purchases_per_customer


def build_management_chain(employees: DataFrame) -> DataFrame:
    """Return each employee's direct and indirect managers, with distance and a top-level flag."""
    nodes = employees.select("employee_number", "reports_to").toDF("node", "parent")
    managers = nodes.select("node", col("parent").isNull()).toDF("ancestor", "is_top")
    return skew_join(ancestors(nodes), managers, "ancestor").select(
        col("node").alias("employee_number"),
        col("ancestor").alias("manager_number"),
        "distance",
        "is_top",
    )


def aggregate_team_sales(tables: SalesTables) -> DataFrame:
    """Roll up headcount, customers, orders and value for each employee and all their reports."""
    sales = (
        tables.customers.select(
            "customer_number", col("sales_rep_employee_number").alias("node")
        )
        .join(purchases_per_customer(tables), "customer_number", "left")
        .groupBy("node")
        .agg(
            count("*").alias("customer_count"),
            F.sum("order_count").alias("order_count"),
            F.sum("purchased").alias("purchased"),
        )
    )
    nodes = (
        tables.employees.select("employee_number", "reports_to")
        .toDF("node", "parent")
        .join(sales, "node", "left")
        .fillna(0, ["customer_count", "order_count"])
        .withColumns(
            {"team_size": lit(1).cast("long"), "purchased": money_or_zero("purchased")}
        )
    )
    totals = compute_subtree_totals(
        nodes, ["team_size", "customer_count", "order_count", "purchased"]
    )
    return totals.withColumnRenamed("node", "employee_number")
