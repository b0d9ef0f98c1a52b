"""Run the ten reports as a single job, writing each one to its own directory."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from salesnest.functions.nulls import sum_or_zero
from salesnest.model import SalesDocuments, SalesTables
from salesnest.operators.unions import union_all
from salesnest.plans.concurrency import run_concurrently
from salesnest.plans.lineage import cached
from salesnest.reports import document, facts, relational
from salesnest.sources.schemas import MissingColumnError
from salesnest.sources.store import Store


class Report(NamedTuple):
    """A report's question number, name, builder, and the column summed for its control total."""

    question: int
    name: str
    build: Callable[..., DataFrame]
    measure: str | None


RELATIONAL_REPORTS = (
    Report(
        1, "rel_customers_without_orders", relational.customers_without_orders, None
    ),
    Report(2, "rel_employee_sales", relational.employee_sales, "tt_amount"),
    Report(3, "rel_office_sales", relational.office_sales, "tt_amount"),
    Report(4, "rel_product_sales", relational.product_sales, "tt_quantity"),
    Report(5, "rel_country_sales", relational.country_sales, "total_paid_amount"),
    Report(6, "rel_line_country_orders", relational.line_country_orders, "nb_orders"),
    Report(7, "rel_line_country_paid", relational.line_country_paid, "total_amount"),
    Report(8, "rel_top_margin_products", relational.top_margin_products, "marge_moy"),
    Report(9, "rel_sales_at_loss", relational.sales_at_loss, "price_each"),
    Report(
        10, "rel_overpaying_customers", relational.overpaying_customers, "mt_tot_paye"
    ),
)
DOCUMENT_REPORTS = (
    Report(1, "doc_customers_without_orders", document.customers_without_orders, None),
    Report(2, "doc_employee_sales", document.employee_sales, "total_order_amount"),
    Report(3, "doc_office_sales", document.office_sales, "total_order_amount"),
    Report(4, "doc_product_sales", document.product_sales, "total_quantity_ordered"),
    Report(5, "doc_country_sales", document.country_sales, "total_paid_amount"),
    Report(
        6, "doc_line_country_orders", document.line_country_orders, "number_of_orders"
    ),
    Report(7, "doc_line_country_paid", document.line_country_paid, "total_paid_amount"),
    Report(
        8, "doc_top_margin_products", document.top_margin_products, "average_margin"
    ),
    Report(9, "doc_sales_at_loss", document.sales_at_loss, "price_each"),
    Report(10, "doc_overpaying_customers", document.overpaying_customers, "total_paid"),
)
ALL_QUESTIONS = tuple(report.question for report in RELATIONAL_REPORTS)

# Expensive aggregates for each data model, paired with the questions that depend on them.
_SHARED_AGGREGATES = {
    SalesTables: (
        (facts.purchases_per_customer, {5, 10}),
        (facts.customer_product_lines, {6, 7}),
    ),
    SalesDocuments: ((document.order_figures, {2, 3, 5, 10}),),
}
_MISSING_COLUMN_ERRORS = (
    "UNRESOLVED_COLUMN",
    "UNRESOLVED_USING_COLUMN",
    "FIELD_NOT_FOUND",
)


def run_relational_reports(
    tables: SalesTables, target: Store, questions: Sequence[int] = ALL_QUESTIONS
) -> DataFrame:
    """Write the relational reports and return each one's row count and control total."""
    reports = _select_reports(RELATIONAL_REPORTS, questions)
    with _simplify_missing_column_errors(), cached(
        *get_shared_aggregates(tables, questions)
    ):
        return _compute_control_totals(store_reports(reports, tables, target))


def run_document_reports(
    documents: SalesDocuments, target: Store, questions: Sequence[int] = ALL_QUESTIONS
) -> DataFrame:
    """Write the document reports and return each one's row count and control total."""
    reports = _select_reports(DOCUMENT_REPORTS, questions)
    with _simplify_missing_column_errors(), cached(
        *get_shared_aggregates(documents, questions)
    ):
        return _compute_control_totals(store_reports(reports, documents, target))


def get_shared_aggregates(
    source: SalesTables | SalesDocuments, questions: Sequence[int] = ALL_QUESTIONS
) -> list[DataFrame]:
    """Return the expensive aggregates used by more than one of ``questions``."""
    builders = _SHARED_AGGREGATES[type(source)]
    return [
        build(source)
        for build, used_by in builders
        if len(used_by.intersection(questions)) > 1
    ]


def store_reports(
    reports: Sequence[Report], source: SalesTables | SalesDocuments, target: Store
) -> dict[Report, DataFrame]:
    """Write each report to a directory named after it and return the stored DataFrames.

    All query plans are built before the first write, so a missing column leaves no partial output.
    """
    report_dfs = run_concurrently(
        target.spark, lambda report: report.build(source), reports
    )
    stored_dfs = target.write_all(
        {report.name: df for report, df in zip(reports, report_dfs)}
    )
    return {report: stored_dfs[report.name] for report in reports}


def _select_reports(
    reports: Sequence[Report], questions: Sequence[int]
) -> list[Report]:
    if not questions or not set(questions) <= set(ALL_QUESTIONS):
        raise ValueError(
            f"Choose questions from {ALL_QUESTIONS}, not {list(questions)}."
        )
    return [report for report in reports if report.question in questions]


@contextmanager
def _simplify_missing_column_errors() -> Iterator[None]:
    """Raise :class:`MissingColumnError` with the first line of Spark's missing-column error."""
    try:
        yield
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith(_MISSING_COLUMN_ERRORS):
            raise
        detail = error.getMessage().splitlines()[0]
        raise MissingColumnError(
            f"The reports need a column that is missing. {detail}"
        ) from error


def _compute_control_totals(report_dfs: dict[Report, DataFrame]) -> DataFrame:
    def sum_measure(measure: str | None) -> Column:
        # Sum as decimals: with doubles, the last digits would depend on row order.
        values = col(measure) if measure else lit(0)
        return sum_or_zero(values.cast("decimal(38,12)")).cast("double")

    return union_all(
        df.agg(
            lit(report.question).alias("question"),
            lit(report.name).alias("report"),
            count("*").alias("row_count"),
            sum_measure(report.measure).alias("measure_total"),
        )
        for report, df in report_dfs.items()
    )
