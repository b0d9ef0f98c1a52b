"""Acceptance testing of a migration by reconciling report results.

Each of the ten questions is answered from both the flat tables and the document collections, and
the results are compared row by row. A difference counts as explained only if the document row
matches, to the cent, what :mod:`salesnest.quality.expectations` predicts from the flat tables.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, get, lit, struct, to_json, when

from salesnest.functions.names import columns_except
from salesnest.model import SalesDocuments, SalesTables
from salesnest.operators.nesting import collect_sorted_list
from salesnest.operators.unions import union_all
from salesnest.plans.lineage import cached
from salesnest.quality.expectations import compute_expected_answers
from salesnest.reports import suites
from salesnest.reports.document import FEATURED_PRODUCT_LINES, PLACEHOLDER_COUNTRY
from salesnest.sources.store import Store

EMPTY_SUM = "a sum of nothing is 0 instead of null"
EMPTY_ORDER = "an order without lines counts as one line, and a sum of nothing is 0"
LOST_LINES = "lines without an order are not migrated"
LOST_OFFICE = "an office without staff is not migrated"
LOST_PAYMENTS = "payments of customers who never ordered are not migrated"
MISSING_PRICE = "a missing price ranks below any cost"
NO_CUSTOMER = "only lines sold to a known customer are reported"
NO_OFFICE = "employees without an office form a row of their own"
NOT_FEATURED = "only the featured product lines are reported"
NOT_ORDERED = "a product that is in no order is not reported"
NULL_COUNTRY = "a missing country counts as a different one"
PLACEHOLDER = "each product line gains a placeholder row"

_SIDES = ("relational", "document", "expected")


class _ComparisonSpec(NamedTuple):
    """The key for matching a question's rows and the rule that explains expected differences.

    ``cause`` receives the relational and expected metrics, each null if the row is missing.
    If ``key`` is empty, rows are matched on all columns and their occurrence counts are compared.
    """

    key: Sequence[str]
    cause: Callable[[Column, Column], Column]


def _constant_cause(cause: str | None) -> Callable[[Column, Column], Column]:
    return lambda before, after: lit(cause)


def _office_cause(before: Column, after: Column) -> Column:
    foreign_customers_col = "customers_from_different_country"
    causes = concat_ws(
        "; ",
        when(before["tt_amount"].isNull(), EMPTY_SUM),
        when(
            before[foreign_customers_col] != after[foreign_customers_col], NULL_COUNTRY
        ),
    )
    return (
        when(after.isNull(), LOST_OFFICE)
        .when(before.isNull(), NO_OFFICE)
        .otherwise(causes)
    )


def _product_cause(before: Column, after: Column) -> Column:
    return (
        when(after.isNull(), NOT_ORDERED)
        .when(before["tt_quantity"].isNull(), EMPTY_SUM)
        .otherwise(LOST_LINES)
    )


def _cell_cause(before: Column, after: Column) -> Column:
    return when(col("country") == PLACEHOLDER_COUNTRY, PLACEHOLDER).otherwise(
        NO_CUSTOMER
    )


def _featured_cell_cause(before: Column, after: Column) -> Column:
    is_featured = col("product_line").isin(*FEATURED_PRODUCT_LINES)
    return when(is_featured, _cell_cause(before, after)).otherwise(NOT_FEATURED)


def _loss_cause(before: Column, after: Column) -> Column:
    return when(after.isNull(), NO_CUSTOMER).otherwise(MISSING_PRICE)


_COMPARISON_SPECS = {
    1: _ComparisonSpec(["customer_number"], _constant_cause(None)),
    2: _ComparisonSpec(["employee_number"], _constant_cause(EMPTY_SUM)),
    3: _ComparisonSpec(["office_code"], _office_cause),
    4: _ComparisonSpec(["product_code"], _product_cause),
    5: _ComparisonSpec(["country"], _constant_cause(LOST_PAYMENTS)),
    6: _ComparisonSpec(["product_line", "country"], _featured_cell_cause),
    7: _ComparisonSpec(["product_line", "country"], _cell_cause),
    8: _ComparisonSpec(["product_code"], _constant_cause(LOST_LINES)),
    9: _ComparisonSpec([], _loss_cause),
    10: _ComparisonSpec(["customer_number"], _constant_cause(EMPTY_ORDER)),
}


class AcceptanceResult(NamedTuple):
    """Whether every difference is explained, with the supporting findings."""

    accepted: bool
    findings: DataFrame


def assess_migration(
    tables: SalesTables, documents: SalesDocuments, target: Store
) -> AcceptanceResult:
    """Write the twenty reports and their comparisons to ``target``; return the acceptance result.

    The findings have one row per differing report row, with its ``row_key``, the ``relational``,
    ``document`` and ``expected`` metrics as JSON, an ``outcome`` of ``explained`` or
    ``unexplained``, and the ``explanation``. Matching rows are only counted, under ``same``.
    """
    with cached(
        *suites.get_shared_aggregates(tables), *suites.get_shared_aggregates(documents)
    ):
        before = _index_by_question(
            suites.store_reports(suites.RELATIONAL_REPORTS, tables, target)
        )
        after = _index_by_question(
            suites.store_reports(suites.DOCUMENT_REPORTS, documents, target)
        )
        expected = compute_expected_answers(tables, before)
        comparisons = {
            f"comparison_{question:02d}": _compare_answers(
                question, before[question], after[question], expected[question]
            )
            for question in _COMPARISON_SPECS
        }
        findings = union_all(target.write_all(comparisons).values())
    return AcceptanceResult(
        findings.filter(col("outcome") == "unexplained").isEmpty(), findings
    )


def _index_by_question(
    report_results: dict[suites.Report, DataFrame],
) -> dict[int, DataFrame]:
    return {report.question: df for report, df in report_results.items()}


def _compare_answers(question: int, *answers: DataFrame) -> DataFrame:
    keys, cause = _COMPARISON_SPECS[question]
    columns = answers[0].columns
    combined = union_all(
        answer.toDF(*columns).withColumn("side", lit(side))
        for side, answer in zip(_SIDES, answers)
    )
    if not keys:
        keys = columns
        combined = combined.groupBy("side", *columns).agg(count("*").alias("copies"))
    metrics = struct(*columns_except(combined, "side", *keys))
    # A report has one row per key, or two if the placeholder collides with a real country name.
    aligned = combined.groupBy(*keys).agg(
        *(
            collect_sorted_list(when(col("side") == side, metrics)).alias(side)
            for side in _SIDES
        )
    )
    outcome = (
        when(col("document") != col("expected"), "unexplained")
        .when(col("document") != col("relational"), "explained")
        .otherwise("same")
    )
    detail_cols = {"row_key": struct(*keys), **{side: col(side) for side in _SIDES}}
    explanation = cause(get("relational", 0), get("expected", 0))
    return aligned.groupBy(
        lit(question).alias("question"),
        outcome.alias("outcome"),
        when(outcome == "explained", explanation).cast("string").alias("explanation"),
        *(
            when(
                outcome != "same", to_json(value, {"ignoreNullFields": "false"})
            ).alias(name)
            for name, value in detail_cols.items()
        ),
    ).agg(count("*").alias("row_count"))
