"""Global ranking and quantiles of order line unit margins."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, count, desc, percentile_approx

from salesnest.functions.money import unit_margin
from salesnest.model import SalesTables
from salesnest.operators.ordering import with_row_number
from salesnest.reports.facts import lines_with_product
from salesnest.sources.store import Store

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def rank_lines_by_margin(tables: SalesTables) -> DataFrame:
    """Rank all order lines with a matching product by descending unit margin."""
    lines = lines_with_product(
        tables,
        ["order_number", "product_code", "quantity_ordered", "price_each"],
        ["buy_price"],
    ).select(
        "order_number",
        "product_code",
        "quantity_ordered",
        unit_margin().alias("unit_margin"),
    )
    tiebreakers = map(asc, ("product_code", "order_number", "quantity_ordered"))
    return with_row_number(lines, [desc("unit_margin"), *tiebreakers], "sort_position")


def export_margin_ranking(tables: SalesTables, target: Store) -> DataFrame:
    """Write the ranking so that reading the files in filename order preserves the sort order."""
    unsplit_target = replace(
        target, options={**target.options, "maxRecordsPerFile": "0"}
    )
    return unsplit_target.write("lines_by_margin", rank_lines_by_margin(tables))


def estimate_margin_quantiles(tables: SalesTables) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of unit margin per product line."""
    # The quantile summary stores doubles, which represent integer cents exactly.
    cents = (unit_margin() * 100).cast("long")
    estimates = percentile_approx(cents, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        lines_with_product(tables, ["price_each"], ["product_line", "buy_price"])
        .filter(col("price_each").isNotNull() & col("buy_price").isNotNull())
        .groupBy("product_line")
        .agg(count("*").alias("line_count"), estimates.alias("cents"))
        .select(
            "product_line",
            "line_count",
            *(
                (col("cents")[index].cast("decimal(15)") / 100)
                .cast("decimal(13,2)")
                .alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )
