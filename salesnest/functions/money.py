"""Money arithmetic. Sums stay decimal, so they do not depend on how rows are partitioned."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

TOTAL_TYPE = "decimal(38,2)"


def line_value(line: Column | None = None) -> Column:
    """Return quantity times unit price from the ``line`` struct, or from the row if omitted."""
    if line is None:
        return col("quantity_ordered") * col("price_each")
    return line["quantity_ordered"] * line["price_each"]


def unit_margin() -> Column:
    """Return sale price minus cost for a line joined to its product."""
    return col("price_each") - col("buy_price")


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def money_total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return money_or_zero(F.sum(amount))


def to_cents(amount: Column) -> Column:
    """Convert an amount to a whole number of cents, which a double represents exactly."""
    return (amount * 100).cast("double")


def money_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a double, or null if there are no values.

    A single division of two whole numbers gives equal means the same double, so ties are exact.
    Spark's ``avg`` would round decimals to six places.
    """
    return try_divide(to_cents(total), count * 100)
