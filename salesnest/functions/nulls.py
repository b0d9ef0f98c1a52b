"""Document store null semantics: null equals itself and sorts before all other values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values in a group, returning 0 where SQL's ``SUM`` would return null."""
    return coalesce(F.sum(value), lit(0))


def null_safe_not_equal(left: Column, right: Column) -> Column:
    """Return ``left != right``, treating null as equal only to null."""
    return ~left.eqNullSafe(right)


def null_safe_less_than(left: Column, right: Column) -> Column:
    """Return ``left < right``, treating null as less than any non-null value."""
    return right.isNotNull() & (left.isNull() | (left < right))
