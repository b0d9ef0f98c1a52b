"""Row-level helpers for array columns. Null arrays are treated as empty."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, array_size, coalesce, lit

from salesnest.functions.money import TOTAL_TYPE


def array_or_empty(elements: Column | str) -> Column:
    """Replace a null array with an empty one."""
    return coalesce(elements, array())


def list_length(elements: Column | str) -> Column:
    """Return the number of elements, including nulls."""
    return coalesce(array_size(elements), lit(0)).cast("long")


def array_sum(values: Column | str, result_type: str = TOTAL_TYPE) -> Column:
    """Sum the non-null values in a numeric array, returning 0 if there are none."""

    def add(acc: Column, value: Column) -> Column:
        # Decimal addition widens the type, but the accumulator must keep its initial type.
        return (acc + coalesce(value, lit(0))).cast(result_type)

    zero = lit(0).cast(result_type)
    return coalesce(aggregate(values, zero, add), zero)
