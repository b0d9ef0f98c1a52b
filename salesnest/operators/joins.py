"""Natural joins, joins with bounded task size, and semi and anti joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from salesnest.functions.names import columns_except
from salesnest.operators.skew import many_to_many_join, skew_join
from salesnest.plans.sizing import (
    fits_broadcast,
    fits_task,
    in_bounded_tasks,
    estimate_shuffle_partitions,
)


def natural_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on all common column names, matched case-insensitively.

    Common columns appear first and only once, with the left side's casing. Raises ``ValueError``
    if there are no common columns, where SQL would fall back to a cross join.
    """
    canonical_names = {name.lower(): name for name in left.columns}
    right = right.toDF(
        *(canonical_names.get(name.lower(), name) for name in right.columns)
    )
    join_keys = [name for name in left.columns if name in right.columns]
    if not join_keys:
        raise ValueError(
            f"The tables share no column: {left.columns} and {right.columns}."
        )
    return many_to_many_join(left, right, join_keys)


def bounded_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on ``key``, scaling the partition count with input size. Assumes no hot keys.

    For large inputs, ``right`` is broadcast only if it also fits within a single task's budget.
    """
    if estimate_shuffle_partitions(left, right) and not (
        fits_broadcast(right) and fits_task(right)
    ):
        right = in_bounded_tasks(right, [key], left).hint("merge")
    return left.join(right, key, how)


def semi_join(
    left: DataFrame, right: DataFrame, key: str, unique: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose ``key`` exists in ``right``.

    Handles skew on either side. Set ``unique`` if ``key`` is unique in ``left`` to skip hot key
    detection.
    """
    return _existence_join(left, right, key, "left_semi", unique)


def anti_join(
    left: DataFrame, right: DataFrame, key: str, unique: bool = False
) -> DataFrame:
    """Return the ``left`` rows whose ``key`` is null or not in ``right``; see :func:`semi_join`."""
    return _existence_join(left, right, key, "left_anti", unique)


def filter_by_key_range(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` is between the minimum and maximum key of ``reference_df``.

    No potential match is dropped. Unlike a join, the filter is pushed down to the scan, so joining
    a batch to a table stored in key order reads only the relevant key range.
    """
    min_key, max_key = reference_df.agg(F.min(key), F.max(key)).first()
    return df.filter(col(key).between(lit(min_key), lit(max_key)))


def _existence_join(
    left: DataFrame, right: DataFrame, key: str, how: str, unique: bool
) -> DataFrame:
    keys = right.select(key).distinct()
    joined = (
        bounded_join(left, keys, key, how)
        if unique
        else skew_join(left, keys, key, how)
    )
    return joined.select(*columns_except(left))
