"""Partitioning schemes for collections, so that a small batch touches only a few partitions."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    crc32,
    lit,
    percentile_approx,
    trunc,
)
from pyspark.sql.types import IntegralType

from salesnest.functions.names import quoted
from salesnest.plans.sizing import estimate_size_bytes, get_max_partition_bytes

UNDATED = "undated"
# Assumed data size per key. Sets a minimum range width, however dense the observed keys are.
BYTES_PER_KEY = 1024


class Partitioning(NamedTuple):
    """Hive-style ``name=value`` partitioning by the ``month``, ``range`` or ``hash`` of a column.

    ``size`` is the range width or the number of hash buckets.
    """

    name: str
    column: str
    kind: str
    size: int = 1

    def value(self) -> Column:
        """Return the expression that computes each row's partition value."""
        key = quoted(self.column)
        if self.kind == "month":
            return coalesce(trunc(key, "month").cast("string"), lit(UNDATED))
        if self.kind == "range":
            return call_function("div", coalesce(key, lit(0)), lit(self.size))
        return crc32(coalesce(key.cast("string"), lit(""))) % self.size


BY_ORDER_MONTH = Partitioning("order_month", "order_date", "month")


def choose_key_partitioning(df: DataFrame, key: str) -> Partitioning:
    """Choose a partitioning of ``df`` by ``key``, sized for about one scan task per partition.

    Integer keys are range-partitioned because recent ones arrive together. Other keys are hashed.
    """
    task_bytes = get_max_partition_bytes(df.sparkSession)
    num_partitions = estimate_size_bytes(df) // task_bytes + 1
    if not isinstance(df.schema[key].dataType, IntegralType):
        return Partitioning(
            f"{key}_hash", key, "hash", min(num_partitions, max(df.count(), 1))
        )
    low, high = df.agg(percentile_approx(key, [0.01, 0.99])).first()[0] or (0, 0)
    width = max((high - low) // (num_partitions + 1), task_bytes // BYTES_PER_KEY, 1)
    return Partitioning(f"{key}_range", key, "range", width)
