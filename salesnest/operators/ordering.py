"""Row numbers and running totals that never move a whole table or skewed group into one task.

Both range-partition the rows, compute within each partition, and add an offset from the preceding
partitions. The partitions are checkpointed first, because Spark samples the range boundaries and
recomputing them could produce different ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from salesnest.functions.names import columns_except
from salesnest.operators.skew import hot_keys
from salesnest.plans.lineage import checkpoint_partitions
from salesnest.plans.sizing import (
    in_bounded_tasks,
    get_shuffle_partitions,
    estimate_shuffle_partitions,
)

# Spark pads part file numbers to five digits; with more partitions the names sort out of order.
MAX_RANGES = 100_000


def with_row_number(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Prepend a global row number column, starting at 1 and ordered by ``order_by``.

    The result is sorted within and across partitions, so output file names follow the row order.
    """
    sorted_df = checkpoint_partitions(
        _range_partition(df, order_by).sortWithinPartitions(*order_by)
    )
    return with_row_number_in_partition_order(sorted_df, name)


def with_row_number_in_partition_order(df: DataFrame, name: str) -> DataFrame:
    """Number the rows from 1 in their existing partition order, without a shuffle.

    The input is read twice, so its partitioning and row order must be deterministic, as they are
    for a file scan or a checkpoint.
    """
    tagged = df.withColumns(
        {"_partition": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    partition_stats = tagged.groupBy("_partition").agg(count("*"), F.min("_serial"))
    offsets, preceding_rows = {}, 0
    for partition_id, row_count, min_row_id in sorted(partition_stats.collect()):
        offsets[partition_id] = preceding_rows + 1 - min_row_id
        preceding_rows += row_count
    offsets_sql = ",".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    row_number = col("_serial") + expr(f"array({offsets_sql})")[col("_partition")]
    return tagged.select(row_number.alias(name), *columns_except(df))


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    value: Column,
    name: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add the cumulative sum of the non-null ``value`` per group, including the current row.

    Uses a single window if there are no hot keys. ``keys_from`` is a cheaper table to sample for
    hot keys.
    """

    def running_sum(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if not hot_keys(df if keys_from is None else keys_from, group_by):
        return in_bounded_tasks(df, group_by).withColumn(name, running_sum(*group_by))

    # Wrapping the group keys in a struct makes the join below null-safe.
    partitioned = checkpoint_partitions(
        _range_partition(df, [*group_by, *order_by])
    ).withColumns({"_range": spark_partition_id(), "_group": struct(*group_by)})
    group_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            "_group",
            "_range",
            F.sum("_subtotal").over(preceding_window).alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    # Only a partition's first group can start in an earlier partition, so the broadcast has at
    # most one row per partition.
    return (
        partitioned.withColumn(name, running_sum("_group", "_range"))
        .join(broadcast(offsets), ["_group", "_range"], "left")
        .select(
            *columns_except(df), (col(name) + coalesce("_carried", lit(0))).alias(name)
        )
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows, using the source partition ID to split long runs of ties."""
    num_partitions = min(
        estimate_shuffle_partitions(df) or get_shuffle_partitions(df.sparkSession),
        MAX_RANGES,
    )
    tagged = df.withColumn("_origin", spark_partition_id())
    return tagged.repartitionByRange(num_partitions, *order_by, "_origin").drop(
        "_origin"
    )
