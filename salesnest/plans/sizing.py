"""Size estimates and partition sizing from plan statistics, without running a job."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from salesnest.functions.names import quoted

# Spark's minimum scan split is about 4 MB, which is large when per-row processing is expensive.
MIN_SCAN_TASK_BYTES = 4 << 20
MIN_COMPUTE_TASK_BYTES = 128 << 10
# Compressed columnar data expands 10-50x as rows in a sort or hash table.
SOURCE_BYTES_PER_TASK = 4 << 20
# The size Spark reports for a source without statistics.
_UNKNOWN_SIZE = (1 << 63) - 1


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one scan task reads."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``. Runs no job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def fits_task(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits within the per-task size budget of a large shuffle."""
    return estimate_size_bytes(rows) <= SOURCE_BYTES_PER_TASK


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition an input too small to use every core, before expensive per-row processing."""
    if rows.isStreaming:
        return rows
    size_bytes = estimate_size_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // MIN_COMPUTE_TASK_BYTES)
    return (
        rows.repartition(num_partitions)
        if num_partitions > max(1, size_bytes / MIN_SCAN_TASK_BYTES)
        else rows
    )


def estimate_shuffle_partitions(*frames: DataFrame) -> int | None:
    """Return the partition count to shuffle ``frames``, or None if the session default suffices.

    The estimate uses source table sizes, because Spark greatly overestimates sizes after a join.
    """
    if any(df.isStreaming for df in frames):
        return None
    spark = frames[0].sparkSession
    sizes = {
        source: size for df in frames for source, size in _get_source_sizes(df).items()
    }
    required = math.ceil(sum(sizes.values()) / SOURCE_BYTES_PER_TASK)
    configured = get_shuffle_partitions(spark)
    return (
        max(required, configured)
        if required > min(configured, spark.sparkContext.defaultParallelism)
        else None
    )


def in_bounded_tasks(
    rows: DataFrame, keys: Sequence[str], *partners: DataFrame
) -> DataFrame:
    """Repartition large input by ``keys``, scaling the partition count to bound task size.

    An aggregation or window on these keys then needs no further shuffle, and in a join Spark
    co-partitions the ``partners``. Small input is returned unchanged.
    """
    num_partitions = estimate_shuffle_partitions(rows, *partners)
    return (
        rows.repartition(num_partitions, *map(quoted, keys)) if num_partitions else rows
    )


def as_bounded_lookup(
    rows: DataFrame, keys: Sequence[str], partner: DataFrame
) -> DataFrame:
    """Apply :func:`in_bounded_tasks` and hint ``rows`` as the build side of a shuffled hash join.

    ``partner`` is streamed without sorting. Because a hash table cannot spill, a sort-merge join
    is still used if ``rows`` has a source of unknown size.
    """
    partitioned = in_bounded_tasks(rows, keys, partner)
    if partitioned is rows:
        return rows
    has_known_size = all(
        int(source.stats().sizeInBytes()) < _UNKNOWN_SIZE
        for source in _get_plan_leaves(rows)
    )
    return partitioned.hint("shuffle_hash") if has_known_size else partitioned


def _get_plan_leaves(rows: DataFrame) -> Iterator:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return map(leaves.apply, range(leaves.size()))


def _get_source_sizes(rows: DataFrame) -> dict[int, int]:
    """Return the size in bytes of each distinct source of ``rows``, skipping unknown sizes."""
    sizes = {}
    for source in _get_plan_leaves(rows):
        size_bytes = int(source.stats().sizeInBytes())
        if size_bytes >= _UNKNOWN_SIZE:
            continue
        if source.nodeName() == "LogicalRDD":
            # Cap the size: a checkpoint inherits the inflated estimate of its upstream joins.
            size_bytes = min(
                size_bytes, source.rdd().getNumPartitions() * SOURCE_BYTES_PER_TASK
            )
        sizes[source.semanticHash()] = size_bytes
    return sizes
