"""Skew-aware joins for data in which a few hot keys account for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. It
cannot when one side was just aggregated by the join key, which is the common case here. Instead,
hot keys are detected by sampling and salted. Sampling affects only partitioning, never the result.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType

from salesnest.functions.names import quoted
from salesnest.plans.memo import once_per_frame
from salesnest.plans.sizing import (
    as_bounded_lookup,
    fits_broadcast,
    in_bounded_tasks,
    get_shuffle_partitions,
    estimate_shuffle_partitions,
)

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
# A key is hot if its rows alone exceed this fraction of an average task.
HOT_TASK_SHARE = 0.5
# Keep salt buckets smaller than a task, since several may hash to the same partition.
SALT_BUCKETS_PER_TASK = 4
# For large tables, skew detection assumes up to this many partitions even if the session has fewer.
LARGE_TABLE_PARTITIONS = 200

# Maps each hot key's hash to its number of salt buckets.
SaltCounts = dict[int, int]


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> SaltCounts:
    """Sample the key columns and return the number of salt buckets for each hot key.

    By definition, there are fewer than two hot keys per shuffle partition. The sample is
    deterministic and is computed once for all jobs that use the same DataFrame.
    """
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession),
        min(estimate_shuffle_partitions(rows) or 0, LARGE_TABLE_PARTITIONS),
    )
    return _sample_hot_keys(rows, tuple(keys), num_partitions)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
    bulky: bool = False,
) -> DataFrame:
    """Join ``left``, which may be skewed, to ``right``, which has few rows per key.

    ``right`` is broadcast if it is within the session's threshold. Otherwise the hot keys of
    ``left`` are salted, and only the matching rows of ``right`` are replicated. Pass the source
    table of ``left`` as ``keys_from``: it is cheaper to sample, and other joins can reuse the
    sample. The partition count scales with the size of both sides. Set ``bulky`` to stream ``left``
    through the join without sorting when it is far larger in memory than on disk.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the unmatched rows of the copied side."
        )
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(right):
        return left.join(broadcast(right), keys, how)
    key_source = left if keys_from is None else keys_from
    salt_counts = (
        hot_keys(key_source, keys) if _keys_hash_compatible(left, right, keys) else {}
    )
    repartition = as_bounded_lookup if bulky else in_bounded_tasks
    if not salt_counts:
        return left.join(repartition(right, keys, left), keys, how)
    left, right = _salt_join_inputs(left, right, keys, salt_counts, "_salt")
    salted_keys = [*keys, "_salt"]
    return left.join(repartition(right, salted_keys, left), salted_keys, how).drop(
        "_salt"
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, either of which may have hot keys.

    A key that is hot on both sides is salted on both, so no single task produces all its matches.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_salt_counts = (
        hot_keys(right, keys) if _keys_hash_compatible(left, right, keys) else {}
    )
    if not right_salt_counts:
        return skew_join(left, right, keys)
    left, right = _salt_join_inputs(left, right, keys, hot_keys(left, keys), "_row")
    right, left = _salt_join_inputs(right, left, keys, right_salt_counts, "_column")
    # Force a sort-merge join; a broadcast would produce the matches in the other side's scan tasks.
    return left.join(right.hint("merge"), [*keys, "_row", "_column"]).drop(
        "_row", "_column"
    )


@once_per_frame
def _sample_hot_keys(rows: DataFrame, keys: Sequence[str], width: int) -> SaltCounts:
    key_counts = (
        rows.select(_key_hash(keys).alias("key"))
        .sample(fraction=SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    task_share = col("count") * width / key_counts.agg(F.sum("count")).scalar()
    hot_key_counts = key_counts.filter(
        (col("count") >= MIN_SAMPLED_ROWS) & (task_share > HOT_TASK_SHARE)
    )
    return dict(
        hot_key_counts.select(
            "key", least(ceil(task_share * SALT_BUCKETS_PER_TASK), "count")
        ).collect()
    )


def _assign_salt(rows: DataFrame, num_buckets: Column) -> Column:
    """Distribute the rows evenly across ``num_buckets`` salt buckets, numbered from 0.

    Unlike a random salt, this is stable across task retries. Only numeric and date columns are
    hashed, to avoid reading strings or arrays just for the salt. The partition ID separates
    duplicate rows from different partitions.
    """
    narrow_types = (NumericType, DateType)
    hash_cols = [
        quoted(f.name) for f in rows.schema if isinstance(f.dataType, narrow_types)
    ]
    return pmod(xxhash64(spark_partition_id(), *hash_cols), num_buckets)


def _salt_count(keys: Sequence[str], salt_counts: SaltCounts) -> Column:
    """Return the number of salt buckets for a row's key, or 1 if the key is not hot.

    Counts are rounded up to powers of two, so a few set lookups cover any number of hot keys.
    """
    hashes_by_count = defaultdict(list)
    for key_hash, count in sorted(salt_counts.items()):
        hashes_by_count[1 << (count - 1).bit_length()].append(key_hash)
    cases = [
        when(_key_hash(keys).isin(hashes), count)
        for count, hashes in hashes_by_count.items()
    ]
    return coalesce(*cases, lit(1))


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*map(quoted, keys))


def _keys_hash_compatible(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> bool:
    """Return whether matching join keys always hash equally: same types and no collation."""
    key_types = [
        [dtype for _, dtype in df.select(*map(quoted, keys)).dtypes]
        for df in (left, right)
    ]
    return key_types[0] == key_types[1] and not any(
        "collate" in dtype for dtype in key_types[0]
    )


def _salt_join_inputs(
    skewed: DataFrame,
    replicated: DataFrame,
    keys: Sequence[str],
    salt_counts: SaltCounts,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign each ``skewed`` row one of its key's salts, and each ``replicated`` row all of them."""
    num_buckets = _salt_count(keys, salt_counts)
    all_salts = explode(sequence(lit(0).cast("long"), num_buckets - 1))
    return skewed.withColumn(
        salt_col, _assign_salt(skewed, num_buckets)
    ), replicated.withColumn(salt_col, all_salts)
