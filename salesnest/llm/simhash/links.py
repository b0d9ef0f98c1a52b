"""Link fingerprints within a Hamming distance using deletion-variant signatures.

When split into ``max_distance // 2 + 1`` segments, two matching fingerprints have a segment that
differs by at most one bit. Each distinct segment value is indexed by its single-bit wildcard
variants. A variant matches only two values, so the equi-join on variants has no hot keys.
Fingerprints with equal or neighbouring segment values are verified in block pairs of bounded size.

Variants and blocks use sort-merge joins. Spark estimates their size from compressed files, ignoring
that each value explodes into dozens of variants, and would otherwise broadcast millions of rows.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from salesnest.llm.batches import (
    iter_bounded_slices,
    sizes_to_offsets,
    expand_run_indices,
)
from salesnest.llm.simhash.components import EDGES_SCHEMA, contract_to_stars
from salesnest.plans.lineage import materialize

MAX_DISTANCE = 3
BLOCK_SIZE = 512
COMPARISON_BATCH_SIZE = 1 << 20


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges (``node``, ``parent``) that connect fingerprints within ``max_distance`` bits.

    Each task contracts its verified pairs into star graphs. This preserves the connected components
    exactly and avoids emitting all pairs for a large cluster of near duplicates.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must lie between 0 and 63 bits.")
    segments = _explode_segments(
        fingerprints.select("fingerprint").distinct(), max_distance // 2 + 1
    )
    values = materialize(segments.groupBy("mask", "value").count(), "segment-values")
    blocks = materialize(
        _split_into_blocks(segments, values, block_size), "fingerprint-blocks"
    )
    block_pairs = _build_block_pairs(_find_neighbor_values(values), block_size)
    for side in ("left", "right"):
        join_keys = ["mask", f"{side}_value", f"{side}_block"]
        block_pairs = block_pairs.join(
            blocks.toDF(*join_keys, side).hint("merge"), join_keys
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for left, right in (batch.columns for batch in batches):
            for chunk in iter_bounded_slices(
                _list_lengths(left) * _list_lengths(right), COMPARISON_BATCH_SIZE
            ):
                yield contract_to_stars(
                    *_find_pairs_within_distance(
                        left[chunk], right[chunk], max_distance
                    )
                )

    return block_pairs.select("left", "right").mapInArrow(
        verify_candidates, EDGES_SCHEMA
    )


def _explode_segments(fingerprints: DataFrame, num_segments: int) -> DataFrame:
    """Return one row per fingerprint and segment, identifying each segment by its bitmask."""
    bounds = [64 * index // num_segments for index in range(num_segments + 1)]
    masks = np.array(
        [(1 << high) - (1 << low) for low, high in pairwise(bounds)], np.uint64
    )
    mask = explode(
        array(*(lit(int(bits)).cast("long") for bits in masks.view(np.int64)))
    )
    exploded = fingerprints.withColumn("mask", mask)
    return exploded.withColumn("value", col("fingerprint").bitwiseAND(col("mask")))


def _find_neighbor_values(values: DataFrame) -> DataFrame:
    """Pair a segment's values that differ by one bit, and pair each shared value with itself."""
    variants = (
        values.withColumn("wildcard", explode(sequence(lit(0), lit(63))))
        .filter("getbit(mask, wildcard) = 1")
        .withColumn("variant", expr("value & ~shiftleft(1L, wildcard)"))
    )
    zeros = variants.filter("getbit(value, wildcard) = 0")
    ones = variants.filter("getbit(value, wildcard) = 1").hint("merge")
    neighbours = zeros.selectExpr(
        "wildcard", "variant", "mask", "count AS left_count"
    ).join(
        ones.selectExpr("wildcard", "variant", "count AS right_count"),
        ["wildcard", "variant"],
    )
    return neighbours.selectExpr(
        "mask",
        "variant AS left_value",
        "variant | shiftleft(1L, wildcard) AS right_value",
        "left_count",
        "right_count",
    ).union(
        values.filter("count > 1").select("mask", "value", "value", "count", "count")
    )


def _split_into_blocks(
    segments: DataFrame, values: DataFrame, block_size: int
) -> DataFrame:
    """Hash-partition each segment value's fingerprints into lists of about ``block_size``."""
    hot_values = values.filter(col("count") > block_size)
    num_blocks = coalesce(ceil(col("count") / block_size), lit(1))
    return (
        segments.join(
            materialize(hot_values, "crowded-values"), ["mask", "value"], "left"
        )
        .groupBy(
            "mask", "value", pmod(xxhash64("fingerprint"), num_blocks).alias("block")
        )
        .agg(collect_list("fingerprint").alias("fingerprints"))
    )


def _build_block_pairs(pairs: DataFrame, block_size: int) -> DataFrame:
    for side in ("left", "right"):
        last_block = ceil(col(f"{side}_count") / block_size) - 1
        pairs = pairs.withColumn(f"{side}_block", explode(sequence(lit(0), last_block)))
    return pairs.filter("left_value != right_value OR left_block <= right_block")


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().to_numpy().astype(np.int64)


def _find_pairs_within_distance(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, ...]:
    """Compare paired blocks and return the endpoints of all matches within ``max_distance``."""
    block_idx, _ = expand_run_indices(_list_lengths(left))
    left_idx, right_idx = expand_run_indices(_list_lengths(right)[block_idx])
    src = left.flatten().to_numpy()[left_idx]
    dst = right.flatten().to_numpy()[
        sizes_to_offsets(_list_lengths(right))[block_idx][left_idx] + right_idx
    ]
    is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
    return src[is_match], dst[is_match]
