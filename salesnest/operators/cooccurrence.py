"""Exact co-occurrence counts for frequent item pairs, avoiding pair explosion in huge baskets.

This uses prefix filtering from set-similarity joins (Chaudhuri, Ganti and Kaushik, ICDE 2006). If
two items share t baskets, they still share one after each item's t - 1 largest baskets are
deferred. Candidate pairs are therefore generated from the remaining baskets, and deferred baskets
are only probed for those candidates. A basket containing the whole catalogue generates no pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from salesnest.functions.arrays import list_length
from salesnest.functions.nulls import null_safe_less_than
from salesnest.operators.nesting import collect_sorted_list
from salesnest.operators.skew import skew_join
from salesnest.plans.lineage import materialize
from salesnest.plans.sizing import get_shuffle_partitions

BLOCK_SIZE = 64
# Each additional deferred basket per item costs one join.
MAX_DEFERRED_BASKETS = 4


def find_frequent_pairs(
    df: DataFrame,
    min_support: int,
    block_size: int = BLOCK_SIZE,
    items: DataFrame | None = None,
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_support`` baskets.

    ``shared`` is the pair's basket count; ``baskets_a`` and ``baskets_b`` are the per-item counts.
    ``df`` must have non-null ``basket`` and ``item`` columns, may contain duplicates, and is
    scanned three times. Baskets with more than ``block_size`` rows are treated as large; only the
    others are collected into a single array.
    If ``items`` is given, only pairs of its distinct ``item`` values are returned.
    """
    large_baskets = df.groupBy("basket").count().filter(col("count") > block_size)
    large_baskets = materialize(large_baskets.select("basket"), "large-baskets")
    small_baskets = (
        skew_join(df, large_baskets, "basket", "left_anti")
        .groupBy("basket")
        .agg(sort_array(collect_set("item")).alias("items"))
    )
    small_baskets = materialize(small_baskets.select("items"), "small-baskets")
    large_basket_items = skew_join(df, large_baskets, "basket", "left_semi").distinct()
    large_basket_items = materialize(large_basket_items, "large-basket-items")

    max_deferred = min(min_support - 1, MAX_DEFERRED_BASKETS)
    deferred = _get_largest_baskets(large_basket_items, max_deferred)
    blocks = _split_into_blocks(
        large_basket_items.join(deferred, ["basket", "item"], "left_anti"), block_size
    )
    pairs = (
        _pairs_within_blocks(small_baskets.unionByName(blocks.select("items")))
        .unionByName(_pairs_between_blocks(blocks))
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("shared"))
    )
    item_stats = _compute_item_stats(
        small_baskets, large_basket_items, deferred, max_deferred
    )
    if items is not None:
        item_stats = item_stats.join(items, "item", "left_semi")
    item_stats = materialize(item_stats, "basket-items")
    for side in ("a", "b"):
        item_column = f"item_{side}"
        keys = df.select(col("item").alias(item_column))
        pairs = skew_join(
            pairs, item_stats.toDF(item_column, side), item_column, keys_from=keys
        )
    return (
        _add_deferred_basket_counts(
            pairs, large_basket_items, max_deferred, min_support
        )
        .select("item_a", "item_b", "shared", "a.baskets", "b.baskets")
        .toDF("item_a", "item_b", "shared", "baskets_a", "baskets_b")
    )


def _get_largest_baskets(basket_items: DataFrame, limit: int) -> DataFrame:
    """Return each item's ``limit`` largest baskets, with their ``size`` and ``rank``."""
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    largest_first = Window.partitionBy("item").orderBy(desc("size"), desc("basket"))
    # Spark applies this rank limit before the shuffle, so a hot item does not overload one task.
    return (
        skew_join(basket_items, sizes, "basket")
        .withColumn("rank", row_number().over(largest_first))
        .filter(col("rank") <= limit)
    )


def _compute_item_stats(
    small_baskets: DataFrame,
    large_basket_items: DataFrame,
    deferred: DataFrame,
    max_deferred: int,
) -> DataFrame:
    """Compute each item's basket count (``baskets``), deferred baskets (``aside``) and cutoff.

    The cutoff (``cut``) is the smallest deferred basket, or null if fewer than ``max_deferred``
    baskets were deferred.
    """
    occurrences = small_baskets.select(explode("items").alias("item")).union(
        large_basket_items.select("item")
    )
    cutoff = F.min(when(col("rank") == max_deferred, struct("size", "basket")))
    deferred_by_item = deferred.groupBy("item").agg(
        collect_list("basket").alias("aside"), cutoff.alias("cut")
    )
    return (
        occurrences.groupBy("item")
        .agg(count("*").alias("baskets"))
        .join(deferred_by_item, "item", "left")
        .select("item", struct("baskets", "aside", "cut").alias("about"))
    )


def _split_into_blocks(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each basket into ``blocks`` blocks, with one ``items`` array per ``block``."""
    block_counts = basket_items.groupBy("basket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    block_id = pmod(xxhash64("item"), col("blocks")).alias("block")
    blocks = (
        skew_join(basket_items, block_counts, "basket")
        .groupBy("basket", "blocks", block_id)
        .agg(collect_sorted_list("item").alias("items"))
    )
    return materialize(blocks, "basket-blocks")


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("items", posexplode("items").alias("place", "item_a"))
    later_items = F.slice("items", col("place") + 2, size("items"))
    return exploded.select("item_a", explode(later_items).alias("item_b"))


def _pairs_between_blocks(blocks: DataFrame) -> DataFrame:
    """Generate item pairs across a basket's blocks, distributing the block pairs over tasks."""
    block_pairs = blocks.withColumn(
        "partner", explode(sequence(lit(0), col("blocks") - 1))
    )
    join_keys = ["basket", "low", "high"]
    low_blocks = block_pairs.filter("block < partner").select(
        "basket", "block", "partner", "items"
    )
    high_blocks = block_pairs.filter("block > partner").select(
        "basket", "partner", "block", "items"
    )
    # An explicit partition count stops AQE from coalescing partitions that are small until exploded.
    return (
        low_blocks.toDF(*join_keys, "low_items")
        .repartition(get_shuffle_partitions(blocks.sparkSession), *join_keys)
        .join(high_blocks.toDF(*join_keys, "high_items").hint("merge"), join_keys)
        .select(explode("low_items").alias("one"), "high_items")
        .select("one", explode("high_items").alias("other"))
        .select(
            least("one", "other").alias("item_a"),
            greatest("one", "other").alias("item_b"),
        )
    )


def _add_deferred_basket_counts(
    pairs: DataFrame, large_basket_items: DataFrame, max_deferred: int, min_support: int
) -> DataFrame:
    """Add deferred baskets to each pair's count, pruning pairs that cannot reach ``min_support``.

    Every uncounted basket of a pair was deferred by the item with the lower cutoff, so only those
    baskets need to be probed for the other item.
    """
    a_is_lower = null_safe_less_than(col("a.cut"), col("b.cut"))
    baskets_to_probe = when(a_is_lower, col("a.aside")).otherwise(col("b.aside"))
    both_have_deferred = col("a.aside").isNotNull() & col("b.aside").isNotNull()
    other_item = when(a_is_lower, col("item_b")).otherwise(col("item_a"))
    pairs = pairs.withColumns(
        {"unasked": when(both_have_deferred, baskets_to_probe), "item": other_item}
    )
    memberships = large_basket_items.withColumn("held", lit(1))
    for index in range(max_deferred):
        remaining_count = greatest(list_length("unasked") - index, lit(0))
        pairs = (
            pairs.filter(col("shared") + remaining_count >= min_support)
            .withColumn("basket", get("unasked", index))
            .join(memberships, ["basket", "item"], "left")
            .withColumn("shared", col("shared") + coalesce("held", lit(0)))
            .drop("held")
        )
    return pairs.filter(col("shared") >= min_support)
