"""Build a tree of path templates for each host, one level at a time, and score its leaves.

Numbers and identifiers in segments are replaced with placeholders. Under each node, segments that
are rare, or whose bad-label rate does not differ significantly from their siblings', are merged
into the wildcard branch ``*``. Their subtrees are combined before the next level is processed. All
counts use partial aggregation, so even a very large host is distributed across many tasks.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    lit,
    percentile,
    regexp_replace,
    size,
    split,
    sqrt,
    try_divide,
    when,
)

from salesnest.plans.lineage import materialize

COUNT_COLUMNS = ("urls", "labelled", "bad")
# Variance floor, so one noisy label cannot make a branch significant when its siblings are clean.
MIN_VARIANCE = 0.05
# Patterns for UUIDs or long hexadecimal numbers, and for any remaining digit sequences.
PLACEHOLDERS = (
    (r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)\b", "{id}"),
    (r"[0-9]+", "{n}"),
)


class TreeSettings(NamedTuple):
    """Settings for building and scoring the path template tree.

    A branch needs ``min_urls`` URLs and a bad-label rate ``min_z`` standard errors from the sibling
    median. Purity is a template's bad-label rate, smoothed with ``smoothing`` pseudo-counts at the
    host's rate, which is itself smoothed towards ``prior``. Templates with a purity of at least
    ``reject_at`` are rejected. For paths deeper than ``levels``, the last level treats all
    remaining segments as one.
    """

    min_urls: int = 5
    min_z: float = 2.5
    smoothing: float = 5.0
    prior: float = 0.1
    reject_at: float = 0.6
    levels: int = 8


def normalise_path(path: Column) -> Column:
    """Replace numbers and identifiers in the path with placeholders."""
    for pattern, placeholder in PLACEHOLDERS:
        path = regexp_replace(path, pattern, placeholder)
    return path


def learn_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``template`` and ``purity`` per ``host`` and ``shape``. ``bad`` may be null."""
    shapes = urls.groupBy("host", "shape").agg(
        count("*").alias("urls"),
        count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    )
    shapes = materialize(shapes.withColumn("template", lit("")), "path-shapes")
    segments = split("shape", "/", settings.levels + 1)
    for level in range(1, shapes.agg(F.max(size(segments))).first()[0] or 0):
        shapes = _extend_templates(
            shapes.withColumn("segment", get(segments, level)), settings
        )
    leaves = _sum_counts(shapes, "host", "template")
    hosts = _sum_counts(leaves, "host").select(
        "host", _purity(settings.prior, settings).alias("prior")
    )
    scored = _join_stats(leaves, hosts, "host").withColumn(
        "purity", _purity(col("prior"), settings)
    )
    purities = scored.select("host", "template", "purity")
    return _join_stats(shapes.drop(*COUNT_COLUMNS), purities, "host", "template")


def _extend_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Append each non-null ``segment`` to its shape's template, as a literal or a wildcard."""
    node_keys = ("host", "template")
    children = _sum_counts(
        shapes.filter(col("segment").isNotNull()), *node_keys, "segment"
    )
    bad_rate = try_divide("bad", "labelled")
    # Rounding leaves at most 101 distinct rates, which bounds the memory used by the median.
    median_rate = percentile(F.round(bad_rate, 2), 0.5, col("labelled")).alias("usual")
    parents = children.groupBy(*node_keys).agg(
        F.sum("urls").alias("all_urls"), median_rate
    )
    is_only_child = col("urls") == col("all_urls")
    is_significant = _z_score(bad_rate) >= settings.min_z
    keep_segment = (col("urls") >= settings.min_urls) & (is_only_child | is_significant)
    branch = when(keep_segment, col("segment")).otherwise("*").alias("branch")
    branches = _join_stats(children, parents, *node_keys).select(
        *node_keys, "segment", branch
    )
    extended = _join_stats(shapes, branches, *node_keys, "segment").withColumn(
        "template", concat_ws("/", "template", "branch")
    )
    return materialize(extended.drop("segment", "branch"), "path-shapes")


def _z_score(bad_rate: Column) -> Column:
    """Return the absolute z-score of a child's bad-label rate against the sibling median."""
    median_rate = col("usual")
    variance = greatest(median_rate * (1 - median_rate), lit(MIN_VARIANCE))
    return F.abs(bad_rate - median_rate) * sqrt(col("labelled") / variance)


def _purity(prior: Column | float, settings: TreeSettings) -> Column:
    return (col("bad") + settings.smoothing * prior) / (
        col("labelled") + settings.smoothing
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))


def _join_stats(df: DataFrame, stats: DataFrame, *keys: str) -> DataFrame:
    """Left join materialized stats, so Spark can broadcast them or split skewed partitions."""
    return df.join(materialize(stats, "path-facts"), list(keys), "left")
