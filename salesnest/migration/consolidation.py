"""Consolidate orders from all sources into one collection as the final cut-over step."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, struct, when

from salesnest.documents.json_load import ACCEPTED, parse_orders
from salesnest.operators.skew import skew_join
from salesnest.operators.unions import union_allow_missing_columns
from salesnest.plans.concurrency import run_concurrently
from salesnest.plans.lineage import materialize
from salesnest.sources.store import Store

OUTPUTS = ("orders", "superseded_orders", "quarantine")


def consolidate_orders(
    documents: DataFrame,
    export: DataFrame,
    migrated: DataFrame,
    target: Store,
    mode: str = "error",
) -> DataFrame:
    """Write one complete record per order, tagged with its ``source``; return the stored orders.

    The document store's ``documents`` take precedence, then the JSON lines in ``export``, then the
    ``migrated`` flat orders. Within a source, the highest id is selected and kept as ``source_id``.
    The other candidates are written to ``superseded_orders``. Unparseable lines and documents
    without an order number are written to ``quarantine`` with a ``reason``.
    """
    for name in OUTPUTS:
        target.collection(name).check_writable(mode)
    is_valid = col("verdict") == ACCEPTED
    parsed = parse_orders(export).withColumn("body", when(~is_valid, col("body")))
    export_lines = materialize(
        parsed.withColumnRenamed("line_id", "source_id"), "parsed-export"
    )
    candidates = _rank_candidates(
        {
            "store": documents.withColumnRenamed("document_id", "source_id"),
            "export": export_lines.filter(is_valid).select("source_id", "document.*"),
            "flat": migrated,
        }
    )
    keyed_orders = candidates.filter(col("order_number").isNotNull())
    conflicts = keyed_orders.groupBy("order_number").agg(
        F.max("_rank").alias("_best"), count("*").alias("candidate_count")
    )
    # Most orders have one candidate. Filtering them out keeps the right side of the join small.
    conflicts = materialize(conflicts.filter("candidate_count > 1"), "contested-orders")
    joined = skew_join(keyed_orders, conflicts, "order_number", "left").fillna(
        1, "candidate_count"
    )
    is_best = col("_best").isNull() | (col("_rank") == col("_best"))
    null_key_orders = candidates.filter("order_number IS NULL").withColumn(
        "reason", lit("no_key")
    )
    invalid_lines = export_lines.filter(~is_valid).select(
        lit("export").alias("source"),
        "source_id",
        col("verdict").alias("reason"),
        "body",
    )
    quarantined = invalid_lines.unionByName(null_key_orders, allowMissingColumns=True)
    outputs = dict(
        zip(OUTPUTS, (joined.filter(is_best), joined.filter(~is_best), quarantined))
    )

    def write_output(name: str) -> None:
        target.collection(name).write(outputs[name].drop("_rank", "_best"), mode)

    run_concurrently(target.spark, write_output, OUTPUTS)
    return target.collection("orders").read()


def _rank_candidates(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union all candidates, adding ``source`` and ``_rank``. Earlier sources rank higher."""
    candidates = union_allow_missing_columns(
        df.withColumn("source", lit(name)) for name, df in sources.items()
    )
    precedence = -array_position(lit(list(sources)), col("source"))
    return candidates.withColumn(
        "_rank", struct(precedence.alias("precedence"), "source_id")
    )
