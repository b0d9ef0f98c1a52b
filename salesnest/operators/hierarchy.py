"""Traversal of parent-child hierarchies of any depth, including those with cycles.

Both traversals use pointer jumping, so a chain of depth d takes about log2(d) iterations.
Each iteration is materialized to the shared folder, which keeps plans short and survives executor
loss. Inputs have one row per ``node`` with its ``parent``; a null or unknown parent ends a chain.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    least,
    lit,
    struct,
)

from salesnest.operators.skew import skew_join
from salesnest.plans.lineage import materialize


def ancestors(nodes: DataFrame) -> DataFrame:
    """Return the transitive closure as ``(node, ancestor, distance)``, excluding self-pairs."""
    edges = nodes.filter(col("node") != col("parent"))
    edges = skew_join(
        edges, nodes.select(col("node").alias("parent")), "parent", "left_semi"
    )
    closure = edges.select(
        "node", col("parent").alias("ancestor"), lit(1).alias("distance")
    )
    hops = 1
    while True:
        closure = materialize(closure, "ancestors")
        frontier = closure.filter(col("distance") == hops).select("node", "ancestor")
        if frontier.isEmpty():
            return closure
        extensions = closure.select(
            col("node").alias("via"),
            "ancestor",
            (col("distance") + hops).alias("distance"),
        )
        new_paths = skew_join(frontier.toDF("node", "via"), extensions, "via")
        # A cycle only revisits known ancestors at a greater distance, so the traversal terminates.
        closure = (
            closure.unionByName(
                new_paths.drop("via").filter(col("node") != col("ancestor"))
            )
            .groupBy("node", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        hops *= 2


def compute_subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the non-null ``measures`` over each ``node`` and all of its descendants.

    The state stays at one row per node regardless of depth; the transitive closure from
    :func:`ancestors` is never built. Every node in a cycle gets the total of all nodes that can
    reach that cycle.
    """
    node_values = materialize(nodes.select("node", "parent", *measures), "subtree-own")
    # Set unknown parents to null, since the counts below are comparable only for existing nodes.
    known_parents = node_values.select(
        col("node").alias("parent"), col("node").alias("jump")
    )
    state = skew_join(node_values, known_parents, "parent", "left").withColumn(
        "lowest", col("node")
    )
    state = materialize(state.drop("parent"), "subtree-start")
    while True:
        state = materialize(_pointer_jump(state, measures), "subtree-step")
        progress = state.agg(
            count_distinct("jump").alias("targets"),
            count_if("was_target").alias("earlier_targets"),
            count_if(col("was_target") & col("lowered")).alias("lowered"),
        ).first()
        if not progress["targets"]:
            return state.select("node", *measures)
        # The target count stops decreasing when only cycle members remain. Once their ``lowest``
        # values converge, ``lowest`` identifies the cycle.
        if (
            progress["targets"] == progress["earlier_targets"]
            and not progress["lowered"]
        ):
            return _with_cycle_totals(state, node_values, measures)


def _pointer_jump(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Run one pointer-jumping iteration, doubling the jump distance from r to 2r.

    At distance r, ``jump`` is the ancestor r hops up, ``lowest`` is the smallest node on the path
    before it, and the measures cover the nodes fewer than r hops down.
    """
    jump_targets = state.select(
        col("node").alias("jump"),
        col("jump").alias("next_jump"),
        col("lowest").alias("lowest_ahead"),
    )
    descendant_totals = state.groupBy(col("jump").alias("node")).agg(
        struct(*(F.sum(name).alias(name) for name in measures)).alias("below")
    )
    totals = [(col(m) + coalesce(col("below")[m], lit(0))).alias(m) for m in measures]
    return (
        skew_join(state, jump_targets, "jump", "left")
        .join(descendant_totals, "node", "left")
        .select(
            "node",
            col("next_jump").alias("jump"),
            least("lowest", "lowest_ahead").alias("lowest"),
            (col("lowest_ahead") < col("lowest")).alias("lowered"),
            col("below").isNotNull().alias("was_target"),
            *totals,
        )
    )


def _with_cycle_totals(
    state: DataFrame, node_values: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Recompute the totals of cycle members, which pointer jumping overcounts."""
    sums = [F.sum(name).alias(name) for name in measures]
    cycle_members = state.filter("was_target").select(
        "node", col("lowest").alias("loop")
    )
    cycle_totals = (
        node_values.join(
            state.filter(col("jump").isNotNull()).select("node", "jump"), "node"
        )
        .groupBy(col("jump").alias("node"))
        .agg(*sums)
        .join(cycle_members, "node")
        .groupBy("loop")
        .agg(*sums)
    )
    acyclic_totals = state.filter(~col("was_target")).select("node", *measures)
    return acyclic_totals.unionByName(
        skew_join(cycle_members, cycle_totals, "loop").drop("loop")
    )
