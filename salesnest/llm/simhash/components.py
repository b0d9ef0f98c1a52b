"""Connected components using hooking and shortcutting, with local contraction in each task.

Each iteration hooks every node to its minimum neighbour, halves the tree depth and redirects
non-tree edges to the parents (Liu and Tarjan, 2019). No step collects all of a node's edges in one
task, and the parent table is never broadcast because it grows with the graph.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from salesnest.plans.lineage import materialize

EDGES_SCHEMA = "node bigint, parent bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its component's root (the minimum node) as ``parent``.

    ``edges`` must have the same columns, with the smaller endpoint of each edge as ``parent``.
    """
    while True:
        edges = materialize(edges, "edges")
        parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("parent")), "parents"
        )
        hooked_edges = (
            edges.join(parents.toDF("node", "above_node").hint("merge"), "node")
            .join(
                parents.toDF("parent", "above_parent").hint("merge"), "parent", "left"
            )
            .withColumn("in_tree", col("parent") == col("above_node"))
        )
        if hooked_edges.filter("NOT in_tree OR above_parent IS NOT NULL").count() == 0:
            return parents
        edges = hooked_edges.select(
            when(col("in_tree"), col("node"))
            .otherwise(col("above_node"))
            .alias("node"),
            coalesce("above_parent", "parent").alias("parent"),
        ).mapInArrow(_contract_batches, EDGES_SCHEMA)


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Contract edges into star graphs that link each node to the minimum node it can reach."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[root] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "parent": nodes[root][is_non_root]}
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield contract_to_stars(batch["node"].to_numpy(), batch["parent"].to_numpy())
