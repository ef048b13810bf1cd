"""Connected components of duplicate graphs, which are wide and shallow.

Large-star steps (Kiveris et al., 2014) alternate with a per-task union-find. The union-find
replaces the small-star step, and most duplicate groups converge in one or two iterations.
"""

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from starloom.llm.tables import materialize, materialize_with_count
from starloom.llm.tasks import Batches, map_batches

# With Spark's default batch size, a task contracts 500,000 edges at a time.
_BATCHES_PER_GROUP = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edges`` must have two integer columns. Root nodes are omitted from the output, and edges with
    a null endpoint are ignored.
    """
    edges = edges.toDF("a", "b").filter("a <> b")
    edges = edges.selectExpr(
        "bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS root"
    )
    while True:
        rebalanced = edges.hint("rebalance", "node").sortWithinPartitions("node")
        edges = materialize(
            map_batches(rebalanced, _contract_edges, "node long, root long")
        )
        symmetric_edges = edges.selectExpr(
            "stack(2, node, root, root, node) AS (root, other)"
        )
        unconverged, num_unconverged = materialize_with_count(
            symmetric_edges.groupBy("root")
            .agg(F.min("other").alias("least"), F.max("other").alias("most"))
            .filter("least < root AND least < most")
        )
        if not num_unconverged:
            return edges.distinct()
        joined = edges.join(unconverged, "root", "left")
        edges = joined.selectExpr("node", "coalesce(least, root) AS root")


def with_roots(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the component root of the node in ``node_col``."""
    lookup = roots.select(col("node").alias(node_col), "root")
    joined = df.join(lookup, node_col, "left")
    return joined.withColumn(output_col, coalesce("root", node_col)).drop("root")


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent


def spanning_forest(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a small graph's spanning forest edges, using BFS from the smallest unvisited node."""
    adjacency = adjacency | adjacency.T
    parent = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=0)
    while unvisited.any():
        frontier = unvisited.argmax(keepdims=True)
        while len(frontier):
            unvisited[frontier] = False
            frontier_edges = adjacency[frontier] & unvisited
            next_frontier = np.flatnonzero(frontier_edges.any(axis=0))
            parent[next_frontier] = frontier[
                frontier_edges.argmax(axis=0)[next_frontier]
            ]
            frontier = next_frontier
    children = np.flatnonzero(parent != np.arange(len(parent)))
    return parent[children], children


def _contract_edges(batches: Batches) -> Batches:
    for group in batched(batches, _BATCHES_PER_GROUP):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.concat_batches(group).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
