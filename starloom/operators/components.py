"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths halve
with every iteration, the number of edges never grows, and no step collects the adjacency list of
a node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starloom.operators.frames import join_aggregate
from starloom.sources.scratch import materialize, materialize_measured


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots and nodes that only have self-loops are omitted from the result.
    """
    edges = edges.toDF("a", "b").filter("a <> b")
    edges = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS lower")
    while True:
        edges = materialize(edges.distinct())
        neighbourhoods, unconverged = materialize_measured(
            _summarize_neighbourhoods(edges),
            nodes="count_if(below > 1 OR (below = 1 AND above > 0))",
        )
        if not unconverged["nodes"]:
            return edges.withColumnRenamed("lower", "root")
        edges = _small_star(_large_star(edges, neighbourhoods))


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Find the minimum of each node and its neighbours, and count its smaller and larger neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, lower, lower, node) AS (centre, other)"
    )
    return symmetric_edges.groupBy("centre").agg(
        expr("least(centre, min(other)) AS least"),
        expr("count_if(other < centre) AS below"),
        expr("count_if(other > centre) AS above"),
    )


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(neighbourhoods, col("lower") == col("centre"))
    return joined.selectExpr("node", "least AS lower")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("least"))
    joined = join_aggregate(edges, min_neighbours, "node")
    return joined.selectExpr("if(lower = least, node, lower) AS node", "least AS lower")
