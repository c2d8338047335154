"""Find connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path lengths roughly halve
with each iteration and the edge count never grows. Each step is a min aggregation and a join, so even
a node adjacent to a third of the graph never has all its edges collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.operators.relational import null_safe_join
from shiftledger.storage.scratch import materialize


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``lowest``, the minimum neighbour of each edge's ``endpoint`` node; null if it has no smaller neighbour."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    return null_safe_join(edges, min_neighbours, {endpoint: "node"}, "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if smaller."""
    return _with_min_neighbour(edges, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min = _with_min_neighbour(edges, "high")
    return with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every component is a star: any node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, looks_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(looks_down) AND count(*) > 1").alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    ``pairs`` must have two non-null columns of the same type. Each iteration is materialized, which
    truncates lineage and lets the job recover from the last iteration if an executor is lost.
    """
    node_columns = pairs.columns
    edges = pairs.select(
        F.greatest(*node_columns).alias("high"), F.least(*node_columns).alias("low")
    ).filter("high > low")
    edges = materialize(edges.distinct(), "links")
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges.toDF("node", "root")
