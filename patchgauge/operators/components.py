"""Connected components of an edge list.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of edges never grows, and even a single long path needs only a logarithmic number of
iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchgauge.operators.joins import join_lookup
from patchgauge.storage.scratch import materialize


def reduce_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire edges (high > low) until each node is connected only to the smallest node of its component."""
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the low endpoint of each edge with that node's smallest lower neighbour, if it has one."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    edges_with_min = join_lookup(edges, _get_min_neighbours(edges), "high")
    return edges_with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS is_tangled")
    )
    return node_flags.filter("is_tangled").count() == 0
