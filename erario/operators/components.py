"""Connected components by alternating large-star and small-star passes.

Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of edges
never grows, and a chain of n nodes needs about log(n) passes where label propagation needs n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.operators.joins import salted_join
from erario.sources.workspace import coalesce_if_tiny, materialize


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's lowest neighbour (or itself) and whether it still connects two stars."""
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
    neighbour_ranges = adjacency.groupBy("node").agg(
        F.min("other").alias("first"), F.max("other").alias("last")
    )
    return neighbour_ranges.selectExpr(
        "node",
        "least(node, first) AS lowest",
        "first < node AND first <> last AS unsettled",
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to its lowest neighbour."""
    min_neighbours = nodes.selectExpr("node AS low", "lowest")
    return salted_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "lowest AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    min_neighbours = materialize(
        edges.groupBy("high").agg(F.min("low").alias("lowest")), "lowest"
    )
    joined = salted_join(edges, min_neighbours, ["high"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` rows for undirected edges given as two columns of node ids.

    A component's id is its lowest node, which is itself omitted from the output. Neighbourhoods are
    only aggregated and joined, never collected, so there is no limit on node degree.
    """
    pairs = edge_list.toDF("one", "other").filter("one <> other")
    edges = pairs.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    ).distinct()
    while True:
        edges = coalesce_if_tiny(materialize(edges, "edges"))
        nodes = materialize(_summarize_neighbourhoods(edges), "nodes")
        if nodes.filter("unsettled").isEmpty():
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges, nodes))
