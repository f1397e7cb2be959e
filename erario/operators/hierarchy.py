"""Transitive closure of a parent-child table, supporting arbitrary depth and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from erario.operators.joins import lookup
from erario.sources.workspace import coalesce_if_tiny, materialize


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure of ``(node, parent)`` edges as ``(node, ancestor, distance)``.

    A node is its own ancestor at distance 0, a null parent ends the chain, and in a cycle each
    ancestor appears once, at its shortest distance. Each iteration doubles the depth covered by
    joining a node to the ancestors of its farthest known ancestor, so depth d needs log2(d) joins.
    """
    self_edges = edges.selectExpr("node", "node AS ancestor", "0 AS distance")
    parent_edges = edges.filter("parent <> node").selectExpr("node", "parent", "1")
    closure = materialize(self_edges.union(parent_edges), "ancestors")
    depth = 1
    while not (frontier := closure.filter(col("distance") == depth)).isEmpty():
        extended_paths = lookup(
            frontier.selectExpr("node", "ancestor AS via"),
            closure.selectExpr(
                "node AS via", "ancestor", f"distance + {depth} AS distance"
            ),
            ["via"],
            "inner",
        )
        grouped_paths = coalesce_if_tiny(
            closure.unionByName(extended_paths.drop("via"))
        ).groupBy("node", "ancestor")
        closure = materialize(
            grouped_paths.agg(F.min("distance").alias("distance")), "ancestors"
        )
        depth *= 2
    return closure
