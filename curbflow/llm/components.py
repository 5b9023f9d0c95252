"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.llm.tables import Materializer, store


def connected_components(
    edges: DataFrame, materialize: Materializer = store
) -> DataFrame:
    """Given ``(node, root)`` edges, return one edge from each node to the minimum node in its component.

    The minimum node has no row of its own. Nodes may be of any orderable type. The number of iterations is
    logarithmic, and the edges of high-degree nodes are only aggregated or joined, never collected into a list.
    """
    oriented_edges = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = materialize(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    """Return each node's minimum neighbour. The rebalance hint lets Spark split skewed joins against the result."""
    return (
        edges.groupBy(F.col("node").alias(join_key))
        .agg(F.min("root").alias("lowest"))
        .hint("rebalance")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_neighbours(edges, "root"), "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges, "node"), "node")
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False)).alias(
            "node", "is_leaf"
        )
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("links")
    )
    return degrees.filter(F.col("is_leaf") & (F.col("links") > 1)).count() == 0
