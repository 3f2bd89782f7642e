"""Compute connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length, and no step collects a node's neighbours into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.joins import skew_join
from aislewise.runtime.scratch import delete_materialized, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list, where the root is the smallest node in the component."""
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")))
    while not _is_forest_of_stars(edges):
        large_star_edges = materialize(_large_star(edges))
        delete_materialized(edges)
        edges = materialize(_small_star(large_star_edges))
        delete_materialized(large_star_edges)
    roots = edges.select("low").distinct().select(F.col("low").alias("high"), "low")
    return edges.unionByName(roots).toDF("node", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "neighbour").unionByName(edges.toDF("neighbour", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined = skew_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        skew_join(edges, min_neighbours, ["high"])
        .select(new_high, "smallest")
        .toDF("high", "low")
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return true if every node with a smaller neighbour has no other neighbour."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("neighbour") < F.col("node")).alias("has_smaller"),
        )
    )
    return degrees.filter(F.col("has_smaller") & (F.col("degree") > 1)).isEmpty()
