"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tablegate.operators.joins import spread_join
from tablegate.sources.workspace import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    ``edges`` must have two numeric columns. Alternates large-star and small-star steps (Kiveris et al., 2014)
    until the graph is a star forest, which takes few iterations even for long chains. Neither step increases
    the edge count or collects a node's neighbors: each is a min aggregation followed by a join.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    current_edges = materialize(
        oriented_edges.where(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges)))
        )
    return current_edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node pointing to a root appears in no other edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("links"), F.max("points").alias("points")
    )
    return degrees.where((col("links") > 1) & (col("points") == 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's smallest neighbor, if that neighbor is smaller than the root."""
    min_roots = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    joined = spread_join(
        edges.withColumnRenamed("root", "via"), min_roots, ["via"], "left"
    )
    return joined.select("node", coalesce("least", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all of its other roots, to its smallest root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        spread_join(edges, min_roots, ["node"])
        .select(new_node.alias("node"), col("least").alias("root"))
        .distinct()
    )
