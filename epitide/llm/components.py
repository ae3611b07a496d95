"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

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

from epitide import files
from epitide.operators.joins import lookup_join


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Label each node in the (``node``, ``root``) edges with its component's minimum as ``root``.

    Self-loops are ignored. A path of n nodes converges in about log n iterations. Neighbours
    are only aggregated or joined, never collected, so there is no limit on node degree.
    """
    oriented_df = input_edges_df.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges_df = _materialize_edges(oriented_df)
    while not _is_star_forest(edges_df):
        edges_df = _materialize_edges(_small_star(_large_star(edges_df)))
    return edges_df.union(edges_df.select(col("root").alias("node"), "root").distinct())


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    return files.materialize(
        edges_df.filter(col("node") != col("root")).distinct(), "edges"
    )


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = lookup_join(edges_df, min_neighbours_df, "root", "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    child_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = lookup_join(edges_df, _get_min_neighbours(edges_df), "node", "inner")
    return joined_df.select(child_node.alias("node"), col("lowest").alias("root"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("is_greater", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_greater").alias("follows"), count("*").alias("n")
    )
    return degrees_df.filter((col("follows") == 1) & (col("n") > 1)).count() == 0
