"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of edges never grows, long chains converge in a logarithmic number of iterations in practice, and a node's
neighbours are only ever aggregated to their minimum.
"""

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

from depotlake.operators.joins import lookup_join
from depotlake.sources.workspace import temp_directory, materialize_to_table


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("smallest")
    )
    joined = lookup_join(edges, min_neighbours, ["parent"], "left")
    return joined.select("node", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    joined = lookup_join(
        edges, edges.groupBy("node").agg(F.min("parent").alias("smallest")), ["node"]
    )
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return joined.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("edges"), F.sum("is_child").alias("parents")
    )
    return degrees.filter((col("parents") > 0) & (col("edges") > 1)).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` and its ``root``, the smallest id in its component.

    Roots, including isolated nodes, have no row of their own.
    """
    endpoint_columns = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("parent"),
    )
    with temp_directory(edge_list.sparkSession) as temp_dir:
        edges = materialize_to_table(
            edges.filter(col("node") != col("parent")).distinct(), temp_dir
        )
        while not _is_star_forest(edges):
            edges = materialize_to_table(_small_star(_large_star(edges)), temp_dir)
        return materialize_to_table(edges.withColumnRenamed("parent", "root"))
