"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
converges in a polylogarithmic number of steps for any graph diameter, and the edge list never grows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from gaugeworks.operators.joins import SaltedGroups
from gaugeworks.session import checkpoint


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Args:
        edges: Rows with ``keys``, ``node`` and ``parent``, where ``parent < node``.
        keys: Grouping columns that identify independent graphs.

    Returns:
        The same columns, with one row for each node that isn't the smallest in its component.
    """
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges, keys):
        edges = checkpoint(_small_star(_large_star(edges, keys), keys))
    return edges


def _is_star_forest(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every node that has a smaller neighbour has exactly one neighbour."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy(*keys, "node")
        .agg(count("*").alias("neighbours"), F.min("parent").alias("smallest"))
    )
    return node_stats.filter(
        (col("smallest") < col("node")) & (col("neighbours") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    joined = _with_smallest_neighbour(_symmetrize_edges(edges), keys)
    larger_neighbours = joined.filter(col("parent") > col("node"))
    return larger_neighbours.select(
        *keys, col("parent").alias("node"), least("node", "smallest").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = _with_smallest_neighbour(edges, keys)
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return joined.select(
        *keys, child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _with_smallest_neighbour(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    node_groups = SaltedGroups(edges, [*keys, "node"], ["parent"])
    return node_groups.join_back(node_groups.totals(F.min("parent").alias("smallest")))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.withColumns({"node": col("parent"), "parent": col("node")})
    )
