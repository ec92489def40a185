"""Distributed connected components for graphs of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, inline, least, struct

from packflow.session import scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, its component's minimum id. Roots are omitted.

    ``edges`` has two columns of node ids. The graph is reduced to a star forest by alternating the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). A path graph converges in a logarithmic number of iterations, and no node's
    adjacency list is ever collected in one place.
    """
    directed_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    directed_edges = scratch_table(directed_edges.filter("node != root").distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = scratch_table(_small_star(_large_star(directed_edges)))
    return directed_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        inline(array(_edge_struct("node", "root"), _edge_struct("root", "node")))
    )


def _edge_struct(node: str, root: str) -> Column:
    return struct(col(node).alias("node"), col(root).alias("root"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    # Group by a struct so the join cannot reuse the aggregate's partitioning, which would prevent
    # Spark from splitting a skewed node's edges across multiple tasks.
    min_neighbours = edges.groupBy(struct("node").alias("key")).agg(
        F.min("root").alias("root")
    )
    return edges.join(
        min_neighbours.selectExpr("key.node", "least(root, key.node) as lowest"), "node"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "root > node"
    )
    return larger_neighbours.select("root", "lowest").toDF("node", "root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_edges = inline(
        array(_edge_struct("node", "lowest"), _edge_struct("root", "lowest"))
    )
    return (
        _with_min_neighbour(edges).select(new_edges).filter("node != root").distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = _symmetrize_edges(edges).groupBy("node")
    degrees = degrees.agg(count("*").alias("degree"), F.min("root").alias("lowest"))
    return degrees.filter("degree > 1 and lowest < node").isEmpty()
