"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations is logarithmic in path length, and the edge count never exceeds that of the input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.operators.joins import join_dimension
from tallyhouse.session import materialize, workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges ``(a, b)``, map each non-root ``node`` to its ``root``, the component's minimum node."""
    directed_edges = (
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    with workspace(edges.sparkSession, "components") as checkpoint:
        directed_edges = checkpoint(directed_edges)
        while not _is_forest_of_stars(directed_edges):
            directed_edges = checkpoint(
                _small_star(checkpoint(_large_star(directed_edges)))
            )
        return materialize(directed_edges, "components")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return join_dimension(edges, min_neighbours, "root", spread_by="node").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = join_dimension(edges, min_neighbours, "node", spread_by="root")
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node has at most one outgoing edge and no node has both incoming and outgoing edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (vertex, down, up)"
    )
    degrees = endpoints.groupBy("vertex").agg(
        F.sum("down").alias("down"), F.max("up").alias("up")
    )
    return degrees.filter("down + up > 1").isEmpty()
