"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain of n nodes
converges in about log n iterations, whereas label propagation would take n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretally.operators.hot_keys import broadcast_if_small
from hiretally.sources.scratch import materialize


def _find_parents(edges: DataFrame, edge_count: int) -> DataFrame:
    """Return each node's minimum lower neighbour. ``edge_count`` is an upper bound on the result size."""
    parents = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("parent")
    )
    return broadcast_if_small(materialize(parents), edge_count)


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Replace each edge's lower endpoint with that node's parent, if it has one."""
    parents = _find_parents(edges, edge_count).withColumnRenamed("node", "low")
    return edges.join(parents, "low", "left").selectExpr(
        "high", "coalesce(parent, low) AS low"
    )


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    parents = _find_parents(edges, edge_count).withColumnRenamed("node", "high")
    return (
        edges.join(parents, "high")
        .selectExpr("if(low = parent, high, low) AS high", "parent AS low")
        .distinct()
    )


def _check_convergence(edges: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether the graph has converged: every node is a root or a leaf of one root."""
    node_degrees = (
        edges.selectExpr("stack(2, high, 1, low, 0) AS (node, upper)")
        .groupBy("node")
        .agg(F.sum("upper").alias("parents"), F.count("*").alias("degree"))
    )
    edge_count, unconverged_count = node_degrees.selectExpr(
        "coalesce(sum(parents), 0)", "count_if(parents > 0 AND degree > 1)"
    ).first()
    return edge_count, unconverged_count == 0


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the minimum node of its ``component``, ignoring self-loops."""
    edges = materialize(
        pairs.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while True:
        edge_count, converged = _check_convergence(edges)
        if converged:
            return edges.selectExpr(
                "stack(2, high, low, low, low) AS (node, component)"
            ).distinct()
        edges = materialize(_small_star(_large_star(edges, edge_count), edge_count))
