"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Even a long
chain converges in a few iterations, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from spreadloom.operators.skew import salted_join
from spreadloom.session import materialize


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return ``node`` and ``root``, the minimum node of its component, for every non-root node in the edge list."""
    oriented = input_edges.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    )
    edges = oriented.where("node != root")
    while True:
        edges = materialize(_small_star(materialize(_large_star(edges))))
        if _has_converged(edges):
            return edges


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum one. Salted, as a root may neighbour its whole component."""
    joined = salted_join(edges, _min_neighbours(edges, "root"), "root", "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, "node"), "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node either is a root or has exactly one edge, which leads to its root."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(has_root) AND count(*) > 1 AS inner"))
        .where("`inner`")
        .isEmpty()
    )
