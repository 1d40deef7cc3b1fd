"""Computes the connected components of an arbitrarily large graph using iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import stage, stage_result


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node; the root is the smallest node in its component.

    `edges` has two node columns, in either order. Each iteration makes every node's smallest
    neighbour its parent, moves its other edges to that parent and applies pointer jumping, so long
    chains converge in roughly O(log n) iterations. Each iteration is materialized, and adjacency
    lists are never collected.
    """
    return stage_result(
        edges.sparkSession, "components", lambda: _contract_graph(edges.toDF("a", "b"))
    )


def _contract_graph(input_edges: DataFrame) -> DataFrame:
    edges = stage(_orient_edges(input_edges), "edges")
    while not _is_star_forest(edges):
        parents = stage(
            edges.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        with_parent = lookup_join(edges, parents, ["node"])
        with_ancestor = lookup_join(
            with_parent, parents.toDF("root", "above"), ["root"], "left", like=edges
        )
        rewired = with_ancestor.selectExpr(
            "if(root = parent, node, parent) AS a", "nvl(above, root) AS b"
        )
        edges = stage(_orient_edges(rewired), "edges")
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    return oriented.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, upper)")
    node_flags = endpoints.groupBy("node").agg(
        (bool_or("upper") & (count("*") > 1)).alias("busy")
    )
    return node_flags.filter("busy").count() == 0
