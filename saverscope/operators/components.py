"""Connected components of a graph given as a DataFrame of edges.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations is roughly logarithmic in the
component size, even for a long chain, and the number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from saverscope.operators.skew import salted_join
from saverscope.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the `root` of its component, given undirected edges (`node`, `other`).

    The root is the component's smallest node. Roots themselves have no row in the output.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    current_edges = _materialize_edges(oriented_edges)
    while not _is_star_forest(current_edges):
        current_edges = _materialize_edges(
            _small_star(_materialize_edges(_large_star(current_edges)))
        )
    return current_edges.withColumnRenamed("other", "root")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("node != other").distinct(), "components")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.selectExpr("other AS node", "node AS other"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("least(node, min(other)) AS smallest"))


def _relink_to_min_neighbour(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    joined_df = salted_join(edges, min_neighbours, ["node"], row_id="other")
    return joined_df.selectExpr("other AS node", "smallest AS other")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours = _symmetrize_edges(edges)
    return _relink_to_min_neighbour(
        neighbours.filter("other > node"), _find_min_neighbours(neighbours)
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _find_min_neighbours(edges)
    return _relink_to_min_neighbour(edges, min_neighbours).unionByName(
        min_neighbours.withColumnRenamed("smallest", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    not_converged = expr("min(other) < node AND count(*) > 1 AS unsettled")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(not_converged)
        .filter("unsettled")
        .isEmpty()
    )
