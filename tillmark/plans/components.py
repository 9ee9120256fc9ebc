"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and the number of iterations is polylogarithmic in the size of the largest component.
"""

from pyspark.sql import DataFrame

from tillmark.functions.columns import project, aggregate_by
from tillmark.plans.joins import skew_aware_join
from tillmark.session import stage

_BIDIRECTIONAL_EDGES_EXPR = "stack(2, node, parent, parent, node) AS (node, neighbour)"


def component_roots(edges: DataFrame) -> DataFrame:
    """Reduce edges ``(node, parent)`` with ``parent < node`` to one edge per non-root node.

    In the result, ``parent`` is the minimum id in the node's component.
    """
    edges = stage(edges)
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id among the node and its neighbours."""
    adjacency = edges.selectExpr(_BIDIRECTIONAL_EDGES_EXPR)
    min_ids = aggregate_by(adjacency, ["node"], lowest="least(node, min(neighbour))")
    larger_neighbours = skew_aware_join(
        adjacency.filter("neighbour > node"), min_ids, ["node"]
    )
    return project(larger_neighbours, node="neighbour", parent="lowest")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    min_ids = aggregate_by(edges, ["node"], lowest="min(parent)")
    joined = skew_aware_join(edges, min_ids, ["node"])
    return project(
        joined, node="IF(parent = lowest, node, parent)", parent="lowest"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    degrees = aggregate_by(
        edges.selectExpr(_BIDIRECTIONAL_EDGES_EXPR),
        ["node"],
        degree="count(*)",
        has_parent="bool_or(neighbour < node)",
    )
    return degrees.filter("has_parent AND degree > 1").isEmpty()
