"""Build connected components from tiled comparisons, without emitting every matching pair.

Identical rows are first deduplicated into one *node*. Each tile compares a bounded number of nodes
and emits one row per matched node, with its link count and one edge of a spanning forest.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.functions.columns import project, aggregate_by
from tillmark.plans.components import component_roots

# Returns a boolean matrix indicating which rows of the first table match which rows of the second.
Matcher = Callable[[pa.Table, pa.Table], np.ndarray]


def compare_tiles(
    df: DataFrame, tile_cols: Sequence[str], matcher: Matcher
) -> DataFrame:
    """Group rows ``(node, copies, is_query, ...)`` by ``tile_cols`` and compare within each tile.

    Tiles with ``within`` set compare all pairs of rows; other tiles compare query rows with
    non-query rows. Returns ``(node, parent, n_links)``, where ``parent`` is the lowest node id
    reachable within the tile and ``n_links`` is the sum of ``copies`` over the node's matches.
    """

    def compare_tile(table: pa.Table) -> pa.Table:
        if table["within"][0].as_py():
            left, right = np.nonzero(np.triu(matcher(table, table), 1))
        else:
            is_query = table["is_query"].to_numpy()
            left = np.flatnonzero(is_query)
            right = np.flatnonzero(~is_query)
            matches = np.nonzero(matcher(table.take(left), table.take(right)))
            left, right = left[matches[0]], right[matches[1]]
        return _summarise_links(
            table["node"].to_numpy(), table["copies"].to_numpy(), left, right
        )

    return df.groupBy(*tile_cols).applyInArrow(
        compare_tile, "node long, parent long, n_links long"
    )


def classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(fingerprint, component_id, n_links)`` for nodes ``(fingerprint, node, copies)``.

    ``links`` holds the materialised results of all tiles. A node's exact duplicates count as linked
    to each other.
    """
    edges = project(
        links.filter("node != parent"),
        node="greatest(node, parent)",
        parent="least(node, parent)",
    )
    roots = component_roots(edges.distinct())
    degrees = aggregate_by(links, ["node"], n_links="sum(n_links)")
    return project(
        nodes.join(roots, "node", "left").join(degrees, "node", "left"),
        "fingerprint",
        component_id="coalesce(parent, node)",
        n_links="coalesce(n_links, 0) + copies - 1",
    )


def _summarise_links(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    num_nodes = len(nodes)
    n_links = np.bincount(left, copies[right], num_nodes) + np.bincount(
        right, copies[left], num_nodes
    )
    roots = _find_component_roots(num_nodes, left, right)
    min_node_ids = nodes.copy()
    np.minimum.at(min_node_ids, roots, nodes)
    has_links = n_links > 0
    columns = {
        "node": nodes,
        "parent": min_node_ids[roots],
        "n_links": n_links.astype(np.int64),
    }
    return pa.table({name: values[has_links] for name, values in columns.items()})


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorised union-find: attach each edge's higher root to the lower and compress paths."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots
