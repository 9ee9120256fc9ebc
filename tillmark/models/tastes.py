"""Customer clustering and lookalike search based on each customer's product group mix."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, from_json
from pyspark.sql.types import StructType

from tillmark.functions.columns import with_columns, project, aggregate_by
from tillmark.operators.merges import assign_sequential_ids
from tillmark.operators.purchases import IS_KNOWN_PAIR, PAIR_KEY, matched_lines
from tillmark.plans.joins import skew_aware_join
from tillmark.plans.ordered import WindowFrame, RunningAggregate, in_order
from tillmark.plans.top import top_n
from tillmark.session import shuffle_width, stage
from tillmark.sources.tables import Tables
from tillmark.sources.warehouse import Warehouse

CENTROIDS_TABLE = "taste_centres"


def compute_group_mixes(tables: Tables) -> DataFrame:
    """Return parallel ``group_ids`` and ``lines`` arrays per customer, by descending line count."""
    mixes = aggregate_by(
        _line_counts(tables),
        ["customer_id"],
        mix="sort_array(collect_list(struct(lines, group_id)), false)",
        line_count="sum(lines)",
    )
    return project(
        mixes, "customer_id", "line_count", group_ids="mix.group_id", lines="mix.lines"
    )


def cluster_customers(
    warehouse: Warehouse, tables: Tables, k: int, seed: int = 0
) -> DataFrame:
    """Assign customers to ``k`` clusters by k-means on their group shares and store the centroids.

    There are fewer than ``k`` clusters only if there are fewer than ``k`` distinct mixes. Customers
    are represented as sparse vectors, so only the centroids grow with the catalogue.
    """
    groups = tables.product_grid.select("group_id").dropna().distinct()
    group_index = stage(assign_sequential_ids(groups, ["group_id"], axis=-1))
    mixes = aggregate_by(
        skew_aware_join(_line_counts(tables), group_index, ["group_id"]),
        ["customer_id"],
        mix="sort_array(collect_list(struct(axis, lines)))",
        line_count="sum(lines)",
    )
    shares_expr = "transform(mix.lines, lines -> lines / line_count)"
    points = stage(
        project(mixes, "customer_id", "line_count", axes="mix.axis", shares=shares_expr)
    )
    assigned, means = _fill_empty_clusters(
        points, _fit_centroids(points, group_index.count(), k, seed), k
    )
    cluster_no, axis = np.indices(means.shape, np.int32).reshape(2, -1)
    centroids = pa.table(
        {"cluster_no": cluster_no, "axis": axis, "share": means.ravel()}
    )
    with warehouse.transaction() as txn:
        centroids_df = txn.spark.createDataFrame(centroids).join(group_index, "axis")
        txn.replace(
            CENTROIDS_TABLE, centroids_df.select("cluster_no", "group_id", "share")
        )
    with_distances = assigned.withColumn("gaps", _squared_distances(points, means))
    return project(
        with_distances,
        "customer_id",
        "line_count",
        "cluster_no",
        distance="sqrt(gaps[cluster_no])",
    )


def find_lookalikes(
    tables: Tables, n: int, block_size: int = 512, num_orderings: int = 4
) -> DataFrame:
    """Find each customer's ``n`` approximate nearest neighbours, scored by exact cosine similarity.

    Similar customers share their top groups, so sorting by each customer's full group list, most
    purchased first, places them close together. The i-th of the ``num_orderings`` sort orders
    treats the top i groups as a set. Each ordering is split into blocks of ``block_size`` customers
    that are searched exhaustively, which keeps the work linear and every task small even if a third
    of all customers have the same mix. More orderings and larger blocks improve recall at a
    proportional cost.
    """
    block_size = max(block_size, n + 1)
    signatures = with_columns(
        with_columns(
            stage(compute_group_mixes(tables)),
            lead=f"explode(sequence(1, {num_orderings:d}))",
        ),
        signature="""concat(
            sort_array(slice(group_ids, 1, lead)),
            slice(group_ids, lead + 1, size(group_ids)))""",
        favourite="group_ids[0]",
        focus="lines[0] / line_count",
    )
    ranked = in_order(
        signatures, ["lead"], ["signature", "favourite", "focus", "customer_id"]
    ).running(
        before=RunningAggregate("sum", "1", ["lead"], WindowFrame.PRECEDING),
        everyone=RunningAggregate("sum", "1", ["lead"], WindowFrame.ALL),
    )
    # Merge the remainder into the last full block so that every customer has enough candidates.
    blocks = project(
        ranked.rows(),
        *("lead", "customer_id", "group_ids", "lines"),
        block=f"least(before DIV {block_size}, greatest(everyone DIV {block_size} - 1, 0))",
    )
    candidates = (
        blocks.repartition(shuffle_width(blocks.sparkSession), "lead", "block")
        .groupBy("lead", "block")
        .applyInArrow(
            _make_block_search(n),
            "customer_id long, neighbour_id long, similarity double",
        )
    )
    neighbour_key = ["customer_id", "neighbour_id"]
    candidates = aggregate_by(
        candidates.repartition("customer_id"),
        neighbour_key,
        similarity="max(similarity)",
    )
    nearest = top_n(
        candidates,
        ["customer_id"],
        "similarity DESC, neighbour_id",
        n,
        "neighbour_rank",
    )
    return nearest.select("customer_id", "neighbour_rank", "neighbour_id", "similarity")


def _make_block_search(n: int) -> Callable[[pa.Table], pa.Table]:
    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("customer_id")
        customer_ids = block["customer_id"].to_numpy()
        group_ids = block["group_ids"].combine_chunks()
        lines = block["lines"].combine_chunks()
        unique_groups, col_indices = np.unique(
            group_ids.flatten().to_numpy(), return_inverse=True
        )
        counts = np.zeros((len(customer_ids), len(unique_groups)))
        counts[group_ids.value_parent_indices().to_numpy(), col_indices] = (
            lines.flatten().to_numpy()
        )
        gram = counts @ counts.T
        similarities = np.minimum(
            gram / np.sqrt(np.outer(gram.diagonal(), gram.diagonal())), 1.0
        )
        np.fill_diagonal(similarities, -1.0)
        num_neighbours = min(n, len(customer_ids) - 1)
        nearest = np.argpartition(-similarities, num_neighbours, axis=1)[
            :, :num_neighbours
        ]
        return pa.table(
            {
                "customer_id": np.repeat(customer_ids, num_neighbours),
                "neighbour_id": customer_ids[nearest].ravel(),
                "similarity": np.take_along_axis(similarities, nearest, axis=1).ravel(),
            }
        )

    return search_block


def _line_counts(tables: Tables) -> DataFrame:
    return aggregate_by(
        matched_lines(tables).filter(IS_KNOWN_PAIR), PAIR_KEY, lines="count(*)"
    )


def _fit_centroids(
    points: DataFrame, num_features: int, k: int, seed: int
) -> np.ndarray:
    if points.isEmpty():
        return np.empty((0, num_features))
    # Spark has no SQL function that builds a sparse vector, but it can parse a serialized one.
    vector_struct = (
        f"struct(0 AS type, {num_features} AS size, axes AS indices, shares AS values)"
    )
    vector_json = expr(f"to_json(struct({vector_struct} AS features))")
    vector = from_json(vector_json, StructType().add("features", VectorUDT()))
    vectors = points.select(vector.alias("row")).select("row.*")
    # The block solver, the default for dense input, fails on fewer than k distinct points.
    model = KMeans(k=k, seed=seed, maxIter=60, tol=1e-3, solver="row").fit(vectors)
    return np.array(model.clusterCenters())


def _fill_empty_clusters(
    points: DataFrame, centroids: np.ndarray, k: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the cluster assignments and means, with non-empty clusters numbered consecutively.

    K-means can end with fewer than ``k`` non-empty clusters. In that case the point farthest from
    its centroid becomes a new centroid, until there are ``k`` or every point lies on a centroid.
    """
    while True:
        assigned = with_columns(
            points.withColumn("gaps", _squared_distances(points, centroids)),
            cluster_no="int(array_position(gaps, array_min(gaps)) - 1)",
            gap="array_min(gaps)",
        )
        cluster_ids, means = _cluster_means(assigned, centroids.shape[1])
        candidates = assigned.filter("gap > 0").orderBy(
            ["gap", "customer_id"], ascending=False
        )
        if len(cluster_ids) == k or (farthest := candidates.first()) is None:
            position = f"array_position(from_json('{cluster_ids.tolist()}', 'array<int>'), cluster_no)"
            return with_columns(assigned, cluster_no=f"int({position} - 1)"), means
        centroids = np.vstack([centroids[cluster_ids], np.zeros(centroids.shape[1])])
        centroids[-1, farthest.axes] = farthest.shares


def _cluster_means(
    assigned: DataFrame, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and means of non-empty clusters. An extra all-ones feature counts points."""
    explode_expr = f"inline(arrays_zip(array_append(axes, {num_features}L), array_append(shares, 1D)))"
    coordinates = project(assigned, "cluster_no", f"{explode_expr} AS (axis, share)")
    totals = aggregate_by(
        coordinates, ["cluster_no", "axis"], share="sum(share)"
    ).toArrow()
    cluster_ids, row_indices = np.unique(
        totals["cluster_no"].to_numpy(), return_inverse=True
    )
    sums = np.zeros((len(cluster_ids), num_features + 1))
    sums[row_indices, totals["axis"].to_numpy()] = totals["share"].to_numpy()
    return cluster_ids, sums[:, :-1] / sums[:, -1:]


def _squared_distances(points: DataFrame, centroids: np.ndarray) -> Column:
    """Compute squared distances to every centroid, in time linear in a point's non-zero entries."""
    centroids_bc = points.sparkSession.sparkContext.broadcast(centroids)

    def compute_distances(indices: pa.Array, shares: pa.Array) -> pa.Array:
        row_indices = np.repeat(
            np.arange(len(indices)), indices.value_lengths().to_numpy()
        )
        col_indices = indices.flatten().to_numpy()
        values = shares.flatten().to_numpy()
        distances = np.empty((len(indices), len(centroids_bc.value)))
        for cluster_no, centroid in enumerate(centroids_bc.value):
            centroid_values = centroid[col_indices]
            partial_distance, overlap_sq_norm, overlap_count = (
                np.bincount(row_indices, terms, len(indices))
                for terms in (
                    (values - centroid_values) ** 2,
                    centroid_values**2,
                    centroid_values != 0,
                )
            )
            # Avoid rounding error: use exactly 0 if a point covers all non-zero centroid entries.
            remainder = (centroid @ centroid - overlap_sq_norm) * (
                overlap_count < np.count_nonzero(centroid)
            )
            distances[:, cluster_no] = partial_distance + np.maximum(remainder, 0)
        return pa.array(list(distances), pa.list_(pa.float64()))

    return arrow_udf(compute_distances, "array<double>")("axes", "shares")
