"""Detect near-duplicate vectors with random-hyperplane LSH (Charikar, STOC 2002).

Each hash table maps a vector to the signs of its projections on a set of random hyperplanes.
Vectors that share a bucket are compared by exact cosine similarity, and a pair is counted only in
the first table where it collides. Oversized buckets are split into blocks that are compared
pairwise, which bounds task size. Total work is still quadratic in the bucket size, because the
link counts must be exact.
"""

from functools import partial
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillmark.functions.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillmark.llm.links import classes, compare_tiles
from tillmark.llm.runtime import flatten_lists, to_list_array, materialize
from tillmark.plans.joins import skew_aware_join

THRESHOLD = 0.93
RECALL = 0.999
BLOCK_ROWS = 1024

# Target number of vectors per bucket, used to choose the number of hyperplanes per table.
_BUCKET_ROWS = 256
_FEWEST_PLANES, _MOST_PLANES = 6, 31
# Each hash table shuffles the vectors once, so limit the tables per pass to bound disk usage.
_TABLES_PER_PASS = 4

_BUCKET_KEY = ["label", "dimension", "table_no", "code"]
_TILE_KEY = [*_BUCKET_KEY, "low_block", "high_block"]
_VALID_VECTOR_CONDITION = """
    label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
"""


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with the same ``label`` whose cosine similarity is at least ``threshold``.

    Similarity is computed in double precision. Enough hash tables are used to find a pair exactly
    at the threshold with probability ``recall``, regardless of input size. Recall is higher for
    more similar pairs, and pairs below the threshold are never linked. Returns one row per
    ``vec_id`` with ``n_links``, ``component_id`` (the lowest id in its connected component) and
    ``kept``.

    - A vector is never linked if it or its label is null, if it is empty or zero, or if it has a
      null or non-finite element. Vectors of different dimensions are never linked.
    - Identical vectors are always linked. Rows are deduplicated by id, keeping the lowest valid
      (label, vector) pair. Rows with a null id are dropped.
    - Only ``vec_id``, ``embedding`` and ``label`` are read, so other column names cannot conflict.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and block_rows > 0):
        raise ValueError(
            "Threshold and recall must lie in (0, 1), and blocks must hold a row"
        )
    points = project(
        vectors.filter("vec_id IS NOT NULL"),
        vec_id="bigint(vec_id)",
        point=f"IF({_VALID_VECTOR_CONDITION}, struct(label, embedding), NULL)",
    )
    deduplicated = materialize(
        with_columns(
            aggregate_by(points, ["vec_id"], point="min(point)"),
            fingerprint="IF(point IS NULL, NULL, struct(xxhash64(1, point), xxhash64(2, point)))",
        )
    )
    nodes = aggregate_by(
        deduplicated.filter("point IS NOT NULL"),
        ["fingerprint"],
        node="min(vec_id)",
        copies="count(*)",
        label="first(point.label)",
        embedding="first(point.embedding)",
    )
    label_counts = (
        deduplicated.filter("point IS NOT NULL").groupBy("point.label").count()
    )
    num_planes, num_tables = choose_lsh_params(
        label_counts.agg(F.max("count")).first()[0] or 1, threshold, recall
    )
    lsh_codes_udf = arrow_udf(
        lambda column: _compute_lsh_codes(column, num_planes, num_tables, seed),
        "array<int>",
    )
    nodes = materialize(nodes.withColumn("codes", lsh_codes_udf("embedding")))

    block_counts = aggregate_by(
        _build_bucket_entries(nodes),
        _BUCKET_KEY,
        blocks=f"int(ceil(count(*) / {block_rows}))",
    )
    oversized_buckets = materialize(block_counts.filter("blocks > 1"))
    matcher = partial(_find_new_similar_pairs, threshold=threshold)
    pass_results = []
    for pass_index in range(ceil(num_tables / _TABLES_PER_PASS)):
        entries = _build_bucket_entries(nodes).filter(
            f"table_no div {_TABLES_PER_PASS} = {pass_index}"
        )
        pass_results.append(
            materialize(
                compare_tiles(
                    _assign_tiles(entries, oversized_buckets), _TILE_KEY, matcher
                )
            )
        )

    return project(
        skew_aware_join(
            deduplicated,
            classes(nodes, union_by_name(pass_results)),
            ["fingerprint"],
            "left",
        ),
        "vec_id",
        n_links="coalesce(n_links, 0)",
        component_id="coalesce(component_id, vec_id)",
        kept="coalesce(component_id, vec_id) = vec_id",
    )


def choose_lsh_params(
    num_rows: int, threshold: float, recall: float
) -> tuple[int, int]:
    """Return the hyperplanes per table for ``num_rows`` and the table count to reach ``recall``."""
    num_planes = min(
        max(ceil(log2(num_rows / _BUCKET_ROWS)), _FEWEST_PLANES), _MOST_PLANES
    )
    collision_probability = (1 - acos(threshold) / pi) ** num_planes
    return num_planes, max(ceil(log(1 - recall) / log(1 - collision_probability)), 1)


def _compute_lsh_codes(
    embeddings: pa.Array, num_planes: int, num_tables: int, seed: int
) -> pa.Array:
    """Compute each vector's bucket per table. Hyperplanes are fixed by the seed and dimension."""
    dimensions = embeddings.value_lengths().to_numpy()
    codes = np.empty((len(embeddings), num_tables), np.int32)
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        normals = np.random.default_rng(seed).standard_normal(
            (dimension, num_tables * num_planes)
        )
        sign_bits = _scale_vectors(embeddings.take(indices)) @ normals >= 0
        codes[indices] = sign_bits.reshape(len(indices), num_tables, num_planes) @ (
            1 << np.arange(num_planes)
        )
    return to_list_array(codes, np.int32)


def _build_bucket_entries(nodes: DataFrame) -> DataFrame:
    """Return one row per node and hash table, with the node's buckets in all earlier tables."""
    exploded = nodes.selectExpr("*", "posexplode(codes) AS (table_no, code)")
    entries = with_columns(
        exploded, dimension="size(embedding)", earlier="slice(codes, 1, table_no)"
    )
    return entries.drop("codes", "fingerprint")


def _assign_tiles(entries: DataFrame, oversized_buckets: DataFrame) -> DataFrame:
    """Replicate each entry to one tile (block pair) for each block in its bucket."""
    replicated = with_columns(
        skew_aware_join(entries, oversized_buckets, _BUCKET_KEY, "left"),
        own="pmod(xxhash64(node), coalesce(blocks, 1))",
        other="explode(sequence(0, coalesce(blocks, 1) - 1))",
    )
    return with_columns(
        replicated,
        low_block="least(own, other)",
        high_block="greatest(own, other)",
        within="own = other",
        is_query="own < other",
    ).drop("blocks", "own", "other")


def _find_new_similar_pairs(
    left: pa.Table, right: pa.Table, threshold: float
) -> np.ndarray:
    """Return a mask of pairs that meet the threshold and did not collide in an earlier table."""
    if not len(left) or not len(right):
        return np.zeros((len(left), len(right)), bool)
    a = _scale_vectors(left["embedding"])
    b = _scale_vectors(right["embedding"])
    norms = np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
    is_match = a @ b.T / norms >= threshold
    for left_codes, right_codes in zip(
        _to_matrix(left["earlier"]).T, _to_matrix(right["earlier"]).T
    ):
        is_match &= left_codes[:, None] != right_codes
    return is_match


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    elements, _ = flatten_lists(lists)
    return elements.reshape(len(lists), len(elements) // len(lists))


def _scale_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Cast vectors to float64 and scale each exactly by a power of two so squares don't overflow."""
    matrix = _to_matrix(embeddings).astype(np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)
