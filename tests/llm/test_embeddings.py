"""Test that LSH finds each brute-force pair once and no pairs below the similarity threshold."""

import math

import numpy as np
import pytest

from tests.helpers import assert_rows_equal
from tests.llm.helpers import (
    assert_equals_sql,
    find_reference_components,
    frame,
    add_conflicting_columns,
)
from tillmark.llm import definitions, queries
from tillmark.llm.embeddings import choose_lsh_params, find_near_duplicate_vectors

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_dense_cluster_with_small_blocks_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    cluster = make_vectors_at_cosine(
        np.tile(rng.standard_normal(16), (120, 1)), 0.96, rng
    )
    vectors = np.vstack(
        [cluster, cluster[:5], np.tile(cluster[0], (20, 1)), rng.normal(size=(100, 16))]
    )
    labels = rng.integers(2, size=len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = find_reference_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )

    df = frame(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        VECTORS_SCHEMA,
    )
    assert_rows_equal(
        find_near_duplicate_vectors(df, recall=0.999999, block_rows=16),
        [
            (n, int(adjacency[n].sum()) - 1, root, root == n)
            for n, root in component_ids.items()
        ],
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1000, 64))
    neighbors = [
        make_vectors_at_cosine(vectors[:500], 0.9301, rng),
        make_vectors_at_cosine(vectors[500:], 0.9299, rng),
    ]
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(np.vstack([vectors, *neighbors]).tolist())
    ]
    matched_rows = (
        find_near_duplicate_vectors(frame(spark, rows, VECTORS_SCHEMA))
        .filter("n_links > 0")
        .collect()
    )
    assert len(matched_rows) >= 990 and all(
        row.vec_id % 1000 < 500 for row in matched_rows
    )


@pytest.mark.parametrize("rows", [1, 10**5, 10**10])
def test_lsh_params_meet_target_recall_at_any_scale(rows):
    num_planes, num_tables = choose_lsh_params(rows, 0.93, 0.999)
    assert (
        1 - (1 - (1 - math.acos(0.93) / math.pi) ** num_planes) ** num_tables >= 0.999
    )
    assert rows / 2**num_planes <= 256


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(23, [1.0, 1.0, 0.0], 1), (None, [1.0, 1.0], 1)]
    rows += [
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (31, [1e300] * 2, 1),
        (32, [1e-300] * 2, 1),
    ]
    result_df = find_near_duplicate_vectors(
        add_conflicting_columns(frame(spark, rows, VECTORS_SCHEMA), "kept", "point")
    )
    singletons = [(n, 0, n, True) for n in (*range(12), 20, 21, 22, 23)]
    assert_rows_equal(
        result_df, [*singletons, *((n, 2, 30, n == 30) for n in (30, 31, 32))]
    )


def test_empty_input_has_no_components(spark):
    assert find_near_duplicate_vectors(frame(spark, [], VECTORS_SCHEMA)).count() == 0


def test_sample_matches_reference_sql(spark, sample):
    result_df = queries.embedding_near_dedup(spark, sample)
    assert_equals_sql(result_df, definitions.COSINE_COMPONENTS_SQL, sample)
