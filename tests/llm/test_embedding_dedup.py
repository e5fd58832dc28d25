import math

import numpy as np
import pytest

from depotlake.llm.embedding_dedup import Rotated, group_similar_vectors
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents
from tests.llm.graphs import min_reachable_ids

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def make_clustered_vectors(count: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(6)
    centroids = rng.normal(size=(count // 8, dimensions)) * np.geomspace(
        4, 0.5, dimensions
    )
    vectors = centroids[rng.integers(len(centroids), size=count)] + 0.5 * rng.normal(
        size=(count, dimensions)
    )
    return np.vstack([vectors, vectors[:10], vectors[:5], 3 * vectors[10:15]])


@pytest.mark.parametrize(
    ("count", "width", "tile_size"), [(300, 10, 32), (900, 21, 500)]
)
def test_neighbor_counts_and_groups_match_brute_force(
    spark, many_tasks, count, width, tile_size
):
    vectors = make_clustered_vectors(count, width)
    adjacency = cosine_similarity_matrix(vectors) >= 0.9
    group_ids = min_reachable_ids(range(len(vectors)), lambda i, j: adjacency[i, j])
    assert 1 < len(set(group_ids)) < count
    actual = group_similar_vectors(
        make_documents(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA),
        0.9,
        tile_size,
    )
    assert_same_rows(
        actual,
        zip(range(len(vectors)), (adjacency.sum(axis=1) - 1).tolist(), group_ids),
    )


def test_candidate_search_exits_early_before_last_band():
    vectors = np.random.default_rng(7).normal(size=(200, 64))
    rotated = Rotated.of(vectors, np.eye(64))
    rotated.bands[-1] = None
    left, right = rotated.candidates(np.arange(100), np.arange(100, 200), 0.9)
    assert not len(left) and not len(right)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    similar_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
        (22, [4.0, 3.0]),
        (22, [4.0, 3.0]),
        (None, [4.0, 3.0]),
    ]
    dissimilar_rows = [(30, [-1.0, 0.0]), (31, [1.0, 0.0, 0.0])]
    actual = group_similar_vectors(
        make_documents(
            spark,
            [*enumerate(invalid_vectors), *similar_rows, *dissimilar_rows],
            VECTORS_SCHEMA,
        ),
        threshold=0.8,
    )
    singletons = [
        (vec_id, 0, vec_id) for vec_id in [*range(len(invalid_vectors)), 30, 31]
    ]
    assert_same_rows(
        actual, singletons + [(vec_id, 4, 20) for vec_id, _ in similar_rows]
    )


def test_handles_empty_input(spark):
    assert group_similar_vectors(make_documents(spark, [], VECTORS_SCHEMA)).isEmpty()
