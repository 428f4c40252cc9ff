"""Check searches that avoid all-pairs comparison against brute-force references."""

import numpy as np
import pytest
from halfstar.operators import nearest
from halfstar.operators.kmeans import kmeans
from halfstar.operators.vectors import Points
from halfstar.sources.tables import Site
from tests.support import frame


@pytest.fixture(scope="module")
def matrix():
    """Return a user-movie matrix, NaN where unrated. Nine users rate most movies, and most users rate movie 0."""
    rng = np.random.default_rng(3)
    rating_prob = np.full((120, 90), 0.03)
    rating_prob[:9], rating_prob[0], rating_prob[:, 0] = 0.8, 1, 0.9
    rating_prob[9:, 60:], rating_prob[1:9, 75:] = 0, 0
    return np.where(
        rng.random(rating_prob.shape) < rating_prob,
        rng.normal(size=rating_prob.shape),
        np.nan,
    )


def matrix_to_entries_df(spark, matrix, value_col="value"):
    rows = [
        (int(user), int(movie), matrix[user, movie])
        for user, movie in np.argwhere(~np.isnan(matrix))
    ]
    return frame(spark, rows, f"user_id BIGINT, movie_id BIGINT, {value_col} DOUBLE")


def compute_gram_matrices(matrix):
    rated_mask = (~np.isnan(matrix)).astype(int)
    values = np.nan_to_num(matrix)
    return (rated_mask.T @ rated_mask).tolist(), values.T @ values


def side(spark, vectors, key_col):
    rows = [(idx, vector[0], vector[1:]) for idx, vector in enumerate(vectors.tolist())]
    return frame(spark, rows, f"{key_col} BIGINT, offset DOUBLE, factors ARRAY<DOUBLE>")


def matrix_to_points(spark, matrix) -> Points:
    rows = [
        (idx, list(range(len(row))), row) for idx, row in enumerate(matrix.tolist())
    ]
    return Points.store(
        frame(spark, rows, "id BIGINT, axes ARRAY<INT>, coordinates ARRAY<DOUBLE>")
    )


def test_nearest_neighbors_recall_with_multiple_levels_and_tiles(spark, monkeypatch):
    for name, value in {
        "CELL_SIZE": 20,
        "MAX_BRANCHES": 12,
        "TILE_SEEKERS": 300,
        "TILE_MEMBERS": 15,
    }.items():
        monkeypatch.setattr(nearest, name, value)
    vectors = np.random.default_rng(2).normal(size=(1500, 6))
    vectors[:500] = 0
    neighbors = np.array(
        sorted(
            nearest.nearest_neighbors(
                matrix_to_points(spark, vectors), count=5
            ).collect()
        )
    )
    query_ids = neighbors[:, 0].astype(int)
    neighbor_ids = neighbors[:, 2].astype(int)
    assert query_ids.tolist() == np.arange(1500).repeat(5).tolist()
    assert (query_ids != neighbor_ids).all() and len(
        {*zip(query_ids, neighbor_ids)}
    ) == len(neighbors)
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    np.testing.assert_allclose(neighbors[:, 3], distances[query_ids, neighbor_ids])
    assert (
        np.mean(
            (neighbors[:, 3] <= np.sort(distances)[query_ids, 5] + 1e-9)[
                query_ids >= 500
            ]
        )
        >= 0.9
    )


def test_nearest_neighbors_returns_all_pairs_for_small_input(spark):
    neighbors_df = nearest.nearest_neighbors(
        matrix_to_points(spark, np.array([[0.0], [1.0], [3.0]]))
    )
    expected = [
        (0, 1, 1, 1),
        (0, 2, 2, 3),
        (1, 1, 0, 1),
        (1, 2, 2, 2),
        (2, 1, 1, 2),
        (2, 2, 0, 3),
    ]
    assert sorted(neighbors_df.collect()) == expected


def test_kmeans_handles_fewer_distinct_points_than_clusters(spark):
    points = matrix_to_points(spark, np.array([[0.0, 1.0], [2.0, 0.0], [0.0, 1.0]]))
    result = kmeans(points, clusters=8).orderBy("id").collect()
    assert [row.distance for row in result] == [0, 0, 0]
    assert result[0].cluster_no == result[2].cluster_no != result[1].cluster_no


def test_kmeans_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="come to rest"):
        kmeans(
            matrix_to_points(spark, np.random.default_rng(1).normal(size=(500, 5))),
            clusters=8,
            restarts=1,
            max_passes=2,
        )
