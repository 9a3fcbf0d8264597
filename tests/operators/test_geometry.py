import numpy as np
import pytest

from daymill.frames import create_literal_df
from daymill.operators import neighbours
from daymill.operators.clustering import k_means
from daymill.operators.neighbours import nearest_neighbours

AXES = ["x", "y", "z"]
RNG = np.random.default_rng(0)

POINT_CLOUDS = {
    "scattered": RNG.random((2500, 3)),
    "on a coarse grid": RNG.integers(0, 6, (1500, 3)) / 5,
    "a third on one spot": np.vstack([RNG.random((1400, 3)), np.full((700, 3), 0.5)]),
    "on a line": np.outer(RNG.random(900), [1, 1, 0]),
    "far from the origin": np.vstack(
        [RNG.random((600, 3)) + 1000, np.full((300, 3), 1000.5)]
    ),
    "all equal": np.zeros((600, 3)),
    "three": RNG.random((3, 3)),
    "one": RNG.random((1, 3)),
}


def create_points_df(spark, points):
    rows = [(n, *point) for n, point in enumerate(points)]
    return create_literal_df(spark, rows, "id bigint, x double, y double, z double")


@pytest.mark.parametrize("shape", POINT_CLOUDS)
@pytest.mark.parametrize("cell_points", [40, 100_000])
def test_nearest_neighbours_match_brute_force(spark, shape, cell_points):
    points = POINT_CLOUDS[shape]
    distances = np.linalg.norm(points[:, None] - points[None], axis=2)
    np.fill_diagonal(distances, np.inf)
    expected_distances = np.sort(distances, axis=1)[:, : min(5, len(points) - 1)]

    actual = sorted(
        nearest_neighbours(
            create_points_df(spark, points), "id", AXES, 5, cell_points
        ).collect()
    )
    assert [(row.id, row.rank - 1) for row in actual] == list(
        np.ndindex(expected_distances.shape)
    )
    assert len({(row.id, row.neighbour) for row in actual}) == len(actual)
    assert np.allclose(
        [row.distance for row in actual], expected_distances.ravel(), rtol=0, atol=1e-9
    )
    assert np.allclose(
        [distances[row.id, row.neighbour] for row in actual],
        expected_distances.ravel(),
        rtol=0,
        atol=1e-9,
    )


def test_oversized_cells_are_searched_in_bounded_slices(spark, monkeypatch):
    points_df = create_points_df(spark, POINT_CLOUDS["scattered"])
    original_search = neighbours._answer
    expected = sorted(nearest_neighbours(points_df, "id", AXES, 5).collect())

    def search_with_size_limit(k, cell):
        if len(cell) > 400:
            raise MemoryError(f"{len(cell)} points in one group")
        return original_search(k, cell)

    monkeypatch.setattr(neighbours, "CUT_CELLS", 2)
    monkeypatch.setattr(neighbours, "_answer", search_with_size_limit)
    assert (
        sorted(nearest_neighbours(points_df, "id", AXES, 5, cell_points=100).collect())
        == expected
    )


def run_kmeans(spark, points, k, partitions=3):
    assignments = sorted(
        k_means(
            create_points_df(spark, points).repartition(partitions), "id", AXES, k
        ).collect()
    )
    return np.array([row.cluster for row in assignments]), np.array(
        [row.distance for row in assignments]
    )


def test_kmeans_recovers_separated_blobs_regardless_of_partitioning(spark):
    blob_centres = np.array(list(np.ndindex(2, 2, 2)))
    true_labels = np.repeat(np.arange(8), [2000, 900, 400, 200, 100, 100, 50, 50])
    points = blob_centres[true_labels] + np.random.default_rng(1).normal(
        0, 0.04, (len(true_labels), 3)
    )
    labels, distances = run_kmeans(spark, points, 8)
    assert len(set(zip(true_labels, labels, strict=True))) == len(set(labels)) == 8
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(8)])
    assert np.allclose(
        distances,
        np.linalg.norm(points - centroids[labels], axis=1),
        rtol=0,
        atol=1e-12,
    )
    assert (run_kmeans(spark, points, 8, partitions=7)[0] == labels).all()


def test_kmeans_isolates_outliers_among_duplicate_points(spark):
    points = np.vstack(
        [np.full((20_000, 3), 0.1), np.random.default_rng(2).random((7, 3))]
    )
    labels, distances = run_kmeans(spark, points, 8)
    assert set(labels) == set(range(8))
    assert distances.max() < 1e-9


def test_kmeans_handles_fewer_distinct_points_than_clusters(spark):
    labels, distances = run_kmeans(spark, np.repeat(np.eye(3) * 0.1, 7, axis=0), 8)
    assert set(labels) == {0, 1, 2}
    assert distances.max() < 1e-9


def test_kmeans_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        k_means(
            create_points_df(spark, POINT_CLOUDS["scattered"]),
            "id",
            AXES,
            3,
            max_passes=2,
        )
