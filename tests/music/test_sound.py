import math

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from daymill.music import queries, sound
from daymill.music.catalogue import AUDIO_FEATURES, prepare_tracks
from daymill.music.sql import TRACKS
from daymill.sources.datasets import read_dataset
from tests.support import to_multiset, data_dir, connect_duckdb, create_df

FEATURE_COLUMNS_SQL = ", ".join(AUDIO_FEATURES)
FEATURES_NOT_NULL_SQL = " + ".join(AUDIO_FEATURES) + " IS NOT NULL"


def load_feature_vectors(dataset_dir):
    query = f"SELECT track_id, min([{FEATURE_COLUMNS_SQL}]) FROM tracks_raw WHERE {FEATURES_NOT_NULL_SQL} GROUP BY ALL ORDER BY track_id"
    return dict(connect_duckdb(dataset_dir).sql(query).fetchall())


def test_similar_tracks_match_exact_nearest_neighbours(spark, datasets):
    vectors_by_track = load_feature_vectors(datasets)
    points = np.array(list(vectors_by_track.values()))
    expected_distances = [
        distance
        for point in points
        for distance in np.sort(np.linalg.norm(points - point, axis=1))[1:6]
    ]
    actual = sorted(queries.similar_tracks_approx(spark, datasets).collect())
    assert [row[:2] for row in actual] == [
        (track_id, rank) for track_id in vectors_by_track for rank in range(1, 6)
    ]
    assert len(
        {
            (track_id, neighbour_id)
            for track_id, _, neighbour_id, _ in actual
            if track_id != neighbour_id
        }
    ) == len(actual)
    assert np.allclose(
        [row.distance for row in actual], expected_distances, rtol=0, atol=1e-11
    )
    recomputed_distances = [
        math.dist(vectors_by_track[row.track_id], vectors_by_track[row.other_track_id])
        for row in actual
    ]
    assert np.allclose(recomputed_distances, expected_distances, rtol=0, atol=1e-11)


def test_centroids_converge_to_cluster_means(spark, datasets):
    vectors_by_track = load_feature_vectors(datasets)
    actual = sorted(queries.track_sound_clusters(spark, datasets).collect())
    assert [row.track_id for row in actual] == list(vectors_by_track)
    if vectors_by_track:
        points = np.array(list(vectors_by_track.values()))
        labels = np.array([row.cluster for row in actual])
        assert set(labels) == set(range(8))
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(8)]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assert np.allclose(
            [row.distance for row in actual],
            labels.choose(distances.T),
            rtol=0,
            atol=1e-11,
        )
        assert np.mean(distances.argmin(axis=1) == labels) > 0.98


def test_clustering_cost_is_comparable_to_best_mllib_run(spark):
    tracks_df = read_dataset(spark, data_dir("sf0.01"), "tracks_raw")
    assembler = VectorAssembler(inputCols=list(AUDIO_FEATURES), outputCol="features")
    vectors_df = assembler.transform(sound.get_audio_feature_points(tracks_df))
    best_mllib_cost = min(
        KMeans(k=8, seed=seed).fit(vectors_df).summary.trainingCost for seed in range(3)
    )
    assert (
        sum(row.distance**2 for row in sound.sound_clusters(tracks_df).collect())
        < 1.03 * best_mllib_cost
    )


def test_popularity_model_error_is_comparable_to_least_squares(spark, datasets):
    query = f"""
        WITH {TRACKS} SELECT track_id, popularity, release_year, {FEATURE_COLUMNS_SQL}, 1
        FROM (SELECT DISTINCT * FROM tracks) WHERE {FEATURES_NOT_NULL_SQL} AND popularity IS NOT NULL AND release_year > 0"""
    rows = np.array(connect_duckdb(datasets).sql(query).fetchall()).reshape(-1, 10)
    training = rows[rows[:, 0] % 5 != 0]
    held_out = rows[rows[:, 0] % 5 == 0]
    actual = queries.track_popularity_model(spark, datasets).collect()
    assert to_multiset([row[:3] for row in actual]) == to_multiset(
        held_out[:, [0, 2, 1]].tolist()
    )
    assert all(0 <= row.predicted <= 100 for row in actual)
    weights = np.linalg.lstsq(training[:, 2:], training[:, 1])[0]
    error = math.dist(
        [row.predicted for row in actual], [row.popularity for row in actual]
    )
    assert error <= 1.001 * math.dist(held_out[:, 2:] @ weights, held_out[:, 1])


def test_held_out_labels_do_not_leak_into_predictions(spark):
    def get_predictions(df):
        return dict(
            sound.predict_held_out_popularity(df)
            .groupBy("track_id")
            .agg(F.max("predicted"))
            .collect()
        )

    tracks_df = prepare_tracks(read_dataset(spark, data_dir("sf0.001"), "tracks_raw"))
    flipped_popularity = F.when(
        F.col("track_id") % 5 == 0, 100 - F.col("popularity")
    ).otherwise(F.col("popularity"))
    assert get_predictions(
        tracks_df.withColumn("popularity", flipped_popularity)
    ) == pytest.approx(get_predictions(tracks_df))


@pytest.mark.parametrize(
    ("known", "predicted"), [([], None), ([40], 40), ([40, 60], 50)]
)
def test_popularity_model_handles_empty_or_tiny_training_set(spark, known, predicted):
    shared_features = {"release_date": "2000", **dict.fromkeys(AUDIO_FEATURES, 0.5)}
    rows = [
        {"track_id": n, "popularity": popularity, **shared_features}
        for n, popularity in enumerate([7, *known])
    ]
    (actual,) = sound.predict_held_out_popularity(
        prepare_tracks(create_df(spark, "tracks_raw", rows))
    ).collect()
    assert actual.predicted == pytest.approx(predicted, abs=0.01)
