"""Track similarity, clustering and popularity prediction based on audio features."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymill.functions.numbers import clamp
from daymill.music.catalogue import AUDIO_FEATURES
from daymill.operators.clustering import k_means
from daymill.operators.neighbours import nearest_neighbours
from daymill.operators.regression import fit_linear_term
from daymill.workspace import checkpoint

MODEL_INPUTS = (*AUDIO_FEATURES, "release_year")

# Has a negligible effect on the fit, but keeps it solvable when features are constant or collinear.
REGULARISATION = 1e-6


def get_audio_feature_points(tracks: DataFrame) -> DataFrame:
    """Drop rows with missing audio features and deduplicate by track id, keeping the minimum in column order."""
    complete = tracks.dropna(subset=list(AUDIO_FEATURES))
    deduplicated = complete.groupBy("track_id").agg(
        F.min(F.struct(*AUDIO_FEATURES)).alias("sound")
    )
    return deduplicated.select("track_id", "sound.*")


def similar_tracks(tracks: DataFrame, n: int = 5) -> DataFrame:
    """Return each track's ``n`` nearest neighbours by audio features, with ``rank`` and ``distance``."""
    nearest = nearest_neighbours(
        checkpoint(get_audio_feature_points(tracks)), "track_id", AUDIO_FEATURES, n
    )
    return nearest.withColumnRenamed("neighbour", "other_track_id")


def sound_clusters(tracks: DataFrame, clusters: int = 8, seed: int = 0) -> DataFrame:
    """Run k-means on the audio features and return each track's ``cluster`` and ``distance`` to its centroid."""
    return k_means(
        checkpoint(get_audio_feature_points(tracks)),
        "track_id",
        AUDIO_FEATURES,
        clusters,
        seed,
    )


def _fit_popularity_model(train_df: DataFrame) -> Column:
    """Fit a linear regression in one pass and return the prediction as a column expression clamped to [0, 100]."""
    if train_df.isEmpty():
        return F.lit(None).cast("double")
    estimator = LinearRegression(
        labelCol="popularity", solver="normal", regParam=REGULARISATION
    )
    return clamp(fit_linear_term(estimator, train_df, MODEL_INPUTS), 0.0, 100.0)


def predict_held_out_popularity(
    tracks: DataFrame, hold_out_every: int = 5
) -> DataFrame:
    """Train on audio features and release year, and return the holdout tracks with their ``predicted`` popularity.

    The split is by track id, so the same track never appears in both the training and holdout sets.
    """
    valid_tracks = tracks.dropna(subset=["popularity", *AUDIO_FEATURES]).filter(
        F.col("release_year") > 0
    )
    examples = checkpoint(
        valid_tracks.drop("array_artist")
        .distinct()
        .select("track_id", "popularity", *MODEL_INPUTS)
    )
    is_holdout = F.col("track_id") % hold_out_every == 0
    predicted = _fit_popularity_model(examples.filter(~is_holdout))
    return examples.filter(is_holdout).select(
        "track_id", "release_year", "popularity", predicted.alias("predicted")
    )
