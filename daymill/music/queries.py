"""Music catalogue jobs, each run with default settings on the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from daymill.music import catalogue, charts, features, network, sound
from daymill.operators.runs import StreakMethod
from daymill.sources.datasets import read_dataset
from daymill.workspace import scratch_database


def _read_tracks(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return catalogue.prepare_tracks(read_dataset(spark, data_dir, "tracks_raw"), strict)


def _read_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.explode_credits(_read_tracks(spark, data_dir))


def track_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the credits table to a scratch database and return it."""
    table = f"{scratch_database(spark, 'music')}.credits"
    catalogue.store_credits(_read_tracks(spark, data_dir), table)
    return spark.table(table)


def track_credits_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse credits from well-formed artist lists, preserving commas, apostrophes and brackets in names."""
    return catalogue.explode_credits_with_position(
        _read_tracks(spark, data_dir, strict=True)
    )


def yearly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 100 tracks, with one row per credited artist."""
    return charts.yearly_chart(_read_tracks(spark, data_dir))


def artist_chart_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by their number of tracks in the yearly top 100."""
    return charts.chart_entries(yearly_chart(spark, data_dir))


def artist_chart_entries_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by their entries among each year's 100 most popular credits, including ties at the cutoff."""
    return charts.chart_entries_with_ties(_read_tracks(spark, data_dir))


def artist_chart_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by the number of years in which they appear in the top 100."""
    return charts.chart_years(yearly_chart(spark, data_dir))


def artist_longest_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by their longest streak of consecutive years in the top 100."""
    return charts.longest_chart_streaks(yearly_chart(spark, data_dir))


def artist_streak_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the longest top 100 streaks from each artist's array of chart years."""
    return charts.longest_chart_streaks(
        yearly_chart(spark, data_dir), StreakMethod.ARRAY
    )


def artist_streak_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the longest top 100 streaks by comparing each chart year with the previous one."""
    return charts.longest_chart_streaks(yearly_chart(spark, data_dir), StreakMethod.LAG)


def artist_chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every streak of consecutive years in the top 100 for each artist."""
    return charts.chart_runs(yearly_chart(spark, data_dir))


def artist_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's release years across the catalogue and their longest streak of consecutive years."""
    return catalogue.release_years(_read_credits(spark, data_dir))


def year_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly mean of each audio feature."""
    return features.yearly_means(_read_credits(spark, data_dir))


def normalized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each credit's audio features by the means for its release year."""
    return features.relative_to_year(_read_credits(spark, data_dir))


def top_artists_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three artists for each audio feature, after normalizing by the yearly means."""
    return features.top_artists_per_feature(_read_credits(spark, data_dir))


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of artists credited together, with their shared track count and year range."""
    return network.collaborations(_read_tracks(spark, data_dir))


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the artist collaboration graph."""
    return network.collaboration_groups(_read_tracks(spark, data_dir))


def artist_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's PageRank centrality in the collaboration graph."""
    return network.influence(_read_tracks(spark, data_dir))


def similar_tracks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each track's five approximate nearest neighbours by audio features."""
    return sound.similar_tracks(_read_tracks(spark, data_dir))


def track_sound_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tracks into eight clusters by audio features."""
    return sound.sound_clusters(_read_tracks(spark, data_dir))


def track_popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual popularity for a 20% holdout set of tracks."""
    return sound.predict_held_out_popularity(_read_tracks(spark, data_dir))


def track_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among popularity and the audio features, per release year and overall."""
    return features.correlations(_read_tracks(spark, data_dir))
