"""Jobs for the music catalogue: charts, audio features and the artist collaboration graph."""

from daymill.music import catalogue, charts, features, network, sound

JOBS = (
    catalogue.ingest_catalogue,
    catalogue.store_credits,
    catalogue.release_years,
    charts.run_chart_job,
    charts.yearly_chart,
    charts.chart_entries,
    charts.chart_entries_with_ties,
    charts.chart_years,
    charts.longest_chart_streaks,
    charts.chart_runs,
    features.yearly_means,
    features.relative_to_year,
    features.top_artists_per_feature,
    features.correlations,
    network.collaborations,
    network.collaboration_groups,
    network.influence,
    sound.similar_tracks,
    sound.sound_clusters,
    sound.predict_held_out_popularity,
)
