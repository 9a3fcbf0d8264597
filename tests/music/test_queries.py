import pytest

from daymill.music import queries, sql
from tests.support import assert_matches_sql, assert_native_plan

EXPECTED_SQL = {
    queries.track_credits: sql.TRACK_CREDITS,
    queries.track_credits_strict: sql.TRACK_CREDITS_STRICT,
    queries.yearly_chart: sql.YEARLY_CHART,
    queries.artist_chart_entries: sql.ARTIST_CHART_ENTRIES,
    queries.artist_chart_entries_with_ties: sql.ARTIST_CHART_ENTRIES_WITH_TIES,
    queries.artist_chart_years: sql.ARTIST_CHART_YEARS,
    queries.artist_longest_streak: sql.ARTIST_LONGEST_STREAK,
    queries.artist_streak_array: sql.ARTIST_LONGEST_STREAK,
    queries.artist_streak_lag: sql.ARTIST_LONGEST_STREAK,
    queries.artist_chart_runs: sql.ARTIST_CHART_RUNS,
    queries.artist_release_years: sql.ARTIST_RELEASE_YEARS,
    queries.year_feature_means: sql.YEAR_FEATURE_MEANS,
    queries.normalized_features: sql.NORMALIZED_FEATURES,
    queries.top_artists_per_feature: sql.TOP_ARTISTS_PER_FEATURE,
    queries.track_feature_correlations: sql.TRACK_FEATURE_CORRELATIONS,
    queries.artist_collaborations: sql.ARTIST_COLLABORATIONS,
    queries.artist_collaboration_groups: sql.ARTIST_COLLABORATION_GROUPS,
    queries.artist_influence_rank: sql.ARTIST_INFLUENCE_RANK,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, datasets, query):
    actual_df = query(spark, datasets)
    assert_native_plan(actual_df)
    assert_matches_sql(actual_df, EXPECTED_SQL[query], datasets)
