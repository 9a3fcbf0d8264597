"""Charts of the most popular tracks per release year, and artist metrics derived from them.

Tracks with a null release year form their own chart. Years have four digits, so the total size of the charts stays
small regardless of catalogue size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymill.functions.arrays import longest_run
from daymill.music.catalogue import ingest_catalogue, store_credits
from daymill.operators.joins import null_safe_join
from daymill.operators.ranking import top_scores_per_group, top_n_per_group
from daymill.operators.runs import StreakMethod, consecutive_runs, longest_streaks

CHART_SIZE = 100


def _filter_chart_candidates(
    tracks: DataFrame, entry_count: Column, size: int
) -> DataFrame:
    """Keep tracks outranked by fewer than ``size`` entries in their year, without shuffling the tracks."""
    keys = ["release_year", "popularity"]
    score_counts = tracks.groupBy(*keys).agg(entry_count.alias("places"))
    # At most `size` popularity scores per four-digit year, so the broadcast is bounded regardless of catalogue size.
    top_scores = top_scores_per_group(
        score_counts, ["release_year"], "popularity", "places", size
    ).select(*keys)
    return null_safe_join(tracks, F.broadcast(top_scores), keys, "left_semi")


def _sort_by_metric_desc(artists: DataFrame, metric: str) -> DataFrame:
    return artists.orderBy(F.desc(metric), "name_artist")


def get_chart_tracks(tracks: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return the ``size`` most popular distinct rows per year, with their rank as ``rn``.

    Deduplicating the whole catalogue would require a full shuffle. Instead, track ids are first hashed into a
    64-bit bitmap per year and popularity. Its bit count is a lower bound on the number of distinct rows, which is
    enough to prune most rows before deduplication.
    """
    distinct_lower_bound = F.bit_count(
        F.bit_or(F.expr("shiftleft(1L, pmod(hash(track_id), 64))"))
    )
    order_by = [F.desc_nulls_last("popularity"), "name", "track_id", "artists"]
    candidates = _filter_chart_candidates(tracks, distinct_lower_bound, size).distinct()
    return top_n_per_group(candidates, ["release_year"], order_by, size, rank="rn")


def yearly_chart(tracks: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return one row per charted track and credited ``name_artist``. Tracks without credits still occupy a rank."""
    return get_chart_tracks(tracks, size).select(
        "release_year",
        "rn",
        "track_id",
        "array_artist",
        F.explode("array_artist").alias("name_artist"),
    )


def chart_entries(chart: DataFrame) -> DataFrame:
    """Return each artist's ``count`` of credits across all charts, in descending order."""
    return _sort_by_metric_desc(chart.groupBy("name_artist").count(), "count")


def chart_entries_with_ties(tracks: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Rank artists by their ``count`` among the ``size`` most popular credits per year, including ties.

    Each credit is one entry, so a duet takes two. Rows are not deduplicated, and tracks with popularity 0 are excluded.
    """
    eligible_tracks = tracks.filter(
        (F.col("popularity") > 0) & (F.size("array_artist") > 0)
    )
    top_tracks = _filter_chart_candidates(
        eligible_tracks, F.sum(F.size("array_artist")), size
    )
    return chart_entries(
        top_tracks.select(F.explode("array_artist").alias("name_artist"))
    )


def chart_years(chart: DataFrame) -> DataFrame:
    """Return the ``count`` of yearly charts each artist appears in, in descending order."""
    return chart_entries(chart.select("name_artist", "release_year").distinct())


def longest_chart_streaks(
    chart: DataFrame, method: StreakMethod = StreakMethod.ROW_NUMBER
) -> DataFrame:
    """Return each artist's longest streak of consecutive chart years as ``mx``, in descending order."""
    streaks = longest_streaks(chart, ["name_artist"], "release_year", method)
    return _sort_by_metric_desc(streaks.withColumnRenamed("longest_streak", "mx"), "mx")


def chart_runs(chart: DataFrame) -> DataFrame:
    """Return each artist's runs of consecutive chart years, with the preceding gap and a running total of years."""
    artist_window = Window.partitionBy("name_artist").orderBy("first")
    return consecutive_runs(chart, ["name_artist"], "release_year").select(
        "name_artist",
        F.row_number().over(artist_window).alias("run_no"),
        F.col("first").alias("first_year"),
        F.col("last").alias("last_year"),
        (F.col("first") - F.lag("last").over(artist_window) - 1).alias("gap_years"),
        F.sum("length")
        .over(artist_window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("years_so_far"),
    )


def build_chart_report(chart: DataFrame) -> DataFrame:
    """Compute each artist's ``entries``, ``chart_years`` and ``longest_streak`` in a single pass over the chart."""
    report = (
        chart.groupBy("name_artist", "release_year")
        .count()
        .groupBy("name_artist")
        .agg(
            F.sum("count").alias("entries"),
            F.count("*").alias("chart_years"),
            longest_run(F.collect_list("release_year"))
            .cast("bigint")
            .alias("longest_streak"),
        )
    )
    return _sort_by_metric_desc(report, "entries")


def run_chart_job(
    spark: SparkSession, path: str, tracks_table: str, credits_table: str
) -> DataFrame:
    """Load the CSV files under ``path`` into the tracks and credits tables, and return the artist report."""
    ingest_catalogue(spark, path, tracks_table)
    tracks = spark.table(tracks_table)
    store_credits(tracks, credits_table)
    return build_chart_report(yearly_chart(tracks))
