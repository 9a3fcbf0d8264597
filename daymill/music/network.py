"""Artist collaboration graph, with edges between artists credited on the same track."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymill.operators.expansion import explode_pairs
from daymill.operators.graphs import connected_components, page_rank
from daymill.operators.joins import skew_safe_join
from daymill.workspace import checkpoint


def _distinct_artists() -> Column:
    """Return an array of a track's distinct, non-empty artist names."""
    return F.array_remove(F.array_distinct("array_artist"), "").alias("lineup")


def collaborations(tracks: DataFrame) -> DataFrame:
    """Return each collaborating artist pair with its count of shared ``tracks`` and first and last release year."""
    return (
        explode_pairs(
            tracks.select("track_id", "release_year", _distinct_artists()),
            "lineup",
            "artist_a",
            "artist_b",
        )
        .groupBy("artist_a", "artist_b")
        .agg(
            F.count_distinct("track_id").alias("tracks"),
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
        )
    )


def collaboration_groups(tracks: DataFrame) -> DataFrame:
    """Return each artist's connected component, named after the member that sorts first, and its size."""
    # Linking each artist to the track's minimum artist name gives the same components as linking all pairs.
    edges = tracks.select(_distinct_artists()).select(
        F.array_min("lineup").alias("a"), "lineup"
    )
    members = checkpoint(
        connected_components(edges.select("a", F.explode("lineup").alias("b")))
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    return skew_safe_join(members, checkpoint(groups), "component").select(
        F.col("node").alias("name_artist"), "group_name", "group_size"
    )


def influence(tracks: DataFrame, iterations: int = 20) -> DataFrame:
    """Return the PageRank ``score`` and number of ``partners`` for each artist with at least one collaborator."""
    edges = explode_pairs(
        tracks.select(_distinct_artists()), "lineup", "a", "b"
    ).distinct()
    return page_rank(edges, iterations).withColumnsRenamed(
        {"node": "name_artist", "degree": "partners"}
    )
