"""Read the catalogue CSV files and build the tracks and credits tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from daymill.functions.arrays import longest_run
from daymill.functions.parsing import leading_year, is_full_match
from daymill.sources.csv_files import read_csv
from daymill.sources.tables import replace_table

# Audio feature columns, each ranging from 0 to 1.
AUDIO_FEATURES = (
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "liveness",
    "valence",
)

CATALOGUE_SCHEMA = StructType(
    [
        StructField("track_id", LongType()),
        StructField("name", StringType()),
        StructField("popularity", IntegerType()),
        StructField("artists", StringType()),
        StructField("release_date", StringType()),
        *(StructField(feature, DoubleType()) for feature in AUDIO_FEATURES),
    ]
)

CREDIT_COLUMNS = (
    "name",
    "popularity",
    *AUDIO_FEATURES,
    "release_year",
    "artists",
    "name_artist",
)

# Matches a single- or double-quoted name containing neither its enclosing quote character nor a backslash.
_QUOTED_NAME = r"""(?:'[^'\\]*+'|"[^"\\]*+")"""


def read_catalogue(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read the catalogue CSV files into ``CATALOGUE_SCHEMA``, allowing any column order and extra columns."""
    return read_csv(spark, path, CATALOGUE_SCHEMA, line_sep)


def loose_artists(artists: Column) -> Column:
    """Leniently parse an artist list such as ``['A', 'B']`` by removing brackets and apostrophes, then splitting.

    Accepts any text, including truncated lists, but splits ``A, Jr.`` in two and parses ``[]`` as one empty name.
    """
    for char in "[]'":
        artists = F.replace(artists, F.lit(char))
    # Splitting on a two-character delimiter compiles a regex for every row; a single character avoids that.
    return F.split(F.replace(artists, F.lit(", "), F.lit("'")), "'")


def strict_artists(artists: Column) -> Column:
    """Extract the quoted names verbatim from a well-formed artist list, or return null if it is malformed."""
    is_well_formed = is_full_match(
        artists, rf"\[(?:{_QUOTED_NAME}(?:, {_QUOTED_NAME})*+)?\]"
    )
    return F.when(
        is_well_formed,
        F.regexp_extract_all(artists, F.lit(r"""(?s)(['"])(.*?)\1"""), 2),
    )


def prepare_tracks(catalogue: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``release_year`` and ``array_artist`` (the parsed artist names) to the catalogue."""
    parse_artists = strict_artists if strict else loose_artists
    return catalogue.withColumns(
        {
            "release_year": leading_year(F.col("release_date")),
            "array_artist": parse_artists(F.col("artists")),
        }
    )


def explode_credits(tracks: DataFrame) -> DataFrame:
    """Return one row per track and credited ``name_artist``, with the track's popularity and audio features."""
    return tracks.withColumn("name_artist", F.explode("array_artist")).select(
        *CREDIT_COLUMNS
    )


def explode_credits_with_position(tracks: DataFrame) -> DataFrame:
    """Return one row per track and credited ``name_artist``, with the artist's 1-based ``position`` in the list."""
    exploded = tracks.select(
        "track_id", F.posexplode("array_artist").alias("position", "name_artist")
    )
    return exploded.withColumn("position", F.col("position") + 1)


def release_years(credits: DataFrame) -> DataFrame:
    """Return each artist's sorted distinct ``years`` (at most 10,000) and ``longest_run`` of consecutive years."""
    artist_years = credits.groupBy("name_artist").agg(
        F.sort_array(F.collect_set("release_year")).alias("years")
    )
    return artist_years.withColumn("longest_run", longest_run(F.col("years")))


def ingest_catalogue(
    spark: SparkSession, path: str, table: str, strict: bool = False, crlf: bool = False
) -> None:
    """Overwrite the tracks table from the CSV files under ``path``. Set ``crlf`` for Windows line endings."""
    replace_table(
        prepare_tracks(read_catalogue(spark, path, "\r\n" if crlf else "\n"), strict),
        table,
    )


def store_credits(tracks: DataFrame, table: str) -> None:
    """Overwrite the credits table with the credits exploded from ``tracks``."""
    replace_table(explode_credits(tracks), table)
