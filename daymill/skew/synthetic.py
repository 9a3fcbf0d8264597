"""Generate a synthetic skewed event table for testing joins and aggregations."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymill.sources.tables import replace_table

# The hot city's label, the label prefix for all other cities, and the hot city's join key.
BIG_CITY = "BIG_CITY"
SMALL_CITY_PREFIX = "SMALL_CITY_"
BIG_KEY = "big_event"

BIG_CITY_SHARE = 0.9

# 13 hex digits are 52 bits, which a double can represent exactly.
_HASH_HEX_DIGITS = 13


def city_label(random_value: Column, hot_fraction: float = BIG_CITY_SHARE) -> Column:
    """Map a value between 0 and 1 to a city. Above ``hot_fraction``, each 0.001 interval is one small city."""
    city_number = (
        F.round((random_value - hot_fraction) * 1000).cast("bigint").cast("string")
    )
    return F.when(random_value < hot_fraction, BIG_CITY).otherwise(
        F.concat(F.lit(SMALL_CITY_PREFIX), city_number)
    )


def generate_source_ids(spark: SparkSession, num_rows: int, seed: int = 0) -> DataFrame:
    """Generate ``num_rows`` unique ``source_id`` values, to build a table of any size without input data."""
    return spark.range(num_rows).select(
        F.concat(F.lit(f"{seed}-"), F.col("id").cast("string")).alias("source_id")
    )


def skewed_events(
    source_df: DataFrame,
    start_date: date,
    days: int,
    hot_fraction: float = BIG_CITY_SHARE,
) -> DataFrame:
    """Generate one event per ``source_id``, with ``event_id``, ``city``, ``skew_key`` and a string ``date``.

    Uses a hash of the ID instead of a random number, so the output is deterministic across reruns and task retries.
    """
    hash_value = F.col("_number")
    hash_prefix = F.substring(F.sha2("source_id", 256), 1, _HASH_HEX_DIGITS)
    events = source_df.select(
        "source_id", F.conv(hash_prefix, 16, 10).cast("bigint").alias("_number")
    ).withColumns(
        {
            "event_id": F.sha2(hash_value.cast("string"), 256),
            "city": city_label(hash_value / float(16**_HASH_HEX_DIGITS), hot_fraction),
            "date": F.date_add(F.lit(start_date), (hash_value % days).cast("int")).cast(
                "string"
            ),
        }
    )
    skew_key = F.when(F.col("city") == BIG_CITY, BIG_KEY).otherwise(F.col("event_id"))
    return events.select(
        "source_id", "event_id", "city", skew_key.alias("skew_key"), "date"
    )


def build_skewed_table(
    source_df: DataFrame,
    table: str,
    start_date: date,
    days: int,
    hot_fraction: float = BIG_CITY_SHARE,
) -> None:
    """Replace ``table`` with :func:`skewed_events`, partitioned by date. All partitions are written in one job."""
    replace_table(
        skewed_events(source_df, start_date, days, hot_fraction), table, ["date"]
    )
