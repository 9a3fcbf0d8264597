"""Data skew jobs with their default settings, each run against the datasets in one directory.

Jobs that write tables use a scratch database and return the written data.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daymill.operators.frequencies import (
    count_words,
    heavy_hitters,
    most_frequent_values,
)
from daymill.operators.joins import JoinStrategy, skew_safe_join
from daymill.operators.sampling import sample_per_group
from daymill.skew import counts, lookups, samples, synthetic
from daymill.sources.datasets import read_dataset
from daymill.sources.profiling import profile_database
from daymill.sources.tables import replace_table
from daymill.workspace import scratch_database

FIRST_DAY = date(2020, 11, 1)
DAYS = 15
SHARDS = 30
ROWS_PER_CITY = 100
HOT_SHARE = 0.01
TAGGED_EVENT_COLUMNS = (
    "skew_key",
    "event_id",
    "city",
    "event_date",
    "tag_name",
    "weight",
)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "city_events")


def _read_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "event_lists")


def _read_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "skew_tags")


def skewed_events_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a skewed table spanning 15 days, with one synthetic event per source event."""
    table = f"{scratch_database(spark, 'skew')}.skewed_events"
    source_df = _read_events(spark, data_dir).withColumnRenamed("event_id", "source_id")
    synthetic.build_skewed_table(source_df, table, FIRST_DAY, DAYS)
    return spark.table(table)


def event_samples_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample event IDs at four sizes and write each sample to a table."""
    database = scratch_database(spark, "skew")
    samples.draw_samples(_read_events(spark, data_dir), database)
    return samples.read_samples(spark, database)


def city_balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified sample of 100 events per city, weighted to represent the full event log."""
    return sample_per_group(
        _read_events(spark, data_dir).select("city", "event_id", "event_date"),
        "city",
        ROWS_PER_CITY,
    )


def city_events_even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log as 30 shards of roughly equal size."""
    table = f"{scratch_database(spark, 'skew')}.shards"
    samples.write_even_shards(_read_events(spark, data_dir), table, SHARDS)
    return spark.table(table)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events, ID lists and tags to a database, then profile its tables."""
    database = scratch_database(spark, "skew")
    replace_table(
        _read_events(spark, data_dir), f"{database}.city_events", ["event_date"]
    )
    replace_table(_read_lists(spark, data_dir), f"{database}.event_lists")
    replace_table(_read_tags(spark, data_dir), f"{database}.skew_tags")
    return profile_database(spark, database)


def sample_join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching events per ID list, choosing the join strategy from the size of the lists."""
    return lookups.count_list_matches(
        _read_events(spark, data_dir), _read_lists(spark, data_dir)
    )


def join_sort_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching events per ID list, using a sort-merge join regardless of input size."""
    return lookups.count_list_matches(
        _read_events(spark, data_dir),
        _read_lists(spark, data_dir),
        default=JoinStrategy.MERGE,
    )


def join_forced_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching events per ID list, broadcasting the lists as long as they fit in memory."""
    return lookups.count_list_matches(
        _read_events(spark, data_dir),
        _read_lists(spark, data_dir),
        default=JoinStrategy.BROADCAST,
    )


def join_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching events per ID list, bucketing the per-ID counts first so joins need not shuffle them."""
    table = f"{scratch_database(spark, 'skew')}.id_counts"
    lookups.store_id_counts(_read_events(spark, data_dir), table)
    return lookups.count_stored_matches(
        spark.table(table), _read_lists(spark, data_dir)
    )


def listed_events_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the events for each listed ID, keeping unmatched IDs."""
    return lookups.look_up_events(
        _read_events(spark, data_dir), _read_lists(spark, data_dir)
    )


def skew_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join events to tags on ``skew_key``."""
    return skew_safe_join(
        _read_events(spark, data_dir), _read_tags(spark, data_dir), "skew_key"
    ).select(*TAGGED_EVENT_COLUMNS)


def join_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join events to tags by detecting and salting hot keys, as if the tags were too large to broadcast."""
    tagged_df = skew_safe_join(
        _read_events(spark, data_dir),
        _read_tags(spark, data_dir),
        "skew_key",
        limit_bytes=0,
    )
    return tagged_df.select(*TAGGED_EVENT_COLUMNS)


def city_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the first day's events per city."""
    return counts.events_per_city(_read_events(spark, data_dir), FIRST_DAY)


def agg_rebalanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the first day's events per city after repartitioning evenly across 30 tasks."""
    return counts.events_per_city(
        _read_events(spark, data_dir), FIRST_DAY, spread_over=SHARDS
    )


def agg_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the first day's events per city, using a salted aggregation for the hot city."""
    return counts.events_per_city(
        _read_events(spark, data_dir), FIRST_DAY, hot_cities=[synthetic.BIG_CITY]
    )


def city_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct event count per city over the full event log."""
    return counts.distinct_events_per_city(_read_events(spark, data_dir))


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum tag weights by ``skew_key``."""
    return counts.total_by_key(_read_tags(spark, data_dir), "skew_key", "weight")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents."""
    return count_words(read_dataset(spark, data_dir, "documents"), "text")


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent values of each common join or grouping key, with exact counts."""
    shop_events = read_dataset(spark, data_dir, "market_events")
    return most_frequent_values(
        _read_events(spark, data_dir), ["city", "skew_key"]
    ).unionByName(
        most_frequent_values(shop_events, ["user_id", "product_id", "category_id"])
    )


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, products, categories and brands that account for at least 1% of shop events."""
    shop_events = read_dataset(spark, data_dir, "market_events")
    return heavy_hitters(
        shop_events, ["user_id", "product_id", "category_id", "brand"], HOT_SHARE
    )


def shuffle_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure skew across 30 shuffle partitions when events are keyed by city, skew key or event ID."""
    return counts.shuffle_balance(
        _read_events(spark, data_dir), ["city", "skew_key", "event_id"], SHARDS
    )
