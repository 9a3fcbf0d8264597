"""Jobs for building, sampling, profiling and joining tables with hot keys."""

from datetime import date

from pyspark.sql import SparkSession

from daymill.operators import frequencies
from daymill.operators.joins import skew_safe_join
from daymill.operators.sampling import sample_per_group
from daymill.skew import counts, lookups, samples, synthetic


def build(
    spark: SparkSession,
    table: str,
    first_day: date,
    days: int = 15,
    rows_per_day: int = 10_000_000,
    seed: int = 0,
) -> None:
    """Build a skewed event table of any size."""
    synthetic.build_skewed_table(
        synthetic.generate_source_ids(spark, days * rows_per_day, seed),
        table,
        first_day,
        days,
    )


JOBS = (
    build,
    samples.draw_samples,
    samples.write_even_shards,
    sample_per_group,
    lookups.count_list_matches,
    lookups.store_id_counts,
    lookups.count_stored_matches,
    lookups.look_up_events,
    skew_safe_join,
    counts.events_per_city,
    counts.distinct_events_per_city,
    counts.total_by_key,
    counts.shuffle_balance,
    frequencies.most_frequent_values,
    frequencies.heavy_hitters,
    frequencies.count_words,
)
