"""Event ID sample tables of several sizes, and evenly sized shards of the full event log."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymill.operators.sampling import is_sampled, with_random_bucket, with_random_key
from daymill.skew.lookups import count_list_matches
from daymill.sources.tables import replace_table
from daymill.workspace import checkpoint

log = logging.getLogger(__name__)

# Sampling fraction for each sample table.
SAMPLE_FRACTIONS: Mapping[str, float] = {
    "sample": 0.001,
    "sample_big": 0.003,
    "sample_very_big": 0.015,
}

# The smallest sample is a fixed-size subset of the next larger one.
SMALL_SAMPLE = "sample_small"
SMALL_SAMPLE_SOURCE = "sample"
SMALL_SAMPLE_ROWS = 100


def read_samples(spark: SparkSession, database: str) -> DataFrame:
    """Return the union of all sample tables, with columns ``sample_name`` and ``event_id``."""
    sample_dfs = (
        spark.table(f"{database}.{name}").select(
            F.lit(name).alias("sample_name"), "event_id"
        )
        for name in (SMALL_SAMPLE, *SAMPLE_FRACTIONS)
    )
    return reduce(DataFrame.unionByName, sample_dfs)


def draw_samples(events: DataFrame, database: str, seed: int = 0) -> dict[str, int]:
    """Replace the sample tables in ``database`` and return each sample's match count in the full event log.

    The fractional samples are independent of each other but are computed in a single scan.
    """
    sample_flags = {
        name: is_sampled(F.col("_key"), fraction, name)
        for name, fraction in SAMPLE_FRACTIONS.items()
    }
    keyed_df = with_random_key(events.select("event_id"), "_key", seed)
    sampled_df = checkpoint(
        keyed_df.withColumns(sample_flags).filter(F.greatest(*sample_flags))
    )
    for name in sample_flags:
        # A sparse sample has only a few rows per input file, so rebalance to avoid writing small files.
        replace_table(
            sampled_df.filter(F.col(name)).select("event_id").hint("rebalance"),
            f"{database}.{name}",
        )
    small_sample_df = (
        sampled_df.filter(F.col(SMALL_SAMPLE_SOURCE))
        .orderBy("_key")
        .limit(SMALL_SAMPLE_ROWS)
    )
    replace_table(small_sample_df.select("event_id"), f"{database}.{SMALL_SAMPLE}")

    id_lists_df = read_samples(events.sparkSession, database).withColumnRenamed(
        "sample_name", "list_name"
    )
    matches_by_list = dict(
        count_list_matches(events, id_lists_df).select("list_name", "matches").collect()
    )
    match_counts = {
        name: matches_by_list.get(name, 0) for name in (SMALL_SAMPLE, *sample_flags)
    }
    log.info("Matches of each sample in the whole log: %s", match_counts)
    return match_counts


def write_even_shards(
    events: DataFrame, table: str, shards: int, seed: int = 0
) -> None:
    """Replace ``table`` with the events randomly assigned to ``shard`` partitions of roughly equal size."""
    replace_table(with_random_bucket(events, "shard", shards, seed), table, ["shard"])
