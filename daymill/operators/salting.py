"""Key salting: add a random secondary key to distribute a hot key's rows across tasks."""

import math
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymill.functions.predicates import isin_null_safe
from daymill.operators.frequencies import heavy_hitters
from daymill.operators.sampling import with_random_key
from daymill.session import shuffle_partitions

# The number of salts for each hot key. All other keys have a single salt.
Salts = Mapping[object, int]

# Keys below this share of rows are left to Spark's adaptive skew handling, which keeps hot key lists short.
MIN_HOT_SHARE = 0.001

# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 4


def hot_key_threshold(spark: SparkSession) -> float:
    """Return the share of rows at which a key is hot: one shuffle partition's share, at least ``MIN_HOT_SHARE``."""
    return max(1 / shuffle_partitions(spark), MIN_HOT_SHARE)


def allocate_salts(spark: SparkSession, weights: Mapping[object, float]) -> Salts:
    """Allocate salts to hot keys in proportion to their weights, since each salt replicates the key's join matches."""
    salts_per_weight = (
        SALTS_PER_TASK * shuffle_partitions(spark) / (sum(weights.values()) or 1)
    )
    # Round up to powers of two so that each row is tested against only a few distinct salt counts.
    return {
        key: 1 << (math.ceil(weight * salts_per_weight) - 1).bit_length()
        for key, weight in weights.items()
    }


def find_salts(df: DataFrame, key: str) -> Salts:
    """Allocate salts for the hot values of ``key`` (at most 2,000), including null. Scans only that column."""
    hot_keys_df = heavy_hitters(
        df, [key], hot_key_threshold(df.sparkSession), with_null=True
    )
    weights = hot_keys_df.select(
        F.col("key_value").cast(df.schema[key].dataType), "estimated_rows"
    )
    return allocate_salts(df.sparkSession, dict(weights.collect()))


def has_hot_key(df: DataFrame, key: str, part_of_task: float = 1) -> Column:
    """Return a predicate matching the non-null hot values of ``key`` in ``df``. Scans only that column.

    The threshold is ``part_of_task`` times :func:`hot_key_threshold`, so at most 2,000 / ``part_of_task`` are hot.
    """
    hot_keys_df = heavy_hitters(
        df, [key], part_of_task * hot_key_threshold(df.sparkSession)
    )
    values = hot_keys_df.select(F.col("key_value").cast(df.schema[key].dataType))
    return isin_null_safe(key, [value for (value,) in values.collect()])


def _salt_count(key: str, salts: Salts) -> Column:
    keys_by_count = {
        count: [value for value in salts if salts[value] == count]
        for count in set(salts.values())
    }
    return F.coalesce(
        *(
            F.when(isin_null_safe(key, keys), count)
            for count, keys in keys_by_count.items()
        ),
        F.lit(1)
    )


def assign_salt(key: str, salts: Salts, random_key: Column) -> Column:
    """Assign each row one of its key's salts, based on ``random_key``."""
    return F.pmod(random_key, _salt_count(key, salts)).cast("int")


def explode_salts(key: str, salts: Salts) -> Column:
    """Replicate each row once per salt of its key. This is the counterpart of :func:`assign_salt`."""
    return F.explode(F.sequence(F.lit(0), _salt_count(key, salts) - 1))


def salted_count(df: DataFrame, key: str, hot_keys: Collection) -> DataFrame:
    """Return the row ``count`` per key using two-stage aggregation: count by key and salt, then sum by key."""
    salt = assign_salt(
        key, allocate_salts(df.sparkSession, dict.fromkeys(hot_keys, 1)), F.col("_key")
    )
    partial_counts = (
        with_random_key(df.select(key), "_key")
        .groupBy(key, salt.alias("_salt"))
        .count()
    )
    return partial_counts.groupBy(key).agg(F.sum("count").alias("count"))
