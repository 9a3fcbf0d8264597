"""Count and sum aggregations over skewed keys."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymill.operators.salting import salted_count


def events_per_city(
    events: DataFrame,
    day: date,
    hot_cities: Collection[str] = (),
    spread_over: int | None = None,
    date_column: str = "event_date",
) -> DataFrame:
    """Return the ``event_count`` per city on ``day``, sorted by count descending.

    The default relies on map-side partial aggregation, which already handles hot keys and is the fastest option.
    ``spread_over`` first repartitions round-robin into that many partitions, which helps when input file sizes are
    skewed. ``hot_cities`` enables salted aggregation for those cities. All options return the same counts.
    """
    cities = events.filter(F.col(date_column) == day.isoformat()).select("city")
    if spread_over:
        cities = cities.repartition(spread_over)
    counts = (
        salted_count(cities, "city", hot_cities)
        if hot_cities
        else cities.groupBy("city").count()
    )
    return counts.withColumnRenamed("count", "event_count").orderBy(
        F.desc("event_count"), "city"
    )


def distinct_events_per_city(events: DataFrame) -> DataFrame:
    """Return the exact distinct event ID count and row count per city, sorted by distinct count descending.

    Spark shuffles on both city and event ID, so a hot city's IDs are distributed across all partitions.
    """
    return (
        events.groupBy("city")
        .agg(
            F.count_distinct("event_id").alias("event_count"),
            F.count("*").alias("row_count"),
        )
        .orderBy(F.desc("event_count"), "city")
    )


def total_by_key(pairs: DataFrame, key: str, value: str) -> DataFrame:
    """Sum ``value`` by ``key`` as ``total``, which is null if all values are null. Integer sums use 64 bits."""
    return pairs.groupBy(key).agg(F.sum(value).alias("total"))


def shuffle_balance(rows: DataFrame, keys: Collection[str], tasks: int) -> DataFrame:
    """Count rows per partition for a simulated shuffle into ``tasks`` partitions on each of ``keys``.

    ``load`` is a partition's row count relative to a uniform distribution, so its maximum estimates the stage's
    slowdown due to skew. Empty partitions are omitted.
    """
    # Use the same hash function as Spark's hash partitioning.
    partition_ids = rows.select(
        *(F.pmod(F.hash(key), F.lit(tasks)).alias(key) for key in keys)
    )
    return (
        partition_ids.unpivot([], list(keys), "column_name", "task")
        .groupBy("column_name", "task")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "load",
            F.col("row_count")
            * tasks
            / F.sum("row_count").over(Window.partitionBy("column_name")),
        )
    )
