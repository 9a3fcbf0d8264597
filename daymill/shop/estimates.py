"""Approximate aggregates based on sketches, with bounded memory and storage regardless of event volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymill.shop.events import DATE_PARTITION_COLUMNS, with_event_date
from daymill.sources.tables import overwrite_partitions

# 2^13 HyperLogLog registers take at most 8 KiB and give a standard error of about 1.2%.
SKETCH_BITS = 13

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error is at most 2 / QUANTILE_ACCURACY. Each task emits a summary of about this many prices
# per category, so a much higher accuracy would shuffle as much data as the raw prices.
QUANTILE_ACCURACY = 500


def store_customer_sketches(events: DataFrame, table: str) -> None:
    """Write a HyperLogLog sketch of customers per date and category, overwriting the dates in ``events``."""
    sketches = (
        with_event_date(events)
        .filter(F.col("event_date").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("event_date", "category_id")
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("customer_sketch"),
        )
    )
    overwrite_partitions(sketches, table, DATE_PARTITION_COLUMNS)


def customers_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up each category's event count and approximate distinct customers by day, month and ``all`` time.

    Daily distinct counts are not additive because customers return. Sketches can be merged without rescanning events.
    """
    day = F.col("event_date").cast("string")
    periods = F.array(day, F.substring_index(day, "-", 2), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("category_id", "period")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias(
                "customers"
            ),
        )
    )


def price_quantiles(events: DataFrame) -> DataFrame:
    """Estimate price quartiles and the 95th percentile per category. Each is an observed price in that category."""
    estimates = F.percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]
    priced_events = events.filter(F.col("price").isNotNull())
    return priced_events.groupBy("category_id").agg(
        F.count("*").alias("priced_count"), *quantiles
    )
