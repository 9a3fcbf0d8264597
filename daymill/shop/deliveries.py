"""Events table maintenance for incoming deliveries: late-arriving data, duplicates and small files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymill.operators.joins import null_safe_join
from daymill.operators.screening import split_by_bloom_filter
from daymill.shop.events import DATE_PARTITION_COLUMNS, EVENT_COLUMNS, with_event_date
from daymill.sources.tables import append_rows, ensure_table, build_partition_filter
from daymill.workspace import checkpoint


def append_delivery(delivery: DataFrame, table: str) -> DataFrame:
    """Append a delivery to the events table, writing each row to its event date partition even if it is late.

    Returns each stored ``event_date`` with its ``rows_before`` and ``rows_after``, read from file footers.
    """
    spark = delivery.sparkSession

    def count_rows_by_date(alias: str) -> DataFrame:
        return spark.table(table).groupBy("event_date").agg(F.count("*").alias(alias))

    events = with_event_date(delivery)
    ensure_table(spark, table, events.schema, DATE_PARTITION_COLUMNS)
    # Materialize the counts (one row per partition) before the append changes the table.
    counts_before = checkpoint(count_rows_by_date("rows_before"))
    append_rows(events, table, DATE_PARTITION_COLUMNS)
    return null_safe_join(
        count_rows_by_date("rows_after"),
        F.broadcast(counts_before),
        DATE_PARTITION_COLUMNS,
        "left",
    ).select(
        "event_date",
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        "rows_after",
    )


def append_delivery_once(delivery: DataFrame, table: str) -> None:
    """Append a delivery idempotently, writing only the rows missing from the events table.

    The delivery must contain all rows for its arrival dates. Only its event date partitions are checked for those
    arrival dates, and rows are compared only if there is a match. Duplicates within the delivery are preserved.
    """
    spark = delivery.sparkSession
    events = with_event_date(delivery)
    ensure_table(spark, table, events.schema, DATE_PARTITION_COLUMNS)
    existing_events = (
        spark.table(table)
        .filter(
            build_partition_filter(events, [*DATE_PARTITION_COLUMNS, "arrival_date"])
        )
        .select(events.columns)
    )
    append_rows(
        events if existing_events.isEmpty() else events.exceptAll(existing_events),
        table,
        DATE_PARTITION_COLUMNS,
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    return events.groupBy(*EVENT_COLUMNS).agg(
        F.min("arrival_date").alias("arrival_date"), F.count("*").alias("copies")
    )


def first_deliveries(events: DataFrame) -> DataFrame:
    """Deduplicate events, returning each with its earliest ``arrival_date`` and its number of ``copies``.

    Events have no ID, so rows are duplicates if all nine event columns match. Most are unique, so a hash of time,
    user and product is shuffled first, and only candidate duplicates are shuffled in full and compared.
    ``events`` is read more than once and must not change between reads; checkpoint it first if it is expensive.
    """
    hashed_events = events.withColumn(
        "_hash", F.xxhash64("event_time", "user_id", "product_id")
    )
    duplicate_hashes = checkpoint(
        hashed_events.groupBy("_hash")
        .count()
        .filter(F.col("count") > 1)
        .select("_hash")
    )
    if duplicate_hashes.count() > events.count() / 4:
        # Each duplicate hash covers at least two rows, so most rows would pass the Bloom filter anyway.
        return _deduplicate_events(events)
    candidate_duplicates, unique_events = split_by_bloom_filter(
        hashed_events, duplicate_hashes, ["_hash"]
    )
    deduplicated = _deduplicate_events(candidate_duplicates)
    # Grouping normalizes a price of -0.0 to 0.0. Adding zero does the same, keeping both sides of the union consistent.
    normalized_unique_events = unique_events.withColumns(
        {"price": F.col("price") + 0, "copies": F.lit(1)}
    )
    return deduplicated.unionByName(
        normalized_unique_events.select(deduplicated.columns)
    )


def storage_by_date(spark: SparkSession, table: str) -> DataFrame:
    """Return the row, delivery and file counts for each date partition."""
    return (
        spark.table(table)
        .groupBy(
            "event_date",
            "arrival_date",
            F.col("_metadata.file_name").alias("file_name"),
        )
        .count()
        .groupBy("event_date")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("arrival_date").alias("deliveries"),
            F.count_distinct("file_name").alias("file_count"),
        )
    )


def lateness_by_date(events: DataFrame) -> DataFrame:
    """Summarize late arrivals per date, counting the events and customers an end-of-day load would have missed."""
    delay_days = F.datediff("arrival_date", "event_date")
    per_user = (
        with_event_date(events)
        .filter(F.col("event_date").isNotNull())
        .groupBy("event_date", "user_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(delay_days > 0).alias("late"),
            F.max(delay_days).alias("delay"),
        )
    )
    return per_user.groupBy("event_date").agg(
        F.sum("events").alias("event_count"),
        F.sum("late").alias("late_count"),
        F.max("delay").alias("max_delay_days"),
        F.count("user_id").alias("customers"),
        F.count(F.when(F.col("late") == F.col("events"), F.col("user_id"))).alias(
            "late_only_customers"
        ),
    )
