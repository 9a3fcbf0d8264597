"""Full and incremental loads of the daily table of event and distinct customer counts.

Distinct counts are not additive, so a date is always recomputed in full. Regardless of how many dates a job
loads, it runs one partition-pruned scan, one aggregation and one write.
"""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymill.shop.events import DATE_PARTITION_COLUMNS, on_dates, with_event_date
from daymill.shop.export import ingest_export
from daymill.sources.tables import (
    drop_partition,
    overwrite_partitions,
    replace_table,
    get_distinct_values,
)
from daymill.workspace import checkpoint

log = logging.getLogger(__name__)

DAILY_KEY = ("event_date", "category_id", "event_type")
DAILY_COLUMNS = (*DAILY_KEY, "event_count", "distinct_customer_count")


def daily_counts(events: DataFrame) -> DataFrame:
    """Count events and distinct customers per date, category and event type. Null keys form their own groups.

    Spark first shuffles on the grouping key and user, so a hot category or date is spread across all tasks.
    """
    return (
        with_event_date(events)
        .groupBy(*DAILY_KEY)
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("distinct_customer_count"),
        )
    )


def read_daily(spark: SparkSession, target: str) -> DataFrame:
    """Read the daily table with ``event_date`` as the first column."""
    return spark.table(target).select(*DAILY_COLUMNS)


def mark_refreshed(daily: DataFrame, loaded_dates: Collection[str]) -> DataFrame:
    """Add a ``refreshed`` flag that is true for rows whose date is in ``loaded_dates``."""
    return daily.withColumn(
        "refreshed", F.date_format("event_date", "yyyy-MM-dd").isin(*loaded_dates)
    )


def rebuild_daily(spark: SparkSession, source: str, target: str) -> None:
    """Fully refresh the daily table ``target`` from the events table ``source``."""
    replace_table(daily_counts(spark.table(source)), target, DATE_PARTITION_COLUMNS)


def load_month(
    spark: SparkSession, path: str, events_table: str, daily_table: str
) -> None:
    """Ingest and aggregate an export. Both stages overwrite their table, so an interrupted run is safe to retry."""
    ingest_export(spark, path, events_table)
    rebuild_daily(spark, events_table, daily_table)


def load_dates(
    spark: SparkSession, source: str, target: str, dates: Collection[date]
) -> list[str]:
    """Recompute only the daily partitions for ``dates`` and return those dates as ``yyyy-MM-dd`` strings."""
    overwrite_partitions(
        daily_counts(on_dates(spark.table(source), dates)),
        target,
        DATE_PARTITION_COLUMNS,
    )
    loaded_dates = sorted(day.isoformat() for day in dates)
    log.info(
        "Loaded %d dates into %s: %s",
        len(loaded_dates),
        target,
        ", ".join(loaded_dates),
    )
    return loaded_dates


def _collect_non_null_dates(dates: DataFrame) -> set[date]:
    return {day for (day,) in dates.collect() if day is not None}


def _stored_dates(spark: SparkSession, table: str) -> set[date]:
    df = spark.table(table)
    if "event_date" in df.columns:
        return _collect_non_null_dates(get_distinct_values(spark, table, "event_date"))
    return _collect_non_null_dates(with_event_date(df).select("event_date").distinct())


def load_missing_dates(spark: SparkSession, source: str, target: str) -> list[str]:
    """Backfill and return the dates in ``source`` but not in ``target``. A missing target is treated as empty.

    A partition is registered in the catalog only once fully written, so a restart loads exactly the remaining dates.
    """
    loaded_dates = (
        _stored_dates(spark, target) if spark.catalog.tableExists(target) else set()
    )
    return load_dates(
        spark, source, target, _stored_dates(spark, source) - loaded_dates
    )


def repair_date(spark: SparkSession, source: str, target: str, day: date) -> list[str]:
    """Drop the daily partition for ``day`` if it exists, then backfill all missing dates."""
    if spark.catalog.tableExists(target):
        drop_partition(spark, target, {"event_date": day})
    return load_missing_dates(spark, source, target)


def stale_dates(events: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the dates whose ``stored_events`` differ from the daily table's ``counted_events``.

    Reconciling counts detects late-arriving, deleted and never-loaded rows without arrival metadata. On a
    date-partitioned table, only the footers of the event files are read.
    """
    stored_events = with_event_date(events).select(
        "event_date", F.lit(1).alias("stored")
    )
    return (
        stored_events.unionByName(
            daily.select("event_date", "event_count"), allowMissingColumns=True
        )
        .filter(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(
            F.count("stored").alias("stored_events"),
            F.zeroifnull(F.sum("event_count")).alias("counted_events"),
        )
        .filter(F.col("stored_events") != F.col("counted_events"))
    )


def resync_daily(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Recompute stale daily partitions, drop those with no remaining events, and return the stale dates."""
    stale_df = checkpoint(stale_dates(spark.table(source), spark.table(target)))
    stale_rows = stale_df.collect()
    load_dates(
        spark,
        source,
        target,
        [row.event_date for row in stale_rows if row.stored_events],
    )
    for empty_date in (row.event_date for row in stale_rows if not row.stored_events):
        drop_partition(spark, target, {"event_date": empty_date})
    return stale_df


def refresh_late_dates(
    spark: SparkSession, source: str, target: str, loaded_through: date
) -> list[str]:
    """Recompute and return the dates with rows that arrived after ``loaded_through``."""
    late_events = with_event_date(spark.table(source)).filter(
        F.col("arrival_date") > loaded_through
    )
    return load_dates(
        spark,
        source,
        target,
        _collect_non_null_dates(late_events.select("event_date").distinct()),
    )
