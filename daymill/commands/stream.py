"""Streaming jobs that update tables incrementally and resume from their checkpoints."""

from pathlib import Path

from pyspark.sql import SparkSession

from daymill.calls.landing import LandingFolder
from daymill.commands.calls import get_serving_table
from daymill.sources.datasets import stream_parquet
from daymill.streaming import shop as shop_streams
from daymill.streaming.calls import load_landing_files
from daymill.streaming.dedup import append_distinct
from daymill.streaming.music import maintain_yearly_chart
from daymill.streaming.runner import StreamRunner


def call_files(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: Path | None = None,
) -> None:
    """Stream call files from a landing folder into a catalog or database table."""
    target = get_serving_table(spark, table, jdbc_url, jdbc_properties, strict=False)
    load_landing_files(
        LandingFolder(spark, folder), target, StreamRunner(checkpoint, interval)
    )


def export_files(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
    escaped_names: bool = False,
) -> None:
    """Append CSV exports to the events table as they arrive in a folder."""
    shop_streams.ingest_export_files(
        spark, folder, table, StreamRunner(checkpoint, interval), escaped_names
    )


def daily_counts(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Incrementally update the daily table from a folder of Parquet events."""
    shop_streams.maintain_daily_counts(
        stream_parquet(spark, folder), table, StreamRunner(checkpoint, interval)
    )


def hourly_sales(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Incrementally update hourly counts and price totals from a folder of Parquet events."""
    shop_streams.maintain_hourly_sales(
        stream_parquet(spark, folder), table, StreamRunner(checkpoint, interval)
    )


def products(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Upsert each product's latest category, brand and price from a folder of Parquet events."""
    shop_streams.maintain_products(
        stream_parquet(spark, folder), table, StreamRunner(checkpoint, interval)
    )


def open_carts(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Incrementally update the products in open carts from a folder of Parquet events."""
    shop_streams.maintain_open_carts(
        stream_parquet(spark, folder), table, StreamRunner(checkpoint, interval)
    )


def yearly_chart(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Incrementally update the yearly charts from a folder of Parquet catalogue rows."""
    maintain_yearly_chart(
        stream_parquet(spark, folder), table, StreamRunner(checkpoint, interval)
    )


def distinct_rows(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    partition_by: str,
    interval: str | None = None,
) -> None:
    """Deduplicate rows from a folder of Parquet files and append them to a partitioned table."""
    append_distinct(
        stream_parquet(spark, folder),
        table,
        [partition_by],
        StreamRunner(checkpoint, interval),
    )


JOBS = (
    call_files,
    export_files,
    daily_counts,
    hourly_sales,
    products,
    open_carts,
    yearly_chart,
    distinct_rows,
)
