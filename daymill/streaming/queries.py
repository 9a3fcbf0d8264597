"""Streaming jobs over the datasets in one directory. Each writes a scratch table and returns it once caught up."""

from pyspark.sql import DataFrame, SparkSession

from daymill.shop.daily import read_daily
from daymill.sources.datasets import stream_dataset
from daymill.streaming.dedup import append_distinct
from daymill.streaming.music import maintain_yearly_chart
from daymill.streaming.runner import StreamRunner
from daymill.streaming.shop import (
    maintain_daily_counts,
    maintain_hourly_sales,
    maintain_products,
)
from daymill.workspace import scratch_database, scratch_folder


def scratch_target(spark: SparkSession, name: str) -> tuple[str, StreamRunner]:
    """Return a unique scratch table name and a new stream runner."""
    return f"{scratch_database(spark, 'stream')}.{name}", StreamRunner(
        scratch_folder(spark, name)
    )


def event_types_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily event and distinct customer counts from the shop event stream."""
    table, runner = scratch_target(spark, "event_types_daily")
    maintain_daily_counts(
        stream_dataset(spark, data_dir, "market_events"), table, runner
    )
    return read_daily(spark, table)


def hourly_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly event counts and price totals per event type."""
    table, runner = scratch_target(spark, "hourly_sales")
    maintain_hourly_sales(
        stream_dataset(spark, data_dir, "market_events"), table, runner
    )
    return spark.table(table).drop("event_date")


def product_catalog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each product's latest category, brand and price from the shop event stream."""
    table, runner = scratch_target(spark, "products")
    maintain_products(stream_dataset(spark, data_dir, "market_events"), table, runner)
    return spark.table(table)


def city_events_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the city event stream, writing each event exactly once."""
    table, runner = scratch_target(spark, "city_events")
    append_distinct(
        stream_dataset(spark, data_dir, "city_events"), table, ["event_date"], runner
    )
    return spark.table(table)


def yearly_chart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each year's top 100 tracks from the catalogue stream."""
    table, runner = scratch_target(spark, "yearly_chart")
    maintain_yearly_chart(stream_dataset(spark, data_dir, "tracks_raw"), table, runner)
    return spark.table(table).select(
        "release_year", "rn", "track_id", "name", "popularity"
    )
