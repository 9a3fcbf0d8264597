"""Nightly job: ingest a delivery, aggregate its new dates, and publish the day's reports."""

from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymill.shop.daily import load_missing_dates
from daymill.shop.deliveries import append_delivery_once
from daymill.shop.reports import brand_vs_rest, hourly_sales, price_histogram
from daymill.sources.tables import overwrite_partitions


def nightly_reports(
    events: DataFrame, daily: DataFrame, run_date: date, brand: str = "apple"
) -> DataFrame:
    """Union four reports, identified by the ``report`` column. Each scans only the dates it covers.

    ``daily`` counts events per date, ``price`` counts products per price bin on the run date, ``hourly`` aggregates
    events per hour for the week ending on that date, and ``brand`` compares one brand with all others for its month.
    """
    day_start = datetime.combine(run_date, time.min)
    week_end = day_start + timedelta(days=1)
    month_start = day_start.replace(day=1)
    month_end = (month_start + timedelta(days=31)).replace(day=1)
    hourly = hourly_sales(events, week_end - timedelta(weeks=1), week_end)
    reports = {
        "daily": daily.groupBy("event_date").agg(F.sum("event_count").alias("total")),
        "price": price_histogram(events, run_date).withColumnRenamed("cnt", "total"),
        "hourly": hourly.select(
            "hour_id",
            F.col("hourly_count").alias("total"),
            F.col("hourly_sum").alias("price_sum"),
        ),
        "brand": brand_vs_rest(events, brand, month_start, month_end).withColumnRenamed(
            "count", "total"
        ),
    }
    tagged_reports = (
        df.withColumn("report", F.lit(name)) for name, df in reports.items()
    )
    combined_reports = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_reports
    )
    return combined_reports.select(
        "report", "event_date", "bin", "hour_id", f"is_{brand}", "total", "price_sum"
    )


def run_nightly(
    delivery: DataFrame,
    events_table: str,
    daily_table: str,
    reports_table: str,
    run_date: date,
) -> DataFrame:
    """Append a delivery, backfill missing daily partitions, then overwrite and return the run date's reports.

    Each step is idempotent and derives its remaining work from the tables, so an interrupted run is safe to retry.
    """
    spark = delivery.sparkSession
    append_delivery_once(delivery, events_table)
    load_missing_dates(spark, events_table, daily_table)
    reports = nightly_reports(
        spark.table(events_table), spark.table(daily_table), run_date
    )
    overwrite_partitions(
        reports.withColumn("run_date", F.lit(run_date)), reports_table, ["run_date"]
    )
    return (
        spark.table(reports_table)
        .filter(F.col("run_date") == run_date)
        .drop("run_date")
    )
